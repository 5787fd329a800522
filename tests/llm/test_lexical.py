"""Ranked search against scores computed for every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from kestrel.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def all_scores(docs, items, limit):
    """Best documents of every item, from the score of every document."""
    counted = [(key, Counter(TERM.findall((text or "").translate(SMALL)))) for key, text in docs]
    counted = [(key, terms, sum(terms.values())) for key, terms in counted if terms]
    n, total = len(counted), sum(size for *_, size in counted)
    holding = Counter(t for _, terms, _ in counted for t in terms)
    best = set()
    for item, text in set(items):
        found = []
        for key, terms, size in counted:
            norm = 25 + 75 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) *
                        (10 ** 9 * terms[t] // (1000 * terms[t] + 8 * norm))
                        for t in TERM.findall((text or "").translate(SMALL)) if t in terms)
            if score > 0:
                found.append((-score, key is None, key or 0, key))
        best |= {(item, rank + 1, key, -score) for rank, (score, _, _, key) in enumerate(sorted(found)[:limit])}
    return best


def random_texts(rng: np.random.Generator, n: int, longest: int) -> list[str]:
    """Invented words, some far more common than others, with odd marks between them."""
    words = [f"w{i}" for i in range(40)] + ["Été", "straße", "日本", "A1", "a1"]
    marks = [" ", "  ", ", ", "_", "\n", "-"]
    return ["".join(words[min(int(rng.exponential(8)), len(words) - 1)] + marks[int(rng.integers(len(marks)))]
                    for _ in range(int(rng.integers(0, longest)))) for _ in range(n)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_scores_of_all_documents(spark, seed, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", 12)
    rng = np.random.default_rng(seed)
    docs = list(enumerate(random_texts(rng, 600, 60)))
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(None, docs[9][1]), (2000, None), (2001, ""), (2002, "?!")]
    items = list(enumerate(random_texts(rng, 25, 90))) + [(90, None), (91, "unheard"), (92, "w1 w1 W1 w2"), (0, "w3")]
    items.append(items[3])
    found = lexical.top_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(5),
        spark.createDataFrame([(*i, 2.0) for i in items], "item_id long, text string, score double"), limit=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == all_scores(docs, items, 7)


def test_more_terms_than_bits_in_a_number():
    """Masks of many terms are grouped over several numbers."""
    rng = np.random.default_rng(3)
    masks = rng.integers(0, 2, (500, 3)).astype(np.uint64)
    first, group = lexical._groups(masks)
    assert len(first) == len({tuple(m) for m in masks.tolist()})
    assert (masks[first][group] == masks).all()


def test_long_texts_are_counted_in_slices(monkeypatch):
    text = "One two, THREE-four\nfünf " * 50
    whole = lexical.count_terms(text)
    monkeypatch.setattr(lexical, "SLICE", 7)
    assert lexical.count_terms(text) == whole and whole["fünf".encode()] == 50


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.top_documents(none, items).count() == 0
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert lexical.top_documents(docs, items.limit(0)).count() == 0
