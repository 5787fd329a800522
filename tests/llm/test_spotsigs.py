"""Fingerprints and edited texts against a plain walk over the sorted documents."""

import hashlib
import random

import pytest

from kestrel.llm.spotsigs import ANCHORS, compare_with_edits, likeness, near_duplicates, signatures

SCHEMA = "doc_id long, text string, part string, fingerprint string"


def slow_signatures(text):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    chains = set()
    for i, word in enumerate(words):
        after = [w for w in words[i + 1:] if w not in ANCHORS][:2]
        if word in ANCHORS and len(after) == 2:
            chains.add((word, *after))
    return chains or set(words) or {text}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_rows_equal_a_plain_walk(spark):
    rng = random.Random(2)
    vocabulary = ["the", "of", "la", "und", "river", "stone", "é", "bridge.", "wood", "12", "😀", "night"]
    rows = [(i * 7, " ".join(rng.choices(vocabulary, k=rng.randrange(50))), "", "") for i in range(200)]
    rows += [(3, None, None, None), (3, "the same river again", "", ""), (None, "of stone and wood", "", "")]
    out = compare_with_edits(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    in_order = [(k, t or "") for k, t, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))]
    want = {}
    for (key, text), (_, after) in zip(in_order, in_order[1:] + in_order[:1]):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        own = slow_signatures(text)
        want[key, len(text)] = (hashlib.sha256(edited.encode()).hexdigest(), jaccard(own, slow_signatures(edited)),
                                jaccard(own, slow_signatures(after)))
    assert len(out) == len(rows)
    for r in out:
        assert (r.edited_sha256, pytest.approx(r.near_edited), pytest.approx(r.near_next)) == want[r.doc_id, r.n_chars]


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    vocabulary = ["the", "of", "la", "und"] + [a + b for a in "bcdfgklmnprst" for b in ("al", "or", "in")]
    texts = [rng.choices(vocabulary, k=rng.randrange(5, 120)) for _ in range(100)]
    for words in texts[:60]:
        at = rng.randrange(len(words))
        texts.append(words[:at] + rng.choices(vocabulary, k=rng.randrange(4)) + words[at + rng.randrange(3):])
    texts = [" ".join(words) for words in texts] + ["", None, "the", "the"]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    for least in (0.5, 0.8):
        want = {}
        own = [slow_signatures(t or "") for t in texts]
        for b in range(len(texts)):
            want |= {(a, b): pytest.approx(j) for a in range(b) if (j := jaccard(own[a], own[b])) >= least}
        members, links = near_duplicates(docs, least)
        of = {r.doc_id: r.fingerprint for r in members.collect()}
        found = links.collect()
        near = {(r.a, r.b): r.likeness for r in found} | {(f, f): 1.0 for f in of.values()}
        out = {(a, b): j for b in of for a in range(b) if (j := near.get(tuple(sorted((of[a], of[b])))))}
        assert len(of) == len(texts) and len(found) == len({(r.a, r.b) for r in found})
        assert len(want) > 20 and out == want


def test_copies_are_members_of_one_class(spark):
    copies = spark.range(10_000).selectExpr("id as doc_id", "'the old bridge of stone and wood' as text")
    members, links = near_duplicates(copies)
    assert members.count() == 10_000 and members.select("fingerprint").distinct().count() == 1 and links.isEmpty()


def test_single_and_no_document(spark):
    one = compare_with_edits(spark.createDataFrame([(1, "the old stone bridge", "", "")], SCHEMA)).collect()
    assert [(r.n_chars, r.near_next) for r in one] == [(20, 1.0)]
    assert compare_with_edits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sizes_rule_out_likeness():
    few, many = signatures("the river stone"), signatures("the a1 b river of stone la night und wood bridge " * 3)
    assert likeness(few, many) > 0 or not few & many
    assert likeness(few, many, 0.9) == 0.0
