"""Languages of texts, word by word, with a linear-chain conditional random field.

Words are scored by affixes, character n-grams and small lexicons; learned
transitions make neighbours agree unless the text really changes its language.
Forward-backward gives every word a probability for each language, and a text
gets the language with the largest mean.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from kestrel.llm.rows import small_batches

WORD = r"\p{L}[\p{L}\p{M}]*"
UNKNOWN = "und"
WEIGHTS = 1 << 16
# Bounds of the training sample: about so many texts of each language, and so
# many words, dealt in stretches that switch language to teach the transitions.
SAMPLE_TEXTS = 100
SAMPLE_WORDS = 60_000
STRETCH = (5, 60)
EPOCHS = 60
RATE = 0.5
# A word belongs to a language's lexicon when its sample holds it this often.
LEXICON_COUNT = 3
CACHE_WORDS = 500_000


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray      # (WEIGHTS, languages)
    lexicon: dict[str, np.ndarray]
    lexical: np.ndarray      # (languages, languages)
    transitions: np.ndarray  # (languages, languages)


def _features(word: str) -> list[int]:
    """Hashed affixes and n-grams, each once."""
    marked = f"^{word}$"
    grams = {marked[i:i + n] for n in (2, 3) for i in range(len(marked) - n + 1)}
    grams |= {f"<{word[:3]}", f">{word[-3:]}", f">>{word[-4:]}"}
    return [zlib.crc32(g.encode()) % WEIGHTS for g in grams]


class _Words(NamedTuple):
    """Features of distinct words, flattened."""
    ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    lexical: np.ndarray

    def scores(self, weights: np.ndarray, lexical: np.ndarray) -> np.ndarray:
        return np.add.reduceat(weights[self.ids], self.starts) / self.counts[:, None] + self.lexical @ lexical


def _described(words: list[str], lexicon: dict[str, np.ndarray], n_languages: int) -> _Words:
    found = [_features(w) for w in words]
    counts = np.fromiter(map(len, found), np.int64, len(found))
    none = np.zeros(n_languages)
    return _Words(np.fromiter((i for f in found for i in f), np.int64, counts.sum()), np.cumsum(counts) - counts,
                  counts, np.array([lexicon.get(w, none) for w in words]))


def forward_backward(scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray,
                     count_pairs: bool = True) -> tuple[np.ndarray, np.ndarray | None]:
    """Label probabilities of every word, and expected counts of each transition.

    ``scores`` (words, labels) holds all sequences end to end and ``starts`` marks
    their first words.  The chain is cut into about as many pieces as a piece has
    words; all pieces advance together, and products over whole pieces join them,
    so the result equals a walk along every sequence.
    """
    n, k = scores.shape
    steps = max(1, int(np.sqrt(n)))
    pieces = -(-n // steps)
    e = np.ones((pieces * steps, k))
    e[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    first = np.ones(pieces * steps, bool)
    first[:n] = starts
    first[0] = True
    e, first = e.reshape(pieces, steps, k), first.reshape(pieces, steps)
    follow = np.exp(transitions)

    def forward(state: np.ndarray, s: int) -> np.ndarray:
        """One word on; before a first word every label leads to every other alike."""
        moved = np.where(first[:, s].reshape(-1, *[1] * (state.ndim - 1)), state.sum(-1, keepdims=True),
                         state @ follow)
        moved = moved * e[:, s].reshape(pieces, *[1] * (state.ndim - 2), k)
        return moved / moved.reshape(pieces, -1).max(1).reshape(-1, *[1] * (state.ndim - 1))

    whole = np.tile(np.eye(k), (pieces, 1, 1))
    for s in range(steps):
        whole = forward(whole, s)
    ahead, behind = np.ones((pieces, k)), np.ones((pieces, k))
    for p in range(1, pieces):
        ahead[p] = ahead[p - 1] @ whole[p - 1]
        ahead[p] /= ahead[p].sum()
    for p in range(pieces - 2, -1, -1):
        behind[p] = whole[p + 1] @ behind[p + 1]
        behind[p] /= behind[p].sum()

    alpha, beta = np.empty((steps + 1, pieces, k)), np.empty((steps, pieces, k))
    alpha[0] = ahead
    for s in range(steps):
        alpha[s + 1] = forward(alpha[s], s)
    beta[-1] = behind
    for s in range(steps - 1, 0, -1):
        back = e[:, s] * beta[s]
        back = np.where(first[:, s, None], back.sum(1, keepdims=True), back @ follow.T)
        beta[s - 1] = back / back.max(1, keepdims=True)
    both = alpha[1:] * beta
    chances = (both / both.sum(-1, keepdims=True)).transpose(1, 0, 2).reshape(-1, k)[:n]
    if not count_pairs:
        return chances, None
    pairs = alpha[:-1, :, :, None] * follow * (e.transpose(1, 0, 2) * beta)[:, :, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    return chances, pairs[~first.T].sum(0)


def train(texts: list[tuple[str, str]], seed: int = 3) -> Model | None:
    """Fit the field to ``(text, language)`` pairs; None without any word."""
    cut = regex.compile(WORD).findall
    rng = np.random.default_rng(seed)
    by_language: dict[str, list[list[str]]] = {}
    for text, language in sorted(texts):
        if words := cut(text.lower()):
            by_language.setdefault(language, []).append(words)
    languages = sorted(by_language)
    k = len(languages)
    if not k:
        return None
    counts = [Counter(w for words in by_language[name] for w in words) for name in languages]
    lexicon: dict[str, np.ndarray] = {}
    for i, count in enumerate(counts):
        for word, n in count.items():
            if n >= LEXICON_COUNT:
                lexicon.setdefault(word, np.zeros(k))[i] = 1.0

    words, labels = [], []
    while len(words) < SAMPLE_WORDS:
        label = int(rng.integers(k))
        source = by_language[languages[label]]
        text = source[int(rng.integers(len(source)))]
        at = int(rng.integers(len(text)))
        stretch = text[at:at + int(rng.integers(*STRETCH))]
        words += stretch
        labels += [label] * len(stretch)
    distinct, index = np.unique(np.array(words, object), return_inverse=True)
    described = _described(distinct.tolist(), lexicon, k)
    label = np.array(labels)
    starts = np.zeros(len(label), bool)
    starts[0] = True
    seen_pairs = np.zeros((k, k))
    np.add.at(seen_pairs, (label[:-1], label[1:]), 1)
    truth = np.eye(k)[label]

    values = [np.zeros((WEIGHTS, k)), np.zeros((k, k)), np.zeros((k, k))]
    squares = [np.full_like(v, 1e-8) for v in values]
    for _ in range(EPOCHS):
        weights, lexical, transitions = values
        chances, pairs = forward_backward(described.scores(weights, lexical)[index], starts, transitions)
        off = truth - chances
        by_word = np.stack([np.bincount(index, off[:, i], len(distinct)) for i in range(k)], 1)
        spread = np.repeat(by_word / described.counts[:, None], described.counts, axis=0)
        slopes = [np.stack([np.bincount(described.ids, spread[:, i], WEIGHTS) for i in range(k)], 1),
                  described.lexical.T @ by_word, seen_pairs - pairs]
        for value, square, slope in zip(values, squares, slopes):
            slope = slope - 0.01 * value
            square += slope * slope
            value += RATE * slope / np.sqrt(square)
    return Model(languages, values[0].astype(np.float32), lexicon, values[1], values[2])


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> list[tuple[str, str]]:
    """About ``SAMPLE_TEXTS`` texts of each language, chosen by a hash of the id."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    if not counts:
        return []
    shares = F.create_map(*[F.lit(v) for name, n in counts.items() for v in (name, min(1.0, SAMPLE_TEXTS / n))])
    unit = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)
    return [tuple(r) for r in known.where(unit < shares[F.col(lang_col)]).select(text_col, lang_col).collect()]


def _labeller(model: Model | None, key_type: pa.DataType):
    languages = model.languages if model else []
    run_type = pa.struct([("lang", pa.string()), ("words", pa.int32())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = regex.compile(WORD).findall
        places: dict[str, int] = {}
        scores = np.zeros((0, len(languages)))
        for batch in small_batches(batches, "text"):
            texts = [cut((t or "").lower()) if model else [] for t in batch.column("text").to_pylist()]
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            if len(places) > CACHE_WORDS:
                places, scores = {}, scores[:0]
            index = np.fromiter((places.setdefault(w, len(places)) for words in texts for w in words),
                                np.int64, lengths.sum())
            if len(places) > len(scores):
                new = _described(list(places)[len(scores):], model.lexicon, len(languages))
                scores = np.concatenate((scores, new.scores(model.weights, model.lexical)))
            full = lengths > 0
            starts = (np.cumsum(lengths) - lengths)[full]
            best, score, switched = np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(0, np.int64)
            labels = np.zeros(0, np.int64)
            if len(starts):
                first = np.zeros(len(index), bool)
                first[starts] = True
                chances, _ = forward_backward(scores[index], first, model.transitions, count_pairs=False)
                means = np.add.reduceat(chances, starts) / lengths[full][:, None]
                best[full], score[full] = means.argmax(1), means.max(1)
                labels = chances.argmax(1)
                switched = np.flatnonzero(first | (np.diff(labels, prepend=-1) != 0))
            names = np.array([*languages, UNKNOWN], object)
            ends = np.cumsum(lengths)
            offsets = np.searchsorted(switched, np.concatenate(([0], ends))).astype(np.int32)
            runs = pa.StructArray.from_arrays(
                [pa.array(names[labels[switched]], pa.string()),
                 pa.array(np.diff(switched, append=len(index)).astype(np.int32))], fields=list(run_type))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").cast(key_type), pa.array(names[best], pa.string()),
                 pa.array(np.minimum(score, 1.0)), pa.ListArray.from_arrays(pa.array(offsets), runs)],
                ["key", "lang_pred", "score", "runs"])
    return label


def detect_languages(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``lang_pred``, ``score`` and ``runs``.

    The model learns from a bounded sample of the rows where ``learn_from`` holds
    and text and language are given; predictions use the text alone.  ``runs``
    lists the languages of the text in order with their numbers of words.  A text
    that is NULL or has no letter is ``und`` with score 0, as are all texts when
    there is nothing to learn from.  Repeated rows are labelled alike.
    """
    model = train(labelled_sample(docs.where(learn_from), id_col, text_col, lang_col))
    source = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    key = source.schema["key"].dataType
    return source.mapInArrow(
        _labeller(model, to_arrow_type(key)),
        f"key {key.simpleString()}, lang_pred string, score double, runs array<struct<lang:string,words:int>>",
    ).withColumnRenamed("key", id_col)
