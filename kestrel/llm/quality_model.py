"""Quality scores of texts, learned from trusted good texts and unlabelled ones.

Bad texts need no labels.  The unlabelled texts are a mixture of good and bad
ones; with the share of good ones known, the risk on bad texts is the risk on all
unlabelled texts less that on the trusted ones.  This difference is kept from
falling below zero, where a flexible model would only memorise the trusted texts.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from kestrel.llm.rows import hash_share, small_batches

# Bounds of the fitting sample, in texts.
TRUSTED_TEXTS = 10_000
UNLABELLED_TEXTS = 20_000

CLASSES = ("Ll", "Lu", "Lo", "N", "space", "line", "end", "P", "S")
SLICE = 1 << 20
HIDDEN = 16
STEPS = 150
# Times that the share of good texts is estimated, on either half of the sample in turn.
ROUNDS = 6
# How far a share of n texts may be off, times the root of n: with 90% certainty.
CHANCE_ERROR = 1.36
RATE = 0.02
DECAY = 1e-3


@cache
def _class_table() -> np.ndarray:
    """Kind of every character: letters by case, numbers, white space, sentence marks, symbols."""
    def kind(char: str) -> int:
        category = unicodedata.category(char)
        name = ("line" if char == "\n" else "space" if char.isspace() else "end" if char in ".,;:?'" else
                category if category in ("Ll", "Lu") else "Lo" if category[0] in "LM" else category[0])
        return CLASSES.index(name) if name in CLASSES else CLASSES.index("S")
    return np.array([kind(chr(i)) for i in range(1 << 16)], np.int64)


def describe(text: str | None) -> np.ndarray:
    """Which kinds of characters follow each other, and how varied words and lines are.

    All features but the length are shares, so they do not depend on the language
    or the size of a text.  A NULL text is empty, and an empty text is all zeros.
    """
    table, k = _class_table(), len(CLASSES)
    pairs = np.zeros(k * k)
    words, lines, n_words, n_doubled = Counter(), Counter(), 0, 0
    for at in range(0, len(text or ""), SLICE):
        part = text[at:at + SLICE]
        points = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        kinds = table[np.minimum(points, len(table) - 1)]
        pairs += np.bincount(kinds[:-1] * k + kinds[1:], minlength=k * k)
        found = part.split()
        n_words += len(found)
        n_doubled += sum(map(eq, found, found[1:]))
        words.update(found)
        lines.update(hash(line) for line in part.split("\n") if line)
    if not n_words:
        return np.zeros(k * k + 6)
    spread = [np.log1p(n_words), n_doubled / n_words, len(words) / n_words ** 0.75, max(words.values()) / n_words,
              1 - len(lines) / sum(lines.values()), min(sum(map(len, words)) / len(words), 30) / 10]
    return np.concatenate((np.sqrt(pairs / max(pairs.sum(), 1)), spread))


class Model(NamedTuple):
    """A network with one hidden layer over standardised features."""
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return _chance(_forward(self.layers, self.standard(features))[1])

    def standard(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.scale, -5, 5)


def _chance(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _forward(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner, bias, outer, last = layers
    hidden = np.tanh(x @ inner + bias)
    return hidden, hidden @ outer + last[0]


def _train(trusted: np.ndarray, unlabelled: np.ndarray, prior: float) -> list[np.ndarray]:
    """Minimise the non-negative risk by steps over the whole sample."""
    rng = np.random.default_rng(7)
    width = trusted.shape[1]
    layers = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    means, squares = [np.zeros_like(v) for v in layers], [np.zeros_like(v) for v in layers]
    x = np.concatenate((trusted, unlabelled))
    good = np.arange(len(x)) < len(trusted)
    for step in range(1, STEPS + 1):
        hidden, z = _forward(layers, x)
        chance = _chance(z)
        as_bad = np.logaddexp(0, z)
        on_bad = as_bad[~good].mean() - prior * as_bad[good].mean()
        # Slopes by z: a bad text's loss rises with its chance, a good text's falls.
        bad = np.where(good, -prior / good.sum(), 1 / (~good).sum()) * chance
        slope = bad + np.where(good, prior / good.sum() * (chance - 1), 0) if on_bad >= 0 else -bad
        back = np.outer(slope, layers[2]) * (1 - hidden ** 2)
        slopes = [x.T @ back + DECAY * layers[0], back.sum(0), hidden.T @ slope + DECAY * layers[2],
                  np.array([slope.sum()])]
        for value, mean, square, g in zip(layers, means, squares, slopes):
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            value -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return layers


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from scores of both.

    Above any limit, the unlabelled hold at least the good texts' share of what the
    trusted hold there; the limit where bad texts are rarest gives the estimate.
    The margin keeps limits with few texts from deciding.
    """
    limits = np.unique(np.quantile(trusted, np.linspace(0, 0.95, 96)))
    above_trusted = np.array([(trusted >= c).mean() for c in limits])
    above_all = np.array([(unlabelled >= c).mean() for c in limits])
    margin = CHANCE_ERROR * (len(trusted) ** -0.5 + len(unlabelled) ** -0.5) / above_trusted
    best = int(np.argmin(above_all / above_trusted + margin))
    return float(np.clip(above_all[best] / above_trusted[best], 0.01, 0.99))


def train(trusted: np.ndarray, unlabelled: np.ndarray) -> Model | None:
    """Fit a model to features of both samples; None when one of them is empty.

    The share of good texts is estimated in rounds: a model fitted to one half of
    the samples, with the estimate so far, rates the other half.
    """
    if not len(trusted) or not len(unlabelled):
        return None
    # Rows come in any order; sorted, equal samples give equal models.
    trusted, unlabelled = (x[np.lexsort(x.T)] for x in (trusted, unlabelled))
    start = Model(unlabelled.mean(0), unlabelled.std(0) + 0.01, [], 0.5)
    samples = [start.standard(trusted), start.standard(unlabelled)]
    estimates = []
    for turn in range(ROUNDS):
        fitted, rated = ([x[side::2] if len(x) > 1 else x for x in samples] for side in (turn % 2, 1 - turn % 2))
        layers = _train(*fitted, float(np.median(estimates)) if estimates else 0.5)
        estimates.append(estimate_prior(*(_forward(layers, x)[1] for x in rated)))
    prior = float(np.median(estimates))
    return start._replace(layers=_train(*samples, prior), prior=prior)


def _described(docs: DataFrame, text_col: str) -> np.ndarray:
    """Features of a bounded sample; texts stay on the executors."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = [describe(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64()))], ["x"])

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(features, "x array<double>").toArrow()
    return np.array(rows.column("x").to_pylist(), float)


def fit(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model | None:
    """Learn from documents named by the rows of ``trusted_ids`` against ``docs`` as a whole.

    About ``TRUSTED_TEXTS`` and ``UNLABELLED_TEXTS`` are used, chosen by a hash of
    the id.  None when no trusted id has a document.
    """
    ids = trusted_ids.select(F.col(trusted_ids.columns[0]).alias("_trusted")).where("_trusted is not null").distinct()
    few = ids.where(hash_share(F.col("_trusted"), TRUSTED_TEXTS / max(ids.count(), 1)))
    trusted = docs.join(F.broadcast(few), F.col(id_col) == F.col("_trusted"), "left_semi")
    share = hash_share(F.struct(id_col, F.lit("unlabelled")), UNLABELLED_TEXTS / max(docs.count(), 1))
    return train(_described(trusted, text_col), _described(docs.where(share), text_col))


def score_quality(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and ``score``.

    The score is the chance, from 0 to 1, that a text is as good as the trusted
    ones.  It depends on the text alone: repeated rows score alike, and NULL counts
    as an empty text.  Without a model every text scores 0.5.  Other columns are not
    carried.
    """
    source = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    key = source.schema["key"].dataType

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            if batch.num_rows:
                score = np.full(batch.num_rows, 0.5) if model is None else \
                    model.score(np.array([describe(t.as_py()) for t in batch.column("text")]))
                yield pa.RecordBatch.from_arrays([batch.column("key").cast(to_arrow_type(key)), pa.array(score)],
                                                 ["key", "score"])

    return source.mapInArrow(rate, f"key {key.simpleString()}, score double").withColumnRenamed("key", id_col)
