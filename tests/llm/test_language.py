"""Forward-backward against all paths, held-out accuracy, and mixed texts."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm.jobs import document_languages
from kestrel.llm.language import detect_languages, forward_backward
from kestrel.session import read_table


def test_forward_backward_equals_sum_over_paths():
    rng = np.random.default_rng(1)
    scores, transitions = rng.normal(size=(9, 3)), rng.normal(size=(3, 3))
    starts = np.isin(np.arange(9), [0, 4, 5])
    chances, pairs = np.zeros((9, 3)), np.zeros((3, 3))
    total = 0.0
    for path in itertools.product(range(3), repeat=9):
        steps = [(a, b) for t, (a, b) in enumerate(itertools.pairwise(path), 1) if not starts[t]]
        weight = np.exp(sum(scores[t, y] for t, y in enumerate(path)) + sum(transitions[s] for s in steps))
        total += weight
        chances[np.arange(9), path] += weight
        for s in steps:
            pairs[s] += weight
    got = forward_backward(scores, starts, transitions)
    assert np.allclose(got[0], chances / total) and np.allclose(got[1], pairs / total)


def test_held_out_accuracy(spark, sf001):
    truth = read_table(spark, sf001, "documents").select("doc_id", "lang")
    right = document_languages(spark, sf001).where("held_out").join(truth, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_switches_and_odd_rows(spark):
    english, german = "the house is over there with this water and ", "das haus ist nicht hier und auch der fluss "
    rows = [(i, english * 9, "en", "") for i in range(30)] + [(i, german * 9, "de", "") for i in range(30, 60)]
    rows += [(60, english * 2 + german * 2, None, ""), (61, None, "en", ""), (62, " 12 !", "en", ""), (63, "", None, ""),
             (None, german * 20_000, None, ""), (0, english, "en", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    out = {r.doc_id: r for r in detect_languages(docs, F.lit(True)).collect()}
    assert [tuple(r) for r in out[60].runs] == [("en", 18), ("de", 18)]
    assert {(out[i].lang_pred, out[i].score) for i in (61, 62, 63)} == {("und", 0.0)}
    assert out[None].lang_pred == "de" and out[None].score > 0.9
    assert detect_languages(docs.limit(0), F.lit(True)).count() == 0
