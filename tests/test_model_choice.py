"""Linear prediction, cross-validation of any classifier, and hashed term vectors."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.sql import functions as F

from kestrel.functions.media import lag_sums, predictor
from kestrel.operators.signals import linear_prediction, time_domain_features
from kestrel.operators.splits import cross_validate, fit_estimator
from kestrel.operators.text import hashed_frequencies
from kestrel.plans import audio, text


@pytest.mark.parametrize("order", [1, 2, 10])
def test_predictor_solves_the_equations(order):
    rng = np.random.default_rng(order)
    for n in (3, 40, 5000):
        r = lag_sums(np.cumsum(rng.normal(size=n)), order)
        matrix = r[np.abs(np.subtract.outer(np.arange(order), np.arange(order)))]
        assert predictor(r) == pytest.approx(np.linalg.solve(matrix, r[1:]), rel=1e-6, abs=1e-8)


def test_linear_prediction_laws(spark):
    sound = np.random.default_rng(1).normal(size=900).cumsum() / 50
    rows = [("a", sound), ("loud", 3 * sound), ("back", sound[::-1]), ("silent", 0 * sound), ("none", sound[:0]), ("two", sound[:2])]
    clips = spark.createDataFrame([(i, "x", 8000, s.tolist()) for i, s in rows],
                                  "clip_id string, label string, sample_rate int, samples array<double>")
    found = {}
    for r in linear_prediction(clips).collect():
        found.setdefault(r.clip_id, {})[r.k] = r.coef
    assert {k: len(v) for k, v in found.items()} == dict.fromkeys([i for i, _ in rows], 10)
    assert found["loud"] == pytest.approx(found["a"]) and found["back"] == pytest.approx(found["a"])
    assert set(found["silent"].values()) == set(found["none"].values()) == {None}
    first = {r.clip_id: r.coef for r in linear_prediction(clips, order=1).collect()}
    assert first == pytest.approx({r.clip_id: r.lpc1 for r in time_domain_features(clips).collect()})


def test_each_fold_is_predicted_by_the_others(spark):
    """Every fold has a class of its own, which no other fold can teach."""
    rng = np.random.default_rng(2)
    rows = [(i, i % 3, f"only{i % 3}" if i % 4 == 0 else "low" if i % 2 else "high",
             [float(i % 2) + rng.normal(0, 0.05), rng.normal()]) for i in range(120)]
    table = spark.createDataFrame(rows, "id int, fold int, label string, features array<double>")
    for estimator in (DecisionTreeClassifier(seed=1), LogisticRegression()):
        found = cross_validate(table, lambda train, e=estimator: fit_estimator(e, train), 3).collect()
        assert len(found) == 120 and all(r.prediction != f"only{r.fold}" for r in found)
        assert np.mean([r.prediction == r.label for r in found if r.label == "low"]) > 0.9
    alone = cross_validate(table.where("fold = 1"), lambda train: fit_estimator(LogisticRegression(), train), 3)
    assert {r.prediction for r in alone.collect()} == {None}


def test_chosen_classifier_is_the_best_and_is_stored(spark, tmp_path, sf001):
    found = audio.instrument_model_choice(spark, sf001, path=str(tmp_path / "model")).toPandas()
    right = (found.label == found.prediction).groupby(found.classifier).sum()
    chosen = found[found.chosen].classifier.unique().tolist()
    assert chosen == [min(right.index, key=lambda c: (-right[c], c))]
    assert (tmp_path / "model" / chosen[0]).is_dir()
    confusion = spark.read.parquet(str(tmp_path / "model" / "confusion"))
    assert confusion.agg(F.sum("n")).first()[0] == len(found)


def test_hashed_vectors_keep_all_documents(spark):
    docs = spark.createDataFrame([("a",), ("b",), ("none",)], "path string")
    terms = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("b", "x")], "path string, term string")
    found = {r.path: r.features for r in hashed_frequencies(docs, terms, 1 << 20).collect()}
    assert sorted(found["a"].values) == [1, 2] and found["b"].indices[0] in found["a"].indices
    assert {v.size for v in found.values()} == {1 << 20} and found["none"].numNonzeros() == 0


def test_hashed_topics_equal_those_of_a_vocabulary(spark, sf001):
    hashed, exact = ({r.path: r.prediction for r in job(spark, sf001).collect()}
                     for job in (text.hashed_topic_classification, text.topic_classification))
    assert hashed.keys() == exact.keys()
    assert np.mean([hashed[p] == exact[p] for p in exact]) >= 0.95
