"""Quality scores against texts that never took part in the fit."""

import numpy as np
import pytest

from kestrel.llm import quality_model

WORDS = "the river of stone and light runs under old trees while people walk home in rain".split()


def made_up(rng: np.random.Generator, good: bool) -> str:
    """Invented prose, or the same words as shouted or symbol-ridden junk."""
    words = [WORDS[i] for i in rng.integers(len(WORDS), size=int(rng.integers(15, 120)))]
    if good:
        return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))
    return " ".join(w.upper() + "!!" for w in words) if rng.random() < 0.5 else " | ".join(words)


@pytest.fixture(scope="module")
def fitted():
    rng = np.random.default_rng(5)
    trusted = [made_up(rng, True) for _ in range(400)]
    mixed = [made_up(rng, rng.random() < 0.7) for _ in range(1000)]
    return quality_model.train(*(np.array([quality_model.describe(t) for t in texts]) for texts in (trusted, mixed)))


def test_share_of_good_texts_is_found(fitted):
    assert fitted.prior == pytest.approx(0.7, abs=0.07)


def test_unseen_texts_are_told_apart(fitted):
    rng = np.random.default_rng(6)
    for good in (True, False):
        scores = fitted.score(np.array([quality_model.describe(made_up(rng, good)) for _ in range(300)]))
        assert np.mean((scores >= 0.7) == good) > 0.95


def test_risk_on_bad_texts_is_not_fitted_below_zero():
    """Without bad texts among the unlabelled there is nothing to tell apart."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 5))
    layers = quality_model._train(x[:200], x[200:], 0.95)
    assert np.mean(quality_model._chance(quality_model._forward(layers, x[200:])[1]) >= 0.5) > 0.9


def test_odd_rows_get_scores(spark):
    rng = np.random.default_rng(8)
    rows = [(i, made_up(rng, i % 4 > 0)) for i in range(200)]
    rows += [(200, None), (201, ""), (202, "x"), (None, "the river runs"), (3, rows[3][1]), (203, "a b\n" * 700_000)]
    docs = spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, text string, score double")
    trusted = spark.createDataFrame([(i,) for i in range(200) if i % 4 and i % 2] + [(None,), (3,), (999,)], "id long")
    model = quality_model.fit(docs, trusted)
    scored = quality_model.score_quality(docs, model).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert len({r.score for r in scored if r.doc_id == 3}) == 1
    assert len({r.score for r in scored if r.doc_id in (200, 201)}) == 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    assert quality_model.fit(docs, spark.createDataFrame([], "id long")) is None
    assert [r.score for r in quality_model.score_quality(docs, None).collect()] == [0.5]
    assert quality_model.score_quality(docs.limit(0), None).count() == 0
