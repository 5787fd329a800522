"""Small hand-made inputs with known answers, one case per rule."""

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from kestrel.functions.text import hashtags
from kestrel.operators import bayes, evaluation, posts, sensors, sentiment, splits, text
from kestrel.operators import images as img_ops
from kestrel.operators import signals


def _readings(spark, rows):
    schema = "id long, device_id long, rate_x double, rate_y double, rate_z double, read_date string, read_hour int, read_min int"
    return spark.createDataFrame(rows, schema)


def test_dominant_state_and_uniform_minutes(spark):
    rows = [(1, 7, 0.0, 0.0, 10.0, "d", 1, 1), (2, 7, 0.2, 0.0, 10.0, "d", 1, 1),
            (3, 7, 0.0, -0.3, 9.6, "d", 1, 1), (4, 7, 1.0, 0.0, 9.0, "d", 1, 1),
            (5, 7, 0.0, 0.0, 10.0, "d", 1, 2), (6, 7, 0.0, 0.0, 10.0, "d", 1, 2),
            (7, 7, 0.0, 0.0, float("nan"), "d", 1, 2), (8, 7, 0.0, None, 1.0, "d", 1, 2)]
    states = sensors.reading_states(_readings(spark, rows))
    dom = sensors.dominant_state(states).collect()
    assert [(r.read_min, r.out_x, r.out_y, r.out_z, r.out_count) for r in dom] == [(1, 0, 0, 10, 1)]
    allm = {r.read_min: (r.out_count, r.n_readings)
            for r in sensors.dominant_state(states, keep_uniform=True).collect()}
    assert allm == {1: (1, 4), 2: (0, 2)}


def test_disagreement_counts_equal_pair_counts(spark):
    rows = [(i, 1 + i % 2, float(i % 3), 0.0, 9.8, "d", 3, i % 4) for i in range(40)]
    states = sensors.reading_states(_readings(spark, rows))
    counts = {r.id: r.n_disagree for r in sensors.disagreement_counts(states).collect()}
    pairs = sensors.disagreeing_pairs(states).groupBy("id_a").count().collect()
    assert counts == {r.id_a: r["count"] for r in pairs}


def test_value_frequencies_keep_all_values(spark):
    df = spark.createDataFrame([(70, "d", 1), (70, "d", 1), (85, "d", 1), (102, "d", 1), (None, "d", 1)],
                               "heart_rate int, read_date string, read_hour int")
    got = {r.heart_rate: r.freq for r in sensors.value_frequencies(df, "heart_rate", ["read_date", "read_hour"]).collect()}
    assert got == {70: 2, 85: 1, 102: 1}


def test_itemset_counts_treat_baskets_as_sets(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["b", "a", "a"],)], "items array<string>")
    got = {r.label: r.freq for r in posts.itemset_counts(df).collect()}
    assert got == {"[a]": 2, "[b]": 2, "[c]": 1, "[a,b]": 2, "[a,c]": 1, "[b,c]": 1}


def test_corpus_terms_lemmas_and_stop_words(spark):
    docs = spark.createDataFrame([("p", "The cats ran to B12 café")], "path string, text string")
    words = spark.createDataFrame(
        [("stop", "the", None), ("stop", "The ", None), ("lemma", "cats", "cat"), ("lemma", "ran", "run")],
        "list_name string, word string, lemma string")
    terms = text.corpus_terms(docs, text.stop_words(words), text.lemma_table(words)).orderBy("pos")
    assert [r.term for r in terms.collect()] == ["cat", "run", "café"]


def test_idf_of_common_and_rare_terms(spark):
    tf = spark.createDataFrame([("d1", "x", 1), ("d1", "y", 1), ("d2", "x", 1)], "path string, term string, tf long")
    idf = {r.term: r.idf for r in text.fit_idf(tf, 2).collect()}
    assert idf["x"] == pytest.approx(0.0)
    assert idf["y"] == pytest.approx(math.log(1.5), abs=1e-4)


def test_multinomial_priors_and_likelihoods(spark):
    docs = spark.createDataFrame([("a", "p"), ("b", "p"), ("c", "q")], "path string, label string")
    w = spark.createDataFrame([("a", "t0", 3.0), ("b", "t0", 2.0), ("b", "t1", 1.0), ("c", "t1", 4.0)],
                              "path string, term string, weight double")
    m = {(r.label, r.term): r for r in bayes.fit_multinomial(docs, w).collect()}
    assert math.exp(m[("p", "t0")].log_prior) == pytest.approx(0.6)
    assert math.exp(m[("q", "t0")].log_prior) == pytest.approx(0.4)
    assert math.exp(m[("p", "t0")].log_likelihood) == pytest.approx(0.75)
    assert math.exp(m[("p", "t1")].log_likelihood) == pytest.approx(0.25)


def test_hashtags_are_kept_as_written(spark):
    df = spark.createDataFrame([("#A #a, x#b #A",)], "text string")
    assert df.select(hashtags(F.col("text")).alias("t")).first().t == ["#A", "#a,", "#A"]


def test_keyword_tags_use_keyword_spelling(spark):
    # Made-up post text for the test.
    p = spark.createDataFrame([(1, "#SUN #rain #rain's #sun"), (2, None), (3, "nothing")], "post_id long, text string")
    kw = spark.createDataFrame([("#Rain",), ("#sun",)], "word string")
    got = {r.post_id: r.tags for r in posts.keyword_tags(p, kw).collect()}
    assert got == {1: "sun|Rain|sun", 2: "", 3: ""}


def test_document_sentiment_takes_longest_sentence(spark):
    # Made-up post texts for the test.
    p = spark.createDataFrame([(1, "Bad. This one is good."), (2, ""), (3, None)], "post_id long, text string")
    lex = spark.createDataFrame([("good", 1.0), ("bad", -1.0)], "word string, weight double")
    got = {r.post_id: (r.cls, r.label, r.rating) for r in sentiment.document_sentiment(p, lex).collect()}
    assert got[1] == (3, "sentiment : positive", 4.0)
    assert got[2] == (None, "", 0.0) and got[3] == (None, "", 0.0)


def test_histogram_and_cost_with_two_centres(spark):
    desc = spark.createDataFrame([("i", 0, [1.0, 0.0]), ("i", 1, [0.0, 1.0]), ("i", 2, [9.0, 9.0]), ("i", 3, [0.0, 0.0])],
                                 "path string, desc_id int, vec array<double>")
    assigned = img_ops.nearest_centre(desc, [(0, [0.0, 0.0]), (1, [10.0, 10.0])])
    shares = {r.centre_id: r.share for r in img_ops.bag_of_words(assigned).collect()}
    assert shares == {0: 0.75, 1: 0.25}
    assert assigned.agg(F.sum("dist2")).first()[0] == pytest.approx(4.0)


def test_accuracy_confusion_and_report(spark):
    df = spark.createDataFrame([("p", "p"), ("p", "q"), ("q", "q"), ("q", "q")], "label string, prediction string")
    assert evaluation.accuracy(df).first().accuracy == pytest.approx(0.75)
    cm = {(r.actual, r.predicted): r.n for r in evaluation.confusion_matrix(df).collect()}
    assert cm == {("p", "p"): 1, ("p", "q"): 1, ("q", "q"): 2}
    rep = {r.label: r for r in evaluation.class_report(df).collect()}
    assert rep["q"].precision == pytest.approx(2 / 3)
    assert rep["p"].recall == pytest.approx(0.5) and rep["p"].fpr == pytest.approx(0.0)


def test_binary_auc_with_ties(spark):
    df = spark.createDataFrame([(True, 0.9), (False, 0.8), (True, 0.8), (False, 0.1)], "pos boolean, s double")
    r = evaluation.binary_auc(df, F.col("pos"), "s").first()
    assert r.roc_auc == pytest.approx(0.875)
    assert r.pr_auc == pytest.approx(0.5 * 1.0 + 0.5 * (1.0 + 2 / 3) / 2)


def test_holdout_with_cap(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "a"), (5, "b")], "row int, user string")
    out = splits.holdout_per_key(df, "user", ["row"], "row", 2, 3, max_test=2)
    assert sorted(r.row for r in out.where("side = 'test'").collect()) == [2, 4]
    assert out.count() == 5


def test_block_folds_are_consecutive_and_balanced(spark):
    df = spark.range(23).withColumnRenamed("id", "k")
    folds = {r.k: r.fold for r in splits.block_folds(df, ["k"], 5).collect()}
    seq = [folds[i] for i in range(23)]
    assert seq == sorted(seq)
    sizes = [seq.count(f) for f in range(1, 6)]
    assert max(sizes) - min(sizes) <= 1


def test_signal_features_of_one_frame(spark):
    clip = spark.createDataFrame([("c", "x", 8, [1.0, 1.0, -1.0, -1.0, 1.0, 1.0, -1.0, -1.0])],
                                 "clip_id string, label string, sample_rate int, samples array<double>")
    td = signals.time_domain_features(clip, size=8).first()
    assert td.rms == pytest.approx(1.0) and td.zero_crossings == 3 and td.lpc1 == pytest.approx(0.125)
    shape = signals.spectral_shape_features(clip, size=8).first()
    assert shape.centroid == pytest.approx(2.0) and shape.flux is None


def test_sliding_windows_of_one_tag(spark):
    from kestrel.streaming.posts import expand_windows
    b = spark.createDataFrame([Row(bucket_start=__import__("datetime").datetime(2026, 3, 1, 0, 1, 0), tag="#t", n=1)])
    w = expand_windows(b).orderBy("window_start").collect()
    assert len(w) == 30
    assert (w[0].window_start.minute, w[0].window_start.second) == (0, 2)
    assert (w[-1].window_start.minute, w[-1].window_start.second) == (1, 0)


def test_vector_text_round_trip_and_word_list(spark, tmp_path):
    from kestrel.sources.vectors import read_vectors, write_vectors
    from kestrel.sources.words import read_word_list
    df = spark.createDataFrame([(2.0, [0.25, 0.5, 1e-17])], "label double, features array<double>")
    write_vectors(df, str(tmp_path / "v"), label="label")
    back = read_vectors(spark, str(tmp_path / "v"), labeled=True).first()
    assert back.label == 2.0 and back.features == [0.25, 0.5, 1e-17]
    (tmp_path / "w.txt").write_text("the\n\nand\n")
    assert [r.word for r in read_word_list(spark, str(tmp_path / "w.txt")).collect()] == ["the", "and"]


def test_itemset_filter_lookup_and_record(spark):
    from kestrel.operators.joins import lookup, render_record
    sets = posts.itemset_counts(spark.createDataFrame([(["a", "b"],)], "items array<string>"))
    assert sorted(r.label for r in posts.filter_itemsets(sets, 1).collect()) == ["[a]", "[b]"]
    ids = spark.createDataFrame([(1,), (9,)], "id int")
    names = spark.createDataFrame([(1, "one")], "id int, name string")
    assert {r.id: r.name for r in lookup(ids, names, "id").collect()} == {1: "one", 9: None}
    rec = ids.select(render_record([F.col("id"), F.lit("x"), F.lit("t")]).alias("r")).first().r
    assert rec in ("1::x::t", "9::x::t")
