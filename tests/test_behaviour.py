"""Round trips, restarts, laws and properties of the jobs."""

import base64
import glob
import math
import os
import random
import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from kestrel.operators import images as img_ops
from kestrel.operators import posts as post_ops
from kestrel.operators import splits
from kestrel.plans import images, streams
from kestrel.plans import posts as post_jobs
from kestrel.sources.stages import SUCCESS_MARKER, materialize
from kestrel.streaming import posts as sp
from kestrel.streaming import sinks
from tests.conftest import data_root


def scratch() -> str:
    return tempfile.mkdtemp(prefix="kestrel-case-")


def test_stage_reuse_rebuilds_incomplete_folder(spark):
    path = os.path.join(scratch(), "stage")
    spark.range(3).write.parquet(path)
    os.remove(os.path.join(path, SUCCESS_MARKER))
    got = materialize(spark, path, lambda: spark.range(5))
    assert got.count() == 5
    assert glob.glob(os.path.join(path, "version=*", SUCCESS_MARKER))
    assert materialize(spark, path, lambda: spark.range(7)).count() == 5


def test_decoded_payloads_encode_back(spark):
    root = os.path.join(data_root(), "sf0.001")
    for r in images.decode_payloads(spark, root).collect():
        line = spark.read.parquet(f"{root}/image_feed.parquet").where(F.col("line_no") == r.line_no).first()
        assert base64.b64encode(bytes(r.content)).decode() == line.value


def test_stream_restart_equals_batch(spark):
    root = os.path.join(data_root(), "sf0.001")
    src = spark.read.parquet(f"{root}/posts.parquet")
    feed, base = scratch(), scratch()
    first = src.where(F.col("received_at") < "2026-03-16")
    rest = src.where(F.col("received_at") >= "2026-03-16")
    first.write.mode("append").parquet(feed)
    stream = sp.read_post_stream(spark, feed)
    sp.start_tag_counts(stream, f"{base}/out", f"{base}/ck")
    sp.start_tag_counts(stream, f"{base}/out", f"{base}/ck")
    rest.write.mode("append").parquet(feed)
    sp.start_tag_counts(sp.read_post_stream(spark, feed), f"{base}/out", f"{base}/ck")
    # A replayed batch id that was already committed is skipped.
    last = sinks.complete_batches(spark, f"{base}/out")[-1]
    sinks.versioned_sink(f"{base}/out")(spark.range(3), int(last.rsplit("=", 1)[1]))
    got = streams.windowed_counts_final(spark, f"{base}/out")
    once = post_ops.distinct_posts(src)
    tags = once.select("created_at", F.explode(post_ops.hashtags(F.col("text"))).alias("tag"))
    want = tags.groupBy(F.window("created_at", "60 seconds", "2 seconds"), "tag").count().select(
        F.col("window.start").alias("window_start"), "tag", F.col("count").alias("n"))
    assert sorted(got.select("window_start", "tag", "n").collect()) == sorted(want.collect())


def test_split_is_disjoint_complete_and_partition_free(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("k"))
    a = {r.k: r.side for r in splits.train_test_split(df, "k").collect()}
    b = {r.k: r.side for r in splits.train_test_split(df.repartition(7), "k").collect()}
    assert a == b and len(a) == 500 and set(a.values()) == {"train", "test"}


def test_histograms_sum_to_one(spark):
    root = os.path.join(data_root(), "sf0.001")
    bags = images.bag_of_visual_words(spark, root)
    for r in bags.groupBy("path").agg(F.sum("share").alias("s")).collect():
        assert r.s == pytest.approx(1.0)


def test_inverted_file_search_is_close_to_exact(spark):
    root = os.path.join(data_root(), "sf0.001")
    exact = {(r.path, r.desc_id): (r.centre_id, r.dist2) for r in images.nearest_centre(spark, root).collect()}
    approx = {(r.path, r.desc_id): (r.centre_id, r.dist2) for r in images.approx_visual_words(spark, root).collect()}
    assert exact.keys() == approx.keys()
    agree = sum(exact[k][0] == approx[k][0] for k in exact) / len(exact)
    assert agree >= 0.95
    assert all(approx[k][1] <= 1.1 * exact[k][1] + 1e-9 for k in exact)


def test_codebook_beats_fixed_codebook(spark):
    root = os.path.join(data_root(), "sf0.001")
    imgs = images.images(spark, root)
    train = img_ops.patch_vectors(imgs.where("split = 'train'"))
    fixed = images.fixed_codebook(spark, img_ops.patch_vectors(imgs), imgs)
    learned = img_ops.collect_codebook(images.visual_codebook(spark, root))
    def cost(cb):
        return img_ops.nearest_centre(train, cb).agg(F.sum("dist2")).first()[0]

    assert cost(learned) <= cost(fixed)


def test_closed_windows_are_published_once(spark):
    import datetime as dt
    feed, base = scratch(), scratch()
    t0 = dt.datetime(2026, 3, 1, 0, 1, 1)
    # Made-up posts: three early posts, then one an hour later to close their windows.
    rows = [(1, t0, t0, "u", None, "#a #b"), (2, t0, t0, "u", None, "#a"),
            (2, t0, t0, "u", None, "#a"), (3, t0 + dt.timedelta(hours=1), t0, "u", None, "#c")]
    spark.createDataFrame(rows, sp.POST_SCHEMA).write.parquet(feed + "/1")
    stream = sp.read_post_stream(spark, feed + "/*")
    sp.start_trending_publisher(stream, sinks.versioned_sink(f"{base}/pub"), f"{base}/ck", delay="1 minute")
    spark.createDataFrame([(4, t0 + dt.timedelta(hours=2), t0, "u", None, "#d")], sp.POST_SCHEMA) \
        .write.parquet(feed + "/2")
    sp.start_trending_publisher(sp.read_post_stream(spark, feed + "/*"), sinks.versioned_sink(f"{base}/pub"),
                                f"{base}/ck", delay="1 minute")
    pub = sinks.read_versioned(spark, f"{base}/pub", "window_start timestamp, window_end timestamp, "
                               "rank bigint, tag string, n bigint, distinct_tags bigint")
    early = pub.where(F.col("window_start") < t0 + dt.timedelta(minutes=5))
    assert early.select("window_start").distinct().count() == 30
    per = early.groupBy("window_start").agg(F.collect_list(F.struct("rank", "tag", "n")).alias("r")).collect()
    for r in per:
        assert sorted(r.r) == [(1, "#a", 2), (2, "#b", 1)]
    assert early.select("window_start", "rank").distinct().count() == early.count()


def test_pairs_of_a_crowded_minute_are_spread_over_tasks(spark):
    from kestrel.operators import sensors as ops
    rows = spark.range(1500).selectExpr("id", "1L AS device_id", "'2026-03-01' AS read_date", "1 AS read_hour",
                                        "2 AS read_min", "id % 3 AS x", "0L AS y", "0L AS z")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = ops.disagreeing_pairs(rows).groupBy(F.spark_partition_id().alias("task")).agg(
            F.count("*").alias("n"), F.count_if(F.col("x_a") == F.col("x_b")).alias("wrong")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r.n for r in found) == 1500 * 1000 and not any(r.wrong for r in found)
    assert max(r.n for r in found) < 1500 * 1000


def test_open_windows_are_completed_by_later_batches(spark):
    """Made-up posts of one minute whose windows close over several runs; the state holds a
    count per bucket and tag, not one per window and tag."""
    import datetime as dt
    feed, base = scratch(), scratch()
    t0 = dt.datetime(2026, 3, 1, 0, 1, 1)
    texts = [" ".join(f"#t{i}" for i in range(40)), "#t0", "#t0 #t0", "#end"]
    for i, (text, second) in enumerate(zip(texts, (0, 20, 50, 3600))):
        at = t0 + dt.timedelta(seconds=second)
        spark.createDataFrame([(i, at, at, "u", None, text)], sp.POST_SCHEMA).write.parquet(f"{feed}/{i}")
        query = sp.start_closed_counts(sp.read_post_stream(spark, feed + "/*"), sinks.versioned_sink(f"{base}/pub"),
                                       f"{base}/ck", delay="10 seconds")
        assert all(s.numRowsTotal < 120 for p in query.recentProgress for s in p.stateOperators)
    rows = sinks.read_versioned(spark, f"{base}/pub", "window_start timestamp, window_end timestamp, tag string, n bigint").collect()
    found = {(r.window_start, r.tag): r.n for r in rows}
    assert len(found) == len(rows)
    want = {}
    for text, second in zip(texts[:3], (0, 20, 50)):
        for k in range(30):
            start = t0 + dt.timedelta(seconds=second - 1 - 2 * k)
            for tag in text.split():
                want[start, tag] = want.get((start, tag), 0) + 1
    assert found == want


def test_word_lists_too_large_to_broadcast_give_the_same_rows(spark):
    root = os.path.join(data_root(), "sf0.001")
    jobs = [post_jobs.sentence_sentiment, post_jobs.document_sentiment, post_jobs.keyword_tags, post_jobs.keyword_sentiment]
    small = [sorted(map(str, job(spark, root).collect())) for job in jobs]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert [sorted(map(str, job(spark, root).collect())) for job in jobs] == small
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_gradient_descriptors_equal_a_walk_over_the_pixels(spark):
    rng = random.Random(8)
    shapes = [(16, 8), (8, 24), (19, 17)]
    pictures = [[[rng.randrange(256) for _ in range(w)] for _ in range(h)] for h, w in shapes]
    rows = [(str(i), w, h, [v for line in p for v in line]) for i, (p, (h, w)) in enumerate(zip(pictures, shapes))]
    table = spark.createDataFrame(rows, "path string, width int, height int, pixels array<int>")
    found = {(r.path, r.desc_id): r.vec for r in img_ops.gradient_descriptors(table).collect()}
    want = {}
    for name, (p, (h, w)) in enumerate(zip(pictures, shapes)):
        for cell in range((h // 8) * (w // 8)):
            top, left, bins = cell // (w // 8) * 8, cell % (w // 8) * 8, [0.0] * 8
            for y in range(top, top + 8):
                for x in range(left, left + 8):
                    dx = p[y][min(x + 1, w - 1)] - p[y][max(x - 1, 0)]
                    dy = p[min(y + 1, h - 1)][x] - p[max(y - 1, 0)][x]
                    bins[min(int(math.atan2(dy, dx) % math.pi / (math.pi / 8)), 7)] += math.hypot(dx, dy)
            want[str(name), cell] = pytest.approx([b / math.hypot(*bins) for b in bins])
    assert found == want


@settings(max_examples=4, deadline=None)
@given(st.integers(1, 9), st.integers(2, 6))
def test_folds_and_holdout_do_not_depend_on_partitioning(spark, parts, k):
    df = spark.range(37).select(F.col("id").alias("row"), (F.col("id") % 5).cast("string").alias("user"))
    base = {r.row: r.fold for r in splits.block_folds(df, ["user", "row"], k).collect()}
    moved = {r.row: r.fold for r in splits.block_folds(df.repartition(parts), ["user", "row"], k).collect()}
    assert base == moved
    h1 = {r.row: r.side for r in splits.holdout_per_key(df, "user", ["row"], "row").collect()}
    h2 = {r.row: r.side for r in splits.holdout_per_key(df.repartition(parts), "user", ["row"], "row").collect()}
    assert h1 == h2 and sum(v == "test" for v in h1.values()) == 10


def test_long_form_bayes_equals_spark_ml(spark):
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.linalg import Vectors

    from kestrel.plans import text
    root = os.path.join(data_root(), "sf0.01")
    docs = text.documents(spark, root).toPandas()
    w = text.weighted(spark, root).toPandas()
    train = docs[docs.label.notna()]
    vocab = sorted(set(w[w.path.isin(train.path)].term))
    index = {t: i for i, t in enumerate(vocab)}
    labels = sorted(train.label.unique())

    def vector(path):
        rows = w[(w.path == path) & w.term.isin(index)]
        pairs = sorted((index[t], float(v)) for t, v in zip(rows.term, rows.weight))
        return Vectors.sparse(len(vocab), pairs)

    train_df = spark.createDataFrame([(float(labels.index(l)), vector(p)) for p, l in zip(train.path, train.label)],
                                     ["label", "features"])
    model = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train_df)
    tests = docs[docs.role == "test"]
    test_df = spark.createDataFrame([(p, vector(p)) for p in tests.path], ["path", "features"])
    ml = {r.path: labels[int(r.prediction)] for r in model.transform(test_df).collect()}
    ours = {r.path: r.prediction for r in text.topic_classification(spark, root).collect()}
    assert ours == ml


def test_itemset_counts_equal_fpgrowth(spark):
    import math as _math

    from pyspark.ml.fpm import FPGrowth

    root = os.path.join(data_root(), "sf0.001")
    once = post_ops.distinct_posts(spark.read.parquet(f"{root}/posts.parquet"))
    baskets = post_ops.hashtag_baskets(once).select(F.array_distinct("items").alias("items"))
    n, support = baskets.count(), 0.02
    fp = FPGrowth(itemsCol="items", minSupport=support, minConfidence=1.0).fit(baskets)
    want = {tuple(sorted(r.items)): r.freq for r in fp.freqItemsets.collect() if len(r.items) <= 2}
    floor = _math.ceil(support * n)
    got = {tuple(r.items): r.freq for r in post_jobs.hashtag_itemsets(spark, root).collect() if r.freq >= floor}
    assert got == want and want


def test_long_form_tfidf_equals_spark_ml(spark):
    from pyspark.ml.feature import IDF, CountVectorizer

    from kestrel.plans import text
    root = os.path.join(data_root(), "sf0.01")
    docs = text.documents(spark, root)
    terms = text.terms(spark, root, docs).groupBy("path").agg(F.collect_list("term").alias("t"))
    bags = docs.select("path", "label").join(terms, "path", "left").select(
        "path", "label", F.coalesce("t", F.array().cast("array<string>")).alias("t"))
    train = bags.where(F.col("label").isNotNull())
    cv = CountVectorizer(inputCol="t", outputCol="tf", minDF=1.0).fit(train)
    idf = IDF(inputCol="tf", outputCol="w").fit(cv.transform(train))
    vocab = cv.vocabulary
    ml = {}
    for r in idf.transform(cv.transform(bags)).select("path", "w").collect():
        for i, v in zip(r.w.indices, r.w.values):
            ml[(r.path, vocab[i])] = v
    ours = {(r.path, r.term): r.weight for r in text.tfidf(spark, root).collect()}
    assert ours.keys() == ml.keys()
    for k, v in ours.items():
        assert v == pytest.approx(ml[k], abs=1e-9)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 3), st.sampled_from([0.0, 0.4, 0.6, 1.0, float("nan")]),
                          st.sampled_from([9.4, 9.6, 10.0, None])), min_size=1, max_size=40),
       st.integers(1, 7))
def test_sensor_summaries_do_not_depend_on_partitioning(spark, rows, parts):
    from kestrel.operators import sensors
    # Made-up readings: device, minute, x and z axes.
    data = [(i, d, x, 0.0, z, "2026-03-01", 1, m) for i, (d, m, x, z) in enumerate(rows)]
    schema = ("id long, device_id long, rate_x double, rate_y double, rate_z double, "
              "read_date string, read_hour int, read_min int")
    df = spark.createDataFrame(data, schema)
    for fn in (lambda s: sensors.dominant_state(s, keep_uniform=True), sensors.disagreement_counts):
        a = sorted(fn(sensors.reading_states(df)).collect())
        b = sorted(fn(sensors.reading_states(df.repartition(parts))).collect())
        assert a == b


def test_late_rows_within_and_beyond_the_watermark(spark):
    import datetime as dt
    feed, base = scratch(), scratch()
    t0 = dt.datetime(2026, 3, 1, 0, 1, 1)
    late_ok = t0 + dt.timedelta(hours=2, seconds=-30)
    # Made-up posts arriving in three files: on time, far ahead, then late.
    batches = [[(1, t0, t0, "u", None, "#a")],
               [(2, t0 + dt.timedelta(hours=2), t0, "u", None, "#b")],
               [(3, t0, t0, "u", None, "#late"), (4, late_ok, t0, "u", None, "#ok")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, sp.POST_SCHEMA).write.parquet(f"{feed}/{i}")
        sp.start_tag_counts(sp.read_post_stream(spark, feed + "/*"), f"{base}/out", f"{base}/ck",
                            delay="1 minute")
    counts = {r.tag: r.n for r in streams.windowed_counts_final(spark, f"{base}/out").collect()}
    assert "#late" not in counts
    assert counts.get("#ok", 0) >= 1 and counts.get("#a", 0) >= 1 and counts.get("#b", 0) >= 1
