"""Results that must not depend on how a table is stored, and odd single rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.functions.media import BASE64_LINE
from kestrel.operators import media_posts, ordered, signals, splits
from kestrel.plans import streams
from kestrel.session import read_table, work_dir
from kestrel.sources.delimited import read_strict
from pyspark.sql.types import StructType


@pytest.fixture(scope="module")
def cut_up(spark, sf0001):
    """The small tables with the posts dealt over four files in no order."""
    folder = work_dir(spark, "cut-up")
    read_table(spark, sf0001, "posts").repartition(4).write.parquet(f"{folder}/posts.parquet")
    read_table(spark, sf0001, "word_lists").write.parquet(f"{folder}/word_lists.parquet")
    return folder


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("job", [streams.windowed_tag_counts, streams.keyword_tagging_stream,
                                 streams.live_sentiment_stream, streams.trending_hashtags_stream])
def test_streams_do_not_depend_on_files(spark, sf0001, cut_up, monkeypatch, job):
    want = rows(job(spark, sf0001))
    monkeypatch.setattr(streams._drain_posts, "__defaults__", (None, 300, 1))
    assert want and rows(job(spark, cut_up)) == want


def test_positions_and_folds_of_many_rows(spark):
    df = spark.range(100_000).select("id", F.xxhash64("id").alias("x"), F.lit("kept").alias("extra"))
    numbered = ordered.global_row_number(df, [F.col("x")], "i").orderBy("x").select("i").toPandas()
    assert (numbered.i.to_numpy() == np.arange(100_000)).all()
    folds = splits.stratified_folds(df.withColumn("label", F.col("id") % 2), "label", "x").groupBy("fold").count()
    assert {tuple(r) for r in folds.collect()} == {(f, 25_000) for f in range(4)}


def test_one_odd_post_costs_only_its_field(spark):
    body = ('{"data": [{"id": "1", "caption": "plain", "created_time": "", "user": {"username": "u"}},'
            ' {"id": "2", "caption": {"text": "t"}, "created_time": "60"}]}')
    out = media_posts.flatten_posts(spark.createDataFrame([(1, "x", body)], "response_id int, tag string, body string"))
    assert {(r.media_id, r.username, r.caption, r.created_time is None) for r in out.collect()} == {
        ("1", "u", None, True), ("2", None, "t", False)}


def test_short_clip_has_no_low_energy_share(spark):
    clip = spark.createDataFrame([("c", "l", [0.5] * 100)], "clip_id string, label string, samples array<double>")
    assert signals.time_domain_features(clip).first().low_energy is None


def test_every_sample_rate_has_bands(spark):
    clips = spark.range(1100).select(F.col("id").cast("string").alias("clip_id"),
                                     (F.col("id") + 8000).cast("int").alias("sample_rate"),
                                     F.concat(F.array(F.lit(1.0)), F.array_repeat(F.lit(0.0), 511)).alias("samples"))
    assert signals.band_features(clips).where("size(mfcc) = 13 and constant_q is not null").count() == 1100


def test_malformed_lines_fail_whatever_is_selected(spark):
    schema = StructType.fromDDL("name string, n bigint")
    for i, line in enumerate(("a\tx", "a", "a\t1\t2")):
        path = f"{work_dir(spark, 'lines')}-{i}"
        spark.createDataFrame([("b\t2",), (line,)], "value string").coalesce(1).write.text(path)
        with pytest.raises(Exception, match="malformed line"):
            read_strict(spark, path, schema).select("name").count()


def test_base64_line_ends_without_newline(spark):
    lines = spark.createDataFrame([("QUI=",), ("QUI\n",)], "v string")
    assert [r.v for r in lines.where(F.col("v").rlike(BASE64_LINE)).collect()] == ["QUI="]
