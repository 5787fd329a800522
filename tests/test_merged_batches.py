"""Merging of stored micro-batches: readers see every row once at any time."""

from datetime import datetime, timedelta

from kestrel.session import work_dir
from kestrel.streaming import posts as sp
from kestrel.streaming import sinks

SCHEMA = "id bigint"


def stored(spark, path):
    return sorted(tuple(r) for r in sinks.read_versioned(spark, path, SCHEMA).collect())


def archive(spark, path, ids):
    sink = sinks.versioned_sink(path)
    for i in ids:
        sink(spark.range(i * 10, i * 10 + 10, numPartitions=4), i)


def test_merge_keeps_each_row_once_and_leaves_fewer_files(spark):
    path = work_dir(spark, "merge_test")
    assert stored(spark, path) == []
    sinks.merge_batches(spark, path, SCHEMA)
    archive(spark, path, range(3))
    before = sinks.read_versioned(spark, path, SCHEMA)
    files = len(before.inputFiles())
    sinks.merge_batches(spark, path, SCHEMA)
    want = [(i, i // 10) for i in range(30)]
    # A reader that began before the merge goes on with the old files.
    assert sorted(tuple(r) for r in before.collect()) == want == stored(spark, path)
    assert len(sinks.read_versioned(spark, path, SCHEMA).inputFiles()) == 1 < files
    archive(spark, path, range(5))  # the first three are deliveries of merged batches
    assert stored(spark, path) == [(i, i // 10) for i in range(50)]
    sinks.merge_batches(spark, path, SCHEMA)
    assert stored(spark, path) == [(i, i // 10) for i in range(50)]


def test_merge_that_broke_off_is_not_read_and_can_run_again(spark):
    path = work_dir(spark, "merge_test")
    archive(spark, path, range(3))
    cut_off = f"{path}/merged/batches=0-2/attempt=0"
    spark.range(5).withColumn("batch_id", sinks.F.lit(0)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(cut_off)
    want = [(i, i // 10) for i in range(30)]
    assert stored(spark, path) == want
    sinks.merge_batches(spark, path, SCHEMA)
    assert stored(spark, path) == want
    assert len(sinks.read_versioned(spark, path, SCHEMA).inputFiles()) == 1


def test_superseded_folders_can_go(spark):
    path = work_dir(spark, "merge_test")
    archive(spark, path, range(2))
    sinks.merge_batches(spark, path, SCHEMA)
    archive(spark, path, range(2, 6))
    assert sinks.superseded(spark, path) == [f"{path}/batch=0", f"{path}/batch=1"]
    sinks.merge_batches(spark, path, SCHEMA)
    old = sinks.superseded(spark, path)
    assert len(old) == 7 and f"{path}/merged/batches=0-1" in old
    for folder in old:  # all made by this test
        fs, hpath = sinks.filesystem(spark, folder)
        fs.delete(hpath, True)
    archive(spark, path, range(6))
    assert stored(spark, path) == [(i, i // 10) for i in range(60)]


def test_state_has_few_partitions_and_the_handler_the_usual_ones(spark, tmp_path):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    seen = []
    spark.range(100).write.parquet(f"{tmp_path}/in/a")
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    try:
        stream = spark.readStream.schema("id long").parquet(f"{tmp_path}/in/*").groupBy("id").count()
        query = sinks.run_stream(stream, f"{tmp_path}/checkpoint", lambda batch, _: seen.append(
            (batch.count(), batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))), output_mode="update")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert seen == [(100, "500")]
    state = query.recentProgress[0].stateOperators[0]
    assert state.numShufflePartitions == 2 * spark.sparkContext.defaultParallelism


def test_tagging_stream_carries_only_archived_columns(spark, tmp_path):
    at = datetime(2020, 1, 1)
    later = at + timedelta(seconds=1)
    # Posts made up for this test: a repeated delivery, an id used twice, and rows without id, time or text.
    slices = [[(1, at, "a #x"), (1, at, "a #x"), (2, at, "#X y"), (2, later, "none"), (None, at, "#x"), (3, at, None)],
              [(1, at, "a #x"), (4, None, "y #x #x"), (5, at, "")]]
    keywords = spark.createDataFrame([("#x",), ("y",)], "word string")
    for i, rows in enumerate(slices):
        spark.createDataFrame([(k, t, t, "u", "en", text) for k, t, text in rows], sp.POST_SCHEMA).coalesce(1) \
            .write.parquet(f"{tmp_path}/in/{i}")
    stream = sp.read_post_stream(spark, f"{tmp_path}/in/*", max_files_per_trigger=1)
    query = sp.start_keyword_tagging(stream, keywords, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    stored = sinks.read_versioned(spark, f"{tmp_path}/out", "post_id long, created_at timestamp, text string, tags string")
    assert sorted((r.post_id, r.created_at or at, r.text, r.tags) for r in stored.collect()) == [
        (1, at, "a #x", "x"), (2, at, "#X y", "x|y"), (2, later, "none", "x|y"), (4, at, "y #x #x", "y|x|x")]
    plan = query._jsq.explainInternal(False)
    assert "text" in plan and "user_name" not in plan and "received_at" not in plan
