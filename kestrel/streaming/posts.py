"""Streaming post-feed jobs: sliding tag counts, trending tags, keyword
tagging with an archive, and live sentiment.

Stateful steps (deduplication, window counts) are Structured Streaming
operators bounded by an event-time watermark.  Per-post work runs inside
``foreachBatch`` with the same batch functions the offline jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import hashtags
from kestrel.operators import posts as post_ops
from kestrel.operators import sentiment as senti
from kestrel.streaming.sinks import read_batch, run_stream, versioned_sink

POST_SCHEMA = ("post_id bigint, created_at timestamp, received_at timestamp, user_name string, "
               "lang string, text string")


def read_post_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Unbounded feed of posts from files (or any source format) with a fixed schema."""
    reader = spark.readStream.format(fmt).schema(POST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def dedup_posts(stream: DataFrame, delay: str = "4 hours", event_time: str = "created_at",
                key: str = "post_id") -> DataFrame:
    """Drop repeated deliveries; state is kept until the watermark passes."""
    return stream.withWatermark(event_time, delay).dropDuplicates([key, event_time])


def _seconds(duration: str) -> int:
    value, unit = duration.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}
    return int(value) * scale[unit]


def slide_tag_counts(stream: DataFrame, slide: str = "2 seconds", delay: str = "4 hours") -> DataFrame:
    """Streaming count of tag occurrences per slide-long (tumbling) bucket.

    A sliding window of length W = n x slide is the union of n consecutive
    buckets, so the state holds one count per bucket and tag instead of one
    per window and tag: n times fewer keys.
    """
    posts = dedup_posts(stream, delay)
    tags = posts.select("created_at", F.explode(hashtags(F.col("text"))).alias("tag"))
    counts = tags.groupBy(F.window("created_at", slide), "tag").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("window.start").alias("bucket_start"), "tag", "n")


def expand_windows(buckets: DataFrame, window: str = "60 seconds", slide: str = "2 seconds",
                   together: bool = False) -> DataFrame:
    """Sliding-window counts from bucket counts: each bucket adds its count to
    the window/slide windows that contain it (window starts are multiples of
    the slide since the epoch).

    Window starts are grouped into spans one window long.  The windows of a bucket
    start in its own span or the one before, so at most two copies of a count are
    shuffled; the copies for each window are made and summed behind the shuffle.
    With ``together`` all tags of a span are in one task, and ``span`` is a column, so
    that windows can be ranked without another shuffle.
    """
    w, sl = _seconds(window) * 1_000_000, _seconds(slide) * 1_000_000
    if w % sl:
        raise ValueError("window length must be a multiple of the slide")
    at = F.unix_micros("bucket_start")
    own = at - F.pmod(at, F.lit(w))
    copies = buckets.select("tag", "n", at.alias("_at"), F.explode(F.array(own, own - w)).alias("_span"))
    first = F.greatest(F.col("_span"), F.col("_at") - w + sl)
    last = F.least(F.col("_span") + w - sl, F.col("_at"))
    # A given number of tasks, as the rows of each grow many times behind the shuffle.
    tasks = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    starts = copies.where(first <= last).repartition(tasks, "_span", *([] if together else ["tag"])).select(
        "_span", "tag", "n", F.explode(F.sequence(first, last, F.lit(sl))).alias("_start"))
    return (starts.groupBy("_span", "tag", "_start").agg(F.sum("n").cast("long").alias("n"))
            .select(F.timestamp_micros("_start").alias("window_start"),
                    F.timestamp_micros(F.col("_start") + w).alias("window_end"), "tag", "n",
                    *([F.col("_span").alias("span")] if together else [])))


def closed_buckets(stream: DataFrame, slide: str = "2 seconds", delay: str = "4 hours") -> DataFrame:
    """Final tag counts of slide-long buckets as ``at, tag, n``, beside the event time of every post.

    In append mode a bucket comes once the watermark has passed its end.  The rows
    without a tag hold the event times as they arrive, which tell where the watermark
    will be in the next batch.
    """
    counts = slide_tag_counts(stream, slide, delay).withColumnRenamed("bucket_start", "at")
    return counts.union(stream.select(
        F.col("created_at").alias("at"), F.lit(None).cast("string").alias("tag"), F.lit(0).cast("long").alias("n")))


BUCKETS_SCHEMA = "at timestamp, tag string, n bigint"


def closed_windows_handler(publish, store: str, window: str = "60 seconds", slide: str = "2 seconds",
                           delay: str = "4 hours", together: bool = False):
    """Per micro-batch of :func:`closed_buckets`: publish the counts of the windows that the watermark has closed.

    Each batch is stored below ``store`` with the buckets that are still part of an open
    window and the latest event time, so the next one needs no other, and a replayed
    one gives the same rows.
    """
    keep = versioned_sink(store)

    def watermark(rows: DataFrame) -> int | None:
        """Milliseconds since the epoch, as the stream keeps it; None before the first post."""
        return rows.where("tag IS NULL").agg(F.unix_millis(F.max("at")) - _seconds(delay) * 1000).first()[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = read_batch(spark, store, batch_id - 1, BUCKETS_SCHEMA)
        reached = watermark(before)
        published = watermark(read_batch(spark, store, batch_id - 2, BUCKETS_SCHEMA))
        # Buckets of the last batch whose windows it has all published are left behind.
        last_end = F.unix_micros("at") + _seconds(window) * 1_000_000
        needed = before if published is None else before.where(F.col("tag").isNull() | (last_end > published * 1000))
        times = F.when(F.col("tag").isNotNull(), F.col("at"))
        keep(batch.union(needed).groupBy(times.alias("_bucket"), "tag").agg(
            F.max("at").alias("at"), F.sum("n").alias("n")).select("at", "tag", "n"), batch_id)
        buckets = read_batch(spark, store, batch_id, BUCKETS_SCHEMA).where("tag IS NOT NULL").withColumnRenamed("at", "bucket_start")
        windows = expand_windows(buckets, window, slide, together)
        end = F.unix_micros("window_end")
        closed = F.lit(False) if reached is None else end <= reached * 1000
        publish(windows.where(closed if published is None else closed & (end > published * 1000)), batch_id)
    return handle


def trending(counts: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` tags per window with the window's number of distinct tags.

    Windows are bounded (one window's tags), so ranking within each window
    is a partitioned window function.  Counts with their ``span`` are already
    in the right tasks.
    """
    every = Window.partitionBy(*[c for c in ("span", "window_start") if c in counts.columns])
    w = every.orderBy(F.col("n").desc(), F.col("tag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("long")).withColumn(
        "distinct_tags", F.count(F.lit(1)).over(every).cast("long"))
    return ranked.where(F.col("rank") <= n).select(
        "window_start", "window_end", "rank", "tag", "n", "distinct_tags")


def start_tag_counts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                     slide: str = "2 seconds", delay: str = "4 hours"):
    """Run the bucket counts in update mode; every batch's updated counts are
    stored under its batch id, so the latest row per (bucket, tag) is final."""
    return run_stream(slide_tag_counts(stream, slide, delay), checkpoint, versioned_sink(out),
                      output_mode="update", available_now=available_now)


def tagging_handler(keywords: DataFrame, out: str):
    """Per micro-batch: keyword tags of the new posts, archived if any."""
    sink = versioned_sink(out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        hits = post_ops.keyword_matches(batch, keywords)
        sink(batch.join(hits, "post_id").select("post_id", "created_at", "text", "tags"), batch_id)
    return handle


def start_keyword_tagging(stream: DataFrame, keywords: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True):
    """Archive each new post that has a tracked keyword, with its tags.

    Only archived columns enter the stream: a batch handler could use any column, so
    Spark itself leaves none out of the deduplication and the joins.
    """
    posts = dedup_posts(stream.select("post_id", "created_at", "text"))
    return run_stream(posts, checkpoint, tagging_handler(keywords, out), available_now=available_now)


def sentiment_handler(lexicon: DataFrame, publish):
    """Per micro-batch: document sentiment of the new posts, polar ones published."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = senti.document_sentiment(batch, lexicon, keep_text=True)
        polar = senti.polar_only(scored).select("post_id", "text", "cls", "label", "rating")
        publish(polar, batch_id)
    return handle


def start_live_sentiment(stream: DataFrame, lexicon: DataFrame, publish, checkpoint: str,
                         available_now: bool = True):
    return run_stream(dedup_posts(stream), checkpoint, sentiment_handler(lexicon, publish),
                      available_now=available_now)


def start_closed_counts(stream: DataFrame, publish, checkpoint: str, window: str = "60 seconds",
                        slide: str = "2 seconds", delay: str = "4 hours", available_now: bool = True,
                        together: bool = False):
    """Publish the tag counts of each sliding window once, when the watermark closes it.

    Buckets of open windows are stored below the checkpoint, as they belong to its batches.
    """
    return run_stream(closed_buckets(stream, slide, delay), checkpoint,
                      closed_windows_handler(publish, f"{checkpoint}/buckets", window, slide, delay, together),
                      output_mode="append", available_now=available_now)


def trending_handler(publish, n: int = 10):
    """Per micro-batch of closed windows: rank tags within each window and publish."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        publish(trending(batch, n), batch_id)
    return handle


def start_trending_publisher(stream: DataFrame, publish, checkpoint: str, window: str = "60 seconds",
                             slide: str = "2 seconds", delay: str = "4 hours", n: int = 10,
                             available_now: bool = True):
    """Live top-n tags: windows come once the watermark has passed their end, so
    each window is ranked and published exactly once (a replayed batch republishes
    the same rows to the same batch id)."""
    return start_closed_counts(stream, trending_handler(publish, n), checkpoint, window, slide, delay, available_now,
                               together=True)
