"""Stream jobs over the post feed and the camera feed.

Each job reads its table as a file stream, runs a checkpointed query until
the available input is drained, and returns the stored result read back as
a DataFrame.  Re-running a job with the same checkpoint and output folders
continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.operators import images as img_ops
from kestrel.operators import posts as post_ops
from kestrel.operators import sentiment as senti
from kestrel.plans import images as image_jobs
from kestrel.plans import text as text_jobs
from kestrel.session import read_table, work_dir
from kestrel.streaming import feed, sinks
from kestrel.streaming import posts as sp


# Posts in one slice of a stored feed, and so in one micro-batch.
SLICE_ROWS = 20_000_000

ARCHIVE_SCHEMA = "post_id bigint, created_at timestamp, text string, tags string"
PUBLISHED_SCHEMA = "post_id bigint, text string, cls int, label string, rating double"


def table_stream_path(root: str, name: str) -> str:
    """A glob naming one table file; file-stream sources list folders, and a
    glob lets one file be the whole feed."""
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def _drain_posts(spark: SparkSession, root: str, start: Callable[[DataFrame], StreamingQuery],
                 closing_delay: str | None = None, slice_rows: int = SLICE_ROWS, least_slices: int = 1) -> None:
    """Run a checkpointed query over the stored posts in order of arrival.

    However the table is cut into files, the query gets it in slices of arrival
    time, one micro-batch each, so no post is later than it was in the feed.
    ``start`` is called for each slice with the same stream and goes on from its
    checkpoint.  With ``closing_delay``, an empty post after the last one moves
    the watermark past all windows, as the next hours of a live feed would.  The
    job fails if a post is dropped as late all the same.
    """
    posts = read_table(spark, root, "posts").select(*spark.createDataFrame([], sp.POST_SCHEMA).columns)
    arrived = F.coalesce(F.unix_micros("received_at"), F.lit(0))
    slices = max(least_slices, -(-posts.count() // slice_rows))
    cuts = posts.select(arrived.alias("at")).approxQuantile("at", [i / slices for i in range(1, slices)], 0.001) \
        if slices > 1 else []
    folder = work_dir(spark, "post_feed")

    def feed_on(rows: DataFrame, name: str) -> None:
        rows.write.mode("errorifexists").parquet(f"{folder}/{name}")
        query = start(sp.read_post_stream(spark, f"{folder}/*"))
        late = sum(s.numRowsDroppedByWatermark for p in query.recentProgress for s in p.stateOperators)
        if late:
            raise RuntimeError(f"{late} posts arrived later than the watermark allows")

    edges = [None, *sorted(set(cuts)), None]
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        rows = posts if low is None else posts.where(arrived > low)
        feed_on(rows if high is None else rows.where(arrived <= high), f"slice-{i:06d}")
    if closing_delay:
        last = posts.agg(F.max("created_at").alias("t")).where("t is not null").select(
            F.lit(-1).cast("long").alias("post_id"),
            (F.col("t") + F.expr(f"INTERVAL {closing_delay}") + F.expr("INTERVAL 1 DAY")).alias("created_at"))
        feed_on(last.select("post_id", "created_at", F.col("created_at").alias("received_at"),
                            *[F.lit(None).cast("string").alias(c) for c in ("user_name", "lang", "text")]), "end")


def windowed_counts_final(spark: SparkSession, out: str, window: str = "60 seconds",
                          slide: str = "2 seconds") -> DataFrame:
    """Sliding-window counts from the latest stored bucket counts."""
    stored = sinks.read_versioned(spark, out, "bucket_start timestamp, tag string, n bigint")
    buckets = sinks.latest_per_key(stored, ["bucket_start", "tag"])
    return sp.expand_windows(buckets, window, slide)


def windowed_tag_counts(spark: SparkSession, root: str, window: str = "60 seconds",
                        slide: str = "2 seconds", delay: str = "4 hours") -> DataFrame:
    """Sliding-window hashtag counts over the post stream (final state)."""
    base = work_dir(spark, "tag_counts")
    _drain_posts(spark, root, lambda posts: sp.start_tag_counts(
        posts, f"{base}/out", f"{base}/checkpoint", slide=slide, delay=delay))
    return windowed_counts_final(spark, f"{base}/out", window, slide)


def stream_tag_counts_closed(spark: SparkSession, root: str, delay: str = "4 hours") -> DataFrame:
    """Sliding-window hashtag counts, published once per window after the
    watermark has closed it; windows open at the end of the feed are left out."""
    base = work_dir(spark, "closed_counts")
    publish = sinks.versioned_sink(f"{base}/published")
    _drain_posts(spark, root, lambda posts: sp.start_closed_counts(posts, publish, f"{base}/checkpoint", delay=delay))
    return sinks.read_versioned(spark, f"{base}/published", COUNTS_SCHEMA).drop(sinks.BATCH_COL)


COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, tag string, n bigint"
TRENDING_SCHEMA = ("window_start timestamp, window_end timestamp, rank bigint, tag string, n bigint, "
                   "distinct_tags bigint")


def trending_closed_windows(spark: SparkSession, root: str, n: int = 10, delay: str = "4 hours") -> DataFrame:
    """Top ten hashtags of each sliding window, published once when the
    watermark closes the window; windows still open when the feed ends are
    not published."""
    return _published_trends(spark, root, n, delay, to_the_end=False)


def trending_hashtags_stream(spark: SparkSession, root: str, n: int = 10, delay: str = "4 hours") -> DataFrame:
    """Top ten hashtags of each sliding one-minute window, published once when
    the watermark closes it, to the last window of the feed."""
    return _published_trends(spark, root, n, delay, to_the_end=True)


def _published_trends(spark: SparkSession, root: str, n: int, delay: str, to_the_end: bool) -> DataFrame:
    base = work_dir(spark, "trending")
    publish = sinks.versioned_sink(f"{base}/published")
    _drain_posts(spark, root, lambda posts: sp.start_trending_publisher(
        posts, publish, f"{base}/checkpoint", delay=delay, n=n), delay if to_the_end else None)
    return sinks.read_versioned(spark, f"{base}/published", TRENDING_SCHEMA).drop(sinks.BATCH_COL)


def keyword_tagging_stream(spark: SparkSession, root: str) -> DataFrame:
    """Tagged posts archived once each; the archive read back."""
    base = work_dir(spark, "keyword_archive")
    keywords = post_ops.word_list(read_table(spark, root, "word_lists"), "keyword")
    _drain_posts(spark, root, lambda posts: sp.start_keyword_tagging(
        posts, keywords, f"{base}/archive", f"{base}/checkpoint"))
    return sinks.read_versioned(spark, f"{base}/archive", ARCHIVE_SCHEMA).drop(sinks.BATCH_COL)


def merged_post_archive(spark: SparkSession, root: str, slices: int = 4) -> DataFrame:
    """The archive of tagged posts, its small files merged while the feed goes on.

    The feed comes in at least ``slices`` parts, with a merge after each, and
    the stream continues from its checkpoint.  Each tagged post is archived once.
    """
    base = work_dir(spark, "merged_archive")
    keywords = post_ops.word_list(read_table(spark, root, "word_lists"), "keyword")

    def tag_and_merge(posts: DataFrame) -> StreamingQuery:
        query = sp.start_keyword_tagging(posts, keywords, f"{base}/archive", f"{base}/checkpoint")
        sinks.merge_batches(spark, f"{base}/archive", ARCHIVE_SCHEMA)
        return query

    _drain_posts(spark, root, tag_and_merge, least_slices=slices)
    return sinks.read_versioned(spark, f"{base}/archive", ARCHIVE_SCHEMA).drop(sinks.BATCH_COL)


def archived_post_topics(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Topic of every post in the keyword-tagging archive, tags read as part of the text.

    The topic model and its IDF are loaded from ``model_path``; without it a model
    is fitted on the labelled files and stored first.
    """
    archive = keyword_tagging_stream(spark, root)
    if model_path is None:
        model_path = work_dir(spark, "topic_model")
        _, _, idf, model = text_jobs.fit_topic_model(spark, root)
        text_jobs.save_topic_model(model, idf, model_path)
    model, idf = text_jobs.load_topic_model(spark, model_path)
    docs = archive.select(F.col("post_id").alias("doc_id"), F.col("post_id").alias("path"),
                          F.concat("text", F.lit("::"), "tags").alias("text"))
    tf = text_jobs.count_terms(spark, root, docs)
    topics = text_jobs.predict_topics(model, idf, docs, tf).select(F.col("doc_id").alias("post_id"), "prediction")
    return archive.join(topics, "post_id").select("post_id", "text", "tags", "prediction")


def live_sentiment_stream(spark: SparkSession, root: str) -> DataFrame:
    """Polar posts published per micro-batch; everything published, read back."""
    base = work_dir(spark, "live_sentiment")
    lexicon = senti.lexicon_table(read_table(spark, root, "word_lists"))
    publish = sinks.versioned_sink(f"{base}/published")
    _drain_posts(spark, root, lambda posts: sp.start_live_sentiment(
        posts, lexicon, publish, f"{base}/checkpoint"))
    return sinks.read_versioned(spark, f"{base}/published", PUBLISHED_SCHEMA).drop(sinks.BATCH_COL)


def _feed_stream(spark: SparkSession, root: str) -> DataFrame:
    return feed.read_line_stream(spark, table_stream_path(root, "image_feed"), maxFilesPerTrigger=1)


def stream_decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Feed lines decoded as they arrive; the file sink read back."""
    base = work_dir(spark, "decoded_feed")
    feed.start_decode(_feed_stream(spark, root), f"{base}/out", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/out").select("line_no", "received_at", "content")


def stream_image_labels(spark: SparkSession, root: str) -> DataFrame:
    """Category of each decodable feed image, from a stored codebook and model.

    The model is fitted on the training images of ``media_files``, stored,
    and loaded once before the stream starts.
    """
    base = work_dir(spark, "feed_labels")
    imgs, assigned, centres = image_jobs.nearest(spark, root)
    model, _ = image_jobs.fit_image_bayes(img_ops.bag_of_words(assigned), imgs, len(centres), spark)
    model.write.mode("errorifexists").parquet(f"{base}/model")
    img_ops.centres_frame(spark, centres).write.mode("errorifexists").parquet(f"{base}/codebook")
    stored_model = spark.read.parquet(f"{base}/model").checkpoint()
    stored_centres = img_ops.collect_codebook(spark.read.parquet(f"{base}/codebook"))
    feed.start_image_labels(_feed_stream(spark, root), stored_centres, stored_model,
                            f"{base}/out", f"{base}/checkpoint")
    return sinks.read_versioned(spark, f"{base}/out", "line_no bigint, prediction string").drop(sinks.BATCH_COL)


# DuckDB reference SQL: a post at time t lies in the 30 windows whose start
# (a multiple of 2 s) is in (t - 60 s, t].
WINDOWED_TAG_COUNTS_SQL = """
WITH posts_once AS (SELECT DISTINCT ON (post_id) * FROM posts),
tags AS (SELECT created_at, unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag
         FROM posts_once WHERE text IS NOT NULL),
w AS (SELECT tag, make_timestamp((epoch_us(created_at) // 2000000) * 2000000 - k * 2000000) AS window_start
      FROM tags, range(30) r(k))
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, tag, count(*) AS n
FROM w GROUP BY ALL
"""

TRENDING_HASHTAGS_STREAM_SQL = f"""
WITH c AS ({WINDOWED_TAG_COUNTS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS rank,
             count(*) OVER (PARTITION BY window_start) AS distinct_tags FROM c)
SELECT window_start, window_end, CAST(rank AS BIGINT) AS rank, tag, n, CAST(distinct_tags AS BIGINT) AS distinct_tags
FROM r WHERE rank <= 10
"""

KEYWORD_TAGGING_STREAM_SQL = """
WITH posts_once AS (SELECT DISTINCT ON (post_id) * FROM posts),
pieces AS (
  SELECT post_id, generate_subscripts(p, 1) AS pos, unnest(p) AS piece
  FROM (SELECT post_id, string_split(text, ' ') AS p FROM posts_once WHERE text IS NOT NULL)),
kw AS (SELECT DISTINCT word FROM word_lists WHERE list_name = 'keyword'),
hits AS (
  SELECT p.post_id, string_agg(replace(kw.word, '#', ''), '|' ORDER BY p.pos, kw.word) AS tags
  FROM pieces p JOIN kw ON lower(p.piece) = lower(kw.word) GROUP BY p.post_id)
SELECT o.post_id, o.created_at, o.text, h.tags FROM posts_once o JOIN hits h USING (post_id)
"""

# Closed windows only: those ending at or before the watermark, which trails
# the latest event time of the feed by the delay.
TRENDING_CLOSED_WINDOWS_SQL = f"""
WITH t AS ({TRENDING_HASHTAGS_STREAM_SQL}),
wm AS (SELECT max(created_at) - INTERVAL 4 HOUR AS w FROM posts)
SELECT t.* FROM t, wm WHERE t.window_end <= wm.w
"""

STREAM_TAG_COUNTS_CLOSED_SQL = f"""
WITH c AS ({WINDOWED_TAG_COUNTS_SQL}),
wm AS (SELECT max(created_at) - INTERVAL 4 HOUR AS w FROM posts)
SELECT c.* FROM c, wm WHERE c.window_end <= wm.w
"""
