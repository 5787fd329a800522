"""Streaming camera feed: decode base64 lines and label images as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import bayes
from kestrel.operators import images as img_ops
from kestrel.functions.media import BASE64_LINE, pgm_info, pgm_pixels
from kestrel.streaming.sinks import run_stream, versioned_sink

FEED_SCHEMA = "line_no bigint, received_at timestamp, value string"


def read_line_stream(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Unbounded feed lines.  ``fmt="socket"`` or ``"text"`` read raw lines."""
    reader = spark.readStream.format(fmt)
    if fmt not in ("socket", "text", "rate"):
        reader = reader.schema(FEED_SCHEMA)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path) if path else reader.load()


def decode_stream(lines: DataFrame, value: str = "value") -> DataFrame:
    """Stateless: keep valid base64 lines and decode them."""
    v = F.col(value)
    valid = (F.length(v) > 0) & v.rlike(BASE64_LINE) & (F.length(v) % 4 == 0)
    return lines.where(valid).withColumn("content", F.unbase64(v))


def start_decode(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Decoded images appended to a file sink (exactly once with the checkpoint)."""
    decoded = decode_stream(lines).select("line_no", "received_at", "content")
    return run_stream(decoded, checkpoint, sink_path=out, available_now=available_now)


def labeling_handler(centres, model: DataFrame, out: str):
    """Per micro-batch: decode, describe and classify each image with a
    codebook and naive Bayes model loaded once before the stream starts."""
    sink = versioned_sink(out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        info = pgm_info(F.col("content"))
        imgs = (batch.select(F.col("line_no").cast("string").alias("path"), "content")
                .withColumn("_i", info).where(F.col("_i.decodable"))
                .select("path", F.col("_i.width").alias("width"), F.col("_i.height").alias("height"),
                        pgm_pixels(F.col("content")).alias("pixels")))
        patches = img_ops.patch_vectors(imgs)
        bags = img_ops.bag_of_words(img_ops.nearest_centre(patches, centres))
        weights = bags.select("path", F.col("centre_id").alias("term"), F.col("share").alias("weight"))
        scores = bayes.class_scores(imgs.select("path"), weights, model)
        pred = bayes.predict_from_scores(scores)
        sink(pred.select(F.col("path").cast("long").alias("line_no"), "prediction"), batch_id)
    return handle


def start_image_labels(lines: DataFrame, centres, model: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True):
    decoded = decode_stream(lines).select("line_no", "received_at", "content")
    return run_stream(decoded, checkpoint, labeling_handler(centres, model, out),
                      available_now=available_now)
