"""Folders of labelled media files, their format facts, and labelled export."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.media import pgm_info, wav_info
from kestrel.functions.text import path_label
from kestrel.sources.stages import filesystem

IMAGE_PREFIX = "/media/images/"
AUDIO_PREFIX = "/media/audio/"


def read_media_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: path (below ``root``, with a leading slash), length, content.

    Spark's file tables leave out empty files, which its own listing names.
    """
    fs, folder = filesystem(spark, root)
    above = fs.makeQualified(folder)
    stored = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).withColumn(
        "path", F.substring("path", len(above.toString().rstrip("/")) + 1, 1 << 30))
    # Names come as one text of encoded addresses: a call for each file would take longer than reading it.
    names = spark._jvm.org.apache.hadoop.util.StringUtils.join("\n", stored._jdf.inputFiles()).split()
    start = len(above.toUri().getPath().rstrip("/"))
    listed = spark.createDataFrame([(unquote(urlsplit(name).path)[start:],) for name in names], "path string")
    return listed.join(stored, "path", "left").select(
        "path", F.coalesce("length", F.lit(0).cast("long")).alias("length"),
        F.coalesce("content", F.lit(b"")).alias("content"))


def labeled_media_scan(files: DataFrame, image_prefix: str = IMAGE_PREFIX,
                       audio_prefix: str = AUDIO_PREFIX, kinds: tuple[str, ...] = ("image", "audio"),
                       keep_content: bool = False) -> DataFrame:
    """One row per file: kind, label (parent folder), split and format facts.

    Undecodable files are reported with ``decodable = false``; nothing fails.
    With one kind in ``kinds`` only its files are read, and only its parser runs;
    ``keep_content`` adds the bytes, which spares a second scan.
    """
    prefixes = {"image": image_prefix, "audio": audio_prefix}
    if len(kinds) == 1:
        files = files.where(F.col("path").startswith(prefixes[kinds[0]]))
    p = F.col("path")
    kind = F.when(p.startswith(image_prefix), "image").when(p.startswith(audio_prefix), "audio")
    rest = F.split(F.substring(p, len(image_prefix) + 1, 1 << 30), "/")
    split = F.when(kind == "image", F.element_at(rest, 1))
    staged = files.select("path", "content", kind.alias("kind"), path_label(p).alias("label"),
                          split.alias("split"))
    for name, column, parse in (("image", "_img", pgm_info), ("audio", "_aud", wav_info)):
        wanted = F.col("kind") == name if name in kinds else F.lit(False)
        staged = staged.withColumn(column, F.when(wanted, parse(F.col("content"))))
    decodable = F.coalesce(F.col("_img.decodable"), F.col("_aud.decodable"), F.lit(False))
    return staged.select(
        "path", "kind", "label", "split", decodable.alias("decodable"),
        F.col("_img.width").alias("width"), F.col("_img.height").alias("height"),
        F.col("_aud.sample_rate").alias("sample_rate"), F.col("_aud.channels").alias("channels"),
        F.col("_aud.n_samples").alias("n_samples"), *(["content"] if keep_content else []))


def write_labeled_media(files: DataFrame, path: str, label: str = "label") -> None:
    """Store files with their bytes, one folder per label."""
    files.write.mode("errorifexists").partitionBy(label).parquet(path)
