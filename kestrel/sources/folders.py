"""Folders of text, image and audio files as one labelled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.corpus import file_label, file_role
from kestrel.sources.media import labeled_media_scan, read_media_files

TEXT_PREFIX = "/corpus/"


def labeled_folder(spark: SparkSession, root: str) -> DataFrame:
    """One row per file below ``root``: path, kind, role, label, length and SHA-256.

    Kind, role and label come from the folders alone, so empty and undecodable
    files are listed like any other.
    """
    files = labeled_media_scan(read_media_files(spark, root), kinds=(), keep_content=True)
    path, is_text = F.col("path"), F.col("path").startswith(TEXT_PREFIX)
    return files.select(
        "path", F.when(is_text, "text").otherwise(F.col("kind")).alias("kind"),
        F.when(is_text, file_role(path)).otherwise(F.col("split")).alias("role"),
        F.when(is_text, file_label(path)).otherwise(F.col("label")).alias("label"),
        F.octet_length("content").cast("long").alias("length"), F.sha2("content", 256).alias("sha256"))
