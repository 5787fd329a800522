"""Labelled text corpora: one row per file, labelled by its folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import path_id
from kestrel.sources.media import read_media_files

TRAIN_PREFIX = "/corpus/training/"
TEST_PREFIX = "/corpus/testing/"


def read_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as UTF-8 text: ``(path, content)``, the path as below ``root``."""
    return read_media_files(spark, root).select("path", F.decode("content", "UTF-8").alias("content"))


def file_role(path: Column, train_prefix: str = TRAIN_PREFIX, test_prefix: str = TEST_PREFIX) -> Column:
    """``train``, ``test`` or NULL, by the folder that holds the file."""
    return F.when(path.startswith(train_prefix), "train").when(path.startswith(test_prefix), "test")


def file_label(path: Column, train_prefix: str = TRAIN_PREFIX) -> Column:
    """Lower-case name of the folder directly below ``train_prefix``, if the file lies right in it."""
    parts = F.split(F.substring(path, len(train_prefix) + 1, 1 << 30), "/")
    return F.when(path.startswith(train_prefix) & (F.size(parts) == 2), F.lower(F.element_at(parts, 1)))


def labeled_text_scan(files: DataFrame, train_prefix: str = TRAIN_PREFIX,
                      test_prefix: str = TEST_PREFIX, path: str = "path",
                      content: str = "content") -> DataFrame:
    """``(path, doc_id, role, label, text)`` for every file.

    Files in a folder directly below ``train_prefix`` are training files
    labelled by that folder, lower-cased; files directly in the prefix have
    no label.  Files below ``test_prefix`` are test files without label.
    """
    p = F.col(path)
    return files.select(p.alias("path"), path_id(p).alias("doc_id"),
                        file_role(p, train_prefix, test_prefix).alias("role"),
                        file_label(p, train_prefix).alias("label"), F.col(content).alias("text"))
