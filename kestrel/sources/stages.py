"""Stored intermediate tables that are reused only when complete."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "version="


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished write (its completion marker exists)."""
    fs, hpath = filesystem(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, SUCCESS_MARKER)
    return bool(fs.exists(marker))


def complete_children(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sub-folders ``<path>/<prefix>*`` that hold a finished write, sorted."""
    fs, hpath = filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            child = f"{path.rstrip('/')}/{name}"
            if is_complete(spark, child):
                found.append(child)
    return sorted(found)


def lasting_dir(spark: SparkSession, name: str, inputs: list[DataFrame]) -> str:
    """A folder below the checkpoint root for what is derived from ``inputs``: the
    same for every run until a file of theirs is added, removed or changed."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    states = [df.select(file.alias("file")).distinct().agg(F.bit_xor("file")).first()[0] or 0 for df in inputs]
    return f"{checkpoint_root(spark)}/kestrel/{name}-" + "-".join(f"{s & (1 << 64) - 1:016x}" for s in states)


def materialize(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                fmt: str = "parquet") -> DataFrame:
    """Reuse the table stored at ``path`` if a completed copy exists there;
    otherwise build it into a new version folder below ``path`` and read that.

    Spark's file committer writes the completion marker only after every
    task has committed, so an interrupted write is never read.  Nothing at
    ``path`` is removed: an incomplete folder is left as it is and a fresh
    version is written beside it.
    """
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if is_complete(spark, path):
        return spark.read.format(fmt).load(path)
    versions = complete_children(spark, path, VERSION_PREFIX)
    if versions:
        return spark.read.format(fmt).load(versions[0])
    target = f"{path.rstrip('/')}/{VERSION_PREFIX}{uuid.uuid4().hex[:16]}"
    build().write.mode("errorifexists").format(fmt).save(target)
    return spark.read.format(fmt).load(target)
