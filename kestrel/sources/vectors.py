"""Vectors stored as text: ``v1 v2 ...`` or ``label,v1 v2 ...`` per line,
each value followed by a space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def vector_text(features: F.Column, label: F.Column | None = None) -> F.Column:
    body = F.concat(F.array_join(F.transform(features, lambda v: v.cast("string")), " "), F.lit(" "))
    return body if label is None else F.concat(label.cast("string"), F.lit(","), body)


def write_vectors(df: DataFrame, path: str, features: str = "features", label: str | None = None) -> None:
    """Write one text line per row."""
    line = vector_text(F.col(features), F.col(label) if label else None)
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_vectors(spark: SparkSession, path: str, labeled: bool = False) -> DataFrame:
    """``(features)`` or ``(label, features)``; empty pieces from trailing spaces are dropped."""
    lines = spark.read.text(path)
    v = F.col("value")
    body = F.substring(v, F.instr(v, ",") + 1, 1 << 30) if labeled else v
    feats = F.transform(F.filter(F.split(body, " "), lambda s: s != ""), lambda s: s.cast("double"))
    cols = [feats.alias("features")]
    if labeled:
        cols = [F.substring_index(v, ",", 1).cast("double").alias("label")] + cols
    return lines.select(*cols)
