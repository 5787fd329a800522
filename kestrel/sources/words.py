"""Word lists (stop words, tracked keywords, lexicons) from text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_word_list(spark: SparkSession, path: str, list_name: str | None = None) -> DataFrame:
    """One word per non-empty line: ``(word)``, or ``(list_name, word)`` when named."""
    words = spark.read.text(path).select(F.col("value").alias("word")).where(F.length("word") > 0)
    if list_name is not None:
        words = words.select(F.lit(list_name).alias("list_name"), "word")
    return words
