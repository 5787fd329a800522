"""Typed delimited-text scans and writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = "\t",
                   header: bool = False, strict: bool = True, **options) -> DataFrame:
    """Scan delimited text with a fixed schema.

    With ``strict`` a line with a wrong field count or a value that does not
    parse as its type fails the job (``FAILFAST``) instead of becoming NULL.
    Quoted fields may span lines.
    """
    reader = (spark.read.schema(schema)
              .option("sep", sep).option("header", header)
              .option("mode", "FAILFAST" if strict else "PERMISSIVE")
              .option("multiLine", options.pop("multiLine", False))
              .option("enforceSchema", True))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_strict(spark: SparkSession, path: str, schema: StructType, sep: str = "\t") -> DataFrame:
    """Scan unquoted delimited text and fail on any malformed line.

    Every line must have one field for each column, and every field of a column
    that is not text must parse.  All columns are checked, also those that a
    query does not select.
    """
    fields = F.split("value", f"\\Q{sep}\\E", -1)
    columns = [(f.name, f.dataType, F.get(fields, i)) for i, f in enumerate(schema.fields)]
    good = F.size(fields) == len(columns)
    for _, kind, value in columns:
        good = good & value.try_cast(kind).isNotNull()
    lines = spark.read.text(path).where(F.assert_true(
        good, F.concat(F.lit("malformed line: "), F.col("value"))).isNull())
    return lines.select(*[value.try_cast(kind).alias(name) for name, kind, value in columns])


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False,
                    mode: str = "errorifexists", **options) -> None:
    """Write delimited text; quoting follows Spark's CSV writer."""
    writer = df.write.mode(mode).option("sep", sep).option("header", header)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.csv(path)
