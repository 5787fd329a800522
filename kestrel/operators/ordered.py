"""Global running totals and row numbers without a single-partition window.

A window with no ``partitionBy`` moves every row into one task.  Here the rows
are range-partitioned on the order key, sorted and stored once with their
partition and place in it; one offset per partition turns the places into
global positions.  Spark draws new range bounds each time it plans a range
partitioning, so everything is derived from the stored copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import work_dir

# monotonically_increasing_id() counts rows in its lower 33 bits.
PLACE_BITS = 33


def stored_in_order(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` stored in ``order``, with ``_part`` (ascending ranges) and
    ``_place`` (0-based position within the range)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_dir(spark, "ordered")
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .withColumn("_place", F.monotonically_increasing_id())
     .write.mode("errorifexists").parquet(path))
    place = F.col("_place")
    return (spark.read.parquet(path)
            .withColumn("_part", F.shiftright(place, PLACE_BITS))
            .withColumn("_place", place.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))))


def _offsets(totals: DataFrame, names: list[str]) -> DataFrame:
    """Sums of all earlier partitions; the window runs over one row per partition."""
    prior = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(totals.select(
        "_part", *[F.coalesce(F.sum(f"_t_{k}").over(prior), F.lit(0)).alias(f"_o_{k}")
                   for k in names]))


def running_totals(df: DataFrame, order: list[Column], values: dict[str, Column],
                   partitions: int | None = None) -> DataFrame:
    """Add ``cum_<name>``: inclusive running sum of each value in ``order``.

    ``order`` must be a total order (ties broken) for the sums to be unique.
    """
    staged = stored_in_order(df.withColumns({f"_v_{k}": v for k, v in values.items()}),
                             order, partitions)
    local_w = (Window.partitionBy("_part").orderBy("_place")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = staged.withColumns({f"_l_{k}": F.sum(f"_v_{k}").over(local_w) for k in values})
    totals = staged.groupBy("_part").agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    out = local.join(_offsets(totals, list(values)), "_part")
    out = out.withColumns({f"cum_{k}": F.col(f"_l_{k}") + F.col(f"_o_{k}") for k in values})
    return out.drop("_part", "_place", *[f"_{p}_{k}" for k in values for p in ("v", "l", "o")])


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_idx",
                      partitions: int | None = None) -> DataFrame:
    """Add a 0-based position in ``order`` (which must be a total order)."""
    staged = stored_in_order(df, order, partitions)
    offsets = _offsets(staged.groupBy("_part").agg(F.count("*").alias("_t_n")), ["n"])
    return (staged.join(offsets, "_part")
            .withColumn(name, (F.col("_place") + F.col("_o_n")).cast("long"))
            .drop("_part", "_place", "_o_n"))


# Largest per-key summary (one row per group, partition or label) broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    Meant for small per-key summaries that are joined back onto the rows
    they summarise: the broadcast keeps a hot key from landing in one join
    task.  Beyond the bound the ordinary shuffle join (with adaptive skew
    splitting) is used.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
