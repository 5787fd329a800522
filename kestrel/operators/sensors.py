"""Orientation states of accelerometer readings and heart-rate frequencies.

A reading's state is its three axes rounded to whole numbers.  Readings are
grouped into buckets (device and minute).  The dominant state of a bucket is
its mode, and a reading disagrees with every reading of its bucket that holds
another state.  The counting identities below replace the quadratic self-join
that pairs every reading with every other reading of its bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.numeric import is_usable, quantize

BUCKET = ["device_id", "read_date", "read_hour", "read_min"]
AXES = ["rate_x", "rate_y", "rate_z"]
STATE = ["x", "y", "z"]
# What a pulse sensor reports when it has no contact.
JUNK_RATES = (0, 255)
# Readings of a bucket that one task pairs with all others of the bucket, on average.
PAIRED_ROWS = 256


def reading_states(readings: DataFrame, axes=AXES, state=STATE, id_col: str = "id",
                   bucket=BUCKET) -> DataFrame:
    """Usable readings with their rounded state; NULL or NaN axes are dropped."""
    usable = F.lit(True)
    for a in axes:
        usable = usable & is_usable(F.col(a))
    return readings.where(usable).select(
        id_col, *bucket, *[quantize(F.col(a)).cast("long").alias(s) for a, s in zip(axes, state)])


def once_per_upload(readings: DataFrame, bucket=BUCKET, axes=AXES) -> DataFrame:
    """One row for readings of a bucket whose unrounded axes are equal: the same
    reading uploaded again under a new id."""
    return readings.dropDuplicates([*bucket, *axes])


def daily_rest(minutes: DataFrame) -> DataFrame:
    """Per device and date: minutes with a dominant state, restless ones (some
    readings differ) and turns (the state is not that of the minute before).

    Sorted within a device's date, so a window holds at most 1,440 rows.
    """
    state = F.struct(*[F.col(f"out_{s}") for s in STATE])
    in_order = Window.partitionBy("device_id", "read_date").orderBy("read_hour", "read_min")
    return minutes.withColumn("_turned", state != F.lag(state).over(in_order)).groupBy("device_id", "read_date").agg(
        F.count("*").alias("minutes"), F.count_if(F.col("out_count") > 0).alias("restless_minutes"),
        F.count_if("_turned").alias("turns"))


def daily_pulse(rates: DataFrame, junk=JUNK_RATES) -> DataFrame:
    """Per device and date: usable pulse readings, each id once, and their mean."""
    usable = rates.where(F.col("heart_rate").isNotNull() & ~F.col("heart_rate").isin(*junk)).dropDuplicates(["id"])
    return usable.groupBy("device_id", "read_date").agg(F.count("*").alias("n_pulse"), F.avg("heart_rate").alias("pulse"))


def disagreement_counts(states: DataFrame, id_col: str = "id", bucket=BUCKET,
                        state=STATE) -> DataFrame:
    """Per reading, the number of readings of its bucket with another state.

    Computed as bucket size minus state count: one shuffle on the bucket,
    two window aggregates, no self-join.  Readings without disagreement are
    left out.
    """
    in_bucket = Window.partitionBy(*bucket)
    in_state = Window.partitionBy(*bucket, *state)
    n = F.count(F.lit(1)).over(in_bucket) - F.count(F.lit(1)).over(in_state)
    return (states.withColumn("n_disagree", n.cast("long"))
            .where(F.col("n_disagree") > 0)
            .select(id_col, *bucket, *state, "n_disagree"))


def disagreeing_pairs(states: DataFrame, id_col: str = "id", bucket=BUCKET,
                      state=STATE) -> DataFrame:
    """Every ordered pair of readings of a bucket whose states differ.

    An equi-join on the bucket with a residual inequality on the state; the
    output itself is quadratic per bucket, which the caller asked for.  Large
    buckets are cut into parts that each meet the whole bucket, so that their
    pairs are spread over many tasks.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy(*bucket))
    sized = states.withColumn("_parts", F.ceil(size / PAIRED_ROWS))
    a = sized.select(F.col(id_col).alias("id_a"), *bucket, *[F.col(s).alias(f"{s}_a") for s in state],
                     F.pmod(F.xxhash64(id_col), F.col("_parts")).alias("_part"))
    b = sized.select(F.col(id_col).alias("id_b"), *bucket, *[F.col(s).alias(f"{s}_b") for s in state],
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)).alias("_part"))
    differs = F.lit(False)
    for s in state:
        differs = differs | (F.col(f"{s}_a") != F.col(f"{s}_b"))
    # Counting left each bucket in one task, and the join alone would not part it again.
    parts = [*bucket, "_part"]
    return (a.repartition(*parts).join(b.repartition(*parts), parts).where((F.col("id_a") != F.col("id_b")) & differs)
            .select("id_a", "id_b", *bucket, *[f"{s}_a" for s in state],
                    *[f"{s}_b" for s in state]))


def dominant_state(states: DataFrame, bucket=BUCKET, state=STATE,
                   keep_uniform: bool = False) -> DataFrame:
    """The mode state of each bucket and how many readings differ from it.

    Ties go to the smallest state.  Buckets whose readings all agree give no
    row unless ``keep_uniform``, in which case they give ``out_count = 0``.
    Both aggregations combine map-side, so only one row per state and bucket
    crosses the first shuffle.
    """
    per_state = states.groupBy(*bucket, *state).agg(F.count(F.lit(1)).alias("_c"))
    best = F.min(F.struct((-F.col("_c")).alias("neg"), *[F.col(s) for s in state]))
    per_bucket = per_state.groupBy(*bucket).agg(best.alias("_m"),
                                                F.sum("_c").alias("n_readings"))
    out = per_bucket.select(
        *bucket, *[F.col(f"_m.{s}").alias(f"out_{s}") for s in state],
        (F.col("n_readings") + F.col("_m.neg")).cast("long").alias("out_count"),
        F.col("n_readings").cast("long").alias("n_readings"))
    if not keep_uniform:
        out = out.where(F.col("out_count") > 0).drop("n_readings")
    return out


def value_frequencies(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """How often each non-NULL value occurs per group: ``(value, freq, *by)``."""
    return (df.where(F.col(value).isNotNull()).groupBy(*by, value)
            .agg(F.count(F.lit(1)).alias("freq"))
            .select(value, "freq", *by))
