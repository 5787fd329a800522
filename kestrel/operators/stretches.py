"""Quiet and loud stretches of recordings of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordered import running_totals
from kestrel.session import work_dir

# Frames this close to the mean loudness, relatively, do not count as quiet.
TOLERANCE = 1e-9


def quiet_stretches(frames: DataFrame, recording: str = "recording") -> DataFrame:
    """Longest runs of frames that are all below the mean loudness of their recording, or all not.

    ``frames`` has ``recording``, ``frame`` (from 0, without gaps) and ``amps``.  Returns
    ``start_frame``, ``end_frame``, ``quiet`` and ``rms`` over the whole run.  A frame
    starts a run when it differs from the one before; the runs are numbered by a
    running total over ranges of frames, so no task needs a whole recording.
    """
    spark = frames.sparkSession
    energy = F.aggregate("amps", F.lit(0.0), lambda total, x: total + x * x)
    path = work_dir(spark, "loudness")
    # Amplitudes are read once; each frame leaves two numbers.
    (frames.select(F.col(recording).alias("recording"), "frame", energy.alias("energy"), F.size("amps").alias("n"))
     .write.mode("errorifexists").parquet(path))
    loud = spark.read.parquet(path)
    rms = F.sqrt(F.col("energy") / F.col("n"))
    means = loud.groupBy("recording").agg(F.avg(rms).alias("mean"))
    marked = loud.join(means, "recording").withColumn("quiet", rms < F.col("mean") * (1 - TOLERANCE)).drop("mean")
    before = marked.select("recording", (F.col("frame") + 1).alias("frame"), F.col("quiet").alias("before"))
    starts = marked.join(before, ["recording", "frame"], "left").withColumn(
        "starts", (~F.col("quiet").eqNullSafe(F.col("before"))).cast("long"))
    runs = running_totals(starts, [F.col("recording"), F.col("frame")], {"run": F.col("starts")})
    return (runs.groupBy("recording", "cum_run").agg(
        F.min("frame").alias("start_frame"), F.max("frame").alias("end_frame"), F.first("quiet").alias("quiet"),
        F.sqrt(F.sum("energy") / F.sum("n")).alias("rms"))
        .select(F.col("recording").alias(recording), "start_frame", "end_frame", "quiet", "rms"))
