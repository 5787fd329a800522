"""Checkpointed stream runners, idempotent micro-batch sinks, and merging of what they stored.

A sink stores each micro-batch as ``batch=<id>/attempt=<name>``.  A merge writes the rows
of several batches to ``merged/batches=<first>-<last>/attempt=<name>``.  An attempt counts
from the moment its completion marker exists, so readers see a merge in one step.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.stages import complete_children, filesystem

BATCH_COL = "batch_id"
BATCH_PREFIX = "batch="
ATTEMPT_PREFIX = "attempt="
MERGED = "merged"
RANGE_PREFIX = "batches="
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ADAPTIVE = "spark.sql.adaptive.enabled"


def versioned_sink(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler writing each batch to its own folder.

    A batch id that already has a completed attempt is skipped, so a replayed
    batch never doubles rows; an attempt cut off midway is left unread and a
    new attempt folder is written beside it.  Nothing is overwritten.  A batch
    that a merge took up counts as completed, even if its own folder is gone.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        base = f"{path.rstrip('/')}/{BATCH_PREFIX}{batch_id}"
        if complete_children(spark, base, ATTEMPT_PREFIX) or any(
                first <= batch_id <= last for first, last, _ in merged_parts(spark, path)):
            return
        target = f"{base}/{ATTEMPT_PREFIX}{uuid.uuid4().hex[:16]}"
        batch.write.mode("errorifexists").format(fmt).save(target)
    return handle


def read_versioned(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """All committed batches (one attempt each) with their ``batch_id``.

    ``schema`` describes the stored rows; it also gives the empty result when
    no batch has been committed yet.  Merged batches are read from their merge.
    """
    merged, single = stored_parts(spark, path)
    rows = spark.createDataFrame([], f"{schema}, {BATCH_COL} bigint")
    names = rows.columns[:-1]
    found = []
    if merged:
        found.append(spark.read.format(fmt).load([folder for _, _, folder in merged]).select(*rows.columns))
    if single:
        stored = spark.read.format(fmt).option("basePath", path.rstrip("/")).load([folder for _, _, folder in single])
        found.append(stored.select(*names, F.col("batch").cast("bigint").alias(BATCH_COL)))
    return reduce(DataFrame.union, found) if found else rows


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: str, fmt: str = "parquet") -> DataFrame:
    """The rows of one committed batch that no merge took up; none if there is no such batch."""
    attempts = complete_children(spark, f"{path.rstrip('/')}/{BATCH_PREFIX}{batch_id}", ATTEMPT_PREFIX)
    return spark.read.format(fmt).schema(schema).load(attempts[0]) if attempts else spark.createDataFrame([], schema)


def merge_batches(spark: SparkSession, path: str, schema: str, fmt: str = "parquet",
                  file_bytes: int = 256 << 20) -> None:
    """Merge the finished batches of a sink into few files of about ``file_bytes``.

    The stream may go on and readers may keep reading: nothing is removed or
    overwritten, and readers change to the merged files once all are written.  A
    merge that breaks off is never read, and the next one does its work.  Earlier
    merges are taken in while they are no larger than what follows them, so each
    row is rewritten a logarithmic number of times.  Run one merge at a time;
    :func:`superseded` names the folders that new readers no longer open.
    """
    merged, single = stored_parts(spark, path)
    if not single:
        return
    size = sum(stored_bytes(spark, folder) for _, _, folder in single)
    first, last = single[0][0], single[-1][1]
    for start, _, folder in reversed(merged):
        earlier = stored_bytes(spark, folder)
        if earlier > size:
            break
        first, size = start, size + earlier
    rows = read_versioned(spark, path, schema, fmt).where(F.col(BATCH_COL).between(first, last))
    target = f"{path.rstrip('/')}/{MERGED}/{RANGE_PREFIX}{first}-{last}/{ATTEMPT_PREFIX}{uuid.uuid4().hex[:16]}"
    rows.coalesce(max(1, -(-size // file_bytes))).write.mode("errorifexists").format(fmt).save(target)


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Batch folders and earlier merges whose rows are read from a later merge.

    They can be deleted once every reader that began before that merge is done.
    """
    merged, _ = stored_parts(spark, path)
    used = {folder.rsplit("/", 1)[0] for _, _, folder in merged}
    stored = (stored_ranges(spark, path, BATCH_PREFIX)
              + stored_ranges(spark, f"{path.rstrip('/')}/{MERGED}", RANGE_PREFIX))
    return [folder for start, end, folder in stored if folder not in used
            and any(first <= start and end <= last for first, last, _ in merged)]


def stored_bytes(spark: SparkSession, folder: str) -> int:
    fs, hpath = filesystem(spark, folder)
    return fs.getContentSummary(hpath).getLength()


def stored_parts(spark: SparkSession, path: str) -> tuple[list[tuple], list[tuple]]:
    """What a reader opens, as ``(first batch, last batch, attempt folder)``: merges, and
    the batches that no merge holds.  Every committed batch is in exactly one of them."""
    merged = merged_parts(spark, path)
    single = []
    for batch, _, folder in stored_ranges(spark, path, BATCH_PREFIX):
        if not any(first <= batch <= last for first, last, _ in merged):
            single += [(batch, batch, attempt) for attempt in complete_children(spark, folder, ATTEMPT_PREFIX)[:1]]
    return merged, single


def merged_parts(spark: SparkSession, path: str) -> list[tuple[int, int, str]]:
    """The finished merges that no wider one replaces, in order of their batches."""
    parts, seen = [], -1
    for first, last, folder in stored_ranges(spark, f"{path.rstrip('/')}/{MERGED}", RANGE_PREFIX):
        attempts = complete_children(spark, folder, ATTEMPT_PREFIX) if first > seen else []
        if attempts:
            parts.append((first, last, attempts[0]))
            seen = last
    return parts


def stored_ranges(spark: SparkSession, path: str, prefix: str) -> list[tuple[int, int, str]]:
    """Folders ``<path>/<prefix><first>[-<last>]``, by first batch, the widest first."""
    fs, hpath = filesystem(spark, path)
    found = []
    for status in fs.listStatus(hpath) if fs.exists(hpath) else []:
        name = status.getPath().getName()
        if name.startswith(prefix):
            first, _, last = name.removeprefix(prefix).partition("-")
            found.append((int(first), int(last or first), f"{path.rstrip('/')}/{name}"))
    return sorted(found, key=lambda part: (part[0], -part[1]))


def complete_batches(spark: SparkSession, path: str) -> list[str]:
    """Batch folders below ``path`` that have at least one committed attempt."""
    return [folder for _, _, folder in stored_ranges(spark, path, BATCH_PREFIX)
            if complete_children(spark, folder, ATTEMPT_PREFIX)]


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Values of the highest batch id per key (the latest update of each key).

    A grouped ``max_by`` combines map-side, unlike a ranking window.
    """
    values = [c for c in df.columns if c not in keys and c != BATCH_COL]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_stream(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None,
               output_mode: str = "append", sink_path: str | None = None, fmt: str = "parquet",
               available_now: bool = True, processing_time: str | None = None,
               state_partitions: int | None = None):
    """Start a checkpointed query and, with ``available_now``, wait for it to
    drain its input.  Returns the query.

    Every batch opens and stores each partition of the query's state, however few rows
    it has, so there are only two for each core unless ``state_partitions`` says
    otherwise.  A checkpoint keeps the number that it began with.  The handler's own
    jobs have the session's number, and adaptive execution if the session has it.
    """
    spark = df.sparkSession
    usual, adaptive = spark.conf.get(SHUFFLE_PARTITIONS), spark.conf.get(ADAPTIVE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        own = {name: conf.get(name) for name in (SHUFFLE_PARTITIONS, ADAPTIVE)}
        conf.set(SHUFFLE_PARTITIONS, usual)
        conf.set(ADAPTIVE, adaptive)
        try:
            handler(batch, batch_id)
        finally:
            for name, value in own.items():
                conf.set(name, value)

    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if handler is not None:
        writer = writer.foreachBatch(handle)
    else:
        writer = writer.format(fmt).option("path", sink_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    # A query takes over the settings of the session when it starts.
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions or min(int(usual), 2 * spark.sparkContext.defaultParallelism)))
    try:
        query = writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, usual)
    if available_now:
        query.awaitTermination()
    return query
