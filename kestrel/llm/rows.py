"""Rows on their way through an operator: names that cannot clash, and small batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import work_dir


def small_batches(batches: Iterator[pa.RecordBatch], column: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that memory
    depends on the longest text and not on Spark's rows per batch."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read back.

    A lost executor then repeats only what follows.  A join with a stored aggregate
    can also be split at a frequent key, which Spark does not do while the aggregate
    is computed in the stage of the join.
    """
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def hash_share(value: Column, share: float) -> Column:
    """Whether the hash of ``value`` lies in the first ``share`` of all 64-bit hashes."""
    if share >= 1:
        return F.lit(True)
    return F.xxhash64(value) < int(share * 2.0 ** 64) - (1 << 63)


def unpacked(df: DataFrame, **results: Column | str) -> DataFrame:
    """The columns of ``row`` again, followed by ``results``, which replace
    input columns of the same name."""
    taken = {k.lower() for k in results}
    kept = [f for f in df.schema["row"].dataType.names if f.lower() not in taken]
    return df.select(*[F.col("row").getField(f).alias(f) for f in kept],
                     *[(F.col(c) if isinstance(c, str) else c).alias(k) for k, c in results.items()])
