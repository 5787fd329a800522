"""Dimension lookups and ordered output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, dim: DataFrame, key: str, broadcast: bool = False) -> DataFrame:
    """Left join to a dimension (id <-> name); an unknown key gives NULL.

    ``broadcast`` is for dimensions whose size is known to be small; other
    sides are left to adaptive execution.
    """
    side = F.broadcast(dim) if broadcast else dim
    return df.join(side, key, "left")


def order_by(df: DataFrame, keys: list[Column]) -> DataFrame:
    """Total order for a sink that needs sorted output (a range shuffle)."""
    return df.orderBy(*keys)


def render_record(cols: list[Column], sep: str = "::") -> Column:
    """Join fields into one text record, e.g. ``id::text::tags``."""
    return F.concat_ws(sep, *[c.cast("string") for c in cols])
