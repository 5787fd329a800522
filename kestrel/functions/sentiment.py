"""Mapping of sentiment classes 0..4 to labels, ratings and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names for classes 0 to 4, from most negative to most positive.
SENTIMENT_NAMES = ["very negative", "negative", "neutral", "positive", "very positive"]
LABEL_PREFIX = "sentiment : "


def sentiment_label(cls: Column) -> Column:
    """``sentiment : <name>`` for classes 0..4, else the empty string."""
    expr = F.lit("")
    for code in reversed(range(len(SENTIMENT_NAMES))):
        expr = F.when(cls == code, F.lit(LABEL_PREFIX + SENTIMENT_NAMES[code])).otherwise(expr)
    return expr


def sentiment_rating(cls: Column) -> Column:
    """Rating 1..5 as a double for classes 0..4, else 0."""
    return F.when(cls.between(0, 4), (cls + 1).cast("double")).otherwise(F.lit(0.0))


def sentiment_code(cls: Column) -> Column:
    """The class itself, with -1 for neutral."""
    return F.when(cls == 2, F.lit(-1)).otherwise(cls)


def is_polar(cls: Column) -> Column:
    """True for classes 0, 1, 3 and 4; neutral and NULL are not polar."""
    return F.coalesce(cls.isin(0, 1, 3, 4), F.lit(False))
