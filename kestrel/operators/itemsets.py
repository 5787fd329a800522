"""Frequent itemsets of any size, found level by level, and rules between items.

A set can only be frequent if all its subsets are, so each level joins the frequent
sets of the level before into candidates and counts only those.  The candidates are
as many as the data's frequent sets, not as the baskets' combinations.  Baskets grow
their sets item by item while they stream into the count; nothing but the frequent
sets is stored.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import work_dir


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _next_candidates(level: DataFrame, size: int) -> DataFrame:
    """Sets of ``size`` items whose subsets are all in ``level``: all items but the last
    as ``head``, and the last ones that may follow it as ``lasts``."""
    head, last = F.slice("items", 1, size - 2), F.element_at("items", -1)
    sets = level.select(head.alias("start"), "items", last.alias("last"))
    joined = (sets.join(sets.select("start", F.col("last").alias("after")), "start").where("last < after")
              .select(F.concat("items", F.array("after")).alias("items")))
    subsets = joined.select("items", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(size)),
        lambda gone: F.filter("items", lambda x, i: i != gone - 1))).alias("subset"))
    whole = (subsets.join(level.select(F.col("items").alias("subset")), "subset")
             .groupBy("items").count().where(F.col("count") == size))
    return whole.groupBy(F.slice("items", 1, size - 1).alias("head")).agg(
        F.collect_set(F.element_at("items", -1)).alias("lasts"))


def frequent_itemsets(held: DataFrame, basket: str, item: str, min_share: float, max_size: int) -> DataFrame:
    """Sets of up to ``max_size`` items that at least ``min_share`` of all baskets hold as a whole.

    ``held`` has one row or more for each item of a basket; rows without basket or item
    are left out.  Returns ``items`` (sorted), ``size``, ``freq`` and ``share``.
    """
    once = _stored(held.select(F.col(basket).alias("basket"), F.col(item).alias("item"))
                   .where("basket is not null and item is not null").distinct(), "baskets")
    n_baskets = once.select("basket").distinct().count()
    least = max(1, math.ceil(Fraction(str(min_share)) * n_baskets))

    def frequent(sets: DataFrame) -> DataFrame:
        return _stored(sets.groupBy("items").agg(F.count("*").alias("freq")).where(F.col("freq") >= least), "itemsets")

    level = frequent(once.select(F.array("item").alias("items")))
    levels = [level]
    # One row for each basket with its frequent items, of which there are few.
    single = level.select(F.col("items")[0].alias("item"))
    baskets = _stored(once.join(single, "item").groupBy("basket").agg(F.sort_array(F.collect_set("item")).alias("own"))
                      .select("own"), "frequent-items")
    grown = baskets.select("own", F.explode(F.transform("own", lambda x: F.array(x))).alias("items"))
    for size in range(2, max_size + 1):
        if level.isEmpty():
            break
        candidates = _stored(_next_candidates(level, size), "candidates")
        grown = (grown.join(candidates, F.col("items") == F.col("head"))
                 .select("own", "items", F.explode(F.array_intersect("own", "lasts")).alias("last"))
                 .select("own", F.concat("items", F.array("last")).alias("items")))
        level = frequent(grown.select("items"))
        levels.append(level)
    found = levels[0]
    for level in levels[1:]:
        found = found.union(level)
    return found.select("items", F.size("items").alias("size"), "freq", (F.col("freq") / n_baskets).alias("share"))


def association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Rules from all but one item of a frequent set to that item.

    ``itemsets`` comes from :func:`frequent_itemsets` and so holds every antecedent.
    Returns ``antecedent`` (items), ``consequent``, ``freq``, ``confidence`` and ``lift``.
    """
    rules = itemsets.where("size > 1").select("items", "freq", F.explode("items").alias("consequent")).select(
        F.array_except("items", F.array("consequent")).alias("antecedent"), "consequent", "freq")
    known = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_freq"))
    single = itemsets.where("size = 1").select(F.col("items")[0].alias("consequent"), F.col("share").alias("consequent_share"))
    confidence = F.col("freq") / F.col("antecedent_freq")
    return (rules.join(known, "antecedent").where(confidence >= min_confidence).join(single, "consequent")
            .select("antecedent", "consequent", "freq", confidence.alias("confidence"),
                    (confidence / F.col("consequent_share")).alias("lift")))
