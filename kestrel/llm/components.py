"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.rows import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves to the node's smallest neighbour."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "least")
    return (both.join(least, "a").where("b > a and b != m")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours move to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = stored(down.groupBy("a").agg(F.min("b").alias("m")), "least")
    moved = down.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes ``a`` of ``links(a long, b long)`` with ``b``, the smallest node they reach.

    The smallest node of a component has no row of its own.  Each round is
    stored, so a lost executor repeats one round at most; the number of rounds
    grows with the logarithm of the longest path.  A link from a node to itself
    is ignored.
    """
    links = stored(links.toDF("a", "b").where("a != b").distinct(), "links")
    seen = None
    while True:
        links = stored(_small_star(stored(_large_star(links), "links")), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links
        seen = state
