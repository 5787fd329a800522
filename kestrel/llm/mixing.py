"""Mixing of sources to target weights by systematic sampling.

Each document of a source is expected ``target / source size`` times.  The
expected copies are summed along the source's documents in order of size, one
random offset is added, and a document is taken once for each whole number that
its stretch of the sum crosses.  Sorting by size keeps the words taken within
about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.rows import unpacked
from kestrel.operators.ordered import bounded_broadcast, global_row_number

WORD = r"[^\x20\x09-\x0D]+"
# Offsets are multiples of this step, so that sums with whole numbers stay exact.
OFFSET_STEPS = 1 << 20


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Targets of ``sizes(source, source_size, first)``, one row for each source.

    Sources in code-point order, NULL last, take ``weights`` in turn and share
    the total size.  A target stops at ``most`` times its source's size; what is
    left over is shared by weight among the others.  The windows run over one
    row for each source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    everything = Window.partitionBy()
    by_fill = Window.orderBy("fill", F.col("source").isNull(), "source")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cap = F.col("source_size") * float(most)
    levels = (sizes.withColumn("weight", weight).withColumn("fill", cap / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
                          / F.sum("weight").over(onwards)))
    # The first source that its cap does not stop sets the level for all that follow.
    levels = levels.withColumn("rank", F.row_number().over(by_fill))
    not_stopped = F.when(F.col("level") < F.col("fill"), F.struct("rank", "level"))
    level = F.min(not_stopped).over(everything)["level"]
    return levels.withColumn("target", F.coalesce(F.least(cap, level * F.col("weight")), cap)) \
        .select("source", "source_size", "first", "target")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3,
                seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``copies``.

    ``copies`` is how often the mix takes the document, at most ``most`` times.
    A NULL text has size 0; NULL is a source of its own.  Repeated rows are
    separate documents.  The result depends on the rows and ``seed`` alone.
    Result columns replace input columns of the same name.
    """
    kept = docs if keep_text else docs.drop(text_col)
    sized = docs.select(
        F.struct(*kept.columns).alias("row"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("tie"))
    placed = global_row_number(sized, [F.col("source").isNull(), F.col("source"), F.col("size"),
                                       F.col("tie")], "at")
    totals = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("at").alias("first"))
    targets = source_targets(totals, weights, most).withColumnRenamed("source", "name")
    rate = F.when(F.col("source_size") > 0,
                  F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(OFFSET_STEPS)) / F.lit(OFFSET_STEPS)
    at = F.col("at") - F.col("first")
    copies = F.floor((at + 1) * rate + offset) - F.floor(at * rate + offset)
    joined = placed.join(bounded_broadcast(targets), F.col("source").eqNullSafe(F.col("name")))
    return unpacked(joined, size="size", source_size="source_size", target="target",
                    copies=F.least(copies, F.lit(most)).cast("int"))


def repeated(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes."""
    return mixed.select("*", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("_copy")).drop("_copy")
