"""Train/test splits and folds that depend only on keys and parameters,
never on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.ordered import bounded_broadcast, global_row_number


def hash_unit(seed: int, key: Column) -> Column:
    """A number in [0, 1) from the first 8 hex digits of md5(seed:key)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def train_test_split(df: DataFrame, key: str, weights=(0.6, 0.4), seed: int = 11) -> DataFrame:
    """Add ``side``: 'train' when the key's hash unit is below the train share."""
    share = weights[0] / float(sum(weights))
    return df.withColumn("side", F.when(hash_unit(seed, F.col(key)) < share, F.lit("train"))
                         .otherwise(F.lit("test")))


def holdout_per_key(df: DataFrame, key: str, order: list[str], row_key: str,
                    start: int = 2, stop: int = 3, max_test: int = 0) -> DataFrame:
    """Rows ``start..stop`` (1-based) of each key in ``order`` are 'test', others 'train'.

    Only the first ``stop`` rows of a key can be test rows, so the numbering
    keeps at most ``stop`` rows per key (Spark applies that limit before the
    shuffle); a key holding a third of all rows costs no more than any other.
    The chosen rows are joined back on ``row_key``.  With ``max_test > 0``
    only the first ``max_test`` test rows in ``order`` stay test.
    """
    w = Window.partitionBy(key).orderBy(*order)
    head = df.select(key, row_key, *[c for c in order if c not in (key, row_key)]) \
        .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= stop)
    test = head.where(F.col("_rn") >= start)
    if max_test > 0:
        test = test.orderBy(*order).limit(max_test)
    marks = test.select(row_key, F.lit("test").alias("side"))
    return (df.join(marks, row_key, "left")
            .withColumn("side", F.coalesce(F.col("side"), F.lit("train"))))


def block_folds(df: DataFrame, order: list[str], k: int = 5) -> DataFrame:
    """Add ``fold`` 1..k: consecutive blocks of ``order`` of near-equal size.

    Positions come from a distributed global row number, so no task holds
    every row.
    """
    n = df.count()
    numbered = global_row_number(df, [F.col(c) for c in order], "_i")
    return numbered.withColumn(
        "fold", (F.floor(F.col("_i") * F.lit(k) / F.lit(max(n, 1))) + 1).cast("int")).drop("_i")


def stratified_folds(df: DataFrame, label: str, order: str, k: int = 4) -> DataFrame:
    """Add ``fold`` = (position within its label by ``order``) mod k.

    Positions come from a distributed row number over (label, order) minus
    each label's first position, so a large class is not sorted in one task.
    """
    numbered = global_row_number(df, [F.col(label), F.col(order)], "_i")
    first = bounded_broadcast(numbered.groupBy(label).agg(F.min("_i").alias("_first")))
    return (numbered.join(first, label)
            .withColumn("fold", ((F.col("_i") - F.col("_first")) % k).cast("int"))
            .drop("_i", "_first"))


class Fitted(NamedTuple):
    """A classifier: ``predict`` adds ``prediction`` to rows, ``save`` stores it at a new path."""
    predict: Callable[[DataFrame], DataFrame]
    save: Callable[[str], None]


def fit_estimator(estimator: Estimator, rows: DataFrame, label: str = "label", features: str = "features") -> Fitted:
    """Any Spark ML classifier fitted to labels and arrays of numbers.

    Labels are numbered in alphabetical order, so ties go to the first of them.
    """
    vectors = rows.withColumn("_vector", array_to_vector(features))
    names = StringIndexer(inputCol=label, outputCol="_label", stringOrderType="alphabetAsc").fit(vectors)
    estimator = estimator.copy({estimator.getParam("featuresCol"): "_vector", estimator.getParam("labelCol"): "_label",
                                estimator.getParam("predictionCol"): "_number"})
    named = IndexToString(inputCol="_number", outputCol="prediction", labels=names.labels)
    model = Pipeline(stages=[estimator, named]).fit(names.transform(vectors))
    return Fitted(lambda new: model.transform(new.withColumn("_vector", array_to_vector(features)))
                  .select(*new.columns, "prediction"), lambda path: model.save(path))


def cross_validate(rows: DataFrame, fit: Callable[[DataFrame], Fitted], k: int, fold: str = "fold") -> DataFrame:
    """``rows`` with ``prediction`` by a classifier fitted to the other folds only.

    ``fit`` is called once for each of the ``k`` folds; where the other folds are empty
    the prediction is NULL.
    """
    parts = []
    for i in range(k):
        own, others = rows.where(F.col(fold) == i), rows.where(F.col(fold) != i)
        parts.append(own.withColumn("prediction", F.lit(None).cast("string")) if others.isEmpty() else
                     fit(others).predict(own))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
