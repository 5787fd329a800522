"""Explicit-feedback matrix factorisation (ALS) of user ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_recommender(ratings: DataFrame, user: str = "user_id", item: str = "item_id",
                    rating: str = "rating", rank: int = 12, max_iter: int = 20,
                    reg: float = 0.1, seed: int = 42, unknown: str = "drop") -> ALSModel:
    """``unknown`` says what happens to pairs of an unseen user or item: ``drop`` or ``nan``."""
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol=user, itemCol=item,
              ratingCol=rating, coldStartStrategy=unknown, seed=seed, nonnegative=False)
    return als.fit(ratings)


def score_all_items(model: ALSModel, n_items: int, user: str = "user_id",
                    item: str = "item_id") -> DataFrame:
    """``(user, item, predicted, rank)`` for every known user and item.

    ``recommendForAllUsers`` scores users against items block by block; with
    ``n_items`` equal to the item count every item is returned.  Ranks are
    recomputed so ties are broken by item id.
    """
    recs = model.recommendForAllUsers(n_items)
    flat = recs.select(user, F.explode("recommendations").alias("r")).select(
        user, F.col(f"r.{item}").alias(item), F.col("r.rating").cast("double").alias("predicted"))
    w = Window.partitionBy(user).orderBy(F.col("predicted").desc(), F.col(item).asc())
    return flat.withColumn("rank", F.row_number().over(w).cast("long"))


def cross_predict(ratings: DataFrame, folds: int, user: str = "user_id", item: str = "item_id",
                  rating: str = "rating") -> DataFrame:
    """``ratings`` with ``predicted``: the score of a model that was fitted on all
    other values of ``fold`` (1 to ``folds``); NULL if these lack the user or the item."""
    parts = []
    for fold in range(1, folds + 1):
        known, held_out = ratings.where(F.col("fold") != fold), ratings.where(F.col("fold") == fold)
        if known.isEmpty():
            parts.append(held_out.withColumn("predicted", F.lit(None).cast("double")))
            continue
        scored = fit_recommender(known, user, item, rating, unknown="nan").transform(held_out)
        parts.append(scored.withColumn("predicted", F.nullif(F.col("prediction").cast("double"), F.lit(float("nan"))))
                     .drop("prediction"))
    return reduce(DataFrame.unionByName, parts)


def fold_errors(predictions: DataFrame, rating: str = "rating") -> DataFrame:
    """``(fold, n, rmse)``: root mean squared error of each fold's predictions."""
    off = F.col("predicted") - F.col(rating)
    return predictions.groupBy("fold").agg(F.count("predicted").alias("n"), F.sqrt(F.avg(off * off)).alias("rmse"))
