"""Storing and loading fitted models: Spark ML models and model tables."""

from __future__ import annotations

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession


def save_model(model, path: str) -> None:
    """Save a Spark ML model, or a model held as a table (a DataFrame)."""
    if isinstance(model, DataFrame):
        model.write.mode("errorifexists").parquet(path)
    elif isinstance(model, MLWritable):
        model.write().save(path)
    else:
        raise TypeError(f"cannot store {type(model).__name__}")


def load_model(spark: SparkSession, path: str, model_class=None):
    """Load a model table, or a Spark ML model when ``model_class`` is given."""
    if model_class is None:
        return spark.read.parquet(path)
    return model_class.load(path)
