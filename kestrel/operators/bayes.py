"""Naive Bayes in long form: multinomial over term weights, Gaussian over
numeric features.

Models are tables: one row per (label, term) or (label, feature).  The class
set is small (it is the set of labels), so it is the only thing read back to
the driver; it is checked against ``MAX_CLASSES``.  Terms and documents stay
distributed: fitting is a grouped sum, scoring is a join on the term followed
by a grouped sum per document and class.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Upper bound on the number of classes read to the driver.
MAX_CLASSES = 100_000


def class_labels(df: DataFrame, label: str = "label") -> list:
    """Sorted distinct labels; fails if there are more than ``MAX_CLASSES``."""
    rows = df.select(label).where(F.col(label).isNotNull()).distinct().limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes")
    return sorted(r[0] for r in rows)


def fit_multinomial(docs: DataFrame, weights: DataFrame, smoothing: float = 1.0,
                    key: str = "path", label: str = "label", term: str = "term",
                    weight: str = "weight", vocabulary_size: int | None = None,
                    vocabulary: DataFrame | None = None) -> DataFrame:
    """``(label, term, log_prior, log_likelihood)`` for every class and term.

    ``docs`` holds one row per training document with its label (documents
    without terms count in the priors); ``weights`` the documents' term
    weights.  The terms are the distinct training terms, or the ``term``
    column of ``vocabulary`` when given; ``D`` is their number unless
    ``vocabulary_size`` is given.
    """
    labels = class_labels(docs, label)
    n_classes = len(labels)
    docs = docs.select(key, label).where(F.col(label).isNotNull())
    priors = docs.groupBy(label).agg(F.count(F.lit(1)).alias("_n_c"))
    n_total = priors.agg(F.sum("_n_c")).first()[0] or 0
    priors = priors.select(label, F.log((F.col("_n_c") + smoothing) /
                                        F.lit(n_total + n_classes * smoothing)).alias("log_prior"))
    rows = weights.select(key, term, weight).join(docs, key)
    vocab = (rows.select(term) if vocabulary is None else vocabulary.select(term)).distinct()
    d = vocabulary_size if vocabulary_size is not None else vocab.count()
    sums = rows.groupBy(label, term).agg(F.sum(weight).alias("_w"))
    totals = sums.groupBy(label).agg(F.sum("_w").alias("_total"))
    grid = vocab.select(term, F.explode(F.array(*[F.lit(c) for c in labels])).alias(label))
    model = (grid.join(sums, [label, term], "left")
             .join(F.broadcast(totals), label, "left")
             .join(F.broadcast(priors), label))
    lik = F.log((F.coalesce(F.col("_w"), F.lit(0.0)) + smoothing) /
                (F.coalesce(F.col("_total"), F.lit(0.0)) + F.lit(d * smoothing)))
    return model.select(label, term, "log_prior", lik.alias("log_likelihood"))


def class_priors(model: DataFrame, label: str = "label") -> DataFrame:
    return model.groupBy(label).agg(F.first("log_prior").alias("log_prior"))


def class_scores(docs: DataFrame, weights: DataFrame, model: DataFrame, key: str = "path",
                 label: str = "label", term: str = "term", weight: str = "weight") -> DataFrame:
    """``(key, label, score)`` for every document and class.

    score = log prior + Σ weight × log likelihood over the document's terms
    that are in the model.  Every document gets a score for every class.
    """
    priors = class_priors(model, label)
    labels = class_labels(priors, label)
    contrib = (weights.select(key, term, weight)
               .join(model.select(label, term, "log_likelihood"), term)
               .groupBy(key, label)
               .agg(F.sum(F.col(weight) * F.col("log_likelihood")).alias("_s")))
    grid = docs.select(key).distinct().select(
        key, F.explode(F.array(*[F.lit(c) for c in labels])).alias(label))
    return (grid.join(contrib, [key, label], "left").join(F.broadcast(priors), label)
            .select(key, label, (F.col("log_prior") + F.coalesce(F.col("_s"), F.lit(0.0))).alias("score")))


def predict_from_scores(scores: DataFrame, key: str = "path", label: str = "label",
                        positive: str | None = None) -> DataFrame:
    """Best class per document (ties to the smaller label), and optionally the
    posterior probability of the ``positive`` class (a softmax of the scores).
    """
    best = F.min(F.struct((-F.col("score")).alias("neg"), F.col(label).alias("lab")))
    aggs = [best["lab"].alias("prediction")]
    if positive is not None:
        aggs += [F.max("score").alias("_m"),
                 F.collect_list(F.struct(F.col(label).alias("lab"), F.col("score").alias("s"))).alias("_all")]
    out = scores.groupBy(key).agg(*aggs)
    if positive is not None:
        denom = F.aggregate(F.transform("_all", lambda x: F.exp(x["s"] - F.col("_m"))),
                            F.lit(0.0), lambda acc, v: acc + v)
        pos = F.filter("_all", lambda x: x["lab"] == F.lit(positive))
        p = F.when(F.size(pos) > 0, F.exp(pos[0]["s"] - F.col("_m")) / denom).otherwise(F.lit(0.0))
        out = out.select(key, "prediction", p.alias(f"p_{positive}"))
    return out


def fit_gaussian(rows: DataFrame, label: str = "label", features: str = "features",
                 var_smoothing: float = 1e-9, by: list[str] | None = None) -> DataFrame:
    """``(*by, label, j, prior, mean, var)``: per-class means and population variances.

    Each variance is raised by ``var_smoothing`` times the largest population
    variance of any feature over all rows (of the same ``by`` group).  With
    ``by`` (for example a fold id), one model per group is fitted in the same
    pass.
    """
    by = by or []
    exploded = rows.select(*by, label, F.posexplode(features).alias("j", "x"))
    per_class = exploded.groupBy(*by, label, "j").agg(
        F.avg("x").alias("mean"), F.var_pop("x").alias("_var"))
    largest = exploded.groupBy(*by, "j").agg(F.var_pop("x").alias("_v")).groupBy(*by).agg(
        F.max("_v").alias("_vmax"))
    counts = rows.groupBy(*by, label).agg(F.count(F.lit(1)).alias("_nc"))
    counts = counts.withColumn("_n", F.sum("_nc").over(Window.partitionBy(*[F.col(c) for c in by] or [F.lit(1)])))
    joined = per_class.join(counts, by + [label])
    if by:
        joined = joined.join(largest, by)
    else:
        vmax = largest.first()["_vmax"] or 0.0
        joined = joined.withColumn("_vmax", F.lit(vmax))
    return joined.select(*by, label, F.col("j").cast("int").alias("j"),
                         (F.col("_nc") / F.col("_n")).alias("prior"), "mean",
                         (F.col("_var") + F.lit(var_smoothing) * F.coalesce(F.col("_vmax"), F.lit(0.0))).alias("var"))


def gaussian_scores(rows: DataFrame, model: DataFrame, key: str = "path",
                    label: str = "label", features: str = "features",
                    by: list[str] | None = None) -> DataFrame:
    """``(key, label, score)``: ln prior + Σ_j normal log density of x_j.

    With ``by``, each row is scored by the model of its own group.
    """
    by = by or []
    x = rows.select(key, *by, F.posexplode(features).alias("j", "x"))
    m = model.select(*by, F.col(label).alias("_c"), "j", "prior", "mean", "var")
    logpdf = (-0.5 * F.log(F.lit(2 * math.pi) * F.col("var"))
              - (F.col("x") - F.col("mean")) ** 2 / (2 * F.col("var")))
    return (x.join(m, by + ["j"])
            .groupBy(key, "_c")
            .agg((F.log(F.first("prior")) + F.sum(logpdf)).alias("score"))
            .withColumnRenamed("_c", label))
