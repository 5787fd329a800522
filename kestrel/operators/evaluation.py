"""Classifier evaluation: accuracy, confusion matrix, per-class report and
areas under the ROC and precision-recall curves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.ordered import running_totals


def accuracy(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """One row: ``n`` and the share of rows with ``pred == label`` (NULL if none)."""
    hit = F.when(F.col(pred) == F.col(label), 1.0).otherwise(0.0)
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def confusion_matrix(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """``(actual, predicted, n)`` for every pair that occurs."""
    return df.groupBy(F.col(label).alias("actual"), F.col(pred).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))


def class_report(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """Per class: tp, fp, fn, precision, recall, f1 and false positive rate.

    Built from the confusion matrix, whose size is bounded by the square of
    the class count; 0/0 gives NULL.
    """
    cm = confusion_matrix(df, label, pred)
    actual = cm.groupBy(F.col("actual").alias("label")).agg(F.sum("n").alias("_a"))
    predicted = cm.groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("_p"))
    tp = cm.where(F.col("actual") == F.col("predicted")).select(
        F.col("actual").alias("label"), F.col("n").alias("tp"))
    total = F.sum(F.coalesce("_a", F.lit(0))).over(Window.partitionBy(F.lit(1)))
    rep = (actual.join(predicted, "label", "full").join(tp, "label", "left")
           .select("label", F.coalesce("tp", F.lit(0)).cast("long").alias("tp"),
                   (F.coalesce("_p", F.lit(0)) - F.coalesce("tp", F.lit(0))).cast("long").alias("fp"),
                   (F.coalesce("_a", F.lit(0)) - F.coalesce("tp", F.lit(0))).cast("long").alias("fn"),
                   total.alias("_total")))
    tn = F.col("_total") - F.col("tp") - F.col("fp") - F.col("fn")
    precision = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    out = rep.select("label", "tp", "fp", "fn", precision.alias("precision"), recall.alias("recall"),
                     F.try_divide(F.col("fp").cast("double"), F.col("fp") + tn).alias("fpr"))
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select("label", "tp", "fp", "fn", "precision", "recall", f1.alias("f1"), "fpr")


def binary_auc(df: DataFrame, positive: F.Column, score: str = "score") -> DataFrame:
    """One row: trapezoid areas under the ROC and precision-recall curves.

    Thresholds are the distinct scores from high to low; tied rows enter
    together.  Rows are first reduced to one per distinct score, and running
    counts are computed without a single-partition window.
    """
    per_score = df.groupBy(F.col(score).alias("_s")).agg(
        F.sum(F.when(positive, 1).otherwise(0)).alias("_pos"),
        F.sum(F.when(positive, 0).otherwise(1)).alias("_neg"))
    cum = running_totals(per_score, [F.col("_s").desc()],
                         {"tp": F.col("_pos"), "fp": F.col("_neg")})
    tp, fp = F.col("cum_tp").cast("double"), F.col("cum_fp").cast("double")
    tp0, fp0 = tp - F.col("_pos"), fp - F.col("_neg")
    prec = tp / (tp + fp)
    prec0 = F.when(tp0 + fp0 > 0, tp0 / (tp0 + fp0)).otherwise(prec)
    pieces = cum.select(
        (F.col("_neg") * (tp + tp0) / 2.0).alias("_roc"),
        (F.col("_pos") * (prec + prec0) / 2.0).alias("_pr"),
        F.col("_pos"), F.col("_neg"))
    totals = pieces.agg(F.sum("_roc").alias("roc"), F.sum("_pr").alias("pr"),
                        F.sum("_pos").alias("P"), F.sum("_neg").alias("N"))
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return totals.select(F.when(ok, F.col("roc") / (F.col("P") * F.col("N"))).alias("roc_auc"),
                         F.when(ok, F.col("pr") / F.col("P")).alias("pr_auc"))
