"""Quality rules: text statistics, base rules and robust multivariate outliers.

The statistics are array expressions over one row's text.  Documents that pass
the base rules are then compared with their own kind: for each language and
source, the centre and covariance of the transformed statistics are estimated
from the more central half of the documents (minimum covariance
determinant), and documents at an extreme Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.rows import unpacked
from kestrel.operators.ordered import bounded_broadcast
from kestrel.session import work_dir

BLANK = r"\x20\x09-\x0D"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

GROUP = ["lang", "source"]
# Share of a group's documents that the estimates rest on, and the number of
# times that this core is chosen anew.
CORE = 0.5
STEPS = 3
# Documents of the whole table that count towards each group's estimates, so
# that a group of a few documents is judged by what is usual everywhere.
PRIOR = 50.0
# Of the chi-squared distribution with four degrees of freedom, one for each
# statistic: its median, and the squared distance that one in 10,000 exceeds.
CHI2_MEDIAN = 3.3567
CUTOFF = 23.513


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for the row."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found at least twice."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(windows: Column) -> Column:
            return F.filter(windows, lambda x, j: x["h"].eqNullSafe(F.get(windows, j - 1)["h"])
                            | x["h"].eqNullSafe(F.get(windows, j + 1)["h"]))

        def length(at: Column) -> Column:
            new = F.transform(at, lambda x, j: F.coalesce(
                F.least(x - F.get(at, j - 1), F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(new, F.lit(0), lambda total, n: total + n)

        return once(F.sort_array(F.transform(once(placed, again), lambda x: x["i"])), length)

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                         lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    # Most texts repeat no window; a set of the hashes shows that without a sort.
    return F.when(F.size(words) <= WINDOW, 0).otherwise(once(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def text_statistics(text: Column) -> Column:
    """Struct of counts over the whole text; all are 0 for NULL."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK}]"))

    def counts(words: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.char_length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": once(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))),
            "n_repeat_words": repeated_words(words),
            "n_distinct": F.size(F.array_distinct(words)),
            "n_marks": F.regexp_count(text, F.lit(rf"[^\p{{L}}\p{{M}}{BLANK}]")),
        }
        return F.struct(*[v.cast("long").alias(k) for k, v in values.items()])

    return once(F.array_remove(F.split(text, f"[{BLANK}]+"), ""), counts)


def transformed(s: Column) -> list[tuple[Column, float]]:
    """Transformed statistics and the spread below which each is not judged.

    Each is a count against the words, started at a few words so that the
    chance of short texts weighs less.
    """
    words = s["n_words"] + 20.0
    return [
        (F.log1p(s["n_symbols"] / words), 0.1),
        (F.log((s["word_chars"] + 100.0) / words), 0.1),
        (F.log1p(s["n_marks"] / words), 0.1),
        (F.log((s["n_distinct"] + 20.0) / words), 0.1),
    ]


def _factors(core: DataFrame, floors: list[float]) -> DataFrame:
    """Centre ``m<i>`` and Cholesky factor ``l<i><j>`` of each group's covariance."""
    k = range(len(floors))
    pairs = list(combinations_with_replacement(k, 2))
    groups = core.groupBy(*GROUP).agg(
        F.count("*").alias("n"), *[F.sum(f"x{i}").alias(f"s{i}") for i in k],
        *[F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"q{i}{j}") for i, j in pairs])
    everything = Window.partitionBy()  # over one row for each group

    def mean(name: str) -> Column:
        overall = F.sum(name).over(everything) / F.sum("n").over(everything)
        return (F.col(name) + PRIOR * overall) / (F.col("n") + PRIOR)

    out = groups.select(*GROUP, *[mean(f"s{i}").alias(f"m{i}") for i in k],
                        *[mean(f"q{i}{j}").alias(f"c{i}{j}") for i, j in pairs])
    for i, j in pairs:  # row i of the upper triangle gives column i of the factor
        rest = F.col(f"c{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}")
        for a in range(i):
            rest = rest - F.col(f"l{i}{a}") * F.col(f"l{j}{a}")
        if i == j:
            value = F.sqrt(F.greatest(rest, F.lit(0.0)) + floors[i] ** 2)
        else:
            value = rest / F.col(f"l{i}{i}")
        out = out.withColumn(f"l{j}{i}", value)
    return out.drop(*[f"c{i}{j}" for i, j in pairs])


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Join on language and source, where NULL is a value like any other."""
    named = groups.withColumnsRenamed({g: f"g_{g}" for g in GROUP})
    same = [F.col(g).eqNullSafe(F.col(f"g_{g}")) for g in GROUP]
    return df.join(bounded_broadcast(named), same[0] & same[1], "left").drop(*[f"g_{g}" for g in GROUP])


def _with_distance(df: DataFrame, factors: DataFrame, k: int) -> DataFrame:
    """``d2``: squared Mahalanobis distance, by forward substitution."""
    out = _with_groups(df, factors)
    for i in range(k):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"z{j}")
        out = out.withColumn(f"z{i}", rest / F.col(f"l{i}{i}"))
    d2 = sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(1, k)), F.col("z0") * F.col("z0"))
    return out.withColumn("d2", d2).drop(*[c for c in out.columns if c[0] in "mlz" and c[1:].isdigit()])


def robust_distances(points: DataFrame, floors: list[float]) -> DataFrame:
    """Factors of the minimum-covariance-determinant estimate and its ``scale``.

    ``points`` holds ``lang``, ``source`` and ``x0``, ``x1``, ...  The first core
    lies nearest to the medians; each step keeps the share ``CORE`` of a group
    that lies nearest to the estimate before.  ``scale`` is the median distance
    against that of a normal cloud.
    """
    k = len(floors)
    middles = _stored(points.groupBy(*GROUP).agg(
        *[F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(k)]), "medians")
    near = _with_groups(points, middles)
    off = [(F.col(f"x{i}") - F.col(f"m{i}")) / F.lit(floors[i]) for i in range(k)]
    measured = near.withColumn("d2", sum((o * o for o in off[1:]), off[0] * off[0])) \
        .drop(*[f"m{i}" for i in range(k)])
    for _ in range(STEPS):
        edge = measured.groupBy(*GROUP).agg(F.percentile_approx("d2", CORE, 1000).alias("edge"))
        core = _with_groups(measured, _stored(edge, "cores")).where("d2 <= edge")
        factors = _stored(_factors(core, floors), "factors")
        measured = _with_distance(points, factors, k)
    scale = measured.groupBy(*GROUP).agg(
        F.greatest(F.percentile_approx("d2", 0.5, 1000) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
    return _with_groups(factors, _stored(scale, "scales"))


def quality_verdicts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     source_col: str = "source", keep_text: bool = True) -> DataFrame:
    """``docs`` with text counts, ``base_failed``, ``distance`` and ``kept``.

    A text fails the base rules with fewer than ten words, or with over a fifth
    of its words in repeated windows of five; so NULL and blank texts fail.
    ``distance`` is the squared robust distance from the documents of the same
    language and source (NULL is a value of its own), and NULL where the base
    rules fail.  Repeated rows each get their verdict.  Result columns replace
    input columns of the same name.
    """
    kept = docs if keep_text else docs.drop(text_col)
    counted = _stored(docs.select(
        F.struct(*kept.columns).alias("row"), F.col(lang_col).alias("lang"),
        F.col(source_col).alias("source"), text_statistics(F.col(text_col)).alias("s")), "statistics")
    s = F.col("s")
    failed = (s["n_words"] < MIN_WORDS) | \
        (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])
    values = transformed(s)
    floors = [floor for _, floor in values]
    judged = counted.withColumn("base_failed", failed) \
        .withColumns({f"x{i}": x for i, (x, _) in enumerate(values)})
    points = judged.where(~F.col("base_failed")).select(*GROUP, *[f"x{i}" for i in range(len(values))])
    measured = _with_distance(judged, robust_distances(points, floors), len(values))
    distance = F.when(~F.col("base_failed"), F.col("d2") / F.col("scale"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return unpacked(measured, **{c: s[c] for c in counts}, base_failed="base_failed",
                    distance=distance, kept=F.coalesce(distance <= CUTOFF, F.lit(False)))
