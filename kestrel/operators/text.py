"""Document terms, term frequencies and TF-IDF in long form.

Documents become ``(doc, pos, term)`` rows; term weights are kept as
``(doc, term, weight)`` rows rather than hashed vectors, so the vocabulary
is exact and every step is a join or an aggregation that Spark distributes.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import TOKEN_PATTERN, is_all_letters, trim_ws


def stop_words(words: DataFrame, list_name: str = "stop") -> DataFrame:
    """Stop words, trimmed and lower-cased, once each."""
    return (words.where(F.col("list_name") == list_name)
            .select(F.lower(trim_ws(F.col("word"))).alias("term")).distinct())


def lemma_table(words: DataFrame, list_name: str = "lemma") -> DataFrame:
    """``(form, lemma)``: inflected form (trimmed, lower-cased) to base form."""
    return (words.where(F.col("list_name") == list_name)
            .select(F.lower(trim_ws(F.col("word"))).alias("form"), F.col("lemma"))
            .groupBy("form").agg(F.min("lemma").alias("lemma")))


def corpus_terms(docs: DataFrame, stops: DataFrame, lemmas: DataFrame | None = None,
                 key: str = "path", text: str = "text", min_len: int = 3) -> DataFrame:
    """``(key, pos, term)``: base-form terms without stop words or short tokens.

    Tokens are runs of letters and digits, numbered in text order, lower-cased
    and mapped to their lemma.  A term must be all letters, at least
    ``min_len`` long and not a stop word.  Word lists are small fixed tables
    and are broadcast.
    """
    toks = docs.select(key, F.posexplode(F.regexp_extract_all(F.col(text), F.lit(TOKEN_PATTERN), 0))
                       .alias("pos", "_tok"))
    toks = toks.select(key, (F.col("pos") + 1).cast("long").alias("pos"),
                       F.lower("_tok").alias("_tok"))
    if lemmas is not None:
        toks = (toks.join(F.broadcast(lemmas), toks["_tok"] == lemmas["form"], "left")
                .select(key, "pos", F.coalesce(F.col("lemma"), F.col("_tok")).alias("term")))
    else:
        toks = toks.withColumnRenamed("_tok", "term")
    kept = toks.where(is_all_letters(F.col("term")) & (F.length("term") >= min_len))
    return kept.join(F.broadcast(stops), "term", "left_anti").select(key, "pos", "term")


def term_frequencies(terms: DataFrame, key: str = "path") -> DataFrame:
    """``(key, term, tf)``: occurrences of each term in each document."""
    return terms.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def hashed_frequencies(docs: DataFrame, terms: DataFrame, num_features: int, key: str = "path",
                       output: str = "features") -> DataFrame:
    """``docs`` with term counts as sparse vectors of fixed length.

    A term's place in the vector is a hash of it, so there is no vocabulary; terms
    may share a place.  Documents without terms get an empty vector.
    """
    lists = terms.groupBy(key).agg(F.collect_list("term").alias("_terms"))
    every = docs.join(lists, key, "left").withColumn("_terms", F.coalesce("_terms", F.array().cast("array<string>")))
    return HashingTF(numFeatures=num_features, inputCol="_terms", outputCol=output).transform(every).drop("_terms")


def fit_idf(tf: DataFrame, n_docs: int, key: str = "path") -> DataFrame:
    """``(term, df, idf)`` with ``idf = ln((N + 1) / (df + 1))``.

    ``tf`` holds the training documents only; ``n_docs`` counts them,
    including documents without terms.
    """
    df = tf.groupBy("term").agg(F.countDistinct(key).alias("df"))
    return df.withColumn("idf", F.log((F.lit(n_docs + 1.0)) / (F.col("df") + 1.0)))


def tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``(key…, term, tf, idf, weight)``; terms unknown to the IDF are dropped."""
    return (tf.join(idf.select("term", "idf"), "term")
            .withColumn("weight", F.col("tf") * F.col("idf")))


def l2_normalize(weights: DataFrame, key: str = "path", weight: str = "weight") -> DataFrame:
    """Scale each document's weights to unit length; an all-zero document keeps 0."""
    norm = F.sqrt(F.sum(F.col(weight) * F.col(weight)).over(Window.partitionBy(key)))
    return weights.withColumn(weight, F.when(norm > 0, F.col(weight) / norm).otherwise(F.lit(0.0)))


def label_index(docs: DataFrame, label: str = "label") -> DataFrame:
    """``(label, idx, n_docs)``: distinct labels numbered alphabetically from 0.

    The window runs over one row per label, a table as small as the label set.
    """
    counts = docs.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias("n_docs"))
    w = Window.orderBy(F.col(label))
    return counts.select(label, (F.row_number().over(w) - 1).cast("int").alias("idx"), "n_docs")


def idf_value(n_docs: int, df: int) -> float:
    """Scalar form of the IDF formula, for checks."""
    return math.log((n_docs + 1.0) / (df + 1.0))
