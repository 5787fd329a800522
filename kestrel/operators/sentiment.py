"""Lexicon sentiment of sentences and documents.

Each sentence gets a class 0..4: 2 plus the summed lexicon weights of its
words, rounded and clamped.  A document takes the class of its longest
sentence.  Words meet the lexicon in a join and are summed by document and
sentence, so documents already partitioned by their key are not shuffled
again while the lexicon is small enough to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.sentiment import is_polar, sentiment_label, sentiment_rating
from kestrel.functions.text import TOKEN_PATTERN, sentences, trim_ws


def lexicon_table(words: DataFrame) -> DataFrame:
    """``(word, weight)``: lexicon words lower-cased and trimmed, largest weight."""
    return (words.where(F.col("list_name") == "lexicon")
            .select(F.lower(trim_ws(F.col("word"))).alias("word"), F.col("weight"))
            .groupBy("word").agg(F.max("weight").alias("weight")))


def _classify(total):
    raw = F.round(F.lit(2.0) + F.coalesce(total, F.lit(0.0)))
    return F.least(F.lit(4), F.greatest(F.lit(0), raw.cast("int")))


def _scored(docs: DataFrame, lexicon: DataFrame, key: str, text: str) -> DataFrame:
    """Every sentence with its class; documents without sentences keep one row of NULLs."""
    words = F.regexp_extract_all(F.lower("_s"), F.lit(TOKEN_PATTERN), 0)
    each = (docs.select(key, F.posexplode_outer(sentences(F.col(text))).alias("pos", "_s"))
            .select(key, (F.col("pos") + 1).cast("int").alias("pos"), F.length("_s").cast("int").alias("length"),
                    F.explode_outer(words).alias("word")))
    return (each.join(lexicon.select("word", "weight"), "word", "left").groupBy(key, "pos")
            .agg(F.first("length").alias("length"), F.sum("weight").alias("_sum"))
            .select(key, "pos", "length", F.when(F.col("pos").isNotNull(), _classify(F.col("_sum"))).alias("cls")))


def sentence_sentiment(docs: DataFrame, lexicon: DataFrame, key: str = "post_id",
                       text: str = "text") -> DataFrame:
    """``(key, pos, length, cls)`` for every non-empty sentence of every document."""
    return _scored(docs, lexicon, key, text).where("pos is not null")


def document_class(sentence_scores: DataFrame, key: str = "post_id") -> DataFrame:
    """Class of each document's longest sentence; the earliest wins ties."""
    return sentence_scores.groupBy(key).agg(
        F.max_by("cls", F.struct(F.col("length"), -F.col("pos"))).alias("cls"))


def document_sentiment(docs: DataFrame, lexicon: DataFrame, key: str = "post_id",
                       text: str = "text", keep_text: bool = False) -> DataFrame:
    """``(key, cls, label, rating)`` for every document; NULL class without sentences.

    ``key`` is unique in ``docs``.  ``keep_text`` joins the texts back.
    """
    classes = document_class(_scored(docs, lexicon, key, text), key)
    if keep_text:
        classes = docs.select(key, text).join(classes, key)
    return classes.select("*", sentiment_label(F.col("cls")).alias("label"),
                          sentiment_rating(F.col("cls")).alias("rating"))


def polar_only(df: DataFrame, cls: str = "cls") -> DataFrame:
    """Drop neutral and unscored rows."""
    return df.where(is_polar(F.col(cls)))
