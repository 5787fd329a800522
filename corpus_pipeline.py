"""Raw documents to training tokens, in stages.

Each stage takes the documents that the one before kept and returns documents
again; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import bpe, jobs, mixing, pii, quality, simhash
from kestrel.session import read_table, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.quality_verdicts(docs).where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    groups = simhash.near_duplicate_groups(docs, jobs.SIMHASH_SHINGLE, jobs.SIMHASH_RADIUS)
    return groups.where("is_first").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the kind of personal data in its place, and ``n_chars`` to match."""
    found = pii.find_personal_data(docs).withColumn("text", pii.redacted(F.col("text"), F.col("spans")))
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeated(mixing.mix_sources(docs)).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_texts(docs, bpe.read_ranks(jobs.tokenizer_file(jobs.BYTE_RANKS)))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("source mix", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each stage's result is stored for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = work_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.mode("errorifexists").parquet(path)
        docs = spark.read.parquet(path)
    return docs
