"""Jobs over the document, page and conversation tables.

Each job applies one operator to every row of its table below ``root`` and
returns one row per document or page, with digests in place of long results.
"""

from __future__ import annotations

import os
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (bpe, language, lexical, mixing, pii, quality, quality_model, simhash, spotsigs, token_files,
                         warc)
from kestrel.session import read_table, work_dir

SIMHASH_SHINGLE = 4
SIMHASH_RADIUS = 4
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
GOOD_SCORE = 0.7


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    groups = simhash.near_duplicate_groups(docs, SIMHASH_SHINGLE, SIMHASH_RADIUS, keep_text=False)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id", "is_first")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs, keep_text=False).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text counts and quality verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return quality.quality_verdicts(docs, keep_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")


def byte_bpe_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    ranks = bpe.read_ranks(tokenizer_file(BYTE_RANKS))
    tokens = bpe.encode_texts(read_table(spark, root, "documents"), ranks)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Spans of personal data in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs, keep_text=False)

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed("exact").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives and return what the archives hold."""
    folder = work_dir(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), folder, "2026-03-31T00:00:00Z")
    stored = F.col("payload").isNotNull()
    return warc.read_archives(spark, folder).select(
        F.col("id").cast("long").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents and return place and checksum of each."""
    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: zlib.crc32(x.astype("<u4").tobytes()))

    folder = work_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, root, "documents"), folder, tokenizer_file(WORD_VOCABULARY),
                             END_OF_DOCUMENT)
    return token_files.read_tokens(spark, folder).select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32"))


def held_out(id_col: str) -> Column:
    """A quarter of all documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chance of every document to be as good as those that are labelled good."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    good = (read_table(spark, root, "labels").where(~held_out("doc_id")).groupBy("doc_id")
            .agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id"))
    model = quality_model.fit(docs.where(~held_out("doc_id")), good)
    return quality_model.score_quality(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return lexical.top_documents(docs, read_table(spark, root, "benchmark"), limit=10)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is never learned from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language.detect_languages(docs, ~held_out & F.col("doc_id").isNotNull())
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                        (F.greatest(F.size("runs") - 1, F.lit(0))).alias("n_switches"))


def edited_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return spotsigs.compare_with_edits(read_table(spark, root, "documents"))
