"""Token ids against the tiktoken library, and the round trip back to the text."""

import os
import random

import tiktoken
from pyspark.sql import functions as F

from kestrel.llm import bpe

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def test_ids_equal_the_library_and_decode_back(spark, monkeypatch):
    rng = random.Random(8)
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["don't", " we'll", "''s", "  ", "\n", "\x1c", "\x85", " ", "é", "é", "😀", "12", "½", "漢字",
           "<|endoftext|>", "​", "a" * 300, "!'s", " ", "the", " the", "\t", "　", "\x00"]
    texts = [None, "", " ", "the " * 50_000] + ["".join(rng.choices(odd, k=rng.randrange(60))) for _ in range(400)]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(None, "no id", "y", 1), (3, "twice", "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, block long").repartition(3)
    out = bpe.encode_texts(docs, ranks).withColumn("back", bpe.decode_ids(F.col("ids"), ranks)).collect()
    got = sorted((str(r.doc_id), r.ids, bytes(r.back)) for r in out)
    want = sorted((str(i), library.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in rows)
    assert got == want


def test_empty_table(spark):
    assert bpe.encode_texts(spark.createDataFrame([], "doc_id string, text string"), {b"a": 0}).count() == 0
