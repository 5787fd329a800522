"""Byte-level BPE of whole texts, with each distinct word encoded once.

Texts are cut into pre-tokens in blocks of documents.  A block is stored as its
distinct words and, for every document, the places of its words in that list.
The words of all blocks are shuffled by word, so that each distinct word of the
whole table is encoded once; its ids return to the blocks that hold it, where
the documents are put together again by position.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from kestrel.session import work_dir

# The split pattern that belongs to the published rank files, with \s spelled
# out as the Unicode white-space property.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A block ends with the document that brings it over one of these sizes.
BLOCK_WORDS = 4_000_000
BLOCK_DISTINCT = 800_000
# Token ids in one outgoing batch.
BATCH_IDS = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


def _packed(numbers: np.ndarray) -> bytes:
    """Most numbers are small, so their bytes compress best sorted by significance."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 9)


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _in_short_order(words: list[str], places: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Words and places renumbered to compress well: frequent words get numbers of
    one or two bytes, and words with equally long numbers stand in order."""
    by_count = np.argsort(-np.bincount(places, minlength=len(words)), kind="stable")
    order = [i for part in np.split(by_count, (1 << 8, 1 << 16)) for i in sorted(part.tolist(), key=words.__getitem__)]
    number = np.empty(len(words), np.uint32)
    number[order] = np.arange(len(words), dtype=np.uint32)
    return [words[i] for i in order], number[places]


def _cut_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cut = regex.compile(SPLIT).findall
    schema = None

    def block() -> pa.RecordBatch:
        ordered, places = _in_short_order(list(words), np.concatenate(found))
        return pa.RecordBatch.from_arrays([
            pa.array([uuid.uuid4().int >> 65], pa.int64()), pa.array([ordered], pa.list_(pa.string())),
            pa.array([keys], pa.list_(schema.field("key").type)),
            pa.array([[len(f) for f in found]], pa.list_(pa.int32())), pa.array([_packed(places)], pa.binary()),
        ], ["block", "words", "keys", "lengths", "places"])

    words, keys, found, size = {}, [], [], 0
    for batch in batches:
        schema = batch.schema
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
            parts = cut(text.as_py() or "")
            found.append(np.fromiter((words.setdefault(w, len(words)) for w in parts), np.uint32, len(parts)))
            keys.append(key)
            size += len(parts)
            if size >= BLOCK_WORDS or len(words) >= BLOCK_DISTINCT:
                yield block()
                words, keys, found, size = {}, [], [], 0
    if keys:
        yield block()


def _word_encoder(ranks: dict[bytes, int]):
    """Encode runs of equal words once; one row for each block in a batch."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        last, ids = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            encoded = []
            for word in batch.column("word").to_pylist():
                if word != last:
                    last, ids = word, pieces._encode_single_piece(word)
                encoded.append(ids)
            blocks = batch.column("block").to_numpy()
            order = np.argsort(blocks, kind="stable")
            cuts = np.flatnonzero(np.diff(blocks[order])) + 1
            places = batch.column("place").to_numpy()
            rows = []
            for part in np.split(order, cuts):
                own = [encoded[i] for i in part]
                rows.append((int(blocks[part[0]]), _packed(places[part]),
                             _packed(np.fromiter(map(len, own), "<u4", len(own))),
                             _packed(np.fromiter((i for e in own for i in e), "<u4"))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 3))],
                ["block", "places", "counts", "ids"])
    return encode


def _reassembler(key_type: pa.DataType):
    """Documents of each block from its word ids."""
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(keys, parts):
            offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
            values = pa.array(np.concatenate(parts).astype(np.int32))
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, key_type), pa.ListArray.from_arrays(pa.array(offsets), values)], ["key", "ids"])

        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            parts = [[_unpacked(part[c]) for c in ("places", "counts", "ids")] for part in row["words"] or []]
            places, counts, ids = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0, np.int64)] * 3
            count, start = np.zeros((2, len(places)), np.int64)
            count[places] = counts
            start[places] = np.cumsum(counts, dtype=np.int64) - counts
            every, at = _unpacked(row["places"]), 0
            keys, parts, size = [], [], 0
            for key, length in zip(row["keys"], row["lengths"]):
                own = every[at:at + length]
                at += length
                n = count[own]
                parts.append(ids[np.repeat(start[own] - np.cumsum(n) + n, n) + np.arange(n.sum())])
                keys.append(key)
                size += len(parts[-1])
                if size >= BATCH_IDS:
                    yield batch_of(keys, parts)
                    keys, parts, size = [], [], 0
            if keys:
                yield batch_of(keys, parts)
    return assemble


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and ``ids``, the token ids of the text.

    Other columns are not carried.  A NULL or empty text has no ids; repeated
    rows and rows without id are encoded like any other.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    key = source.schema["key"].dataType.simpleString()
    # Stored in buckets, so that the word ids move to the blocks and not the reverse.
    # The table's name serves to read the buckets; its files stay when it is dropped.
    name = f"word_blocks_{uuid.uuid4().hex}"
    (source.mapInArrow(_cut_into_blocks, f"block long, words array<string>, keys array<{key}>, "
                                         "lengths array<int>, places binary")
     .write.format("parquet").option("compression", "zstd").option("parquet.compression.codec.zstd.level", "9")
     .option("path", work_dir(spark, "word-blocks"))
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").saveAsTable(name))
    blocks = spark.table(name)
    spark.sql(f"DROP TABLE {name}")

    words = blocks.select("block", F.posexplode("words").alias("place", "word"))
    encoded = (words.repartition("word").sortWithinPartitions("word")
               .mapInArrow(_word_encoder(ranks), "block long, places binary, counts binary, ids binary"))
    # One list for each block, which the sizes above bound.
    dictionaries = encoded.groupBy("block").agg(F.collect_list(F.struct("places", "counts", "ids")).alias("words"))
    return (blocks.select("block", "keys", "lengths", "places").join(dictionaries, "block", "left")
            .mapInArrow(_reassembler(to_arrow_type(source.schema["key"].dataType)), f"key {key}, ids array<int>")
            .withColumnRenamed("key", id_col))


def decode_ids(ids: Column, ranks: dict[bytes, int]) -> Column:
    """Bytes of a list of token ids, from the token-byte table; NULL stays NULL.

    The table is as large as the vocabulary and travels with the function.
    """
    table = {rank: token for token, rank in ranks.items()}

    @F.pandas_udf("binary")
    def decode(lists: pd.Series) -> pd.Series:
        return lists.map(lambda x: None if x is None else b"".join(map(table.__getitem__, x.tolist())))

    return decode(ids)
