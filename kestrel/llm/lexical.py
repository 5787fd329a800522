"""The best documents for search items, by weighted terms.

Documents are scored in blocks.  In a block, a bitmap for each term tells which
documents hold it; the bitmaps of an item's terms, read across, give every document
its mask of matched terms.  All documents with the same mask share an upper bound of
their score, so masks are evaluated from the highest bound down, until no mask left
can bring a document among the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from kestrel.llm.rows import small_batches
from kestrel.session import work_dir

# Terms are runs of ASCII letters, ASCII digits and all other characters beyond ASCII.
TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
SLICE = 1 << 20
# Items scored in one pass over the documents.
BLOCK_ITEMS = 2_000
# Documents in one block of bitmaps, a multiple of eight.
BLOCK_DOCS = 4_096
# Documents scored at once, and the scale of scores.
STEP = 256
UNIT = 1_000_000_000


def count_terms(text: str | None) -> Counter[bytes]:
    """How often a text holds each term, in UTF-8; ASCII capitals count as small letters."""
    data, counts, at = (text or "").encode().translate(TERM_BYTES), Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + SLICE)
        end = len(data) if end < 0 else end
        counts.update(data[at:end].split())
        at = end
    return counts


def term_weight(n_docs: int, n_holding: int) -> int:
    """Rare terms weigh more; in thousandths."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


class Item(NamedTuple):
    """One search: its places in the vocabulary, and weights times repeats."""
    terms: np.ndarray
    weights: np.ndarray


def _groups(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the distinct rows of ``masks`` (documents, words of 64 bits):
    one document of each group, and the group of every document."""
    group = np.zeros(len(masks), np.int64)
    for column in masks.T:
        _, own = np.unique(column, return_inverse=True)
        _, first, group = np.unique(group * (own.max() + 1) + own, return_index=True, return_inverse=True)
    return first, group


class Block:
    """Term counts of some documents, with a bitmap of documents for each term."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray, norms: np.ndarray, width: int):
        """``lengths`` tells how many of the flat ``terms`` and ``counts`` each document has."""
        self.size, self.width = len(lengths), width
        docs = np.repeat(np.arange(self.size), lengths)
        # In thousandths of a millionth, at most UNIT / 1000 for a term that fills the text.
        shares = UNIT * counts // (1000 * counts + 8 * norms[docs])
        order = np.argsort(docs * width + terms)
        self.keys, self.shares = (docs * width + terms)[order], shares[order]
        self.most = np.zeros(width, np.int64)
        np.maximum.at(self.most, terms, shares)
        self.bitmaps = np.zeros((width, -(-self.size // 8)), np.uint8)
        np.bitwise_or.at(self.bitmaps, (terms, docs >> 3), (128 >> (docs & 7)).astype(np.uint8))

    def scores(self, item: Item, docs: np.ndarray) -> np.ndarray:
        wanted = docs[:, None] * self.width + item.terms
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.shares[at], 0) @ item.weights

    def best(self, item: Item, limit: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``limit`` best with a score of at least ``floor``, and their scores."""
        holding = np.unpackbits(self.bitmaps[item.terms], axis=1, count=self.size)
        some = np.flatnonzero(holding.any(0))
        if not len(some):
            return some, some
        packed = np.packbits(holding[:, some].T, axis=1)
        masks = np.zeros((len(some), -(-packed.shape[1] // 8) * 8), np.uint8)
        masks[:, :packed.shape[1]] = packed
        first, group = _groups(masks.view(np.uint64))
        bounds = (item.weights * self.most[item.terms]) @ holding[:, some[first]].astype(np.int64)

        bound = bounds[group]
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] >= floor]
        docs, scores = [], []
        for at in range(0, len(order), STEP):
            # Equal scores must all be seen, as smaller ids win.
            if bound[order[at]] < floor:
                break
            docs.append(some[order[at:at + STEP]])
            scores.append(self.scores(item, docs[-1]))
            found = np.concatenate(scores)
            if len(found) >= limit:
                floor = max(floor, int(np.partition(found, -limit)[-limit]))
        if not docs:
            return some[:0], some[:0]
        docs, scores = np.concatenate(docs), np.concatenate(scores)
        kept = scores >= floor
        return docs[kept], scores[kept]


def _counted(vocabulary: dict[bytes, int]):
    """Length of each text in terms, and counts of those in the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            lengths, terms, counts = [], [], []
            for text in batch.column("text"):
                found = count_terms(text.as_py())
                lengths.append(sum(found.values()))
                known = sorted((vocabulary[t], n) for t, n in found.items() if t in vocabulary)
                terms.append([t for t, _ in known])
                counts.append([n for _, n in known])
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["key", "length", "terms", "counts"])
    return count


def _ranker(items: list[Item], limit: int, n_docs: int, n_terms: int, width: int, key_type: pa.DataType):
    """The ``limit`` best of the documents of a task, for each item."""
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [([], np.zeros(0, np.int64)) for _ in items]
        parts = (batch.slice(at, BLOCK_DOCS) for batch in batches for at in range(0, batch.num_rows, BLOCK_DOCS))
        for part in parts:
            def flat(name: str) -> np.ndarray:
                return part.column(name).flatten().to_numpy().astype(np.int64)
            length = part.column("length").to_numpy()
            keys = part.column("key").to_pylist()
            per_doc = np.diff(part.column("terms").offsets.to_numpy())
            block = Block(flat("terms"), flat("counts"), per_doc, 25 + 75 * length * n_docs // n_terms, width)
            if not len(block.keys):
                continue
            for i, item in enumerate(items):
                known, points = best[i]
                docs, scores = block.best(item, limit, int(points[-1]) if len(points) == limit else 1)
                if len(docs):
                    every = known + [keys[d] for d in docs]
                    points = np.concatenate((points, scores))
                    order = sorted(range(len(every)), key=lambda j: (-points[j], every[j] is None, every[j]))[:limit]
                    best[i] = [every[j] for j in order], points[order]
        rows = [(i, key, int(score)) for i, (known, points) in enumerate(best) for key, score in zip(known, points)]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), key_type, pa.int64()))], ["item", "key", "score"])
    return rank


def _ranked_block(docs: DataFrame, texts: list[str | None], limit: int) -> DataFrame:
    """Best documents as ``item`` (place in ``texts``), ``key`` and ``score``."""
    spark = docs.sparkSession
    wanted = [count_terms(t) for t in texts]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
    key = docs.schema["key"].dataType
    # Stored once: the counts are read for the weights and again for the scores.
    path = work_dir(spark, "term-counts")
    (docs.mapInArrow(_counted(vocabulary), f"key {key.simpleString()}, length long, terms array<int>, counts array<int>")
     .write.mode("errorifexists").parquet(path))
    stored = spark.read.parquet(path).where("length > 0")
    n_docs, n_terms = stored.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    # One row for each term of the items.
    holding = dict(map(tuple, stored.select(F.explode("terms").alias("t")).groupBy("t").count().collect()))
    items = [Item(np.array([vocabulary[t] for t in terms], np.int64),
                  np.array([n * term_weight(n_docs, holding.get(vocabulary[t], 0)) for t, n in terms.items()], np.int64))
             for terms in wanted]
    return stored.where(F.size("terms") > 0).mapInArrow(
        _ranker(items, limit, n_docs, max(n_terms, 1), len(vocabulary), to_arrow_type(key)),
        f"item int, key {key.simpleString()}, score long")


def top_documents(docs: DataFrame, items: DataFrame, limit: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``limit`` best documents of each item: ``item_col``, ``rank``, ``id_col``, ``score``.

    All documents are searched, and only scores above 0 count.  Of equal scores the
    smaller id ranks first, and rows without id last.  Repeated documents are ranked
    one by one.  Equal rows of ``items`` are one item; rows that share an id but not
    the text are ranked apart.  NULL and empty texts match nothing.  Items are taken
    in blocks of about ``BLOCK_ITEMS``, with one pass over the documents for each.
    """
    source = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    searches = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    blocks = max(1, -(-searches.count() // BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        own = searches.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        rows = own.collect()
        names = docs.sparkSession.createDataFrame(
            [(i, r.item_id) for i, r in enumerate(rows)], f"item int, item_id {searches.schema['item_id'].dataType.simpleString()}")
        first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("key"))
        best = (_ranked_block(source, [r.text for r in rows], limit).withColumn("rank", F.row_number().over(first))
                .where(F.col("rank") <= limit).join(F.broadcast(names), "item"))
        found = best if found is None else found.union(best)
    return found.select(F.col("item_id").alias(item_col), "rank", F.col("key").alias(id_col), "score")
