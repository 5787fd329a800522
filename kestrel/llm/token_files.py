"""Token ids in Parquet files that can be read in parts.

The ids of a document are one list value.  Files hold ranges of ascending
document ids, in small row groups and pages with a page index, so a reader can
take some documents, or only their lengths, without touching the other pages.
Ids are dictionary-encoded; the ascending columns are delta-encoded.
"""

from __future__ import annotations

import re
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kestrel.llm.rows import small_batches

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
ENCODING = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(ROW_GROUP_BYTES),
    "parquet.page.size": str(PAGE_BYTES),
    **{f"parquet.enable.dictionary#{c}": "false" for c in ("key", "part", "place", "n_tokens")},
}
# Words whose ids a Python worker remembers before it starts afresh, and words whose ids are lists at one time.
CACHE_WORDS = 800_000
STEP_WORDS = 20_000
# Small letters from a to z and from ß to ÿ, then marks: the tokenizer only parts the two.
PLAIN_WORD = re.compile(rb"((?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])*)([!-/:-@\[-`{-~]*)").fullmatch


class _Places(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes | None) -> int:
        self[word] = place = len(self)
        return place


class WordIds:
    """Ids of distinct words, end to end in one array.

    This kind of tokenizer never joins characters across white space, so each
    word is encoded once.  Plain words go straight to the library's model, as
    its other steps take several times as long and would not change them.
    """

    def __init__(self, library: Tokenizer, end_id: int):
        self.library, self.model, self.end_id = library, library.model, end_id
        # The model reads bytes as letters; those of ASCII stand for themselves.
        split = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        lead, *_ = split("à")[0][0]
        self.letters = "".join([*map(chr, range(0x80)), *(split(chr(b + 0x40))[0][0][1] for b in range(0x80, 0xc0)),
                                *(lead if b == 0xc3 else "\ufffe" for b in range(0xc0, 0x100))])
        self.clear()

    def clear(self) -> None:
        # The end of a document stands at the first place, like a word.
        self.places = _Places({None: 0})
        self.marks = {b"": []}
        self.ids, self.starts, self.counts = np.array([self.end_id], np.int32), np.zeros(1, np.int64), np.ones(1, np.int64)

    def _piece(self, piece: bytes) -> list[int]:
        return [token.id for token in self.model.tokenize(charmap_decode(piece, "strict", self.letters)[0])]

    def _word(self, word: bytes) -> list[int]:
        plain = PLAIN_WORD(word)
        if not plain:
            return self.library.encode(word.decode(), add_special_tokens=False).ids
        letters, marks = plain.groups()
        if marks not in self.marks:
            self.marks[marks] = self._piece(marks)
        return self._piece(letters) + self.marks[marks] if letters else self.marks[marks]

    def _learn(self) -> None:
        """Encode the words that have a place but no ids yet."""
        new = islice(self.places, len(self.counts), None)
        ids, counts = [self.ids], [self.counts]
        while found := [self._word(w) for w in islice(new, STEP_WORDS)]:
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32, counts[-1].sum()))
        self.ids, self.counts = np.concatenate(ids), np.concatenate(counts)
        self.starts = np.cumsum(self.counts) - self.counts

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` end to end, and the number of ids of each."""
        if len(self.places) > CACHE_WORDS:
            self.clear()
        words = [t.split() for t in texts]
        for own in words:
            own.append(None)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        index = np.fromiter(map(self.places.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
        if len(self.places) > len(self.counts):
            self._learn()
        n = self.counts[index]
        ends = np.cumsum(n)
        ids = self.ids[np.repeat(self.starts[index] - ends + n, n) + np.arange(ends[-1])]
        return ids, np.add.reduceat(n, np.cumsum(sizes) - sizes)


@lru_cache(maxsize=1)
def _known_words(vocabulary: str, end_id: int) -> WordIds:
    """Kept between the tasks of a Python worker, which share most of their common words."""
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    return WordIds(library, end_id)


def _small_letters(text: bytes) -> bytes:
    """ASCII capitals as small letters, which the tokenizer makes of them anyway; not where
    combining marks follow letters, as some join only small ones."""
    return text if b"\xcc" in text else text.lower()


def _encoder(vocabulary: str, end_id: int, key_type: pa.DataType):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known_words(vocabulary, end_id)
        part, place = TaskContext.get().partitionId(), 0
        for batch in small_batches(batches, "text"):
            if not batch.num_rows:
                continue
            ids, lengths = known.encode([_small_letters((t.as_py() or "").encode()) for t in batch.column("text")])
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").cast(key_type), pa.array([part] * len(ends), pa.int32()), pa.array(place + ends - lengths),
                 pa.array(lengths), pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(ids))],
                ["key", "part", "place", "n_tokens", "ids"])
            place += int(ends[-1])
    return encode


def write_tokens(docs: DataFrame, folder: str, vocabulary_file: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode ``docs`` and write them in ascending id order to the new ``folder``.

    ``end_id`` closes every document; a NULL or empty text has no other id.
    Rows without id come first, and rows with equal ids follow in text order.
    """
    source = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    field = source.schema["key"].dataType
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Rows that share an id, or have none, are split by the start of their text.
    (source.repartitionByRange(n, "key", F.substring("text", 1, 64)).sortWithinPartitions("key", "text")
     .mapInArrow(_encoder(Path(vocabulary_file).read_text(encoding="utf-8"), end_id, to_arrow_type(field)),
                 f"key {field.simpleString()}, part int, place long, n_tokens long, ids array<int>")
     .write.options(**ENCODING).mode("errorifexists").parquet(folder))


def read_tokens(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids``.

    Filters on ``id_col`` reach the page index, and unused columns are not read.
    """
    stored = spark.read.parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return stored.join(F.broadcast(offsets), "part").select(
        F.col("key").alias(id_col), (F.col("place") + F.col("offset")).alias("start"), "n_tokens", "ids")
