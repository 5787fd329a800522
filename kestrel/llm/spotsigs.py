"""SpotSigs fingerprints: chains of content words that follow common words.

Common words stand everywhere in running prose but hardly in menus or lists, so
the chains after them sign the prose of a text.  Two texts are as alike as the
Jaccard coefficient of their chains.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from kestrel.session import work_dir

# The most common words of English, French, German and Spanish.
ANCHORS = frozenset("""
the of and to a in is that it was for on are with as be at by this from or have an not which
le la les de des du et un une en est que qui dans pour pas sur au avec ce il se sont par plus
der die das und ist den von zu mit sich auf ein eine dem nicht im des es an als auch für sind
el los las y del se por con no su para al lo como más pero sus o este sí porque esta entre
""".split())
CHAIN = 2
FIELDS = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def signatures(text: str) -> frozenset[int]:
    """Hashes of each anchor with the next ``CHAIN`` content words.

    A text without a whole chain is signed by its words, and one without words by
    itself, so only equal texts of that kind share a fingerprint by design.
    """
    words = regex.findall(r"[\p{L}\p{M}]+", text.lower())
    content = [w for w in words if w not in ANCHORS]
    chains, at, last = set(), 0, len(content) - CHAIN
    for word in words:
        if word not in ANCHORS:
            at += 1
        elif at <= last:
            chains.add(" ".join((word, *content[at:at + CHAIN])))
    return frozenset(xxhash.xxh64_intdigest(c) for c in chains or set(words) or {text})


def likeness(a: frozenset[int], b: frozenset[int], least: float = 0.0) -> float:
    """Jaccard coefficient, or 0 where the sizes alone keep it below ``least``."""
    small, large = sorted((a, b), key=len)
    if len(small) < least * len(large):
        return 0.0
    shared = len(small & large)
    return shared / (len(a) + len(b) - shared)


def fingerprint(found: frozenset[int]) -> str:
    return hashlib.blake2b(b"".join(s.to_bytes(8, "little") for s in sorted(found)), digest_size=16).hexdigest()


class NearDuplicates(NamedTuple):
    """Classes of rows with equal signatures, and the links between classes.

    ``members`` has one row for each row of the input, its id and ``fingerprint``, which
    names the class.  ``links`` has ``a``, ``b`` (fingerprints, a < b) and ``likeness``.
    A text that is repeated ten thousand times adds ten thousand members and no link.
    """
    members: DataFrame
    links: DataFrame


def near_duplicates(docs: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> NearDuplicates:
    """All near duplicates of a table: texts with a likeness of ``least`` (above 0) or more.

    Equal sets of signatures are compared once.  Sets are partitioned by length, so
    that only those of similar length meet, and two sets are compared when they share
    one of their rarest signatures: sets that are alike enough cannot differ in all
    of these.  NULL counts as an empty text; rows without id are members like any other.
    """
    spark = docs.sparkSession
    key = docs.schema[id_col].dataType
    fields = pa.schema([("key", to_arrow_type(key)), ("fingerprint", pa.string()), ("found", pa.list_(pa.int64()))])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                found = signatures(text or "")
                rows.append({"key": doc, "fingerprint": fingerprint(found), "found": [s - (1 << 63) for s in found]})
            yield pa.RecordBatch.from_pylist(rows, fields)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch.column("found_a").to_pylist(), batch.column("found_b").to_pylist())
            alike = pa.array([likeness(frozenset(a), frozenset(b), least) for a, b in sets], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), alike], ["a", "b", "likeness"])

    path = work_dir(spark, "signed")
    (docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
     .mapInArrow(sign, f"key {key.simpleString()}, fingerprint string, found array<long>")
     .write.mode("errorifexists").parquet(path))
    rows = spark.read.parquet(path)
    sets = rows.groupBy("fingerprint").agg(F.first("found").alias("found"))

    # The margins keep rounding from shortening a prefix or parting two lengths.
    n = F.size("sorted")
    band = F.floor(F.log(n.cast("double")) / (1e-9 - math.log(least)))
    single = sets.select("fingerprint", F.explode("found").alias("signature"))
    counts = single.groupBy("signature").agg(F.count("*").alias("n"))
    rare = (single.join(counts, "signature").groupBy("fingerprint")
            .agg(F.sort_array(F.collect_list(F.struct("n", "signature"))).alias("sorted"))
            .select("fingerprint", band.alias("band"),
                    F.explode(F.slice("sorted", F.lit(1), (n - F.ceil(n * least - 1e-9) + 1).cast("int"))).alias("s"))
            .where("s.n > 1").select("fingerprint", "band", F.col("s.signature").alias("signature")))
    path = work_dir(spark, "rare")
    rare.write.mode("errorifexists").parquet(path)
    rare = spark.read.parquet(path)
    short = rare.select("signature", F.col("band").alias("at"), F.col("fingerprint").alias("a"))
    long = rare.select("signature", F.explode(F.array(F.col("band") - 1, "band")).alias("at"), "band", F.col("fingerprint").alias("b"))
    met = short.join(long, ["signature", "at"]).where("at < band or a < b").select("a", "b").distinct()
    near = (met.join(sets.select(F.col("fingerprint").alias("a"), F.col("found").alias("found_a")), "a")
            .join(sets.select(F.col("fingerprint").alias("b"), F.col("found").alias("found_b")), "b")
            .select("a", "b", "found_a", "found_b")
            .mapInArrow(compare, "a string, b string, likeness double").where(F.col("likeness") >= least))

    return NearDuplicates(rows.select(F.col("key").alias(id_col), "fingerprint"),
                          near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "likeness"))


class _Signed(NamedTuple):
    key: object
    text: str
    found: frozenset[int]


def _signed(key, text: str | None) -> _Signed:
    return _Signed(key, text or "", signatures(text or ""))


def _compared(doc: _Signed, after: _Signed) -> dict:
    """``doc`` beside its edited text, which ends in the start of the next one."""
    part = len(doc.text) // 4
    edited = doc.text[:len(doc.text) - part] + after.text[:part]
    found = signatures(edited)
    return {"key": doc.key, "n_chars": len(doc.text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": fingerprint(doc.found), "edited_fingerprint": fingerprint(found),
            "near_edited": likeness(doc.found, found), "near_next": likeness(doc.found, after.found)}


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: fingerprints of the text and of an edited copy.

    The edited copy has its last quarter replaced by the start of the next
    document in ascending id order; the first document follows the last.  NULL
    counts as an empty text, rows without id come first, and rows with equal ids
    follow in text order.  Other columns are not carried.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("key"), F.coalesce(text_col, F.lit("")).alias("text"))
    key = source.schema["key"].dataType
    names = ["key", *[f.split()[0] for f in FIELDS.split(", ")]]
    fields = [pa.field("key", to_arrow_type(key)), *zip(names[1:], [pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2])]
    edges = [("part", pa.int32()), ("is_first", pa.bool_()), ("text", pa.string())]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for row in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
                doc = _signed(*row)
                rows.append({"part": part, "is_first": True, "text": doc.text} if last is None else _compared(last, doc))
                last = doc
            yield pa.RecordBatch.from_pylist(rows, pa.schema([*fields, *edges]))
        if last is not None:
            end = {"key": last.key, "part": part, "is_first": False, "text": last.text}
            yield pa.RecordBatch.from_pylist([end], pa.schema([*fields, *edges]))

    def join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_compared(_signed(r["key"], r["text"]), _signed(None, r["next_text"])) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    # Stored once, because a second plan would cut the ranges elsewhere.
    path = work_dir(spark, "signatures")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (source.repartitionByRange(n, "key").sortWithinPartitions("key", "text")
     .mapInArrow(walk, f"key {key.simpleString()}, {FIELDS}, part int, is_first boolean, text string")
     .write.mode("errorifexists").parquet(path))
    stored = spark.read.parquet(path)

    # The last document of a range is followed by the first of the next range:
    # two rows for each range.
    in_order = Window.orderBy("part")
    firsts = stored.where("is_first").select((F.row_number().over(in_order) - 1).alias("at"), F.col("text").alias("next_text"))
    lasts = stored.where("not is_first").select(
        "key", "text", (F.row_number().over(in_order) % F.count("*").over(Window.partitionBy())).alias("at"))
    ends = lasts.join(firsts, "at").select("key", "text", "next_text").mapInArrow(
        join_ends, f"key {key.simpleString()}, {FIELDS}")
    return stored.where("part is null").select(names).union(ends).withColumnRenamed("key", id_col)
