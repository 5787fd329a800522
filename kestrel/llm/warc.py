"""WARC archives as seekable Zstandard bundles.

Records are grouped into independent Zstandard frames, and a bundle ends with
the seek table of the public seekable format (a skippable frame), so a reader
can open any frame on its own.  An index beside the bundles maps every record to
its bundle, frame and offset within the frame.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.rows import stored

FRAME_BYTES = 1 << 20
# Equal payloads from this size on are stored once and revisited.
REVISIT_BYTES = 100
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "id string, bundle string, frame int, offset int, length int"
RECORD = ("id string, record_type string, uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
END = b"\r\n\r\n"


def _open(path: str):
    filesystem, at = fs.FileSystem.from_uri(path)
    return filesystem, at


def _record(row: dict, date: str) -> bytes:
    """One record; a revisit has the headers of its payload but not the payload."""
    revisit = row["refers_to"] is not None
    payload = b"" if revisit else row["payload"]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{row['id'] or ''}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(row['uri'] or '', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha256:{row['digest']}", f"X-Payload-Length: {row['size']}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{row['refers_to']}>"]
    return "\r\n".join(head).encode() + END + http + payload + END


def _parsed(data: memoryview, at: int) -> tuple[tuple, int]:
    """The record that starts at ``at``, and where the next one starts."""
    block = bytes(data[at:at + 65_536]).find(END)
    if block < 0:
        block = bytes(data[at:]).find(END)
    lines = bytes(data[at:at + block]).decode().split("\r\n")[1:]
    head = dict(line.split(": ", 1) for line in lines)
    start = at + block + len(END)
    end = start + int(head["Content-Length"])
    body = bytes(data[start:end])
    revisit = head["WARC-Type"] == "revisit"

    def named(field: str) -> str | None:
        return head.get(field, "")[len("<urn:page:"):-1] or None

    return (named("WARC-Record-ID"), head["WARC-Type"], head["WARC-Target-URI"], named("WARC-Refers-To"),
            head["WARC-Payload-Digest"].removeprefix("sha256:"), int(head["X-Payload-Length"]),
            None if revisit else body[body.index(END) + len(END):]), end + len(END)


def _bundler(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A repeated task writes a new bundle; only the index of the task that
        # Spark commits names its bundle.
        name = f"{uuid.uuid4().hex}.warc.zst"
        rows = (r for batch in batches for r in batch.to_pylist())
        first = next(rows, None)
        if first is None:
            return
        filesystem, at = _open(f"{folder}/{name}")
        filesystem.create_dir(at.rpartition("/")[0], recursive=True)
        seek, frame, places = [], bytearray(), []
        squeeze = zstandard.ZstdCompressor(level=3)

        def close() -> pa.RecordBatch:
            packed = squeeze.compress(bytes(frame))
            out.write(packed)
            ids, offsets, lengths = zip(*places)
            n = len(places)
            seek.append((len(packed), len(frame)))
            frame.clear()
            places.clear()
            return pa.RecordBatch.from_arrays([
                pa.array(ids, pa.string()), pa.array([name] * n), pa.array([len(seek) - 1] * n, pa.int32()),
                pa.array(offsets, pa.int32()), pa.array(lengths, pa.int32())],
                ["id", "bundle", "frame", "offset", "length"])

        with filesystem.open_output_stream(at, compression=None) as out:
            row = first
            while row is not None:
                record = _record(row, date)
                places.append((row["id"], len(frame), len(record)))
                frame += record
                if len(frame) >= FRAME_BYTES:
                    yield close()
                row = next(rows, None)
            if places:
                yield close()
            table = b"".join(struct.pack("<II", *s) for s in seek) + struct.pack("<IBI", len(seek), 0, SEEKABLE)
            out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
    return write


def seek_table(file) -> list[tuple[int, int]]:
    """Start and size of every frame, from the footer of an open bundle."""
    end = file.size()
    file.seek(end - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE:
        raise ValueError("not a seekable Zstandard bundle")
    file.seek(end - 9 - 8 * count)
    sizes = [size for size, _ in struct.iter_unpack("<II", file.read(8 * count))]
    return [(sum_before, size) for sum_before, size in zip(_running(sizes), sizes)]


def _running(sizes: list[int]) -> Iterator[int]:
    at = 0
    for size in sizes:
        yield at
        at += size


def _frame(file, start: int, size: int) -> memoryview:
    file.seek(start)
    return memoryview(zstandard.decompress(file.read(size)))


def _records(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in RECORD.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", uri_col: str = "url",
                   payload_col: str = "html") -> None:
    """Write one record for each row of ``pages`` to bundles below the new ``folder``.

    A NULL payload is empty.  Of equal payloads of at least ``REVISIT_BYTES`` the
    one with the smallest id is a response and the others revisit it; rows that
    repeat the smallest id are responses too.  Other columns are not archived.
    """
    payload = F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8")
    rows = (pages.select(F.col(id_col).alias("number"), F.col(uri_col).cast("string").alias("uri"),
                         payload.alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload")))
    first = stored(rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest")
                   .agg(F.min("number").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated")
    records = rows.join(first, "digest", "left").select(
        F.col("number").cast("string").alias("id"), "uri", "digest", "size",
        F.when(~F.col("number").eqNullSafe(F.col("first")), F.col("first")).cast("string").alias("refers_to"),
        "payload")
    lean = records.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")))
    lean.mapInArrow(_bundler(f"{folder}/bundles", date), INDEX).write.mode("errorifexists").parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records below ``folder``; frames are spread over tasks by the seek tables."""
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for batch in batches for n in batch.column("bundle").to_pylist()):
            filesystem, at = _open(f"{folder}/bundles/{name}")
            with filesystem.open_input_file(at) as file:
                starts, sizes = zip(*seek_table(file))
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(starts)), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                ["bundle", "start", "size"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            filesystem, at = _open(f"{folder}/bundles/{row['bundle']}")
            with filesystem.open_input_file(at) as file:
                data = _frame(file, row["start"], row["size"])
            found, next_at = [], 0
            while next_at < len(data):
                record, next_at = _parsed(data, next_at)
                found.append(record)
            yield _records(found)

    bundles = spark.read.parquet(f"{folder}/index").select("bundle").distinct()
    return (bundles.mapInArrow(frames, "bundle string, start long, size long")
            .repartition("bundle", "start").mapInArrow(records, RECORD))


def fetch_records(spark: SparkSession, folder: str, ids: DataFrame) -> DataFrame:
    """The records of ``ids(id string)``, reading only the frames that hold them."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            filesystem, at = _open(f"{folder}/bundles/{row['bundle']}")
            with filesystem.open_input_file(at) as file:
                data = _frame(file, *seek_table(file)[row["frame"]])
            yield _records([_parsed(data, row["offset"])[0]])

    return spark.read.parquet(f"{folder}/index").join(ids, "id").mapInArrow(fetch, RECORD)
