"""Long recordings read in byte ranges, so that one file is spread over many tasks."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frames read by one request.
RANGE_FRAMES = 4096


class Layout(NamedTuple):
    """Where the samples of a 16-bit PCM file lie."""
    start: int
    channels: int
    n_samples: int


def wav_layout(file: BinaryIO, size: int) -> Layout | None:
    """The layout of a WAV file, from its chunk headers alone; None if it is no
    complete 16-bit PCM file."""
    def at(place: int, length: int) -> bytes:
        file.seek(place)
        return file.read(length)

    head = at(0, 12)
    if len(head) < 12 or head[:4] != b"RIFF" or head[8:] != b"WAVE":
        return None
    place, channels, data = 12, None, None
    while place + 8 <= size and (channels is None or data is None):
        name, length = struct.unpack("<4sI", at(place, 8))
        if name == b"fmt " and length >= 16:
            kind, n, _, _, _, bits = struct.unpack("<HHIIHH", at(place + 8, 16))
            if kind != 1 or bits != 16 or n < 1:
                return None
            channels = n
        elif name == b"data":
            data = place + 8, length
        place += 8 + length + length % 2
    if channels is None or data is None or sum(data) > size:
        return None
    return Layout(data[0], channels, data[1] // (2 * channels))


def recording_frames(files: DataFrame, size: int = 512, range_frames: int = RANGE_FRAMES,
                     id_col: str = "recording", path_col: str = "path") -> DataFrame:
    """Full frames of ``size`` samples of all recordings: ``id_col``, ``frame`` (from 0) and ``amps``.

    ``files`` names one file for each row, which all executors must be able to open.
    Channels are mixed down to mono, with amplitudes from -1 to 1.  A shorter rest is
    dropped; files that are no 16-bit PCM recordings have no frames.
    """
    named = files.select(F.col(id_col).cast("string").alias("recording"), F.col(path_col).alias("path"))
    fields = ["recording", "path", "start", "channels", "first", "n"]

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, path in zip(*(batch.column(c).to_pylist() for c in ("recording", "path"))):
                system, at = fs.FileSystem.from_uri(path)
                with system.open_input_file(at) as file:
                    layout = wav_layout(file, file.size())
                total = layout.n_samples // size if layout else 0
                if total:
                    first = np.arange(0, total, range_frames)
                    width = 2 * layout.channels * size
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(first)), pa.array([path] * len(first)), pa.array(layout.start + first * width),
                         pa.array([layout.channels] * len(first)), pa.array(first), pa.array(np.minimum(total - first, range_frames))],
                        fields)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            system, at = fs.FileSystem.from_uri(row["path"])
            with system.open_input_file(at) as file:
                data = file.read_at(2 * row["channels"] * size * row["n"], row["start"])
            amps = np.frombuffer(data, "<i2").reshape(-1, row["channels"]).mean(1) / 32768.0
            offsets = np.arange(row["n"] + 1, dtype=np.int32) * size
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["recording"]] * row["n"]), pa.array(row["first"] + np.arange(row["n"])),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(amps))], ["recording", "frame", "amps"])

    return (named.mapInArrow(ranges, "recording string, path string, start long, channels long, first long, n long")
            .repartition("recording", "first").mapInArrow(frames, "recording string, frame long, amps array<double>")
            .withColumnRenamed("recording", id_col))
