"""Decoding of binary PGM images and PCM WAV clips, and frame spectra.

These are the only per-row Python helpers: Arrow-batched pandas UDFs that
turn file bytes into numbers with NumPy.  Everything downstream (patches,
frames, features, models) is Spark expressions, joins and aggregations.

Each use of such a function in a stage has a Python process of its own in every
task, and a filter over its result would use it a second time.  Functions marked as
not deterministic are used once.
"""

from __future__ import annotations

import re
import struct
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The UDFs below travel to executors by value, so workers need only NumPy and
# pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PGM_HEADER = re.compile(rb"^P5\s+(\d+)\s+(\d+)\s+(\d+)\s")

WAV_INFO = T.StructType([
    T.StructField("decodable", T.BooleanType()),
    T.StructField("sample_rate", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("n_samples", T.LongType()),
])

# Bytes or numbers whose results are handed on together, unless a single row has more.
PIECE_VALUES = 1 << 20

# A whole line of base64 text; \z, as $ would also allow a final newline.
BASE64_LINE = r"^[A-Za-z0-9+/]*={0,2}\z"


def parse_pgm(data: bytes | None):
    """``(width, height, header_length)`` of a binary 8-bit PGM, else None."""
    if data is None:
        return None
    m = PGM_HEADER.match(data)
    if not m:
        return None
    width, height, maxval = int(m.group(1)), int(m.group(2)), int(m.group(3))
    if maxval != 255 or len(data) - m.end() != width * height:
        return None
    return width, height, m.end()


def parse_wav(data: bytes | None):
    """``(sample_rate, channels, data_offset, n_samples)`` of 16-bit PCM WAV, else None."""
    if data is None or len(data) < 12 or data[:4] != b"RIFF" or data[8:12] != b"WAVE":
        return None
    pos, fmt, found = 12, None, None
    while pos + 8 <= len(data):
        cid, size = data[pos:pos + 4], struct.unpack_from("<I", data, pos + 4)[0]
        body = pos + 8
        if cid == b"fmt " and size >= 16 and body + 16 <= len(data):
            audio_format, channels, rate = struct.unpack_from("<HHI", data, body)
            bits = struct.unpack_from("<H", data, body + 14)[0]
            fmt = (audio_format, channels, rate, bits)
        elif cid == b"data" and found is None:
            found = (body, size)
        pos = body + size + (size & 1)
    if fmt is None or found is None:
        return None
    audio_format, channels, rate, bits = fmt
    body, size = found
    if audio_format != 1 or bits != 16 or channels < 1 or body + size > len(data):
        return None
    return rate, channels, body, size // (2 * channels)


def pieces(columns: tuple[pd.Series, ...]) -> Iterator[tuple[pd.Series, ...]]:
    """The rows of an Arrow batch a few at a time, cut by the lengths of the first column.

    Decoded values take many times the room of the bytes they come from, so a whole
    batch of them would fill a worker's memory.
    """
    lengths = np.cumsum([0 if x is None else len(x) for x in columns[0]])
    edges = [0, *(np.flatnonzero(np.diff(lengths // PIECE_VALUES)) + 1), len(lengths)]
    for low, high in zip(edges, edges[1:]):
        yield tuple(c.iloc[low:high] for c in columns)


def in_pieces(returns: T.DataType):
    """Column function from one that takes and returns a series, called with a few rows at a time."""
    def column_function(compute: Callable[[pd.Series], pd.Series]):
        @F.pandas_udf(returns)
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                for piece in pieces((batch,)):
                    yield compute(*piece)
        return run
    return column_function


def pgm_info(content: Column | str) -> Column:
    """``struct(decodable, width, height)`` of the bytes of a file, read from its header without Python."""
    text = F.decode(content, "ISO-8859-1")  # one character for each byte
    header, width, height, brightest = [F.regexp_extract(text, PGM_HEADER.pattern.decode(), i) for i in range(4)]
    width, height = width.try_cast("int"), height.try_cast("int")
    fits = F.length(content) - F.length(header) == width.cast("long") * height
    decodable = F.coalesce((brightest.try_cast("int") == 255) & fits, F.lit(False))
    return F.struct(decodable.alias("decodable"), F.when(decodable, width).alias("width"),
                    F.when(decodable, height).alias("height"))


@in_pieces(T.ArrayType(T.IntegerType()))
def pgm_pixels(content: pd.Series) -> pd.Series:
    """Row-major pixel values 0..255 of a decodable PGM; NULL otherwise."""
    out = []
    for data in content:
        parsed = parse_pgm(data)
        if parsed is None:
            out.append(None)
        else:
            w, h, start = parsed
            out.append(np.frombuffer(data, dtype=np.uint8, count=w * h, offset=start).astype(np.int32))
    return pd.Series(out, dtype=object)


@F.pandas_udf(WAV_INFO)
def wav_info(content: pd.Series) -> pd.DataFrame:
    rows = []
    for data in content:
        parsed = parse_wav(data)
        rows.append((True, parsed[0], parsed[1], parsed[3]) if parsed else (False, None, None, None))
    return pd.DataFrame(rows, columns=["decodable", "sample_rate", "channels", "n_samples"]).astype(
        {"sample_rate": "Int32", "channels": "Int32", "n_samples": "Int64"})


def mono(data: bytes | None) -> np.ndarray | None:
    """Samples of a WAV file mixed down to mono, as signed 16-bit values over 32768."""
    parsed = parse_wav(data)
    if parsed is None:
        return None
    _, channels, start, n = parsed
    pcm = np.frombuffer(data, dtype="<i2", count=n * channels, offset=start)
    return pcm.reshape(n, channels).astype(np.float64).mean(axis=1) / 32768.0


@in_pieces(T.ArrayType(T.DoubleType()))
def wav_mono(content: pd.Series) -> pd.Series:
    """Mono samples of a decodable WAV file; NULL otherwise."""
    return pd.Series([mono(data) for data in content], dtype=object)


wav_mono = wav_mono.asNondeterministic()


def lag_sums(samples: np.ndarray, order: int) -> np.ndarray:
    """Sum of sample_n * sample_(n - k) for k = 0 to ``order``; 0 beyond the length."""
    return np.array([samples[k:] @ samples[:max(len(samples) - k, 0)] for k in range(order + 1)])


def predictor(r: np.ndarray) -> np.ndarray | None:
    """Coefficients that predict a sample from those before it (Levinson-Durbin recursion).

    ``r`` holds the lag sums from 0 on.  Each step adds one coefficient and corrects
    those found so far.  None when ``r`` starts with 0.
    """
    if r[0] == 0:
        return None
    a, error = np.zeros(0), r[0]
    for k in range(1, len(r)):
        reflection = (r[k] - a @ r[k - 1:0:-1]) / error
        a = np.append(a - reflection * a[::-1], reflection)
        error *= 1 - reflection ** 2
    return a


def linear_predictor(order: int):
    """Column function: the ``order`` linear-prediction coefficients of a list of samples."""
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def coefficients(samples: pd.Series) -> pd.Series:
        return samples.map(lambda x: None if x is None else predictor(lag_sums(np.asarray(x, np.float64), order)))
    return coefficients


@in_pieces(T.ArrayType(T.DoubleType()))
def spectrum_magnitudes(frames: pd.Series) -> pd.Series:
    """|DFT| of each frame at bins 0..N/2 (no window)."""
    return pd.Series([None if f is None else np.abs(np.fft.rfft(np.asarray(f, dtype=np.float64)))
                      for f in frames], dtype=object)


def gradient_histogram_cells(img: np.ndarray, cell: int, bins: int) -> list[list[float]]:
    """Per cell (row-major), the unit-length histogram of unsigned gradient
    orientation weighted by magnitude; central differences, borders clamped."""
    p = np.pad(img, 1, mode="edge")
    dx = p[1:-1, 2:] - p[1:-1, :-2]
    dy = p[2:, 1:-1] - p[:-2, 1:-1]
    mag = np.hypot(dx, dy)
    ang = np.arctan2(dy, dx)
    ang = np.where(ang < 0, ang + np.pi, ang)
    b = np.minimum((ang / (np.pi / bins)).astype(int), bins - 1)
    gy, gx = img.shape[0] // cell, img.shape[1] // cell
    out = []
    for cy in range(gy):
        for cx in range(gx):
            sl = (slice(cy * cell, cy * cell + cell), slice(cx * cell, cx * cell + cell))
            h = np.bincount(b[sl].ravel(), weights=mag[sl].ravel(), minlength=bins)
            n = np.sqrt((h * h).sum())
            out.append((h / n if n > 0 else h).tolist())
    return out


@F.pandas_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
def gradient_histograms(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Gradient-orientation histograms (8 x 8 cells, 8 bins) of each image, from its pixels, width and height."""
    def of(pix: np.ndarray | None, w: int, h: int) -> list[list[float]] | None:
        return None if pix is None else gradient_histogram_cells(
            np.asarray(pix, dtype=np.float64).reshape(int(h), int(w)), 8, 8)

    for batch in batches:
        for piece in pieces(batch):
            yield pd.Series([of(*image) for image in zip(*piece)], dtype=object)
