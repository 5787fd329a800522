"""Features of a clip's samples and spectrum: frames are cut and transformed once for all of them.

The functions take the samples of whole clips in Arrow batches and return averages
over the frames, so no spectrum is stored, shuffled or joined.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F

from kestrel.functions.media import mono

# Workers need only NumPy and pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHAPE = ["centroid", "rolloff", "flux", "variability", "peaks"]
LOUDNESS = ["rms", "zero_crossings", "lpc1", "low_energy"]


def magnitudes(samples: np.ndarray | None, size: int) -> np.ndarray:
    """One row of bins 0 to ``size / 2`` for each full frame."""
    x = np.asarray([] if samples is None else samples, np.float64)
    n = len(x) // size
    return np.abs(np.fft.rfft(x[:n * size].reshape(n, size)))


def shape_means(mags: np.ndarray, rolloff_share: float, peak_floor: float) -> list[float]:
    """Means of the values named in ``SHAPE``; NaN for one that no frame has."""
    bins = mags.shape[1]
    power = mags ** 2
    total = power.sum(axis=1)
    loud = total > 0
    reached = power.cumsum(axis=1)
    inner = mags[:, 1:-1]
    is_peak = (inner > mags[:, :-2]) & (inner > mags[:, 2:]) & (inner >= peak_floor * mags.max(axis=1, keepdims=True))
    values = [
        power[loud] @ np.arange(bins) / total[loud],
        (reached >= rolloff_share * reached[:, -1:]).argmax(axis=1) / bins,
        (np.diff(mags, axis=0) ** 2).sum(axis=1),
        mags.std(axis=1, ddof=1),
        is_peak.sum(axis=1),
    ]
    return [v.mean() if len(v) else np.nan for v in values]


def added(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis, added from first to last: equal rows have equal sums."""
    return np.cumsum(values, axis=-1)[..., -1] if values.shape[-1] else np.zeros(values.shape[:-1])


def loudness(x: np.ndarray, size: int) -> list[float]:
    """The values named in ``LOUDNESS``; NaN for one that the samples do not have."""
    r0, r1 = added(x * x), added(x[1:] * x[:-1])
    frames = x[:len(x) // size * size].reshape(-1, size)
    rms = np.sqrt(added(frames * frames) / size)
    below = x < 0
    return [np.sqrt(r0 / len(x)) if len(x) else np.nan, (below[1:] != below[:-1]).sum(),
            r1 / r0 if r0 != 0 else np.nan, (rms < added(rms) / len(rms)).mean() if len(rms) else np.nan]


def sample_values(names: list[str], compute: Callable[[np.ndarray], list[float]]):
    """Column function: ``n_samples`` and the values ``names`` that ``compute`` finds.

    It takes a list of samples, or the bytes of a WAV file, which need a quarter of the
    room and no second Python process to decode them.  All is NULL without samples.
    """
    columns = ["n_samples", *names]

    @F.pandas_udf(", ".join(f"{name} double" for name in columns))
    def values(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for given in batch:
                x = mono(given) if isinstance(given, bytes) else given
                rows.append([np.nan] * len(columns) if x is None else [len(x), *compute(np.asarray(x, np.float64))])
            yield pd.DataFrame(rows, columns=columns, dtype=np.float64)
    return values.asNondeterministic()


def mel_bank(freqs: np.ndarray, top: float, bands: int) -> np.ndarray:
    """Triangular weights, one row per band, evenly spaced on the mel scale up to ``top`` Hz."""
    edges = 700 * (10 ** (np.linspace(0, np.log10(1 + top / 700), bands + 2)) - 1)
    low, mid, high = edges[:-2, None], edges[1:-1, None], edges[2:, None]
    return np.minimum((freqs - low) / (mid - low), (high - freqs) / (high - mid)).clip(0)


def octave_bank(freqs: np.ndarray, top: float, lowest: float, per_octave: int) -> np.ndarray:
    """Which bins lie in each band, one row per band; bands widen with their frequency."""
    bands = int(np.log2(top / lowest) * per_octave) if top > lowest else 0
    edges = lowest * 2 ** (np.arange(bands + 1)[:, None] / per_octave)
    return ((freqs >= edges[:-1]) & (freqs < edges[1:])).astype(np.float64)


def spectral_bands(size: int, n_mels: int, n_mfcc: int, lowest: float, per_octave: int):
    """Column function: ``mfcc`` and ``constant_q`` of a list of samples and its sample rate."""
    def banks(rate: int):
        freqs = np.arange(size // 2 + 1) * rate / size
        mel, octaves = mel_bank(freqs, rate / 2, n_mels), octave_bank(freqs, rate / 2, lowest, per_octave)
        cosines = np.cos(np.pi * np.outer(np.arange(n_mels) + 0.5, np.arange(n_mfcc)) / n_mels)
        # Bands narrower than the distance of two bins can be empty; they have no energy to report.
        full = mel.any(axis=1)
        return mel[full], cosines[full], octaves[octaves.any(axis=1)]

    @F.pandas_udf("mfcc array<double>, constant_q array<double>")
    def bands(samples: pd.Series, rates: pd.Series) -> pd.DataFrame:
        known = {rate: banks(rate) for rate in rates.unique() if rate > 0}
        rows = []
        for x, rate in zip(samples, rates):
            power = magnitudes(x, size) ** 2
            if rate not in known or not len(power):
                rows.append((None, None))
                continue
            mel, cosines, octaves = known[rate]
            energy = (power @ octaves.T).mean(axis=0)
            rows.append(((np.log(power @ mel.T + 1e-10) @ cosines).mean(axis=0), energy if len(energy) else None))
        return pd.DataFrame(rows, columns=["mfcc", "constant_q"])
    return bands
