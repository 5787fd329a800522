"""Clip features against loops over the bins that follow their definitions."""

import math

import numpy as np
import pytest

from kestrel.operators import signals

RATES = {"noise": 8000, "tone": 8000, "fast": 11025, "silent": 8000, "short": 8000, "unknown": 0}


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(3)
    beat = np.repeat([1.0, 0.2, 0.1, 0.2] * 3, 512)
    return {"noise": rng.normal(size=3000), "tone": beat * np.sin(np.arange(len(beat)) * 0.3),
            "fast": rng.normal(size=1024), "silent": np.zeros(1100), "short": rng.normal(size=500),
            "unknown": rng.normal(size=600)}


@pytest.fixture(scope="module")
def clips(spark, samples):
    rows = [(name, "x", RATES[name], x.tolist()) for name, x in samples.items()]
    return spark.createDataFrame(rows, "clip_id string, label string, sample_rate int, samples array<double>")


def spectra(x):
    frames = x[:len(x) // 512 * 512].reshape(-1, 512)
    wave = np.exp(-2j * np.pi * np.outer(np.arange(257), np.arange(512)) / 512)
    return np.abs(frames @ wave.T)


def slow_bands(x, rate):
    """Mel cepstral coefficients and band energies, bin by bin."""
    def mel(f):
        return 2595 * math.log10(1 + f / 700)

    def hertz(m):
        return 700 * (10 ** (m / 2595) - 1)

    edges = [hertz(mel(rate / 2) * i / 27) for i in range(28)]
    cepstra, energies = [], []
    for mags in spectra(x):
        power = [(b * rate / 512, m * m) for b, m in enumerate(mags)]
        logs = {}
        for j in range(26):
            weights = [(min((f - edges[j]) / (edges[j + 1] - edges[j]), (edges[j + 2] - f) / (edges[j + 2] - edges[j + 1])), p)
                       for f, p in power]
            if any(w > 0 for w, _ in weights):
                logs[j] = math.log(sum(w * p for w, p in weights if w > 0) + 1e-10)
        cepstra.append([sum(v * math.cos(math.pi * k * (j + 0.5) / 26) for j, v in logs.items()) for k in range(13)])
        bands = [[p for f, p in power if 62.5 * 2 ** (j / 2) <= f < 62.5 * 2 ** ((j + 1) / 2)]
                 for j in range(int(2 * math.log2(rate / 2 / 62.5)))]
        energies.append([sum(b) for b in bands if b])
    return np.mean(cepstra, axis=0), np.mean(energies, axis=0)


def test_bands(clips, samples):
    found = {r.clip_id: r for r in signals.band_features(clips).collect()}
    assert found.keys() == samples.keys() - {"short"}
    assert found["unknown"].mfcc is None and found["unknown"].constant_q is None
    for name in found.keys() - {"unknown"}:
        mfcc, energies = slow_bands(samples[name], RATES[name])
        assert found[name].mfcc == pytest.approx(mfcc.tolist(), abs=1e-6)
        assert found[name].constant_q == pytest.approx(energies.tolist())


def test_spectral_moments_and_compactness(clips, samples):
    table = signals.frame_spectra(signals.clip_frames(clips))
    found = {r.clip_id: r for r in signals.spectral_moments_compactness(table).collect()}
    assert found.keys() == samples.keys() - {"short"}
    assert found["silent"].area == 0 and found["silent"].mean is None and found["silent"].kurtosis is None
    bins = np.arange(257)
    for name in ("noise", "tone", "fast"):
        want = []
        for mags in spectra(samples[name]):
            share = mags ** 2 / (mags ** 2).sum()
            mean = bins @ share
            m2, m3, m4 = [((bins - mean) ** k) @ share for k in (2, 3, 4)]
            logs = np.log(mags)
            rough = sum(abs(logs[b] - (logs[b - 1] + logs[b] + logs[b + 1]) / 3) for b in range(1, 256))
            want.append([(mags ** 2).sum(), mean, m2, m3 / m2 ** 1.5, m4 / m2 ** 2, rough])
        r = found[name]
        got = [r.area, r["mean"], r.spread, r.skewness, r.kurtosis, r.compactness]
        assert got == pytest.approx(np.mean(want, axis=0).tolist(), rel=1e-6)


def test_beats(clips, samples):
    found = {r.clip_id: r for r in signals.beat_features(signals.clip_frames(clips), clips).collect()}
    assert found.keys() == {"noise", "tone", "fast", "silent"}
    for name, r in found.items():
        x = samples[name]
        loud = np.sqrt((x[:len(x) // 512 * 512].reshape(-1, 512) ** 2).mean(axis=1))
        want = {60 * RATES[name] / (512 * lag): loud[lag:] @ loud[:-lag] for lag in range(1, len(loud))}
        assert [h.bpm for h in r.histogram] == pytest.approx(list(want))
        assert [h.strength for h in r.histogram] == pytest.approx(list(want.values()))
        assert r.beat_sum == pytest.approx(sum(want.values()))
        assert want[min(want, key=lambda bpm: abs(bpm - r.strongest_beat))] == pytest.approx(max(want.values()))
    # The made-up tone is loud in every fourth frame.
    assert found["tone"].strongest_beat == pytest.approx(60 * 8000 / (512 * 4))


def test_area_moments(clips, samples):
    table = signals.frame_spectra(signals.clip_frames(clips))
    found = {r.clip_id: r for r in signals.area_moments(table).collect()}
    assert found["silent"].m00 == 0 and found["silent"].frame_centroid is None
    for name in ("noise", "tone", "fast"):
        mags, r = spectra(samples[name]), found[name]
        f, b = np.indices(mags.shape)
        for p, q in ((0, 0), (1, 0), (0, 1), (2, 0), (1, 1), (0, 2)):
            assert r[f"m{p}{q}"] == pytest.approx((mags * f ** p * b ** q).sum())
        fc, bc = (mags * f).sum() / mags.sum(), (mags * b).sum() / mags.sum()
        assert (r.frame_centroid, r.bin_centroid) == (pytest.approx(fc), pytest.approx(bc))
        assert r.mu20 == pytest.approx((mags * (f - fc) ** 2).sum())
        assert r.mu11 == pytest.approx((mags * (f - fc) * (b - bc)).sum(), abs=1e-6 * r.m11)
        assert r.mu02 == pytest.approx((mags * (b - bc) ** 2).sum())
