"""Media jobs against a direct NumPy computation of the same definitions."""

import io
import os
import struct
import wave

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from kestrel.functions import media as decoding
from kestrel.plans import audio, images
from tests.conftest import data_root



def root() -> str:
    return os.path.join(data_root(), "sf0.001")


def media() -> pd.DataFrame:
    return pq.read_table(os.path.join(root(), "media_files.parquet")).to_pandas()


def pgm(data: bytes):
    parts, pos = [], 0
    while len(parts) < 4:
        while pos < len(data) and data[pos:pos + 1].isspace():
            pos += 1
        start = pos
        while pos < len(data) and not data[pos:pos + 1].isspace():
            pos += 1
        parts.append(data[start:pos])
    if parts[0] != b"P5" or not all(p.isdigit() for p in parts[1:]):
        return None
    w, h, maxval = (int(p) for p in parts[1:])
    body = data[pos + 1:]
    if maxval != 255 or len(body) != w * h:
        return None
    return np.frombuffer(body, dtype=np.uint8).reshape(h, w).astype(float)


def mono(data: bytes):
    try:
        with wave.open(io.BytesIO(data)) as f:
            if f.getsampwidth() != 2:
                return None
            ch, n = f.getnchannels(), f.getnframes()
            pcm = np.frombuffer(f.readframes(n), dtype="<i2")
    except Exception:
        return None
    n = len(pcm) // ch
    return pcm[: n * ch].reshape(n, ch).astype(float).mean(axis=1) / 32768.0


@pytest.fixture(scope="module")
def clips():
    m = media()
    out = {}
    for p, c in zip(m.path, m.content):
        if p.startswith("/media/audio/"):
            x = mono(bytes(c))
            if x is not None:
                out[p] = x
    return out


def test_scan_facts(spark):
    m = media()
    got = {r.path: r for r in images.labeled_media_scan(spark, root()).collect()}
    for p, c in zip(m.path, m.content):
        if p.startswith("/media/images/"):
            img = pgm(bytes(c))
            assert got[p].decodable == (img is not None), p
            if img is not None:
                assert (got[p].height, got[p].width) == img.shape
        else:
            x = mono(bytes(c))
            assert got[p].decodable == (x is not None), p
            if x is not None:
                assert got[p].n_samples == len(x)


def test_samples_frames_and_time_features(spark, clips):
    samples = audio.clip_samples(spark, root()).toPandas()
    for p, x in clips.items():
        s = samples[samples.clip_id == p].sort_values("idx").amp.to_numpy()
        assert np.allclose(s, x)
    frames = {(r.clip_id, r.frame): r.rms for r in audio.clip_frames(spark, root()).collect()}
    td = {r.clip_id: r for r in audio.time_domain_features(spark, root()).collect()}
    for p, x in clips.items():
        f = x[: len(x) // 512 * 512].reshape(-1, 512)
        rms = np.sqrt((f ** 2).mean(axis=1))
        for i, v in enumerate(rms):
            assert frames[(p, i)] == pytest.approx(v)
        r = td[p]
        assert r.rms == pytest.approx(np.sqrt((x ** 2).mean()))
        assert r.zero_crossings == int(np.sum((x[1:] < 0) != (x[:-1] < 0)))
        r0, r1 = np.sum(x * x), np.sum(x[1:] * x[:-1])
        assert r.lpc1 == pytest.approx(r1 / r0)
        if len(rms):
            assert r.low_energy == pytest.approx(np.mean(rms < rms.mean()))


def test_spectrum_and_spectral_features(spark, clips):
    spec = audio.clip_spectrum(spark, root()).toPandas()
    shape = {r.clip_id: r for r in audio.spectral_shape_features(spark, root()).collect()}
    peaks = {r.clip_id: r.peaks for r in audio.spectral_peaks(spark, root()).collect()}
    for p, x in clips.items():
        f = x[: len(x) // 512 * 512].reshape(-1, 512)
        if not len(f):
            continue
        n = np.arange(512)
        k = np.arange(257)[:, None]
        mags = np.abs(np.exp(-2j * np.pi * k * n / 512) @ f.T).T
        got = spec[spec.clip_id == p].sort_values(["frame", "bin"]).mag.to_numpy().reshape(-1, 257)
        assert np.allclose(got, mags, atol=1e-9)
        power = mags ** 2
        cent = [(np.arange(257) * pw).sum() / pw.sum() for pw in power if pw.sum() > 0]
        roll = [np.argmax(np.cumsum(pw) >= 0.85 * pw.sum()) / 257 for pw in power]
        flux = [((mags[i] - mags[i - 1]) ** 2).sum() for i in range(1, len(mags))]
        var = [m.std(ddof=1) for m in mags]
        r = shape[p]
        assert r.centroid == pytest.approx(np.mean(cent))
        assert r.rolloff == pytest.approx(np.mean(roll))
        assert (r.flux is None and not flux) or r.flux == pytest.approx(np.mean(flux))
        assert r.variability == pytest.approx(np.mean(var))
        cnt = [sum(1 for b in range(1, 256) if m[b] > m[b - 1] and m[b] > m[b + 1] and m[b] >= 0.1 * m.max())
               for m in mags]
        assert peaks[p] == pytest.approx(np.mean(cnt))


def test_patches_nearest_centre_and_histograms(spark):
    m = media().sort_values("path")
    imgs = {p: pgm(bytes(c)) for p, c in zip(m.path, m.content) if p.startswith("/media/images/")}
    imgs = {p: v for p, v in imgs.items() if v is not None}
    patches = {p: [v[8 * (i // 4): 8 * (i // 4) + 8, 8 * (i % 4): 8 * (i % 4) + 8].ravel() / 255.0
                   for i in range(16)] for p, v in imgs.items()}
    got = {(r.path, r.desc_id): r.vec for r in images.patch_vectors(spark, root()).collect()}
    for p, ps in patches.items():
        for i, v in enumerate(ps):
            assert np.allclose(got[(p, i)], v)
    first = min(p for p in imgs if p.startswith("/media/images/train/"))
    cb = np.array(patches[first])
    near = {(r.path, r.desc_id): (r.centre_id, r.dist2) for r in images.nearest_centre(spark, root()).collect()}
    total = 0.0
    for p, ps in patches.items():
        for i, v in enumerate(ps):
            d = ((cb - v) ** 2).sum(axis=1)
            assert near[(p, i)][1] == pytest.approx(d.min())
            assert d[near[(p, i)][0]] == pytest.approx(d.min())
            total += d.min()
    cost = images.clustering_cost(spark, root()).first()
    assert cost.n == 16 * len(patches) and cost.cost == pytest.approx(total)


def test_cross_validated_gaussian_bayes(spark):
    feats = audio.clip_features(spark, root()).toPandas().sort_values("clip_id")
    got = {r.path: (r.fold, r.prediction) for r in audio.cross_validate(spark, root()).collect()}
    feats["fold"] = feats.groupby("label").cumcount() % 4
    for _, row in feats.iterrows():
        train = feats[feats.fold != row.fold]
        if train.empty:
            assert got[row.clip_id] == (row.fold, None)
            continue
        X = np.stack(train.features.to_numpy())
        eps = 1e-9 * X.var(axis=0).max()
        best = None
        for lab in sorted(train.label.unique()):
            Xc = np.stack(train[train.label == lab].features.to_numpy())
            mu, var = Xc.mean(axis=0), Xc.var(axis=0) + eps
            x = np.asarray(row.features)
            s = np.log(len(Xc) / len(train)) - 0.5 * np.sum(np.log(2 * np.pi * var) + (x - mu) ** 2 / var)
            if best is None or s > best[0]:
                best = (s, lab)
        assert got[row.clip_id] == (row.fold, best[1])


def test_decoded_media_are_handed_on_in_pieces():
    """Made-up files in one large batch: the values of few of them are in memory together."""
    samples = np.arange(-5000, 5000, dtype="<i2")
    fmt = struct.pack("<IHHIIHH", 16, 1, 1, 8000, 16000, 2, 16)
    clip = b"RIFF" + struct.pack("<I", 36 + samples.nbytes) + b"WAVEfmt " + fmt + b"data" + struct.pack("<I", samples.nbytes) + samples.tobytes()
    image = b"P5 64 64 255\n" + bytes(range(256)) * 16
    frame, pixels = np.ones(512), np.arange(4096) % 256
    size = pd.Series([64] * 2000)
    for function, batch, rows in [
            (decoding.wav_mono, pd.Series([clip] * 500), 500), (decoding.pgm_pixels, pd.Series([image, None] * 1000), 2000),
            (decoding.spectrum_magnitudes, pd.Series([frame] * 9000), 9000),
            (decoding.gradient_histograms, (pd.Series([pixels] * 2000), size, size), 2000)]:
        found = list(function.func(iter([batch])))
        assert sum(map(len, found)) == rows
        assert len(found) > 3 and max(map(len, found)) < rows / 2
