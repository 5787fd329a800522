"""Frames and stretches of recordings against NumPy over whole files."""

import io
import wave
from itertools import groupby

import numpy as np
import pytest

from kestrel.operators.stretches import quiet_stretches
from kestrel.sources.recordings import recording_frames, wav_layout


def write(path, samples: np.ndarray) -> str:
    """A 16-bit file of ``samples`` (n, channels)."""
    with wave.open(str(path), "wb") as file:
        file.setparams((samples.shape[1], 2, 8000, 0, "NONE", ""))
        file.writeframes(samples.astype("<i2").tobytes())
    return f"file://{path}"


@pytest.fixture(scope="module")
def recordings(tmp_path_factory):
    """Noise that grows and fades, in one and two channels, and files without frames."""
    folder, rng, made = tmp_path_factory.mktemp("recordings"), np.random.default_rng(3), {}
    for name, n, channels in (("long", 70_123, 1), ("stereo", 5_000, 2), ("silent", 2_048, 1), ("short", 511, 1)):
        loud = 0 if name == "silent" else 9000 * (1 + np.sin(np.arange(n) / 3000))[:, None]
        made[name] = (rng.normal(size=(n, channels)) * loud).clip(-32768, 32767).astype(np.int16)
    paths = {name: write(folder / f"{name}.wav", samples) for name, samples in made.items()}
    for name, data in (("empty", b""), ("page", b"<html>not a recording</html>")):
        (folder / name).write_bytes(data)
        paths[name] = f"file://{folder / name}"
    return made, paths


def whole_frames(samples: np.ndarray) -> np.ndarray:
    mono = samples.astype(float).mean(1) / 32768
    return mono[:len(mono) // 512 * 512].reshape(-1, 512)


@pytest.mark.parametrize("range_frames", [7, 4096])
def test_frames_do_not_depend_on_the_ranges(spark, recordings, range_frames):
    made, paths = recordings
    files = spark.createDataFrame(list(paths.items()), "recording string, path string")
    rows = recording_frames(files, range_frames=range_frames).collect()
    for name, samples in made.items():
        own = sorted((r.frame, r.amps) for r in rows if r.recording == name)
        want = whole_frames(samples)
        assert [f for f, _ in own] == list(range(len(want)))
        assert np.array_equal(np.array([a for _, a in own]).reshape(-1, 512), want)
    assert {r.recording for r in rows} == {"long", "stereo", "silent"}


def test_stretches(spark, recordings):
    made, paths = recordings
    files = spark.createDataFrame(list(paths.items()), "recording string, path string")
    want = []
    for name, samples in made.items():
        frames = whole_frames(samples)
        rms = np.sqrt((frames ** 2).mean(1))
        quiet = rms < rms.mean() * (1 - 1e-9) if len(rms) else []
        for flag, run in groupby(range(len(rms)), key=lambda i: quiet[i]):
            run = list(run)
            want.append((name, run[0], run[-1], bool(flag), pytest.approx(np.sqrt((frames[run] ** 2).mean()))))
    got = sorted(tuple(r) for r in quiet_stretches(recording_frames(files, range_frames=9)).collect())
    assert got == sorted(want, key=lambda r: r[:2]) and len(got) > 4


def test_layout_is_read_from_headers():
    data = io.BytesIO()
    with wave.open(data, "wb") as file:
        file.setparams((1, 2, 8000, 0, "NONE", ""))
        file.writeframes(b"\1\0" * 10)
    whole = data.getvalue()
    extra = whole[:12] + b"LIST" + (3).to_bytes(4, "little") + b"abc\0" + whole[12:]
    assert wav_layout(io.BytesIO(whole), len(whole)) == (44, 1, 10)
    assert wav_layout(io.BytesIO(extra), len(extra)) == (56, 1, 10)
    assert wav_layout(io.BytesIO(whole[:-1]), len(whole) - 1) is None
