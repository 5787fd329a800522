"""How media files are decoded: in few Python processes, with the same facts for odd files."""

import struct

import numpy as np
import pytest

from kestrel.functions.media import parse_pgm, pgm_info
from kestrel.operators import signals
from kestrel.operators.images import patch_vectors
from kestrel.plans import audio, images


def python_steps(df) -> int:
    """Each step has a Python process of its own in every running task."""
    return df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython [")


def test_one_python_process_for_each_task(spark, sf0001):
    assert python_steps(audio.clip_features(spark, sf0001)) == 1
    assert python_steps(audio.clips(spark, sf0001).select("clip_id", "samples")) == 1
    assert python_steps(patch_vectors(images.images(spark, sf0001))) == 1


def test_image_headers(spark):
    """Made-up files, most of them deliberately damaged."""
    files = [b"P5 2 3 255\nabcdef", b"P5\n2\t3\r255 \xff\x00\n\x80ef", b"P5 2 3 255\nabcde", b"P5 2 3 255\nabcdefg", b"P5 2 3 254\nabcdef",
             b"P5 2 3 255", b"P6 2 3 255\nabcdef", b" P5 2 3 255\nabcdef", b"P5 02 3 0255\n      ", b"P5 0 7 255\n", b"",
             b"P5 99999999999999999999 1 255\na", "<html>é</html>".encode(), None]
    table = spark.createDataFrame(list(enumerate(files)), "i int, content binary").select("i", pgm_info("content").alias("f"))
    found = {r.i: tuple(r.f) for r in table.collect()}
    for i, data in enumerate(files):
        parsed = parse_pgm(data)
        assert found[i] == ((True, *parsed[:2]) if parsed else (False, None, None)), data


def test_stored_clips_have_the_features_of_their_samples(spark):
    """Made-up noise, once as a list of samples and once as a WAV file."""
    pcm = np.random.default_rng(5).integers(-9000, 9000, 3000).astype("<i2")
    wav = (b"RIFF" + struct.pack("<I", 36 + pcm.nbytes) + b"WAVEfmt " + struct.pack("<IHHIIHH", 16, 1, 1, 8000, 16000, 2, 16)
           + b"data" + struct.pack("<I", pcm.nbytes) + pcm.tobytes())
    stored = spark.createDataFrame([("a", "x", wav), ("page", "x", b"<html>")], "clip_id string, label string, samples binary")
    listed = spark.createDataFrame([("a", "x", (pcm / 32768).tolist())], "clip_id string, label string, samples array<double>")
    want = audio.features_of(listed).collect()
    assert len(want) == 1 and audio.features_of(stored).collect() == want
    x = pcm / 32768
    found = signals.time_domain_features(listed).first()
    assert found.rms == pytest.approx(np.sqrt((x ** 2).mean()))
    assert found.lpc1 == pytest.approx((x[1:] @ x[:-1]) / (x @ x))
