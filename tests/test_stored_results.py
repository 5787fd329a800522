"""Jobs whose results are kept for later runs, and models judged on held-out rows."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kestrel.operators import text as text_ops
from kestrel.plans import images, media_posts, streams, text
from kestrel.session import read_table, work_dir
from kestrel.sources.corpus import labeled_text_scan, read_text_files
from kestrel.sources.folders import labeled_folder
from kestrel.sources.media import read_media_files
from tests.conftest import data_root


def test_second_run_reuses_the_stage(spark, sf0001, monkeypatch):
    first = sorted(map(str, text.stage_reuse(spark, sf0001).collect()))
    monkeypatch.setattr(text, "weighted", None)
    assert sorted(map(str, text.stage_reuse(spark, sf0001).collect())) == first


def test_archived_posts_get_the_likeliest_topic(spark, sf0001):
    path = work_dir(spark, "model")
    _, _, idf, model = text.fit_topic_model(spark, sf0001)
    text.save_topic_model(model, idf, path)
    idfs = {r.term: r.idf for r in spark.read.parquet(f"{path}/idf").collect()}
    rows = spark.read.parquet(f"{path}/model").collect()
    priors = {r.label: r.log_prior for r in rows}
    likely = {(r.label, r.term): r.log_likelihood for r in rows}
    words = read_table(spark, sf0001, "word_lists")

    found = streams.archived_post_topics(spark, sf0001, path).checkpoint()
    docs = found.select("post_id", F.concat_ws("::", "text", "tags").alias("text"))
    terms = {}
    for r in text_ops.corpus_terms(docs, text_ops.stop_words(words), text_ops.lemma_table(words), "post_id").collect():
        terms.setdefault(r.post_id, Counter())[r.term] += 1
    got = found.collect()
    assert len(got) == len({r.post_id for r in got}) > 100
    for r in got:
        scores = {c: p + sum(n * idfs[t] * likely[c, t] for t, n in terms.get(r.post_id, {}).items() if t in idfs)
                  for c, p in priors.items()}
        assert scores[r.prediction] == pytest.approx(max(scores.values()), abs=1e-9)


def test_unseen_ratings_are_predicted(spark, sf001):
    path = work_dir(spark, "evaluation")
    rows = media_posts.recommender_evaluation(spark, sf001, path=path).collect()
    sizes = Counter(r.fold for r in rows)
    assert set(sizes) == {1, 2, 3, 4, 5} and max(sizes.values()) - min(sizes.values()) <= 1
    for r in rows:
        others = [o for o in rows if o.fold != r.fold]
        known = any(o.username == r.username for o in others) and any(o.tag == r.tag for o in others)
        assert (r.predicted is not None) == known
    off = [(r.predicted - r.rating) ** 2 for r in rows if r.predicted is not None]
    assert math.sqrt(sum(off) / len(off)) < 1.5
    assert spark.read.parquet(f"{path}/errors").count() == 5


def test_gradients_tell_image_categories_apart(spark):
    path = work_dir(spark, "gradients")
    root = os.path.join(data_root(), "sf0.1")
    rows = images.image_gradient_classification(spark, root, path=path).collect()
    assert len(rows) >= 50
    assert sum(r.label == r.prediction for r in rows) >= 0.9 * len(rows)
    assert spark.read.parquet(f"{path}/confusion").agg(F.sum("n")).first()[0] == len(rows)


def test_files_are_labelled_by_their_folders(spark, tmp_path):
    files = {"/corpus/training/Billing/1": b"a\r\nb", "/corpus/training/2": b"", "/corpus/testing/test/3 x.txt": "é".encode(),
             "/media/images/train/boat/i.pgm": b"P5 no image", "/media/audio/drum/c.wav": b""}
    for name, content in files.items():
        target = tmp_path / name[1:]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    found = {r.path: (r.kind, r.role, r.label, r.length) for r in labeled_folder(spark, str(tmp_path)).collect()}
    assert found == {
        "/corpus/training/Billing/1": ("text", "train", "billing", 4), "/corpus/training/2": ("text", "train", None, 0),
        "/corpus/testing/test/3 x.txt": ("text", "test", None, 2),
        "/media/images/train/boat/i.pgm": ("image", "train", "boat", 11), "/media/audio/drum/c.wav": ("audio", None, "drum", 0)}
    texts = labeled_text_scan(read_text_files(spark, f"{tmp_path}")).where("label = 'billing'").collect()
    assert [r.text for r in texts] == ["a\r\nb"]


def test_listing_takes_as_many_calls_for_many_files_as_for_few(spark, tmp_path, monkeypatch):
    names = ["a b", "50%", "x+y#1?", "é"] + [str(i) for i in range(200)]
    for folder, own in (("few", names[:4]), ("many", names)):
        (tmp_path / folder).mkdir()
        for i, name in enumerate(own):
            (tmp_path / folder / name).write_bytes(b"x" * (i % 2))
    client = type(spark.sparkContext._gateway._gateway_client)
    send, calls = client.send_command, []
    monkeypatch.setattr(client, "send_command", lambda self, *a, **k: calls.append(1) or send(self, *a, **k))
    counts = []
    for folder in ("few", "many"):
        before = len(calls)
        files = read_media_files(spark, str(tmp_path / folder))
        counts.append(len(calls) - before)
    assert counts[1] < counts[0] + 100
    assert {(r.path, r.length, bytes(r.content)) for r in files.collect()} == {
        (f"/{name}", i % 2, b"x" * (i % 2)) for i, name in enumerate(names)}
