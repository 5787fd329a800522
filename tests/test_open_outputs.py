"""Laws of the jobs whose exact values are left open (fitted models)."""

import math
import os

from pyspark.sql import functions as F

from kestrel.plans import audio, images, media_posts
from tests.conftest import data_root


def root() -> str:
    return os.path.join(data_root(), "sf0.01")


def test_recommendations_cover_every_user_and_tag(spark):
    recs = media_posts.caption_recommendations(spark, root()).toPandas()
    ratings = media_posts.ratings_from_captions(spark, root()).toPandas()
    users, tags = set(ratings.username), set(ratings.tag)
    assert len(recs) == len(users) * len(tags)
    assert set(zip(recs.username, recs.tag)) == {(u, t) for u in users for t in tags}
    assert all(math.isfinite(v) for v in recs.predicted)
    for _, g in recs.groupby("username"):
        assert sorted(g["rank"]) == list(range(1, len(tags) + 1))
        ordered = g.sort_values("rank")
        assert list(ordered.predicted) == sorted(ordered.predicted, reverse=True)
    rated = set(zip(recs[recs.rated].username, recs[recs.rated].tag))
    assert rated == set(zip(ratings.username, ratings.tag))


def test_audio_classifiers_label_every_clip(spark):
    feats = audio.clip_features(spark, root())
    labels = {r.label for r in feats.select("label").distinct().collect()}
    tree = audio.decision_tree(spark, root())
    assert tree.count() == feats.count()
    assert {r.prediction for r in tree.select("prediction").distinct().collect()} <= labels
    summary = audio.audio_classification(spark, root()).toPandas()
    assert summary.n.sum() == feats.count()
    assert summary.accuracy.nunique() == 1 and 0.0 <= summary.accuracy.iloc[0] <= 1.0


def test_image_classification_counts_test_images(spark):
    scan = images.labeled_media_scan(spark, root())
    n_test = scan.where((F.col("kind") == "image") & F.col("decodable") & (F.col("split") == "test")).count()
    summary = images.image_classification(spark, root(), k=32).toPandas()
    assert summary.n.sum() == n_test
    assert set(summary.actual) <= set(r.label for r in scan.where("kind = 'image'").select("label").collect())
