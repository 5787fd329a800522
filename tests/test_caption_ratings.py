"""Caption ratings: computed once, also for odd posts."""

import json

from kestrel.plans import media_posts


def test_captions_are_rated_in_one_pass(spark, tmp_path):
    # Responses made up for this test: a repeated post, one without a user, and captions that are empty or missing.
    def post(media_id, user, caption):
        return {"id": media_id, "user": {"username": user}, "caption": caption and {"text": caption},
                "images": {"standard_resolution": {"url": "http://a.b/c"}}}

    bodies = [(1, "x", [post("m1", "ann", "Good. A much longer day"), post("m2", "ann", "good day"), post(None, "bob", "bad")]),
              (2, "x", [post("m1", "bob", "bad"), post("m3", "ann", None), post("m4", None, "good")]),
              (3, "y", [post("m1", "ann", "bad"), post("m5", "cat", "  ")])]
    rows = [(i, tag, json.dumps({"data": data})) for i, tag, data in bodies]
    spark.createDataFrame([*rows, rows[0]], "response_id long, tag string, body string").write.parquet(
        f"{tmp_path}/media_posts.parquet")
    spark.createDataFrame([("lexicon", "good", 1.0), ("lexicon", "bad", -1.0)],
                          "list_name string, word string, weight double").write.parquet(f"{tmp_path}/word_lists.parquet")
    ratings = media_posts.ratings_from_captions(spark, str(tmp_path))
    assert sorted(map(tuple, ratings.collect())) == [
        ("ann", 0, "x", 0, 3.5, 2), ("ann", 0, "y", 1, 2.0, 1), ("bob", 1, "x", 0, 2.0, 1)]
    # The ratings are stored before users are numbered, so nothing parses the responses again.
    assert "from_json" not in ratings._jdf.queryExecution().toString()
