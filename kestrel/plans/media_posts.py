"""Photo-post jobs: flattening raw responses, caption export, caption-based
ratings, recommendations, tag similarity and per-user splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import media_posts as ops
from kestrel.operators import recommend, sentiment, similarity, splits
from kestrel.session import read_table, work_dir
from kestrel.sources.delimited import read_delimited, write_delimited

EXPORT_HEADER = ["username", "caption", "tag", "tagId", "link", "mediaId"]
EXPORT_SCHEMA = ("username string, caption string, tag string, tagId int, link string, "
                 "mediaId string")
# CSV options that let quotes, separators, newlines and edge spaces survive.
EXPORT_OPTIONS = {"quote": '"', "escape": '"', "quoteAll": True,
                  "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "media_posts")


def flatten_media_posts(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """One row per photo post of the raw responses.

    Bodies that are not valid JSON or have no data array are set aside in
    ``quarantine`` (by default a new folder below the working folder).
    """
    raw = responses(spark, root)
    ops.unparsable_responses(raw).write.mode("errorifexists").parquet(
        quarantine or work_dir(spark, "unparsable_responses"))
    return ops.flatten_posts(raw)


def valid_media_links(spark: SparkSession, root: str) -> DataFrame:
    """Photo posts whose image link is a well-formed http(s) address."""
    return ops.with_valid_url(ops.flatten_posts(responses(spark, root)))


def tag_index(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_index(responses(spark, root), "tag", "tag_id")


def caption_rows(spark: SparkSession, root: str, values: tuple[str, ...] = ("username", "caption", "link")) -> DataFrame:
    """Distinct (media_id, tag) of posts with a valid link, smallest response first."""
    valid = ops.with_valid_url(ops.flatten_posts(responses(spark, root)))
    # Columns that are not wanted would be shuffled all the same, as part of the row picked for a key.
    first = ops.first_per_key(valid.select("media_id", "tag", "response_id", *values), ["media_id", "tag"], "response_id")
    return first.join(tag_index(spark, root), "tag").select("media_id", "tag", "tag_id", *values)


def export_captions(rows: DataFrame, path: str) -> None:
    """Write ``;``-separated text with a header; every field quoted."""
    out = rows.select(*[F.col(c).alias(h) for c, h in
                        zip(["username", "caption", "tag", "tag_id", "link", "media_id"], EXPORT_HEADER)])
    write_delimited(out, path, sep=";", header=True, **EXPORT_OPTIONS)


def read_caption_export(spark: SparkSession, path: str) -> DataFrame:
    back = read_delimited(spark, path, EXPORT_SCHEMA, sep=";", header=True, multiLine=True,
                          quote='"', escape='"')
    return back.select("username", "caption", "tag", F.col("tagId").alias("tag_id"), "link",
                       F.col("mediaId").alias("media_id"))


def caption_export(spark: SparkSession, root: str) -> DataFrame:
    """Captioned photo posts per tag, written as ``;``-separated text and read back."""
    path = work_dir(spark, "caption_export")
    export_captions(caption_rows(spark, root), path)
    return read_caption_export(spark, path)


def caption_ratings(posts: DataFrame, lexicon: DataFrame, tags: DataFrame) -> DataFrame:
    """Average caption sentiment rating (class + 1) per user and tag.

    ``posts`` has one row per media_id and tag.
    """
    # With the user in the key, the classes need not be joined back to the posts.
    captioned = posts.where(F.col("caption").isNotNull()).select(
        F.struct("media_id", "tag", "username").alias("_key"), "caption")
    sents = sentiment.sentence_sentiment(captioned, lexicon, key="_key", text="caption")
    cls = sentiment.document_class(sents, key="_key")
    rated = cls.select("_key.username", "_key.tag", (F.col("cls") + 1).alias("_r"))
    # Read twice below, so computed once and stored in the checkpoint folder.
    per_pair = rated.groupBy("username", "tag").agg(
        F.avg(F.col("_r").cast("double")).alias("rating"), F.count(F.lit(1)).alias("n")).checkpoint()
    users = ops.category_index(per_pair, "username", "user_id")
    return (per_pair.join(users, "username").join(tags, "tag")
            .select("username", "user_id", "tag", "tag_id", "rating", "n"))


def ratings_from_captions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's 1..5 rating of each tag, from caption sentiment."""
    lex = sentiment.lexicon_table(read_table(spark, root, "word_lists"))
    return caption_ratings(caption_rows(spark, root, ("username", "caption")), lex, tag_index(spark, root))


def caption_recommendations(spark: SparkSession, root: str, model_path: str | None = None,
                            seed: int = 42) -> DataFrame:
    """Predicted rating of every tag for every user, by matrix factorisation."""
    ratings = ratings_from_captions(spark, root)
    ratings = ratings.checkpoint()
    model = recommend.fit_recommender(ratings, "user_id", "tag_id", "rating", seed=seed)
    model.write().save(model_path or work_dir(spark, "caption_als"))
    n_tags = ratings.select("tag_id").distinct().count()
    scored = recommend.score_all_items(model, n_tags, "user_id", "tag_id")
    users = ratings.select("user_id", "username").distinct()
    tags = ratings.select("tag_id", "tag").distinct()
    rated = ratings.select("user_id", "tag_id", F.lit(True).alias("rated"))
    return (scored.join(users, "user_id").join(tags, "tag_id").join(rated, ["user_id", "tag_id"], "left")
            .select("username", "tag", "predicted", "rank",
                    F.coalesce(F.col("rated"), F.lit(False)).alias("rated")))


def recommender_evaluation(spark: SparkSession, root: str, folds: int = 5, path: str | None = None) -> DataFrame:
    """Every caption rating beside the prediction of a model that never saw it.

    Ratings are dealt to the folds in the order of a hash of user and tag.  The
    error of each fold is stored below ``path``, in ``errors``.
    """
    dealt = F.md5(F.concat("username", F.lit(":"), "tag"))
    ratings = ratings_from_captions(spark, root).withColumn("dealt", dealt).checkpoint()
    ratings = splits.block_folds(ratings, ["dealt", "username", "tag"], folds).checkpoint()
    path = path or work_dir(spark, "recommender_evaluation")
    recommend.cross_predict(ratings, folds, "user_id", "tag_id").select(
        "username", "tag", "fold", "rating", "predicted").write.mode("errorifexists").parquet(f"{path}/predictions")
    predictions = spark.read.parquet(f"{path}/predictions")
    recommend.fold_errors(predictions).write.mode("errorifexists").parquet(f"{path}/errors")
    return predictions


def tag_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Pearson, shrunk Pearson and Jaccard between tags over common raters."""
    # Read three times below, so computed once and stored in the checkpoint folder.
    ratings = ratings_from_captions(spark, root).select("username", "tag", "rating").checkpoint()
    stats = similarity.rating_pair_stats(ratings, "username", "tag", "rating")
    stats = stats.withColumn("pearson", similarity.pearson(stats))
    stats = stats.withColumn("shrunk_pearson", similarity.shrunk_pearson(F.col("pearson"), F.col("n")))
    stats = similarity.jaccard(stats, ratings, "username", "tag")
    return stats.select(F.col("item_a").alias("tag_a"), F.col("item_b").alias("tag_b"), "n",
                        "pearson", "shrunk_pearson", "jaccard")


def initial_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Users grouped by the first letter of their cleaned name."""
    return ops.user_buckets(ops.flatten_posts(responses(spark, root)))


def distinct_media(spark: SparkSession, root: str) -> DataFrame:
    """One row per media_id, from its earliest response."""
    posts = ops.flatten_posts(responses(spark, root))
    return ops.first_per_key(posts, ["media_id"], "response_id").select(
        "media_id", "username", "created_time")


def holdout_per_user(spark: SparkSession, root: str, start: int = 2, stop: int = 3,
                     max_test: int = 0) -> DataFrame:
    """Per account, posts 2..3 in time order are the test set."""
    rows = distinct_media(spark, root)
    out = splits.holdout_per_key(rows, "username", ["created_time", "media_id"], "media_id",
                                 start, stop, max_test)
    return out.select("media_id", "username", "created_time", "side")


def block_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five consecutive, near-equal test blocks of the time-ordered posts."""
    rows = distinct_media(spark, root)
    return splits.block_folds(rows, ["username", "created_time", "media_id"], k).select(
        "media_id", "fold")


_FLAT_SQL = """r AS (SELECT DISTINCT ON (response_id) * FROM media_posts),
items AS (
  SELECT response_id, tag, unnest(from_json(json_extract(body, '$.data'), '["json"]')) AS item
  FROM r WHERE json_valid(body) AND json_type(body, '$.data') = 'ARRAY'),
flat AS (
  SELECT response_id, item->>'id' AS media_id, tag, item->'user'->>'username' AS username,
         item->'caption'->>'text' AS caption, item->'images'->'standard_resolution'->>'url' AS link,
         make_timestamp(CAST(item->>'created_time' AS BIGINT) * 1000000) AS created_time
  FROM items),
valid AS (SELECT * FROM flat WHERE regexp_matches(link, '^(?i:https?)://[^/?#]+')),
tags AS (SELECT tag, CAST(row_number() OVER (ORDER BY tag) - 1 AS INTEGER) AS tag_id
         FROM (SELECT DISTINCT tag FROM media_posts)),
export AS (
  SELECT v.username, v.caption, v.tag, t.tag_id, v.link, v.media_id
  FROM (SELECT *, row_number() OVER (PARTITION BY media_id, tag ORDER BY response_id) AS rn
        FROM valid) v JOIN tags t USING (tag) WHERE rn = 1),
media AS (
  SELECT media_id, username, created_time
  FROM (SELECT *, row_number() OVER (PARTITION BY media_id ORDER BY response_id) AS rn FROM flat)
  WHERE rn = 1)"""

FLATTEN_MEDIA_POSTS_SQL = f"WITH {_FLAT_SQL} SELECT * FROM flat"
VALID_MEDIA_LINKS_SQL = f"WITH {_FLAT_SQL} SELECT * FROM valid"
CAPTION_EXPORT_SQL = f"WITH {_FLAT_SQL} SELECT * FROM export"

INITIAL_BUCKETS_SQL = f"""WITH {_FLAT_SQL},
u AS (SELECT DISTINCT username, lower(regexp_replace(username, '[^a-zA-Z]', '', 'g')) AS clean
      FROM flat WHERE username IS NOT NULL)
SELECT username, clean, CASE WHEN clean = '' THEN NULL ELSE CAST(ascii(clean) - 96 AS INTEGER) END AS bucket
FROM u
"""

HOLDOUT_PER_USER_SQL = f"""WITH {_FLAT_SQL}
SELECT media_id, username, created_time,
       CASE WHEN row_number() OVER (PARTITION BY username ORDER BY created_time, media_id)
                 BETWEEN 2 AND 3 THEN 'test' ELSE 'train' END AS side
FROM media
"""

BLOCK_FOLDS_SQL = f"""WITH {_FLAT_SQL},
n AS (SELECT count(*) AS n FROM media)
SELECT media_id,
       CAST(floor((row_number() OVER (ORDER BY username, created_time, media_id) - 1) * 5.0 / n) + 1
            AS INTEGER) AS fold
FROM media, n
"""

_RATINGS_SQL = f"""{_FLAT_SQL},
lex AS (SELECT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS word, max(weight) AS weight
        FROM word_lists WHERE list_name = 'lexicon' GROUP BY 1),
cap AS (SELECT * FROM export WHERE caption IS NOT NULL),
raw AS (SELECT media_id, tag, generate_subscripts(l, 1) AS ord, unnest(l) AS s
        FROM (SELECT media_id, tag, regexp_extract_all(caption, '[^.!?]+[.!?]*') AS l FROM cap)),
trimmed AS (SELECT media_id, tag, ord, regexp_replace(s, '^\\s+|\\s+$', '', 'g') AS s FROM raw),
sents AS (SELECT media_id, tag, s,
                 row_number() OVER (PARTITION BY media_id, tag ORDER BY ord) AS pos
          FROM trimmed WHERE length(s) > 0),
words AS (SELECT media_id, tag, pos, unnest(regexp_extract_all(lower(s), '[\\p{{L}}\\p{{N}}]+')) AS w
          FROM sents),
scores AS (SELECT w.media_id, w.tag, w.pos, sum(l.weight) AS total
           FROM words w JOIN lex l ON l.word = w.w GROUP BY 1, 2, 3),
scls AS (SELECT s.media_id, s.tag, s.pos, length(s.s) AS length,
                least(4, greatest(0, round(2 + coalesce(sc.total, 0)))) AS cls
         FROM sents s LEFT JOIN scores sc USING (media_id, tag, pos)),
doc AS (SELECT media_id, tag, arg_max(cls, CAST(length AS BIGINT) * 1000000 - pos) AS cls
        FROM scls GROUP BY 1, 2),
per_pair AS (SELECT c.username, c.tag, avg(d.cls + 1.0) AS rating, count(*) AS n
             FROM cap c JOIN doc d USING (media_id, tag) GROUP BY 1, 2),
users AS (SELECT username, CAST(row_number() OVER (ORDER BY username) - 1 AS INTEGER) AS user_id
          FROM (SELECT DISTINCT username FROM per_pair)),
ratings AS (SELECT p.username, u.user_id, p.tag, t.tag_id, p.rating, p.n
            FROM per_pair p JOIN users u USING (username) JOIN tags t USING (tag))"""

RATINGS_FROM_CAPTIONS_SQL = f"WITH {_RATINGS_SQL} SELECT * FROM ratings"

TAG_SIMILARITY_SQL = f"""WITH {_RATINGS_SQL},
pairs AS (
  SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n, sum(a.rating * b.rating) AS dot,
         sum(a.rating) AS sa, sum(b.rating) AS sb, sum(a.rating * a.rating) AS qa,
         sum(b.rating * b.rating) AS qb
  FROM ratings a JOIN ratings b ON a.username = b.username AND a.tag <> b.tag GROUP BY 1, 2),
counts AS (SELECT tag, count(DISTINCT username) AS users FROM ratings GROUP BY tag),
p AS (SELECT *, CASE WHEN sqrt(n * qa - sa * sa) * sqrt(n * qb - sb * sb) <> 0
                     THEN (n * dot - sa * sb) / (sqrt(n * qa - sa * sa) * sqrt(n * qb - sb * sb)) END AS pearson
      FROM pairs)
SELECT tag_a, tag_b, n, pearson, pearson * n / (n + 10.0) AS shrunk_pearson,
       n / (ca.users + cb.users - n) AS jaccard
FROM p JOIN counts ca ON ca.tag = tag_a JOIN counts cb ON cb.tag = tag_b
"""
