"""Post feed jobs: hashtags, trending tags, keyword tagging and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import hashtags
from kestrel.operators import posts as ops
from kestrel.operators import sentiment as senti
from kestrel.operators.itemsets import association_rules, frequent_itemsets
from kestrel.session import read_table


def posts_once(spark: SparkSession, root: str) -> DataFrame:
    return ops.distinct_posts(read_table(spark, root, "posts"))


def keywords(spark: SparkSession, root: str) -> DataFrame:
    return ops.word_list(read_table(spark, root, "word_lists"), "keyword")


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return senti.lexicon_table(read_table(spark, root, "word_lists"))


def post_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtag tokens of each post as written, one row per occurrence."""
    return ops.post_hashtags(posts_once(spark, root))


def top_hashtags(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n most used hashtags over the whole feed."""
    return ops.top_counts(ops.tag_counts(ops.post_hashtags(posts_once(spark, root))), n)


def hashtag_itemsets(spark: SparkSession, root: str, min_count: int = 1) -> DataFrame:
    """Counts of single hashtags and hashtag pairs over posts as baskets."""
    return ops.itemset_counts(ops.hashtag_baskets(posts_once(spark, root)), min_count=min_count)


def account_tag_sets(spark: SparkSession, root: str, min_share: float = 0.05, max_size: int = 4) -> DataFrame:
    """Sets of hashtags that many accounts use in their posts, as arrays."""
    posts = read_table(spark, root, "posts").select("user_name", F.explode(hashtags(F.col("text"))).alias("tag"))
    return frequent_itemsets(posts, "user_name", "tag", min_share, max_size)


def frequent_hashtag_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sets of up to four hashtags that at least 5% of the accounts use, with their number."""
    return account_tag_sets(spark, root).select(F.array_join("items", " ").alias("tags"), "size", "freq", "share")


def hashtag_rules(spark: SparkSession, root: str, min_confidence: float = 0.5) -> DataFrame:
    """Hashtags that accounts mostly use when they use certain others."""
    return association_rules(account_tag_sets(spark, root), min_confidence).withColumn(
        "antecedent", F.array_join("antecedent", " "))


def rising_hashtags(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per day, the ``n`` hashtags that gained most accounts since the day before."""
    posts = read_table(spark, root, "posts").select(F.to_date("created_at").alias("day"), "user_name", "text")
    first = posts.agg(F.min("day").alias("first"))
    used = (posts.select("day", "user_name", F.explode(hashtags(F.col("text"))).alias("tag"))
            .groupBy("day", "tag").agg(F.count_distinct("user_name").alias("accounts")))
    earlier = Window.partitionBy("tag").orderBy("day")
    before = F.when(F.lag("day").over(earlier) == F.date_sub("day", 1), F.lag("accounts").over(earlier))
    rising = (used.select("day", "tag", "accounts", F.coalesce(before, F.lit(0)).alias("before"))
              .withColumn("rise", F.col("accounts") - F.col("before"))
              .where("rise > 0").join(F.broadcast(first), F.col("day") > F.col("first")))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rise"), "tag"))
    return (rising.withColumn("rank", rank.cast("long")).where(F.col("rank") <= n)
            .select("day", "rank", "tag", "accounts", "before", "rise"))


def keyword_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tracked keywords of each post, pipe-joined in the keyword's spelling."""
    return ops.keyword_tags(posts_once(spark, root), keywords(spark, root))


def tracked_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts that mention at least one tracked keyword."""
    posts = posts_once(spark, root)
    hits = ops.keyword_hits(posts, keywords(spark, root))
    return posts.join(hits, "post_id", "left_semi").select("post_id", "created_at", "user_name", "text")


def sentence_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment class 0..4 of every sentence of every post."""
    return senti.sentence_sentiment(posts_once(spark, root), lexicon(spark, root))


def document_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Class, label and rating of each post from its longest sentence."""
    return senti.document_sentiment(posts_once(spark, root), lexicon(spark, root))


def polar_posts(spark: SparkSession, root: str) -> DataFrame:
    """Clearly positive or negative posts, with their text."""
    scored = senti.document_sentiment(posts_once(spark, root), lexicon(spark, root), keep_text=True)
    return senti.polar_only(scored).select("post_id", "text", "cls", "label", "rating")


def keyword_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per tracked keyword and day, the posts that mention it and their sentiment."""
    posts = ops.keyword_mentions(posts_once(spark, root), keywords(spark, root))
    classes = senti.document_class(senti.sentence_sentiment(posts, lexicon(spark, root)))
    scored = posts.select("post_id", F.to_date("created_at").alias("day"), "mentions").join(classes, "post_id", "left")
    return scored.select("day", F.explode("mentions").alias("keyword"), "cls").groupBy("day", "keyword").agg(
        F.count("*").alias("n_posts"), F.count_if(F.col("cls") > 2).alias("n_positive"),
        F.count_if(F.col("cls") < 2).alias("n_negative"), F.avg(F.col("cls") + 1).alias("avg_rating"))


_POSTS_SQL = "posts_once AS (SELECT DISTINCT ON (post_id) * FROM posts)"

_PIECES_SQL = f"""{_POSTS_SQL},
pieces AS (
  SELECT post_id, CAST(generate_subscripts(p, 1) AS INTEGER) AS pos, unnest(p) AS piece
  FROM (SELECT post_id, string_split(text, ' ') AS p FROM posts_once WHERE text IS NOT NULL))"""

POST_HASHTAGS_SQL = f"""
WITH {_PIECES_SQL}
SELECT post_id, pos, piece AS tag FROM pieces WHERE starts_with(piece, '#')
"""

TOP_HASHTAGS_SQL = f"""
WITH {_PIECES_SQL},
c AS (SELECT piece AS tag, count(*) AS n FROM pieces WHERE starts_with(piece, '#') GROUP BY piece)
SELECT CAST(row_number() OVER (ORDER BY n DESC, tag) AS BIGINT) AS rank, tag, n
FROM c ORDER BY n DESC, tag LIMIT 10
"""

HASHTAG_ITEMSETS_SQL = f"""
WITH {_PIECES_SQL},
b AS (SELECT DISTINCT post_id, piece AS tag FROM pieces WHERE starts_with(piece, '#')),
sets AS (
  SELECT [tag] AS items FROM b
  UNION ALL
  SELECT [a.tag, c.tag] FROM b a JOIN b c ON a.post_id = c.post_id AND a.tag < c.tag)
SELECT items, CAST(len(items) AS INTEGER) AS size, count(*) AS freq,
       '[' || array_to_string(items, ',') || ']' AS label
FROM sets GROUP BY items
"""

_KEYWORD_HITS_SQL = f"""{_PIECES_SQL},
kw AS (SELECT DISTINCT word FROM word_lists WHERE list_name = 'keyword'),
hits AS (
  SELECT p.post_id,
         string_agg(replace(kw.word, '#', ''), '|' ORDER BY p.pos, kw.word) AS tags
  FROM pieces p JOIN kw ON lower(p.piece) = lower(kw.word) GROUP BY p.post_id)"""

KEYWORD_TAGS_SQL = f"""
WITH {_KEYWORD_HITS_SQL}
SELECT o.post_id, o.text, coalesce(h.tags, '') AS tags
FROM posts_once o LEFT JOIN hits h USING (post_id)
"""

TRACKED_POSTS_SQL = f"""
WITH {_KEYWORD_HITS_SQL}
SELECT o.post_id, o.created_at, o.user_name, o.text
FROM posts_once o JOIN hits h USING (post_id)
"""

_SENTENCES_SQL = f"""{_POSTS_SQL},
lex AS (SELECT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS word, max(weight) AS weight
        FROM word_lists WHERE list_name = 'lexicon' GROUP BY 1),
raw AS (
  SELECT post_id, generate_subscripts(l, 1) AS ord, unnest(l) AS s
  FROM (SELECT post_id, regexp_extract_all(text, '[^.!?]+[.!?]*') AS l FROM posts_once)),
trimmed AS (SELECT post_id, regexp_replace(s, '^\\s+|\\s+$', '', 'g') AS s, ord FROM raw),
sents AS (
  SELECT post_id, s,
         CAST(row_number() OVER (PARTITION BY post_id ORDER BY ord) AS INTEGER) AS pos
  FROM trimmed WHERE length(s) > 0),
words AS (
  SELECT post_id, pos, unnest(regexp_extract_all(lower(s), '[\\p{{L}}\\p{{N}}]+')) AS w FROM sents),
scores AS (
  SELECT w.post_id, w.pos, sum(l.weight) AS total
  FROM words w JOIN lex l ON l.word = w.w GROUP BY 1, 2),
sentence_cls AS (
  SELECT s.post_id, s.pos, CAST(length(s.s) AS INTEGER) AS length,
         CAST(least(4, greatest(0, round(2 + coalesce(sc.total, 0)))) AS INTEGER) AS cls
  FROM sents s LEFT JOIN scores sc USING (post_id, pos))"""

SENTENCE_SENTIMENT_SQL = f"""
WITH {_SENTENCES_SQL}
SELECT post_id, pos, length, cls FROM sentence_cls
"""

_DOCUMENT_SQL = f"""{_SENTENCES_SQL},
doc AS (SELECT post_id, arg_max(cls, CAST(length AS BIGINT) * 1000000 - pos) AS cls FROM sentence_cls GROUP BY 1),
scored AS (
  SELECT o.post_id, o.text, d.cls,
         CASE d.cls WHEN 0 THEN 'sentiment : very negative' WHEN 1 THEN 'sentiment : negative'
                    WHEN 2 THEN 'sentiment : neutral' WHEN 3 THEN 'sentiment : positive'
                    WHEN 4 THEN 'sentiment : very positive' ELSE '' END AS label,
         CASE WHEN d.cls IS NULL THEN 0.0 ELSE d.cls + 1.0 END AS rating
  FROM posts_once o LEFT JOIN doc d USING (post_id))"""

DOCUMENT_SENTIMENT_SQL = f"""
WITH {_DOCUMENT_SQL}
SELECT post_id, cls, label, rating FROM scored
"""

POLAR_POSTS_SQL = f"""
WITH {_DOCUMENT_SQL}
SELECT post_id, text, cls, label, rating FROM scored WHERE cls IN (0, 1, 3, 4)
"""

KEYWORD_SENTIMENT_SQL = f"""
WITH {_DOCUMENT_SQL},
pieces AS (SELECT post_id, created_at, unnest(string_split(text, ' ')) AS piece FROM posts_once),
mentions AS (SELECT DISTINCT post_id, created_at, word FROM pieces
             JOIN word_lists ON list_name = 'keyword' AND lower(piece) = lower(word))
SELECT CAST(created_at AS DATE) AS day, word AS keyword, count(*) AS n_posts, count(*) FILTER (cls > 2) AS n_positive,
       count(*) FILTER (cls < 2) AS n_negative, avg(cls + 1) AS avg_rating
FROM mentions JOIN scored USING (post_id) GROUP BY ALL
"""

ACCOUNT_TAGS_SQL = """
account_tags AS (
  SELECT DISTINCT user_name, tag
  FROM (SELECT user_name, unnest(string_split(text, ' ')) AS tag FROM posts)
  WHERE tag LIKE '#%' AND user_name IS NOT NULL),
least AS (SELECT count(DISTINCT user_name) AS n FROM account_tags),
used AS (
  SELECT * FROM account_tags
  WHERE tag IN (SELECT tag FROM account_tags GROUP BY tag HAVING 20 * count(*) >= (SELECT n FROM least))),
sets AS (
  SELECT [tag] AS items, count(*) AS freq FROM used GROUP BY ALL
  UNION ALL
  SELECT [a.tag, b.tag], count(*) FROM used a JOIN used b ON a.user_name = b.user_name AND a.tag < b.tag GROUP BY ALL
  UNION ALL
  SELECT [a.tag, b.tag, c.tag], count(*)
  FROM used a JOIN used b ON a.user_name = b.user_name AND a.tag < b.tag
  JOIN used c ON a.user_name = c.user_name AND b.tag < c.tag GROUP BY ALL
  UNION ALL
  SELECT [a.tag, b.tag, c.tag, d.tag], count(*)
  FROM used a JOIN used b ON a.user_name = b.user_name AND a.tag < b.tag
  JOIN used c ON a.user_name = c.user_name AND b.tag < c.tag
  JOIN used d ON a.user_name = d.user_name AND c.tag < d.tag GROUP BY ALL),
frequent AS (SELECT items, freq, n FROM sets, least WHERE 20 * freq >= n)
"""

FREQUENT_HASHTAG_SETS_SQL = f"""
WITH {ACCOUNT_TAGS_SQL}
SELECT array_to_string(items, ' ') AS tags, len(items)::INT AS size, freq, freq / n AS share FROM frequent
"""

HASHTAG_RULES_SQL = f"""
WITH {ACCOUNT_TAGS_SQL},
rules AS (
  SELECT list_filter(items, lambda x: x <> consequent) AS antecedent, consequent, freq, n
  FROM (SELECT items, unnest(items) AS consequent, freq, n FROM frequent WHERE len(items) > 1))
SELECT array_to_string(r.antecedent, ' ') AS antecedent, r.consequent, r.freq, r.freq / a.freq AS confidence,
       (r.freq / a.freq) / (c.freq / r.n) AS lift
FROM rules r JOIN frequent a ON a.items = r.antecedent JOIN frequent c ON c.items = [r.consequent]
WHERE 2 * r.freq >= a.freq
"""

RISING_HASHTAGS_SQL = """
WITH used AS (
  SELECT day, tag, count(DISTINCT user_name) AS accounts
  FROM (SELECT created_at::DATE AS day, user_name, unnest(string_split(text, ' ')) AS tag FROM posts)
  WHERE tag LIKE '#%' GROUP BY day, tag),
risen AS (
  SELECT a.day, a.tag, a.accounts, coalesce(b.accounts, 0) AS before, a.accounts - coalesce(b.accounts, 0) AS rise
  FROM used a LEFT JOIN used b ON a.tag = b.tag AND b.day = a.day - 1
  WHERE a.day > (SELECT min(created_at::DATE) FROM posts)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY rise DESC, tag) AS rank FROM risen WHERE rise > 0)
SELECT day, rank, tag, accounts, before, rise FROM ranked WHERE rank <= 10
"""
