"""Hashtags, tracked keywords and hashtag itemsets of short posts.

Posts may be delivered more than once; ``distinct_posts`` keeps one row per
post id.  Its shuffle on ``post_id`` is reused by the per-post aggregations
that follow, so tagging a post costs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.text import hashtags, render_itemset, space_pieces


def distinct_posts(posts: DataFrame, key: str = "post_id") -> DataFrame:
    """One row per post id (repeated deliveries are exact copies)."""
    return posts.dropDuplicates([key])


def word_list(words: DataFrame, name: str) -> DataFrame:
    """Rows of one list of the word-list table."""
    return words.where(F.col("list_name") == name)


def post_hashtags(posts: DataFrame, key: str = "post_id", text: str = "text") -> DataFrame:
    """One row per hashtag occurrence: ``(post_id, pos, tag)``, pos 1-based.

    Text is split on single spaces; pieces starting with ``#`` are kept as
    written.
    """
    pieces = posts.select(key, F.posexplode(space_pieces(F.col(text))).alias("pos", "tag"))
    return (pieces.where(F.col("tag").startswith("#"))
            .select(key, (F.col("pos") + 1).cast("int").alias("pos"), "tag"))


def tag_counts(tags: DataFrame, tag: str = "tag") -> DataFrame:
    return tags.groupBy(tag).agg(F.count(F.lit(1)).alias("n"))


def top_counts(counts: DataFrame, n: int = 10, key: str = "tag", count: str = "n") -> DataFrame:
    """The ``n`` largest counts, ranked by count descending then key.

    ``orderBy().limit()`` plans as a top-k that keeps only n rows per task.
    """
    top = counts.orderBy(F.col(count).desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col(count).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("long").alias("rank"), key, count)


def itemset_counts(baskets: DataFrame, items: str = "items", min_count: int = 1) -> DataFrame:
    """Counts of every 1- and 2-item set over baskets treated as sets.

    Baskets are deduplicated and sorted, and pairs are built inside each row
    with array functions, so a repeated item never forms a pair.
    """
    basket = F.array_sort(F.array_distinct(F.col(items)))
    b = baskets.select(basket.alias("_b"))
    singles = F.transform(F.col("_b"), lambda x: F.array(x))
    pairs = F.flatten(F.transform(
        F.col("_b"),
        lambda x, i: F.transform(F.slice(F.col("_b"), i + 2, F.greatest(F.size("_b") - i - 1, F.lit(0))),
                                 lambda y: F.array(x, y))))
    sets = b.select(F.explode(F.concat(singles, pairs)).alias("items"))
    counted = sets.groupBy("items").agg(F.count(F.lit(1)).alias("freq"))
    return (counted.where(F.col("freq") >= min_count)
            .select("items", F.size("items").cast("int").alias("size"), "freq",
                    render_itemset(F.col("items")).alias("label")))


def keyword_hits(posts: DataFrame, keywords: DataFrame, key: str = "post_id", text: str = "text") -> DataFrame:
    """``(post_id, pos, keyword)`` for every keyword that a space-separated piece of the
    text equals, ignoring case.

    Only the pieces meet the keywords, so posts that are partitioned by their key stay so
    while the word list is small enough to be broadcast, and grouping the hits costs no exchange.
    """
    words = keywords.select(F.col("word").alias("keyword"), F.lower("word").alias("_low")).distinct()
    pieces = posts.select(key, F.posexplode(space_pieces(F.col(text))).alias("pos", "_piece"))
    return pieces.join(words, F.lower("_piece") == F.col("_low")).select(key, "pos", "keyword")


def keyword_matches(posts: DataFrame, keywords: DataFrame, key: str = "post_id",
                    text: str = "text") -> DataFrame:
    """``(post_id, tags)`` for posts with at least one tracked keyword.

    Matches are joined by pipes in text order, several keywords of one piece in code
    point order, in the keyword's spelling without ``#``.
    """
    ordered = F.array_sort(F.collect_list(F.struct("pos", "keyword")))
    tags = F.array_join(F.transform(ordered, lambda h: F.replace(h["keyword"], F.lit("#"), F.lit(""))), "|")
    return keyword_hits(posts, keywords, key, text).groupBy(key).agg(tags.alias("tags"))


def keyword_tags(posts: DataFrame, keywords: DataFrame, key: str = "post_id",
                 text: str = "text") -> DataFrame:
    """Every post with its pipe-joined keyword tags ('' when none)."""
    matches = keyword_matches(posts, keywords, key, text)
    return (posts.select(key, text).join(matches, key, "left")
            .select(key, text, F.coalesce("tags", F.lit("")).alias("tags")))


def keyword_mentions(posts: DataFrame, keywords: DataFrame, key: str = "post_id", text: str = "text") -> DataFrame:
    """Posts that mention a tracked keyword, with ``mentions``: these keywords, each once."""
    mentions = keyword_hits(posts, keywords, key, text).groupBy(key).agg(F.collect_set("keyword").alias("mentions"))
    return posts.join(mentions, key)


def hashtag_baskets(posts: DataFrame, key: str = "post_id", text: str = "text") -> DataFrame:
    """One basket of hashtags per post, built inside the row."""
    return posts.select(key, hashtags(F.col(text)).alias("items"))


def filter_itemsets(itemsets: DataFrame, size: int = 1, items: str = "items") -> DataFrame:
    """Itemsets with exactly ``size`` items."""
    return itemsets.where(F.size(items) == size)
