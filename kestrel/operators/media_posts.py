"""Photo-service responses: flattening, link checks and caption ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.text import initial_bucket, letters_only
from kestrel.operators.ordered import global_row_number

# Fixed schema of the parts of a response the jobs read.  Posts are parsed one
# by one, so that an odd field costs no more than its own value.
POST_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user", T.StructType([T.StructField("username", T.StringType())])),
    T.StructField("caption", T.StructType([T.StructField("text", T.StringType())])),
    T.StructField("created_time", T.StringType()),
    T.StructField("images", T.StructType([
        T.StructField("standard_resolution", T.StructType([T.StructField("url", T.StringType())]))])),
])
RESPONSE_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(T.StringType())),
    T.StructField("_corrupt", T.StringType()),
])


def parse_responses(responses: DataFrame, body: str = "body") -> DataFrame:
    """Adds ``_parsed`` (the response struct) and ``_ok`` (valid JSON with data)."""
    parsed = F.from_json(F.col(body), RESPONSE_SCHEMA,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    out = responses.withColumn("_parsed", parsed)
    ok = (F.col("_parsed").isNotNull() & F.col("_parsed._corrupt").isNull()
          & F.col("_parsed.data").isNotNull())
    return out.withColumn("_ok", ok)


def unparsable_responses(responses: DataFrame, body: str = "body") -> DataFrame:
    """Responses that are not valid JSON or have no data array."""
    return parse_responses(responses, body).where(~F.col("_ok")).drop("_parsed", "_ok")


def flatten_posts(responses: DataFrame, key: str = "response_id", tag: str = "tag",
                  body: str = "body") -> DataFrame:
    """One row per (response, post) with user, caption, image link and time."""
    once = responses.dropDuplicates([key])
    parsed = parse_responses(once, body).where(F.col("_ok"))
    items = parsed.select(key, tag, F.explode("_parsed.data").alias("_post")).select(
        key, tag, F.from_json("_post", POST_SCHEMA).alias("p"))
    return items.select(
        F.col(key).alias("response_id"), F.col("p.id").alias("media_id"), F.col(tag).alias("tag"),
        F.col("p.user.username").alias("username"), F.col("p.caption.text").alias("caption"),
        F.col("p.images.standard_resolution.url").alias("link"),
        F.timestamp_seconds(F.col("p.created_time").try_cast("long")).alias("created_time"))


def is_web_url(link: F.Column) -> F.Column:
    """True when ``link`` parses with protocol http or https and a non-empty host."""
    protocol = F.lower(F.try_parse_url(link, F.lit("PROTOCOL")))
    host = F.try_parse_url(link, F.lit("HOST"))
    return F.coalesce(protocol.isin("http", "https") & (F.length(host) > 0), F.lit(False))


def with_valid_url(df: DataFrame, col: str = "link") -> DataFrame:
    return df.where(is_web_url(F.col(col)))


def category_index(values: DataFrame, col: str, name: str) -> DataFrame:
    """``(col, name)``: distinct values numbered from 0 in code point order.

    Uses a distributed row number, so a large value set is not numbered in
    one task.
    """
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    return global_row_number(distinct, [F.col(col)], "_i").select(
        col, F.col("_i").cast("int").alias(name))


def first_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row with the smallest ``order`` of each key (one row per key).

    A grouped ``min_by`` combines map-side, so repeated keys shrink before
    the shuffle.
    """
    values = [c for c in df.columns if c not in keys]
    first = F.min_by(F.struct(*values), F.col(order)).alias("_r")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values]) \
        .select(*df.columns)


def user_buckets(posts: DataFrame, user: str = "username") -> DataFrame:
    """Distinct users with the cleaned name and its first letter's position."""
    users = posts.select(user).where(F.col(user).isNotNull()).distinct()
    clean = letters_only(F.col(user), "")
    return users.select(user, clean.alias("clean"), initial_bucket(clean).alias("bucket"))
