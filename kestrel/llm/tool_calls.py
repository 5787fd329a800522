"""Conversations with their tool calls, linked, checked, ordered and serialised.

Calls meet their results in a join on conversation and call id.  A call may take
the result of another as an argument, written ``{"$ref": "<call id>"}``; calls
are ordered so that each comes after all that it refers to.  Arguments are
checked against the schema of their tool.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.quality import once
from kestrel.operators.ordered import bounded_broadcast, global_row_number
from kestrel.session import work_dir

REFERENCE = r'"\$ref"\s*:\s*"([^"]+)"'
KEY = ["conv_id", "call_id"]


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def dependency_levels(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """``calls(conv_id, call_id, turn)`` with ``level``: 0, or one more than the highest
    level that the call needs; NULL for calls that wait for themselves in a circle.
    ``after`` is the latest turn among the call and all that it needs.

    ``needs`` adds ``needed``, the id of another call, to the same columns.  Each round
    settles the calls whose needs are settled, so the rounds are as many as the levels.
    """
    waiting = _stored(needs.withColumnRenamed("turn", "after"), "waiting")
    ready = _stored(calls.join(waiting, KEY, "left_anti").select(*KEY, F.col("turn").alias("after"), F.lit(0).alias("level")),
                    "levels")
    settled, level, call = ready, 0, Window.partitionBy(*KEY)
    while not waiting.isEmpty() and not ready.isEmpty():
        level += 1
        done = ready.select("conv_id", F.col("call_id").alias("needed"), F.col("after").alias("latest"), F.lit(True).alias("done"))
        marked = _stored(waiting.join(done, ["conv_id", "needed"], "left").select(
            *KEY, "needed", F.col("done").isNull().alias("open"), F.max(F.greatest("after", "latest")).over(call).alias("after"),
            F.max(F.col("done").isNull()).over(call).alias("waits")), "waiting")
        ready = marked.where("not waits").select(*KEY, "after", F.lit(level).alias("level")).distinct()
        settled, waiting = settled.union(ready), marked.where("open").select(*KEY, "needed", "after")
    return calls.select(KEY).join(settled, KEY, "left")


def _json_type(value: Column) -> Column:
    """JSON name of a variant's type."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", "string").when(kind == "BIGINT", "integer").when(kind == "BOOLEAN", "boolean")
            .when(kind == "VOID", "null").when(kind.startswith("ARRAY"), "array")
            .when(kind.startswith("OBJECT"), "object").otherwise("number"))


def argument_errors(arguments: Column, fields: Column) -> Column:
    """What is wrong with ``arguments`` (variant), given ``fields``, an array of
    ``name``, ``type`` and ``required``; a reference may stand for any type."""
    def check(given: Column) -> Column:
        def error(field: Column) -> Column:
            value = F.try_element_at(given, field["name"])
            found = _json_type(value)
            fits = (found == field["type"]) | ((found == "integer") & (field["type"] == "number")) \
                | F.coalesce(F.to_json(value).rlike(REFERENCE), F.lit(False))
            return F.when(value.isNull(), F.when(field["required"], F.concat(field["name"], F.lit(": missing")))) \
                .when(~fits, F.concat(field["name"], F.lit(": "), found, F.lit(", not "), field["type"]))

        extra = F.array_except(F.map_keys(given), F.transform(fields, lambda f: f["name"]))
        return F.concat(F.array_compact(F.transform(fields, error)),
                        F.transform(F.array_sort(extra), lambda name: F.concat(name, F.lit(": unknown"))))

    is_object = F.schema_of_variant(arguments).startswith("OBJECT")
    return (F.when(fields.isNull(), F.array(F.lit("unknown tool")))
            .when(F.coalesce(is_object, F.lit(False)), once(arguments.cast("map<string,variant>"), check))
            .otherwise(F.array(F.lit("arguments: not an object"))))


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each message, for each call and for each result without a call.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``content``, ``call_id`` (of a result)
    and ``tool_calls``, an array of ``id``, ``name`` and ``arguments`` (JSON text);
    ``schemas`` has one row for each tool, ``name`` and ``fields``.  Returns
    ``conv_id``, ``position`` (from 0 within the conversation), ``call_id``,
    ``status``, ``errors`` and ``json``, an object with sorted keys and no spaces.

    Messages come in the order of their turns.  Calls follow the message that makes
    them, or a later one that makes a call they refer to.

    ``status`` is ``message`` (``json`` has its role and text), ``answered``, ``unanswered``, ``repeated`` (the id was used by an
    earlier call, which keeps the result), ``circular`` or ``orphan`` (a result
    without call).  Of several results of a call the first one counts, the others
    are ``repeated``.  Rows without conversation or id are never linked.
    """
    calls = _stored(messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("place", "call")).select(
        "conv_id", F.col("call.id").alias("call_id"), "turn", "place", F.col("call.name").alias("name"),
        F.col("call.arguments").alias("arguments"), F.lit(True).alias("is_call"),
        F.lit(None).cast("string").alias("content")
    ).union(messages.where("call_id is not null").select(
        "conv_id", "call_id", "turn", F.lit(0), F.lit(None), F.lit(None), F.lit(False), "content"))
        .withColumn("number", F.monotonically_increasing_id()), "calls")

    # The first call and the first result of an id, found by partial aggregation.
    order = F.struct("turn", "place", "number")
    first = calls.where("conv_id is not null and call_id is not null").groupBy(*KEY).agg(
        F.min(F.when(F.col("is_call"), order)).alias("call"),
        F.min_by(F.struct("number", "content"), F.when(~F.col("is_call"), order)).alias("result"))
    known = first.where("call is not null")
    needs = (calls.where("is_call").join(first.select(*KEY, "call"), KEY).where("number = call.number")
             .select(*KEY, "turn", F.explode(F.regexp_extract_all("arguments", F.lit(REFERENCE), 1)).alias("needed")).distinct())
    needs = needs.join(known.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"]).select(*KEY, "turn", "needed")
    levels = dependency_levels(known.select(*KEY, "call.turn"), needs)

    linked = calls.join(first, KEY, "left").join(levels, KEY, "left")
    is_first = F.coalesce(F.col("number") == F.col("call.number"), F.lit(False))
    is_result = F.col("call").isNotNull() & (F.col("number") == F.col("result.number"))
    status = (F.when(~F.col("is_call"), F.when(F.col("call").isNull(), "orphan").otherwise("repeated"))
              .when(~is_first & F.col("call").isNotNull(), "repeated").when(is_first & F.col("level").isNull(), "circular")
              .when(is_first & F.col("result").isNotNull(), "answered").otherwise("unanswered"))
    rows = linked.where(F.col("is_call") | ~F.coalesce(is_result, F.lit(False))).select(
        "conv_id", "call_id", F.when(is_first, F.coalesce("after", "turn")).otherwise(F.col("turn")).alias("after"),
        "turn", "place", "number", "name", "level", "is_call", status.alias("status"),
        F.try_parse_json("arguments").alias("given"), "arguments",
        F.when(~F.col("is_call"), F.col("content")).when(is_first, F.col("result.content")).alias("result"))
    tools = schemas.select(F.col("name").alias("tool"), "fields")
    checked = rows.join(bounded_broadcast(tools), F.col("name") == F.col("tool"), "left").withColumn(
        "errors", F.when(F.col("is_call"), argument_errors(F.col("given"), F.col("fields"))).otherwise(F.array()))
    text = F.to_json(F.struct(
        F.coalesce("given", F.to_variant_object(F.struct(F.col("arguments").alias("text")))).alias("arguments"),
        "call_id", "errors", "name", "result", "status"))
    lines = checked.select("conv_id", "call_id", "after", "level", "turn", "place", "number", "status", "errors", text.alias("json"))
    said = messages.select(
        "conv_id", "call_id", F.col("turn").alias("after"), F.lit(-1).alias("level"), "turn", F.lit(0).alias("place"),
        F.monotonically_increasing_id().alias("number"), F.lit("message").alias("status"),
        F.array().cast("array<string>").alias("errors"),
        F.to_json(F.struct("call_id", "role", F.col("content").alias("text"))).alias("json"))
    placed = global_row_number(lines.unionByName(said), [
        F.col("conv_id"), F.col("after"), F.col("level").asc_nulls_last(), F.col("turn"), F.col("place"), F.col("number")], "at")
    starts = placed.groupBy(F.col("conv_id").alias("conv")).agg(F.min("at").alias("first"))
    return placed.join(bounded_broadcast(starts), F.col("conv_id").eqNullSafe(F.col("conv"))).select(
        "conv_id", (F.col("at") - F.col("first")).alias("position"), "call_id", "status", "errors", "json")
