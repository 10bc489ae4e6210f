"""Link the tool calls of chats with their results, check them and write them as JSON.

An assistant's turn holds calls as JSON, ``{"tool_calls": [{"id", "name", "arguments",
"after"}]}``, where ``after`` lists the calls whose results a call needs.  A tool's turn
holds a result, ``{"tool_call_id", "content"}``.  Calls and results meet in a join on
conversation and identifier, so a conversation of any length spreads over many tasks.
All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.session import Scratch

#: JSON types of parameters, each with the pattern of the types that values may have.
JSON_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL.*)",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}


def _steps(scratch: Scratch, calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): 0 for calls that need no other, else one more than the last they need.

    Every call follows one of its needs, at first the latest in the conversation, and
    the lengths of these paths are found by doubling.  Calls that have a need with a
    longer path then follow that one, until no call has.  Calls that wait for each
    other, or for a call that does not exist, have no end of their path and are left out.
    """
    key = ["conv_id", "call_id"]
    known = calls.select("conv_id", F.col("call_id").alias("need"), F.struct("turn", "place").alias("said"))
    needs = scratch.table(
        calls.select(*key, F.size("after").alias("needs"), F.explode("after").alias("need"))
        .join(known, ["conv_id", "need"], "left")
        .withColumn("missing", F.col("said").isNull()),
        "needs",
    )
    first = calls.where(F.size("after") == 0).select(*key, F.lit(None).cast("string").alias("next"), F.lit(0).alias("step"))
    follows = needs.groupBy(key).agg(F.max_by(F.struct("need", "missing"), F.struct("missing", "said")).alias("f"))
    follows = scratch.table(follows.select(*key, "f.*"), "follows")
    while True:
        steps = _path_lengths(
            scratch,
            first.union(
                follows.select(*key, F.expr("if(missing, null, need)"), F.expr("if(missing, null, 1)"))
            ),
        )
        # A path without end counts as longer than any other.
        before = steps.select("conv_id", F.col("call_id").alias("need"), F.col("step").alias("before"))
        length = F.coalesce("before", F.lit(2**31 - 1))
        longest = (
            needs.where("needs > 1")
            .join(before, ["conv_id", "need"], "left")
            .groupBy(key)
            .agg(F.max(length).alias("before"), F.max_by(F.struct("need", "missing"), length).alias("better"))
        )
        better = scratch.table(longest.join(steps, key).where("step <= before").select(*key, "better"), "better")
        if better.isEmpty():
            return steps.where("step IS NOT NULL")
        follows = scratch.table(
            follows.join(better, key, "left").select(
                *key,
                F.expr("if(better IS NULL, need, better.need)").alias("need"),
                F.expr("if(better IS NULL, missing, better.missing)").alias("missing"),
            ),
            "follows",
        )


def _path_lengths(scratch: Scratch, paths: DataFrame) -> DataFrame:
    """(conv_id, call_id, step): the length of each path, null if it has no end.

    ``paths`` has the next call, null at the end, and the steps to it.  Each pass
    doubles how far a call sees.
    """
    paths = scratch.table(paths.withColumn("ended", F.lit(False)), "paths")
    while True:
        on = paths.select("conv_id", F.col("call_id").alias("next"), F.col("next").alias("far"), F.col("step").alias("more"))
        longer = (
            paths.where("next IS NOT NULL")
            .join(on, ["conv_id", "next"])
            .select("conv_id", "call_id", F.col("far").alias("next"), (F.col("step") + F.col("more")).alias("step"))
            .withColumn("ended", F.col("next").isNull())
        )
        after = scratch.table(paths.where("next IS NULL").withColumn("ended", F.lit(False)).union(longer), "paths")
        scratch.drop(paths)
        paths = after
        # If no path ended, those still open run in circles.
        if paths.where("ended").isEmpty():
            return paths.select("conv_id", "call_id", F.expr("if(next IS NULL, step, null)").alias("step"))


def _problem() -> F.Column:
    """What is wrong with a call, or null: the first of several faults."""
    fits = "CASE " + " ".join(f"WHEN parameters[k] = '{t}' THEN types[k] RLIKE '^{p}$'" for t, p in JSON_TYPES.items())
    missing = F.expr("filter(required, k -> NOT map_contains_key(types, k))")
    wrong = F.expr(f"filter(map_keys(types), k -> NOT coalesce({fits} ELSE false END, false))")
    return (
        F.when(F.col("copies") > 1, "identifier is used twice")
        .when(F.col("parameters").isNull(), "tool is unknown")
        .when(F.col("types").isNull(), "arguments are no JSON object")
        .when(F.size(missing) > 0, F.concat(F.lit("argument is missing: "), F.array_join(F.sort_array(missing), ", ")))
        .when(F.size(wrong) > 0, F.concat(F.lit("argument does not fit: "), F.array_join(F.sort_array(wrong), ", ")))
        .when(F.col("step").isNull(), "waits for a call that never comes")
        .when(F.col("result_turn").isNull(), "has no result")
        .when(F.col("result_turn") <= F.col("turn"), "result comes before the call")
    )


def linked_tool_calls(spark: SparkSession, turns: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call identifier of each conversation in ``turns`` (conv_id, turn, role, text).

    ``tools`` has a row per tool: name, parameters (a map of names to JSON types) and
    required (names).  Returns conv_id, call_id, turn and result_turn, step (the order in
    which the calls can run), problem (null for a sound call) and message, the call and
    its result as canonical JSON: keys sorted, no white space.

    Turns that are null or no JSON hold no calls.  Where turns are repeated or an
    identifier is used twice, the first call and the first result count, and differing
    calls are named as a problem.  Results without a call, and calls without identifier,
    are left out.  Empty tables give an empty result; other columns are ignored.
    """
    scratch = Scratch(spark, "tool-calls")
    parsed = turns.select("conv_id", "turn", "role", F.try_parse_json("text").alias("v")).where("v IS NOT NULL")
    listed = parsed.where("role = 'assistant'").select(
        "conv_id", "turn", F.posexplode(F.try_variant_get("v", "$.tool_calls", "array<variant>")).alias("place", "call")
    )
    calls = listed.select(
        "conv_id",
        F.try_variant_get("call", "$.id", "string").alias("call_id"),
        F.struct(
            "turn",
            "place",
            F.try_variant_get("call", "$.name", "string").alias("name"),
            F.to_json(F.try_parse_json(F.try_variant_get("call", "$.arguments", "string"))).alias("arguments"),
            F.array_distinct(
                F.coalesce(F.try_variant_get("call", "$.after", "array<string>"), F.array().cast("array<string>"))
            ).alias("after"),
        ).alias("call"),
    ).where("call_id IS NOT NULL")
    calls = scratch.table(
        calls.groupBy("conv_id", "call_id")
        .agg(
            F.min("call").alias("call"),
            (F.min(F.struct("call.name", "call.arguments")) != F.max(F.struct("call.name", "call.arguments")))
            .cast("int")
            .alias("copies"),
        )
        .select("conv_id", "call_id", "call.*", (F.coalesce("copies", F.lit(0)) + 1).alias("copies")),
        "calls",
    )
    results = (
        parsed.where("role = 'tool'")
        .select(
            "conv_id",
            F.try_variant_get("v", "$.tool_call_id", "string").alias("call_id"),
            F.struct("turn", F.to_json(F.try_variant_get("v", "$.content", "variant")).alias("content")).alias("r"),
        )
        .groupBy("conv_id", "call_id")
        .agg(F.min("r").alias("r"))
        .select("conv_id", "call_id", F.col("r.turn").alias("result_turn"), F.col("r.content").alias("result"))
    )
    arguments = F.try_variant_get(F.parse_json("arguments"), "$", "map<string,variant>")
    linked = (
        calls.join(results, ["conv_id", "call_id"], "left")
        .join(_steps(scratch, calls), ["conv_id", "call_id"], "left")
        .join(tools.select("name", "parameters", "required"), "name", "left")
        .withColumn("types", F.transform_values(arguments, lambda _, v: F.schema_of_variant(v)))
    )
    message = F.to_json(
        F.struct(
            F.parse_json("arguments").alias("arguments"),
            F.col("call_id").alias("id"),
            "name",
            F.parse_json("result").alias("result"),
        ),
        {"ignoreNullFields": "false"},
    )
    return linked.select(
        "conv_id", "call_id", "turn", "result_turn", "step", _problem().alias("problem"), message.alias("message")
    )
