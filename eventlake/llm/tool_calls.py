"""Tool calls of conversations, linked with their results and put in an order that can be replayed."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from math import isfinite
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import workspace

# An argument with this prefix stands for the result of the call named after it.
REFERENCE = "result:"

KINDS = {
    "string": lambda v: isinstance(v, str),
    "integer": lambda v: isinstance(v, int) and not isinstance(v, bool),
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "boolean": lambda v: isinstance(v, bool),
    "array": lambda v: isinstance(v, list),
    "object": lambda v: isinstance(v, dict),
}

# Level of calls that can never be made, above all others.
NEVER = 1 << 40

READ_TYPE = "canonical string, needs array<string>, fault string"


def finite(text: str) -> float:
    """A JSON number; none that is too large for a float, nor ``NaN`` and ``Infinity``, which aren't JSON."""
    value = float(text)
    if not isfinite(value):
        raise ValueError(f"{text} is no finite number")
    return value


def canonical_json(value: Any) -> str:
    """One spelling for equal values: sorted keys, no blanks, characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def read_arguments(name: str | None, text: str | None, schemas: Mapping[str, Mapping]) -> tuple[str | None, list[str], str | None]:
    """Arguments as canonical JSON, the calls they refer to, and the first fault against the schema.

    A schema has ``properties`` (name to kind) and ``required`` (names); a reference passes for any
    kind, since its value is known only when the call is made.
    """
    schema = schemas.get(name or "")
    if schema is None:
        return None, [], "unknown tool"
    try:
        arguments = json.loads(text or "", parse_float=finite, parse_constant=finite)
        canonical = canonical_json(arguments)
        canonical.encode()  # half of a surrogate pair is no character and can't be written
    except (ValueError, RecursionError):
        return None, [], "arguments are not JSON"
    if not isinstance(arguments, dict):
        return None, [], "arguments are not an object"
    refers = {k: v[len(REFERENCE) :] for k, v in arguments.items() if isinstance(v, str) and v.startswith(REFERENCE)}
    kinds = schema["properties"]
    faults = [f"missing {k}" for k in schema.get("required", ()) if k not in arguments]
    faults += [f"unknown argument {k}" for k in sorted(arguments) if k not in kinds]
    faults += [f"{k} is not {kinds[k]}" for k in sorted(kinds) if k in arguments and k not in refers and not KINDS[kinds[k]](arguments[k])]
    return canonical, sorted(set(refers.values())), faults[0] if faults else None


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row for each call or stray result, with its place in the order and its canonical JSON.

    ``calls`` holds ``conv_id``, ``turn``, ``call_id``, ``name`` and ``arguments``; ``results`` holds
    ``conv_id``, ``turn``, ``call_id`` and ``content``.  Returns ``conv_id``, ``call_id``, ``turn``,
    ``level``, ``status``, ``fault`` and ``message``.  Within a conversation, rows sorted by
    ``level``, ``turn`` and ``call_id`` never use a result before it is there.

    ``status`` is ``linked``, ``no result``, ``invalid`` (``fault`` says why), ``unordered`` (the call
    needs itself, directly or not, or a call that doesn't exist; ``level`` is null) or ``no call``.
    A repeated id counts once, with its earliest turn.  Rows without ``conv_id`` or ``call_id`` can't
    be linked and are left out.
    """
    spark = calls.sparkSession
    folder = workspace(spark, "tool_calls")

    @F.pandas_udf(READ_TYPE)
    def read(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for names, arguments in parts:
            rows = [read_arguments(n, a, schemas) for n, a in zip(names, arguments)]
            yield pd.DataFrame(rows, columns=["canonical", "needs", "fault"], dtype=object)

    first_calls = _earliest(calls, "name", "arguments")
    read_calls = first_calls.withColumn("read", read("name", "arguments")).select("conv_id", "call_id", "turn", "name", "read.*")
    read_calls.write.parquet(f"{folder}/calls")
    read_calls = spark.read.parquet(f"{folder}/calls")
    levels = call_levels(read_calls.select("conv_id", "call_id", "needs"), f"{folder}/levels")
    answers = _earliest(results, "content").select(
        "conv_id", "call_id", F.col("turn").alias("result_turn"), "content", F.lit(True).alias("answered")
    )
    key = ["conv_id", "call_id"]
    linked = read_calls.withColumn("called", F.lit(True)).join(levels, key, "left").join(answers, key, "full")
    status = (
        F.when(F.col("called").isNull(), "no call")
        .when(F.col("fault").isNotNull(), "invalid")
        .when(F.col("level").isNull(), "unordered")
        .when(F.col("answered").isNull(), "no result")
        .otherwise("linked")
    )
    # A one-element array is the plainest way to have Spark quote a text; its brackets are cut off.
    quoted = lambda column: F.regexp_replace(F.to_json(F.array(column)), r"^\[|\]$", "")
    message = F.concat(
        F.lit('{"arguments":'), F.coalesce("canonical", F.lit("null")), F.lit(',"id":'), quoted("call_id"),
        F.lit(',"name":'), quoted("name"), F.lit(',"result":'), quoted("content"), F.lit("}"),
    )
    return linked.select(
        *key, F.coalesce("turn", "result_turn").alias("turn"), "level", status.alias("status"), "fault", message.alias("message")
    )


def _earliest(rows: DataFrame, *columns: str) -> DataFrame:
    """One row for each ``conv_id`` and ``call_id``: the earliest turn, then the least values."""
    known = rows.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
    least = F.min(F.struct("turn", *columns)).alias("least")
    return known.groupBy("conv_id", "call_id").agg(least).select("conv_id", "call_id", "least.*")


def call_levels(calls: DataFrame, folder: str) -> DataFrame:
    """``level`` of each call: 0 if it needs no other, else one more than the highest it needs.

    A call that waits for one other call takes over what that one waits for, so the distance covered
    doubles in each round and a chain of a thousand calls takes about ten.  Calls that wait for several
    others with several needs of their own are settled one after another.  Calls that can never be
    made, as they need themselves or a call that doesn't exist, have no row.
    """
    spark, turn, total = calls.sparkSession, 0, calls.count()
    never = F.lit(NEVER)
    first_waits = F.transform("needs", lambda need: F.struct(need.alias("need"), F.lit(1).cast("long").alias("steps")))
    start = calls.select("conv_id", "call_id", F.lit(0).cast("long").alias("level"), first_waits.alias("waits"), F.lit(True).alias("moved"))
    start.write.parquet(f"{folder}/0")
    while True:
        settled = spark.read.parquet(*[f"{folder}/{done}" for done in range(turn + 1)]).where(F.size("waits") == 0)
        waiting = spark.read.parquet(f"{folder}/{turn}").where(F.size("waits") > 0)
        needed = settled.unionAll(waiting).select(
            "conv_id", F.col("call_id").alias("need"), F.col("level").alias("need_level"), F.col("waits").alias("need_waits")
        )
        waits = waiting.select("conv_id", "call_id", "level", F.inline("waits")).join(needed, ["conv_id", "need"], "left")
        onward = F.try_element_at("need_waits", F.lit(1))
        moved = F.coalesce(F.size("need_waits") < 2, F.lit(True))
        steps = F.when(moved, F.col("steps") + onward["steps"]).otherwise(F.col("steps"))
        # No way through all calls is longer than their number, unless it goes in circles.
        endless = F.col("need_waits").isNull() | F.coalesce(steps > total, F.lit(False))
        followed = waits.select(
            "conv_id", "call_id", moved.alias("moved"), steps.alias("steps"),
            F.when(moved, onward["need"]).otherwise(F.col("need")).alias("need"),
            F.when(endless, never).when(moved, F.greatest("level", F.col("need_level") + F.col("steps"))).otherwise(F.col("level")).alias("level"),
        )
        longest = followed.groupBy("conv_id", "call_id", "need").agg(
            F.max("steps").alias("steps"), F.max("level").alias("level"), F.bool_or("moved").alias("moved")
        )
        left = F.collect_list(F.when(F.col("need").isNotNull(), F.struct("need", "steps")))
        turn += 1
        joined = longest.groupBy("conv_id", "call_id").agg(F.max("level").alias("level"), left.alias("waits"), F.bool_or("moved").alias("moved"))
        open_waits = F.when(F.col("level") < never, F.col("waits")).otherwise(F.slice("waits", 1, 0))
        joined.withColumn("waits", open_waits).write.parquet(f"{folder}/{turn}")
        if spark.read.parquet(f"{folder}/{turn}").where("moved").isEmpty():
            return settled.where(F.col("level") < never).select("conv_id", "call_id", F.col("level").cast("int").alias("level"))
