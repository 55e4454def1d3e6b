"""Ingestion routing: every payload goes to exactly one of raw, invalid and error.

A payload is decoded (base64 where it arrives as text), checked as UTF-8, parsed as exactly one
JSON value and then tested for the two mandatory keys:

==============================================  =======  ===========
payload                                         route    reason
==============================================  =======  ===========
not base64                                      error    base64
bytes that are not UTF-8                        error    encoding
not exactly one JSON value                      error    json
number, boolean, null                           error    not_object
array or string holding both key names          error    not_object
other arrays and strings                        invalid  schema
object lacking ``event_type`` or ``timestamp``  invalid  schema
object with both keys (null values count)       raw      NULL
==============================================  =======  ===========

Key names are matched exactly. For raw rows ``type_dir`` is the ``event_type`` text as sent,
``None`` for a JSON null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions import json as J
from eventlake.functions import text as X
from eventlake.operators.parallel import by_key

REQUIRED_KEYS = ("event_type", "timestamp")


def _holds_both_names(kind: str, v: str, place: str) -> str:
    """SQL: at ``place`` in a variant, an array with both key names as elements or a string with both as substrings."""
    a, b = (f"'{k}'" for k in REQUIRED_KEYS)
    elements = f"try_variant_get({v}, '{place}', 'array<string>')"
    text = f"try_variant_get({v}, '{place}', 'string')"
    return (
        f"CASE WHEN {kind} = 'array' THEN coalesce(array_contains({elements}, {a}) AND array_contains({elements}, {b}), false) "
        f"WHEN {kind} = 'string' THEN contains({text}, {a}) AND contains({text}, {b}) ELSE false END"
    )


def route_text(df: DataFrame, text: str = "payload", decoded: str | None = None) -> DataFrame:
    """Add ``event`` (the parsed variant), ``route``, ``reason`` and ``type_dir`` to ``df``.

    ``text`` names the decoded payload column (``NULL`` when undecodable). ``decoded`` names an
    optional boolean column, false when base64 decoding failed, to tell ``base64`` from
    ``encoding`` errors.
    """
    # The route depends on few members; the event itself is only taken out of the list where it is read.
    parsed = J.with_parsed(df, f"`{text}`", "_listed", J.parse_listed)
    sent = "$[0]"
    kind = J.top_kind(f"`{text}`")
    has_keys = " AND ".join(f"{J.field('_listed', k, sent)} IS NOT NULL" for k in REQUIRED_KEYS)
    base64_failed = f"NOT `{decoded}`" if decoded else "false"
    reason = (
        f"CASE WHEN {base64_failed} THEN 'base64' "
        f"WHEN `{text}` IS NULL THEN 'encoding' "
        "WHEN _listed IS NULL THEN 'json' "
        f"WHEN startswith(`{text}`, '{{') THEN CASE WHEN NOT ({has_keys}) THEN 'schema' END "
        f"WHEN {kind} IN ('number', 'boolean', 'null') THEN 'not_object' "
        f"WHEN {_holds_both_names(kind, '_listed', sent)} THEN 'not_object' "
        f"WHEN {kind} IN ('array', 'string') THEN 'schema' "
        f"WHEN NOT ({has_keys}) THEN 'schema' END"
    )
    route = (
        "CASE WHEN reason IN ('base64', 'encoding', 'json', 'not_object') THEN 'error' "
        "WHEN reason = 'schema' THEN 'invalid' ELSE 'raw' END"
    )
    et = J.field("_listed", "event_type", sent)
    et_kind = J.kind(et)
    type_dir = (
        f"CASE WHEN route <> 'raw' THEN NULL "
        f"WHEN schema_of_variant({et}) = 'STRING' THEN cast({et} AS STRING) "
        f"WHEN {et_kind} = 'null' THEN 'None' "
        f"WHEN {et_kind} = 'boolean' THEN CASE WHEN cast({et} AS STRING) = 'true' THEN 'True' ELSE 'False' END "
        f"ELSE cast({et} AS STRING) END"
    )
    return (
        parsed.withColumn("event", F.expr(f"try_variant_get(_listed, '{sent}')"))
        .withColumn("reason", F.expr(reason))
        .withColumn("route", F.expr(route))
        .withColumn("type_dir", F.expr(type_dir))
        .drop("_listed")
    )


def route_stream_records(records: DataFrame) -> DataFrame:
    """Route stream records by their payload bytes; adds ``payload`` text and the route columns."""
    return route_text(records.withColumn("payload", X.utf8_text(F.col("data"))), "payload")


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(shard_id, sequence_number)``: replayed reads repeat whole rows."""
    return by_key(records, "shard_id", "sequence_number").dropDuplicates(["shard_id", "sequence_number"])


def explode_pushed_batches(batches: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per element of ``records`` over distinct batches, with its 0-based ``position``.

    A batch delivered again repeats the whole row and is taken once; a null or empty
    ``records`` gives no rows, or one row with a null ``position`` when ``keep_empty``.
    """
    distinct = by_key(batches, "batch_id").dropDuplicates(["batch_id"])
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return distinct.select(
        "batch_id", "delivered_at", explode("records").alias("position", "record")
    ).select(
        "batch_id",
        "delivered_at",
        F.col("position").cast("int").alias("position"),
        F.col("record.event_id").alias("record_event_id"),
        F.col("record.stream.data").alias("data_b64"),
        F.col("record.stream.partition_key").alias("partition_key"),
        F.col("record.stream.sequence_number").alias("sequence_number"),
        F.col("record.stream.arrival_ts").alias("arrival_ts"),
    )


def route_pushed_records(records: DataFrame) -> DataFrame:
    """Route exploded pushed records: base64, then UTF-8, then JSON and keys."""
    decoded = X.base64_bytes(F.col("data_b64"))
    staged = records.withColumn("_bytes", decoded).withColumn("payload", X.utf8_text(F.col("_bytes")))
    staged = staged.withColumn("_decoded", F.col("_bytes").isNotNull())
    routed = route_text(staged, "payload", decoded="_decoded")
    return routed.drop("_bytes", "_decoded")


def outcome_counts(routed: DataFrame, *keys: str) -> DataFrame:
    """Per group: ``received`` and the counts per route."""
    return routed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("route") == "raw").alias("raw"),
        F.count_if(F.col("route") == "invalid").alias("invalid"),
        F.count_if(F.col("route") == "error").alias("error"),
    )
