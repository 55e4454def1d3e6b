"""Erasure of one user's events from every zone of the lake, on a privacy request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions import json as J
from eventlake.operators import curation as U
from eventlake.plans.lake import build_curated_table
from eventlake.session import workspace
from eventlake.sinks import lake as L
from eventlake.sources import tables as S
from eventlake.sources.catalog import TableSchema

ERASED_USER = 42
WRITTEN_DAY = "written_day"
OBJECTS_SCHEMA = T.StructType([*S.RAW_OBJECT_SCHEMA.fields, T.StructField(WRITTEN_DAY, T.StringType())])
# The lines of an object that hold an event.
LINES = r"filter(split(body, '\\n'), l -> l RLIKE '\\S')"


def is_users(event: str, user_id: int) -> str:
    """SQL: whether an event variant is the user's, read as curation reads ``user_id``."""
    same = f"x.name = 'user_id' AND {J.as_type('x.value', 'bigint')} <=> {int(user_id)}L"
    return f"coalesce(exists({U.flat_entries(event)}, x -> {same}), false)"


def without_user(objects: DataFrame, user_id: int) -> DataFrame:
    """Objects with ``events`` and ``erased`` counted and the other events' lines as ``body``.

    ``body`` is null where nothing remains; objects without the user's events keep theirs as it is.
    """
    lines = objects.withColumn("_lines", F.expr(LINES))
    rest = lines.withColumn("_rest", F.expr(f"filter(_lines, l -> NOT {is_users(J.parse_one('l'), user_id)})"))
    erased = F.size("_lines") - F.size("_rest")
    remains = F.when(F.size("_rest") > 0, F.array_join("_rest", "\n"))
    return rest.select(
        *[c for c in objects.columns if c != "body"],
        F.size("_lines").cast("long").alias("events"),
        erased.cast("long").alias("erased"),
        F.when(erased == 0, F.col("body")).otherwise(remains).alias("body"),
    )


def _quarantined_users(user_id: int) -> Column:
    """Whether a quarantine line holds the user's event, flattened or, after a collision, as its source."""
    source = J.parse_one("get_json_object(value, '$.source')")
    event = J.parse_one("get_json_object(value, '$.event')")
    return F.expr(f"{is_users(event, user_id)} OR {is_users(source, user_id)}")


def write_objects(objects: DataFrame, lake: str) -> None:
    """Store raw objects under the day they were written."""
    rows = objects.select(*S.RAW_OBJECT_SCHEMA.names, F.date_format("written_at", "yyyyMMdd").alias(WRITTEN_DAY))
    L.write_partitions(rows, f"{lake}/objects", [WRITTEN_DAY], "parquet")


def erase_user(spark: SparkSession, lake: str, schema: TableSchema, user_id: int) -> DataFrame:
    """Erase the user from raw objects, curated table and quarantine; the raw objects concerned.

    Returns ``object_key``, ``events`` and ``erased`` counts and the remaining ``body``. Only
    partitions with the user's events are rewritten. The raw objects go last: after a failure, a
    rerun still finds the user's events there. A repeated erasure finds none and changes nothing.
    """
    concerned = workspace(spark, "erased")
    objects = spark.read.schema(OBJECTS_SCHEMA).parquet(f"{lake}/objects")
    without_user(objects, user_id).where("erased > 0").write.parquet(concerned)
    report = spark.read.parquet(concerned)

    curated = L.curated_read_schema(schema, ("object_key",))
    users = F.col("user_id").eqNullSafe(F.lit(user_id))
    partitions = [L.CURATED_DIR_COLUMN, *L.DATE_PARTS, L.LOAD]
    L.rewrite_rows(spark, f"{lake}/curated", "parquet", curated, partitions, users, lambda rows: rows.where(~users))

    lines = _quarantined_users(user_id)
    text = L.text_zone_schema("reason")
    L.rewrite_rows(spark, f"{lake}/quarantine", "text", text, ["reason", L.LOAD], lines, lambda rows: rows.where(~lines))

    days = [row[0] for row in report.select(WRITTEN_DAY).distinct().collect()]
    L.rewrite_rows(
        spark, f"{lake}/objects", "parquet", OBJECTS_SCHEMA, [WRITTEN_DAY], F.col(WRITTEN_DAY).isin(days),
        lambda rows: without_user(rows, user_id).where("body IS NOT NULL").drop("events", "erased"),
    )
    return report.select("object_key", "events", "erased", "body")


def erase_user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate all raw objects, then erase user 42 everywhere; the raw objects that changed."""
    lake, schema = build_curated_table(spark, tables_dir)
    write_objects(S.raw_objects(spark, tables_dir), lake)
    return erase_user(spark, lake, schema, ERASED_USER)
