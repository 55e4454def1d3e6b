"""Raw-zone maintenance and reports: compaction, schema drift, catalog gaps, curation audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions import json as J
from eventlake.operators import curation as U
from eventlake.operators.parallel import spread
from eventlake.plans.common import EVENTS_DATABASE, EVENTS_TABLE, events_schema
from eventlake.plans.lake import validated_objects
from eventlake.session import RunContext, configure, workspace
from eventlake.sinks import lake as L
from eventlake.sources import tables as S


def raw_lines(objects: DataFrame) -> DataFrame:
    """Non-blank body lines with ``object_key``, ``written_at``, ``type_dir`` and ``line``."""
    lines = spread(objects).select(
        "object_key", "written_at", F.explode(F.split(F.col("body"), "\n")).alias("line")
    ).where(F.regexp_like(F.col("line"), F.lit(r"\S")))
    return lines.withColumn("type_dir", F.substring_index(F.col("object_key"), "/", 1))


def compact(lines: DataFrame, path: str) -> None:
    """Rewrite raw lines into few large JSON-lines files per ``type_dir`` folder.

    A file holds about as much as the session's ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    rows = lines.select(F.col("line").alias("value"), L.encode_dir(F.col("type_dir")).alias("type_dir"))
    rows.hint("rebalance", "type_dir").write.mode("overwrite").partitionBy("type_dir").option("lineSep", "\n").text(path)


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    schema = "value STRING, type_dir STRING"
    df = spark.read.schema(schema).option("lineSep", "\n").text(path)
    return df.select(L.decode_dir(F.col("type_dir")).alias("type_dir"), F.col("value").alias("line"))


def compact_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the raw zone and read it back: one row per non-blank line, with its type folder."""
    configure(spark)
    path = workspace(spark, "compact_raw_zone") + "/raw"
    compact(raw_lines(S.raw_objects(spark, tables_dir)), path)
    return read_compacted(spark, path)


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level fields (case kept) by JSON kind: events carrying them and distinct objects."""
    configure(spark)
    lines = raw_lines(S.raw_objects(spark, tables_dir))
    parsed = lines.select(
        "object_key", F.expr(f"explode(map_entries(try_cast({J.parse_one('line')} AS MAP<STRING, VARIANT>))) AS f")
    )
    typed = parsed.select("object_key", F.col("f.key").alias("field"), F.expr(J.kind("f.value")).alias("kind"))
    return typed.groupBy("field", "kind").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("object_key").alias("objects")
    )


def flattened_names(event) -> F.Column:
    """Distinct lower-cased names of an object variant flattened one level."""
    entries = F.map_entries(event.try_cast("map<string,variant>"))
    per_field = F.transform(
        entries,
        lambda e: F.coalesce(
            F.transform(
                F.map_keys(e["value"].try_cast("map<string,variant>")),
                lambda k: F.lower(F.concat(e["key"], F.lit("_"), k)),
            ),
            F.array(F.lower(e["key"])),
        ),
    )
    return F.array_distinct(F.flatten(per_field))


def catalog_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened, lower-cased event field names against the catalog's event columns, both ways."""
    configure(spark)
    lines = raw_lines(S.raw_objects(spark, tables_dir))
    names = lines.select(F.explode(flattened_names(F.expr(J.parse_one("line")))).alias("name"))
    seen = names.groupBy("name").agg(F.count(F.lit(1)).alias("events"))
    catalog = (
        S.catalog_columns(spark, tables_dir)
        .where((F.col("database_name") == EVENTS_DATABASE) & (F.col("table_name") == EVENTS_TABLE))
        .select(F.col("column_name").alias("name"), F.lit(True).alias("in_catalog"))
    )
    joined = seen.join(catalog, "name", "full")
    return joined.select(
        "name",
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
    )


def curated_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows of every raw object, computed without writing, with ``object_key``."""
    configure(spark)
    schema = events_schema(spark, tables_dir)
    validated = validated_objects(S.raw_objects(spark, tables_dir))
    return U.conform(validated, schema, RunContext.from_session(spark), keep=("object_key", "written_at"))


def partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct event ids and distinct users per curated partition (nulls are values)."""
    rows = curated_objects(spark, tables_dir)
    return rows.groupBy("event_type", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_id").alias("event_ids"),
        F.count_distinct("user_id").alias("users"),
    )


NULL_RATE_COLUMNS = ("user_id", "value", "props_k", "device_os", "geo_country")


def curated_null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: curated rows and null counts of the monitored columns."""
    rows = curated_objects(spark, tables_dir)
    return rows.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in NULL_RATE_COLUMNS],
    )


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined raw events per cause and UTC day the object was written."""
    configure(spark)
    validated = validated_objects(S.raw_objects(spark, tables_dir)).where(~F.col("valid"))
    return validated.groupBy(
        F.col("quarantine_reason").alias("reason"), F.to_date("written_at").alias("written_date")
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("object_key").alias("objects"))


def raw_zone_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC written day: objects, events, curated and quarantined events, collision objects.

    Objects without any event line still count as written objects.
    """
    configure(spark)
    objects = S.raw_objects(spark, tables_dir)
    per_object = U.objects_from_bodies(spread(objects.select("object_key", "written_at", "body")))
    validated = U.validate_events(U.explode_object_events(per_object, keep_empty=True))
    event = F.col("event_index").isNotNull()
    first_row = F.coalesce(F.col("event_index"), F.lit(0)) == 0
    return validated.groupBy(F.to_date("written_at").alias("written_date")).agg(
        F.count_if(first_row).alias("objects"),
        F.count_if(event).alias("events"),
        F.count_if(event & F.col("valid")).alias("valid"),
        F.count_if(event & ~F.col("valid")).alias("quarantined"),
        F.count_if(first_row & F.col("collision")).alias("collision_objects"),
    )
