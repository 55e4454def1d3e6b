"""The curate, enrich and publish workflow as one dataflow.

Curation writes the partitioned table and the quarantine first; enrichment and publishing
then read the curated table, so a failing curation stops the later steps.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import publishing as P
from eventlake.plans.lake import build_curated_table
from eventlake.sinks import lake as L
from eventlake.sources.catalog import TableSchema

PUBLISHED_COLUMNS = ("event_id", "user_id", "value", "event_type", "year", "month", "day")


def enrich_for_publish(curated: DataFrame, schema: TableSchema, keep: tuple[str, ...] = ()) -> DataFrame:
    """Curated rows flagged enriched, keyed by event type (``default`` when null), with the JSON to send.

    The ``keep`` columns stay beside the row and are not sent.
    """
    enriched = curated.select(*keep, *schema.names).withColumn("enriched", F.lit(True))
    key = P.key_or_default(F.col("event_type"))
    data = F.to_json(F.struct(*schema.names, "enriched"), {"ignoreNullFields": "false"})
    return enriched.withColumn("partition_key", key).withColumn("data", data).withColumn(
        "accepted", F.col("partition_key") != ""
    )


def publish_curated(rows: DataFrame, out: str) -> None:
    """Publish accepted rows; keep the others aside and count them in ``failures``."""
    cached = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        P.write_stream_output(cached.where("accepted"), f"{out}/stream")
        cached.where(~F.col("accepted")).select(*PUBLISHED_COLUMNS, "partition_key").write.mode("overwrite").parquet(
            f"{out}/rejected"
        )
        failed = cached.agg(F.count_if(~F.col("accepted")).alias("failed"), F.count(F.lit(1)).alias("rows"))
        failed.write.mode("overwrite").parquet(f"{out}/failures")
    finally:
        cached.unpersist()


def curate_enrich_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate raw objects, flag curated events enriched and publish them keyed by event type."""
    lake, schema = build_curated_table(spark, tables_dir)
    curated = L.read_curated(spark, f"{lake}/curated", schema)
    rows = enrich_for_publish(curated, schema)
    publish_curated(rows, f"{lake}/published")
    return rows.select(*PUBLISHED_COLUMNS, "enriched", "partition_key", "accepted")
