"""Stored schemas of the curated table's files against the catalog's current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.plans.common import EVENTS_DATABASE, EVENTS_TABLE
from eventlake.session import configure
from eventlake.sources import tables as S


def drifted_columns(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog columns that files store with another type, with the files and rows concerned.

    Names and types are compared ignoring case. A column listed twice in a file counts once.
    """
    current = catalog.where(
        (F.col("database_name") == EVENTS_DATABASE) & (F.col("table_name") == EVENTS_TABLE) & ~F.col("is_partition")
    ).select("column_name", F.col("data_type").alias("catalog_type"), F.lower("column_name").alias("name"))
    lowered = F.transform("columns", lambda c: F.struct(F.lower(c["name"]).alias("name"), F.lower(c["data_type"]).alias("stored_type")))
    stored = files.select("row_count", "written_at", F.explode(F.array_distinct(lowered)).alias("c")).select("*", "c.*")
    drifted = stored.join(current, "name").where(F.col("stored_type") != F.lower("catalog_type"))
    return drifted.groupBy("column_name", "catalog_type", "stored_type").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("row_count").cast("long").alias("rows"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )


def curated_schema_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns whose stored type differs from the catalog's, per type found in the files."""
    configure(spark)
    return drifted_columns(S.curated_files(spark, tables_dir), S.catalog_columns(spark, tables_dir))


# DuckDB SQL stating the same result.
DRIFTED_COLUMNS_SQL = """
WITH listed AS (SELECT file_key, row_count, written_at, unnest(columns) AS c FROM curated_files),
stored AS (
  SELECT DISTINCT file_key, row_count, written_at, lower(c.name) AS name, lower(c.data_type) AS stored_type FROM listed)
SELECT k.column_name, k.data_type AS catalog_type, s.stored_type, count(*) AS files, CAST(sum(s.row_count) AS BIGINT) AS rows,
       min(s.written_at) AS first_written, max(s.written_at) AS last_written
FROM stored s JOIN catalog_columns k ON s.name = lower(k.column_name)
WHERE k.database_name = 'analytics' AND k.table_name = 'events' AND NOT k.is_partition AND s.stored_type <> lower(k.data_type)
GROUP BY ALL
"""
