"""Migration of the curated table: files with columns of older names and types become as the catalog says.

All files of a load were written with one schema, so schemas are compared load by load.  A load that
conforms is left alone.  Another one is read with its own schema, converted and written as a new
load, which takes its place once it is complete.  A migration may stop at any point: what is done
stays done, and the next one does the rest.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.sinks import lake as L
from eventlake.sinks.loads import LOAD, committed, committed_parts, run_load
from eventlake.sources.catalog import TableSchema

MIGRATION = "migration"


def stored_loads(spark: SparkSession, path: str) -> list[tuple[list[str], T.StructType]]:
    """The partitions of each load of a curated table, with the schema that its files store."""
    places = spark.read.schema(f"{LOAD} string").parquet(path).select(LOAD, F.col("_metadata.file_path").alias("file"))
    load_id = F.regexp_extract(LOAD, "[^-]*$", 0)
    loads = committed(places, path).groupBy(load_id.alias("id")).agg(F.collect_set(LOAD).alias("parts"), F.min("file").alias("file"))
    found = []
    for row in loads.select("parts", L.decoded_path("file").alias("file")).collect():
        exact = re.sub(r"([\\*?{}\[\]])", r"\\\1", row["file"])
        found.append((row["parts"], spark.read.parquet(exact).schema))
    return found


def conforms(stored: T.StructType, schema: TableSchema, extra: tuple[str, ...]) -> bool:
    """Whether a file stores exactly the catalog's columns, besides partition columns and ``extra`` ones."""
    wanted = {f.name: f.dataType for f in schema.struct().fields if f.name not in L.DATE_PARTS}
    return {f.name: f.dataType for f in stored.fields if f.name not in extra} == wanted


def converted(rows: DataFrame, schema: TableSchema, extra: tuple[str, ...]) -> DataFrame:
    """The rows with the catalog's columns and types, and the ``extra`` ones.

    Names match whatever their case; columns that the catalog doesn't know go, and those that a file
    lacks are null.  A value that doesn't fit its new type stops the migration; none is changed to fit.
    """
    stored = {name.lower(): name for name in rows.columns}

    def column(name: str, kind: T.DataType) -> Column:
        value = F.col(f"`{stored[name.lower()]}`") if name.lower() in stored else F.lit(None)
        return value.cast(kind).alias(name)

    return rows.select(
        *[column(f.name, f.dataType) for f in schema.struct().fields], *[column(name, T.StringType()) for name in extra], LOAD
    )


def migrate(spark: SparkSession, lake: str, schema: TableSchema, extra: tuple[str, ...] = ()) -> None:
    """Bring every load of the curated table to the catalog's schema; a second migration changes nothing."""
    path = f"{lake}/curated"
    places = [f for f in L.curated_read_schema(schema).fields if f.name in (L.CURATED_DIR_COLUMN, *L.DATE_PARTS, LOAD)]
    for parts, stored in stored_loads(spark, path):
        if conforms(stored, schema, extra):
            continue
        old = spark.read.schema(T.StructType([*stored.fields, *places])).parquet(path).where(F.col(LOAD).isin(parts))
        # Rows keep the day in the name of their partition, by which a backfill finds them.
        day = F.regexp_replace(F.col(LOAD), "-?[^-]*$", "")

        def write(load_id: str) -> None:
            L.write_curated(converted(old, schema, extra), path, F.concat(day, F.lit(f"-{load_id}")))

        units = spark.createDataFrame([(part,) for part in parts], "part string")
        run_load(units, ["part"], lake, MIGRATION, write, F.regexp_replace("part", "-?[^-]*$", ""), parts)


def read_migrated(spark: SparkSession, lake: str, schema: TableSchema) -> DataFrame:
    """The curated table in catalog columns; ``migrated`` tells rows whose files had another schema."""
    moved = committed_parts(spark, lake, MIGRATION)
    table = L.read_curated(spark, f"{lake}/curated", schema)
    return table.select(*schema.names, F.col(LOAD).isin(moved).alias("migrated"))
