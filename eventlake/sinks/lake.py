"""Zones of the event lake: raw zone, dead letters, curated table and quarantine.

Layout rules:

* Every zone is partitioned, and the innermost partition column ``load`` names the unit of
  work that produced the rows: a micro-batch, or a load of the load log (``sinks.loads``), with the
  day its input was written. Writes use dynamic partition overwrite, so a replayed micro-batch
  replaces exactly its own partitions. Readers leave out loads that were not committed.
* Spark reads an empty-text partition value back as ``NULL``. Text partition values are
  therefore encoded (``''`` becomes ``EMPTY_DIR``) and, in the curated table, the exact
  ``event_type`` also stays in the data files while ``event_type_dir`` names the folder.
* Before a write, rows are rebalanced on the partition columns: each folder gets few large
  files and adaptive execution splits a hot folder over several tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.session import workspace
from eventlake.sinks.loads import LOAD, committed
from eventlake.sources.catalog import TableSchema

EMPTY_DIR = "__empty__"
LONGEST_DIR = 40
CURATED_DIR_COLUMN = "event_type_dir"
DATE_PARTS = ("year", "month", "day")


def encode_dir(value: Column) -> Column:
    """Folder-safe partition value for text: ``''`` becomes ``EMPTY_DIR``; ``NULL`` stays ``NULL``.

    File systems limit a name to 255 bytes, so a long text is cut and told apart by its digest.
    The exact text stays in the data.
    """
    digest = F.concat(F.substring(value, 1, LONGEST_DIR), F.lit("~"), F.substring(F.sha2(value, 256), 1, 32))
    return F.when(value == "", F.lit(EMPTY_DIR)).when(F.length(value) > LONGEST_DIR, digest).otherwise(value)


def decode_dir(value: Column) -> Column:
    return F.when(value == EMPTY_DIR, F.lit("")).otherwise(value)


def write_partitions(df: DataFrame, path: str, partitions: list[str], fmt: str, **options: str) -> None:
    """Write ``df`` replacing only the partitions it holds rows for."""
    writer = (
        df.hint("rebalance", *partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.format(fmt).save(path)


def decoded_path(file_path: str) -> Column:
    """The path in a column of file paths as it is; Spark reports them in URL encoding."""
    return F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))  # there, a plus sign stands for itself


def _folder_of(file_path: str) -> Column:
    return F.regexp_replace(decoded_path(file_path), "/[^/]*$", "")


def rewrite_rows(
    spark: SparkSession,
    path: str,
    fmt: str,
    schema: T.StructType,
    partitions: list[str],
    concerned: Column,
    change: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``change`` to the partitions that hold rows for which ``concerned`` is true.

    ``change`` may alter and drop rows but moves none to another partition. The new rows are staged
    before any partition is replaced; partitions that lose all rows are emptied. Other partitions
    are not written.
    """
    table = spark.read.schema(schema).format(fmt).load(path).withColumn("folder", _folder_of("_metadata.file_path"))
    staged = workspace(spark, "rewrite")
    table.where(concerned).select("folder").distinct().write.parquet(f"{staged}/folders")
    folders = spark.read.parquet(f"{staged}/folders")
    change(table.join(folders, "folder", "left_semi")).write.parquet(f"{staged}/rows")
    rows = spark.read.parquet(f"{staged}/rows")
    write_partitions(rows.drop("folder"), path, partitions, fmt)
    emptied = folders.join(rows.select("folder").distinct(), "folder", "left_anti").collect()
    if emptied:
        stored = T.StructType([field for field in schema.fields if field.name not in partitions])
        empty = spark.createDataFrame([], stored).coalesce(1)
        write_concurrently(*[partial(_replace, empty, fmt, row["folder"]) for row in emptied])


def _replace(rows: DataFrame, fmt: str, folder: str) -> None:
    rows.write.mode("overwrite").format(fmt).save(folder)


def write_raw_zone(raw: DataFrame, path: str, load: Column) -> None:
    """Raw zone: one JSON line per accepted record under its ``type_dir`` folder.

    The line is the parsed payload written back compactly, so a pretty-printed payload still
    takes one line.
    """
    lines = raw.select(
        F.to_json(F.col("event")).alias("value"),
        encode_dir(F.col("type_dir")).alias("type_dir"),
        load.alias(LOAD),
    )
    write_partitions(lines, path, ["type_dir", LOAD], "text", lineSep="\n")


def write_dead_letters(routed: DataFrame, path: str, load: Column) -> None:
    """Dead letters: one JSON line per record that was not routed raw, by route and load."""
    write_partitions(dead_letters(routed, load.alias(LOAD)), path, ["route", LOAD], "text", lineSep="\n")


def dead_letter(sent: Column) -> Column:
    """A record's dead letter: ``{record, reason: "schema"}`` for invalid ones, ``{payload, reason}`` for errors.

    A payload that can't be read as text is kept as it came (``sent``, in base64) under ``data``.
    """
    unreadable = F.when(F.col("payload").isNull(), sent).alias("data")
    invalid = F.to_json(F.struct(F.col("event").alias("record"), F.col("reason")))
    error = F.when(F.col("payload").isNull(), F.to_json(F.struct(unreadable, F.col("reason"))))
    return F.when(F.col("route") == "invalid", invalid).otherwise(
        error.otherwise(F.to_json(F.struct(F.col("payload"), F.col("reason"))))
    )


def dead_letters(routed: DataFrame, *keep: Column) -> DataFrame:
    """``value`` (see ``dead_letter``), ``route`` and the ``keep`` columns of all records not routed raw."""
    sent = F.col("data_b64") if "data_b64" in routed.columns else F.base64("data")
    return routed.where(F.col("route") != "raw").select(dead_letter(sent).alias("value"), F.col("route"), *keep)


def write_curated(curated: DataFrame, path: str, load: Column) -> None:
    """Curated table: Parquet partitioned by event type folder, year, month, day and load."""
    rows = curated.withColumn(CURATED_DIR_COLUMN, encode_dir(F.col("event_type"))).withColumn(LOAD, load)
    write_partitions(rows, path, [CURATED_DIR_COLUMN, *DATE_PARTS, LOAD], "parquet")


def curated_read_schema(schema: TableSchema, extra: tuple[str, ...] = ()) -> T.StructType:
    """Data columns plus partition columns of the curated table, for reading without inference.

    ``extra`` names text columns that some loads store beyond the catalog's.
    """
    struct = schema.struct()
    data = [f for f in struct.fields if f.name not in DATE_PARTS]
    parts = [T.StructField(CURATED_DIR_COLUMN, T.StringType())] + [
        f for f in struct.fields if f.name in DATE_PARTS
    ] + [T.StructField(LOAD, T.StringType())]
    return T.StructType(data + [T.StructField(name, T.StringType()) for name in extra] + parts)


def read_curated(spark: SparkSession, path: str, schema: TableSchema, extra: tuple[str, ...] = ()) -> DataFrame:
    """The curated table with the catalog's columns in order, plus the partition folder columns."""
    df = committed(spark.read.schema(curated_read_schema(schema, extra)).parquet(path), path)
    return df.select(*schema.names, *extra, CURATED_DIR_COLUMN, LOAD)


def write_quarantine(quarantined: DataFrame, path: str, load: Column) -> None:
    """Quarantine: one JSON line per rejected event, by reason and load."""
    rows = quarantined.select(
        F.col("record").alias("value"), F.col("quarantine_reason").alias("reason"), load.alias(LOAD)
    )
    write_partitions(rows, path, ["reason", LOAD], "text", lineSep="\n")


def text_zone_schema(partition: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType()) for name in ("value", partition, LOAD)])


def read_text_zone(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """Lines of a text zone with its decoded partition column."""
    df = committed(spark.read.schema(text_zone_schema(partition)).option("lineSep", "\n").text(path), path)
    return df.withColumn(partition, decode_dir(F.col(partition)))


def cached(df: DataFrame) -> DataFrame:
    """Persist ``df`` (memory, then disk) and compute it once, before several writes read it.

    Without the count, concurrent writes would each start computing the same rows. Lost
    blocks are recomputed from lineage, so a lost executor costs time, not rows.
    """
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def write_concurrently(*writes) -> None:
    """Run independent writes of the same (persisted) data as concurrent Spark jobs.

    Each write ends with a commit on the driver; running them side by side overlaps those
    commits and lets the scheduler fill idle cores. The first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=min(8, len(writes))) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()
