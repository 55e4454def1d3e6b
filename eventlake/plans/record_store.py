"""Every ingested record under an id and object key of its own.

An id is worked out from the record's batch and place in it, so a repeated delivery or run gives the
same one.  Many records share a file; files are sorted by object key, so finding one record reads
only the few row groups whose range of keys holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import routing as R
from eventlake.session import configure, workspace
from eventlake.sinks import lake as L
from eventlake.sinks.loads import committed, new_input, run_load
from eventlake.sources import tables as S

LOCATION = ["batch_id", "position", "zone", "prefix", "record_id", "object_key"]


def record_id(*place: str) -> Column:
    """32 hexadecimal digits for a record's place in the input."""
    return F.md5(F.concat_ws(":", *[F.col(c).cast("string") for c in place]))


def located(routed: DataFrame) -> DataFrame:
    """Routed records with their zone, prefix, id and object key, and as ``body`` the line to store."""
    raw = F.col("route") == "raw"
    keyed = routed.select(
        "batch_id",
        "position",
        F.when(raw, "raw").otherwise("error").alias("zone"),
        F.when(raw, F.col("type_dir")).otherwise(F.col("route")).alias("prefix"),
        record_id("batch_id", "position").alias("record_id"),
        F.when(raw, F.to_json("event")).otherwise(L.dead_letter(F.col("data_b64"))).alias("body"),
    )
    return keyed.withColumn("object_key", F.concat("prefix", F.lit("/"), "record_id", F.lit(".json")))


def store_records(batches: DataFrame, lake: str) -> DataFrame:
    """Store the records of new batches; where each record stored so far lies.

    A batch delivered again adds nothing, and a call that stopped halfway counts as if never made.
    """
    path = f"{lake}/records"
    fresh = new_input(batches, ["batch_id"], lake, "record_batches")

    def write(load_id: str) -> None:
        rows = located(R.route_pushed_records(R.explode_pushed_batches(fresh))).withColumn(L.LOAD, F.lit(load_id))
        # Few large files for each zone, each with a range of keys of its own.
        ranged = rows.repartitionByRange("zone", "object_key").sortWithinPartitions("zone", "object_key")
        ranged.write.mode("append").partitionBy("zone", L.LOAD).parquet(path)

    run_load(fresh, ["batch_id"], lake, "record_batches", write)
    return committed(batches.sparkSession.read.parquet(path), path).select(*LOCATION)


def fetch_record(spark: SparkSession, lake: str, zone: str, object_key: str) -> str | None:
    """The stored record at an object key, or nothing if there is none."""
    path = f"{lake}/records"
    found = committed(spark.read.parquet(path), path).where((F.col("zone") == zone) & (F.col("object_key") == object_key))
    row = found.select("body").first()
    return row and row["body"]


def locate_ingested_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every record of every pushed batch and say under which key each one lies."""
    configure(spark)
    return store_records(S.pushed_batches(spark, tables_dir), workspace(spark, "locate_ingested_records"))
