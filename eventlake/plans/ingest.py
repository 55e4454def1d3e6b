"""Ingestion of pushed stream batches: route every record to the raw zone or a dead letter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import routing as R
from eventlake.session import configure, workspace
from eventlake.sinks import lake as L
from eventlake.sinks.loads import committed, new_input, run_load
from eventlake.sources import tables as S


def routed_pushed_records(batches: DataFrame) -> DataFrame:
    return R.route_pushed_records(R.explode_pushed_batches(batches))


def ingest_batches(batches: DataFrame, lake: str) -> DataFrame:
    """Append the records of new batches to the raw zone and dead letters; all routed records so far.

    A batch delivered again adds nothing, and a call that stopped halfway counts as if never made.
    The records processed and failed per batch are written to ``outcomes``.
    """
    fresh = new_input(batches, ["batch_id"], lake, "pushed_batches")

    def write(load_id: str) -> None:
        everything = L.cached(R.route_pushed_records(R.explode_pushed_batches(fresh, keep_empty=True)))
        routed = everything.where(F.col("position").isNotNull())
        load = F.lit(load_id)
        try:
            L.write_concurrently(
                lambda: outcomes_of(everything).write.parquet(f"{lake}/outcomes/{L.LOAD}={load_id}"),
                lambda: routed.drop("event").write.parquet(f"{lake}/routed/{L.LOAD}={load_id}"),
                lambda: L.write_raw_zone(routed.where(F.col("route") == "raw"), f"{lake}/raw", load),
                lambda: L.write_dead_letters(routed, f"{lake}/dead_letters", load),
            )
        finally:
            everything.unpersist()

    run_load(fresh, ["batch_id"], lake, "pushed_batches", write)
    return committed(batches.sparkSession.read.parquet(f"{lake}/routed"), f"{lake}/routed")


def ingest_pushed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every distinct pushed batch with its route, reason, type folder and payload."""
    configure(spark)
    batches = S.pushed_batches(spark, tables_dir)
    return ingest_batches(batches, workspace(spark, "ingest_pushed_batches")).select(
        "batch_id", "position", "sequence_number", "route", "reason", "type_dir", "payload"
    )


def batch_outcomes(batches: DataFrame) -> DataFrame:
    """Per distinct batch: records stored raw (``processed``) and routed invalid or error (``failed``).

    Batches whose ``records`` is null or empty count zero of both.
    """
    return outcomes_of(R.route_pushed_records(R.explode_pushed_batches(batches, keep_empty=True)))


def outcomes_of(routed: DataFrame) -> DataFrame:
    """Records processed and failed per batch; rows without a position stand for empty batches."""
    present = F.col("position").isNotNull()
    return routed.groupBy("batch_id").agg(
        F.count_if(present & (F.col("route") == "raw")).alias("processed"),
        F.count_if(present & F.col("route").isin("invalid", "error")).alias("failed"),
    )


def count_ingest_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pushed batch: how many records were stored raw and how many failed."""
    configure(spark)
    return batch_outcomes(S.pushed_batches(spark, tables_dir))
