"""Enrichment of record documents: flag every record as enriched and write the documents back.

A document is accepted when its body is exactly one JSON array whose elements are all
objects; ``[]`` is accepted and holds no records. Each document is transformed within its own
row, so no document is ever regrouped through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions import json as J
from eventlake.operators import enrichment as E
from eventlake.operators.parallel import spread
from eventlake.session import configure, workspace
from eventlake.sinks import lake as L
from eventlake.sinks.loads import LOAD, committed, committed_parts, run_load
from eventlake.sources import tables as S


def checked_documents(documents: DataFrame) -> DataFrame:
    """Add ``status`` (ok, malformed, not_array, not_objects) and ``records`` (enriched JSON texts)."""
    staged = J.with_parsed(documents, "body", "_v").withColumn("_elements", F.col("_v").try_cast("array<variant>"))
    all_objects = F.forall(F.col("_elements"), lambda e: E.as_map(e).isNotNull())
    status = (
        F.when(F.col("_v").isNull(), "malformed")
        .when(F.col("_elements").isNull(), "not_array")
        .when(~all_objects, "not_objects")
        .otherwise("ok")
    )
    enriched = F.transform(F.col("_elements"), lambda e: F.to_json(E.flag_enriched(E.as_map(e))))
    return (
        staged.withColumn("status", status)
        .withColumn("records", F.when(F.col("status") == "ok", enriched))
        .drop("_v", "_elements")
    )


def write_enriched(checked: DataFrame, lake: str) -> None:
    """Store the outcome of each document: its JSON array if it was accepted, its status and record count.

    Many documents share a file. Files are sorted by ``doc_key``, so one document is found without
    reading the others. A document stored again takes the place of its earlier version; all others
    stay. A call that stopped halfway counts as if never made.
    """
    path, spark = f"{lake}/documents", checked.sparkSession
    turn = len(committed_parts(spark, lake, "documents"))
    array = F.concat(F.lit("["), F.array_join(F.col("records"), ","), F.lit("]"))
    rows = checked.select(
        "doc_key", "written_at", "status", F.array_size("records").cast("long").alias("processed"), array.alias("body"), F.lit(turn).alias("turn")
    )

    def write(load_id: str) -> None:
        sorted_rows = rows.repartitionByRange("doc_key").sortWithinPartitions("doc_key")
        sorted_rows.write.parquet(f"{path}/{LOAD}={load_id}")

    run_load(checked, ["doc_key"], lake, "documents", write)


def read_documents(spark: SparkSession, lake: str) -> DataFrame:
    """The latest accepted version of each document: ``doc_key``, ``processed`` and ``body``."""
    return _latest(spark, lake, F.col("status") == "ok").select("doc_key", "processed", "body")


def read_rejected(spark: SparkSession, lake: str) -> DataFrame:
    """Documents whose latest version is no array of objects: ``doc_key``, ``status`` and ``written_at``."""
    return _latest(spark, lake, F.lit(True)).where(F.col("status") != "ok").select("doc_key", "status", "written_at")


def _latest(spark: SparkSession, lake: str, counted: Column) -> DataFrame:
    path = f"{lake}/documents"
    rows = committed(spark.read.parquet(path), path).where(counted)
    version = F.struct("turn", "written_at", "status", "processed", "body")
    return rows.groupBy("doc_key").agg(F.max(version).alias("latest")).select("doc_key", "latest.*")


def enriched_records(checked: DataFrame) -> DataFrame:
    """One row per record of each accepted document with its position."""
    ok = checked.where(F.col("status") == "ok")
    return ok.select("doc_key", F.posexplode("records").alias("position", "record")).select(
        "doc_key", F.col("position").cast("int").alias("position"), "record"
    )


def enrich_record_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag every record of every accepted document as enriched; write documents back; the records."""
    configure(spark)
    checked = L.cached(checked_documents(spread(S.record_documents(spark, tables_dir))))
    write_enriched(checked, workspace(spark, "enrich_record_documents"))
    return enriched_records(checked)


def enrichment_document_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: whether it could be enriched and how many records it held."""
    configure(spark)
    checked = checked_documents(S.record_documents(spark, tables_dir))
    return checked.select(
        "doc_key", "status", F.when(F.col("status") == "ok", F.array_size("records")).cast("long").alias("processed")
    )
