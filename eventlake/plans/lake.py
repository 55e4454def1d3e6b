"""Lake-building jobs: ingest the stream into the raw zone, curate raw objects into the
partitioned event table, and the reports that reconcile them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import curation as U
from eventlake.operators.parallel import spread
from eventlake.plans.common import events_schema, routed_records, validated_stream_events
from eventlake.plans.event_analytics import count_events_per_type_day
from eventlake.session import RunContext, configure, workspace
from eventlake.sinks import lake as L
from eventlake.sinks.loads import committed_parts, new_input, run_load
from eventlake.sources import catalog as C
from eventlake.sources import tables as S


def day_load(ts: str, load_id: str) -> Column:
    """Load of a row: the UTC day (``yyyyMMdd``) of its arrival or write time and the load's id."""
    return F.concat(F.date_format(F.col(ts), "yyyyMMdd"), F.lit(f"-{load_id}"))


# --- the stream into the lake -------------------------------------------------------------


def ingest_and_curate_stream(
    records: DataFrame, schema: C.TableSchema, run: RunContext, lake: str
) -> None:
    """Route records into the raw zone and dead letters, then curate raw ones into the table.

    Each record is curated as an object of its own. Records that an earlier call took are skipped,
    so another call adds only what is new; a call that stopped halfway counts as if never made.
    """
    keys = ["shard_id", "sequence_number"]
    fresh = new_input(records, keys, lake, "stream_records")

    def write(load_id: str) -> None:
        load, kept = F.lit(load_id), []
        try:
            kept.append(routed := L.cached(routed_records(fresh)))
            kept.append(validated := L.cached(validated_stream_events(routed)))
            L.write_concurrently(
                lambda: L.write_raw_zone(routed.where(F.col("route") == "raw"), f"{lake}/raw", load),
                lambda: L.write_dead_letters(routed, f"{lake}/dead_letters", load),
                lambda: L.write_curated(U.conform(validated, schema, run), f"{lake}/curated", load),
                lambda: L.write_quarantine(U.quarantine_records(validated, run), f"{lake}/quarantine", load),
            )
        finally:
            for rows in kept:
                rows.unpersist()

    run_load(fresh, keys, lake, "stream_records", write)


def events_per_type_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good events and the sum of ``props.k`` per event type and day, end to end from the stream.

    The stream is routed into the raw zone, curated into the partitioned event table, and the
    answer is read back from that table.
    """
    configure(spark)
    lake = workspace(spark, "events_per_type_day")
    schema = events_schema(spark, tables_dir)
    ingest_and_curate_stream(S.stream_records(spark, tables_dir), schema, RunContext.from_session(spark), lake)
    table = L.read_curated(spark, f"{lake}/curated", schema)
    return count_events_per_type_day(table)


# --- raw objects into the curated table ----------------------------------------------------


def validated_objects(objects: DataFrame) -> DataFrame:
    """Events of raw objects, flattened and validated, with ``object_key`` and ``written_at``."""
    return U.curate_objects(spread(objects.select("object_key", "written_at", "body")))


OBJECT = ["object_key", "written_at"]
OBJECTS = "raw_objects"


def written_day() -> Column:
    return F.date_format("written_at", "yyyyMMdd")


def curate_into(objects: DataFrame, schema: C.TableSchema, run: RunContext, lake: str) -> None:
    """Curate the objects that no earlier call took; what is in the lake stays.

    A call that stopped halfway counts as if never made: the next one takes its objects again.
    """
    _curate(new_input(objects, OBJECT, lake, OBJECTS), schema, run, lake)


def _curate(objects: DataFrame, schema: C.TableSchema, run: RunContext, lake: str, replaced: Iterable[str] = ()) -> None:
    """Write the objects' valid events to the curated table and the rest to quarantine, as one load."""

    def write(load_id: str) -> None:
        validated = L.cached(validated_objects(objects))
        try:
            _write_validated(validated.withColumn(L.LOAD, day_load("written_at", load_id)), schema, run, lake)
        finally:
            validated.unpersist()

    run_load(objects, OBJECT, lake, OBJECTS, write, written_day(), replaced)


def _write_validated(v: DataFrame, schema: C.TableSchema, run: RunContext, lake: str) -> None:
    L.write_concurrently(
        lambda: L.write_curated(U.conform(v, schema, run, keep=(L.LOAD, "object_key")), f"{lake}/curated", F.col(L.LOAD)),
        lambda: L.write_quarantine(U.quarantine_records(v, run, keep=(L.LOAD,)), f"{lake}/quarantine", F.col(L.LOAD)),
    )


def build_curated_table(spark: SparkSession, tables_dir: str) -> tuple[str, C.TableSchema]:
    """Curate every raw object into a fresh lake; returns the lake folder and the table schema."""
    configure(spark)
    lake = workspace(spark, "curated")
    schema = events_schema(spark, tables_dir)
    curate_into(S.raw_objects(spark, tables_dir), schema, RunContext.from_session(spark), lake)
    return lake, schema


def curate_raw_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-zone objects into the typed, partitioned event table; read back in catalog columns."""
    lake, schema = build_curated_table(spark, tables_dir)
    return L.read_curated(spark, f"{lake}/curated", schema).select(*schema.names)


PRUNE_TYPES = ("purchase", "add_to_cart")
PRUNE_FIRST = _dt.date(2024, 1, 10)
PRUNE_LAST = _dt.date(2024, 1, 16)


def partition_filter(types: tuple[str, ...], first: _dt.date, last: _dt.date) -> Column:
    """A predicate on partition columns only: the given event types and days ``first..last``.

    Days are spelled out per month as ``year = y AND month = m AND day BETWEEN a AND b`` so
    that the scan lists only matching folders.
    """
    type_dirs = F.col(L.CURATED_DIR_COLUMN).isin(*[t if t else L.EMPTY_DIR for t in types])
    spans = []
    d = first
    while d <= last:
        month_end = (_dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1) - _dt.timedelta(days=1))
        end = min(month_end, last)
        spans.append((F.col("year") == d.year) & (F.col("month") == d.month) & F.col("day").between(d.day, end.day))
        d = end + _dt.timedelta(days=1)
    days = spans[0]
    for s in spans[1:]:
        days = days | s
    return type_dirs & days


def read_pruned(spark: SparkSession, lake: str, schema: C.TableSchema, types, first, last) -> DataFrame:
    """Curated rows of the given exact event types and days, scanning only their partitions."""
    table = L.read_curated(spark, f"{lake}/curated", schema)
    chosen = table.where(partition_filter(tuple(types), first, last)).where(F.col("event_type").isin(*types))
    return chosen.select(*schema.names)


def read_partition_pruned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase and add-to-cart events of 10 to 16 January 2024 from the curated table."""
    lake, schema = build_curated_table(spark, tables_dir)
    return read_pruned(spark, lake, schema, PRUNE_TYPES, PRUNE_FIRST, PRUNE_LAST)


BACKFILL_FIRST = _dt.date(2024, 1, 10)
BACKFILL_LAST = _dt.date(2024, 1, 12)


def backfill(
    spark: SparkSession, objects: DataFrame, schema: C.TableSchema, run: RunContext, lake: str, first, last
) -> None:
    """Re-curate objects written on UTC days ``first..last``, replacing their earlier output.

    All that earlier loads derived from those days goes, from the table and from quarantine, also
    where an event has changed its partition or is no longer valid. Repeating it changes nothing.
    """
    days = [f"{first + _dt.timedelta(days=n):%Y%m%d}" for n in range((last - first).days + 1)]
    earlier = [part for part in committed_parts(spark, lake, OBJECTS) if part[:8] in days]
    _curate(objects.where(written_day().isin(days)), schema, run, lake, earlier)


def read_written_days(spark: SparkSession, lake: str, schema: C.TableSchema, first, last) -> DataFrame:
    """Curated rows of objects written on UTC days ``first..last``, with their ``object_key``."""
    day = F.to_date(F.substring(L.LOAD, 1, 8), "yyyyMMdd")
    table = L.read_curated(spark, f"{lake}/curated", schema, extra=("object_key",))
    return table.where(day.between(F.lit(first), F.lit(last))).select("object_key", *schema.names)


def backfill_curated_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate all objects, then backfill 10 to 12 January 2024 twice; the backfilled rows."""
    lake, schema = build_curated_table(spark, tables_dir)
    run = RunContext.from_session(spark)
    for _ in range(2):
        backfill(spark, S.raw_objects(spark, tables_dir), schema, run, lake, BACKFILL_FIRST, BACKFILL_LAST)
    return read_written_days(spark, lake, schema, BACKFILL_FIRST, BACKFILL_LAST)
