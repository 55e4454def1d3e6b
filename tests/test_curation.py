"""Curation: flattening, collisions, validity, conversions, date parts, and the written table."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

from pyspark.sql import functions as F

import brute_force as B
from eventlake.operators import curation as U
from eventlake.plans import common, lake, raw_zone
from eventlake.session import RunContext
from eventlake.sinks import lake as L
from eventlake.sources import catalog as C
from eventlake.sources import tables as S

RUN = RunContext("00000000-0000-4000-8000-000000000001", dt.datetime(2024, 2, 1, 12, 0, 0))


def _objects(spark, bodies):
    rows = [(f"t/{i}.json", dt.datetime(2024, 1, 10, 1, 0), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "object_key STRING, written_at TIMESTAMP, body STRING")


def _schema(spark, tables_dir):
    return C.table_schema(S.catalog_columns(spark, tables_dir), "analytics", "events")


def test_flatten_one_level_and_collisions(spark):
    # Event objects made up for the test.
    bodies = [
        '{"event_type":"a","timestamp":"2024-01-05","u":{"id":1,"geo":{"c":"X"}},"tags":[1]}',
        '{"event_type":"a","timestamp":"2024-01-05","device":{"os":"ios"},"device_os":"web"}',
        '{"event_type":"a","timestamp":"2024-01-05","device":{"os":"ios"}}\n{"event_type":"b","timestamp":"x","device_os":"w"}',
        '{"Event_Type":"a","TimeStamp":"2024-01-31T23:30:00-05:00"}\n\n',
    ]
    events = U.curate_objects(_objects(spark, bodies)).orderBy("object_key", "event_index").collect()
    first = events[0]
    assert not first.collision
    assert set(first.fields) == {"event_type", "timestamp", "u_id", "u_geo", "tags"}
    assert [e.quarantine_reason for e in events[1:4]] == ["collision"] * 3
    last = events[4]
    assert last.valid and last.event_date == dt.date(2024, 1, 31)


def test_validity_and_date_rules(spark):
    # Events made up for the test.
    bodies = [
        '{"event_type":"a","timestamp":null}',
        '{"timestamp":"2024-01-01"}',
        "{}",
        '{"event_type":"","timestamp":"2024-02-30"}',
        '{"event_type":"a","timestamp":1704067200}',
        '{"event_type":"a","timestamp":"2024-01-05 10:00:00"}',
        '{"event_type":"a","timestamp":"2024-01-05x"}',
    ]
    rows = U.curate_objects(_objects(spark, bodies)).orderBy("object_key").collect()
    assert [r.quarantine_reason for r in rows] == [
        "missing_timestamp", "missing_event_type", "missing_both", None, None, None, None
    ]
    assert [r.event_date for r in rows[3:]] == [None, None, dt.date(2024, 1, 5), None]


def test_conversions(spark, small):
    schema = _schema(spark, small)
    # Events made up for the test, covering each conversion rule.
    bodies = [
        '{"event_type":"a","timestamp":"t","event_id":"12","user_id":true,"value":"4.5","props":{"k":3.0},'
        '"geo":{"country":7},"tags":["x","y"],"page":null}',
        '{"event_type":"a","timestamp":"t","event_id":12.5,"user_id":99999999999999999999,"value":2,'
        '"props":{"k":"x"},"tags":["x",1]}',
    ]
    validated = U.curate_objects(_objects(spark, bodies))
    rows = U.conform(validated, schema, RUN).orderBy(F.col("event_id").asc_nulls_last()).collect()
    a, b = rows
    assert (a.event_id, a.user_id, a.value, a.props_k, a.geo_country, a.tags, a.page) == (
        12, None, 4.5, None, None, ["x", "y"], None
    )
    assert (b.event_id, b.user_id, b.value, b.props_k, b.tags) == (None, None, 2.0, None, None)
    assert a.processing_id == RUN.run_id and a.processed_at == RUN.clock


def _brute_force_curation(spark, tables_dir):
    schema = _schema(spark, tables_dir)
    columns = [(c.name, c.data_type) for c in schema.columns]
    rows, reasons = [], collections.Counter()
    for obj in S.raw_objects(spark, tables_dir).collect():
        events = []
        for line in obj.body.split("\n"):
            if line.strip():
                try:
                    events.append(B.loads(line))
                except ValueError:
                    events.append(None)
        good, bad = B.curate_events(events, columns, RUN.run_id, RUN.clock)
        rows += good
        reasons.update(bad)
    return schema, rows, reasons


def _canon(row: dict) -> str:
    return json.dumps(row, sort_keys=True, default=str)


def test_curation_matches_row_by_row(spark, odd):
    schema, expected, reasons = _brute_force_curation(spark, odd)
    validated = lake.validated_objects(S.raw_objects(spark, odd))
    got = [r.asDict() for r in U.conform(validated, schema, RUN).collect()]
    assert collections.Counter(map(_canon, got)) == collections.Counter(map(_canon, expected))
    got_reasons = collections.Counter(r.quarantine_reason for r in validated.where(~F.col("valid")).collect())
    assert got_reasons == reasons


def test_written_table_reads_back_exactly(spark, odd):
    lake_dir, schema = lake.build_curated_table(spark, odd)
    table = L.read_curated(spark, f"{lake_dir}/curated", schema).select(*schema.names)
    computed = raw_zone.curated_objects(spark, odd).select(*schema.names)
    rows = lambda df: collections.Counter(tuple(map(repr, r)) for r in df.collect())
    assert rows(table) == rows(computed)
    # empty event types survive the partition folder round trip
    assert table.where(F.col("event_type") == "").count() == computed.where(F.col("event_type") == "").count()


def test_rerun_and_backfill_are_idempotent(spark, odd):
    lake_dir, schema = lake.build_curated_table(spark, odd)
    before = L.read_curated(spark, f"{lake_dir}/curated", schema).count()
    objects = S.raw_objects(spark, odd)
    first, last = dt.date(2024, 1, 10), dt.date(2024, 1, 12)
    lake.backfill(spark, objects, schema, RUN, lake_dir, first, last)
    lake.backfill(spark, objects, schema, RUN, lake_dir, first, last)
    lake.curate_into(objects, schema, RUN, lake_dir)
    assert L.read_curated(spark, f"{lake_dir}/curated", schema).count() == before


def test_pruned_read_scans_only_chosen_partitions(spark, odd):
    lake_dir, schema = lake.build_curated_table(spark, odd)
    df = lake.read_pruned(spark, lake_dir, schema, ("purchase",), dt.date(2024, 1, 10), dt.date(2024, 1, 16))
    plan = df._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters: [") :].split("]", 1)[0]
    assert "event_type_dir" in filters and "day" in filters
    assert "year" in filters and "month" in filters
    full = raw_zone.curated_objects(spark, odd).where(
        (F.col("event_type") == "purchase") & F.make_date("year", "month", "day").between("2024-01-10", "2024-01-16")
    )
    assert df.count() == full.count()
