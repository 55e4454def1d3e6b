"""Reports over stream events and the raw zone against plain Python over the odd tables."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

import brute_force as B
from eventlake.plans import common, event_analytics as EA, raw_zone as RZ, stream_reports as SR
from eventlake.sources import tables as S

RUN = ("00000000-0000-4000-8000-000000000001", dt.datetime(2024, 2, 1, 12, 0, 0))
DAY = ("year", "month", "day")
TYPE_DAY = ("event_type", *DAY)


def _grouped(rows, *keys):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[tuple(row[k] for k in keys)].append(row)
    return groups


def _known(rows, name):
    return [row[name] for row in rows if row[name] is not None]


@pytest.fixture(scope="module")
def columns(spark, odd):
    return [(c.name, c.data_type) for c in common.events_schema(spark, odd).columns]


@pytest.fixture(scope="module")
def records(spark, odd, columns):
    """Distinct stream records: record, route, reason, its curated row and whether it is valid."""
    out = []
    for r in {(r.shard_id, r.sequence_number): r for r in S.stream_records(spark, odd).collect()}.values():
        route, reason, _ = B.route(r.data)
        rows = B.curate_events([B.loads(r.data.decode("utf-8"))], columns, *RUN)[0] if route == "raw" else []
        out.append((r, route, reason, rows[0] if rows else None))
    return out


@pytest.fixture(scope="module")
def dated(records):
    """Curated events with a date, each with its arrival."""
    return [row | {"arrival": B.utc(r.arrival_ts)} for r, _, _, row in records if row and row["year"]]


def test_values_and_users_per_type_and_day(spark, odd, dated):
    stats, users = {}, {}
    for key, rows in _grouped(dated, *TYPE_DAY).items():
        values = _known(rows, "value")
        totals = (sum(values), min(values), max(values), sum(values) / len(values)) if values else (None,) * 4
        stats[key] = (len(rows), len(values), *totals)
        users[key] = (len(rows), len(set(_known(rows, "user_id"))))
    B.assert_table(EA.value_stats_per_type_day(spark, odd), 4, stats)
    B.assert_table(EA.daily_active_users(spark, odd), 4, users)


def test_activity_of_users(spark, odd, dated):
    known = [row for row in dated if row["user_id"] is not None]
    daily = {
        key: (len(rows), len(set(_known(rows, "event_type"))), sum(_known(rows, "value")) if _known(rows, "value") else None)
        for key, rows in _grouped(known, "user_id", *DAY).items()
    }
    B.assert_table(EA.user_daily_activity(spark, odd), 4, daily)
    seen = {}
    for key, rows in _grouped(known, "user_id").items():
        days = {dt.date(*(row[part] for part in DAY)) for row in rows}
        seen[key] = (min(days), max(days), len(rows), len(days))
    B.assert_table(EA.user_first_last_seen(spark, odd), 1, seen)


def test_top_pages(spark, odd, dated):
    top = {}
    for day, rows in _grouped(dated, *DAY).items():
        visits = collections.Counter(_known(rows, "page"))
        best = sorted(visits.items(), key=lambda v: (-v[1], v[0].encode()))[:5]
        top |= {(*day, rank): visited for rank, visited in enumerate(best, 1)}
    B.assert_table(EA.top_pages_per_day(spark, odd), 4, top)


def test_late_partition_updates(spark, odd, dated):
    updates = {}
    for key, rows in _grouped(dated, *TYPE_DAY).items():
        day = dt.date(*key[1:])
        late = [row["arrival"] for row in rows if row["arrival"].date() > day]
        if late:
            updates[key] = (len(rows), len(late), max(late), max((a.date() - day).days for a in late))
    assert updates
    B.assert_table(EA.late_partition_updates(spark, odd), 4, updates)


def test_funnel_from_receipt_to_dated_events(spark, odd, records):
    days = collections.defaultdict(lambda: [0] * 7)
    for r, route, _, row in records:
        raw = route == "raw"
        steps = (True, raw, route == "invalid", route == "error", row is not None, raw and row is None, bool(row and row["year"]))
        day = days[(B.utc(r.arrival_ts).date(),)]
        day[:] = [n + step for n, step in zip(day, steps)]
    B.assert_table(SR.ingest_funnel_daily(spark, odd), 1, {k: tuple(v) for k, v in days.items()})


def test_dead_letters(spark, odd, records):
    letters = [
        {"route": route, "reason": reason, "day": B.utc(r.arrival_ts).date(), "at": B.utc(r.arrival_ts), "record": r}
        for r, route, reason, _ in records if route != "raw"
    ]
    summary = {
        key: (len(rows), len({row["record"].shard_id for row in rows}), min(_known(rows, "at")), max(_known(rows, "at")))
        for key, rows in _grouped(letters, "route", "reason", "day").items()
    }
    B.assert_table(SR.dead_letter_summary(spark, odd), 3, summary)
    by_place = {(row["record"].shard_id, row["record"].sequence_number): row for row in letters}
    sample = SR.sample_dead_letters(spark, odd).collect()
    assert len({(r.shard_id, r.sequence_number) for r in sample}) == len(sample)
    for r in sample:
        letter = by_place[r.shard_id, r.sequence_number]
        assert (r.reason, r.route) == (letter["reason"], letter["route"])
        assert r.payload is None if r.reason == "encoding" else r.payload.encode() == bytes(letter["record"].data)
    counts = collections.Counter(row["reason"] for row in letters)
    assert collections.Counter(r.reason for r in sample) == {reason: min(5, n) for reason, n in counts.items()}


@pytest.fixture(scope="module")
def objects(spark, odd, columns):
    return B.raw_objects(S.raw_objects(spark, odd).collect(), columns, *RUN)


def test_compaction_keeps_every_line(spark, odd, objects):
    lines = collections.Counter(
        (obj.object_key.split("/")[0], line) for obj, *_ in objects for line in obj.body.split("\n") if line.strip()
    )
    assert collections.Counter(map(tuple, RZ.compact_raw_zone(spark, odd).collect())) == lines


def test_fields_of_raw_events(spark, odd, objects, columns):
    kinds, names = collections.defaultdict(list), collections.Counter({name: 0 for name, _ in columns})
    for obj, events, _, _ in objects:
        for event in events:
            if isinstance(event, dict):
                names.update({name for name, _, _ in B._flatten(event)})
                for field, value in event.items():
                    kinds[field, B.json_kind(value)].append(obj.object_key)
    B.assert_table(RZ.schema_drift_report(spark, odd), 2, {k: (len(v), len(set(v))) for k, v in kinds.items()})
    catalog = {name for name, _ in columns}
    B.assert_table(RZ.catalog_gap_report(spark, odd), 1, {(name,): (name in catalog, n) for name, n in names.items()})


def test_partitions_of_the_curated_table(spark, odd, objects):
    rows = [row for _, _, good, _ in objects for row in good]
    inventory = {
        key: (len(part), len(set(_known(part, "event_id"))), len(set(_known(part, "user_id"))))
        for key, part in _grouped(rows, *TYPE_DAY).items()
    }
    B.assert_table(RZ.partition_inventory(spark, odd), 4, inventory)
    nulls = {
        key: (len(part), *[len(part) - len(_known(part, name)) for name in RZ.NULL_RATE_COLUMNS])
        for key, part in _grouped(rows, *DAY).items()
    }
    B.assert_table(RZ.curated_null_rates(spark, odd), 3, nulls)


def test_raw_events_are_curated_or_quarantined(spark, scratch, odd, objects, columns):
    # Two made-up objects: one without any event, one whose two events can't share a table.
    at = dt.datetime(2024, 1, 3, 12, tzinfo=dt.timezone.utc)
    clash = '{"event_type":"a","timestamp":"x","device":{"os":"b"}}\n{"event_type":"a","timestamp":"x","device_os":"c"}'
    source = S.raw_objects(spark, odd).select("object_key", "written_at", "body")
    made = spark.createDataFrame([("a/empty.json", at, "\n"), ("a/clash.json", at, clash)], source.schema)
    source.unionAll(made).write.parquet(f"{scratch}/raw_objects.parquet")
    days = collections.defaultdict(lambda: [0] * 5)
    for obj, events, good, reasons in objects + B.raw_objects(made.collect(), columns, *RUN):
        day = days[(B.utc(obj.written_at).date(),)]
        counts = (1, len(events), len(good), len(reasons), "collision" in reasons)
        day[:] = [n + count for n, count in zip(day, counts)]
    B.assert_table(RZ.raw_zone_reconciliation(spark, scratch), 1, {k: tuple(v) for k, v in days.items()})
