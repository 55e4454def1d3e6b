"""Visits, funnel, retention, replay and erasure against plain Python over small tables."""

from __future__ import annotations

import collections
import datetime as dt
import re

import brute_force as B
import pytest

from eventlake.plans import common, erasure, lake, replay, user_journeys
from eventlake.session import RunContext
from eventlake.sinks import lake as L
from eventlake.sources import tables as S

RUN = RunContext("00000000-0000-4000-8000-000000000001", dt.datetime(2024, 2, 1, 12, 0, 0))
TIMED = re.compile(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?")
PAUSE = dt.timedelta(minutes=30)


def _event_time(value):
    if not isinstance(value, str) or not TIMED.fullmatch(value):
        return None
    try:
        time = dt.datetime.fromisoformat(value)
    except ValueError:
        return None
    return time.astimezone(dt.timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def _stream(spark, tables):
    rows = S.stream_records(spark, tables).collect()
    return {(r.shard_id, r.sequence_number): r for r in rows}


@pytest.fixture(scope="module")
def events(spark, small):
    """(user, time, page, type) of the first delivery of each event."""
    first = {}
    for (shard, number), record in _stream(spark, small).items():
        if B.route(bytes(record.data))[0] == "raw":
            event = B.loads(bytes(record.data).decode())
            event_id, place = event.get("event_id"), (record.arrival_ts, shard, number)
            if type(event_id) is int and (event_id not in first or place < first[event_id][0]):
                first[event_id] = place, event
    found = []
    for _, event in first.values():
        fields = {name: value for name, value, _ in B._flatten(event)}
        user, time = B.convert(fields.get("user_id"), "bigint"), _event_time(event["timestamp"])
        if user is not None and time is not None:
            found.append((user, time, B.convert(fields.get("page"), "string"), B.convert(fields.get("event_type"), "string")))
    return found


def test_sessions(spark, small, events):
    by_user = collections.defaultdict(list)
    for user, *event in events:
        by_user[user].append(event)
    expected = set()
    for user, own in by_user.items():
        visits = []
        for event in sorted(own, key=lambda e: e[0]):
            if not visits or event[0] - visits[-1][-1][0] > PAUSE:
                visits.append([])
            visits[-1].append(event)
        for v in visits:
            pages = {e[1] for e in v} - {None}
            expected.add((user, v[0][0], v[-1][0], len(v), len(pages), sum(e[2] == "purchase" for e in v)))
    rows = [tuple(r) for r in user_journeys.user_sessions(spark, small).collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_a_pause_of_exactly_thirty_minutes_stays_in_the_visit(spark):
    start = dt.datetime(2024, 1, 5, 10, 29, 59)
    times = [start, start + PAUSE, start + 2 * PAUSE + dt.timedelta(microseconds=1)]
    rows = [(1, t, None, "view") for t in times]
    made = spark.createDataFrame(rows, "user_id long, event_time timestamp, page string, event_type string")
    visits = user_journeys.user_sessions_of(made).orderBy("started_at").collect()
    assert [(v.started_at, v.ended_at, v.events, v.pages) for v in visits] == [(times[0], times[1], 2, 0), (times[2], times[2], 1, 0)]


def _funnel(events):
    days = collections.defaultdict(list)
    for user, time, _, event_type in events:
        days[time.date(), user].append((time, event_type))
    counts = collections.defaultdict(lambda: [0, 0, 0])
    for (day, _), own in days.items():
        times = lambda kind: [t for t, k in own if k == kind]
        carts = [c for c in times("add_to_cart") if any(v < c for v in times("view"))]
        if times("view"):
            counts[day][0] += 1
            counts[day][1] += bool(carts)
            counts[day][2] += any(p > c for p in times("purchase") for c in carts)
    return {(day, *numbers) for day, numbers in counts.items()}


def test_funnel(spark, small, events):
    assert {tuple(r) for r in user_journeys.purchase_funnel_daily(spark, small).collect()} == _funnel(events)


def test_funnel_needs_the_steps_in_order(spark):
    at = lambda minute: dt.datetime(2024, 1, 5, 10, minute)
    kinds = ("view", "add_to_cart", "purchase")
    minutes = [(1, 2, 3), (1, 1, 3), (1, 3, 2), (2, 1, 3), (1, 2, 2)]
    rows = [(user, at(m), None, kind) for user, steps in enumerate(minutes) for m, kind in zip(steps, kinds)]
    made = spark.createDataFrame(rows, "user_id long, event_time timestamp, page string, event_type string")
    assert [tuple(r) for r in user_journeys.purchase_funnel_daily_of(made).collect()] == [(dt.date(2024, 1, 5), 5, 3, 1)]
    assert _funnel(rows) == {(dt.date(2024, 1, 5), 5, 3, 1)}


def test_retention(spark, small):
    rows = common.curated_stream_events(spark, small).select("user_id", "year", "month", "day").collect()
    weeks = collections.defaultdict(set)
    for user, *date in rows:
        if user is not None and None not in date:
            day = dt.date(*date)
            weeks[user].add(day - dt.timedelta(days=day.weekday()))
    sizes = collections.Counter(min(w) for w in weeks.values())
    active = collections.Counter((min(w), (week - min(w)).days // 7) for w in weeks.values() for week in w)
    expected = {(cohort, later, sizes[cohort], n, n / sizes[cohort]) for (cohort, later), n in active.items()}
    assert {tuple(r) for r in user_journeys.user_retention_weekly(spark, small).collect()} == expected


def test_replay(spark, odd, scratch):
    latest = {}
    for fix in S.payload_fixes(spark, odd).collect():
        key = fix.shard_id, fix.sequence_number
        latest[key] = max(latest.get(key, (dt.datetime.min, 0, b"")), (fix.fixed_at, fix.fix_id, bytes(fix.data)))
    counts = collections.defaultdict(lambda: [0] * 5)
    for key, record in _stream(spark, odd).items():
        route, reason, _ = B.route(bytes(record.data))
        if route != "raw":
            now = B.route(latest[key][2])[0] if key in latest else route
            for place, counted in enumerate([True, key in latest, now == "raw", now == "invalid", now == "error"]):
                counts[route, reason][place] += counted
    assert {tuple(r) for r in replay.dead_letter_replay(spark, odd).collect()} == {(*k, *v) for k, v in counts.items()}

    passed = sum(v[2] for v in counts.values())
    letters = common.routed_stream_records(spark, odd).where("route != 'raw'")
    for repeat in range(2):
        again = replay.replay_dead_letters(letters, S.payload_fixes(spark, odd), scratch, "day")
        assert L.read_text_zone(spark, f"{scratch}/raw", "type_dir").count() == passed
        assert L.read_text_zone(spark, f"{scratch}/dead_letters", "route").count() == letters.count() - passed
        assert sum(r.passed for r in again.collect()) == (0 if repeat else passed)


def test_erasure(spark, odd, scratch):
    schema = common.events_schema(spark, odd)
    objects = S.raw_objects(spark, odd)

    def is_users(line):
        fields = [(n, v) for n, v, _ in B._flatten(B.loads(line))]
        return any(n == "user_id" and B.convert(v, "bigint") == 42 for n, v in fields)

    expected, left = set(), {}
    for o in objects.collect():
        lines = [line for line in o.body.split("\n") if line.strip()]
        rest = [line for line in lines if not is_users(line)]
        if len(rest) < len(lines):
            expected.add((o.object_key, len(lines), len(lines) - len(rest), "\n".join(rest) or None))
        if rest:
            left[o.object_key] = o.body if len(rest) == len(lines) else "\n".join(rest)
    assert expected

    lake.curate_into(objects, schema, RUN, scratch)
    erasure.write_objects(objects, scratch)
    table = lambda: L.read_curated(spark, f"{scratch}/curated", schema)
    quarantine = lambda: L.read_text_zone(spark, f"{scratch}/quarantine", "reason")
    others = table().where("user_id IS NULL OR user_id != 42").count()
    lines = [r.value for r in quarantine().collect()]

    def quarantined(line):
        record = B.loads(line)
        return is_users(record["source"]) if record["source"] else B.convert((record["event"] or {}).get("user_id"), "bigint") == 42

    for repeat in range(2):
        report = {tuple(r) for r in erasure.erase_user(spark, scratch, schema, 42).collect()}
        assert report == (set() if repeat else expected)
        assert table().where("user_id = 42").isEmpty() and table().count() == others
        kept = collections.Counter(r.value for r in quarantine().collect())
        assert kept == collections.Counter(line for line in lines if not quarantined(line))
        stored = spark.read.parquet(f"{scratch}/objects").collect()
        assert {r.object_key: r.body for r in stored} == left and len(stored) == len(left)
