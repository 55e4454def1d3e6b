"""Stream reports checked against plain Python over the odd table's distinct records."""

from __future__ import annotations

import collections
import datetime as dt
import re

import pytest

import brute_force as B
from eventlake.plans import stream_reports as SR
from eventlake.sources import tables as S

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def records(spark, odd):
    rows = {}
    for r in S.stream_records(spark, odd).collect():
        rows[(r.shard_id, r.sequence_number)] = r
    out = []
    for r in rows.values():
        route, reason, type_dir = B.route(r.data)
        event = B.loads(r.data.decode("utf-8")) if route == "raw" else None
        out.append((r, route, reason, event))
    return out


def _ts(value):
    return value.replace(tzinfo=None) if value is not None and value.tzinfo else value


def test_producer_retries_and_first_delivery(spark, odd, records):
    by_id = collections.defaultdict(list)
    for r, route, _, event in records:
        eid = event.get("event_id") if route == "raw" else None
        if isinstance(eid, int) and not isinstance(eid, bool) and -(2**63) <= eid < 2**63:
            by_id[eid].append(r)
    retries = {
        eid: (len(rs), min(x.sequence_number for x in rs), max(x.sequence_number for x in rs),
              min(_ts(x.arrival_ts) for x in rs), max(_ts(x.arrival_ts) for x in rs),
              len({bytes(x.data) for x in rs}) == 1)
        for eid, rs in by_id.items() if len(rs) >= 2
    }
    got = {r.event_id: (r.deliveries, r.first_sequence, r.last_sequence, _ts(r.first_arrival), _ts(r.last_arrival), r.same_payload)
           for r in SR.producer_retry_report(spark, odd).collect()}
    assert got == retries
    first = {eid: min(rs, key=lambda x: (_ts(x.arrival_ts), x.shard_id, x.sequence_number)) for eid, rs in by_id.items()}
    got = {r.event_id: r for r in SR.dedupe_events_by_id(spark, odd).collect()}
    assert set(got) == set(first)
    for eid, r in first.items():
        g = got[eid]
        assert (g.shard_id, g.sequence_number, g.payload, g.deliveries) == (
            r.shard_id, r.sequence_number, r.data.decode("utf-8"), len(by_id[eid])
        )


def test_event_type_variants(spark, odd, records):
    counts = collections.Counter(
        e["event_type"] for _, route, _, e in records if route == "raw" and isinstance(e["event_type"], str)
    )
    got = {r.raw_value: (r.canonical, r.records, r.is_canonical) for r in SR.event_type_variants(spark, odd).collect()}
    assert got == {k: (k.strip().lower(), n, k == k.strip().lower()) for k, n in counts.items()}


FORMS = [
    ("iso_utc", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z"),
    ("iso_offset", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}"),
    ("iso_naive", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?"),
    ("space", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?"),
    ("date_only", r"\d{4}-\d{2}-\d{2}"),
]


def _form(v):
    if v is None:
        return "null"
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return "number"
    if isinstance(v, str):
        for name, pattern in FORMS:
            if re.fullmatch(pattern, v, re.ASCII):
                return name
    return "other"


def _real_date(v):
    if not isinstance(v, str) or not re.match(r"\d{4}-\d{2}-\d{2}", v, re.ASCII):
        return False
    try:
        dt.date.fromisoformat(v[:10])
        return True
    except ValueError:
        return False


def test_timestamp_forms(spark, odd, records):
    expected = collections.Counter()
    dated = collections.Counter()
    for _, route, _, e in records:
        if route == "raw":
            f = _form(e["timestamp"])
            expected[f] += 1
            dated[f] += _real_date(e["timestamp"])
    got = {r.form: (r.records, r.with_date) for r in SR.timestamp_format_report(spark, odd).collect()}
    assert got == {f: (n, dated[f]) for f, n in expected.items()}


def _event_time(v):
    if not isinstance(v, str):
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?", v, re.ASCII)
    if not m:
        return None
    try:
        day = dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None
    if not m.group(2):
        return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)
    h, mi, s = map(int, m.group(2).split(":"))
    if h > 23 or mi > 59 or s > 59:
        return None
    frac = (m.group(3) or ".0")[1:7].ljust(6, "0")
    zone = m.group(4)
    tz = UTC if zone in (None, "Z") else dt.timezone((1 if zone[0] == "+" else -1) * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6])))
    return dt.datetime(day.year, day.month, day.day, h, mi, s, int(frac), tzinfo=tz)


def _bucket(lag):
    if lag < 0:
        return "early"
    for name, upper in SR.LAG_BUCKETS:
        if lag < upper:
            return name
    return "ge_7d"


def test_late_event_report(spark, odd, records):
    expected = collections.defaultdict(list)
    for r, route, _, e in records:
        if route != "raw":
            continue
        t = _event_time(e["timestamp"])
        if t is None:
            continue
        arrival = r.arrival_ts if r.arrival_ts.tzinfo else r.arrival_ts.replace(tzinfo=UTC)
        lag = (arrival - t).total_seconds()
        expected[(t.astimezone(UTC).date(), _bucket(lag))].append(lag)
    got = {(r.event_date, r.bucket): (r.records, r.max_lag_seconds) for r in SR.late_event_report(spark, odd).collect()}
    assert set(got) == set(expected)
    for k, lags in expected.items():
        assert got[k][0] == len(lags) and got[k][1] == pytest.approx(max(lags), abs=1e-6)


def test_ingest_outcomes_hourly(spark, odd, records):
    expected = collections.defaultdict(collections.Counter)
    for r, route, _, _ in records:
        hour = _ts(r.arrival_ts).replace(minute=0, second=0, microsecond=0)
        expected[hour][route] += 1
    got = {_ts(r.hour): (r.received, r.raw, r.invalid, r.error) for r in SR.ingest_outcomes_hourly(spark, odd).collect()}
    assert got == {h: (sum(c.values()), c["raw"], c["invalid"], c["error"]) for h, c in expected.items()}


def test_payload_size_report(spark, odd, records):
    sizes = collections.defaultdict(list)
    for r, route, _, e in records:
        if route == "raw":
            sizes[B.route(r.data)[2]].append(len(r.data))
    got = {r.type_dir: r for r in SR.payload_size_report(spark, odd).collect()}
    assert set(got) == set(sizes)
    for key, values in sizes.items():
        g = got[key]
        ordered = sorted(values)
        p99 = ordered[max(0, -(-99 * len(ordered) // 100) - 1)]
        assert (g.records, g.total_bytes, g.max_bytes, g.over_limit) == (len(values), sum(values), max(values), 0)
        assert abs(g.p99_bytes - p99) <= 0.01 * p99


def _exact_quantile(values, p):
    ordered = sorted(values)
    return ordered[max(0, -(-int(p * 1000) * len(ordered) // 1000) - 1)]


def test_lag_quantiles_within_bound(spark, odd, records):
    lags = collections.defaultdict(list)
    for r, route, _, e in records:
        if route == "raw":
            t = _event_time(e["timestamp"])
            if t is not None:
                arrival = r.arrival_ts if r.arrival_ts.tzinfo else r.arrival_ts.replace(tzinfo=UTC)
                lags[r.shard_id].append((arrival - t).total_seconds())
    got = {r.shard_id: r for r in SR.approx_arrival_lag_quantiles(spark, odd).collect()}
    assert set(got) == set(lags)
    for shard, values in lags.items():
        assert got[shard].records == len(values)
        for name, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            exact = _exact_quantile(values, p)
            assert abs(got[shard][name] - exact) <= max(0.01 * abs(exact), 0.01), (shard, name)


def test_value_quantiles_and_user_estimates(spark, odd):
    from eventlake.plans import common, event_analytics as EA

    curated = common.curated_stream_events(spark, odd)
    values = collections.defaultdict(list)
    for r in curated.select("event_type", "value").where("value IS NOT NULL").collect():
        values[r.event_type].append(r.value)
    got = {r.event_type: r for r in EA.approx_value_quantiles_of(curated).collect()}
    assert set(got) == set(values)
    for t, vs in values.items():
        assert got[t]["values"] == len(vs)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            exact = _exact_quantile(vs, p)
            assert abs(got[t][name] - exact) <= 0.01 * abs(exact) + 1e-9, (t, name)
    exact_users = collections.defaultdict(set)
    for r in common.dated(curated).select("year", "month", "day", "user_id").collect():
        if r.user_id is not None:
            exact_users[(r.year, r.month, r.day)].add(r.user_id)
    for r in EA.approx_daily_active_users_of(curated).collect():
        n = len(exact_users[(r.year, r.month, r.day)])
        assert abs(r.users - n) <= 0.05 * n
