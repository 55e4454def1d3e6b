"""Reports over the written curated table equal reports over freshly curated events."""

from __future__ import annotations

import collections
import datetime as dt

from eventlake.plans import common, event_analytics as EA, lake
from eventlake.session import RunContext
from eventlake.sinks import lake as L
from eventlake.sources import tables as S

RUN = RunContext("00000000-0000-4000-8000-000000000001", dt.datetime(2024, 2, 1, 12, 0, 0))


def _rows(df):
    return collections.Counter(tuple(map(repr, r)) for r in df.collect())


def test_reports_from_table_equal_reports_from_stream(spark, odd, scratch):
    schema = common.events_schema(spark, odd)
    lake.ingest_and_curate_stream(S.stream_records(spark, odd), schema, RUN, scratch)
    table = L.read_curated(spark, f"{scratch}/curated", schema).select(*schema.names)
    fresh = common.curated_stream_events(spark, odd)
    for report in (EA.daily_active_users_of, EA.daily_type_pivot_of, EA.user_first_last_seen_of, EA.top_pages_per_day_of):
        assert _rows(report(table)) == _rows(report(fresh)), report.__name__
    assert _rows(EA.count_events_per_type_day(table)) == _rows(lake.events_per_type_day(spark, odd))


def test_pivot_columns_add_up(spark, odd):
    pivot = EA.daily_type_pivot(spark, odd)
    for r in pivot.collect():
        assert sum(r[c] for c in EA.KNOWN_EVENT_TYPES) + r.other == r.total


def test_rollup_levels(spark, odd):
    rows = EA.events_by_country_os_rollup(spark, odd).collect()
    levels = collections.Counter(r.level for r in rows)
    assert levels["all"] == 1
    total = [r.events for r in rows if r.level == "all"][0]
    assert sum(r.events for r in rows if r.level == "country") == total
    assert sum(r.events for r in rows if r.level == "country_os") == total
