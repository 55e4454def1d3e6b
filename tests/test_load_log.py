"""Loads that stop halfway and are run again with more input. All events here are made up."""

from __future__ import annotations

import base64
import datetime as dt
import json

import pytest

from eventlake.plans import common, ingest, lake, replay
from eventlake.session import RunContext
from eventlake.sinks import lake as L
from eventlake.sources import tables as S

RUN = RunContext("00000000-0000-4000-8000-000000000001", dt.datetime(2024, 2, 1, 12, 0, 0))
DAY = dt.datetime(2024, 1, 10, 8)


class Stopped(Exception):
    pass


def _event(number: int, kind: str | None = "a") -> str:
    event = {"event_type": kind, "timestamp": "2024-01-10T08:00:00Z", "event_id": number}
    return json.dumps({k: v for k, v in event.items() if v is not None})


def _stop_after(monkeypatch, name: str) -> None:
    """Let one write of the lake finish and fail right after it."""
    real = getattr(L, name)

    def write(*args, **named):
        real(*args, **named)
        raise Stopped(name)

    monkeypatch.setattr(L, name, write)


@pytest.mark.parametrize("stopped", ["write_curated", "write_quarantine"])
def test_an_interrupted_curation_leaves_each_event_once(spark, odd, scratch, monkeypatch, stopped):
    schema = common.events_schema(spark, odd)
    rows = [(f"a/{n}.json", DAY + dt.timedelta(days=n % 2), _event(n, "a" if n % 3 else None)) for n in range(8)]
    take = lambda n: spark.createDataFrame(rows[:n], S.RAW_OBJECT_SCHEMA)
    lake.curate_into(take(2), schema, RUN, scratch)
    with monkeypatch.context() as patched:
        _stop_after(patched, stopped)
        with pytest.raises(Stopped):
            lake.curate_into(take(5), schema, RUN, scratch)
    table = lambda: sorted(r.event_id for r in L.read_curated(spark, f"{scratch}/curated", schema).collect())
    assert table() == [1]
    for _ in range(2):
        lake.curate_into(take(8), schema, RUN, scratch)
        assert table() == [1, 2, 4, 5, 7]
        assert L.read_text_zone(spark, f"{scratch}/quarantine", "reason").count() == 3


def test_an_interrupted_backfill_changes_nothing(spark, odd, scratch, monkeypatch):
    """The lake has no quarantine at first: all events are valid."""
    schema = common.events_schema(spark, odd)
    objects = lambda kind: spark.createDataFrame([(f"a/{n}.json", DAY, _event(n, kind)) for n in range(3)], S.RAW_OBJECT_SCHEMA)
    table = lambda: {(r.event_id, r.event_type) for r in L.read_curated(spark, f"{scratch}/curated", schema).collect()}
    lake.curate_into(objects("a"), schema, RUN, scratch)
    with monkeypatch.context() as patched:
        _stop_after(patched, "write_curated")
        with pytest.raises(Stopped):
            lake.backfill(spark, objects("b"), schema, RUN, scratch, DAY.date(), DAY.date())
    assert table() == {(n, "a") for n in range(3)}
    for _ in range(2):
        lake.backfill(spark, objects("c"), schema, RUN, scratch, DAY.date(), DAY.date())
        assert table() == {(n, "c") for n in range(3)}


@pytest.mark.parametrize("stopped", ["write_raw_zone", "write_dead_letters"])
def test_interrupted_pushes_and_streams_leave_each_record_once(spark, odd, scratch, monkeypatch, stopped):
    encode = lambda text: base64.b64encode(text.encode()).decode()
    kind = (
        "batch_id long, delivered_at timestamp, records array<struct<event_id string, stream struct<data string, "
        "partition_key string, sequence_number string, arrival_ts timestamp>>>"
    )
    batches = [(n, DAY, [(None, (encode(text), "k", "1", DAY)) for text in (_event(n), "{")]) for n in range(4)]
    records = [(n, "shard", "k", DAY, text.encode()) for n, text in enumerate([_event(0), "{", _event(2), "[", _event(4)])]
    schema = common.events_schema(spark, odd)
    push = lambda n: ingest.ingest_batches(spark.createDataFrame(batches[:n], kind), f"{scratch}/pushed")
    read = lambda n: lake.ingest_and_curate_stream(spark.createDataFrame(records[:n], S.STREAM_RECORD_SCHEMA), schema, RUN, f"{scratch}/read")
    with monkeypatch.context() as patched:
        _stop_after(patched, stopped)
        for take in (push, read):
            with pytest.raises(Stopped):
                take(2)
    lines = lambda zone, partition: L.read_text_zone(spark, f"{scratch}/{zone}", partition).count()
    for _ in range(2):
        assert push(4).count() == 8
        read(5)
        assert [lines("pushed/raw", "type_dir"), lines("pushed/dead_letters", "route")] == [4, 4]
        assert [lines("read/raw", "type_dir"), lines("read/dead_letters", "route")] == [3, 2]
        assert L.read_curated(spark, f"{scratch}/read/curated", schema).count() == 3


def test_an_interrupted_replay_with_new_corrections_adds_each_record_once(spark, scratch, monkeypatch):
    records = spark.createDataFrame([(n, "shard", "k", DAY, b"{") for n in range(4)], S.STREAM_RECORD_SCHEMA)
    letters = common.routed_records(records).where("route != 'raw'")
    L.write_dead_letters(letters, f"{scratch}/dead_letters", L.F.lit("day"))
    fixes = lambda n: spark.createDataFrame(
        [(i, "shard", i, DAY, _event(i).encode()) for i in range(n)],
        "fix_id long, shard_id string, sequence_number long, fixed_at timestamp, data binary",
    )
    with monkeypatch.context() as patched:
        _stop_after(patched, "write_raw_zone")
        with pytest.raises(Stopped):
            replay.replay_dead_letters(letters, fixes(1), scratch, "day")
    for fixed in (2, 3, 3):
        replay.replay_dead_letters(letters, fixes(fixed), scratch, "day")
        assert L.read_text_zone(spark, f"{scratch}/raw", "type_dir").count() == fixed
        assert L.read_text_zone(spark, f"{scratch}/dead_letters", "route").count() == 4 - fixed
