"""Ingestion routing: edge cases and a row-by-row check over the odd tables."""

from __future__ import annotations

import base64

from pyspark.sql import functions as F

import brute_force as B
from eventlake.operators import routing as R
from eventlake.plans import common, ingest
from eventlake.sources import tables as S

# Payloads made up for the test, one per routing rule.
CASES = [
    (b'{"event_type":"click","timestamp":"2024-01-05"}', "raw", None, "click"),
    (b'{"event_type":null,"timestamp":null}', "raw", None, "None"),
    (b'{"event_type":"","timestamp":"x"}', "raw", None, ""),
    (b'{"event_type":"click"}', "invalid", "schema", None),
    (b"{}", "invalid", "schema", None),
    (b'{"Event_Type":"a","timestamp":"b"}', "invalid", "schema", None),
    (b"[1,2]", "invalid", "schema", None),
    (b'"hello"', "invalid", "schema", None),
    (b'["event_type","timestamp"]', "error", "not_object", None),
    (b'"event_type timestamp"', "error", "not_object", None),
    (b"5", "error", "not_object", None),
    (b"true", "error", "not_object", None),
    (b"null", "error", "not_object", None),
    (b'{"a":', "error", "json", None),
    (b'{"a":1} x', "error", "json", None),
    (b"{'a':1}", "error", "json", None),
    (b"", "error", "json", None),
    (b"NaN", "error", "json", None),
    (b'{"a":1},{"b":2}', "error", "json", None),
    (b"\xff", "error", "encoding", None),
    (b'{"event_type":"a","event_type":"b","timestamp":1}', "raw", None, "b"),
]


def _records(spark, payloads):
    rows = [("shard-1", i, "k", None, p) for i, p in enumerate(payloads)]
    schema = "shard_id STRING, sequence_number BIGINT, partition_key STRING, arrival_ts TIMESTAMP, data BINARY"
    return spark.createDataFrame(rows, schema)


def test_routing_rules(spark):
    routed = R.route_stream_records(_records(spark, [c[0] for c in CASES]))
    got = {r.sequence_number: (r.route, r.reason, r.type_dir) for r in routed.collect()}
    for i, (payload, route, reason, type_dir) in enumerate(CASES):
        assert got[i] == (route, reason, type_dir), payload


def test_brute_force_agrees_on_cases():
    for payload, route, reason, type_dir in CASES:
        assert B.route(payload) == (route, reason, type_dir), payload


def test_stream_records_match_row_by_row(spark, odd):
    routed = common.routed_stream_records(spark, odd).select(
        "shard_id", "sequence_number", "data", "route", "reason", "type_dir"
    )
    rows = routed.collect()
    distinct = S.stream_records(spark, odd).select("shard_id", "sequence_number").distinct().count()
    assert len(rows) == distinct
    for r in rows:
        assert (r.route, r.reason, r.type_dir) == B.route(r.data), (r.shard_id, r.sequence_number)


def test_pushed_batches_base64_and_positions(spark, odd):
    routed = ingest.routed_pushed_records(S.pushed_batches(spark, odd)).collect()
    for r in routed:
        raw = r.payload
        expected = B.route(None if raw is None else raw.encode("utf-8"))
        if r.reason in ("base64", "encoding"):
            assert r.payload is None
        else:
            assert (r.route, r.reason, r.type_dir) == expected


def test_base64_rules(spark):
    good = base64.b64encode(b'{"event_type":"a","timestamp":"t"}').decode()
    # Made-up deliveries: unpadded, with line breaks, with a stray character, undecodable.
    texts = [
        good.rstrip("="), good[:8] + "\n" + good[8:], good[:5] + "*" + good[5:], "!!!", "/w==",
        good[:8] + " " + good[8:], good + "\r\n",
    ]
    batch = [(1, None, [(str(i), (t, "k", str(i), None)) for i, t in enumerate(texts)])]
    schema = (
        "batch_id BIGINT, delivered_at TIMESTAMP, records ARRAY<STRUCT<event_id: STRING, stream: "
        "STRUCT<data: STRING, partition_key: STRING, sequence_number: STRING, arrival_ts: TIMESTAMP>>>"
    )
    routed = ingest.routed_pushed_records(spark.createDataFrame(batch, schema)).orderBy("position").collect()
    assert [(r.route, r.reason) for r in routed] == [
        ("raw", None),
        ("raw", None),
        ("error", "base64"),
        ("error", "base64"),
        ("error", "encoding"),
        ("error", "base64"),
        ("raw", None),
    ]


def test_batch_outcomes_cover_empty_and_repeated_batches(spark):
    schema = (
        "batch_id BIGINT, delivered_at TIMESTAMP, records ARRAY<STRUCT<event_id: STRING, stream: "
        "STRUCT<data: STRING, partition_key: STRING, sequence_number: STRING, arrival_ts: TIMESTAMP>>>"
    )
    # Deliveries made up for the test: a repeated batch, a null and an empty record list.
    ok = base64.b64encode(b'{"event_type":"a","timestamp":"t"}').decode()
    bad = base64.b64encode(b"{}").decode()
    one = [("1", (ok, "k", "1", None)), ("2", (bad, "k", "2", None))]
    rows = [(1, None, one), (1, None, one), (2, None, None), (3, None, [])]
    outcomes = ingest.batch_outcomes(spark.createDataFrame(rows, schema))
    assert sorted(tuple(r) for r in outcomes.collect()) == [(1, 1, 1), (2, 0, 0), (3, 0, 0)]


def test_routes_add_up(spark, odd):
    routed = common.routed_stream_records(spark, odd)
    counts = R.outcome_counts(routed.withColumn("all", F.lit(1)), "all").first()
    assert counts.raw + counts.invalid + counts.error == counts.received
