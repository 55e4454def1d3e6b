"""Record enrichment, document checks, stream enrichment and publishing."""

from __future__ import annotations

import collections
import datetime as dt
import json

from pyspark.sql import functions as F

from eventlake.operators import enrichment as E
from eventlake.plans import documents, publish, stream_enrich
from eventlake.session import RunContext
from eventlake.sources import tables as S

RUN = RunContext("00000000-0000-4000-8000-000000000001", dt.datetime(2024, 2, 1, 12, 0, 0))


def _records(spark, payloads):
    rows = [("s", i, None if i == 0 else "k", None, p.encode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "shard_id STRING, sequence_number BIGINT, partition_key STRING, arrival_ts TIMESTAMP, data BINARY")


def test_value_squared_rules(spark):
    # Records made up for the test.
    payloads = [
        '{"value":3}', '{"value":-2.5}', '{"value":true}', '{"value":"3"}', '{"value":null}', "{}",
        '{"value":"x","value_squared":7}', '{"value":3037000500}', "[1]",
    ]
    rows = stream_enrich.enrich_records(_records(spark, payloads), RUN).orderBy("sequence_number").collect()
    data = [json.loads(r.data) if r.data else None for r in rows]
    assert [d.get("value_squared") if d else "aside" for d in data] == [
        9, 6.25, 1, None, None, None, 7, 3037000500.0**2, "aside"
    ]
    assert [r.value_squared for r in rows[:3]] == [9.0, 6.25, 1.0]
    assert rows[0].out_key == "default" and rows[1].out_key == "k"
    assert all(d["processed_at"] == "2024-02-01T12:00:00" for d in data if d)
    assert "value_squared" not in data[3] and data[4]["value"] is None


def test_processed_at_keeps_microseconds(spark):
    run = RunContext("r", dt.datetime(2024, 2, 1, 12, 0, 0, 120))
    row = stream_enrich.enrich_records(_records(spark, ["{}"]), run).first()
    assert row.processed_at == "2024-02-01T12:00:00.000120"


def test_flag_enriched_keeps_other_keys(spark):
    # A record made up for the test.
    df = spark.createDataFrame([('{"enriched":false,"z":null,"n":1.50}',)], "t STRING")
    out = df.select(F.to_json(E.flag_enriched(F.parse_json("t").try_cast("map<string,variant>"))).alias("j"))
    assert json.loads(out.first().j) == {"enriched": True, "z": None, "n": 1.5}


def test_document_status(spark):
    # Documents made up for the test, one per status.
    docs = [
        ("a", '[{"x":1},{"x":2,"x":3}]'), ("b", "[]"), ("c", '{"x":1}'), ("d", '[{"x":1}, 2]'), ("e", '[{"x":1}'),
    ]
    df = spark.createDataFrame([(k, None, b) for k, b in docs], "doc_key STRING, written_at TIMESTAMP, body STRING")
    checked = {r.doc_key: r for r in documents.checked_documents(df).collect()}
    assert [checked[k].status for k in "abcde"] == ["ok", "ok", "not_array", "not_objects", "malformed"]
    records = documents.enriched_records(documents.checked_documents(df)).orderBy("position").collect()
    assert [json.loads(r.record) for r in records] == [{"x": 1, "enriched": True}, {"x": 3, "enriched": True}]


def test_publish_keys_and_rejects(spark):
    # Publish requests made up for the test; one record is just over the stream's size limit.
    big = "y" * 1_048_600
    body = json.dumps({"records": [{"event_type": "view"}, {}, {"event_type": ""}, {"event_type": 5}, {"event_type": "v", "b": big}]})
    df = spark.createDataFrame([(1, None, body), (2, None, '{"records": {}}'), (3, None, "{}")], "request_id BIGINT, received_at TIMESTAMP, body STRING")
    rows = publish.requested_records(df).orderBy("position").collect()
    assert [(r.partition_key, r.reject, r.accepted) for r in rows] == [
        ("view", None, True), ("default", None, True), ("", "empty_key", False), ("default", None, True), ("v", "too_large", False)
    ]
    assert rows[0].size == len('{"event_type":"view"}')


def test_publish_key_shares(spark, odd):
    requests = publish.requested_records(S.publish_requests(spark, odd)).where("accepted").collect()
    records = collections.Counter(r.partition_key for r in requests)
    sizes = collections.Counter()
    for r in requests:
        sizes[r.partition_key] += len(r.data.encode())
    expected = {(key, n, sizes[key], n / len(requests)) for key, n in records.items()}
    assert {tuple(r) for r in publish.publish_key_distribution(spark, odd).collect()} == expected
