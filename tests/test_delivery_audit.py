"""The audit of producers' deliveries against plain Python."""

from __future__ import annotations

import collections

import brute_force as B
import pytest

from eventlake.plans import delivery_audit
from eventlake.sources import tables as S


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_audit_counts_every_message_once(spark, request, scratch, tables):
    folder = request.getfixturevalue(tables)
    sends, records = S.producer_sends(spark, folder), S.stream_records(spark, folder)
    routes = {(r.shard_id, r.sequence_number): (r.arrival_ts, B.route(r.data and bytes(r.data))[0]) for r in records.collect()}
    attempts = collections.defaultdict(list)
    for send in sends.collect():
        attempts[send.producer_id, send.message_no].append(send)

    expected = collections.defaultdict(lambda: [0] * 6)
    again, surplus = set(), set()
    for message, own in attempts.items():
        found = {(s.shard_id, s.sequence_number) for s in own} & set(routes)
        raw = sorted((routes[place][0], *place) for place in found if routes[place][1] == "raw")
        row = expected[message[0], B.utc(min(s.sent_at for s in own)).date()]
        values = [1, len(own) > 1, bool(raw), bool(found) and not raw, not found, max(len(raw) - 1, 0)]
        row[:] = [a + b for a, b in zip(row, values)]
        if not raw:
            again.add((*message, "rejected" if found else "missing"))
        surplus |= {(*message, *place[1:], *raw[0][1:]) for place in raw[1:]}

    B.assert_table(delivery_audit.audit_deliveries(sends, records, scratch), 2, {k: tuple(v) for k, v in expected.items()})
    listed = spark.read.parquet(f"{scratch}/send_again").select("producer_id", "message_no", "outcome").collect()
    assert len(listed) == len(again) and {tuple(r) for r in listed} == again
    columns = ["producer_id", "message_no", "shard_id", "sequence_number", "first_shard_id", "first_sequence_number"]
    copies = spark.read.parquet(f"{scratch}/surplus").select(*columns).collect()
    assert len(copies) == len(surplus) and {tuple(r) for r in copies} == surplus
    assert again and surplus


def test_messages_and_records_are_never_broadcast(spark, small):
    sends, records = S.producer_sends(spark, small), S.stream_records(spark, small)
    found = delivery_audit.message_records(sends, records)
    for joined in (found, delivery_audit.message_outcomes(sends, found)):
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
