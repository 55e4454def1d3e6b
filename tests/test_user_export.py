"""The export of a user's records against plain Python."""

from __future__ import annotations

import base64
import json
import re

import brute_force as B
import pytest

from eventlake.plans import user_export
from eventlake.sources import tables as S

USER = 42


def _loads(text):
    try:
        return B.loads(text)
    except (TypeError, ValueError):
        return None


def _text(data):
    try:
        return None if data is None else bytes(data).decode()
    except UnicodeDecodeError:
        return None


def _decoded(text):
    bare = re.sub(r"[\r\n]", "", text or "-")
    if not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", bare) or len(bare.rstrip("=")) % 4 == 1:
        return None
    return _text(base64.b64decode(bare.rstrip("=") + "=" * (-len(bare.rstrip("=")) % 4)))


def _is_users(event):
    if not isinstance(event, dict):
        return False
    return any(name == "user_id" and B.convert(value, "bigint") == USER for name, value, _ in B._flatten(event))


def _value(text):
    """A record to compare: its JSON value if it has one, else its text."""
    value = _loads(text)
    return text if value is None else value


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_export_finds_every_record_of_the_user(spark, request, scratch, tables):
    stores = {name: S.read_table(spark, request.getfixturevalue(tables), name) for name in user_export.STORES}
    rows = {name: df.collect() for name, df in stores.items()}
    items, unread = {}, set()

    def add(source, key, position, text, partition_key=None):
        if partition_key == f"user-{USER}" or _is_users(_loads(text)):
            items[source, str(key), position] = text

    for r in rows["stream_records"]:
        add("stream_records", f"{r.shard_id}:{r.sequence_number}", 0, _text(r.data), r.partition_key)
    for r in rows["payload_fixes"]:
        add("payload_fixes", r.fix_id, 0, _text(r.data))
    for r in rows["pushed_batches"]:
        for i, record in enumerate(r.records or []):
            stream = record and record.stream
            add("pushed_batches", r.batch_id, i, stream and _decoded(stream.data), stream and stream.partition_key)
    for r in rows["raw_objects"]:
        for i, line in enumerate(line for line in r.body.split("\n") if line.strip()):
            add("raw_objects", r.object_key, i, line)
    for source, key in (("record_documents", "doc_key"), ("publish_requests", "request_id")):
        for r in rows[source]:
            body = _loads(r.body)
            if source == "publish_requests":
                body = (body.get("records") or []) if isinstance(body, dict) else None
            elif isinstance(body, dict):
                body = [body]
            if not isinstance(body, list):
                unread.add((source, str(r[key])))
                continue
            for i, element in enumerate(body):
                add(source, r[key], i, json.dumps(element))

    found = user_export.export_user(stores, USER, scratch).collect()
    assert len(found) == len(items) and {r.source for r in found} == set(user_export.STORES)
    assert {tuple(r)[:3]: _value(r.record) for r in found} == {place: _value(text) for place, text in items.items()}
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/not_searched").collect()} == unread


def test_unreadable_records_are_found_by_their_key(spark, small, scratch):
    stores = {name: S.read_table(spark, small, name).limit(0) for name in user_export.STORES}
    # Made-up records: bytes that are no text, cut-off JSON, and another user's event.
    made = [(1, "s", "user-42", None, b"\xff"), (2, "s", "user-42", None, b'{"user_id": 4'), (3, "s", "user-421", None, b'{"user_id": 421}')]
    stores["stream_records"] = spark.createDataFrame(made, stores["stream_records"].schema)
    found = {tuple(r) for r in user_export.export_user(stores, USER, scratch).collect()}
    assert found == {("stream_records", "s:1", 0, None), ("stream_records", "s:2", 0, '{"user_id": 4')}
