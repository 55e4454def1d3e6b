"""Reports compared with the DuckDB SQL that states their result."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb
import pytest

from eventlake.plans import schema_evolution, stream_reports

CASES = [
    (stream_reports.dedupe_stream_replays, stream_reports.DISTINCT_STREAM_RECORDS_SQL),
    (stream_reports.shard_load_report, stream_reports.SHARD_LOAD_SQL),
    (stream_reports.top_partition_keys, stream_reports.TOP_PARTITION_KEYS_SQL),
    (stream_reports.limit_stream_records, stream_reports.FIRST_STREAM_RECORDS_SQL),
    (schema_evolution.curated_schema_evolution, schema_evolution.DRIFTED_COLUMNS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.mark.parametrize("job,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, odd, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("stream_records", "curated_files", "catalog_columns"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(odd, table)}.parquet')")
    expected = collections.Counter(tuple(map(_norm, r)) for r in con.execute(sql).fetchall())
    df = job(spark, odd)
    got = collections.Counter(tuple(map(_norm, r)) for r in df.collect())
    assert got == expected
