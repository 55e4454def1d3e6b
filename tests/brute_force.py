"""Row-by-row Python versions of the routing and curation rules, to check the Spark jobs.

They are deliberately simple loops over collected rows of small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

REQUIRED = ("event_type", "timestamp")
INTEGER_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
NUMBER_TEXT = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def _reject_constant(name):
    raise ValueError(name)


def loads(text: str):
    """Strict JSON: one value, no NaN, a repeated key keeps its last value."""
    return json.loads(text, parse_constant=_reject_constant)


def route(data: bytes | None):
    """(route, reason, type_dir) of a payload."""
    if data is None:
        return "error", "encoding", None
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "error", "encoding", None
    try:
        value = loads(text)
    except ValueError:
        return "error", "json", None
    if value is None or isinstance(value, (bool, int, float)):
        return "error", "not_object", None
    if isinstance(value, (list, str)):
        if REQUIRED[0] in value and REQUIRED[1] in value:
            return "error", "not_object", None
        return "invalid", "schema", None
    if not all(k in value for k in REQUIRED):
        return "invalid", "schema", None
    et = value["event_type"]
    if et is None:
        type_dir = "None"
    elif isinstance(et, str):
        type_dir = et
    elif isinstance(et, bool):
        type_dir = str(et)
    else:
        type_dir = json.dumps(et)
    return "raw", None, type_dir


def json_kind(v, literal: str | None = None) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def _flatten(event: dict):
    entries = []
    for k, v in event.items():
        if isinstance(v, dict):
            entries += [((k + "_" + m).lower(), mv, True) for m, mv in v.items()]
        else:
            entries.append((k.lower(), v, False))
    return entries


def object_collision(events: list) -> bool:
    flats = [_flatten(e) if isinstance(e, dict) else [] for e in events]
    for f in flats:
        names = [n for n, _, _ in f]
        if len(names) != len(set(names)):
            return True
    nested = {n for f in flats for n, _, nest in f if nest}
    plain = {n for f in flats for n, _, nest in f if not nest}
    return bool(nested & plain)


def convert(v, data_type: str):
    if data_type == "bigint":
        if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63:
            return v
        if isinstance(v, str) and INTEGER_TEXT.match(v):
            n = int(v.strip())
            return n if -(2**63) <= n < 2**63 else None
        return None
    if data_type == "double":
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v)
        if isinstance(v, str) and NUMBER_TEXT.match(v):
            return float(v.strip())
        return None
    if data_type == "string":
        return v if isinstance(v, str) else None
    if data_type == "array<string>":
        return list(v) if isinstance(v, list) and all(isinstance(x, str) for x in v) else None
    raise ValueError(data_type)


def leading_date(v):
    if not isinstance(v, str) or not re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    if len(v) > 10 and v[10] not in "T ":
        return None
    try:
        return dt.date.fromisoformat(v[:10])
    except ValueError:
        return None


def curate_events(events: list, columns: list[tuple[str, str]], run_id: str, clock: dt.datetime):
    """(valid rows, quarantined reasons) of the events of one object."""
    collision = object_collision(events)
    rows, reasons = [], []
    for e in events:
        fields = {} if not isinstance(e, dict) else {n: v for n, v, _ in _flatten(e)}
        missing_et = fields.get("event_type") is None
        missing_ts = fields.get("timestamp") is None
        if collision:
            reasons.append("collision")
            continue
        if missing_et and missing_ts:
            reasons.append("missing_both")
            continue
        if missing_et:
            reasons.append("missing_event_type")
            continue
        if missing_ts:
            reasons.append("missing_timestamp")
            continue
        date = leading_date(fields["timestamp"])
        row = {}
        for name, data_type in columns:
            if name == "processing_id":
                row[name] = run_id
            elif name == "processed_at":
                row[name] = clock
            elif name in ("year", "month", "day"):
                row[name] = None if date is None else getattr(date, name)
            else:
                row[name] = convert(fields.get(name), data_type)
        rows.append(row)
    return rows, reasons


def raw_objects(rows, columns: list[tuple[str, str]], run_id: str, clock: dt.datetime):
    """Per raw object: the object, its parsed events, its curated rows and the reasons of the others."""
    out = []
    for obj in rows:
        events = []
        for line in filter(str.strip, obj.body.split("\n")):
            try:
                events.append(loads(line))
            except ValueError:
                events.append(None)
        out.append((obj, events, *curate_events(events, columns, run_id, clock)))
    return out


def utc(value: dt.datetime) -> dt.datetime:
    """A collected timestamp, which comes in the machine's time zone, as UTC without zone."""
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def assert_table(df, keys: int, expected: dict):
    """``df`` has exactly the rows of ``expected``: the first ``keys`` columns to the other values."""
    rows = [tuple(utc(v) if isinstance(v, dt.datetime) else v for v in r) for r in df.collect()]
    got = {row[:keys]: row[keys:] for row in rows}
    assert len(rows) == len(got)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert len(got[key]) == len(values)
        for a, b in zip(got[key], values):
            assert a == b or (isinstance(b, float) and a is not None and math.isclose(a, b, rel_tol=1e-9)), (key, a, b)
