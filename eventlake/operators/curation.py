"""Curation: open JSON events to the catalog's typed event table.

Steps, all column expressions over one parsed variant per event:

1. Field names are matched ignoring case (names are lower-cased).
2. Flatten one level: member ``f`` of object field ``s`` becomes ``s_f``; deeper objects and
   lists stay as they are.
3. An event where two names meet after flattening (``device_os`` beside ``device.os``) is a
   *collision* and quarantined whole.
4. Valid events have ``event_type`` and ``timestamp`` present and not JSON null; an empty text
   passes. The rest are quarantined.
5. Conform: each catalog column takes the same-named field when its JSON value fits the type
   (see ``functions.json.as_type``); run columns are stamped; date parts come from the date
   that starts the timestamp text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions import dates as D
from eventlake.functions import json as J
from eventlake.session import RunContext
from eventlake.sources.catalog import TableSchema

RUN_ID_COLUMN = "processing_id"
RUN_TIME_COLUMN = "processed_at"
DATE_PART_COLUMNS = ("year", "month", "day")
MANDATORY = ("event_type", "timestamp")


def flat_entries(v: str) -> str:
    """SQL ``array<struct<name, value, nested>>``: flattened, lower-cased fields of an object variant.

    ``nested`` marks names made from a member of an object field.
    """
    members = (
        "transform(map_entries(try_cast(e.value AS MAP<STRING, VARIANT>)), "
        "x -> named_struct('name', lower(concat(e.key, '_', x.key)), 'value', x.value, 'nested', true))"
    )
    single = "array(named_struct('name', lower(e.key), 'value', e.value, 'nested', false))"
    return f"flatten(transform(map_entries(try_cast({v} AS MAP<STRING, VARIANT>)), e -> coalesce({members}, {single})))"


def explode_object_events(
    objects: DataFrame, events: str = "events", texts: str = "texts", keep_empty: bool = False
) -> DataFrame:
    """One row per event of each object, flattened, with the object's collision flag.

    ``events`` is an ``array<variant>`` column (one parsed event per element) and ``texts`` the
    matching ``array<string>`` of source texts. An object is a collision when, within one
    event, two names meet after flattening, or when a name one event builds from an object
    field is a plain field of another event: a table read of the whole object could not hold
    both, so the whole object is quarantined. Adds ``event_index``, ``event``,
    ``_source_text``, ``fields`` (flattened ``map<string,variant>``, ``NULL`` for collision
    objects) and ``collision``. Computed per object row, so it needs no shuffle; the flattened
    maps are built before the explode, so later filters never rebuild them. An object without
    events gives no row, or one row with a null ``event_index`` when ``keep_empty``.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    flat = f"transform(`{events}`, ev -> {flat_entries('ev')})"
    names = "transform(es, x -> x.name)"
    inside = f"exists(_flat, es -> array_size(array_distinct({names})) < array_size(es))"
    nested = "flatten(transform(_flat, es -> transform(filter(es, x -> x.nested), x -> x.name)))"
    plain = "flatten(transform(_flat, es -> transform(filter(es, x -> NOT x.nested), x -> x.name)))"
    across = f"CASE WHEN size(_flat) > 1 THEN arrays_overlap({nested}, {plain}) ELSE false END"
    collision = f"coalesce(({inside}) OR {across}, {inside}, false)"
    staged = objects.withColumn("_flat", F.expr(flat)).withColumn("collision", F.expr(collision))
    keep = [c for c in objects.columns if c not in (events, texts)]
    maps = (
        "CASE WHEN collision THEN array_repeat(CAST(NULL AS MAP<STRING, VARIANT>), size(_flat)) "
        "ELSE transform(_flat, es -> map_from_entries(transform(es, x -> struct(x.name, x.value)))) END"
    )
    zipped = F.arrays_zip(F.col(events), F.col(texts), F.expr(maps).alias("_maps"))
    exploded = staged.select(*keep, "collision", explode(zipped).alias("event_index", "z"))
    return exploded.select(
        *keep,
        "event_index",
        F.col(f"z.{events}").alias("event"),
        F.col(f"z.{texts}").alias("_source_text"),
        "collision",
        F.col("z._maps").alias("fields"),
    )


def objects_from_bodies(objects: DataFrame, body: str = "body") -> DataFrame:
    """Parse each object body: its non-blank lines into ``texts`` and their variants into ``events``."""
    lines = f"filter(split(`{body}`, '\\n'), l -> l RLIKE '\\\\S')"
    return (
        objects.withColumn("texts", F.expr(lines))
        .withColumn("events", F.expr(f"transform(texts, l -> {J.parse_one('l')})"))
        .drop(body)
    )


def single_event_objects(df: DataFrame, event: str = "event", text: str = "payload") -> DataFrame:
    """Treat each row's one event as an object of its own (stream records)."""
    return df.withColumn("events", F.array(F.col(event))).withColumn("texts", F.array(F.col(text))).drop(event)


def _get(name: str) -> str:
    return f"try_element_at(fields, {J.lit(name)})"


def quarantine_reason() -> Column:
    """First cause that applies: collision, missing_both, missing_event_type, missing_timestamp."""

    def missing(name: str) -> Column:
        value = F.col(name)
        return value.isNull() | F.is_variant_null(value)

    return (
        F.when(F.col("collision"), "collision")
        .when(missing("_et") & missing("_ts"), "missing_both")
        .when(missing("_et"), "missing_event_type")
        .when(missing("_ts"), "missing_timestamp")
    )


def validate_events(exploded: DataFrame) -> DataFrame:
    """Add ``quarantine_reason`` (``NULL`` for valid events), ``valid`` and ``event_date``.

    ``event_date`` is the date starting the ``timestamp`` text; other text, numbers and
    impossible dates give ``NULL``.
    """
    staged = J.with_kinds(exploded, {"_et": _get(MANDATORY[0]), "_ts": _get(MANDATORY[1])})
    ts_text = "CASE WHEN _ts__kind = 'string' THEN cast(_ts AS STRING) END"
    return (
        staged.withColumn("quarantine_reason", quarantine_reason())
        .withColumn("valid", F.col("quarantine_reason").isNull())
        .withColumn("event_date", F.expr(D.leading_date(ts_text)))
        .drop("_et", "_ts", "_et__kind", "_ts__kind")
    )


def curate_objects(objects: DataFrame, body: str = "body") -> DataFrame:
    """Raw objects (one JSON event per non-blank body line) to validated event rows."""
    return validate_events(explode_object_events(objects_from_bodies(objects, body)))


def curate_single_events(df: DataFrame, event: str = "event", text: str = "payload") -> DataFrame:
    """Rows holding one parsed event each (stream records) to validated event rows.

    They go through the same per-object explode as multi-event objects: the flattened map is
    then a generator output, so filters on validity never rebuild it.
    """
    return validate_events(explode_object_events(single_event_objects(df, event, text)))


def _special(name: str) -> bool:
    return name in (RUN_ID_COLUMN, RUN_TIME_COLUMN, *DATE_PART_COLUMNS)


def conform(validated: DataFrame, schema: TableSchema, run: RunContext, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid events as rows of the catalog table, plus the ``keep`` columns in front.

    Each catalog column takes the same-named field when its JSON value fits the column type;
    the run id and clock stamp every row; year, month and day come from ``event_date``.
    """
    fields = {f"_f{i}": _get(c.name) for i, c in enumerate(schema.columns) if not _special(c.name)}
    staged = J.with_kinds(validated.where(F.col("valid")).select(*keep, "fields", "event_date"), fields)
    parts = {"year": "year(event_date)", "month": "month(event_date)", "day": "dayofmonth(event_date)"}
    out = []
    for i, c in enumerate(schema.columns):
        if c.name == RUN_ID_COLUMN:
            sql = J.lit(run.run_id)
        elif c.name == RUN_TIME_COLUMN:
            sql = f"TIMESTAMP {J.lit(run.clock_text)}"
        elif c.name in parts:
            sql = parts[c.name]
        else:
            sql = J.as_type(f"_f{i}", c.data_type, f"_f{i}__kind")
        out.append(F.expr(f"CAST({sql} AS {c.data_type})").alias(c.name))
    return staged.select(*keep, *out)


def quarantine_records(validated: DataFrame, run: RunContext, keep: tuple[str, ...] = ()) -> DataFrame:
    """Quarantined events as JSON text: flattened fields, run stamps, date parts and the reason.

    A collision event has no flattened map and keeps its original text instead.
    """
    doc = F.struct(
        F.col("fields").alias("event"),
        F.when(F.col("collision"), F.col("_source_text")).alias("source"),
        F.col("quarantine_reason").alias("reason"),
        F.lit(run.run_id).alias(RUN_ID_COLUMN),
        F.lit(run.clock_text).cast("timestamp").alias(RUN_TIME_COLUMN),
        *[F.expr(p) for p in D.date_parts("event_date")],
    )
    record = F.to_json(doc, {"ignoreNullFields": "false"})
    return validated.where(~F.col("valid")).select(*keep, "quarantine_reason", record.alias("record"))
