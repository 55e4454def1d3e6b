"""Enrichment of open JSON records: the enriched flag, processing time and squared value.

Records stay open ``map<string,variant>`` values: unknown keys survive, explicit nulls stay
present, and numbers keep their exact value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions import json as J

OBJECT_MAP = "map<string,variant>"


def as_map(v: Column) -> Column:
    """An object variant as ``map<string,variant>``; ``NULL`` for other kinds."""
    return v.try_cast(OBJECT_MAP)


def set_keys(record: Column, values: dict[str, Column]) -> Column:
    """``record`` with ``values`` set, replacing earlier values of the same keys."""
    names = list(values)
    kept = F.map_filter(record, lambda k, _: ~k.isin(*names))
    added = F.create_map(*[x for name in names for x in (F.lit(name), values[name])])
    return F.map_concat(kept, added)


def flag_enriched(record: Column) -> Column:
    """Set ``enriched`` to true, overwriting any earlier value."""
    return set_keys(record, {"enriched": F.parse_json(F.lit("true"))})


def squared_value(v: str, k: str) -> str:
    """SQL: ``v ** 2`` as a variant when ``v`` (of kind ``k``) is a JSON number or boolean, else ``NULL``.

    Integers and booleans (true 1, false 0) square exactly while the result fits 64 bits, then
    fall back to a double; other numbers square as doubles.
    """
    as_long = (
        f"CASE WHEN {k} = 'boolean' THEN cast(try_variant_get({v}, '$', 'boolean') AS BIGINT) "
        f"WHEN {k} = 'integer' THEN try_variant_get({v}, '$', 'bigint') END"
    )
    exact = f"try_multiply({as_long}, {as_long})"
    as_double = f"try_variant_get({v}, '$', 'double')"
    return (
        f"CASE WHEN {k} IN ('integer', 'boolean') AND {exact} IS NOT NULL THEN cast({exact} AS VARIANT) "
        f"WHEN {k} IN ('integer', 'number') THEN cast({as_double} * {as_double} AS VARIANT) END"
    )


def with_enriched(df: DataFrame, record: str, processed_at: Column) -> DataFrame:
    """Replace map column ``record`` by its enriched form.

    ``processed_at`` is set; ``value_squared`` is set when ``value`` is numeric, and an existing
    ``value_squared`` is otherwise kept.
    """
    staged = J.with_kinds(df, {"_value": f"try_element_at(`{record}`, 'value')"})
    square = F.expr(squared_value("_value", "_value__kind"))
    stamped = set_keys(F.col(record), {"processed_at": processed_at.cast("variant")})
    enriched = F.when(square.isNull(), stamped).otherwise(set_keys(stamped, {"value_squared": square}))
    return staged.withColumn(record, enriched).drop("_value", "_value__kind")
