"""JSON text and variant expressions, written as Spark SQL.

Payloads are parsed once into Spark's ``VARIANT`` type. A variant keeps every key, tells a JSON
``null`` (a variant null) from an absent key (SQL ``NULL``), and keeps numbers exact.

The builders take and return SQL expression text; ``F.expr`` turns a finished expression into
a column in one call, which keeps plan construction cheap for expressions with many branches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that Python's int() and float() would read as a number, without the special spellings.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

INTEGER_TYPES = ("bigint", "long", "int", "integer", "smallint", "short", "tinyint", "byte")
FLOAT_TYPES = ("double", "float", "real")


def lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_one(text: str) -> str:
    """The variant of ``text`` when it is exactly one JSON value, else ``NULL``."""
    return f"try_variant_get({parse_listed(text)}, '$[0]')"


def parse_listed(text: str) -> str:
    """A list variant holding the value of ``text`` when that is exactly one JSON value, else ``NULL``.

    Taking a value out of its list copies it, which costs about as much as parsing it. To look at a
    few members only, read them by their path in the list.

    Spark's JSON parser stops after the first value, so ``{"a":1} x`` would pass on its own.
    Parsing ``[text]`` and requiring exactly one element rejects trailing text, empty input and
    comma-separated lists. Only a text that closes the added bracket itself (``{"a":1}] x``) slips
    through, so such texts must parse as an object's member, too. An object can only do so with a ``]``
    right after a ``}``, which most payloads don't hold. Single quotes and ``NaN`` are rejected by the parser.
    """
    open_object = f"(startswith({text}, '{{') AND NOT {text} RLIKE '[}}]\\\\s*\\\\]')"
    member = f"try_parse_json(concat('{{\"v\":', {text}, '}}')) IS NOT NULL"
    closed = f"(NOT contains({text}, ']') OR {open_object} OR {member})"
    # The one-element array gives the parsed value a name, so it is parsed once.
    parsed = f"array(try_parse_json(concat('[', {text}, ']')))"
    single = f"try_variant_get(_list, '$[1]') IS NULL AND {text} RLIKE '\\\\S' AND {closed}"
    return f"transform({parsed}, _list -> CASE WHEN {single} THEN _list END)[0]"


def with_parsed(df: DataFrame, text: str, name: str = "event", parse: Callable[[str], str] = parse_one) -> DataFrame:
    """Add ``name``, the variant that ``parse`` makes of SQL expression ``text``, parsed once per row.

    The parse runs inside a generator. Spark pushes filters through projections by copying
    the filtered expression, so a filter on anything derived from the parsed value would
    otherwise parse the text again; filters do not pass a generator's output.
    """
    return df.select("*", F.expr(f"inline(array(named_struct('{name}', {parse(text)})))"))


def top_kind(text: str) -> str:
    """JSON kind of a text known to hold one JSON value, from its first non-blank character.

    Cheaper than describing the parsed value, which would walk every nested field.
    """
    first = f"regexp_extract({text}, '^[ \\\\t\\\\r\\\\n]*(.)', 1)"
    return (
        f"CASE {first} WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN '\"' THEN 'string' "
        "WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number' END"
    )


def kind_of_schema(s: str) -> str:
    """JSON kind from a ``schema_of_variant`` result: string, integer, number, boolean, null, object, array.

    ``integer`` is a number written without fraction or exponent. The variant stores such
    numbers as integer types, or as ``DECIMAL(p,0)`` with ``p >= 19`` when they exceed 64 bits;
    a ``DECIMAL(p,0)`` that fits 64 bits was written with a zero fraction (``3.0``).
    """
    return (
        f"CASE WHEN {s} IS NULL THEN NULL "
        f"WHEN startswith({s}, 'OBJECT') THEN 'object' "
        f"WHEN startswith({s}, 'ARRAY') THEN 'array' "
        f"WHEN {s} = 'STRING' THEN 'string' "
        f"WHEN {s} = 'BOOLEAN' THEN 'boolean' "
        f"WHEN {s} = 'VOID' THEN 'null' "
        f"WHEN {s} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') THEN 'integer' "
        f"WHEN {s} RLIKE '^DECIMAL\\\\((19|[2-9][0-9]),0\\\\)$' THEN 'integer' "
        "ELSE 'number' END"
    )


def kind(v: str, s: str | None = None) -> str:
    """JSON kind of a variant expression; ``s`` is its ``schema_of_variant`` when already computed.

    A whole number of 19 digits that fits 64 bits is stored as a decimal only if it was written with
    a zero fraction, so it is no integer.
    """
    s = f"schema_of_variant({v})" if s is None else s
    fraction = f"{s} = 'DECIMAL(19,0)' AND try_variant_get({v}, '$', 'bigint') IS NOT NULL"
    return f"CASE WHEN {fraction} THEN 'number' ELSE {kind_of_schema(s)} END"


def with_kinds(df: DataFrame, values: dict[str, str]) -> DataFrame:
    """Add each variant expression in ``values`` as a column and its JSON kind as ``<name>__kind``.

    The values, their schemas and the kinds are computed once each, in their own projections, so
    expressions that test a kind several times do not re-describe the value every time.
    """
    staged = df.select("*", *[F.expr(v).alias(n) for n, v in values.items()])
    described = staged.select("*", *[F.expr(f"schema_of_variant(`{n}`)").alias(f"{n}__schema") for n in values])
    kinds = [F.expr(kind(f"`{n}`", f"`{n}__schema`")).alias(f"{n}__kind") for n in values]
    return described.select(*staged.columns, *kinds)


def field(v: str, name: str, place: str = "$") -> str:
    """Member ``name`` of the object at ``place`` in a variant: SQL ``NULL`` when absent, variant null when null."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'").replace('"', '\\"')
    return f"try_variant_get({v}, '{place}[\"{escaped}\"]')"


def as_text(v: str) -> str:
    """The string a JSON text value holds; ``NULL`` for every other kind."""
    return f"CASE WHEN schema_of_variant({v}) = 'STRING' THEN cast({v} AS STRING) END"


def as_type(v: str, data_type: str, k: str | None = None) -> str:
    """Convert a variant to ``data_type`` only when the JSON value fits it, else ``NULL``.

    * integer types: a JSON integer in range, or integer text;
    * floating types: any JSON number, or numeric text;
    * string: JSON text;
    * ``array<string>``: a list whose elements are all texts;
    * boolean: a JSON boolean.

    Booleans never become numbers and numbers never become text. ``k`` is the value's kind
    when already computed (see ``with_kinds``).
    """
    t = data_type.strip().lower()
    k = kind(v) if k is None else k
    text = f"cast({v} AS STRING)"
    if t in INTEGER_TYPES:
        return (
            f"CASE WHEN {k} = 'integer' THEN try_variant_get({v}, '$', '{t}') "
            f"WHEN {k} = 'string' AND {text} RLIKE {lit(INTEGER_TEXT)} THEN try_cast(trim({text}) AS {t}) END"
        )
    if t in FLOAT_TYPES:
        return (
            f"CASE WHEN {k} IN ('integer', 'number') THEN try_variant_get({v}, '$', '{t}') "
            f"WHEN {k} = 'string' AND {text} RLIKE {lit(NUMBER_TEXT)} THEN try_cast(trim({text}) AS {t}) END"
        )
    if t == "string":
        return f"CASE WHEN {k} = 'string' THEN {text} END"
    if t == "boolean":
        return f"CASE WHEN {k} = 'boolean' THEN try_variant_get({v}, '$', 'boolean') END"
    if t == "array<string>":
        all_text = f"forall(try_cast({v} AS ARRAY<VARIANT>), e -> schema_of_variant(e) = 'STRING')"
        return f"CASE WHEN {k} = 'array' AND {all_text} THEN try_variant_get({v}, '$', 'array<string>') END"
    return f"try_variant_get({v}, '$', '{t}')"


def integer_field(v: str, name: str) -> str:
    """A top-level JSON integer of an object variant as BIGINT; ``NULL`` for any other kind.

    Every integer within 64 bits is described as ``BIGINT``; larger ones fit no BIGINT.
    """
    value = field(v, name)
    return f"CASE WHEN schema_of_variant({value}) = 'BIGINT' THEN try_variant_get({value}, '$', 'bigint') END"


def expr(sql: str) -> Column:
    """A column from SQL expression text."""
    return F.expr(sql)
