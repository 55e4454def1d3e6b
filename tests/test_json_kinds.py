"""JSON kinds of numbers follow how they were written."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlake.functions import json as J

KINDS = {
    "7": "integer",
    "7.0": "number",
    "7e0": "number",
    "1234567890123456789": "integer",
    "-1234567890123456789": "integer",
    "1234567890123456789.0": "number",
    "9223372036854775808": "integer",
    "12345678901234567890": "integer",
    "0.5": "number",
}


@pytest.fixture(scope="module")
def read(spark):
    rows = J.with_parsed(spark.createDataFrame([(text,) for text in KINDS], "text string"), "text")
    kinds = J.with_kinds(rows, {"value": "event"})
    typed = F.expr(J.as_type("value", "bigint", "value__kind")).alias("long")
    return {row.text: row for row in kinds.select("text", "value__kind", typed).collect()}


def test_numbers_with_a_fraction_or_exponent_are_no_integers(read):
    assert {text: row["value__kind"] for text, row in read.items()} == KINDS


def test_only_integers_that_fit_enter_long_columns(read):
    fit = {text: int(text) for text, kind in KINDS.items() if kind == "integer" and abs(int(text)) < 2**63}
    assert {text: row["long"] for text, row in read.items() if row["long"] is not None} == fit


# Made up for the test; the texts marked false hold no value, more than one, or something after it.
ONE_VALUE = {
    '{"a":[{"b":1}],"c":["]"]}': True,
    '{"a":[{"b":1} ] }': True,
    "\n [1,[2]] ": True,
    '"]"': True,
    '{"a":1}]': False,
    '{"a":1} \n] x': False,
    '{"a":1}],[2': False,
    "1],[2": False,
    "1,2": False,
    '{"a":1} x': False,
    "": False,
}


def test_a_payload_is_exactly_one_value(spark):
    rows = J.with_parsed(spark.createDataFrame([(text,) for text in ONE_VALUE], "text string"), "text")
    assert {row.text: row.held for row in rows.select("text", F.expr("event IS NOT NULL AS held")).collect()} == ONE_VALUE


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_payload_is_parsed_once(spark):
    parsed = _plan(J.with_parsed(spark.range(1).selectExpr("string(id) AS text"), "text"))
    assert parsed.count("concat([,") == 1


def test_a_value_is_described_once(spark):
    values = spark.range(2).selectExpr("parse_json(string(id)) AS v").where("is_variant_null(v) = false")
    assert _plan(J.with_kinds(values, {"value": "v"})).count("schemaOfVariant(") == 1
    assert _plan(values.select(F.expr(J.integer_field("v", "a")))).count("schemaOfVariant(") == 1
