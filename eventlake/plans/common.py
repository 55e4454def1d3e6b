"""Building blocks shared by the jobs: routed stream records and curated events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions import json as J
from eventlake.operators import curation as U
from eventlake.operators import routing as R
from eventlake.session import RunContext, configure
from eventlake.sources import catalog as C
from eventlake.sources import tables as S

EVENTS_DATABASE = "analytics"
EVENTS_TABLE = "events"


def events_schema(spark: SparkSession, tables_dir: str) -> C.TableSchema:
    return C.table_schema(S.catalog_columns(spark, tables_dir), EVENTS_DATABASE, EVENTS_TABLE)


def routed_records(records: DataFrame) -> DataFrame:
    """Distinct stream records with ``payload``, ``event``, ``route``, ``reason`` and ``type_dir``."""
    return R.route_stream_records(R.distinct_records(records))


def routed_stream_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return routed_records(S.stream_records(spark, tables_dir))


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stream records routed raw."""
    return routed_stream_records(spark, tables_dir).where(F.col("route") == "raw")


def validated_stream_events(routed: DataFrame) -> DataFrame:
    """Raw-routed records curated one by one, each as an object of its own."""
    raw = routed.where(F.col("route") == "raw")
    return U.curate_single_events(raw, "event", "payload")


def curated_stream_events(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Curated rows of the raw-routed stream records, in catalog columns, plus ``keep`` columns."""
    routed = routed_stream_records(spark, tables_dir)
    schema = events_schema(spark, tables_dir)
    return U.conform(validated_stream_events(routed), schema, RunContext.from_session(spark), keep)


def dated(df: DataFrame) -> DataFrame:
    """Rows with a complete event date."""
    return df.where(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull())


def integer_field(event: str, name: str) -> Column:
    """A top-level JSON integer of the object variant column ``event`` as BIGINT, else ``NULL``."""
    return F.expr(J.integer_field(f"`{event}`", name))


def make_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    return F.make_date(F.col(year), F.col(month), F.col(day))
