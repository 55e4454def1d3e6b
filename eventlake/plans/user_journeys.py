"""What users do over time: visits, the daily purchase funnel and weekly retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions import dates as D
from eventlake.functions import json as J
from eventlake.operators import curation as U
from eventlake.plans.common import curated_stream_events, dated, make_date
from eventlake.plans.stream_reports import first_delivery, raw_with_event_id

# A longer pause ends a visit.
PAUSE_MICROS = 30 * 60 * 1_000_000
FIELD_TYPES = {"user_id": "bigint", "page": "string", "event_type": "string"}


def with_user_fields(raw: DataFrame, types: dict[str, str]) -> DataFrame:
    """Every delivery's place in the stream, ``event_id``, ``event_time`` and the fields in ``types``, by their types.

    ``event_time`` is null for an event without a time of day.
    """
    raw = raw.withColumn("_flat", F.expr(U.flat_entries("event")))
    fields = {f"_{name}": f"try_element_at(filter(_flat, x -> x.name = '{name}'), 1).value" for name in types}
    staged = J.with_kinds(raw, fields).withColumn("_time", F.expr(J.as_text(J.field("event", "timestamp"))))
    typed = [F.expr(J.as_type(f"_{name}", kind, f"_{name}__kind")).alias(name) for name, kind in types.items()]
    event_time = F.when(F.length("_time") > len("yyyy-MM-dd"), F.expr(D.event_time("_time"))).alias("event_time")
    return staged.select("event_id", "arrival_ts", "shard_id", "sequence_number", event_time, *typed)


def user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One delivery per event with ``user_id``, ``event_time``, ``page`` and ``event_type``.

    Events without a user or without a time of day are left out.
    """
    read = with_user_fields(raw_with_event_id(spark, tables_dir), FIELD_TYPES)
    events = first_delivery(read, ("event_time", *FIELD_TYPES))
    return events.where("user_id IS NOT NULL AND event_time IS NOT NULL").select("event_time", *FIELD_TYPES)


def user_sessions_of(events: DataFrame) -> DataFrame:
    """Visits: a user's events with no pause over 30 minutes between them.

    Events in the same half hour always share a visit, so they are counted together first. Only one
    row per user and half hour is put in order; a very busy user costs no more than others.
    """
    micros = F.unix_micros("event_time")
    half_hours = events.groupBy("user_id", (micros - F.pmod(micros, F.lit(PAUSE_MICROS))).alias("half_hour"), "page").agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    )
    active = half_hours.groupBy("user_id", "half_hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("half_hour")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opened = active.withColumn("opened", F.when(pause.isNull() | (pause > PAUSE_MICROS), F.col("first")))
    visits = opened.select("user_id", "half_hour", F.max("opened").over(in_order).alias("started_at"))
    return half_hours.join(visits, ["user_id", "half_hour"]).groupBy("user_id", "started_at").agg(
        F.max("last").alias("ended_at"),
        F.sum("events").alias("events"),
        F.count_distinct("page").alias("pages"),
        F.sum("purchases").alias("purchases"),
    )


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits with their events, distinct pages and purchases."""
    return user_sessions_of(user_events(spark, tables_dir))


def purchase_funnel_daily_of(events: DataFrame) -> DataFrame:
    """Per day: users who viewed, then added to the cart, then purchased, each step later than the last."""
    day = ["user_id", "event_date"]
    dated_events = events.withColumn("event_date", F.to_date("event_time"))

    def time_of(event_type: str):
        return F.when(F.col("event_type") == event_type, F.col("event_time"))

    steps = dated_events.groupBy(*day).agg(
        F.min(time_of("view")).alias("first_view"), F.max(time_of("purchase")).alias("last_purchase")
    ).where("first_view IS NOT NULL")
    carts = dated_events.where("event_type = 'add_to_cart'").select(*day, "event_time").join(steps.select(*day, "first_view"), day)
    first_carts = carts.where("event_time > first_view").groupBy(*day).agg(F.min("event_time").alias("first_cart"))
    return steps.join(first_carts, day, "left").groupBy("event_date").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count("first_cart").alias("carted"),
        F.count_if(F.col("last_purchase") > F.col("first_cart")).alias("purchased"),
    )


def purchase_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: how many users viewed, then added to the cart, then purchased."""
    return purchase_funnel_daily_of(user_events(spark, tables_dir))


def user_retention_weekly_of(curated: DataFrame) -> DataFrame:
    """Per week of first activity and week since: the users active again and their share.

    Weeks start on Monday. Each user counts once a week, so repeated events change nothing.
    """
    week = F.to_date(F.date_trunc("week", make_date()))
    active = dated(curated).where("user_id IS NOT NULL").select("user_id", week.alias("week")).distinct()
    cohorts = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    later = (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    counts = cohorts.groupBy("cohort_week", later).agg(F.count(F.lit(1)).alias("active_users"))
    first_week = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users")))
    return counts.select(
        "cohort_week", "weeks_later", first_week.over(Window.partitionBy("cohort_week")).alias("cohort_users"), "active_users"
    ).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


def user_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users first seen in a week who come back in each later week."""
    return user_retention_weekly_of(curated_stream_events(spark, tables_dir))
