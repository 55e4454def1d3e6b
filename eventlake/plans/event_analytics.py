"""Analytics over curated stream events: daily counts, users, values, pages and rollups.

Curated stream events are the raw-routed stream records, each curated as an object of its
own into the catalog's event columns (see ``plans.common.curated_stream_events``). Each report
``X`` has an ``X_of(curated)`` form over any DataFrame of curated events, such as the curated
table read back with ``sinks.lake.read_curated``, so a large lake is parsed once and reported
on many times.
Aggregations use partial (map-side) aggregation, so a very heavy user or event type adds
rows to combine, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import sketches
from eventlake.operators.ranking import top_n_per_group
from eventlake.plans.common import curated_stream_events, dated, make_date

DAY = ("year", "month", "day")
TYPE_DAY = ("event_type", "year", "month", "day")
KNOWN_EVENT_TYPES = ("click", "view", "purchase", "signup", "logout", "add_to_cart", "search", "error")


def count_events_per_type_day(curated: DataFrame) -> DataFrame:
    """Dated events per exact event type and day, with the sum of ``props_k``."""
    return dated(curated).groupBy(*TYPE_DAY).agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("props_k").cast("long").alias("sum_k")
    )


def daily_active_users_of(curated: DataFrame) -> DataFrame:
    """Events and distinct users per event type and event day."""
    events = dated(curated)
    return events.groupBy(*TYPE_DAY).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per event type and event day."""
    return daily_active_users_of(curated_stream_events(spark, tables_dir))


def approx_daily_active_users_of(curated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact events and HyperLogLog++ distinct users per event day (about 1% standard error)."""
    events = dated(curated)
    return events.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("events"), F.approx_count_distinct("user_id", rsd).alias("users")
    )


def approx_daily_active_users(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact events and HyperLogLog++ distinct users per event day (about 1% standard error)."""
    return approx_daily_active_users_of(curated_stream_events(spark, tables_dir), rsd=rsd)


def value_stats_per_type_day_of(curated: DataFrame) -> DataFrame:
    """Count, sum, min, max and mean of the numeric value per event type and day."""
    events = dated(curated)
    return events.groupBy(*TYPE_DAY).agg(
        F.count(F.lit(1)).alias("events"),
        F.count("value").alias("values"),
        F.sum("value").alias("value_sum"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
        F.avg("value").alias("value_avg"),
    )


def value_stats_per_type_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum, min, max and mean of the numeric value per event type and day."""
    return value_stats_per_type_day_of(curated_stream_events(spark, tables_dir))


def approx_value_quantiles_of(curated: DataFrame) -> DataFrame:
    """Per event type: exact count of values and p50, p90, p99 within 1% relative error."""
    events = curated
    q = sketches.quantiles(events, ["event_type"], "value", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return q.select("event_type", F.col("count").alias("values"), "p50", "p90", "p99")


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type: exact count of values and p50, p90, p99 within 1% relative error."""
    return approx_value_quantiles_of(curated_stream_events(spark, tables_dir))


def top_pages_per_day_of(curated: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most visited pages per event day, ties by page text.

    Pages are counted per day first; the ranking is a salted two-level top-n, so a day with
    very many distinct pages is never sorted in one task.
    """
    events = dated(curated).where(F.col("page").isNotNull())
    per_page = events.groupBy(*DAY, "page").agg(F.count(F.lit(1)).alias("events"))
    order = [F.col("events").desc(), F.col("page").asc()]
    ranked = top_n_per_group(per_page, list(DAY), order, n, F.xxhash64("page"))
    return ranked.select(*DAY, "rank", "page", "events")


def top_pages_per_day(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` most visited pages per event day, ties by page text.

    Pages are counted per day first, so the ranking window only sees one row per page and day.
    """
    return top_pages_per_day_of(curated_stream_events(spark, tables_dir), n=n)


def events_by_country_os_rollup_of(curated: DataFrame) -> DataFrame:
    """Events and distinct users by (country, OS), by country, and overall."""
    events = curated
    rolled = events.rollup("geo_country", "device_os").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "country_os").when(F.col("_gid") == 1, "country").otherwise("all")
    return rolled.select(level.alias("level"), "geo_country", "device_os", "events", "users")


def events_by_country_os_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users by (country, OS), by country, and overall."""
    return events_by_country_os_rollup_of(curated_stream_events(spark, tables_dir))


def user_daily_activity_of(curated: DataFrame) -> DataFrame:
    """Per user and event day: events, distinct event types and the value sum."""
    events = dated(curated).where(F.col("user_id").isNotNull())
    return events.groupBy("user_id", *DAY).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_type").alias("event_types"),
        F.sum("value").alias("value_sum"),
    )


def user_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and event day: events, distinct event types and the value sum."""
    return user_daily_activity_of(curated_stream_events(spark, tables_dir))


def user_first_last_seen_of(curated: DataFrame) -> DataFrame:
    """Per user: first and last event day, events and active days."""
    events = dated(curated).where(F.col("user_id").isNotNull())
    with_date = events.withColumn("event_date", make_date())
    return with_date.groupBy("user_id").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_date").alias("active_days"),
    )


def user_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: first and last event day, events and active days."""
    return user_first_last_seen_of(curated_stream_events(spark, tables_dir))


def daily_type_pivot_of(curated: DataFrame) -> DataFrame:
    """One row per event day, a count column per known event type, ``other`` and ``total``."""
    events = dated(curated)
    known = F.col("event_type").isin(*KNOWN_EVENT_TYPES)
    counts = [F.count_if(F.col("event_type") == t).alias(t) for t in KNOWN_EVENT_TYPES]
    return events.groupBy(*DAY).agg(
        *counts,
        F.count_if(~F.coalesce(known, F.lit(False))).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def daily_type_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event day, a count column per known event type, ``other`` and ``total``."""
    return daily_type_pivot_of(curated_stream_events(spark, tables_dir))


def late_partition_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitions (type and day) that received events after their day closed (UTC arrival date)."""
    events = dated(curated_stream_events(spark, tables_dir, keep=("arrival_ts",)))
    day = make_date()
    late = F.to_date("arrival_ts") > day
    grouped = events.groupBy(*TYPE_DAY).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late_events"),
        F.max(F.when(late, F.col("arrival_ts"))).alias("last_arrival"),
        F.max(F.when(late, F.datediff(F.to_date("arrival_ts"), day))).cast("int").alias("max_days_late"),
    )
    return grouped.where(F.col("late_events") > 0)
