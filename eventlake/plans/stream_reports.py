"""Reports over the input stream: routing outcomes, dead letters, shards, keys, lateness.

Every report starts from the distinct stream records (replayed reads repeat whole rows and
count once) routed as the ingestion step routes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions import dates as D
from eventlake.functions import json as J
from eventlake.functions import text as X
from eventlake.operators import curation as U
from eventlake.operators import routing as R
from eventlake.operators import sketches
from eventlake.operators.publishing import MAX_RECORD_BYTES
from eventlake.operators.ranking import top_n_per_group
from eventlake.plans.common import integer_field, raw_records, routed_stream_records
from eventlake.sources import tables as S

SAMPLE_SEED = 17
SAMPLE_SALTS = 64


def ingest_outcomes_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival hour: received records, records per route and the failure rate."""
    routed = routed_stream_records(spark, tables_dir)
    counts = R.outcome_counts(routed.withColumn("hour", F.date_trunc("hour", "arrival_ts")), "hour")
    return counts.withColumn(
        "failure_rate", (F.col("invalid") + F.col("error")) / F.col("received")
    ).select("hour", "received", "raw", "invalid", "error", "failure_rate")


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead-lettered records per route, reason and UTC arrival date."""
    routed = routed_stream_records(spark, tables_dir).where(F.col("route").isin("invalid", "error"))
    return routed.groupBy("route", "reason", F.to_date("arrival_ts").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("shard_id").alias("shards"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def sample_dead_letters(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to ``k`` dead letters per reason, drawn at random (a seeded hash orders the records).

    The draw is a salted two-level top-k, so no task ever sorts a whole reason, however many
    records one reason has.
    """
    letters = routed_stream_records(spark, tables_dir).where(F.col("route").isin("invalid", "error"))
    keyed = letters.select(
        "reason",
        "route",
        "shard_id",
        "sequence_number",
        "payload",
        F.xxhash64("shard_id", "sequence_number", F.lit(seed)).alias("_draw"),
    )
    order = [F.col("_draw"), F.col("shard_id"), F.col("sequence_number")]
    picked = top_n_per_group(keyed, ["reason"], order, k, F.col("_draw"), SAMPLE_SALTS)
    return picked.select("reason", "route", "shard_id", "sequence_number", "payload")


def dedupe_stream_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct ``(shard_id, sequence_number)``, all columns unchanged."""
    return R.distinct_records(S.stream_records(spark, tables_dir))


def raw_with_event_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records whose ``event_id`` is a JSON integer, every delivery of each event."""
    raw = raw_records(spark, tables_dir)
    return raw.withColumn("event_id", integer_field("event", "event_id")).where(F.col("event_id").isNotNull())


def producer_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events carried by two or more distinct records (producer retries)."""
    raw = raw_with_event_id(spark, tables_dir)
    grouped = raw.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("sequence_number").alias("first_sequence"),
        F.max("sequence_number").alias("last_sequence"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        (F.min("data") == F.max("data")).alias("same_payload"),
    )
    return grouped.where(F.col("deliveries") >= 2)


def dedupe_events_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One delivery per event id: the earliest arrival, then least shard, then least sequence."""
    return first_delivery(raw_with_event_id(spark, tables_dir))


def first_delivery(raw: DataFrame, columns: tuple[str, ...] = ("partition_key", "arrival_ts", "payload")) -> DataFrame:
    """Per ``event_id``: the first delivery's place and ``columns``, and the number of deliveries.

    ``min`` of a struct ordered (arrival_ts, shard_id, sequence_number) picks the winner in one
    partially aggregated pass, with no window sort over a possibly hot key.
    """
    others = [c for c in columns if c != "arrival_ts"]
    first = F.min(F.struct("arrival_ts", "shard_id", "sequence_number", *others)).alias("w")
    grouped = raw.groupBy("event_id").agg(first, F.count(F.lit(1)).alias("deliveries"))
    return grouped.select(
        "event_id",
        "w.shard_id",
        "w.sequence_number",
        *[f"w.{c}" for c in columns],
        "deliveries",
    )


def limit_stream_records(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` distinct records, shard by shard in ascending shard_id and sequence.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a merge of at most
    ``n`` rows per partition.
    """
    records = R.distinct_records(S.stream_records(spark, tables_dir))
    first = records.orderBy("shard_id", "sequence_number").limit(n)
    order = Window.orderBy("shard_id", "sequence_number")
    return first.select(
        F.row_number().over(order).cast("int").alias("ordinal"),
        "shard_id",
        "sequence_number",
        "partition_key",
        "arrival_ts",
        "data",
    )


def shard_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, bytes, keys and sequence range per shard and UTC arrival date, with the day's share."""
    records = R.distinct_records(S.stream_records(spark, tables_dir))
    per_shard = records.groupBy("shard_id", F.to_date("arrival_ts").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.octet_length("data")).cast("long").alias("bytes"),
        F.count_distinct("partition_key").alias("partition_keys"),
        F.min("sequence_number").alias("first_sequence"),
        F.max("sequence_number").alias("last_sequence"),
    )
    day = Window.partitionBy("arrival_date")
    return per_shard.withColumn("share", F.col("records") / F.sum("records").over(day))


def top_partition_keys(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` partition keys with the most distinct records, and their share of all records."""
    records = R.distinct_records(S.stream_records(spark, tables_dir)).select("partition_key")
    per_key = records.groupBy("partition_key").agg(F.count(F.lit(1)).alias("records"))
    top = per_key.where(F.col("partition_key").isNotNull()).orderBy(
        F.col("records").desc(), F.col("partition_key").asc()
    ).limit(n)
    total = per_key.agg(F.sum("records").alias("records")).withColumn("partition_key", F.lit(None).cast("string"))
    marked = top.withColumn("_total", F.lit(False)).unionByName(total.withColumn("_total", F.lit(True)))
    everything = Window.partitionBy()
    rank = Window.partitionBy("_total").orderBy(F.col("records").desc(), F.col("partition_key").asc())
    with_share = marked.withColumn(
        "share", F.col("records") / F.max(F.when(F.col("_total"), F.col("records"))).over(everything)
    ).withColumn("rank", F.row_number().over(rank).cast("int"))
    return with_share.where(~F.col("_total")).select("rank", "partition_key", "records", "share")


LAG_BUCKETS = [("lt_10s", 10.0), ("10s_1h", 3600.0), ("1h_1d", 86400.0), ("1d_7d", 7 * 86400.0)]


def _lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = raw_records(spark, tables_dir)
    ts = J.as_text(J.field("event", "timestamp"))
    timed = raw.withColumn("event_time", F.expr(D.event_time(ts))).where(F.col("event_time").isNotNull())
    lag = (F.unix_micros("arrival_ts") - F.unix_micros("event_time")) / F.lit(1e6)
    return timed.withColumn("lag", lag)


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival lag per UTC event date and lag bucket."""
    lags = _lags(spark, tables_dir)
    bucket = F.when(F.col("lag") < 0, "early")
    for name, upper in LAG_BUCKETS:
        bucket = bucket.when(F.col("lag") < upper, name)
    bucket = bucket.otherwise("ge_7d")
    return lags.groupBy(F.to_date("event_time").alias("event_date"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("records"), F.max("lag").alias("max_lag_seconds")
    )


def approx_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard: exact record count and estimated p50, p95 and p99 arrival lag (1% relative)."""
    lags = _lags(spark, tables_dir)
    q = sketches.quantiles(lags, ["shard_id"], "lag", {"p50": 0.5, "p95": 0.95, "p99": 0.99})
    return q.select("shard_id", F.col("count").alias("records"), "p50", "p95", "p99")


def event_type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every exact spelling of a text event_type with its canonical form and volume."""
    raw = raw_records(spark, tables_dir)
    value = F.expr(J.as_text(J.field("event", "event_type")))
    counts = raw.select(value.alias("raw_value")).where(F.col("raw_value").isNotNull()).groupBy("raw_value").count()
    canonical = F.lower(X.strip(F.col("raw_value")))
    return counts.select(
        "raw_value",
        canonical.alias("canonical"),
        F.col("count").alias("records"),
        (F.col("raw_value") == canonical).alias("is_canonical"),
    )


def timestamp_format_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms of the timestamp producers send, and how many give a real leading date."""
    raw = raw_records(spark, tables_dir)
    kinds = J.with_kinds(raw.select("event"), {"ts": J.field("event", "timestamp")})
    text = "CASE WHEN ts__kind = 'string' THEN cast(ts AS STRING) END"
    form = F.expr(D.timestamp_form(text, "ts__kind"))
    leading = F.expr(D.starts_with_date(text))
    return (
        kinds.select(form.alias("form"), leading.isNotNull().alias("has_date"))
        .groupBy("form")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("has_date").alias("with_date"))
    )


def ingest_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival date: received, routed, then valid, quarantined and dated events.

    Routing and curation run over every record in one pass, and one aggregation counts all
    stages, so the laws ``raw + invalid + error = received`` and ``valid + quarantined = raw``
    hold by construction.
    """
    routed = routed_stream_records(spark, tables_dir)
    checked = U.curate_single_events(routed, "event", "payload")
    raw = F.col("route") == "raw"
    return checked.groupBy(F.to_date("arrival_ts").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(raw).alias("raw"),
        F.count_if(F.col("route") == "invalid").alias("invalid"),
        F.count_if(F.col("route") == "error").alias("error"),
        F.count_if(raw & F.col("valid")).alias("valid"),
        F.count_if(raw & ~F.col("valid")).alias("quarantined"),
        F.count_if(raw & F.col("valid") & F.col("event_date").isNotNull()).alias("dated"),
    )


# DuckDB SQL stating the same results over the input tables, for the reports that need no JSON rules.

DISTINCT_STREAM_RECORDS_SQL = """
SELECT DISTINCT sequence_number, shard_id, partition_key, arrival_ts, data FROM stream_records
"""

SHARD_LOAD_SQL = """
WITH r AS (SELECT DISTINCT * FROM stream_records),
per AS (
  SELECT shard_id, CAST(timezone('UTC', arrival_ts) AS DATE) AS arrival_date, count(*) AS records,
         CAST(sum(octet_length(data)) AS BIGINT) AS bytes, count(DISTINCT partition_key) AS partition_keys,
         min(sequence_number) AS first_sequence, max(sequence_number) AS last_sequence
  FROM r GROUP BY ALL)
SELECT *, records / sum(records) OVER (PARTITION BY arrival_date) AS share FROM per
"""

TOP_PARTITION_KEYS_SQL = """
WITH r AS (SELECT DISTINCT * FROM stream_records),
k AS (SELECT partition_key, count(*) AS records FROM r WHERE partition_key IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY records DESC, partition_key) AS INT) AS rank, partition_key, records,
       records / (SELECT count(*) FROM r) AS share
FROM k ORDER BY records DESC, partition_key LIMIT 10
"""

FIRST_STREAM_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT * FROM stream_records ORDER BY shard_id, sequence_number LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY shard_id, sequence_number) AS INT) AS ordinal,
       shard_id, sequence_number, partition_key, arrival_ts, data
FROM r
"""

SHARD_PROGRESS_SQL = """
WITH r AS (SELECT DISTINCT shard_id, sequence_number, arrival_ts FROM stream_records)
SELECT shard_id, count(*) AS records, min(sequence_number) AS first_sequence, max(sequence_number) AS last_sequence,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM r GROUP BY shard_id
"""


def payload_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload sizes of raw-routed stream records per event type folder.

    For sizing the output stream and finding producers that send oversized events: records,
    total and largest payload bytes, p50 and p99 bytes (within 1% relative error), and how
    many payloads exceed the output stream's record limit.
    """
    raw = raw_records(spark, tables_dir).select("type_dir", F.octet_length("data").cast("double").alias("bytes"))
    totals = {
        "total_bytes": (F.sum("bytes").cast("long"), F.sum),
        "max_bytes": (F.max("bytes").cast("long"), F.max),
        "over_limit": (F.count_if(F.col("bytes") > MAX_RECORD_BYTES), F.sum),
    }
    sizes = sketches.quantiles(raw, ["type_dir"], "bytes", {"p50_bytes": 0.5, "p99_bytes": 0.99}, also=totals)
    return sizes.select(
        "type_dir", F.col("count").alias("records"), "total_bytes", "max_bytes", "p50_bytes", "p99_bytes", "over_limit"
    )
