"""Publishing: requests of records to the keyed output stream, and curated events downstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions import json as J
from eventlake.operators import publishing as P
from eventlake.operators.parallel import spread
from eventlake.session import configure, workspace
from eventlake.sources import tables as S


def requested_records(requests: DataFrame) -> DataFrame:
    """One row per element of each request's ``records`` array, with key, data, size and outcome.

    ``data`` is the element's JSON text as the JSON reader writes it back (key order and number
    spelling of the request kept, no extra white space); the parsed value gives the key.
    """
    parsed = spread(requests).select(
        "request_id",
        F.expr(f"try_variant_get({J.parse_one('body')}, '$.records', 'array<variant>')").alias("_values"),
        F.from_json(F.col("body"), "records array<string>")["records"].alias("_texts"),
    )
    exploded = parsed.select(
        "request_id",
        F.posexplode(F.arrays_zip(F.col("_values").alias("v"), F.col("_texts").alias("t"))).alias("position", "z"),
    )
    element = F.col("z.v")
    kind = F.expr(J.kind("z.v"))
    data = F.when(kind.isin("object", "array") & F.col("z.t").isNotNull(), F.col("z.t")).otherwise(
        F.to_json(element)
    )
    key = P.key_or_default(F.expr(J.as_text(J.field("z.v", "event_type"))))
    rows = exploded.select(
        "request_id",
        F.col("position").cast("int").alias("position"),
        key.alias("partition_key"),
        data.alias("data"),
    )
    return P.with_rejects(rows)


def publish_requests_to(requests: DataFrame, out: str) -> DataFrame:
    """Send accepted records to the output stream, set rejected ones aside; returns all rows.

    ``counts`` holds the numbers of records and of failed records of each request.
    """
    requested_records(requests).write.mode("overwrite").parquet(f"{out}/records")
    rows = requests.sparkSession.read.parquet(f"{out}/records")
    P.write_stream_output(rows.where("accepted"), f"{out}/stream")
    P.write_rejects(rows.where("NOT accepted"), f"{out}/rejected")
    request_counts(requests, rows).write.mode("overwrite").parquet(f"{out}/counts")
    return rows


def request_counts(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Per request: records held and records not published (requests without records count 0)."""
    per_request = rows.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col("accepted")).alias("failed_record_count")
    )
    joined = requests.select("request_id").join(per_request, "request_id", "left")
    return joined.select(
        "request_id",
        F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.col("failed_record_count"), F.lit(0)).cast("long").alias("failed_record_count"),
    )


def publish_requested_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every requested record with its partition key, data, size and whether the stream takes it."""
    configure(spark)
    requests = S.publish_requests(spark, tables_dir)
    rows = publish_requests_to(requests, workspace(spark, "publish_requested_records"))
    return rows.select("request_id", "position", "partition_key", "data", "size", "reject", "accepted")


def count_publish_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: records held and records not published (requests without records count 0)."""
    configure(spark)
    requests = S.publish_requests(spark, tables_dir)
    return request_counts(requests, requested_records(requests))


def publish_key_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records and bytes per partition key, with each key's share of all accepted records."""
    configure(spark)
    accepted = requested_records(S.publish_requests(spark, tables_dir)).where("accepted")
    per_key = accepted.groupBy("partition_key").agg(
        F.count(F.lit(1)).alias("records"), F.sum("size").cast("long").alias("bytes")
    )
    counted = workspace(spark, "publish_key_distribution")
    per_key.write.parquet(counted)
    per_key = spark.read.parquet(counted)
    total = per_key.agg(F.sum("records")).first()[0] or 1
    return per_key.withColumn("share", F.col("records") / F.lit(total))
