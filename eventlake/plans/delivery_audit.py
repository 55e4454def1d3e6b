"""Audit of producers' deliveries: did every message they sent reach the lake once?

Messages are followed by the stream record that each attempt was acknowledged with, never by what
the payload holds, so events without an id are audited like all others.

Keys such as sequence numbers shrink so well in files and shuffles that millions of messages look small
enough to broadcast, though not in memory.  The joins of messages and records are therefore sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import routing as R
from eventlake.operators.parallel import spread
from eventlake.session import configure, workspace
from eventlake.sources import tables as S

MESSAGE = ["producer_id", "message_no"]
RECORD = ["shard_id", "sequence_number"]


def message_records(sends: DataFrame, records: DataFrame) -> DataFrame:
    """The stream records of each message, once each, with ``arrival_ts`` and whether they were routed raw.

    Payloads are routed where they are read; only their outcome is shuffled.
    """
    routed = R.route_stream_records(spread(records)).select(*RECORD, "arrival_ts", (F.col("route") == "raw").alias("raw"))
    outcomes = routed.groupBy(*RECORD).agg(F.min("arrival_ts").alias("arrival_ts"), F.max("raw").alias("raw"))
    return sends.select(*MESSAGE, *RECORD).dropna().distinct().join(outcomes.hint("merge"), RECORD)


def message_outcomes(sends: DataFrame, found: DataFrame) -> DataFrame:
    """Each message with its ``attempts``, ``first_sent``, ``outcome``, raw ``copies`` and the ``first`` of them.

    ``outcome`` is ``stored`` if a record of the message is in the raw zone, ``rejected`` if it has
    only others, and ``missing`` if it has none.
    """
    attempts = sends.groupBy(*MESSAGE).agg(F.count(F.lit(1)).alias("attempts"), F.min("sent_at").alias("first_sent"))
    place = F.struct("arrival_ts", *RECORD)
    reached = found.groupBy(*MESSAGE).agg(
        F.count_if("raw").alias("copies"), F.min(F.when(F.col("raw"), place)).alias("first")
    )
    outcome = F.when(F.col("copies") > 0, "stored").when(F.col("copies") == 0, "rejected").otherwise("missing")
    return attempts.join(reached.hint("merge"), MESSAGE, "left").withColumn("outcome", outcome)


def audit_deliveries(sends: DataFrame, records: DataFrame, out: str) -> DataFrame:
    """Audit all messages; returns the counts for each producer and day of the first attempt.

    Writes two lists: ``{out}/send_again`` holds the missing and rejected messages, and
    ``{out}/surplus`` each raw record after a message's first, with the message and first record that
    it repeats.
    """
    spark = sends.sparkSession
    message_records(sends, records).write.parquet(f"{out}/message_records")
    found = spark.read.parquet(f"{out}/message_records")
    message_outcomes(sends, found).write.parquet(f"{out}/messages")
    messages = spark.read.parquet(f"{out}/messages")

    messages.where("outcome != 'stored'").select(*MESSAGE, "outcome", "attempts", "first_sent").write.parquet(f"{out}/send_again")
    repeated = messages.where("copies > 1").select(
        *MESSAGE, F.col("first.shard_id").alias("first_shard_id"), F.col("first.sequence_number").alias("first_sequence_number")
    )
    is_first = (F.col("shard_id") == F.col("first_shard_id")) & (F.col("sequence_number") == F.col("first_sequence_number"))
    found.where("raw").drop("raw").join(repeated.hint("merge"), MESSAGE).where(~is_first).write.parquet(f"{out}/surplus")

    return messages.groupBy("producer_id", F.to_date("first_sent").alias("sent_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        *[F.count_if(F.col("outcome") == name).alias(name) for name in ("stored", "rejected", "missing")],
        F.coalesce(F.sum(F.when(F.col("copies") > 1, F.col("copies") - 1)), F.lit(0)).cast("long").alias("surplus"),
    )


def audit_producer_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer and day: messages sent, retried, stored, rejected and missing, and surplus copies."""
    configure(spark)
    out = workspace(spark, "audit_producer_deliveries")
    return audit_deliveries(S.producer_sends(spark, tables_dir), S.stream_records(spark, tables_dir), out)
