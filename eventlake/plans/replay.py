"""Replay of dead-lettered stream records with the payloads that producers corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import routing as R
from eventlake.plans.common import routed_stream_records
from eventlake.session import workspace
from eventlake.sinks import lake as L
from eventlake.sinks.loads import committed_parts, new_input, run_load
from eventlake.sources import tables as S

RECORD = ["shard_id", "sequence_number"]


def route_corrected(letters: DataFrame, fixes: DataFrame) -> DataFrame:
    """Dead letters routed again, each with its latest correction if it has one.

    ``first_route`` and ``first_reason`` keep the routing before; ``corrected`` marks corrections.
    """
    latest = fixes.groupBy(*RECORD).agg(F.max(F.struct("fixed_at", "fix_id", "data")).alias("fix"))
    fixed = letters.join(latest, RECORD, "left").select(
        *RECORD,
        F.coalesce("fix.data", "data").alias("data"),
        F.col("fix").isNotNull().alias("corrected"),
        F.col("route").alias("first_route"),
        F.col("reason").alias("first_reason"),
    )
    return R.route_stream_records(fixed)


def replay_dead_letters(letters: DataFrame, fixes: DataFrame, lake: str, load_id: str) -> DataFrame:
    """Move the dead letters of a load that now pass to the raw zone; the counts per original route.

    Letters that still fail stay, with their present route and reason. Letters that passed in an
    earlier replay are no longer dead letters, so a repeated replay adds nothing; nor does one that
    stopped halfway, whatever corrections have come since.
    """
    spark, kind = letters.sparkSession, f"replay_of_{load_id}"
    again = L.cached(route_corrected(new_input(letters, RECORD, lake, kind), fixes))
    passed, failed = again.where("route = 'raw'"), again.where("route != 'raw'")

    def write(replay_id: str) -> None:
        L.write_concurrently(
            lambda: replay_counts(again).write.parquet(f"{lake}/replays/{L.LOAD}={replay_id}"),
            lambda: L.write_raw_zone(passed, f"{lake}/raw", F.lit(replay_id)),
            lambda: L.write_dead_letters(failed, f"{lake}/dead_letters", F.lit(replay_id)),
        )

    earlier = [load_id, *committed_parts(spark, lake, kind)]
    try:
        replay_id = run_load(passed, RECORD, lake, kind, write, replaced=[f"dead_letters:{part}" for part in earlier])
    finally:
        again.unpersist()
    return spark.read.parquet(f"{lake}/replays/{L.LOAD}={replay_id}")


def replay_counts(again: DataFrame) -> DataFrame:
    """Per original route and reason: dead letters, corrected ones, and how they are routed now."""
    return again.groupBy(F.col("first_route").alias("route"), F.col("first_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("dead_letters"),
        F.count_if("corrected").alias("corrected"),
        F.count_if(F.col("route") == "raw").alias("passed"),
        F.count_if(F.col("route") == "invalid").alias("still_invalid"),
        F.count_if(F.col("route") == "error").alias("still_error"),
    )


def dead_letter_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route the stream into raw zone and dead letters, then replay these with all corrections."""
    lake = workspace(spark, "dead_letter_replay")
    routed = L.cached(routed_stream_records(spark, tables_dir))
    try:

        def write(load_id: str) -> None:
            L.write_concurrently(
                lambda: L.write_raw_zone(routed.where("route = 'raw'"), f"{lake}/raw", F.lit(load_id)),
                lambda: L.write_dead_letters(routed, f"{lake}/dead_letters", F.lit(load_id)),
            )

        load_id = run_load(routed, RECORD, lake, "stream_records", write)
        return replay_dead_letters(routed.where("route != 'raw'"), S.payload_fixes(spark, tables_dir), lake, load_id)
    finally:
        routed.unpersist()
