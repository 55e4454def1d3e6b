"""Stream enrichment: stamp records with processing time and squared value, archive, republish."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions import dates as D
from eventlake.functions import json as J
from eventlake.functions import text as X
from eventlake.operators import enrichment as E
from eventlake.operators import publishing as P
from eventlake.session import RunContext


def enrich_records(records: DataFrame, run: RunContext) -> DataFrame:
    """Distinct records holding one JSON object, enriched; others get ``data`` ``NULL``.

    Adds ``out_key`` (the partition key or ``default``), ``data`` (JSON text), ``processed_at``
    and ``value_squared``.
    """
    processed_at = F.expr(D.iso_text(f"TIMESTAMP {J.lit(run.clock_text)}"))
    parsed = J.with_parsed(records.withColumn("_text", X.utf8_text(F.col("data"))), "_text", "_event")
    staged = E.with_enriched(parsed.withColumn("_record", E.as_map(F.col("_event"))), "_record", processed_at)
    return staged.select(
        "shard_id",
        "sequence_number",
        "arrival_ts",
        P.key_or_default(F.col("partition_key")).alias("out_key"),
        F.to_json(F.col("_record")).alias("data"),
        F.expr(J.as_text("try_element_at(_record, 'processed_at')")).alias("processed_at"),
        F.expr(J.as_type("try_element_at(_record, 'value_squared')", "double")).alias("value_squared"),
    )


def archive_path(root: str, run: RunContext) -> str:
    """Archive folder of a run: ``processed/yyyy/MM/dd`` of the run clock, one sub-folder per run time."""
    return f"{root}/processed/{run.clock:%Y/%m/%d}/data_{run.clock:%H%M%S%f}"
