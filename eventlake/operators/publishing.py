"""Publishing records to a keyed output stream.

A record goes out under its partition key. Records the stream cannot take are set aside with
a reason: an empty key (``empty_key``), or a record whose serialised size plus key length
exceeds the stream's record limit (``too_large``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest record the output stream takes: serialised data plus partition key, in bytes.
MAX_RECORD_BYTES = 1_048_576
DEFAULT_KEY = "default"


def key_or_default(key: Column) -> Column:
    return F.coalesce(key, F.lit(DEFAULT_KEY))


def with_rejects(df: DataFrame, key: str = "partition_key", data: str = "data", limit: int = MAX_RECORD_BYTES) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of ``data``), ``reject`` and ``accepted``."""
    size = F.octet_length(F.col(data)).cast("long")
    reject = F.when(F.col(key) == "", "empty_key").when(
        F.col("size") + F.octet_length(F.col(key)) > limit, "too_large"
    )
    return df.withColumn("size", size).withColumn("reject", reject).withColumn("accepted", F.col("reject").isNull())


def write_stream_output(accepted: DataFrame, path: str, key: str = "partition_key", data: str = "data") -> None:
    """Write accepted records as the output stream's (key, data) rows."""
    accepted.select(F.col(key).alias("partition_key"), F.col(data).alias("data")).write.mode("overwrite").parquet(path)


def write_rejects(rejected: DataFrame, path: str) -> None:
    rejected.write.mode("overwrite").parquet(path)
