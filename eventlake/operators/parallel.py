"""Parallelism for CPU-heavy per-row work (JSON parsing, flattening)."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Input of one partition, about; parsed events take several times their bytes in memory.
PART_BYTES = 128 << 20
# Estimates beyond this mean that the size is not known.
UNKNOWN = 1 << 60


def spread(df: DataFrame) -> DataFrame:
    """The rows in at least as many partitions as the session has cores.

    A large input is read in more partitions than that and is left as it is, so its payloads are
    parsed where they are read. Only a small one, such as a single file, is dealt out.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition on ``keys``, for a de-duplication on the same keys that adds no shuffle.

    Parsing an event costs far more than moving it, and adaptive execution would merge small
    partitions by bytes and leave a parse-heavy stage on a few cores; an explicit partition count is
    not merged. It grows with the input, from the configured number of shuffle partitions on.
    """
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return df.repartition(max(configured, size // PART_BYTES if size < UNKNOWN else 0), *keys)
