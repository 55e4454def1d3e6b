"""Running totals over very large ordered groups.

A window over a whole group would sort that group in one task.  Here the order key is a number in
[0, 1), spread evenly, so a group is cut into buckets of that number; only the bucket totals are
summed in one place, and each bucket is sorted on its own.  With about the square root of the row
count as number of buckets, both steps stay small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucket_count(rows: int) -> int:
    """Buckets for ``rows`` rows: as many buckets as rows in each, 64 at least."""
    return max(64, math.isqrt(max(0, rows)))


def hashed_unit(seed: int, *columns: Column) -> Column:
    """A reproducible pseudo-random number in [0, 1) for each distinct value of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def with_running_total(
    rows: DataFrame, group: list[str], unit: str, ties: list[str], value: str, buckets: int
) -> DataFrame:
    """Add ``before`` (sum of ``value`` over earlier rows of the group) and ``group_total``.

    Rows of a group are ordered by ``unit`` (in [0, 1)), then by ``ties``; group columns must not
    be null.  Rows that agree in all of these are interchangeable.
    """
    cut = rows.withColumn("bucket", F.least(F.floor(F.col(unit) * buckets), F.lit(buckets - 1)).cast("int"))
    keys = [*group, "bucket"]
    totals = cut.groupBy(*keys).agg(F.sum(value).alias("bucket_sum"))
    over_group = Window.partitionBy(*group)
    starts = totals.select(
        *keys,
        (F.sum("bucket_sum").over(over_group.orderBy("bucket")) - F.col("bucket_sum")).alias("bucket_start"),
        F.sum("bucket_sum").over(over_group).alias("group_total"),
    )
    inside = Window.partitionBy(*keys).orderBy(unit, *ties).rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("bucket_start") + F.sum(value).over(inside) - F.col(value)
    return cut.join(starts, keys).withColumn("before", before).drop("bucket", "bucket_start")
