"""Mergeable summaries for cheap, bounded-error statistics.

``log_bucket`` maps a value to a logarithmic bucket whose representative is within a chosen
relative error of every value in it (the idea behind DDSketch). Counting rows per bucket is an
ordinary distributed aggregation with map-side combining; the number of buckets grows with the
logarithm of the value range, not with the data. A p-quantile is then read off the cumulative
bucket counts of each group.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _gamma(relative_error: float) -> float:
    return (1 + relative_error) / (1 - relative_error)


def log_bucket(x: Column, relative_error: float) -> Column:
    """Signed bucket index: 0 for zero, ``+k`` for positive and ``-k`` for negative values.

    Buckets with larger ``k`` hold larger magnitudes; ``k`` starts at 1 for the smallest
    magnitude a double can hold, so indexes of both signs stay apart from zero.
    """
    g = _gamma(relative_error)
    offset = math.ceil(-math.log(5e-324) / math.log(g)) + 2
    k = F.ceil(F.log(F.abs(x)) / F.lit(math.log(g))) + F.lit(offset)
    return F.when(x > 0, k).when(x < 0, -k).otherwise(F.lit(0)).cast("long")


def bucket_value(bucket: Column, relative_error: float) -> Column:
    """Representative value of a bucket, within ``relative_error`` of all its members."""
    g = _gamma(relative_error)
    offset = math.ceil(-math.log(5e-324) / math.log(g)) + 2
    magnitude = F.lit(2.0) * F.pow(F.lit(g), F.abs(bucket) - F.lit(offset)) / F.lit(g + 1)
    return F.when(bucket > 0, magnitude).when(bucket < 0, -magnitude).otherwise(F.lit(0.0))


def quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probabilities: dict[str, float],
    relative_error: float = 0.005,
    also: dict[str, tuple[Column, Callable[[str], Column]]] | None = None,
) -> DataFrame:
    """Per group of ``keys``: ``count`` and, for each name in ``probabilities``, the estimated quantile.

    The exact p-quantile is the least value whose share of values at or below it is at least
    p; the estimate is that value's bucket representative. Null values are ignored. ``also`` names
    further aggregates over the same rows, each with the aggregate that merges its partial results.
    """
    also = also or {}
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, log_bucket(F.col(value), relative_error).alias("_bucket"))
        .agg(F.count(F.lit(1)).alias("_n"), *[part.alias(name) for name, (part, _) in also.items()])
    )
    by_group = Window.partitionBy(*keys)
    running = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    cumulated = counts.withColumn("_cum", F.sum("_n").over(running)).withColumn("_total", F.sum("_n").over(by_group))
    picks = [
        F.min(F.when(F.col("_cum") >= F.lit(p) * F.col("_total"), F.col("_bucket"))).alias(name)
        for name, p in probabilities.items()
    ]
    merged = [merge(name).alias(name) for name, (_, merge) in also.items()]
    summary = cumulated.groupBy(*keys).agg(F.max("_total").alias("count"), *picks, *merged)
    return summary.select(
        *keys, "count", *also, *[bucket_value(F.col(name), relative_error).alias(name) for name in probabilities]
    )
