"""Top-n rows per group without sorting a whole group in one task.

Rows are first ranked inside ``(group, salt)`` buckets, keeping ``n`` per bucket; the global
top ``n`` of a group is always among those survivors, so the second ranking per group sees
at most ``n * salts`` rows, however large or skewed the group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 64


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int, salt_of: Column, salts: int = SALTS
) -> DataFrame:
    """Rows ranked 1..n within each ``group`` by ``order``; adds ``rank`` (INT).

    ``order`` must be a total order within a group (end it with a unique column) and
    ``salt_of`` any expression spreading a group's rows, such as a hash of a unique column.
    """
    salted = df.withColumn("_salt", F.pmod(salt_of, F.lit(salts)))
    local = salted.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
    survivors = local.where(F.col("_r") <= n)
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") <= n).drop("_salt", "_r")
