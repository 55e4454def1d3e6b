"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spanning_links(links: np.ndarray) -> np.ndarray:
    """As few of the given links (n rows of two nodes) as connect the same nodes."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := parent.get(node, node)) != node:
            parent[node] = node = parent.get(up, up)
        return node

    kept = []
    for row, (a, b) in enumerate(links.tolist()):
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
            kept.append(row)
    return links[kept]


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: each node links its larger neighbours to its least
    neighbour, then its smaller ones.  That takes a number of rounds about the logarithm of the
    longest path.  Each round's links are written to ``folder``, which all machines share, so a lost
    executor costs no more than the round at hand.
    """
    spark = links.sparkSession
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    before, turn = None, 0
    while True:
        ordered.write.parquet(f"{folder}/{turn}")
        ordered = spark.read.parquet(f"{folder}/{turn}")
        state = ordered.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return ordered.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                ordered.select("b", "b").distinct()
            )
        before, turn = state, turn + 1
        ordered = _smaller_to_least(_larger_to_least(ordered))


def _larger_to_least(links: DataFrame) -> DataFrame:
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionAll(least.select("a", F.col("least").alias("b"))).distinct()
