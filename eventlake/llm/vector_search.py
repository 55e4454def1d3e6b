"""Exact top-k search by inner product, with score histograms in place of a sort.

All scores are counted in histograms, one for each query.  The bin that holds the k-th best score is
cut into finer bins and counted again, until it is one score wide.  Only candidates that reach their
query's k-th score are then kept and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import workspace

# Queries whose vectors are broadcast together; more are searched block by block.
QUERY_BLOCK = 4_096
BINS = 1_024
# Candidates scored at once; bounds a task's memory to this many times the queries of a block.
SLICE = 512
EXACT = 1 << 53


def usable_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """``vec_id`` and ``vector``: floor(``scale`` times each component) as whole numbers.

    Vectors that are null or hold null or non-finite components are left out, as are rows without
    ``vec_id``.  Rows that repeat a ``vec_id`` count once, with the least vector.
    """
    plain = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(plain, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(plain, lambda x: F.floor(x * scale))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
    return kept.select(F.col("vec_id").cast("long"), whole.alias("vector")).groupBy("vec_id").agg(
        F.min("vector").alias("vector")
    )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whole-number inner products of all rows; exact while they stay below 2**63."""
    bound = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * max(1, left.shape[1])
    if bound < EXACT:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


class QueryBlock:
    """Query vectors of one length with the score range in which each k-th best score lies."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, reach: float, k: int):
        self.ids, self.vectors, self.k, self.bins = ids, vectors, k, BINS
        norms = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        most = np.ceil(norms * reach).astype(np.int64) + 1
        self.low, self.high = -most, most
        self.above = np.zeros(len(ids), dtype=np.int64)

    @property
    def settled(self) -> bool:
        return bool((self.high == self.low).all())

    def width(self) -> np.ndarray:
        return (self.high - self.low) // self.bins + 1

    def scores(self, parts: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Candidate ids, scores (a row for each query) and which pairs count (no query meets itself)."""
        for part in parts:
            fits = [len(v) == self.vectors.shape[1] for v in part["vector"]]
            part = part[fits]
            for at in range(0, len(part), SLICE):
                piece = part.iloc[at : at + SLICE]
                ids = piece["vec_id"].to_numpy()
                found = inner_products(self.vectors, np.stack(piece["vector"].to_numpy()).astype(np.int64))
                yield ids, found, self.ids[:, None] != ids[None, :]

    def histogram(self, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((len(self.ids), self.bins), dtype=np.int64)
        width = self.width()[:, None]
        rows = np.arange(len(self.ids))[:, None] * self.bins
        for _, scores, counted in self.scores(parts):
            counted &= (scores >= self.low[:, None]) & (scores <= self.high[:, None])
            bins = rows + (scores - self.low[:, None]) // width
            counts += np.bincount(bins[counted], minlength=counts.size).reshape(counts.shape)
        # Bins below the k-th best of this task's own scores can't hold the k-th best of all.
        better = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, slot = np.nonzero((counts > 0) & (better + self.above[:, None] < self.k))
        yield pd.DataFrame({"query": query, "slot": slot, "times": counts[query, slot]})

    def narrow(self, counted: pd.DataFrame) -> None:
        """Moves each query's range to the bin that holds its k-th best score."""
        width = self.width()
        counts = np.zeros((len(self.ids), self.bins), dtype=np.int64)
        counts[counted["query"], counted["slot"]] = counted["times"]
        reached = np.cumsum(counts[:, ::-1], axis=1) + self.above[:, None] >= self.k
        # With fewer than k candidates in all, everything counts: the range's lowest score will do.
        slot = np.where(reached.any(axis=1), self.bins - 1 - reached.argmax(axis=1), -1)
        over = np.arange(self.bins)[None, :] > slot[:, None]
        self.above = self.above + np.where(slot >= 0, (counts * over).sum(axis=1), 0)
        low = np.where(slot >= 0, self.low + slot * width, self.low)
        self.high = np.where(slot >= 0, np.minimum(self.high, low + width - 1), self.low)
        self.low = low

    def winners(self, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Candidates that reach the k-th score; of equals no more than k of the smallest ids a slice."""
        for ids, scores, counted in self.scores(parts):
            order = np.argsort(ids, kind="stable")
            scores, counted = scores[:, order], counted[:, order] & (scores[:, order] >= self.low[:, None])
            tied = counted & (scores == self.low[:, None])
            counted &= ~tied | (np.cumsum(tied, axis=1) <= self.k)
            query, candidate = np.nonzero(counted)
            yield pd.DataFrame(
                {"query_id": self.ids[query], "vec_id": ids[order][candidate], "score": scores[query, candidate]}
            )


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` best candidates of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold unique ``vec_id`` and whole-number ``vector``.  Scores are inner products; ties
    go to the smaller ``vec_id``; a query never finds its own id.  Vectors of different length do
    not meet.  Queries are taken in blocks of bounded size, each against all candidates, and each
    block's result is written to the session's shared folder.
    """
    spark = queries.sparkSession
    folder = workspace(spark, "top_k")
    candidates.write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    reach = float(candidates.agg(F.max(F.sqrt(squares))).first()[0] or 0.0)
    blocks = queries.count() // QUERY_BLOCK + 1
    number = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    spark.createDataFrame([], "query_id long, vec_id long, score long").write.parquet(f"{folder}/found")
    for block in range(blocks):
        rows = queries.where(number == block).orderBy("vec_id").collect()
        for length in sorted({len(r["vector"]) for r in rows}):
            same = [r for r in rows if len(r["vector"]) == length]
            vectors = np.array([r["vector"] for r in same], dtype=np.int64).reshape(len(same), length)
            found = _search_block(candidates, QueryBlock(np.array([r["vec_id"] for r in same]), vectors, reach, k))
            found.write.mode("append").parquet(f"{folder}/found")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = spark.read.parquet(f"{folder}/found").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_block(candidates: DataFrame, block: QueryBlock) -> DataFrame:
    context = candidates.sparkSession.sparkContext
    while not block.settled:
        shared = context.broadcast(block)
        counted = candidates.mapInPandas(lambda parts: shared.value.histogram(parts), "query int, slot int, times long")
        block.narrow(counted.groupBy("query", "slot").agg(F.sum("times").alias("times")).toPandas())
    settled = context.broadcast(block)
    return candidates.mapInPandas(lambda parts: settled.value.winners(parts), "query_id long, vec_id long, score long")
