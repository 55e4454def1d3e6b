"""Vectors compressed to a few bytes: each part of a vector is replaced by its nearest codebook entry.

Codebooks are learned by exact k-means on whole numbers.  The parts assigned to an entry lie in a
ball around it.  Only entries that are near enough to a ball, measured by its radius, can take parts
from it; a ball without such neighbours keeps all its parts.  Within a ball, a part meets the
neighbours of its ring only: those no further from the entry than twice the part's own distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.vector_search import inner_products
from eventlake.session import workspace

# Scaled components beyond this count as this; squared distances then fit 64 bits.
LARGEST = 1 << 24
# Vectors that are assigned at once; bounds the memory of a task.
SLICE = 8_192


@dataclass(frozen=True)
class Codebook:
    """The ``entries`` for one part of the vectors, and for each how far its parts may lie (``radii``)."""

    entries: np.ndarray
    radii: np.ndarray

    def neighbours(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each entry the entries that may take parts from it, nearest first, and their squared distances."""
        apart = squared_distances(self.entries, self.entries)
        near = []
        for entry, row in enumerate(apart):
            # Radii are rounded; the margin keeps every true neighbour.
            found = np.flatnonzero(row <= (2.0 * self.radii[entry]) ** 2 * (1 + 1e-9) + 1.0)
            found = found[np.argsort(row[found], kind="stable")]
            near.append((found, row[found]))
        return near


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * inner_products(left, right) + (right**2).sum(axis=1)[None, :]


def nearest(parts: np.ndarray, entries: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The nearest of the entries ``among`` for each part; of equally near ones the first."""
    among = np.sort(among)
    return among[squared_distances(parts, entries[among]).argmin(axis=1)]


def reassign(parts: np.ndarray, codes: np.ndarray, book: Codebook, neighbours: list) -> np.ndarray:
    """The nearest entry of each part, given its entry before the codebook moved."""
    own = ((parts - book.entries[codes]) ** 2).sum(axis=1)
    codes, order = codes.copy(), np.argsort(codes, kind="stable")
    edges = np.flatnonzero(np.diff(codes[order], prepend=-1, append=-1))
    for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
        rows = order[first:last]
        near, apart = neighbours[codes[rows[0]]]
        if len(near) < 2:
            continue
        # An entry further away than twice the part's own distance can't be nearer to the part.
        reach = np.searchsorted(apart, 4 * own[rows], side="right")
        ring = np.ceil(np.log2(np.maximum(reach, 1))).astype(int)
        for width in np.unique(ring[reach > 1]).tolist():
            inside = rows[(ring == width) & (reach > 1)]
            codes[inside] = nearest(parts[inside], book.entries, near[: 1 << width])
    return codes


def usable_vectors(vectors: DataFrame, scale: float, *carried: str) -> DataFrame:
    """``vec_id``, the ``carried`` columns and ``vector``: floor(``scale`` times each component).

    Vectors that are null, empty or hold null or non-finite components are left out.
    """
    plain = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(plain, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bounded = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x * scale))).cast("int")
    kept = vectors.where(F.size("embedding") > 0).where(finite)
    return kept.select("vec_id", *carried, F.transform(plain, bounded).alias("vector"))


def first_entries(vectors: DataFrame, entries: int, length: int) -> np.ndarray:
    """The vectors with the smallest ids, ``length`` long; of rows that repeat an id the least vector."""
    ids = vectors.where("vec_id IS NOT NULL").select("vec_id").distinct().orderBy("vec_id").limit(entries)
    first = vectors.join(F.broadcast(ids), "vec_id").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = [r["vector"] for r in first.orderBy("vec_id").collect()]
    return np.array(rows, dtype=np.int64).reshape(len(rows), length)


def encode_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, list[np.ndarray]]:
    """The vectors with ``codes`` and ``gaps`` (squared distances), one for each part, and the codebooks.

    ``vectors`` holds ``vec_id`` and whole-number ``vector``; its other columns stay.  Vectors are cut
    into consecutive ``parts``, as equal as can be.  Codebooks start from the vectors with the
    smallest ids and move ``rounds`` times to the floored mean of what they were nearest to; entries
    that nothing was nearest to stay.  All vectors must have one length: those of another length than
    the commonest (of equally common ones the greatest) are left out.  Rows that repeat an id are all
    coded.  Without any id there is no codebook, and no row is returned.

    Each round's codes are written to the shared folder, so a lost executor costs one round at most.
    """
    spark, folder = vectors.sparkSession, workspace(vectors.sparkSession, "vector_codes")
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = lengths["length"] if lengths else 0
    vectors = vectors.where(F.size("vector") == length)
    start = first_entries(vectors, entries, length)
    cuts = np.array_split(np.arange(length), parts)
    books = [Codebook(start[:, cut], np.full(len(start), np.inf)) for cut in cuts]
    empty = F.array().cast("array<int>")
    coded = vectors.where(F.lit(len(start) > 0)).withColumns({"codes": empty, "gaps": F.array().cast("array<long>")})
    for turn in range(rounds + 1):
        _assign(coded, books, cuts).write.parquet(f"{folder}/{turn}")
        coded = spark.read.parquet(f"{folder}/{turn}")
        if turn < rounds:
            books = _moved(coded, books, cuts)
    return coded, [book.entries for book in books]


def _assign(coded: DataFrame, books: list[Codebook], cuts: Sequence[np.ndarray]) -> DataFrame:
    """Gives every part its nearest entry, starting from its entry of the round before, if any."""
    shared = coded.sparkSession.sparkContext.broadcast(books)

    @F.pandas_udf("codes array<int>, gaps array<long>")
    def assign(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        books = shared.value
        neighbours = [book.neighbours() for book in books]
        for vectors, before in batches:
            codes, gaps = [np.empty((0, len(cuts)), dtype=np.int64)], [np.empty((0, len(cuts)), dtype=np.int64)]
            for at in range(0, len(vectors), SLICE):
                rows = np.stack(vectors.iloc[at : at + SLICE].to_numpy()).astype(np.int64)
                known = np.stack(before.iloc[at : at + SLICE].to_numpy()).astype(np.int64)
                found = np.empty((len(rows), len(cuts)), dtype=np.int64)
                apart = np.empty_like(found)
                for part, (cut, book) in enumerate(zip(cuts, books)):
                    if known.shape[1]:
                        found[:, part] = reassign(rows[:, cut], known[:, part], book, neighbours[part])
                    else:
                        found[:, part] = nearest(rows[:, cut], book.entries, np.arange(len(book.entries)))
                    apart[:, part] = ((rows[:, cut] - book.entries[found[:, part]]) ** 2).sum(axis=1)
                codes.append(found)
                gaps.append(apart)
            yield pd.DataFrame({"codes": list(np.concatenate(codes)), "gaps": list(np.concatenate(gaps))})

    others = [c for c in coded.columns if c not in ("codes", "gaps")]
    return coded.select(*others, assign("vector", "codes").alias("new")).select(*others, "new.codes", "new.gaps")


def _moved(coded: DataFrame, books: list[Codebook], cuts: Sequence[np.ndarray]) -> list[Codebook]:
    """The codebooks at the means of their parts; only sums for each entry reach the driver."""
    size, length = len(books[0].entries), int(sum(map(len, cuts)))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, count = np.zeros((size, length), dtype=np.int64), np.zeros((size, len(cuts)), dtype=np.int64)
        farthest = np.zeros((size, len(cuts)), dtype=np.int64)
        for batch in batches:
            if not len(batch):
                continue
            vectors, codes, gaps = (np.stack(batch[c].to_numpy()).astype(np.int64) for c in ("vector", "codes", "gaps"))
            for part, cut in enumerate(cuts):
                np.add.at(sums, (codes[:, part, None], cut[None, :]), vectors[:, cut])
                np.add.at(count[:, part], codes[:, part], 1)
                np.maximum.at(farthest[:, part], codes[:, part], gaps[:, part])
        for part, cut in enumerate(cuts):
            used = np.flatnonzero(count[:, part])
            entry, position = np.repeat(used, len(cut)), np.tile(cut, len(used))
            yield pd.DataFrame(
                {
                    "part": part, "entry": entry, "position": position, "total": sums[entry, position],
                    "times": count[entry, part], "farthest": farthest[entry, part],
                }
            )

    columns = "part int, entry int, position int, total long, times long, farthest long"
    summed = coded.select("vector", "codes", "gaps").mapInPandas(add_up, columns).groupBy("part", "entry", "position")
    total = summed.agg(F.sum("total").alias("total"), F.sum("times").alias("times"), F.max("farthest").alias("farthest")).toPandas()
    moved = []
    for part, (cut, book) in enumerate(zip(cuts, books)):
        rows = total[total["part"] == part]
        entries, farthest = book.entries.copy(), np.zeros(size)
        entries[rows["entry"], rows["position"] - (cut[0] if len(cut) else 0)] = rows["total"] // rows["times"]
        farthest[rows["entry"]] = np.sqrt(rows["farthest"])
        shift = np.sqrt(((entries - book.entries) ** 2).sum(axis=1))
        moved.append(Codebook(entries, farthest + shift))
    return moved


def code_text(codes: Column) -> Column:
    """Two hexadecimal digits for each code."""
    return F.array_join(F.transform(codes, lambda code: F.lower(F.lpad(F.hex(code), 2, "0"))), "")
