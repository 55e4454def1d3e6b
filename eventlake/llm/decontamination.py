"""Benchmark passages in documents, found by counting shared q-grams along diagonals.

If a document holds a passage of n characters with at most k edits, then at least n - q + 1 - k q of
the passage's q-grams stand in the document, all within k of one diagonal (position in the document
minus position in the passage).  Hits are therefore counted in overlapping bands of diagonals; bands
with enough of them are verified by an alignment confined to the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Q = 8
FOUND = ("item_id", "start", "end", "edits")
# Edits allowed for each character of a passage.
EDIT_RATE = 0.08
# Characters of passages that are sought in one go; more are sought in several.
MOST_CHARACTERS = 4_000_000
# Which code points are letters or digits; the few beyond the table count as letters.
IN_WORD = np.array([chr(point).isalnum() for point in range(0x3000)] + [True])
SIFT_BITS = 22
# Places where text and passages share a q-gram that are looked at together, about.
HITS = 1 << 20
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def normalised(text: str | None) -> np.ndarray:
    """Code points of the lower-cased text, with one space for whatever stands between words."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    in_word = IN_WORD[np.minimum(points, len(IN_WORD) - 1)]
    kept = in_word.copy()
    kept[1:] |= in_word[:-1]  # the first character after a word becomes the space
    plain = np.where(in_word, points, 32)[kept]
    return plain[: len(plain) - 1] if len(plain) and plain[-1] == 32 else plain


def q_grams(characters: np.ndarray) -> np.ndarray:
    """Each run of eight characters as one number (of the low byte of each)."""
    if len(characters) < Q:
        return np.empty(0, dtype=np.uint64)
    pairs = characters.astype(np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        pairs = pairs[:-width] | (pairs[width:] << np.uint64(8 * width))
    return pairs


def edit_budget(length: int) -> int:
    """Edits allowed in a passage; always few enough for the q-gram count to be above zero."""
    return min(int(length * EDIT_RATE), (length - Q) // Q)


class PassageIndex:
    """The q-grams of all passages, sorted, with a small table that sifts out most other q-grams."""

    def __init__(self, passages: list[tuple[int, str]]):
        self.ids = [item_id for item_id, _ in passages]
        self.texts = [normalised(text) for _, text in passages]
        grams = [q_grams(text) for text in self.texts]
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        offset = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.empty(0, dtype=int)
        every = np.concatenate(grams) if grams else np.empty(0, dtype=np.uint64)
        order = np.argsort(every, kind="stable")
        self.owner, self.offset = owner[order], offset[order]
        self.grams, self.first, self.uses = np.unique(every[order], return_index=True, return_counts=True)
        self.sift = np.zeros(1 << SIFT_BITS, dtype=bool)
        self.sift[self._slots(every)] = True
        lengths = np.array([len(text) for text in self.texts], dtype=int)
        self.budget = np.array([max(0, edit_budget(n)) for n in lengths], dtype=int)
        self.reach = lengths.max(initial=0) + 1
        self.needed = np.maximum(1, lengths - Q + 1 - Q * self.budget)

    @staticmethod
    def _slots(grams: np.ndarray) -> np.ndarray:
        return (grams * SPREAD) >> np.uint64(64 - SIFT_BITS)

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """``(item_id, start, end, edits)`` of each passage in the text, once at its best place."""
        characters = normalised(text)
        grams = q_grams(characters)
        at = np.flatnonzero(self.sift[self._slots(grams)])
        gram = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        known = self.grams[gram] == grams[at]
        at, gram = at[known], gram[known]
        if len(at) < self.needed.min(initial=1 << 30):
            return []
        bands = {band for first, last in self._stretches(at, self.uses[gram]) for band in self._near(at[first:last], gram[first:last])}
        found: dict[int, tuple[int, int, int]] = {}
        for item, low, high in sorted(bands):
            place = aligned(self.texts[item], characters, low, high, int(self.budget[item]))
            if place and (item not in found or place[2] < found[item][2]):
                found[item] = place
        return [(self.ids[item], *place) for item, place in sorted(found.items())]

    def _stretches(self, at: np.ndarray, uses: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of the text's known q-grams that overlap so far that any passage lies within one.

        A text may repeat a sentence that thousands of passages hold, so a stretch ends after about
        ``HITS`` hits, but never before it is twice as long as the overlap.
        """
        overlap = int(self.reach) + 4 * int(self.budget.max(initial=0)) + 2
        ends, first = np.cumsum(uses), 0
        while True:
            full = int(np.searchsorted(ends, ends[first] + HITS))
            last = max(full, int(np.searchsorted(at, at[first] + 2 * overlap)))
            yield first, last
            if last >= len(at):
                return
            first = int(np.searchsorted(at, at[last] - overlap))

    def _near(self, at: np.ndarray, gram: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Bands with enough hits among the given q-grams of the text."""
        uses = self.uses[gram]
        row = np.repeat(self.first[gram] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
        owner, offset = self.owner[row], self.offset[row]
        return self._bands(owner, offset, np.repeat(at, uses) - offset)

    def _bands(self, owner: np.ndarray, offset: np.ndarray, diagonal: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Bands with enough hits: passage, lowest and highest diagonal.

        A band covers two steps of 2k + 1 diagonals, the next one starts a step later; so any
        2k + 1 neighbouring diagonals lie in one band.
        """
        # Each passage has its own range of band numbers, wide enough for every diagonal of this text.
        stride = int(diagonal.max() - min(0, diagonal.min())) + 2 + int(self.reach)
        band = diagonal // (2 * self.budget[owner] + 1) + self.reach + owner * stride
        keys, hits = np.unique(band, return_counts=True)
        follows = np.append(keys[1:] == keys[:-1] + 1, False)
        hits = hits + np.where(follows, np.append(hits[1:], 0), 0)
        keys = keys[hits >= self.needed[keys // stride]]
        if not len(keys):
            return
        # Repeated text hits one q-gram of the passage many times; that counts once.
        counted = []
        for step in (0, 1):
            slot = np.minimum(np.searchsorted(keys, band - step), len(keys) - 1)
            inside = keys[slot] == band - step
            counted.append(slot[inside] * self.reach + offset[inside])
        distinct = np.bincount(np.unique(np.concatenate(counted)) // self.reach, minlength=len(keys))
        for key in keys[distinct >= self.needed[keys // stride]].tolist():
            item = key // stride
            width, number = 2 * int(self.budget[item]) + 1, key - item * stride - int(self.reach)
            yield item, number * width, (number + 2) * width - 1


def aligned(passage: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """Best place of the passage in the text as ``(start, end, edits)``, if within the budget.

    Works through the passage character by character and keeps the edits for each diagonal from
    ``low`` to ``high``; the passage may begin and end anywhere in the text.
    """
    diagonals = np.arange(low, high + 1)
    for start in diagonals[(diagonals >= 0) & (diagonals <= len(text) - len(passage))].tolist():
        if text[start] == passage[0] and np.array_equal(text[start : start + len(passage)], passage):
            return start, start + len(passage), 0
    far = budget + len(passage) + len(diagonals)
    edits = np.where((diagonals >= 0) & (diagonals <= len(text)), 0, far)
    starts = diagonals.copy()
    padded = np.zeros(len(diagonals) + len(passage), dtype=np.int64) - 1
    inside = np.arange(max(0, low), min(len(text), high + len(passage)))
    padded[inside - low] = text[inside]
    steps = np.arange(len(diagonals))
    for row, letter in enumerate(passage.tolist()):
        replaced = edits + (padded[row : row + len(diagonals)] != letter)
        missing = np.append(edits[1:] + 1, far)  # the text lacks this letter
        begun = np.where(replaced <= missing, starts, np.append(starts[1:], 0))
        cost = np.minimum(replaced, missing) - steps
        best = np.minimum.accumulate(cost)  # letters that only the text has
        source = np.maximum.accumulate(np.where(cost == best, steps, 0))
        edits, starts = best + steps, begun[source]
        ends = diagonals + row + 1
        edits = np.where((ends >= 0) & (ends <= len(text)), edits, far)
        if edits.min() > budget:
            return None
    at = int(edits.argmin())
    return int(starts[at]), int(diagonals[at] + len(passage)), int(edits[at])


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages found in documents: ``doc_id``, ``item_id``, ``start``, ``end``, ``edits``.

    ``benchmark`` holds ``item_id`` and ``text``.  Positions count characters of the normalised text
    (lower case, one space between words).  A passage may differ in ``EDIT_RATE`` of its characters.
    Passages with fewer than eight characters are too short to be evidence and are not sought; nor
    are null texts.  Repeated rows of either table give repeated results.
    """
    found = [
        documents.select("doc_id", passages_in(F.col("text"), part, documents).alias("found"))
        for part in passage_parts(benchmark)
    ]
    return reduce(DataFrame.unionAll, found).select("doc_id", F.inline("found"))


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for part in passage_parts(benchmark):
        documents = documents.where(F.size(passages_in(F.col("text"), part, documents)) == 0)
    return documents


def passage_parts(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """All passages, in parts small enough to broadcast; one part at least."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    parts = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // MOST_CHARACTERS + 1
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    for part in range(parts):
        chosen = [(r["item_id"], r["text"]) for r in items.where(number == part).collect()]
        yield [(item_id, text) for item_id, text in chosen if len(normalised(text)) >= Q]


def passages_in(text: Column, passages: list[tuple[int, str]], documents: DataFrame) -> Column:
    """An array of the passages found in each whole text."""
    shared = documents.sparkSession.sparkContext.broadcast(passages)

    @F.pandas_udf("array<struct<item_id long, start int, end int, edits int>>")
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = PassageIndex(shared.value)
        for texts in parts:
            yield pd.Series([[dict(zip(FOUND, hit)) for hit in index.find(t)] for t in texts], dtype=object)

    return find(text)
