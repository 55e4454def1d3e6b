"""Long passages that occur more than once, found by ordering the suffixes of many texts together.

Texts are compared as bytes.  Every stretch of ``LENGTH`` bytes holds an anchor: its run of 32 bytes
with the least hash.  Equal stretches have equal anchors, so only text around anchors that occur
twice is compared.  Such pieces are laid below each other with their anchors aligned, and their
suffixes are ordered column by column from the right: each round puts one more byte before every
piece's suffix, and updates the order and the common prefixes of neighbours.  A stretch is repeated
if a neighbour agrees with it to its end.

Whole texts can't be ordered that way: there would be a round for each byte of the longest text,
each over all that was inserted before.  Pieces keep the rounds to ``WIDTH``, whatever the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import workspace

LENGTH = 400
GRAM = 32
# Bytes of a stretch that may stand before its anchor; a piece holds every stretch around its anchor.
BEFORE = LENGTH - GRAM
WIDTH = BEFORE + LENGTH
# Fills a piece beyond either end of its text; no UTF-8 text holds this byte.
OUTSIDE = b"\xff"
# Pieces with one anchor that are ordered together at most; larger groups are divided by more of their text.
CROWD = 30_000
# Pieces of small groups that are ordered in one go.
TOGETHER = 8_192
KEY = ["key_a", "key_b"]
PLACE = "key_a long, key_b long, at int, size int"
SPAN = "key_a long, key_b long, start int, end int"


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all stretches in the text."""
    if len(text) < LENGTH:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    grams = np.frombuffer(text, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    width, factor = 1, 0x9E3779B97F4A7C15
    while width < GRAM:
        grams = grams[:-width] * np.uint64(factor) + grams[width:]
        width, factor = width * 2, factor * factor % (1 << 64)
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(29)
    # The position in the low half settles ties: of equal hashes the first one in the stretch counts.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, wanted = 1, BEFORE + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    least = least[np.append(True, least[1:] != least[:-1])] & np.uint64(0xFFFFFFFF)
    at = np.unique(least).astype(np.int64)
    return at, grams[at]


def piece_at(padded: bytes, at: int) -> bytes:
    """The text around an anchor; ``padded`` has ``WIDTH`` bytes more on either side."""
    return padded[at + WIDTH - BEFORE : at + WIDTH + LENGTH]


def padded(text: bytes) -> bytes:
    return OUTSIDE * WIDTH + text + OUTSIDE * WIDTH


def repeated_starts(pieces: np.ndarray) -> np.ndarray:
    """For each piece (row) and start (column), whether another piece has the same stretch there.

    ``order`` sorts the pieces by what stands from the current column on; ``ends`` says up to which
    column each one agrees with the one before it.
    """
    columns = np.ascontiguousarray(pieces.T)
    order = np.arange(len(pieces))
    ends = np.full(len(pieces), WIDTH)
    ends[:1] = 0
    found = np.zeros((BEFORE + 1, len(pieces)), dtype=bool)
    for column in range(WIDTH - 1, -1, -1):
        added = columns[column][order]
        moved = np.argsort(added, kind="stable")
        added, order = added[moved], order[moved]
        # Pieces that got the same byte agree as far as all that stood between them did.
        between = np.stack([moved[:-1] + 1, moved[1:] + 1], axis=1).ravel()
        agreed = np.minimum.reduceat(np.append(ends, 0), between)[::2] if len(between) else ends[1:]
        ends = np.append(0, np.where(added[1:] == added[:-1], agreed, column))
        if column <= BEFORE:
            far = ends >= column + LENGTH
            found[column, order] = far | np.append(far[1:], False)
    return found.T


def repeated_spans(documents: DataFrame, text: str = "text") -> DataFrame:
    """Byte ranges of each text that stretches occurring elsewhere cover: ``key_a``, ``key_b``, ``start``, ``end``.

    ``documents`` holds the text and the two keys of ``with_keys``.  Ranges may overlap.
    """
    spark = documents.sparkSession
    folder = workspace(spark, "repeats")
    texts = documents.select(*KEY, F.col(text).cast("binary").alias("text")).where(F.octet_length("text") >= LENGTH)

    def list_anchors(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [anchors(whole) for whole in part["text"]]
            rows = np.repeat(np.arange(len(part)), [len(at) for at, _ in found])
            around = [
                xxhash.xxh3_64_intdigest(piece_at(wide, p))
                for wide, (at, _) in zip(map(padded, part["text"]), found)
                for p in at.tolist()
            ]
            yield pd.DataFrame(
                {
                    "key_a": part["key_a"].to_numpy()[rows],
                    "key_b": part["key_b"].to_numpy()[rows],
                    "at": np.concatenate([at for at, _ in found]) if found else [],
                    "size": part["text"].map(len).to_numpy()[rows],
                    "gram": np.concatenate([grams for _, grams in found]).view(np.int64) if found else [],
                    "around": np.array(around, dtype=np.uint64).view(np.int64),
                }
            )

    listed = texts.mapInPandas(list_anchors, f"{PLACE}, gram long, around long")
    listed.write.parquet(f"{folder}/anchors")
    listed = spark.read.parquet(f"{folder}/anchors")
    pieces = listed.groupBy("gram", "around").agg(F.count("*").alias("times"), F.min(F.struct(*KEY, "at")).alias("place"))
    pieces.write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    # Where all the text around an anchor occurs twice, there is nothing left to compare.
    twice = listed.join(pieces.where("times > 1").select("gram", "around"), ["gram", "around"], "left_semi")
    whole = twice.select(*KEY, *_covered(F.lit(0), F.lit(BEFORE)))

    varied = pieces.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").select("gram")
    sought = pieces.join(varied, "gram", "left_semi").select("place.*", "gram", (F.col("times") == 1).alias("open"))
    wanted = sought.groupBy(*KEY).agg(F.collect_list(F.struct("at", "gram", "open")).alias("places"))
    cut = wanted.join(texts, KEY).select(*KEY, "text", "places").mapInPandas(
        _cut_pieces, f"{PLACE}, key long, open boolean, piece binary"
    )
    cut.write.parquet(f"{folder}/cut")
    return whole.unionAll(_compare(spark.read.parquet(f"{folder}/cut"), f"{folder}/crowds"))


def _cut_pieces(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns, rows = ["key_a", "key_b", "at", "size", "key", "open", "piece"], []
    for part in parts:
        for key_a, key_b, text, places in part.itertuples(index=False):
            wide = padded(text)
            for place in places:
                at, gram, is_open = place["at"], place["gram"], place["open"]
                rows.append((key_a, key_b, at, len(text), gram, is_open, piece_at(wide, at)))
                if len(rows) == 10_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
    yield pd.DataFrame(rows, columns=columns)


def _covered(low: Column, high: Column) -> tuple[Column, Column]:
    """The range of the text that a piece's stretches starting from ``low`` to ``high`` cover."""
    first = F.col("at") - BEFORE
    return F.greatest(F.lit(0), first + low).alias("start"), F.least("size", first + high + LENGTH).alias("end")


def _compare(pieces: DataFrame, folder: str) -> DataFrame:
    """Ranges covered by repeated stretches, for all pieces that are ``open``.

    Pieces meet those with the same ``key``.  Where more than ``CROWD`` do, the starts in question
    are halved, and each half's pieces are told apart by all the text that its stretches share.  Of
    pieces that are alike in all the text of a half, one goes on: the others' stretches are settled.
    """
    spark, turn = pieces.sparkSession, 0
    found = []
    left = pieces.withColumns({"low": F.lit(0), "high": F.lit(BEFORE)})
    while True:
        turn += 1
        left.groupBy("key").count().where("count > 1").write.parquet(f"{folder}/{turn}/sizes")
        sizes = spark.read.parquet(f"{folder}/{turn}/sizes")
        small = sizes.where(F.col("count") <= CROWD).select("key")
        found.append(_ordered(left.join(small, "key", "left_semi")))
        crowds = sizes.where(F.col("count") > CROWD).select("key")
        if crowds.isEmpty():
            return reduce(DataFrame.unionAll, found)
        # One key for tens of thousands of pieces: few enough to broadcast.
        _halved(left.join(F.broadcast(crowds), "key", "left_semi")).write.parquet(f"{folder}/{turn}/halves")
        halves = spark.read.parquet(f"{folder}/{turn}/halves")
        name = ["key", "whole"]
        alike = halves.groupBy(*name).agg(F.count("*").alias("times"), F.min(F.struct(*KEY, "at")).alias("place"))
        settled = halves.where("open").join(alike.where("times > 1").select(*name), name, "left_semi")
        found.append(settled.select(*KEY, *_covered(F.col("low"), F.col("high"))))
        left = halves.join(alike.select(*name, "times", "place.*"), [*KEY, "at", *name])
        left = left.withColumn("open", F.expr("open AND times = 1")).drop("whole", "times")


def _halved(pieces: DataFrame) -> DataFrame:
    """Both halves of the starts of each piece; ``key`` names what a half's stretches share, ``whole`` all they cover."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(
        F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high").alias("high"))
    )
    kept = [*KEY, "at", "size", "open", "piece"]
    divided = pieces.select(*kept, F.explode(halves).alias("half")).select(*kept, "half.*")
    shared = F.expr(f"substring(piece, high + 1, {LENGTH} - high + low)")
    whole = F.expr(f"substring(piece, low + 1, {LENGTH} + high - low)")
    inside = divided.where(F.col("low") <= F.col("high")).where(~F.contains(shared, F.lit(OUTSIDE)))
    return inside.withColumns({"key": F.xxhash64(shared, "low"), "whole": F.xxhash64("low", whole)})


def _ordered(pieces: DataFrame) -> DataFrame:
    """Repeated ranges of groups that are small enough to be ordered in one task's memory."""

    def order(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _whole_groups(parts):
            rows = np.frombuffer(b"".join(part["piece"]), dtype=np.uint8).reshape(-1, WIDTH)
            low, high = (part[c].to_numpy()[:, None] for c in ("low", "high"))
            # Two halves of one piece may meet here; blanking what each doesn't cover keeps them apart.
            columns = np.arange(WIDTH)
            found = repeated_starts(np.where((columns >= low) & (columns < high + LENGTH), rows, np.uint8(OUTSIDE[0])))
            columns = columns[: BEFORE + 1]
            found &= (columns >= low) & (columns <= high)
            # A stretch that reaches beyond its text is none, though another may look alike.
            starts = part["at"].to_numpy()[:, None] - BEFORE + columns
            found &= (starts >= 0) & (starts + LENGTH <= part["size"].to_numpy()[:, None])
            found &= part["open"].to_numpy()[:, None]
            steps = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, first), (_, last) = np.nonzero(steps == 1), np.nonzero(steps == -1)
            at = part["at"].to_numpy()[row] - BEFORE
            yield pd.DataFrame(
                {
                    "key_a": part["key_a"].to_numpy()[row], "key_b": part["key_b"].to_numpy()[row],
                    "start": at + first, "end": at + last - 1 + LENGTH,
                }
            )

    return pieces.repartition("key").sortWithinPartitions("key").mapInPandas(order, SPAN)


def _whole_groups(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroups rows sorted by ``key`` so that no key is spread over two tables."""
    waiting = None
    for part in parts:
        waiting = part if waiting is None else pd.concat([waiting, part], ignore_index=True)
        done = int(np.searchsorted(waiting["key"].to_numpy(), waiting["key"].iloc[-1]))
        if done >= TOGETHER:
            yield waiting.iloc[:done]
            waiting = waiting.iloc[done:]
    if waiting is not None and len(waiting):
        yield waiting


def with_keys(documents: DataFrame, text: str = "text") -> DataFrame:
    """Adds two hashes that together name a document by its id and text."""
    return documents.withColumns(
        {"key_a": F.xxhash64(F.lit(1), text, "doc_id"), "key_b": F.xxhash64(F.lit(2), text, "doc_id")}
    )


def kept_text(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the given ranges, and the number of separate ranges removed."""
    kept, at, runs = [], 0, 0
    end = -1
    for start, stop in sorted(spans):
        if start > end:
            runs += 1
        if start > at:
            kept.append(text[at:start])
        at = end = max(end, stop)
    kept.append(text[max(at, 0) :])
    return b"".join(kept), runs


def without_repeats(documents: DataFrame, text: str = "text") -> DataFrame:
    """What is left of each text without the stretches of ``LENGTH`` bytes that also start elsewhere.

    Returns ``doc_id``, ``n_bytes``, ``kept`` (the remaining bytes) and ``n_spans`` (separate ranges
    removed).  All occurrences go, the first one too, and also those within one document.  A null
    text counts as empty.  Rows that repeat a document are documents of their own, so their long
    texts go.  What is left may begin or end inside a character.
    """
    keyed = with_keys(documents.select("doc_id", F.col(text).alias("text")))
    spans = repeated_spans(keyed).groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = keyed.withColumn("text", F.coalesce("text", F.lit("")).cast("binary")).join(spans, KEY, "left")

    @F.pandas_udf("kept binary, n_spans long")
    def remove(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ranges in parts:
            rows = [
                (t, 0) if r is None else kept_text(t, [(s["start"], s["end"]) for s in r]) for t, r in zip(texts, ranges)
            ]
            yield pd.DataFrame(rows, columns=["kept", "n_spans"])

    left = joined.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), remove("text", "spans").alias("left"))
    return left.select("doc_id", "n_bytes", "left.kept", "left.n_spans")
