"""Shards that all hold the same mixture of sources and the same number of rows.

Rows are ranked in a seeded random order within their source.  Sorting all rows by rank divided by
the source's size interleaves the sources evenly, so every stretch of that order has the mixture of
the whole; the shards are equal stretches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.mixing import source_key
from eventlake.llm.prefix_sums import bucket_count, hashed_unit, with_running_total

LAW = "rows"
ROW_BYTES = 16
SEED = 6


def stored_size(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) and what a row costs besides."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def assign_shards(documents: DataFrame, shards: int, content: str = "text") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to each row.

    The result holds the row in ``document``.  Shards differ by one row at most.  A null source is a
    source of its own; rows that repeat a ``doc_id`` or have none are spread by the column
    ``content``, and rows equal in both are interchangeable.
    """
    buckets = bucket_count(total := documents.count())
    rows = documents.select(
        F.struct("*").alias("document"),
        F.col("doc_id"),
        source_key(F.col("source")).alias("source_key"),
        F.lit(1).cast("long").alias("one"),
        F.xxhash64(content).alias("content_hash"),
        hashed_unit(SEED, F.col("doc_id"), F.xxhash64(content)).alias("unit"),
    )
    ranked = with_running_total(rows, ["source_key"], "unit", ["doc_id", "content_hash"], "one", buckets)
    # Not the middle of the row's stretch: sources of one document each would all share that place.
    share = (F.col("before") + F.col("unit")) / F.col("group_total")
    ties = ["source_key", "doc_id", "content_hash"]
    mixed = ranked.select("document", *ties, "one", share.alias("share"), F.lit(0).alias("all"))
    placed = with_running_total(mixed, ["all"], "share", ties, "one", buckets)
    shard = F.floor(F.col("before") * shards / total)
    start = F.ceil(shard * total / shards)
    return placed.select("document", shard.cast("int").alias("shard"), (F.col("before") - start).alias("slot"))
