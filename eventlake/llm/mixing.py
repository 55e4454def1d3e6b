"""Mixing sources to target weights along a curriculum.

Each source has a weight that moves linearly over the training run.  The integral of the weights
says how many words each source gives in all; the running integral says how many it has given at
any time.  Inverting it turns a document's place within its source into a place in the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.prefix_sums import bucket_count, hashed_unit, with_running_total

WORD = r"[^\x20\x09-\x0D]+"
SEED = 5


def word_count(text: Column) -> Column:
    """Words between ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """The source as a key that is never null: null differs from every text."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Add ``target``, the words each source gives.

    ``sources`` holds ``source_size``, ``start_weight`` and ``end_weight``.  The targets add up to
    ``share`` times all sizes, in proportion to the mean weights; none exceeds ``most_repeats``
    times its source, and what such a cap sets free goes to the others by weight.  Sources are few
    next to documents, so one task may sort them.
    """
    weight = (F.col("start_weight") + F.col("end_weight")) / 2.0
    cap = F.col("source_size") * float(most_repeats)
    fullest_first = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    everything = Window.partitionBy()
    # With the caps in this order, those that bind come first: fill them, then share the rest.  The
    # level, words for each unit of weight, is highest where the first cap does not bind.
    filled = F.sum("cap").over(fullest_first) - F.col("cap")
    waiting = F.sum("weight").over(everything) - F.sum("weight").over(fullest_first) + F.col("weight")
    budget = F.sum("source_size").over(everything) * share
    weighed = sources.withColumns({"weight": weight, "cap": cap})
    levels = weighed.withColumn("level", (budget - filled) / waiting)
    binds = F.col("level") * F.col("weight") >= F.col("cap")
    common = F.max(F.when(~binds, F.col("level"))).over(everything)
    target = F.when(binds, F.col("cap")).otherwise(common * F.col("weight"))
    return levels.withColumn("target", target).drop("weight", "cap", "level")


def run_position(taken: Column) -> Column:
    """When, from 0 to 1, a source has given the share ``taken`` of its words."""
    start, slope = F.col("start_weight"), F.col("end_weight") - F.col("start_weight")
    given = taken * (F.col("start_weight") + F.col("end_weight"))
    root = start + F.sqrt(F.greatest(start * start + slope * given, F.lit(0.0)))
    return F.when(root > 0, given / root).otherwise(0.0)


def mix_sources(
    documents: DataFrame, schedule: DataFrame, share: float = 1.5, most_repeats: int = 2
) -> DataFrame:
    """Plan the mix: for every document its columns in ``document`` and what the run takes of it.

    ``schedule`` holds ``source_key``, ``start_weight`` and ``end_weight`` for every source.  Each
    source is read in a seeded random order, from the start again once it is used up, until its
    target is reached.  The result adds ``size``, ``source_size``, ``target``, ``taken`` (words,
    repeats counted) and ``passes``: for each time that the run reads the document, its ``position``
    from 0 to 1 and its ``words``.  The document in which a target falls gives only the words up to
    it.  Null texts have size 0 and are read at no cost in words whenever their place is reached.
    """
    named = documents.select(
        F.struct("*").alias("document"),
        F.col("doc_id"),
        source_key(F.col("source")).alias("source_key"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64("text").alias("text_hash"),
        hashed_unit(SEED, F.col("doc_id"), F.xxhash64("text")).alias("unit"),
    )
    ties = ["doc_id", "size", "text_hash"]
    placed = with_running_total(named, ["source_key"], "unit", ties, "size", bucket_count(documents.count()))
    placed = placed.withColumnRenamed("group_total", "source_size")
    sources = named.groupBy("source_key").agg(F.sum("size").alias("source_size")).join(schedule, "source_key")
    targets = source_targets(sources, share, most_repeats).drop("source_size")
    planned = placed.join(targets, "source_key")
    limit = F.floor(F.col("target"))

    def one_pass(number: Column) -> Column:
        begin = F.col("before") + number * F.col("source_size")
        words = F.greatest(F.least(limit - begin, F.col("size")), F.lit(0))
        middle = (begin + words / 2.0) / F.greatest(F.col("target"), F.lit(1.0))
        return F.struct(run_position(F.least(middle, F.lit(1.0))).alias("position"), words.cast("long").alias("words"), (begin <= limit).alias("met"))

    passes = F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), one_pass)
    met = F.filter(passes, lambda p: p["met"] & ((p["words"] > 0) | (F.col("size") == 0)))
    taken = F.aggregate(met, F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return planned.select(
        "document", "doc_id", "size", "source_size", "target", taken.alias("taken"), met.alias("passes")
    )


def by_first_reading(mix: DataFrame) -> DataFrame:
    """The planned documents, each once, sorted by ``first_position``: when the run first reads them.

    Those that it never reads come last.
    """
    placed = mix.withColumn("first_position", F.try_element_at("passes.position", F.lit(1)))
    return placed.orderBy(F.col("first_position").asc_nulls_last(), "doc_id")


def training_order(mix: DataFrame) -> DataFrame:
    """The documents in the order in which the run reads them, once for each pass.

    A pass that takes less than half of a document is left out, any other holds the whole text.
    """
    read = mix.select("document", "doc_id", "size", F.explode("passes").alias("read"))
    whole = read.where(F.col("read.words") * 2 >= F.col("size"))
    return whole.orderBy("read.position", "doc_id").select("document.*")
