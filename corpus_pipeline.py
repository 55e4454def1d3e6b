"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run`` writes each stage's
result before the next one reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import decontamination, mixing, quality, sharding, simhash
from eventlake.llm.queries import curriculum, learn_quality
from eventlake.session import workspace
from eventlake.sources.tables import read_table

SHARDS = 40


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality.quality_of(model, F.col("text")) >= quality.CUT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle=4, most_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return decontamination.without_passages(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix reads them."""
    return mixing.training_order(mixing.mix_sources(docs, curriculum(docs), share=1.5, most_repeats=2))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its ``shard`` and its ``slot`` there."""
    placed = sharding.assign_shards(docs, SHARDS)
    kept = [F.col("document").getField(c).alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(*kept, "shard", "slot")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the result is read from what the last one wrote."""
    docs, folder = read_table(spark, tables_dir, "documents"), workspace(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
