"""Corpus preparation jobs over the document, label, page and embedding tables.

Every job takes ``(spark, tables_dir)`` and covers its whole table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm import decontamination, filter_audit, language_id, learning, mixing, quality, repeats, sharding
from eventlake.llm import simhash, toxicity, url_filter, vector_codes, vector_search
from eventlake.sources.tables import read_table

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# About so many labelled documents at most teach the toxicity lexicon.
LEARNED_FROM = 10_000


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the documents is held out from learning."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    held_out = learning.in_fold(F.col("doc_id"), 3, 1)
    labelled = learning.labelled_sample(documents, labels.where(~held_out), "toxic", LEARNED_FROM)
    model = toxicity.fit_toxicity(labelled)
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity_of(model, F.col("text"), documents).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= toxicity.CUT).cast("int"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality; a fifth of the documents is held out from learning."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = learning.in_fold(F.col("doc_id"), 5, 0)
    model = learn_quality(documents, read_table(spark, tables_dir, "labels"))
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), quality.quality_of(model, F.col("text")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= quality.CUT).cast("int"))


def learn_quality(documents: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality model of these documents, learned from all labels outside the held-out fifth."""
    known = learning.known_labels(labels.where(~learning.in_fold(F.col("doc_id"), 5, 0)), "quality")
    # Features are far smaller than texts, so they are what is joined.
    return quality.fit_preferences(quality.with_features(documents, "doc_id").join(known, "doc_id"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language; a third of the documents is held out from learning."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = learning.in_fold(F.col("doc_id"), 3, 1)
    model = language_id.fit_languages(documents.where(~held_out & F.col("doc_id").isNotNull()))
    found = language_id.language_of(model, F.col("text"), documents)
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near-duplicates."""
    return simhash.group_near_duplicates(read_table(spark, tables_dir, "documents"), shingle=4, most_bits=4)


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage that a document holds, exactly or with few changes."""
    return decontamination.find_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth vector."""
    vectors = vector_search.usable_vectors(read_table(spark, tables_dir, "embeddings"), 256.0)
    return vector_search.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a training run takes of every document, by size, source and curriculum, in the order of the run."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mix = mixing.mix_sources(documents, curriculum(documents), share=1.5, most_repeats=2)
    return mixing.by_first_reading(mix).select("doc_id", "size", "source_size", "target", "taken", "first_position")


def curriculum(documents: DataFrame) -> DataFrame:
    """Weights of the sources: by name they weigh 3, 1, 2 and so on, null last.

    The first of each three fades over the run, the second grows, the third stays; the means are
    the weights.
    """
    sources = documents.select(mixing.source_key(F.col("source")).alias("source_key")).distinct()
    by_name = Window.orderBy(F.col("source_key") == "", "source_key")
    turn = (F.row_number().over(by_name) - 1) % 3
    weigh = lambda *weights: F.element_at(F.array(*map(F.lit, weights)), turn + 1)
    return sources.select("source_key", weigh(4.0, 0.5, 2.0).alias("start_weight"), weigh(2.0, 1.5, 2.0).alias("end_weight"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, for 40 shards of equal row count and mixture."""
    documents = read_table(spark, tables_dir, "documents")
    measured = documents.select(
        "doc_id",
        "source",
        sharding.stored_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = sharding.assign_shards(measured, 40, content="text_crc32")
    return placed.select(
        "document.doc_id",
        "document.size",
        "document.text_crc32",
        F.lit(sharding.LAW).alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte passages that also start elsewhere."""
    left = repeats.without_repeats(read_table(spark, tables_dir, "documents"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).cast("long")
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def audit_text_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How five text filters overlap in each source, for every order they can be applied in."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as four bytes, with the error this makes and the error of all vectors of its label."""
    vectors = vector_codes.usable_vectors(read_table(spark, tables_dir, "embeddings"), 1024.0, "label")
    coded, codebooks = vector_codes.encode_vectors(vectors)
    numbers = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    error = F.aggregate("gaps", F.lit(0).cast("long"), lambda total, gap: total + gap)
    coded = coded.select("vec_id", "label", vector_codes.code_text(F.col("codes")).alias("code"), error.alias("error"))
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label")))
    digest = hashlib.sha256(numbers.encode()).hexdigest()
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
