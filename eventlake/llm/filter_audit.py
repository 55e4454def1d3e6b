"""What each filter of a chain removes, alone and after the others, for every order of the filters.

A document's failed filters are kept as bits of one number, its mask.  Counts of masks can be added
up, and every figure of the audit follows from them, so documents are read once however many orders
there are.

The filter for repeated texts needs other documents.  A counting Bloom filter clears most texts
first: two counters are kept for each text, and a text with a counter at one has no copy.  Only the
others are grouped by their full text.  The filter's counters are the rows of a table, so that their
number can grow with the documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.repeats import KEY, with_keys
from eventlake.session import workspace

# The last filter removes repeated texts, the others look at one text.
FILTERS = "ABCDE"
REPEATED = 1 << (len(FILTERS) - 1)
# Possible values of a counter's number for each document: one text in a thousand is suspected without cause.
SPREAD = 64
# Counters above one that are broadcast at most; beyond that, the join shuffles the texts.
MOST_BROADCAST = 2_000_000


def failed_alone(text: Column) -> Column:
    """The mask of the filters that look at one text; ``text`` is not null.

    A: under 50 words; B: under 65% of the words distinct; C: over 5% capitals (A-Z);
    D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    faults = [
        F.size(words) < 50,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        capitals.cast("long") * 100 > F.length(text).cast("long") * 5,
        text.rlike(r"[#$%&*|]"),
    ]
    mask = F.lit(0)
    for place, fault in enumerate(faults):
        mask = mask + F.when(fault, 1 << place).otherwise(0)
    return mask


def counters_of(text_hash: Column, documents: int) -> tuple[Column, Column]:
    """The numbers of a text's two counters."""
    values = F.lit(max(1, documents) * SPREAD)
    return F.pmod(text_hash, values), F.pmod(F.xxhash64(text_hash), values)


def repeats_of_smaller(texts: DataFrame, measured: DataFrame, folder: str) -> DataFrame:
    """The keys of documents whose text is that of a smaller ``doc_id``, each once.

    ``texts`` holds ``doc_id`` and ``text``; ``measured`` holds the keys and ``text_hash`` of the same
    documents.  Where no copy has a smaller id, as among rows that repeat an id, none counts as
    repeated.  A document without id counts as repeated if a copy has one.
    """
    spark, documents = measured.sparkSession, measured.count()
    counted = measured.select(F.explode(F.array(*counters_of(F.col("text_hash"), documents))).alias("counter"))
    counted.groupBy("counter").count().where("count > 1").select("counter").write.parquet(f"{folder}/counters")
    above_one = spark.read.parquet(f"{folder}/counters")
    if above_one.count() <= MOST_BROADCAST:
        above_one = F.broadcast(above_one)

    def suspected(rows: DataFrame) -> DataFrame:
        for name, counter in zip(("first", "second"), counters_of(F.col("text_hash"), documents)):
            rows = rows.withColumn(name, counter).join(above_one.withColumnRenamed("counter", name), name, "left_semi")
        return rows

    suspects = suspected(texts.withColumn("text_hash", F.xxhash64("text")))
    firsts = with_keys(suspects.groupBy("text").agg(F.min("doc_id").alias("doc_id"))).select(*KEY)
    return suspected(measured).select(*KEY).distinct().join(firsts, KEY, "left_anti")


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Figures for every ``part``, ``filter_order`` and ``step`` (1 to 5; the filter is that letter).

    ``documents`` holds ``doc_id``, ``text`` (null: empty) and ``source`` (null: the empty part);
    ``labels`` holds ``doc_id``, ``quality`` and ``toxic``; a document labelled more than once counts
    as good or toxic if any label says so.  All figures count documents of the part: ``kept`` after
    this step, ``removed`` here, ``redundant`` (failing, but removed earlier), ``unique_fails`` (failing
    this filter only), ``good_lost`` and ``toxic_lost`` (removed here), and ``shapley``, what the filter
    removes in all orders together.
    """
    spark = documents.sparkSession
    folder = workspace(spark, "filter_audit")
    texts = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    measured = with_keys(texts).select(
        "doc_id", *KEY, "part", F.xxhash64("text").alias("text_hash"), failed_alone(F.col("text")).alias("mask")
    )
    measured.write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    repeated = repeats_of_smaller(texts.select("doc_id", "text"), measured, folder).withColumn("repeated", F.lit(REPEATED))
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    flagged = measured.join(repeated, KEY, "left").join(known, "doc_id", "left")
    mask = F.col("mask").bitwiseOR(F.coalesce("repeated", F.lit(0)))
    counts = flagged.groupBy("part", mask.alias("mask")).agg(
        F.count("*").alias("documents"), F.count_if(F.col("good") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    return _figures(counts)


def _figures(counts: DataFrame) -> DataFrame:
    """All figures from the counts of each part's masks."""
    masks = F.collect_list(F.struct("mask", "documents", "good", "toxic")).alias("masks")
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = (
        counts.groupBy("part").agg(masks)
        .select("*", F.explode(orders).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    )
    bit = "shiftleft(1, ascii({}) - ascii('A'))"
    steps = steps.withColumns(
        {
            "own": F.expr(bit.format("substring(filter_order, step, 1)")),
            "earlier": F.expr(f"aggregate(split(left(filter_order, step - 1), ''), 0, (m, f) -> m + if(f = '', 0, {bit.format('f')}))"),
        }
    )
    total = lambda value, condition: F.expr(f"aggregate(masks, 0L, (n, m) -> n + if({condition}, m.{value}, 0L))")
    here = "(m.mask & own) != 0 AND (m.mask & earlier) = 0"
    figures = steps.select(
        "part", "filter_order", "step", "own",
        total("documents", "(m.mask & (own | earlier)) = 0").alias("kept"),
        total("documents", here).alias("removed"),
        total("documents", "(m.mask & own) != 0 AND (m.mask & earlier) != 0").alias("redundant"),
        total("documents", "m.mask = own").alias("unique_fails"),
        total("good", here).alias("good_lost"),
        total("toxic", here).alias("toxic_lost"),
    )
    in_all_orders = figures.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return figures.join(in_all_orders, ["part", "own"]).drop("own")
