"""SimHash near-duplicates: fingerprints, near pairs by pivot distances, connected groups."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.components import connected_components, spanning_links
from eventlake.session import workspace

BITS = 64
HASH_SEED = 42
# Reference fingerprints; each fingerprint's distances to them are compared before its bits.
PIVOTS = np.random.default_rng(2024).integers(0, 1 << 63, size=16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Fingerprints of one bucket that are compared in one piece; larger buckets are cut.
PIECE = 1_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the lower-cased (A-Z) text's word shingles; 0 for a text without words.

    A bit is set if more than half of the shingles' XXH64 hashes have it.  Shingles count as often
    as they occur; a text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII blanks and letters only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(first, last)], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at : at + 4096].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_of(text: Column, shingle: int) -> Column:
    """The fingerprint of each whole text as a signed long."""

    @F.pandas_udf("long")
    def compute(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            values = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))

    return compute(text)


def block_keys(value: Column, most_bits: int, blocks: int) -> Column:
    """Keys of which two fingerprints at most ``most_bits`` apart share one at least.

    The bits are cut into ``blocks``; each key holds all blocks but ``most_bits`` of them.
    """
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - most_bits)):
        mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.struct(F.lit(number).alias("kind"), value.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def near_links(fingerprints: DataFrame, most_bits: int, blocks: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``most_bits`` bits apart.

    ``fingerprints`` holds distinct values in ``fingerprint``.  Pairs are sought among fingerprints
    that share a key.  Buckets with more than ``PIECE`` fingerprints are cut into pieces, and every
    two pieces are compared on their own, so no task holds a large bucket.  Links that follow from
    others are left out.
    """
    keyed = fingerprints.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), most_bits, blocks)).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    pieces = F.ceil(F.col("count") / PIECE).cast("int")
    cut = keyed.join(sizes, "key").withColumn("pieces", pieces)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    met = cut.select("key", "fingerprint", own.alias("own"), others.alias("other")).select(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "fingerprint"
    )
    sorted_buckets = met.repartition("bucket").sortWithinPartitions("bucket")

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for buckets, values in whole_buckets(parts):
            links = links_within(buckets, values.view(np.uint64), most_bits)
            yield pd.DataFrame(links.view(np.int64), columns=["a", "b"])

    return sorted_buckets.mapInPandas(compare, "a long, b long").distinct()


def whole_buckets(parts: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroups sorted rows so that no bucket is spread over two batches."""
    buckets = values = np.empty(0, dtype=np.int64)
    for part in parts:
        buckets = np.concatenate([buckets, part["bucket"].to_numpy()])
        values = np.concatenate([values, part["fingerprint"].to_numpy()])
        if len(buckets):
            done = int(np.searchsorted(buckets, buckets[-1]))
            yield buckets[:done], values[:done]
            buckets, values = buckets[done:], values[done:]
    yield buckets, values


def links_within(buckets: np.ndarray, values: np.ndarray, most_bits: int) -> np.ndarray:
    """Spanning links between near fingerprints of the same bucket.

    The table of distances to the pivots is worked out once.  By the triangle inequality a pair
    whose distances to any pivot differ by more than ``most_bits`` is too far apart; only the
    remaining pairs are compared bit by bit.
    """
    table = np.bitwise_count(values[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    near = [np.empty((0, 2), dtype=np.uint64)]
    step, rows = 1, np.arange(len(values) - 1)
    while len(rows):
        rows = rows[rows + step < len(values)]
        rows = rows[buckets[rows] == buckets[rows + step]]
        left = rows
        for pivot in range(table.shape[1]):
            left = left[np.abs(table[left, pivot] - table[left + step, pivot]) <= most_bits]
        left = left[np.bitwise_count(values[left] ^ values[left + step]) <= most_bits]
        near.append(np.stack([values[left], values[left + step]], axis=1))
        if sum(map(len, near)) > 200_000:
            near = [spanning_links(np.concatenate(near))]
        step += 1
    return spanning_links(np.concatenate(near))


def group_near_duplicates(
    documents: DataFrame, shingle: int = 4, most_bits: int = 4, blocks: int = 6, text: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``most_bits`` bits; a component
    holds all that links reach and is named by its smallest ``doc_id``.  Texts without words share
    fingerprint 0 and are linked like any other.  Rows without ``doc_id`` link nothing; they get the
    component of documents with the same fingerprint, or null if there is none.
    ``blocks`` sets how finely buckets are cut: more blocks give smaller buckets and more keys.
    """
    spark = documents.sparkSession
    folder = workspace(spark, "simhash")
    computed = documents.select("doc_id", fingerprint_of(F.col(text), shingle).alias("fingerprint"))
    computed.write.parquet(f"{folder}/fingerprints")
    prints = spark.read.parquet(f"{folder}/fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).where("first_id IS NOT NULL")
    links = near_links(distinct.select("fingerprint"), most_bits, blocks)
    # Links between documents: the least node of a component is then its name, and no join has a
    # component's name as key, which a large group would make hot.
    for end in ("a", "b"):
        named = distinct.select(F.col("fingerprint").alias(end), F.col("first_id").alias(f"{end}_id"))
        links = links.join(named, end)
    links = links.select(F.col("a_id").alias("a"), F.col("b_id").alias("b"))
    roots = connected_components(links, f"{folder}/components").withColumnRenamed("node", "first_id")
    component = F.coalesce("root", "first_id").alias("component_id")
    named = distinct.join(roots, "first_id", "left").select("fingerprint", component)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(named, "fingerprint", "left").select("doc_id", digits.alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each component the one with the smallest id stays.

    Id and text together name a document, so different texts that share an id both stay, and copies
    without id go.  A document without id stays only if no near-duplicate has one.
    """
    name = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = group_near_duplicates(documents.select(name.alias("doc_id"), "text"), shingle, most_bits)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("name")).distinct()
    # Equal rows go first: many copies of one document would otherwise meet in one task of the join.
    single = documents.select(name.alias("name"), F.struct("*").alias("document")).dropDuplicates(["name"])
    return single.join(copies, "name", "left_anti").select("document.*")
