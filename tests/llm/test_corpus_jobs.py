"""The corpus jobs themselves: what they return, and that held-out labels teach them nothing."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from eventlake.llm import queries

COLUMNS = {
    queries.filter_urls: ["page_id", "host", "path", "rule", "verdict"],
    queries.score_toxicity: ["doc_id", "held_out", "score", "predicted"],
    queries.score_quality: ["doc_id", "held_out", "score", "predicted"],
    queries.identify_languages: ["doc_id", "held_out", "lang_pred", "score"],
    queries.shard_documents: ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    queries.search_vectors: ["query_id", "rank", "vec_id", "score"],
}


def _table(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _held_out(doc_id, folds, fold):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % folds == fold


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_jobs_cover_their_table(spark, small, job):
    result = job(spark, small)
    assert result.columns[: len(COLUMNS[job])] == COLUMNS[job]
    if "doc_id" in result.columns:
        ids = lambda df: Counter(r.doc_id for r in df.select("doc_id").collect())
        assert ids(result) == ids(_table(spark, small, "documents"))


@pytest.mark.parametrize(
    ("job", "folds", "fold", "cut"),
    [(queries.score_toxicity, 3, 1, 0.7), (queries.score_quality, 5, 0, 0.3), (queries.identify_languages, 3, 1, None)],
)
def test_held_out_labels_change_no_score(spark, small, scratch, job, folds, fold, cut):
    held = F.crc32(F.col("doc_id").cast("string")) % folds == fold
    turned = lambda c: F.when(held, 1 - F.col(c)).otherwise(F.col(c)).cast("int").alias(c)
    documents, labels = _table(spark, small, "documents"), _table(spark, small, "labels")
    documents.withColumn("lang", F.when(held, "xx").otherwise(F.col("lang"))).write.parquet(f"{scratch}/documents.parquet")
    labels.select("doc_id", turned("quality"), turned("toxic")).write.parquet(f"{scratch}/labels.parquet")
    before, after = ({r.doc_id: r for r in job(spark, folder).collect()} for folder in (small, scratch))
    assert before.keys() == after.keys()
    for doc_id, row in before.items():
        assert row.held_out == _held_out(doc_id, folds, fold) and 0 <= row.score <= 1
        assert row.score == pytest.approx(after[doc_id].score, abs=1e-9)
        if cut is not None:
            assert row.predicted == (row.score >= cut)


def test_the_mix_comes_in_the_order_of_the_run(spark, small):
    rows = queries.mix_documents(spark, small).collect()
    places = [(r.first_position is None, r.first_position or 0.0, r.doc_id) for r in rows]
    assert places == sorted(places) and len({p[1] for p in places}) > 10


def test_fingerprints_equal_a_plain_computation(spark, odd):
    texts = {r.doc_id: r.text for r in _table(spark, odd, "documents").dropDuplicates(["doc_id"]).collect()}
    repeated = {r.doc_id for r in _table(spark, odd, "documents").groupBy("doc_id").count().where("count > 1").collect()}
    for r in queries.link_near_duplicates(spark, odd).collect():
        if r.doc_id in repeated:
            continue
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id] or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], dtype=np.uint64)
        bits = [2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes) for b in range(64)]
        assert r.fingerprint == f"{sum(1 << b for b, is_set in enumerate(bits) if is_set):016x}"
