"""Choosing labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.prefix_sums import hashed_unit


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to fold ``fold`` of ``folds``, by the CRC-32 of its id as text.

    A document without an id belongs to no fold.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and 0/1 ``label`` of each labelled document; one labelled several times counts as 1 if any label is 1."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    return known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """Texts with their 0/1 label, for about ``bound`` labelled documents at most.

    Returns ``text`` and ``label``.  See ``known_labels`` for ``labels``.  The sample is drawn by a hash of the
    id, so it is the same in each run; its ids are few enough to broadcast, and the documents are
    read once without a shuffle.
    """
    known = known_labels(labels, label)
    share = min(1.0, bound / max(1, known.count()))
    drawn = known.where(hashed_unit(11, F.col("doc_id")) < share)
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    return texts.join(F.broadcast(drawn), "doc_id").select("text", "label")
