"""Export of every record the lake holds about one user, from all its stores, on a privacy request."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions import json as J
from eventlake.functions import text as X
from eventlake.operators import enrichment as E
from eventlake.operators.parallel import spread
from eventlake.plans.erasure import LINES, is_users
from eventlake.session import configure, workspace
from eventlake.sources import tables as S

EXPORTED_USER = 42
STORES = ("stream_records", "payload_fixes", "pushed_batches", "raw_objects", "record_documents", "publish_requests")
COLUMNS = ["source", "source_key", "position", "record"]


def _items(store: str, rows: DataFrame, key: Column | str, position: Column | str, record: Column, partition_key: Column | None = None) -> DataFrame:
    """Items of a store in the columns that all stores share."""
    return rows.select(
        F.lit(store).alias("source"),
        (F.col(key) if isinstance(key, str) else key).cast("string").alias("source_key"),
        (F.col(position) if isinstance(position, str) else position).cast("int").alias("position"),
        record.alias("record"),
        (F.lit(None) if partition_key is None else partition_key).cast("string").alias("partition_key"),
    )


def text_items(stores: Mapping[str, DataFrame]) -> DataFrame:
    """The items that are stored as a text each: stream records, corrections, pushed records and raw lines.

    ``record`` is null where the bytes are no text.
    """
    stream, fixes, pushed, objects = (spread(stores[name]) for name in STORES[:4])
    pushed = pushed.select("batch_id", F.posexplode("records").alias("position", "pushed"))
    lines = objects.select("object_key", F.posexplode(F.expr(LINES)).alias("position", "line"))
    place = F.concat_ws(":", "shard_id", F.col("sequence_number").cast("string"))
    payload = X.utf8_text(X.base64_bytes(F.col("pushed.stream.data")))
    return reduce(DataFrame.unionAll, [
        _items("stream_records", stream, place, F.lit(0), X.utf8_text(F.col("data")), F.col("partition_key")),
        _items("payload_fixes", fixes, "fix_id", F.lit(0), X.utf8_text(F.col("data"))),
        _items("pushed_batches", pushed, "batch_id", "position", payload, F.col("pushed.stream.partition_key")),
        _items("raw_objects", lines, "object_key", "position", F.col("line")),
    ])


def array_items(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Documents and requests with their records as ``elements``, null where they can't be read.

    A document is an array of records or a single one. A request holds an array in ``records``; without
    that member it holds none.
    """
    documents = J.with_parsed(spread(stores["record_documents"]), "body", "_body")
    requests = J.with_parsed(spread(stores["publish_requests"]), "body", "_body")
    body, is_object = F.col("_body"), E.as_map(F.col("_body")).isNotNull()
    records = F.expr(J.field("_body", "records"))
    no_records = is_object & (records.isNull() | F.expr(f"is_variant_null({J.field('_body', 'records')})"))
    in_document = F.coalesce(body.try_cast("array<variant>"), F.when(is_object, F.array(body)))
    in_request = F.when(no_records, F.array().cast("array<variant>")).otherwise(records.try_cast("array<variant>"))
    return documents.select(
        F.lit("record_documents").alias("source"), F.col("doc_key").alias("source_key"), in_document.alias("elements")
    ).unionAll(requests.select(F.lit("publish_requests"), F.col("request_id").cast("string"), in_request))


def export_user(stores: Mapping[str, DataFrame], user_id: int, out: str) -> DataFrame:
    """Write the user's records of all stores to ``{out}/records`` and return them.

    A record is the user's if its ``user_id`` says so, or the key it was sent under, even if its
    payload can't be read. ``{out}/not_searched`` lists the documents and requests that can't be
    read. Each store is searched where it is read; only the user's records are shuffled, to drop
    copies of the same item.
    """
    spark = stores[STORES[0]].sparkSession
    own_key = F.col("partition_key").eqNullSafe(f"user-{user_id}")
    texts = J.with_parsed(text_items(stores), "record", "_event").where(own_key | F.expr(is_users("_event", user_id)))
    arrays = array_items(stores)
    elements = arrays.select("source", "source_key", F.posexplode("elements").alias("position", "_event"))
    members = elements.where(is_users("_event", user_id)).withColumn("record", F.to_json("_event"))
    texts.select(*COLUMNS).unionAll(members.select(*COLUMNS)).distinct().write.parquet(f"{out}/records")
    arrays.where("elements IS NULL").select("source", "source_key").write.parquet(f"{out}/not_searched")
    return spark.read.parquet(f"{out}/records")


def export_user_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record about user 42, with the store, key and position where it lies."""
    configure(spark)
    stores = {name: S.read_table(spark, tables_dir, name) for name in STORES}
    return export_user(stores, EXPORTED_USER, workspace(spark, "export_user_data"))
