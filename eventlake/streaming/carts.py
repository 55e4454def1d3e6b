"""Carts that users fill but don't buy within a day, published while the event stream is read.

A cart is a run of a user's ``add_to_cart`` events, each at most a day after the one before and with no
purchase between them.  It is abandoned when nothing follows its last event within a day and the
stream's clock, the latest arrival so far, is more than a day past that event.

Late events may change any earlier cart.  So that a micro-batch doesn't read a user's whole history, the
job keeps one row per user and day.  Within a day only the events after the last purchase can end up
in an abandoned cart, and a cart reaches the next day only from the day right before it.  The row holds the
cart as it stands at the end of that day, earlier days included.  A micro-batch reads the rows from the
day before its earliest event on, so its cost follows from how late events are, not from how much came before.

* ``{out}/entries``: cart events by event day and micro-batch ``v``; the latest ``v`` of an event counts;
* ``{out}/days``: one row per user and day, by day and micro-batch; the latest ``v`` counts;
* ``{out}/clock``: the clock after each micro-batch;
* ``{out}/stream``: what was published, by micro-batch: new carts and withdrawals of earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators import routing as R
from eventlake.plans.common import integer_field
from eventlake.plans.user_journeys import with_user_fields
from eventlake.sinks import lake as L
from eventlake.streaming.runner import load_name, run_to_end

PATIENCE = dt.timedelta(hours=24)
FIELD_TYPES = {"user_id": "bigint", "event_type": "string", "value": "double"}
CART_COLUMNS = ["started_at", "last_added_at", "items", "value_sum"]

ENTRIES = "event_id long, user_id long, event_time timestamp, purchase boolean, value double, day int, v int"
CART = "struct<started_at: timestamp, last_added_at: timestamp, items: long, value_sum: double>"
# added: the day's own events after its last purchase; cart: with those of the days before;
# alone: nothing follows within a day; published: the cart as sent downstream; replaced: as sent before.
DAYS = (
    f"user_id long, first_at timestamp, bought boolean, added {CART}, cart {CART}, alone boolean, "
    f"published {CART}, replaced {CART}, day int, v int"
)
DAY_COLUMNS = ["user_id", "day", "first_at", "bought", "added", "cart", "alone", "published"]


def cart_deliveries(records: DataFrame) -> DataFrame:
    """Per ``event_id``: the first delivery's cart event, all user-days it was ever sent for, and the latest arrival.

    Works on a stream, whose state then holds one row per event id.  Records without an id share a
    null id and only move the clock.  An event sent again with other contents and an earlier arrival
    takes the place of the delivery read before it.
    """
    routed = R.route_stream_records(records)
    event_id = F.when(F.col("route") == "raw", integer_field("event", "event_id"))
    read = with_user_fields(routed.withColumn("event_id", event_id), FIELD_TYPES)
    counts = F.expr("event_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL") & F.col("event_type").isin(
        "add_to_cart", "purchase"
    )
    day = F.unix_date(F.to_date("event_time")).alias("day")
    purchase = (F.col("event_type") == "purchase").alias("purchase")
    entry = F.when(counts, F.struct("user_id", day, "event_time", purchase, "value")).alias("entry")
    return read.groupBy("event_id").agg(
        F.min(F.struct("arrival_ts", "shard_id", "sequence_number", entry)).alias("first"),
        F.collect_set(F.when(counts, F.struct("user_id", day))).alias("places"),
        F.max("arrival_ts").alias("latest"),
    )


def abandoned_carts_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Publish abandoned carts, and withdraw those that late events change; ``read_abandoned_carts`` reads them.

    A stopped job resumes at its checkpoint.  A micro-batch reads only what earlier ones wrote and
    replaces its own earlier attempt, so nothing is lost or repeated.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        deliveries = L.cached(batch)
        try:
            _follow_carts(deliveries, batch_id, out)
        finally:
            deliveries.unpersist()

    run_to_end(cart_deliveries(stream), checkpoint, handle, output_mode="update")


def read_abandoned_carts(spark: SparkSession, out: str) -> DataFrame:
    """The carts published and not withdrawn since."""
    sent = spark.read.parquet(f"{out}/stream").groupBy("user_id", *CART_COLUMNS)
    balance = F.sum(F.when(F.col("action") == "publish", 1).otherwise(-1))
    return sent.agg(balance.alias("balance")).where("balance > 0").drop("balance")


def _follow_carts(deliveries: DataFrame, batch_id: int, out: str) -> None:
    spark = deliveries.sparkSession
    before, clock = _move_clock(deliveries, batch_id, f"{out}/clock")
    _write_days(_entries(deliveries), f"{out}/entries", batch_id)
    entries = spark.read.schema(ENTRIES).parquet(f"{out}/entries").where(F.col("v") <= batch_id)
    touched = entries.where(F.col("v") == batch_id).select("user_id", "day").distinct()
    days = [row[0] for row in touched.select("day").distinct().collect()]
    kept = spark.read.schema(DAYS).parquet(f"{out}/days") if batch_id else spark.createDataFrame([], DAYS)

    # Carts that fall due because the clock has moved on.
    due = _latest(kept.where(F.col("day").between(_day(before - PATIENCE), _day(clock - PATIENCE))), batch_id)
    rows = _settled(due.where("published IS NULL"), clock).where("published IS NOT NULL")
    if days:
        since = min(days) - 1
        users = touched.select("user_id").distinct()
        earlier = _latest(kept.where(F.col("day") >= since).join(users, "user_id", "left_semi"), batch_id)
        fresh = _summarise_days(entries.where(F.col("day").isin(days)), touched)
        renewed = users.select(F.col("user_id").alias("renewed"))
        rows = rows.join(renewed, (F.col("user_id") == F.col("renewed")) & (F.col("day") >= since), "left_anti")
        rows = rows.unionByName(_settled(_connect(earlier, fresh, since + 1), clock))
    _write_days(rows, f"{out}/days", batch_id)
    written = spark.read.schema(DAYS).parquet(f"{out}/days").where(F.col("v") == batch_id)
    _publish(written, f"{out}/stream/{L.LOAD}={load_name(batch_id)}")


def _move_clock(deliveries: DataFrame, batch_id: int, path: str) -> tuple[dt.datetime, dt.datetime]:
    """The clock before and after the micro-batch, in UTC."""
    spark = deliveries.sparkSession
    latest = deliveries.agg(F.max("latest").alias("clock"))
    earlier = spark.read.parquet(f"{path}/v={batch_id - 1}") if batch_id else latest
    moved = latest.unionAll(earlier).agg(F.max("clock").alias("clock"))
    moved.write.mode("overwrite").parquet(f"{path}/v={batch_id}")
    micros = [df.select(F.unix_micros("clock")).first()[0] or 0 for df in (earlier, spark.read.parquet(f"{path}/v={batch_id}"))]
    before, after = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=m) for m in micros)
    return before, after


def _day(time: dt.datetime) -> int:
    return (time - dt.datetime(1970, 1, 1)).days


def _entries(deliveries: DataFrame) -> DataFrame:
    """A row for each user-day an event was sent for; without a time where it no longer counts."""
    placed = deliveries.select("event_id", "first.entry", F.explode("places").alias("place"))
    here = (F.col("entry.user_id") == F.col("place.user_id")) & (F.col("entry.day") == F.col("place.day"))
    fields = [F.when(here, F.col(f"entry.{name}")).alias(name) for name in ("event_time", "purchase", "value")]
    return placed.select("event_id", "place.user_id", "place.day", *fields)


def _write_days(rows: DataFrame, path: str, batch_id: int) -> None:
    versioned = rows.withColumn("v", F.lit(batch_id)).hint("rebalance", "day")
    versioned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "v").parquet(path)


def _latest(days: DataFrame, batch_id: int) -> DataFrame:
    """The rows of users' days as they were before a micro-batch."""
    others = [c for c in DAY_COLUMNS if c not in ("user_id", "day")]
    latest = F.max_by(F.struct(*others), "v").alias("latest")
    return days.where(F.col("v") < batch_id).groupBy("user_id", "day").agg(latest).select("user_id", "day", "latest.*")


def _summarise_days(entries: DataFrame, touched: DataFrame) -> DataFrame:
    """``first_at``, ``bought`` and ``added`` of each touched user-day, also of those left without events."""
    key = ["user_id", "day"]
    version = F.max_by(F.struct("event_time", "purchase", "value"), "v").alias("e")
    events = entries.join(touched, key, "left_semi").groupBy(*key, "event_id").agg(version).select(*key, "e.*")
    bounds = events.groupBy(*key).agg(
        F.min("event_time").alias("first_at"), F.max(F.when(F.col("purchase"), F.col("event_time"))).alias("bought_at")
    )
    # A purchase comes after what was added at the same time.
    open_events = events.where("NOT purchase").join(bounds, key).where("bought_at IS NULL OR event_time > bought_at")
    added = open_events.groupBy(*key).agg(
        F.struct(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("last_added_at"),
            F.count(F.lit(1)).alias("items"),
            F.sum("value").alias("value_sum"),
        ).alias("added")
    )
    return bounds.join(added, key, "left").select(*key, "first_at", F.col("bought_at").isNotNull().alias("bought"), "added")


def _connect(earlier: DataFrame, fresh: DataFrame, first: int) -> DataFrame:
    """Users' days from the one before ``first`` on, with their carts worked out anew.

    The day before ``first`` has not changed, so its cart stands for all days before it.
    """
    key = ["user_id", "day"]
    own = ["first_at", "bought", "added"]
    renewed = fresh.select(*key, F.struct(*own).alias("renewed"))
    both = earlier.select(*key, F.struct(*own).alias("known"), "cart", "published").join(renewed, key, "full")
    rows = both.select(*key, F.coalesce("renewed", "known").alias("own"), "cart", "published").select(
        *key, "own.*", F.when(F.col("day") < first, F.col("cart")).otherwise(F.col("own.added")).alias("part"), "published"
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    before = F.lag(F.struct("day", "added.last_added_at")).over(by_day)
    after = F.lead(F.struct("day", "first_at")).over(by_day)
    near = rows.withColumn("before", before).withColumn("after", after)
    goes_on = ~F.col("bought") & _follows(F.col("before.last_added_at"), F.col("first_at"))
    runs = near.withColumn("run", F.sum(F.when(goes_on, 0).otherwise(1)).over(by_day))
    so_far = Window.partitionBy("user_id", "run").orderBy("day")
    cart = F.struct(
        F.min("part.started_at").over(so_far).alias("started_at"),
        F.col("part.last_added_at").alias("last_added_at"),
        F.sum("part.items").over(so_far).alias("items"),
        F.sum("part.value_sum").over(so_far).alias("value_sum"),
    )
    alone = ~F.coalesce(_follows(F.col("added.last_added_at"), F.col("after.first_at")), F.lit(False))
    return runs.select(
        *key, *own, F.when(F.col("added").isNotNull(), cart).alias("cart"), alone.alias("alone"), "published"
    )


def _follows(last: Column, time: Column) -> Column:
    return time <= last + F.lit(PATIENCE)


def _settled(days: DataFrame, clock: dt.datetime) -> DataFrame:
    """The days with what is published by the clock: the day's cart if it is abandoned, else null."""
    limit = F.lit((clock - PATIENCE).isoformat(sep=" ")).cast("timestamp")
    abandoned = F.when(F.col("alone") & (F.col("cart.last_added_at") < limit), F.col("cart"))
    return days.withColumnRenamed("published", "replaced").withColumn("published", abandoned)


def _publish(days: DataFrame, path: str) -> None:
    """Send withdrawals of carts that changed and the carts that took their place, keyed by user."""
    changed = days.where(~F.col("published").eqNullSafe(F.col("replaced")))
    messages = F.array(
        F.struct(F.lit("withdraw").alias("action"), F.col("replaced").alias("cart")),
        F.struct(F.lit("publish").alias("action"), F.col("published").alias("cart")),
    )
    sent = changed.select("user_id", F.explode(messages).alias("message")).where("message.cart IS NOT NULL")
    sent = sent.select("message.action", "user_id", "message.cart.*")
    data = F.to_json(F.struct("action", "user_id", *CART_COLUMNS)).alias("data")
    sent.select("*", F.col("user_id").cast("string").alias("partition_key"), data).write.mode("overwrite").parquet(path)
