"""Every version of each order line, so that the store can be seen as it was after any upload.

Each upload replaces whole rows, so a key's state after an upload is that upload's row.  A version
begins where that row differs from the state before it.  Some keys come with every upload; their
states are therefore cut into spans of uploads, which are compared on their own.  Only each span's
last state and number of versions are passed on to the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators import upsert as UP
from eventlake.plans.uploads import CHANGE_COLUMNS, STORE_KEYS, cleanse
from eventlake.session import RunContext, configure
from eventlake.sources import tables as S

# States of one key in one span, about.
SPAN = 10_000
STATE = "state"


def states_of(store: DataFrame, batch: DataFrame) -> DataFrame:
    """Each key's ``state`` as the store began (``file`` null) and after every upload that holds it."""
    state = F.struct(*CHANGE_COLUMNS).alias(STATE)
    begun = UP.distinct_store(store, STORE_KEYS).select(*STORE_KEYS, F.lit(None).cast("string").alias("file"), state)
    by_file = UP.winners(batch, [*STORE_KEYS, "source_file"], ["csv_line"], list(CHANGE_COLUMNS))
    return begun.unionAll(by_file.select(*STORE_KEYS, F.col("source_file").alias("file"), state))


def with_span(states: DataFrame) -> DataFrame:
    """Add ``span``, which rises with ``file`` and holds a bounded number of uploads; 0 for the first state."""
    files = states.where("file IS NOT NULL").select("file").distinct()
    cuts = files.count() // SPAN
    span = F.when(F.col("file").isNotNull(), 1).otherwise(0)
    if cuts:
        edges = files.sample(min(1.0, 100 * (cuts + 1) / max(1, files.count())), seed=1).orderBy("file").collect()
        edges = [row[0] for row in edges][:: max(1, len(edges) // (cuts + 1))]
        span = span + F.size(F.filter(F.lit(edges), lambda edge: edge <= F.col("file")))
    return states.withColumn("span", F.coalesce(span, F.lit(0)))


def versions(store: DataFrame, batch: DataFrame) -> DataFrame:
    """One row for each key and version, with the uploads that brought it and the next one.

    ``batch`` holds the cleaned rows of all uploads, which count in ascending ``source_file``; of rows
    that repeat a key within an upload the last line counts.  Rows without a key are left out.
    """
    states = with_span(states_of(store, UP.reject_null_keys(batch, STORE_KEYS)))
    of_key = Window.partitionBy(*STORE_KEYS)
    in_span = Window.partitionBy(*STORE_KEYS, "span").orderBy(F.asc_nulls_first("file"))
    compared = states.withColumns({"before": F.lag(STATE).over(in_span), "first": F.row_number().over(in_span) == 1})
    lasts = states.groupBy(*STORE_KEYS, "span").agg(F.max(F.struct(F.col("file").isNotNull(), "file", STATE)).alias("last"))
    previous = lasts.select(*STORE_KEYS, "span", F.lag("last.state").over(of_key.orderBy("span")).alias("span_before"))
    compared = compared.join(previous, [*STORE_KEYS, "span"])
    before = F.when(F.col("first"), F.col("span_before")).otherwise(F.col("before"))
    changed = compared.where(before.isNull() | _differs(before)).select(*STORE_KEYS, "span", "file", STATE)

    counted = changed.groupBy(*STORE_KEYS, "span").agg(F.count("*").alias("here"), F.min("file").alias("first_file"))
    along = of_key.orderBy("span")
    counted = counted.select(
        *STORE_KEYS, "span", (F.sum("here").over(along) - F.col("here")).alias("earlier"), F.lead("first_file").over(along).alias("next_file")
    )
    numbered = changed.withColumns({"number": F.row_number().over(in_span), "to": F.lead("file").over(in_span)})
    joined = numbered.join(counted, [*STORE_KEYS, "span"])
    return joined.select(
        *STORE_KEYS,
        (F.col("earlier") + F.col("number")).cast("int").alias("version"),
        f"{STATE}.*",
        F.col("file").alias("from_file"),
        F.coalesce("to", "next_file").alias("to_file"),
    )


def _differs(before: Column) -> Column:
    """Whether any value of the state changed; two nulls are equal."""
    same = [F.col(STATE)[c].eqNullSafe(before[c]) for c in CHANGE_COLUMNS]
    return ~F.forall(F.array(*same), lambda equal: equal)


def store_as_of(history: DataFrame, file: str | None) -> DataFrame:
    """The order lines as they were after an upload; ``None`` is before the first one."""
    begun = F.col("from_file").isNull() if file is None else F.col("from_file").isNull() | (F.col("from_file") <= file)
    over = F.lit(False) if file is None else F.coalesce(F.col("to_file") <= file, F.lit(False))
    return history.where(begun & ~over).select(*STORE_KEYS, *CHANGE_COLUMNS)


def order_line_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each order line over all uploads."""
    configure(spark)
    batch = cleanse(S.csv_lines(spark, tables_dir), RunContext.from_session(spark))
    return versions(S.line_store(spark, tables_dir), batch)
