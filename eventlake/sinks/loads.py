"""The load log of a lake: what each load took, and which loads count.

A load enters the log with the keys of its input before its first row is written, and is committed
after its last one.  Every row it writes lies in partitions that carry its id.  Readers leave out the
partitions of loads that were never committed, so a load that stopped halfway is not seen; the next
load takes its input again, together with whatever has arrived since.

A load may also take the place of earlier ones.  Their partitions count until it is committed, and
never after.  No file is removed for that.

* ``{lake}/log/begun``: one row for each load, with its partitions;
* ``{lake}/log/input``: the keys of each load's input;
* ``{lake}/log/done``: one row for each committed load, with the partitions that it replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD = "load"
BEGUN = "load_id string, kind string, parts array<string>"
DONE = "load_id string, replaced array<string>"


def _log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the log; empty before the first load."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def committed_parts(spark: SparkSession, lake: str, kind: str) -> list[str]:
    """Partitions of the committed loads of one kind."""
    done = _log(spark, f"{lake}/log/done", DONE)
    begun = _log(spark, f"{lake}/log/begun", BEGUN).where(F.col("kind") == kind)
    return [row[0] for row in begun.join(done, "load_id", "left_semi").select(F.explode("parts")).collect()]


def hidden_parts(spark: SparkSession, lake: str, zone: str) -> list[str]:
    """Partitions of a zone that don't count: those of unfinished loads and replaced ones."""
    done = _log(spark, f"{lake}/log/done", DONE)
    open_loads = _log(spark, f"{lake}/log/begun", BEGUN).join(done, "load_id", "left_anti")
    hidden = open_loads.select(F.explode("parts")).unionAll(done.select(F.explode("replaced")))
    return sorted({row[0].removeprefix(f"{zone}:") for row in hidden.collect()})


def committed(rows: DataFrame, path: str) -> DataFrame:
    """The rows of a zone that count; ``path`` is the zone's folder in the lake, ``load`` its partition.

    Partitions written without the log always count.
    """
    lake, _, zone = path.rstrip("/").rpartition("/")
    hidden = hidden_parts(rows.sparkSession, lake, zone)
    return rows.where(~F.col(LOAD).isin(hidden)) if hidden else rows


def new_input(units: DataFrame, keys: list[str], lake: str, kind: str) -> DataFrame:
    """The units whose keys no committed load of this kind has taken; null keys equal each other."""
    spark = units.sparkSession
    schema = ", ".join(f"`{key}` {units.schema[key].dataType.simpleString()}" for key in keys)
    taken = _log(spark, f"{lake}/log/input/{kind}", f"{schema}, load_id string")
    taken = taken.join(F.broadcast(_log(spark, f"{lake}/log/done", DONE)), "load_id", "left_semi")
    taken = taken.select(*keys).distinct().toDF(*[f"taken_{key}" for key in keys])
    same = reduce(Column.__and__, [units[key].eqNullSafe(taken[f"taken_{key}"]) for key in keys])
    return units.join(taken, same, "left_anti")


def run_load(
    units: DataFrame,
    keys: list[str],
    lake: str,
    kind: str,
    write: Callable[[str], None],
    day: Column | None = None,
    replaced: Iterable[str] = (),
) -> str:
    """Run ``write`` as one load of the units, which counts as a whole or not at all; the load's id.

    ``write`` gets the id and puts it into the ``load`` partition of all that it writes.  With
    ``day`` (text), a row's partition is its unit's day, a dash and the id.  ``replaced`` names
    partitions that no longer count once this load does; ``zone:partition`` names one zone's only.
    """
    spark, load_id = units.sparkSession, uuid.uuid4().hex
    parts = [load_id]
    if day is not None:
        parts = [f"{row[0]}-{load_id}" for row in units.select(day).distinct().collect()]
    spark.createDataFrame([(load_id, kind, parts)], BEGUN).coalesce(1).write.mode("append").parquet(f"{lake}/log/begun")
    units.select(*keys).distinct().write.parquet(f"{lake}/log/input/{kind}/load_id={load_id}")
    write(load_id)
    spark.createDataFrame([(load_id, list(replaced))], DONE).coalesce(1).write.mode("append").parquet(f"{lake}/log/done")
    return load_id
