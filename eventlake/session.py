"""Session settings, the run context and the job workspace.

Every job shares three conventions:

* Time is UTC and a JSON object with a repeated key keeps its last value.
* A run is identified by a ``RunContext``: one processing id and one clock reading shared by
  every row and sink of the run.  Both are inputs, never read from the wall clock inside a
  job, so a retried or replayed run writes exactly the same rows.
* Jobs write under a workspace folder taken from the session's ``spark.checkpoint.dir``, the
  shared folder a cluster names for lineage cuts and intermediate tables.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

RUN_ID_CONF = "eventlake.run.id"
RUN_CLOCK_CONF = "eventlake.run.clock"

# The reproducible default run: processing id and clock used unless the session overrides them.
DEFAULT_RUN_ID = "00000000-0000-4000-8000-000000000001"
DEFAULT_RUN_CLOCK = "2024-02-01 12:00:00"


@dataclass(frozen=True)
class RunContext:
    """Identity of one run: ``run_id`` stamps rows, ``clock`` (UTC) stamps times and paths."""

    run_id: str
    clock: _dt.datetime

    @property
    def clock_text(self) -> str:
        """The clock as ``yyyy-MM-dd HH:mm:ss.ffffff`` text, for SQL timestamp literals."""
        return self.clock.strftime("%Y-%m-%d %H:%M:%S.%f")

    @staticmethod
    def from_session(spark: SparkSession) -> "RunContext":
        run_id = spark.conf.get(RUN_ID_CONF, DEFAULT_RUN_ID) or DEFAULT_RUN_ID
        clock = spark.conf.get(RUN_CLOCK_CONF, DEFAULT_RUN_CLOCK) or DEFAULT_RUN_CLOCK
        return RunContext(run_id, _dt.datetime.fromisoformat(clock).replace(tzinfo=None))

    @staticmethod
    def fresh() -> "RunContext":
        """A new run id and the current UTC time, for production runs."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        return RunContext(str(uuid.uuid4()), now)


# Keeps the state of streams on the executors' disks and its changes in the checkpoint.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh folder is made and registered so
    that tests and single-machine runs work; a cluster must configure a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running eventlake jobs")
    root = tempfile.mkdtemp(prefix="eventlake-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def workspace(spark: SparkSession, job: str) -> str:
    """A path for one call of ``job`` under the checkpoint root, not used before.

    The folder comes into being when Spark first writes to it.
    """
    return f"{checkpoint_root(spark)}/eventlake/{job}/{uuid.uuid4().hex}"
