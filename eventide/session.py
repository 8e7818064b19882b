"""Where a job keeps the files it makes: checkpoints, landed tables, scratch output.

Every location derives from ``spark.checkpoint.dir``, the folder that the cluster
shares between driver and executors.  Each run takes a new sub-folder, so a
rerun never silently resumes from, or appends to, an earlier run's state.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session's configuration."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job called ``name``."""
    return f"{checkpoint_root(spark)}/eventide/{name}-{uuid.uuid4().hex[:16]}"


def create_table(spark: SparkSession, schema: T.StructType, path: str, partitions: list[str]) -> None:
    """Make sure that a Parquet table exists, so that it reads as empty until rows arrive; keeps rows it has."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*partitions).parquet(path)


_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
_IN_MEMORY_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB on executor disk.

    Spark's default store holds every state entry in executor memory, which a
    long-running aggregate or de-duplication outgrows.  RocksDB keeps entries on
    local disk and, with changelog checkpointing, uploads only each batch's
    changes.  A query takes over the settings that hold when it starts, so the
    session gets its own back afterwards.  A session that has chosen another store
    keeps it, and a query restarted from a checkpoint keeps the store it was started with.
    """
    if spark.conf.get(_STATE_PROVIDER) != _IN_MEMORY_STATE:
        yield
        return
    settings = {_STATE_PROVIDER: _ROCKSDB_STATE, _CHANGELOG: "true"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
