"""Session helpers: a tuned session builder and the shared folder for outputs.

Jobs that write tables or cut lineage place their files under the folder named
by ``spark.checkpoint.dir`` so that every executor sees them.  Only when a
session has no checkpoint folder (a local test, a notebook) is one created.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "scigraph", extra: dict | None = None) -> SparkSession:
    """Return a session configured for graph jobs.

    Adaptive execution re-plans joins and partition counts at run time, splits
    skewed join partitions, and turns joins against sides that prove small into
    broadcast joins.  Streaming state lives in RocksDB.  The web UI is off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming de-duplication keeps every distinct key; RocksDB keeps that
        # state on local disk instead of the executor heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; created locally only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="scigraph-checkpoints-")
    sc.setCheckpointDir(configured)
    return configured


def shared_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder under the shared checkpoint root for job outputs.

    With ``fresh=True`` a new unique folder is returned, so that repeated calls
    never see each other's files.
    """
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/scigraph/{name}"
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


def scalar(df: DataFrame, default=None):
    """First column of the first row of a one-row aggregate, or ``default``."""
    row = df.first()
    if row is None or row[0] is None:
        return default
    return row[0]


def materialize(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Persist one round of an iterative job and checkpoint it from the cache.

    Returns (checkpointed, cached).  The checkpoint is lazy: the caller's next
    action on it computes the round once into the cache and then writes the
    checkpoint files from the cache, so the round is not recomputed.  The
    checkpoint keeps every round's plan the same size and lets a lost executor
    recompute from the last round only.  Unpersist ``cached`` after the next
    round has been computed.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    return cached.checkpoint(eager=False), cached


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Iterative jobs call this so that plans stay short and a lost executor only
    recomputes from the last checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
