"""Session-level helpers: where jobs may write their intermediate folders, and settings for streams.

Jobs never use a machine-local temporary folder: on a cluster every executor
must see the same files. They write under the shared folder the session
names in ``spark.checkpoint.dir``, each run in a fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` or set as checkpoint folder.

    When that is unset, a folder inside the session's warehouse directory,
    the other shared location every session names, is used instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_platelake_work"
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark)}/platelake/{purpose}-{uuid.uuid4().hex[:12]}"


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` under the shared checkpoint folder and read it back.

    This cuts the lineage with files every executor can read, so a lost
    executor costs a re-read and not a recomputation.
    """
    folder = fresh_folder(frame.sparkSession, purpose)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def stream_session(spark: SparkSession) -> SparkSession:
    """A session for streams: the settings of ``spark``, with as many small tasks a micro-batch as there are cores.

    Spark looks up each arrived file in a task of its own and keeps a state store
    for each shuffle partition, 200 by default. Both cost more than the work of
    a micro-batch. A stream that has begun keeps its number of state stores, so
    begin it on a cluster of the usual size.
    """
    session, cores = spark.newSession(), spark.sparkContext.defaultParallelism
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    for name in ("spark.sql.sources.parallelPartitionDiscovery.parallelism", "spark.sql.shuffle.partitions"):
        session.conf.set(name, min(int(spark.conf.get(name)), cores))
    return session


def keep_state_on_disk(session: SparkSession) -> None:
    """Let streams that begin in ``session`` keep their state on the executors' disks, unless it names another place.

    Spark's default keeps every key in memory, so a state that grows with the
    input fills it. Counting all keys would cost one more lookup for each new
    one. A stream that has begun stays with the place it began with.
    """
    settings = "spark.sql.streaming.stateStore"
    if f"{settings}.providerClass" not in session.conf.getAll:
        session.conf.set(f"{settings}.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        session.conf.set(f"{settings}.rocksdb.trackTotalNumberOfRows", False)
