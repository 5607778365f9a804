"""Folders that are replaced as a whole: readers see the last finished version, never half of one.

Each version is written to a folder of its own under ``root``. A log beside
them names the versions in the order of publishing; its last entry is the
current one. An entry is written when its version is complete, in one small
file that Spark's commit makes visible at once. So a failed write changes
nothing for readers, all tables of a version switch together, and whoever
began to read an earlier version can finish on it.

Earlier versions stay until someone deletes their folders. One job at a time
may publish under a root.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_ENTRY = "number long, version string"


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/published"


def published(spark: SparkSession, root: str) -> list[str]:
    """Names of the published versions, oldest first; a version published again occurs again."""
    try:
        # One row per publishing.
        rows = spark.read.schema(_ENTRY).json(_log(root)).orderBy("number", "version").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [row["version"] for row in rows]


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the current one, be it new or an earlier one to go back to."""
    entry = spark.range(1).select(F.lit(len(published(spark, root))).cast("long").alias("number"), F.lit(version).alias("version"))
    entry.coalesce(1).write.mode("append").json(_log(root))


def current(spark: SparkSession, root: str) -> str:
    """The folder of the current version; ``root`` itself while nothing has been published there."""
    versions = published(spark, root)
    return f"{root.rstrip('/')}/{versions[-1]}" if versions else root


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """A folder to write a new version to. It is published when the block ends without an error."""
    version = f"version-{uuid.uuid4().hex[:12]}"
    yield f"{root.rstrip('/')}/{version}"
    publish(spark, root, version)
