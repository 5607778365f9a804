"""Ingestion jobs: raw log files to the raw zone, to staging, to the lake.

All of them take the folder the recogniser's files land in (``root``) and
output folders chosen by the caller.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelake.functions import list_size
from platelake.functions.jsontext import file_status, file_text
from platelake.operators import quality as q
from platelake.operators.frames import explode_detections
from platelake.operators.views import VIEWS
from platelake.plans import lake_jobs
from platelake.schema import EVENT_DATE, FRAME_SCHEMA, LAKE_TABLES
from platelake.sources import lake as lk
from platelake.sources import logs as lg

_log = logging.getLogger(__name__)


def land(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """Write the raw-zone table (key, source_path, length, content) and return it read back."""
    lg.land_raw_logs(spark, root).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)


def stage_logs(spark: SparkSession, root: str, staging: str, quarantine: str) -> DataFrame:
    """Parse log files and write them as nested staging Parquet partitioned by event date.

    The paths of files that do not parse are written to ``quarantine`` instead,
    and their number is logged. Re-sent files are staged again; nothing is deduplicated here.
    Returns the staged frames as read back: frame_id, timestamp, plate_count,
    event_date.
    """
    logs = lg.read_logs(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        logs.where(F.col("corrupt")).select("path").write.mode("overwrite").parquet(quarantine)
        _log.info("%d corrupt log files set aside in %s", spark.read.schema("path string").parquet(quarantine).count(), quarantine)
        frames = logs.where(~F.col("corrupt")).select(*[f.name for f in FRAME_SCHEMA.fields])
        lake_jobs.stage_frames(frames, staging)
    finally:
        logs.unpersist()
    return staged_summary(lk.read_staging(spark, staging))


def staged_summary(staged: DataFrame) -> DataFrame:
    return staged.select(
        "frame_id", "timestamp", list_size("plates").cast("int").alias("plate_count"), EVENT_DATE
    )


def prototype_views(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """Read raw log files, explode them once and write the eight prototype views under ``dest``.

    Returns each view's row count as read back.
    """
    frames = lg.read_logs(spark, root).where(~F.col("corrupt"))
    det = explode_detections(frames.select(*[f.name for f in FRAME_SCHEMA.fields]))
    det = det.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, view in VIEWS.items():
            view(det).write.mode("overwrite").parquet(f"{dest}/{name}")
    finally:
        det.unpersist()
    parts = [
        spark.read.parquet(f"{dest}/{name}").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("view_name"), "rows")
        for name in VIEWS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_raw_zone(raw: DataFrame, staging: str, quarantine: str) -> None:
    """Stage the landed raw-zone table: parse each file's first JSON object into a frame.

    Files that do not start with one complete object (or are empty) go to
    ``quarantine`` with their problem instead.
    """
    content = F.col("content")
    checked = raw.select(
        F.col("source_path").alias("path"), "length", file_status(content).alias("problem"), file_text(content).alias("text")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = ~F.col("problem").isin("ok", "extra_content")
        checked.where(bad).select("path", "length", "problem").write.mode("overwrite").parquet(quarantine)
        frames = checked.where(~bad).select(F.from_json("text", FRAME_SCHEMA).alias("f")).select("f.*")
        lake_jobs.stage_frames(frames, staging)
    finally:
        checked.unpersist()


def end_to_end_lake(spark: SparkSession, root: str, work: str, expected: DataFrame) -> DataFrame:
    """Land, stage, build and validate in one run under ``work``.

    Returns per lake table its row count and whether its schema and rows
    checks pass; the full validation report is written to ``work/validation``.
    """
    raw = land(spark, root, f"{work}/raw")
    stage_raw_zone(raw, f"{work}/staging", f"{work}/quarantine")
    lake_root = f"{work}/lake"
    lake_jobs.build_lake(spark, lk.read_staging(spark, f"{work}/staging"), lake_root)
    report = q.validate_lake(spark, lk.read_lake(spark, lake_root), expected)
    report.write.mode("overwrite").parquet(f"{work}/validation")
    rep = spark.read.parquet(f"{work}/validation")
    per_table = rep.where(F.col("check").isin("schema", "rows")).groupBy("table_name").agg(
        F.max(F.when(F.col("check") == "rows", F.col("value"))).alias("rows"),
        F.bool_and("passed").alias("passed"),
    )
    names = spark.createDataFrame([(t,) for t in LAKE_TABLES], "table_name string")
    return names.join(per_table, "table_name", "left").select("table_name", "rows", "passed")
