"""Merging the files of a lake that a stream fills, and going on with the stream."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from platelake.operators.tables import lake_table
from platelake.operators.frames import explode_detections, with_event_time
from platelake.plans import compaction, jobs, lake_jobs
from platelake.schema import LAKE_TABLES
from platelake.sources import lake, versions
from platelake.streaming import lake as streams


def _rows(spark, root):
    tables = lake.read_lake(spark, versions.current(spark, root), with_event_date=True)
    return {name: Counter(map(tuple, rows.collect())) for name, rows in tables.items()}


def _arrive(frames, folder, part):
    days = frames.where(F.pmod(F.xxhash64("frame_id"), F.lit(4)) == part).where(F.col("timestamp").rlike("^2025-01-0[6-8]|^n"))
    with_event_time(days).drop("createDateTime").coalesce(1).write.mode("append").parquet(folder)


def test_streams_go_on_with_the_merged_lake(spark, data_dir, scratch):
    frames = jobs.read_frames(spark, f"{data_dir}/sf0.01")
    source, root, checkpoint = (f"{scratch}/{name}" for name in ("arriving", "lake", "checkpoints"))
    stream = lambda: streams.stream_lake(spark, source, root, checkpoint, max_files_per_trigger=1)
    for part in range(3):
        _arrive(frames, source, part)
    stream()
    before, reader = _rows(spark, root), lake.read_table(spark, root, "color")
    found = compaction.compact_lake(spark, root).collect()
    assert _rows(spark, root) == before and reader.count() == before["color"].total() > 0
    assert {r["table_name"] for r in found} == set(LAKE_TABLES)
    assert all(r["files_after"] == 1 <= r["files_before"] for r in found) and max(r["files_before"] for r in found) >= 3
    per_day = Counter()
    for table, rows in before.items():
        for row, count in rows.items():
            per_day[table, row[-1]] += count
    assert {(r["table_name"], r["event_date"]): r["rows"] for r in found} == per_day

    published = versions.published(spark, root)
    again = compaction.compact_lake(spark, root)
    assert all(r["files_before"] == r["files_after"] == 1 for r in again.collect()) and versions.published(spark, root) == published

    # The last batch is processed again, as after a stop before its commit.
    for commit in Path(checkpoint).glob("*/commits/*2*"):
        commit.unlink()
    stream()
    assert _rows(spark, root) == before
    _arrive(frames, source, 3)
    stream()
    after = _rows(spark, root)
    arrived = explode_detections(spark.read.parquet(source))
    assert {name: rows.total() for name, rows in after.items()} == {name: lake_table(arrived, name).count() for name in LAKE_TABLES}
    assert all(before[name] <= after[name] for name in LAKE_TABLES)
    compaction.compact_lake(spark, root)
    assert _rows(spark, root) == after


def test_large_days_keep_files_of_the_target_size(spark, data_dir, scratch):
    frames = jobs.read_frames(spark, f"{data_dir}/sf0.01").withColumn("timestamp", F.lit("2025-01-06"))
    for table in LAKE_TABLES:
        lake_table(explode_detections(frames.repartition(9)), table).withColumn("event_date", F.lit("2025-01-06").cast("date")).repartition(
            30
        ).write.partitionBy("event_date").parquet(lake.table_path(scratch, table))
    before, target = _rows(spark, scratch), 30_000
    compaction.compact_lake(spark, scratch, target)
    assert _rows(spark, scratch) == before
    for table in LAKE_TABLES:
        sizes = [path.stat().st_size for path in Path(lake.table_path(versions.current(spark, scratch), table)).rglob("*.parquet")]
        assert sum(size * 2 < target for size in sizes) <= 1
    assert len(sizes) > 1


def test_empty_and_historical_lakes(spark, data_dir, scratch):
    frames = jobs.read_frames(spark, f"{data_dir}/sf0.001").limit(5)
    lake_jobs.build_lake(spark, frames.limit(0), f"{scratch}/empty")
    assert compaction.compact_lake(spark, f"{scratch}/empty").count() == 0
    lake.write_table(lake_table(explode_detections(frames), "plate", legacy=True), f"{scratch}/old/plate")
    with pytest.raises(ValueError, match="migrate"):
        compaction.compact_lake(spark, f"{scratch}/old")
