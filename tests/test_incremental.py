"""Incremental refresh and streaming restarts equal a full batch build."""

import os

from pyspark.sql import functions as F

from platelake.operators.frames import with_event_time
from platelake.plans import jobs, lake_jobs
from platelake.schema import FRAME_SCHEMA, LAKE_TABLES
from platelake.sources import lake as lk
from platelake.streaming import lake as st_lake

COLS = [f.name for f in FRAME_SCHEMA.fields]


def _ordered_frames(spark, sf):
    return jobs.read_frames(spark, sf).select("*", F.col("_metadata.row_index").alias("row_pos"))


def _counts_by_day(spark, root):
    out = {}
    for t in LAKE_TABLES:
        for r in lk.read_table(spark, root, t, with_event_date=True).groupBy("event_date").count().collect():
            out[(t, r["event_date"])] = r["count"]
    return out


def _files(folder):
    found = {}
    for dirpath, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(dirpath, n)
            found[p] = os.stat(p).st_mtime_ns
    return found


def test_refresh_equals_full_rebuild_and_leaves_other_days(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.001"
    frames = _ordered_frames(spark, sf)
    total = frames.count()
    k = (2 * total) // 3
    earlier = frames.where(F.col("row_pos") < k).select(*COLS)
    newer = frames.where(F.col("row_pos") >= k).select(*COLS)
    lake_jobs.stage_frames(earlier, f"{scratch}/staging")
    lake_jobs.build_lake(spark, lk.read_staging(spark, f"{scratch}/staging"), f"{scratch}/lake")
    before = _files(f"{scratch}/lake")
    touched = {r[0] for r in with_event_time(newer).where(F.size("plates") > 0).select("event_date").distinct().collect()}
    lake_jobs.refresh_lake_days(spark, f"{scratch}/staging", newer, f"{scratch}/lake", load_id="second")
    # Repeating the same load (as after a failure) must not stage it twice.
    result = {(r["table_name"], r["event_date"]): r["rows"] for r in lake_jobs.refresh_lake_days(
        spark, f"{scratch}/staging", newer, f"{scratch}/lake", load_id="second").collect()}
    lake_jobs.build_lake(spark, jobs.read_frames(spark, sf), f"{scratch}/full")
    assert result == _counts_by_day(spark, f"{scratch}/full")
    after = _files(f"{scratch}/lake")
    for path, mtime in before.items():
        day = [p for p in path.split(os.sep) if p.startswith("event_date=")]
        if day and day[0] not in {f"event_date={d}" for d in touched} | {"event_date=__HIVE_DEFAULT_PARTITION__"}:
            assert after.get(path) == mtime, path
    for t in LAKE_TABLES:
        ids = lk.read_table(spark, f"{scratch}/lake", t).select(lk.read_table(spark, f"{scratch}/lake", t).columns[0])
        assert ids.distinct().count() == ids.count()


def test_stream_lake_survives_restarts(spark, data_dir, scratch):
    sf = f"{data_dir}/sf0.001"
    frames = _ordered_frames(spark, sf)
    total = frames.count()
    source = f"{scratch}/arriving"
    chunks = 3
    size = -(-total // chunks)
    for i in range(chunks):
        part = frames.where((F.col("row_pos") >= i * size) & (F.col("row_pos") < (i + 1) * size)).select(*COLS)
        with_event_time(part).drop("createDateTime").coalesce(1).write.mode("append").parquet(source)
        # One micro-batch per run: every chunk is a stop and a restart.
        st_lake.stream_lake(spark, source, f"{scratch}/lake", f"{scratch}/ckpt", max_files_per_trigger=1,
                            trigger_once=True)
    # A restart with nothing new must not repeat anything.
    streamed = {r["table_name"]: r["rows"] for r in
                st_lake.stream_lake(spark, source, f"{scratch}/lake", f"{scratch}/ckpt").collect()}
    built = {r["table_name"]: r["rows"] for r in jobs.build_lake(spark, sf).collect()}
    assert streamed == built
    plate = lk.read_table(spark, f"{scratch}/lake", "plate")
    assert plate.select("plate_id").distinct().count() == plate.count()
    assert plate.dropDuplicates(["plateText", "countryName", "createDateTime"]).count() == plate.count()
