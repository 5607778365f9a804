"""Lake jobs: stage frames, build the six tables, refresh changed days.

``build_lake`` reads staging once: the exploded detections, flattened to the
values the tables use, are persisted and the six table writes read that copy. The four per-detection tables are
projections of it; car and plate each add one shuffle for their dedup.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelake.operators.frames import explode_detections, with_event_time
from platelake.operators.tables import flatten_detections, lake_table
from platelake.schema import EVENT_DATE, FRAME_SCHEMA, LAKE_COLUMNS, LAKE_TABLES
from platelake.sources.lake import read_staging, read_table, table_path, write_table
from platelake.sources.versions import current, new_version

LOAD_ID = "load_id"


def stage_frames(frames: DataFrame, path: str, load_id: str = "initial", replace_all: bool = True) -> None:
    """Write nested frames to staging Parquet, partitioned by UTC event date and load.

    ``replace_all=True`` replaces the whole staging folder. Otherwise only
    this load's partitions are (re)written, so repeating a load after a
    failure replaces its own files instead of staging its frames twice.
    """
    staged = with_event_time(frames.select(*[f.name for f in FRAME_SCHEMA.fields])).drop("createDateTime")
    staged = staged.withColumn(LOAD_ID, F.lit(load_id))
    write_table(staged, path, [EVENT_DATE, LOAD_ID], mode="overwrite", dynamic=not replace_all)


def lake_counts(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        read_table(spark, root, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in LAKE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_tables_concurrently(writes: dict[str, callable]) -> None:
    """Run independent table writes as concurrent Spark jobs.

    Each write is its own job; submitting them together lets the scheduler
    fill idle task slots of one write (a small day, a short dedup stage)
    with tasks of another instead of running six jobs back to back.
    """
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(fn) for fn in writes.values()]:
            future.result()


def build_lake(spark: SparkSession, staging: DataFrame, root: str) -> DataFrame:
    """Write the six lake tables under ``root`` (replacing earlier contents).

    Staging is read once: the exploded detections are persisted and every
    table write reads that copy. Returns each table's row count as read back
    from storage.
    """
    det = flatten_detections(explode_detections(staging)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        det.count()
        write_tables_concurrently({
            table: (lambda t=table: write_table(lake_table(det, t), table_path(root, t)))
            for table in LAKE_TABLES
        })
    finally:
        det.unpersist()
    return lake_counts(spark, root)


def publish_lake(spark: SparkSession, staging: DataFrame, root: str) -> DataFrame:
    """Build the six tables apart from the published ones, then switch readers to all of them at once.

    A build that fails leaves the published lake as it was. Returns each
    published table's row count.
    """
    with new_version(spark, root) as folder:
        build_lake(spark, staging, folder)
    return lake_counts(spark, current(spark, root))


def _max_id(spark: SparkSession, root: str, table: str):
    id_col = LAKE_COLUMNS[table][0][0]
    row = read_table(spark, root, table).agg(F.max(id_col)).first()
    return row[0]


def refresh_lake_days(spark: SparkSession, staging_path: str, new_frames: DataFrame, root: str,
                      load_id: str) -> DataFrame:
    """Merge a new batch into staging and the lake, rebuilding only the days it touches.

    Safe to repeat after a failure at any step: the batch is staged under its
    ``load_id`` (replacing that load's files only) and each touched day is
    rebuilt from staging as a whole.

    1. The batch is added to staging under ``load_id``.
    2. The event dates of its detections (null included) are the touched days;
       there is one per calendar day, so the list is small.
    3. Those days are rebuilt from the whole staging data and written with
       dynamic partition overwrite: other days keep their files untouched.
       New ids start above the table's current maximum, so they cannot
       collide with ids on untouched days.

    Returns (table_name, event_date, rows) for every table and day present.
    """
    new_frames = new_frames.select(*[f.name for f in FRAME_SCHEMA.fields])
    touched_rows = (
        explode_detections(new_frames).select(EVENT_DATE).distinct().collect()
    )
    touched = [r[0] for r in touched_rows]
    stage_frames(new_frames, staging_path, load_id, replace_all=False)
    if touched:
        staged = read_staging(spark, staging_path)
        dated = [d for d in touched if d is not None]
        cond = F.col(EVENT_DATE).isin(dated) if dated else F.lit(False)
        if any(d is None for d in touched):
            cond = cond | F.col(EVENT_DATE).isNull()
        det = flatten_detections(explode_detections(staged.where(cond))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            det.count()
            bases = {}
            for table in LAKE_TABLES:
                current = _max_id(spark, root, table)
                bases[table] = 0 if current is None else current + 1
            write_tables_concurrently({
                table: (lambda t=table: write_table(
                    lake_table(det, t, id_base=bases[t]), table_path(root, t), dynamic=True))
                for table in LAKE_TABLES
            })
        finally:
            det.unpersist()
    parts = [
        read_table(spark, root, t, with_event_date=True)
        .groupBy(EVENT_DATE).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), EVENT_DATE, "rows")
        for t in LAKE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
