"""Streaming lake build: keep the six lake tables current as staged frames arrive.

Three Structured Streaming queries share one source folder of staged frame
files and each keeps its own checkpoint, so any of them can be stopped and
restarted without loss or repeats:

* facts - bodyStyle, color, makeModelYear and country: every detection of
  every micro-batch is appended.
* car and plate - ``dropDuplicates`` on the grouping key with no watermark:
  the key set lives in the state store, on the executors' disks, so a key
  seen in any earlier batch is never emitted again, however late its time.

Sinks are ``foreachBatch`` writers that partition each table by
``event_date`` and by the micro-batch id and use dynamic partition
overwrite: a batch that is replayed after a failure rewrites exactly its own
partitions, which makes the write idempotent. Ids hold the batch's number
above a number of the row within its batch, so they are unique across batches.

Files of many batches may be merged while no stream runs. Merged rows lie in a
partition whose negative number tells the last batch in it. A stream that
starts again writes to the merged lake and leaves out a batch that it holds.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platelake.operators.frames import explode_detections
from platelake.operators.tables import (
    CAR_KEY, PLATE_KEY, body_style_rows, car_sightings, color_rows, country_rows,
    flatten_detections, make_model_year_rows, plate_sightings,
)
from platelake.plans.jobs import TABLE_FIELDS
from platelake.plans.lake_jobs import write_tables_concurrently
from platelake.schema import EVENT_DATE, LAKE_COLUMNS, LAKE_TABLES, lake_schema, staging_schema
from platelake.session import keep_state_on_disk, stream_session
from platelake.sources.lake import read_table, table_path, write_table
from platelake.sources.versions import current

BATCH = "batch_id"
# Rows that a batch may have, as a power of two; this leaves ids for eight million batches.
_ID_BITS = 40

_FACTS = {
    "bodyStyle": body_style_rows,
    "color": color_rows,
    "makeModelYear": make_model_year_rows,
    "country": country_rows,
}


def _task_starts(df: DataFrame) -> DataFrame:
    """How many rows lie in the tasks before each one; one row per task.

    ``df`` has to be persisted, or its tasks could change before its rows are numbered.
    The result no longer refers to ``df``: joined with it, Spark would compute it from the stream again.
    """
    tasks = df.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows")).orderBy("task").collect()
    starts = accumulate((task["rows"] for task in tasks), initial=0)
    return df.sparkSession.createDataFrame([(task["task"], start) for task, start in zip(tasks, starts)], "_task int, _start long")


def _with_batch_id(df: DataFrame, table: str, batch_id: int, starts: DataFrame | None = None) -> DataFrame:
    """Number the rows of a batch without gaps, in a range of ids that only this batch uses.

    A batch that is processed again gets the same range and replaces its own
    rows. Rows are counted per task first, unless ``starts`` has the counts, so any number of tasks will do.
    """
    cols = [c for c, _ in LAKE_COLUMNS[table]]
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = df.withColumns({"_task": F.spark_partition_id(), "_place": place}).join(F.broadcast(_task_starts(df) if starts is None else starts), "_task")
    ident = F.lit(batch_id << _ID_BITS) + F.col("_start") + F.col("_place")
    return numbered.select(ident.alias(cols[0]), *cols[1:], EVENT_DATE, F.lit(batch_id).cast("bigint").alias(BATCH))


def stored_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table with its partition columns; the batch is null in tables that no stream wrote."""
    return spark.read.schema(lake_schema(table, with_event_date=True).add(BATCH, "long")).parquet(table_path(root, table))


def merged_batches(last: int) -> int:
    """The partition number of merged rows, ``last`` being the last batch among them."""
    return -last - 1


def last_batch() -> Column:
    """The last batch among rows, merged ones included."""
    return F.max(F.greatest(F.col(BATCH), -F.col(BATCH) - 1))


def _last_merged(spark: SparkSession, root: str, table: str) -> int:
    """The last batch that merged files of a table hold; -1 if there are none."""
    try:
        merged = stored_rows(spark, root, table).where(F.col(BATCH) < 0).agg(last_batch()).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1
    return -1 if merged is None else merged


def _write_batch(rows: DataFrame, tables: dict[str, Callable[[DataFrame], DataFrame]], root: str, batch_id: int) -> None:
    """Write the tables that are made of a batch's rows, all at once and with few files a day.

    Each table takes one row from each of ``rows``, so they are counted once for all.
    """
    # Spark turns adaptive execution off for a stream with state. Its rows are
    # fixed by now, and without it each task would write a file for every day.
    conf, adaptive = rows.sparkSession.conf, "spark.sql.adaptive.enabled"
    before = conf.get(adaptive)
    conf.set(adaptive, True)
    rows.persist()
    try:
        starts = _task_starts(rows)
        write_tables_concurrently({
            table: (lambda t=table, make=make: write_table(
                _with_batch_id(make(rows), t, batch_id, starts), table_path(root, t), [EVENT_DATE, BATCH], dynamic=True
            )) for table, make in tables.items()
        })
    finally:
        rows.unpersist()
        conf.set(adaptive, before)


def staged_frame_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                        plate_fields: list[str] | None = None) -> DataFrame:
    """Staged frame files arriving in ``source``, oldest first, narrowed to ``plate_fields`` when given."""
    reader = stream_session(spark).readStream.schema(staging_schema(plate_fields)).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query) -> None:
    query.awaitTermination()


def stream_facts(spark: SparkSession, source: str, root: str, checkpoint: str,
                 max_files_per_trigger: int | None = None, trigger_once: bool = False) -> None:
    """Append every detection to the four per-detection tables."""
    det = explode_detections(staged_frame_stream(spark, source, max_files_per_trigger))
    folder = current(spark, root)
    merged = {table: _last_merged(spark, folder, table) for table in _FACTS}

    def write(batch: DataFrame, batch_id: int) -> None:
        missing = {table: rows for table, rows in _FACTS.items() if batch_id > merged[table]}
        if missing:
            _write_batch(flatten_detections(batch), missing, folder, batch_id)

    writer = det.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/facts")
    _start(writer, trigger_once)


def _start(writer, trigger_once: bool) -> None:
    writer = writer.trigger(once=True) if trigger_once else writer.trigger(availableNow=True)
    _run(writer.start())


def stream_deduplicated(spark: SparkSession, source: str, root: str, checkpoint: str, table: str,
                        max_files_per_trigger: int | None = None, trigger_once: bool = False) -> None:
    """Append car or plate rows whose grouping key was never seen before."""
    if table not in ("car", "plate"):
        raise ValueError(f"{table} is not deduplicated")
    det = explode_detections(staged_frame_stream(spark, source, max_files_per_trigger, TABLE_FIELDS[table]))
    keep_state_on_disk(det.sparkSession)
    if table == "car":
        rows = car_sightings(det).dropDuplicates(CAR_KEY)
    else:
        rows = plate_sightings(det).dropDuplicates(PLATE_KEY)

    folder = current(spark, root)
    merged = _last_merged(spark, folder, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id > merged:
            _write_batch(batch, {table: lambda rows: rows}, folder, batch_id)
        else:  # its keys still have to reach the state
            batch.write.format("noop").mode("overwrite").save()

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/{table}")
    _start(writer, trigger_once)


def stream_lake(spark: SparkSession, source: str, root: str, checkpoint: str,
                max_files_per_trigger: int | None = None, trigger_once: bool = False) -> DataFrame:
    """Process all frames available in ``source`` into the six tables; return their row counts."""
    limits = (max_files_per_trigger, trigger_once)
    write_tables_concurrently({
        "facts": lambda: stream_facts(spark, source, root, checkpoint, *limits),
        "car": lambda: stream_deduplicated(spark, source, root, checkpoint, "car", *limits),
        "plate": lambda: stream_deduplicated(spark, source, root, checkpoint, "plate", *limits),
    })
    parts = [
        read_table(spark, current(spark, root), t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in LAKE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stream_plate_table(spark: SparkSession, source: str, root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, trigger_once: bool = False) -> DataFrame:
    """Deduplicated plate sightings across all batches; returns the plate table read back."""
    stream_deduplicated(spark, source, root, checkpoint, "plate", max_files_per_trigger, trigger_once)
    return read_table(spark, current(spark, root), "plate")
