"""Merging the many small files that frequent loads leave in a lake.

The merged tables are a new version of the lake, so readers see every row once
throughout. This rewrites all six tables if any day needs it: run it when the
files of many loads have piled up, and delete earlier versions when nobody
reads them any more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelake.plans.lake_jobs import write_tables_concurrently
from platelake.plans.migration import is_historical
from platelake.schema import EVENT_DATE, LAKE_COLUMNS, LAKE_TABLES
from platelake.session import written
from platelake.sources.lake import table_path
from platelake.sources.versions import current, new_version
from platelake.streaming.lake import BATCH, last_batch, merged_batches, stored_rows


def _days(spark: SparkSession, folder: str, target_bytes: int) -> DataFrame:
    """Rows, files, bytes and files under half the target size of each table and day, and the last batch in it."""
    parts = [
        stored_rows(spark, folder, table).select(
            F.lit(table).alias("table_name"), EVENT_DATE, BATCH, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
        ) for table in LAKE_TABLES
    ]
    files = reduce(DataFrame.unionByName, parts).groupBy("table_name", EVENT_DATE, "file", "size").agg(
        F.count("*").alias("rows"), last_batch().alias("last_batch")
    )
    return written(files.groupBy("table_name", EVENT_DATE).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"),
        F.count(F.when(F.col("size") * 2 < target_bytes, 1)).alias("small"), F.max("last_batch").alias("last_batch"),
    ), "lake-files")


def _merge(spark: SparkSession, source: str, folder: str, table: str, days: DataFrame, target_bytes: int) -> None:
    """Write a table anew with files of the target size or more, one for a smaller day.

    A day with several small files gets fewer files than before in any case, so repeating this comes to an end.
    """
    crowded = (F.col("small") > 1).cast("long")
    pieces = F.greatest(F.least(F.floor(F.col("bytes") / target_bytes), F.col("files") - crowded), F.lit(1))
    own = days.where(F.col("table_name") == table)
    # One row per day.
    planned = F.broadcast(own.select(F.col(EVENT_DATE).alias("_day"), pieces.alias("_pieces")))
    total, last = own.agg(F.coalesce(F.sum(pieces), F.lit(1)), F.max("last_batch")).first()
    names = [name for name, _ in LAKE_COLUMNS[table]]
    rows = stored_rows(spark, source, table)
    dealt = rows.join(planned, rows[EVENT_DATE].eqNullSafe(F.col("_day"))).repartition(
        total, EVENT_DATE, F.pmod(F.xxhash64(names[0]), F.col("_pieces"))
    )
    if last is None:
        out, levels = dealt.select(*names, EVENT_DATE), [EVENT_DATE]
    else:
        out, levels = dealt.select(*names, EVENT_DATE, F.lit(merged_batches(last)).alias(BATCH)), [EVENT_DATE, BATCH]
    out.write.partitionBy(*levels).parquet(table_path(folder, table))


def compact_lake(spark: SparkSession, root: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Publish the lake with fewer files, until no day of a table has two under half the target size.

    Rows, ids included, stay as they are. Streams that fill the lake must not
    run meanwhile; started again, they go on with the merged lake. Returns for
    each table and day the rows read back and the files before and after. A
    lake without crowded days is left alone; one of the historical job has to
    be migrated first.
    """
    if is_historical(spark, current(spark, root)):
        raise ValueError("the lake has the historical column names; migrate it first")
    before = days = _days(spark, current(spark, root), target_bytes)
    while not days.where("small > 1").isEmpty():
        source = current(spark, root)
        with new_version(spark, root) as folder:
            write_tables_concurrently({
                table: (lambda t=table: _merge(spark, source, folder, t, days, target_bytes)) for table in LAKE_TABLES
            })
            merged = _days(spark, folder, target_bytes)
            keys = ["table_name", EVENT_DATE, "rows"]
            if not days.select(keys).exceptAll(merged.select(keys)).isEmpty():
                raise RuntimeError("the merged tables do not have the rows of the lake")
        days = merged
    earlier = before.select(F.col("table_name").alias("_table"), F.col(EVENT_DATE).alias("_day"), F.col("files").alias("files_before"))
    return days.join(earlier, (F.col("table_name") == F.col("_table")) & F.col(EVENT_DATE).eqNullSafe(F.col("_day"))).select(
        "table_name", EVENT_DATE, "rows", "files_before", F.col("files").alias("files_after")
    )
