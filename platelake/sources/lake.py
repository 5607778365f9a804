"""Reading and writing lake and staging tables.

Storage is Parquet partitioned by the derived ``event_date`` (one folder per
UTC day). Partitioning by the full timestamp, as the historical job did,
makes one folder per instant and turns microsecond values into text on read;
a day partition keeps ``createDateTime`` as typed data and still lets
readers prune by time. ``partition_by="createDateTime"`` remains available.

Writes put a ``rebalance`` hint on the partition column: adaptive execution
then sizes the write tasks so that each day is written as a few files of the
advisory size, and a day holding a large share of the rows is split across
several tasks instead of one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platelake.functions import utc_text
from platelake.schema import EVENT_DATE, LAKE_TABLES, lake_schema, staging_schema


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | list[str] | None = EVENT_DATE,
    mode: str = "overwrite",
    dynamic: bool = False,
) -> None:
    """Write Parquet partitioned by ``partition_by``.

    ``mode="overwrite"`` replaces the whole table; with ``dynamic=True`` only
    the partitions present in ``df`` are replaced and all others keep their
    files untouched.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    out = df.hint("rebalance", *cols) if cols else df
    writer = out.write.mode(mode)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)


def read_table(spark: SparkSession, root: str, table: str, with_event_date: bool = False) -> DataFrame:
    """Read a lake table with its declared schema.

    The declared schema means an empty table reads as zero rows instead of
    failing schema inference, and the partition column keeps its type.
    """
    schema = lake_schema(table, with_event_date=True)
    df = spark.read.schema(schema).parquet(table_path(root, table))
    # Streamed tables carry an extra storage-only partition level; keep the declared columns.
    names = [f.name for f in schema.fields if with_event_date or f.name != EVENT_DATE]
    return df.select(*names)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Read staged frames (nested) with the declared schema, including event_date."""
    schema = staging_schema()
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_lake(spark: SparkSession, root: str, with_event_date: bool = False) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t, with_event_date) for t in LAKE_TABLES}


_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_tables(spark: SparkSession, root: str, database: str, location: str | None = None) -> DataFrame:
    """Register the six lake tables under ``database`` and make every partition visible.

    Returns one row per table with the row count obtained by querying the
    table by name through the catalog.
    """
    if not _IDENT.match(database):
        raise ValueError(f"invalid database name: {database!r}")
    create = f"CREATE DATABASE IF NOT EXISTS `{database}`"
    if location:
        create += f" LOCATION {_sql_string(location)}"
    spark.sql(create)
    counts = []
    for table in LAKE_TABLES:
        schema = lake_schema(table, with_event_date=True)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        name = f"`{database}`.`{table}`"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet "
            f"PARTITIONED BY ({EVENT_DATE}) LOCATION {_sql_string(table_path(root, table))}"
        )
        spark.catalog.recoverPartitions(f"{database}.{table}")
        counts.append(
            spark.table(f"{database}.{table}").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def as_text_columns(df: DataFrame) -> DataFrame:
    """Every column as text that reads back to the stored value (times in UTC)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = utc_text(c)
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str) -> None:
    """Persist a result as a headed CSV file set; nulls become empty fields, texts stay as they are."""
    as_text_columns(df).write.mode("overwrite").options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, escape='"'
    ).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a headed CSV file set back with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(header=True, multiLine=True, nullValue="\u0001", escape='"').csv(path)
