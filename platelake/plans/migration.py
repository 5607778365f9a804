"""Repair of lakes that the historical job wrote, and comparison of two lakes.

That job put the confidence of ``makeModelYear`` under ``model`` and the model
under ``Confidence``, swapped plate text and make in ``car``, and named the id
of ``plate`` otherwise. The swapped columns of ``car`` are both text, so a
single table does not show it. But one job wrote all six tables, and the id
column of ``plate`` tells which.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platelake.operators.quality import schema_report
from platelake.schema import EVENT_DATE, LAKE_COLUMNS, LAKE_TABLES
from platelake.sources.lake import read_table, table_path, write_table
from platelake.sources.versions import current, new_version

OLD_PLATE_ID = "plateWarpedBox_id"

#: For each table, the old column that holds what now has another name.
_OLD_NAMES = {
    "makeModelYear": {"model": "Confidence", "Confidence": "model"},
    "car": {"plateText": "make", "make": "plateText"},
    "plate": {"plate_id": OLD_PLATE_ID},
}


def stored_table(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """A table with the columns and types of its files; None if it has no files."""
    try:
        return spark.read.parquet(table_path(folder, table))
    except AnalysisException as error:
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
        return None


def is_historical(spark: SparkSession, folder: str) -> bool:
    """Whether the historical job wrote the lake in ``folder``."""
    plate = stored_table(spark, folder, "plate")
    return plate is not None and OLD_PLATE_ID in plate.columns


def migrate_lake(spark: SparkSession, root: str, expected: DataFrame) -> DataFrame:
    """Put every value of a historical lake under its right name; leave any other lake as it is.

    The repaired tables are written beside the old ones and published
    together, after their columns have been compared with ``expected``. So a
    run that breaks off changes nothing for readers, and running it again
    starts over. Ids and all other values are kept. Returns the columns that
    could be wrong, of all rows of the three tables.
    """
    source = current(spark, root)
    if is_historical(spark, source):
        with new_version(spark, root) as folder:
            for table in LAKE_TABLES:
                old = stored_table(spark, source, table)
                old_name = _OLD_NAMES.get(table, {})
                write_table(
                    old.select(*(F.col(old_name.get(name, name)).alias(name) for name, _ in LAKE_COLUMNS[table]), EVENT_DATE),
                    table_path(folder, table),
                )
            written = {table: stored_table(spark, folder, table) for table in LAKE_TABLES}
            wrong = [row["table_name"] for row in schema_report(spark, written, expected).where("not matches").collect()]
            if wrong:
                raise ValueError(f"migrated tables do not have the expected columns: {sorted(set(wrong))}")
    return renamed_values(spark, current(spark, root))


def renamed_values(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the three tables with the columns that the historical job confused, null where a table has none."""
    columns = {"plateText": "string", "make": "string", "model": "string", "year": "string", "Confidence": "double", "createDateTime": "timestamp"}
    parts = []
    for table in _OLD_NAMES:
        rows = read_table(spark, folder, table)
        parts.append(rows.select(F.lit(table).alias("table_name"), *(
            (F.col(name) if name in rows.columns else F.lit(None).cast(kind)).alias(name) for name, kind in columns.items()
        )))
    return parts[0].union(parts[1]).union(parts[2])


#: Columns that may differ between equally right builds: ids, and what depends on the sighting that stands for a row.
_OPEN = {table: {columns[0][0], OLD_PLATE_ID} for table, columns in LAKE_COLUMNS.items()}
for _table in ("car", "plate"):
    _OPEN[_table] |= {"frame_id"} | {name for name, kind in LAKE_COLUMNS[_table] if kind == "double"}


def _comparable(column: str, kind: T.DataType) -> Column:
    """The value as text that is equal only for equal values, whatever their number type."""
    value = F.col(column)
    if isinstance(kind, T.StringType):
        return F.concat(F.lit("text "), value)
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        whole = (value == F.floor(value)) & (F.abs(value) < 2**53)
        return F.concat(F.lit("number "), F.when(whole, F.floor(value).cast("string")).otherwise(value.cast("string")))
    if isinstance(kind, T.NumericType):
        return F.concat(F.lit("number "), value.cast("string"))
    if isinstance(kind, T.TimestampType):
        return F.concat(F.lit("time "), F.unix_micros(value).cast("string"))
    return F.concat(F.lit(f"{kind.simpleString()} "), value.cast("string"))


def compare_lakes(spark: SparkSession, old: str, new: str) -> DataFrame:
    """How many values and rows only the old or only the new lake has, for each table and column.

    Both are folders of six tables. Columns are matched by name; a row with a
    null ``column_name`` compares whole rows. Repeated values count as often
    as they occur, their order does not matter.
    """
    parts = []
    for table in LAKE_TABLES:
        names = [name for name, _ in LAKE_COLUMNS[table] if name not in _OPEN[table]]
        sides = []
        for folder, side in ((old, 1), (new, -1)):
            stored = stored_table(spark, folder, table)
            rows = read_table(spark, new, table).limit(0) if stored is None else stored
            kinds = {f.name: f.dataType for f in rows.schema.fields}
            values = [_comparable(name, kinds[name]) if name in kinds else F.lit("no column") for name in names]
            sides.append(rows.select(F.array(*values).alias("row"), F.lit(side).alias("n")))
        # Rows that both lakes hold equally often add nothing to any column's difference.
        differing = sides[0].union(sides[1]).groupBy("row").agg(F.sum("n").alias("n")).where("n <> 0")
        # Each whole row is counted by now, so only its side still matters.
        compared = F.array(
            F.struct(F.lit(None).cast("string").alias("column_name"), F.when(F.col("n") > 0, "old").otherwise("new").alias("value")),
            *(F.struct(F.lit(name).alias("column_name"), F.get("row", F.lit(i)).alias("value")) for i, name in enumerate(names)),
        )
        parts.append(differing.select(F.lit(table).alias("table_name"), "n", F.inline(compared)))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.union(part)
    found = stacked.groupBy("table_name", "column_name", "value").agg(F.sum("n").alias("n")).groupBy("table_name", "column_name").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("only_old"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("only_new")
    )
    listed = spark.createDataFrame(
        [(t, name) for t, columns in LAKE_COLUMNS.items() for name in (None, *(c for c, _ in columns if c not in _OPEN[t]))],
        "table_name string, column_name string",
    )
    same = (listed["table_name"] == found["table_name"]) & listed["column_name"].eqNullSafe(found["column_name"])
    nothing = lambda name: F.coalesce(found[name], F.lit(0)).alias(name)
    return listed.join(found, same, "left").select(listed["table_name"], listed["column_name"], nothing("only_old"), nothing("only_new"))
