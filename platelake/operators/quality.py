"""Data-quality checks over the built lake: schema, row counts, integrity.

Checks return DataFrames rather than printing or raising, so a failed check
is a row with ``passed = false`` and the job carries on.

The integrity check asks whether every car row has a bodyStyle row with the
same body style and event time. Both sides are first reduced to their
distinct keys (with a count on the car side) by partial aggregation, so the
anti join compares one row per key: a key shared by a large share of the
rows - the null-time group, for instance - cannot skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platelake.functions import utc_date
from platelake.operators.traffic import CAR_KEYS_CTE_SQL
from platelake.schema import EVENT_DATE, LAKE_COLUMNS, LAKE_TABLES


def expected_lake_columns(spark: SparkSession) -> DataFrame:
    """The lake's expected schema as (table_name, position, column_name, data_type)."""
    rows = [
        (table, pos, name, kind)
        for table in LAKE_TABLES
        for pos, (name, kind) in enumerate(LAKE_COLUMNS[table], start=1)
    ]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def _actual_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    # Schemas are driver-side metadata; this builds a few dozen rows.
    rows = [
        (table, f.name, f.dataType.simpleString(), pos)
        for table, df in tables.items()
        for pos, f in enumerate((f for f in df.schema.fields if f.name != EVENT_DATE), start=1)
    ]
    schema = "table_name string, column_name string, actual_type string, actual_position int"
    return spark.createDataFrame(rows, schema)


def schema_report(spark: SparkSession, tables: dict[str, DataFrame], expected: DataFrame) -> DataFrame:
    """Stored columns and types of each table against the expected lake schema."""
    actual = _actual_columns(spark, tables)
    exp = expected.select(
        "table_name", "column_name",
        F.col("data_type").alias("expected_type"),
        F.col("position").cast("int").alias("expected_position"),
    )
    joined = exp.join(actual, ["table_name", "column_name"], "full_outer")
    matches = (
        F.col("expected_type").isNotNull() & F.col("actual_type").isNotNull()
        & F.col("expected_position").isNotNull() & F.col("actual_position").isNotNull()
        & (F.col("expected_type") == F.col("actual_type"))
        & (F.col("expected_position") == F.col("actual_position"))
    )
    return joined.select(
        "table_name", "column_name", "expected_type", "actual_type",
        "expected_position", "actual_position",
        F.coalesce(matches, F.lit(False)).alias("matches"),
    )


def row_count(df: DataFrame) -> DataFrame:
    """Global row count as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def row_count_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table and whether it is empty."""
    parts = [
        row_count(df).select(F.lit(name).alias("table_name"), "rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rows", (F.col("rows") == 0).alias("empty"))


def orphans(child: DataFrame, parent: DataFrame, key_pairs: list[tuple[str, str]], null_safe: bool = False) -> DataFrame:
    """Child rows with no parent row on all key pairs (left anti equi-join).

    With ``null_safe=False`` a null key never matches.
    """
    cond = None
    p = parent.select(*[F.col(pk).alias(f"__p_{i}") for i, (_, pk) in enumerate(key_pairs)]).distinct()
    for i, (ck, _) in enumerate(key_pairs):
        left, right = F.col(ck), F.col(f"__p_{i}")
        term = left.eqNullSafe(right) if null_safe else (left == right)
        cond = term if cond is None else cond & term
    return child.join(p, cond, "left_anti")


_CAR_TO_BODY = [("bodyStyle", "Name"), ("createDateTime", "createDateTime")]


def _orphan_key_counts(car: DataFrame, body_style: DataFrame, null_safe: bool) -> DataFrame:
    car_keys = car.groupBy("bodyStyle", "createDateTime").agg(F.count(F.lit(1)).alias("n"))
    parent = body_style.select("Name", "createDateTime")
    return orphans(car_keys, parent, _CAR_TO_BODY, null_safe)


def orphan_count(car: DataFrame, body_style: DataFrame, null_safe: bool = False) -> DataFrame:
    """One row: the number of orphan car rows."""
    return _orphan_key_counts(car, body_style, null_safe).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphans")
    )


def integrity_report(car: DataFrame, body_style: DataFrame, null_safe: bool = False) -> DataFrame:
    """One row: orphans and passed (no orphans)."""
    return orphan_count(car, body_style, null_safe).select("orphans", (F.col("orphans") == 0).alias("passed"))


def orphan_cars(car: DataFrame, body_style: DataFrame) -> DataFrame:
    """The car rows failing the plain-equality integrity check.

    Rows with a null body style or null time are orphans by definition and
    skip the join, so the null-time group never lands on one join task.
    """
    cols = ["plateText", "color", "bodyStyle", "make", "createDateTime"]
    has_key = F.col("bodyStyle").isNotNull() & F.col("createDateTime").isNotNull()
    keyed = car.where(has_key).select(*cols)
    unkeyed = car.where(~has_key).select(*cols)
    parent = body_style.where(F.col("Name").isNotNull() & F.col("createDateTime").isNotNull())
    return orphans(keyed, parent, _CAR_TO_BODY).unionByName(unkeyed)


def daily_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per event date (null included): detections, car and plate rows, orphans, null body styles.

    Body styles and cars are counted together by body style and time. A group
    then shows by itself whether its cars are orphans, so no table is joined
    and each is read once.
    """
    names = ("detections", "car_rows", "plate_rows", "orphans", "null_body_style")

    def counted(df: DataFrame, name: str, *keys: Column) -> DataFrame:
        date = F.col(EVENT_DATE) if EVENT_DATE in df.columns else utc_date("createDateTime").alias(EVENT_DATE)
        return df.select(date, *keys, *(F.lit(int(name == n)).cast("bigint").alias(n) for n in names))

    time = F.col("createDateTime")
    keyed = counted(tables["bodyStyle"], "detections", F.col("Name").alias("style"), time).union(
        counted(tables["car"], "car_rows", F.col("bodyStyle").alias("style"), time)
    ).groupBy(EVENT_DATE, "style", "createDateTime").agg(F.sum("detections").alias("detections"), F.sum("car_rows").alias("car_rows"))
    unmatched = F.col("style").isNull() | time.isNull() | (F.col("detections") == 0)
    groups = keyed.select(
        EVENT_DATE, "detections", "car_rows", F.lit(0).cast("bigint").alias("plate_rows"), F.when(unmatched, F.col("car_rows")).otherwise(0).alias("orphans"),
        F.when(F.col("style").isNull(), F.col("detections")).otherwise(0).alias("null_body_style"),
    )
    return groups.union(counted(tables["plate"], "plate_rows")).groupBy(EVENT_DATE).agg(*(F.sum(name).alias(name) for name in names))


def validate_lake(spark: SparkSession, tables: dict[str, DataFrame], expected: DataFrame) -> DataFrame:
    """Schema, non-empty and integrity checks in one 13-row report."""
    mismatches = (
        schema_report(spark, tables, expected)
        .groupBy("table_name")
        .agg(F.count(F.when(~F.col("matches"), 1)).cast("bigint").alias("value"))
    )
    # Tables with no row at all in either schema still get a schema row.
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    schema_rows = (
        names.join(mismatches, "table_name", "left")
        .select(F.lit("schema").alias("check"), "table_name",
                F.coalesce("value", F.lit(0).cast("bigint")).alias("value"))
        .withColumn("passed", F.col("value") == 0)
    )
    count_rows = row_count_report(tables).select(
        F.lit("rows").alias("check"), "table_name", F.col("rows").alias("value"),
        (F.col("rows") > 0).alias("passed"),
    )
    integrity = integrity_report(tables["car"], tables["bodyStyle"]).select(
        F.lit("integrity").alias("check"), F.lit("car").alias("table_name"),
        F.col("orphans").alias("value"), "passed",
    )
    return schema_rows.unionByName(count_rows).unionByName(integrity)



# -- reference SQL (DuckDB) ------------------------------------------------------

_LAKE_CTE_SQL = f"""{CAR_KEYS_CTE_SQL},
bs AS (SELECT p.car.bodyStyle[1].name AS Name, ts AS createDateTime, event_date FROM d)"""

INTEGRITY_REPORT_SQL = f"""WITH {_LAKE_CTE_SQL},
o AS (SELECT count(*) AS orphans FROM car
      WHERE NOT EXISTS (SELECT 1 FROM bs WHERE bs.Name = car.bodyStyle AND bs.createDateTime = car.createDateTime))
SELECT orphans, orphans = 0 AS passed FROM o"""

INTEGRITY_REPORT_NULL_SAFE_SQL = f"""WITH {_LAKE_CTE_SQL},
o AS (SELECT count(*) AS orphans FROM car
      WHERE NOT EXISTS (SELECT 1 FROM bs WHERE bs.Name IS NOT DISTINCT FROM car.bodyStyle
                        AND bs.createDateTime IS NOT DISTINCT FROM car.createDateTime))
SELECT orphans, orphans = 0 AS passed FROM o"""

ORPHAN_CARS_SQL = f"""WITH {_LAKE_CTE_SQL}
SELECT plateText, color, bodyStyle, make, createDateTime FROM car
WHERE NOT EXISTS (SELECT 1 FROM bs WHERE bs.Name = car.bodyStyle AND bs.createDateTime = car.createDateTime)"""

DAILY_QUALITY_REPORT_SQL = f"""WITH {_LAKE_CTE_SQL},
u AS (
  SELECT event_date, 1 AS det, 0 AS car_rows, 0 AS plate_rows, 0 AS orphans,
         CASE WHEN Name IS NULL THEN 1 ELSE 0 END AS null_body_style FROM bs
  UNION ALL SELECT event_date, 0, 1, 0,
         CASE WHEN EXISTS (SELECT 1 FROM bs WHERE bs.Name = car.bodyStyle
                           AND bs.createDateTime = car.createDateTime) THEN 0 ELSE 1 END, 0 FROM car
  UNION ALL SELECT event_date, 0, 0, 1, 0, 0 FROM plate
)
SELECT event_date, CAST(sum(det) AS BIGINT) AS detections, CAST(sum(car_rows) AS BIGINT) AS car_rows,
       CAST(sum(plate_rows) AS BIGINT) AS plate_rows, CAST(sum(orphans) AS BIGINT) AS orphans,
       CAST(sum(null_body_style) AS BIGINT) AS null_body_style
FROM u GROUP BY event_date"""

LAKE_COUNTS_SQL = f"""WITH {_LAKE_CTE_SQL},
n AS (SELECT count(*) AS c FROM d)
SELECT 'bodyStyle' AS table_name, c AS rows FROM n
UNION ALL SELECT 'color', c FROM n
UNION ALL SELECT 'makeModelYear', c FROM n
UNION ALL SELECT 'car', (SELECT count(*) FROM car)
UNION ALL SELECT 'country', c FROM n
UNION ALL SELECT 'plate', (SELECT count(*) FROM plate)"""

ROW_COUNT_REPORT_SQL = f"""WITH counts AS ({LAKE_COUNTS_SQL})
SELECT table_name, rows, rows = 0 AS empty FROM counts"""

VALIDATE_LAKE_SQL = f"""WITH counts AS ({LAKE_COUNTS_SQL}),
integrity AS ({INTEGRITY_REPORT_SQL})
SELECT 'schema' AS "check", table_name, CAST(0 AS BIGINT) AS value, true AS passed FROM counts
UNION ALL SELECT 'rows', table_name, rows, rows > 0 FROM counts
UNION ALL SELECT 'integrity', 'car', orphans, passed FROM integrity"""
