"""Dashboard series over detections and lake tables.

Every aggregate here is a hash aggregate with a partial (map-side) step, so
a hot key - a shuttle vehicle seen all day, a busy date - is collapsed to one
row per map task before the shuffle. Distinct counts are planned by Spark as
a two-level aggregate on (group, value) first, which spreads a hot group
across tasks by its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platelake.functions import first_field, utc_date, utc_hour
from platelake.operators.frames import (
    FRAMES_CTE_SQL, VEHICLE_SIGHTINGS_SQL, explode_detections, vehicle_sightings, with_event_time,
)
from platelake.schema import EVENT_DATE


def _real_text(c):
    """The text when it is neither null nor empty, else null."""
    return F.when(F.length(c) > 0, c)


def daily_traffic(frames: DataFrame) -> DataFrame:
    """Per event date (null for unparsed times): frames, detections, distinct plate texts.

    One pass: ``posexplode_outer`` keeps frames without plates as one row
    with a null position, so frames and detections are counted together.
    """
    rows = with_event_time(frames).select(
        EVENT_DATE, F.posexplode_outer("plates").alias("pos", "plate")
    )
    return rows.groupBy(EVENT_DATE).agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("frames"),
        F.count("pos").alias("detections"),
        F.count_distinct(_real_text(F.col("plate.text"))).alias("distinct_plates"),
    )


def hourly_traffic(spark: SparkSession, frames: DataFrame) -> DataFrame:
    """Detections per UTC hour of day over all days; always 24 rows."""
    det = explode_detections(frames).where(F.col("createDateTime").isNotNull())
    counts = det.groupBy(utc_hour("createDateTime").alias("hour")).agg(F.count(F.lit(1)).alias("detections"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    # counts has at most 24 rows, so broadcasting it is bounded.
    return hours.join(F.broadcast(counts), "hour", "left").select(
        "hour", F.coalesce("detections", F.lit(0)).cast("bigint").alias("detections")
    )


def plate_sighting_history(plate: DataFrame) -> DataFrame:
    """Per (plateText, countryName): sightings, distinct days, first and last seen."""
    rows = plate.where(
        (F.length("plateText") > 0) & F.col("createDateTime").isNotNull()
    )
    return rows.groupBy("plateText", "countryName").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct(EVENT_DATE).alias("days"),
        F.min("createDateTime").alias("first_seen"),
        F.max("createDateTime").alias("last_seen"),
    )


def top_plates(frames: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` plate texts seen at the most distinct instants, ranked."""
    det = explode_detections(frames).select(F.col("plate.text").alias("plateText"), "createDateTime")
    rows = det.where((F.length("plateText") > 0) & F.col("createDateTime").isNotNull())
    counts = rows.groupBy("plateText").agg(F.count_distinct("createDateTime").alias("sightings"))
    order = [F.col("sightings").desc(), F.col("plateText").asc()]
    top = counts.orderBy(*order).limit(n)
    # At most n rows remain, so the global ranking window is tiny.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "plateText", "sightings",
    )


def vehicle_mix_by_day(car: DataFrame) -> DataFrame:
    """Distinct vehicle descriptions (car rows) per day, body style and colour."""
    return (
        car.where(F.col("createDateTime").isNotNull())
        .groupBy(EVENT_DATE, "bodyStyle", "color")
        .agg(F.count(F.lit(1)).alias("vehicles"))
    )


def country_mix_by_day(frames: DataFrame) -> DataFrame:
    """Detections per day and registration country, with the country's share of the day."""
    det = explode_detections(frames).where(F.col("createDateTime").isNotNull())
    counts = det.groupBy(EVENT_DATE, first_field("plate.country", "name").alias("countryName")).agg(
        F.count(F.lit(1)).alias("detections")
    )
    # The window runs over the aggregate: a handful of countries per day.
    day_total = F.sum("detections").over(Window.partitionBy(EVENT_DATE))
    return counts.select(
        EVENT_DATE, "countryName", "detections",
        (F.col("detections") / day_total).cast("double").alias("share"),
    )


def dashboard(frames: DataFrame) -> DataFrame:
    """Detections and distinct plate texts per day, week and month, in total and by four dimensions.

    Weeks begin on Mondays. Detections without a usable time are left out; a
    null value is a group of its own.

    The detections are counted once for each day and combination of values.
    Dimensions and periods then follow from ever smaller counts, one row for
    each text, so a text counts once per group however often it was read.
    """
    values = {"country": "countryName", "bodyStyle": "bodyStyle", "color": "color", "make": "make"}
    day = vehicle_sightings(frames).where(F.col("createDateTime").isNotNull()).groupBy(
        utc_date("createDateTime").alias("day"), _real_text(F.col("plateText")).alias("text"), *values.values()
    ).agg(F.count("*").alias("n"))
    dimensions = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")),
        *(F.struct(F.lit(name).alias("dimension"), F.col(column).alias("value")) for name, column in values.items()),
    )
    day = day.select("day", "text", "n", F.inline(dimensions)).groupBy("day", "dimension", "value", "text").agg(F.sum("n").alias("n"))
    periods = F.array(*(
        F.struct(F.lit(name).alias("period"), start.alias("period_start"))
        for name, start in (("day", F.col("day")), ("week", F.trunc("day", "week")), ("month", F.trunc("day", "month")))
    ))
    group = ["period", "period_start", "dimension", "value"]
    return day.select("dimension", "value", "text", "n", F.inline(periods)).groupBy(*group, "text").agg(
        F.sum("n").alias("n")
    ).groupBy(*group).agg(F.sum("n").alias("detections"), F.count("text").alias("distinct_plates"))


def plates_with_conflicting_makes(frames: DataFrame) -> DataFrame:
    """Plate texts read on vehicles of two or more makes, with those makes and the detections."""
    det = explode_detections(frames).select(
        F.col("plate.text").alias("plateText"),
        first_field("plate.car.makeModelYear", "make").alias("make"),
    )
    rows = det.where((F.length("plateText") > 0) & F.col("make").isNotNull())
    grouped = rows.groupBy("plateText").agg(
        F.array_sort(F.collect_set("make")).alias("makes"),
        F.count(F.lit(1)).alias("detections"),
    )
    return grouped.where(F.size("makes") >= 2)


def make_model_counts(frames: DataFrame) -> DataFrame:
    """Detections and distinct plate texts per make and model."""
    mmy = "plate.car.makeModelYear"
    det = explode_detections(frames).select(
        first_field(mmy, "make").alias("make"),
        first_field(mmy, "model").alias("model"),
        F.col("plate.text").alias("text"),
    )
    return det.where(F.col("make").isNotNull()).groupBy("make", "model").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_distinct(_real_text(F.col("text"))).alias("distinct_plates"),
    )


def distinct_plates_approx(frames: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct plate texts per event date.

    With ``rsd=0.01`` the standard error is 1%, so 5% is five standard errors.
    The sketch is merged map-side, so a busy day costs one small sketch per task.
    """
    det = explode_detections(frames).select(EVENT_DATE, F.col("plate.text").alias("text"), "createDateTime")
    rows = det.where((F.length("text") > 0) & F.col("createDateTime").isNotNull())
    return rows.groupBy(EVENT_DATE).agg(F.approx_count_distinct("text", rsd).alias("distinct_plates"))


def confidence_percentiles_approx(frames: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the first plate confidence per country.

    ``percentile_approx`` keeps a mergeable quantile summary per group with
    rank error at most n / accuracy (0.01% here).
    """
    det = explode_detections(frames).select(
        first_field("plate.country", "name").alias("countryName"),
        F.get(F.col("plate.confidences"), 0).alias("v"),
    )
    q = F.percentile_approx("v", [0.5, 0.9], accuracy)
    return (
        det.where(F.col("v").isNotNull())
        .groupBy("countryName")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("countryName", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def heavy_hitter_plates(frames: DataFrame, share: float = 0.01) -> DataFrame:
    """Plate texts making up at least ``share`` of all detections with a text, with their counts.

    Counting is exact: a hash aggregate with map-side combining costs the
    same single shuffle a mergeable sketch would, and its counts carry no
    error. The total is a scalar subquery, evaluated once.
    """
    det = explode_detections(frames).select(F.col("plate.text").alias("plateText"))
    rows = det.where(F.length("plateText") > 0)
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("plateText").agg(F.count(F.lit(1)).alias("detections"))
    return counts.where(F.col("detections") >= F.lit(share) * total)


# -- reference SQL (DuckDB) ------------------------------------------------------

CAR_KEYS_CTE_SQL = f"""{FRAMES_CTE_SQL},
car AS (
  SELECT DISTINCT p.text AS plateText, p.car.color[1].name AS color, p.car.bodyStyle[1].name AS bodyStyle,
         p.car.makeModelYear[1].make AS make, ts AS createDateTime, event_date
  FROM d
),
plate AS (
  SELECT DISTINCT p.text AS plateText, p.country[1].name AS countryName, ts AS createDateTime, event_date
  FROM d
)"""

DAILY_TRAFFIC_SQL = f"""WITH {FRAMES_CTE_SQL},
fr AS (SELECT CAST(ts AS DATE) AS event_date, count(*) AS frames,
              sum(CASE WHEN plates IS NULL THEN 0 ELSE len(plates) END) AS detections
       FROM f GROUP BY 1),
pl AS (SELECT event_date, count(DISTINCT CASE WHEN length(p.text) > 0 THEN p.text END) AS distinct_plates
       FROM d GROUP BY 1)
SELECT fr.event_date, fr.frames, CAST(fr.detections AS BIGINT) AS detections,
       coalesce(pl.distinct_plates, 0) AS distinct_plates
FROM fr LEFT JOIN pl ON fr.event_date IS NOT DISTINCT FROM pl.event_date"""

HOURLY_TRAFFIC_SQL = f"""WITH {FRAMES_CTE_SQL},
h AS (SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS detections FROM d WHERE ts IS NOT NULL GROUP BY 1)
SELECT CAST(r.hour AS INTEGER) AS hour, coalesce(h.detections, 0) AS detections
FROM (SELECT range AS hour FROM range(24)) r LEFT JOIN h ON r.hour = h.hour"""

PLATE_SIGHTING_HISTORY_SQL = f"""WITH {CAR_KEYS_CTE_SQL}
SELECT plateText, countryName, count(*) AS sightings, count(DISTINCT event_date) AS days,
       min(createDateTime) AS first_seen, max(createDateTime) AS last_seen
FROM plate WHERE length(plateText) > 0 AND createDateTime IS NOT NULL
GROUP BY plateText, countryName"""

TOP_PLATES_SQL = f"""WITH {FRAMES_CTE_SQL},
c AS (SELECT p.text AS plateText, count(DISTINCT ts) AS sightings FROM d
      WHERE length(p.text) > 0 AND ts IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY sightings DESC, plateText COLLATE "C" ASC) AS INTEGER) AS rank,
       plateText, sightings
FROM c ORDER BY sightings DESC, plateText COLLATE "C" ASC LIMIT 20"""

VEHICLE_MIX_BY_DAY_SQL = f"""WITH {CAR_KEYS_CTE_SQL}
SELECT event_date, bodyStyle, color, count(*) AS vehicles FROM car
WHERE createDateTime IS NOT NULL GROUP BY event_date, bodyStyle, color"""

COUNTRY_MIX_BY_DAY_SQL = f"""WITH {FRAMES_CTE_SQL},
c AS (SELECT event_date, p.country[1].name AS countryName, count(*) AS detections FROM d
      WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT event_date, countryName, detections,
       detections / sum(detections) OVER (PARTITION BY event_date) AS share
FROM c"""

PLATES_WITH_CONFLICTING_MAKES_SQL = f"""WITH {FRAMES_CTE_SQL},
r AS (SELECT p.text AS plateText, p.car.makeModelYear[1].make AS make FROM d
      WHERE length(p.text) > 0 AND p.car.makeModelYear[1].make IS NOT NULL)
SELECT plateText, list_sort(list_distinct(list(make))) AS makes, count(*) AS detections
FROM r GROUP BY plateText HAVING count(DISTINCT make) >= 2"""

MAKE_MODEL_COUNTS_SQL = f"""WITH {FRAMES_CTE_SQL}
SELECT p.car.makeModelYear[1].make AS make, p.car.makeModelYear[1].model AS model, count(*) AS detections,
       count(DISTINCT CASE WHEN length(p.text) > 0 THEN p.text END) AS distinct_plates
FROM d WHERE p.car.makeModelYear[1].make IS NOT NULL GROUP BY 1, 2"""

HEAVY_HITTER_PLATES_SQL = f"""WITH {FRAMES_CTE_SQL},
r AS (SELECT p.text AS plateText FROM d WHERE length(p.text) > 0)
SELECT plateText, count(*) AS detections FROM r GROUP BY plateText
HAVING count(*) >= 0.01 * (SELECT count(*) FROM r)"""

DASHBOARD_SQL = f"""WITH s AS (SELECT * FROM ({VEHICLE_SIGHTINGS_SQL}) WHERE createDateTime IS NOT NULL),
v AS (
  SELECT createDateTime AS ts, plateText, 'all' AS dimension, NULL AS value FROM s
  UNION ALL SELECT createDateTime, plateText, 'country', countryName FROM s
  UNION ALL SELECT createDateTime, plateText, 'bodyStyle', bodyStyle FROM s
  UNION ALL SELECT createDateTime, plateText, 'color', color FROM s
  UNION ALL SELECT createDateTime, plateText, 'make', make FROM s
)
SELECT period, CAST(date_trunc(period, ts) AS DATE) AS period_start, dimension, value, count(*) AS detections,
       count(DISTINCT plateText) FILTER (plateText <> '') AS distinct_plates
FROM v, (VALUES ('day'), ('week'), ('month')) AS p(period) GROUP BY ALL"""
