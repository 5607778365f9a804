"""Frames and detections: the first two steps of every lake job.

A *frame* is one recogniser image with a list of detected plates. A
*detection* is one element of that list, carried with its frame's id and
event time. Exploding is a narrow operation: it never shuffles, so it scales
with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelake.functions import first_field, parse_event_time, utc_date
from platelake.schema import EVENT_DATE


def frame_event_times(frames: DataFrame) -> DataFrame:
    """One row per frame: frame_id, raw timestamp, parsed createDateTime and its UTC event_date."""
    ts = parse_event_time("timestamp")
    return frames.select(
        F.col("frame_id").cast("bigint").alias("frame_id"),
        F.col("timestamp"),
        ts.alias("createDateTime"),
        utc_date(ts).alias(EVENT_DATE),
    )


def with_event_time(frames: DataFrame) -> DataFrame:
    """Frames with createDateTime and event_date appended (the nested plates kept).

    A createDateTime that the frames already have, such as a repaired one, stays.
    """
    if "createDateTime" not in frames.columns:
        frames = frames.withColumn("createDateTime", parse_event_time("timestamp"))
    return frames.withColumn(EVENT_DATE, utc_date("createDateTime"))


def explode_detections(frames: DataFrame) -> DataFrame:
    """One row per plate element: frame_id, plate_idx, plate (struct), timestamp,
    createDateTime and event_date.

    Frames whose plates list is null or empty give no row; repeated frames
    give repeated detections. If ``frames`` already carries createDateTime
    (for instance staging read back), it is reused instead of re-parsed.
    """
    if not {"createDateTime", EVENT_DATE} <= set(frames.columns):
        frames = with_event_time(frames)
    return frames.select(
        F.col("frame_id").cast("bigint").alias("frame_id"),
        F.posexplode("plates").alias("plate_idx", "plate"),
        F.col("timestamp"),
        F.col("createDateTime"),
        F.col(EVENT_DATE),
    )


def detections(frames: DataFrame) -> DataFrame:
    """Public detection rows: frame_id, plate_idx, text exactly as stored, createDateTime."""
    det = explode_detections(frames)
    return det.select(
        "frame_id",
        F.col("plate_idx").cast("int").alias("plate_idx"),
        F.col("plate.text").alias("text"),
        "createDateTime",
    )


def vehicle_sightings(frames: DataFrame) -> DataFrame:
    """One wide row per detection with plate, country and vehicle readings side by side.

    Tables keyed by frame_id fan out when joined (a frame holds several
    vehicles and frame ids repeat), so this reads everything from the one
    nested element instead of joining lake tables.
    """
    det = explode_detections(frames)
    car = F.col("plate.car")
    return det.select(
        "frame_id",
        F.col("plate_idx").cast("int").alias("plate_idx"),
        "createDateTime",
        F.col("plate.text").alias("plateText"),
        first_field("plate.country", "name").alias("countryName"),
        first_field("plate.country", "code").alias("countryCode"),
        first_field(car.getField("color"), "name").alias("color"),
        first_field(car.getField("bodyStyle"), "name").alias("bodyStyle"),
        first_field(car.getField("makeModelYear"), "make").alias("make"),
        first_field(car.getField("makeModelYear"), "model").alias("model"),
        first_field(car.getField("makeModelYear"), "year").alias("year"),
        F.get(F.col("plate.confidences"), 0).alias("plate_confidence"),
        car.getField("confidence").alias("car_confidence"),
    )


# -- reference SQL (DuckDB) ------------------------------------------------------
# Shared common table expressions: frames with their parsed event time (f) and
# one row per detection (d). DuckDB lists are 1-based.

def event_time_sql(text: str) -> str:
    """DuckDB expression parsing event-time text ``text`` by the same rule."""
    return rf"""CASE WHEN regexp_full_match({text},
    '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?Z?)?')
    AND substr({text}, 1, 4) <> '0000'
  THEN try_strptime(
    substr({text}, 1, 10) || ' '
    || CASE WHEN length({text}) > 10 THEN substr({text}, 12, 8) ELSE '00:00:00' END
    || '.' || rpad(coalesce(regexp_extract({text}, '\.([0-9]{{1,6}})', 1), ''), 6, '0'),
    '%Y-%m-%d %H:%M:%S.%f')
  END"""


EVENT_TIME_SQL = event_time_sql('"timestamp"')

FRAMES_CTE_SQL = f"""f AS (
  SELECT frame_id, plates, "timestamp", {EVENT_TIME_SQL} AS ts FROM frames
),
d AS (
  SELECT frame_id, "timestamp", ts, CAST(ts AS DATE) AS event_date,
         unnest(plates) AS p, generate_subscripts(plates, 1) - 1 AS plate_idx
  FROM f
)"""

FRAME_EVENT_TIMES_SQL = f"""WITH {FRAMES_CTE_SQL}
SELECT frame_id, "timestamp", ts AS createDateTime, CAST(ts AS DATE) AS event_date FROM f"""

DETECTIONS_SQL = f"""WITH {FRAMES_CTE_SQL}
SELECT frame_id, CAST(plate_idx AS INTEGER) AS plate_idx, p.text AS text, ts AS createDateTime FROM d"""

VEHICLE_SIGHTINGS_SQL = f"""WITH {FRAMES_CTE_SQL}
SELECT frame_id, CAST(plate_idx AS INTEGER) AS plate_idx, ts AS createDateTime, p.text AS plateText,
       p.country[1].name AS countryName, p.country[1].code AS countryCode,
       p.car.color[1].name AS color, p.car.bodyStyle[1].name AS bodyStyle,
       p.car.makeModelYear[1].make AS make, p.car.makeModelYear[1].model AS model,
       p.car.makeModelYear[1].year AS year, p.confidences[1] AS plate_confidence,
       p.car.confidence AS car_confidence
FROM d"""
