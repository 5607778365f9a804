"""Trips between cameras: the same plate text read at one camera and next at another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platelake.functions import parse_event_time
from platelake.operators.frames import event_time_sql
from platelake.operators.rawzone import CAMERA_PATTERN, parsed_frames
from platelake.session import written

_HOUR, _SECOND = 3_600_000_000, 1_000_000


def camera_trips(logs: DataFrame, longest_hours: float = 24) -> DataFrame:
    """One row per trip: ``from_camera``, ``to_camera`` and its duration in microseconds.

    A trip leads from a reading to the readings of the same text at its next
    later instant, at other cameras and at most ``longest_hours`` later. Files
    that were sent again add nothing.

    A text that is read all day, everywhere, spreads over tasks by the hour:
    the next instant is looked for within the hour first, and only each
    hour's first instant is compared with other hours.
    """
    readings = parsed_frames(logs).select(
        F.regexp_extract("path", CAMERA_PATTERN, 1).alias("camera"),
        F.unix_micros(parse_event_time(F.col("frame.timestamp"))).alias("at"), F.explode("frame.plates.text").alias("text"),
    ).where((F.length("text") > 0) & F.col("at").isNotNull())
    # As many elements as there are cameras, at most.
    instants = written(readings.groupBy("text", F.floor(F.col("at") / _HOUR).alias("hour"), "at").agg(
        F.collect_set("camera").alias("cameras")
    ), "camera-readings")
    here = F.struct("at", "cameras")
    by_hour = Window.partitionBy("text").orderBy("hour")
    following = instants.groupBy("text", "hour").agg(F.min(here).alias("first")).select(
        "text", "hour", F.lead("first").over(by_hour).alias("next_hour")
    )
    within = F.lead(here).over(Window.partitionBy("text", "hour").orderBy("at"))
    trips = instants.withColumn("next", within).join(following, ["text", "hour"]).withColumn("next", F.coalesce("next", "next_hour"))
    took = F.col("next.at") - F.col("at")
    return trips.where(took <= round(longest_hours * _HOUR)).select(
        took.alias("micros"), F.explode("cameras").alias("from_camera"), F.col("next.cameras").alias("others")
    ).select("micros", "from_camera", F.explode("others").alias("to_camera")).where("from_camera <> to_camera")


def camera_travel_times(logs: DataFrame, longest_hours: float = 24) -> DataFrame:
    """Trips, shortest and exact median duration in seconds for each ordered pair of cameras.

    Durations are counted by the second first. That tells in which second the
    middle trips fall, and only the trips of that second are put in order.
    """
    pair = ["from_camera", "to_camera"]
    counted = camera_trips(logs, longest_hours).groupBy(*pair, "micros").agg(F.count("*").alias("n"))
    counted = written(counted.withColumn("second", F.floor(F.col("micros") / _SECOND)), "camera-trips")
    seconds = counted.groupBy(*pair, "second").agg(F.sum("n").alias("n"), F.min("micros").alias("least"))
    whole = Window.partitionBy(*pair)
    so_far = whole.orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    placed = seconds.select(
        *pair, "second", (F.sum("n").over(so_far) - F.col("n")).alias("before"), F.sum("n").over(so_far).alias("until"),
        F.sum("n").over(whole).alias("trips"), F.min("least").over(whole).alias("least"),
    )
    low, high = F.floor((F.col("trips") + 1) / 2), F.floor(F.col("trips") / 2) + 1
    middle = placed.where((F.col("before") < high) & (F.col("until") >= low)).join(counted, [*pair, "second"])
    until = F.col("before") + F.sum("n").over(Window.partitionBy(*pair, "second").orderBy("micros"))
    at = lambda place: F.min(F.when(F.col("reached") >= place, F.col("micros")))
    return middle.withColumn("reached", until).groupBy(*pair, "trips", "least").agg(at(low).alias("low"), at(high).alias("high")).select(
        *pair, "trips", (F.col("least") / _SECOND).alias("min_seconds"),
        ((F.col("low") + F.col("high")) / 2 / _SECOND).alias("median_seconds"),
    )


# -- reference SQL (DuckDB) ------------------------------------------------------
# Over ``parsed``: the path, raw time text and plate texts of each file that parses.

CAMERA_TRAVEL_TIMES_SQL = rf"""WITH s AS (
  SELECT DISTINCT camera, ts, text FROM (
    SELECT regexp_extract(path, '^recognizer_logs/(?:resend/)?([^/]+)/', 1) AS camera,
           {event_time_sql('"timestamp"')} AS ts, unnest(texts) AS text FROM parsed
  ) WHERE ts IS NOT NULL AND text <> ''
),
n AS (SELECT text, ts, lead(ts) OVER (PARTITION BY text ORDER BY ts) AS next FROM (SELECT DISTINCT text, ts FROM s)),
trips AS (
  SELECT a.camera AS from_camera, b.camera AS to_camera, epoch_us(b.ts) - epoch_us(a.ts) AS took
  FROM s a JOIN n USING (text, ts) JOIN s b ON b.text = a.text AND b.ts = n.next AND b.camera <> a.camera
  WHERE n.next <= a.ts + INTERVAL 24 HOURS
)
SELECT from_camera, to_camera, count(*) AS trips, min(took) / 1e6 AS min_seconds, median(took) / 1e6 AS median_seconds
FROM trips GROUP BY from_camera, to_camera"""
