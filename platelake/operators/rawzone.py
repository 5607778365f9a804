"""Reports over the raw zone: one row per landed log file with its bytes.

Input columns: ``path``, ``modified_at`` (arrival time), ``length`` and
``content`` (binary, null when the file could not be read) - the shape of
the landing table and of the raw-log inventory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platelake.functions import parse_event_time, utc_date
from platelake.functions.jsontext import begins_with_object, file_status, file_text, json_field_types
from platelake.schema import FRAME_SCHEMA
from platelake.sources.logs import landing_key

# Camera folder: the segment after the landing folder (or after resend/).
CAMERA_PATTERN = r"^recognizer_logs/(?:resend/)?([^/]+)/"


def parsed_frames(logs: DataFrame) -> DataFrame:
    """Files that begin with a complete object, with that object read as a frame (``frame``)."""
    text = file_text(F.col("content"))
    return logs.where(begins_with_object(text)).withColumn("frame", F.from_json(text, FRAME_SCHEMA))


def corrupt_log_files(logs: DataFrame) -> DataFrame:
    """Files that cannot be staged: unreadable, empty, invalid, or with extra content after the object."""
    return logs.select("path", "length", file_status(F.col("content")).alias("problem")).where(F.col("problem") != "ok")


def file_digests(logs: DataFrame) -> DataFrame:
    """Path, arrival time, length and SHA-256 of each file that holds any bytes."""
    return logs.where(F.length("content") > 0).select(
        "path", "modified_at", F.length("content").alias("n"), F.sha2(F.col("content"), 256).alias("digest")
    )


def duplicate_log_files(files: DataFrame) -> DataFrame:
    """Files repeating the exact bytes of an earlier-arrived file, with that original's path.

    ``files`` are :func:`file_digests`, best written first: they are read
    twice here, and the contents need not be. Files are grouped by (length, SHA-256 of the bytes) rather than by the
    bytes themselves, so the shuffle carries 40 bytes per file instead of the
    file. The original per group (earliest arrival, then smallest path) is
    found by a partial aggregate, so a content repeated by a large share of
    files still costs one row per map task.
    """
    originals = files.groupBy("n", "digest").agg(
        F.min(F.struct("modified_at", "path")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    ).where(F.col("copies") > 1)
    return files.join(originals, ["n", "digest"]).where(F.col("path") != F.col("first.path")).select(
        "path", F.col("first.path").alias("original_path"), "modified_at"
    )


def basename_collisions(logs: DataFrame) -> DataFrame:
    """Landing keys (landing folder + base name) held by two or more files, with their paths."""
    keyed = logs.select(landing_key(F.col("path")).alias("key"), "path")
    return keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("files"),
        F.array_sort(F.collect_list("path")).alias("paths"),
    ).where(F.col("files") >= 2)


def schema_drift_report(logs: DataFrame) -> DataFrame:
    """Field paths and JSON value types seen in the files' first objects, and since when.

    Files that do not begin with a complete object have none.
    """
    text = file_text(F.col("content"))
    entries = logs.where(begins_with_object(text)).select("modified_at", F.inline(json_field_types(text)))
    return entries.groupBy("field_path", "json_type").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("modified_at").alias("first_seen"),
    )


def raw_arrivals_daily(logs: DataFrame) -> DataFrame:
    """Files, bytes and late files per camera and UTC arrival date.

    A file is late when its frame's event time is more than 24 hours before
    it arrived.
    """
    text = file_text(F.col("content"))
    raw_time = F.when(begins_with_object(text), F.from_json(text, "timestamp string")["timestamp"])
    frames = logs.select("path", "modified_at", "length", raw_time.alias("raw_time")).withColumn(
        "event_time", parse_event_time(F.col("raw_time"))
    )
    late = F.col("event_time") < F.col("modified_at") - F.expr("INTERVAL 24 HOURS")
    return frames.groupBy(
        F.regexp_extract("path", CAMERA_PATTERN, 1).alias("camera"),
        utc_date("modified_at").alias("arrival_date"),
    ).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.count(F.when(late, 1)).alias("late_files"),
    )


# Plate readings shorter or longer than this are unusable as registrations.
SHORT_TEXT = 5
LONG_TEXT = 10


def plate_reading_quality(logs: DataFrame) -> DataFrame:
    """Per camera and event date: plate readings and how many are unusable.

    A reading is counted as missing (null or empty text), short (fewer than
    5 characters), long (more than 10, typically a sign read as a plate) or
    non-Latin (any character outside ASCII). A camera whose share of such
    readings jumps is likely misaligned, dirty or misconfigured.
    """
    frames = parsed_frames(logs).select(
        F.regexp_extract("path", CAMERA_PATTERN, 1).alias("camera"),
        utc_date(parse_event_time(F.col("frame.timestamp"))).alias("event_date"),
        F.explode("frame.plates").alias("plate"),
    )
    text = F.col("plate.text")
    n = F.length(text)
    return frames.groupBy("camera", "event_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(text.isNull() | (n == 0), 1)).alias("missing_text"),
        F.count(F.when((n > 0) & (n < SHORT_TEXT), 1)).alias("short_text"),
        F.count(F.when(n > LONG_TEXT, 1)).alias("long_text"),
        F.count(F.when(text.rlike("[^\\x00-\\x7F]"), 1)).alias("non_latin_text"),
    )


def late_arrival_lag(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per camera: how long files take to arrive after their event time.

    Over files whose first object parses with a usable event time: files,
    approximate median and 90th percentile of the lag in hours (quantile
    summaries merged map-side), the maximum lag, files later than 24 hours
    and files stamped after they arrived (a clock running ahead). This sizes
    the refresh window of incremental loads and the state kept by streams.
    """
    frames = parsed_frames(logs).select(
        F.regexp_extract("path", CAMERA_PATTERN, 1).alias("camera"),
        "modified_at",
        parse_event_time(F.col("frame.timestamp")).alias("event_time"),
    ).where(F.col("event_time").isNotNull())
    lag = (F.unix_micros("modified_at") - F.unix_micros("event_time")) / F.lit(3_600_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    return frames.groupBy("camera").agg(
        F.count(F.lit(1)).alias("files"),
        q.alias("q"),
        F.max(lag).alias("max_lag_hours"),
        F.count(F.when(lag > 24, 1)).alias("late_files"),
        F.count(F.when(lag < 0, 1)).alias("future_files"),
    ).select(
        "camera", "files", F.col("q")[0].alias("p50_lag_hours"), F.col("q")[1].alias("p90_lag_hours"),
        "max_lag_hours", "late_files", "future_files",
    )


def vehicle_dwell_sessions(logs: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Sessions of one plate text at one camera, split where readings are more than a gap apart.

    Skew-safe: detections are first counted into time buckets as wide as the
    gap, per camera and plate - a partial aggregate, so a plate read all day
    at one camera collapses map-side. No gap wider than the bucket fits
    inside a bucket, so sessions are runs of buckets whose neighbours are at
    most one gap apart; the window that finds those runs sees one row per
    bucket, bounded by the time span, not by the number of readings.
    Readings with no text or no usable time are left out.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    readings = parsed_frames(logs).select(
        F.regexp_extract("path", CAMERA_PATTERN, 1).alias("camera"),
        parse_event_time(F.col("frame.timestamp")).alias("ts"),
        F.explode("frame.plates.text").alias("plateText"),
    ).where((F.length("plateText") > 0) & F.col("ts").isNotNull())
    us = F.unix_micros("ts")
    buckets = readings.groupBy("camera", "plateText", F.floor(us / F.lit(gap_us)).alias("bucket")).agg(
        F.min(us).alias("first_us"), F.max(us).alias("last_us"), F.count(F.lit(1)).alias("n"),
    )
    order = Window.partitionBy("camera", "plateText").orderBy("bucket")
    starts = F.when(
        F.lag("last_us").over(order).isNull() | (F.col("first_us") - F.lag("last_us").over(order) > gap_us), 1
    ).otherwise(0)
    numbered = buckets.withColumn("session", F.sum(starts).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("camera", "plateText", "session").agg(
        F.timestamp_micros(F.min("first_us")).alias("session_start"),
        F.timestamp_micros(F.max("last_us")).alias("session_end"),
        F.sum("n").alias("detections"),
    ).select("camera", "plateText", "session_start", "session_end", "detections")


def camera_frame_rate_gaps(logs: DataFrame) -> DataFrame:
    """Per camera and event date: frames, frames per hour and the longest silence that starts on it.

    A silence lasts until the camera's next later instant, on whatever day
    that is, so an outage over midnight counts once and at full length. It is
    null where the date's only instant is the camera's last. Copies of a file
    from one camera are one frame.

    Skew-safe: silences are found within each hour of a camera first. Only one
    row per hour is then compared across the hours of a camera.
    """
    frames = parsed_frames(logs).select(
        F.regexp_extract("path", CAMERA_PATTERN, 1).alias("camera"),
        parse_event_time(F.col("frame.timestamp")).alias("ts"),
        F.length("content").alias("n"), F.sha2("content", 256).alias("digest"),
    ).where(F.col("ts").isNotNull()).distinct().select(
        "camera", F.unix_micros("ts").alias("us"), F.floor(F.unix_seconds("ts") / 3600).alias("hour")
    )
    following = F.lead("us").over(Window.partitionBy("camera", "hour").orderBy("us"))
    hours = frames.withColumn("silence", F.nullif(following - F.col("us"), F.lit(0))).groupBy("camera", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.min("us").alias("first_us"), F.max("us").alias("last_us"),
        F.max("silence").alias("silence"),
    )
    next_hour = F.lead("first_us").over(Window.partitionBy("camera").orderBy("hour"))
    return hours.withColumn("silence", F.greatest("silence", next_hour - F.col("last_us"))).groupBy(
        "camera", utc_date(F.timestamp_micros("first_us")).alias("event_date")
    ).agg(
        F.sum("n").alias("frames"),
        (F.sum("n") / F.lit(24.0)).alias("frames_per_hour"),
        (F.max("silence") / F.lit(1e6)).alias("longest_silence_seconds"),
    )


# -- reference SQL (DuckDB) ------------------------------------------------------

DUPLICATE_LOG_FILES_SQL = """WITH files AS (
  SELECT path, modified_at, content FROM log_files WHERE content IS NOT NULL AND octet_length(content) > 0
),
ranked AS (
  SELECT path, modified_at,
         first_value(path) OVER (PARTITION BY content ORDER BY modified_at, path) AS original_path
  FROM files
)
SELECT path, original_path, modified_at FROM ranked WHERE path <> original_path"""

BASENAME_COLLISIONS_SQL = """WITH k AS (
  SELECT 'recognizer_logs/' || regexp_extract(path, '[^/]*$') AS key, path FROM log_files
)
SELECT key, count(*) AS files, list_sort(list(path)) AS paths FROM k GROUP BY key HAVING count(*) >= 2"""
