"""Validation of staged frames before they feed the lake.

Both checks compare whole frame rows (nested plates included). Grouping by
the row is a hash aggregate with a map-side step, so exact repeats collapse
before the shuffle; frame id 0 (every single-image run reports it) is spread
by the row contents in the first level of the distinct count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platelake.functions import list_size, parse_event_time
from platelake.operators.frames import FRAMES_CTE_SQL, with_event_time
from platelake.schema import EVENT_DATE, FRAME_SCHEMA

FRAME_COLUMNS = [f.name for f in FRAME_SCHEMA.fields]


def frame_checks(frames: DataFrame) -> DataFrame:
    """Distinct frame rows with ``copies`` and the rule ``problems`` each breaks (repeats aside)."""
    grouped = frames.select(*FRAME_COLUMNS).groupBy(*FRAME_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    problems = F.array_compact(F.array(
        F.when(F.col("frame_id").isNull(), F.lit("frame_id_null")),
        F.when((F.col("plates").isNull()) | (F.size("plates") == 0), F.lit("no_plates")),
        F.when(parse_event_time("timestamp").isNull(), F.lit("time_unparsed")),
    ))
    return grouped.withColumn("problems", problems)


# Most copies of one row that a single task regenerates.
COPIES_PER_TASK = 100_000


def quarantine_frames(checks: DataFrame) -> DataFrame:
    """Every frame row that breaks a rule, with ``reasons`` sorted, from :func:`frame_checks`.

    Of each group of identical rows one copy is kept; the others are
    'repeat'. Copies are regenerated from the per-row count, so the output
    holds exactly one row per offending input row. Every group is cut into
    chunks of at most ``COPIES_PER_TASK`` copies, which are rebalanced across
    tasks before expanding, so one row repeated by a large share of the input
    is not written by a single task.
    """
    checked = checks.where((F.size("problems") > 0) | (F.col("copies") > 1))
    chunk = F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / COPIES_PER_TASK)))
    ranges = (
        checked.select("*", chunk.alias("chunk"))
        .select(*checked.columns,
                (F.col("chunk") * COPIES_PER_TASK + 1).alias("lo"),
                F.least(F.col("copies"), (F.col("chunk") + 1) * COPIES_PER_TASK).alias("hi"))
        .hint("rebalance")
    )
    copies = ranges.select("*", F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("copy"))
    reasons = F.array_sort(F.when(F.col("copy") > 1, F.array_append("problems", F.lit("repeat")))
                           .otherwise(F.col("problems")))
    return copies.select(*FRAME_COLUMNS, reasons.alias("reasons")).where(F.size("reasons") > 0)


def clean_frames(checks: DataFrame) -> DataFrame:
    """One copy of every frame row that breaks no rule in :func:`frame_checks` - what goes on to staging."""
    return checks.where(F.size("problems") == 0).select(*FRAME_COLUMNS)


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    return quarantined.select(
        "frame_id", "timestamp", list_size("plates").cast("int").alias("plate_count"), "reasons"
    )


def row_fingerprint(*cols: str):
    """A 96-bit fingerprint of whole (nested) values: xxhash64 and murmur3 of their JSON text.

    The hash functions skip nulls inside nested values, so they cannot tell
    null from an empty list; the JSON text, with its nulls written out, can.

    Distinct counts over fingerprints shuffle 12 bytes per row instead of the
    nested row. Two different rows of one group share a fingerprint with
    probability about n^2 / 2^97 for a group of n distinct rows (below 1e-7
    even for 10^11 rows).
    """
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return F.struct(F.xxhash64(text).alias("h64"), F.hash(text).alias("h32"))


def frame_id_collisions(frames: DataFrame) -> DataFrame:
    """Frame ids shared by frame rows that are not identical."""
    rows = frames.where(F.col("frame_id").isNotNull())
    grouped = rows.groupBy("frame_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(row_fingerprint("plates", "timestamp")).alias("distinct_rows"),
    )
    return grouped.where(F.col("distinct_rows") >= 2)


def _months_before(instant: dt.datetime, months: int) -> dt.datetime:
    year, month = divmod(instant.year * 12 + instant.month - 1 - months, 12)
    month += 1
    days = [31, 29 if (year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)) else 28,
            31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]
    return instant.replace(year=year, month=month, day=min(instant.day, days))


DEFAULT_AS_OF = dt.datetime(2025, 3, 20, tzinfo=dt.timezone.utc)


def retention_tiers(frames: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    hot_months: int = 1, archive_months: int = 12) -> DataFrame:
    """Frames with ``tier``: hot (null or recent time), archive, or expired; nothing is removed."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    hot_from = _months_before(as_of, hot_months)
    archive_from = _months_before(as_of, archive_months)
    ts = F.col("createDateTime")
    tier = (
        F.when(ts.isNull() | (ts >= F.lit(hot_from)), F.lit("hot"))
        .when(ts >= F.lit(archive_from), F.lit("archive"))
        .otherwise(F.lit("expired"))
    )
    return with_event_time(frames).select(*FRAME_COLUMNS, EVENT_DATE, tier.alias("tier"))


# -- reference SQL (DuckDB) ------------------------------------------------------

QUARANTINE_BAD_FRAMES_SQL = f"""WITH {FRAMES_CTE_SQL},
n AS (SELECT *, row_number() OVER (PARTITION BY frame_id, plates, "timestamp") AS copy FROM f),
r AS (SELECT frame_id, "timestamp", CAST(len(plates) AS INTEGER) AS plate_count,
             list_sort(list_filter([
               CASE WHEN frame_id IS NULL THEN 'frame_id_null' END,
               CASE WHEN plates IS NULL OR len(plates) = 0 THEN 'no_plates' END,
               CASE WHEN copy > 1 THEN 'repeat' END,
               CASE WHEN ts IS NULL THEN 'time_unparsed' END], lambda x: x IS NOT NULL)) AS reasons
      FROM n)
SELECT * FROM r WHERE len(reasons) > 0"""

FRAME_ID_COLLISIONS_SQL = """SELECT frame_id, count(*) AS rows,
       count(DISTINCT struct_pack(plates := plates, ts := "timestamp")) AS distinct_rows
FROM frames WHERE frame_id IS NOT NULL GROUP BY frame_id
HAVING count(DISTINCT struct_pack(plates := plates, ts := "timestamp")) >= 2"""

RETENTION_TIERS_SQL = f"""WITH {FRAMES_CTE_SQL}
SELECT CASE WHEN ts IS NULL OR ts >= TIMESTAMP '2025-02-20 00:00:00' THEN 'hot'
            WHEN ts >= TIMESTAMP '2024-03-20 00:00:00' THEN 'archive' ELSE 'expired' END AS tier,
       CAST(ts AS DATE) AS event_date, count(*) AS frames
FROM f GROUP BY 1, 2"""
