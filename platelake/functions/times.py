"""Event-time parsing and UTC calendar helpers.

The recogniser writes its event time as free text. Only ISO-like text is
trusted: ``yyyy-MM-dd``, optionally followed by a space or ``T`` and
``HH:mm:ss``, an optional fraction of one to six digits and an optional
``Z``. Everything else (empty text, ``n/a``, ``NaT``, epoch numbers,
day-first forms, impossible dates) becomes null instead of failing the job,
which is what an ANSI-mode cast would do.

All helpers are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM. They are independent of the
session time zone: text is read as UTC, and dates and hours are taken in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, optional time with optional fraction and Z.
# The end is \z, because $ would also accept a line break after the text.
EVENT_TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))?Z?)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(raw: Column | str) -> Column:
    """Raw event-time text to a UTC instant, or null when it is not valid.

    The text is first normalised to ``yyyy-MM-dd HH:mm:ss.ffffffZ`` and then
    parsed strictly, so that impossible calendar dates (``2025-02-30``) and
    times (``24:00:00``) give null.
    """
    raw = _col(raw)
    date_part = F.regexp_extract(raw, EVENT_TIME_PATTERN, 1)
    time_part = F.regexp_extract(raw, EVENT_TIME_PATTERN, 2)
    fraction = F.regexp_extract(raw, EVENT_TIME_PATTERN, 3)
    normalised = F.concat(
        date_part,
        F.lit(" "),
        F.when(time_part == "", F.lit("00:00:00")).otherwise(time_part),
        F.lit("."),
        F.rpad(fraction, 6, "0"),
        F.lit("Z"),
    )
    # The Gregorian calendar has no year 0000.
    return F.when(
        raw.rlike(EVENT_TIME_PATTERN) & (F.substring(raw, 1, 4) != "0000"),
        F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSX")),
    )


def _as_utc_wall_clock(ts: Column) -> Column:
    # Shift the instant so that its wall clock in the session zone equals its
    # wall clock in UTC; date and hour extraction then read UTC fields.
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp column (null stays null)."""
    return F.to_date(_as_utc_wall_clock(_col(ts)))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of a timestamp column."""
    return F.hour(_as_utc_wall_clock(_col(ts)))


def utc_text(ts: Column | str) -> Column:
    """ISO text of a timestamp in UTC with microseconds, e.g. 2025-01-07 06:04:56.000000.

    Reads back to the same instant when parsed as UTC.
    """
    return F.date_format(_as_utc_wall_clock(_col(ts)), "yyyy-MM-dd HH:mm:ss.SSSSSS")
