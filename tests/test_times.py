import datetime as dt

import pytest

from platelake.functions import parse_event_time, utc_date, utc_hour

CASES = [
    ("2025-01-07 19:43:28", dt.datetime(2025, 1, 7, 19, 43, 28)),
    ("2025-01-07 19:43:28.521638", dt.datetime(2025, 1, 7, 19, 43, 28, 521638)),
    ("2025-01-21T21:38:22.491Z", dt.datetime(2025, 1, 21, 21, 38, 22, 491000)),
    ("2025-01-21", dt.datetime(2025, 1, 21)),
    ("1970-01-01 04:06:09", dt.datetime(1970, 1, 1, 4, 6, 9)),
    ("2031-02-13 10:00:00", dt.datetime(2031, 2, 13, 10)),
    ("2025-02-30 10:00:00", None),
    ("2025-01-21 24:00:00", None),
    ("", None), ("n/a", None), ("NaT", None), ("1736253808", None),
    ("21/01/2025 10:00:00", None), ("2025-01-21 10:00", None), (" 2025-01-21", None),
    ("2025-01-21 10:00:00.1234567", None), ("0000-01-01 00:00:00", None), (None, None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_event_time_rule(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_event_time("t").alias("ts")).first()
    assert row["ts"] == expected


def test_date_and_hour_are_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.createDataFrame([("2025-01-21 02:30:00",)], "t string").select(
            utc_date(parse_event_time("t")).alias("d"), utc_hour(parse_event_time("t")).alias("h")
        ).first()
        assert (row["d"], row["h"]) == (dt.date(2025, 1, 21), 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
