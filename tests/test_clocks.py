"""Repaired event times of made-up log files."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from platelake.operators import clocks, hygiene, traffic
from platelake.operators.rawzone import parsed_frames
from platelake.plans import jobs

ARRIVAL = datetime(2025, 2, 10, 12, tzinfo=timezone.utc)
LOGS = "path string, modified_at timestamp, length long, content binary"


def _log(path, arrived, stamp, more=""):
    content = f'{{"frame_id": 1, "timestamp": {stamp}, "plates": [{{"text": "A"}}]}}{more}'.encode()
    return path, arrived, len(content), content


def test_times_count_up_to_the_limits_and_copies_share_them(spark):
    day = timedelta(days=1)
    rows = [
        _log("same instant", ARRIVAL, '"2025-02-10 12:00:00"'), _log("ahead", ARRIVAL, '"2025-02-10 12:00:00.000001"'),
        _log("oldest", ARRIVAL, '"2025-01-10 12:00:00"'), _log("too old", ARRIVAL, '"2025-01-10 11:59:59.999999"'),
        _log("no time", ARRIVAL, '"n/a"'), _log("null", ARRIVAL, "null"),
        _log("resent", ARRIVAL + 40 * day, '"2025-02-09"', " "), _log("sent", ARRIVAL, '"2025-02-09"', " "),
        _log("resent without time", ARRIVAL + day, "null", " "), _log("sent without time", ARRIVAL, "null", " "),
        ("broken", ARRIVAL, 5, b'{"a":'), ("empty", ARRIVAL, 0, b""), ("unreadable", ARRIVAL, 9, None),
    ]
    staged = clocks.with_believable_times(spark.createDataFrame(rows, LOGS)).persist()
    found = {r["path"]: (r["createDateTime"].astimezone(timezone.utc), r["source"]) for r in staged.collect()}
    late = (ARRIVAL, "arrival")
    assert found == {
        "same instant": (ARRIVAL, "clock"), "ahead": late, "oldest": (ARRIVAL - 31 * day, "clock"), "too old": late, "no time": late, "null": late,
        "resent": (datetime(2025, 2, 9, tzinfo=timezone.utc), "clock"), "sent": (datetime(2025, 2, 9, tzinfo=timezone.utc), "clock"),
        "resent without time": late, "sent without time": late,
    }
    # Dashboards and retention go by the repaired time.
    days = {str(r["event_date"]): r["frames"] for r in traffic.daily_traffic(staged).collect()}
    assert days == {"2025-01-10": 1, "2025-02-09": 2, "2025-02-10": 7}
    tiers = hygiene.retention_tiers(staged, ARRIVAL + 20 * day).groupBy("tier").count().collect()
    assert {r["tier"]: r["count"] for r in tiers} == {"hot": 9, "archive": 1}
    staged.unpersist()


def test_every_parsed_file_gets_a_time_up_to_its_arrival(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        logs = jobs.read_source(spark, f"{data_dir}/{folder}", "log_files")
        found = jobs.repair_event_times(spark, f"{data_dir}/{folder}")
        assert found.count() == found.distinct().count() == parsed_frames(logs).count()
        timed = found.join(logs, "path")
        assert timed.where("event_time is null or event_time > modified_at").count() == 0
        assert timed.groupBy("content").agg(F.count_distinct("event_time", "source").alias("times")).where("times > 1").count() == 0
