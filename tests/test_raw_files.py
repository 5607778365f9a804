"""Raw log files built by the test, odd ones included (all content made up for the test)."""

import os

import pytest
from pyspark.sql import functions as F

from platelake.functions.jsontext import field_types, file_status
from platelake.operators import rawzone as rz
from platelake.operators.quality import expected_lake_columns
from platelake.plans import ingest_jobs
from tests.first_object import split_first_object

GOOD = b'{\n  "frame_id": 1,\n  "timestamp": "2025-01-07 06:04:56",\n  "plates": [{"text": "AB1", "warpedBox": [1, 2]}]\n}'
FILES = {
    "recognizer_logs/cam-1/2025/01/07/IMG_0001.json": GOOD,
    "recognizer_logs/resend/cam-1/IMG_0001.json": GOOD,
    "recognizer_logs/cam-2/2025/01/07/IMG_0002.json": b'{"frame_id": 2, "plates": [{"text": "\xd0\x96K1"',
    "recognizer_logs/cam-2/2025/01/07/IMG_0003.json": b"",
    "recognizer_logs/cam-2/2025/01/07/IMG_0004.json": b'{"frame_id": 4}\n{"frame_id": 5}\n',
    "recognizer_logs/cam-3/2025/03/18/IMG_0005.json":
        b'{"frame_id": 6, "latency": 12, "timestamp": "2025-03-18", '
        b'"plates": [{"text": "\\u0416K2", "plateType": "eu", "warpedBox": [1.5, 2]}, {"text": "X"}]}',
    "recognizer_logs/cam-3/2025/03/19/IMG_0006.json": b'{"frame_id": 7, "latency": 12.5, "plates": []}',
}
UNREADABLE = "recognizer_logs/cam-9/2025/01/07/IMG_0009.json"


@pytest.fixture()
def log_root(scratch):
    root = os.path.join(scratch, "src")
    for path, data in FILES.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(data)
    target = os.path.join(root, UNREADABLE)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    os.symlink(os.path.join(scratch, "nowhere.json"), target)
    return root


def test_file_status_agrees_with_plain_python(spark):
    contents = [
        None, b"", b" ", b'{"a": 1', b"\xff\xfe", b'{"a":1}\n{"a":2}', b' {"a":1} \n', b"{}", b"[{}]", b"5", b"{'a': 1}", b'{"a":1}] x',
        b'{"a":1}, {}', b'{"a":1},', b'{"a":"\xff"}', b'\xef\xbb\xbf{"a":1}', b'{"a":[1,{"b":null}],"a":2}', b'{"a":1} xyz', b'{"a":"x\ny"}', b'{"a":01}',
    ]
    rows = spark.createDataFrame(list(enumerate(contents)), "n int, content binary")
    got = dict(rows.select("n", file_status(F.col("content"))).collect())
    assert {contents[n]: status for n, status in got.items()} == {c: split_first_object(c)[0] for c in contents}


def test_field_types():
    assert field_types('{"a": 1, "b": [1.5, {"c": null}], "d": {"e\\t": true}, "f": 1e3} {"g": 1}') == [
        ("a", "integer"), ("b", "array"), ("b[]", "number"), ("b[]", "object"), ("b[].c", "null"), ("d", "object"),
        ("d.e\t", "boolean"), ("f", "number"),
    ]
    assert field_types(None) == field_types("[1]") == field_types('{"a": 1') == []


def test_stage_logs_sets_corrupt_files_aside(spark, log_root, scratch):
    staged = ingest_jobs.stage_logs(spark, log_root, f"{scratch}/staging", f"{scratch}/quarantine")
    assert staged.count() == 5
    assert [r["path"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [
        "recognizer_logs/cam-2/2025/01/07/IMG_0002.json"]
    dates = {r["event_date"] for r in staged.collect()}
    assert None in dates


def test_plate_reading_quality_matches_brute_force(spark, sf):
    import json
    import re

    from platelake.operators.lookup import _parse_time_text

    logs = spark.read.parquet(f"{sf}/log_files.parquet")
    expected = {}
    for r in logs.collect():
        status, first = split_first_object(None if r["content"] is None else bytes(r["content"]))
        if status not in ("ok", "extra_content"):
            continue
        frame = json.loads(first)
        camera = re.match(r"^recognizer_logs/(?:resend/)?([^/]+)/", r["path"]).group(1)
        ts = frame.get("timestamp")
        when = _parse_time_text(ts) if isinstance(ts, str) else None
        key = (camera, when.date() if when else None)
        for plate in frame.get("plates") or []:
            text = plate.get("text")
            row = expected.setdefault(key, [0, 0, 0, 0, 0])
            row[0] += 1
            row[1] += text is None or text == ""
            row[2] += text is not None and 0 < len(text) < 5
            row[3] += text is not None and len(text) > 10
            row[4] += text is not None and any(ord(c) > 127 for c in text)
    got = {(r["camera"], r["event_date"]): [r["readings"], r["missing_text"], r["short_text"], r["long_text"],
                                            r["non_latin_text"]]
           for r in rz.plate_reading_quality(logs).collect()}
    assert got == expected


def test_late_arrival_lag_matches_brute_force(spark, sf):
    import json
    import math
    import re

    from platelake.operators.lookup import _parse_time_text

    logs = spark.read.parquet(f"{sf}/log_files.parquet")
    lags = {}
    for r in logs.collect():
        status, first = split_first_object(None if r["content"] is None else bytes(r["content"]))
        if status not in ("ok", "extra_content"):
            continue
        ts = json.loads(first).get("timestamp")
        when = _parse_time_text(ts) if isinstance(ts, str) else None
        if when is None:
            continue
        camera = re.match(r"^recognizer_logs/(?:resend/)?([^/]+)/", r["path"]).group(1)
        arrived = r["modified_at"].replace(tzinfo=None)
        lag = (arrived - when.replace(tzinfo=None)).total_seconds() / 3600
        lags.setdefault(camera, []).append(lag)
    rows = {r["camera"]: r for r in rz.late_arrival_lag(logs).collect()}
    assert set(rows) == set(lags)
    for camera, values in lags.items():
        row, values = rows[camera], sorted(values)
        assert row["files"] == len(values)
        assert math.isclose(row["max_lag_hours"], values[-1], abs_tol=1e-6)
        assert row["late_files"] == sum(v > 24 for v in values)
        assert row["future_files"] == sum(v < 0 for v in values)
        rank = min(i for i, v in enumerate(values) if math.isclose(v, row["p50_lag_hours"], abs_tol=1e-6)) + 1
        assert abs(rank - math.ceil(0.5 * len(values))) <= max(1, 0.01 * len(values))


def test_dwell_sessions_match_brute_force(spark, sf):
    import json
    import re

    from platelake.operators.lookup import _parse_time_text

    logs = spark.read.parquet(f"{sf}/log_files.parquet")
    readings = {}
    for r in logs.collect():
        status, first = split_first_object(None if r["content"] is None else bytes(r["content"]))
        if status not in ("ok", "extra_content"):
            continue
        frame = json.loads(first)
        ts = frame.get("timestamp")
        when = _parse_time_text(ts) if isinstance(ts, str) else None
        if when is None:
            continue
        camera = re.match(r"^recognizer_logs/(?:resend/)?([^/]+)/", r["path"]).group(1)
        for plate in frame.get("plates") or []:
            text = plate.get("text")
            if isinstance(text, str) and text:
                readings.setdefault((camera, text), []).append(when.replace(tzinfo=None))
    expected = []
    gap = 600
    for (camera, text), times in readings.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                expected.append((camera, text, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        expected.append((camera, text, start, prev, n))
    got = [tuple(r) for r in rz.vehicle_dwell_sessions(logs).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_frame_rate_gaps_match_brute_force(spark, sf):
    import json
    import re
    from itertools import pairwise

    from platelake.operators.lookup import _parse_time_text

    logs = spark.read.parquet(f"{sf}/log_files.parquet")
    frames = set()
    for r in logs.collect():
        status, first = split_first_object(None if r["content"] is None else bytes(r["content"]))
        ts = json.loads(first).get("timestamp") if first else None
        when = _parse_time_text(ts) if isinstance(ts, str) else None
        if when:
            frames.add((re.match(r"^recognizer_logs/(?:resend/)?([^/]+)/", r["path"]).group(1), when, bytes(r["content"])))
    expected = {}
    for camera, when, _ in frames:
        expected.setdefault((camera, when.date()), [0, None])[0] += 1
    for (camera, when), (later_camera, later) in pairwise(sorted({f[:2] for f in frames})):
        if camera == later_camera:
            row = expected[camera, when.date()]
            row[1] = max(row[1] or 0, (later - when).total_seconds())
    got = {(r["camera"], r["event_date"]): r for r in rz.camera_frame_rate_gaps(logs).collect()}
    assert {k: [r["frames"], r["longest_silence_seconds"]] for k, r in got.items()} == expected
    assert all(r["frames_per_hour"] == r["frames"] / 24 for r in got.values())


def test_reports_parse_files_without_python(spark, sf):
    logs = spark.read.parquet(f"{sf}/log_files.parquet")
    reports = (
        rz.corrupt_log_files, rz.raw_arrivals_daily, rz.plate_reading_quality, rz.late_arrival_lag, rz.vehicle_dwell_sessions,
        rz.camera_frame_rate_gaps,
    )
    for report in reports:
        plan = report(logs)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Pandas" not in plan, report.__name__


def test_prototype_views_hold_every_plate(spark, log_root, scratch):
    views = {r["view_name"]: r["rows"] for r in ingest_jobs.prototype_views(spark, log_root, f"{scratch}/views").collect()}
    assert len(views) == 8 and set(views.values()) == {4}


def test_whole_flow_from_files_to_lake(spark, log_root, scratch):
    lake = ingest_jobs.end_to_end_lake(spark, log_root, f"{scratch}/work", expected_lake_columns(spark)).collect()
    assert all(r["passed"] for r in lake)
    # Two of the files hold the same plate at the same instant, which is one plate row and one car row.
    assert {r["table_name"]: r["rows"] for r in lake} == {
        "bodyStyle": 4, "color": 4, "makeModelYear": 4, "country": 4, "plate": 3, "car": 3,
    }
