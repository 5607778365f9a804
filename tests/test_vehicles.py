"""Vehicles, their misread texts and their trips, against plain restatements over made-up readings."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from statistics import median

import pytest
from pyspark.sql import functions as F

from platelake.operators import travel, vehicles
from platelake.operators.rawzone import parsed_frames
from platelake.plans import jobs
from platelake.schema import FRAME_SCHEMA
from tests.sqlcheck import compare

START = datetime(2025, 1, 6, tzinfo=timezone.utc)


def _stamp(seconds):
    return None if seconds is None else (START + timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S.%f")


def _frames(spark, readings):
    """One frame for each (text, seconds, further plate fields)."""
    rows = [(0, [{"text": text, **dict(*more)}], _stamp(at)) for text, at, *more in readings]
    return spark.createDataFrame(rows, FRAME_SCHEMA)


def _one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def _all_pairs(readings, window):
    counts = Counter(text for text, _ in readings if text)
    group = {text: {text} for text in counts}
    for a, s in readings:
        for b, t in readings:
            if a and b and None not in (s, t) and abs(s - t) <= window and _one_apart(a, b) and group[a] is not group[b]:
                group[a] |= group[b]
                for text in group[a]:
                    group[text] = group[a]
    return {text: (n, min(group[text], key=lambda other: (-counts[other], other))) for text, n in counts.items()}


@pytest.mark.parametrize("seed,window", [(1, 10), (2, 10), (3, 2.5), (4, 0)])
def test_misreads_equal_comparing_all_pairs(spark, seed, window):
    rng = random.Random(seed)
    readings = [
        (None if rng.random() < 0.02 else "".join(rng.choices("AB7Ж", k=rng.randint(0, 5))),
         None if rng.random() < 0.05 else rng.choice([rng.randint(0, 1500), rng.randint(0, 6000) / 4]))
        for _ in range(250)
    ]
    found = vehicles.resolve_plate_misreads(_frames(spark, readings), window).collect()
    assert {r["plateText"]: (r["detections"], r["vehicleText"]) for r in found} == _all_pairs(readings, window)
    assert len(found) == len({r["plateText"] for r in found})


def test_readings_exactly_one_window_apart_are_linked(spark):
    found = vehicles.resolve_plate_misreads(_frames(spark, [("AB1", 9), ("AB1", 9), ("AB7", 19), ("AB", 29.000001), ("QQ", None)]))
    assert {r["plateText"]: r["vehicleText"] for r in found.collect()} == {"AB1": "AB1", "AB7": "AB1", "AB": "AB", "QQ": "QQ"}


def test_registry_breaks_ties_and_ignores_missing_readings(spark):
    car = lambda make, model, color: {"car": {"makeModelYear": [{"make": make, "model": model}], "color": [{"name": color}]}}
    readings = [
        ("A1", 1, car("b", "x", "red")), ("A1", 2, car("b", None, "blue")), ("A1", None, car("", "z", "")), ("A1", 3, car("c", "a", None)),
        ("A1", 4, {"car": {"makeModelYear": []}}), ("B2", 1, {}), ("", 1, car("b", "x", "red")), (None, 1, {}),
        ("C3", 1, car("m", None, "red")), ("C3", 2, car("m", None, "red")), ("C3", 3, car("m", "a", "blue")),
    ]
    found = {r["plateText"]: r.asDict() for r in vehicles.vehicle_registry(_frames(spark, readings)).collect()}
    assert set(found) == {"A1", "B2", "C3"}
    short = lambda text: tuple(found[text][name] for name in ("detections", "color", "make", "model", "year"))
    assert short("A1") == (5, "blue", "b", "x", None)
    assert short("B2") == (1, None, None, None, None)
    assert short("C3") == (3, "red", "m", None, None)


def _logs(spark, readings):
    rows = [
        (f"recognizer_logs/{'resend/' if again else ''}{camera}/IMG_{k}.json", bytearray(
            f'{{"frame_id": 1, "timestamp": "{_stamp(at)}", "plates": [{{"text": "{text}"}}]}}'.encode()))
        for k, (camera, text, at, again) in enumerate(readings)
    ]
    return spark.createDataFrame(rows, "path string, content binary")


def _plain_trips(readings, longest):
    cameras = defaultdict(set)
    for camera, text, at, _ in readings:
        if text:
            cameras[text, at].add(camera)
    took = defaultdict(list)
    for (text, at), here in cameras.items():
        later = [t for other, t in cameras if other == text and t > at]
        if later and min(later) - at <= longest:
            for a in here:
                for b in cameras[text, min(later)] - {a}:
                    took[a, b].append(min(later) - at)
    return {pair: (len(times), min(times), median(times)) for pair, times in took.items()}


@pytest.mark.parametrize("longest", [1, 24])
def test_travel_times_equal_following_every_vehicle(spark, longest):
    rng = random.Random(longest)
    readings = [(rng.choice("abcd"), rng.choice(["", "X1", "X1", "X1", "Y2", "Z3"]), rng.randint(0, 400_000) / rng.choice([1, 4]), False) for _ in range(300)]
    readings += [(camera, text, at, True) for camera, text, at, _ in rng.sample(readings, 40)]
    readings += [(camera, "X1", 1000, False) for camera in "abc"] + [(camera, "X1", 1000 + 3600 * longest, False) for camera in "abd"]
    found = travel.camera_travel_times(_logs(spark, readings), longest).collect()
    plain = _plain_trips(readings, 3600 * longest)
    assert {(r["from_camera"], r["to_camera"]) for r in found} == set(plain)
    for r in found:
        assert (r["trips"], r["min_seconds"], r["median_seconds"]) == pytest.approx(plain[r["from_camera"], r["to_camera"]])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_travel_times_match_reference_sql(spark, data_dir, scratch, folder):
    source = f"{data_dir}/{folder}"
    parsed_frames(jobs.read_source(spark, source, "log_files")).select(
        "path", "frame.timestamp", F.col("frame.plates.text").alias("texts")
    ).write.parquet(f"{scratch}/parsed")
    sql = travel.CAMERA_TRAVEL_TIMES_SQL.replace("WITH s AS", f"WITH parsed AS (FROM '{scratch}/parsed/*.parquet'), s AS", 1)
    assert compare(jobs.camera_travel_times(spark, source), source, sql) is None
