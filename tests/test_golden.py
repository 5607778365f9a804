"""Hand-written frames with known results (all values made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from platelake.operators import frames as fr
from platelake.operators import quality as q
from platelake.operators import tables as tb
from platelake.operators import views as vw
from platelake.schema import FRAME_SCHEMA


def _car(colors, bodies, mmy, box=(1.0, 2.0, 400.0, 3.0, 401.0, 300.0, 4.0, 299.0), conf=95.0):
    return {"bodyStyle": bodies, "color": colors, "confidence": conf, "makeModelYear": mmy, "warpedBox": list(box)}


GOLDEN = [
    {"frame_id": 1, "timestamp": "2024-03-01 08:00:00", "plates": [
        {"text": "AB123CD", "confidences": [90.5, 99.0, 88.25],
         "warpedBox": [10.0, 20.0, 130.0, 21.0, 131.0, 50.0, 11.0, 49.0],
         "country": [{"code": "FR", "confidence": 97.5, "name": "France", "state": "Paris"}],
         "car": _car([{"confidence": 40.0, "name": "red"}, {"confidence": 60.0, "name": "blue"}],
                     [{"confidence": 81.0, "name": "sedan"}],
                     [{"confidence": 72.5, "make": "renault", "model": "clio", "year": "2019"}])},
        {"text": "ZZ999ZZ", "confidences": [55.0], "warpedBox": [500.0, 60.0], "country": None, "car": None}]},
    {"frame_id": 2, "timestamp": "2024-03-01 08:00:00", "plates": [
        {"text": "AB123CD", "confidences": [91.5, 98.0, 87.25],
         "warpedBox": [12.0, 22.0, 132.0, 23.0, 133.0, 52.0, 13.0, 51.0],
         "country": [{"code": "FR", "confidence": 96.5, "name": "France", "state": None}],
         "car": _car([{"confidence": 70.0, "name": "red"}], [{"confidence": 82.0, "name": "sedan"}],
                     [{"confidence": 73.5, "make": "renault", "model": "clio", "year": "2019"}])}]},
    {"frame_id": 3, "timestamp": "2024-03-02T09:30:00.123456Z", "plates": [
        {"text": "AB123CD", "confidences": [80.0, 85.0], "warpedBox": [14.0, 24.0, 134.0, 25.0, 135.0, 54.0],
         "country": [{"code": "FR", "confidence": 90.0, "name": "France", "state": None}],
         "car": {"bodyStyle": [{"confidence": 65.0, "name": "suv"}], "color": [], "confidence": 70.0,
                 "makeModelYear": [], "warpedBox": None}}]},
    {"frame_id": 4, "timestamp": "2024-03-02 10:00:00", "plates": []},
    {"frame_id": 5, "timestamp": "2024-03-02 11:00:00", "plates": None},
    {"frame_id": 6, "timestamp": "not-a-time", "plates": [
        {"text": "", "confidences": None, "warpedBox": None, "country": [], "car": None}]},
]


@pytest.fixture(scope="module")
def det(spark):
    return fr.explode_detections(spark.createDataFrame(GOLDEN, FRAME_SCHEMA))


def test_detection_count_is_sum_of_plate_lists(det):
    assert det.count() == 5


def test_first_candidate_is_positional_not_most_confident(det):
    row = tb.build_table(det, "color").where((F.col("frame_id") == 1) & F.col("Name").isNotNull()).first()
    assert (row["Name"], row["Confidence"]) == ("red", 40.0)


def test_make_model_year_labels_and_legacy_swap(det):
    good = tb.build_table(det, "makeModelYear").where(F.col("frame_id") == 1).where(F.col("make").isNotNull()).first()
    assert (good["model"], good["Confidence"]) == ("clio", 72.5)
    old = tb.build_table(det, "makeModelYear", legacy=True).where(F.col("frame_id") == 1).where(
        F.col("make").isNotNull()).first()
    assert (old["model"], old["Confidence"]) == (72.5, "clio")


def test_car_dedup_and_legacy_swap(det):
    car = tb.build_table(det, "car")
    assert car.count() == 4  # frame 2 collapses into frame 1; frames 1b, 3 and 6 stay
    row = car.where(F.col("plateText") == "AB123CD").where(F.col("color") == "red").first()
    assert (row["make"], row["warpedBoxV1"], row["warpedBoxV2"], row["warpedBoxV3"], row["warpedBoxV4"]) == \
        ("renault", 1.0, 2.0, 401.0, 300.0)
    legacy = tb.build_table(det, "car", legacy=True)
    assert legacy.count() == 4
    assert legacy.where((F.col("plateText") == "renault") & (F.col("make") == "AB123CD")).count() == 1


def test_plate_short_arrays_give_null(det):
    plate = tb.build_table(det, "plate")
    assert plate.count() == 4
    row = plate.where(F.col("plateText") == "ZZ999ZZ").first()
    assert row["countryName"] is None
    assert (row["warpedBoxV0"], row["warpedBoxV1"], row["warpedBoxV4"], row["warpedBoxV5"]) == (500.0, 60.0, None, None)
    assert (row["globalConfidencev1"], row["globalConfidencev2"]) == (55.0, None)
    micro = plate.where(F.col("frame_id") == 3).first()
    assert micro["createDateTime"] == dt.datetime(2024, 3, 2, 9, 30, 0, 123456)


def test_legacy_plate_id_name(det):
    assert tb.build_table(det, "plate", legacy=True).columns[0] == "plateWarpedBox_id"


def test_prototype_confidence_view_reads_positions_one_and_two(det):
    row = vw.plate_confidence_view(det).where(F.col("frame_id") == 1).where(F.col("plateText") == "AB123CD").first()
    assert (row["plateConfidenceV1"], row["plateConfidenceV2"]) == (99.0, 88.25)
    assert row["createDate"] == "2024-03-01 08:00:00"


def test_ids_unique_and_not_null(det):
    for table in ("bodyStyle", "color", "makeModelYear", "car", "country", "plate"):
        t = tb.build_table(det, table)
        ident = t.columns[0]
        assert t.where(F.col(ident).isNull()).count() == 0
        assert t.select(ident).distinct().count() == t.count()


def test_integrity_plain_and_null_safe(det):
    car = tb.lake_table(det, "car")
    body = tb.lake_table(det, "bodyStyle")
    plain = q.integrity_report(car, body).first()
    safe = q.integrity_report(car, body, null_safe=True).first()
    # ZZ999ZZ (no car) and the blank plate of frame 6 have null body styles.
    assert plain["orphans"] == 2 and not plain["passed"]
    assert safe["orphans"] == 0 and safe["passed"]
    assert q.orphan_cars(car, body).count() == 2


def test_quarantine_regenerates_every_copy_of_a_hot_row(spark, monkeypatch):
    from platelake.operators import hygiene as hy

    monkeypatch.setattr(hy, "COPIES_PER_TASK", 3)
    hot = {"frame_id": 9, "timestamp": "2024-03-01 08:00:00", "plates": [{"text": "HOT1"}]}
    rows = [hot] * 8 + [GOLDEN[3], GOLDEN[3], GOLDEN[0]]
    out = hy.quarantine_frames(hy.frame_checks(spark.createDataFrame(rows, FRAME_SCHEMA))).collect()
    hot_rows = [r for r in out if r["frame_id"] == 9]
    assert len(hot_rows) == 7 and all(r["reasons"] == ["repeat"] for r in hot_rows)
    empty = sorted(r["reasons"] for r in out if r["frame_id"] == 4)
    assert empty == [["no_plates"], ["no_plates", "repeat"]]
    assert not [r for r in out if r["frame_id"] == 1]
