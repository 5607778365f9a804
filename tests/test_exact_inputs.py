"""Odd file names, odd texts and odd numbers keep their exact values. All inputs are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from platelake.functions import parse_event_time
from platelake.operators import hygiene, lookup
from platelake.plans import jobs
from platelake.schema import FRAME_SCHEMA
from platelake.sources import lake
from platelake.streaming.lake import _with_batch_id


def test_exported_texts_come_back_unchanged(spark, scratch):
    texts = [" outer ", 'quote " and ""', "back\\slash", 'both \\"', "line\nbreak", "", None, "comma, semicolon;", "null"]
    lake.export_csv(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), f"{scratch}/out")
    back = lake.read_csv_text(spark, f"{scratch}/out", ["n", "text"])
    assert {int(r["n"]): r["text"] for r in back.collect()} == dict(enumerate(texts))


def test_null_and_empty_lists_are_different_rows(spark):
    plate = {"text": "A", "confidences": []}
    plates = [None, [], [plate], [plate | {"confidences": None}], [plate]]
    frames = spark.createDataFrame([{"frame_id": 0, "plates": p, "timestamp": "x"} for p in plates], FRAME_SCHEMA)
    assert hygiene.frame_id_collisions(frames).first().asDict() == {"frame_id": 0, "rows": 5, "distinct_rows": 4}


@pytest.mark.parametrize("body,reason", [
    ('{"table_name": "plate"}', None), ('{"table_name": "plate"} xyz', "bad_body"), ('{"table_name": "plate"}, {}', "bad_body"), ("", "bad_body"), ("[]", "bad_body"),
    ('{"table_name": "plate", "limit": 2.0000001}', "bad_limit"), ('{"table_name": "plate", "limit": -1e40}', "bad_limit"),
    ('{"table_name": "plate", "limit": "25\\n"}', "bad_limit"), ('{"table_name": "plate", "limit": "3000000000"}', None), ('{"table_name": "plate", "limit": 1e40}', None),
])
def test_requests_are_judged_exactly(spark, body, reason):
    request = spark.createDataFrame([(1, body)], "request_id long, body string")
    row = lookup.classify_requests(request).first()
    assert row["reason"] == reason and (reason or row["limit"] is not None)


def test_a_very_large_limit_keeps_all_rows(spark):
    assert lookup.limit_rows(spark.range(5), 3_000_000_000).count() == 5


def test_a_line_break_after_an_event_time_is_not_accepted(spark):
    rows = spark.createDataFrame([("2025-01-07 10:00:00",), ("2025-01-07 10:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_event_time("t")).collect()] == [False, True]
    with pytest.raises(lookup.LookupError_):
        lookup.validate_request("plate", {}, "25\n")


def test_batches_of_many_tasks_get_unique_ids(spark):
    columns = {"color": F.lit("red")}
    rows = spark.range(0, 5_000, 1, 2_500)
    from platelake.schema import EVENT_DATE, LAKE_COLUMNS
    names = [name for name, _ in LAKE_COLUMNS["color"]]
    rows = rows.select(*(columns.get(name, F.lit(None)).alias(name) for name in names), F.lit(None).cast("date").alias(EVENT_DATE)).persist()
    first, second = (_with_batch_id(rows, "color", batch).agg(F.count_distinct(names[0]), F.min(names[0]), F.max(names[0])).first() for batch in (0, 1))
    assert tuple(first) == (5_000, 0, 4_999) and tuple(second) == (5_000, 1 << 40, (1 << 40) + 4_999)
    rows.unpersist()


def test_country_table_holds_the_first_reading(spark, scratch):
    readings = [{"name": "France", "state": "Alsace", "code": "FR", "confidence": 98.5}, {"name": "Spain", "state": "x", "code": "ES", "confidence": 1.0}]
    frame = {"frame_id": 7, "plates": [{"country": readings}, {"country": []}], "timestamp": "2025-01-07 06:04:56"}
    spark.createDataFrame([frame], FRAME_SCHEMA).write.parquet(f"{scratch}/frames.parquet")
    rows = jobs.country_table(spark, scratch).select("frame_id", "country", "countryState", "countryCode", "countryConfidence").collect()
    assert {tuple(r) for r in rows} == {(7, "France", "Alsace", "FR", 98.5), (7, None, None, None, None)}


def test_numbers_that_no_column_holds_match_nothing(spark):
    table = spark.createDataFrame([(1, 5, "red", 99.0, None)], "color_id long, frame_id long, Name string, Confidence double, createDateTime timestamp")
    found = lambda **filters: lookup.lookup({"color": table}, "color", filters).count()
    assert [found(frame_id=5), found(frame_id=5.0), found(Confidence=99)] == [1, 1, 1]
    assert [found(frame_id=v) for v in (10**30, -(10**30), 1e30, 5.5)] == [0] * 4 and found(Confidence=10**400) == 0


def test_limits_beyond_32_bits_cut_the_result(spark):
    rows = spark.range(1000, numPartitions=7).where("id % 3 > 0")
    assert lookup.limit_rows(rows, 2**40).count() == rows.count()
    first = lookup._first_rows(rows.orderBy("id"), 100)
    assert sorted(r["id"] for r in first.collect()) == [r["id"] for r in rows.orderBy("id").limit(100).collect()]
