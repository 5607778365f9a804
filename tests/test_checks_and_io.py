"""Quality checks on damaged and empty lakes, retention, approximations, CSV export."""

import datetime as dt
import math

from pyspark.sql import functions as F

from platelake.operators import hygiene as hy
from platelake.operators.frames import explode_detections
from platelake.operators import quality as q
from platelake.operators import traffic as tr
from platelake.plans import jobs, lake_jobs
from platelake.schema import FRAME_SCHEMA, LAKE_TABLES
from platelake.sources import lake as lk


def _build(spark, sf, root):
    lake_jobs.build_lake(spark, jobs.read_frames(spark, sf), root)
    return lk.read_lake(spark, root)


def test_damaged_lake_fails_its_checks(spark, sf, scratch):
    root = f"{scratch}/lake"
    tables = _build(spark, sf, root)
    expected = q.expected_lake_columns(spark)
    assert all(r["passed"] for r in q.validate_lake(spark, tables, expected).where("check != 'integrity'").collect())
    # A color table missing a column and with a retyped one.
    damaged = dict(tables)
    damaged["color"] = tables["color"].drop("Confidence").withColumn("frame_id", F.col("frame_id").cast("string"))
    report = {(r["table_name"], r["column_name"]): r for r in q.schema_report(spark, damaged, expected).collect()}
    assert report[("color", "Confidence")]["actual_type"] is None and not report[("color", "Confidence")]["matches"]
    assert report[("color", "frame_id")]["actual_type"] == "string" and not report[("color", "frame_id")]["matches"]
    checks = {(r["check"], r["table_name"]): r for r in q.validate_lake(spark, damaged, expected).collect()}
    assert checks[("schema", "color")]["value"] == 3 and not checks[("schema", "color")]["passed"]
    # One day removed from bodyStyle: its cars become orphans even null-safe.
    day = tables["car"].where(F.col("createDateTime").isNotNull()).select(
        F.to_date("createDateTime").alias("d")).first()["d"]
    body = lk.read_table(spark, root, "bodyStyle", with_event_date=True).where(F.col("event_date") != F.lit(day))
    assert q.integrity_report(tables["car"], body, null_safe=True).first()["orphans"] > 0


def test_empty_lake_reports_zero_rows(spark, scratch):
    empty = spark.createDataFrame([], FRAME_SCHEMA)
    lake_jobs.build_lake(spark, empty, f"{scratch}/lake")
    rows = {r["table_name"]: (r["rows"], r["empty"]) for r in q.row_count_report(lk.read_lake(spark, f"{scratch}/lake")).collect()}
    assert rows == {t: (0, True) for t in LAKE_TABLES}


def test_retention_boundaries(spark):
    # Made-up frames on and around the tier boundaries for as_of 2025-03-20.
    times = ["2025-02-20 00:00:00", "2025-02-19 23:59:59.999999", "2024-03-20", "2024-03-19 23:59:59",
             None, "2031-01-01 00:00:00", "garbage"]
    frames = spark.createDataFrame([(i, None, t) for i, t in enumerate(times)], FRAME_SCHEMA)
    tiers = [r["tier"] for r in hy.retention_tiers(frames).orderBy("frame_id").collect()]
    assert tiers == ["hot", "archive", "archive", "expired", "hot", "hot", "hot"]
    older = hy.retention_tiers(frames, as_of=dt.datetime(2025, 3, 31)).orderBy("frame_id").collect()
    assert older[0]["tier"] == "archive"  # one calendar month before 31 March is 28 February


def test_approximations_are_within_their_bounds(spark, sf):
    frames = jobs.read_frames(spark, sf)
    exact = {r["event_date"]: r["n"] for r in frames.transform(explode_detections)
             .where((F.length("plate.text") > 0) & F.col("createDateTime").isNotNull())
             .groupBy("event_date").agg(F.count_distinct("plate.text").alias("n")).collect()}
    approx = {r["event_date"]: r["distinct_plates"] for r in tr.distinct_plates_approx(frames).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    values = {}
    for r in frames.transform(explode_detections).select(
            F.get(F.col("plate.country"), 0)["name"].alias("c"), F.get(F.col("plate.confidences"), 0).alias("v")
    ).where(F.col("v").isNotNull()).collect():
        values.setdefault(r["c"], []).append(r["v"])
    for r in tr.confidence_percentiles_approx(frames).collect():
        vs = sorted(values[r["countryName"]])
        n = len(vs)
        assert r["n"] == n
        for p, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= max(1, 0.01 * n)


def test_csv_export_reads_back_to_the_stored_values(spark, sf, scratch):
    result = jobs.lookup_plates_by_country(spark, sf).persist()
    lk.export_csv(result, f"{scratch}/csv")
    text = lk.read_csv_text(spark, f"{scratch}/csv", result.columns)
    typed = text.select(*[
        (F.to_timestamp(F.col(f.name)) if f.dataType.typeName() == "timestamp" else F.col(f.name).cast(f.dataType))
        .alias(f.name) for f in result.schema.fields
    ])
    assert sorted(map(tuple, typed.collect()), key=repr) == sorted(map(tuple, result.collect()), key=repr)
    result.unpersist()
