"""Published lakes, repaired historical lakes and shared copies."""

import hashlib
from collections import Counter
from pathlib import Path

import pytest

from platelake.operators.frames import explode_detections
from platelake.operators.quality import expected_lake_columns
from platelake.operators.tables import lake_table
from platelake.plans import jobs, lake_jobs, migration, sharing
from platelake.schema import LAKE_COLUMNS, LAKE_TABLES
from platelake.sources import lake, versions
from tests.sqlcheck import _norm


@pytest.fixture(scope="module")
def frames(spark, data_dir):
    return jobs.read_frames(spark, f"{data_dir}/sf0.001")


def _historical(spark, frames, root, tables=LAKE_TABLES):
    for table in tables:
        lake.write_table(lake_table(explode_detections(frames), table, legacy=True), lake.table_path(root, table))


def _files(root):
    return {str(path): hashlib.sha256(path.read_bytes()).digest() for path in Path(root).rglob("*.parquet")}


def test_a_build_that_stops_leaves_the_published_lake(spark, frames, scratch):
    first = {r["table_name"]: r["rows"] for r in lake_jobs.publish_lake(spark, frames.limit(20), scratch).collect()}
    reader = lake.read_lake(spark, versions.current(spark, scratch))
    with pytest.raises(ZeroDivisionError), versions.new_version(spark, scratch) as folder:
        lake.write_table(lake_table(explode_detections(frames), "car"), lake.table_path(folder, "car"))
        1 / 0
    now = lambda: {r["table_name"]: r["rows"] for r in lake_jobs.lake_counts(spark, versions.current(spark, scratch)).collect()}
    assert now() == first
    second = {r["table_name"]: r["rows"] for r in lake_jobs.publish_lake(spark, frames, scratch).collect()}
    assert now() == second != first
    assert {table: rows.count() for table, rows in reader.items()} == first
    versions.publish(spark, scratch, versions.published(spark, scratch)[0])
    assert now() == first and len(versions.published(spark, scratch)) == 3


def test_unpublished_folders_are_read_as_they_are(spark, scratch):
    assert versions.published(spark, scratch) == [] and versions.current(spark, scratch) == scratch


def test_migration_puts_values_under_their_names_once(spark, frames, scratch):
    _historical(spark, frames, scratch)
    old = _files(scratch)
    found = migration.migrate_lake(spark, scratch, expected_lake_columns(spark))
    rows = Counter(tuple(map(_norm, r)) for r in found.collect())
    detections = explode_detections(frames)
    build = scratch + "/new"
    for table in ("makeModelYear", "car", "plate"):
        lake.write_table(lake_table(detections, table), lake.table_path(build, table))
    assert rows == Counter(tuple(map(_norm, r)) for r in migration.renamed_values(spark, build).collect())
    assert old.items() <= _files(scratch).items()

    published = versions.published(spark, scratch)
    again = migration.migrate_lake(spark, scratch, expected_lake_columns(spark))
    assert versions.published(spark, scratch) == published
    assert Counter(tuple(map(_norm, r)) for r in again.collect()) == rows


def test_a_migration_that_fails_can_start_over(spark, frames, scratch):
    _historical(spark, frames, scratch)
    wrong = expected_lake_columns(spark).where("column_name <> 'make'")
    with pytest.raises(ValueError, match="car.*makeModelYear"):
        migration.migrate_lake(spark, scratch, wrong)
    assert migration.is_historical(spark, versions.current(spark, scratch))
    migration.migrate_lake(spark, scratch, expected_lake_columns(spark))
    assert not migration.is_historical(spark, versions.current(spark, scratch))


def test_a_new_or_empty_lake_is_not_migrated(spark, frames, scratch):
    lake_jobs.build_lake(spark, frames.limit(0), scratch)
    assert migration.migrate_lake(spark, scratch, expected_lake_columns(spark)).count() == 0
    assert versions.published(spark, scratch) == []


def test_lakes_are_compared_value_by_value(spark, frames, scratch):
    _historical(spark, frames, f"{scratch}/old")
    lake_jobs.build_lake(spark, frames, f"{scratch}/new")
    found = {(r["table_name"], r["column_name"]): (r["only_old"], r["only_new"]) for r in
             migration.compare_lakes(spark, f"{scratch}/old", f"{scratch}/new").collect()}
    cars = lake.read_table(spark, f"{scratch}/new", "car").collect()
    texts, makes = (Counter(r[name] for r in cars) for name in ("plateText", "make"))
    assert found["car", "plateText"] == ((makes - texts).total(), (texts - makes).total())
    models = lake.read_table(spark, f"{scratch}/new", "makeModelYear").where("model is not null").count()
    assert found["makeModelYear", "model"][1] == models > 0
    assert all(found[table, name] == (0, 0) for table, name in found if table in ("bodyStyle", "color", "country", "plate"))
    assert ("car", "frame_id") not in found and ("color", "frame_id") in found and ("plate", "plate_id") not in found
    assert all(counts == (0, 0) for counts in (tuple(r)[2:] for r in migration.compare_lakes(spark, f"{scratch}/new", f"{scratch}/new").collect()))


def test_shared_copy_holds_neither_texts_nor_secret(spark, frames, scratch):
    secret = "made-up secret of this test"
    lake_jobs.publish_lake(spark, frames, f"{scratch}/lake")
    spark.conf.set("spark.sql.parquet.compression.codec", "uncompressed")
    try:
        found = sharing.share_lake(spark, f"{scratch}/lake", f"{scratch}/shared", secret).collect()
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")
    own, copy = (lake.read_lake(spark, versions.current(spark, f"{scratch}/{name}")) for name in ("lake", "shared"))
    texts = {r[0] for r in own["plate"].select("plateText").distinct().collect()} - {None}
    content = b"".join(path.read_bytes() for path in Path(f"{scratch}/shared").rglob("*") if path.is_file())
    assert not [text for text in texts if len(text) > 4 and text.encode() in content] and secret.encode() not in content
    assert found[0]["pseudonym"].encode() in content
    plan = own["car"].select(sharing.pseudonym("plateText", secret))._jdf.queryExecution().toString()
    assert secret not in plan

    assert len(found) == len({r["pseudonym"] for r in found}) == len(texts) and all(r["car_rows"] and r["plate_rows"] for r in found)
    for table in LAKE_TABLES:
        kept = [name for name, _ in LAKE_COLUMNS[table] if name != "plateText"]
        assert copy[table].select(kept).exceptAll(own[table].select(kept)).count() == 0 and copy[table].count() == own[table].count()
    pairs = own["car"].join(copy["car"].select("car_id", copy["car"]["plateText"].alias("hidden")), "car_id").select("plateText", "hidden").distinct()
    assert pairs.count() == pairs.select("plateText").distinct().count()
    with pytest.raises(ValueError):
        sharing.pseudonym("plateText", "")


def test_equal_rows_are_left_out_before_columns_are_compared(spark, data_dir, scratch):
    lake_jobs.build_lake(spark, jobs.read_frames(spark, f"{data_dir}/sf0.001"), scratch)
    plan = migration.compare_lakes(spark, scratch, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.rpartition("Generate inline")[2]
