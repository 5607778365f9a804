"""Jobs over many small log files (made up for the test): tasks and files written stay few."""

import json
from pathlib import Path

import pytest

from platelake.plans import ingest_jobs


@pytest.fixture(scope="module")
def many_files(tmp_path_factory):
    """420 files in 42 folders, more than one scan puts into eight tasks; every tenth is cut off."""
    root = tmp_path_factory.mktemp("many files")
    for i in range(420):
        folder = root / f"recognizer_logs/cam-{i % 42}"
        folder.mkdir(parents=True, exist_ok=True)
        text = json.dumps({"frame_id": i, "timestamp": "2025-01-07 06:00:00", "plates": [{"text": "P"}]})
        (folder / f"IMG_{i}.json").write_text(text[:20] if i % 10 == 0 else text)
    return str(root)


def _tasks(spark):
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_the_raw_zone_has_few_files(spark, many_files, scratch):
    assert ingest_jobs.land(spark, many_files, f"{scratch}/raw").count() == 420
    assert len(list(Path(scratch, "raw").glob("*.parquet"))) <= _tasks(spark)


def test_corrupt_files_are_set_aside_in_few_files(spark, many_files, scratch):
    assert ingest_jobs.stage_logs(spark, many_files, f"{scratch}/staged", f"{scratch}/aside").count() == 378
    assert spark.read.parquet(f"{scratch}/aside").count() == 42
    assert len(list(Path(scratch, "aside").glob("*.parquet"))) <= _tasks(spark)


def test_each_prototype_view_has_few_files(spark, many_files, scratch):
    assert {row["rows"] for row in ingest_jobs.prototype_views(spark, many_files, scratch).collect()} == {378}
    assert all(len(list(view.glob("*.parquet"))) <= _tasks(spark) for view in Path(scratch).iterdir())


def test_the_whole_flow_lands_few_files(spark, data_dir, many_files, scratch):
    expected = spark.read.parquet(f"{data_dir}/sf0.001/lake_columns.parquet")
    lake = {row["table_name"]: row["rows"] for row in ingest_jobs.end_to_end_lake(spark, many_files, scratch, expected).collect()}
    assert lake["bodyStyle"] == 378 and lake["plate"] == 1
    assert len(list(Path(scratch, "raw").glob("*.parquet"))) <= _tasks(spark)
