"""Streams write each day of a batch as one file, not as one for every task (frames made up for the test)."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from platelake.operators.frames import with_event_time
from platelake.plans import compaction
from platelake.schema import FRAME_SCHEMA, LAKE_TABLES
from platelake.streaming import lake as streams


@pytest.fixture()
def arriving(spark, scratch):
    """Two files of 200 frames, each with one plate, on three days."""
    for part in range(2):
        frames = spark.range(200 * part, 200 * part + 200).select(F.to_json(F.struct(
            F.col("id").alias("frame_id"), F.concat(F.lit("2025-01-0"), F.col("id") % 3 + 1).alias("timestamp"),
            F.array(F.struct(F.col("id").cast("string").alias("text"))).alias("plates"),
        )).alias("text")).select(F.from_json("text", FRAME_SCHEMA).alias("frame")).select("frame.*")
        with_event_time(frames).drop("createDateTime").coalesce(1).write.mode("append").parquet(f"{scratch}/arriving")
    return f"{scratch}/arriving"


def _files_a_day(root, table):
    return set(Counter(path.parent for path in Path(root, table).rglob("*.parquet")).values())


def _state_stores(checkpoint):
    return len([path for path in Path(checkpoint, "state/0").iterdir() if path.name.isdigit()])


def test_all_tables_of_a_streamed_lake(spark, arriving, scratch):
    counts = streams.stream_lake(spark, arriving, f"{scratch}/lake", f"{scratch}/checkpoints", max_files_per_trigger=1)
    assert {row["rows"] for row in counts.collect()} == {400}
    assert all(_files_a_day(f"{scratch}/lake", table) == {1} for table in LAKE_TABLES)


def test_the_streamed_plate_table(spark, arriving, scratch):
    plates = streams.stream_plate_table(spark, arriving, f"{scratch}/lake", f"{scratch}/checkpoints", max_files_per_trigger=1)
    assert plates.select("plate_id").distinct().count() == plates.count() == 400
    assert _files_a_day(f"{scratch}/lake", "plate") == {1}


def test_merging_finds_one_file_a_batch_and_day(spark, arriving, scratch):
    streams.stream_lake(spark, arriving, f"{scratch}/lake", f"{scratch}/checkpoints", max_files_per_trigger=1)
    days = compaction.compact_lake(spark, f"{scratch}/lake").collect()
    assert len(days) == 18 and {(row["files_before"], row["files_after"]) for row in days} == {(2, 1)}


def test_a_streamed_lake_keeps_a_state_store_a_core(spark, arriving, scratch):
    streams.stream_lake(spark, arriving, f"{scratch}/lake", f"{scratch}/checkpoints")
    cores = spark.sparkContext.defaultParallelism
    assert [_state_stores(f"{scratch}/checkpoints/{table}") for table in ("car", "plate")] == [cores, cores]


def test_a_stream_that_has_begun_keeps_its_state_stores(spark, arriving, scratch, monkeypatch):
    args = (spark, arriving, f"{scratch}/lake", f"{scratch}/checkpoints")
    with monkeypatch.context() as patch:
        patch.setattr(streams, "stream_session", lambda session: session)
        streams.stream_plate_table(*args, max_files_per_trigger=1, trigger_once=True)
    assert streams.stream_plate_table(*args).count() == 400
    assert _state_stores(f"{scratch}/checkpoints/plate") == int(spark.conf.get("spark.sql.shuffle.partitions"))


def _state_provider(checkpoint):
    """Where the last micro-batch kept its state."""
    last = max(Path(checkpoint, "offsets").glob("[0-9]*"), key=lambda path: int(path.name))
    return json.loads(last.read_text().splitlines()[1])["conf"]["spark.sql.streaming.stateStore.providerClass"].rpartition(".")[2]


def test_keys_seen_are_kept_on_disk_unless_a_stream_began_in_memory(spark, arriving, scratch):
    streams.stream_plate_table(spark, arriving, f"{scratch}/lake", f"{scratch}/checkpoints")
    assert _state_provider(f"{scratch}/checkpoints/plate") == "RocksDBStateStoreProvider"

    args = (arriving, f"{scratch}/older", f"{scratch}/older-checkpoints")
    older = spark.newSession()
    older.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    streams.stream_plate_table(older, *args, max_files_per_trigger=1, trigger_once=True)
    spark.read.parquet(arriving).coalesce(1).write.mode("append").parquet(arriving)
    assert streams.stream_plate_table(spark, *args).count() == 400
    assert _state_provider(f"{scratch}/older-checkpoints/plate") == "HDFSBackedStateStoreProvider"


def test_a_batch_is_read_and_deduplicated_once_from_the_fields_of_its_table(spark, arriving, scratch, monkeypatch, capsys):
    updated = []

    def run(query):
        query.awaitTermination()
        query.explain(extended=True)
        updated.extend(state["numRowsUpdated"] for batch in query.recentProgress for state in batch["stateOperators"])

    monkeypatch.setattr(streams, "_run", run)
    streams.stream_plate_table(spark, arriving, f"{scratch}/lake", f"{scratch}/checkpoints", max_files_per_trigger=1)
    plan = capsys.readouterr().out
    assert updated == [200, 200]
    assert "warpedBox" in plan and "makeModelYear" not in plan
