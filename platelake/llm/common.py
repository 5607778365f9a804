"""Helpers shared by the training-data operators: samples, cells and record batches."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_of_each(frame: DataFrame, key: str, order: list[str], count: int) -> DataFrame:
    """The first ``count`` rows of each ``key`` by ``order``, with their ``place`` from 1.

    Partitions are ranked in groups first, so the task that ranks a key reads
    ``count`` rows of each group and not of each partition.
    """
    groups = math.isqrt(int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + 1
    place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    grouped = frame.withColumn("_group", F.pmod(F.spark_partition_id(), F.lit(groups)))
    near = grouped.withColumn("place", place(key, "_group")).where(F.col("place") <= count).drop("_group")
    return near.withColumn("place", place(key)).where(F.col("place") <= count)


def dealt_pairs(frame: DataFrame, key: Column, member: Column, chunks: Column) -> DataFrame:
    """Give each row the ``cell`` values in which it meets every other row of its key.

    A key of one chunk is one cell. A larger key is dealt into chunks by
    ``member`` and each pair of chunks is a cell, so no task ever holds more
    than two chunks of a key and no pair of rows is missed.
    """
    own = F.pmod(F.xxhash64(member), chunks)
    others = F.when(chunks <= 1, F.array(own)).otherwise(F.filter(F.sequence(F.lit(0), chunks - 1), lambda c: c != own))
    return frame.withColumn("_own", own).withColumn("_other", F.explode(others)).withColumn(
        "cell", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))
    ).drop("_own", "_other")


def by_cell(frame: DataFrame) -> DataFrame:
    """Bring the rows of each ``cell`` together, in order."""
    return frame.repartition("cell").sortWithinPartitions("cell")


def cell_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut a stream of batches sorted by ``cell`` into one table for each cell."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        cells = table.column("cell").to_numpy()
        cuts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
        if held and held[0].column("cell")[0].as_py() != cells[0]:
            yield pa.concat_tables(held)
            held = []
        for start, end in zip(cuts[:-2], cuts[1:-1]):
            yield pa.concat_tables([*held, table.slice(start, end - start)])
            held = []
        held.append(table.slice(cuts[-2]))
    if held:
        yield pa.concat_tables(held)


def text_blocks(texts: list[str | None], limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``limit`` characters each."""
    start = size = 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= limit or k == len(texts) - 1:
            yield start, k + 1
            start, size = k + 1, 0


def joined_bytes(column: pa.ChunkedArray) -> bytes:
    """The values of a binary column, one after another."""
    return b"".join(column.to_pylist())
