"""Token ids in training order: every document gets a pseudo-random global slot, shards hold the slots in order.

A keyed Feistel network permutes the positions 0..n-1 without a table: it
permutes the next larger power of four, and a result beyond the end is put
through again until it falls inside. So order, shard and place of a document
follow from its position and the key alone.

A shard file holds rows of a fixed number of tokens, documents one after
another with an end mark after each. Row k starts at byte k times the row
size, so a reader can resume anywhere with one seek.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platelake.llm.byte_pairs import SPLIT_PATTERN, BytePairs, rank_file
from platelake.session import fresh_folder

#: Tokens in a row of a shard, and documents in a shard.
ROW_TOKENS, SHARD_DOCUMENTS = 2_048, 20_000
_ROUNDS = 4


def permuted(positions: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slot of each position; over 0..size-1 every slot occurs once."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(0, 2**63, _ROUNDS, dtype=np.uint64)
    slots = positions.astype(np.uint64)
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & low
        for round_key in keys:
            mixed = (right + round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & low)
        slots[walking] = left << half | right
        walking = walking[slots[walking] >= size]
    return slots.astype(np.int64)


def positioned(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a Parquet table with ``position``, dense from 0 in the order of its files.

    Positions come from the row counts of the files, without reading a column.
    """
    table = spark.read.parquet(path)
    rows = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    counts = table.select(F.col("_metadata.file_path").alias("_file")).groupBy("_file").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_file", F.coalesce(before, F.lit(0)).alias("_before"))
    # One row per file: less than the list of files that the driver holds to plan the scan.
    return rows.join(F.broadcast(offsets), "_file").withColumn("position", F.col("_before") + F.col("_row")).drop(
        "_file", "_row", "_before"
    )


def write_training_order(
    documents: DataFrame, folder: str, ranks: bytes, key: int = 0, id_col: str = "doc_id", text_col: str = "text",
    row_tokens: int = ROW_TOKENS, shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """Encode the documents and write them to ``folder`` in the order that ``key`` decides.

    ``documents`` has a dense ``position`` from 0, as from ``positioned``.
    Returns the index, which is also written to the folder: ``id_col``,
    ``slot``, ``shard``, ``first_token`` (in the shard) and ``n_tokens``, one
    row per document. A null or empty text has no tokens, only its end mark.
    Repeated rows and rows without an id have slots of their own. An empty
    table gives an empty index and no shard. Other columns are ignored.

    Each shard is written by one task as it reads its rows in order. A task
    that runs again writes the same bytes, and a file only gets its name once
    it is complete.
    """
    source = documents.select(F.col(id_col).alias("id"), "position", F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    size = documents.select("position").count()
    shards = max(1, -(-size // shard_documents))
    kind = np.dtype("<u2" if ranks.count(b"\n") < 65_535 else "<u4")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=BytePairs.read(ranks), special_tokens={})
        for batch in batches:
            slots = permuted(batch.column("position").to_numpy(), size, key)
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                tokens = [np.array(words.encode_ordinary(text or ""), kind).tobytes() for text in rows.column("text").to_pylist()]
                part = slots[start : start + 500]
                yield pa.record_batch(
                    [rows.column("id"), pa.array(part), pa.array((part // shard_documents).astype(np.int32)), pa.array(tokens, pa.binary())],
                    ["id", "slot", "shard", "tokens"],
                )

    encoded = source.mapInArrow(encode, f"id {id_type}, slot bigint, shard int, tokens binary")
    write = _shard_writer(folder, kind, row_tokens, ranks.count(b"\n"), id_col)
    index = encoded.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "slot").mapInArrow(
        write, f"`{id_col}` {id_type}, slot bigint, shard int, first_token bigint, n_tokens bigint"
    )
    index.write.parquet(f"{folder}/index")
    return documents.sparkSession.read.schema(index.schema).parquet(f"{folder}/index")


def _shard_writer(folder: str, kind: np.dtype, row_tokens: int, end_mark: int, id_col: str):
    mark = np.array([end_mark], kind).tobytes()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        part, out, shard, written = "", None, None, 0

        def close() -> None:
            out.write(mark * (-written % row_tokens))
            out.close()
            files.move(part, _shard_path(root, shard))

        for batch in batches:
            tokens, shards, first = batch.column("tokens").to_pylist(), batch.column("shard").to_pylist(), []
            for own, ids in zip(shards, tokens):
                if own != shard:
                    if out:
                        close()
                    part, shard, written = f"{root}/.{uuid.uuid4().hex}", own, 0
                    out = files.open_output_stream(part)
                first.append(written)
                out.write(ids + mark)
                written += len(ids) // kind.itemsize + 1
            counts = [len(ids) // kind.itemsize for ids in tokens]
            yield pa.record_batch(
                [batch.column("id"), batch.column("slot"), batch.column("shard"), pa.array(first, pa.int64()), pa.array(counts, pa.int64())],
                [id_col, "slot", "shard", "first_token", "n_tokens"],
            )
        if out:
            close()

    return write


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:07d}.tokens"


def read_rows(folder: str, shard: int, first: int, count: int, kind: str = "<u2", row_tokens: int = ROW_TOKENS) -> np.ndarray:
    """Rows ``first`` to ``first + count`` of a shard, with a single seek."""
    files, root = fs.FileSystem.from_uri(folder)
    row = np.dtype(kind).itemsize * row_tokens
    with files.open_input_file(_shard_path(root, shard)) as file:
        file.seek(first * row)
        return np.frombuffer(file.read(count * row), kind).reshape(-1, row_tokens)


def documents_in_training_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as shards of token ids, and return where each document went."""
    folder = fresh_folder(spark, "training-order")
    return write_training_order(positioned(spark, f"{sf_dir}/documents.parquet"), folder, rank_file())
