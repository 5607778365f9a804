"""Near-duplicate documents by MinHash bands and odd sketches, confirmed on full shingle sets."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelake.llm.common import by_cell, cell_groups, dealt_pairs, joined_bytes, text_blocks
from platelake.llm.shingles import mixed, shingle_sets
from platelake.operators.components import component_roots
from platelake.session import written

#: 24 bands of 5 samples: a pair at similarity 0.85 shares no band once in a million times.
BANDS, ROWS = 24, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: A sketch estimate may fall this many standard errors below the true similarity.
ERRORS = 5
#: Most texts of a band, and most shingles of a family, that one half of a cell holds.
CHUNK_TEXTS, CHUNK_SHINGLES = 4_000, 2_000_000
BLOCK_CHARS = 1_000_000

_SEEDS = np.random.default_rng(7).integers(1, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, width: int = 5
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Equal sets are one node from the start, so exact copies cost one row
    each. MinHash samples are folded twice: into band keys that propose
    pairs, and into a parity bitmap (odd sketch) whose XOR population count
    estimates the similarity of a proposed pair. Texts joined by plausible
    pairs form families; inside a family every pair is settled on the full
    sets. Bands and families too large for one task are dealt into chunks
    that meet pairwise, and only links to the smallest member leave a task.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (smallest id
    reachable by links, itself included) and ``kept`` (whether the row's id
    is that id), one row per input row. A null or empty text, or one without
    words, has no shingles and is its own component. Rows that repeat an id
    are compared by their own texts. A row without an id takes the smallest
    id of its group, or null, and is kept only if the group has no id. Other
    columns are ignored. An empty table gives an empty result.
    """
    source = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    sketched = written(
        source.mapInArrow(
            lambda batches: _sketches(batches, width),
            f"id {id_type}, n_shingles bigint, node binary, bands array<bigint>, sketch binary",
        ),
        "sketches",
    )
    nodes = sketched.where("n_shingles > 0").groupBy("node").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.min_by("bands", "id").alias("bands"),
        F.min_by("sketch", "id").alias("sketch"), F.max("n_shingles").alias("n_shingles"),
        F.first("bands").alias("any_bands"), F.first("sketch").alias("any_sketch"),
    ).select(
        "node", "first_id", "copies", "n_shingles", F.coalesce("bands", "any_bands").alias("bands"),
        F.coalesce("sketch", "any_sketch").alias("sketch"),
    )
    nodes = written(nodes, "texts")
    families = component_roots(_plausible(nodes, percent))
    families = written(families.join(nodes.select("node", "first_id", "n_shingles"), "node"), "families")
    links = _confirmed(source, families, percent, width)
    groups = component_roots(links).join(families.select("node", "first_id"), "node")
    groups = written(groups, "groups")
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    joined = groups.join(smallest, "root").select("node", "component_id")
    exact = nodes.where("copies > 1").select("node", F.col("first_id").alias("exact_id"))
    shared = exact.join(joined, "node", "full").select("node", F.coalesce("component_id", "exact_id").alias("component_id"),
                                                       F.lit(True).alias("grouped"))
    found = sketched.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")).join(
        shared, "node", "left"
    )
    component = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def without_copies(documents: DataFrame, text_col: str = "text", percent: int = 80, width: int = 5) -> DataFrame:
    """Keep one row of each near-duplicate group, and every row that is in none.

    Rows are told apart by their place and not by an id, so null and repeated
    ids do no harm. The first row of a group in storage order stays.
    """
    taken = {name.lower() for name in documents.columns}
    row = next(name for k in range(len(taken) + 1) if (name := f"row_{k}") not in taken)
    placed = written(documents.withColumn(row, F.monotonically_increasing_id()), "documents")
    copies = near_duplicates(placed, row, text_col, percent, width).where("not kept").select(row)
    return placed.join(copies, row, "left_anti").drop(row)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts in blocks of bounded length (a longer single text is a block of its own)."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for start, end in text_blocks(texts, BLOCK_CHARS):
            yield batch.column("id").slice(start, end - start), texts[start:end]


def _node(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketches(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for ids, texts in _blocks(batches):
        sets = shingle_sets(texts, width)
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        bands: list = [[]] * len(sets)
        sketch = [b""] * len(sets)
        if len(full):
            flat = np.concatenate([sets[k] for k in full])
            starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            least = np.empty((SAMPLES, len(full)), np.uint64)
            for k, seed in enumerate(_SEEDS):
                least[k] = np.minimum.reduceat((flat * seed) >> np.uint64(16), starts)
            keys = np.zeros((BANDS, len(full)), np.uint64)
            for row in range(ROWS):
                keys = mixed(keys + least[row::ROWS]) + np.arange(BANDS, dtype=np.uint64)[:, None]
            bits = (mixed(least + _SEEDS[:, None]) % np.uint64(SKETCH_BITS)).astype(np.int64)
            flips = np.bincount((bits + np.arange(len(full)) * SKETCH_BITS).ravel(), minlength=SKETCH_BITS * len(full))
            parity = np.packbits((flips & 1).astype(np.uint8)).tobytes()
            for column, k in enumerate(full.tolist()):
                bands[k] = keys[:, column].view(np.int64)
                sketch[k] = parity[column * SKETCH_BITS // 8 : (column + 1) * SKETCH_BITS // 8]
        yield pa.record_batch(
            [ids, pa.array(sizes, pa.int64()), pa.array([_node(s) for s in sets], pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
            ["id", "n_shingles", "node", "bands", "sketch"],
        )


def _plausible(nodes: DataFrame, percent: int) -> DataFrame:
    """Links between texts that share a band and whose sketches do not rule out the similarity."""
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1")
    members = banded.join(shared, "band").select(
        "node", "band", F.ceil(F.col("texts") / CHUNK_TEXTS).cast("int").alias("chunks")
    ).join(nodes.select("node", "sketch"), "node")
    cells = by_cell(dealt_pairs(members, F.col("band"), F.col("node"), F.col("chunks")).select("cell", "node", "sketch"))
    return cells.mapInArrow(lambda batches: _sketch_links(batches, percent / 100), "a binary, b binary").distinct()


def _most_flips(similarity: float) -> int:
    """The XOR population count above which two sketches rule out the similarity."""
    lowest = similarity - ERRORS * math.sqrt(similarity * (1 - similarity) / SAMPLES)
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - max(lowest, 0)) / SKETCH_BITS)))


def _sketch_links(batches: Iterable[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    limit = _most_flips(similarity)
    ends: tuple[list, list] = ([], [])
    for table in cell_groups(batches):
        nodes = table.column("node").to_pylist()
        sketches = np.frombuffer(joined_bytes(table.column("sketch")), np.uint64).reshape(len(nodes), -1)
        labels = np.arange(len(nodes))
        for k in range(len(nodes) - 1):
            near = np.bitwise_count(sketches[k + 1 :] ^ sketches[k]).sum(1) <= limit
            if near.any():
                _merge(labels, k, k + 1 + np.flatnonzero(near))
        _add_links(ends, nodes, labels)
        if len(ends[0]) > 50_000:
            yield pa.record_batch([pa.array(e, pa.binary()) for e in ends], ["a", "b"])
            ends = ([], [])
    yield pa.record_batch([pa.array(e, pa.binary()) for e in ends], ["a", "b"])


def _merge(labels: np.ndarray, one: int, others: np.ndarray) -> None:
    """Give the groups of ``one`` and ``others`` one label."""
    joined = np.unique(np.append(labels[others], labels[one]))
    if len(joined) > 1:
        labels[np.isin(labels, joined[1:])] = joined[0]


def _add_links(ends: tuple[list, list], nodes: list[bytes], labels: np.ndarray) -> None:
    """Link each member of a group to the group's first member."""
    for k in np.flatnonzero(labels != np.arange(len(nodes))).tolist():
        ends[0].append(nodes[k])
        ends[1].append(nodes[labels[k]])


def _confirmed(source: DataFrame, families: DataFrame, percent: int, width: int) -> DataFrame:
    """Links between members of a family whose full sets are similar enough."""
    wanted = families.select("first_id").distinct()
    texts = source.join(wanted, source["id"].eqNullSafe(wanted["first_id"]), "left_semi")
    sets = texts.mapInArrow(lambda batches: _full_sets(batches, width), "node binary, shingles binary")
    sizes = families.groupBy("root").agg(F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES).cast("int").alias("chunks"))
    members = sets.join(families.select("node", "root"), "node").join(sizes, "root").dropDuplicates(["node"])
    cells = by_cell(dealt_pairs(members, F.col("root"), F.col("node"), F.col("chunks")).select("cell", "node", "shingles"))
    return cells.mapInArrow(lambda batches: _set_links(batches, percent), "a binary, b binary")


def _full_sets(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for _, texts in _blocks(batches):
        sets = shingle_sets(texts, width)
        yield pa.record_batch(
            [pa.array([_node(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
            ["node", "shingles"],
        )


def _set_links(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table in cell_groups(batches):
        nodes = table.column("node").to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        order = sorted(range(len(sets)), key=lambda k: len(sets[k]))
        ends: tuple[list, list] = ([], [])
        _add_links(ends, [nodes[k] for k in order], similar_groups([sets[k] for k in order], percent))
        if ends[0]:
            yield pa.record_batch([pa.array(e, pa.binary()) for e in ends], ["a", "b"])


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group labels of sets, given in order of size, that links of ``percent`` similarity connect.

    A set is compared only with those not yet in its group and not too large
    to be similar.
    """
    labels = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    mark = np.zeros(len(values), np.int32)
    for k in range(len(sets) - 1):
        last = int(np.searchsorted(sizes, sizes[k] * 100 // percent, "right"))
        others = k + 1 + np.flatnonzero(labels[k + 1 : last] != labels[k])
        if not len(others):
            continue
        own = codes[starts[k] : starts[k + 1]]
        mark[own] = 1
        if len(others) * 8 > last - k:
            low, high = starts[others[0]], starts[others[-1] + 1]
            common = np.add.reduceat(mark[codes[low:high]], starts[others[0] : others[-1] + 1] - low)[others - others[0]]
        else:
            common = np.array([mark[codes[starts[o] : starts[o + 1]]].sum() for o in others.tolist()])
        mark[own] = 0
        near = others[100 * common >= percent * (sizes[k] + sizes[others] - common)]
        if len(near):
            _merge(labels, k, near)
    return labels


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
