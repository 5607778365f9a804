"""Near-duplicate embeddings: an exact range join of vectors, cell by cell.

Every vector belongs to the cell of its nearest pivot. Two unit vectors with
cosine c lie sqrt(2 - 2c) apart, so by the triangle inequality a vector can
only have a partner in another cell if it is hardly farther from that cell's
pivot than from its own. It visits just those cells, and each cell is joined
on its own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platelake.operators.components import component_roots
from platelake.session import written

#: Vectors per pivot on average, and the most pivots there are.
CELL_VECTORS, MOST_PIVOTS = 10_000, 4_096
#: Vectors in a chunk; a task compares two chunks of a cell, or one and its first guests.
CHUNK_VECTORS = 4_096
_VISITORS = 1_024


def near_vectors(
    embeddings: DataFrame, least_cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Link vectors whose cosine is ``least_cosine`` or more, and group them.

    Returns ``id_col``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable, itself included) and ``kept``
    (whether the row's id is that id), one row per input row. Null and zero
    vectors, and those with a null or non-finite component, link with
    nothing; vectors of different lengths neither. Vectors of one direction
    and equal components are one node with a weight, so copies cost nothing.
    Rows without an id take the smallest id of their group. Other columns are
    ignored. If the data has no clusters, every vector may visit every cell:
    the result stays exact, at the price of comparing all pairs once.
    """
    source = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    id_type = source.schema["id"].dataType.simpleString()
    units = written(source.mapInArrow(_units, f"id {id_type}, node binary, unit binary"), "vectors")
    nodes = written(
        units.where("node is not null").groupBy("node").agg(
            F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("unit").alias("unit")
        ), "nodes",
    )
    reach = math.sqrt(max(0.0, 2 - 2 * least_cosine)) + 1e-9
    found = written(_linked(nodes, reach, least_cosine), "links")
    direct = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = component_roots(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    grouped = nodes.select("node", "first_id", "copies").join(roots, "node", "left").join(direct, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(smallest, "root").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return units.select("id", "node").join(groups, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"),
    )


def _units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 as bytes, with a digest as their node; null for vectors without a direction."""
    for batch in batches:
        units = []
        for vector in batch.column("vector").to_pylist():
            values = np.array([math.nan if v is None else v for v in vector or ()], float)
            largest = np.abs(values).max() if len(values) else 0.0
            if not 0 < largest < math.inf:
                units.append(None)
                continue
            values = values / largest  # keeps the squares of very large and very small components apart from 0 and infinity
            units.append((values / np.linalg.norm(values) + 0.0).tobytes())
        nodes = [unit and hashlib.blake2b(unit, digest_size=16).digest() for unit in units]
        yield pa.record_batch([batch.column("id"), pa.array(nodes, pa.binary()), pa.array(units, pa.binary())], ["id", "node", "unit"])


def _linked(nodes: DataFrame, reach: float, least_cosine: float) -> DataFrame:
    """Nodes with links: their number, and one partner each that keeps the groups connected."""
    count = min(MOST_PIVOTS, -(-nodes.count() // CELL_VECTORS))
    pivots: dict[int, list[bytes]] = {}
    for row in nodes.select("unit").orderBy("node").limit(count).collect():
        pivots.setdefault(len(row["unit"]), []).append(row["unit"])
    visits = nodes.select("node", "copies", "unit").mapInArrow(
        lambda batches: _visits(batches, {size: np.frombuffer(b"".join(p)).reshape(len(p), -1) for size, p in pivots.items()}, reach),
        "node binary, copies bigint, unit binary, home string, cells array<string>",
    )
    visits = written(visits, "visits")
    dealt = visits.select("node", "copies", "unit", "home", F.explode("cells").alias("cell"))
    at_home = F.col("cell") == F.col("home")
    chunks = lambda rows: F.ceil(F.count(F.when(rows, 1)) / CHUNK_VECTORS).cast("int")
    # One row per pivot and vector length.
    sizes = F.broadcast(dealt.groupBy("cell").agg(chunks(at_home).alias("homes"), chunks(~at_home).alias("guests")))
    # Each chunk of a cell meets itself, every other one and every chunk of guests in a task of its own.
    # The first guests go where a chunk meets itself; the others are numbered on from the last chunk.
    homes, guests, own = F.col("homes"), F.col("guests"), F.col("own")
    place = F.pmod(F.xxhash64("node"), F.when(at_home, homes).otherwise(guests)).cast("int")
    numbered = dealt.join(sizes, "cell").where("homes > 0").withColumn("own", F.when(at_home, place).otherwise(homes + place - 1))
    first_guest = ~at_home & (own == homes - 1)
    all_homes = F.sequence(F.lit(0), homes - 1)
    meeting = lambda home, other, visitor: F.struct(home.alias("chunk"), other.alias("other"), F.lit(visitor).alias("visitor"))
    called_on = F.filter(all_homes, lambda home: ~at_home | (home < own))
    visited = F.transform(called_on, lambda home: meeting(home, F.when(first_guest, home).otherwise(own), True))
    received = F.when(at_home, F.transform(
        F.sequence(own, homes - 1 + F.greatest(guests - 1, F.lit(0))), lambda other: meeting(own, other, False)
    )).otherwise(F.array().cast("array<struct<chunk:int,other:int,visitor:boolean>>"))
    cells = numbered.select("cell", "node", "copies", "unit", F.inline(F.concat(visited, received))).select(
        F.xxhash64("cell", "chunk", "other").alias("cell"), "visitor", (F.col("chunk") == F.col("other")).alias("itself"), "node", "copies", "unit"
    )
    return cells.repartition("cell").sortWithinPartitions("cell", "visitor").mapInArrow(
        lambda batches: _cell_links(batches, least_cosine), "node binary, other binary, links bigint"
    )


def _visits(batches: Iterable[pa.RecordBatch], pivots: dict[int, np.ndarray], reach: float) -> Iterator[pa.RecordBatch]:
    """The home cell of each vector, and the cells before it in which it may have partners."""
    for batch in batches:
        homes, cells = [], []
        for unit in batch.column("unit").to_pylist():
            home, near = 0, []
            if len(unit) in pivots:
                away = np.sqrt(np.maximum(0, 2 - 2 * (pivots[len(unit)] @ np.frombuffer(unit))))
                home = int(away.argmin())
                near = np.flatnonzero(away[:home] <= away[home] + 2 * reach).tolist()
            homes.append(f"{len(unit)}:{home}")
            cells.append([f"{len(unit)}:{cell}" for cell in (*near, home)])
        yield pa.record_batch([*batch.columns, pa.array(homes), pa.array(cells)], [*batch.schema.names, "home", "cells"])


class _Cell:
    """The vectors at home in a cell; visitors pass through block by block."""

    def __init__(self) -> None:
        self.nodes: list[bytes] = []
        self.copies = np.zeros(0, np.int64)
        self.units: np.ndarray | None = None

    def settle(self, nodes: list[bytes], copies: np.ndarray, units: np.ndarray) -> None:
        self.nodes = self.nodes + nodes
        self.copies = np.append(self.copies, copies)
        self.units = units if self.units is None else np.concatenate([self.units, units])
        self.links = np.zeros(len(self.nodes), np.int64)
        self.labels = np.arange(len(self.nodes))

    def meet(self, units: np.ndarray, copies: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Links of each visitor and its first partner (-1: none); partners of one visitor join their groups."""
        near = units @ self.units.T >= least
        self.links += copies @ near
        first = np.where(near.any(1), near.argmax(1), -1)
        for row in np.flatnonzero(near.sum(1) > 1).tolist():
            labels = self.labels[near[row]]
            if labels.min() != labels.max():
                self.labels[np.isin(self.labels, labels)] = labels.min()
        return near @ self.copies, first


def _cell_links(batches: Iterable[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    names = ["node", "other", "links"]
    cell, current, settled = _Cell(), None, False

    def row_batch(nodes: list, others: list, links: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(nodes, pa.binary()), pa.array(others, pa.binary()), pa.array(links, pa.int64())], names)

    def finish() -> pa.RecordBatch:
        linked = np.flatnonzero(cell.links).tolist() if cell.nodes else []
        others = [cell.nodes[cell.labels[k]] if cell.labels[k] != k else None for k in linked]
        return row_batch([cell.nodes[k] for k in linked], others, cell.links[linked] if linked else np.zeros(0, np.int64))

    def meet_at_home() -> None:
        for start in range(0, len(cell.nodes), _VISITORS):
            part = slice(start, start + _VISITORS)
            cell.meet(cell.units[part], cell.copies[part], least)
        cell.links -= cell.copies  # each vector has met itself

    for batch in batches:
        keys = batch.column("cell").to_numpy() * 2 + batch.column("visitor").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if end == start:
                continue
            rows = batch.slice(start, end - start)
            key, visitor = rows.column("cell")[0].as_py(), rows.column("visitor")[0].as_py()
            if key != current:
                if current is not None:
                    if not settled and cell.nodes:
                        meet_at_home()
                    yield finish()
                cell, current, settled = _Cell(), key, not rows.column("itself")[0].as_py()
            nodes, copies = rows.column("node").to_pylist(), rows.column("copies").to_numpy()
            units = np.frombuffer(b"".join(rows.column("unit").to_pylist())).reshape(len(nodes), -1)
            if not visitor:
                cell.settle(nodes, copies, units)
                continue
            if not cell.nodes:
                continue
            if not settled:
                meet_at_home()
                settled = True
            for low in range(0, len(nodes), _VISITORS):
                part = slice(low, low + _VISITORS)
                links, first = cell.meet(units[part], copies[part], least)
                linked = np.flatnonzero(links).tolist()
                if linked:
                    yield row_batch([nodes[low + k] for k in linked], [cell.nodes[first[k]] for k in linked], links[linked])
    if current is not None:
        if not settled and cell.nodes:
            meet_at_home()
        yield finish()


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of the whole ``embeddings`` table at a cosine of 0.95."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
