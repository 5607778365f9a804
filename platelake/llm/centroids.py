"""Centroid clustering in exact integers that skips most distances by norm-of-sum bounds.

Each vector keeps its cluster, the distance to the second nearest centroid at
its last full comparison, and the round of that comparison. The centroids of
all rounds are kept as well. Since then, no other centroid can have come
nearer by more than the length of its total way, which is shorter than the sum
of its steps. While the own centroid is nearer than the bound so loosened, the
cluster cannot have changed; only the other vectors are compared with all
centroids again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platelake.session import written

#: Vectors become integers: the floor of ``SCALE`` times each component.
SCALE = 256
#: Largest such integer. Squared distances of up to 64 components then fit 64 bits.
LARGEST = 2**27
#: Share of a length that rounding may take from a bound.
_ROUNDING = 1e-9


def whole_numbers(vector: Column, size: int) -> Column:
    """The vector as integers; null unless it has ``size`` components, all of them finite and in range."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    # NaN is larger than any number here.
    unusable = F.exists(vector, lambda x: x.isNull() | (F.abs(x.cast("double")) > LARGEST / SCALE))
    return F.when((F.size(vector) == size) & ~unusable, scaled.cast("array<int>"))


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every centroid, in exact integers."""
    return (vectors**2).sum(axis=1)[:, None] - 2 * (vectors @ centroids.T) + (centroids**2).sum(axis=1)


def reassign(
    vectors: np.ndarray, cluster: np.ndarray, bound: np.ndarray, seen: np.ndarray, history: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Clusters, bounds and rounds under the newest centroids, squared distances, and how many vectors were compared anew.

    ``seen`` is -1 for vectors that have no cluster yet.
    """
    now, centroids = len(history) - 1, history[-1]
    others = np.zeros((len(history), len(centroids)))
    for then, old in enumerate(history):
        ways = np.sqrt(squared(centroids - old, np.zeros((1, old.shape[1]), np.int64))[:, 0])
        for k in range(len(centroids)):
            others[then, k] = np.delete(ways, k).max(initial=0)
    distance = np.square(vectors - centroids[cluster]).sum(axis=1)
    loosened = (bound - others[seen, cluster]) * (1 - _ROUNDING) - _ROUNDING * bound
    again = np.flatnonzero((seen < 0) | (np.sqrt(distance) >= loosened))
    cluster, bound, seen = cluster.copy(), bound.copy(), seen.copy()
    if len(again):
        table = squared(vectors[again], centroids)
        nearest = table.argmin(axis=1)  # the smallest number of equally near ones
        rows = np.arange(len(again))
        cluster[again], distance[again], seen[again] = nearest, table[rows, nearest], now
        table[rows, nearest] = np.iinfo(np.int64).max
        bound[again] = np.sqrt(table.min(axis=1)) if len(centroids) > 1 else np.inf
    return cluster, bound, seen, distance, len(again)


def _assigned(vectors: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """The state of all vectors under the newest centroids."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            state = [batch.column(name).to_numpy() for name in ("cluster", "bound", "seen")]
            if batch.num_rows:
                cluster, bound, seen, distance, _ = reassign(values, *state, history)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:2], *map(pa.array, (cluster, bound, seen, distance))],
                    ["vec_id", "vector", "cluster", "bound", "seen", "distance"],
                )

    return vectors.mapInArrow(assign, "vec_id long, vector array<int>, cluster int, bound double, seen int, distance long")


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floor of the mean vector of each cluster; empty clusters keep their centroid."""
    sums = state.select("cluster", F.posexplode("vector")).groupBy("cluster", "pos").agg(F.sum("col"), F.count("*"))
    moved = centroids.copy()
    # One row for each cluster and component.
    for cluster, place, total, count in sums.collect():
        moved[cluster, place] = total // count
    return moved


def clustered(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, seed: int = 2) -> DataFrame:
    """Cluster ``vec_id``, ``embedding`` around centroids that move ``rounds`` times.

    The first centroids are the vectors whose id has the smallest hash under
    ``seed`` (rows that repeat an id: by content; without an id: last).
    Vectors that are null, do not have ``size`` components, or hold one that
    is null, not finite or beyond ``LARGEST`` give no row. Fewer vectors than
    ``clusters`` make as many clusters as there are vectors. Other columns are
    ignored.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, to the centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all), and ``centroid_sha256``. Every round is written to the shared
    folder, so a lost executor costs no more than a part of one round.
    """
    kept = vectors.select("vec_id", whole_numbers(F.col("embedding"), size).alias("vector")).where("vector is not null")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    history = [np.array([row["vector"] for row in first], np.int64).reshape(-1, size)]
    state = kept.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("bound"), F.lit(-1).alias("seen"))
    for _ in range(rounds):
        state = written(_assigned(state, history), "clusters")
        history.append(_moved(state, history[-1]))
    final = written(_assigned(state, history).select("vec_id", "cluster", "distance"), "clusters")
    names = [(k, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for k, row in enumerate(history[-1].tolist())]
    # One row for each cluster.
    sums = final.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0)))
    ).join(vectors.sparkSession.createDataFrame(names, "cluster int, centroid_sha256 string"), "cluster")
    return final.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings in 40 clusters."""
    return clustered(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
