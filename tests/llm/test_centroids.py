"""Centroid clustering against comparing every vector with every centroid, in plain Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from platelake.llm.centroids import clustered, reassign


def _plain(rows, clusters, rounds, size):
    kept = {
        vec: [math.floor(256 * x) for x in vector] for vec, vector in rows
        if vector is not None and len(vector) == size and all(x is not None and math.isfinite(x) for x in vector)
    }
    first = sorted(kept, key=lambda vec: hashlib.sha256(f"2:{vec}".encode()).hexdigest())[:clusters]
    centroids = [kept[vec] for vec in first]
    way = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda: {vec: min(range(len(centroids)), key=lambda k: (way(v, centroids[k]), k)) for vec, v in kept.items()}
    for _ in range(rounds):
        found = nearest()
        for k in range(len(centroids)):
            if members := [kept[vec] for vec in kept if found[vec] == k]:
                centroids[k] = [sum(column) // len(members) for column in zip(*members)]
    found = nearest()
    distance = {vec: way(kept[vec], centroids[k]) for vec, k in found.items()}
    inertia = [sum(d for vec, d in distance.items() if found[vec] == k) for k in range(len(centroids))]
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {vec: (k, distance[vec], inertia[k], sum(inertia), sha[k]) for vec, k in found.items()}


def _vectors(count, size, seed):
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(5)]
    return [(k * 3 - 50, [c + rng.gauss(0, 0.3) for c in rng.choice(centres)]) for k in range(count)]


@pytest.mark.parametrize("rows,clusters", [
    ([], 3),
    ([(1, [0.5] * 4), (2, None), (3, [1.0, None, 0.0, 0.0]), (4, [float("nan")] * 4), (5, [float("inf")] * 4), (6, []), (7, [0.0] * 5)], 3),
    ([(k, [float(k % 3), 0.0, 0.0, -1.0]) for k in range(30)], 6),
    (_vectors(300, 4, 1), 7),
    (_vectors(300, 4, 2), 1),
])
def test_equals_comparing_with_every_centroid(spark, rows, clusters):
    table = spark.createDataFrame([(*row, "clash") for row in rows], "vec_id long, embedding array<double>, cluster string")
    found = clustered(table.repartition(3), clusters, size=4).collect()
    assert {r["vec_id"]: tuple(r)[1:] for r in found} == _plain(rows, clusters, 5, 4)


def test_repeated_and_missing_ids_keep_their_rows(spark):
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (1, [4.0, 1.0]), (None, [4.0, 1.5])]
    found = clustered(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 2, size=2).collect()
    assert sorted((r["vec_id"] or 0) for r in found) == [0, 1, 1, 1]


def test_bounds_spare_comparisons_and_change_nothing():
    rng = np.random.default_rng(3)
    centres = rng.integers(-2_000, 2_000, (8, 16))
    vectors = centres[rng.integers(0, 8, 4_000)] + rng.integers(-60, 60, (4_000, 16))
    history, state, compared = [vectors[:8]], (np.zeros(4_000, np.int32), np.zeros(4_000), np.full(4_000, -1, np.int32)), []
    for _ in range(8):
        *state, distance, again = reassign(vectors, *state, history)
        table = ((vectors[:, None] - history[-1]) ** 2).sum(axis=2)
        assert (state[0] == table.argmin(axis=1)).all() and (distance == table.min(axis=1)).all()
        compared.append(again)
        means = [vectors[state[0] == k].sum(axis=0) // max(1, (state[0] == k).sum()) for k in range(8)]
        history.append(np.array([m if (state[0] == k).any() else history[-1][k] for k, m in enumerate(means)]))
    assert compared[0] == 4_000 and compared[-1] < 400
