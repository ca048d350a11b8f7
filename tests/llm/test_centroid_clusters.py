import hashlib
import math

import numpy as np
import pytest

from feedlens.llm import centroid_clusters

SCHEMA = "vec_id long, embedding array<double>"


def plain_clusters(rows, k, rounds, width):
    """Every vector compared with every centroid, on whole numbers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:k]]
    nearest = lambda v: min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        own = [nearest(v)[1] for _, v in kept]
        for n in range(len(centroids)):
            members = [v for (_, v), o in zip(kept, own) if o == n]
            if members:
                centroids[n] = [sum(x) // len(members) for x in zip(*members)]
    return sorted((-1 if i is None else i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


@pytest.mark.parametrize("size", [1, 3e5])
def test_clusters_equal_the_plain_ones(spark, monkeypatch, size):
    monkeypatch.setattr(centroid_clusters, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 10)) * size
    rows = [(i, (centres[i % 6] + rng.normal(size=10) * size * rng.choice([0, 0.01, 1])).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]  # a very common vector
    rows += [rows[5], (5, rows[6][1]), (None, rows[7][1]), (2000, None), (2001, []), (2002, [1.0] * 9), (2003, [math.nan] * 10),
             (2004, [1.0] * 9 + [None]), (2005, [math.inf] * 10), (2006, [0.0] * 10)]
    assigned, clusters = centroid_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 7, width=10)
    expected, centroids = plain_clusters(rows, 7, 3, 10)
    assert sorted((-1 if r.vec_id is None else r.vec_id, r.cluster, r.distance) for r in assigned.collect()) == expected
    found = {r.cluster: r for r in clusters.collect()}
    assert [found[i].centroid for i in range(7)] == centroids
    assert all(r.cluster_inertia == sum(d for _, c, d in expected if c == i) for i, r in found.items())
    assert {r.inertia for r in found.values()} == {sum(d for *_, d in expected)}


def test_neighbours_on_the_curve_are_neighbours_in_space():
    steps = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    place = centroid_clusters.curve_position(steps, bits=3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(steps[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_rule_out_only_centroids_that_are_never_nearest():
    rng = np.random.default_rng(4)
    vectors, centroids = rng.integers(-50, 50, (4, 30, 3)) // rng.integers(1, 20, (4, 1, 1)), rng.integers(-50, 50, (9, 3))
    possible = centroid_clusters.candidates(vectors.min(axis=1), vectors.max(axis=1), centroids)
    for block, row in zip(vectors, possible):
        nearest = ((block[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert row[nearest].all()
    assert not possible.all()


def test_few_or_no_vectors(spark):
    assigned, clusters = centroid_clusters.cluster_vectors(spark.createDataFrame([], SCHEMA), width=2)
    assert assigned.count() == clusters.count() == 0
    assigned, clusters = centroid_clusters.cluster_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0])], SCHEMA), width=2)
    assert clusters.count() == 2 and {r.distance for r in assigned.collect()} == {0}
