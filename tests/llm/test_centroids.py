"""Clusters around centroids, against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib

import numpy as np

from fixturecast.llm import queries
from fixturecast.llm.centroids import LARGEST, SortedLists, cluster_vectors
from tests.llm.tables import write_tables

SCHEMA = "vec_id long, embedding array<float>, cluster string, id int"  # the last two only clash


def _plain(ids: list, points: np.ndarray, k: int, rounds: int) -> dict:
    order = sorted(range(len(ids)), key=lambda n: hashlib.sha256(f"2:{ids[n]}".encode()).hexdigest())
    centroids = points[order[:k]]
    for turn in range(rounds + 1):
        apart = ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
        cluster, distance = apart.argmin(axis=1), apart.min(axis=1)
        if turn < rounds:
            centroids = np.array([points[cluster == n].sum(axis=0) // max((cluster == n).sum(), 1) if (cluster == n).any() else c for n, c in enumerate(centroids)])
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    return {i: (c, d, distance[cluster == c].sum(), distance.sum(), digest[c]) for i, c, d in zip(ids, cluster, distance)}


def test_nearest_is_exact_with_ties():
    draw = np.random.default_rng(2)
    for spread, width, known in ((2, 3, 30), (5, 64, 40), (LARGEST, 64, 7), (1, 2, 1)):
        points, centroids = draw.integers(-spread, spread, (500, width)), draw.integers(-spread, spread, (known, width))
        apart = ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
        cluster, distance = SortedLists(centroids).nearest(points)
        assert (cluster == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_clusters_equal_a_plain_computation(spark, scratch):
    draw = np.random.default_rng(4)
    middles = draw.normal(0, 1, (12, 64))
    vectors = (middles[draw.integers(0, 12, 400)] + draw.normal(0, 0.1, (400, 64))).astype(np.float32)
    vectors[100:200] = vectors[100]  # many copies of one vector
    rows = [(n * 3, v.tolist(), "x", 1) for n, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [nan] + [1.0] * 63, [-inf] + [1.0] * 63, [1e30] + [1.0] * 63]
    folder = write_tables(spark, scratch, embeddings=(rows + [(5000 + n, v, None, None) for n, v in enumerate(odd)], SCHEMA))
    found = {r.vec_id: tuple(r)[1:] for r in queries.clustered_embeddings(spark, folder).collect()}
    points = np.floor(vectors.astype(np.float64) * 256).astype(np.int64)
    assert found == _plain([r[0] for r in rows], points, 40, 5)


def test_clusters_of_few_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    few = spark.createDataFrame([(1, [0.5, 1.0], "", 0), (1, [0.5, 1.0], "", 0), (None, [3.0, 1.0], "", 0)], SCHEMA)
    found = cluster_vectors(few, width=2).collect()
    assert len(found) == 3 and {r.inertia for r in found} == {0}
