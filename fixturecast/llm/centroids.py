"""Clusters of integer vectors around centroids, with exact nearest centroids.

For every dimension the centroids lie in a list sorted by their value there. From a vector's own
value, all lists are walked outwards at once, and each centroid met is compared exactly. A centroid
not met yet differs from the vector in every dimension at least as much as the next entry there.
So the search ends once the sum of these squares exceeds the best distance found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.llm.arrow import map_slices, slices
from fixturecast.llm.stored import stored
from fixturecast.llm.vectors import matrix

# Squared distances over 64 such components still fit 64 bits.
LARGEST = 2**27
FAR = np.int64(2**62)


class SortedLists:
    """Centroids (one row each) with a list for each dimension, sorted by value."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid (the lesser number of equals) and the squared distance."""
        count, width = vectors.shape
        known = len(self.centroids)
        right = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in range(width)], axis=1)
        left = right - 1
        best, cluster = np.full(count, FAR), np.full(count, known)
        met = np.zeros((count, known), bool)
        active, dims = np.arange(count), np.arange(width)
        while len(active):
            own, low, high = vectors[active], left[active], right[active]
            below = np.where(low >= 0, own - self.values[np.maximum(low, 0), dims], LARGEST * 2)
            above = np.where(high < known, self.values[np.minimum(high, known - 1), dims] - own, LARGEST * 2)
            frontier = (np.minimum(below, above) ** 2).sum(axis=1)
            going = (frontier <= best[active]) & ~met[active].all(axis=1)
            active, low, high, downwards = active[going], low[going], high[going], (below <= above)[going]
            entry = np.clip(np.where(downwards, low, high), 0, known - 1)
            left[active], right[active] = low - downwards, high + ~downwards
            seen = np.zeros((len(active), known), bool)
            seen[np.arange(len(active))[:, None], self.order[entry, dims]] = True
            row, centroid = np.nonzero(seen & ~met[active])
            met[active] |= seen
            apart = np.full((len(active), known), FAR)
            apart[row, centroid] = ((vectors[active[row]] - self.centroids[centroid]) ** 2).sum(axis=1)
            nearest = apart.argmin(axis=1)  # the first of equals
            distance = apart[np.arange(len(active)), nearest]
            better = (distance < best[active]) | ((distance == best[active]) & (nearest < cluster[active]))
            best[active[better]], cluster[active[better]] = distance[better], nearest[better]
        return cluster, best


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of every centroid's vectors, rounded down; one without vectors stays."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, total, count = SortedLists(centroids), np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for part in slices(batches):
            points = matrix(part.column(0), np.int64)
            cluster, _ = lists.nearest(points)
            np.add.at(total, cluster, points)
            count += np.bincount(cluster, minlength=len(centroids))
        for number in np.flatnonzero(count):
            width = centroids.shape[1]
            columns = [np.full(width, number, np.int32), np.arange(width, dtype=np.int32), total[number], np.full(width, count[number])]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["cluster", "dimension", "total", "n"])

    parts = vectors.select("steps").mapInArrow(sums, "cluster int, dimension int, total long, n long")
    # Whole numbers add up alike in any order. One row for each component of a centroid comes back.
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        moved[row.cluster, row.dimension] = row.total // row.n
    return moved


def _assigned(part: pa.RecordBatch, centroids: np.ndarray) -> pa.RecordBatch:
    cluster, distance = SortedLists(centroids).nearest(matrix(part.column(1), np.int64))
    return pa.RecordBatch.from_arrays([part.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])


def cluster_vectors(
    vectors: DataFrame, k: int = 40, rounds: int = 5, scale: int = 256, width: int = 64, seed: int = 2, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Groups vectors around ``k`` centroids: (id, cluster, distance, cluster_inertia, inertia, centroid_sha256).

    Components are multiplied by ``scale`` and rounded down, so all that follows is exact. The first
    centroids are the ``k`` vectors whose ids have the least hash with ``seed``; fewer vectors give fewer
    centroids. ``rounds`` times, every vector goes to the nearest centroid, and centroids move to the mean of
    theirs, rounded down. ``distance`` is squared; the inertias are its sums over the cluster and over all.

    Vectors that are null, have another length than ``width`` or hold a component that is null, not finite
    or beyond 2**27 after scaling take no part and give no row. A null id hashes like an empty one.
    Repeated rows count as often as they occur. No vectors give no rows.
    """
    steps = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    good = vectors.where((F.size(vector_column) == width) & fits)
    points = stored(good.select(F.col(id_column).alias("id"), steps.alias("steps")), "steps")
    chosen = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(chosen, "steps").limit(k).select("steps").collect()
    kind = points.schema["id"].dataType.simpleString()
    if not first:
        return vectors.sparkSession.createDataFrame(
            [], f"{id_column} {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    centroids = np.array([row.steps for row in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(points, centroids)
    found = stored(map_slices(points, partial(_assigned, centroids=centroids), f"id {kind}, cluster int, distance long"), "clusters")
    sums = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    clusters = vectors.sparkSession.createDataFrame(
        [(number, total, sum(sums.values()), digests[number]) for number, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )  # one row for each centroid
    return found.join(clusters, "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
