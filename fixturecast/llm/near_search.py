"""Approximate search for the largest inner products in balanced posting lists.

A bounded sample is halved again and again, which gives the first centroids. Each centroid then gets a
price, an extra distance that rises while its list is long and falls while it is short, so that all
lists end up about equally long. Vectors near a border are entered in every list that is nearly as close
as the nearest one. A graph over the centroids finds the lists near a query, and the ratio of their
distances decides which of them are read; that ratio is set on the sample to reach a wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.llm.arrow import map_slices, slices
from fixturecast.llm.stored import stored
from fixturecast.llm.vectors import best, matrix, usable

PART_ROWS = 8192  # postings that a task holds at a time
PART_QUERIES = 65_536  # queries of a part after which it is sent once more, for another task
LIST_ROWS = 128
PAIRS_AT_ONCE = 8192  # points and centroids compared at a time, which bounds a search's memory


@dataclass(frozen=True)
class CentroidGraph:
    """Each centroid's nearest others. ``entry`` are centroids spread over all, where searches start."""

    centroids: np.ndarray
    neighbours: np.ndarray
    entry: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray, degree: int = 16, entries: int = 16) -> CentroidGraph:
        apart = ((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2) if len(centroids) <= 256 else _squared(centroids, centroids)
        np.fill_diagonal(apart, np.inf)
        near = np.argsort(apart, axis=1)[:, : max(1, min(degree, len(centroids) - 1))]
        # Links lead both ways; else some centroids would be nobody's neighbour. Short rows repeat themselves.
        ends = np.repeat(np.arange(len(centroids)), near.shape[1]), near.ravel()
        links = np.unique(np.column_stack([np.concatenate(ends), np.concatenate(ends[::-1])]), axis=0)
        counts = np.bincount(links[:, 0], minlength=len(centroids))
        both = np.repeat(np.arange(len(centroids))[:, None], counts.max(), axis=1)
        both[links[:, 0], np.arange(len(links)) - np.repeat(np.cumsum(counts) - counts, counts)] = links[:, 1]
        return cls(centroids, both, np.unique(np.linspace(0, len(centroids) - 1, entries).astype(int)))

    def within(
        self, points: np.ndarray, ratio: float, most: int | None = None, usual: float = 1e-9
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each point the found centroids whose distance is at most ``ratio`` times that of the
        nearest, as pairs (point, centroid); at most the ``most`` nearest. A nearest distance under
        ``usual`` counts as that, so a point on top of a centroid sees its surroundings too."""
        n, width = len(points), len(self.centroids)
        seen = np.full((n, width), np.inf, np.float32)
        spread = np.zeros((n, width), bool)
        rows, columns = np.repeat(np.arange(n), len(self.entry)), np.tile(self.entry, n)
        while len(rows):
            for start in range(0, len(rows), PAIRS_AT_ONCE):
                row, column = rows[start : start + PAIRS_AT_ONCE], columns[start : start + PAIRS_AT_ONCE]
                seen[row, column] = np.sqrt(((points[row] - self.centroids[column]) ** 2).sum(axis=1))
            # The nearest few are always followed, so no search ends early; they are enough for few results.
            beam = min(max(8, 2 * (most or 0)), width) - 1
            reach = np.partition(seen, beam, axis=1)[:, beam]
            if most is None:
                reach = np.maximum(ratio * np.maximum(seen.min(axis=1), usual), reach)
            row, column = np.nonzero((seen <= reach[:, None]) & ~spread & np.isfinite(seen))
            spread[row, column] = True
            reached = np.zeros((n, width), bool)
            for start in range(0, len(row), PAIRS_AT_ONCE):
                part = slice(start, start + PAIRS_AT_ONCE)
                reached[row[part, None], self.neighbours[column[part]]] = True
            rows, columns = np.nonzero(reached & np.isinf(seen))
        reach = ratio * np.maximum(seen.min(axis=1), usual)
        if most is not None and most < width:
            seen[seen > np.partition(seen, most - 1, axis=1)[:, most - 1 : most]] = np.inf
        return np.nonzero(seen <= reach[:, None])


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1), 0)


def balanced_centroids(sample: np.ndarray, list_rows: int) -> np.ndarray:
    """Halves the sample until parts have at most ``list_rows`` rows; the means of the parts, with
    near ones side by side."""
    if len(sample) <= list_rows:
        return sample.mean(axis=0, keepdims=True)
    centred = sample - sample.mean(axis=0)
    direction = centred[np.argmax((centred**2).sum(axis=1))]
    for _ in range(8):  # towards the direction of greatest spread
        direction = centred.T @ (centred @ direction)
        direction /= np.linalg.norm(direction) or 1.0
    order = np.argsort(centred @ direction, kind="stable")
    half = len(order) // 2
    return np.concatenate([balanced_centroids(sample[part], list_rows) for part in (order[:half], order[half:])])


def entered(points: np.ndarray, centroids: np.ndarray, price: np.ndarray, border: float, copies: int) -> tuple[np.ndarray, np.ndarray]:
    """The lists that points are entered in, as pairs (point, list): that of the nearest centroid
    first, then those at most ``border`` times as far, up to ``copies`` lists."""
    apart = np.sqrt(_squared(points, centroids) + price)
    most = min(copies, len(centroids))
    near = np.argpartition(apart, most - 1, axis=1)[:, :most]
    distance = np.take_along_axis(apart, near, axis=1)
    point, place = np.nonzero(distance <= border * distance.min(axis=1, keepdims=True))
    return point, near[point, place]


def balanced(
    points: np.ndarray, rows: np.ndarray, centroids: np.ndarray, border: float, copies: int, steps: int = 25
) -> tuple[np.ndarray, np.ndarray]:
    """Moves and prices the centroids until about as many rows are entered in each list; ``rows`` counts those of each point."""
    price = np.zeros(len(centroids), np.float32)
    pace = 0.2 * float(_squared(points[:1000], centroids).min(axis=1).mean())
    for step in range(steps):
        point, nearest = entered(points, centroids, price, border, copies)
        if step < 6:  # centroids settle among their own points
            order, count = np.argsort(nearest, kind="stable"), np.bincount(nearest, minlength=len(centroids))
            filled = np.flatnonzero(count)
            sums = np.add.reduceat(points[point[order]], (np.cumsum(count) - count)[filled])
            centroids = centroids.copy()
            centroids[filled] = sums / count[filled, None]
        sizes = np.bincount(nearest, rows[point], len(centroids))
        price += (pace * (1 - 0.9 * step / steps) * np.clip(np.log(np.maximum(sizes, 0.5) / sizes.mean()), -1, 1)).astype(np.float32)
        price -= price.min()
    return centroids, price


@dataclass(frozen=True)
class PostingIndex:
    graph: CentroidGraph
    price: np.ndarray  # added to squared distances where vectors are entered
    longest: float  # the greatest length of a vector
    border: float  # ratio up to which a vector is entered in further lists
    reach: float  # ratio up to which a query reads lists
    usual: float  # distance of a query from its nearest centroid


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component makes all vectors equally long; then the nearest has the largest product."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


def lowered(queries: np.ndarray) -> np.ndarray:
    """Queries beside the lifted vectors."""
    return np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)


def fit_index(
    vectors: DataFrame, k: int, recall: float = 0.95, most_rows: int = 20_000, most_lists: int = 2048, border: float = 1.005, copies: int = 2
) -> PostingIndex:
    """Fits to about ``most_rows`` distinct vectors of the rows (id, vector), chosen by their hash."""
    count, longest = vectors.agg(F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()
    share = min(1.0, most_rows / max(count, 1))
    chosen = vectors.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < int(share * 1_000_000)).groupBy("vector").agg(F.count("id").alias("rows"))
    table = chosen.toArrow()
    if not table.num_rows:  # few distinct vectors, and none was drawn
        table = vectors.select("vector", F.lit(1).alias("rows")).limit(1).toArrow()
    sample = matrix(table["vector"])
    points = lifted(sample, longest)
    lists = int(np.clip(count // LIST_ROWS, 1, most_lists))
    centroids, price = balanced(points, table["rows"].to_numpy(), balanced_centroids(points, max(1, math.ceil(len(points) / lists))), border, copies)
    graph = CentroidGraph.over(centroids)
    # How far a query has to reach for the lists that hold its true neighbours in the sample.
    asked = np.random.default_rng(1).choice(len(sample), min(500, len(sample)), replace=False)
    products = sample[asked] @ sample.T
    products[np.arange(len(asked)), asked] = -np.inf
    # As many neighbours as the sample holds of the k in the whole table.
    true = np.argsort(-products, axis=1)[:, : min(max(1, round(k * len(sample) / count)), len(sample) - 1)]
    member = np.zeros((len(sample), len(centroids)), bool)
    member[entered(points, centroids, price, border, copies)] = True
    apart = np.sqrt(_squared(lowered(sample[asked]), centroids))
    usual = max(float(np.median(apart.min(axis=1))), 1e-9)
    ratios = apart / np.maximum(apart.min(axis=1, keepdims=True), usual)
    needed = np.concatenate([np.where(member[true[n]], ratios[n], np.inf).min(axis=1) for n in range(len(asked))])
    reach = float(np.quantile(needed, recall, method="higher")) if len(needed) else 1.0
    return PostingIndex(graph, price, longest, border, reach, usual)


class Candidates:
    """Vectors and their ids. An id may be here several times, and counts with its best vector."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(ids, kind="stable")
        self.starts = np.unique(ids[self.order], return_index=True)[1]

    def best(self, query: np.ndarray, products: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` different ids with the largest ``products``, and their scores; vectors whose product is -inf take no part."""
        of_ids = np.maximum.reduceat(products[self.order], self.starts)
        last = min(k, len(of_ids))
        limit = np.partition(of_ids, -last)[-last]
        # Products may differ from scores in their last digits: keep all near the last place.
        near = np.flatnonzero((products > -np.inf) & (products >= limit - 1e-9 * max(1.0, abs(limit))))
        ids, scores = self.ids[near], (self.vectors[near] * query).sum(axis=1)
        order = np.lexsort((ids, -scores))
        order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
        return ids[order], scores[order]


def _entries(part: pa.RecordBatch, index: PostingIndex, copies: int) -> pa.RecordBatch:
    """Rows (list, id, vector) for the lists that each vector is entered in."""
    row, column = entered(lifted(matrix(part.column(1)), index.longest), index.graph.centroids, index.price, index.border, copies)
    taken = part.take(pa.array(row))
    return pa.RecordBatch.from_arrays([pa.array(column, pa.int32()), taken.column(0), taken.column(1)], ["list", "id", "vector"])


def _readers(rows: pa.RecordBatch, index: PostingIndex, first: np.ndarray, splits: np.ndarray) -> pa.RecordBatch:
    """Queries once for each part that holds lists which they read, with those lists."""
    row, column = index.graph.within(lowered(matrix(rows.column(1))), index.reach, usual=index.usual)
    times = splits[column]
    row, column = np.repeat(row, times), np.repeat(column, times)
    part = first[column] + np.arange(len(column)) - np.repeat(np.cumsum(times) - times, times)
    order = np.lexsort((column, part, row))
    row, column, part = row[order], column[order], part[order]
    starts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (part[1:] != part[:-1])][: len(row)])
    lists = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(row)], pa.int32()), pa.array(column, pa.int32()))
    taken = rows.take(pa.array(row[starts]))
    return pa.RecordBatch.from_arrays([pa.array(part[starts], pa.int32()), taken.column(0), taken.column(1), lists], ["part", "id", "vector", "lists"])


def near_top_k(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.95, copies: int = 2, id_column: str = "id", vector_column: str = "vector", sample_rows: int = 20_000
) -> DataFrame:
    """About the ``k`` vectors with the largest inner product for each query: (query_id, rank, id,
    score), with scores in double precision.

    Every vector is entered in one to ``copies`` lists, and results come from the lists alone. These are
    fitted to about ``sample_rows`` distinct vectors, to find the share ``recall`` of the true results. A query skips rows with its own id; ties go
    to the lesser id. Rows with a null id or an unusable vector (null, empty, zero, or with a null or
    non-finite component) take no part, and vectors are compared with those of their own length alone.
    Repeated rows count once, an id with several vectors counts with its best one, and a query id that
    occurs more than once is searched once, with its least vector. Tables too small for lists are searched whole. No rows give no rows.
    """

    def clean(rows: DataFrame) -> DataFrame:
        good = rows.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull() & F.exists(vector_column, lambda x: x != 0))
        return good.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))

    # Equal vectors have equal scores, and ties go to the lesser id: beyond k + 1 ids, none can be a result.
    copies_of = Window.partitionBy("vector").orderBy("id")
    distinct = clean(vectors).distinct().withColumn("copy", F.row_number().over(copies_of)).where(F.col("copy") <= k + 1)
    known = stored(distinct.drop("copy"), "vectors")
    asked = clean(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    size = F.size("vector")
    found = [
        _search_equally_long(known.where(size == length), asked.where(size == length), k, recall, copies, sample_rows)
        for length, in sorted(known.select(size).distinct().collect())
    ]
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, id long, score double")
    return reduce(DataFrame.unionByName, found)


def _search_equally_long(known: DataFrame, asked: DataFrame, k: int, recall: float, copies: int, sample_rows: int) -> DataFrame:
    index = fit_index(known, k, recall, sample_rows, copies=copies)
    kind = known.schema["vector"].dataType.simpleString()
    postings = stored(map_slices(known, partial(_entries, index=index, copies=copies), f"list int, id long, vector {kind}"), "postings")
    # Neighbouring lists share a part until it is full; a list longer than that gets several.
    rows_in, part, room = {row["list"]: row["count"] for row in postings.groupBy("list").count().collect()}, -1, 0
    places = []
    for number in sorted(rows_in):
        if rows_in[number] > room:
            part, room = part + 1, PART_ROWS
        splits = math.ceil(rows_in[number] / PART_ROWS)
        places.append((number, part, splits))
        part, room = part + splits - 1, room - rows_in[number] if splits == 1 else 0
    where = known.sparkSession.createDataFrame(places, "list int, first int, splits int")  # a row for each list
    first, splits = np.zeros((2, len(index.price)), np.int64)  # lists without rows are in no part
    for number, *place in places:
        first[number], splits[number] = place
    find = partial(_readers, index=index, first=first, splits=splits)
    readers = stored(map_slices(asked, find, f"part int, id long, vector {kind}, lists array<int>"), "readers")
    # A part is sent once, and once more for every PART_QUERIES queries that read it.
    turns = readers.groupBy("part").agg(F.ceil(F.count("*") / PART_QUERIES).cast("int").alias("turns"))
    sent = (
        postings.join(F.broadcast(where), "list")
        .withColumn("part", (F.col("first") + F.pmod(F.xxhash64("id", "vector"), F.col("splits"))).cast("int"))
        .join(turns, "part")
        .select("part", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), F.lit(False).alias("asks"), "id", "vector", F.array("list").alias("lists"))
    )
    asking = readers.join(turns, "part").select(
        "part", F.pmod(F.xxhash64("id"), F.col("turns")).cast("int").alias("turn"), F.lit(True).alias("asks"), "id", "vector", "lists"
    )
    together = sent.unionByName(asking).repartition("part", "turn").sortWithinPartitions("part", "turn", "asks")
    found = together.mapInArrow(partial(_search_parts, k=k), "query_id long, id long, score double")
    return best(found.groupBy("query_id", "id").agg(F.max("score").alias("score")), k)


def _search_parts(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Searches rows (part, turn, asks, id, vector, lists) in which the postings of each part come
    before its queries. Only one part's postings are held at a time."""
    held, postings, current = [], None, None
    for rows in slices(batches):
        keys = [column.to_numpy(zero_copy_only=False) for column in rows.columns[:3]]
        cuts = np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
        for start, end in pairwise([0, *cuts.tolist(), rows.num_rows]):
            run = rows.slice(start, end - start)
            part = (keys[0][start], keys[1][start])
            if part != current:
                held, postings, current = [], None, part
            if not keys[2][start]:
                held.append(run)
            elif held:
                postings = postings or Postings(pa.Table.from_batches(held))
                yield postings.search(run, k)


class Postings:
    """The vectors of some lists, by list."""

    def __init__(self, rows: pa.Table) -> None:
        vectors, lists = matrix(rows["vector"]), rows["lists"].combine_chunks().flatten().to_numpy()
        self.candidates = Candidates(rows["id"].to_numpy(), vectors)
        self.rows_of = {number: np.flatnonzero(lists == number) for number in np.unique(lists)}

    def search(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """The ``k`` best of each query (id, vector, lists), among the lists that it reads."""
        ids, asked = queries["id"].to_numpy(), matrix(queries["vector"])
        readers: dict[int, list[int]] = {}
        for n, wanted in enumerate(queries["lists"].to_pylist()):
            for number in wanted:
                readers.setdefault(number, []).append(n)
        products = np.full((len(asked), len(self.candidates.ids)), -np.inf)
        for number, rows in self.rows_of.items():
            if number in readers:
                products[np.ix_(readers[number], rows)] = asked[readers[number]] @ self.candidates.vectors[rows].T
        products[ids[:, None] == self.candidates.ids] = -np.inf
        out = [(np.full(len(found), own), found, scores) for own, (found, scores) in zip(ids, (self.candidates.best(q, p, k) for q, p in zip(asked, products)))]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "id", "score"])
