"""Vector searches against brute force."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from fixturecast.llm.exact_search import exact_top_k
from fixturecast.llm import near_search
from fixturecast.llm.near_search import CentroidGraph, Postings, near_top_k


def table(spark, vectors, ids=None):
    rows = [(int(i), [float(x) for x in v], "clash") for i, v in zip(ids if ids is not None else range(len(vectors)), vectors)]
    odd = [(-1, None, ""), (-2, [1.0, float("nan")], ""), (-3, [1.0, None], ""), (None, [1.0] * len(vectors[0]), "")]
    return spark.createDataFrame(rows + odd, "id long, vector array<double>, rank string").repartition(3)


def test_exact_search_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = np.floor(draw.normal(0, 40, (3000, 12)))
    vectors[100:400] = vectors[100]  # ties
    rows = table(spark, vectors)
    found = {}
    for r in exact_top_k(rows, rows.where("id % 50 = 0 or id < 0"), 10).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.id, r.score))
    assert sorted(found) == list(range(0, 3000, 50))
    for query, got in found.items():
        scores = vectors @ vectors[query]
        others = np.delete(np.arange(3000), query)
        best = others[np.lexsort((others, -scores[others]))[:10]]
        assert sorted(got) == [(n, i, scores[i]) for n, i in enumerate(best, 1)]


@pytest.mark.parametrize("sample_rows", [20_000, 400])
def test_near_search_recall_and_scores(spark, sample_rows, monkeypatch):
    monkeypatch.setattr(near_search, "PART_QUERIES", 30)  # so that parts are sent several times
    draw = np.random.default_rng(2)
    vectors = draw.normal(0, 1, (40, 16))[draw.integers(0, 40, 4000)] + draw.normal(0, 0.6, (4000, 16))
    vectors[:500] = vectors[0]
    rows = table(spark, vectors)
    hits = []
    got: dict = {}
    for r in near_top_k(rows, rows.where("id % 40 = 0"), 20, sample_rows=sample_rows).collect():
        got.setdefault(r.query_id, {})[r.id] = r.score
    for query, found in got.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        assert len(found) == 20 and all(abs(scores[i] - s) < 1e-9 for i, s in found.items())
        hits.append(np.mean([i in found for i in np.lexsort((np.arange(4000), -scores))[:20]]))
    assert len(got) == 100 and np.mean(hits) >= 0.9


def test_copies_take_no_places_of_other_vectors():
    ids = np.repeat(np.arange(30), 9)
    postings = pa.table({"id": ids, "vector": [[1.0, float(i)] for i in ids], "lists": pa.array([[0]] * len(ids), pa.list_(pa.int32()))})
    queries = pa.RecordBatch.from_pydict({"id": [29], "vector": [[0.0, 1.0]], "lists": [[0]]})
    assert Postings(postings).search(queries, 20)["id"].to_pylist() == list(range(28, 8, -1))


def test_lists_are_about_equally_long():
    draw = np.random.default_rng(5)
    points = (draw.normal(0, 1, (9, 16))[draw.choice(9, 4000, p=[0.4, *[0.075] * 8])] + draw.normal(0, 0.7, (4000, 16))).astype(np.float32)
    first = near_search.balanced_centroids(points, 100)
    centroids, price = near_search.balanced(points, np.ones(4000), first, 1.005, 2)
    sizes = np.bincount(near_search.entered(points, centroids, price, 1.005, 2)[1], minlength=len(centroids))
    assert sizes.max() <= 2 * sizes.min()


def test_near_search_counts_repeated_rows_once(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(0, 1, (300, 8))
    rows = table(spark, np.concatenate([vectors] * 5 + [vectors[:1]] * 500), [*range(300)] * 5 + [0] * 500)
    second = spark.createDataFrame([(7, [100.0] * 8, "")], rows.schema)  # one id with two vectors
    got: dict = {}
    for r in near_top_k(rows.unionByName(second), rows.where("id % 30 = 0"), 20).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.id))
    assert sorted(got) == list(range(0, 300, 30))
    for query, found in got.items():
        scores = vectors @ vectors[query]
        scores[7] = max(scores[7], 100 * vectors[query].sum())
        scores[query] = -np.inf
        assert [i for _, i in sorted(found)] == np.argsort(-scores)[:20].tolist()


@pytest.mark.parametrize("search", [exact_top_k, near_top_k])
def test_each_length_is_searched(spark, search):
    draw = np.random.default_rng(4)
    long, short = draw.normal(0, 1, (40, 6)), draw.normal(0, 1, (12, 3))
    rows = table(spark, long).unionByName(table(spark, short, range(100, 112))).unionByName(table(spark, [[1.0]], [200]))
    got = {(r.query_id, r["rank"]): r.id for r in search(rows, rows, 5).collect()}
    expected = {}
    for first, vectors in ((0, long), (100, short)):
        products = vectors @ vectors.T
        np.fill_diagonal(products, -np.inf)
        for query, best in enumerate(np.argsort(-products, axis=1)[:, :5]):
            expected |= {(first + query, n): first + i for n, i in enumerate(best, 1)}
    assert got == expected


@pytest.mark.parametrize("search", [exact_top_k, near_top_k])
def test_few_and_no_vectors(spark, search):
    rows = table(spark, np.eye(3))
    assert search(rows, rows, 10).count() == 6
    assert search(rows.limit(0), rows.limit(0), 10).count() == 0


def test_memory_of_a_search_among_many_lists_is_bounded():
    random = np.random.default_rng(5)
    graph = CentroidGraph.over(random.normal(size=(2048, 64)).astype(np.float32))
    points = random.normal(size=(512, 64)).astype(np.float32)
    tracemalloc.start()
    row, column = graph.within(points, 1.2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(row) > 50_000 and peak < 100e6
