"""Mixing sources to target shares, on made-up documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from fixturecast.llm import queries
from fixturecast.llm.mixing import mix_sources
from tests.llm.tables import write_tables

SCHEMA = "doc_id long, text string, source string, size int, key string"  # the last two only clash


def _documents() -> list[tuple]:
    draw = random.Random(5)
    rows = []
    for source, count, scale in (("b", 400, 60), ("a", 90, 40), ("Ä", 50, 300), (None, 30, 20), ("c", 5, 4)):
        for _ in range(count):
            words = int(draw.expovariate(1 / scale))
            rows.append((len(rows), draw.choice([" ", "\t \n", "\r\n"]).join(["wörd"] * words), source, -1, "x"))
    # Copies of one text, odd white space, no words and no text.
    rows += [(1000 + n, "same text again", "b", 0, None) for n in range(300)]
    return rows + [(2000, None, "a", 1, ""), (2001, "", "b", 1, ""), (2002, "\x0b\x0c ", "b", 1, ""), (2003, "  \x1f", "c", 1, "")]


def _targets(sizes: dict, weights: dict, most: float) -> dict:
    """Deals all words out by weight; what exceeds a limit is dealt again to the others."""
    full, total = {}, sum(sizes.values())
    while True:
        rest = total - sum(full.values())
        open_weight = sum(w for s, w in weights.items() if s not in full)
        shares = {s: full.get(s, rest * w / open_weight) for s, w in weights.items()}
        above = {s: most * sizes[s] for s in shares if s not in full and shares[s] > most * sizes[s]}
        if not above:
            return shares
        full |= above


def test_each_source_takes_its_share(spark, scratch):
    rows = _documents()
    folder = write_tables(spark, scratch, documents=(rows, SCHEMA))
    found = {r.doc_id: r for r in queries.mixed_documents(spark, folder).collect()}
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    source = {r[0]: r[2] for r in rows}
    assert {i: r.size for i, r in found.items()} == size
    sizes = {s: sum(size[i] for i in size if source[i] == s) for s in set(source.values())}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = _targets(sizes, {s: n % 3 + 1 for n, s in enumerate(order)}, 3.0)
    for s in order:
        own = [r for i, r in found.items() if source[i] == s]
        assert {r.source_size for r in own} == {sizes[s]}
        assert all(r.target == pytest.approx(targets[s]) for r in own)
        assert abs(sum(r.taken for r in own) - targets[s]) <= 2
    assert all(0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size for r in found.values())
    again = {r.doc_id: r.taken for r in queries.mixed_documents(spark, folder).collect()}
    assert again == {i: r.taken for i, r in found.items()}


def test_rates_are_the_nearest_to_one_copy_each(spark):
    rows = [(n, " ".join("w" * (n % 37 + 1)), "ab"[n % 2]) for n in range(300)]
    texts = spark.createDataFrame(rows, "id long, text string, source string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 4.0)], "source string, weight double")
    found = mix_sources(texts, weights, id_column="id").toPandas()
    for _, own in found.groupby("source"):
        size, rate = own["size"].to_numpy(float), own["rate"].to_numpy()
        assert (size * rate).sum() == pytest.approx(own["target"].iloc[0], rel=1e-6)
        # Moving words from one document to another, either way, only raises the divergence.
        cost = size + size.mean()
        divergence = lambda r: (cost * (r * np.log(r) - r + 1)).sum()
        draw = np.random.default_rng(1)
        for _ in range(50):
            one, other = draw.choice(len(size), 2, replace=False)
            moved = rate.copy()
            moved[one] += 0.01 / size[one]
            moved[other] -= 0.01 / size[other]
            assert divergence(moved) >= divergence(rate) - 1e-9


def test_mixing_odd_tables(spark):
    weights = spark.createDataFrame([("a", 1.0), (None, 1.0)], "source string, weight double")
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty, weights).collect() == []
    # No text has a word; one source has no weight; equal rows stay separate.
    silent = spark.createDataFrame([(1, None, "a", 0, ""), (2, " ", None, 0, "")], SCHEMA)
    assert [r.taken for r in mix_sources(silent, weights).collect()] == [0, 0]
    twins = spark.createDataFrame([(1, "x y", "a", 0, "")] * 4 + [(None, "x y", "z", 0, "")], SCHEMA)
    got = mix_sources(twins, weights).collect()
    assert sorted((r.source, r.taken) for r in got) == [("a", 2)] * 4 + [("z", 0)]


def test_mixing_stays_in_spark_expressions(spark):
    texts = spark.createDataFrame([(1, "a b", "a", 0, ""), (2, "a", "b", 0, "")], SCHEMA)
    weights = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    plan = mix_sources(texts, weights)._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan and "Cartesian" not in plan
