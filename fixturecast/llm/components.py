"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.llm.stored import stored


def component_roots(links: DataFrame) -> DataFrame:
    """The least node of each node's component: (node, root), for nodes of the links (a, b) that
    are not a root themselves.

    Two steps alternate until nothing changes. First every node ties its greater neighbours to the
    least node it knows, then its lesser ones. That shortens a chain of n links in a number of
    rounds that grows with log(n); each round is a few shuffles of the links.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while state != (state := _state(links)):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        tied = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = tied.groupBy("a").agg(F.min("b").alias("low"))
        lesser = tied.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(lesser.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(20, 0)))")).first())
