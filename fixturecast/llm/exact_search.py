"""Exact search for the largest inner products, through vector approximations.

Vectors are stored in blocks. In each block every component is also kept as a one-byte cell of an
even grid. A query first scans the cells, which bound each inner product from both sides, and then
reads exact vectors by falling upper bound until the next bound lies below the k-th result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.llm.stored import stored
from fixturecast.llm.vectors import best, matrix, usable

BLOCK_ROWS = 4096
GROUP_BLOCKS = 8  # blocks and queries that one group of a task holds
GROUP_QUERIES = 1024
READ_ROWS = 64  # exact vectors read at a time
CELLS = 256

_BLOCK = "block long, size int, ids binary, low binary, step binary, cells binary, exact binary"


def approximation_blocks(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Blocks of at most BLOCK_ROWS vectors of one length: ids, grid, cells and exact values."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                for at in range(0, rows.num_rows, BLOCK_ROWS):
                    part = rows.slice(at, BLOCK_ROWS)
                    exact = matrix(part.column(1))
                    low = exact.min(axis=0)
                    step = np.maximum((exact.max(axis=0) - low) / (CELLS - 1), np.finfo(float).tiny)
                    cells = np.minimum((exact - low) / step, CELLS - 1).astype(np.uint8)
                    ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                    yield pa.RecordBatch.from_pydict(
                        {"block": [number], "size": pa.array([size], pa.int32())}
                        | {k: pa.array([v.tobytes()], pa.binary()) for k, v in zip(("ids", "low", "step", "cells", "exact"), (ids, low, step, cells, exact))}
                    )
                    number += 1

    rows = vectors.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull())
    return rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).mapInArrow(pack, _BLOCK)


def search_block(block: dict, query_id: int, query: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the block's ``k`` best vectors for a query, the query's own id left out.
    Vectors whose bound lies under ``floor`` are passed over."""
    rough = block["cells"] @ (query * block["step"]).astype(np.float32) + query @ (block["low"] + block["step"] / 2)
    # Half a cell either way, and room for the rounding of the single-precision scan.
    slack = np.abs(query) @ block["step"] / 2 + 1e-4 * (np.abs(query) @ (np.abs(block["low"]) + CELLS * block["step"]))
    upper = np.where(block["ids"] == query_id, -np.inf, rough + slack)
    if (upper > -np.inf).sum() > k:
        floor = max(floor, np.partition(upper, -k)[-k] - 2 * slack)
    wanted = np.flatnonzero((upper >= floor) & (upper > -np.inf))
    wanted = wanted[np.argsort(-upper[wanted], kind="stable")]
    ids, scores = np.empty(0, np.int64), np.empty(0)
    for at in range(0, len(wanted), READ_ROWS):
        if len(scores) == k and upper[wanted[at]] < scores[-1]:
            break
        read = wanted[at : at + READ_ROWS]
        ids = np.concatenate([ids, block["ids"][read]])
        scores = np.concatenate([scores, (block["exact"][read] * query).sum(axis=1)])
        order = np.lexsort((ids, -scores))[:k]
        ids, scores = ids[order], scores[order]
    return ids, scores


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "id", vector_column: str = "vector") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: (query_id, rank, id, score).

    Both tables have an integer id and a vector. Products are summed in double precision, so they
    are exact for whole numbers while sums stay below 2**53. A query skips rows with its own id;
    ties go to the lesser id. Rows with a null id or an unusable vector (null, empty, or with a null
    or non-finite component) take no part, and vectors are compared with those of their own length
    alone. Repeated rows of ``vectors`` are all candidates; a query id that occurs more than once is
    searched once, with its least vector. With fewer candidates than ``k`` all are returned.
    """
    blocks = stored(approximation_blocks(vectors, id_column, vector_column), "vector-blocks")
    asked = (
        queries.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).cast("long").alias("query_id"))
        .agg(F.min(F.col(vector_column).cast("array<double>")).alias("query"))
    )
    asked = stored(asked, "queries")
    # Every group of queries meets every group of blocks once; both are of bounded size.
    query_groups = max(1, math.ceil(asked.count() / GROUP_QUERIES))
    block_groups = max(1, math.ceil(blocks.count() / GROUP_BLOCKS))
    left = blocks.select(
        "*", F.pmod(F.xxhash64("block"), F.lit(block_groups)).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(query_groups - 1))).alias("group")
    )
    right = asked.select(
        "*", F.pmod(F.xxhash64("query_id"), F.lit(query_groups)).cast("int").alias("group"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(block_groups - 1).cast("long"))).alias("part")
    )

    def search(blocks: pa.Table, queries: pa.Table) -> pa.Table:
        opened = []
        for row in blocks.to_pylist():
            block = {name: np.frombuffer(row[name]) for name in ("low", "step")} | {"ids": np.frombuffer(row["ids"], np.int64), "size": row["size"]}
            block["cells"] = np.frombuffer(row["cells"], np.uint8).reshape(-1, row["size"]).astype(np.float32)
            block["exact"] = np.frombuffer(row["exact"]).reshape(-1, row["size"])
            opened.append(block)
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for query_id, values in zip(queries["query_id"].to_pylist(), queries["query"].to_pylist()):
            query, ids, scores = np.array(values), np.empty(0, np.int64), np.empty(0)
            for block in opened:
                if block["size"] == len(query):
                    more, high = search_block(block, query_id, query, k, scores[-1] if len(scores) == k else -np.inf)
                    ids, scores = np.concatenate([ids, more]), np.concatenate([scores, high])
                    order = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[order], scores[order]
            out.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        return pa.table(columns, ["query_id", "id", "score"])

    found = left.groupBy("group", "part").cogroup(right.groupBy("group", "part")).applyInArrow(search, "query_id long, id long, score double")
    return best(found, k)
