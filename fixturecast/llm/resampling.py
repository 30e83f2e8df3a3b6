"""Choosing documents that resemble a target text collection.

Words and their runs are counted by the bucket of their checksum, once in all documents and once in
the target texts. How much more frequent a bucket is in the target is its gain; a document's weight
is the sum over its runs. Random numbers made from the ids turn weights into scores, so that the
highest scores are a draw without replacement by weight.

Tasks work on bytes: a table of 256 entries lower-cases letters and blanks separators, so that
splitting gives the words, and the checksum of a run goes on from that of the run one word shorter.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.llm.arrow import map_slices, slices
from fixturecast.llm.stored import stored

# Digits, letters and all parts of non-ASCII characters stay; any other byte separates words.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def run_checksums(text: bytes, longest: int) -> tuple[int, list[int]]:
    """The number of words, and the CRC-32 of every run of 1 to ``longest`` words joined by a space."""
    words = text.translate(WORD_BYTES).split()
    sums = list(map(crc32, words))
    found = sums.copy()
    spaced = [b" " + word for word in words]
    for length in range(1, longest):
        sums = list(map(crc32, spaced[length:], sums))  # the second argument is the sum so far
        found += sums
    return len(words), found


def text_buckets(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its number of words and the buckets of its runs; null has none."""
    for text in texts.cast(pa.large_binary()):
        words, sums = run_checksums(text.as_py() or b"", longest)
        yield words, np.frombuffer(array("I", sums), np.uint32) % np.uint32(buckets)


def bucket_counts(texts: DataFrame, text_column: str, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket. Every task sends one row for each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for part in slices(batches):
            found = [np.empty(0, np.uint32), *(runs for _, runs in text_buckets(part.column(0), longest, buckets))]
            total.update(dict(enumerate(np.bincount(np.concatenate(found), minlength=buckets).tolist())))
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.int64())], ["bucket", "n"])

    sums = texts.select(text_column).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in sums.collect():  # at most one row for each bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded
    down. One more run in each bucket keeps the frequencies above zero."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratios = [((t + 1.0) * all_source) / ((s + 1.0) * all_target) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _weighed(part: pa.RecordBatch, gains: np.ndarray, longest: int) -> pa.RecordBatch:
    rows = [(words, len(found), int(gains[found].sum())) for words, found in text_buckets(part.column(1), longest, len(gains))]
    columns = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 3
    return pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", "n_words", "n_features", "weight"])


def chance(column: Column, seed: int) -> Column:
    """A standard Gumbel number in thousandths, rounded down, made from the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(column.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Adds each row's ``rank`` from 1 in the given order over all rows.

    Rows are dealt to tasks by ranges of the order and numbered there; one row for each task then tells how
    many lie before it.
    """
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ranks")
    task = F.shiftright("place", 33)
    sizes = placed.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("task", before.alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.withColumn("task", task).join(starts, "task").withColumn("rank", rank).drop("task", "before", "place")


def resample(
    texts: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, longest: int = 3, buckets: int = 10_000, seed: int = 42,
    id_column: str = "doc_id", text_column: str = "text", target_column: str = "text",
) -> DataFrame:
    """Draws ``percent`` of the texts with ``least_words`` or more, likelier the more they resemble ``target``.

    Returns one row for each row of ``texts``: (id, n_words, n_features, weight, score, rank), where rank
    is the place in the draw from 1, and null for texts not drawn. Ties in score go to the lesser id.
    A null or empty text has no features and weight 0, and is never drawn, unless ``least_words`` is 0.
    Equal texts have equal weights; rows with equal ids also share their random number. An empty
    ``target`` prefers buckets that are rare in the texts. No rows give no rows.
    """
    gains = bucket_gains(bucket_counts(texts, text_column, longest, buckets), bucket_counts(target, target_column, longest, buckets))
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    weighed = map_slices(rows, partial(_weighed, gains=gains, longest=longest), f"id {kind}, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + chance(F.col("id"), seed)), "scores")

    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * percent // 100
    order = [F.desc("score"), F.col("id")]
    places = ranked(able, order).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    found = places.unionByName(scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long")))
    return found.select(F.col("id").alias(id_column), "n_words", "n_features", "weight", "score", "rank")
