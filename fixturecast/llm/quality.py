"""A quality score for texts, learnt from labels.

Each text is described by a few statistics. Random Fourier features turn these into a space where
a linear model acts like a Gaussian kernel over them. Every task sums the normal equations of its
rows, so the fit takes all labelled rows in one pass, and isotonic regression turns the linear
scores into shares of good texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.llm.arrow import map_slices, slices
from fixturecast.llm.word_index import cut, hashes, text_bytes

_BYTES = np.arange(256)
# Kinds of bytes whose share of a text is a statistic.
_KINDS = [
    (_BYTES >= 65) & (_BYTES <= 90),  # capitals
    (_BYTES >= 97) & (_BYTES <= 122),  # small letters
    _BYTES >= 128,  # parts of other letters and signs
    (_BYTES >= 48) & (_BYTES <= 57),  # digits
    np.isin(_BYTES, [*b".,;:'\"-"]),  # common punctuation
    np.isin(_BYTES, [*b"!?"]),
    np.isin(_BYTES, [*b"#$%&*+/<=>@\\^_`{|}~()[]"]),  # other signs
    _BYTES == 10,  # line ends
]
N_STATISTICS = len(_KINDS) + 8
_GRID = 1000  # steps of the linear score that isotonic regression tells apart


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text; null counts as empty."""
    data, offsets = text_bytes(texts)
    out = np.zeros((len(texts), N_STATISTICS))
    if not len(texts):
        return out
    n_bytes = np.diff(offsets)
    size = np.maximum(n_bytes, 1)
    for n, kind in enumerate(_KINDS):
        sums = np.concatenate([[0], np.cumsum(kind[data])])
        out[:, n] = (sums[offsets[1:]] - sums[offsets[:-1]]) / size
    words = cut(data, offsets, np.flatnonzero((data == 32) | (data == 10)), 1)
    lengths = (words.ends - words.starts).astype(float)
    firsts = np.cumsum(words.counts) - words.counts
    text = np.repeat(np.arange(len(texts)), words.counts)
    mean = np.add.reduceat(lengths, firsts) / words.counts
    word = hashes(words)
    following = np.append(word[1:], np.uint64(0))
    following[firsts[1:] - 1] = 0  # a text's last word has none
    pair = word * np.uint64(3) + following
    ends = np.flatnonzero((words.ends > words.starts) & ~np.isin(data[np.maximum(words.ends - 1, 0)] if len(data) else 0, _LETTERS))
    n = len(_KINDS)
    out[:, n] = np.log1p(n_bytes)
    out[:, n + 1] = np.log1p(words.counts)
    out[:, n + 2] = np.minimum(mean, 50)
    out[:, n + 3] = np.minimum(np.sqrt(np.maximum(np.add.reduceat(lengths**2, firsts) / words.counts - mean**2, 0)), 50)
    out[:, n + 4] = _distinct(text, word, len(texts)) / words.counts
    out[:, n + 5] = _distinct(text, pair, len(texts)) / words.counts
    out[:, n + 6] = np.bincount(text[ends], minlength=len(texts)) / words.counts  # words that end in a sign
    out[:, n + 7] = np.maximum.reduceat(np.minimum(lengths, 200), firsts) / 10
    return out


_LETTERS = np.flatnonzero(_KINDS[0] | _KINDS[1] | _KINDS[2] | _KINDS[3])


def _distinct(text: np.ndarray, values: np.ndarray, n_texts: int) -> np.ndarray:
    """Distinct values of each text."""
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.r_[True, (values[1:] != values[:-1]) | (text[1:] != text[:-1])]
    return np.bincount(text[new], minlength=n_texts)


def statistics(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, statistics) for each text."""
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        values = text_statistics(part.column(1)).ravel()
        lists = pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * N_STATISTICS, values)
        return pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "statistics"])

    kind = rows.schema["id"].dataType.simpleString()
    return map_slices(rows, run, f"id {kind}, statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray  # linear scores, ascending, and the share of good texts at each
    shares: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, with a constant one at the end."""
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        waves = np.cos(scaled @ self.directions + self.phases)
        return np.column_stack([waves, np.ones(len(waves))])

    def linear(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """From 0 to 1: the share of good texts among labelled ones like these."""
        return np.interp(self.linear(statistics), self.steps, self.shares)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)


def _summed(rows: DataFrame, sums, size: int) -> np.ndarray:
    """Adds up what ``sums`` gives for the slices of all tasks: first in each task, then in a few
    tasks, and at last the few results on the driver. Each is one vector of ``size`` numbers."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for part in slices(batches):
            total += sums(part)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    def together(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for value in batch.column(0):
                total += np.frombuffer(value.as_py())
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})

    few = rows.mapInArrow(each, "sums binary").repartition(8).mapInArrow(together, "sums binary")
    return np.sum([np.frombuffer(row.sums) for row in few.collect()], axis=0)


def fit_quality(
    labelled: DataFrame, label_column: str, n_features: int = 256, width: float = 4.0, ridge: float = 1e-4, seed: int = 7
) -> QualityModel:
    """Fits to all rows (statistics, label 0 or 1) of ``labelled``; null labels are left out.

    ``width`` is that of the Gaussian kernel over standardised statistics. Without any labelled row
    every text scores 0.5.
    """
    rows = labelled.where(F.col(label_column).isNotNull()).select("statistics", F.col(label_column).cast("double").alias("label"))

    def moments(part: pa.RecordBatch) -> np.ndarray:
        x = _matrix(part.column(0))
        return np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)])

    count, *totals = _summed(rows, moments, 1 + 2 * N_STATISTICS)
    mean, square = np.array(totals).reshape(2, -1) / max(count, 1)
    draw = np.random.default_rng(seed)
    model = QualityModel(
        mean,
        np.sqrt(np.maximum(square - mean**2, 1e-6)),
        draw.normal(0, 1 / width, (N_STATISTICS, n_features)),
        draw.uniform(0, 2 * np.pi, n_features),
        np.zeros(n_features + 1),
        np.array([0.0]),
        np.array([0.5]),
    )
    if not count:
        return model
    side = n_features + 1

    def equations(part: pa.RecordBatch) -> np.ndarray:
        x, y = model.features(_matrix(part.column(0))), part.column(1).to_numpy()
        return np.concatenate([(x.T @ x).ravel(), x.T @ y])

    sums = _summed(rows, equations, side * side + side)
    weights = np.linalg.solve(sums[: side * side].reshape(side, side) + ridge * count * np.eye(side), sums[side * side :])
    model = QualityModel(model.mean, model.spread, model.directions, model.phases, weights, model.steps, model.shares)

    def by_step(part: pa.RecordBatch) -> np.ndarray:
        step = np.clip(np.rint(model.linear(_matrix(part.column(0))) * _GRID / 2) + _GRID / 4, 0, _GRID - 1).astype(int)
        return np.concatenate([np.bincount(step, minlength=_GRID), np.bincount(step, part.column(1).to_numpy(), _GRID)])

    counts, good = _summed(rows, by_step, 2 * _GRID).reshape(2, -1)
    used = np.flatnonzero(counts)
    shares = rising(good[used] / counts[used], counts[used])
    steps = (used - _GRID / 4) * 2 / _GRID
    return QualityModel(model.mean, model.spread, model.directions, model.phases, weights, steps, shares)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Isotonic regression: the nearest sequence that never falls, by weighted squares."""
    blocks: list[list[float]] = []  # mean, weight, number of values
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            value, weight, size = blocks.pop()
            low = blocks[-1]
            low[0] = (low[0] * low[1] + value * weight) / (low[1] + weight)
            low[1] += weight
            low[2] += size
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def score_quality(rows: DataFrame, model: QualityModel) -> DataFrame:
    """One row (id, score) for each row (id, statistics)."""

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(model.scores(_matrix(part.column(1))))], ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return map_slices(rows.select("id", "statistics"), run, f"id {kind}, score double")
