"""Small helpers for functions that run over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Rows handled at a time, so that a batch of long texts is never held twice.
SLICE_ROWS = 512


def map_slices(
    rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType
) -> DataFrame:
    """Applies ``function`` to every slice of at most SLICE_ROWS rows."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield function(part)

    return rows.mapInArrow(run, schema)


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def filter_slices(
    rows: DataFrame, column: str, keep: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """The rows for whose ``column`` ``keep`` gives true, with all their columns."""
    place = rows.columns.index(column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array(keep(part.column(place)), pa.bool_()))

    return rows.mapInArrow(run, rows.schema)
