"""Joins on keys that may be NULL."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """A left join in which a NULL key equals a NULL key, as it does in a grouping."""
    other = right.withColumnsRenamed({k: f"right_{k}" for k in keys})
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"right_{k}")) for k in keys])
    return left.join(other, same, "left").drop(*[f"right_{k}" for k in keys])
