"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from fixturecast.session import ensure_checkpoint_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Writes ``rows`` to a new table and reads it back: it is worked out once, and a lost executor
    costs no earlier step."""
    path = f"{ensure_checkpoint_dir(rows.sparkSession).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
