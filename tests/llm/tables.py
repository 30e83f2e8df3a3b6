"""Writes made-up tables to a folder, where the registered jobs look for them."""

from __future__ import annotations


def write_tables(spark, folder: str, **tables: tuple[list[tuple], str]) -> str:
    """Each table is given as (rows, schema)."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder
