"""Runs oracle SQL in DuckDB over the same input tables and compares results."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

INPUTS = ("match_feed", "team_feed", "team_overrides", "competitions", "zone_rules", "what_if_picks")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUTS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def same_rows(spark_df, folder: str, sql: str) -> None:
    """Asserts equal column names and equal row multisets (doubles to 9 places)."""
    cols, rows = duck_rows(folder, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    ours = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    theirs = Counter(tuple(_norm(v) for v in r) for r in rows)
    missing, extra = theirs - ours, ours - theirs
    assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
