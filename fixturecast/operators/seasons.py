"""Season scopes: the current season of each competition and the ones before it.

Each competition's calendar (current season and round count) is attached to
the matches once, by a broadcast join against the small competitions table.
Every later scope is then a plain filter on columns the rows already carry,
instead of one more join per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALENDAR = ["current_season", "rounds"]


def competition_calendar(competitions: DataFrame) -> DataFrame:
    """(competition, current_season, rounds): one row per competition.

    Spark broadcasts it by itself while the table is small.
    """
    return competitions.select(
        F.col("code").alias("competition"),
        F.col("current_season").cast("bigint").alias("current_season"),
        F.col("rounds").cast("bigint").alias("rounds"),
    )


def with_calendar(df: DataFrame, competitions: DataFrame) -> DataFrame:
    """Adds current_season and rounds of each row's competition; NULL for an unknown one."""
    return df.join(competition_calendar(competitions), "competition", "left")


def is_current() -> F.Column:
    """The row's season is its competition's current season (NULL-safe: unknown is false)."""
    return F.coalesce(F.col("season") == F.col("current_season"), F.lit(False))


def is_history(history_seasons: int = 3) -> F.Column:
    """The row's season is one of the ``history_seasons`` before the current one."""
    season, cur = F.col("season"), F.col("current_season")
    return F.coalesce((season >= cur - history_seasons) & (season <= cur - 1), F.lit(False))


def scope_filter(scope: str, history_seasons: int = 3) -> F.Column:
    """``scope`` is "current", "history" or "both"."""
    if scope == "current":
        return is_current()
    if scope == "history":
        return is_history(history_seasons)
    if scope == "both":
        return is_current() | is_history(history_seasons)
    raise ValueError(f"unknown scope {scope!r}")


def season_half(matchday: F.Column, rounds: F.Column) -> F.Column:
    """1 for the first half of the round-robin, else 2; a NULL matchday counts as 2."""
    return F.when(matchday * 2 <= rounds, F.lit(1)).otherwise(F.lit(2)).cast("int")
