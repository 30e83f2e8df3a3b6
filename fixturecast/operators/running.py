"""Running metrics over each team's fixture list, and the state at its latest played match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.functions.scoring import ratio
from fixturecast.operators.seasons import CALENDAR, season_half

TEAM_SEASON = ["competition", "season", "team_id"]
# Fixture order within a team's season; ascending puts NULLs first.
FIXTURE_ORDER = ["matchday", "match_date", "match_id"]

RUNNING_COLUMNS = [
    "competition", "season", "match_id", "matchday", "match_date", "utc_date", "status",
    "team_id", "opponent_id", "is_home", "goals_for", "goals_against", "goal_diff",
    "points", "result", "is_played", "clean_sheet", "team_name", "opponent_name", "half",
    "cum_points", "cum_goal_diff", "cum_played", "cum_ppg", "last5_ppg",
]


def running_metrics(enriched: DataFrame, form_window: int = 5) -> DataFrame:
    """Cumulative points, goal difference, games and ppg, plus last-n form.

    ``enriched`` carries its competition calendar. The cumulative sums use
    the default RANGE frame, so rows tied in the fixture order share a value.
    Last-n form counts fixture rows, played or not. Both windows share one
    partitioning and one sort; a partition holds one team's season, so it
    stays small at any scale. The current season is constant within a
    (competition, season) and is listed among the partition keys so that a
    filter on it passes below the window: current-season reports never sort
    history rows.
    """
    base = Window.partitionBy(*TEAM_SEASON, "current_season").orderBy(*FIXTURE_ORDER)
    last_n = base.rowsBetween(-(form_window - 1), Window.currentRow)
    pts = F.coalesce(F.col("points"), F.lit(0))
    out = enriched.select(
        *enriched.columns,
        season_half(F.col("matchday"), F.col("rounds")).alias("half"),
        F.sum(pts).over(base).cast("bigint").alias("cum_points"),
        F.sum(F.coalesce(F.col("goal_diff"), F.lit(0))).over(base).cast("bigint").alias("cum_goal_diff"),
        F.sum("is_played").over(base).cast("bigint").alias("cum_played"),
        ratio(F.sum(pts).over(last_n), F.sum("is_played").over(last_n)).alias("last5_ppg"),
    ).withColumn("cum_ppg", ratio(F.col("cum_points"), F.col("cum_played")))
    return out.select(*RUNNING_COLUMNS, *CALENDAR)


def latest_played(running: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """``values`` of the latest played row per ``keys`` (greatest fixture order).

    A partial ``max_by`` aggregate over an ordering struct rather than a
    window: each task keeps one candidate per key before the shuffle.
    """
    played = running.where(F.col("is_played") == 1)
    order = F.struct(*[F.col(c) for c in FIXTURE_ORDER])
    state = played.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("s"))
    return state.select(*keys, *[F.col(f"s.{v}").alias(v) for v in values])
