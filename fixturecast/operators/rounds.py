"""League positions round by round, and on the morning of each match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.operators.running import TEAM_SEASON
from fixturecast.operators.standings import TIEBREAK_ORDER, rank_table

TABLE = ["competition", "season"]
TOTALS = ["played", *TIEBREAK_ORDER]


def _spread(teams: DataFrame) -> DataFrame:
    """Deals out the teams of each season, which a join by season leaves in one task.

    Each team becomes many rows next, and without this they would all be sorted in that task.
    """
    return teams.repartition(*TEAM_SEASON)


def round_positions(results: DataFrame) -> DataFrame:
    """One row per team and round: totals up to the round, position and its change.

    ``results`` are scored side rows. The rounds of a season are the
    matchdays with a scored row; a team appears in all of them, played or
    not, and a moved match counts in its own round. Each team's season is
    first reduced to one list with a total per round, so the rounds meet one
    row per team. Rows without a team id are left out.
    """
    scored = F.col("points").isNotNull() & F.col("matchday").isNotNull()

    def total(value: F.Column, name: str) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)

    per_round = (
        results.where(F.col("team_id").isNotNull())
        .groupBy(*TEAM_SEASON, F.when(scored, F.col("matchday").cast("bigint")).alias("round"))
        .agg(
            F.count(F.lit(1)).alias("played"),
            total(F.col("points"), "points"),
            total(F.when(F.col("result") == "W", 1), "wins"),
            total(F.col("goal_diff"), "goal_diff"),
            total(F.col("goals_for"), "goals_for"),
        )
    )
    # The group of unscored rows (no round) keeps its team in the table, but adds nothing.
    made = F.when(F.col("round").isNotNull(), F.struct("round", *TOTALS))
    teams = per_round.groupBy(*TEAM_SEASON).agg(F.collect_list(made).alias("made"))
    rounds = per_round.where("round is not null").groupBy(*TABLE).agg(F.collect_set("round").alias("rounds"))
    grid = _spread(teams.join(rounds, TABLE)).select(*TEAM_SEASON, "made", F.explode("rounds").alias("round"))
    this_round = F.filter("made", lambda x: x["round"] == F.col("round"))
    grid = grid.select(*TEAM_SEASON, "round", F.get(this_round, F.lit(0)).alias("now"))

    team = Window.partitionBy(*TEAM_SEASON).orderBy("round")
    so_far = team.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = grid.select(
        *TEAM_SEASON, "round",
        *[F.coalesce(F.sum(f"now.{c}").over(so_far), F.lit(0)).alias(c) for c in TOTALS],
    )
    ranked = rank_table(running, [*TABLE, "round"])
    return ranked.select(
        *TEAM_SEASON, "round", *TOTALS, "position",
        (F.col("position") - F.lag("position").over(team)).alias("position_delta"),
    )


def day_tables(results: DataFrame) -> DataFrame:
    """Points and position of every team on the morning of each match day of its season.

    Counts the results of earlier days, whatever their round. A day's table
    is ranked by itself, so a big season is spread over its days. Rows
    without a team id are left out.
    """
    counts = F.col("points").isNotNull()
    values = {"points": F.col("points"), "wins": (F.col("result") == "W").cast("bigint"), "goal_diff": F.col("goal_diff"), "goals_for": F.col("goals_for")}
    per_day = (
        results.where(F.col("team_id").isNotNull())
        .groupBy(*TEAM_SEASON, F.col("match_date").alias("day"))
        .agg(*[F.coalesce(F.sum(F.when(counts, values[c])), F.lit(0)).cast("bigint").alias(c) for c in TIEBREAK_ORDER])
    )
    # A team whose matches have no date is in every table, with nothing.
    made = F.when(F.col("day").isNotNull(), F.struct("day", F.struct(*TIEBREAK_ORDER)))
    teams = per_day.groupBy(*TEAM_SEASON).agg(F.map_from_entries(F.collect_list(made)).alias("made"))
    days = results.where(F.col("match_date").isNotNull()).groupBy(*TABLE).agg(F.collect_set("match_date").alias("days"))
    grid = _spread(teams.join(days, TABLE)).select(*TEAM_SEASON, "made", F.explode("days").alias("day"))
    grid = grid.select(*TEAM_SEASON, "day", F.try_element_at("made", F.col("day")).alias("now"))
    before = Window.partitionBy(*TEAM_SEASON).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    morning = grid.select(*TEAM_SEASON, "day", *[F.coalesce(F.sum(f"now.{c}").over(before), F.lit(0)).alias(c) for c in TIEBREAK_ORDER])
    return rank_table(morning, [*TABLE, "day"]).select(*TEAM_SEASON, "day", "points", "position")


def prematch_positions(matches: DataFrame, results: DataFrame) -> DataFrame:
    """Each dated match with both teams' position and points on its morning; NULL for an unknown team.

    ``results`` are the scored side rows of ``matches``. Repeated matches stay
    repeated: each side finds one row at most.
    """
    tables = day_tables(results)
    found = matches.where(F.col("match_date").isNotNull()).select(*TABLE, "match_id", "match_date", "home_team_id", "away_team_id")
    for side in ("home", "away"):
        place = tables.select(
            *TABLE, F.col("day").alias("match_date"), F.col("team_id").alias(f"{side}_team_id"),
            F.col("position").alias(f"{side}_position"), F.col("points").alias(f"{side}_points"),
        )
        found = found.join(place, [*TABLE, "match_date", f"{side}_team_id"], "left")
    return found.select(
        *TABLE, "match_id", "match_date", "home_team_id", "away_team_id",
        "home_position", "home_points", "away_position", "away_points",
    )
