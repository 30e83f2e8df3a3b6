"""Finishing odds from simulated scores, and exact odds of final points.

Goals follow Poisson distributions whose means come from each team's attack and
defence. A draw turns one hash-derived uniform number into a goal count: the
number of goals is how many cumulative probabilities the uniform reaches. Points,
wins, goal difference and goals scored then all move with every scenario.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.config import DEFAULT_ZONES, DRAW_POINTS, WIN_POINTS, ScenarioParams
from fixturecast.functions.draws import draw_seed
from fixturecast.functions.final_tables import FinalTables, drawn_scores
from fixturecast.functions.scoring import FINISHED
from fixturecast.operators.running import TEAM_SEASON
from fixturecast.operators.scenarios import (
    PLACE_FIELDS, SCENARIO_FIELDS, TABLE, match_key, position_summary, simulated_tables, zone_odds, zone_starts,
)

MOST_GOALS = 60
NO_TAIL = 1 - 1e-15


@dataclass(frozen=True)
class ScoreParams:
    """``prior_games`` average games are added to every team's record."""

    prior_games: float = 3.0

    def __post_init__(self) -> None:
        if self.prior_games <= 0:
            raise ValueError("prior_games must be > 0")


def expected_goals(fixtures: DataFrame, results: DataFrame, params: ScoreParams = ScoreParams()) -> DataFrame:
    """Adds the mean goals of both teams, ``home_goals`` and ``away_goals``, to every fixture.

    ``results`` are scored side rows; finished ones with both goals count, repeats as delivered. A
    team's attack compares its goals with the competition's mean, its defence those against it. Both are 1
    for a team without results; fixtures of a competition without goals expect 1 each.
    """
    sides = results.where((F.col("status") == FINISHED) & F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull())
    scored = F.col("goals_for").cast("double")
    means = sides.groupBy("competition").agg(
        F.avg(scored).alias("mean"),
        F.avg(F.when(F.col("is_home"), scored)).alias("home_mean"),
        F.avg(F.when(~F.col("is_home"), scored)).alias("away_mean"),
    )
    records = sides.where(F.col("team_id").isNotNull()).groupBy("competition", "team_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum("goals_for").alias("made"), F.sum("goals_against").alias("let_in")
    )

    def strength(goals: str) -> F.Column:
        prior = params.prior_games
        return F.try_divide(F.col(goals) + prior * F.col("mean"), F.col("mean") * (F.col("games") + prior))

    teams = records.join(means, "competition").select(
        "competition", "team_id", strength("made").alias("attack"), strength("let_in").alias("defence")
    )
    home = teams.withColumnsRenamed({"team_id": "home_team_id", "attack": "home_attack", "defence": "home_defence"})
    away = teams.withColumnsRenamed({"team_id": "away_team_id", "attack": "away_attack", "defence": "away_defence"})
    joined = (
        fixtures.join(means, "competition", "left")
        .join(home, ["competition", "home_team_id"], "left")
        .join(away, ["competition", "away_team_id"], "left")
    )

    def goals(mean: str, attack: str, defence: str) -> F.Column:
        value = F.col(mean) * F.coalesce(attack, F.lit(1.0)) * F.coalesce(defence, F.lit(1.0))
        return F.when(F.col("mean") > 0, value).otherwise(F.lit(1.0))

    return joined.select(
        *fixtures.columns,
        F.coalesce(goals("home_mean", "home_attack", "away_defence"), F.lit(1.0)).alias("home_goals"),
        F.coalesce(goals("away_mean", "away_attack", "home_defence"), F.lit(1.0)).alias("away_goals"),
    )


def goal_chances(mean: F.Column) -> F.Column:
    """The chances of at most 0, 1, 2, ... goals, until hardly any are left."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("cdf"))

    def add(state: F.Column, k: F.Column) -> F.Column:
        last = F.element_at(state["cdf"], -1)
        p = state["p"] * mean / k
        more = F.concat(state["cdf"], F.array(last + p))
        return F.struct(p.alias("p"), F.when(last < NO_TAIL, more).otherwise(state["cdf"]).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_GOALS)), start, add)["cdf"]


def _simulated_scores(fixtures: DataFrame, base: DataFrame, params: ScenarioParams, report, fields: str) -> DataFrame:
    key, method = match_key(params), params.hash_method
    games = fixtures.select(
        *TABLE, "home_team_id", "away_team_id",
        # One uniform for the goals of the home team and one for those of the away team.
        draw_seed(key, method).alias("home_seed"), draw_seed(key + 1, method).alias("away_seed"),
        goal_chances(F.col("home_goals")).alias("home_chances"), goal_chances(F.col("away_goals")).alias("away_chances"),
    )
    return simulated_tables(games, base, params, TABLE, drawn_scores, report, fields)


def simulate_scores(fixtures: DataFrame, base: DataFrame, params: ScenarioParams) -> DataFrame:
    """Final points, wins, goal difference, goals and position of every team in every scenario.

    ``fixtures``: competition, season, match_id, both team ids, ``home_goals`` and ``away_goals``.
    Positions follow the league's tie-breaks.
    """
    return _simulated_scores(fixtures, base, params, FinalTables.scenario_rows, SCENARIO_FIELDS)


def simulate_score_places(fixtures: DataFrame, base: DataFrame, params: ScenarioParams, zones=DEFAULT_ZONES) -> DataFrame:
    """Those scenarios counted per team and range of places between the borders of ``zones``."""
    return _simulated_scores(fixtures, base, params, partial(FinalTables.place_counts, starts=zone_starts(zones)), PLACE_FIELDS)


def scoreline_odds(positions: DataFrame, n_scenarios: int, zones=DEFAULT_ZONES) -> DataFrame:
    """Mean final points, position and goal difference, and the share of scenarios in each fixed zone.

    ``positions`` come from ``simulate_scores`` or, counted, from ``simulate_score_places``.
    """
    summary = position_summary(positions)
    goals = summary.groupBy(*TEAM_SEASON).agg((F.sum("sum_goal_diffs") / float(n_scenarios)).alias("avg_final_goal_diff"))
    return zone_odds(summary, n_scenarios, zones=zones).join(goals, TEAM_SEASON).select(
        *TEAM_SEASON, "avg_final_points", "avg_final_position", "avg_final_goal_diff", *[f"p_{name}" for name, *_ in zones], "n_scenarios"
    )


def final_points_odds(fixtures: DataFrame, standings: DataFrame) -> DataFrame:
    """The exact chance of every final points total that a team can still reach.

    A team's remaining fixtures are independent, so the distributions of their points are convolved one
    after the other, within one row for each team. All terms are positive, so small chances stay precise.
    """
    def side(team: str, win: str, loss: str) -> F.Column:
        match = F.struct(F.col(win).alias("win"), F.col("p_draw").alias("draw"), F.col(loss).alias("loss"))
        return F.struct(F.col(team).alias("team_id"), match.alias("match"))

    left = (
        fixtures.select(*TABLE, F.inline(F.array(side("home_team_id", "p_home", "p_away"), side("away_team_id", "p_away", "p_home"))))
        .groupBy(*TEAM_SEASON).agg(F.array_sort(F.collect_list("match")).alias("matches"))
    )

    def add(chances: F.Column, match: F.Column) -> F.Column:
        def reached(total: F.Column) -> F.Column:
            def earlier(points: int, chance: F.Column) -> F.Column:
                before = total - points
                return F.when((before >= 0) & (before < F.size(chances)), F.get(chances, before) * chance).otherwise(F.lit(0.0))

            return earlier(WIN_POINTS, match["win"]) + earlier(DRAW_POINTS, match["draw"]) + earlier(0, match["loss"])

        return F.transform(F.sequence(F.lit(0), F.size(chances) + WIN_POINTS - 1), reached)

    teams = standings.where(F.col("team_id").isNotNull()).select(*TEAM_SEASON, "points").join(left, TEAM_SEASON, "left")
    none = F.array(F.lit(1.0))
    chances = teams.select(*TEAM_SEASON, "points", F.posexplode(F.coalesce(F.aggregate("matches", none, add), none)).alias("more", "probability"))
    best_first = Window.partitionBy(*TEAM_SEASON).orderBy(F.desc("more")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return chances.where("probability > 0").select(
        *TEAM_SEASON, (F.col("points") + F.col("more")).alias("final_points"), "probability",
        F.least(F.sum("probability").over(best_first), F.lit(1.0)).alias("p_at_least"),
    )
