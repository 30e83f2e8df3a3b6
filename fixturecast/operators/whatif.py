"""What-if scenarios: user-picked results, fixed, with or without simulating the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.config import DEFAULT_ZONES, ScenarioParams
from fixturecast.operators.scenarios import TABLE, base_table, simulate_places, zone_odds
from fixturecast.operators.standings import TIEBREAK_ORDER, table_order

PICK_POINTS = {"home": (3, 0, 1, 0), "draw": (1, 1, 0, 0), "away": (0, 3, 0, 1)}


def latest_picks(picks: DataFrame, fixtures: DataFrame) -> DataFrame:
    """The valid pick of each (scenario, match): the latest entry, if it names a result of an eligible fixture.

    An entry that is NULL or not home/draw/away (after trimming and case
    folding) is ignored, as is a match that is not a remaining eligible
    fixture.
    """
    newest = picks.groupBy("scenario_id", "competition", "match_id").agg(
        F.max(F.struct("picked_at", "pick")).alias("p")
    )
    choice = F.lower(F.trim(F.col("p.pick")))
    valid = newest.select("scenario_id", "competition", "match_id", choice.alias("pick")).where(
        F.col("pick").isin(*PICK_POINTS)
    )
    return valid.join(fixtures.select(*TABLE, "match_id", "home_team_id", "away_team_id"), ["competition", "match_id"])


def scenario_ids(picks: DataFrame) -> DataFrame:
    return picks.select("scenario_id", "competition").distinct()


def what_if_table(picks: DataFrame, fixtures: DataFrame, standings: DataFrame) -> DataFrame:
    """League table of each what-if scenario: standings plus the picked results only, re-ranked."""
    base = base_table(standings)
    start = scenario_ids(picks).join(base, "competition").select(
        "scenario_id", "competition", "team_id", "points", "wins", "goal_diff", "goals_for"
    )
    chosen = latest_picks(picks, fixtures)

    def pts(i: int) -> F.Column:
        expr = None
        for name, values in PICK_POINTS.items():
            v = F.lit(values[i])
            expr = F.when(F.col("pick") == name, v) if expr is None else expr.when(F.col("pick") == name, v)
        return expr.cast("bigint")

    sides = chosen.select(
        "scenario_id", "competition",
        F.inline(
            F.array(
                F.struct(F.col("home_team_id").alias("team_id"), pts(0).alias("points"), pts(2).alias("wins")),
                F.struct(F.col("away_team_id").alias("team_id"), pts(1).alias("points"), pts(3).alias("wins")),
            )
        ),
    )
    # Both teams of a pick are in the table, so its points add up with theirs where the table is ranked.
    zero = F.lit(0).cast("bigint")
    rows = start.unionByName(sides.withColumns({"goal_diff": zero, "goals_for": zero}))
    j = rows.repartition("competition", "scenario_id").groupBy("scenario_id", "competition", "team_id").agg(
        *[F.sum(c).alias(c) for c in TIEBREAK_ORDER]
    )
    w = Window.partitionBy("competition", "scenario_id").orderBy(*table_order())
    return j.withColumn("position", F.row_number().over(w).cast("int"))


def what_if_odds(picks: DataFrame, fixtures: DataFrame, standings: DataFrame, params: ScenarioParams) -> DataFrame:
    """Zone odds under each what-if scenario: picks fixed, every other fixture drawn.

    Each what-if scenario is its own table in the simulation: its picked
    fixtures get probability 1 for the picked result.
    """
    chosen = latest_picks(picks, fixtures).select("scenario_id", "competition", "match_id", "pick")
    per_scenario = scenario_ids(picks).join(fixtures, "competition")
    fixed = per_scenario.join(chosen, ["scenario_id", "competition", "match_id"], "left")
    pick = F.col("pick")
    sim_fixtures = fixed.select(
        "scenario_id", *TABLE, "match_id", "home_team_id", "away_team_id",
        F.when(pick == "home", 1.0).when(pick.isNotNull(), 0.0).otherwise(F.col("p_home")).alias("p_home"),
        F.when(pick == "draw", 1.0).when(pick.isNotNull(), 0.0).otherwise(F.col("p_draw")).alias("p_draw"),
    )
    base = scenario_ids(picks).join(base_table(standings), "competition")
    groups = ["scenario_id", *TABLE]
    zones = [z for z in DEFAULT_ZONES if z[0] in ("title", "top4", "relegation")]
    summary = simulate_places(sim_fixtures, base, params, groups, universe="scenario_id", zones=zones)
    odds = zone_odds(summary, params.n_scenarios, groups, zones)
    return odds.select(
        "scenario_id", "competition", "team_id", "avg_final_points", "p_title", "p_top4", "p_relegation", "n_scenarios"
    )
