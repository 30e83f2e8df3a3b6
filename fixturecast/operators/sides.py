"""Each match seen from both sides, scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.functions.scoring import FINISHED, is_finished, match_points, match_result
from fixturecast.operators.seasons import CALENDAR, scope_filter
from fixturecast.operators.teams import attach_names


def unpivot_sides(matches: DataFrame, keep: list[str]) -> DataFrame:
    """A home row and a mirrored away row per match, repeats kept.

    One generator over the scan instead of a union of two scans.
    """
    def side(team, opp, home, gf, ga):
        return F.struct(
            F.col(team).alias("team_id"),
            F.col(opp).alias("opponent_id"),
            F.lit(home).alias("is_home"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
        )

    both = F.array(
        side("home_team_id", "away_team_id", True, "goals_home", "goals_away"),
        side("away_team_id", "home_team_id", False, "goals_away", "goals_home"),
    )
    return matches.select(*keep, F.inline(both))


RESULT_COLUMNS = [
    "competition", "season", "match_id", "matchday", "match_date", "status",
    "team_id", "opponent_id", "is_home", "goals_for", "goals_against", "goal_diff", "points", "result",
]


def team_results(matches: DataFrame, scope: str = "both", history_seasons: int = 3, carry: list[str] = ()) -> DataFrame:
    """Side rows of the current and/or history seasons, scored.

    ``matches`` carries its competition calendar (see ``with_calendar``).
    A status other than NULL or FINISHED leaves goal difference, points and
    result NULL. Otherwise a NULL goal scores as a loss. Goals pass through.
    """
    scoped = matches.where(scope_filter(scope, history_seasons))
    sides = unpivot_sides(scoped, ["competition", "season", "match_id", "matchday", "match_date", "status", *carry])
    gf, ga, status = F.col("goals_for"), F.col("goals_against"), F.col("status")
    scored = status.isNull() | (status == FINISHED)
    return sides.select(
        *RESULT_COLUMNS[:11],
        F.when(scored, gf - ga).alias("goal_diff"),
        F.when(scored, match_points(gf, ga)).alias("points"),
        F.when(scored, match_result(gf, ga)).alias("result"),
        *carry,
    )


ENRICHED_COLUMNS = [
    "competition", "season", "match_id", "matchday", "match_date", "utc_date", "status",
    "team_id", "opponent_id", "is_home", "goals_for", "goals_against", "goal_diff", "points", "result",
    "is_played", "clean_sheet", "team_name", "opponent_name",
]


def enrich_matches(matches: DataFrame, canonical: DataFrame) -> DataFrame:
    """Side rows of all seasons with points, played and clean-sheet flags and names.

    Goal difference is computed whatever the status; points and result only
    for FINISHED matches. Calendar columns, when ``matches`` has them, are
    carried along for later scope filters.
    """
    carry = [c for c in CALENDAR if c in matches.columns]
    sides = unpivot_sides(
        matches, ["competition", "season", "match_id", "matchday", "match_date", "utc_date", "status", *carry]
    )
    gf, ga = F.col("goals_for"), F.col("goals_against")
    done = is_finished(F.col("status"))
    scored = sides.select(
        "competition", "season", "match_id", "matchday", "match_date", "utc_date", "status",
        "team_id", "opponent_id", "is_home", "goals_for", "goals_against",
        (gf - ga).alias("goal_diff"),
        F.when(done, match_points(gf, ga)).alias("points"),
        F.when(done, match_result(gf, ga)).alias("result"),
        done.cast("bigint").alias("is_played"),
        (done & F.coalesce(ga == 0, F.lit(False))).cast("bigint").alias("clean_sheet"),
        *carry,
    )
    return attach_names(scored, canonical, opponent=True)
