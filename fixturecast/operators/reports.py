"""Match-level reports over the priced fixtures: reconciled outcomes, pairs, next fixtures, points curve."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.functions.scoring import FINISHED, POSTPONED
from fixturecast.operators.keys import left_join
from fixturecast.operators.running import TEAM_SEASON, latest_played
from fixturecast.operators.teams import attach_names

RECONCILED_COLUMNS = [
    "competition", "season", "match_id", "team_id", "opponent_id", "is_home", "venue",
    "team_name", "opponent_name", "outcome", "reconciled_outcome", "expected_points",
]


def as_of_column(as_of: dt.date | None) -> F.Column:
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def schedulable(df: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Drops finished rows, NULL-status rows and postponed rows dated before ``as_of`` or undated."""
    status, day = F.col("status"), F.col("match_date")
    stale = (status == POSTPONED) & (day.isNull() | (day < as_of_column(as_of)))
    return df.where(status.isNotNull() & (status != FINISHED) & ~stale)


def _match_window() -> Window:
    """Both sides of one match as delivered, repeats included; NULL ids equal each other."""
    home, team, opponent = F.col("is_home"), F.col("team_id"), F.col("opponent_id")
    return Window.partitionBy(
        "competition", "match_id", F.when(home, team).otherwise(opponent), F.when(home, opponent).otherwise(team)
    )


def reconcile_outcomes(priced: DataFrame, canonical: DataFrame) -> DataFrame:
    """Makes both sides' predicted W/D/L agree; keeps the priced columns.

    Equal labels become D; D against L becomes W; D against W becomes L;
    otherwise the side keeps its own label. The other side is the row of the
    same match with team and opponent swapped, also where an id is NULL. One
    output row per priced row.

    A window over the sides of each match replaces a self-join: a match has
    two sides (a few more if delivered twice), so the window is tiny, and
    the pairing step reuses its partitioning.
    """
    def label(home: F.Column) -> F.Column:
        return F.max(F.when(home, F.col("outcome"))).over(_match_window())

    theirs = F.when(F.col("is_home"), label(~F.col("is_home"))).otherwise(label(F.col("is_home")))
    mine = F.col("outcome")
    reconciled = (
        F.when(mine == theirs, F.lit("D"))
        .when((mine == "D") & (theirs == "L"), F.lit("W"))
        .when((mine == "D") & (theirs == "W"), F.lit("L"))
        .otherwise(mine)
    )
    j = priced.select(
        "*",
        F.when(F.col("is_home"), F.lit("home")).otherwise(F.lit("away")).alias("venue"),
        reconciled.alias("reconciled_outcome"),
    )
    return attach_names(j, canonical, opponent=True)


def reconciled_outcomes(reconciled: DataFrame) -> DataFrame:
    return reconciled.select(*RECONCILED_COLUMNS)


def paired_fixtures(reconciled: DataFrame) -> DataFrame:
    """One row per home side of a remaining match, beside the away side of the same match.

    The away side is the same match's away row with the teams swapped, NULL
    ids included. A home row never fans out.
    """
    away = F.struct(
        F.col("category").alias("away_category"),
        F.col("reconciled_outcome").alias("away_outcome"),
        F.col("expected_points").alias("away_expected"),
        F.col("forecast_ppg").alias("away_rate"),
    )
    away_side = F.max(F.when(~F.col("is_home"), away)).over(_match_window())
    return reconciled.select("*", away_side.alias("away_side")).where(F.col("is_home")).select(
        "competition", "season", "match_id",
        F.col("team_id").alias("home_team_id"),
        F.col("opponent_id").alias("away_team_id"),
        F.col("category").alias("home_category"),
        F.col("away_side.away_category"),
        F.col("reconciled_outcome").alias("home_outcome"),
        F.col("away_side.away_outcome"),
        F.col("expected_points").alias("home_expected"),
        F.col("away_side.away_expected"),
        F.col("forecast_ppg").alias("home_rate"),
        F.col("away_side.away_rate"),
    )


def next_fixtures(reconciled: DataFrame, as_of: dt.date | None = None, n: int = 5) -> DataFrame:
    """Each team's next ``n`` schedulable fixtures, by date (undated last), round and id.

    ``row_number() <= n`` plans as a per-partition group limit, so each task
    keeps at most n rows per team before the final window.
    """
    w = Window.partitionBy(*TEAM_SEASON).orderBy(
        F.col("match_date").asc_nulls_last(), F.col("matchday").asc_nulls_first(), F.col("match_id").asc_nulls_first()
    )
    ranked = schedulable(reconciled, as_of).withColumn("ordinal", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("ordinal") <= n).select(
        "competition", "season", "team_id", "ordinal", "match_id", "match_date", "matchday",
        "opponent_id", "venue", "reconciled_outcome", "expected_points",
    )


def points_curve(current_running: DataFrame, current_priced: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per team and round: actual cumulative points so far, projected cumulative points ahead.

    The grid is team x round (a few dozen rows per team). Expected points are
    accumulated in integer nano-units so the curve does not depend on
    partitioning. No value is carried forward over skipped rounds. The sides
    without a team id share one curve.
    """
    state = latest_played(current_running, TEAM_SEASON, ["matchday", "cum_points", "rounds"]).select(
        *TEAM_SEASON, F.col("matchday").alias("c"), F.col("cum_points").alias("p"),
        F.col("rounds").cast("int").alias("rounds"),
    )
    grid = state.where(F.col("rounds").isNotNull()).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("rounds"))).alias("round")
    )
    real = (
        current_running.where(F.col("is_played") == 1)
        .groupBy(*TEAM_SEASON, F.col("matchday").cast("int").alias("round"))
        .agg(F.max("cum_points").alias("real_max"))
    )
    exp = (
        schedulable(current_priced, as_of)
        .groupBy(*TEAM_SEASON, F.col("matchday").cast("int").alias("round"))
        .agg(F.sum(F.floor(F.col("expected_points") * 1e9 + 0.5).cast("bigint")).alias("exp_nano"))
    )
    keys = [*TEAM_SEASON, "round"]
    j = left_join(left_join(grid, real, keys), exp, keys)
    team = Window.partitionBy(*TEAM_SEASON)
    upto = team.orderBy("round").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = j.withColumn("cum_nano", F.sum(F.coalesce(F.col("exp_nano"), F.lit(0))).over(upto))
    j = j.withColumn("cum_at_c", F.max(F.when(F.col("round") == F.col("c"), F.col("cum_nano"))).over(team))
    r, c = F.col("round"), F.col("c")
    cum_at_c = F.coalesce(F.col("cum_at_c"), F.lit(0))
    projected = F.when(r >= c, F.col("p") + (F.col("cum_nano") - cum_at_c) / 1e9)
    real_pts = F.when(r <= c, F.col("real_max"))
    return j.select(
        *TEAM_SEASON,
        r.alias("round"),
        real_pts.alias("real_points"),
        projected.alias("projected_points"),
        F.when(r == c, F.col("p")).alias("today_points"),
        F.coalesce(r == c, F.lit(False)).alias("is_today"),
        F.try_divide(real_pts.cast("double"), r.cast("double")).alias("real_ppg"),
        F.try_divide(projected, F.col("rounds").cast("double")).alias("projected_ppg"),
    )
