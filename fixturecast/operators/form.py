"""Current form: snapshots per venue, team form, trend, league means and over/under flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.functions.scoring import FINISHED, nano_avg, ratio, trend_label
from fixturecast.operators.running import FIXTURE_ORDER, TEAM_SEASON, latest_played


def form_snapshot(current_running: DataFrame) -> DataFrame:
    """Per team and venue played at: venue last-five, overall last-five, season ppg, points, games.

    The venue value is the last-five form at the latest played match at that
    venue; the others come from the latest played match at any venue. One
    aggregate per team: ``max_by`` skips rows whose ordering is NULL, so an
    ordering set only on home rows picks the latest home match.
    """
    played = current_running.where(F.col("is_played") == 1)
    order = F.struct(*[F.col(c) for c in FIXTURE_ORDER])
    home = F.col("is_home")
    state = played.groupBy("competition", "team_id").agg(
        F.max_by(F.struct("last5_ppg", "cum_ppg", "cum_points", "cum_played"), order).alias("o"),
        F.max_by(F.col("last5_ppg"), F.when(home, order)).alias("home_last5"),
        F.max_by(F.col("last5_ppg"), F.when(~home, order)).alias("away_last5"),
        F.max(home.cast("int")).alias("has_home"),
        F.min(home.cast("int")).alias("has_away_if_0"),
    )
    venues = F.filter(
        F.array(
            F.struct(F.lit(True).alias("is_home"), F.col("home_last5").alias("venue_last5_ppg"),
                     (F.col("has_home") == 1).alias("seen")),
            F.struct(F.lit(False).alias("is_home"), F.col("away_last5").alias("venue_last5_ppg"),
                     (F.col("has_away_if_0") == 0).alias("seen")),
        ),
        lambda v: v["seen"],
    )
    return state.select("competition", "team_id", "o", F.inline(venues)).select(
        "competition",
        "team_id",
        "is_home",
        "venue_last5_ppg",
        F.col("o.last5_ppg").alias("overall_last5_ppg"),
        F.col("o.cum_ppg").alias("season_ppg"),
        F.col("o.cum_points").alias("points"),
        F.col("o.cum_played").alias("games"),
    )


def team_form(current_running: DataFrame, canonical: DataFrame) -> DataFrame:
    """One row per team with a played current-season match: points, games, season and last-five ppg."""
    state = latest_played(current_running, TEAM_SEASON, ["cum_points", "cum_played", "cum_ppg", "last5_ppg"])
    names = canonical.select("competition", "team_id", "team_name")
    return state.join(names, ["competition", "team_id"], "left").select(
        "competition", "season", "team_id", "team_name",
        F.col("cum_points").alias("points"),
        F.col("cum_played").alias("games"),
        F.col("cum_ppg").alias("season_ppg"),
        "last5_ppg",
    )


def team_trend(form: DataFrame) -> DataFrame:
    """Trend label from last-five minus season points per game."""
    delta = F.col("last5_ppg") - F.col("season_ppg")
    return form.select(
        "competition", "season", "team_id", "season_ppg", "last5_ppg",
        delta.alias("delta"), trend_label(delta).alias("trend"),
    )


def league_average(snapshot: DataFrame) -> DataFrame:
    """Mean season and last-five ppg per competition over the form snapshot rows.

    A team counts once per venue it has played at. Means are summed in integer
    nano-units so they do not depend on partitioning.
    """
    return snapshot.groupBy("competition").agg(
        nano_avg(F.col("season_ppg")).alias("avg_season_ppg"),
        nano_avg(F.col("overall_last5_ppg")).alias("avg_last5_ppg"),
    )


def over_under(projection_table: DataFrame, trend: DataFrame, averages: DataFrame, band: float = 0.20) -> DataFrame:
    """Teams above or below their league's mean form, beside their table positions."""
    t = trend.select("competition", "season", "team_id", "trend", "season_ppg", "last5_ppg")
    j = (
        projection_table.select("competition", "season", "team_id", "current_position", "projected_position")
        .join(t, ["competition", "season", "team_id"])
        .join(averages, "competition", "left")
    )
    last5_gap = F.col("last5_ppg") - F.col("avg_last5_ppg")
    return j.select(
        "competition", "season", "team_id", "current_position", "projected_position", "trend",
        (F.col("season_ppg") - F.col("avg_season_ppg")).alias("season_gap"),
        last5_gap.alias("last5_gap"),
        F.when(last5_gap >= band, F.lit("above")).when(last5_gap <= -band, F.lit("below"))
        .otherwise(F.lit("average")).alias("badge"),
    )


def team_timeline(current_running: DataFrame) -> DataFrame:
    """Current-season fixture list per team, played and unplayed, with running metrics."""
    return current_running.select(
        "competition", "season", "match_id", "matchday", "match_date", "team_id", "opponent_id",
        "opponent_name", "is_home", "half", "points", "is_played", "cum_points", "cum_ppg", "last5_ppg",
    )


def played_progress(current_enriched: DataFrame, directory: DataFrame) -> DataFrame:
    """Finished matches per team in round order with cumulative goals, points and ppg."""
    done = current_enriched.where(F.col("status") == FINISHED)
    w = Window.partitionBy(*TEAM_SEASON).orderBy(*FIXTURE_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def cum(c: str) -> F.Column:
        return F.sum(F.coalesce(F.col(c), F.lit(0))).over(w).cast("bigint")

    out = done.select(
        "competition", "season", "team_id", "match_id", "matchday", "goals_for", "goals_against", "points",
        cum("goals_for").alias("cum_goals_for"),
        cum("goals_against").alias("cum_goals_against"),
        cum("goal_diff").alias("cum_goal_diff"),
        cum("points").alias("cum_points"),
        F.row_number().over(Window.partitionBy(*TEAM_SEASON).orderBy(*FIXTURE_ORDER)).cast("bigint").alias("games"),
    ).withColumn("cum_ppg", ratio(F.col("cum_points"), F.col("games")))
    badges = directory.select("competition", "team_id", "badge_url")
    return out.join(badges, ["competition", "team_id"], "left").select(
        "competition", "season", "team_id", "match_id", "matchday", "goals_for", "goals_against", "points",
        "cum_goals_for", "cum_goals_against", "cum_goal_diff", "cum_points", "games", "cum_ppg", "badge_url",
    )
