"""History-season rates: venue rates, head-to-head records and shrunk matchup scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.functions.scoring import ratio

TEAM_VENUE = ["competition", "team_id", "is_home"]
MATCHUP = ["competition", "team_id", "opponent_id", "is_home"]


def _played(c: str) -> F.Column:
    return F.when(F.col("is_played") == 1, F.col(c))


def venue_rates(history_running: DataFrame) -> DataFrame:
    """Pooled history points per game per team at home and away."""
    agg = history_running.groupBy(*TEAM_VENUE).agg(
        F.sum("is_played").cast("bigint").alias("games"),
        F.sum(_played("points")).alias("pts"),
    )
    return agg.select(*TEAM_VENUE, "games", ratio(F.col("pts"), F.col("games")).alias("ppg"))


def head_to_head(history_running: DataFrame) -> DataFrame:
    """Record against each opponent at each venue: games, W/D/L, ppg, mean goal difference.

    A pair with only unplayed fixtures keeps a row with NULL rates.
    """
    def count_result(r: str) -> F.Column:
        return F.count(F.when((F.col("is_played") == 1) & (F.col("result") == r), F.lit(1))).cast("bigint")

    agg = history_running.groupBy(*MATCHUP).agg(
        F.sum("is_played").cast("bigint").alias("games"),
        count_result("W").alias("wins"),
        count_result("D").alias("draws"),
        count_result("L").alias("losses"),
        F.sum(_played("points")).alias("pts"),
        F.avg(_played("goal_diff")).alias("mean_goal_diff"),
    )
    return agg.select(
        *MATCHUP, "games", "wins", "draws", "losses",
        ratio(F.col("pts"), F.col("games")).alias("ppg"),
        F.when(F.col("games") > 0, F.col("mean_goal_diff")).alias("mean_goal_diff"),
    )


def matchup_record(history_running: DataFrame) -> DataFrame:
    """Played games and points per (team, opponent, venue), keeping pairs with only unplayed rows.

    The head-to-head rate (points / games) and the shrunk matchup score both
    derive from these two numbers, so the forecast reads them from one
    aggregate instead of joining two.
    """
    return history_running.groupBy(*MATCHUP).agg(
        F.sum("is_played").cast("bigint").alias("games"),
        F.sum(_played("points")).cast("bigint").alias("points"),
    )


def shrink(points: F.Column, games: F.Column, prior: F.Column, k_prior: float | F.Column) -> F.Column:
    """(points + k * prior) / (games + k), the prior being NULL as 0."""
    k = F.lit(k_prior).cast("double")
    return F.try_divide(points.cast("double") + k * F.coalesce(prior, F.lit(0.0)), games.cast("double") + k)


def matchup_category(shrunk: F.Column) -> F.Column:
    """favourable if shrunk >= 2, unfavourable if <= 1, else neutral."""
    return (
        F.when(shrunk >= 2, F.lit("favourable"))
        .when(shrunk <= 1, F.lit("unfavourable"))
        .otherwise(F.lit("neutral"))
    )


def matchup_scores(history_running: DataFrame, rates: DataFrame, k_prior: float = 3.0) -> DataFrame:
    """Head-to-head points per game shrunk toward the team's venue rate.

    shrunk = (points + k * prior) / (games + k), prior being the venue rate
    (NULL as 0). ease = shrunk / 3, difficulty = 1 - ease; favourable when
    shrunk >= 2, unfavourable when <= 1.
    """
    played = history_running.where(F.col("is_played") == 1)

    def count_result(r: str) -> F.Column:
        return F.count(F.when(F.col("result") == r, F.lit(1))).cast("bigint")

    totals = played.groupBy(*MATCHUP).agg(
        F.count(F.lit(1)).alias("games"),
        count_result("W").alias("wins"),
        count_result("D").alias("draws"),
        count_result("L").alias("losses"),
        F.sum("points").cast("bigint").alias("points"),
        F.sum("goal_diff").cast("bigint").alias("goal_diff"),
    )
    prior = rates.select(*TEAM_VENUE, F.col("ppg").alias("prior"))
    j = totals.join(prior, TEAM_VENUE, "left")
    shrunk = shrink(F.col("points"), F.col("games"), F.col("prior"), k_prior)
    out = j.select(
        *MATCHUP, "games", "wins", "draws", "losses", "points", "goal_diff",
        ratio(F.col("points"), F.col("games")).alias("raw_ppg"),
        shrunk.alias("shrunk_ppg"),
    ).withColumn("ease", F.col("shrunk_ppg") / 3.0)
    return out.withColumn("difficulty", 1.0 - F.col("ease")).withColumn(
        "category", matchup_category(F.col("shrunk_ppg"))
    )
