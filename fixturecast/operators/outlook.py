"""What the remaining fixtures mean for a team: zones still open, schedule, squads available."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.config import WIN_POINTS
from fixturecast.operators.history import MATCHUP
from fixturecast.operators.running import TEAM_SEASON

TABLE = ["competition", "season"]


def _fixture_sides(fixtures: DataFrame) -> DataFrame:
    """Both sides of every remaining fixture."""
    def side(team: str, opponent: str, home: bool) -> F.Column:
        return F.struct(F.col(team).alias("team_id"), F.col(opponent).alias("opponent_id"), F.lit(home).alias("is_home"))

    both = F.array(side("home_team_id", "away_team_id", True), side("away_team_id", "home_team_id", False))
    return fixtures.select(*TABLE, F.inline(both))


def clinched_zones(standings: DataFrame, fixtures: DataFrame, zone_rules: DataFrame) -> DataFrame:
    """Per team and zone: secured, out of reach or open, whatever the remaining results.

    A team's best position counts the teams that it cannot catch even by
    winning all its fixtures; its worst, those that can still reach its
    points. Matches between rivals and tie-breaks are not considered, so
    "open" is the cautious answer. Teams are compared with the counts per
    points value of their table, a list as long as the season's points range,
    and never with each other.
    """
    left = _fixture_sides(fixtures).groupBy(*TEAM_SEASON).agg(F.count(F.lit(1)).alias("left"))
    teams = (
        standings.where(F.col("team_id").isNotNull()).select(*TEAM_SEASON, "points")
        .join(left, TEAM_SEASON, "left")
        .withColumn("max_points", F.col("points") + WIN_POINTS * F.coalesce("left", F.lit(0)))
    )
    def value(points: str, reachable: bool) -> F.Column:
        return F.struct(F.lit(reachable).alias("reachable"), F.col(points).alias("value"))

    values = teams.select(*TABLE, F.inline(F.array(value("points", False), value("max_points", True))))
    counts = values.groupBy(*TABLE, "reachable", "value").agg(F.count(F.lit(1)).alias("teams"))
    counts = counts.groupBy(*TABLE).agg(F.collect_list(F.struct("reachable", "value", "teams")).alias("counts"))

    def teams_where(condition) -> F.Column:
        return F.aggregate(F.filter("counts", condition), F.lit(0).cast("bigint"), lambda n, x: n + x["teams"])

    ahead = teams_where(lambda x: ~x["reachable"] & (x["value"] > F.col("max_points")))
    # The team itself is among those that reach its points.
    level = teams_where(lambda x: x["reachable"] & (x["value"] >= F.col("points")))
    placed = teams.join(counts, TABLE).select(
        *TEAM_SEASON, "points", "max_points",
        (ahead + 1).cast("int").alias("best_position"), level.cast("int").alias("worst_position"),
    )
    rules = zone_rules.select(*TABLE, "zone", "first_position", "last_position").distinct()
    first, best, worst = F.col("first_position"), F.col("best_position"), F.col("worst_position")
    last = F.coalesce("last_position", F.lit(2**31 - 1))
    status = (
        F.when((first <= best) & (worst <= last), F.lit("secured"))
        .when((worst < first) | (best > last) | (first > last), F.lit("out of reach"))
        .otherwise(F.lit("open"))
    )
    return placed.join(rules, TABLE).select(
        *TEAM_SEASON, "zone", "points", "max_points", "best_position", "worst_position", status.alias("status")
    )


def schedule_difficulty(fixtures: DataFrame, forecast: DataFrame, standings: DataFrame) -> DataFrame:
    """Per team with a match left: matches, mean matchup difficulty and strength of the opponents.

    ``forecast`` holds the current season's forecast rates; difficulty and
    category depend only on team, opponent and venue, so one value of each is
    looked up per fixture. An unknown difficulty counts as one half; opponents
    without points per game are left out of their mean.
    """
    matchup = forecast.groupBy(*MATCHUP).agg(
        F.max("difficulty").alias("difficulty"), F.max("category").alias("category")
    )
    strength = standings.where(F.col("team_id").isNotNull()).select(*TABLE, F.col("team_id").alias("opponent_id"), "ppg")
    sides = _fixture_sides(fixtures).join(matchup, MATCHUP, "left").join(strength, [*TABLE, "opponent_id"], "left")

    def count(condition: F.Column, name: str) -> F.Column:
        return F.count(F.when(condition, F.lit(1))).alias(name)

    return sides.groupBy(*TEAM_SEASON).agg(
        F.count(F.lit(1)).alias("matches_left"),
        count(F.col("is_home"), "home_left"),
        F.avg(F.coalesce("difficulty", F.lit(0.5))).alias("mean_difficulty"),
        *[count(F.col("category") == c, c) for c in ("favourable", "neutral", "unfavourable")],
        F.avg("ppg").alias("opponent_ppg"),
    )


def squad_ratios(squads: DataFrame) -> DataFrame:
    """Share of each squad that can play, per team and round.

    The latest valid report counts; of several at that time, the smallest
    share. A report is valid with 0 <= available <= squad_size and squad_size > 0.
    """
    valid = squads.where("squad_size > 0 and available between 0 and squad_size")
    share = F.col("available") / F.col("squad_size")
    newest = valid.groupBy(*TEAM_SEASON, "matchday").agg(F.max(F.struct("reported_at", (-share).alias("less"))).alias("r"))
    return newest.select(*TEAM_SEASON, "matchday", F.abs("r.less").alias("availability"))


def availability_forecast(forecast: DataFrame, squads: DataFrame, weight: float = 0.35) -> DataFrame:
    """Forecast rates scaled by how much more of its squad a side has than its opponent.

    One row per forecast row; a side without a report counts as complete.
    """
    own = squad_ratios(squads)
    other = own.withColumnsRenamed({"team_id": "opponent_id", "availability": "opponent_availability"})
    joined = (
        forecast.join(own, [*TEAM_SEASON, "matchday"], "left")
        .join(other, [*TABLE, "opponent_id", "matchday"], "left")
        .withColumns({c: F.coalesce(c, F.lit(1.0)) for c in ("availability", "opponent_availability")})
    )
    adjusted = F.col("forecast_ppg") * (1 + (F.col("availability") - F.col("opponent_availability")) * weight)
    return joined.select(
        *TABLE, "match_id", "matchday", "team_id", "opponent_id", "is_home", "forecast_ppg",
        "availability", "opponent_availability",
        F.greatest(F.lit(0.0), F.least(F.lit(3.0), adjusted)).alias("adjusted_ppg"),
    )
