"""Points per game of every team, adjusted for its opponents and venues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.functions.scoring import is_finished
from fixturecast.operators.running import TEAM_SEASON
from fixturecast.sources.store import store_step

TABLE = ["competition", "season"]
# Average matches that every team is credited with, so that few results move it little.
PRIOR_GAMES = 3.0
# Greatest distance of a rating from its exact value.
TOLERANCE = 1e-8


def _pairings(results: DataFrame) -> DataFrame:
    """Per team and opponent of a season: matches, points, and both at home alone."""
    known = F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull()
    counts = is_finished(F.col("status")) & known & (F.col("team_id") != F.col("opponent_id"))
    home = F.col("is_home")
    return results.where(counts).groupBy(*TEAM_SEASON, "opponent_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum("points").alias("points"),
        F.count(F.when(home, 1)).alias("home_games"), F.sum(F.when(home, F.col("points")).otherwise(0)).alias("home_points"),
    )


def _start(pairings: DataFrame, prior_games: float) -> DataFrame:
    """One row per team; ``left`` is what its points exceed those usual at the venues it played at."""
    sums = ["games", "points", "home_games", "home_points"]
    teams = pairings.groupBy(*TEAM_SEASON).agg(*[F.sum(c).alias(c) for c in sums])
    means = pairings.groupBy(*TABLE).agg(
        (F.sum("points") / F.sum("games")).alias("mean"),
        (F.sum("home_points") / F.sum("home_games")).alias("home_mean"),
        (F.sum(F.col("points") - F.col("home_points")) / F.sum(F.col("games") - F.col("home_games"))).alias("away_mean"),
    )
    usual = F.col("home_games") * F.col("home_mean") + (F.col("games") - F.col("home_games")) * F.col("away_mean")
    zero = F.lit(0.0)
    return teams.join(means, TABLE).select(
        *TEAM_SEASON, "games", (F.col("points") / F.col("games")).alias("ppg"), "mean",
        (F.col("games") + prior_games).alias("weight"),
        zero.alias("edge"), (F.col("points") - usual).alias("left"), zero.alias("way"), zero.alias("pull"),
        F.lit(None).cast("double").alias("last_square"), F.lit(None).cast("double").alias("last_step"),
    )


def _with_pull(teams: DataFrame, pairings: DataFrame) -> DataFrame:
    """Adds ``answer``: what ``left`` becomes when weighed against the opponents' own."""
    sent = teams.select(*TABLE, F.col("team_id").alias("opponent_id"), F.col("left").alias("theirs"))
    met = pairings.join(sent, [*TABLE, "opponent_id"]).groupBy(*TEAM_SEASON).agg(F.sum(F.col("games") * F.col("theirs")).alias("met"))
    return teams.join(met, TEAM_SEASON).withColumn("answer", F.col("weight") * F.col("left") - F.col("met")).drop("met")


def _improve(teams: DataFrame) -> DataFrame:
    """One conjugate gradient step of every season by its own sums."""
    sums = teams.groupBy(*TABLE).agg(
        F.sum(F.col("left") * F.col("left")).alias("square"), F.sum(F.col("left") * F.col("answer")).alias("product"),
    )
    keep = F.coalesce(F.col("square") / F.col("last_square"), F.lit(0.0))
    step = F.col("square") / (F.col("product") - F.coalesce(F.col("keep") * F.col("square") / F.col("last_step"), F.lit(0.0)))
    moved = (
        teams.join(sums, TABLE)
        .withColumn("keep", keep)
        .withColumn("step", step)
        .withColumn("way", F.col("left") + F.col("keep") * F.col("way"))
        .withColumn("pull", F.col("answer") + F.col("keep") * F.col("pull"))
    )
    return moved.select(
        *TEAM_SEASON, "games", "ppg", "mean", "weight",
        (F.col("edge") + F.col("step") * F.col("way")).alias("edge"),
        (F.col("left") - F.col("step") * F.col("pull")).alias("left"),
        "way", "pull", F.col("square").alias("last_square"), F.col("step").alias("last_step"),
    )


def team_strength(results: DataFrame, prior_games: float = PRIOR_GAMES, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per team and season: games, points per game, and the same adjusted for the schedule.

    A team's edge over the season's mean solves, for all teams together:
    edge * (games + prior_games) = sum over its matches of (points - the mean
    at that venue + the opponent's edge). The matches are reduced to one row
    per pair of teams once; each step of the solution sends one number along
    each pair. A step is stored, so a lost machine costs one step. Each weight exceeds
    the number of opponents' shares by ``prior_games``, so no edge is further
    from the solution than the greatest ``left`` divided by it: seasons
    leave the iteration once that is within ``tolerance``.
    """
    pairings = store_step(_pairings(results), "pairings")
    teams = store_step(_with_pull(_start(pairings, prior_games), pairings), "strength")
    limit = tolerance * prior_games
    settled = []
    while True:
        worst = teams.groupBy(*TABLE).agg((F.max(F.abs("left")) > limit).alias("open"))
        marked = teams.join(worst, TABLE)
        settled.append(marked.where(~F.col("open")).select(*TEAM_SEASON, "games", "ppg", (F.col("mean") + F.col("edge")).alias("adjusted_ppg")))
        rest = marked.where("open").drop("open")
        if rest.isEmpty():
            break
        teams = store_step(_with_pull(_improve(rest), pairings), "strength")
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return found
