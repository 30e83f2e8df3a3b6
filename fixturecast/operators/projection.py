"""Season projections: remaining expectation, projected totals and the projected table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.functions.scoring import nano_sum, outlook_band
from fixturecast.operators.keys import left_join
from fixturecast.operators.running import TEAM_SEASON, latest_played
from fixturecast.operators.standings import TIEBREAK_ORDER


def remaining_expectation(expected: DataFrame) -> DataFrame:
    """Fixtures left and the sums of the four expected-points variants per team and season.

    Double sums run in integer nano-units, so totals (and the ranks built on
    them) do not depend on the order rows meet.
    """
    return expected.groupBy(*TEAM_SEASON).agg(
        F.count(F.lit(1)).alias("fixtures_left"),
        nano_sum(F.col("expected_points")).alias("sum_expected"),
        nano_sum(F.col("adjusted_points")).alias("sum_adjusted"),
        F.sum("bucket_points").cast("bigint").alias("sum_bucket"),
        F.sum("adjusted_bucket_points").cast("bigint").alias("sum_adjusted_bucket"),
    )


PROJECTION_COLUMNS = [
    "competition", "season", "team_id", "points", "games", "fixtures_left",
    "remaining_expected", "remaining_adjusted", "remaining_bucket", "remaining_adjusted_bucket",
    "projected_points", "projected_adjusted", "projected_bucket", "projected_adjusted_bucket",
    "projected_ppg", "outlook",
]


def season_projection(running: DataFrame, expected: DataFrame) -> DataFrame:
    """Current points plus remaining expected points, in four variants, with an outlook band.

    One row per team and season with a played match; projected ppg spreads
    the projected total over all rounds of the competition. ``running``
    carries the competition calendar, which is kept on the output. The sides
    without a team id share one row, which gets their remaining points too.
    """
    state = latest_played(running, TEAM_SEASON, ["cum_points", "cum_played", "current_season", "rounds"])
    rest = remaining_expectation(expected)
    j = left_join(state, rest, TEAM_SEASON)

    def zero(c: str, t: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0).cast(t))

    out = j.select(
        *TEAM_SEASON,
        F.col("cum_points").alias("points"),
        F.col("cum_played").alias("games"),
        zero("fixtures_left", "bigint").alias("fixtures_left"),
        zero("sum_expected", "double").alias("remaining_expected"),
        zero("sum_adjusted", "double").alias("remaining_adjusted"),
        zero("sum_bucket", "bigint").alias("remaining_bucket"),
        zero("sum_adjusted_bucket", "bigint").alias("remaining_adjusted_bucket"),
        "current_season", "rounds",
    )
    pts = F.col("points")
    out = out.select(
        "*",
        (pts + F.col("remaining_expected")).alias("projected_points"),
        (pts + F.col("remaining_adjusted")).alias("projected_adjusted"),
        (pts + F.col("remaining_bucket")).alias("projected_bucket"),
        (pts + F.col("remaining_adjusted_bucket")).alias("projected_adjusted_bucket"),
    ).withColumn("projected_ppg", F.try_divide(F.col("projected_points"), F.col("rounds").cast("double")))
    return out.withColumn("outlook", outlook_band(F.col("projected_ppg")))


def league_projection(current_projection: DataFrame, standings: DataFrame, canonical: DataFrame, updated_at=None) -> DataFrame:
    """Current-season projected table: current and projected positions, their change, outlook.

    Positions count only teams with a projection. Current position follows
    the league tie-breaks; projected position the projected points. A
    negative delta means climbing. The row of sides without a team id is no
    team: it has no positions and takes none from others.
    """
    s = standings.select(
        *TEAM_SEASON,
        *[F.col(c).alias(f"s_{c}") for c in TIEBREAK_ORDER],
    )
    names = canonical.select("competition", "team_id", "team_name")
    j = left_join(current_projection, s, TEAM_SEASON).join(names, ["competition", "team_id"], "left")
    known = F.col("team_id").isNotNull()
    part = ["competition", "season", known]
    cur = Window.partitionBy(*part).orderBy(*[F.col(f"s_{c}").desc() for c in TIEBREAK_ORDER], F.col("team_id"))
    proj = Window.partitionBy(*part).orderBy(F.col("projected_points").desc(), F.col("team_id"))
    stamp = F.current_timestamp() if updated_at is None else F.lit(updated_at).cast("timestamp")
    ranked = j.select(
        "competition", "season", "team_id", "team_name", "points",
        F.when(known, F.rank().over(cur)).cast("int").alias("current_position"),
        "projected_points", "projected_ppg",
        F.when(known, F.rank().over(proj)).cast("int").alias("projected_position"),
        "outlook",
    )
    return ranked.select(
        "competition", "season", "team_id", "team_name", "points", "current_position",
        "projected_points", "projected_ppg", "projected_position",
        (F.col("projected_position") - F.col("current_position")).alias("position_delta"),
        "outlook", stamp.alias("updated_at"),
    )
