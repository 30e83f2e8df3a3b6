"""Forecast of every remaining fixture side: blended rate, expected points and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.config import ForecastParams
from fixturecast.functions.scoring import bucket_label, bucket_points
from fixturecast.functions.scoring import ratio
from fixturecast.operators.history import MATCHUP, TEAM_VENUE, matchup_category, shrink

REMAINING_COLUMNS = [
    "competition", "season", "match_id", "matchday", "match_date", "status",
    "team_id", "opponent_id", "is_home", "cum_points", "cum_played",
]

# Weight of current form in a head-to-head blend by games played this season:
# (at least this many games, form weight), high to low; history gets the rest.
FORM_WEIGHTS = [(10, 0.60), (5, 0.75)]
FORM_WEIGHT_OTHERWISE = 0.90


def remaining_fixtures(running: DataFrame, carry: list[str] = ()) -> DataFrame:
    """Unplayed fixture sides of any season and status, with running metrics computed before the filter."""
    return running.where(F.col("is_played") == 0).select(*REMAINING_COLUMNS, *carry)


def _form_weight(games: F.Column) -> F.Column:
    expr = None
    for floor_games, wf in FORM_WEIGHTS:
        expr = F.when(games >= floor_games, F.lit(wf)) if expr is None else expr.when(games >= floor_games, F.lit(wf))
    return expr.otherwise(F.lit(FORM_WEIGHT_OTHERWISE))


def forecast_evidence(remaining: DataFrame, record: DataFrame, rates: DataFrame, snapshot: DataFrame) -> DataFrame:
    """What is known of each remaining side: head-to-head record, venue rate and current form.

    ``record`` is ``matchup_record`` (played games and points per matchup),
    ``rates`` the venue rates and ``snapshot`` the form snapshot. The venue
    rate found for the side is also the prior of its matchup score, so the
    head-to-head rate, category and difficulty all come from one matchup
    lookup. The lookups are aggregates with unique keys, so the left joins
    never fan out. Nothing here depends on the forecast parameters.
    """
    matchup_lookup = record.select(*MATCHUP, F.col("games").alias("h2h_games"), F.col("points").alias("h2h_points"))
    venue_lookup = rates.select(*TEAM_VENUE, F.col("ppg").alias("venue_ppg")).join(
        snapshot.select(
            *TEAM_VENUE,
            F.coalesce("venue_last5_ppg", "overall_last5_ppg", "season_ppg").alias("form_ppg"),
            F.col("games").alias("form_games"),
        ),
        TEAM_VENUE,
        "full",
    )
    return remaining.join(matchup_lookup, MATCHUP, "left").join(venue_lookup, TEAM_VENUE, "left")


def forecast_rates(evidence: DataFrame, params: ForecastParams = ForecastParams(), carry: list[str] = ()) -> DataFrame:
    """Forecast points per game per remaining side, by the first case that applies.

    A: a head-to-head rate is known; blend form (weighted by games played)
    with the sample-weighted head-to-head/venue history. B: a venue rate is
    known; fixed blend of venue and form. C: form alone. D: the baseline rate.

    ``evidence`` comes from ``forecast_evidence``. The fields of ``params``
    may be columns of it, so that one pass prices several parameter sets.
    """
    h2h_games, h2h_points = F.col("h2h_games"), F.col("h2h_points")
    shrunk = F.when(h2h_games > 0, shrink(h2h_points, h2h_games, F.col("venue_ppg"), params.k_prior))
    j = evidence.select(
        "*",
        ratio(h2h_points, h2h_games).alias("h2h_ppg"),
        F.when(shrunk.isNotNull(), matchup_category(shrunk)).alias("category"),
        (1.0 - shrunk / 3.0).alias("difficulty"),
    )

    h2h_ppg, venue, form = F.col("h2h_ppg"), F.col("venue_ppg"), F.col("form_ppg")
    games = F.coalesce(F.col("form_games"), F.lit(0)).cast("bigint")
    w = F.least(
        F.lit(1.0), F.coalesce(F.col("h2h_games"), F.lit(0)).cast("double") / F.lit(params.min_hist_games)
    )
    effective = w * F.coalesce(h2h_ppg, venue) + (1.0 - w) * F.coalesce(venue, h2h_ppg)
    wf = _form_weight(games)
    case_a = wf * F.coalesce(form, h2h_ppg) + (1.0 - wf) * effective
    case_b = F.lit(params.w_hist) * venue + F.lit(params.w_form) * F.coalesce(form, venue)
    forecast = (
        F.when(h2h_ppg.isNotNull(), case_a)
        .when(venue.isNotNull(), case_b)
        .when(form.isNotNull(), form)
        .otherwise(F.lit(params.baseline_rate))
    )
    source = (
        F.when(h2h_ppg.isNotNull(), F.lit("A"))
        .when(venue.isNotNull(), F.lit("B"))
        .when(form.isNotNull(), F.lit("C"))
        .otherwise(F.lit("D"))
    )
    out = j.select(
        "competition", "season", "match_id", "team_id", "opponent_id", "is_home",
        "h2h_ppg", "h2h_games", "venue_ppg", "form_ppg", games.alias("games_played"),
        F.coalesce(F.col("category"), F.lit("N/A")).alias("category"), "difficulty",
        forecast.alias("forecast_ppg"), source.alias("forecast_source"),
        *carry,
    )
    win_bar = (
        F.when(F.col("category") == "favourable", F.lit(1.8))
        .when(F.col("category") == "unfavourable", F.lit(2.2))
        .otherwise(F.lit(2.0))
    )
    rate = F.col("forecast_ppg")
    return out.withColumn(
        "outcome_hint", F.when(rate >= win_bar, F.lit("W")).when(rate >= 1.2, F.lit("D")).otherwise(F.lit("L"))
    )


FORECAST_COLUMNS = [
    "competition", "season", "match_id", "team_id", "opponent_id", "is_home",
    "h2h_ppg", "h2h_games", "venue_ppg", "form_ppg", "games_played", "category", "difficulty",
    "forecast_ppg", "forecast_source", "outcome_hint",
]

EXPECTED_COLUMNS = [
    "competition", "season", "match_id", "team_id", "opponent_id", "is_home",
    "expected_points", "adjusted_points", "bucket_points", "adjusted_bucket_points", "outcome",
]


def expected_points(forecast: DataFrame, alpha: float | F.Column = 0.35, keep: list[str] = ()) -> DataFrame:
    """Plain and difficulty-adjusted expected points, their 3/1/0 buckets and a W/D/L label.

    adjusted = clamp(rate * (1 + (0.5 - ease) * alpha), 0, 3), ease = 1 - difficulty
    (NULL as 0.5): an easy matchup lowers the adjusted value.
    """
    rate = F.col("forecast_ppg")
    ease = F.coalesce(1.0 - F.col("difficulty"), F.lit(0.5))
    adjusted = F.greatest(F.lit(0.0), F.least(F.lit(3.0), rate * (1.0 + (0.5 - ease) * F.lit(alpha))))
    return forecast.select(
        "competition", "season", "match_id", "team_id", "opponent_id", "is_home",
        rate.alias("expected_points"),
        adjusted.alias("adjusted_points"),
        *keep,
    ).select(
        "*",
        bucket_points(F.col("expected_points")).alias("bucket_points"),
        bucket_points(F.col("adjusted_points")).alias("adjusted_bucket_points"),
        bucket_label(F.col("expected_points")).alias("outcome"),
    )
