"""Earlier forecasts scored against the results that followed."""

from __future__ import annotations

from itertools import product
from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.config import DRAW_POINTS, LOSS_POINTS, OUTCOME_PROBABILITIES, WIN_POINTS, ForecastParams
from fixturecast.functions.scoring import FINISHED
from fixturecast.operators.forecast import expected_points, forecast_rates

MATCH = ["competition", "match_id"]
# Name of each forecast by the predicted labels of the home and away side; any other pair is "open".
FORECAST_NAMES = {("w", "l"): "home", ("l", "w"): "away", ("d", "d"): "draw"}
# Parameter values to compare: prior strength, head-to-head games for full trust, weight of history, difficulty.
SWEPT = {
    "k_prior": (1, 3, 10),
    "min_history_games": (1, 3, 5),
    "history_weight": (0.0, 0.2, 0.5),
    "alpha": (0.0, 0.35, 0.7),
}


def actual_results(matches: DataFrame) -> DataFrame:
    """H, D or A per finished match with known goals; matches whose copies disagree are left out."""
    home, away = F.col("goals_home"), F.col("goals_away")
    result = F.when(home > away, F.lit("H")).when(home == away, F.lit("D")).otherwise(F.lit("A"))
    known = matches.where((F.col("status") == FINISHED) & home.isNotNull() & away.isNotNull() & F.col("match_id").isNotNull())
    per_match = known.groupBy(*MATCH).agg(F.min(result).alias("actual"), F.max(result).alias("greatest"))
    return per_match.where(F.col("actual") == F.col("greatest")).drop("greatest")


def forecast_backtest(probabilities: DataFrame, matches: DataFrame) -> DataFrame:
    """Per competition and forecast: matches, actual results, Brier score and log loss.

    ``probabilities`` are outcome probabilities of an earlier day, ``matches``
    today's typed matches. A match delivered twice counts once.
    """
    name = F.lit("open")
    for labels, forecast in FORECAST_NAMES.items():
        home, draw, _ = OUTCOME_PROBABILITIES[labels]
        name = F.when((F.col("p_home") == home) & (F.col("p_draw") == draw), F.lit(forecast)).otherwise(name)
    chances = ["p_home", "p_draw", "p_away"]
    scored = (
        probabilities.select(*MATCH, name.alias("forecast"), *chances).distinct()
        .join(actual_results(matches), MATCH)
    )
    came = {c: F.col("actual") == r for c, r in zip(chances, "HDA")}
    brier = sum(((F.col(c) - F.when(hit, 1.0).otherwise(0.0)) ** 2 for c, hit in came.items()), F.lit(0.0))
    chance = F.coalesce(*[F.when(hit, F.col(c)) for c, hit in came.items()])
    return scored.groupBy("competition", "forecast").agg(
        F.count(F.lit(1)).alias("matches"),
        *[F.count(F.when(hit, 1)).alias(n) for n, hit in zip(("home_wins", "draws", "away_wins"), came.values())],
        F.avg(brier).alias("brier"),
        F.avg(-F.log(chance)).alias("log_loss"),
    )


def parameter_sweep(evidence: DataFrame, probabilities: DataFrame, matches: DataFrame, swept: dict = SWEPT) -> DataFrame:
    """Mean squared error of forecast points for every combination of the ``swept`` parameters.

    ``evidence`` and ``probabilities`` are those of an earlier day. The sides
    of scored matches are looked up once; each row is then priced under every
    combination and summed before the shuffle, which carries one row per
    combination and task. One row per combination, also without any side.
    """
    points = {True: {"H": WIN_POINTS, "A": LOSS_POINTS}, False: {"H": LOSS_POINTS, "A": WIN_POINTS}}
    side = F.inline(F.array(*[
        F.struct(
            F.col(team).alias("team_id"), F.lit(home).alias("is_home"),
            F.when(F.col("actual") == "H", points[home]["H"]).when(F.col("actual") == "A", points[home]["A"])
            .otherwise(DRAW_POINTS).alias("won"),
        )
        for team, home in (("home_team_id", True), ("away_team_id", False))
    ]))
    keys = [*MATCH, "team_id", "is_home"]
    played = probabilities.join(actual_results(matches), MATCH).select(*MATCH, side).distinct()
    known = [c for c in evidence.columns if c not in keys]
    sides = (
        evidence.join(played, keys).groupBy(*keys, "won").agg(F.max(F.struct(*known)).alias("e"))
        .select(*keys, "won", "e.*")
    )

    names = list(swept)
    combinations = F.array(*[
        F.struct(*[F.lit(v).alias(n) for n, v in zip(names, values)]) for values in product(*swept.values())
    ])
    weight = F.col("history_weight")
    params = SimpleNamespace(
        k_prior=F.col("k_prior"), min_hist_games=F.col("min_history_games"), w_hist=weight, w_form=1 - weight,
        baseline_rate=ForecastParams().baseline_rate,
    )
    rated = forecast_rates(sides.select("*", F.inline(combinations)), params, carry=["won", *names])
    priced = expected_points(rated, F.col("alpha"), keep=["won", *names])
    errors = priced.groupBy(*names).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("expected_points") - F.col("won")) ** 2).alias("mse_plain"),
        F.avg((F.col("adjusted_points") - F.col("won")) ** 2).alias("mse_adjusted"),
    )
    every = evidence.sparkSession.range(1).select(F.inline(combinations))
    return every.join(errors, names, "left").select(
        *[F.col(n).cast("double" if isinstance(swept[n][0], float) else "bigint").alias(n) for n in names],
        F.coalesce("n", F.lit(0)).cast("bigint").alias("sides"), "mse_plain", "mse_adjusted",
    )
