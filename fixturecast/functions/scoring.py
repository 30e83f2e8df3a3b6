"""Scoring rules and the labels that classify rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fixturecast.config import DRAW_POINTS, LOSS_POINTS, WIN_POINTS

FINISHED = "FINISHED"
POSTPONED = "POSTPONED"


def match_points(goals_for: Column, goals_against: Column) -> Column:
    """3/1/0 by comparing goals; NULL goals score as a loss."""
    return (
        F.when(goals_for > goals_against, F.lit(WIN_POINTS))
        .when(goals_for == goals_against, F.lit(DRAW_POINTS))
        .otherwise(F.lit(LOSS_POINTS))
        .cast("bigint")
    )


def match_result(goals_for: Column, goals_against: Column) -> Column:
    """W/D/L by comparing goals; NULL goals give L."""
    return (
        F.when(goals_for > goals_against, F.lit("W"))
        .when(goals_for == goals_against, F.lit("D"))
        .otherwise(F.lit("L"))
    )


def is_finished(status: Column) -> Column:
    """Null-safe: a NULL status is not finished."""
    return F.coalesce(status == FINISHED, F.lit(False))


def ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def bucket_points(x: Column) -> Column:
    """Expected points rounded to a result: >= 2.5 gives 3, >= 1.0 gives 1, else 0."""
    return F.when(x >= 2.5, F.lit(3)).when(x >= 1.0, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def bucket_label(x: Column) -> Column:
    """The W/D/L label of bucket_points."""
    return F.when(x >= 2.5, F.lit("W")).when(x >= 1.0, F.lit("D")).otherwise(F.lit("L"))


def threshold_label(x: Column, bands, otherwise: str) -> Column:
    """First label whose lower bound x reaches; ``bands`` is [(bound, label), ...] high to low."""
    expr = None
    for bound, label in bands:
        expr = F.when(x >= bound, F.lit(label)) if expr is None else expr.when(x >= bound, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


# Outlook band of a projected points-per-game over the whole season, high to low.
OUTLOOK_BANDS = [
    (2.05, "title race"),
    (1.68, "top 4"),
    (1.53, "top 6"),
    (1.31, "top 12"),
    (1.18, "safe"),
    (1.13, "nearly relegated"),
]
OUTLOOK_OTHERWISE = "relegated"


def outlook_band(projected_ppg: Column) -> Column:
    return threshold_label(projected_ppg, OUTLOOK_BANDS, OUTLOOK_OTHERWISE)


def trend_label(delta: Column) -> Column:
    """Form trend from last-five minus season points per game; NULL is a strong fall."""
    return (
        F.when(delta >= 0.25, F.lit("strong rise"))
        .when(delta >= 0.10, F.lit("rising"))
        .when(delta > -0.10, F.lit("stable"))
        .when(delta > -0.25, F.lit("falling"))
        .otherwise(F.lit("strong fall"))
    )


def nano_sum(x: Column) -> Column:
    """Order-independent sum of doubles: summed as integer nano-units.

    Float sums depend on the order rows meet, which depends on partitioning;
    ranks and bands built on them would then flip between runs.
    """
    return F.sum(F.floor(x * 1e9 + 0.5).cast("bigint")) / 1e9


def nano_avg(x: Column) -> Column:
    """Order-independent mean, built on nano_sum; NULLs are skipped."""
    return F.try_divide(F.sum(F.floor(x * 1e9 + 0.5).cast("bigint")).cast("double"), F.count(x).cast("double")) / 1e9
