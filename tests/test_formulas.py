"""Hand-worked cases of each formula and threshold, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixturecast.config import ForecastParams
from fixturecast.functions.scoring import outlook_band, trend_label
from fixturecast.operators import forecast as fc
from fixturecast.operators import history, reports, scenarios
from fixturecast.operators.form import form_snapshot


def test_matchup_shrinkage_example(spark):
    # 7 points in 3 games at home against one opponent, venue prior 1.5.
    rows = [("X", 2025, 1, 2, True, 1, "W", 3, 1), ("X", 2025, 1, 2, True, 1, "W", 3, 2),
            ("X", 2025, 1, 2, True, 1, "D", 1, 0)]
    running = spark.createDataFrame(
        rows, "competition string, season long, team_id long, opponent_id long, is_home boolean, "
              "is_played long, result string, points long, goal_diff long")
    rates = spark.createDataFrame([("X", 1, True, 10, 1.5)],
                                  "competition string, team_id long, is_home boolean, games long, ppg double")
    row = history.matchup_scores(running, rates, 3).collect()[0]
    assert row.shrunk_ppg == pytest.approx(1.916667, abs=1e-6)
    assert row.ease == pytest.approx(0.638889, abs=1e-6)
    assert row.category == "neutral"
    assert row.goal_diff == 3 and row.raw_ppg == pytest.approx(7 / 3)


@pytest.mark.parametrize("rate,difficulty,adjusted", [(2.0, 0.25, 1.825), (3.0, 1.0, 3.0), (1.0, None, 1.0)])
def test_adjusted_expected_points(spark, rate, difficulty, adjusted):
    df = spark.createDataFrame(
        [("X", 2026, 1, 1, 2, True, rate, difficulty)],
        "competition string, season long, match_id long, team_id long, opponent_id long, is_home boolean, "
        "forecast_ppg double, difficulty double")
    row = fc.expected_points(df, 0.35).collect()[0]
    assert row.adjusted_points == pytest.approx(adjusted)


@pytest.mark.parametrize("x,bucket,label", [(2.5, 3, "W"), (2.4999, 1, "D"), (1.0, 1, "D"), (0.999, 0, "L")])
def test_buckets(spark, x, bucket, label):
    df = spark.createDataFrame(
        [("X", 2026, 1, 1, 2, True, x, None)],
        "competition string, season long, match_id long, team_id long, opponent_id long, is_home boolean, "
        "forecast_ppg double, difficulty double")
    row = fc.expected_points(df).collect()[0]
    assert (row.bucket_points, row.outcome) == (bucket, label)


def test_outlook_bands_at_38_rounds(spark):
    df = spark.createDataFrame([(78 / 38,), (77 / 38,), (None,)], "ppg double")
    got = [r[0] for r in df.select(outlook_band(F.col("ppg"))).collect()]
    assert got == ["title race", "top 4", "relegated"]


def test_trend_thresholds_compare_unrounded(spark):
    # 1.4 - 1.3 is a little below 0.1 in doubles, so it is stable, not rising.
    df = spark.createDataFrame([(1.4, 1.3), (2.0, 1.0), (None, 1.0), (1.0, 1.2), (1.0, 1.25)], "l5 double, s double")
    got = [r[0] for r in df.select(trend_label(F.col("l5") - F.col("s"))).collect()]
    assert got == ["stable", "strong rise", "strong fall", "falling", "strong fall"]


def test_forecast_cases(spark):
    params = ForecastParams()
    remaining = spark.createDataFrame(
        [("X", 2026, m, team, opp, home, None, None, None, None, None) for m, team, opp, home in
         [(1, 1, 2, True), (2, 1, 3, True), (3, 1, 4, False), (4, 9, 5, False)]],
        "competition string, season long, match_id long, team_id long, opponent_id long, is_home boolean, "
        "matchday long, match_date date, status string, cum_points long, cum_played long")
    # Team 1 met 2 at home twice (4 points); it has a home venue rate only.
    record = spark.createDataFrame([("X", 1, 2, True, 2, 4)],
                                   "competition string, team_id long, opponent_id long, is_home boolean, "
                                   "games long, points long")
    rates = spark.createDataFrame([("X", 1, True, 20, 1.5)],
                                  "competition string, team_id long, is_home boolean, games long, ppg double")
    snapshot = spark.createDataFrame([("X", 1, False, 2.0, 1.8, 1.6, 16, 10)],
                                     "competition string, team_id long, is_home boolean, venue_last5_ppg double, "
                                     "overall_last5_ppg double, season_ppg double, points long, games long")
    rows = {r.match_id: r for r in fc.forecast_rates(fc.forecast_evidence(remaining, record, rates, snapshot), params).collect()}
    # A: h2h 2.0 from 2 games, w = 2/3, effective = 2/3*2.0 + 1/3*1.5; no form at home, games 0 -> wf 0.9.
    eff = (2 / 3) * 2.0 + (1 - 2 / 3) * 1.5
    assert rows[1].forecast_source == "A"
    assert rows[1].forecast_ppg == pytest.approx(0.9 * 2.0 + (1 - 0.9) * eff)
    assert rows[1].category == "neutral"
    # B: only the home venue rate is known.
    assert rows[2].forecast_source == "B" and rows[2].forecast_ppg == pytest.approx(1.5)
    # C: away form (venue last five) alone; D: nothing known.
    assert rows[3].forecast_source == "C" and rows[3].forecast_ppg == pytest.approx(2.0)
    assert rows[4].forecast_source == "D" and rows[4].forecast_ppg == 1.5
    # 1.983 misses the neutral win bar of 2.0; 2.0 against no category reaches it.
    assert [rows[m].outcome_hint for m in (1, 2, 3, 4)] == ["D", "D", "W", "D"]


def test_reconcile_pairs_and_missing_side(spark):
    priced = spark.createDataFrame(
        [("X", 1, 10, 11, True, "W"), ("X", 1, 11, 10, False, "W"),
         ("X", 2, 10, 12, True, "D"), ("X", 2, 12, 10, False, "L"),
         ("X", 3, 10, 13, True, "L"),
         # made-up repeated delivery of match 4: both copies keep one row each
         ("X", 4, 14, 15, True, "D"), ("X", 4, 14, 15, True, "D"), ("X", 4, 15, 14, False, "W")],
        "competition string, match_id long, team_id long, opponent_id long, is_home boolean, outcome string")
    canonical = spark.createDataFrame([("X", 10, "Ten")], "competition string, team_id long, team_name string")
    got = sorted((r.match_id, r.team_id, r.reconciled_outcome)
                 for r in reports.reconcile_outcomes(priced, canonical).collect())
    assert got == [(1, 10, "D"), (1, 11, "D"), (2, 10, "W"), (2, 12, "L"), (3, 10, "L"),
                   (4, 14, "L"), (4, 14, "L"), (4, 15, "W")]


def test_form_snapshot_per_venue(spark):
    # Team 1 played home rounds 1 and 3, away round 2; round 4 is unplayed.
    rows = [("X", 1, True, 1, 1, 1.0, 3.0, 3, 1), ("X", 1, False, 2, 1, 2.0, 2.0, 4, 2),
            ("X", 1, True, 3, 1, 1.5, 1.5, 4, 3), ("X", 1, False, 4, 0, 9.0, 9.0, 4, 3)]
    df = spark.createDataFrame(
        [(c, t, h, m, dt.date(2026, 1, m), m, p, l5, cp, pts, g) for c, t, h, m, p, l5, cp, pts, g in rows],
        "competition string, team_id long, is_home boolean, matchday long, match_date date, match_id long, "
        "is_played long, last5_ppg double, cum_ppg double, cum_points long, cum_played long")
    got = {r.is_home: r for r in form_snapshot(df).collect()}
    assert got[True].venue_last5_ppg == 1.5 and got[False].venue_last5_ppg == 2.0
    assert got[True].overall_last5_ppg == 1.5 and got[True].games == 3 and got[False].points == 4


def test_peak_position_example(spark):
    dist = spark.createDataFrame(
        [("X", 2026, 1, 2, 4, 0.4), ("X", 2026, 1, 3, 4, 0.4), ("X", 2026, 1, 5, 2, 0.2)],
        "competition string, season long, team_id long, position int, scenarios long, share double")
    row = scenarios.peak_position(dist).collect()[0]
    assert (row.peak_position, row.peak_share, list(row.peaks)) == (2, 0.4, [2, 3])


@pytest.mark.parametrize("home,away,probs", [
    ("W", "L", (0.60, 0.23, 0.17)), (" l ", "w", (0.17, 0.23, 0.60)), ("D", "D", (0.30, 0.40, 0.30)),
    ("W", None, (0.33, 0.34, 0.33)), ("x", "L", (0.33, 0.34, 0.33)),
])
def test_label_probabilities(spark, home, away, probs):
    df = spark.createDataFrame([(home, away)], "h string, a string")
    got = df.select(*scenarios.label_probabilities(F.col("h"), F.col("a"))).collect()[0]
    assert tuple(got) == pytest.approx(probs)
