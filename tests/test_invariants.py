"""Invariants of the pipeline over the small and the odd tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixturecast.config import DEFAULT_ZONES, ScenarioParams
from fixturecast.functions import draws
from fixturecast.operators import scenarios
from fixturecast.plans import queries as q

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_two_sides_per_match(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert q.enrich_matches(spark, root).count() == 2 * q.ingest_matches(spark, root).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_both_sides_of_a_match_agree(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    paired = q.paired_fixtures(spark, root).collect()
    assert {(r.home_outcome, r.away_outcome) for r in paired} <= {("W", "L"), ("L", "W"), ("D", "D")}
    # Each home row finds the away row with the teams swapped, also where an id is NULL.
    sides = {}
    for r in q.reconciled_outcomes(spark, root).collect():
        sides.setdefault((r.competition, r.match_id, r.team_id, r.opponent_id, r.is_home), []).append(r)
    assert len(paired) == sum(len(rows) for key, rows in sides.items() if key[4])
    for r in paired:
        away = sides[r.competition, r.match_id, r.away_team_id, r.home_team_id, False][0]
        assert (r.away_outcome, r.away_expected) == (away.reconciled_outcome, away.expected_points)


@pytest.mark.parametrize("folder", FOLDERS)
def test_projected_positions_count_the_teams(spark, data_dir, folder):
    tables = {}
    for r in q.league_projection(spark, f"{data_dir}/{folder}").collect():
        tables.setdefault((r.competition, r.season), []).append(r)
    for rows in tables.values():
        teams = [r for r in rows if r.team_id is not None]
        assert sorted(r.current_position for r in teams) == sorted(r.projected_position for r in teams) == list(range(1, len(teams) + 1))
        best = sorted(teams, key=lambda r: (-r.projected_points, r.team_id))
        assert [r.projected_position for r in best] == list(range(1, len(teams) + 1))
        others = [r for r in rows if r.team_id is None]
        assert all(r.current_position is r.projected_position is r.position_delta is None for r in others)


@pytest.mark.parametrize("folder", FOLDERS)
def test_each_remaining_match_is_one_fixture(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    teams = {(r.competition, r.team_id) for r in q.standings(spark, root).collect() if r.team_id is not None}
    wanted = {}
    for r in q.paired_fixtures(spark, root).collect():
        if (r.competition, r.home_team_id) in teams and (r.competition, r.away_team_id) in teams:
            ids = (r.home_team_id, r.away_team_id)
            key = (r.competition, r.match_id) if r.match_id is not None else (r.competition, None, ids)
            wanted[key] = min(wanted.get(key, ids), ids)
    found = q.outcome_probabilities(spark, root).collect()
    assert sorted((r.competition, r.home_team_id, r.away_team_id) for r in found) == sorted((k[0], *ids) for k, ids in wanted.items())
    assert all(abs(r.p_home + r.p_draw + r.p_away - 1) < 1e-12 for r in found)
    drawn = q.sampled_outcomes(spark, root).where("scenario = 0 and match_id is not null")
    assert drawn.count() == drawn.select("competition", "match_id").distinct().count()


def test_a_match_delivered_twice_is_one_fixture(spark):
    # Made-up pairs: two copies of one match, one of them naming other teams, and two matches without an id.
    rows = [(1, 7, 8, "W", "L"), (1, 7, 8, "W", "L"), (1, 9, 6, "D", "D"), (None, 7, 8, "L", "W"), (None, 7, 8, "L", "W"), (None, 8, 9, "D", "D"), (2, 7, 5, "D", "D")]
    paired = spark.createDataFrame([("X", 2026, *r) for r in rows], "competition string, season long, match_id long, home_team_id long, away_team_id long, home_outcome string, away_outcome string")
    standings = spark.createDataFrame([("X", 2026, t) for t in (6, 7, 8, 9)], "competition string, season long, team_id long")
    found = scenarios.outcome_probabilities(paired, standings).collect()
    assert sorted((r.match_id or 0, r.home_team_id, r.away_team_id, r.p_home) for r in found) == [(0, 7, 8, 0.17), (0, 8, 9, 0.30), (1, 7, 8, 0.60)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_projection_adds_what_remains(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    left = {tuple(r)[:3]: r for r in q.remaining_expectation(spark, root).collect()}
    rows = q.season_projection(spark, root).collect()
    assert any(r.team_id is None for r in rows) or folder != "odd"
    for r in rows:  # the sides without a team id share one row, with what remains for them
        rest = left.get((r.competition, r.season, r.team_id))
        assert r.fixtures_left == (rest.fixtures_left if rest else 0)
        assert abs(r.projected_points - r.points - (rest.sum_expected if rest else 0)) < 1e-9


def _small_league(spark):
    # A made-up four-team table: three fixtures left, one team idle.
    fixtures = spark.createDataFrame(
        [("X", 2026, 1, 1, 2, 0.60, 0.23, 0.17), ("X", 2026, 2, 3, 1, 0.30, 0.40, 0.30),
         ("X", 2026, 3, 1, 3, 0.30, 0.40, 0.30)],
        "competition string, season long, match_id long, home_team_id long, away_team_id long, "
        "p_home double, p_draw double, p_away double")
    base = spark.createDataFrame(
        [("X", 2026, 1, 10, 3, 5, 12), ("X", 2026, 2, 10, 3, 5, 12), ("X", 2026, 3, 9, 2, 1, 8),
         ("X", 2026, 4, 0, 0, -11, 2)],
        "competition string, season long, team_id long, points long, wins long, goal_diff long, goals_for long")
    return fixtures, base


def test_simulation_invariants(spark):
    fixtures, base = _small_league(spark)
    params = ScenarioParams(n_scenarios=2000, seed=7, draws_per_task=1000)
    pos = scenarios.simulate_positions(fixtures, base, params).cache()
    # Every team in every scenario, positions a permutation of 1..4.
    per_scen = pos.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("n"), F.sum("position").alias("s"), F.countDistinct("position").alias("d")
    )
    assert per_scen.count() == 2000
    assert per_scen.where((F.col("n") != 4) | (F.col("s") != 10) | (F.col("d") != 4)).count() == 0
    # Idle team 4 keeps its points and ends last.
    t4 = pos.where(F.col("team_id") == 4).agg(F.max("points"), F.min("position")).collect()[0]
    assert tuple(t4) == (0, 4)
    # Points added across a scenario: 3 per decided fixture, 2 per draw, between 4 and 9 in all.
    added = pos.groupBy("scenario").agg((F.sum("points") - 29).alias("a")).agg(F.min("a"), F.max("a")).collect()[0]
    assert 4 <= added[0] and added[1] <= 9
    summary = scenarios.position_summary(pos)
    dist = scenarios.position_distribution(summary, 2000)
    for key in ("team_id", "position"):
        sums = dist.groupBy(key).agg(F.sum("share").alias("s")).collect()
        assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
    odds = {r.team_id: r for r in scenarios.zone_odds(summary, 2000).collect()}
    assert all(o.p_title <= o.p_top4 <= o.p_top6 for o in odds.values())
    pos.unpersist()


@pytest.mark.parametrize("method", ["xxhash64", "md5"])
def test_tasks_draw_the_same_numbers_as_columns(spark, method):
    keys = spark.range(-3, 4).select(draws.draw_key(42, F.col("id"), method=method).alias("key"))
    rows = keys.select(draws.draw_seed(F.col("key"), method).alias("seed"), *[draws.uniform(F.col("key"), F.lit(n), method) for n in range(5)]).collect()
    found = draws.uniforms(np.array([r.seed for r in rows]), np.arange(5), method)
    assert found.tolist() == [list(r[1:]) for r in rows]


def test_a_big_table_returns_few_rows_per_team(spark):
    teams = spark.range(400).selectExpr("'X' competition", "2026L season", "id team_id", "id % 7 points", "id % 2 wins", "id % 5 goal_diff", "id % 3 goals_for")
    games = spark.range(400).selectExpr("'X' competition", "2026L season", "id match_id", "id home_team_id", "(id + 1) % 400 away_team_id", "0.5D p_home", "0.2D p_draw")
    params = ScenarioParams(n_scenarios=100, draws_per_task=24_000)
    counted = scenarios.simulate_places(games, teams, params, zones=DEFAULT_ZONES)
    assert counted.count() <= 400 * len(scenarios.zone_starts(DEFAULT_ZONES))
    every = scenarios.position_summary(scenarios.simulate_positions(games, teams, params))
    assert sorted(scenarios.zone_odds(counted, 100).collect()) == sorted(scenarios.zone_odds(every, 100).collect())


def test_draws_do_not_depend_on_partitioning(spark):
    fixtures, base = _small_league(spark)
    params = ScenarioParams(n_scenarios=300, seed=3, draws_per_task=50)
    a = scenarios.simulate_positions(fixtures, base, params)
    b = scenarios.simulate_positions(fixtures.repartition(5), base.repartition(3), params)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sampled_frequencies_within_binomial_bounds(spark):
    fixtures, _ = _small_league(spark)
    n = 4000
    sampled = scenarios.sample_outcomes(fixtures.where(F.col("match_id") == 1), ScenarioParams(n_scenarios=n, seed=11))
    counts = {r.outcome: r["count"] for r in sampled.groupBy("outcome").count().collect()}
    for outcome, p in (("home", 0.60), ("draw", 0.23), ("away", 0.17)):
        sd = (n * p * (1 - p)) ** 0.5
        assert abs(counts.get(outcome, 0) - n * p) <= 4 * sd


def test_what_if_table_applies_picks_only(spark):
    fixtures, base = _small_league(spark)
    standings = base
    picks = spark.createDataFrame(
        # made-up user picks: a blank-padded valid pick, an invalid one, and a re-entered pick
        [(1, "X", 1, " Away ", "2026-07-01 10:00:00"), (1, "X", 2, "x", "2026-07-01 10:00:00"),
         (2, "X", 1, "home", "2026-07-01 10:00:00"), (2, "X", 1, "draw", "2026-07-01 11:00:00")],
        "scenario_id long, competition string, match_id long, pick string, picked_at string",
    ).withColumn("picked_at", F.col("picked_at").cast("timestamp"))
    from fixturecast.operators.whatif import what_if_table

    got = {(r.scenario_id, r.team_id): (r.points, r.position) for r in what_if_table(picks, fixtures, standings).collect()}
    assert got[(1, 2)] == (13, 1) and got[(1, 1)] == (10, 2)
    assert got[(2, 1)] == (11, 1) and got[(2, 2)] == (11, 2)


@pytest.mark.parametrize("per_task", [20, 2_000_000])
def test_every_team_has_a_position_in_every_scenario(spark, per_task):
    fixtures, base = _small_league(spark)
    params = ScenarioParams(n_scenarios=700, seed=5, draws_per_task=per_task)
    summary = scenarios.position_summary(scenarios.simulate_positions(fixtures, base, params))
    assert summary.agg(F.sum("scenarios")).first()[0] == 700 * 4


def test_mean_final_points_within_four_standard_errors(spark, data_dir):
    import math

    root = f"{data_dir}/sf0.001"
    n = 2000
    lg = q.league(spark, root)
    fixtures = lg.fixtures.collect()
    base = {(r.competition, r.team_id): r.points for r in scenarios.base_table(lg.standings).collect()}
    mean = dict(base)
    var = {k: 0.0 for k in base}
    for f in fixtures:
        for team, (win, draw) in ((f.home_team_id, (f.p_home, f.p_draw)), (f.away_team_id, (f.p_away, f.p_draw))):
            key = (f.competition, team)
            e = 3 * win + draw
            mean[key] += e
            var[key] += 9 * win + draw - e * e
    odds = lg.zone_odds(ScenarioParams(n_scenarios=n, seed=42)).collect()
    assert len(odds) == len(base)
    for r in odds:
        key = (r.competition, r.team_id)
        se = math.sqrt(var[key] / n)
        assert abs(r.avg_final_points - mean[key]) <= 4 * se + 1e-9, (key, r.avg_final_points, mean[key], se)


@pytest.mark.parametrize("folder", FOLDERS)
def test_group_tables_add_up_to_the_standings(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    groups = q.group_standings(spark, root)
    per_team = groups.groupBy("competition", "season", "team_id").agg(
        F.sum("fixtures").alias("fixtures"), F.sum("points").alias("points"), F.sum("goals_for").alias("goals_for"))
    plain = q.standings(spark, root).where(F.col("team_id").isNotNull()).select(
        "competition", "season", "team_id", "fixtures", "points", "goals_for")
    assert per_team.exceptAll(plain).count() == 0 and plain.exceptAll(per_team).count() == 0
    tables = groups.groupBy("competition", "season", "group_label").agg(
        F.count(F.lit(1)).alias("n"), F.max("position").alias("m"), F.countDistinct("position").alias("d"))
    assert tables.where((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0


def test_group_odds(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    params = ScenarioParams(n_scenarios=400, seed=9)
    lg = q.league(spark, root)
    by_group = lg.zone_odds_by_group(params).cache()
    # Shares of first place sum to 1 in every group table.
    sums = by_group.groupBy("competition", "season", "group_label").agg(F.sum("p_title").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)
    # A competition without groups gets exactly its whole-competition odds.
    plain = lg.zone_odds(params)
    ungrouped = by_group.where(F.col("group_label").isNull()).drop("group_label")
    same = plain.join(ungrouped.select("competition").distinct(), "competition")
    assert ungrouped.exceptAll(same).count() == 0 and same.exceptAll(ungrouped).count() == 0
    by_group.unpersist()


def test_table_neighbours_count(spark, data_dir):
    # Each anchor meets the teams within two positions of it: 94 rows for 20 ranked teams.
    root = f"{data_dir}/sf0.001"
    lg = q.league(spark, root)
    params = ScenarioParams(n_scenarios=100, seed=1)
    teams = {r.competition: (r.n, r.nulls) for r in lg.league_projection.groupBy("competition").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("team_id").isNull(), 1)).alias("nulls")).collect()}
    rows = {r.competition: r["count"] for r in lg.table_neighbours(params).groupBy("competition").count().collect()}
    checked = 0
    for comp, (n, nulls) in teams.items():
        if nulls:
            continue
        assert rows[comp] == sum(min(n, p + 2) - max(1, p - 2) + 1 for p in range(1, n + 1))
        checked += 1
    assert checked


def test_table_neighbours_work_out_their_summary_once(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    schema = "competition string, season long, team_id long, current_position int, p_title double, p_top4 double, p_relegation double"
    rows = [("X", 2026, 10 + place, place, place / 10, 0.5, 0.25) for place in range(1, 7)] + [("X", 2026, 99, None, 0.0, 0.0, 0.0)]
    summary = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
    found = sorted(tuple(r) for r in scenarios.table_neighbours(summary).collect())
    near = [(a, b) for a in range(1, 7) for b in range(1, 7) if abs(a - b) <= 2]
    assert found == [("X", 2026, 10 + a, a, 10 + b, b, b / 10, 0.5, 0.25) for a, b in near]
    assert made.value == len(rows)
