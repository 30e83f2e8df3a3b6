"""Simulated scores and exact points odds, against all outcomes of small made-up tables."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fixturecast.config import ScenarioParams
from fixturecast.operators import scorelines
from fixturecast.plans import queries as q

TEAMS = [(1, 10, 3, 2, 12), (2, 10, 3, 1, 15), (3, 9, 2, -1, 8), (4, 3, 0, -2, 2)]  # team, points, wins, goal difference, goals
GAMES = [(7, 1, 2, 1.7, 0.9), (8, 3, 1, 0.4, 1.2)]  # match, home, away, expected goals


def _table(spark):
    fixtures = spark.createDataFrame([("X", 2026, *g) for g in GAMES], "competition string, season long, match_id long, home_team_id long, away_team_id long, home_goals double, away_goals double")
    base = spark.createDataFrame([("X", 2026, *t) for t in TEAMS], "competition string, season long, team_id long, points long, wins long, goal_diff long, goals_for long")
    return fixtures, base


def _exact() -> dict:
    """Mean points, position and goal difference, and their second moments, over all scores of up to 15 goals."""
    goals = {mean: [math.exp(-mean) * mean**k / math.factorial(k) for k in range(16)] for g in GAMES for mean in g[3:]}
    sums = defaultdict(lambda: [0.0] * 7)
    for score in itertools.product(range(16), repeat=4):
        p = math.prod(goals[m][k] for m, k in zip([m for g in GAMES for m in g[3:]], score))
        if p < 1e-12:
            continue
        state = {t[0]: list(t[1:]) for t in TEAMS}
        for (_, home, away, *_), made, let_in in zip(GAMES, score[::2], score[1::2]):
            for team, own, other in ((home, made, let_in), (away, let_in, made)):
                s = state[team]
                s[0] += 3 if own > other else own == other
                s[1] += own > other
                s[2] += own - other
                s[3] += own
        order = sorted(state, key=lambda t: (*[-v for v in state[t]], t))
        for team, s in state.items():
            place = order.index(team) + 1
            values = (s[0], place, s[2], s[0] ** 2, place**2, s[2] ** 2, place == 1)
            sums[team] = [total + p * v for total, v in zip(sums[team], values)]
    return sums


def test_scores_lie_near_their_exact_means(spark):
    fixtures, base = _table(spark)
    n = 20_000
    positions = scorelines.simulate_scores(fixtures, base, ScenarioParams(n_scenarios=n, seed=3, draws_per_task=9_000))
    positions.cache()
    found = {r.team_id: r for r in scorelines.scoreline_odds(positions, n).collect()}
    assert positions.groupBy("scenario").agg(F.sum("position").alias("s"), F.sum("goal_diff").alias("d")).where("s <> 10 or d <> 0").isEmpty()
    positions.unpersist()
    for team, (points, place, diff, points2, place2, diff2, title) in _exact().items():
        r = found[team]
        for got, mean, square in (
            (r.avg_final_points, points, points2), (r.avg_final_position, place, place2),
            (r.avg_final_goal_diff, diff, diff2), (r.p_title, title, title),
        ):
            assert abs(got - mean) <= 4 * math.sqrt(max(square - mean**2, 0) / n) + 1e-6, (team, got, mean)


def test_draws_do_not_depend_on_partitioning(spark):
    fixtures, base = _table(spark)
    params = ScenarioParams(n_scenarios=300, seed=4, draws_per_task=500)
    one, other = (scorelines.simulate_scores(fixtures.repartition(n), base, params) for n in (1, 5))
    assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty() and one.count() == 1200


def test_goal_chances_are_those_of_poisson(spark):
    means = [0.05, 1.0, 3.3, 12.0]
    rows = spark.createDataFrame([(m,) for m in means], "mean double").select("mean", scorelines.goal_chances(F.col("mean")).alias("cdf")).collect()
    for r in rows:
        exact = list(itertools.accumulate(math.exp(-r.mean) * r.mean**k / math.factorial(k) for k in range(len(r.cdf))))
        assert r.cdf == pytest.approx(exact, abs=1e-12) and r.cdf[-1] > 1 - 1e-12


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expected_goals(spark, data_dir, folder):
    lg = q.league(spark, f"{data_dir}/{folder}")
    played = [r for r in lg.team_results.collect() if r.status == "FINISHED" and r.goals_for is not None and r.goals_against is not None]
    by_league, by_team = defaultdict(list), defaultdict(list)
    for r in played:
        by_league[r.competition].append(r)
        by_team[r.competition, r.team_id].append(r)
    found = lg.expected_goals.collect()
    assert len(found) == lg.outcome_probabilities.count() > 0
    for f in found:
        rows = by_league[f.competition]
        m = sum(r.goals_for for r in rows) / len(rows)

        def mean(home: bool) -> float:
            own = [r.goals_for for r in rows if r.is_home == home]
            return sum(own) / len(own)

        def strength(team: int, column: str) -> float:
            own = by_team[f.competition, team]
            return (sum(r[column] for r in own) + 3 * m) / (m * (len(own) + 3))

        home, away = f.home_team_id, f.away_team_id
        assert f.home_goals == pytest.approx(mean(True) * strength(home, "goals_for") * strength(away, "goals_against"))
        assert f.away_goals == pytest.approx(mean(False) * strength(away, "goals_for") * strength(home, "goals_against"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_final_points_odds(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    fixtures, table = q.outcome_probabilities(spark, root).collect(), q.standings(spark, root).collect()
    exact = {(r.competition, r.team_id): {r.points: 1.0} for r in table if r.team_id is not None}
    for f in fixtures:
        for team, win, loss in ((f.home_team_id, f.p_home, f.p_away), (f.away_team_id, f.p_away, f.p_home)):
            after: dict = defaultdict(float)
            for points, p in exact[f.competition, team].items():
                for more, chance in ((3, win), (1, f.p_draw), (0, loss)):
                    after[points + more] += p * chance
            exact[f.competition, team] = after
    found: dict = defaultdict(dict)
    for r in q.final_points_odds(spark, root).collect():
        found[r.competition, r.team_id][r.final_points] = (r.probability, r.p_at_least)
    assert found.keys() == exact.keys()
    for team, chances in exact.items():
        assert {p: c for p, (c, _) in found[team].items()} == pytest.approx(dict(chances), rel=1e-9)
        assert found[team][min(chances)][1] == pytest.approx(1)
        assert found[team][max(chances)][1] == pytest.approx(chances[max(chances)], rel=1e-12)
