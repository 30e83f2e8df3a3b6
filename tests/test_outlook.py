"""Round positions, open zones, schedules, squads and scored forecasts against plain pandas computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fixturecast.plans import queries as q

FOLDERS = ["sf0.001", "odd"]
TEAM = ["competition", "season", "team_id"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_round_positions(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = q.team_results(spark, root).toPandas()
    rows = rows[rows.team_id.notna()]
    expected = {}
    for (comp, season), table in rows.groupby(["competition", "season"]):
        scored = table[table.points.notna() & table.matchday.notna()]
        before = {}
        for day in sorted(scored.matchday.unique()):
            upto = scored[scored.matchday <= day]
            totals = {t: (0, 0, 0, 0, 0) for t in table.team_id.unique()}
            for t, g in upto.groupby("team_id"):
                totals[t] = (len(g), g.points.sum(), (g.result == "W").sum(), g.goal_diff.sum(), g.goals_for.sum())
            order = sorted(totals, key=lambda t: (*[-v for v in totals[t][1:]], t))
            now = {t: i + 1 for i, t in enumerate(order)}
            for t, pos in now.items():
                delta = pos - before[t] if before else None
                expected[comp, season, int(t), int(day)] = (*map(int, totals[t]), pos, delta)
            before = now
    got = {tuple(r)[:4]: tuple(r)[4:] for r in q.round_positions(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_clinched_zones_and_schedule(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    table = q.standings(spark, root).toPandas()
    table = table[table.team_id.notna()]
    fixtures = q.outcome_probabilities(spark, root).toPandas()
    left = pd.concat([fixtures.home_team_id, fixtures.away_team_id]).value_counts()
    table["most"] = table.points + 3 * table.team_id.map(left).fillna(0)
    got = q.clinched_zones(spark, root).toPandas()
    rules = spark.read.parquet(f"{root}/zone_rules.parquet").toPandas().drop_duplicates()
    joined = table.merge(rules, on=["competition", "season"])
    assert len(got) == len(joined) > 0
    got = got.set_index([*TEAM, "zone"])
    for (comp, _), rows in joined.groupby(["competition", "season"]):
        rivals = table[table.competition == comp]
        for r in rows.itertuples():
            others = rivals[rivals.team_id != r.team_id]
            best, worst = 1 + (others.points > r.most).sum(), 1 + (others.most >= r.points).sum()
            last = np.inf if pd.isna(r.last_position) else r.last_position
            places = range(best, worst + 1)
            inside = [r.first_position <= p <= last for p in (best, worst)]
            status = "secured" if all(inside) else "open"
            if not any(r.first_position <= p <= last for p in places):
                status = "out of reach"
            g = got.loc[(r.competition, r.season, r.team_id, r.zone)]
            assert (g.max_points, g.best_position, g.worst_position, g.status) == (r.most, best, worst, status)

    schedule = q.schedule_difficulty(spark, root).toPandas().set_index("team_id")
    assert schedule.matches_left.to_dict() == left.to_dict()
    assert schedule.home_left.sum() == len(fixtures)
    rates = q.forecast_rates(spark, root).toPandas()
    known = rates.drop_duplicates(["team_id", "opponent_id", "is_home"]).set_index(["team_id", "opponent_id", "is_home"])
    ppg = table.set_index("team_id").ppg
    homes = fixtures.rename(columns={"home_team_id": "team", "away_team_id": "other"}).assign(home=True)
    aways = fixtures.rename(columns={"away_team_id": "team", "home_team_id": "other"}).assign(home=False)
    for team, rows in pd.concat([homes, aways]).groupby("team"):
        matchups = [known.loc[(team, o, h)] for o, h in zip(rows.other, rows.home)]
        difficulty = np.mean([0.5 if pd.isna(m.difficulty) else m.difficulty for m in matchups])
        row = schedule.loc[team]
        assert row.mean_difficulty == pytest.approx(difficulty)
        assert row.favourable == sum(m.category == "favourable" for m in matchups)
        assert row.opponent_ppg == pytest.approx(ppg.reindex(rows.other).mean(), nan_ok=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_injury_adjusted_forecast(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    squads = spark.read.parquet(f"{root}/squad_availability.parquet").toPandas()
    squads = squads[(squads.squad_size > 0) & (squads.available >= 0) & (squads.available <= squads.squad_size)]
    squads["share"] = squads.available / squads.squad_size
    squads = squads.sort_values(["reported_at", "share"], ascending=[False, True])
    share = squads.drop_duplicates([*TEAM, "matchday"]).set_index([*TEAM, "matchday"]).share.to_dict()
    got = q.injury_adjusted_forecast(spark, root).toPandas()
    assert len(got) == q.forecast_rates(spark, root).count()
    for r in got.itertuples():
        own, other = (share.get((r.competition, r.season, t, r.matchday), 1.0) for t in (r.team_id, r.opponent_id))
        assert (r.availability, r.opponent_availability) == pytest.approx((own, other))
        assert r.adjusted_ppg == pytest.approx(min(3, max(0, r.forecast_ppg * (1 + (own - other) * 0.35))))


def test_forecasts_against_results(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    scored = q.forecast_backtest(spark, root).toPandas()
    assert (scored.home_wins + scored.draws + scored.away_wins == scored.matches).all()
    chances = {"home": (0.6, 0.23, 0.17), "away": (0.17, 0.23, 0.6), "draw": (0.3, 0.4, 0.3), "open": (0.33, 0.34, 0.33)}
    for r in scored.itertuples():
        results = np.repeat(np.eye(3), [r.home_wins, r.draws, r.away_wins], axis=0)
        p = np.array(chances[r.forecast])
        assert r.brier == pytest.approx(((p - results) ** 2).sum(axis=1).mean())
        assert r.log_loss == pytest.approx(-np.log(results @ p).mean())

    sweep = q.parameter_sweep(spark, root).toPandas()
    assert len(sweep) == 81 and set(sweep.sides) == {2 * scored.matches.sum()}
    plain = sweep.groupby(["min_history_games", "history_weight"]).mse_plain
    assert np.allclose(plain.min(), plain.max())
    without = sweep[sweep.alpha == 0]
    assert np.allclose(without.mse_plain, without.mse_adjusted)

    # The combination of the usual parameters prices each side as the expected points do.
    earlier, matches = q._earlier_league(spark, root, q.BACKTEST_CUTOFF)
    expected = earlier.expected_points.toPandas()
    results = matches.toPandas().query("status == 'FINISHED'").dropna(subset=["match_id", "goals_home", "goals_away"])
    results = results.drop_duplicates("match_id").set_index("match_id")
    played = earlier.outcome_probabilities.toPandas().match_id
    sides = expected[expected.match_id.isin(played) & expected.match_id.isin(results.index)]
    sides = sides.drop_duplicates(["match_id", "team_id"])
    margin = np.sign((results.goals_home - results.goals_away).reindex(sides.match_id).to_numpy(float))
    won = pd.Series(np.where(sides.is_home, margin, -margin)).map({1: 3, 0: 1, -1: 0}).to_numpy()
    usual = sweep.query("k_prior == 3 and min_history_games == 3 and history_weight == 0.2 and alpha == 0.35").iloc[0]
    assert len(sides) == usual.sides
    assert usual.mse_plain == pytest.approx(((sides.expected_points - won) ** 2).mean())
    assert usual.mse_adjusted == pytest.approx(((sides.adjusted_points - won) ** 2).mean())
