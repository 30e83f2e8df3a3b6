"""Points curve and next fixtures against a plain pandas computation of the same rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fixturecast.plans import queries as q

FOLDERS = ["sf0.001", "odd"]
AS_OF = dt.date(2026, 7, 5)
TEAM = ["competition", "season", "team_id"]


def _norm(v):
    if v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (float, np.floating)):
        return round(float(v), 7)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def _bag(df, cols):
    return Counter(tuple(_norm(v) for v in r) for r in df[cols].astype(object).itertuples(index=False))


def _schedulable(df):
    stale = (df.status == "POSTPONED") & (df.match_date.isna() | (df.match_date < AS_OF))
    return df[df.status.notna() & (df.status != "FINISHED") & ~stale]


def _current(spark, root, df):
    comps = spark.read.parquet(f"{root}/competitions.parquet").toPandas()
    cur = dict(zip(comps.code, comps.current_season))
    rounds = dict(zip(comps.code, comps.rounds))
    df = df[df.season == df.competition.map(cur)].copy()
    df["rounds"] = df.competition.map(rounds)
    return df


@pytest.mark.parametrize("folder", FOLDERS)
def test_points_curve(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    run = _current(spark, root, q.running_metrics(spark, root).toPandas())
    run = run[run.team_id.notna()]
    exp_pts = q.expected_points(spark, root).toPandas()
    rem = q.remaining_fixtures(spark, root).toPandas()
    # Each expected row belongs to the remaining row of the same side; attach its match fields.
    keys = ["competition", "season", "match_id", "team_id", "opponent_id", "is_home"]
    fields = rem[keys + ["matchday", "match_date", "status"]].drop_duplicates()
    # A side delivered twice with different match fields cannot be told apart
    # by its keys here; its team is left out of the comparison.
    ambiguous = fields[fields.duplicated(keys, keep=False)]
    skip = set(map(tuple, ambiguous[TEAM].astype(object).values.tolist()))
    priced = _current(spark, root, exp_pts.merge(fields, on=keys, how="left"))
    priced = _schedulable(priced)

    played = run[run.is_played == 1].sort_values(["matchday", "match_date", "match_id"], na_position="first", kind="mergesort")
    last = played.groupby(TEAM).tail(1)[TEAM + ["matchday", "cum_points", "rounds"]]
    rows = []
    real = played.groupby(TEAM + ["matchday"]).cum_points.max()
    per_round = priced.groupby(TEAM + ["matchday"]).expected_points.sum()
    for t in last.itertuples(index=False):
        key = (t.competition, t.season, t.team_id)
        if key in skip:
            continue
        c, p, n = t.matchday, t.cum_points, int(t.rounds)
        cum, acc = {}, 0.0
        for r in range(1, n + 1):
            acc += per_round.get((*key, r), 0.0)
            cum[r] = acc
        for r in range(1, n + 1):
            real_pts = real.get((*key, r), None) if (c is not None and not pd.isna(c) and r <= c) else None
            proj = p + cum[r] - cum[int(c)] if (c is not None and not pd.isna(c) and r >= c) else None
            today = (c is not None and not pd.isna(c) and r == c)
            rows.append((*key, r, real_pts, proj, p if today else None, bool(today),
                         None if real_pts is None else real_pts / r, None if proj is None else proj / n))
    cols = [*TEAM, "round", "real_points", "projected_points", "today_points", "is_today", "real_ppg", "projected_ppg"]
    expected = pd.DataFrame(rows, columns=cols)
    got = q.points_curve(spark, root).toPandas()
    got = got[got.team_id.notna()]
    got = got[[tuple(r) not in skip for r in got[TEAM].astype(object).values.tolist()]]
    # One row per team and round; expected sums may differ by about 1e-9 per term.
    key = [*TEAM, "round"]
    got = got.astype({"team_id": "int64"}).set_index(key).sort_index()
    expected = expected.astype({"team_id": "int64"}).set_index(key).sort_index()
    assert list(got.index) == list(expected.index)
    for c in cols[len(key):]:
        a = pd.to_numeric(got[c].astype(object).where(got[c].notna(), np.nan), errors="coerce").to_numpy(float)
        b = pd.to_numeric(expected[c].astype(object).where(expected[c].notna(), np.nan), errors="coerce").to_numpy(float)
        assert np.allclose(a, b, atol=1e-6, equal_nan=True), c


@pytest.mark.parametrize("folder", FOLDERS)
def test_next_fixtures(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rec = q.reconciled_outcomes(spark, root).toPandas()
    rem = q.remaining_fixtures(spark, root).toPandas()
    keys = ["competition", "season", "match_id", "team_id", "opponent_id", "is_home"]
    fields = rem[keys + ["matchday", "match_date", "status"]].drop_duplicates()
    ambiguous = fields[fields.duplicated(keys, keep=False)]
    skip = set(map(tuple, ambiguous[TEAM].astype(object).values.tolist()))
    df = _schedulable(rec.merge(fields, on=keys, how="left"))
    df = df[df.team_id.notna()]
    df = df.sort_values(["match_date", "matchday", "match_id"], na_position="last", kind="mergesort")
    df["ordinal"] = df.groupby(TEAM).cumcount() + 1
    # Teams whose 5th and 6th fixtures tie in the order may keep either.
    order = ["match_date", "matchday", "match_id"]
    edge = df[df.ordinal.isin([5, 6])].groupby(TEAM, dropna=False)
    for team, g in edge:
        if len(g) == 2 and g[order].astype(object).nunique(dropna=False).max() <= 1:
            skip.add(tuple(team))
    df = df[[tuple(r) not in skip for r in df[TEAM].astype(object).values.tolist()]]
    exp = df[df.ordinal <= 5]
    got = q.next_fixtures(spark, root).toPandas()
    got = got[got.team_id.notna()]
    got = got[[tuple(r) not in skip for r in got[TEAM].astype(object).values.tolist()]]
    # Ordinals of tied fixtures are open; compare each team's set of fixtures and the count per team.
    cols = [*TEAM, "match_id", "reconciled_outcome"]
    assert _bag(got, cols) == _bag(exp, cols)
