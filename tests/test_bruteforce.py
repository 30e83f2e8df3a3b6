"""Running metrics and points per game against a plain pandas computation of the same rules."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fixturecast.plans import queries as q

FOLDERS = ["sf0.001", "odd"]
ORDER = ["matchday", "match_date", "match_id"]
TEAM_SEASON = ["competition", "season", "team_id"]


def _sides(matches: pd.DataFrame) -> pd.DataFrame:
    home = matches.assign(team_id=matches.home_team_id, opponent_id=matches.away_team_id, is_home=True,
                          goals_for=matches.goals_home, goals_against=matches.goals_away)
    away = matches.assign(team_id=matches.away_team_id, opponent_id=matches.home_team_id, is_home=False,
                          goals_for=matches.goals_away, goals_against=matches.goals_home)
    s = pd.concat([home, away], ignore_index=True)
    done = s.status.eq("FINISHED").fillna(False).astype(bool)
    gf, ga = s.goals_for, s.goals_against
    pts = np.where(gf.gt(ga).fillna(False), 3, np.where(gf.eq(ga).fillna(False), 1, 0))
    s["points"] = pd.Series(pts, dtype="Int64").where(done, pd.NA)
    s["goal_diff"] = gf - ga
    s["is_played"] = done.astype(int)
    return s


def _running(sides: pd.DataFrame) -> pd.DataFrame:
    s = sides.sort_values([*TEAM_SEASON, *ORDER], na_position="first", kind="mergesort").reset_index(drop=True)
    part = s.groupby(TEAM_SEASON, dropna=False, sort=False)
    for col, src in (("cum_points", "points"), ("cum_goal_diff", "goal_diff"), ("cum_played", "is_played")):
        s[col] = s[src].fillna(0).astype("int64").groupby([s[k] for k in TEAM_SEASON], dropna=False).cumsum()
    # Rows tied in the fixture order share the value of the last of them.
    ties = s.groupby([*TEAM_SEASON, *ORDER], dropna=False, sort=False)
    for col in ("cum_points", "cum_goal_diff", "cum_played"):
        s[col] = ties[col].transform("last")
    s["cum_ppg"] = np.where(s.cum_played > 0, s.cum_points / s.cum_played.where(s.cum_played > 0, 1), np.nan)
    roll_pts = part["points"].transform(lambda x: x.fillna(0).astype(float).rolling(5, min_periods=1).sum())
    roll_n = part["is_played"].transform(lambda x: x.astype(float).rolling(5, min_periods=1).sum())
    s["last5_ppg"] = np.where(roll_n > 0, roll_pts / roll_n.where(roll_n > 0, 1), np.nan)
    s["tied_team"] = ties["team_id"].transform("size").gt(1).groupby([s[k] for k in TEAM_SEASON], dropna=False).transform("any")
    return s


def _key(df: pd.DataFrame, cols: list[str]) -> Counter:
    def norm(v):
        if v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v)):
            return None
        return round(float(v), 9) if isinstance(v, (float, np.floating)) else v
    return Counter(tuple(norm(v) for v in row) for row in df[cols].itertuples(index=False))


@pytest.mark.parametrize("folder", FOLDERS)
def test_running_metrics_match_plain_computation(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    matches = q.ingest_matches(spark, root).toPandas()
    expected = _running(_sides(matches))
    got = q.running_metrics(spark, root).toPandas()
    cols = [*TEAM_SEASON, "match_id", "is_home", "cum_points", "cum_goal_diff", "cum_played", "cum_ppg"]
    assert _key(got, cols) == _key(expected, cols)
    # Last-five form is fixed only where no rows of the team's season tie in the order.
    # Rows without a team id are left out here: pandas spells their NULL two ways.
    untied = expected[~expected.tied_team & expected.team_id.notna()]
    keys = set(map(tuple, untied[TEAM_SEASON].astype(object).values.tolist()))
    got = got[got.team_id.notna()]
    got_untied = got[[tuple(r) in keys for r in got[TEAM_SEASON].astype(object).values.tolist()]]
    cols5 = [*TEAM_SEASON, "match_id", "is_home", "last5_ppg"]
    assert _key(got_untied, cols5) == _key(untied, cols5)
