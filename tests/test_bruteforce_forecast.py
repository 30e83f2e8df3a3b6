"""The forecast chain against a plain pandas computation of the same rules.

Input is the running-metrics table (checked on its own elsewhere); each
step below is written from the rules, not from the Spark code.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fixturecast.plans import queries as q

FOLDERS = ["sf0.001", "odd"]
MATCHUP = ["competition", "team_id", "opponent_id", "is_home"]
TEAM_VENUE = ["competition", "team_id", "is_home"]
ORDER = ["matchday", "match_date", "match_id"]


def _norm(v):
    if v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (float, np.floating)):
        return round(float(v), 7)
    if isinstance(v, (np.integer,)):
        return int(v)
    return v


def _bag(df: pd.DataFrame, cols: list[str]) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df[cols].astype(object).itertuples(index=False))


def _div(a, b):
    a = pd.to_numeric(a, errors="coerce").astype(float)
    b = pd.to_numeric(b, errors="coerce").astype(float)
    return np.where(b > 0, a / b.where(b > 0, 1.0), np.nan)


def _inputs(spark, root):
    running = q.running_metrics(spark, root).toPandas()
    comps = spark.read.parquet(f"{root}/competitions.parquet").toPandas()
    cur = dict(zip(comps.code, comps.current_season))
    running["current"] = running.competition.map(cur)
    running = running[running.team_id.notna()]
    return running


def _expected_chain(running: pd.DataFrame) -> dict:
    hist = running[(running.season >= running.current - 3) & (running.season <= running.current - 1)]
    cur = running[running.season == running.current]
    played_pts = hist.points.where(hist.is_played == 1)

    g = hist.assign(pp=played_pts).groupby(TEAM_VENUE, dropna=False)
    rates = g.agg(games=("is_played", "sum"), pts=("pp", "sum")).reset_index()
    rates["ppg"] = _div(rates.pts, rates.games)

    m = hist.assign(pp=played_pts).groupby(MATCHUP, dropna=False)
    rec = m.agg(games=("is_played", "sum"), pts=("pp", "sum")).reset_index()
    rec["ppg"] = _div(rec.pts, rec.games)

    shr = rec[rec.games > 0].merge(rates[TEAM_VENUE + ["ppg"]].rename(columns={"ppg": "prior"}), on=TEAM_VENUE, how="left")
    shr["shrunk"] = (shr.pts + 3 * shr.prior.fillna(0.0)) / (shr.games + 3)
    shr["difficulty"] = 1 - shr.shrunk / 3
    shr["category"] = np.where(shr.shrunk >= 2, "favourable", np.where(shr.shrunk <= 1, "unfavourable", "neutral"))

    played = cur[cur.is_played == 1].sort_values(ORDER, na_position="first", kind="mergesort")
    last_any = played.groupby(["competition", "team_id"]).tail(1)
    last_venue = played.groupby(TEAM_VENUE).tail(1)
    snap = last_venue[TEAM_VENUE + ["last5_ppg"]].rename(columns={"last5_ppg": "venue_last5"}).merge(
        last_any[["competition", "team_id", "last5_ppg", "cum_ppg", "cum_played"]], on=["competition", "team_id"])
    snap["form"] = snap.venue_last5.fillna(snap.last5_ppg).fillna(snap.cum_ppg)

    rem = running[running.is_played == 0]
    # SQL equality never matches NULL keys; pandas merges would.
    rec_known = rec[rec.opponent_id.notna()]
    shr_known = shr[shr.opponent_id.notna()]
    f = rem.merge(rec_known[MATCHUP + ["games", "ppg"]].rename(columns={"games": "h2h_games", "ppg": "h2h"}),
                  on=MATCHUP, how="left")
    f = f.merge(shr_known[MATCHUP + ["category", "difficulty"]], on=MATCHUP, how="left")
    f = f.merge(rates[TEAM_VENUE + ["ppg"]].rename(columns={"ppg": "venue"}), on=TEAM_VENUE, how="left")
    f = f.merge(snap[TEAM_VENUE + ["form", "cum_played"]].rename(columns={"cum_played": "fgames"}), on=TEAM_VENUE, how="left")
    games = f.fgames.fillna(0)
    w = np.minimum(1.0, f.h2h_games.fillna(0) / 3.0)
    eff = w * f.h2h.fillna(f.venue) + (1 - w) * f.venue.fillna(f.h2h)
    wf = np.where(games >= 10, 0.60, np.where(games >= 5, 0.75, 0.90))
    case_a = wf * f.form.fillna(f.h2h) + (1 - wf) * eff
    case_b = 0.2 * f.venue + 0.8 * f.form.fillna(f.venue)
    f["forecast"] = np.where(f.h2h.notna(), case_a, np.where(f.venue.notna(), case_b, np.where(f.form.notna(), f.form, 1.5)))
    f["source"] = np.where(f.h2h.notna(), "A", np.where(f.venue.notna(), "B", np.where(f.form.notna(), "C", "D")))
    f["category"] = f.category.fillna("N/A")
    ease = (1 - f.difficulty).fillna(0.5)
    f["adjusted"] = np.clip(f.forecast * (1 + (0.5 - ease) * 0.35), 0, 3)
    return {"rates": rates, "record": rec, "matchups": shr, "snapshot": snap, "forecast": f}


@pytest.mark.parametrize("folder", FOLDERS)
def test_forecast_chain_matches_plain_computation(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    exp = _expected_chain(_inputs(spark, root))

    rates = q.venue_rates(spark, root).toPandas()
    rates = rates[rates.team_id.notna()]
    assert _bag(rates, TEAM_VENUE + ["games", "ppg"]) == _bag(exp["rates"], TEAM_VENUE + ["games", "ppg"])

    h2h = q.head_to_head(spark, root).toPandas()
    h2h = h2h[h2h.team_id.notna()]
    assert _bag(h2h, MATCHUP + ["games", "ppg"]) == _bag(exp["record"], MATCHUP + ["games", "ppg"])

    ms = q.matchup_scores(spark, root).toPandas()
    ms = ms[ms.team_id.notna()].rename(columns={"shrunk_ppg": "shrunk"})
    cols = MATCHUP + ["shrunk", "difficulty", "category"]
    assert _bag(ms, cols) == _bag(exp["matchups"], cols)

    snap = q.form_snapshot(spark, root).toPandas()
    snap = snap[snap.team_id.notna()].rename(columns={"venue_last5_ppg": "venue_last5", "overall_last5_ppg": "last5_ppg"})
    cols = TEAM_VENUE + ["venue_last5", "last5_ppg"]
    assert _bag(snap, cols) == _bag(exp["snapshot"], cols)

    fr = q.forecast_rates(spark, root).toPandas()
    fr = fr[fr.team_id.notna()].rename(columns={"forecast_ppg": "forecast", "forecast_source": "source"})
    cols = MATCHUP + ["match_id", "forecast", "source", "category"]
    assert _bag(fr, cols) == _bag(exp["forecast"], cols)

    ep = q.expected_points(spark, root).toPandas()
    ep = ep[ep.team_id.notna()].rename(columns={"adjusted_points": "adjusted"})
    cols = MATCHUP + ["match_id", "adjusted"]
    assert _bag(ep, cols) == _bag(exp["forecast"], cols)
