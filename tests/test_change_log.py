"""The match change log against a plain pandas computation of the same rules."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from fixturecast.plans import queries as q
from fixturecast.sources import feeds

FOLDERS = ["sf0.001", "odd"]
TRACKED = ["status", "utc_date", "goals_home", "goals_away"]


def _norm(v):
    if v is None or v is pd.NA or (isinstance(v, float) and v != v) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return int(v) if isinstance(v, float) and v.is_integer() else v


def _smallest(g: pd.DataFrame) -> pd.Series:
    # Smallest (status, utc_date, goals_home, goals_away), NULLs first.
    rows = [tuple(_norm(v) for v in r) for r in g[TRACKED].itertuples(index=False)]
    key = [tuple((0, None) if v is None else (1, v) for v in r) for r in rows]
    return pd.Series(rows[min(range(len(rows)), key=key.__getitem__)], index=TRACKED)


@pytest.mark.parametrize("folder", FOLDERS)
def test_match_change_log(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    feed = feeds.read_table(spark, root, "match_feed")
    typed = feed.select("source_file", "fetched_at", *feeds.typed_match_columns()).toPandas()
    typed = typed[typed.match_id.notna()]
    landings = feed.select("source_file", "fetched_at").distinct().toPandas().sort_values(["source_file", "fetched_at"])
    landings["prev"] = landings.groupby("source_file").fetched_at.shift()
    state = typed.groupby(["source_file", "fetched_at", "competition", "match_id"]).apply(_smallest, include_groups=False).reset_index()
    cur = state.merge(landings.dropna(subset=["prev"]), on=["source_file", "fetched_at"])
    old = state.rename(columns={"fetched_at": "prev", **{c: f"old_{c}" for c in TRACKED}})
    pairs = cur.merge(old, on=["source_file", "prev", "competition", "match_id"])
    changed = pairs[[any(_norm(a) != _norm(b) for a, b in zip(r[:4], r[4:]))
                     for r in pairs[[*TRACKED, *[f"old_{c}" for c in TRACKED]]].itertuples(index=False)]]
    expected = Counter(
        (r.competition, int(r.match_id), _norm(r.prev), _norm(r.fetched_at), _norm(r.old_status), _norm(r.status))
        for r in changed.itertuples(index=False)
    )
    got = Counter(
        (r.competition, int(r.match_id), _norm(r.from_fetched_at), _norm(r.to_fetched_at), _norm(r.old_status),
         _norm(r.new_status))
        for r in q.match_change_log(spark, root).toPandas().itertuples(index=False)
    )
    assert got == expected
