"""Spark reports against oracle SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from fixturecast.operators import standings as st
from fixturecast.plans import queries as q
from fixturecast.sources.feeds import TYPED_MATCHES_SQL, TYPED_TEAMS_SQL
from tests.oracle import same_rows

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_standings(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    same_rows(q.standings(spark, root), root, st.standings_sql(TYPED_MATCHES_SQL))


@pytest.mark.parametrize("folder", FOLDERS)
def test_venue_standings(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    same_rows(q.venue_standings(spark, root), root, st.venue_standings_sql(TYPED_MATCHES_SQL))


@pytest.mark.parametrize("folder", FOLDERS)
def test_half_standings(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    same_rows(q.half_standings(spark, root), root, st.half_standings_sql(TYPED_MATCHES_SQL))


@pytest.mark.parametrize("folder", FOLDERS)
def test_final_tables(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    same_rows(q.final_tables(spark, root), root, st.final_tables_sql(TYPED_MATCHES_SQL))


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_teams(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    # Rows of one team's newest season may differ in names; compare the
    # deterministic part (keys and season) and the chosen row's existence.
    ours = q.ingest_teams(spark, root).select("competition", "team_id", "season")
    sql = f"SELECT competition, team_id, season FROM ({TYPED_TEAMS_SQL})"
    same_rows(ours, root, sql)


INGEST_MATCHES_SQL = f"""
SELECT competition, match_id, season, matchday,
       CAST(TRY_CAST(u AS TIMESTAMPTZ) AS TIMESTAMP) AS utc_date,
       CAST(CAST(TRY_CAST(u AS TIMESTAMPTZ) AS TIMESTAMP) AS DATE) AS match_date,
       status, home_team_id, away_team_id, goals_home, goals_away
FROM ({TYPED_MATCHES_SQL.replace('FROM latest', ', "utcDate" AS u FROM latest')})
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_matches(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    same_rows(q.ingest_matches(spark, root), root, INGEST_MATCHES_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_standings_at_last_snapshot_equal_standings(spark, data_dir, folder):
    import datetime as dt

    root = f"{data_dir}/{folder}"
    late = q.standings_at_snapshot(spark, root, cutoff=dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    now = q.standings(spark, root)
    assert late.exceptAll(now).count() == 0 and now.exceptAll(late).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_and_quality_report(spark, data_dir, folder):
    from fixturecast.sources.feeds import FEED_QUALITY_SQL, QUARANTINE_SQL

    root = f"{data_dir}/{folder}"
    tz = "SELECT * REPLACE (CAST(fetched_at AS TIMESTAMP) AS fetched_at) FROM ({})"
    same_rows(q.quarantine_match_rows(spark, root), root, tz.format(QUARANTINE_SQL))
    same_rows(q.feed_quality_report(spark, root), root, tz.format(FEED_QUALITY_SQL))


@pytest.mark.parametrize("folder", FOLDERS)
def test_team_results(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    cur = st.scored_sides_sql(TYPED_MATCHES_SQL, "current")
    hist = st.scored_sides_sql(TYPED_MATCHES_SQL, "history")
    cols = "competition, season, match_id, matchday, team_id, opponent_id, is_home, goals_for, goals_against, goal_diff, points, result"
    sql = f"SELECT {cols} FROM ({cur}) UNION ALL SELECT {cols} FROM ({hist})"
    ours = q.team_results(spark, root).select(*[c.strip() for c in cols.split(",")])
    same_rows(ours, root, sql)
