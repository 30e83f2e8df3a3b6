"""Results by any mix, places before each match, state history, zone lines and team strength, each
against a plain loop or equations over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixturecast.operators import changes, scenarios, strength
from fixturecast.plans import queries as q
from fixturecast.sources import feeds

FOLDERS = ["sf0.001", "odd"]
SUMS = ["fixtures", "played", "points", "wins", "draws", "losses", "goals_for", "goals_against", "goal_diff"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_cube_adds_up_and_holds_the_standings(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rounds = {r.code: r.rounds for r in spark.read.parquet(f"{root}/competitions.parquet").collect()}
    expected = defaultdict(lambda: [0] * len(SUMS))
    for r in q.team_results(spark, root).where("team_id is not null").collect():
        half = 1 if r.matchday is not None and r.matchday * 2 <= rounds[r.competition] else 2
        played = r.points is not None
        values = [1, played, r.points or 0, *[played and r.result == x for x in "WDL"], r.goals_for or 0, r.goals_against or 0, r.goal_diff or 0]
        place = (r.season, "home" if r.is_home else "away", half)
        for n in range(4):
            for kept in combinations(range(3), n):
                key = (r.competition, r.team_id, *[v if i in kept else None for i, v in enumerate(place)])
                expected[key] = [a + b for a, b in zip(expected[key], values)]
    rows = q.results_cube(spark, root).collect()
    found = {(r.competition, r.team_id, r.season, r.venue, r.half): [r[c] for c in SUMS] for r in rows}
    assert len(found) == len(rows) and found == dict(expected)
    assert all(r.ppg == (r.points / r.played if r.played else None) for r in rows)
    for r in q.standings(spark, root).where("team_id is not null").collect():
        assert found[r.competition, r.team_id, r.season, None, None] == [r[c] for c in SUMS]


@pytest.mark.parametrize("folder", FOLDERS)
def test_places_on_the_morning_of_a_match(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    seasons = defaultdict(list)
    for r in q.team_results(spark, root).where("team_id is not null").collect():
        seasons[r.competition, r.season].append(r)

    def morning(season, day) -> dict:
        table = {r.team_id: [0, 0, 0, 0] for r in seasons[season]}
        for r in seasons[season]:
            if r.points is not None and r.match_date is not None and r.match_date < day:
                values = (r.points, r.result == "W", r.goal_diff or 0, r.goals_for or 0)
                table[r.team_id] = [a + b for a, b in zip(table[r.team_id], values)]
        order = sorted(table, key=lambda t: (*[-v for v in table[t]], t))
        return {t: (i + 1, table[t][0]) for i, t in enumerate(order)}

    matches = q.current_matches(spark, root).unionByName(q.history_matches(spark, root)).where("match_date is not null").collect()
    tables, expected = {}, Counter()
    for m in matches:
        season = (m.competition, m.season)
        if (season, m.match_date) not in tables:
            tables[season, m.match_date] = morning(season, m.match_date)
        table, none = tables[season, m.match_date], (None, None)
        ids = (m.home_team_id, m.away_team_id)
        expected[(*season, m.match_id, m.match_date, *ids, *table.get(ids[0], none), *table.get(ids[1], none))] += 1
    assert Counter(map(tuple, q.prematch_positions(spark, root).collect())) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_any_past_moment_can_be_rebuilt(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    feed = feeds.read_table(spark, root, "match_feed")
    history = q.match_state_history(spark, root)
    order = [c for c in feeds.MATCH_COLUMNS if c != "match_id"]
    landings = sorted(r[0] for r in feed.select("fetched_at").distinct().collect())
    for moment in (landings[0] - dt.timedelta(seconds=1), landings[0], landings[len(landings) // 2], landings[-1]):
        smallest = {}
        rows = feeds.snapshots_until(feed, moment).select("source_file", *feeds.typed_match_columns()).where("match_id is not null")
        for r in rows.collect():
            rank = [(r[c] is not None, r[c]) for c in order]
            key = (r.source_file, r.match_id)
            if key not in smallest or rank < smallest[key]:
                smallest[key] = rank
        found = changes.matches_at(history, moment).collect()
        assert len(found) == len(smallest)
        assert {(r.source_file, r.match_id): [(r[c] is not None, r[c]) for c in order] for r in found} == smallest


def test_periods_join_equal_states_and_end_without_the_match(spark):
    def row(day: int, match: str, status: str | None):
        return ("f", dt.datetime(2026, 1, day), "X", 2026, match, "1", None, status, ("1",), ("2",), (("0",) * 2,))

    schema = (
        "source_file string, fetched_at timestamp, competition string, season long, id string, matchday string, utcDate string, "
        "status string, homeTeam struct<id string>, awayTeam struct<id string>, score struct<fullTime struct<home string, away string>>"
    )
    feed = spark.createDataFrame([
        row(1, "7", None), row(2, "7", None), row(2, "7", "TIMED"), row(3, "8", "TIMED"), row(4, "7", None), row(5, "7", "FINISHED"),
        row(5, "x", None),
    ], schema)
    found = changes.match_state_history(feed).orderBy("match_id", "valid_from").collect()
    assert [(r.match_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.status) for r in found] == [
        (7, 1, 3, None), (7, 4, 5, None), (7, 5, None, "FINISHED"), (8, 3, 4, "TIMED"),
    ]
    assert changes.match_state_history(feed.limit(0)).isEmpty()


def test_points_at_the_line_of_a_zone(spark):
    # Ten scenarios of a table of three: the second place takes 10, 11, ... 19 points.
    places = [("X", 2026, s, t, p) for s in range(10) for t, p in ((1, 30), (2, 10 + s), (3, 5))]
    positions = spark.createDataFrame([(*r, r[3]) for r in places], "competition string, season long, scenario int, team_id long, points long, position int")
    base = spark.createDataFrame([("X", 2026, t) for t in (1, 2, 3)], "competition string, season long, team_id long")
    rules = [("title", 1, 1), ("top2", 1, 2), ("down", 3, None), ("down too", 3, 9), ("all", 1, None), ("turned", 3, 2), ("beyond", 5, None)]
    rules = spark.createDataFrame([("X", 2026, *r) for r in rules] + [("X", 2025, "title", 1, 1)],
                                  "competition string, season long, zone string, first_position long, last_position long")
    found = {r.zone: (r.line_position, r.avg_points, r.points_50, r.points_90) for r in scenarios.points_needed(positions, base, rules, 10).collect()}
    second = (2, 14.5, 14, 18)
    assert found == {"title": (1, 30.0, 30, 30), "top2": second, "down": second, "down too": second}


@pytest.mark.parametrize("folder", FOLDERS)
def test_strength_solves_its_equations(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    seasons = defaultdict(list)
    for r in q.team_results(spark, root).where("status = 'FINISHED' and goals_for is not null and goals_against is not null and team_id <> opponent_id").collect():
        seasons[r.competition, r.season].append(r)
    found = {(r.competition, r.season, r.team_id): r for r in q.team_strength(spark, root).collect()}
    checked = 0
    for season, sides in seasons.items():
        teams = sorted({r.team_id for r in sides})
        at = {t: i for i, t in enumerate(teams)}
        mean = {home: np.mean([r.points for r in sides if r.is_home == home]) for home in (True, False)}
        left, right = np.eye(len(teams)) * strength.PRIOR_GAMES, np.zeros(len(teams))
        for r in sides:
            left[at[r.team_id], at[r.team_id]] += 1
            left[at[r.team_id], at[r.opponent_id]] -= 1
            right[at[r.team_id]] += r.points - mean[r.is_home]
        exact = np.mean([r.points for r in sides]) + np.linalg.solve(left, right)
        for team, value in zip(teams, exact):
            r = found[(*season, team)]
            own = [s.points for s in sides if s.team_id == team]
            assert r.games == len(own) and r.ppg == pytest.approx(np.mean(own))
            assert r.adjusted_ppg == pytest.approx(value, abs=1e-6)
            checked += 1
    assert checked == len(found) > 0


def test_strength_without_results(spark, data_dir):
    results = q.team_results(spark, f"{data_dir}/sf0.001")
    assert strength.team_strength(results.where(F.lit(False))).isEmpty()
