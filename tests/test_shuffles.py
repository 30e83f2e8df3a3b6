"""Which rows the plans of big reports shuffle, however big Spark takes their tables to be."""

from __future__ import annotations

import pytest

from fixturecast.config import ScenarioParams
from fixturecast.operators import rounds
from fixturecast.plans import queries as q
from fixturecast.sources import feeds


@pytest.fixture()
def plan(spark):
    """The lines of a plan in which Spark broadcasts nothing by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield lambda df: df._jdf.queryExecution().executedPlan().toString().splitlines()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _first(lines: list[str], *words: str) -> int:
    return next(n for n, line in enumerate(lines) if any(w in line for w in words))


def test_the_feed_is_not_shuffled_to_find_its_newest_landings(spark, data_dir, plan):
    lines = plan(feeds.typed_matches(feeds.read_table(spark, f"{data_dir}/sf0.001", "match_feed")))
    assert not any("SortMergeJoin" in line for line in lines)
    assert not any("Exchange" in line for line in lines[: _first(lines, "Scan parquet")])


def test_what_if_tables_are_ranked_where_their_picks_are_added(spark, data_dir, plan):
    lines = plan(q.what_if_table(spark, f"{data_dir}/sf0.001"))
    assert sum("Exchange" in line for line in lines[: _first(lines, "Union")]) == 1


@pytest.mark.parametrize("table", [rounds.round_positions, rounds.day_tables])
def test_a_season_is_dealt_out_before_its_teams_become_many_rows(spark, data_dir, plan, table):
    lines = plan(table(q.team_results(spark, f"{data_dir}/sf0.001")))
    below = lines[_first(lines, "Generate explode") :]
    assert "team_id" in next(line for line in below if "Exchange" in line or "Join" in line)
    assert _first(below, "Exchange") < _first(below, "Join")


def test_peaks_are_found_where_a_teams_places_are_counted(spark, data_dir, plan):
    lines = plan(q.league(spark, f"{data_dir}/sf0.001").peak_position(ScenarioParams(n_scenarios=10)))
    assert sum("Exchange" in line for line in lines[: _first(lines, "FlatMapGroupsInArrow")]) == 1
