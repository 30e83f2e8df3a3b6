"""Incremental refreshes against full ones, on the small tables with landings added one by one."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixturecast.config import ScenarioParams
from fixturecast.operators import scenarios
from fixturecast.plans import queries as q
from fixturecast.plans import stages
from fixturecast.sources import feeds


def _same(a, b) -> bool:
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def _typed_seasons(spark, root, until) -> dict:
    seasons: dict = {}
    feed = feeds.landed_until(feeds.read_table(spark, root, "match_feed"), until)
    for r in feeds.typed_matches(feed).collect():
        seasons.setdefault((r.competition, r.season), Counter())[tuple(r)] += 1
    return seasons


def _keep_derived(monkeypatch) -> None:
    for stage in ("curated", "transform", "finishing_odds", "publish_views"):
        monkeypatch.setattr(stages, stage, lambda *_, **__: None)


def test_an_empty_feed_keeps_the_stored_tables(spark, data_dir, scratch):
    for name in ("match_feed", "team_feed"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").where("season = 2026").write.parquet(f"{scratch}/in/{name}.parquet")
    matches, teams = q.ingest_matches(spark, f"{scratch}/in").count(), q.ingest_teams(spark, f"{scratch}/in").count()
    for name in ("match_feed", "team_feed"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.mode("overwrite").parquet(f"{scratch}/in/{name}.parquet")
    assert q.ingest_matches(spark, f"{scratch}/in").count() == matches > 0
    assert q.ingest_teams(spark, f"{scratch}/in").count() == teams > 0


def test_views_follow_new_landings(spark, data_dir, scratch):
    root = f"{scratch}/in"
    for name in ("team_feed", "team_overrides", "competitions"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    feed = spark.read.parquet(f"{data_dir}/sf0.001/match_feed.parquet")
    late = F.col("fetched_at") > dt.datetime(2026, 6, 28, 12)
    feed.where(~late).write.parquet(f"{root}/match_feed.parquet")
    stages.ingest(spark, root, f"{scratch}/store")
    stages.transform(spark, root, f"{scratch}/store", steps=["enrich_matches", "running_metrics"])
    feed.where(late).write.mode("append").parquet(f"{root}/match_feed.parquet")
    stages.ingest(spark, root, f"{scratch}/store")
    stages.publish_views(spark, root, f"{scratch}/store")
    assert _same(spark.table("league_projection").drop("updated_at"), q.league_projection(spark, root).drop("updated_at"))


def test_transform_steps_start_from_the_tables_before_them(spark, data_dir, scratch, monkeypatch):
    root, store, read = f"{data_dir}/sf0.001", f"{scratch}/store", {}
    stages.ingest(spark, root, store)
    write = stages.replace_table

    def noted(df, store, name, **kwargs):
        read[name] = {path.split("/rows/")[0].rsplit("/", 1)[-1] for path in df.inputFiles() if store in path}
        return write(df, store, name, **kwargs)

    monkeypatch.setattr(stages, "replace_table", noted)
    stages.transform(spark, root, store)
    assert read["running_metrics"] == {"enrich_matches"}
    assert read["expected_points"] == {"forecast_rates"}


@pytest.fixture()
def drawn(spark, monkeypatch):
    """Counts the scenarios drawn, summed over all tables."""
    count, draw = spark.sparkContext.accumulator(0), scenarios.drawn_results

    def counted(games, teams, numbers, method):
        count.add(len(numbers))
        return draw(games, teams, numbers, method)

    monkeypatch.setattr(scenarios, "drawn_results", counted)
    return count


def test_all_odds_tables_come_from_one_simulation(spark, data_dir, scratch, drawn):
    root, store, params = f"{data_dir}/sf0.001", f"{scratch}/store", ScenarioParams(n_scenarios=60)
    stages.ingest(spark, root, store)
    odds = stages.finishing_odds(spark, root, store, params)
    assert drawn.value == params.n_scenarios * odds.select("competition", "season").distinct().count()
    assert Counter(odds.collect()) == Counter(q.league(spark, root).zone_odds(params).collect())


def test_views_share_one_simulation(spark, data_dir, scratch, drawn, monkeypatch):
    monkeypatch.setattr(stages, "ODDS", ScenarioParams(n_scenarios=60))
    root, store = f"{data_dir}/sf0.001", f"{scratch}/store"
    stages.ingest(spark, root, store)
    stages.publish_views(spark, root, store)
    tables = spark.table("outlook_summary").select("competition", "season").distinct().count()
    assert spark.table("table_neighbours").count() > spark.table("outlook_summary").count() > 0
    assert drawn.value == 60 * tables
