"""Stored tables, the incremental upsert and the streams, on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fixturecast.sources import feeds
from fixturecast.sources.store import read_stored, replace_table
from fixturecast.streaming import live_standings as live
from fixturecast.streaming import match_state as ms

FEED_SCHEMA = (
    "source_file string, fetched_at timestamp, competition string, season long, id string, matchday string, "
    "utcDate string, status string, homeTeam struct<id:string>, awayTeam struct<id:string>, "
    "score struct<winner:string, fullTime:struct<home:string, away:string>, halfTime:struct<home:string, away:string>>, "
    "`group` string, lastUpdated string, referees array<struct<id:string, name:string, type:string>>"
)


def _row(t, mid, status, gh, ga, day="2026-06-20T18:00:00Z"):
    score = None if gh is None else (None, (gh, ga), None)
    return ("matches_X_2026.json", t, "X", 2026, mid, "1", day, status, ("1",), ("2",), score, None, "2026", [])


def _feed(spark):
    t1, t2, t3 = (dt.datetime(2026, 6, d, 6) for d in (21, 28, 30))
    rows = [
        _row(t1, " 10", "SCHEDULED", None, None), _row(t1, "11", "SCHEDULED", None, None),
        _row(t2, "10", "FINISHED", "1", "0"), _row(t2, "10", "FINISHED", "1", "0"),  # exact repeat
        _row(t2, "11", "FINISHED", "2", "2"), _row(t2, None, "FINISHED", "5", "0"),  # no id: left out
        _row(t3, "10", "FINISHED", "1", "1"),  # late score correction; match 11 absent
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def _expected():
    return {(10, "FINISHED", 1, 1), (11, "FINISHED", 2, 2)}


def _got(df):
    return {(r.match_id, r.status, r.goals_home, r.goals_away) for r in df.collect()}


def test_upsert_resumes_and_is_idempotent(spark, scratch):
    feed = _feed(spark)
    table = f"{scratch}/state"
    early = feed.where(F.col("fetched_at") < dt.datetime(2026, 6, 29))
    first = ms.upsert_snapshots(spark, early, table)
    assert _got(first) == {(10, "FINISHED", 1, 0), (11, "FINISHED", 2, 2)}
    # Resume with the whole feed: only the last landing is merged now.
    state = ms.upsert_snapshots(spark, feed, table)
    assert _got(state) == _expected()
    assert read_stored(spark, table, "match_state_landings").count() == 3
    # Nothing pending: the same table again.
    assert _got(ms.upsert_snapshots(spark, feed, table)) == _expected()


def test_upsert_merges_a_snapshot_that_lands_after_newer_ones(spark, scratch):
    feed = _feed(spark)
    table = f"{scratch}/state"
    newest = feed.where(F.col("fetched_at") > dt.datetime(2026, 6, 29))
    assert _got(ms.upsert_snapshots(spark, newest, table)) == {(10, "FINISHED", 1, 1)}
    assert _got(ms.upsert_snapshots(spark, feed, table)) == _expected()


def test_stream_reads_a_feed_folder(spark, scratch):
    _feed(spark).repartition(3).write.parquet(f"{scratch}/in/match_feed.parquet")
    ms.run_state_stream(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt").awaitTermination()
    assert _got(ms.read_state(spark, f"{scratch}/table")) == _expected()


def test_reports_see_files_added_during_a_session(spark, data_dir, scratch):
    from fixturecast.plans import queries as q

    for name in ("match_feed", "team_feed", "team_overrides", "competitions"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    teams = q.standings(spark, scratch).count()
    feed = spark.read.parquet(f"{data_dir}/sf0.001/match_feed.parquet")
    # A made-up copy of the feed as that of another competition.
    more = feed.withColumn("competition", F.concat(F.lit("N"), "competition")).withColumn("source_file", F.concat(F.lit("N"), "source_file"))
    codes = spark.read.parquet(f"{data_dir}/sf0.001/competitions.parquet").withColumn("code", F.concat(F.lit("N"), "code"))
    more.write.mode("append").parquet(f"{scratch}/match_feed.parquet")
    codes.write.mode("append").parquet(f"{scratch}/competitions.parquet")
    assert q.standings(spark, scratch).count() == 2 * teams


def test_all_fourteen_views_on_a_fresh_store(spark, data_dir, scratch):
    from fixturecast.plans import stages

    stages.ingest(spark, f"{data_dir}/sf0.001", f"{scratch}/store")
    views = stages.publish_views(spark, f"{data_dir}/sf0.001", f"{scratch}/store")
    assert len(set(views)) == 14 and all(spark.catalog.tableExists(view) for view in views)


def test_stream_equals_upsert_and_survives_restart(spark, scratch):
    landing = f"{scratch}/landing"
    feed = _feed(spark)
    # Land the newest snapshot first: arrival order must not matter.
    feed.where(F.col("fetched_at") > dt.datetime(2026, 6, 29)).coalesce(1).write.parquet(f"{landing}/a")
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    files = [f for f in os.listdir(f"{landing}/a") if f.endswith(".parquet")]
    os.makedirs(f"{landing}/in")
    os.link(f"{landing}/a/{files[0]}", f"{landing}/in/match_feed_1.parquet")
    ms.run_state_stream(spark, f"{landing}/in", table, ckpt).awaitTermination()
    feed.where(F.col("fetched_at") < dt.datetime(2026, 6, 29)).coalesce(1).write.parquet(f"{landing}/b")
    files = [f for f in os.listdir(f"{landing}/b") if f.endswith(".parquet")]
    os.link(f"{landing}/b/{files[0]}", f"{landing}/in/match_feed_2.parquet")
    # A restart from the checkpoint reads only the new file.
    ms.run_state_stream(spark, f"{landing}/in", table, ckpt).awaitTermination()
    assert _got(ms.read_state(spark, table)) == _expected()
    # A run with nothing new changes nothing.
    ms.run_state_stream(spark, f"{landing}/in", table, ckpt).awaitTermination()
    state = ms.read_state(spark, table)
    assert _got(state) == _expected() and state.count() == 2


def test_live_standings_follow_corrections(spark, scratch):
    landing = f"{scratch}/in"
    _feed(spark).coalesce(1).write.parquet(f"{scratch}/all")
    files = [f for f in os.listdir(f"{scratch}/all") if f.endswith(".parquet")]
    os.makedirs(landing)
    os.link(f"{scratch}/all/{files[0]}", f"{landing}/match_feed.parquet")
    comps = spark.createDataFrame([("X", 2026, 38)], "code string, current_season long, rounds long")
    live.run_live_standings(spark, landing, comps, f"{scratch}/state", f"{scratch}/st", f"{scratch}/ck").awaitTermination()
    got = {r.team_id: (r.played, r.points, r.draws) for r in live.read_standings(spark, f"{scratch}/st").collect()}
    assert got == {1: (2, 2, 2), 2: (2, 2, 2)}


def test_replace_table_keeps_previous_on_empty_input(spark, scratch):
    df = spark.createDataFrame([(2026, 1)], "season long, x long")
    assert replace_table(df, scratch, "t")
    assert not replace_table(df.limit(0), scratch, "t", skip_empty=True)
    assert read_stored(spark, scratch, "t", ["season", "x"]).count() == 1
    # A new column layout replaces the table whole.
    replace_table(spark.createDataFrame([(2026, "a", 2)], "season long, y string, x long"), scratch, "t")
    assert sorted(read_stored(spark, scratch, "t").columns) == ["season", "x", "y"]


def test_a_task_writes_its_seasons_side_by_side(spark, scratch, monkeypatch):
    setting, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    before = spark.conf.get(setting)

    def noted(writer, path, *args, **kwargs):
        if "/rows/" in path:
            seen.append(int(spark.conf.get(setting)))
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    rows = spark.range(100).selectExpr("id", "id % 20 as season")  # more seasons than files kept open
    replace_table(rows, scratch, "results")
    assert seen[0] > 1 and spark.conf.get(setting) == before
    assert sorted(read_stored(spark, scratch, "results").collect()) == sorted(rows.collect())


def test_upsert_and_stream_equal_one_fold_over_odd_feed(spark, data_dir, scratch):
    from fixturecast.sources import feeds

    root = f"{data_dir}/odd"
    feed = feeds.read_table(spark, root, "match_feed")
    direct = ms.fold_state(ms._as_state_rows(ms.typed_feed_rows(feed)))
    upserted = ms.upsert_snapshots(spark, feed, f"{scratch}/state")
    ms.run_state_stream(spark, root, f"{scratch}/stream", f"{scratch}/ckpt").awaitTermination()
    streamed = ms.read_state(spark, f"{scratch}/stream")
    for df in (upserted, streamed):
        assert df.exceptAll(direct).count() == 0 and direct.exceptAll(df).count() == 0


def test_merging_many_competitions_writes_few_files(spark, scratch):
    columns = {c: "null" for c in ms.STATE_COLUMNS} | {"competition": "concat('C', id % 200)", "match_id": "id"}
    types = {"status": "string", "utc_date": "timestamp", "match_date": "date", "last_fetched_at": "timestamp", "competition": "string"}
    rows = spark.range(2000).selectExpr(*[f"cast({value} as {types.get(c, 'bigint')}) {c}" for c, value in columns.items()])
    ms.merge_state(spark, scratch, "state", rows)
    assert read_stored(spark, scratch, "state").count() == 2000
    assert len(list(Path(scratch, "state", "rows").rglob("*.parquet"))) <= 8


def test_quality_report_tells_rows_apart_without_shuffling_them(spark):
    t = dt.datetime(2026, 6, 21, 6)
    row = _row(t, "10", "FINISHED", "1", "0")
    no_team, no_team_id = (*row[:8], None, *row[9:]), (*row[:8], (None,), *row[9:])  # alike, but not equal
    no_referees = (*row[:-1], None)
    report = feeds.feed_quality_report(spark.createDataFrame([row, row, row, no_team, no_team_id, no_team_id, no_referees], FEED_SCHEMA))
    (found,) = report.collect()
    assert (found.rows, found.repeated_rows, found.missing_team, found.bad_rows) == (7, 3, 3, 0)
    plan = report._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("referees" in line for line in shuffles)
