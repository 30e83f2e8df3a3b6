"""The watch for files that stop landing, over made-up landings."""

from __future__ import annotations

import datetime as dt

from fixturecast.plans import queries as q
from fixturecast.sources import feeds
from fixturecast.streaming import silent_files as sf


def _day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1, 6) + dt.timedelta(days=n)


def test_each_silence_is_reported_once(spark, scratch):
    feed, table, checkpoint = (f"{scratch}/{name}" for name in ("feed", "table", "checkpoint"))

    def land(*rows: tuple[str, int]) -> tuple[set, list]:
        landed = spark.createDataFrame([(file, _day(n)) for file, n in rows], sf.LANDINGS)
        landed.coalesce(1).write.mode("append").parquet(f"{feed}/match_feed.parquet")
        sf.run_silence_stream(spark, feed, table, checkpoint).awaitTermination()
        now = {(r.source_file, r.silent_since, r.resumed_at) for r in sf.silences(sf.read_landings(spark, table)).collect()}
        return now, sorted(map(tuple, sf.read_reports(spark, table).collect()))

    # b lands exactly ten days after its first landing, which is no silence.
    now, reports = land(("a", 0), ("a", 0), ("b", 0), ("b", 10))
    assert now == set() and reports == []
    now, reports = land(("b", 11))
    assert now == {("a", _day(0), None)} and reports == [("a", _day(0))]
    # a comes back, and repeated rows change nothing.
    now, reports = land(("a", 12), ("b", 11), ("a", 0))
    assert now == {("a", _day(0), _day(12))} and reports == [("a", _day(0))]
    # A late landing fills the gap; the report was made all the same.
    now, reports = land(("a", 5))
    assert now == set() and reports == [("a", _day(0))]


def test_silences_of_a_feed(spark, data_dir):
    root = f"{data_dir}/odd"
    files = {}
    for r in feeds.read_table(spark, root, "match_feed").select("source_file", "fetched_at").distinct().collect():
        files.setdefault(r.source_file, []).append(r.fetched_at)
    newest, expected = max(max(times) for times in files.values()), set()
    for file, times in files.items():
        times.sort()
        for at, following in zip(times, [*times[1:], None]):
            if (following or newest) - at > sf.MAX_GAP:
                expected.add((file, at, following))
    found = [tuple(r) for r in q.silent_files_stream(spark, root).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
