"""The newest known state of every match, kept up to date as snapshots arrive.

Two ways to keep the same table:

* ``upsert_snapshots`` merges all landings not yet merged in one batch: the
  competitions they touch are folded and replaced in the stored table, and
  the merged landings are then listed beside it. A stopped run merges them
  again, which changes nothing, and a snapshot that arrives after newer ones
  is merged like any other.
* ``run_state_stream`` reads the feed as a stream and keeps per-match state
  in Structured Streaming's state store; each micro-batch writes the rows
  it changed, under its batch id, so a replayed batch rewrites the same
  rows. ``read_state`` folds those rows into one row per match.

In both, a row replaces the held state only if it was landed later
(ties broken by the greatest field values), so older snapshots arriving
late and exact repeats change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fixturecast.sources import feeds
from fixturecast.sources.store import exists, filesystem, read_stored, replace_table

STATE_KEY = ["competition", "match_id"]
STATE_FIELDS = [
    "season", "matchday", "utc_date", "match_date", "status",
    "home_team_id", "away_team_id", "goals_home", "goals_away",
]
STATE_COLUMNS = [*STATE_KEY, *STATE_FIELDS, "last_fetched_at"]


def typed_feed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows typed as in the raw matches table, with their landing time; NULL ids left out."""
    return feed.select("fetched_at", *feeds.typed_match_columns()).where(F.col("match_id").isNotNull())


def fold_state(rows: DataFrame) -> DataFrame:
    """One row per match: the row landed last (greatest fields among equals).

    ``rows`` has the state columns with the landing time as
    ``last_fetched_at``. ``max`` over a struct led by the landing time is a
    partial aggregate, so each task reduces its rows before the shuffle.
    """
    newest = rows.groupBy(*STATE_KEY).agg(F.max(F.struct("last_fetched_at", *STATE_FIELDS)).alias("s"))
    return newest.select(*STATE_KEY, *[F.col(f"s.{c}").alias(c) for c in STATE_FIELDS], F.col("s.last_fetched_at"))


def _as_state_rows(typed: DataFrame) -> DataFrame:
    return typed.select(*STATE_KEY, *STATE_FIELDS, F.col("fetched_at").alias("last_fetched_at"))


# -- batch upsert ---------------------------------------------------------------


def merge_state(spark: SparkSession, store: str, name: str, rows: DataFrame) -> DataFrame:
    """Folds state rows into the stored table ``name``; returns the competitions touched.

    Only their rows are written again. They are not kept in a folder for each competition: every task
    would write a small file into each of them.
    """
    touched = rows.select("competition").distinct()
    if exists(spark, store, name):
        rows = read_stored(spark, store, name, STATE_COLUMNS).join(touched, "competition", "left_semi").unionByName(rows)
    replace_table(fold_state(rows), store, name, partition_by=[], parts=touched)
    return touched


def upsert_snapshots(spark: SparkSession, feed: DataFrame, store: str, name: str = "match_state") -> DataFrame:
    """Merges every landing not yet merged into the stored state; returns the current state.

    A landing is a distinct ``fetched_at``. Rows count by their landing time, so all
    pending landings are merged at once, with the same result as one after the other.
    """
    merged = f"{name}_landings"
    landings = feed.select("fetched_at").where("fetched_at is not null").distinct()
    if exists(spark, store, merged):
        landings = landings.join(read_stored(spark, store, merged), "fetched_at", "left_anti")
    replace_table(landings, store, f"{merged}_new")  # stored first: later arrivals wait for the next run
    pending = read_stored(spark, store, f"{merged}_new")
    if not pending.isEmpty() or not exists(spark, store, name):
        batch = typed_feed_rows(feed).join(pending, "fetched_at", "left_semi")
        merge_state(spark, store, name, _as_state_rows(batch))
        done = read_stored(spark, store, merged).unionByName(pending) if exists(spark, store, merged) else pending
        replace_table(done, store, merged)
    return read_stored(spark, store, name, STATE_COLUMNS)


# -- streaming -------------------------------------------------------------------


def state_changes(stream: DataFrame) -> DataFrame:
    """Per match, the newest row seen so far, as a streaming aggregate (update mode emits changed matches)."""
    return fold_state(_as_state_rows(typed_feed_rows(stream)))


def write_changes(table: str):
    """foreachBatch sink: each micro-batch's changed matches in a fresh folder of its own.

    A replayed batch writes its rows again beside the first attempt; the
    fold in ``read_state`` keeps one newest row per match, so repeats (and
    the rows of an attempt that died half way, all valid states) change
    nothing, and nothing is ever deleted. Returns the folder written.
    """
    def sink(batch: DataFrame, batch_id: int) -> str:
        folder = f"{table.rstrip('/')}/changes/batch={batch_id}/attempt={uuid.uuid4().hex[:8]}"
        batch.write.mode("errorifexists").parquet(folder)
        return folder

    return sink


def feed_source(spark: SparkSession, feed_dir: str, file_glob: str) -> tuple[str, str]:
    """The folder whose files the stream reads, and the pattern of their names."""
    fs, root = filesystem(spark, feed_dir)
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, file_glob.removesuffix(".parquet"))
    folders = [x.getPath().toString() for x in fs.globStatus(pattern) or [] if x.isDirectory()]
    if len(folders) > 1:
        raise ValueError(f"more than one feed folder: {sorted(folders)}")
    return (folders[0], "*.parquet") if folders else (feed_dir, file_glob)


def run_state_stream(
    spark: SparkSession,
    feed_dir: str,
    table: str,
    checkpoint: str,
    on_batch=None,
    available_now: bool = True,
    file_glob: str = "match_feed*.parquet",
) -> StreamingQuery:
    """Starts the stream from the feed files in ``feed_dir`` into ``table``.

    Files in ``feed_dir`` whose names match ``file_glob`` are the feed, or the
    files of a folder there with such a name; new ones are picked up as they
    land.
    ``checkpoint`` holds offsets and aggregation state, so a restart neither
    loses nor repeats rows. ``on_batch(batch, batch_id)`` runs after each
    micro-batch's changes are written (live standings use it).
    """
    feed_dir, file_glob = feed_source(spark, feed_dir, file_glob)
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(feed_dir).schema
    stream = spark.readStream.schema(schema).option("pathGlobFilter", file_glob).parquet(feed_dir)
    write = write_changes(table)

    def sink(batch: DataFrame, batch_id: int) -> None:
        folder = write(batch, batch_id)
        if on_batch is not None:
            # The stored rows, so that the streaming aggregate runs once.
            on_batch(batch.sparkSession.read.schema(batch.schema).parquet(folder), batch_id)

    writer = (
        state_changes(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_state(spark: SparkSession, table: str) -> DataFrame:
    """The current table: every written change folded to the newest row per match."""
    return fold_state(spark.read.parquet(f"{table.rstrip('/')}/changes").select(*STATE_COLUMNS))
