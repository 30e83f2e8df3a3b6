"""Watches the landing match files and reports each file that stops landing, once per silence.

The stream keeps every landing it has seen as its state, so repeated rows and
restarts add none. Each micro-batch stores its new landings, then reports the
silences not reported before. Time is the newest landing of any file, not the
clock, so a backlog gives the same result as a live run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fixturecast.streaming.match_state import feed_source, write_changes

MAX_GAP = dt.timedelta(days=10)
LANDINGS = "source_file string, fetched_at timestamp"
REPORTS = "source_file string, silent_since timestamp"


def silences(landings: DataFrame, max_gap: dt.timedelta = MAX_GAP) -> DataFrame:
    """One row for each landing that the file's next one follows by more than ``max_gap``.

    A file without a next landing is silent once the newest landing of any
    file is that much later; ``resumed_at`` is then NULL. A window spans the
    landings of one file, one row each.
    """
    now = landings.agg(F.max("fetched_at")).first()[0]
    following = F.lead("fetched_at").over(Window.partitionBy("source_file").orderBy("fetched_at"))
    steps = landings.distinct().withColumn("resumed_at", following)
    until = F.coalesce("resumed_at", F.lit(now).cast("timestamp"))
    return steps.where(F.col("fetched_at") + F.lit(max_gap) < until).select(
        "source_file", F.col("fetched_at").alias("silent_since"), "resumed_at"
    )


def read_landings(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(LANDINGS).parquet(f"{table}/landings/changes").select("source_file", "fetched_at")


def read_reports(spark: SparkSession, table: str) -> DataFrame:
    """Every silence reported so far, each once; one that a late landing filled afterwards stays listed."""
    return spark.read.schema(REPORTS).parquet(f"{table}/reports/changes").select("source_file", "silent_since")


def run_silence_stream(
    spark: SparkSession,
    feed_dir: str,
    table: str,
    checkpoint: str,
    max_gap: dt.timedelta = MAX_GAP,
    available_now: bool = True,
    file_glob: str = "match_feed*.parquet",
) -> StreamingQuery:
    """Starts the watch over the feed files in ``feed_dir``; see ``match_state.run_state_stream`` for the folders.

    A micro-batch that is replayed after a stop finds what its first attempt
    stored, so no silence is reported twice.
    """
    feed_dir, file_glob = feed_source(spark, feed_dir, file_glob)
    stream = spark.readStream.schema(LANDINGS).option("pathGlobFilter", file_glob).parquet(feed_dir)
    add_landings, add_reports = write_changes(f"{table}/landings"), write_changes(f"{table}/reports")
    add_reports(spark.createDataFrame([], REPORTS), -1)  # so that the first batch has a table to look in

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        add_landings(batch, batch_id)
        found = silences(read_landings(session, table), max_gap).select("source_file", "silent_since")
        add_reports(found.join(read_reports(session, table), ["source_file", "silent_since"], "left_anti"), batch_id)

    writer = stream.dropDuplicates(["source_file", "fetched_at"]).writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
