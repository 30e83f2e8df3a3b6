"""How each match changed from one landed snapshot of its file to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.sources.feeds import MATCH_COLUMNS, typed_match_columns

TRACKED = ["status", "utc_date", "goals_home", "goals_away"]
MATCH = ["competition", "match_id"]
# What a state of a match holds, in the order that settles which of several delivered rows counts.
STATE = [c for c in MATCH_COLUMNS if c != "match_id"]


def snapshot_steps(feed: DataFrame) -> DataFrame:
    """Per file and landing time, the file's previous landing time (NULL for the first).

    One row per landed snapshot, so the window runs over a table as small
    as the number of landings.
    """
    landings = feed.select("source_file", "fetched_at").distinct()
    w = Window.partitionBy("source_file").orderBy("fetched_at")
    return landings.withColumn("file_prev_fetched_at", F.lag("fetched_at").over(w))


def match_change_log(feed: DataFrame) -> DataFrame:
    """One row per match whose tracked fields differ between consecutive snapshots of its file.

    A match delivered several times in one snapshot counts with its smallest
    (status, utc_date, goals_home, goals_away) row, NULLs first. Changes are
    found with ``lag`` over each match's own snapshots, a window as small as
    the number of landings of one file, so no self-join of the feed is needed;
    a step only counts when the previous row is the file's previous landing.
    """
    typed = feed.select("source_file", "fetched_at", *typed_match_columns()).where(F.col("match_id").isNotNull())
    state = typed.groupBy("source_file", "fetched_at", *MATCH).agg(F.min(F.struct(*TRACKED)).alias("s"))
    w = Window.partitionBy("source_file", *MATCH).orderBy("fetched_at")
    stepped = state.select(
        "source_file", *MATCH, "fetched_at", "s",
        F.lag("fetched_at").over(w).alias("prev_fetched_at"),
        F.lag("s").over(w).alias("prev"),
    ).join(snapshot_steps(feed), ["source_file", "fetched_at"])
    same = None
    for c in TRACKED:
        eq = F.col(f"prev.{c}").eqNullSafe(F.col(f"s.{c}"))
        same = eq if same is None else same & eq
    consecutive = F.col("prev_fetched_at") == F.col("file_prev_fetched_at")
    changed = stepped.where(consecutive & ~same)
    return changed.select(
        *MATCH,
        F.col("prev_fetched_at").alias("from_fetched_at"),
        F.col("fetched_at").alias("to_fetched_at"),
        F.col("prev.status").alias("old_status"),
        F.col("s.status").alias("new_status"),
        F.col("prev.utc_date").alias("old_utc_date"),
        F.col("s.utc_date").alias("new_utc_date"),
        F.col("prev.goals_home").alias("old_goals_home"),
        F.col("s.goals_home").alias("new_goals_home"),
        F.col("prev.goals_away").alias("old_goals_away"),
        F.col("s.goals_away").alias("new_goals_away"),
    )


def match_state_history(feed: DataFrame) -> DataFrame:
    """Every state each match of a file has had, with the time from and until which it was the last word.

    Landings that follow each other with the same state form one period; a
    landing without the match ends it. A match delivered several times in one
    landing counts with its smallest row, NULLs first, so repeated rows and
    their order change nothing. The windows span one match's landings, or one
    file's.
    """
    file = Window.partitionBy("source_file").orderBy("fetched_at")
    landings = feed.select("source_file", "fetched_at").distinct().select(
        "*", F.row_number().over(file).alias("landing"), F.lead("fetched_at").over(file).alias("next_fetched_at")
    )
    typed = feed.select("source_file", "fetched_at", *typed_match_columns()).where(F.col("match_id").isNotNull())
    states = typed.groupBy("source_file", "fetched_at", "match_id").agg(F.min(F.struct(*STATE)).alias("state"))

    match = Window.partitionBy("source_file", "match_id").orderBy("landing")
    same = F.lag("state").over(match).eqNullSafe(F.col("state")) & (F.lag("landing").over(match) == F.col("landing") - 1)
    steps = states.join(landings, ["source_file", "fetched_at"]).withColumn("starts", F.when(same, 0).otherwise(1))
    periods = steps.withColumn("period", F.sum("starts").over(match)).groupBy("source_file", "match_id", "period").agg(
        F.min("fetched_at").alias("valid_from"),
        F.max_by("next_fetched_at", "fetched_at").alias("valid_to"),
        F.first("state").alias("state"),
    )
    return periods.select("source_file", "match_id", "valid_from", "valid_to", "state.*")


def matches_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The matches of all files as last landed by ``moment``, each once, from ``match_state_history``."""
    at = F.lit(moment).cast("timestamp")
    held = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(held).select("source_file", *MATCH_COLUMNS)
