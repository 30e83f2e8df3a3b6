"""Current-season standings kept up to date while match snapshots stream in.

Standings are computed from the per-match state (see ``match_state``), never
from raw feed rows, so a repeated delivery or an older snapshot cannot count
twice and a later score correction replaces the earlier result. After each
micro-batch its changes are folded into a stored state, and only the
competitions it touched are recomputed and replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fixturecast.operators import sides, standings
from fixturecast.operators.seasons import with_calendar
from fixturecast.sources import feeds
from fixturecast.sources.store import read_stored, replace_table
from fixturecast.streaming.match_state import merge_state, run_state_stream

STANDINGS_COLUMNS = [
    "competition", "season", "team_id", "fixtures", "played", "points", "wins", "draws", "losses",
    "goals_for", "goals_against", "goal_diff", "ppg",
]


def standings_from_state(state: DataFrame, competitions: DataFrame) -> DataFrame:
    """The standings rules applied to per-match states of each competition's current season."""
    matches = with_calendar(state.select(*feeds.MATCH_COLUMNS), competitions)
    return standings.standings(sides.team_results(matches, "current")).select(*STANDINGS_COLUMNS)


def refresh_standings(spark: SparkSession, competitions: DataFrame, store: str):
    """foreachBatch hook: recompute and replace the standings of the competitions a batch touched."""
    def hook(batch: DataFrame, batch_id: int) -> None:
        touched = merge_state(spark, store, "live_state", batch)
        state = read_stored(spark, store, "live_state").join(touched, "competition", "left_semi")
        rows = standings_from_state(state, competitions)
        replace_table(rows, store, "live_standings", partition_by=[], parts=touched)

    return hook


def run_live_standings(
    spark: SparkSession,
    feed_dir: str,
    competitions: DataFrame,
    changes_table: str,
    store: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Starts the match-state stream with the standings refresh after every micro-batch."""
    hook = refresh_standings(spark, competitions, store)
    return run_state_stream(spark, feed_dir, changes_table, checkpoint, on_batch=hook, available_now=available_now)


def read_standings(spark: SparkSession, store: str) -> DataFrame:
    """Each competition's standings as of the last micro-batch that touched it."""
    return read_stored(spark, store, "live_standings", STANDINGS_COLUMNS)
