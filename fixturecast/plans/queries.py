"""Every report as a function of a session and the folder holding the input tables.

Each function reads the tables it needs from ``root`` (``match_feed``,
``team_feed``, ``team_overrides``, ``competitions`` and, where named,
``zone_rules`` and ``what_if_picks``), builds one ``League`` lineage and
returns the report as a lazy DataFrame. Stage jobs and streams, which store
tables as they run, live in ``fixturecast.plans.stages`` and
``fixturecast.streaming``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturecast.config import ScenarioParams
from fixturecast.operators import backtest, changes, scenarios, scorelines
from fixturecast.plans import stages
from fixturecast.session import store_root
from fixturecast.streaming import live_standings as live
from fixturecast.streaming import match_state, silent_files
from fixturecast.plans.league import League
from fixturecast.sources import feeds
from fixturecast.sources.store import exists, read_stored, replace_table

# The day fixtures are judged schedulable from: the day of the last landing.
AS_OF = dt.date(2026, 7, 5)
# Snapshot time the audit rebuild of the standings looks back to by default.
DEFAULT_CUTOFF = dt.datetime(2026, 6, 28, 6, 0, 0, tzinfo=dt.timezone.utc)
# Forecasts made by this landing are scored against the results since.
BACKTEST_CUTOFF = dt.datetime(2026, 6, 21, 6, 0, 0, tzinfo=dt.timezone.utc)
# Simulated seasons of the finishing odds, and of each what-if scenario.
ODDS_SCENARIOS = ScenarioParams(n_scenarios=10_000, seed=42)
WHAT_IF_SCENARIOS = ScenarioParams(n_scenarios=2_000, seed=42)
# Scenarios of the sampled-outcomes and per-scenario detail reports.
SAMPLE_SCENARIOS = ScenarioParams(n_scenarios=200, seed=42)


# Lineages already built, per session and input folder. A League holds only
# lazy plans (nothing is cached unless asked), so reports over the same
# inputs share one plan-building pass on the driver. A lineage lists the
# folder's files when it is built, so it is built anew once they change.
_BUILT: dict = {}


def _files_state(spark: SparkSession, root: str) -> tuple:
    """Changes when files are added to, removed from or replaced in ``root``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(path)
    tables = sorted((x.getPath().getName(), x.getModificationTime()) for x in fs.listStatus(path))
    return summary.getFileCount(), summary.getLength(), tuple(tables)


def league(spark: SparkSession, root: str, **kwargs) -> League:
    """The lineage over the tables in ``root``, judged as of ``AS_OF`` unless given."""
    kwargs.setdefault("as_of", AS_OF)
    if set(kwargs) != {"as_of"}:
        return League.from_tables(spark, root, **kwargs)
    key, files = (id(spark), root, kwargs["as_of"]), _files_state(spark, root)
    hit = _BUILT.get(key)
    if hit is None or hit[0] is not spark or hit[1] != files:
        hit = _BUILT[key] = (spark, files, League.from_tables(spark, root, **kwargs))
    return hit[2]


def _stored(spark: SparkSession, root: str, name: str, rows: DataFrame, skip_empty: bool = False) -> DataFrame:
    """Writes a report as the new version of a stored table and returns the table."""
    store = store_root(spark, None, root)
    written = replace_table(rows, store, name, skip_empty=skip_empty, partition_by=[])
    return read_stored(spark, store, name, rows.columns) if written or exists(spark, store, name) else rows


# -- raw feeds ----------------------------------------------------------------


def ingest_matches(spark: SparkSession, root: str) -> DataFrame:
    """Types the landed matches and stores them as the raw matches table; an empty feed keeps the last one."""
    return _stored(spark, root, "matches", feeds.typed_matches(feeds.read_table(spark, root, "match_feed")), skip_empty=True)


def ingest_teams(spark: SparkSession, root: str) -> DataFrame:
    """Types the landed teams and stores them as the raw teams table; an empty feed keeps the last one."""
    return _stored(spark, root, "teams", feeds.typed_teams(feeds.read_table(spark, root, "team_feed")), skip_empty=True)


def quarantine_match_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stores the landed match rows that cannot be typed in a table of their own."""
    return _stored(spark, root, "quarantined_matches", feeds.quarantine_rows(feeds.read_table(spark, root, "match_feed")))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_quality_report(feeds.read_table(spark, root, "match_feed"))


def match_change_log(spark: SparkSession, root: str) -> DataFrame:
    return changes.match_change_log(feeds.read_table(spark, root, "match_feed"))


def match_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Stores every state of each match with its period; ``changes.matches_at`` looks up any past moment in it."""
    return _stored(spark, root, "match_state_history", changes.match_state_history(feeds.read_table(spark, root, "match_feed")))


def standings_at_snapshot(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    feed = feeds.read_table(spark, root, "match_feed")
    matches = feeds.snapshots_until(feed, cutoff).select(*feeds.typed_match_columns())
    return league(spark, root, matches=matches).standings


# -- curated ------------------------------------------------------------------


def current_matches(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).current_matches


def history_matches(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).history_matches


def team_results(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).team_results


def canonical_teams(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).canonical_teams


def standings(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).standings


def venue_standings(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).venue_standings


def half_standings(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).half_standings


def results_cube(spark: SparkSession, root: str) -> DataFrame:
    """Team results by any mix of season, venue and half, with all totals."""
    return league(spark, root).results_cube


def group_standings(spark: SparkSession, root: str) -> DataFrame:
    """Current-season tables per group (one per competition without groups), with positions."""
    return league(spark, root).group_standings


def final_tables(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).final_tables


def team_directory(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).team_directory


# -- transform ----------------------------------------------------------------


def enrich_matches(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).enriched


def running_metrics(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).running


def venue_rates(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).venue_rates


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).head_to_head


def matchup_scores(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).matchup_scores


def form_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).form_snapshot


def remaining_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).remaining_fixtures


def forecast_rates(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).forecast_rates


def expected_points(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).expected_points


def remaining_expectation(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).remaining_expectation


def season_projection(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).season_projection


def league_projection(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).league_projection


# -- form and match reports ---------------------------------------------------


def team_form(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).team_form


def team_strength(spark: SparkSession, root: str) -> DataFrame:
    """Points per game of every team and season, adjusted for its opponents and venues."""
    return league(spark, root).team_strength()


def team_trend(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).team_trend


def league_average(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).league_average


def over_under(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).over_under


def team_timeline(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).team_timeline


def played_progress(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).played_progress


def reconciled_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).reconciled_outcomes


def paired_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).paired_fixtures


def next_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).next_fixtures


def points_curve(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).points_curve


def round_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each team's league position after every round, and its move since the round before."""
    return league(spark, root).round_positions


def prematch_positions(spark: SparkSession, root: str) -> DataFrame:
    """Both teams' league position and points on the morning of every dated match."""
    return league(spark, root).prematch_positions


def injury_adjusted_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast rates of remaining fixtures, adjusted for how much of both squads can play."""
    return league(spark, root).adjusted_forecast(feeds.read_table(spark, root, "squad_availability"))


def schedule_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """How many matches each team has left, and how hard they are."""
    return league(spark, root).schedule_difficulty


def clinched_zones(spark: SparkSession, root: str) -> DataFrame:
    """Finishing zones that each team has secured or can no longer reach."""
    return league(spark, root).clinched_zones


# -- forecasts against results ------------------------------------------------


def _earlier_league(spark: SparkSession, root: str, cutoff: dt.datetime) -> tuple[League, DataFrame]:
    """The lineage as it stood at ``cutoff``, and today's matches."""
    feed = feeds.read_table(spark, root, "match_feed")
    earlier = feeds.snapshots_until(feed, cutoff).select(*feeds.typed_match_columns())
    return league(spark, root, matches=earlier), feeds.typed_matches(feed)


def forecast_backtest(spark: SparkSession, root: str, cutoff: dt.datetime = BACKTEST_CUTOFF) -> DataFrame:
    """How often each kind of forecast made by ``cutoff`` came true, with Brier score and log loss."""
    earlier, matches = _earlier_league(spark, root, cutoff)
    return backtest.forecast_backtest(earlier.outcome_probabilities, matches)


def parameter_sweep(spark: SparkSession, root: str, cutoff: dt.datetime = BACKTEST_CUTOFF) -> DataFrame:
    """The error of the points forecast made by ``cutoff`` for every combination of its parameters."""
    earlier, matches = _earlier_league(spark, root, cutoff)
    return backtest.parameter_sweep(earlier.forecast_evidence, earlier.outcome_probabilities, matches)


# -- scenarios ----------------------------------------------------------------


def outcome_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).outcome_probabilities


def sampled_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).sampled_outcomes(SAMPLE_SCENARIOS)


def simulated_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).positions(SAMPLE_SCENARIOS)


def zone_odds(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "zone_odds", league(spark, root).zone_odds(ODDS_SCENARIOS))


def position_distribution(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "position_distribution", league(spark, root).position_distribution(ODDS_SCENARIOS))


def peak_position(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).peak_position(ODDS_SCENARIOS)


def zone_odds_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Finishing odds ranked within each group of a competition played in groups."""
    return league(spark, root).zone_odds_by_group(ODDS_SCENARIOS)


def scoreline_odds(spark: SparkSession, root: str) -> DataFrame:
    """Finishing odds from simulated scores; stores them and the expected goals of each remaining match."""
    lg = league(spark, root)
    fixtures = _stored(spark, root, "expected_goals", lg.expected_goals)
    positions = scorelines.simulate_score_places(fixtures, scenarios.base_table(lg.standings), ODDS_SCENARIOS)
    return _stored(spark, root, "scoreline_odds", scorelines.scoreline_odds(positions, ODDS_SCENARIOS.n_scenarios))


def final_points_odds(spark: SparkSession, root: str) -> DataFrame:
    """The exact chance of every final points total that a team can still reach."""
    return league(spark, root).final_points_odds


def zone_rule_odds(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).zone_rule_odds(ODDS_SCENARIOS)


def points_needed(spark: SparkSession, root: str) -> DataFrame:
    """How many final points each finishing zone will probably take."""
    return league(spark, root).points_needed(ODDS_SCENARIOS)


def outlook_summary(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).outlook_summary(ODDS_SCENARIOS)


def table_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).table_neighbours(ODDS_SCENARIOS)


def what_if_table(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).what_if_table()


def what_if_odds(spark: SparkSession, root: str) -> DataFrame:
    return league(spark, root).what_if_odds(WHAT_IF_SCENARIOS)



# -- stage jobs ---------------------------------------------------------------
# Each writes its tables to the store (a folder in the session's checkpoint
# directory) and returns its headline table read back from there.


def curated_layer(spark: SparkSession, root: str) -> DataFrame:
    stages.ingest(spark, root)
    return stages.curated(spark, root)


def transform_layer(spark: SparkSession, root: str) -> DataFrame:
    stages.ingest(spark, root)
    return stages.transform(spark, root)


def finishing_odds(spark: SparkSession, root: str) -> DataFrame:
    stages.ingest(spark, root)
    return stages.finishing_odds(spark, root, params=ODDS_SCENARIOS)


def league_refresh(spark: SparkSession, root: str) -> DataFrame:
    return stages.league_refresh(spark, root)


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the views over the stored tables; returns each view's name and row count."""
    stages.ingest(spark, root)
    names = stages.publish_views(spark, root)
    counts = [spark.table(v).groupBy().count().select(F.lit(v).alias("view_name"), F.col("count").alias("rows")) for v in names]
    return reduce(DataFrame.unionByName, counts)


# -- incremental and streaming ------------------------------------------------


def upsert_match_state(spark: SparkSession, root: str) -> DataFrame:
    """Merges every landed snapshot not yet merged into the stored match state."""
    return match_state.upsert_snapshots(spark, feeds.read_table(spark, root, "match_feed"), store_root(spark, inputs=root))


def stream_match_state(spark: SparkSession, root: str) -> DataFrame:
    """Streams the feed into the per-match state until the landed files are consumed."""
    base = f"{store_root(spark, inputs=root)}/match_state_changes"
    query = match_state.run_state_stream(spark, root, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return match_state.read_state(spark, f"{base}/table")


def silent_files_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streams the feed, reports each file that stops landing once, and returns the silences."""
    base = f"{store_root(spark, inputs=root)}/silent_files"
    silent_files.run_silence_stream(spark, root, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return silent_files.silences(silent_files.read_landings(spark, f"{base}/table"))


def live_standings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streams the feed and keeps the stored current-season standings up to date."""
    base = f"{store_root(spark, inputs=root)}/live_standings_stream"
    competitions = feeds.read_table(spark, root, "competitions")
    query = live.run_live_standings(
        spark, root, competitions, f"{base}/changes", f"{base}/tables", f"{base}/checkpoint"
    )
    query.awaitTermination()
    return live.read_standings(spark, f"{base}/tables")
