"""Stage jobs: landed feeds to stored raw, curated, transform and odds tables, and views.

Each stage reads what the stage before it stored, writes its own tables
whole (see ``sources.store``) and returns its headline table read back
from the store. ``league_refresh`` runs them all in dependency order; any
stage can also run alone over a store that holds its inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturecast.config import ForecastParams, ScenarioParams
from fixturecast.operators import scenarios
from fixturecast.operators.forecast import EXPECTED_COLUMNS, expected_points
from fixturecast.operators.seasons import with_calendar
from fixturecast.plans.league import League
from fixturecast.session import store_root
from fixturecast.sources import feeds, landed
from fixturecast.sources.store import exists, newest_run, read_log, read_stored, replace_table, store_step

AS_OF = dt.date(2026, 7, 5)
RAW = ("matches", "teams")
ODDS = ScenarioParams(n_scenarios=10_000, seed=42)

# Transform steps in dependency order: stored table name -> League attribute.
TRANSFORM_STEPS = {
    "enrich_matches": "enriched",
    "running_metrics": "running",
    "venue_rates": "venue_rates",
    "head_to_head": "head_to_head",
    "form_snapshot": "form_snapshot",
    "matchup_scores": "matchup_scores",
    "forecast_rates": "forecast_rates",
    "expected_points": "expected_points",
    "season_projection": "season_projection",
}

CURATED_TABLES = (
    "current_matches", "history_matches", "current_results", "history_results", "canonical_teams", "standings", "venue_standings",
)
ODDS_TABLES = ("position_distribution", "peak_position", "zone_odds")
# Tables worked out from the raw ones.
DEPENDENT = (*CURATED_TABLES, *TRANSFORM_STEPS, *ODDS_TABLES)

# Reports published as views, each under its own name.
VIEWS = (
    "team_directory", "team_form", "team_trend", "team_timeline", "played_progress", "over_under", "league_average",
    "league_projection", "points_curve", "next_fixtures", "paired_fixtures", "reconciled_outcomes",
)
ODDS_VIEWS = ("outlook_summary", "table_neighbours")


def _inputs(spark: SparkSession, root: str) -> dict:
    return {
        "overrides": feeds.read_table(spark, root, "team_overrides"),
        "competitions": feeds.read_table(spark, root, "competitions"),
    }


def raw_run(spark: SparkSession, store: str) -> int | None:
    """The last write of the raw tables; whatever was made from an earlier one may be out of date."""
    return max((run for t in RAW if (run := newest_run(spark, store, t)) is not None), default=None)


def is_current(spark: SparkSession, store: str, name: str) -> bool:
    """Whether the stored table was made from the raw tables as they are now."""
    log = read_log(spark, store, name)
    return log is not None and log.agg(F.max("made_from")).first()[0] == raw_run(spark, store)


def stored_league(spark: SparkSession, root: str, store: str, persist: bool = True, only: DataFrame | None = None, **kwargs) -> League:
    """A lineage over the stored raw tables plus the hand-kept tables in ``root``.

    ``only`` (rows of competition) limits it to some competitions.
    """
    kwargs.setdefault("as_of", AS_OF)
    extra = _inputs(spark, root)
    matches = read_stored(spark, store, "matches", feeds.MATCH_COLUMNS)
    team_rows = read_stored(spark, store, "teams", feeds.TEAM_COLUMNS)
    if only is not None:
        matches, team_rows = (df.join(only, "competition", "left_semi") for df in (matches, team_rows))
    return League(
        match_feed=None, team_feed=None, matches=matches, team_rows=team_rows,
        persist=persist, **extra, **kwargs,
    )


def ingest(spark: SparkSession, root: str, store: str | None = None, until: dt.datetime | None = None) -> DataFrame:
    """Raw stage: typed matches and newest team rows from the landed feeds.

    An empty feed keeps the previous table. ``until`` leaves later landings out.
    The landings taken in are stored beside the tables.
    """
    store = store_root(spark, store, root)
    match_feed, team_feed = (feeds.landed_until(feeds.read_table(spark, root, name), until) for name in ("match_feed", "team_feed"))
    # Listed first: what lands during this run is left to the next refresh.
    replace_table(feeds.landings(match_feed, team_feed), store, "landings_read", partition_by=[])
    replace_table(feeds.typed_matches(match_feed), store, "matches", skip_empty=True)
    replace_table(feeds.typed_teams(team_feed), store, "teams", skip_empty=True)
    replace_table(read_stored(spark, store, "landings_read"), store, "landings", partition_by=[])
    return read_stored(spark, store, "matches", feeds.MATCH_COLUMNS)


def load_landed(spark: SparkSession, folder: str, competitions: DataFrame, store: str) -> DataFrame:
    """Raw stage from the landed JSON documents themselves, in place of ``ingest``.

    Stores the raw tables from all files of ``folder``, on which the later stages run. A missing file is no
    error. Returns one row for each expected file: whether it was found, its elements, and how many
    rows the raw table of its kind then holds for its competition and season.
    """
    replace_table(feeds.match_rows(landed.read_landed(spark, folder, "matches")), store, "matches", skip_empty=True)
    replace_table(feeds.newest_teams(landed.read_landed(spark, folder, "teams")), store, "teams", skip_empty=True)
    season = ["competition", "season"]
    report = landed.expected_files(competitions).join(landed.landed_files(spark, folder).withColumn("found", F.lit(True)), "source_file", "left")
    loaded = None
    for kind, table in landed.RAW_TABLES.items():
        if exists(spark, store, table):
            rows = read_stored(spark, store, table).groupBy(*season).agg(F.count(F.lit(1)).alias("rows_loaded"))
            rows = rows.withColumn("kind", F.lit(kind))
            loaded = rows if loaded is None else loaded.unionByName(rows)
    if loaded is None:
        report = report.withColumn("rows_loaded", F.lit(None).cast("bigint"))
    else:
        report = report.join(loaded, ["kind", *season], "left")
    return report.select(
        "kind", *season, "source_file", F.coalesce("found", F.lit(False)).alias("found"),
        F.coalesce("elements", F.lit(0)).alias("elements"), F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
    )


def curated(spark: SparkSession, root: str, store: str | None = None, only: DataFrame | None = None) -> DataFrame:
    """Curated stage: season splits, scored sides, team dimension and both standings tables.

    With ``only`` (rows of competition), just their rows are replaced; so in the stages below.
    """
    store = store_root(spark, store, root)
    run = raw_run(spark, store)
    lg = stored_league(spark, root, store, only=only)
    for name in CURATED_TABLES:
        replace_table(getattr(lg, name).drop("rounds"), store, name, parts=only, made_from=run)
    lg.release()
    return read_stored(spark, store, "standings")


def transform(
    spark: SparkSession,
    root: str,
    store: str | None = None,
    params: ForecastParams = ForecastParams(),
    steps: list[str] | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Transform stage: running metrics to season projections, stored in dependency order.

    ``params`` is validated and normalised on construction, before any work.
    ``steps`` picks a subset of ``TRANSFORM_STEPS``; a step left out is not
    written, and later steps read its stored table if it is up to date. Each
    written table replaces its lineage step, so later steps start from files,
    and a run of all steps keeps nothing in memory beside them.
    """
    store = store_root(spark, store, root)
    chosen = list(TRANSFORM_STEPS) if steps is None else list(steps)
    unknown = set(chosen) - set(TRANSFORM_STEPS)
    if unknown:
        raise ValueError(f"unknown transform steps {sorted(unknown)}")
    run = raw_run(spark, store)
    lg = stored_league(spark, root, store, persist=set(chosen) != set(TRANSFORM_STEPS), forecast=params, only=only)
    for name, attr in TRANSFORM_STEPS.items():
        if name in chosen:
            replace_table(getattr(lg, attr), store, name, parts=only, made_from=run)
        elif not is_current(spark, store, name):
            continue
        _use_stored(lg, store, name, only)
    lg.release()
    return read_stored(spark, store, "season_projection") if exists(spark, store, "season_projection") else lg.season_projection


def _use_stored(lg: League, store: str, name: str, only: DataFrame | None = None) -> None:
    """Lets the later steps of a lineage start from a stored transform table."""
    stored = read_stored(lg.competitions.sparkSession, store, name)
    if only is not None:
        stored = stored.join(only, "competition", "left_semi")
    lg.use(TRANSFORM_STEPS[name], stored)
    if name == "enrich_matches":
        lg.use("enriched_wide", with_calendar(stored, lg.competitions))
    elif name == "running_metrics":
        lg.use("running_wide", with_calendar(stored, lg.competitions))
    elif name == "forecast_rates":
        lg.use("expected_points", expected_points(stored, lg.params.alpha).select(*EXPECTED_COLUMNS))


def finishing_odds(
    spark: SparkSession, root: str, store: str | None = None, params: ScenarioParams | None = None, only: DataFrame | None = None
) -> DataFrame:
    """Odds stage: simulate the rest of every current season; store odds, distribution and peaks."""
    params = params or ODDS
    store = store_root(spark, store, root)
    run = raw_run(spark, store)
    lg = stored_league(spark, root, store, only=only)
    if is_current(spark, store, "running_metrics"):
        _use_stored(lg, store, "running_metrics", only)
    # Stored, so that the seasons are simulated once for all three tables.
    summary = store_step(lg.position_summary(params), "final_places")
    distribution = scenarios.position_distribution(summary, params.n_scenarios)
    replace_table(distribution, store, "position_distribution", parts=only, made_from=run)
    replace_table(scenarios.peak_position(distribution), store, "peak_position", parts=only, made_from=run)
    replace_table(scenarios.zone_odds(summary, params.n_scenarios), store, "zone_odds", parts=only, made_from=run)
    lg.release()
    return read_stored(spark, store, "zone_odds")


def publish_views(spark: SparkSession, root: str, store: str | None = None) -> list[str]:
    """Registers the analytical views by name over the stored tables; returns their names."""
    store = store_root(spark, store, root)
    lg = stored_league(spark, root, store, persist=False)
    if is_current(spark, store, "running_metrics"):
        _use_stored(lg, store, "running_metrics")
    for name in VIEWS:
        getattr(lg, name).createOrReplaceTempView(name)
    if not is_current(spark, store, "zone_odds"):
        # Simulated once here, not anew by every reader of a view.
        replace_table(lg.zone_odds(ODDS), store, "zone_odds", made_from=raw_run(spark, store))
    summary = scenarios.outlook_summary(read_stored(spark, store, "zone_odds"), lg.standings, lg.league_projection)
    summary.createOrReplaceTempView(ODDS_VIEWS[0])
    scenarios.table_neighbours(summary).createOrReplaceTempView(ODDS_VIEWS[1])
    return [*VIEWS, *ODDS_VIEWS]


STAGES = ("ingest", "curated", "transform", "finishing_odds", "views")


def league_refresh(
    spark: SparkSession, root: str, store: str | None = None, stages: tuple[str, ...] = STAGES, until: dt.datetime | None = None
) -> DataFrame:
    """Runs the chosen stages in dependency order; returns the projected league table view.

    ``until`` leaves later landings out.
    """
    store = store_root(spark, store, root)
    unknown = set(stages) - set(STAGES)
    if unknown:
        raise ValueError(f"unknown stages {sorted(unknown)}")
    if "ingest" in stages:
        ingest(spark, root, store, until)
    if "curated" in stages:
        curated(spark, root, store)
    if "transform" in stages:
        transform(spark, root, store)
    if "finishing_odds" in stages:
        finishing_odds(spark, root, store)
    publish_views(spark, root, store)
    return spark.table("league_projection")
