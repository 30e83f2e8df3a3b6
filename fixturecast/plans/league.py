"""One lazy lineage from the landed feeds to every league report.

``League`` wires the operators together. Each attribute is a lazily built
DataFrame; nothing runs until an action, and Spark plans each report as one
query from the feeds.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturecast.config import DEFAULT_ZONES, ForecastParams, ScenarioParams, as_of_or_today
from fixturecast.operators import form as form_ops
from fixturecast.operators import forecast as fc
from fixturecast.operators import history, outlook, projection, reports, rounds, scenarios, scorelines, sides, standings, strength, teams, whatif
from fixturecast.operators.running import RUNNING_COLUMNS, running_metrics
from fixturecast.operators.seasons import is_current, is_history, scope_filter, with_calendar
from fixturecast.sources import feeds

FEED_TABLES = ("match_feed", "team_feed", "team_overrides", "competitions")
PRICED_CARRY = ["matchday", "match_date", "status"]


class League:
    """The lineage of every report over one set of input tables.

    ``match_feed``/``team_feed`` are landed feed rows; ``overrides`` the
    hand-kept name corrections; ``competitions`` one row per competition with
    its current season and round count. ``as_of`` is the day fixtures are
    judged schedulable from; by default the day of the newest landing.
    """

    def __init__(
        self,
        match_feed: DataFrame,
        team_feed: DataFrame,
        overrides: DataFrame,
        competitions: DataFrame,
        forecast: ForecastParams = ForecastParams(),
        as_of: dt.date | str | None = None,
        zone_rules: DataFrame | None = None,
        picks: DataFrame | None = None,
        matches: DataFrame | None = None,
        team_rows: DataFrame | None = None,
        persist: bool = False,
        updated_at: dt.datetime | None = None,
    ) -> None:
        self.match_feed = match_feed
        self.team_feed = team_feed
        self.overrides = overrides
        self.competitions = competitions
        self.params = forecast
        self._as_of = as_of_or_today(as_of)
        self.zone_rules = zone_rules
        self.picks = picks
        self._matches = matches
        self._team_rows = team_rows
        self.persist = persist
        self.updated_at = updated_at
        self._kept: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        """Persists a frame that several reports read, so its lineage runs once.

        Memory and disk: a lost executor's blocks are recomputed from lineage.
        """
        if not self.persist:
            return df
        self._kept.append(df)
        return df.persist(StorageLevel.MEMORY_AND_DISK)

    def release(self) -> None:
        """Unpersists every frame this lineage persisted."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    def use(self, name: str, df: DataFrame) -> None:
        """Replaces lineage step ``name`` (an attribute) with a stored copy.

        Later steps then read the stored table instead of recomputing it,
        which is how stage jobs cut the lineage after writing.
        """
        self.__dict__[name] = df

    @classmethod
    def from_tables(cls, spark: SparkSession, root: str, **kwargs) -> "League":
        """Reads the input tables stored under ``root``."""
        def read(name: str) -> DataFrame:
            return feeds.read_table(spark, root, name)

        return cls(
            read("match_feed"), read("team_feed"), read("team_overrides"), read("competitions"),
            zone_rules=_optional(read, "zone_rules"), picks=_optional(read, "what_if_picks"), **kwargs,
        )

    # -- time ---------------------------------------------------------------

    @cached_property
    def as_of(self) -> dt.date:
        """The given day, else the UTC day of the newest landing."""
        if self._as_of is not None:
            return self._as_of
        newest = self.match_feed.agg(F.max("fetched_at")).first()[0]
        return newest.astimezone(dt.timezone.utc).date() if newest.tzinfo else newest.date()

    # -- raw ----------------------------------------------------------------

    @cached_property
    def matches(self) -> DataFrame:
        return self._keep(self._matches if self._matches is not None else feeds.typed_matches(self.match_feed))

    @cached_property
    def teams(self) -> DataFrame:
        return self._team_rows if self._team_rows is not None else feeds.typed_teams(self.team_feed)

    @cached_property
    def calendar_matches(self) -> DataFrame:
        """Matches with their competition's current season and round count."""
        return with_calendar(self.matches, self.competitions)

    # -- curated ------------------------------------------------------------

    @cached_property
    def current_matches(self) -> DataFrame:
        return self.calendar_matches.where(is_current()).select(*feeds.MATCH_COLUMNS)

    @cached_property
    def history_matches(self) -> DataFrame:
        return self.calendar_matches.where(is_history(self.params.history_seasons)).select(*feeds.MATCH_COLUMNS)

    @cached_property
    def team_results(self) -> DataFrame:
        return sides.team_results(self.calendar_matches, "both", self.params.history_seasons)

    @cached_property
    def current_results(self) -> DataFrame:
        return sides.team_results(self.calendar_matches, "current", carry=["rounds"])

    @cached_property
    def history_results(self) -> DataFrame:
        return sides.team_results(self.calendar_matches, "history", self.params.history_seasons)

    @cached_property
    def canonical_teams(self) -> DataFrame:
        return self._keep(teams.canonical_teams(self.teams, self.overrides))

    @cached_property
    def standings(self) -> DataFrame:
        return self._keep(standings.standings(self.current_results))

    @cached_property
    def venue_standings(self) -> DataFrame:
        return standings.venue_standings(self.history_results)

    @cached_property
    def half_standings(self) -> DataFrame:
        return standings.half_standings(self.current_results)

    @cached_property
    def results_cube(self) -> DataFrame:
        results = sides.team_results(self.calendar_matches, "both", self.params.history_seasons, carry=["rounds"])
        return standings.results_cube(results)

    @cached_property
    def group_standings(self) -> DataFrame:
        grouped = with_calendar(feeds.typed_matches_with_group(self.match_feed), self.competitions)
        return standings.group_standings(sides.team_results(grouped, "current", carry=["group_label"]))

    @cached_property
    def final_tables(self) -> DataFrame:
        return standings.final_tables(self.history_results)

    @cached_property
    def team_directory(self) -> DataFrame:
        return teams.team_directory(self.matches, self.canonical_teams)

    # -- transform ----------------------------------------------------------

    @cached_property
    def enriched_wide(self) -> DataFrame:
        return sides.enrich_matches(self.calendar_matches, self.canonical_teams)

    @cached_property
    def enriched(self) -> DataFrame:
        return self.enriched_wide.select(*sides.ENRICHED_COLUMNS)

    @cached_property
    def running_wide(self) -> DataFrame:
        """Running metrics carrying the calendar columns the scope filters read."""
        return self._keep(running_metrics(self.enriched_wide, self.params.form_window))

    @cached_property
    def running(self) -> DataFrame:
        return self.running_wide.select(*RUNNING_COLUMNS)

    @cached_property
    def current_running(self) -> DataFrame:
        return self.running_wide.where(is_current())

    @cached_property
    def history_running(self) -> DataFrame:
        return self.running_wide.where(is_history(self.params.history_seasons))

    @cached_property
    def venue_rates(self) -> DataFrame:
        return history.venue_rates(self.history_running)

    @cached_property
    def head_to_head(self) -> DataFrame:
        return history.head_to_head(self.history_running)

    @cached_property
    def matchup_scores(self) -> DataFrame:
        return history.matchup_scores(self.history_running, self.venue_rates, self.params.k_prior)

    @cached_property
    def form_snapshot(self) -> DataFrame:
        return form_ops.form_snapshot(self.current_running)

    @cached_property
    def remaining_fixtures(self) -> DataFrame:
        return fc.remaining_fixtures(self.running_wide)

    @cached_property
    def forecast_evidence(self) -> DataFrame:
        return fc.forecast_evidence(
            fc.remaining_fixtures(self.running_wide, carry=["current_season"]),
            history.matchup_record(self.history_running), self.venue_rates, self.form_snapshot,
        )

    @cached_property
    def forecast_wide(self) -> DataFrame:
        """Forecast rows carrying round, date, status and calendar of their match for later reports."""
        return fc.forecast_rates(self.forecast_evidence, self.params, carry=[*PRICED_CARRY, "current_season"])

    @cached_property
    def forecast_rates(self) -> DataFrame:
        return self.forecast_wide.select(*fc.FORECAST_COLUMNS)

    @cached_property
    def priced(self) -> DataFrame:
        """Expected points of each remaining side with its category, rate, match fields and calendar."""
        return self._keep(
            fc.expected_points(
                self.forecast_wide, self.params.alpha,
                keep=["category", "forecast_ppg", *PRICED_CARRY, "current_season"],
            )
        )

    @cached_property
    def expected_points(self) -> DataFrame:
        return self.priced.select(*fc.EXPECTED_COLUMNS)

    @cached_property
    def remaining_expectation(self) -> DataFrame:
        return projection.remaining_expectation(self.expected_points)

    @cached_property
    def projection_wide(self) -> DataFrame:
        return projection.season_projection(self.running_wide, self.expected_points)

    @cached_property
    def season_projection(self) -> DataFrame:
        return self.projection_wide.select(*projection.PROJECTION_COLUMNS)

    @cached_property
    def league_projection(self) -> DataFrame:
        cur = self.projection_wide.where(is_current())
        return projection.league_projection(cur, self.standings, self.canonical_teams, self.updated_at)

    # -- form reports -------------------------------------------------------

    @cached_property
    def team_form(self) -> DataFrame:
        return form_ops.team_form(self.current_running, self.canonical_teams)

    @cached_property
    def team_trend(self) -> DataFrame:
        return form_ops.team_trend(self.team_form)

    @cached_property
    def league_average(self) -> DataFrame:
        return form_ops.league_average(self.form_snapshot)

    @cached_property
    def over_under(self) -> DataFrame:
        return form_ops.over_under(self.league_projection, self.team_trend, self.league_average)

    @cached_property
    def team_timeline(self) -> DataFrame:
        return form_ops.team_timeline(self.current_running)

    @cached_property
    def played_progress(self) -> DataFrame:
        return form_ops.played_progress(self.enriched_wide.where(is_current()), self.team_directory)

    # -- match reports ------------------------------------------------------

    @cached_property
    def reconciled(self) -> DataFrame:
        return reports.reconcile_outcomes(self.priced.where(is_current()), self.canonical_teams)

    @cached_property
    def reconciled_outcomes(self) -> DataFrame:
        return reports.reconciled_outcomes(self.reconciled)

    @cached_property
    def paired_fixtures(self) -> DataFrame:
        return reports.paired_fixtures(self.reconciled)

    @cached_property
    def next_fixtures(self) -> DataFrame:
        return reports.next_fixtures(self.reconciled, self.as_of)

    @cached_property
    def points_curve(self) -> DataFrame:
        return reports.points_curve(self.current_running, self.priced.where(is_current()), self.as_of)

    @cached_property
    def round_positions(self) -> DataFrame:
        return rounds.round_positions(self.team_results)

    @cached_property
    def prematch_positions(self) -> DataFrame:
        matches = self.calendar_matches.where(scope_filter("both", self.params.history_seasons))
        return rounds.prematch_positions(matches, self.team_results)

    def adjusted_forecast(self, squads: DataFrame, weight: float = 0.35) -> DataFrame:
        """Forecast rates adjusted for the squads of ``squad_availability`` rows."""
        return outlook.availability_forecast(self.forecast_wide, squads, weight)

    # -- scenarios ----------------------------------------------------------

    @cached_property
    def fixtures(self) -> DataFrame:
        """Eligible remaining current-season matches with outcome probabilities."""
        return self._keep(scenarios.outcome_probabilities(self.paired_fixtures, self.standings))

    @cached_property
    def outcome_probabilities(self) -> DataFrame:
        return self.fixtures.select(*scenarios.PROBABILITY_COLUMNS)

    @cached_property
    def clinched_zones(self) -> DataFrame:
        return outlook.clinched_zones(self.standings, self.fixtures, self.zone_rules)

    @cached_property
    def schedule_difficulty(self) -> DataFrame:
        return outlook.schedule_difficulty(self.fixtures, self.forecast_wide.where(is_current()), self.standings)

    def positions(self, params: ScenarioParams = ScenarioParams()) -> DataFrame:
        return scenarios.simulate_positions(self.fixtures, scenarios.base_table(self.standings), params)

    def position_summary(self, params: ScenarioParams = ScenarioParams(), zones=None) -> DataFrame:
        """Per team and position, or range of positions between ``zones``, the counts of one simulation."""
        return scenarios.simulate_places(self.fixtures, scenarios.base_table(self.standings), params, zones=zones)

    def zone_odds(self, params: ScenarioParams = ScenarioParams()) -> DataFrame:
        return scenarios.zone_odds(self.position_summary(params, DEFAULT_ZONES), params.n_scenarios)

    def position_distribution(self, params: ScenarioParams = ScenarioParams()) -> DataFrame:
        return scenarios.position_distribution(self.position_summary(params), params.n_scenarios)

    def peak_position(self, params: ScenarioParams = ScenarioParams()) -> DataFrame:
        return scenarios.peak_position(self.position_distribution(params))

    def zone_rule_odds(self, params: ScenarioParams = ScenarioParams()) -> DataFrame:
        base = scenarios.with_rule_starts(scenarios.base_table(self.standings), self.zone_rules)
        summary = scenarios.simulate_places(self.fixtures, base, params)
        return scenarios.zone_rule_odds(summary, self.zone_rules, params.n_scenarios)

    def points_needed(self, params: ScenarioParams = ScenarioParams()) -> DataFrame:
        base = scenarios.base_table(self.standings)
        seen = scenarios.simulate_points_by_place(self.fixtures, base, params)
        return scenarios.points_needed(seen, base, self.zone_rules, params.n_scenarios)

    def sampled_outcomes(self, params: ScenarioParams = ScenarioParams(n_scenarios=200)) -> DataFrame:
        return scenarios.sample_outcomes(self.fixtures, params)

    def outlook_summary(self, params: ScenarioParams = ScenarioParams()) -> DataFrame:
        return scenarios.outlook_summary(self.zone_odds(params), self.standings, self.league_projection)

    def table_neighbours(self, params: ScenarioParams = ScenarioParams(), radius: int = 2) -> DataFrame:
        return scenarios.table_neighbours(self.outlook_summary(params), radius)

    @cached_property
    def team_groups(self) -> DataFrame:
        """Each current-season team's group label, and a non-NULL key for it ('' without groups)."""
        labels = self.group_standings.groupBy("competition", "season", "team_id").agg(
            F.max("group_label").alias("group_label")
        )
        return labels.withColumn("group_key", F.coalesce(F.col("group_label"), F.lit("")))

    def zone_odds_by_group(self, params: ScenarioParams = ScenarioParams()) -> DataFrame:
        """Finishing odds ranked within each group; one table per competition without groups.

        The draws are those of ``zone_odds`` (same keys), so a competition
        without groups gets exactly its ``zone_odds``. Teams of one group
        meet only each other, so a fixture takes its home team's group.
        """
        table = ["competition", "season"]
        groups = [*table, "group_key"]
        tg = self.team_groups
        base = scenarios.base_table(self.standings).join(tg.drop("group_label"), [*table, "team_id"])
        home_group = tg.select(*table, F.col("team_id").alias("home_team_id"), "group_key")
        fixtures = self.fixtures.join(home_group, [*table, "home_team_id"])
        summary = scenarios.simulate_places(fixtures, base, params, groups, zones=DEFAULT_ZONES)
        odds = scenarios.zone_odds(summary, params.n_scenarios, groups)
        return odds.join(tg.drop("group_key"), [*table, "team_id"]).select(
            *table, "group_label", "team_id",
            *[c for c in odds.columns if c not in (*groups, "team_id")],
        )

    def team_strength(self) -> DataFrame:
        return strength.team_strength(self.team_results)

    @cached_property
    def expected_goals(self) -> DataFrame:
        """Each remaining fixture with the mean goals of both teams, from the results of all seasons."""
        fixtures = self.fixtures.select(*scenarios.TABLE, "match_id", "home_team_id", "away_team_id")
        return scorelines.expected_goals(fixtures, self.team_results)

    @cached_property
    def final_points_odds(self) -> DataFrame:
        return scorelines.final_points_odds(self.fixtures, self.standings)

    def what_if_table(self) -> DataFrame:
        return whatif.what_if_table(self.picks, self.fixtures, self.standings)

    def what_if_odds(self, params: ScenarioParams = ScenarioParams(n_scenarios=2_000)) -> DataFrame:
        return whatif.what_if_odds(self.picks, self.fixtures, self.standings, params)


def _optional(read, name: str) -> DataFrame | None:
    """The table, or None if there is none; any other error is raised."""
    try:
        return read(name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
