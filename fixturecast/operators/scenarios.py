"""Season simulation as relational work on a scenario x fixture table.

Each remaining fixture is drawn independently in every scenario from its
(home, draw, away) probabilities; final points and wins are the current
standings plus the drawn results, and every team is ranked within its table
in every scenario. Draws are keyed on (seed, competition, match, teams,
scenario), so they do not depend on partitioning.

Layout: a table's scenarios are cut into blocks sized so that one block
holds at most ``draws_per_task`` draws. Fixtures and standings rows are
copied once per block and hash-partitioned by (table, block). Each task draws
and ranks its scenarios there, and returns only what a report needs of them,
such as each team's counts per place; no scenario x fixture rows are made. A
big competition simply gets more blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.config import DEFAULT_PROBABILITIES, DEFAULT_ZONES, OUTCOME_PROBABILITIES, ScenarioParams
from fixturecast.functions.draws import draw_key, draw_seed, uniform
from fixturecast.functions.final_tables import FinalTables, drawn_results

TABLE = ["competition", "season"]
LEAST_SCENARIOS = 16  # drawn together however big a table is
SCENARIO_FIELDS = "scenario int, team_id bigint, points bigint, wins bigint, goal_diff bigint, goals_for bigint, position int"
PLACE_FIELDS = "team_id bigint, position int, scenarios bigint, sum_points bigint, sum_positions bigint, sum_goal_diffs bigint"
BASE_COLUMNS = ["team_id", "points", "wins", "goal_diff", "goals_for"]
PROBABILITY_COLUMNS = ["competition", "match_id", "home_team_id", "away_team_id", "p_home", "p_draw", "p_away"]


def label_probabilities(home_label: F.Column, away_label: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """(home, draw, away) probabilities from trimmed, case-folded W/D/L labels."""
    h, a = F.lower(F.trim(home_label)), F.lower(F.trim(away_label))
    cols = []
    for i in range(3):
        expr = None
        for (hl, al), probs in OUTCOME_PROBABILITIES.items():
            cond = (h == hl) & (a == al)
            expr = F.when(cond, F.lit(probs[i])) if expr is None else expr.when(cond, F.lit(probs[i]))
        cols.append(expr.otherwise(F.lit(DEFAULT_PROBABILITIES[i])))
    return tuple(cols)


def outcome_probabilities(paired: DataFrame, standings: DataFrame) -> DataFrame:
    """Eligible remaining matches with (home, draw, away) probabilities.

    A match is eligible when both teams have a standings row of its season.
    One row per match, however often it was delivered; of copies that name
    different teams, the one with the least home, then away, team stands for
    the match. Without a match id, copies are told by their two teams.
    """
    teams = standings.where(F.col("team_id").isNotNull()).select(*TABLE, "team_id").distinct()
    home_ok = teams.withColumnRenamed("team_id", "home_team_id")
    away_ok = teams.withColumnRenamed("team_id", "away_team_id")
    eligible = (
        paired.join(home_ok, [*TABLE, "home_team_id"], "left_semi")
        .join(away_ok, [*TABLE, "away_team_id"], "left_semi")
    )
    unnamed = F.when(F.col("match_id").isNull(), F.struct("home_team_id", "away_team_id"))
    matches = eligible.groupBy(*TABLE, "match_id", unnamed.alias("teams")).agg(
        F.min(F.struct("home_team_id", "away_team_id", "home_outcome", "away_outcome")).alias("m")
    )
    p_home, p_draw, p_away = label_probabilities(F.col("m.home_outcome"), F.col("m.away_outcome"))
    return matches.select(
        *TABLE, "match_id", "m.home_team_id", "m.away_team_id",
        p_home.alias("p_home"), p_draw.alias("p_draw"), p_away.alias("p_away"),
    )


def match_key(params: ScenarioParams, *more: str) -> F.Column:
    """The part of a fixture's draws that all scenarios share."""
    coords = ["competition", "match_id", "home_team_id", "away_team_id", *more]
    return draw_key(params.seed, *map(F.col, coords), method=params.hash_method)


def base_table(standings: DataFrame) -> DataFrame:
    """Standings rows that enter every scenario: points, wins and the frozen goal tie-breaks."""
    return standings.where(F.col("team_id").isNotNull()).select(*TABLE, *BASE_COLUMNS)


def _draw_code(u: F.Column, p_home: F.Column, p_home_or_draw: F.Column) -> F.Column:
    """0 home win, 1 draw, 2 away win, from a uniform and the cumulative probabilities."""
    return F.when(u < p_home, F.lit(0)).when(u < p_home_or_draw, F.lit(1)).otherwise(F.lit(2))


def simulated_tables(
    fixtures: DataFrame,
    base: DataFrame,
    params: ScenarioParams,
    groups: list[str],
    draw: Callable[[pa.Table, pa.Table, range, str], FinalTables],
    report: Callable[[FinalTables], Iterator[dict]],
    fields: str,
) -> DataFrame:
    """``groups`` + ``fields``: what ``report`` tells of the final tables of each block of scenarios.

    ``fixtures``: ``groups``, both team ids and what ``draw`` needs of a game. ``base``: one row per
    team. A table's rows meet in one task for each block, where every game is drawn once for both teams.
    """
    n, method = params.n_scenarios, params.hash_method
    n_rows = F.count(F.lit(1)).over(Window.partitionBy(*groups))
    fit = F.floor(F.lit(params.draws_per_task) / n_rows)
    rows = (
        fixtures.withColumn("is_game", F.lit(True))
        .unionByName(base.withColumn("is_game", F.lit(False)), allowMissingColumns=True)
        .dropna(subset=groups)
        .withColumn("per_block", F.least(F.lit(n), F.greatest(F.lit(LEAST_SCENARIOS), fit)).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.ceil(F.lit(n) / F.col("per_block")).cast("int") - 1)))
    )
    # An explicit partition count: the rows are few, and letting the adaptive planner
    # coalesce them would pack all the draws into one task.
    n_parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    kinds = dict(base.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = pa.Table.from_batches(batches)
        games, teams = data.filter(pc.field("is_game")), data.filter(~pc.field("is_game"))
        if not len(teams):
            return
        keys = [data[c][0] for c in groups]
        size = data["per_block"][0].as_py()
        first = data["block"][0].as_py() * size
        for found in report(draw(games, teams, range(first, min(n, first + size)), method)):
            columns = [pa.array(values) for values in found.values()]
            yield pa.RecordBatch.from_arrays([*(pa.repeat(k, len(columns[0])) for k in keys), *columns], [*groups, *found])

    return (
        rows.repartition(n_parts, *groups, "block")
        .groupBy(*groups, "block")
        .applyInArrow(run, ", ".join([*(f"{c} {kinds[c]}" for c in groups), fields]))
    )


def _drawn(
    fixtures: DataFrame, base: DataFrame, params: ScenarioParams, groups: list[str], universe: str | None, report, fields: str
) -> DataFrame:
    key = match_key(params, *([universe] if universe else []))
    games = fixtures.select(
        *groups, "home_team_id", "away_team_id", draw_seed(key, params.hash_method).alias("seed"),
        "p_home", (F.col("p_home") + F.col("p_draw")).alias("p_home_or_draw"),
    )
    return simulated_tables(games, base, params, groups, drawn_results, report, fields)


def simulate_positions(
    fixtures: DataFrame,
    base: DataFrame,
    params: ScenarioParams = ScenarioParams(),
    groups: list[str] = TABLE,
    universe: str | None = None,
) -> DataFrame:
    """Final points, wins and position of every team in every scenario.

    ``fixtures``: ``groups`` + match_id, home/away team ids and p_home, p_draw.
    ``base``: ``groups`` + team_id, points, wins, goal_diff, goals_for.
    ``universe`` names an extra key column in ``groups`` (such as a what-if
    scenario id) that is mixed into the draws. Returns ``groups`` +
    scenario, team_id, points, wins, goal_diff, goals_for, position.
    """
    return _drawn(fixtures, base, params, groups, universe, FinalTables.scenario_rows, SCENARIO_FIELDS)


def simulate_places(
    fixtures: DataFrame,
    base: DataFrame,
    params: ScenarioParams = ScenarioParams(),
    groups: list[str] = TABLE,
    universe: str | None = None,
    zones=None,
) -> DataFrame:
    """The ``position_summary`` of the scenarios that ``simulate_positions`` draws.

    Scenarios are counted where they are drawn. With ``zones``, a row stands for all places between
    two zone borders, under the first of them, so a team has few rows however big its table is.
    ``base`` may bring such first places of its own table as an array ``zone_starts``.
    """
    fixed = None if zones is None else zone_starts(zones)
    own = "zone_starts" in base.columns

    def report(tables: FinalTables) -> Iterator[dict]:
        return tables.place_counts(tables.teams["zone_starts"][0].as_py() if own else fixed)

    return position_summary(_drawn(fixtures, base, params, groups, universe, report, PLACE_FIELDS), groups)


def simulate_points_by_place(fixtures: DataFrame, base: DataFrame, params: ScenarioParams = ScenarioParams()) -> DataFrame:
    """How often each place of a table is reached with each number of final points, in those scenarios."""
    return _drawn(fixtures, base, params, TABLE, None, FinalTables.points_by_place, "position int, points bigint, scenarios bigint")


def zone_starts(zones) -> list[int]:
    """The first places of the ranges that the borders of ``zones`` (name, first, last) cut a table into."""
    return sorted({1, *(first for _, first, _ in zones), *(last + 1 for *_, last in zones if last is not None)})


def sample_outcomes(fixtures: DataFrame, params: ScenarioParams) -> DataFrame:
    """One drawn result per (scenario, fixture), worth (3,0), (1,1) or (0,3).

    Scenarios are generated next to each fixture, so nothing is broadcast
    and the draws do not depend on partitioning.
    """
    scen = fixtures.select(
        "competition", "match_id", "p_home", "p_draw", match_key(params).alias("key"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(params.n_scenarios - 1).cast("bigint"))).alias("scenario"),
    )
    u = uniform(F.col("key"), F.col("scenario"), method=params.hash_method)
    code = _draw_code(u, F.col("p_home"), F.col("p_home") + F.col("p_draw"))
    return scen.select(
        "scenario", "competition", "match_id",
        F.element_at(F.array(F.lit("home"), F.lit("draw"), F.lit("away")), code + 1).alias("outcome"),
        F.element_at(F.array(F.lit(3), F.lit(1), F.lit(0)), code + 1).cast("int").alias("home_points"),
        F.element_at(F.array(F.lit(0), F.lit(1), F.lit(3)), code + 1).cast("int").alias("away_points"),
    )


def position_summary(positions: DataFrame, groups: list[str] = TABLE) -> DataFrame:
    """Per team and position: scenario count and summed final points, positions and goal differences.

    The small table every odds report is derived from. ``positions`` has a row for each scenario, or
    rows that already count several ``scenarios``. Those are few for each place, so they are brought
    together by team at once, where the odds and peaks of a team need them next.
    """
    sums = {"scenarios": F.lit(1), "sum_points": F.col("points"), "sum_positions": F.col("position"), "sum_goal_diffs": F.col("goal_diff")}
    if "scenarios" in positions.columns:
        sums = {name: F.col(name) for name in sums}
        positions = positions.repartition(*groups, "team_id")
    return positions.groupBy(*groups, "team_id", "position").agg(*[F.sum(c).cast("bigint").alias(name) for name, c in sums.items()])


def zone_odds(summary: DataFrame, n_scenarios: int, groups: list[str] = TABLE, zones=DEFAULT_ZONES) -> DataFrame:
    """Mean final points and position and the share of scenarios in each fixed zone."""
    pos, cnt = F.col("position"), F.col("scenarios")
    n = float(n_scenarios)

    def share(first: int, last: int | None) -> F.Column:
        inside = pos >= first if last is None else (pos >= first) & (pos <= last)
        return F.sum(F.when(inside, cnt).otherwise(F.lit(0))) / n

    aggs = [
        (F.sum("sum_points") / n).alias("avg_final_points"),
        (F.sum("sum_positions") / n).alias("avg_final_position"),
    ]
    aggs += [share(first, last).alias(f"p_{name}") for name, first, last in zones]
    return summary.groupBy(*groups, "team_id").agg(*aggs).withColumn(
        "n_scenarios", F.lit(n_scenarios).cast("bigint")
    )


def position_distribution(summary: DataFrame, n_scenarios: int, groups: list[str] = TABLE) -> DataFrame:
    """Count and share of scenarios per team and final position; zero cells left out."""
    return summary.select(
        *groups, "team_id", "position", "scenarios", (F.col("scenarios") / float(n_scenarios)).alias("share")
    )


def peak_position(distribution: DataFrame, groups: list[str] = TABLE) -> DataFrame:
    """Every modal position per team; the best (lowest) one and its share."""
    team = Window.partitionBy(*groups, "team_id")
    modal = distribution.withColumn("top", F.max("scenarios").over(team)).where(F.col("scenarios") == F.col("top"))
    return modal.groupBy(*groups, "team_id").agg(
        F.min("position").alias("peak_position"),
        F.first("share").alias("peak_share"),
        F.array_sort(F.collect_list("position")).alias("peaks"),
    )


def zone_rule_odds(summary: DataFrame, zone_rules: DataFrame, n_scenarios: int) -> DataFrame:
    """Share of scenarios in each configured zone of the team's competition and season.

    Zone rules are a handful of rows per competition; each summary row meets
    only its own competition's zones.
    """
    rules = zone_rules.select("competition", "season", "zone", "first_position", "last_position").distinct()
    pos = F.col("position")
    inside = (pos >= F.col("first_position")) & (F.col("last_position").isNull() | (pos <= F.col("last_position")))
    return (
        summary.join(rules, TABLE)
        .groupBy("competition", "team_id", "zone")
        .agg((F.sum(F.when(inside, F.col("scenarios")).otherwise(F.lit(0))) / float(n_scenarios)).alias("share"))
    )


def with_rule_starts(base: DataFrame, zone_rules: DataFrame) -> DataFrame:
    """Adds ``zone_starts``: the first places of the ranges that a table's configured zones cut it into."""
    border = F.explode(F.array(F.col("first_position"), F.col("last_position") + 1)).alias("start")
    starts = zone_rules.select(*TABLE, border).groupBy(*TABLE).agg(F.collect_set("start").alias("zone_starts"))
    return base.join(starts, TABLE)


def points_needed(positions: DataFrame, base: DataFrame, zone_rules: DataFrame, n_scenarios: int) -> DataFrame:
    """Final points at the line of each configured zone: their mean, and what suffices in half and 90% of scenarios.

    The line is the last place of a zone, or the last place clear of it where
    it reaches the bottom. ``positions`` are simulated final tables, ``base``
    their teams. Scenarios are counted by place and points first, so a zone
    meets only the few totals seen at its line. Rows of ``positions`` may already count several ``scenarios``.
    """
    sizes = base.groupBy(*TABLE).agg(F.count(F.lit(1)).alias("teams"))
    first, last, teams = F.col("first_position"), F.col("last_position"), F.col("teams")
    to_bottom = last.isNull() | (last >= teams)
    lines = (
        zone_rules.select(*TABLE, "zone", "first_position", "last_position").distinct()
        .where(last.isNull() | (first <= last))
        .join(sizes, TABLE)
        .select(*TABLE, "zone", "teams", F.when(to_bottom, first - 1).otherwise(last).cast("bigint").alias("line_position"))
        .where(F.col("line_position").between(1, teams))
    )
    times = F.col("scenarios") if "scenarios" in positions.columns else F.lit(1)
    seen = positions.groupBy(*TABLE, F.col("position").cast("bigint").alias("line_position"), "points").agg(
        F.sum(times).alias("scenarios")
    )
    zone = [*TABLE, "zone", "line_position"]
    up_to = F.sum("scenarios").over(Window.partitionBy(*zone).orderBy("points"))
    reached = lines.join(seen, [*TABLE, "line_position"]).withColumn("up_to", up_to)

    def enough(percent: int) -> F.Column:
        return F.min(F.when(F.col("up_to") * 100 >= percent * n_scenarios, F.col("points"))).cast("bigint")

    return reached.groupBy(*zone).agg(
        (F.sum(F.col("points") * F.col("scenarios")) / float(n_scenarios)).alias("avg_points"),
        enough(50).alias("points_50"),
        enough(90).alias("points_90"),
    )


def outlook_summary(odds: DataFrame, standings: DataFrame, projection_table: DataFrame) -> DataFrame:
    """Finishing odds beside current points, goals and current/projected positions."""
    s = standings.select(*TABLE, "team_id", "points", "wins", "goal_diff", "goals_for")
    p = projection_table.select(
        *TABLE, "team_id", "current_position", "projected_position", "projected_points", "projected_ppg"
    )
    return odds.join(s, [*TABLE, "team_id"], "left").join(p, [*TABLE, "team_id"], "left")


def table_neighbours(summary: DataFrame, radius: int = 2) -> DataFrame:
    """For each team, the teams within ``radius`` current positions of it, itself included.

    Each row is sent to the 2*radius+1 positions around its own, and meets
    there the teams that hold them. So ``summary``, which may stand for a whole
    simulation, is worked out once, and no table is gathered in one task.
    """
    position = F.col("current_position")
    row = F.struct("team_id", "current_position", "p_title", "p_top4", "p_relegation")
    sent = summary.dropna(subset=[*TABLE, "current_position"]).select(
        *TABLE, F.explode(F.sequence(position - radius, position + radius)).alias("anchor_position"), row.alias("row")
    )
    near = sent.groupBy(*TABLE, "anchor_position").agg(F.collect_list("row").alias("near"))
    anchors = F.filter("near", lambda x: x["current_position"] == F.col("anchor_position"))
    return near.select(*TABLE, "anchor_position", "near", F.explode(anchors).alias("anchor")).select(
        *TABLE, F.col("anchor.team_id").alias("anchor_team_id"), "anchor_position", F.inline("near")
    )
