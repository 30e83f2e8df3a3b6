"""League tables: standings measures over scored side rows, and positions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturecast.functions.scoring import ratio
from fixturecast.operators.seasons import season_half

MEASURES = [
    "fixtures", "played", "points", "wins", "draws", "losses",
    "goals_for", "goals_against", "goal_diff", "ppg",
]
# League tie-breaks after points: wins, goal difference, goals scored.
TIEBREAK_ORDER = ["points", "wins", "goal_diff", "goals_for"]


def standings_measures(results: DataFrame, keys: list[str]) -> DataFrame:
    """Fixtures, games played, points, W/D/L, goals and ppg per ``keys``.

    Played means a non-NULL points value; goals count with NULL as 0, so the
    goals of a live match count in goals but not in goal difference.
    """
    played = F.col("points").isNotNull()

    def count_result(r: str) -> F.Column:
        return F.count(F.when(played & (F.col("result") == r), F.lit(1))).alias(r)

    def total(c: str) -> F.Column:
        return F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint")

    agg = results.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("fixtures"),
        F.count("points").alias("played"),
        total("points").alias("points"),
        count_result("W"), count_result("D"), count_result("L"),
        total("goals_for").alias("goals_for"),
        total("goals_against").alias("goals_against"),
        total("goal_diff").alias("goal_diff"),
    )
    return agg.select(
        *keys,
        "fixtures", "played", "points",
        F.col("W").cast("bigint").alias("wins"),
        F.col("D").cast("bigint").alias("draws"),
        F.col("L").cast("bigint").alias("losses"),
        "goals_for", "goals_against", "goal_diff",
        ratio(F.col("points"), F.col("played")).alias("ppg"),
    )


def table_order(*extra: str) -> list[F.Column]:
    """Points, wins, goal difference, goals for (descending), then team id."""
    return [F.col(c).desc() for c in TIEBREAK_ORDER] + [F.col("team_id").asc()] + [F.col(c) for c in extra]


def rank_table(df: DataFrame, partition: list[str], name: str = "position") -> DataFrame:
    """Positions 1..n within ``partition`` by the league tie-breaks; distinct per team."""
    w = Window.partitionBy(*partition).orderBy(*table_order())
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def standings(current_results: DataFrame) -> DataFrame:
    """Current-season table per (competition, season, team)."""
    return standings_measures(current_results, ["competition", "season", "team_id"])


def venue_standings(history_results: DataFrame) -> DataFrame:
    """History-season tables split by home and away."""
    m = standings_measures(history_results, ["competition", "season", "team_id", "is_home"])
    return m.select("competition", "season", "team_id", *MEASURES, "is_home")


def half_standings(current_results: DataFrame) -> DataFrame:
    """Current-season table split into the two halves of the round-robin.

    ``current_results`` carries the competition's ``rounds``.
    """
    halved = current_results.withColumn("half", season_half(F.col("matchday"), F.col("rounds")))
    m = standings_measures(halved, ["competition", "season", "team_id", "half"])
    return m.select("competition", "season", "team_id", *MEASURES, "half")


def results_cube(results: DataFrame) -> DataFrame:
    """Team results by every mix of season, venue and half; NULL means all values of it together.

    ``results`` carries the competition's ``rounds``. The side rows are
    summed once, by all three; the seven coarser levels add up those sums, so
    only a team's handful of rows is copied for each level. Rows without a
    team id are left out.
    """
    team, dimensions = ["competition", "team_id"], ["season", "venue", "half"]
    sided = results.where(F.col("team_id").isNotNull()).withColumns({
        "venue": F.when(F.col("is_home"), "home").otherwise("away"),
        "half": season_half(F.col("matchday"), F.col("rounds")),
    })
    finest = standings_measures(sided, [*team, *dimensions])
    levels = [[*team, *some] for n in range(len(dimensions) + 1) for some in combinations(dimensions, n)]
    sums = [m for m in MEASURES if m != "ppg"]
    totals = finest.groupingSets(levels, *team, *dimensions).agg(*[F.sum(m).alias(m) for m in sums])
    return totals.select(*team, *dimensions, *sums, ratio(F.col("points"), F.col("played")).alias("ppg"))


def group_standings(current_results: DataFrame) -> DataFrame:
    """Current-season tables per group, with positions by the league tie-breaks.

    ``current_results`` carries ``group_label``. A competition played in
    groups gets one table per group; one without groups (NULL label) gets
    one table. Rows of NULL team id are left out.
    """
    keys = ["competition", "season", "group_label", "team_id"]
    m = standings_measures(current_results.where(F.col("team_id").isNotNull()), keys)
    return rank_table(m, ["competition", "season", "group_label"])


def final_tables(history_results: DataFrame) -> DataFrame:
    """Final positions of every history season, by the league tie-breaks."""
    m = standings_measures(
        history_results.where(F.col("team_id").isNotNull()), ["competition", "season", "team_id"]
    )
    return rank_table(m, ["competition", "season"])


# Oracle SQL (DuckDB) for the standings measures of scored side rows held
# in a relation named ``results``, grouped by {keys}.
_MEASURES_SQL = """
SELECT {keys},
    CAST(count(*) AS BIGINT) AS fixtures,
    CAST(count(points) AS BIGINT) AS played,
    CAST(coalesce(sum(points), 0) AS BIGINT) AS points,
    CAST(count(*) FILTER (WHERE points IS NOT NULL AND result = 'W') AS BIGINT) AS wins,
    CAST(count(*) FILTER (WHERE points IS NOT NULL AND result = 'D') AS BIGINT) AS draws,
    CAST(count(*) FILTER (WHERE points IS NOT NULL AND result = 'L') AS BIGINT) AS losses,
    CAST(sum(coalesce(goals_for, 0)) AS BIGINT) AS goals_for,
    CAST(sum(coalesce(goals_against, 0)) AS BIGINT) AS goals_against,
    CAST(sum(coalesce(goal_diff, 0)) AS BIGINT) AS goal_diff,
    CAST(sum(points) AS DOUBLE) / NULLIF(count(points), 0) AS ppg{extra}
FROM results
GROUP BY {keys}
"""


def scored_sides_sql(typed_matches_sql: str, scope: str) -> str:
    """DuckDB SQL for scored side rows of the current ("current") or history ("history") seasons."""
    cond = {
        "current": "m.season = c.current_season",
        "history": "m.season BETWEEN c.current_season - 3 AND c.current_season - 1",
    }[scope]
    return f"""
WITH m AS ({typed_matches_sql}),
scoped AS (
    SELECT m.*, CAST(c.rounds AS BIGINT) AS rounds FROM m JOIN competitions c ON m.competition = c.code WHERE {cond}
),
sides AS (
    SELECT competition, season, match_id, matchday, status, rounds, home_team_id AS team_id,
           away_team_id AS opponent_id, TRUE AS is_home,
           goals_home AS goals_for, goals_away AS goals_against FROM scoped
    UNION ALL
    SELECT competition, season, match_id, matchday, status, rounds, away_team_id AS team_id,
           home_team_id AS opponent_id, FALSE AS is_home,
           goals_away AS goals_for, goals_home AS goals_against FROM scoped
)
SELECT *,
    CASE WHEN status IS NULL OR status = 'FINISHED' THEN goals_for - goals_against END AS goal_diff,
    CASE WHEN status IS NULL OR status = 'FINISHED' THEN
        CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END END AS points,
    CASE WHEN status IS NULL OR status = 'FINISHED' THEN
        CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for = goals_against THEN 'D' ELSE 'L' END END AS result
FROM sides
"""


def standings_sql(typed_matches_sql: str) -> str:
    """DuckDB SQL of ``standings``."""
    body = _MEASURES_SQL.format(keys="competition, season, team_id", extra="")
    return f"WITH results AS ({scored_sides_sql(typed_matches_sql, 'current')}) {body}"


def venue_standings_sql(typed_matches_sql: str) -> str:
    """DuckDB SQL of ``venue_standings``."""
    body = _MEASURES_SQL.format(keys="competition, season, team_id, is_home", extra="")
    body = f"SELECT competition, season, team_id, {', '.join(MEASURES)}, is_home FROM ({body})"
    return f"WITH results AS ({scored_sides_sql(typed_matches_sql, 'history')}) {body}"


def half_standings_sql(typed_matches_sql: str) -> str:
    """DuckDB SQL of ``half_standings``."""
    body = _MEASURES_SQL.format(keys="competition, season, team_id, half", extra="")
    body = f"SELECT competition, season, team_id, {', '.join(MEASURES)}, CAST(half AS INTEGER) AS half FROM ({body})"
    halves = "SELECT *, CASE WHEN matchday * 2 <= rounds THEN 1 ELSE 2 END AS half FROM sided"
    return f"WITH sided AS ({scored_sides_sql(typed_matches_sql, 'current')}), results AS ({halves}) {body}"


def final_tables_sql(typed_matches_sql: str) -> str:
    """DuckDB SQL of ``final_tables``."""
    body = _MEASURES_SQL.format(keys="competition, season, team_id", extra="")
    ranked = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY competition, season
    ORDER BY points DESC, wins DESC, goal_diff DESC, goals_for DESC, team_id ASC) AS INTEGER) AS position
FROM ({body})"""
    sided = scored_sides_sql(typed_matches_sql, "history")
    return f"WITH results AS (SELECT * FROM ({sided}) WHERE team_id IS NOT NULL) {ranked}"
