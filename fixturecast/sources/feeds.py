"""Landed match and team feeds: snapshots, typing, validation and quality.

A feed row is one element of ``matches[]`` or ``teams[]`` of a landed file,
with the file name, landing time, competition and season of that file. Every
landing is a full snapshot of the file, so the newest landing of each file
holds the current truth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fixturecast.functions.parse import int_text, is_instant_text, is_integer_text, utc_date, utc_instant
from fixturecast.functions.scoring import FINISHED

MATCH_COLUMNS = [
    "competition", "match_id", "season", "matchday", "utc_date", "match_date", "status",
    "home_team_id", "away_team_id", "goals_home", "goals_away",
]
TEAM_COLUMNS = ["competition", "team_id", "season", "team_name", "team_short_name", "team_abbr"]

# Delivered fields checked by validation, in report order, with their paths.
CHECKED_INTEGER_FIELDS = [
    ("id", "id"),
    ("matchday", "matchday"),
    ("homeTeam.id", "homeTeam.id"),
    ("awayTeam.id", "awayTeam.id"),
    ("score.fullTime.home", "score.fullTime.home"),
    ("score.fullTime.away", "score.fullTime.away"),
]


# Oracle SQL (DuckDB) for the typed raw tables, over views named after the
# input tables. Integers are read only from trimmed base-10 text.
TYPED_MATCHES_SQL = """
WITH latest AS (
    SELECT f.* FROM match_feed f
    JOIN (SELECT source_file, max(fetched_at) AS fetched_at FROM match_feed GROUP BY source_file) m
      ON f.source_file = m.source_file AND f.fetched_at = m.fetched_at
)
SELECT
    competition,
    CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS match_id,
    CAST(season AS BIGINT) AS season,
    CASE WHEN regexp_full_match(trim(matchday), '[+-]?[0-9]+') THEN TRY_CAST(trim(matchday) AS BIGINT) END AS matchday,
    status,
    CASE WHEN regexp_full_match(trim("homeTeam".id), '[+-]?[0-9]+') THEN TRY_CAST(trim("homeTeam".id) AS BIGINT) END AS home_team_id,
    CASE WHEN regexp_full_match(trim("awayTeam".id), '[+-]?[0-9]+') THEN TRY_CAST(trim("awayTeam".id) AS BIGINT) END AS away_team_id,
    CASE WHEN regexp_full_match(trim(score."fullTime".home), '[+-]?[0-9]+') THEN TRY_CAST(trim(score."fullTime".home) AS BIGINT) END AS goals_home,
    CASE WHEN regexp_full_match(trim(score."fullTime".away), '[+-]?[0-9]+') THEN TRY_CAST(trim(score."fullTime".away) AS BIGINT) END AS goals_away
FROM latest
"""

TYPED_TEAMS_SQL = """
WITH latest AS (
    SELECT f.* FROM team_feed f
    JOIN (SELECT source_file, max(fetched_at) AS fetched_at FROM team_feed GROUP BY source_file) m
      ON f.source_file = m.source_file AND f.fetched_at = m.fetched_at
), typed AS (
    SELECT competition,
           CASE WHEN regexp_full_match(trim(id), '[+-]?[0-9]+') THEN TRY_CAST(trim(id) AS BIGINT) END AS team_id,
           CAST(season AS BIGINT) AS season, name AS team_name, "shortName" AS team_short_name, tla AS team_abbr
    FROM latest
)
SELECT competition, team_id, season, team_name, team_short_name, team_abbr
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY competition, team_id
        ORDER BY season DESC, team_name DESC NULLS LAST, team_short_name DESC NULLS LAST, team_abbr DESC NULLS LAST
    ) AS rn
    FROM typed WHERE team_id IS NOT NULL
) WHERE rn = 1
"""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root`` as ``name.parquet`` or ``name/``."""
    try:
        return spark.read.parquet(f"{root}/{name}.parquet")
    except AnalysisException:
        return spark.read.parquet(f"{root}/{name}")


def file_latest_landing(feed: DataFrame) -> DataFrame:
    """One row per landed file: its newest landing time.

    A partial aggregate over two columns; its size is the number of landed
    files, not the number of rows.
    """
    return feed.groupBy("source_file").agg(F.max("fetched_at").alias("fetched_at"))


def landings(match_feed: DataFrame, team_feed: DataFrame) -> DataFrame:
    """One row for each landing of a file: (kind, source_file, fetched_at, competition, season)."""
    columns = ["source_file", "fetched_at", "competition", F.col("season").cast("bigint").alias("season")]
    matches, teams = (
        feed.select(F.lit(kind).alias("kind"), *columns).distinct()
        for kind, feed in (("matches", match_feed), ("teams", team_feed))
    )
    return matches.unionByName(teams)


def latest_snapshots(feed: DataFrame) -> DataFrame:
    """Rows of each file's newest landing; older snapshots are dropped.

    A semi join against the per-file maxima. They are broadcast, so the feed is
    not shuffled: one row per season of a competition, where Spark, which
    can't know that, expects as many as the feed has.
    """
    return feed.join(F.broadcast(file_latest_landing(feed)), ["source_file", "fetched_at"], "left_semi")


def landed_until(feed: DataFrame, cutoff) -> DataFrame:
    """Rows landed at or before ``cutoff``, or all rows if it is None."""
    return feed if cutoff is None else feed.where(F.col("fetched_at") <= F.lit(cutoff).cast("timestamp"))


def snapshots_until(feed: DataFrame, cutoff) -> DataFrame:
    """Rows of each file's newest landing at or before ``cutoff``."""
    return latest_snapshots(landed_until(feed, cutoff))


def typed_match_columns() -> list:
    """Typed match columns from a feed row; an unreadable field is NULL alone."""
    ts = utc_instant("utcDate")
    return [
        F.col("competition"),
        int_text("id").alias("match_id"),
        F.col("season").cast("bigint").alias("season"),
        int_text("matchday").alias("matchday"),
        ts.alias("utc_date"),
        utc_date(ts).alias("match_date"),
        F.col("status"),
        int_text("homeTeam.id").alias("home_team_id"),
        int_text("awayTeam.id").alias("away_team_id"),
        int_text("score.fullTime.home").alias("goals_home"),
        int_text("score.fullTime.away").alias("goals_away"),
    ]


def typed_matches(feed: DataFrame) -> DataFrame:
    """The raw matches table: one typed row per element of each file's newest landing.

    Repeated elements stay repeated; competition and season come from the file.
    """
    return match_rows(latest_snapshots(feed))


def match_rows(latest: DataFrame) -> DataFrame:
    """``typed_matches`` of feed rows that hold each file's newest landing alone."""
    return latest.select(*typed_match_columns())


def typed_matches_with_group(feed: DataFrame) -> DataFrame:
    """The raw matches table plus the delivered group label (``group_label``)."""
    return latest_snapshots(feed).select(*typed_match_columns(), F.col("group").alias("group_label"))


def typed_teams(team_feed: DataFrame) -> DataFrame:
    """The raw teams table: each team's row from its newest season.

    Rows of the newest landing of each file whose id is not an integer are
    left out. Names are kept exactly as delivered. ``max`` over a struct led by
    the season is a partial aggregate, so no window sort of the feed is needed.
    """
    return newest_teams(latest_snapshots(team_feed))


def newest_teams(latest: DataFrame) -> DataFrame:
    """``typed_teams`` of feed rows that hold each file's newest landing alone."""
    rows = latest.select(
        "competition",
        int_text("id").alias("team_id"),
        F.struct(
            F.col("season").cast("bigint").alias("season"),
            F.col("name").alias("team_name"),
            F.col("shortName").alias("team_short_name"),
            F.col("tla").alias("team_abbr"),
        ).alias("r"),
    ).where(F.col("team_id").isNotNull())
    newest = rows.groupBy("competition", "team_id").agg(F.max("r").alias("r"))
    return newest.select("competition", "team_id", "r.*")


def failing_fields() -> F.Column:
    """Comma-joined names of the delivered fields that cannot be typed, or NULL."""
    checks = [
        F.when(F.col(path).isNotNull() & ~is_integer_text(F.col(path)), F.lit(name))
        for name, path in CHECKED_INTEGER_FIELDS
    ]
    checks.append(F.when(F.col("utcDate").isNotNull() & ~is_instant_text("utcDate"), F.lit("utcDate")))
    joined = F.concat_ws(",", *checks)
    return F.when(joined != "", joined)


def quarantine_rows(feed: DataFrame) -> DataFrame:
    """Rows of the newest landings with a delivered value that cannot be typed.

    One row per bad input row, with the raw id text and the failing fields.
    """
    return (
        latest_snapshots(feed)
        .select("source_file", "fetched_at", "id", failing_fields().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Per landed snapshot: rows, exact repeats, untyped values, missing teams or scores.

    A row is told from others of its snapshot by the SHA-256 digest of all its
    fields, so that digests are shuffled and not the rows themselves.
    """
    snapshot = ["source_file", "fetched_at"]
    fields = F.to_json(F.struct(*[c for c in feed.columns if c not in snapshot]), {"ignoreNullFields": "false"})
    flags = {
        "bad": failing_fields().isNotNull(),
        "no_id": int_text("id").isNull(),
        "no_team": F.col("homeTeam.id").isNull() | F.col("awayTeam.id").isNull(),
        "no_score": F.coalesce(F.col("status") == FINISHED, F.lit(False))
        & (int_text("score.fullTime.home").isNull() | int_text("score.fullTime.away").isNull()),
    }
    rows = feed.select(*snapshot, F.unhex(F.sha2(fields, 256)).alias("digest"), *[flag.alias(name) for name, flag in flags.items()])
    flagged = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))

    def copies_if(flag: str) -> F.Column:
        return F.sum(F.when(F.col(flag), F.col("copies")).otherwise(F.lit(0))).cast("bigint")

    return flagged.groupBy("source_file", "fetched_at").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        copies_if("bad").alias("bad_rows"),
        copies_if("no_id").alias("null_match_id"),
        copies_if("no_team").alias("missing_team"),
        copies_if("no_score").alias("finished_without_score"),
    )


# Oracle SQL (DuckDB) for the validation reports. A field fails when it is
# present but not a trimmed base-10 integer (or, for utcDate, an instant).
_BAD_FIELDS_SQL = """
concat_ws(',',
    CASE WHEN id IS NOT NULL AND NOT regexp_full_match(trim(id), '[+-]?[0-9]+') THEN 'id' END,
    CASE WHEN matchday IS NOT NULL AND NOT regexp_full_match(trim(matchday), '[+-]?[0-9]+') THEN 'matchday' END,
    CASE WHEN "homeTeam".id IS NOT NULL AND NOT regexp_full_match(trim("homeTeam".id), '[+-]?[0-9]+') THEN 'homeTeam.id' END,
    CASE WHEN "awayTeam".id IS NOT NULL AND NOT regexp_full_match(trim("awayTeam".id), '[+-]?[0-9]+') THEN 'awayTeam.id' END,
    CASE WHEN score."fullTime".home IS NOT NULL AND NOT regexp_full_match(trim(score."fullTime".home), '[+-]?[0-9]+') THEN 'score.fullTime.home' END,
    CASE WHEN score."fullTime".away IS NOT NULL AND NOT regexp_full_match(trim(score."fullTime".away), '[+-]?[0-9]+') THEN 'score.fullTime.away' END,
    CASE WHEN "utcDate" IS NOT NULL AND TRY_CAST("utcDate" AS TIMESTAMPTZ) IS NULL THEN 'utcDate' END
)"""

QUARANTINE_SQL = f"""
WITH latest AS (
    SELECT f.* FROM match_feed f
    JOIN (SELECT source_file, max(fetched_at) AS fetched_at FROM match_feed GROUP BY source_file) m
      ON f.source_file = m.source_file AND f.fetched_at = m.fetched_at
)
SELECT source_file, fetched_at, id, reason
FROM (SELECT *, {_BAD_FIELDS_SQL} AS reason FROM latest)
WHERE reason <> ''
"""

FEED_QUALITY_SQL = f"""
WITH flagged AS (
    SELECT source_file, fetched_at,
        {_BAD_FIELDS_SQL} <> '' AS bad,
        NOT coalesce(regexp_full_match(trim(id), '[+-]?[0-9]+'), FALSE) AS no_id,
        "homeTeam".id IS NULL OR "awayTeam".id IS NULL AS no_team,
        coalesce(status = 'FINISHED', FALSE) AND (
            NOT coalesce(regexp_full_match(trim(score."fullTime".home), '[+-]?[0-9]+'), FALSE)
            OR NOT coalesce(regexp_full_match(trim(score."fullTime".away), '[+-]?[0-9]+'), FALSE)) AS no_score
    FROM match_feed
), distinct_rows AS (
    SELECT source_file, fetched_at, count(*) AS n FROM (SELECT DISTINCT * FROM match_feed) GROUP BY ALL
)
SELECT f.source_file, f.fetched_at,
    CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) - any_value(d.n) AS BIGINT) AS repeated_rows,
    CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS bad_rows,
    CAST(count(*) FILTER (WHERE no_id) AS BIGINT) AS null_match_id,
    CAST(count(*) FILTER (WHERE no_team) AS BIGINT) AS missing_team,
    CAST(count(*) FILTER (WHERE no_score) AS BIGINT) AS finished_without_score
FROM flagged f JOIN distinct_rows d ON f.source_file = d.source_file AND f.fetched_at = d.fetched_at
GROUP BY f.source_file, f.fetched_at
"""
