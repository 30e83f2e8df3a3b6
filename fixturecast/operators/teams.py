"""The team dimension and name lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Badge images are addressed as base + upper-case abbreviation + ".png".
DEFAULT_BADGE_BASE = "https://img.example/badges/"


def canonical_teams(teams: DataFrame, overrides: DataFrame) -> DataFrame:
    """Each team's newest-season names with hand-kept corrections applied.

    A non-NULL override short name or abbreviation replaces the feed's; the
    full name is never overridden. A team with several override rows takes one
    of them (the greatest, so reruns agree).
    """
    fix = overrides.groupBy("competition", "team_id").agg(
        F.max(F.struct("team_short_name", "team_abbr")).alias("o")
    )
    t = teams.alias("t")
    return t.join(fix.alias("f"), ["competition", "team_id"], "left").select(
        "competition",
        "team_id",
        F.col("t.season").alias("season_source"),
        F.col("t.team_name"),
        F.coalesce(F.col("f.o.team_short_name"), F.col("t.team_short_name")).alias("team_short_name"),
        F.coalesce(F.col("f.o.team_abbr"), F.col("t.team_abbr")).alias("team_abbr"),
    )


def attach_names(df: DataFrame, canonical: DataFrame, opponent: bool = True) -> DataFrame:
    """Adds ``team_name`` (and ``opponent_name``) by (competition, id).

    Unknown ids keep their row with a NULL name. The team dimension has one
    row per team, so the joins never fan out.
    """
    names = canonical.select("competition", "team_id", "team_name")
    out = df.join(names, ["competition", "team_id"], "left")
    if opponent:
        # The same lookup table on the build side of both joins, so Spark
        # builds (and broadcasts) it once and reuses it for the opponent.
        o = names.alias("o")
        cond = (out["competition"] == F.col("o.competition")) & (out["opponent_id"] == F.col("o.team_id"))
        out = out.join(o, cond, "left").select(
            *[out[c] for c in out.columns], F.col("o.team_name").alias("opponent_name")
        )
    return out


def team_directory(matches: DataFrame, canonical: DataFrame, badge_base: str = DEFAULT_BADGE_BASE) -> DataFrame:
    """Distinct teams that appear in a match, with names and badge address."""
    ids = matches.select(
        "competition", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")
    ).where(F.col("team_id").isNotNull()).distinct()
    c = canonical.select("competition", "team_id", "team_name", "team_short_name", "team_abbr")
    abbr = F.col("team_abbr")
    return ids.join(c, ["competition", "team_id"], "left").select(
        "competition", "team_id", "team_name", "team_short_name", "team_abbr",
        F.lower(abbr).alias("abbr_lower"),
        F.when(abbr.isNotNull(), F.concat(F.lit(badge_base), F.upper(abbr), F.lit(".png"))).alias("badge_url"),
    )
