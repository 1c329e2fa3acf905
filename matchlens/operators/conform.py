"""Conformed dimensions and facts: name mapping, clean matches, fixtures, country dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.names import alias_lookup, name_key
from matchlens.functions.names import conform_names
from matchlens.sources.feed import FINISHED

WORLD_CUP_COMPETITION = "FIFA World Cup 2026"
SOURCE_HISTORY = "historical"
SOURCE_TOURNAMENT = "worldcup_2026"
SOURCE_FIXTURE = "future_fixture"

MATCHES_CLEAN_COLUMNS = [
    "match_id", "feed_match_no", "pool_id", "match_date", "competition", "home_team", "away_team",
    "home_score", "away_score", "city", "country", "neutral", "data_source",
]


def team_name_mapping(results: DataFrame, feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every spelling seen per pool and source with its canonical name."""
    history = (results.select("pool_id", F.explode(F.array("home_team", "away_team")).alias("team_name"))
               .withColumn("source", F.lit("history")))
    tournament = (feed.select("pool_id", F.explode(F.array("team1", "team2")).alias("team_name"))
                  .withColumn("source", F.lit("feed")))
    spellings = (history.unionByName(tournament).filter(F.col("team_name").isNotNull()).distinct())
    lookups = (alias_lookup(aliases, "history").withColumn("source", F.lit("history"))
               .unionByName(alias_lookup(aliases, "feed").withColumn("source", F.lit("feed"))))
    return (spellings.withColumn("_alias_key", name_key(F.col("team_name")))
            .join(lookups, ["pool_id", "source", "_alias_key"], "left")
            .select("pool_id", "source", "team_name",
                    F.coalesce(F.col("_canonical"), F.trim(F.col("team_name"))).alias("canonical_name")))


def matches_clean(history: DataFrame, feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Scored history rows and finished feed rows in one table, names conformed.

    Nothing is deduplicated across the two parts: a tournament match present in
    both sources appears twice.
    """
    hist = conform_names(
        history.filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull()),
        {"_home": "home_team", "_away": "away_team"}, aliases, "history")
    hist = hist.select(
        "match_id", F.lit(None).cast("int").alias("feed_match_no"), "pool_id", "match_date",
        F.col("tournament").alias("competition"),
        F.col("_home").alias("home_team"), F.col("_away").alias("away_team"),
        "home_score", "away_score", "city", "country", "neutral",
        F.lit(SOURCE_HISTORY).alias("data_source"))
    finished = conform_names(feed.filter(F.col("status") == FINISHED),
                             {"_home": "team1", "_away": "team2"}, aliases, "feed")
    finished = finished.select(
        F.lit(None).cast("bigint").alias("match_id"), F.col("match_no").alias("feed_match_no"), "pool_id",
        "match_date", F.lit(WORLD_CUP_COMPETITION).alias("competition"),
        F.col("_home").alias("home_team"), F.col("_away").alias("away_team"),
        F.col("home_goals").alias("home_score"), F.col("away_goals").alias("away_score"),
        F.lit(None).cast("string").alias("city"), F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("boolean").alias("neutral"),
        F.lit(SOURCE_TOURNAMENT).alias("data_source"))
    return hist.unionByName(finished)


def world_cup_fixtures(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Scheduled feed matches between named teams (no `TBD`, `1A` or `3A/B/C` slots)."""
    def known(c):
        col = F.col(c)
        return (col.isNotNull() & ~col.contains("TBD") & ~col.contains("/") & ~col.rlike(r"^[0-9]"))
    upcoming = feed.filter(F.lower(F.col("status")).isin("agendado", "scheduled") & known("team1") & known("team2"))
    named = conform_names(upcoming, {"home_team": "team1", "away_team": "team2"}, aliases, "feed")
    return named.select("pool_id", "match_no", "match_date",
                        F.lit(WORLD_CUP_COMPETITION).alias("competition"),
                        "home_team", "away_team", "status",
                        F.lit(SOURCE_FIXTURE).alias("data_source"))


def dim_country(roster: DataFrame, country_codes: DataFrame) -> DataFrame:
    """One row per distinct roster team; iso3 from an override name match, else a plain one."""
    teams = roster.filter(F.col("team_name").isNotNull()).select("pool_id", "team_name").distinct()
    codes = (country_codes.groupBy(F.lower("country_name").alias("_key"))
             .agg(F.min(F.when(F.col("is_override"), F.col("iso3"))).alias("_override"),
                  F.min(F.when(~F.col("is_override"), F.col("iso3"))).alias("_plain")))
    return (teams.withColumn("_key", F.lower("team_name"))
            .join(codes, "_key", "left")
            .select("pool_id", F.col("team_name").alias("country_name"),
                    F.coalesce("_override", "_plain").alias("iso3"),
                    F.lit(True).alias("is_world_cup_team")))
