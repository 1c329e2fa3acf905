"""The likeliest roster team for every spelling that no alias resolves."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(text: str | None) -> str | None:
    """A text without case, accents and surplus white space."""
    if text is None:
        return None
    plain = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return " ".join(plain.lower().split())


def folded(text: Column) -> Column:
    """`fold` as a column; meant for distinct names, not for every match."""
    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(fold, na_action="ignore")
    return run(text)


def spelling_counts(results: DataFrame, feed: DataFrame) -> DataFrame:
    """Matches of every spelling per pool and source: distinct ids of results, and listed feed matches."""
    def of(table: DataFrame, source: str, number: str, home: str, away: str) -> DataFrame:
        rows = table.select("pool_id", F.col(number).alias("_number"), F.explode(F.array_distinct(F.array(home, away))).alias("spelling"))
        count = F.count_distinct("_number") if source == "history" else F.count("*")
        return rows.groupBy("pool_id", "spelling").agg(count.alias("match_count")).withColumn("source", F.lit(source))
    return of(results, "history", "match_id", "home_team", "away_team").unionByName(
        of(feed, "feed", "match_no", "team1", "team2"))


def alias_suggestions(mapping: DataFrame, dim: DataFrame, results: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per unresolved spelling: nearest team of its pool, edit distance, similarity and matches affected.

    A spelling is unresolved when its canonical name is no roster team's.  Feed slots
    such as `TBD`, `1A` or `3A/B/C` are no spellings.  Ties go to the smallest name.
    A pool's roster is small and is kept in one array, next to which each spelling
    is compared, so no rows are multiplied.
    """
    spelling = F.col("team_name")
    slot = (F.col("source") == "feed") & (spelling.contains("TBD") | spelling.contains("/") | spelling.rlike("^[0-9]"))
    open_names = (mapping.where(~slot)
                  .join(dim.select("pool_id", F.col("country_name").alias("canonical_name")), ["pool_id", "canonical_name"], "left_anti")
                  .select("pool_id", "source", spelling.alias("spelling"), folded(spelling).alias("_folded")))
    teams = (dim.select("pool_id", "country_name", folded(F.col("country_name")).alias("_team")).groupBy("pool_id")
             .agg(F.collect_list(F.struct(F.col("_team").alias("folded"), F.col("country_name").alias("name"))).alias("_teams")))
    nearest = F.array_min(F.transform("_teams", lambda t: F.struct(
        F.levenshtein(F.col("_folded"), t["folded"]).alias("distance"), t["name"].alias("name"), F.length(t["folded"]).alias("length"))))
    found = open_names.join(teams, "pool_id").withColumn("_nearest", nearest)
    longer = F.greatest(F.length("_folded"), F.col("_nearest.length"))
    return found.join(spelling_counts(results, feed), ["pool_id", "source", "spelling"]).select(
        "pool_id", "source", "spelling", F.col("_nearest.name").alias("suggested_team"), F.col("_nearest.distance").alias("edit_distance"),
        F.when(longer == 0, 1.0).otherwise(1 - F.col("_nearest.distance") / longer).alias("similarity"), "match_count")
