"""Group tables of the tournament."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.names import conform_names

FINISHED_STATUSES = ("finalizado", "complete", "completed")
QUALIFYING_POSITIONS = 2

STANDINGS_COLUMNS = [
    "pool_id", "group_name", "group_position", "team_name", "played", "wins", "draws", "losses",
    "goals_for", "goals_against", "goal_difference", "points", "qualification_status",
]


def scored_feed_rows(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Two team rows per finished, scored feed match, names conformed with `feed` aliases."""
    done = feed.filter(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
                       & F.lower(F.col("status")).isin(*FINISHED_STATUSES))
    named = conform_names(done, {"_home": "team1", "_away": "team2"}, aliases, "feed")
    return named.select(
        "pool_id",
        F.inline(F.array(
            F.struct(F.col("_home").alias("team_name"), F.col("home_goals").alias("gf"), F.col("away_goals").alias("ga")),
            F.struct(F.col("_away").alias("team_name"), F.col("away_goals").alias("gf"), F.col("home_goals").alias("ga")))))


def group_standings(feed: DataFrame, aliases: DataFrame, roster: DataFrame) -> DataFrame:
    """Per valid roster team: record over all finished matches, position in its group and zone."""
    rows = scored_feed_rows(feed, aliases)
    gf, ga = F.col("gf"), F.col("ga")
    record = rows.groupBy("pool_id", "team_name").agg(
        F.count(F.lit(1)).alias("played"),
        F.sum((gf > ga).cast("int")).alias("wins"),
        F.sum((gf == ga).cast("int")).alias("draws"),
        F.sum((gf < ga).cast("int")).alias("losses"),
        F.sum(gf).alias("goals_for"),
        F.sum(ga).alias("goals_against"))
    counts = ["played", "wins", "draws", "losses", "goals_for", "goals_against"]
    table = (roster.select("pool_id", "team_name", "group_name")
             .join(record, ["pool_id", "team_name"], "left")
             .select("pool_id", "group_name", "team_name",
                     *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
             .withColumn("goal_difference", F.col("goals_for") - F.col("goals_against"))
             .withColumn("points", F.col("wins") * 3 + F.col("draws")))
    w = Window.partitionBy("pool_id", "group_name").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(),
        F.col("wins").desc(), F.col("team_name").asc())
    ranked = table.withColumn("group_position", F.row_number().over(w).cast("int"))
    zone = F.when(F.col("group_position") <= QUALIFYING_POSITIONS, F.lit("CLASSIFICATION_ZONE")).otherwise(
        F.lit("RISK_ZONE"))
    return ranked.withColumn("qualification_status", zone).select(*STANDINGS_COLUMNS)
