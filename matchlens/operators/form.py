"""Team records: per-team match rows, all-time and recent form, tournament table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.expr import round_half_up_ratio
from matchlens.sources.feed import FINISHED

RECENT_SINCE = dt.date(2023, 1, 1)

STRENGTH_COLUMNS = [
    "pool_id", "team", "matches_played", "wins", "draws", "losses", "goals_for", "goals_against",
    "goal_difference", "win_rate", "points_per_game",
]


def _side(side: str, team: str, opponent: str, gf: str, ga: str):
    return F.struct(
        F.lit(side).alias("side"), F.col(team).alias("team"), F.col(opponent).alias("opponent"),
        F.col(gf).alias("goals_for"), F.col(ga).alias("goals_against"))


def team_match_rows(matches: DataFrame) -> DataFrame:
    """Two team-perspective rows per match from one scan (no union of two scans)."""
    sides = matches.select(
        "pool_id", "match_id", "feed_match_no", "match_date", "competition", "data_source",
        F.inline(F.array(_side("home", "home_team", "away_team", "home_score", "away_score"),
                         _side("away", "away_team", "home_team", "away_score", "home_score"))))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return (sides.filter(F.col("team").isNotNull())
            .withColumns({
                "win": (gf > ga).cast("int"),
                "draw": (gf == ga).cast("int"),
                "loss": (gf < ga).cast("int"),
            })
            .withColumn("points", F.col("win") * 3 + F.col("draw")))


def team_match_totals(rows: DataFrame, since: dt.date = RECENT_SINCE) -> DataFrame:
    """Sums over each team's matches since a date and over its others.

    Records and scoring rates all follow from these few rows, so the matches are read once.
    """
    return rows.groupBy("pool_id", "team", (F.col("match_date") >= F.lit(since)).alias("recent")).agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum("win").alias("wins"),
        F.sum("draw").alias("draws"),
        F.sum("loss").alias("losses"),
        F.sum("goals_for").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"),
        F.count("goals_for").alias("goals_for_known"),
        F.count("goals_against").alias("goals_against_known"))


def team_record(totals: DataFrame) -> DataFrame:
    """Per (pool, team): played, W/D/L, goals, win rate and points per game (4 places)."""
    sums = ("matches_played", "wins", "draws", "losses", "goals_for", "goals_against")
    agg = totals.groupBy("pool_id", "team").agg(*(F.sum(c).alias(c) for c in sums))
    return agg.select(
        "pool_id", "team", "matches_played", "wins", "draws", "losses", "goals_for", "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
        round_half_up_ratio(F.col("wins"), F.col("matches_played"), 4).alias("win_rate"),
        round_half_up_ratio(F.col("wins") * 3 + F.col("draws"), F.col("matches_played"), 4).alias("points_per_game"),
    )


def team_historical_strength(totals: DataFrame) -> DataFrame:
    return team_record(totals)


def team_recent_strength(totals: DataFrame) -> DataFrame:
    return team_record(totals.filter("recent"))


def tournament_team_stats(feed: DataFrame) -> DataFrame:
    """Tournament table on the feed's own spellings over finished matches."""
    finished = feed.filter(F.col("status") == FINISHED).select(
        "pool_id", "match_no", "team1", "team2", "home_goals", "away_goals")
    rows = finished.select(
        "pool_id",
        F.inline(F.array(
            F.struct(F.col("team1").alias("team"), F.col("home_goals").alias("gf"), F.col("away_goals").alias("ga")),
            F.struct(F.col("team2").alias("team"), F.col("away_goals").alias("gf"), F.col("home_goals").alias("ga")))))
    rows = rows.filter(F.col("team").isNotNull())
    gf, ga = F.col("gf"), F.col("ga")
    agg = rows.groupBy("pool_id", F.col("team").alias("selecao")).agg(
        F.count(F.lit(1)).alias("jogos"),
        F.sum((gf > ga).cast("int")).cast("bigint").alias("vitorias"),
        F.sum((gf == ga).cast("int")).cast("bigint").alias("empates"),
        F.sum((gf < ga).cast("int")).cast("bigint").alias("derrotas"),
        F.sum(gf).cast("bigint").alias("gols_pro"),
        F.sum(ga).cast("bigint").alias("gols_contra"),
    )
    return agg.select("pool_id", "selecao", "jogos", "vitorias", "empates", "derrotas", "gols_pro", "gols_contra",
                      (F.col("vitorias") * 3 + F.col("empates")).alias("pontos"),
                      (F.col("gols_pro") - F.col("gols_contra")).alias("saldo"))
