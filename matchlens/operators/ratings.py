"""Team ratings: chronological Elo, blended strength score and attack/defence profile."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.expr import rnd

ELO_START = 1500.0
ELO_HOME_ADVANTAGE = 35.0
ELO_BASE_K = 25.0
ELO_MARGIN_CAP = 4
ELO_MARGIN_STEP = 0.15

# Competition weights: the first listed substring found in the lower-cased
# competition name decides; anything else weighs 1.0.
COMPETITION_WEIGHTS = (
    ("world cup", 1.40),
    ("euro", 1.20),
    ("copa américa", 1.20),
    ("african cup", 1.20),
    ("asian cup", 1.20),
    ("qualification", 1.00),
    ("nations league", 0.90),
    ("friendly", 0.60),
)

# Blend of the seven 0–100 signals into the strength score.
STRENGTH_WEIGHTS = {
    "elo_score": 0.45,
    "fifa_score": 0.23,
    "recent_score": 0.15,
    "market_score": 0.10,
    "historical_score": 0.05,
    "environment_score": 0.01,
    "socioeconomic_score": 0.01,
}
SOCIOECONOMIC_WEIGHTS = {"gdp_per_capita_current_usd": 0.40, "hdi": 0.40, "life_expectancy": 0.20}
IDEAL_ALTITUDE = 500.0

SOURCE_ORDER = {"historical": 0, "worldcup_2026": 1}


def competition_weight(competition: Column, weights=COMPETITION_WEIGHTS) -> Column:
    name = F.lower(competition)
    expr = None
    for needle, w in weights:
        cond = name.contains(needle)
        expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return expr.otherwise(F.lit(1.0))


def elo_inputs(matches: DataFrame) -> DataFrame:
    """Matches with both teams and scores, with their K factor and home result S."""
    gd = F.col("home_score") - F.col("away_score")
    k = (F.lit(ELO_BASE_K) * competition_weight(F.col("competition"))
         * (1.0 + F.least(F.abs(gd), F.lit(ELO_MARGIN_CAP)) * ELO_MARGIN_STEP))
    s = F.when(gd > 0, 1.0).when(gd == 0, 0.5).otherwise(0.0)
    src = F.coalesce(*[F.when(F.col("data_source") == name, F.lit(rank)) for name, rank in SOURCE_ORDER.items()],
                     F.lit(len(SOURCE_ORDER)))
    return (matches.filter(F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
                           & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
            .select("pool_id", "match_date", src.alias("source_rank"),
                    F.coalesce(F.col("match_id"), F.col("feed_match_no").cast("bigint")).alias("seq"),
                    "home_team", "away_team", k.alias("k"), s.alias("s")))


ELO_FOLD_SCHEMA = "pool_id bigint, team string, elo_raw double, matches_played bigint"


def make_elo_fold(start: float = ELO_START, home_advantage: float = ELO_HOME_ADVANTAGE):
    """Build the per-partition Elo fold for `mapInPandas`.

    The fold is a closure so that it ships to Python workers by value; workers
    need only pandas.  Its state is one rating per team of the current pool.
    """
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pool = None
        ratings: dict = {}
        played: dict = {}

        def flush():
            if pool is None or not ratings:
                return None
            teams = list(ratings)
            return pd.DataFrame({"pool_id": [pool] * len(teams), "team": teams,
                                 "elo_raw": [ratings[t] for t in teams],
                                 "matches_played": [played[t] for t in teams]})

        for batch in batches:
            rows = zip(batch["pool_id"].tolist(), batch["home_team"].tolist(), batch["away_team"].tolist(),
                       batch["k"].tolist(), batch["s"].tolist())
            for p, h, a, k, s in rows:
                if p != pool:
                    out = flush()
                    if out is not None:
                        yield out
                    pool, ratings, played = p, {}, {}
                rh = ratings.get(h, start)
                ra = ratings.get(a, start)
                expected = 1.0 / (1.0 + 10.0 ** ((ra - (rh + home_advantage)) / 400.0))
                delta = k * (s - expected)
                ratings[h] = rh + delta
                ratings[a] = ra - delta
                played[h] = played.get(h, 0) + 1
                played[a] = played.get(a, 0) + 1
        out = flush()
        if out is not None:
            yield out
    return fold


def elo_ratings(matches: DataFrame) -> DataFrame:
    """Final Elo rating of every team that played, per pool, over all of its matches.

    Elo is sequential within a pool, so each pool is replayed by one task: the
    rows are hash-partitioned by pool and sorted within partitions (an external
    sort that spills), then folded batch by batch while holding only one rating
    per team.  Pools are independent, so parallelism grows with their number.
    """
    inputs = elo_inputs(matches)
    ordered = (inputs.repartition("pool_id")
               .sortWithinPartitions("pool_id", "match_date", "source_rank", "seq", "home_team", "away_team"))
    return ordered.select("pool_id", "home_team", "away_team", "k", "s").mapInPandas(make_elo_fold(), ELO_FOLD_SCHEMA)


def with_minmax(df: DataFrame, col: str, out: str, fill_zero: bool = False, invert: bool = False) -> DataFrame:
    """100·(x − min)/(max − min) over the pool's roster (or the inverse); zero range gives NULL.

    Normalisation runs over roster teams, at most a few dozen rows per pool, so a
    window partitioned by pool stays small and keeps the plan linear.
    """
    pool = Window.partitionBy("pool_id")
    x = F.coalesce(F.col(col), F.lit(0.0)) if fill_zero else F.col(col)
    lo, hi = F.min(x).over(pool), F.max(x).over(pool)
    num = (hi - x) if invert else (x - lo)
    return df.withColumn(out, F.when(hi != lo, 100.0 * F.try_divide(num, hi - lo)))


def team_elo(matches: DataFrame, dim: DataFrame) -> DataFrame:
    """Elo rating (2 places), matches played and 0–100 Elo score of every roster team, by a full replay."""
    return rated_teams(elo_ratings(matches), dim)


def rated_teams(fold: DataFrame, dim: DataFrame) -> DataFrame:
    """The same from ratings that are known; a roster team without a match keeps the starting rating."""
    teams = dim.select("pool_id", F.col("country_name").alias("team_name"), "iso3")
    rated = (teams.join(fold.withColumnRenamed("team", "team_name"), ["pool_id", "team_name"], "left")
             .select("pool_id", "team_name", "iso3",
                     rnd(F.coalesce(F.col("elo_raw"), F.lit(ELO_START)), 2).alias("elo_rating"),
                     F.coalesce(F.col("matches_played"), F.lit(0)).cast("bigint").alias("matches_played")))
    scored = with_minmax(rated, "elo_rating", "elo_score")
    return scored.withColumn("elo_score", rnd(F.col("elo_score"), 4)).select(
        "pool_id", "team_name", "iso3", "elo_rating", "matches_played", "elo_score")


def team_strength_score(dim: DataFrame, recent: DataFrame, historical: DataFrame, market: DataFrame,
                        ranking: DataFrame, elo: DataFrame, environment: DataFrame,
                        indicators: DataFrame, hdi: DataFrame) -> DataFrame:
    """Seven normalised signals per roster team blended into one 0–100 score."""
    teams = dim.select("pool_id", F.col("country_name").alias("team_name"), "iso3")
    key = ["pool_id", "team_name"]
    df = (teams
          .join(recent.select("pool_id", F.col("team").alias("team_name"),
                              F.col("points_per_game").alias("recent_ppg")), key, "left")
          .join(historical.select("pool_id", F.col("team").alias("team_name"),
                                  F.col("points_per_game").alias("historical_ppg")), key, "left")
          .join(market.select(*key, "market_value_eur"), key, "left")
          .join(ranking.select(*key, "fifa_rank", "fifa_points"), key, "left")
          .join(elo.select(*key, "elo_rating", "elo_score"), key, "left")
          .join(environment.select(*key, "avg_elevation_meters"), key, "left")
          .join(indicators.select(*key, "gdp_per_capita_current_usd", "life_expectancy"), key, "left")
          .join(hdi.select(*key, "hdi"), key, "left"))
    df = with_minmax(df, "recent_ppg", "recent_score")
    df = with_minmax(df, "historical_ppg", "historical_score")
    df = with_minmax(df, "market_value_eur", "market_score")
    df = with_minmax(df, "fifa_points", "fifa_score")
    for c in SOCIOECONOMIC_WEIGHTS:
        df = with_minmax(df, c, f"_mm0_{c}", fill_zero=True)
    socio = sum(F.coalesce(F.col(f"_mm0_{c}"), F.lit(0.0)) * w for c, w in SOCIOECONOMIC_WEIGHTS.items())
    gap = F.abs(F.coalesce(F.col("avg_elevation_meters"), F.lit(0.0)) - IDEAL_ALTITUDE)
    max_gap = F.max(gap).over(Window.partitionBy("pool_id"))
    df = (df.withColumn("environment_score", F.when(max_gap != 0, 100.0 * (1.0 - F.try_divide(gap, max_gap))))
          .withColumn("socioeconomic_score", socio))
    blend = sum(F.coalesce(F.col(c), F.lit(0.0)) * w for c, w in STRENGTH_WEIGHTS.items())
    return df.withColumn("team_strength_score", blend).select(
        "pool_id", "team_name", "iso3", "recent_ppg", "historical_ppg", "market_value_eur", "fifa_rank",
        "fifa_points", "elo_rating", "recent_score", "market_score", "historical_score", "fifa_score",
        "environment_score", "elo_score", "socioeconomic_score", "team_strength_score")


def team_goal_profile(totals: DataFrame, dim: DataFrame, strength: DataFrame, elo: DataFrame) -> DataFrame:
    """Attack and defence scores from scoring rates blended with strength and Elo."""
    rates = totals.groupBy("pool_id", F.col("team").alias("team_name")).agg(
        F.sum("matches_played").alias("matches_played"),
        F.try_divide(F.sum("goals_for"), F.sum("goals_for_known")).alias("goals_for_per_game"),
        F.try_divide(F.sum("goals_against"), F.sum("goals_against_known")).alias("goals_against_per_game"))
    key = ["pool_id", "team_name"]
    teams = dim.select("pool_id", F.col("country_name").alias("team_name"), "iso3")
    df = (teams.join(rates, key, "left")
          .join(strength.select(*key, "team_strength_score"), key, "left")
          .join(elo.select(*key, "elo_rating", "elo_score"), key, "left"))
    df = with_minmax(df, "goals_for_per_game", "goals_for_score", fill_zero=True)
    df = with_minmax(df, "goals_against_per_game", "goals_against_score", fill_zero=True, invert=True)

    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))
    attack = 0.5 * z("goals_for_score") + 0.3 * z("team_strength_score") + 0.2 * z("elo_score")
    defense = 0.5 * z("goals_against_score") + 0.3 * z("team_strength_score") + 0.2 * z("elo_score")
    return df.select(
        "pool_id", "team_name", "iso3",
        F.coalesce(F.col("matches_played"), F.lit(0)).cast("bigint").alias("matches_played"),
        "goals_for_per_game", "goals_against_per_game", "goals_for_score", "goals_against_score",
        "team_strength_score", "elo_rating", "elo_score",
        attack.alias("attack_score"), defense.alias("defense_score"))
