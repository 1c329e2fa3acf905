"""Dashboard-ready views: kickoff labels, group rounds, match centre, next matches, power ranking."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.expr import pct
from matchlens.functions.names import conform_names
from matchlens.sources.feed import SCHEDULED

TO_BE_DEFINED = "A definir"
NEXT_AS_OF = dt.date(2026, 7, 1)
NEXT_COUNT = 2
MATCHES_PER_ROUND = 2
SCORE_COLUMNS = ("most_likely_score", "top_2_score", "top_3_score", "top_4_score", "top_5_score")
MARKET_COLUMNS = ("btts_prob", "over_1_5_prob", "over_2_5_prob", "over_3_5_prob", "under_2_5_prob")
FLAG_URL_PREFIX = "https://flagcdn.com/w320/"
FLAG_URL_SUFFIX = ".png"

# Host-country display names: lower-cased source spellings, display name.
HOST_COUNTRY_NAMES = (
    (("usa", "united states", "united states of america"), "Estados Unidos"),
    (("mexico", "méxico"), "México"),
    (("canada", "canadá"), "Canadá"),
)


def match_key(date: Column, home: Column, away: Column) -> Column:
    """`yyyy-MM-dd|home|away` in feed spelling; NULL if any part is NULL."""
    return F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit("|"), home, F.lit("|"), away)


def match_label(home: Column, away: Column) -> Column:
    return F.concat(home, F.lit(" x "), away)


def _venues(venues: DataFrame) -> DataFrame:
    """One venue per (pool, match key), the first in order with NULL last, so the join cannot multiply feed rows."""
    fields = ("stadium", "city", "host_country", "offset_hours")
    order = F.struct(*(part for f in fields for part in (F.col(f).isNull().alias(f"no_{f}"), F.col(f))))
    return (venues.groupBy("pool_id", "match_key").agg(F.min(order).alias("_v"))
            .select("pool_id", "match_key", *(f"_v.{f}" for f in fields)))


def kickoff_labels(feed: DataFrame, venues: DataFrame) -> DataFrame:
    """Venue and display kickoff per feed match, shifted by the venue's hour offset."""
    keyed = feed.withColumn("match_key", match_key(F.col("match_date"), F.col("team1"), F.col("team2")))
    joined = keyed.join(_venues(venues), ["pool_id", "match_key"], "left")
    offset = F.coalesce(F.col("offset_hours"), F.lit(0)).cast("int")
    t = F.col("kickoff_time")
    has_time = t.isNotNull() & (F.trim(t) != "")
    clock = F.substring(t, 1, 5)
    valid_clock = clock.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]$")
    stamp = F.to_timestamp_ntz(F.concat(F.date_format("match_date", "yyyy-MM-dd"), F.lit(" "), clock),
                               F.lit("yyyy-MM-dd HH:mm"))
    shifted = F.when(has_time & valid_clock, stamp) + F.make_dt_interval(F.lit(0), offset)
    midnight = F.col("match_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), offset)
    date_label = F.when(has_time & valid_clock, F.date_format(shifted, "dd/MM/yyyy")).otherwise(
        F.date_format(midnight, "dd/MM/yyyy"))
    time_label = F.when(has_time, F.date_format(shifted, "HH:mm"))
    label = F.when(time_label.isNotNull(), F.concat(date_label, F.lit(" • "), time_label)).otherwise(
        F.date_format("match_date", "dd/MM/yyyy"))
    return joined.select(
        "pool_id", "match_no", "match_key",
        F.coalesce("stadium", F.lit(TO_BE_DEFINED)).alias("stadium"),
        F.coalesce("city", F.lit(TO_BE_DEFINED)).alias("city"),
        F.coalesce("host_country", F.lit(TO_BE_DEFINED)).alias("host_country"),
        offset.alias("offset_hours"),
        date_label.alias("kickoff_date_label"),
        time_label.alias("kickoff_time_label"),
        label.alias("kickoff_label"))


def _feed_groups(feed: DataFrame, aliases: DataFrame, roster: DataFrame) -> DataFrame:
    """Feed rows with conformed sides and the group of the home team, else the away team."""
    named = conform_names(feed, {"home_team": "team1", "away_team": "team2"}, aliases, "feed")
    groups = roster.select("pool_id", "team_name", "group_name")
    home = groups.withColumnsRenamed({"team_name": "home_team", "group_name": "_home_group"})
    away = groups.withColumnsRenamed({"team_name": "away_team", "group_name": "_away_group"})
    return (named.join(home, ["pool_id", "home_team"], "left")
            .join(away, ["pool_id", "away_team"], "left")
            .withColumn("group_name", F.coalesce("_home_group", "_away_group"))
            .withColumn("match_label", match_label(F.col("team1"), F.col("team2"))))


def group_rounds(feed: DataFrame, aliases: DataFrame, roster: DataFrame) -> DataFrame:
    """Round number of each group match: two matches per round, in kickoff order."""
    grouped = _feed_groups(feed, aliases, roster).filter(F.col("group_name").isNotNull())
    w = Window.partitionBy("pool_id", "group_name").orderBy(
        F.col("match_date").asc(), F.col("kickoff_time").asc_nulls_last(), F.col("match_label").asc(),
        F.col("match_no").asc())
    rounds = grouped.withColumn("round_number", F.ceil(F.row_number().over(w) / MATCHES_PER_ROUND).cast("int"))
    return rounds.select(
        "pool_id", "match_no", "group_name",
        F.concat(F.lit("Grupo "), F.col("group_name")).alias("group_label"),
        "match_label", "round_number",
        F.concat(F.col("round_number").cast("string"), F.lit("ª Rodada")).alias("round_label"))


def host_country_display(col: Column) -> Column:
    key = F.lower(F.coalesce(col, F.lit("")))
    expr = None
    for spellings, name in HOST_COUNTRY_NAMES:
        cond = key.isin(*spellings)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.coalesce(col, F.lit(TO_BE_DEFINED)))


def match_center(feed: DataFrame, aliases: DataFrame, roster: DataFrame, venues: DataFrame,
                 strength: DataFrame, scores: DataFrame) -> DataFrame:
    """One wide row per feed match for the dashboard.

    Keys, labels, status and goals; group and round; kickoff and venue; flags
    and display names; both sides' world rank, Elo and strength; and, for upcoming
    fixtures, the forecast probabilities, xG, five likeliest scorelines and goal
    markets with percentage columns.
    Forecasts join on (pool, match number), so two fixtures on the same day
    between the same teams cannot swap forecasts.
    """
    base = _feed_groups(feed, aliases, roster)
    rounds = group_rounds(feed, aliases, roster).select("pool_id", "match_no", "round_number", "round_label")
    kick = kickoff_labels(feed, venues).drop("match_key")
    teams = roster.select("pool_id", "team_name", "team_name_pt", "iso2")
    home = teams.withColumnsRenamed({"team_name": "home_team", "team_name_pt": "_home_pt", "iso2": "_home_iso2"})
    away = teams.withColumnsRenamed({"team_name": "away_team", "team_name_pt": "_away_pt", "iso2": "_away_iso2"})
    ratings = {"fifa_rank": "fifa_rank", "elo_rating": "elo_rating", "team_strength_score": "strength_score"}
    home_s, away_s = (strength.select("pool_id", F.col("team_name").alias(f"{side}_team"),
                                      *(F.col(c).alias(f"{side}_{name}") for c, name in ratings.items()))
                      for side in ("home", "away"))
    scorelines = [c for name in SCORE_COLUMNS for c in (name, f"{name}_prob")]
    forecast = scores.select(
        "pool_id", "match_no", "home_win_prob", "draw_prob", "away_win_prob", "favorite_team",
        "prediction_confidence", "home_xg", "away_xg", "total_xg", "match_balance_index",
        *scorelines, *MARKET_COLUMNS)
    df = (base.join(rounds, ["pool_id", "match_no"], "left")
          .join(kick, ["pool_id", "match_no"], "left")
          .join(home, ["pool_id", "home_team"], "left")
          .join(away, ["pool_id", "away_team"], "left")
          .join(home_s, ["pool_id", "home_team"], "left")
          .join(away_s, ["pool_id", "away_team"], "left")
          .join(forecast, ["pool_id", "match_no"], "left"))
    home_pt = F.coalesce("_home_pt", "team1")
    away_pt = F.coalesce("_away_pt", "team2")
    country = host_country_display(F.col("host_country"))

    def flag(iso2):
        return F.concat(F.lit(FLAG_URL_PREFIX), F.col(iso2), F.lit(FLAG_URL_SUFFIX))
    return df.select(
        "pool_id", "match_no",
        match_key(F.col("match_date"), F.col("team1"), F.col("team2")).alias("match_key"),
        "match_label",
        match_label(home_pt, away_pt).alias("match_label_pt"),
        match_label(home_pt, away_pt).alias("match_label_full_pt"),
        "round", "match_date", "kickoff_time", "status", "team1", "team2", "home_team", "away_team",
        "home_goals", "away_goals",
        "group_name", F.concat(F.lit("Grupo "), F.col("group_name")).alias("group_label"),
        "round_number", "round_label",
        "kickoff_date_label", "kickoff_time_label", "kickoff_label",
        "stadium", "city", country.alias("host_country"),
        F.concat("city", F.lit(", "), country).alias("city_country_label"), "offset_hours",
        flag("_home_iso2").alias("home_flag_url"), flag("_away_iso2").alias("away_flag_url"),
        *(f"{side}_{name}" for name in ratings.values() for side in ("home", "away")),
        "home_win_prob", "draw_prob", "away_win_prob",
        pct(F.col("home_win_prob")).alias("home_win_pct"),
        pct(F.col("draw_prob")).alias("draw_pct"),
        pct(F.col("away_win_prob")).alias("away_win_pct"),
        "favorite_team", "prediction_confidence", "home_xg", "away_xg", "total_xg", "match_balance_index",
        *scorelines, pct(F.col("most_likely_score_prob")).alias("most_likely_score_pct"),
        *MARKET_COLUMNS, *(pct(F.col(c)).alias(c.replace("_prob", "_pct")) for c in MARKET_COLUMNS),
        (F.col("status") == SCHEDULED).alias("is_scheduled"),
    )


def next_matches(feed: DataFrame, scores: DataFrame, as_of: dt.date = NEXT_AS_OF, n: int = NEXT_COUNT) -> DataFrame:
    """The first n scheduled matches on or after as_of per pool, with their forecast."""
    upcoming = (feed.filter((F.col("status") == SCHEDULED) & (F.col("match_date") >= F.lit(as_of)))
                .withColumn("match_label", match_label(F.col("team1"), F.col("team2"))))
    w = Window.partitionBy("pool_id").orderBy(
        F.col("match_date").asc(), F.col("kickoff_time").asc_nulls_last(), F.col("match_label").asc(),
        F.col("match_no").asc())
    first = upcoming.withColumn("next_rank", F.row_number().over(w).cast("int")).filter(F.col("next_rank") <= n)
    forecast = scores.select("pool_id", "match_no", "home_win_prob", "draw_prob", "away_win_prob", "home_xg",
                             "away_xg", "most_likely_score")
    return (first.join(forecast, ["pool_id", "match_no"], "left")
            .select("pool_id", "next_rank", "match_no", "match_date", "match_label", "home_win_prob",
                    "draw_prob", "away_win_prob", "home_xg", "away_xg", "most_likely_score"))


def next_match_scorelines(next_rows: DataFrame, scores: DataFrame) -> DataFrame:
    """The five most likely scorelines of each next match as rows with percentages."""
    ranked = F.array(*[F.struct(F.lit(i + 1).alias("score_rank"), F.col(c).alias("score"),
                                F.col(f"{c}_prob").alias("score_prob")) for i, c in enumerate(SCORE_COLUMNS)])
    cols = [c for name in SCORE_COLUMNS for c in (name, f"{name}_prob")]
    rows = (next_rows.select("pool_id", "match_no")
            .join(scores.select("pool_id", "match_no", *cols), ["pool_id", "match_no"], "inner")
            .select("pool_id", "match_no", F.inline(ranked))
            .filter(F.col("score").isNotNull()))
    pct_half_up = F.round(F.col("score_prob").cast("decimal(20,8)") * 100, 2).cast("double")
    return rows.select("pool_id", "match_no", F.col("score_rank").cast("int").alias("score_rank"), "score",
                       "score_prob", pct_half_up.alias("score_prob_pct"))


def team_power_ranking(strength: DataFrame, roster: DataFrame, market: DataFrame, indicators: DataFrame,
                       hdi: DataFrame, environment: DataFrame) -> DataFrame:
    """Roster teams ranked by strength (NULL last, then name) with context columns."""
    key = ["pool_id", "team_name"]
    w = Window.partitionBy("pool_id").orderBy(F.col("team_strength_score").desc_nulls_last(),
                                              F.col("team_name").asc())
    return (strength.select(*key, "team_strength_score")
            .withColumn("strength_rank", F.row_number().over(w).cast("int"))
            .join(roster.select(*key, "group_name", "iso2"), key, "left")
            .join(market.select(*key, "players_count", "avg_age"), key, "left")
            .join(indicators.select(*key, "gdp_per_capita_current_usd"), key, "left")
            .join(hdi.select(*key, "hdi"), key, "left")
            .join(environment.select(*key, "avg_temperature_annual", "avg_elevation_meters"), key, "left")
            .select("pool_id", "strength_rank", "team_name", "team_strength_score", "group_name", "iso2",
                    "players_count", "avg_age", "gdp_per_capita_current_usd", "hdi", "avg_temperature_annual",
                    "avg_elevation_meters"))
