"""Forecasts: match features, 1X2 probabilities, expected goals, scoreline grids and markets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.expr import (
    attack_defence_xg,
    clamp,
    outcome_probabilities,
    poisson,
    result_label,
    rnd,
)

# Outcome-model constants: scale, draw base, draw divisor, draw floor.
PLAYED_OUTCOME = (20.0, 0.30, 200.0, 0.15)
FIXTURE_OUTCOME = (50.0, 0.30, 250.0, 0.18)
MAX_GOALS = 6
PLACEHOLDER_PREFIX = r"^[WL]"

FEATURE_SIGNALS = {
    # feature name: strength-table column
    "recent_ppg": "recent_ppg",
    "historical_ppg": "historical_ppg",
    "market_value": "market_value_eur",
    "fifa_points": "fifa_points",
    "environment": "environment_score",
    "socioeconomic": "socioeconomic_score",
}


def _side_strength(strength: DataFrame, side: str) -> DataFrame:
    cols = ["team_strength_score", "recent_ppg", "historical_ppg", "market_value_eur", "fifa_points",
            "fifa_rank", "environment_score", "socioeconomic_score"]
    return strength.select("pool_id", F.col("team_name").alias(f"{side}_team"),
                           *[F.col(c).alias(f"{side}__{c}") for c in cols])


def match_features(matches: DataFrame, strength: DataFrame) -> DataFrame:
    """Played matches between two rated teams with both sides' signals and differences."""
    joined = (matches.join(_side_strength(strength, "home"), ["pool_id", "home_team"], "inner")
              .join(_side_strength(strength, "away"), ["pool_id", "away_team"], "inner"))
    diffs = {f"{name}_diff": F.col(f"home__{col}") - F.col(f"away__{col}") for name, col in FEATURE_SIGNALS.items()}
    return joined.select(
        "pool_id", "match_id", "feed_match_no", "match_date", "competition", "home_team", "away_team",
        "home_score", "away_score", "data_source",
        F.col("home__team_strength_score").alias("home_strength"),
        F.col("away__team_strength_score").alias("away_strength"),
        (F.col("home__team_strength_score") - F.col("away__team_strength_score")).alias("strength_diff"),
        diffs["recent_ppg_diff"].alias("recent_ppg_diff"),
        diffs["historical_ppg_diff"].alias("historical_ppg_diff"),
        diffs["market_value_diff"].alias("market_value_diff"),
        diffs["fifa_points_diff"].alias("fifa_points_diff"),
        (F.col("away__fifa_rank") - F.col("home__fifa_rank")).cast("int").alias("fifa_rank_advantage"),
        diffs["environment_diff"].alias("environment_diff"),
        diffs["socioeconomic_diff"].alias("socioeconomic_diff"),
        result_label(F.col("home_score"), F.col("away_score")).alias("match_result"),
    )


def played_match_predictions(features: DataFrame, params=PLAYED_OUTCOME) -> DataFrame:
    """1X2 for played matches; the label reads rounded values and never compares draw with away."""
    d = F.col("strength_diff")
    home, draw, away = outcome_probabilities(d, *params)
    df = features.withColumns({"home_win_prob": rnd(home, 4), "draw_prob": rnd(draw, 4), "away_win_prob": rnd(away, 4)})
    h, x, a = F.col("home_win_prob"), F.col("draw_prob"), F.col("away_win_prob")
    label = F.when(x > h, F.lit("DRAW")).when(h > a, F.lit("HOME_WIN")).otherwise(F.lit("AWAY_WIN"))
    return df.select(
        "pool_id", "match_id", "feed_match_no", "match_date", "competition", "home_team", "away_team",
        "home_score", "away_score", "match_result", "strength_diff", "home_win_prob", "draw_prob",
        "away_win_prob", label.alias("predicted_result"),
        rnd(F.greatest(h, x, a) * 100.0, 2).alias("prediction_confidence"))


def played_match_xg(features: DataFrame, matches: DataFrame) -> DataFrame:
    """xG from the pool's mean home and away goals shifted by the strength difference."""
    means = matches.groupBy("pool_id").agg(F.avg("home_score").alias("_h"), F.avg("away_score").alias("_a"))
    f = clamp(F.col("strength_diff") / 100.0, -0.5, 0.5)
    raw_home = F.greatest(F.col("_h") * (1.0 + f), F.lit(0.2))
    raw_away = F.greatest(F.col("_a") * (1.0 - f), F.lit(0.2))
    df = features.join(means, "pool_id", "left").withColumns({
        "home_xg": rnd(raw_home, 3), "away_xg": rnd(raw_away, 3), "total_xg": rnd(raw_home + raw_away, 3)})
    hx, ax = F.col("home_xg"), F.col("away_xg")
    favourite = F.when(hx > ax, F.col("home_team")).when(hx < ax, F.col("away_team")).otherwise(F.lit("Draw"))
    balance = rnd(clamp(100.0 - 25.0 * F.abs(hx - ax), 0.0, 100.0), 2)
    return df.select("pool_id", "match_id", "feed_match_no", "match_date", "competition", "home_team",
                     "away_team", "home_xg", "away_xg", "total_xg", favourite.alias("expected_favorite"),
                     balance.alias("match_balance_index"))


def fixture_features(fixtures: DataFrame, strength: DataFrame, profile: DataFrame) -> DataFrame:
    """Fixtures between rated teams (placeholders `W…`/`L…` dropped) with strength and profile."""
    def side(df, s, cols):
        return df.select("pool_id", F.col("team_name").alias(f"{s}_team"), *[F.col(c).alias(f"{s}_{c}") for c in cols])
    strength_cols = ["team_strength_score"]
    profile_cols = ["attack_score", "defense_score"]
    return (fixtures
            .filter(~F.col("home_team").rlike(PLACEHOLDER_PREFIX) & ~F.col("away_team").rlike(PLACEHOLDER_PREFIX))
            .join(side(strength, "home", strength_cols), ["pool_id", "home_team"], "inner")
            .join(side(strength, "away", strength_cols), ["pool_id", "away_team"], "inner")
            .join(side(profile, "home", profile_cols), ["pool_id", "home_team"], "left")
            .join(side(profile, "away", profile_cols), ["pool_id", "away_team"], "left"))


def future_match_predictions(features: DataFrame, params=FIXTURE_OUTCOME) -> DataFrame:
    """1X2, favourite, confidence and attack/defence xG for each fixture."""
    d = F.col("home_team_strength_score") - F.col("away_team_strength_score")
    home, draw, away = outcome_probabilities(d, *params)
    df = features.withColumns({"strength_diff": d, "home_win_prob": rnd(home, 4), "draw_prob": rnd(draw, 4),
                               "away_win_prob": rnd(away, 4)})
    h, x, a = F.col("home_win_prob"), F.col("draw_prob"), F.col("away_win_prob")
    home_wins = (h > x) & (h > a)
    away_wins = (a > h) & (a > x)
    label = F.when(home_wins, F.lit("HOME_WIN")).when(away_wins, F.lit("AWAY_WIN")).otherwise(F.lit("DRAW"))
    favourite = F.when(home_wins, F.col("home_team")).when(away_wins, F.col("away_team")).otherwise(F.lit("Draw"))
    hxg, axg = attack_defence_xg(F.col("home_attack_score"), F.col("away_defense_score"),
                                 F.col("away_attack_score"), F.col("home_defense_score"), F.col("strength_diff"))
    df = df.withColumns({"home_xg": hxg, "away_xg": axg})
    return df.select(
        "pool_id", "match_no", "match_date", "home_team", "away_team", "strength_diff",
        "home_win_prob", "draw_prob", "away_win_prob", label.alias("predicted_result"),
        favourite.alias("favorite_team"), rnd(F.greatest(h, x, a) * 100.0, 2).alias("prediction_confidence"),
        "home_xg", "away_xg", rnd(F.col("home_xg") + F.col("away_xg"), 3).alias("total_xg"),
        rnd(clamp(100.0 - 1.2 * F.abs(F.col("strength_diff")), 0.0, 100.0), 2).alias("match_balance_index"))


def grid_cells(home_xg: Column, away_xg: Column, max_goals: int = MAX_GOALS) -> Column:
    """Array of (home_goals, away_goals, probability) for every scoreline 0..max_goals a side."""
    goals = F.sequence(F.lit(0), F.lit(max_goals))
    return F.flatten(F.transform(goals, lambda h: F.transform(goals, lambda a: F.struct(
        h.alias("home_goals"), a.alias("away_goals"),
        (poisson(h, home_xg) * poisson(a, away_xg)).alias("probability")))))


def score_label(h: Column, a: Column) -> Column:
    return F.concat(h.cast("string"), F.lit("x"), a.cast("string"))


def score_grid(predictions: DataFrame, max_goals: int = MAX_GOALS) -> DataFrame:
    """49 independent-Poisson scoreline rows per fixture with both xG; not renormalised."""
    ready = predictions.filter(F.col("home_xg").isNotNull() & F.col("away_xg").isNotNull())
    cells = ready.select("pool_id", "match_no", F.inline(grid_cells(F.col("home_xg"), F.col("away_xg"), max_goals)))
    return cells.select("pool_id", "match_no", F.col("home_goals").cast("int").alias("home_goals"),
                        F.col("away_goals").cast("int").alias("away_goals"),
                        score_label(F.col("home_goals"), F.col("away_goals")).alias("score"), "probability")


def _mass(cells: Column, keep) -> Column:
    return F.aggregate(F.filter(cells, keep), F.lit(0.0), lambda acc, c: acc + c["probability"])


def score_probabilities(predictions: DataFrame, max_goals: int = MAX_GOALS) -> DataFrame:
    """Top five scorelines and goal markets per fixture, computed on the row's own grid.

    The grid lives in an array column, so ranking and summing need no shuffle.
    """
    ready = predictions.filter(F.col("home_xg").isNotNull() & F.col("away_xg").isNotNull())
    cells = grid_cells(F.col("home_xg"), F.col("away_xg"), max_goals)
    ranked = F.slice(F.sort_array(F.transform(cells, lambda c: F.struct(
        (-c["probability"]).alias("neg"), c["home_goals"].alias("h"), c["away_goals"].alias("a"),
        c["probability"].alias("p")))), 1, 5)
    df = ready.withColumn("_cells", cells).withColumn("_top", ranked)
    top = []
    names = ["most_likely_score", "top_2_score", "top_3_score", "top_4_score", "top_5_score"]
    for i, name in enumerate(names):
        cell = F.get(F.col("_top"), i)
        top += [score_label(cell["h"], cell["a"]).alias(name), rnd(cell["p"], 4).alias(f"{name}_prob")]
    c = F.col("_cells")

    def goals(x):
        return x["home_goals"] + x["away_goals"]
    markets = [
        rnd(_mass(c, lambda x: (x["home_goals"] > 0) & (x["away_goals"] > 0)), 4).alias("btts_prob"),
        rnd(_mass(c, lambda x: goals(x) >= 2), 4).alias("over_1_5_prob"),
        rnd(_mass(c, lambda x: goals(x) >= 3), 4).alias("over_2_5_prob"),
        rnd(_mass(c, lambda x: goals(x) >= 4), 4).alias("over_3_5_prob"),
        rnd(_mass(c, lambda x: goals(x) <= 2), 4).alias("under_2_5_prob"),
    ]
    return df.select(
        "pool_id", "match_no", "match_date", "home_team", "away_team", "home_win_prob", "draw_prob",
        "away_win_prob", "favorite_team", "prediction_confidence", "home_xg", "away_xg", "total_xg",
        "match_balance_index", *top, *markets)
