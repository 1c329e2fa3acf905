"""Model lab: candidate models, per-match backtest forecasts, evaluation, ablations, leaderboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.expr import (
    AWAY_XG_BASE, AWAY_XG_RANGE, HOME_XG_BASE, HOME_XG_RANGE, LOG_LOSS_BOUNDS, clamp, outcome_probabilities, result_label,
    raw_xg, rnd, rnd_all, xg_base,
)
from matchlens.functions.spread import spread
from matchlens.operators.predict import MAX_GOALS

COMPONENTS = ("recent", "market", "historical", "fifa", "elo", "environment", "socioeconomic")
COMPONENT_LABELS = ("Recent", "Market", "Historical", "Fifa", "Elo", "Environment", "Socioeconomic")
STRENGTH_COMPONENT_COLUMNS = {
    "recent": "recent_score", "market": "market_score", "historical": "historical_score", "fifa": "fifa_score",
    "elo": "elo_score", "environment": "environment_score", "socioeconomic": "socioeconomic_score",
}
SCOPE_ALL = "all_matches"
SCOPES = (SCOPE_ALL, "historical", "worldcup_2026")
NEUTRAL_PROFILE = 50.0

CANDIDATE_COLUMNS = [
    "model_id", "model_name", "model_family", "description", "probability_scale", "draw_base",
    "draw_diff_divisor", "draw_floor", *[f"weight_{c}" for c in COMPONENTS],
]


def model_candidates(models: DataFrame) -> DataFrame:
    """Normalise each model's seven weights to sum to one; fail on a sum ≤ 0.

    The check is an expression (`raise_error`), so a bad model stops the job
    before anything downstream is written.
    """
    raw = {c: F.coalesce(F.try_element_at(F.col("weights"), F.lit(c)), F.lit(0.0)) for c in COMPONENTS}
    total = sum(raw.values())
    checked = F.when(total > 0, total).otherwise(
        F.raise_error(F.concat(F.lit("model weights must sum to more than 0: "), F.col("model_id"))))
    df = models.withColumn("_total", checked)
    return df.select(
        "model_id", "model_name", "model_family", "description", "probability_scale", "draw_base",
        "draw_diff_divisor", "draw_floor",
        *[(raw[c] / F.col("_total")).alias(f"weight_{c}") for c in COMPONENTS])


def backtest_matches(matches: DataFrame, strength: DataFrame, profile: DataFrame) -> DataFrame:
    """Played matches between rated teams with both sides' components, attack and defence."""
    # All a team brings is joined first, so every match is joined twice only.
    teams = strength.join(profile.select("pool_id", "team_name", "attack_score", "defense_score"),
                          ["pool_id", "team_name"], "left")
    signals = {**STRENGTH_COMPONENT_COLUMNS, "attack": "attack_score", "defense": "defense_score"}

    def side(s: str) -> DataFrame:
        cols = [F.col(col).alias(f"{s}_{name}") for name, col in signals.items()]
        # Hashing the few teams spares sorting all matches for either join.
        return teams.select("pool_id", F.col("team_name").alias(f"{s}_team"), *cols).hint("shuffle_hash")

    df = (matches.join(side("home"), ["pool_id", "home_team"], "inner")
          .join(side("away"), ["pool_id", "away_team"], "inner"))
    per_side = [f"{s}_{c}" for s in ("home", "away") for c in (*COMPONENTS, "attack", "defense")]
    return df.select(
        "pool_id", "match_id", "feed_match_no", "data_source", "match_date", "home_team", "away_team",
        "home_score", "away_score", result_label(F.col("home_score"), F.col("away_score")).alias("actual_result"),
        *per_side)


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail with a clear message when df has no rows."""
    if df.isEmpty():
        raise ValueError(f"{what} has no rows")
    return df


def _mode_goals(lam: Column, max_goals: int = MAX_GOALS) -> Column:
    """Most likely count of a Poisson(λ) on 0..max_goals; at an integer λ the smaller of the tie."""
    return F.least(F.greatest(F.ceil(lam) - 1, F.lit(0)), F.lit(max_goals)).cast("int")


def _separately(df: DataFrame) -> DataFrame:
    """The same rows, with what follows compiled apart from what is before.

    Spark fuses neighbouring steps into one method, and the JVM leaves methods over
    8 KB uncompiled, which makes every row several times slower.  Unpacking a struct
    ends the fused part without moving a row.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


CONTEXT_COLUMNS = [
    "model_id", "model_name", "pool_id", "match_id", "feed_match_no", "data_source", "match_date",
    "home_team", "away_team", "home_score", "away_score", "actual_result",
]
FORECAST_COLUMNS = [
    *CONTEXT_COLUMNS, "strength_diff", "home_win_prob", "draw_prob", "away_win_prob", "predicted_result", "prediction_confidence",
    "home_xg", "away_xg", "predicted_home_goals", "predicted_away_goals", "result_hit", "score_result_hit",
    "score_hit", "actual_draw", "draw_hit", "winner_hit_non_draw", "goal_mae", "goal_diff_mae",
    "actual_result_probability", "log_loss", "brier_score",
]


def model_match_predictions(backtest: DataFrame, candidates: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every model's forecast and error metrics for every backtest match.

    `columns` names those to return, all by default.  Copying a column for every
    forecast takes longer than computing many of them, so summaries ask for few.

    Candidate tables are small, so Spark makes the product a broadcast join
    generated inside each match partition; the scoreline grid is never
    materialised, because its most likely cell separates by side (the mode of
    each Poisson).
    """
    # The product multiplies each match row by the number of models; spread the
    # matches first, so the expanded rows are produced in parallel even when the
    # input arrived in few partitions.
    matches = spread(backtest, "pool_id", "match_id", "feed_match_no")

    # The attack and defence factors of expected goals do not depend on the
    # model: compute them once per match, before the product, which also keeps
    # the per-model code small enough for the JVM to compile.
    def profile(c: str) -> Column:
        v = F.coalesce(F.col(c), F.lit(0.0))
        return F.when(v == 0, F.lit(NEUTRAL_PROFILE)).otherwise(v)
    # A missing component counts as 0; filling it here makes the columns
    # non-nullable, so the product's strength sums carry no null checks.
    matches = matches.withColumns({
        "_home_xg_base": xg_base(HOME_XG_BASE, profile("home_attack"), profile("away_defense")),
        "_away_xg_base": xg_base(AWAY_XG_BASE, profile("away_attack"), profile("home_defense")),
        **{f"{side}_{c}": F.coalesce(F.col(f"{side}_{c}"), F.lit(0.0))
           for side in ("home", "away") for c in COMPONENTS},
    })
    df = matches.join(candidates, how="cross")

    # Each step below reads the columns of the step before, so every value is
    # computed once per row instead of being re-derived inside later columns.
    def strength(side: str) -> Column:
        return sum(F.col(f"weight_{c}") * F.col(f"{side}_{c}") for c in COMPONENTS)
    df = df.withColumn("_d", strength("home") - strength("away"))
    home, draw, away = outcome_probabilities(F.col("_d"), F.col("probability_scale"), F.col("draw_base"),
                                             F.col("draw_diff_divisor"), F.col("draw_floor"))
    df = df.withColumns({"_ph": home, "_px": draw, "_pa": away,
                         "home_xg": raw_xg(F.col("_home_xg_base"), F.col("_d"), 1.0, HOME_XG_RANGE),
                         "away_xg": raw_xg(F.col("_away_xg_base"), F.col("_d"), -1.0, AWAY_XG_RANGE)})
    columns = FORECAST_COLUMNS if columns is None else columns
    context = [c for c in CONTEXT_COLUMNS if c in (*columns, "home_score", "away_score", "actual_result")]
    df = _separately(df.select(*context, "_d", "_ph", "_px", "_pa", "home_xg", "away_xg"))
    ph, px, pa = F.col("_ph"), F.col("_px"), F.col("_pa")
    label = (F.when((ph >= px) & (ph >= pa), F.lit("HOME_WIN"))
             .when(px >= pa, F.lit("DRAW")).otherwise(F.lit("AWAY_WIN")))
    df = df.select(*context, F.col("_d").alias("strength_diff"), ph.alias("home_win_prob"), px.alias("draw_prob"),
                   pa.alias("away_win_prob"), label.alias("predicted_result"),
                   (F.greatest(ph, px, pa) * 100.0).alias("prediction_confidence"), "home_xg", "away_xg")
    df = rnd_all(df, {"strength_diff": 4, "home_win_prob": 4, "draw_prob": 4, "away_win_prob": 4,
                      "prediction_confidence": 2, "home_xg": 3, "away_xg": 3})
    df = _separately(df.withColumns({"predicted_home_goals": _mode_goals(F.col("home_xg")),
                                     "predicted_away_goals": _mode_goals(F.col("away_xg"))}))
    actual = F.col("actual_result")
    drawn = actual == "DRAW"
    score_result = result_label(F.col("predicted_home_goals"), F.col("predicted_away_goals"))
    p_actual = (F.when(actual == "HOME_WIN", F.col("home_win_prob"))
                .when(actual == "DRAW", F.col("draw_prob")).otherwise(F.col("away_win_prob")))
    df = df.withColumns({"result_hit": (F.col("predicted_result") == actual).cast("double"),
                         "actual_result_probability": p_actual})
    hit = F.col("result_hit")
    lo, hi = LOG_LOSS_BOUNDS

    def sq(p: Column, outcome: str) -> Column:
        return F.pow(p - (actual == outcome).cast("double"), 2)
    df = df.withColumns({
        "score_result_hit": (score_result == actual).cast("double"),
        "score_hit": ((F.col("predicted_home_goals") == F.col("home_score"))
                      & (F.col("predicted_away_goals") == F.col("away_score"))).cast("double"),
        "actual_draw": drawn.cast("double"),
        "draw_hit": F.when(drawn, hit),
        "winner_hit_non_draw": F.when(~drawn, hit),
        "goal_mae": (F.abs(F.col("predicted_home_goals") - F.col("home_score"))
                     + F.abs(F.col("predicted_away_goals") - F.col("away_score"))).cast("double"),
        "goal_diff_mae": F.abs((F.col("predicted_home_goals") - F.col("predicted_away_goals"))
                               - (F.col("home_score") - F.col("away_score"))).cast("double"),
        "log_loss": -F.log(clamp(F.col("actual_result_probability"), lo, hi)),
        "brier_score": sq(F.col("home_win_prob"), "HOME_WIN") + sq(F.col("draw_prob"), "DRAW")
        + sq(F.col("away_win_prob"), "AWAY_WIN"),
    })
    return df.select(*columns)


PREDICTION_COLUMNS = [
    "model_id", "pool_id", "match_id", "feed_match_no", "data_source", "actual_result", "strength_diff",
    "home_win_prob", "draw_prob", "away_win_prob", "predicted_result", "prediction_confidence", "home_xg",
    "away_xg", "predicted_home_goals", "predicted_away_goals", "result_hit", "score_result_hit", "score_hit",
    "actual_draw", "draw_hit", "winner_hit_non_draw", "goal_mae", "goal_diff_mae", "actual_result_probability",
    "log_loss", "brier_score",
]


SUMMARY_METRICS = [
    "actual_draw", "result_hit", "score_result_hit", "winner_hit_non_draw", "draw_hit", "score_hit", "goal_mae",
    "goal_diff_mae", "log_loss", "brier_score", "prediction_confidence",
]
SUMMARISED_COLUMNS = ["model_id", "model_name", "data_source", *SUMMARY_METRICS]


def model_evaluation_summary(predictions: DataFrame) -> DataFrame:
    """Aggregates per (scope, model) over all matches and per data source, ranked per scope.

    Every row is added once, to the sums of its model and data source; the scopes are
    rolled up from those few sums.  The name is a key of these sums, because Spark
    sorts all rows for an aggregate that holds a string.
    """
    sums = predictions.groupBy("model_id", "model_name", "data_source").agg(
        F.count(F.lit(1)).alias("matches"),
        *(F.sum(m).alias(f"{m}_sum") for m in SUMMARY_METRICS), *(F.count(m).alias(f"{m}_count") for m in SUMMARY_METRICS))
    scoped = sums.withColumn("evaluation_scope", F.explode(F.array(F.lit(SCOPE_ALL), F.col("data_source"))))

    def mean(metric: str) -> Column:
        return F.try_divide(F.sum(f"{metric}_sum"), F.sum(f"{metric}_count"))

    def percent(metric: str) -> Column:
        return rnd(mean(metric) * 100.0, 2)
    summary = scoped.filter(F.col("evaluation_scope").isin(*SCOPES)).groupBy("evaluation_scope", "model_id").agg(
        F.first("model_name", ignorenulls=True).alias("model_name"),
        F.sum("matches").alias("matches_evaluated"),
        F.sum("actual_draw_sum").cast("bigint").alias("draw_matches"),
        percent("result_hit").alias("result_accuracy"),
        percent("score_result_hit").alias("result_accuracy_from_score"),
        percent("winner_hit_non_draw").alias("winner_accuracy_non_draw"),
        percent("draw_hit").alias("draw_accuracy"),
        percent("score_hit").alias("exact_score_accuracy"),
        rnd(mean("goal_mae"), 3).alias("avg_goal_mae"),
        rnd(mean("goal_diff_mae"), 3).alias("avg_goal_diff_mae"),
        rnd(mean("log_loss"), 4).alias("avg_log_loss"),
        rnd(mean("brier_score"), 4).alias("avg_brier_score"),
        rnd(mean("prediction_confidence"), 2).alias("avg_prediction_confidence"))
    w = Window.partitionBy("evaluation_scope").orderBy(
        F.col("result_accuracy").desc_nulls_last(), F.col("avg_log_loss").asc_nulls_last(),
        F.col("avg_goal_mae").asc_nulls_last(), F.col("model_id").asc())
    return summary.withColumn("performance_rank", F.row_number().over(w).cast("int")).select(
        "evaluation_scope", "model_id", "model_name", "matches_evaluated", "draw_matches", "result_accuracy",
        "result_accuracy_from_score", "winner_accuracy_non_draw", "draw_accuracy", "exact_score_accuracy",
        "avg_goal_mae", "avg_goal_diff_mae", "avg_log_loss", "avg_brier_score", "avg_prediction_confidence",
        "performance_rank")


ABLATION_METRICS = {
    # metric: decimals of its delta
    "result_accuracy": 2,
    "exact_score_accuracy": 2,
    "avg_goal_mae": 3,
    "avg_log_loss": 4,
    "avg_brier_score": 4,
}


def model_ablation_summary(summary: DataFrame, models: DataFrame) -> DataFrame:
    """Variant − base on five metrics per scope for each declared ablation pair."""
    pairs = (models.filter(F.col("base_model_id").isNotNull())
             .select("comparison_label", F.col("base_model_id"), F.col("model_id").alias("variant_model_id")))
    metrics = list(ABLATION_METRICS)
    base = summary.select("evaluation_scope", F.col("model_id").alias("base_model_id"),
                          *[F.col(m).alias(f"base_{m}") for m in metrics])
    variant = summary.select("evaluation_scope", F.col("model_id").alias("variant_model_id"),
                             *[F.col(m).alias(f"variant_{m}") for m in metrics])
    joined = pairs.join(base, "base_model_id", "inner").join(variant, ["evaluation_scope", "variant_model_id"],
                                                              "inner")
    cols = []
    for m, places in ABLATION_METRICS.items():
        cols += [f"base_{m}", f"variant_{m}", rnd(F.col(f"variant_{m}") - F.col(f"base_{m}"), places).alias(f"delta_{m}")]
    out = joined.select("comparison_label", "evaluation_scope", "base_model_id", "variant_model_id", *cols)
    return out.select(
        "*",
        (F.col("delta_result_accuracy") > 0).alias("accuracy_improved"),
        (F.col("delta_exact_score_accuracy") > 0).alias("exact_score_improved"),
        (F.col("delta_avg_goal_mae") < 0).alias("goal_mae_improved"),
        (F.col("delta_avg_log_loss") < 0).alias("log_loss_improved"))


def model_leaderboard(summary: DataFrame, candidates: DataFrame) -> DataFrame:
    return (summary.select("evaluation_scope", "model_id", "performance_rank", "result_accuracy", "avg_log_loss",
                           "avg_goal_mae")
            .join(candidates.select("model_id", "model_family", "description",
                                    *[f"weight_{c}" for c in COMPONENTS]), "model_id", "left")
            .select("evaluation_scope", "model_id", "performance_rank", "result_accuracy", "avg_log_loss",
                    "avg_goal_mae", "model_family", "description", *[f"weight_{c}" for c in COMPONENTS]))


def best_models_per_scope(summary: DataFrame, k: int = 5) -> DataFrame:
    return (summary.filter(F.col("performance_rank") <= k)
            .select("evaluation_scope", "performance_rank", "model_id", "model_name", "result_accuracy",
                    "avg_log_loss", "avg_goal_mae"))


def socio_environment_impact(ablation: DataFrame) -> DataFrame:
    return (ablation.select("evaluation_scope", "comparison_label", *[f"delta_{m}" for m in ABLATION_METRICS],
                            "accuracy_improved", "exact_score_improved", "goal_mae_improved", "log_loss_improved")
            .orderBy("evaluation_scope", "comparison_label"))


def model_component_weights(candidates: DataFrame) -> DataFrame:
    """Seven rows per model: component label and normalised weight."""
    entries = F.array(*[F.struct(F.lit(label).alias("component"), F.col(f"weight_{c}").alias("weight"))
                        for c, label in zip(COMPONENTS, COMPONENT_LABELS)])
    return candidates.select("model_id", "model_name", F.inline(entries))


def tournament_model_results(predictions: DataFrame) -> DataFrame:
    """Every model's forecasts for finished tournament matches, newest first, then by model name."""
    return (predictions.filter(F.col("data_source") == "worldcup_2026")
            .select("model_id", "model_name", "pool_id", "feed_match_no", "match_date", "home_team", "away_team",
                    "home_score", "away_score", "actual_result", "predicted_result", "home_win_prob", "draw_prob",
                    "away_win_prob", "predicted_home_goals", "predicted_away_goals", "result_hit", "log_loss")
            .orderBy(F.col("match_date").desc(), F.col("model_name").asc()))
