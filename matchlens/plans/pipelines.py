"""The three scheduled pipelines and the table-maintenance jobs they rely on.

* `daily_forecast_run`: readiness check, then feed and history to ratings,
  forecasts, standings and serving tables, then the serving views.
* `reference_data_load`: roster validation, then rankings, squad values,
  indicators, HDI, top cities and climate, returning each team's context.
* `model_lab_run`: dependency check, then the backtest of every candidate
  model, the summary and ablation tables, and the lab views.

Every stage writes its layer table with `LayerStore.overwrite`, and downstream
stages read the written table, so each table is computed once per run and a
rerun (or a restart after a stop) rewrites the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import backtest, conform, context, elo_state, form, predict, quality, ratings, serving, standings
from matchlens.plans.marts import Marts
from matchlens.sources import feed as feed_source
from matchlens.sources.sinks import LayerStore, publish_views
from matchlens.tables import INPUT_TABLES

DAILY_INPUTS = ("match_results", "feed_payloads", "name_aliases", "team_roster", "country_codes", "source_pages",
                "indicator_payloads", "hdi_rows", "gazetteer_rows", "climate_payloads", "match_venues")

SERVING_VIEWS = {
    "mart.vw_match_center": "SELECT * FROM mart.match_center",
    "mart.vw_next_match": "SELECT * FROM mart.next_matches",
    "mart.vw_next_match_score_probabilities": "SELECT * FROM mart.next_match_scorelines",
    "mart.vw_team_power_ranking": "SELECT * FROM mart.team_power_ranking",
    "mart.vw_group_standings": "SELECT * FROM mart.group_standings",
    "mart.vw_score_probabilities": "SELECT * FROM mart.score_probabilities",
    "mart.vw_future_match_predictions": "SELECT * FROM mart.future_match_predictions",
    "mart.vw_team_strength": "SELECT * FROM mart.team_strength_score",
}


def daily_forecast_run(spark: SparkSession, root: str, as_of: dt.date = serving.NEXT_AS_OF,
                       store: LayerStore | None = None) -> DataFrame:
    """Run the daily chain over the whole input; return the fixture scoreline table."""
    report = quality.table_readiness(spark, root, DAILY_INPUTS, rows_required=())
    quality.assert_ready(report)
    store = store or LayerStore(spark)
    m = Marts(spark, root, as_of=as_of)
    w = store.overwrite

    ingest = m.feed_ingest
    w(ingest.quarantine, "raw.feed_quarantine")
    feed = w(ingest.rows.select(*feed_source.FEED_COLUMNS), "raw.tournament_matches")
    aliases = m.inputs.name_aliases
    history = w(m.history, "staging.historical_matches")
    w(conform.team_name_mapping(m.inputs.match_results, feed, aliases), "staging.team_name_mapping")
    matches = w(conform.matches_clean(history, feed, aliases), "staging.matches_clean")
    rows = form.team_match_rows(matches)
    totals = form.team_match_totals(rows, m.recent_since).checkpoint()
    recent = w(form.team_recent_strength(totals), "mart.team_recent_strength")
    historical = w(form.team_historical_strength(totals), "mart.team_historical_strength")
    dim = m.dim_country
    elo = w(ratings.rated_teams(elo_state.stored_ratings(matches, store), dim), "mart.team_elo")
    strength = w(ratings.team_strength_score(dim, recent, historical, m.team_market_value, m.team_ranking, elo,
                                             m.team_environment_profile, m.team_country_indicators, m.team_hdi),
                 "mart.team_strength_score")
    profile = w(ratings.team_goal_profile(totals, dim, strength, elo), "mart.team_goal_profile")
    features = w(predict.match_features(matches, strength), "mart.match_features")
    w(predict.played_match_predictions(features), "mart.match_predictions")
    w(predict.played_match_xg(features, matches), "mart.match_xg")
    fixtures = w(conform.world_cup_fixtures(feed, aliases), "staging.world_cup_fixtures")
    future = w(predict.future_match_predictions(predict.fixture_features(fixtures, strength, profile)),
               "mart.future_match_predictions")
    scores = w(predict.score_probabilities(future), "mart.score_probabilities")
    w(standings.group_standings(feed, aliases, m.roster), "mart.group_standings")
    upcoming = w(serving.next_matches(feed, scores, as_of), "mart.next_matches")
    w(serving.next_match_scorelines(upcoming, scores), "mart.next_match_scorelines")
    w(serving.match_center(feed, aliases, m.roster, m.inputs.match_venues, strength, scores), "mart.match_center")
    w(serving.team_power_ranking(strength, m.roster, m.team_market_value, m.team_country_indicators, m.team_hdi,
                                 m.team_environment_profile), "mart.team_power_ranking")
    publish_views(spark, SERVING_VIEWS)
    return scores.select("pool_id", "match_no", "match_date", "home_team", "away_team", "home_win_prob",
                         "draw_prob", "away_win_prob", "home_xg", "away_xg", "most_likely_score", "btts_prob",
                         "over_2_5_prob")


def reference_data_load(spark: SparkSession, root: str, store: LayerStore | None = None) -> DataFrame:
    """Validate the roster, load every reference table, return each team's context row."""
    store = store or LayerStore(spark)
    m = Marts(spark, root)
    w = store.overwrite
    w(m.roster_load.quarantine, "raw.roster_quarantine")
    w(m.roster, "raw.tournament_teams")
    dim = w(m.dim_country, "mart.dim_country")
    ranking = w(m.ranking_raw, "raw.team_ranking")
    squads = w(m.squads_raw, "raw.team_market_value")
    indicator_rows = w(m.indicator_load.rows, "raw.country_indicators")
    hdi_rows = w(m.hdi_raw, "raw.hdi_indicators")
    top = w(context.country_top_cities(m.inputs.gazetteer_rows, m.inputs.country_codes, dim),
            "raw.country_top_cities")
    city_env = w(m.city_environment, "raw.city_environment")
    key = ["pool_id", "team_name"]
    team_ranking = w(context.team_ranking(dim, ranking), "mart.team_ranking")
    market = w(context.team_market_value(dim, squads, m.inputs.name_aliases), "mart.team_market_value")
    indicators = w(context.team_country_indicators(dim, context.country_latest_indicators(indicator_rows)),
                   "mart.team_country_indicators")
    hdi = w(context.team_hdi(dim, context.country_latest_hdi(hdi_rows)), "mart.team_hdi")
    env = w(context.team_environment_profile(dim, top, city_env), "mart.team_environment_profile")
    return (team_ranking.select(*key, "iso3", "fifa_rank", "fifa_points")
            .join(market.select(*key, "market_value_eur"), key, "left")
            .join(indicators.select(*key, "gdp_per_capita_current_usd", "life_expectancy"), key, "left")
            .join(hdi.select(*key, "hdi"), key, "left")
            .join(env.select(*key, "avg_elevation_meters", "cities_used"), key, "left")
            .select(*key, "iso3", "fifa_rank", "fifa_points", "market_value_eur", "gdp_per_capita_current_usd",
                    "life_expectancy", "hdi", "avg_elevation_meters",
                    F.coalesce("cities_used", F.lit(0)).cast("bigint").alias("cities_used")))


LAB_VIEWS = {
    "experiments.vw_all_prediction_models": "SELECT * FROM experiments.model_leaderboard",
    "experiments.vw_best_prediction_models":
        "SELECT * FROM experiments.model_leaderboard WHERE performance_rank <= 5",
    "experiments.vw_socio_environment_impact":
        "SELECT * FROM experiments.model_ablation_summary ORDER BY evaluation_scope, comparison_label",
    "experiments.vw_model_component_weights": "SELECT * FROM experiments.model_component_weights",
    "experiments.vw_worldcup_model_results":
        "SELECT * FROM experiments.model_match_details WHERE data_source = 'worldcup_2026'",
}


def model_lab_run(spark: SparkSession, root: str, store: LayerStore | None = None, marts: Marts | None = None) -> DataFrame:
    """Backtest every candidate model; publish leaderboard and ablation results; return the summary.

    The strength, goal-profile and clean-match tables are (re)written from
    `root` first; if one of them would have no rows, the run fails before any write.
    With `marts`, tables that it has already built are not built again.
    """
    store = store or LayerStore(spark)
    m = marts or Marts(spark, root)
    deps = {"mart.team_strength_score": m.team_strength_score, "mart.team_goal_profile": m.team_goal_profile,
            "staging.matches_clean": m.matches_clean}
    empty = [name for name, df in deps.items() if df.isEmpty()]
    if empty:
        raise RuntimeError(f"model lab dependencies are empty: {', '.join(empty)}")
    tables = {name: store.overwrite(df, name) for name, df in deps.items()}
    w = store.overwrite
    candidates = w(backtest.model_candidates(m.inputs.lab_models), "experiments.model_candidates")
    matches = backtest.require_rows(
        backtest.backtest_matches(tables["staging.matches_clean"], tables["mart.team_strength_score"],
                                  tables["mart.team_goal_profile"]), "backtest_matches")
    predictions = store.evolve(backtest.model_match_predictions(matches, candidates), "experiments.model_match_details")
    w(predictions.select(*backtest.PREDICTION_COLUMNS), "experiments.model_match_predictions")
    summary = store.evolve(backtest.model_evaluation_summary(predictions), "experiments.model_evaluation_summary")
    store.evolve(backtest.model_ablation_summary(summary, m.inputs.lab_models), "experiments.model_ablation_summary")
    w(backtest.model_leaderboard(summary, candidates), "experiments.model_leaderboard")
    w(backtest.model_component_weights(candidates), "experiments.model_component_weights")
    publish_views(spark, LAB_VIEWS)
    return summary.select("evaluation_scope", "model_id", "matches_evaluated", "result_accuracy", "avg_log_loss",
                          "avg_goal_mae", "performance_rank")


def layer_table_overwrite(spark: SparkSession, root: str, store: LayerStore | None = None) -> DataFrame:
    """Overwrite the clean-match table twice under a dependent view; return the view.

    The view is created after the first write and still resolves after the
    second, because the second replaces rows without recreating the table.
    """
    store = store or LayerStore(spark)
    matches = Marts(spark, root).matches_clean
    store.overwrite(matches.filter(F.col("data_source") == "historical"), "staging.matches_clean_layer")
    publish_views(spark, {"staging.vw_matches_clean_layer":
                          "SELECT data_source, count(*) AS matches FROM staging.matches_clean_layer "
                          "GROUP BY data_source"})
    store.overwrite(matches, "staging.matches_clean_layer")
    return spark.table("staging.vw_matches_clean_layer")


def table_schema_evolve(spark: SparkSession, root: str, store: LayerStore | None = None) -> DataFrame:
    """Write the summary table narrow, then evolve it with the full column set; return it.

    The first write holds the rank columns only; the second adds the missing
    aggregate columns with ALTER TABLE and replaces the rows.  Both read the stored
    summary, so that the forecasts behind it are made once.
    """
    store = store or LayerStore(spark)
    summary = store.evolve(Marts(spark, root).model_evaluation_summary, "experiments.model_evaluation_summary")
    store.evolve(summary.select("evaluation_scope", "model_id", "performance_rank"),
                 "experiments.model_evaluation_summary_evolving")
    return store.evolve(summary, "experiments.model_evaluation_summary_evolving")


def publish_serving_views(spark: SparkSession, root: str, store: LayerStore | None = None) -> DataFrame:
    """Write the serving and model-lab tables, recreate their views and list these with row counts."""
    store = store or LayerStore(spark)
    m = Marts(spark, root)
    model_lab_run(spark, root, store, m)
    store.overwrite(m.team_strength_score, "mart.team_strength_score")
    store.overwrite(m.group_standings, "mart.group_standings")
    store.overwrite(m.future_match_predictions, "mart.future_match_predictions")
    store.overwrite(m.score_probabilities, "mart.score_probabilities")
    store.overwrite(m.next_matches, "mart.next_matches")
    store.overwrite(m.next_match_scorelines, "mart.next_match_scorelines")
    store.overwrite(m.match_center, "mart.match_center")
    store.overwrite(m.team_power_ranking, "mart.team_power_ranking")
    names = publish_views(spark, SERVING_VIEWS | LAB_VIEWS)
    counts = None
    for name in names:
        part = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


__all__ = ["daily_forecast_run", "reference_data_load", "model_lab_run", "layer_table_overwrite",
           "table_schema_evolve", "publish_serving_views", "INPUT_TABLES"]
