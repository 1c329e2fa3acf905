"""The table graph of the daily forecast and reference-data chains, built lazily.

`Marts` reads the input tables of one folder and exposes every derived table
as a memoised DataFrame property, so each job composes the same plan pieces
and Spark sees one plan per action (shared sub-plans are reused exchanges).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import backtest, conform, context, form, predict, quality, ratings, serving, standings
from matchlens.sources import climate, feed, history, indicators, pages, roster
from matchlens.sources.sinks import shared_dir
from matchlens.tables import Inputs


class Marts:
    """Lazily built tables of one input folder.

    With `materialize` (the default) the tables that many others read —
    the feed, clean matches, Elo, strength, goal profile and fixture forecasts —
    are checkpointed once to the shared checkpoint folder, so every consumer
    reads stored rows instead of replaying the Elo fold and the joins above it.
    """

    def __init__(self, spark: SparkSession, root: str, recent_since: dt.date = form.RECENT_SINCE,
                 as_of: dt.date = serving.NEXT_AS_OF, materialize: bool = True):
        self.spark = spark
        self.root = root
        self.inputs = Inputs(spark, root)
        self.recent_since = recent_since
        self.as_of = as_of
        self.materialize = materialize
        if materialize:
            shared_dir(spark)

    def _pin(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if self.materialize else df

    # Sources ---------------------------------------------------------------
    @cached_property
    def feed_ingest(self) -> feed.FeedIngest:
        return feed.feed_ingest(self.inputs.feed_payloads)

    @cached_property
    def feed(self) -> DataFrame:
        return self._pin(self.feed_ingest.rows)

    @cached_property
    def history(self) -> DataFrame:
        return history.history_load(self.inputs.match_results)

    @cached_property
    def roster_load(self) -> roster.RosterLoad:
        return roster.roster_load(self.inputs.team_roster)

    @property
    def roster(self) -> DataFrame:
        return self.roster_load.valid

    @cached_property
    def hdi_raw(self) -> DataFrame:
        return indicators.hdi_load(self.inputs.hdi_rows)

    @cached_property
    def indicator_load(self) -> indicators.IndicatorLoad:
        return indicators.indicator_load(self.inputs.indicator_payloads, self.inputs.team_roster)

    @cached_property
    def ranking_raw(self) -> DataFrame:
        return pages.ranking_load(self.inputs.source_pages, self.inputs.name_aliases)

    @cached_property
    def squads_raw(self) -> DataFrame:
        return pages.squad_values_load(self.inputs.source_pages)

    @cached_property
    def city_environment(self) -> DataFrame:
        return climate.city_environment(self.inputs.climate_payloads, self.inputs.gazetteer_rows)

    @cached_property
    def host_city_environment(self) -> DataFrame:
        return climate.host_city_environment(self.inputs.climate_payloads, self.inputs.gazetteer_rows)

    # Conformed tables --------------------------------------------------------
    @cached_property
    def team_name_mapping(self) -> DataFrame:
        return conform.team_name_mapping(self.inputs.match_results, self.feed, self.inputs.name_aliases)

    @cached_property
    def matches_clean(self) -> DataFrame:
        return self._pin(conform.matches_clean(self.history, self.feed, self.inputs.name_aliases))

    @cached_property
    def world_cup_fixtures(self) -> DataFrame:
        return conform.world_cup_fixtures(self.feed, self.inputs.name_aliases)

    @cached_property
    def dim_country(self) -> DataFrame:
        return conform.dim_country(self.inputs.team_roster, self.inputs.country_codes)

    # Context ---------------------------------------------------------------
    @cached_property
    def team_ranking(self) -> DataFrame:
        return context.team_ranking(self.dim_country, self.ranking_raw)

    @cached_property
    def team_market_value(self) -> DataFrame:
        return context.team_market_value(self.dim_country, self.squads_raw, self.inputs.name_aliases)

    @cached_property
    def country_latest_indicators(self) -> DataFrame:
        return context.country_latest_indicators(self.indicator_load.rows)

    @cached_property
    def country_latest_hdi(self) -> DataFrame:
        return context.country_latest_hdi(self.hdi_raw)

    @cached_property
    def team_country_indicators(self) -> DataFrame:
        return context.team_country_indicators(self.dim_country, self.country_latest_indicators)

    @cached_property
    def team_hdi(self) -> DataFrame:
        return context.team_hdi(self.dim_country, self.country_latest_hdi)

    @cached_property
    def country_top_cities(self) -> DataFrame:
        return context.country_top_cities(self.inputs.gazetteer_rows, self.inputs.country_codes, self.dim_country)

    @cached_property
    def team_environment_profile(self) -> DataFrame:
        return context.team_environment_profile(self.dim_country, self.country_top_cities, self.city_environment)

    # Form and ratings --------------------------------------------------------
    @cached_property
    def team_match_rows(self) -> DataFrame:
        return form.team_match_rows(self.matches_clean)

    @cached_property
    def team_match_totals(self) -> DataFrame:
        return self._pin(form.team_match_totals(self.team_match_rows, self.recent_since))

    @cached_property
    def team_historical_strength(self) -> DataFrame:
        return form.team_historical_strength(self.team_match_totals)

    @cached_property
    def team_recent_strength(self) -> DataFrame:
        return form.team_recent_strength(self.team_match_totals)

    @cached_property
    def tournament_team_stats(self) -> DataFrame:
        return form.tournament_team_stats(self.feed)

    @cached_property
    def team_elo(self) -> DataFrame:
        return self._pin(ratings.team_elo(self.matches_clean, self.dim_country))

    @cached_property
    def team_strength_score(self) -> DataFrame:
        return self._pin(ratings.team_strength_score(
            self.dim_country, self.team_recent_strength, self.team_historical_strength, self.team_market_value,
            self.team_ranking, self.team_elo, self.team_environment_profile, self.team_country_indicators,
            self.team_hdi))

    @cached_property
    def team_goal_profile(self) -> DataFrame:
        return self._pin(ratings.team_goal_profile(self.team_match_totals, self.dim_country,
                                                   self.team_strength_score, self.team_elo))

    @cached_property
    def group_standings(self) -> DataFrame:
        return standings.group_standings(self.feed, self.inputs.name_aliases, self.roster)

    # Forecasts -------------------------------------------------------------
    @cached_property
    def match_features(self) -> DataFrame:
        return predict.match_features(self.matches_clean, self.team_strength_score)

    @cached_property
    def played_match_predictions(self) -> DataFrame:
        return predict.played_match_predictions(self.match_features)

    @cached_property
    def played_match_xg(self) -> DataFrame:
        return predict.played_match_xg(self.match_features, self.matches_clean)

    @cached_property
    def future_match_predictions(self) -> DataFrame:
        feats = predict.fixture_features(self.world_cup_fixtures, self.team_strength_score, self.team_goal_profile)
        return self._pin(predict.future_match_predictions(feats))

    @cached_property
    def score_grid(self) -> DataFrame:
        return predict.score_grid(self.future_match_predictions)

    @cached_property
    def score_probabilities(self) -> DataFrame:
        return predict.score_probabilities(self.future_match_predictions)

    # Serving ---------------------------------------------------------------
    @cached_property
    def kickoff_labels(self) -> DataFrame:
        return serving.kickoff_labels(self.feed, self.inputs.match_venues)

    @cached_property
    def group_rounds(self) -> DataFrame:
        return serving.group_rounds(self.feed, self.inputs.name_aliases, self.roster)

    @cached_property
    def match_center(self) -> DataFrame:
        return serving.match_center(self.feed, self.inputs.name_aliases, self.roster, self.inputs.match_venues,
                                    self.team_strength_score, self.score_probabilities)

    @cached_property
    def next_matches(self) -> DataFrame:
        return serving.next_matches(self.feed, self.score_probabilities, self.as_of)

    @cached_property
    def next_match_scorelines(self) -> DataFrame:
        return serving.next_match_scorelines(self.next_matches, self.score_probabilities)

    @cached_property
    def team_power_ranking(self) -> DataFrame:
        return serving.team_power_ranking(self.team_strength_score, self.roster, self.team_market_value,
                                          self.team_country_indicators, self.team_hdi,
                                          self.team_environment_profile)

    @cached_property
    def coverage_gaps(self) -> DataFrame:
        return quality.coverage_gaps(self.dim_country, self.team_ranking, self.team_country_indicators,
                                     self.team_market_value, self.matches_clean, self.team_strength_score)

    @cached_property
    def reference_context(self) -> DataFrame:
        """Each roster team's context row from the reference-data chain."""
        key = ["pool_id", "team_name"]
        return (self.team_ranking.select(*key, "iso3", "fifa_rank", "fifa_points")
                .join(self.team_market_value.select(*key, "market_value_eur"), key, "left")
                .join(self.team_country_indicators.select(*key, "gdp_per_capita_current_usd", "life_expectancy"),
                      key, "left")
                .join(self.team_hdi.select(*key, "hdi"), key, "left")
                .join(self.team_environment_profile.select(*key, "avg_elevation_meters", "cities_used"), key, "left")
                .select(*key, "iso3", "fifa_rank", "fifa_points", "market_value_eur", "gdp_per_capita_current_usd",
                        "life_expectancy", "hdi", "avg_elevation_meters", "cities_used"))

    # Model lab -------------------------------------------------------------
    @cached_property
    def model_candidates(self) -> DataFrame:
        return backtest.model_candidates(self.inputs.lab_models)

    @cached_property
    def backtest_matches(self) -> DataFrame:
        return backtest.backtest_matches(self.matches_clean, self.team_strength_score, self.team_goal_profile)

    @cached_property
    def model_predictions(self) -> DataFrame:
        """Per-model forecasts with match context (the stored table keeps fewer columns)."""
        return backtest.model_match_predictions(self.backtest_matches, self.model_candidates)

    @cached_property
    def model_match_predictions(self) -> DataFrame:
        return self.model_predictions.select(*backtest.PREDICTION_COLUMNS)

    @cached_property
    def model_evaluation_summary(self) -> DataFrame:
        return backtest.model_evaluation_summary(backtest.model_match_predictions(
            self.backtest_matches, self.model_candidates, backtest.SUMMARISED_COLUMNS))

    @cached_property
    def model_ablation_summary(self) -> DataFrame:
        return backtest.model_ablation_summary(self.model_evaluation_summary, self.inputs.lab_models)

    @cached_property
    def model_leaderboard(self) -> DataFrame:
        return backtest.model_leaderboard(self.model_evaluation_summary, self.model_candidates)

    @cached_property
    def best_models_per_scope(self) -> DataFrame:
        return backtest.best_models_per_scope(self.model_evaluation_summary)

    @cached_property
    def socio_environment_impact(self) -> DataFrame:
        return backtest.socio_environment_impact(self.model_ablation_summary)

    @cached_property
    def model_component_weights(self) -> DataFrame:
        return backtest.model_component_weights(self.model_candidates)

    @cached_property
    def tournament_model_results(self) -> DataFrame:
        """Forecasts of tournament matches, which are picked before anything is joined to them.

        Spark can't move the filter through the steps of the forecasts by itself.  The
        models are stored first, so that a bad one is an error even without such matches.
        """
        played = self.backtest_matches.filter(F.col("data_source") == conform.SOURCE_TOURNAMENT)
        return backtest.tournament_model_results(backtest.model_match_predictions(played, self._pin(self.model_candidates)))
