"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

A job reads the landed tables of `root`, builds its result from the shared
table graph (`Marts`), writes the layer table its step owns where it has one,
and returns the result as a DataFrame.  Jobs that write return the table read
back, so callers see exactly what was stored.
"""

from __future__ import annotations

import hashlib

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from matchlens.operators import alias_search, backtest, duplicates, elo_state, goal_model, odds, quality, ratings, walk_forward, weight_fit
from matchlens.plans.marts import Marts
from matchlens.sources import feed as feed_source
from matchlens.sources.gazetteer import gazetteer_load
from matchlens.sources.html import html_table_rows
from matchlens.sources.sinks import LayerStore, shared_dir
from matchlens.tables import Inputs


def _store(spark: SparkSession) -> LayerStore:
    return LayerStore(spark)


def _write(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return _store(spark).overwrite(df, name)


# Sources ---------------------------------------------------------------------

def run_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the latest valid feed snapshot per pool; quarantine unusable payloads."""
    m = Marts(spark, root)
    _write(spark, m.feed_ingest.quarantine, "raw.feed_quarantine")
    return _write(spark, m.feed.select(*feed_source.FEED_COLUMNS), "raw.tournament_matches")


def run_feed_csv_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the flattened feed as UTF-8 CSV part files with a header and read them back."""
    target = path or f"{shared_dir(spark)}/exports-{spark.sparkContext.applicationId}/tournament_matches_csv"
    feed_source.export_feed_csv(Marts(spark, root).feed, target)
    return feed_source.read_feed_csv(spark, target)


def run_history_load(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, Marts(spark, root).history, "staging.historical_matches")


def run_roster_load(spark: SparkSession, root: str) -> DataFrame:
    m = Marts(spark, root)
    _write(spark, m.roster_load.quarantine, "raw.roster_quarantine")
    return _write(spark, m.roster, "raw.tournament_teams")


def run_gazetteer_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all places of the landed archives; keep unusable archives and lines apart."""
    load = gazetteer_load(Inputs(spark, root).table("gazetteer_archives"))
    _write(spark, load.bad_archives, "raw.gazetteer_archive_quarantine")
    _write(spark, load.bad_lines, "raw.gazetteer_line_quarantine")
    return _write(spark, load.places, "raw.gazetteer_places")


def run_hdi_load(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, Marts(spark, root).hdi_raw, "raw.hdi_indicators")


def run_indicator_load(spark: SparkSession, root: str) -> DataFrame:
    load = Marts(spark, root).indicator_load
    _write(spark, load.skipped, "raw.indicator_skipped_payloads")
    return _write(spark, load.rows, "raw.country_indicators")


def run_ranking_load(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, Marts(spark, root).ranking_raw, "raw.team_ranking")


def run_squad_values_load(spark: SparkSession, root: str) -> DataFrame:
    stored = _write(spark, Marts(spark, root).squads_raw, "raw.team_market_value")
    return stored.drop("page_row")


def run_html_table_rows(spark: SparkSession, root: str, table_index: int = 0) -> DataFrame:
    """Header-keyed rows of the table_index-th table of every landed page."""
    return html_table_rows(Inputs(spark, root).source_pages, table_index)


def run_city_environment(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, Marts(spark, root).city_environment, "raw.city_environment")


def run_host_city_environment(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).host_city_environment


# Conformed tables --------------------------------------------------------------

def run_team_name_mapping(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).team_name_mapping


def run_matches_clean(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, Marts(spark, root).matches_clean, "staging.matches_clean")


def run_duplicate_matches(spark: SparkSession, root: str) -> DataFrame:
    """Find matches held more than once, and write the clean match table without the surplus copies."""
    numbered = duplicates.numbered_copies(Marts(spark, root).matches_clean)
    _write(spark, duplicates.without_copies(numbered), "staging.matches_without_copies")
    return duplicates.duplicate_matches(numbered)


def run_dim_country(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).dim_country


def run_world_cup_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).world_cup_fixtures


def run_alias_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Suggest a roster team for every spelling that no alias resolves."""
    m = Marts(spark, root)
    return alias_search.alias_suggestions(m.team_name_mapping, m.dim_country, m.inputs.match_results, m.feed)


# Context ---------------------------------------------------------------------

def run_team_ranking(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).team_ranking


def run_team_market_value(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).team_market_value


def run_country_latest_indicators(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).country_latest_indicators


def run_country_latest_hdi(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).country_latest_hdi


def run_team_country_indicators(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).team_country_indicators


def run_team_hdi(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).team_hdi


def run_country_top_cities(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).country_top_cities


def run_team_environment_profile(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).team_environment_profile


# Form, ratings, standings ------------------------------------------------------

def run_team_match_rows(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).team_match_rows


def run_team_historical_strength(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).team_historical_strength


def run_team_recent_strength(spark: SparkSession, root: str, since: dt.date | None = None) -> DataFrame:
    m = Marts(spark, root) if since is None else Marts(spark, root, recent_since=since)
    return m.team_recent_strength


def run_tournament_team_stats(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).tournament_team_stats


def run_team_elo(spark: SparkSession, root: str) -> DataFrame:
    """Rate every roster team, replaying matches only from the earliest one that changed since the last run."""
    m, store = Marts(spark, root), _store(spark)
    return store.overwrite(ratings.rated_teams(elo_state.stored_ratings(m.matches_clean, store), m.dim_country), "mart.team_elo")


def run_team_strength_score(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, Marts(spark, root).team_strength_score, "mart.team_strength_score")


def run_team_goal_profile(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).team_goal_profile


def run_goal_model_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit every team's attack and defence and each pool's home advantage."""
    return goal_model.goal_model_fit(Marts(spark, root).matches_clean)


def run_group_standings(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, Marts(spark, root).group_standings, "mart.group_standings")


# Forecasts -------------------------------------------------------------------

def run_match_features(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).match_features


def run_played_match_predictions(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).played_match_predictions


def run_played_match_xg(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).played_match_xg


def run_future_match_predictions(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).future_match_predictions


def run_score_grid(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).score_grid


def run_score_probabilities(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, Marts(spark, root).score_probabilities, "mart.score_probabilities")


def run_walk_forward_forecasts(spark: SparkSession, root: str, cutoff: dt.date = walk_forward.CUTOFF) -> DataFrame:
    """Learn from the matches before the cutoff and forecast every later one from what was known before it."""
    return walk_forward.walk_forward_forecasts(Marts(spark, root).matches_clean, cutoff)


def _tournament_odds(spark: SparkSession, root: str, as_of: dt.date) -> DataFrame:
    m = Marts(spark, root)
    matches = odds.with_expected_goals(odds.group_matches(m.feed, m.inputs.name_aliases, m.roster, as_of),
                                       m.team_strength_score, m.team_goal_profile)
    return odds.tournament_odds(matches, m.roster, m.team_strength_score)


def run_group_qualification_odds(spark: SparkSession, root: str, as_of: dt.date = odds.AS_OF) -> DataFrame:
    """Each team's chance of winning its group or finishing in the top two."""
    return _tournament_odds(spark, root, as_of).select(*odds.GROUP_COLUMNS)


def run_title_odds(spark: SparkSession, root: str, as_of: dt.date = odds.AS_OF) -> DataFrame:
    """Each team's chance of reaching every knockout round and of winning the tournament."""
    return _tournament_odds(spark, root, as_of).select(*odds.TITLE_COLUMNS)


# Serving ---------------------------------------------------------------------

def run_kickoff_labels(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).kickoff_labels


def run_group_rounds(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).group_rounds


def run_match_center(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).match_center


def run_next_matches(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    m = Marts(spark, root) if as_of is None else Marts(spark, root, as_of=as_of)
    return m.next_matches


def run_next_match_scorelines(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    m = Marts(spark, root) if as_of is None else Marts(spark, root, as_of=as_of)
    return m.next_match_scorelines


def run_team_power_ranking(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).team_power_ranking


# Quality ---------------------------------------------------------------------

def run_table_readiness(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_readiness(spark, root)


def run_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).coverage_gaps


# Model lab -------------------------------------------------------------------

def run_model_candidates(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, Marts(spark, root).model_candidates, "experiments.model_candidates")


def run_backtest_matches(spark: SparkSession, root: str) -> DataFrame:
    return backtest.require_rows(Marts(spark, root).backtest_matches, "backtest_matches")


def run_model_match_predictions(spark: SparkSession, root: str) -> DataFrame:
    return _write(spark, Marts(spark, root).model_match_predictions, "experiments.model_match_predictions")


def run_model_evaluation_summary(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark).evolve(Marts(spark, root).model_evaluation_summary, "experiments.model_evaluation_summary")


def run_model_ablation_summary(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).model_ablation_summary


def run_model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).model_leaderboard


def run_best_models_per_scope(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return backtest.best_models_per_scope(Marts(spark, root).model_evaluation_summary, k)


def run_socio_environment_impact(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).socio_environment_impact


def run_model_weight_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit the component weights that forecast played matches best."""
    m = Marts(spark, root)
    return weight_fit.model_weight_fit(m.backtest_matches, m.model_candidates)


def run_model_component_weights(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).model_component_weights


def run_tournament_model_results(spark: SparkSession, root: str) -> DataFrame:
    return Marts(spark, root).tournament_model_results


# Streaming -------------------------------------------------------------------

def _stream_workdir(spark: SparkSession, name: str, root: str) -> str:
    """The folder of one job over one source, the same on every run, so that a stopped job resumes."""
    return f"{shared_dir(spark)}/streams/{name}-{hashlib.sha256(root.encode()).hexdigest()[:16]}"


def run_history_stream_merge(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Upsert every delivery of match_results, read as a stream, into a keyed history table."""
    from matchlens.streaming.history_merge import history_stream_merge
    base = workdir or _stream_workdir(spark, "history_merge", root)
    return history_stream_merge(spark, root, f"{base}/table", f"{base}/checkpoint")


def run_feed_stream_standings(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Keep group standings current while feed snapshots arrive as a stream."""
    from matchlens.streaming.feed_standings import feed_stream_standings
    m = Marts(spark, root)
    base = workdir or _stream_workdir(spark, "feed_standings", root)
    return feed_stream_standings(spark, root, m.inputs.name_aliases, m.roster, base)


def run_feed_change_log(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Log what each feed snapshot, read as a stream, changes against the one before it."""
    from matchlens.streaming.feed_changes import feed_change_log
    return feed_change_log(spark, root, workdir or _stream_workdir(spark, "feed_changes", root))


# Pipelines -------------------------------------------------------------------

def run_daily_forecast(spark: SparkSession, root: str) -> DataFrame:
    from matchlens.plans.pipelines import daily_forecast_run
    return daily_forecast_run(spark, root)


def run_reference_data_load(spark: SparkSession, root: str) -> DataFrame:
    from matchlens.plans.pipelines import reference_data_load
    return reference_data_load(spark, root)


def run_model_lab(spark: SparkSession, root: str) -> DataFrame:
    from matchlens.plans.pipelines import model_lab_run
    return model_lab_run(spark, root)


def run_layer_table_overwrite(spark: SparkSession, root: str) -> DataFrame:
    from matchlens.plans.pipelines import layer_table_overwrite
    return layer_table_overwrite(spark, root)


def run_table_schema_evolve(spark: SparkSession, root: str) -> DataFrame:
    from matchlens.plans.pipelines import table_schema_evolve
    return table_schema_evolve(spark, root)


def run_publish_views(spark: SparkSession, root: str) -> DataFrame:
    from matchlens.plans.pipelines import publish_serving_views
    return publish_serving_views(spark, root)
