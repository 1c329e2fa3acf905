"""Properties of plans that decide how fast large tables are worked through."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from matchlens.operators import backtest
from matchlens.plans import pipelines
from matchlens.plans.marts import Marts
from matchlens.sources.html import html_table_rows
from matchlens.sources.sinks import LayerStore


def _no_matches_and_models(spark):
    """Tables of the right columns for tests that read plans only."""
    numbers = [f"{side}_{c}" for side in ("home", "away") for c in (*backtest.COMPONENTS, "attack", "defense")]
    matches = spark.createDataFrame([], "pool_id bigint, match_id bigint, feed_match_no int, data_source string, match_date date, home_team string, "
                                    "away_team string, home_score int, away_score int, actual_result string, "
                                    + ", ".join(f"{c} double" for c in numbers))
    models = spark.createDataFrame([], "model_id string, model_name string, model_family string, description string, probability_scale double, "
                                   "draw_base double, draw_diff_divisor double, draw_floor double, weights map<string, double>")
    # Empty local tables would be folded away.
    return tuple(spark.createDataFrame(df.rdd, df.schema) for df in (matches, models))


def test_model_forecasts_are_compiled(spark, capsys):
    matches, models = _no_matches_and_models(spark)
    predictions = backtest.model_match_predictions(matches, backtest.model_candidates(models))
    few = backtest.model_match_predictions(matches, backtest.model_candidates(models), backtest.SUMMARISED_COLUMNS)
    # An adaptive plan shows its generated code only while it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (predictions, *map(backtest.model_evaluation_summary, (predictions, few))):
            df.explain(mode="codegen")
            sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
            assert sizes and max(sizes) < 8000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_pages_are_parsed_before_their_rows_are_unpacked(spark, capsys):
    page = "<table><tr><th>a</th><th>a</th></tr><tr><td>1</td><td>2</td></tr><tr><td>3</td><td>&lt;4</td></tr></table>"
    pages = spark.createDataFrame([(1, 1, "ranking", 1, "x", page)], "page_id int, pool_id int, kind string, page_no int, fetched_at string, html string")
    rows = html_table_rows(spark.createDataFrame(pages.rdd, pages.schema))
    assert [r.cells for r in rows.orderBy("row_no").collect()] == [{"a": "1", "a.1": "2"}, {"a": "3", "a.1": "<4"}]
    rows.explain(extended=True)
    above, unpacked, below = capsys.readouterr().out.partition("== Physical Plan ==")[2].partition("Generate posexplode")
    assert unpacked and "<table" in below and "<table" not in above and "<th" not in above


def test_forecasts_are_summed_without_sorting_them(spark):
    metrics = ("actual_draw", "result_hit", "score_result_hit", "winner_hit_non_draw", "draw_hit", "score_hit", "goal_mae",
               "goal_diff_mae", "log_loss", "brier_score", "prediction_confidence")
    forecasts = spark.range(4).selectExpr("'m' AS model_id", "IF(id = 0, NULL, 'Model') AS model_name", "'historical' AS data_source",
                                          *(f"CAST(id AS double) AS {m}" for m in metrics))
    summary = backtest.model_evaluation_summary(forecasts)
    assert [(r.model_name, r.matches_evaluated, r.avg_goal_mae) for r in summary.collect()] == [("Model", 4, 1.5)] * 2
    plan = backtest.model_evaluation_summary(forecasts)._jdf.queryExecution().sparkPlan().toString()
    assert re.findall(r"(\w+Aggregate)\(", plan)[-1] == "HashAggregate"


def test_evolving_the_summary_makes_its_forecasts_once(spark, tmp_path, monkeypatch):
    class Summary:
        def __init__(self, spark, root):
            self.model_evaluation_summary = spark.range(3).selectExpr(
                "'all_matches' AS evaluation_scope", "uuid() AS model_id", "CAST(id AS int) AS performance_rank", "id AS matches_evaluated")

    written, overwrite = [], LayerStore.overwrite

    def noted(store, df, name):
        out = overwrite(store, df, name)
        written.append({r.model_id for r in out.select("model_id").collect()})
        return out
    monkeypatch.setattr(pipelines, "Marts", Summary)
    monkeypatch.setattr(LayerStore, "overwrite", noted)
    # Names of their own, as the catalog is shared with other tests.
    evolve = LayerStore.evolve
    monkeypatch.setattr(LayerStore, "evolve", lambda store, df, name: evolve(store, df, f"{name}_once"))
    evolved = pipelines.table_schema_evolve(spark, "", LayerStore(spark, str(tmp_path)))
    assert evolved.columns == ["evaluation_scope", "model_id", "performance_rank", "matches_evaluated"]
    # Ids are drawn anew whenever the summary is worked out.
    assert all(ids == written[0] for ids in written)


def test_summary_copies_no_match_details_for_every_forecast(spark, tmp_path):
    matches, models = _no_matches_and_models(spark)
    marts = Marts(spark, str(tmp_path), materialize=False)
    marts.backtest_matches, marts.model_candidates = matches, backtest.model_candidates(models)
    plan = marts.model_evaluation_summary._jdf.queryExecution().optimizedPlan().toString()
    copied = [line for line in plan.splitlines() if "Generate inline" in line]
    assert copied and not any(re.search("home_team|away_team|match_date|match_id", line) for line in copied)


def test_matches_are_not_sorted_to_join_their_teams(spark):
    matches = "pool_id bigint, match_id bigint, feed_match_no int, data_source string, match_date date, home_team string, away_team string, home_score int, away_score int"
    signals = ", ".join(f"{c} double" for c in backtest.STRENGTH_COMPONENT_COLUMNS.values())
    played, strength, profile = (spark.createDataFrame(spark.createDataFrame([], schema).rdd, schema) for schema in (
        matches, f"pool_id bigint, team_name string, {signals}", "pool_id bigint, team_name string, attack_score double, defense_score double"))
    plan = backtest.backtest_matches(played, strength, profile)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2


def test_team_records_read_all_matches_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row
    old, new = dt.date(2020, 1, 1), dt.date(2024, 1, 1)
    rows = [(1, "A", old, 2, 1, 1, 0, 0), (1, "A", new, 0, 0, 0, 1, 0), (1, "B", None, 1, 2, 0, 0, 1)]
    marts = Marts(spark, str(tmp_path))
    marts.team_match_rows = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 1).map(counted),
        "pool_id bigint, team string, match_date date, goals_for int, goals_against int, win int, draw int, loss int")
    historical = {(r.team, r.matches_played, r.points_per_game) for r in marts.team_historical_strength.collect()}
    recent = {(r.team, r.matches_played, r.points_per_game) for r in marts.team_recent_strength.collect()}
    assert historical == {("A", 2, 2.0), ("B", 1, 0.0)} and recent == {("A", 1, 1.0)}
    assert read.value == len(rows)


def test_only_tournament_matches_are_forecast_for_their_results(spark, tmp_path):
    scores = ", ".join(f"{float(10 * i)} {side}_{c}" for side in ("home", "away") for i, c in enumerate((*backtest.COMPONENTS, "attack", "defense")))
    # Null and repeated ids, a match without a source; all made up for the test.
    matches = ("SELECT * FROM VALUES (1L, 'historical'), (2L, 'worldcup_2026'), (2L, 'worldcup_2026'), (NULL, 'worldcup_2026'), (3L, NULL) "
               "AS m(match_id, data_source)")
    spark.sql(f"SELECT 1L pool_id, *, 1 feed_match_no, DATE'2026-06-12' match_date, 'A' home_team, 'B' away_team, 2 home_score, 1 away_score, "
              f"'HOME_WIN' actual_result, {scores} FROM ({matches})").write.parquet(f"{tmp_path}/matches")

    def models(weight):
        path = f"{tmp_path}/models{weight}"
        spark.sql(f"SELECT 'm' model_id, 'M' model_name, 'f' model_family, '' description, 50D probability_scale, 0.3D draw_base, "
                  f"250D draw_diff_divisor, 0.18D draw_floor, map('elo', {weight}D) weights").write.parquet(path)
        return backtest.model_candidates(spark.read.parquet(path))
    marts = Marts(spark, str(tmp_path))
    marts.backtest_matches, marts.model_candidates = spark.read.parquet(f"{tmp_path}/matches"), models(1)
    got = marts.tournament_model_results
    assert got.count() == 3
    assert sorted(map(str, got.collect())) == sorted(map(str, backtest.tournament_model_results(marts.model_predictions).collect()))
    plan = got._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(data_source), EqualTo(data_source,worldcup_2026)]" in plan and "BroadcastNestedLoopJoin" in plan

    marts = Marts(spark, str(tmp_path))
    marts.backtest_matches, marts.model_candidates = spark.read.parquet(f"{tmp_path}/matches").where("match_id = 1"), models(0)
    with pytest.raises(Exception, match="weights must sum"):
        marts.tournament_model_results.collect()
