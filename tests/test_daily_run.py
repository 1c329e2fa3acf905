"""The daily run over a folder of tables, twice."""

from __future__ import annotations

import pytest

from matchlens.plans.pipelines import daily_forecast_run
from matchlens.sources.sinks import LayerStore


def test_daily_run_repeats_itself(spark, data_dir, tmp_path):
    root, store = str(data_dir / "sf0.001"), LayerStore(spark, str(tmp_path / "layers"))
    with pytest.raises(RuntimeError, match="match_results"):
        daily_forecast_run(spark, str(tmp_path), store=store)
    first = sorted(map(str, daily_forecast_run(spark, root, store=store).collect()))
    ratings = sorted(map(str, spark.table("mart.team_elo").collect()))
    assert first and sorted(map(str, daily_forecast_run(spark, root, store=store).collect())) == first
    assert sorted(map(str, spark.table("mart.team_elo").collect())) == ratings
