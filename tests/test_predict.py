"""Outcome probabilities, score grids and goal markets on built rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from matchlens.functions.expr import outcome_probabilities, rnd, rnd_all
from matchlens.operators import predict

FIXTURE_SCHEMA = ("pool_id bigint, match_no int, match_date date, home_team string, away_team string, "
                  "home_win_prob double, draw_prob double, away_win_prob double, favorite_team string, "
                  "prediction_confidence double, home_xg double, away_xg double, total_xg double, "
                  "match_balance_index double")


def fixture(pool, no, hxg, axg):
    return (pool, no, None, "A", "B", 0.4, 0.3, 0.3, "A", 40.0, hxg, axg, None, None)


def test_worked_scoreline_example(spark):
    df = spark.createDataFrame([fixture(0, 1, 1.45, 1.15)], FIXTURE_SCHEMA)
    r = predict.score_probabilities(df).collect()[0]
    assert (r["most_likely_score"], r["most_likely_score_prob"]) == ("1x1", 0.1239)
    assert (r["btts_prob"], r["over_2_5_prob"], r["under_2_5_prob"]) == (0.5224, 0.4806, 0.5184)


def test_grid_matches_poisson_and_markets_add_up(spark):
    df = spark.createDataFrame([fixture(0, 1, 2.941, 0.451), fixture(0, 2, 0.25, 3.2),
                                fixture(1, 1, None, 1.0)], FIXTURE_SCHEMA)
    grid = predict.score_grid(df)
    cells = {(r["pool_id"], r["match_no"], r["home_goals"], r["away_goals"]): r["probability"] for r in grid.collect()}
    assert len(cells) == 2 * 49
    pois = lambda k, lam: math.exp(-lam) * lam ** k / math.factorial(k)
    assert abs(cells[(0, 1, 3, 0)] - pois(3, 2.941) * pois(0, 0.451)) < 1e-4
    probs = {r["match_no"]: r for r in predict.score_probabilities(df).collect()}
    assert set(probs) == {1, 2}
    for r in probs.values():
        assert abs(r["over_2_5_prob"] + r["under_2_5_prob"]
                   - sum(v for k, v in cells.items() if k[1] == r["match_no"])) < 2e-4
    # The truncated grid loses mass at high expected goals.
    assert probs[1]["over_2_5_prob"] + probs[1]["under_2_5_prob"] < 0.98


def test_outcome_probabilities_sum_to_one(spark):
    df = spark.range(-300, 301, 7).select((F.col("id") / 3.0).alias("d"))
    h, d, a = outcome_probabilities(F.col("d"), 50, 0.30, 250, 0.18)
    for r in df.select(h.alias("h"), d.alias("dr"), a.alias("a")).collect():
        assert abs(r["h"] + r["dr"] + r["a"] - 1.0) < 1e-12
        assert 0.18 <= r["dr"] <= 0.30


def test_fast_rounding_equals_decimal_rounding(spark):
    rng = random.Random(5)
    ties = [(rng.randrange(-10**6, 10**6) + 0.5) / 10**4 for _ in range(3000)]
    values = [*ties, *(math.nextafter(x, 9e9) for x in ties), *(rng.uniform(-100, 100) for _ in range(3000)),
              0.0, -0.0, -0.00001, 1.00005, 1e15 + 0.3, 1e300, math.inf, -math.inf, math.nan, None]
    df = spark.createDataFrame([(v, v) for v in values], "a double, x double")
    got = rnd_all(df, {"x": 4}).select("x", rnd(F.col("a"), 4).alias("expected")).collect()
    assert [repr(r.x) for r in got] == [repr(r.expected) for r in got]
