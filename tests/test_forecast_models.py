"""Walk-forward forecasts, tournament odds and fitted weights on leagues made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest

from matchlens.operators import walk_forward, weight_fit

MATCH_SCHEMA = ("match_id bigint, feed_match_no int, pool_id bigint, match_date date, home_team string, away_team string, "
                "home_score int, away_score int, neutral boolean")


def made_up_league(matches=3000, seed=3):
    draw = np.random.default_rng(seed)
    skill = {f"T{i}": 1.2 * i / 12 for i in range(12)}
    rows = []
    for i in range(matches):
        home, away = draw.choice(list(skill), 2, replace=False).tolist()
        day = dt.date(2023, 1, 1) + dt.timedelta(days=i // 3)
        goals = draw.poisson([math.exp(skill[home] - skill[away] + 0.3), math.exp(skill[away] - skill[home])]).tolist()
        rows.append((i, None, i % 2, day, home, away, *goals, None if i % 5 else True))
    return rows


def _by_match(df):
    return {r.match_id: r for r in df.collect()}


def test_forecasts_know_earlier_dates_only(spark):
    rows = made_up_league()
    cutoff, later = dt.date(2024, 9, 1), dt.date(2024, 12, 1)
    odd = [(9000, None, 0, later, None, "T1", 1, 0, None), (9001, None, 7, later, "new", "newer", 0, 0, None), rows[-1],
           (9002, None, 0, None, "T1", "T2", 1, 0, None)]
    got = _by_match(walk_forward.walk_forward_forecasts(spark.createDataFrame(rows + odd, MATCH_SCHEMA), cutoff))
    assert set(got) == {r[0] for r in rows if r[3] >= cutoff} | {9001}
    changed = [(*r[:6], 9, 0, r[8]) if r[3] >= later else r for r in rows]
    table = spark.createDataFrame(changed + odd, MATCH_SCHEMA)
    again = _by_match(walk_forward.walk_forward_forecasts(table, cutoff))
    names = ("home_win_prob", "draw_prob", "away_win_prob")
    first_later = [r[0] for r in rows if r[3] <= later and r[3] >= cutoff]
    for match in first_later:
        assert [again[match][n] for n in names] == pytest.approx([got[match][n] for n in names], abs=1e-9)
    assert any(again[m].home_win_prob != pytest.approx(got[m].home_win_prob) for m in got)
    for r in got.values():
        given = dict(zip(walk_forward.RESULTS, (r[n] for n in names)))
        assert sum(given.values()) == pytest.approx(1, abs=1e-6)
        assert r.predicted_result == max(given, key=given.get)
        assert r.log_loss == pytest.approx(-math.log(min(max(given[r.actual_result], 1e-4), 0.9999)))
    results = ["HOME_WIN" if r[6] > r[7] else "DRAW" if r[6] == r[7] else "AWAY_WIN" for r in rows]
    past = [x for x, r in zip(results, rows) if r[3] < cutoff]
    constant = [-math.log(past.count(x) / len(past)) for x, r in zip(results, rows) if r[3] >= cutoff]
    assert np.mean([got[r[0]].log_loss for r in rows if r[3] >= cutoff]) < 0.95 * np.mean(constant)
    with pytest.raises(ValueError, match="2001"):
        walk_forward.walk_forward_forecasts(table, dt.date(2001, 1, 1))


def _poisson(k, mean):
    return math.exp(-mean) * mean**k / math.factorial(k)


def _mean_loss(rows, weights, parameters):
    total = 0.0
    for differences, result in rows:
        d = sum(w * x for w, x in zip(weights, differences))
        scale, base, divisor, floor = parameters
        expected, draw = 1 / (1 + 10 ** (-d / scale)), max(base - min(abs(d) / divisor, base - floor), floor)
        p = {"HOME_WIN": expected * (1 - draw), "DRAW": draw, "AWAY_WIN": (1 - expected) * (1 - draw)}[result]
        total -= math.log(min(max(p, 0.0001), 0.9999))
    return total / len(rows)


def test_fitted_weights_stand_every_shift(spark):
    draw, names = random.Random(2), weight_fit.COMPONENTS
    rows = []
    for _ in range(1500):
        home, away = ([draw.uniform(0, 100) for _ in names] for _ in range(2))
        d = 0.6 * (home[1] - away[1]) + 0.4 * (home[4] - away[4])
        rows.append((home, away, draw.choices(weight_fit.RESULTS, [1 / (1 + 10 ** (-d / 40)), 0.3, 1 / (1 + 10 ** (d / 40))])[0]))
    table = spark.createDataFrame([(*h, *a, r) for h, a, r in rows] + [(*[None] * 14, "DRAW")], ", ".join(
        f"{side}_{c} double" for side in ("home", "away") for c in names) + ", actual_result string")
    plain = [([x - y for x, y in zip(h, a)], r) for h, a, r in rows] + [([0.0] * 7, "DRAW")]
    weights = [f"weight_{c}" for c in names]
    models = [("m1", *[1 / 7] * 7, 50.0, 0.3, 250.0, 0.18), ("m0", *[1 / 7] * 7, 50.0, 0.3, 250.0, 0.18),
              ("m2", 1.5, -0.5, *[0.0] * 5, 50.0, 0.3, 250.0, 0.18), ("m3", 1.0, *[0.0] * 6, 20.0, 0.3, 200.0, 0.15)]
    candidates = spark.createDataFrame(models, "model_id string, " + ", ".join(f"{c} double" for c in (*weights, *weight_fit.PARAMETERS)))
    got = weight_fit.model_weight_fit(table, candidates).first()
    fitted, parameters = [got[w] for w in weights], models[0][8:]
    assert (got.base_model_id, got.matches_evaluated) == ("m0", 1501)
    assert sum(fitted) == pytest.approx(1, abs=1e-9) and min(fitted) >= 0
    assert got.base_log_loss == pytest.approx(_mean_loss(plain, [1 / 7] * 7, parameters))
    assert got.fitted_log_loss == pytest.approx(_mean_loss(plain, fitted, parameters))
    assert got.fitted_log_loss < got.base_log_loss
    for giver, taker in itertools.permutations(range(7), 2):
        moved = list(fitted)
        moved[giver] -= min(0.05, fitted[giver])
        moved[taker] += min(0.05, fitted[giver])
        assert _mean_loss(plain, moved, parameters) >= got.fitted_log_loss - 1e-4
