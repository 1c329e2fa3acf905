"""Elo against a plain Python replay, and strength normalisation rules."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from matchlens.operators import ratings

MATCH_SCHEMA = ("match_id bigint, feed_match_no int, pool_id bigint, match_date date, competition string, "
                "home_team string, away_team string, home_score int, away_score int, data_source string")


def replay(rows):
    """Brute-force Elo: sort every pool's matches, then fold them one by one."""
    weights = [("world cup", 1.4), ("euro", 1.2), ("copa américa", 1.2), ("african cup", 1.2),
               ("asian cup", 1.2), ("qualification", 1.0), ("nations league", 0.9), ("friendly", 0.6)]
    order = {"historical": 0, "worldcup_2026": 1}
    usable = [r for r in rows if None not in (r[5], r[6], r[7], r[8])]
    usable.sort(key=lambda r: (r[2], r[3], order[r[9]], r[0] if r[0] is not None else r[1], r[5], r[6]))
    ratings_, played = {}, {}
    for mid, fno, pool, day, comp, h, a, hs, as_, src in usable:
        w = next((v for needle, v in weights if needle in comp.lower()), 1.0)
        k = 25.0 * w * (1 + min(abs(hs - as_), 4) * 0.15)
        s = 1.0 if hs > as_ else 0.5 if hs == as_ else 0.0
        rh, ra = ratings_.get((pool, h), 1500.0), ratings_.get((pool, a), 1500.0)
        e = 1.0 / (1.0 + 10.0 ** ((ra - (rh + 35.0)) / 400.0))
        ratings_[(pool, h)] = rh + k * (s - e)
        ratings_[(pool, a)] = ra - k * (s - e)
        for t in (h, a):
            played[(pool, t)] = played.get((pool, t), 0) + 1
    return ratings_, played


def made_up_matches(n=400, seed=5):
    rnd = random.Random(seed)
    teams = ["Alba", "Brisa", "Côte", "Dorn", "Esk", "Fell"]
    comps = ["FIFA World Cup qualification", "Friendly", "UEFA Euro", "Nations League", "Copa América", "Cup"]
    rows = []
    for i in range(n):
        pool = rnd.choice([0, 0, 0, 1])
        h, a = rnd.sample(teams, 2)
        day = dt.date(2019, 1, 1) + dt.timedelta(days=rnd.randrange(60))   # many same-day matches
        hs = rnd.choice([0, 1, 2, 3, 7, None])
        src = rnd.choice(["historical", "historical", "worldcup_2026"])
        mid, fno = (i, None) if src == "historical" else (None, i)
        rows.append((mid, fno, pool, day, rnd.choice(comps), h, a, hs, rnd.choice([0, 1, 2, 5]), src))
    rows.append((9999, None, 1, dt.date(2019, 1, 2), "Friendly", None, "Alba", 1, 0, "historical"))
    return rows


def test_elo_matches_brute_force_replay(spark):
    rows = made_up_matches()
    df = spark.createDataFrame(rows, MATCH_SCHEMA).repartition(7)
    got = {(r["pool_id"], r["team"]): (r["elo_raw"], r["matches_played"])
           for r in ratings.elo_ratings(df).collect()}
    want, played = replay(rows)
    assert set(got) == set(want)
    for key, value in want.items():
        assert abs(got[key][0] - value) < 1e-9
        assert got[key][1] == played[key]


def test_elo_is_zero_sum_per_pool(spark):
    rows = made_up_matches(seed=11)
    out = ratings.elo_ratings(spark.createDataFrame(rows, MATCH_SCHEMA))
    for r in out.groupBy("pool_id").agg(F.sum(F.col("elo_raw") - 1500.0).alias("net")).collect():
        assert abs(r["net"]) < 1e-6


def test_adding_a_pool_leaves_others_unchanged(spark):
    rows = made_up_matches(seed=3)
    base = {(r[0], r[1]): r[2] for r in ratings.elo_ratings(spark.createDataFrame(
        [r for r in rows if r[2] == 0], MATCH_SCHEMA)).collect()}
    both = {(r[0], r[1]): r[2] for r in ratings.elo_ratings(spark.createDataFrame(rows, MATCH_SCHEMA)).collect()}
    assert all(abs(both[k] - v) < 1e-12 for k, v in base.items())


def test_minmax_zero_range_is_null(spark):
    df = spark.createDataFrame([(0, 5.0), (0, 5.0), (1, 1.0), (1, 3.0), (1, None)], "pool_id bigint, x double")
    got = sorted(ratings.with_minmax(df, "x", "s").collect(), key=lambda r: (r["pool_id"], r["x"] is None, r["x"]))
    assert [r["s"] for r in got] == [None, None, 0.0, 100.0, None]
    filled = sorted(ratings.with_minmax(df, "x", "s", fill_zero=True).filter("pool_id = 1").collect(),
                    key=lambda r: (r["x"] is None, r["x"]))
    assert [r["s"] for r in filled] == pytest.approx([100 / 3, 100.0, 0.0])
