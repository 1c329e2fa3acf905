"""Copies in the match table and the goal model, on matches made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from matchlens.operators import duplicates, goal_model

SCHEMA = ("match_id bigint, feed_match_no int, pool_id bigint, match_date date, competition string, home_team string, away_team string, "
          "home_score int, away_score int, city string, country string, neutral boolean, data_source string")


def _match(number, day, home, away, hs, as_, source="historical", pool=1, neutral=None):
    ids = (number, None) if source == "historical" else (None, number)
    return (*ids, pool, day and dt.date(2024, 5, day), "Cup", home, away, hs, as_, None, None, neutral, source)


def test_copies_equal_brute_force(spark):
    draw = random.Random(1)
    rows = [_match(i, draw.choice([1, 2, 3, 5, 6, 9, 12]), *draw.choice(["ab", "ba", "aa", "ac"]), draw.randint(0, 1), draw.randint(0, 1),
                   draw.choice(["historical", "worldcup_2026"]), draw.randint(1, 2)) for i in range(120)]
    rows += [_match(900, 1, None, "b", 1, 1)] * 2 + [_match(901, None, "a", "b", 1, 1)] * 2 + [_match(902, 20, "x", "y", 1, 0)] * 3
    sets = list(range(len(rows)))

    def alike(r, q):
        same = r[2] == q[2] and sorted(((r[5], r[7]), (r[6], r[8]))) == sorted(((q[5], q[7]), (q[6], q[8])))
        return same and abs((r[3] - q[3]).days) <= 1
    full = [i for i, r in enumerate(rows) if None not in (r[3], r[5])]
    for _ in rows:
        for i in full:
            sets[i] = min(sets[j] for j in full if alike(rows[i], rows[j]))
    expected = []
    for own in set(sets):
        members = sorted((rows[i] for i in range(len(rows)) if sets[i] == own),
                         key=lambda r: (r[12] != "historical", r[3] or dt.date.min, r[0] or 0, r[1] or 0))
        expected += [(r[0], r[1], len(members), n) for n, r in enumerate(members, 1) if len(members) > 1]
    numbered = duplicates.numbered_copies(spark.createDataFrame(rows, SCHEMA).repartition(4))
    got = [(r.match_id, r.feed_match_no, r.copies, r.copy_no) for r in duplicates.duplicate_matches(numbered).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert duplicates.without_copies(numbered).count() == len(set(sets))


def test_goal_model_of_one_match(spark):
    table = spark.createDataFrame([_match(1, 1, "w", "l", 1, 0, neutral=True), _match(2, 1, "x", None, 1, 0, pool=2)], SCHEMA)
    got = {r.team_name: (r.matches_played, r.attack, r.defence, r.home_advantage) for r in goal_model.goal_model_fit(table).collect()}
    assert got["w"] == pytest.approx((1, 1, 0.6529, 1), abs=1e-4) and got["l"] == pytest.approx((1, 0.6529, 1, 1), abs=1e-4)
    assert set(got) == {"w", "l"}


def test_goal_model_is_the_least_point():
    draw = np.random.default_rng(5)
    pairs = pd.DataFrame([(3, h, a, float(u), n, int(draw.poisson(2 * n)), int(draw.poisson(n))) for h in "abcde" for a in "abcde"
                          for u in (0, 1) if h != a for n in (draw.integers(1, 60),)],
                         columns=["pool_id", "home_team", "away_team", "at_home", "matches", "home_goals", "away_goals"])
    fit = goal_model.fit_pool(pairs)

    def loss(logs):
        attack, defence, total = dict(zip("abcde", logs)), dict(zip("abcde", logs[5:])), (logs**2).sum() / 2
        for _, h, a, u, n, hg, ag in pairs.itertuples(index=False):
            for rate, goals in ((attack[h] + defence[a] + u * logs[10], hg), (attack[a] + defence[h], ag)):
                total += n * np.exp(rate) - goals * rate
        return total
    best = np.log([*fit["attack"], *fit["defence"], fit["home_advantage"][0]])
    for i in range(11):
        for change in (-1e-3, 1e-3):
            assert loss(best + change * (np.arange(11) == i)) > loss(best)
