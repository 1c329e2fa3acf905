"""Ratings from a stored state against full replays of matches made up for the test."""

from __future__ import annotations

import datetime as dt

from matchlens.operators import elo_state, ratings
from matchlens.sources.sinks import LayerStore
from test_ratings import MATCH_SCHEMA, made_up_matches


def _spread(rows):
    """The same matches over two years instead of two months."""
    start = dt.date(2019, 1, 1)
    return [(*r[:3], start + (r[3] - start) * 12, *r[4:]) for r in rows]


def _rated(df):
    return {(r.pool_id, r.team): (r.elo_raw, r.matches_played) for r in df.collect()}


def test_updates_equal_full_replays(spark, tmp_path):
    store, rows = LayerStore(spark, str(tmp_path)), _spread(made_up_matches(300))
    undated = (777, None, 0, None, "Cup", "Alba", "Esk", 2, 0, "historical")
    corrected = [(*r[:7], 5, *r[8:]) if r[0] == 150 else r for r in rows]
    late = (778, None, 1, dt.date(2019, 8, 2), "Cup", "Alba", "Esk", 2, 0, "historical")
    later, other = (779, None, 0, dt.date(2022, 1, 2), "Cup", "Alba", "Esk", 0, 1, "historical"), (1, None, 9, *rows[0][3:])
    versions = [rows, rows, corrected, [*corrected, late], [*corrected, late, later, other], [*corrected, late, later, undated],
                [r for r in corrected if r[2] == 1], [*corrected, *corrected[:2]]]
    for version in versions:
        table = spark.createDataFrame(version, MATCH_SCHEMA)
        assert _rated(elo_state.stored_ratings(table, store, "mart.elo_state_test")) == _rated(ratings.elo_ratings(table))
    spark.sql("DROP TABLE mart.elo_state_test")


def test_only_changed_periods_are_replayed(spark):
    rows = _spread(made_up_matches(300))
    state = elo_state.updated_state(spark.createDataFrame(rows, MATCH_SCHEMA), None).checkpoint()
    # Ratings that a full replay would put right show what is taken from the state.
    marked = state.selectExpr("pool_id", "period", "digest", "team", "elo_raw + 1000 AS elo_raw", "matches_played")
    last = max(r[3] for r in rows)
    more = spark.createDataFrame([*rows, (900, None, 0, last + dt.timedelta(days=1), "Cup", "Alba", "Esk", 2, 0, "historical")], MATCH_SCHEMA)
    got = _rated(elo_state.latest_ratings(elo_state.updated_state(more, marked)))
    assert min(rating for rating, _ in got.values()) > 2000
