"""Source loaders on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchlens.functions.money import parse_money
from matchlens.sources import feed, history, roster
from matchlens.tables import FEED_PAYLOADS_SCHEMA, MATCH_RESULTS_SCHEMA

T = dt.datetime


def test_feed_keeps_latest_valid_snapshot_and_quarantines_the_rest(spark):
    good_old = '{"name": "c", "matches": [{"round": "1", "date": "2026-06-11", "team1": "A", "team2": "B"}]}'
    good_new = ('{"name": "c", "matches": ['
                '{"round": "1", "date": "2026-06-11", "team1": "A", "team2": "B", "time": "21:00 UTC-7",'
                ' "score": {"ft": [2, 1]}},'
                '{"round": "2", "date": "bad-date", "team1": "1A", "team2": "W73", "score": {}},'
                '{"round": "2", "date": "2026-06-20", "team1": "B", "team2": "A", "score": {"ft": []}}]}')
    rows = [
        (1, 7, T(2026, 6, 1), good_old),
        (2, 7, T(2026, 6, 5), good_new),
        (3, 7, T(2026, 6, 9), '{"name": "c", "matches": [{"round"'),   # truncated, made up for the test
        (4, 7, T(2026, 6, 9), '{"error": "rate limited"}'),            # error body, made up for the test
        (5, 8, T(2026, 6, 9), '{"matches": {"not": "a list"}}'),
    ]
    ingest = feed.feed_ingest(spark.createDataFrame(rows, FEED_PAYLOADS_SCHEMA))
    got = {r["match_no"]: r for r in ingest.rows.collect()}
    assert set(got) == {1, 2, 3}
    assert {r["payload_id"] for r in got.values()} == {2}
    assert (got[1]["home_goals"], got[1]["away_goals"], got[1]["status"]) == (2, 1, "Finalizado")
    assert got[1]["kickoff_time"] == "21:00 UTC-7"
    assert got[2]["match_date"] is None and got[2]["status"] == "Agendado" and got[2]["home_goals"] is None
    assert got[3]["home_goals"] is None and got[3]["status"] == "Agendado"
    assert sorted(r["payload_id"] for r in ingest.quarantine.collect()) == [3, 4, 5]


def test_feed_tie_on_fetch_time_takes_larger_payload_id(spark):
    body = '{"matches": [{"round": "1", "date": "2026-06-11", "team1": "%s", "team2": "B"}]}'
    rows = [(10, 1, T(2026, 6, 1), body % "Old"), (11, 1, T(2026, 6, 1), body % "New")]
    out = feed.feed_ingest(spark.createDataFrame(rows, FEED_PAYLOADS_SCHEMA)).rows.collect()
    assert [(r["payload_id"], r["team1"]) for r in out] == [(11, "New")]


def test_history_keeps_window_and_latest_delivery(spark):
    d = dt.date
    rows = [
        (1, 0, d(2020, 5, 1), "A", "B", 1, 0, "Friendly", None, None, None, T(2020, 5, 2)),
        (1, 0, d(2020, 5, 1), "A", "B", 2, 0, "Friendly", None, None, None, T(2020, 9, 1)),   # corrected later
        (1, 0, d(2020, 5, 1), "A", "B", 2, 0, "Friendly", None, None, None, T(2020, 9, 1)),   # exact repeat
        (2, 0, d(2017, 12, 31), "A", "B", 0, 0, "Friendly", None, None, None, T(2018, 1, 1)),  # before window
        (3, 0, d(2026, 12, 31), "A", "C", None, None, "Cup", "X", "Y", True, T(2026, 1, 1)),  # unplayed, kept
        (4, 0, d(2027, 1, 1), "A", "C", 1, 1, "Cup", None, None, None, T(2027, 1, 2)),  # after window
        (5, 0, d(2021, 1, 1), "A", "C", 1, None, "Cup", None, None, None, T(2021, 1, 2)),
        (5, 0, d(2021, 1, 1), "A", "C", 1, 3, "Cup", None, None, None, T(2021, 1, 2)),  # same load, higher away
    ]
    df = spark.createDataFrame(rows, MATCH_RESULTS_SCHEMA)
    got = {r["match_id"]: r for r in history.history_load(df).collect()}
    assert set(got) == {1, 3, 5}
    assert (got[1]["home_score"], got[1]["away_score"]) == (2, 0)
    assert got[3]["home_score"] is None and got[3]["neutral"] is True
    assert got[5]["away_score"] == 3
    # Row order and partitioning of the input do not change the result.
    shuffled = history.history_load(df.repartition(5).orderBy(F.rand(3)))
    assert sorted(shuffled.collect()) == sorted(history.history_load(df).collect())


def test_roster_quarantines_null_and_repeated_names(spark):
    schema = "team_id bigint, pool_id bigint, team_name string, team_name_pt string, iso2 string, iso3 string, group_name string"
    rows = [(1, 0, "Vostária", None, "vo", "VOS", "A"), (2, 0, "Vostaria", None, "vo", None, "A"),
            (3, 0, "Dup", None, "du", "DUP", "B"), (4, 0, "Dup", None, "du", "DUP", "B"),
            (5, 0, None, None, "nn", None, "C"), (6, 1, "Dup", None, "du", "DUP", "A")]
    load = roster.roster_load(spark.createDataFrame(rows, schema))
    assert sorted(r["team_id"] for r in load.valid.collect()) == [1, 2, 6]
    assert sorted(r["team_id"] for r in load.quarantine.collect()) == [3, 4, 5]


def test_money_parsing(spark):
    texts = ["€1.25bn", "€850.50m", "€900k", "€1,200m", "-", "€12", None, "€1.2.3m"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_money(F.col("t"))).collect()]
    assert got[:6] == [1.25e9, 850.5e6, 900e3, 1e6, None, 12.0]
    assert got[6] is None and got[7] is None
