"""The feed's change log on snapshots made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from matchlens.streaming.feed_changes import feed_change_log
from matchlens.tables import FEED_PAYLOADS_SCHEMA


def _snapshot(payload, hour, *matches, pool=1):
    listed = [{"round": "Matchday 1", "date": date, "team1": one, "team2": "B", "score": {"ft": score}} for date, one, score in matches]
    return payload, pool, dt.datetime(2026, 6, 1, hour), json.dumps({"name": "Cup", "matches": listed})


SNAPSHOTS = [
    _snapshot(1, 1, ("2026-06-11", "A", []), ("2026-06-12", "W1", [])),
    _snapshot(2, 2, ("2026-06-11", "A", [1, 0]), ("2026-06-13", "W1", [])),
    _snapshot(3, 3, ("2026-06-11", "A", [2, 0])),
    _snapshot(4, 3, ("2026-06-11", "a", [2, 0]), ("soon", "C", [])),
    _snapshot(5, 1, ("2026-06-11", "A", []), pool=2),
    (6, 1, dt.datetime(2026, 6, 1, 2), '{"matches": ['),
]
CHANGES = {
    (2, 1, "home_goals", None, "1"), (2, 1, "away_goals", None, "0"), (2, 2, "match_date", "2026-06-12", "2026-06-13"),
    (3, 1, "home_goals", "1", "2"), (3, 2, "round", "Matchday 1", None), (3, 2, "match_date", "2026-06-13", None),
    (3, 2, "team1", "W1", None), (3, 2, "team2", "B", None),
    (4, 1, "team1", "A", "a"), (4, 2, "round", None, "Matchday 1"), (4, 2, "team1", None, "C"), (4, 2, "team2", None, "B"),
}


def test_log_is_the_same_in_any_order_of_arrival(spark, tmp_path):
    for n, order in enumerate([[[0, 1, 2, 3, 4, 5]], [[3, 5], [0], [4, 2, 3], [1, 0]]]):
        for part in order:
            rows = spark.createDataFrame([SNAPSHOTS[i] for i in part], FEED_PAYLOADS_SCHEMA)
            rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{n}/feed_payloads.parquet")
            log = feed_change_log(spark, f"{tmp_path}/{n}", f"{tmp_path}/{n}/work")
        # Another run without new snapshots changes nothing.
        again = feed_change_log(spark, f"{tmp_path}/{n}", f"{tmp_path}/{n}/work")
        for got in (log, again):
            rows = [(r.payload_id, r.match_no, r.field, r.old_value, r.new_value) for r in got.collect()]
            assert set(rows) == CHANGES and len(rows) == len(CHANGES)
        assert [r.payload_id for r in spark.read.parquet(f"{tmp_path}/{n}/work/quarantine").collect()] == [6]
