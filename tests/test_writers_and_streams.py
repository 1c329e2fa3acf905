"""Table writers, the CSV export and the streaming jobs on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from matchlens.sources import feed
from matchlens.sources.sinks import LayerStore
from matchlens.streaming.history_merge import history_stream_merge
from matchlens.tables import MATCH_RESULTS_SCHEMA


def _delivery(match_id, day, score, loaded):
    return (match_id, 1, day, "A", "B", score, 0, "Cup", None, None, None, loaded)


def test_history_stream_reads_folders_merges_all_deliveries_and_resumes(spark, tmp_path):
    inside, outside, t = dt.date(2024, 5, 1), dt.date(2014, 5, 1), dt.datetime(2024, 6, 1)
    table = f"{tmp_path}/match_results.parquet"

    def deliver(rows):
        spark.createDataFrame(rows, MATCH_RESULTS_SCHEMA).repartition(3).write.mode("append").parquet(table)

    def run():
        merged = history_stream_merge(spark, str(tmp_path), f"{tmp_path}/out/table", f"{tmp_path}/out/checkpoint")
        return {r.match_id: r.home_score for r in merged.collect()}

    deliver([_delivery(i, inside, i, t) for i in range(6)])
    assert run() == {i: i for i in range(6)}
    # A corrected score, a match moved out of the study window, and a late copy of an old delivery.
    later = t + dt.timedelta(days=1)
    deliver([_delivery(0, inside, 9, later), _delivery(1, outside, 1, later), _delivery(2, inside, 7, t - dt.timedelta(days=9))])
    assert run() == {0: 9, 2: 2, 3: 3, 4: 4, 5: 5}
    assert run() == {0: 9, 2: 2, 3: 3, 4: 4, 5: 5}


def test_overwrite_never_drops_or_pads_columns(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    store.overwrite(spark.sql("SELECT 1 AS a"), "staging.writer_test")
    with pytest.raises(ValueError, match="b"):
        store.overwrite(spark.sql("SELECT 1 AS a, 2 AS b"), "staging.writer_test")
    assert store.evolve(spark.sql("SELECT 3 AS a, 2 AS b"), "staging.writer_test").collect() == [(3, 2)]
    assert store.evolve(spark.sql("SELECT 4 AS a"), "staging.writer_test").collect() == [(4, None)]
    spark.sql("DROP TABLE staging.writer_test")


def test_stopped_write_leaves_the_old_rows(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))
    store.overwrite(spark.range(5), "staging.stopped_test")
    spark.sql("CREATE OR REPLACE VIEW staging.stopped_view AS SELECT count(*) AS n FROM staging.stopped_test")
    failing = spark.range(0, 1000, 1, 8).selectExpr("IF(id = 900, CAST(raise_error('stopped') AS bigint), id) AS id")
    with pytest.raises(Exception, match="stopped"):
        store.overwrite(failing, "staging.stopped_test")
    assert spark.table("staging.stopped_view").first().n == 5
    # A session with an empty catalog finds the table again, and rows may come from the table itself.
    spark.sql("DROP TABLE staging.stopped_test")
    again = LayerStore(spark, str(tmp_path))
    assert again.exists("staging.stopped_test")
    for _ in range(4):
        again.overwrite(spark.table("staging.stopped_test").selectExpr("id + 1 AS id"), "staging.stopped_test")
    assert sorted(r.id for r in spark.table("staging.stopped_test").collect()) == [4, 5, 6, 7, 8]
    assert spark.table("staging.stopped_view").first().n == 5
    assert len([p for p in (tmp_path / "staging/stopped_test").iterdir() if p.name != "log"]) == 4
    spark.sql("DROP VIEW staging.stopped_view")
    spark.sql("DROP TABLE staging.stopped_test")


def test_csv_export_reads_back_unchanged(spark, tmp_path):
    rows = [(1, i, text, None, "", "São Tomé", 'say "hi", ok', 1, None, "Agendado")
            for i, text in enumerate([" A ", "", None, "a,b", "x  "])]
    frame = spark.createDataFrame(rows, feed.FEED_CSV_SCHEMA)
    original = feed.feed_csv_frame
    try:
        feed.feed_csv_frame = lambda df: df
        feed.export_feed_csv(frame, f"{tmp_path}/csv")
    finally:
        feed.feed_csv_frame = original
    assert sorted(feed.read_feed_csv(spark, f"{tmp_path}/csv").collect(), key=lambda r: r.match_no) == rows
