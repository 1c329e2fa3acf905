"""The match centre and the published views."""

from __future__ import annotations

from matchlens.operators import ratings
from matchlens.plans import jobs
from matchlens.plans.pipelines import LAB_VIEWS, SERVING_VIEWS


def test_views_are_published_and_match_centre_is_complete(spark, data_dir, monkeypatch):
    root = str(data_dir / "sf0.001")
    made, rate = [], ratings.team_strength_score
    monkeypatch.setattr(ratings, "team_strength_score", lambda *tables: made.append(tables) or rate(*tables))
    published = {r.view_name: r.row_count for r in jobs.run_publish_views(spark, root).collect()}
    assert len(made) == 1  # the lab and the serving views share one set of ratings
    assert set(published) == SERVING_VIEWS.keys() | LAB_VIEWS.keys()
    center = spark.table("mart.vw_match_center")
    assert published["mart.vw_match_center"] == jobs.run_feed_ingest(spark, root).count()
    rated = center.where("home_strength_score is not null and away_strength_score is not null")
    assert rated.count() and not rated.where("home_elo_rating is null or away_elo_rating is null").count()
    forecast = center.where("home_xg is not null")
    assert forecast.count() and not forecast.where("top_5_score is null or over_3_5_prob > over_1_5_prob").count()
    assert not center.where("city_country_label <> concat(city, ', ', host_country)").count()


def test_first_venue_of_a_repeated_key_has_null_last(spark):
    from matchlens.operators.serving import _venues
    rows = [(1, "k", None, "A", "X", 1), (1, "k", "S", None, "X", 2), (1, "k", "S", "B", "X", None), (1, "k", "S", "B", "X", 3)]
    venues = spark.createDataFrame(rows, "pool_id int, match_key string, stadium string, city string, host_country string, offset_hours int")
    assert [tuple(r) for r in _venues(venues).collect()] == [(1, "k", "S", "B", "X", 3)]
