"""Trained forecasts of match results from what was known before each match.

A team's form is its goal difference a game over all earlier dates, drawn towards
zero while it has played little.  A multinomial logistic regression learns from
the matches before a cutoff how form, and playing at home, turn into results; the
matches from the cutoff on are forecast with the form of their own date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.expr import LOG_LOSS_BOUNDS, clamp, result_label

CUTOFF = dt.date(2025, 1, 1)
RESULTS = ("HOME_WIN", "DRAW", "AWAY_WIN")
PRIOR_MATCHES = 10  # even matches added to every team's record

FORECAST_COLUMNS = [
    "pool_id", "match_id", "feed_match_no", "match_date", "home_team", "away_team", "actual_result",
    "home_win_prob", "draw_prob", "away_win_prob", "predicted_result", "log_loss",
]


def form_before(matches: DataFrame) -> DataFrame:
    """Per pool, team and match date: `form` over all earlier dates.

    Days are summed up first, so a window holds at most one row a day, however many
    matches a team has.
    """
    margin = F.col("home_score") - F.col("away_score")
    sides = matches.select("pool_id", "match_date", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), margin.alias("margin")),
        F.struct(F.col("away_team").alias("team"), (-margin).alias("margin")))))
    days = sides.groupBy("pool_id", "team", "match_date").agg(F.sum("margin").alias("margin"), F.count("*").alias("played"))
    earlier = Window.partitionBy("pool_id", "team").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    played = F.coalesce(F.sum("played").over(earlier), F.lit(0))
    form = F.coalesce(F.sum("margin").over(earlier), F.lit(0)) / (played + PRIOR_MATCHES)
    return days.select("pool_id", "team", "match_date", form.alias("form"))


def forecast_features(matches: DataFrame) -> DataFrame:
    """Every match with its result's number in `label` and the model's inputs in `features`."""
    form = form_before(matches)
    for side in ("home", "away"):
        own = form.select("pool_id", F.col("team").alias(f"{side}_team"), "match_date", F.col("form").alias(f"_{side}_form"))
        matches = matches.join(own, ["pool_id", f"{side}_team", "match_date"])
    d = F.col("_home_form") - F.col("_away_form")
    at_home = (~F.coalesce("neutral", F.lit(False))).cast("double")
    level = F.abs(F.col("_home_form")) + F.abs(F.col("_away_form"))
    actual = result_label(F.col("home_score"), F.col("away_score"))
    label = F.array_position(F.lit(list(RESULTS)), actual).cast("double") - 1
    return matches.withColumns({
        "actual_result": actual, "label": label,
        "features": array_to_vector(F.array(d, F.abs(d), d * F.abs(d), at_home, level))})


def walk_forward_forecasts(matches: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """One row per match between known teams on or after the cutoff: probabilities, forecast and its log loss.

    No score of a match's own or a later date reaches its forecast.  Fails if no
    match lies before the cutoff.
    """
    known = matches.where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    rows = forecast_features(known)
    past = rows.where(F.col("match_date") < F.lit(cutoff)).select("label", "features").checkpoint()
    count = past.count()
    if not count:
        raise ValueError(f"no match before {cutoff} to learn from")
    # The penalty weighs as much as one match.
    model = LogisticRegression(family="multinomial", regParam=1.0 / count, maxIter=50).fit(past)
    judged = model.transform(rows.where(F.col("match_date") >= F.lit(cutoff))).withColumn("_p", vector_to_array("probability"))
    # A result that never happened before the cutoff may have no number in the model.
    judged = judged.withColumns({name: F.coalesce(F.get("_p", F.lit(i)), F.lit(0.0))
                                 for i, name in enumerate(("home_win_prob", "draw_prob", "away_win_prob"))})
    home, draw, away = F.col("home_win_prob"), F.col("draw_prob"), F.col("away_win_prob")
    predicted = (F.when((home >= draw) & (home >= away), F.lit(RESULTS[0]))
                 .when(draw >= away, F.lit(RESULTS[1])).otherwise(F.lit(RESULTS[2])))
    given = F.element_at(F.array(home, draw, away), F.col("label").cast("int") + 1)
    return judged.withColumns({"predicted_result": predicted, "log_loss": -F.log(clamp(given, *LOG_LOSS_BOUNDS))}).select(
        *FORECAST_COLUMNS)
