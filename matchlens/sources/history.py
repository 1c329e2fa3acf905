"""Historical results: study window and latest delivery per match."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_START = dt.date(2018, 1, 1)
HISTORY_END = dt.date(2026, 12, 31)

HISTORY_COLUMNS = [
    "match_id", "pool_id", "match_date", "home_team", "away_team", "home_score", "away_score",
    "tournament", "city", "country", "neutral", "loaded_at",
]

# Struct fields in the order that decides which delivery wins: later load, then
# higher home score, then higher away score (NULL lowest); the rest only break
# exact ties deterministically.
_DELIVERY_ORDER = ["loaded_at", "home_score", "away_score", "pool_id", "date", "home_team",
                   "away_team", "tournament", "city", "country", "neutral"]


def latest_delivery(results: DataFrame) -> DataFrame:
    """One row per match_id: the delivery that wins under the load-order rule.

    A hash aggregate with map-side partial max, so each match id costs one
    small struct in the shuffle whatever the number of re-deliveries.
    """
    best = results.groupBy("match_id").agg(F.max(F.struct(*_DELIVERY_ORDER)).alias("_best"))
    return best.select("match_id", "_best.*")


def history_load(results: DataFrame, start=HISTORY_START, end=HISTORY_END) -> DataFrame:
    """Results dated start..end inclusive, latest delivery per match; unplayed rows stay."""
    in_window = results.filter(F.col("date").between(F.lit(start), F.lit(end)))
    return latest_delivery(in_window).select(
        "match_id", "pool_id", F.col("date").alias("match_date"), "home_team", "away_team",
        "home_score", "away_score", "tournament", "city", "country", "neutral", "loaded_at",
    )
