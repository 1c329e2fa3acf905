"""Matches that the clean table holds more than once, under different ids or from both sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.operators.conform import MATCHES_CLEAN_COLUMNS, SOURCE_HISTORY

DUPLICATE_COLUMNS = ["pool_id", "match_id", "feed_match_no", "data_source", "match_date", "home_team", "away_team",
                     "home_score", "away_score", "copies", "copy_no"]
_NEEDED = ("home_team", "away_team", "home_score", "away_score", "match_date")


def numbered_copies(matches: DataFrame) -> DataFrame:
    """Every match with `copies`, the size of its set of copies, and `copy_no`, its number in it.

    Copies have the same pool, teams and goals for each team, whichever is at home,
    and dates at most a day apart, from one to the next.  Number 1 is the one to keep.
    Matches without a team, score or date have no copies.
    """
    home, away = (F.struct(F.col(f"{s}_team").alias("team"), F.col(f"{s}_score").alias("goals")) for s in ("home", "away"))
    complete = F.lit(True)
    for column in _NEEDED:
        complete &= F.col(column).isNotNull()
    same = ["pool_id", "_first", "_second"]
    rows = matches.where(complete).withColumns({"_first": F.least(home, away), "_second": F.greatest(home, away)})
    by_date = Window.partitionBy(*same).orderBy("match_date")
    apart = F.coalesce((F.date_diff("match_date", F.lag("match_date").over(by_date)) > 1).cast("int"), F.lit(0))
    rows = rows.withColumn("_apart", apart)
    rows = rows.withColumn("_set", F.sum("_apart").over(by_date.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    own = Window.partitionBy(*same, "_set")
    order = own.orderBy(F.col("data_source") != SOURCE_HISTORY, "match_date", "match_id", "feed_match_no")
    rows = rows.withColumns({"copies": F.count("*").over(own), "copy_no": F.row_number().over(order)}).drop(*same[1:], "_apart", "_set")
    return rows.unionByName(matches.where(~complete).withColumns({"copies": F.lit(1).cast("bigint"), "copy_no": F.lit(1)}))


def duplicate_matches(numbered: DataFrame) -> DataFrame:
    """The matches that have a copy."""
    return numbered.where(F.col("copies") > 1).select(*DUPLICATE_COLUMNS)


def without_copies(numbered: DataFrame) -> DataFrame:
    """The clean match table with one row of each set of copies."""
    return numbered.where(F.col("copy_no") == 1).select(*MATCHES_CLEAN_COLUMNS)
