"""Tournament participants: validation into loaded and quarantined rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROSTER_COLUMNS = ["team_id", "pool_id", "team_name", "team_name_pt", "iso2", "iso3", "group_name"]


class RosterLoad(NamedTuple):
    valid: DataFrame
    quarantine: DataFrame


def roster_load(roster: DataFrame) -> RosterLoad:
    """A row is valid when its team_name is set and unique (exact text) in its pool.

    Every copy of a repeated name is quarantined, so a lookup by (pool, name)
    can never return two teams.
    """
    copies = F.count(F.lit(1)).over(Window.partitionBy("pool_id", "team_name"))
    marked = roster.select(*ROSTER_COLUMNS).withColumn("_copies", copies)
    reason = (F.when(F.col("team_name").isNull(), F.lit("team_name is NULL"))
              .when(F.col("_copies") > 1, F.lit("team_name repeated in pool")))
    marked = marked.withColumn("reason", reason)
    valid = marked.filter(F.col("reason").isNull()).select(*ROSTER_COLUMNS)
    quarantine = marked.filter(F.col("reason").isNotNull()).select(*ROSTER_COLUMNS, "reason")
    return RosterLoad(valid, quarantine)
