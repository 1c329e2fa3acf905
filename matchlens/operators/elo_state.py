"""Elo ratings kept between runs, so that only matches from the earliest change on are replayed.

The state holds every team's rating at the start of each period and after the last
match, beside a digest of each period's matches.  A run compares digests, takes the
ratings from before the first period that changed, and replays from there; a pool
without changes isn't read again.  The ratings equal those of a full replay.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.ratings import ELO_HOME_ADVANTAGE, ELO_START, elo_inputs
from matchlens.sources.sinks import LayerStore

PERIOD = "quarter"
UNDATED, END = dt.date(1000, 1, 1), dt.date(9999, 12, 31)  # periods of matches without a date, and after the last match
STATE_COLUMNS = ["pool_id", "period", "digest", "team", "elo_raw", "matches_played"]
_ORDER = ["pool_id", "is_match", "match_date", "source_rank", "seq", "home_team", "away_team"]


def _periods(matches: DataFrame) -> DataFrame:
    return elo_inputs(matches).withColumn("period", F.coalesce(F.trunc("match_date", PERIOD), F.lit(UNDATED)))


def period_digests(inputs: DataFrame) -> DataFrame:
    """Number and summed hashes of each pool's matches in each period, whatever their order."""
    columns = [c for c in inputs.columns if c not in ("pool_id", "period")]
    hashes = F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).cast("string")
    return inputs.groupBy("pool_id", "period").agg(F.concat_ws(":", F.count("*").cast("string"), hashes).alias("digest"))


def _replayed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold sorted rows: stored ratings first, then matches; one row without a team opens each period's ratings."""
    pool = period = None
    ratings: dict[str, list] = {}

    def snapshot(at: dt.date) -> pd.DataFrame:
        teams = [None, *ratings]
        return pd.DataFrame({"pool_id": pool, "period": at, "team": teams, "elo_raw": [None, *(r[0] for r in ratings.values())],
                             "matches_played": pd.array([None, *(r[1] for r in ratings.values())], "Int64")})

    for batch in batches:
        columns = ("pool_id", "is_match", "period", "home_team", "away_team", "k", "s")
        for own_pool, is_match, own_period, home, away, k, s in zip(*(batch[c].tolist() for c in columns)):
            if own_pool != pool:
                if pool is not None:
                    yield snapshot(END)
                pool, period, ratings = own_pool, None, {}
            if not is_match:
                ratings[home] = [k, int(s)]
                continue
            if own_period != period:
                period = own_period
                yield snapshot(period)
            first, second = (ratings.get(team, (ELO_START, 0))[0] for team in (home, away))
            gain = k * (s - 1.0 / (1.0 + 10.0 ** ((second - (first + ELO_HOME_ADVANTAGE)) / 400.0)))
            for team, rating in ((home, first + gain), (away, second - gain)):
                ratings[team] = [rating, ratings.get(team, (0, 0))[1] + 1]
    if pool is not None:
        yield snapshot(END)


def updated_state(matches: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The state after all matches, from the one stored by an earlier run, if any."""
    inputs = _periods(matches)
    digests = period_digests(inputs)
    rows = inputs.withColumn("is_match", F.lit(1))
    if stored is not None:
        marks = stored.where(F.col("team").isNull()).select("pool_id", "period", F.col("digest").alias("_stored"))
        changed = (digests.join(marks.where(F.col("period") < F.lit(END)), ["pool_id", "period"], "full_outer")
                   .where(~F.col("digest").eqNullSafe(F.col("_stored"))).groupBy("pool_id").agg(F.min("period").alias("_since")))
        changed = changed.checkpoint()
        # No match lies between the change and the next stored period, so that one's ratings are those before the change.
        starts = marks.join(changed, "pool_id").where(F.col("period") >= F.col("_since")).groupBy("pool_id").agg(F.min("period").alias("period"))
        before = stored.join(starts, ["pool_id", "period"]).where(F.col("team").isNotNull()).select(
            "pool_id", F.lit(0).alias("is_match"), F.col("team").alias("home_team"), F.col("elo_raw").alias("k"),
            F.col("matches_played").cast("double").alias("s"))
        rows = rows.join(changed, "pool_id").where(F.col("period") >= F.col("_since")).drop("_since").unionByName(before, allowMissingColumns=True)
    ordered = rows.repartition("pool_id").sortWithinPartitions(*_ORDER)
    replayed = ordered.select("pool_id", "is_match", "period", "home_team", "away_team", "k", "s").mapInPandas(
        _replayed, "pool_id bigint, period date, team string, elo_raw double, matches_played bigint")
    state = replayed.join(digests, ["pool_id", "period"], "left").select(*STATE_COLUMNS)
    if stored is None:
        return state
    kept = stored.join(changed, "pool_id", "left").where(F.col("_since").isNull() | (F.col("period") < F.col("_since")))
    return kept.select(*STATE_COLUMNS).unionByName(state)


def latest_ratings(state: DataFrame) -> DataFrame:
    """Every team's rating and number of matches after the last match."""
    return state.where((F.col("period") == F.lit(END)) & F.col("team").isNotNull()).select("pool_id", "team", "elo_raw", "matches_played")


def stored_ratings(matches: DataFrame, store: LayerStore, name: str = "mart.elo_state") -> DataFrame:
    """Latest ratings after bringing the stored state up to date."""
    stored = matches.sparkSession.table(name) if store.exists(name) else None
    return latest_ratings(store.overwrite(updated_state(matches, stored), name))
