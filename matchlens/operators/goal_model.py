"""Attack and defence of every team and each pool's home advantage, fitted to the goals of played matches.

A side's expected goals are its attack times the other side's defence, and times the
home advantage for the home side unless the match is neutral.  The fit is the
likeliest one for Poisson goals when the factors' logarithms are drawn towards zero
like standard normal numbers; there is exactly one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIT_SCHEMA = "pool_id bigint, team_name string, matches_played bigint, attack double, defence double, home_advantage double"


def pairings(matches: DataFrame) -> DataFrame:
    """Matches and goals of every pair of teams, by whether the home advantage counts."""
    known = matches.where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
                          & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    at_home = (~F.coalesce("neutral", F.lit(False))).cast("double")
    return known.groupBy("pool_id", "home_team", "away_team", at_home.alias("at_home")).agg(
        F.count("*").alias("matches"), F.sum("home_score").alias("home_goals"), F.sum("away_score").alias("away_goals"))


def fit_pool(pairs: pd.DataFrame) -> pd.DataFrame:
    """Factors of one pool by Newton's method on their logarithms."""
    pairs = pairs.sort_values(["home_team", "away_team", "at_home"])
    teams = sorted({*pairs["home_team"], *pairs["away_team"]})
    numbers, size = {team: i for i, team in enumerate(teams)}, len(teams)
    home, away = (np.array([numbers[t] for t in pairs[c]]) for c in ("home_team", "away_team"))
    count = pairs["matches"].to_numpy(float)
    played = np.bincount(home, count, size) + np.bincount(away, count * (home != away), size)
    # Both sides of all pairs: whose attack, whose defence, and the home advantage's share.
    attack, defence = np.concatenate([home, away]), size + np.concatenate([away, home])
    at_home, count = np.concatenate([pairs["at_home"], 0 * count]), np.tile(count, 2)
    goals = np.concatenate([pairs["home_goals"], pairs["away_goals"]]).astype(float)
    logs, last = np.zeros(2 * size + 1), 2 * size

    def expected(at: np.ndarray) -> tuple[np.ndarray, float]:
        rate = at[attack] + at[defence] + at_home * at[last]
        means = count * np.exp(rate)
        return means, means.sum() - goals @ rate + at @ at / 2

    means, loss = expected(logs)
    for _ in range(200):
        over, slope, bent = means - goals, logs.copy(), np.eye(len(logs))
        for a, share in ((attack, 1.0), (defence, 1.0), (np.full(len(goals), last), at_home)):
            np.add.at(slope, a, share * over)
            for b, other in ((attack, 1.0), (defence, 1.0), (np.full(len(goals), last), at_home)):
                np.add.at(bent, (a, b), share * other * means)
        step, length = np.linalg.solve(bent, slope), 1.0
        while (tried := expected(logs - length * step))[1] > loss and length > 1e-9:
            length /= 2
        logs, (means, loss) = logs - length * step, tried
        if np.abs(step).max() < 1e-8:
            break
    factors = np.exp(logs)
    return pd.DataFrame({"pool_id": pairs["pool_id"].iloc[0], "team_name": teams, "matches_played": played.astype(int),
                         "attack": factors[:size], "defence": factors[size:last], "home_advantage": factors[last]})


def goal_model_fit(matches: DataFrame) -> DataFrame:
    """One row per pool and team seen in played matches.  A task gets one row per pair of a pool's teams, not its matches."""
    return pairings(matches).groupBy("pool_id").applyInPandas(lambda pairs: fit_pool(pairs), FIT_SCHEMA)
