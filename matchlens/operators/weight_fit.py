"""Component weights that forecast played matches best, found by constrained optimisation.

Matches of equal component differences and result count together, so a search
step reads a small table.  Each step sums loss, slope and curvature over it for
several weight vectors at once; the driver gets these sums only, takes the best
vector and solves the next step exactly under the constraints that weights are
not negative and sum to one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.expr import LOG_LOSS_BOUNDS
from matchlens.operators.backtest import COMPONENTS, require_rows

RESULTS = ("HOME_WIN", "DRAW", "AWAY_WIN")
PARAMETERS = ("probability_scale", "draw_base", "draw_diff_divisor", "draw_floor")
STEP_LENGTHS = tuple(0.5**i for i in range(8))
SHIFT = 0.05  # weight moved between two components to test a solution
WORTH = 2e-5  # mean loss that a change must save
MOST_STEPS = 60


def difference_counts(matches: DataFrame) -> DataFrame:
    """Distinct component differences (missing scores count as 0) and results, with their number of matches."""
    differences = F.array(*(F.coalesce(f"home_{c}", F.lit(0.0)) - F.coalesce(f"away_{c}", F.lit(0.0)) for c in COMPONENTS))
    result = F.array_position(F.lit(list(RESULTS)), F.col("actual_result")).cast("int") - 1
    return matches.groupBy(differences.alias("differences"), result.alias("result")).agg(F.count("*").alias("matches"))


def losses(differences: np.ndarray, result: np.ndarray, point: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's log loss at a point (weights, then parameters), and its slope and curvature along the strength difference."""
    scale, base, divisor, floor = point[len(COMPONENTS):]
    d = differences @ point[:len(COMPONENTS)]
    rate = math.log(10) / scale
    home = 1 / (1 + 10.0 ** (-d / scale))
    draw = np.maximum(base - np.minimum(np.abs(d) / divisor, base - floor), floor)
    falls = np.where(np.abs(d) / divisor < base - floor, -np.sign(d) / divisor, 0.0)
    given = np.choose(result, [home * (1 - draw), draw, (1 - home) * (1 - draw)])
    decided = falls / (1 - draw)
    slope = np.choose(result, [decided - rate * (1 - home), -falls / draw, decided + rate * home])
    curvature = np.where(result == 1, (falls / draw)**2, rate**2 * home * (1 - home) + decided**2)
    low, high = LOG_LOSS_BOUNDS
    inside = (given > low) & (given < high)
    return -np.log(np.clip(given, low, high)), slope * inside, curvature


def _summed(points: np.ndarray):
    width = len(COMPONENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(points), 1 + width + width * width))
        for batch in batches:
            differences = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            result, matches = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for at, point in enumerate(points):
                loss, slope, curvature = losses(differences, result, point)
                bent = differences.T @ (differences * (matches * curvature)[:, None])
                sums[at] += np.concatenate([[matches @ loss], (matches * slope) @ differences, bent.ravel()])
        yield pa.RecordBatch.from_pydict({"point": list(range(len(points))), "sums": list(sums)},
                                         schema=pa.schema([("point", pa.int32()), ("sums", pa.list_(pa.float64()))]))
    return run


def evaluate(counts: DataFrame, points: np.ndarray, matches: int) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Mean loss, slope and curvature at every point, in one pass over the counts."""
    width = len(COMPONENTS)
    parts = counts.mapInArrow(_summed(points), "point int, sums array<double>")
    sums = parts.groupBy("point").agg(F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(1 + width + width**2))).alias("sums"))
    found = {row.point: np.array(row.sums) / matches for row in sums.collect()}
    return [(found[i][0], found[i][1:1 + width], found[i][1 + width:].reshape(width, width)) for i in range(len(points))]


def best_step(weights: np.ndarray, slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """The step that lowers slope · s + s · curvature · s / 2 most while weights stay non-negative and keep their sum.

    Seven weights have 127 sets that may stay above zero; each gives linear equations.
    """
    size = len(weights)
    bent = curvature + 1e-9 * max(np.trace(curvature), 1e-9) * np.eye(size)
    best, least = np.zeros(size), 0.0
    for count in range(1, size + 1):
        for free in map(list, combinations(range(size), count)):
            step = -weights.copy()
            step[free] = 0.0
            system = np.zeros((count + 1, count + 1))
            system[:count, :count] = bent[np.ix_(free, free)]
            system[count, :count] = system[:count, count] = 1.0
            wanted = np.append(-(slope + bent @ step)[free], -step.sum())
            step[free] = np.linalg.solve(system, wanted)[:count]
            value = slope @ step + step @ bent @ step / 2
            if value < least and (weights + step >= -1e-12).all():
                best, least = step, value
    return best


def _proper(weights: np.ndarray) -> np.ndarray:
    weights = np.maximum(weights, 0.0)
    return weights / weights.sum()


def shifts(weights: np.ndarray, size: float = SHIFT) -> list[np.ndarray]:
    """All vectors with some weight moved from one component to another, or all of it if it has less."""
    moved = []
    for giver in np.flatnonzero(weights > 0):
        for taker in range(len(weights)):
            if taker != giver:
                new = weights.copy()
                new[taker] += min(size, weights[giver])
                new[giver] -= min(size, weights[giver])
                moved.append(_proper(new))
    return moved


def fit_weights(counts: DataFrame, matches: int, weights: np.ndarray, parameters: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Best weights found from a start, the loss at the start and the loss at the weights returned.

    Newton steps come first.  When none of their lengths helps, all shifts between
    two components are tried; the search ends when none of those helps either.
    """
    def tried(vectors: list[np.ndarray]):
        return evaluate(counts, np.array([np.concatenate([v, parameters]) for v in vectors]), matches)

    weights = _proper(weights)
    now = tried([weights])[0]
    start = now[0]
    for _ in range(MOST_STEPS):
        step = best_step(weights, *now[1:])
        for vectors in ([_proper(weights + length * step) for length in STEP_LENGTHS], shifts(weights)):
            results = tried(vectors)
            best = min(range(len(vectors)), key=lambda i: results[i][0])
            if results[best][0] < now[0] - WORTH:
                break
        else:
            return weights, start, now[0]
        weights, now = vectors[best], results[best]
    return weights, start, now[0]


def model_weight_fit(matches: DataFrame, candidates: DataFrame) -> DataFrame:
    """One row: the best candidate without a negative weight, its loss, and the fitted weights with theirs."""
    counts = difference_counts(require_rows(matches, "backtest_matches")).checkpoint()
    total = counts.agg(F.sum("matches")).first()[0]
    names = [f"weight_{c}" for c in COMPONENTS]
    models = candidates.where(F.least(*names) >= 0).orderBy("model_id").select("model_id", *names, *PARAMETERS).collect()
    if not models:
        raise ValueError("no candidate model without a negative weight")
    points = np.array([row[1:] for row in models], float)
    first = min(zip((result[0] for result in evaluate(counts, points, total)), range(len(models))))[1]
    weights, base_loss, fitted_loss = fit_weights(counts, total, points[first, :len(names)], points[first, len(names):])
    schema = ("base_model_id string, matches_evaluated bigint, base_log_loss double, fitted_log_loss double, "
              + ", ".join(f"{name} double" for name in names))
    return matches.sparkSession.createDataFrame(
        [(models[first].model_id, total, float(base_loss), float(fitted_loss), *weights.tolist())], schema)
