"""Whitening of embedding vectors by a singular value decomposition of their centred rows.

Vectors are put on a grid of whole numbers, so that sums over them are exact, and
each distinct one counts once.  Blocks of centred rows are reduced to triangles by
QR, and triangles to one triangle R.  Householder reflections make R bidiagonal,
the differential quotient-difference algorithm with shifts (dqds) finds its
singular values to high relative accuracy, and twisted factorisations give the
directions that belong to them.  No matrix of squares is formed on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.corpus import store

ROWS_AT_ONCE = 4096
TRIANGLES_AT_ONCE = 16  # triangles reduced to one in a task
EPS = np.finfo(float).eps
# Values that differ by less than this share of themselves get their directions together.
CLOSE = 1e-3


@dataclass(frozen=True)
class Whitening:
    """Count and sums of the distinct grid vectors, and their main components.

    `variances` falls from component to component; `directions` has a unit column
    for each; `total` is the variance over all dimensions.  `identity_error` is the
    largest absolute entry of the whitened vectors' covariance minus the identity,
    components without variance left out.
    """

    steps: int
    count: int
    sums: tuple[int, ...]
    variances: np.ndarray
    directions: np.ndarray
    total: float
    identity_error: float = 0.0

    @property
    def scaled(self) -> np.ndarray:
        """Directions divided by their standard deviations; not a number where nothing varies."""
        spread = np.where(self.variances > EPS * self.total, self.variances, np.nan)
        return self.directions / np.sqrt(spread)


# Bidiagonal singular value decomposition ---------------------------------------

def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose Householder reflection turns x into a multiple of the first axis."""
    u = x.copy()
    u[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(u)
    return u / size if size else u


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of B = U' r V for a square r, and V, by reflections from both sides."""
    a, v = r.astype(float), np.eye(len(r))
    for k in range(len(a)):
        u = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k + 2 < len(a):
            u = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _shifted(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float, float]:
    """One dqds step: the new q and e, the least and the sum of reciprocals of its running differences."""
    q, e = q.tolist(), e.tolist()
    d = q[0] - shift
    least, reciprocals = d, 1 / d if d else np.inf
    for i, off in enumerate(e):
        whole = d + off
        if not whole > 0:
            return np.array(q), np.array(e), -1.0, np.inf
        ratio = q[i + 1] / whole
        q[i], e[i] = whole, off * ratio
        d = d * ratio - shift
        least = min(least, d)
        reciprocals += 1 / d if d else np.inf
    q[-1] = d
    return np.array(q), np.array(e), least, reciprocals


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first, by dqds.

    A step without a shift bounds the least value from below by the reciprocal of
    its summed reciprocal differences; shifting by that bound keeps every number
    positive, and the last off-diagonal element soon vanishes.
    """
    largest = max(np.max(diagonal**2, initial=0), np.max(above**2, initial=0))
    if not largest:
        return np.zeros(len(diagonal))
    floor = EPS**4 * largest
    found, blocks = [], [(np.maximum(diagonal**2, floor), above**2, 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 1:
            vanished = np.flatnonzero(e <= EPS**2 * (np.minimum(q[:-1], q[1:]) + moved))
            if len(vanished):
                at = vanished[-1] + 1
                blocks.append((q[:at], e[:at - 1], moved))
                q, e = q[at:], e[at:]
                continue
            q, e, _, reciprocals = _shifted(q, e, 0.0)
            # Rounding can put the bound slightly above the least value; a step without a shift never fails.
            for shift in (share / reciprocals for share in (1, 1 - 1e-12, 1 - 1e-6, 0.5, 0)):
                new_q, new_e, least, _ = _shifted(q, e, shift)
                if least >= 0:
                    break
            q, e, moved = new_q, new_e, moved + shift
        found.append(q[0] + moved)
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float, close: np.ndarray) -> np.ndarray:
    """Unit right singular vector of a bidiagonal B for a squared singular value.

    B'B - value is factorised from the top and from the bottom; the factors are
    joined where the pivot is least, which is where the vector is large.  Vectors of
    nearly equal values are given in `close`: the new one is made orthogonal to them.
    """
    size, tiny = len(diagonal), EPS * max(value, np.finfo(float).tiny)
    q, ratio = (diagonal**2).tolist(), (above / diagonal[:-1]).tolist()
    s, top, lower = [-value], [], []
    for i in range(size - 1):
        top.append(s[i] + q[i] or tiny)
        lower.append(q[i] * ratio[i] / top[i])
        s.append(lower[i] * ratio[i] * s[i] - value)
    p, bottom, upper = [0.0] * size, [0.0] * size, [0.0] * size
    p[-1] = q[-1] - value
    for i in range(size - 2, -1, -1):
        bottom[i + 1] = q[i] * ratio[i]**2 + p[i + 1] or tiny
        upper[i] = q[i] * ratio[i] / bottom[i + 1]
        p[i] = p[i + 1] * q[i] / bottom[i + 1] - value
    pivots = [a + b + value for a, b in zip(s, p)]
    k = int(np.argmin(np.abs(pivots)))
    pivot = pivots[k] or tiny

    def solve(y: np.ndarray) -> np.ndarray:
        z = y.tolist()
        for i in range(k):
            z[i + 1] -= lower[i] * z[i]
        for i in range(size - 1, k, -1):
            z[i - 1] -= upper[i - 1] * z[i]
        for i in range(size):
            z[i] /= top[i] if i < k else bottom[i] if i > k else pivot
        for i in range(k - 1, -1, -1):
            z[i] -= lower[i] * z[i + 1]
        for i in range(k + 1, size):
            z[i] -= upper[i - 1] * z[i - 1]
        return np.array(z)

    x = np.zeros(size)
    x[k] = pivot
    if close.shape[1]:
        x = np.random.default_rng(size).standard_normal(size)
    for _ in range(4 if close.shape[1] else 1):
        x = solve(x)
        for _ in range(2):
            x -= close @ (close.T @ x)
        x /= np.linalg.norm(x)
    return x


def main_directions(r: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values of r, largest first, and unit columns of the first right singular vectors.

    A value of zero has a column of zeros.
    """
    width = r.shape[1]
    square = np.zeros((width, width))
    square[:len(r)] = r
    diagonal, above, v = bidiagonal(square)
    values = squared_singular_values(diagonal, above)
    least = EPS**2 * (np.sqrt(values.max(initial=0)) or 1)
    diagonal = np.copysign(np.maximum(np.abs(diagonal), least), diagonal)
    found = np.zeros((width, 0))
    for i, value in enumerate(values[:components]):
        first = next(j for j in range(i + 1) if values[j] - value <= CLOSE * values[j])
        varies = value > EPS * values.sum()
        found = np.column_stack([found, _twisted(diagonal, above, value, found[:, first:i]) if varies else np.zeros(width)])
    directions = v @ found
    largest = directions[np.argmax(np.abs(directions), axis=0), np.arange(directions.shape[1])] if width else np.zeros(0)
    return values, directions * np.where(largest < 0, -1, 1)


# On the cluster ----------------------------------------------------------------

def on_grid(vectors: DataFrame, steps: int, vector_column: str = "embedding", *columns: str) -> DataFrame:
    """The given columns and `x`, each entry times `steps` rounded down, of rows with finite entries only."""
    entries = F.col(vector_column)
    finite = F.forall(entries, lambda c: F.abs(c.cast("double")) < float("inf"))
    return vectors.where(finite).select(*columns, F.transform(entries, lambda c: F.floor(c.cast("double") * steps)).alias("x"))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, np.zeros(width, np.int64)
        for batch in batches:
            count += batch.num_rows
            sums += _matrix(batch.column(0), width).sum(0)
        yield pa.RecordBatch.from_pydict({"at": list(range(-1, width)), "total": [count, *sums.tolist()]},
                                         schema=pa.schema([("at", pa.int32()), ("total", pa.int64())]))
    return run


def _triangle(width: int, mean: np.ndarray | float):
    """Reduce a task's rows, less their mean, to the rows of one triangle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = _matrix(batch.column(0).slice(start, ROWS_AT_ONCE), width) - mean
                r = np.linalg.qr(np.concatenate([r, rows]), mode="r")
        yield pa.RecordBatch.from_pydict({"x": list(r)}, schema=pa.schema([("x", pa.list_(pa.float64()))]))
    return run


def fit(vectors: DataFrame, steps: int = 256, components: int = 4, vector_column: str = "embedding") -> Whitening:
    """Find the main components of all distinct grid vectors.

    Rows whose vector is null or holds null or non-finite entries are left out, and
    so are vectors of another length than the most common one (the greater, if
    several are).  Without any vector there are no components.  The driver gets one
    triangle, whose size depends on the length of the vectors alone.
    """
    distinct = store(on_grid(vectors, steps, vector_column).distinct(), "grid_vectors")
    lengths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths.width if lengths else 0
    if not width:
        return Whitening(steps, 0, (), np.zeros(0), np.zeros((0, 0)), 0.0)
    distinct = distinct.where(F.size("x") == width)
    totals = {r["at"]: r.total for r in distinct.mapInArrow(_sums(width), "at int, total bigint")
              .groupBy("at").agg(F.sum("total").alias("total")).collect()}
    count, sums = totals[-1], tuple(totals[i] for i in range(width))
    triangles = store(distinct.mapInArrow(_triangle(width, np.array(sums) / count), "x array<double>"), "triangles")
    while (rows := triangles.count()) > width:
        fewer = triangles.coalesce(-(-rows // (TRIANGLES_AT_ONCE * width)))
        triangles = store(fewer.mapInArrow(_triangle(width, 0.0), "x array<double>"), "triangles")
    r = np.array([row.x for row in triangles.collect()]).reshape(-1, width)
    values, directions = main_directions(r, components)
    model = Whitening(steps, count, sums, values[:components] / count, directions, float(values.sum()) / count)
    return replace(model, identity_error=_identity_error(distinct, model))


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    varying = np.flatnonzero(~np.isnan(model.scaled).any(0)).tolist()
    pairs = [(i, j) for i in varying for j in varying if i <= j]
    if not pairs:
        return 0.0
    rows = distinct.mapInArrow(_projected(model), "x array<bigint>, whitened array<double>")
    values = rows.agg(*(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(values, pairs, strict=True))


def _projected(model: Whitening):
    width, mean, scaled = len(model.sums), np.array(model.sums) / max(model.count, 1), model.scaled

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (_matrix(batch.column("x"), width) - mean) @ scaled
            values = pa.array(rows.ravel(), from_pandas=True)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * scaled.shape[1]
            yield batch.append_column("whitened", pa.ListArray.from_arrays(ends, values))
    return run


def whiten(vectors: DataFrame, model: Whitening, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Id, grid vector `x` and array `whitened`, one value for each component, of every usable row.

    Usable are the rows that `fit` takes; repeated ones stay.  Components without
    variance have null values.
    """
    rows = on_grid(vectors, model.steps, vector_column, id_column).where(F.size("x") == len(model.sums))
    kind = vectors.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(_projected(model), f"`{id_column}` {kind}, x array<bigint>, whitened array<double>")
