"""Whitening against numpy's eigenvectors, and vectors that can't be whitened; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from matchlens.llm import whitening


def _rows(name):
    draw = np.random.default_rng(3)
    turned = np.linalg.qr(draw.standard_normal((24, 24)))[0]
    return {"random": draw.standard_normal((300, 24)), "graded": draw.standard_normal((300, 24)) * np.logspace(0, -9, 24),
            "all alike": np.vstack([turned, -turned]), "on the axes": np.vstack([np.eye(24), -np.eye(24)]),
            "few": draw.standard_normal((5, 24)), "repeated columns": np.tile(draw.standard_normal((60, 8)), 3)}[name]


@pytest.mark.parametrize("name", ["random", "graded", "all alike", "on the axes", "few", "repeated columns"])
def test_decomposition_equals_numpy(name):
    rows = _rows(name)
    rows = rows - rows.mean(0)
    values, directions = whitening.main_directions(np.linalg.qr(rows, mode="r"), 4)
    expected = np.zeros(24)
    found = np.linalg.svd(rows, compute_uv=False)**2
    expected[:len(found)] = found
    assert values == pytest.approx(expected, rel=1e-11, abs=1e-14 * expected[0])
    assert directions.T @ directions == pytest.approx(np.eye(4), abs=1e-11)
    assert rows.T @ (rows @ directions) == pytest.approx(directions * values[:4], abs=1e-12 * values[0])


def test_table_is_whitened(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TRIANGLES_AT_ONCE", 2)
    rows = np.random.default_rng(4).standard_normal((200, 6)) * [3, 2, 1, 1, 0.5, 0.1]
    odd = [(200, None), (201, [1.0, None] * 3), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (204, [1.0]), (205, [])]
    table = [(i, row.tolist()) for i, row in enumerate(rows)]
    vectors = spark.createDataFrame([(*row, "y") for row in table + odd + table[:1] * 50], "vec_id int, embedding array<double>, x string")
    model = whitening.fit(vectors.repartition(9), steps=64, components=3)
    grid = np.floor(64 * rows)
    assert (model.count, model.sums) == (200, tuple(grid.sum(0).astype(int)))
    variances, axes = np.linalg.eigh(np.cov(grid.T, bias=True))
    assert model.variances == pytest.approx(variances[::-1][:3])
    assert model.total == pytest.approx(variances.sum())
    assert model.identity_error < 1e-10
    got = whitening.whiten(vectors, model).collect()
    assert sorted(r.vec_id for r in got) == sorted([*range(200), *[0] * 50])
    expected = (grid - grid.mean(0)) @ axes[:, ::-1][:, :3] / np.sqrt(variances[::-1][:3])
    for r in got:
        assert r.x == grid[r.vec_id].tolist()
        assert np.abs(r.whitened) == pytest.approx(np.abs(expected[r.vec_id]), abs=1e-9)


def test_tables_without_variance(spark):
    same = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "vec_id int, embedding array<float>")
    model = whitening.fit(same, components=4)
    assert [r.whitened for r in whitening.whiten(same, model).collect()] == [[None, None]] * 2
    none = whitening.fit(same.limit(0))
    assert none.count == 0 and not whitening.whiten(same.limit(0), none).count()
