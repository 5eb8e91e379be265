"""Hard negatives and whitening against brute force, on small vectors that hold the odd cases too."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionflow.llm import hard_negatives, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, slot int, n long"


def _rows(count: int = 420, width: int = 12) -> list[tuple]:
    """Clustered vectors with nulls, non-finite entries, equal vectors and scores that tie."""
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, width))
    rows = []
    for i in range(count):
        vector = [float(x) for x in np.float32(centres[i % 6] + draw.normal(size=width) * 0.4)]
        if i % 37 == 5:
            vector = rows[0][1]
        if i % 53 == 7:
            vector = None
        if i % 59 == 8:
            vector[i % width] = [None, math.nan, math.inf][i % 3]
        rows.append((i, vector, None if i % 61 == 9 else i % 6, 3, i))
    return rows


def _complete(vector) -> bool:
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("vectors")
    spark.createDataFrame(_rows(), SCHEMA).repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def _negatives(rows: list[tuple[int, int, np.ndarray]], anchors) -> list[tuple]:
    out = []
    for anchor, label, vector in (r for r in rows if anchors(r[0])):
        scored = sorted((-int(vector @ v), i, own) for i, own, v in rows)
        for below, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fitting = [(b, i) for b, i, own in scored if own != label and 30 * -below <= 100 * -b <= 90 * -below]
            out += [(anchor, positive, rank, i, -below, -b) for rank, (b, i) in enumerate(fitting[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [8_192, 50])
def test_negatives_equal_brute_force(spark, folder, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ROWS_A_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS_A_BLOCK", max(2, block // 25))
    rows = [
        (i, (label + 1) % 10 if i % 7 == 0 else label, np.array([math.floor(256 * x) for x in vector]))
        for i, vector, label, *_ in _rows() if label is not None and _complete(vector)
    ]
    expected = _negatives(rows, lambda i: i % 100 == 0)
    assert len(expected) > 50
    assert sorted(map(tuple, hard_negatives.embedding_negatives(spark, folder).collect())) == expected


def test_negatives_of_odd_rows(spark):
    rows = [(1, 0, [10]), (2, 0, [10, 0]), (3, 0, [-5]), (4, 1, [5]), (4, 1, [5]), (5, 1, [8]), (6, 1, []), (7, None, [5])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "id long, label int, vector array<long>, slot string")
    found = sorted(map(tuple, hard_negatives.hard_negatives(frame, F.col("id") == 1).collect()))
    assert found == [(1, 2, 1, 5, 100, 80), (1, 2, 2, 4, 100, 50), (1, 2, 3, 4, 100, 50)]
    assert hard_negatives.hard_negatives(frame.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(frame, F.lit(False)).count() == 0


def test_products_beyond_floating_point_stay_exact():
    rows = np.array([[2**30 + 1, 3], [2**30 - 1, 5]], dtype=np.int64)
    assert hard_negatives.inner_products(rows, rows).tolist() == [
        [sum(int(x) * int(y) for x, y in zip(a, b)) for b in rows] for a in rows
    ]


@pytest.mark.parametrize("values", [
    [3.0], [2.0, 2.0], [1.0, 0.0, -1.0], [5, 5, 1, 1, 1, 0], [10.0**-i for i in range(12)], list(range(40)),
])
def test_axes_are_eigenvectors(values):
    size = len(values)
    turn, _ = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    symmetric = turn @ np.diag(values) @ turn.T
    found, axes = whitening.principal_axes(symmetric, size)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * max(values))
    assert np.allclose(axes.T @ axes, np.eye(size), atol=1e-13)
    assert np.allclose(symmetric @ axes, axes * found, atol=1e-13 * max(values))


def test_whitening_equals_a_dense_solver(spark, folder):
    kept = {i: np.array([math.floor(64 * x) + 1_000_000 for x in v]) for i, v, *_ in _rows() if _complete(v)}
    fit = np.unique(np.stack(list(kept.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    got = whitening.whitened_embeddings(spark, folder).collect()
    assert len(got) == len(kept) * 12
    signs = {}
    for row in got:
        axis = axes[:, -row.component]
        expected = (kept[row.vec_id] - sums / n) @ axis / math.sqrt(values[-row.component])
        sign = signs.setdefault(row.component, math.copysign(1, expected * row.whitened))
        assert row.whitened == pytest.approx(sign * expected, abs=1e-8)
        assert row.explained == pytest.approx(values[-row.component] / values.sum(), rel=1e-9)
        assert row.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(kept[row.vec_id], sums))
        assert row.n == n and row.identity_error < 1e-9


def test_whitening_of_odd_rows(spark):
    rows = [(1, [0, 2]), (2, [4, 2]), (2, [4, 2]), (3, None), (4, [0, 2, 0])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "id long, vector array<long>, whitened string")
    found = sorted((r.id, r.component, r.n, int(r.deviation), round(abs(r.whitened), 9)) for r in whitening.whiten(frame).collect())
    assert found == [(1, 1, 2, 16, 1.0), (2, 1, 2, 16, 1.0), (2, 1, 2, 16, 1.0), (4, 1, 2, 16, 1.0)]
    assert whitening.whiten(frame.where("id = 2")).count() == 0
    assert whitening.whiten(frame.where("false")).count() == 0


def test_deviations_beyond_64_bits_stay_exact(spark):
    frame = spark.createDataFrame([(1, [0]), (2, [4 * 10**9])], "id long, vector array<long>")
    assert {int(r.deviation) for r in whitening.whiten(frame).collect()} == {16 * 10**18}
