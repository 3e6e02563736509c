"""Whitening against numpy's decompositions, exact sums and odd vectors."""

import numpy as np
import pytest

from millrace.llm import whitening
from millrace.llm.bidiagonal import bidiagonalise, principal_directions, squared_singular_values

COLUMNS = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]


def matrices():
    rng = np.random.default_rng(5)
    turned = np.linalg.qr(rng.standard_normal((30, 30)))[0]
    gaps = np.diag(np.abs(np.arange(21) - 10.0) + 11) + np.eye(21, k=1) + np.eye(21, k=-1)
    return {"random": rng.standard_normal((90, 40)), "equal": np.eye(9) * 3, "few rows": rng.standard_normal((2, 10)),
            "almost equal": np.linalg.cholesky(gaps).T, "repeated": turned @ np.diag([5.0] * 6 + [1.0] * 24) @ turned.T,
            "graded": np.diag(10.0 ** -np.arange(9)), "ones": np.ones((7, 7)), "zero": np.zeros((4, 4)),
            "one": np.array([[3.0]]), "zero column": rng.standard_normal((50, 6)) * [1, 1, 0, 1, 0, 2]}


@pytest.mark.parametrize("name", matrices())
def test_directions_of_small_matrices(name):
    m = matrices()[name]
    want = np.zeros(m.shape[1])
    want[:min(m.shape)] = np.linalg.svd(m, compute_uv=False) ** 2
    a, b, right = bidiagonalise(m)
    assert squared_singular_values(a, b) == pytest.approx(want, abs=1e-13 * want[0])
    assert right @ right.T == pytest.approx(np.eye(len(right)), abs=1e-13)
    squares, directions = principal_directions(m, 8)
    assert len(squares) == min(8, np.linalg.matrix_rank(m))
    assert squares == pytest.approx(want[:len(squares)], rel=1e-12, abs=1e-300)
    assert directions.T @ directions == pytest.approx(np.eye(len(squares)), abs=1e-12)
    assert m.T @ (m @ directions) == pytest.approx(directions * squares, abs=1e-12 * max(want[0], 1))


def embeddings(spark, rows, path):
    (spark.createDataFrame([(*r, "id", 3) for r in rows], "vec_id long, embedding array<float>, id string, n int")
     .repartition(5).write.parquet(f"{path}/embeddings.parquet"))
    return str(path)


def test_whitened_embeddings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(whitening, "FACTORS", 2)
    rng = np.random.default_rng(1)
    cloud = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12)) / 9 + 0.3).astype(np.float32)
    good = [(i, v.tolist()) for i, v in enumerate(cloud)] + [(i, cloud[0].tolist()) for i in range(900, 950)]
    good += [(990, []), (991, [0.5]), (None, [0.0] * 12), (992, [-0.0] * 12), (992, [-0.0] * 12)]
    bad = [(1000, None), (1001, [None] * 12), (1002, [float("nan")] + [0.1] * 11), (1003, [0.1] * 11 + [float("inf")])]
    found = whitening.whitened_embeddings(spark, embeddings(spark, good + bad, tmp_path))
    assert found.columns == COLUMNS
    rows = found.collect()

    steps = np.array([np.pad(np.floor(256 * np.array(v, np.float64)), (0, 12 - len(v))) for _, v in good]).astype(int)
    fit = np.unique(steps, axis=0)
    off = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(off.T @ off / len(fit))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    white = (steps - fit.mean(axis=0)) @ vectors / np.sqrt(values)
    total = fit.sum(axis=0)
    want = sorted((str(i), c + 1, int(((len(fit) * x - total) ** 2).sum()), round(abs(w[c]), 6))
                  for (i, _), x, w in zip(good, steps, white) for c in range(4))
    assert sorted((str(r[0]), r[1], r[3], round(abs(r[4]), 6)) for r in rows) == want
    assert {r["n"] for r in rows} == {len(fit)} and max(r["identity_error"] for r in rows) < 1e-10
    share = {r["component"]: r["explained"] for r in rows}
    assert [share[c] for c in (1, 2, 3, 4)] == pytest.approx(values / off.var(axis=0).sum())
    for c in range(4):  # the sign of a component is the same for all rows
        signs = {np.sign(r["whitened"]) * np.sign(white[r["vec_id"], c]) for r in rows
                 if r["component"] == c + 1 and r["vec_id"] is not None and r["vec_id"] < 300}
        assert len(signs) == 1


@pytest.mark.parametrize("rows, components", [
    ([], 0), ([(1, None)], 0), ([(1, [0.5, 1.0])], 0), ([(1, []), (2, [])], 0), ([(1, [0.5, 1.0]), (2, [0.5, 2.0])], 1),
    ([(1, [1e30, 1.0]), (2, [-1e30, 2.0]), (3, [0.0, 9.0])], 2)])
def test_few_or_extreme_vectors(spark, tmp_path, rows, components):
    found = whitening.whitened_embeddings(spark, embeddings(spark, rows, tmp_path)).collect()
    assert len(found) == components * len(rows)
    assert all(abs(r["identity_error"]) < 1e-4 for r in found)
