"""Whitened vectors against NumPy and exact fractions, on vectors made up for the test."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from simgraph.llm.jobs import embedding_whitening
from simgraph.llm.whitening import fit, usable, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def vectors(n: int, size: int) -> list:
    rng = np.random.default_rng(2)
    return (rng.normal(size=(n, size)) @ rng.normal(size=(size, size)) + 7).astype(np.float32).tolist()


def store(spark, path, rows) -> str:
    spark.createDataFrame([(i, v, 0, "x") for i, v in enumerate(rows)], SCHEMA).repartition(3).write.parquet(f"{path}/embeddings.parquet")
    return str(path)


def test_equals_an_exact_computation(spark, tmp_path):
    good = vectors(300, 6)
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] + [0.0] * 5]
    got = embedding_whitening(spark, store(spark, tmp_path, good + good[:40] + odd)).toPandas()
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in good + good[:40]]
    n, sums = len(x), [sum(c) for c in zip(*x, strict=True)]
    assert (got.n == n).all() and sorted(got.vec_id.unique()) == list(range(n)) and len(got) == 6 * n
    deviation = [sum((n * c - s) ** 2 for c, s in zip(row, sums, strict=True)) for row in x]
    assert all(deviation[r.vec_id] == r.deviation for r in got.itertuples())
    covariance = [[float(Fraction(sum((n * r[i] - sums[i]) * (n * r[j] - sums[j]) for r in x), n**3)) for j in range(6)] for i in range(6)]
    values = np.linalg.eigvalsh(covariance)[::-1]
    assert np.allclose(got.groupby("component").explained.first(), values / values.sum(), rtol=1e-12)
    white = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.cov(white.T, bias=True) - np.eye(6)).max() < 1e-9 and (got.identity_error < 1e-9).all()
    # Projected back, the components give the centred vectors.
    fitted = fit(usable(spark.createDataFrame([(i, v) for i, v in enumerate(good + good[:40])], "id long, vector array<float>")))
    assert np.allclose(fitted.covariance, covariance, rtol=1e-14, atol=0)
    back = white @ (fitted.components * np.sqrt(fitted.variances)).T
    assert np.allclose(back, np.array(x) - np.array(sums) / n, atol=1e-6)


def test_large_sums_stay_exact(spark):
    rows = [[4e6, -4e6], [-4e6, 4e6], [4e6, 3e6], [1.0, 2.0]] * 5000
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "id long, vector array<float>")
    fitted = fit(usable(table))
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in rows]
    n, sums = len(x), [sum(c) for c in zip(*x, strict=True)]
    exact = Fraction(sum((n * r[0] - sums[0]) * (n * r[1] - sums[1]) for r in x), n**3)
    assert fitted.covariance[0, 1] == float(exact)
    assert {int(r.deviation) for r in whiten(usable(table), fitted).collect()} == {sum((n * c - s) ** 2 for c, s in zip(r, sums, strict=True)) for r in x[:4]}


@pytest.mark.parametrize("rows", [[], [None, [math.nan]], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, tmp_path, rows):
    assert embedding_whitening(spark, store(spark, tmp_path, rows)).collect() == []


def test_dimensions_without_variance_make_no_component(spark, tmp_path):
    rows = [[*v, 5.0, v[0]] for v in vectors(50, 3)]
    got = embedding_whitening(spark, store(spark, tmp_path, rows)).toPandas()
    assert set(got.component) == {1, 2, 3} and got.identity_error.max() < 1e-9
