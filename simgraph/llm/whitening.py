"""Whiten embeddings by a covariance that is exact, recovered by polarisation.

Every entry becomes a whole number.  Spark adds up the squares of the centred values of each
dimension and of the sum of each two dimensions, without rounding.  As
Var(x + y) = Var(x) + Var(y) + 2 Cov(x, y), these variances give all covariances, and their
eigenvectors turn the vectors into components without correlation and with variance one.
Only sums leave the tasks: one for each two dimensions, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 32
LIMIT = 2**22
"""Largest entry of a vector; the squares of larger ones would need more than 64 bits."""
_ROWS = 4096
_SUM = pa.decimal128(38, 0)


def usable(vectors: DataFrame) -> DataFrame:
    """The rows (``id``, ``vector``) whose vector has entries and only finite ones; null vectors go too."""
    finite = F.forall("vector", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.select("id", "vector").where(F.coalesce((F.size("vector") > 0) & finite, F.lit(False)))


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole numbers ``floor(64 c) + 1000000``, a few thousand vectors at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            vectors = part["vector"]
            flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            if len(set(vectors.value_lengths().to_pylist())) != 1 or np.abs(flat).max() > LIMIT:
                raise ValueError(f"vectors must have one length and no entry beyond {LIMIT}")
            yield part["id"], np.floor(SCALE * flat).astype(np.int64).reshape(len(vectors), -1) + SHIFT


def _sums(vectors: DataFrame, centre: np.ndarray | None = None) -> dict[tuple[int, int], int]:
    """Exact sums over all vectors.  Without a centre: of each dimension i, as (i, i), and the number of vectors, as (-1, -1).

    With one: of the squares of each centred dimension i, as (i, i), and of the sums of each
    two of them, as (i, j).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], int] = {}
        for _, x in _numbers(batches):
            if centre is None:
                new = {(-1, -1): len(x)} | {(i, i): int(s) for i, s in enumerate(x.sum(axis=0))}
            else:
                x, new = x - centre, {}
                for i in range(x.shape[1]):
                    pairs = x[:, i:] + x[:, i : i + 1]
                    pairs[:, 0] = x[:, i]
                    squares = pairs * pairs
                    high, low = (squares >> 32).sum(axis=0).tolist(), (squares & 0xFFFFFFFF).sum(axis=0).tolist()
                    new |= {(i, i + j): (h << 32) + s for j, (h, s) in enumerate(zip(high, low, strict=True))}
            found = {k: found.get(k, 0) + v for k, v in new.items()}
        keys = list(found)
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.int32()), pa.array([Decimal(v) for v in found.values()], _SUM)], ["i", "j", "total"])

    sums = vectors.mapInArrow(run, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    return {(r["i"], r["j"]): int(r["total"]) for r in sums.collect()}  # one row for each two dimensions


@dataclass
class Whitening:
    """What is learned from ``n`` vectors: per-dimension ``sums`` and the components in falling order of variance."""

    n: int
    sums: list[int]
    covariance: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The share of the whole variance that each component has."""
        return self.variances / np.trace(self.covariance) if len(self.variances) else self.variances


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn from all ``usable`` vectors.  Dimensions without variance make no component, nor does an empty table."""
    sums = _sums(vectors)
    n = sums.pop((-1, -1), 0)
    totals = [sums[i, i] for i in range(len(sums))]
    # Centring on the nearest whole number keeps squares exact; the rest of the mean is taken off the sums.
    centre = np.array([(2 * s + n) // (2 * n) for s in totals], dtype=np.int64)
    rest = [s - n * int(c) for s, c in zip(totals, centre, strict=True)]
    squares = _sums(vectors, centre) if n else {}
    spread = {(i, j): n * s - (rest[i] + (rest[j] if j > i else 0)) ** 2 for (i, j), s in squares.items()}
    covariance = np.zeros((len(totals), len(totals)))
    for i, j in spread:
        twice = spread[i, j] - spread[i, i] - spread[j, j] if j > i else 2 * spread[i, i]
        covariance[i, j] = covariance[j, i] = twice / (2 * n * n)
    variances, vectors_ = np.linalg.eigh(covariance)
    keep = np.flatnonzero(variances > len(totals) * np.finfo(float).eps * variances.max(initial=0.0))[::-1][:components]
    return Whitening(n, totals, covariance, variances[keep], vectors_[:, keep])


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``id, deviation, whitened`` for all ``usable`` vectors.

    ``whitened`` has a number for each component.  ``deviation`` is the exact sum over all
    dimensions of ``(n x - sum)^2``: the squared distance from the mean, times n squared.
    """
    n = fitted.n
    centre = np.array([s // n for s in fitted.sums], dtype=np.int64)
    rest = np.array([s % n for s in fitted.sums], dtype=np.int64)
    scaled = fitted.components / np.sqrt(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, x in _numbers(batches):
            x = x - centre
            if (n * (int(np.abs(x).max()) + 1)) ** 2 * x.shape[1] < 2**63:
                deviation = ((n * x - rest) ** 2).sum(axis=1)
            else:
                deviation = ((n * x.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
            values = (x - rest / n) @ scaled
            bounds = pa.array(np.arange(len(x) + 1, dtype=np.int32) * values.shape[1])
            yield pa.RecordBatch.from_arrays([ids, pa.array([Decimal(d) for d in deviation.tolist()], _SUM), pa.ListArray.from_arrays(bounds, pa.array(values.ravel()))], ["id", "deviation", "whitened"])

    return vectors.mapInArrow(run, f"id {vectors.schema['id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """The largest absolute entry of the covariance of ``whitened`` vectors minus the identity; 0 without any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | float = 0.0
        for batch in batches:
            if batch.num_rows:
                w = batch["whitened"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                w = np.column_stack([np.ones(len(w)), w])
                total = total + w.T @ w
        if isinstance(total, np.ndarray):
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["i", "j", "total"])

    rows = whitened.select("whitened").mapInArrow(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    if len(rows) < 2:
        return 0.0
    size = max(r["i"] for r in rows) + 1
    moments = np.zeros((size, size))
    for r in rows:
        moments[r["i"], r["j"]] = r["total"]
    moments /= moments[0, 0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(size - 1)).max())
