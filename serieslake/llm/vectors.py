"""Embedding vectors as integers, with sums over all of them that are exact in any order."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def largest(dims: int) -> int:
    """Bound on integer components: squared distances of ``dims`` of them fit a long."""
    return math.isqrt(2**62 // dims) // 2


def integer_vectors(df: DataFrame, id_column: str, column: str, dims: int,
                    scale: float = 1024.0, offset: int = 0) -> DataFrame:
    """``id`` and ``x``, the components as integers ``floor(scale * c) + offset``.

    Vectors that are NULL, have another length than ``dims`` or hold a NULL or non-finite
    component are left out.  Components beyond ``largest(dims)`` are set to that bound
    (about 131,000 in each direction before scaling, for 64 components scaled by 1024).
    """
    v, bound = F.col(f"`{column}`"), float(largest(dims) - abs(offset))
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    whole = lambda c: F.floor(F.greatest(F.lit(-bound), F.least(F.lit(bound), c.cast("double") * scale)))
    return df.where((F.size(v) == dims) & F.forall(v, finite)).select(
        F.col(f"`{id_column}`").alias("id"),
        F.transform(v, lambda c: (whole(c) + offset).cast("int")).alias("x"))


def matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    """The vectors of an Arrow column as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _total(df: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray]) -> dict[tuple[int, int], int]:
    """Sum of the integer matrices that ``part`` returns for runs of vectors.

    Each task adds its own up and hands on one row for each entry.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + part(matrix(batch.column(0), dims).astype(np.int64)).astype(object)
        if isinstance(total, np.ndarray):
            row, col = np.indices(total.shape)
            sums = pa.array([Decimal(int(t)) for t in total.ravel()], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row.ravel(), pa.int32()), pa.array(col.ravel(), pa.int32()), sums], ["i", "j", "total"])

    parts = df.select("x").mapInArrow(run, "i int, j int, total decimal(38,0)")
    return {(r.i, r.j): int(r.total) for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}


def _products(d: np.ndarray) -> np.ndarray:
    """Exact sum of the outer products of integer rows."""
    peak = max(1, int(np.abs(d).max()))
    total = np.zeros((d.shape[1], d.shape[1]), object)
    if peak**2 * len(d) < 2**53:  # floating-point products and sums are exact too, and much faster
        f = d.astype(np.float64)
        return total + (f.T @ f).astype(np.int64)
    step = max(1, 2**63 // (2 * peak**2))
    for start in range(0, len(d), step):
        total += d[start:start + step].T @ d[start:start + step]
    return total


class Moments:
    """Count, component sums and covariance (divisor n) of all vectors, without rounding.

    The covariance is ``spread / n**2``; ``spread`` holds Python integers.  Vectors are
    centred at the rounded mean before they are multiplied.
    """

    def __init__(self, df: DataFrame, dims: int):
        with_count = lambda x: np.append(x.sum(axis=0), len(x))[None, :]
        sums = _total(df, dims, with_count)
        self.dims, self.n = dims, sums.get((0, dims), 0)
        self.sums = [sums.get((0, i), 0) for i in range(dims)]
        self.spread = np.zeros((dims, dims), object)
        if self.n:
            centre = np.array([round(s / self.n) for s in self.sums], np.int64)
            products = _total(df, dims, lambda x: _products(x - centre))
            left = [s - self.n * int(c) for s, c in zip(self.sums, centre, strict=True)]
            for (i, j), total in products.items():
                self.spread[i, j] = self.n * total - left[i] * left[j]

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / max(1, self.n) for s in self.sums])

    def covariance(self, kind: type = np.float64) -> np.ndarray:
        """The covariance in a floating-point type; an extended one keeps more of its digits."""
        return self.spread.astype(kind) / kind(max(1, self.n)) / kind(max(1, self.n))
