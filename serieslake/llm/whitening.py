"""Whitening of embedding vectors by eigenvectors refined in mixed precision.

The covariance of all vectors is gathered exactly by Spark.  Its eigenvectors are found in
single precision, which is cheap, and then corrected by the iteration of Ogita and Aishima,
whose steps are matrix products in extended precision.  Each step about doubles the number
of right digits.  Eigenvalues too close to be told apart at a step span a subspace that is
right as a whole; a small eigenproblem inside it finds the single vectors.

Defined cases: unusable vectors are left out (see ``vectors.integer_vectors``); repeated rows
count as often as they occur; a component along which all vectors are equal has no scale, so
its whitened values are NULL; ``deviation`` is NULL where it doesn't fit a long; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.storage import Workspace
from serieslake.llm.vectors import Moments, integer_vectors, matrix

Wide = np.longdouble


def refine(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of approximate eigenvectors ``x`` of ``a``.

    Returns eigenvalues, better vectors, and the bound on the error that ``x`` had.
    """
    r = np.eye(len(a), dtype=a.dtype) - x.T @ x
    s = x.T @ a @ x
    values = np.diag(s) / (1 - np.diag(r))
    norm = lambda m: np.sqrt((m**2).sum())
    error = 2 * (norm(s - np.diag(values)) + norm(a) * norm(r))
    gaps = values[None, :] - values[:, None]
    close = np.abs(gaps) <= error
    e = np.triu(np.where(close, r / 2, (s + values * r) / np.where(close, 1, gaps)), 1)
    x = x + x @ (e + np.tril(r, -1) - e.T + np.diag(np.diag(r)) / 2)

    order = np.argsort(values)
    values, x = values[order], x[:, order]
    ends = np.flatnonzero(np.diff(values) > error) + 1
    for group in np.split(np.arange(len(a)), ends):
        if len(group) > 1:
            span = x[:, group]
            inner = span.T @ (a @ span - values[group].mean() * span)
            scale = np.abs(inner).max()
            if scale > 0:
                x[:, group] = span @ np.linalg.eigh((inner / scale).astype(np.float64))[1].astype(a.dtype)
    return values, x, error


def eigenvectors(covariance: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit vectors as columns."""
    trace = np.trace(covariance)
    if not trace > 0:
        return np.zeros(len(covariance)), np.eye(len(covariance))
    a = covariance.astype(Wide) / trace
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(Wide)
    last = np.inf
    for _ in range(steps):
        values, x, error = refine(a, x)
        if error > last / 2:  # only rounding is left
            break
        last = error
    x = x @ (3 * np.eye(len(a)) - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) * trace
    order = np.argsort(-values)
    return values[order].astype(np.float64), x[:, order].astype(np.float64)


def whitened(df: DataFrame, work: Workspace, components: int = 8, id_column: str = "vec_id",
             column: str = "embedding", dims: int = 64, scale: float = 1024.0, offset: int = 0) -> DataFrame:
    """One row for each usable vector: ``id``, ``n``, ``deviation`` and array ``values``.

    ``values`` are the centred vector's coordinates on the leading components, each with
    mean 0 and variance 1 over all vectors.  ``explained``, an array too, is each component's
    share of the variance, and ``identity_error`` the largest difference between the
    covariance of all ``values``, as measured, and the identity.
    """
    whole = work.keep(integer_vectors(df, id_column, column, dims, scale, offset), "integers")
    moments = Moments(whole, dims)
    values, vectors = eigenvectors(moments.covariance(Wide))
    n, components = moments.n, min(components, dims)
    total = max(float(np.trace(moments.covariance())), np.finfo(float).tiny)
    values, vectors = values[:components], vectors[:, :components]
    flat = values <= 1e-13 * total
    axes = vectors / np.sqrt(np.where(flat, 1.0, values))
    sums = np.array(moments.sums, np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), dims)
            if not len(x):
                continue
            off = x.astype(np.int64) * n - sums
            # Integer sums wrap around; a total that fits is right all the same.
            squares = (off * off).sum(axis=1)
            size = (off.astype(np.float64) ** 2).sum(axis=1)
            too_large = (squares < 0) | (size > 1.5 * 2.0**63)
            out = off / n @ axes
            out = pa.array(out.ravel(), mask=np.tile(flat, len(x)))
            lists = pa.ListArray.from_arrays(np.arange(0, len(out) + 1, components, dtype=np.int32), out)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(squares, mask=too_large), lists],
                ["id", "deviation", "values"])

    id_type = whole.schema["id"].dataType.simpleString()
    rows = work.keep(whole.mapInArrow(project, f"id {id_type}, deviation long, values array<double>"), "whitened")
    live = [i for i in range(components) if not flat[i]]
    errors = [F.abs(F.covar_pop(F.col("values")[i], F.col("values")[j]) - float(i == j))
              for i in live for j in live if j <= i]
    error = rows.agg(F.array_max(F.array(*errors)).alias("e")).first()["e"] if errors else None
    return rows.withColumns({
        "n": F.lit(n).cast("long"), "identity_error": F.lit(error).cast("double"),
        "explained": F.array(*[F.lit(float(v) / total) for v in values])})
