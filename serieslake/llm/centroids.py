"""Centroid clustering of integer vectors, with distances filtered in rotated coordinates.

Vectors are rotated to their principal axes once.  Stored with each vector are its leading
rotated coordinates and the norm of what they leave out.  The squared distance in the
leading coordinates plus the squared difference of the two norms never exceeds the true
squared distance, so most centroids are ruled out by a few numbers; those that are not are
measured exactly, in integers.  Results are therefore those of a full search.

Each round is one pass over the stored vectors.  Tasks add up the members of each cluster,
and only these sums are shuffled, so clusters of any size are no burden.

Defined cases: unusable vectors are left out (see ``vectors.integer_vectors``); repeated rows
count as often as they occur; a distance tie goes to the smaller cluster number; with fewer
vectors than clusters every vector starts one; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.llm.storage import Workspace
from serieslake.llm.vectors import Moments, integer_vectors, matrix


class Rotation:
    """Leading principal axes of a set of vectors."""

    def __init__(self, moments: Moments, leading: int):
        self.mean = moments.mean
        self.axes = np.linalg.eigh(moments.covariance())[1][:, ::-1][:, :leading]

    def split(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of each row, and the norm of the rest."""
        centred = x - self.mean
        near = centred @ self.axes
        return near, np.sqrt(np.maximum(0.0, (centred**2).sum(axis=1) - (near**2).sum(axis=1)))


def nearest(x: np.ndarray, near: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Cluster and exact squared distance of each row of ``x``."""
    c_near, c_rest = rotation.split(centroids)
    size = lambda a, b: (a**2).sum(axis=1) + b**2
    norms = size(near, rest)[:, None] + size(c_near, c_rest)[None, :]
    bound = norms - 2 * (near @ c_near.T + np.outer(rest, c_rest)) - 1e-9 * norms - 1e-6  # room for rounding
    exact = lambda rows, c: ((x[rows] - c) ** 2).sum(axis=1)
    cluster = bound.argmin(axis=1)
    distance = exact(slice(None), centroids[cluster])
    for j, centroid in enumerate(centroids):
        rows = np.flatnonzero((bound[:, j] <= distance) & (cluster != j))
        d = exact(rows, centroid)
        better = (d < distance[rows]) | ((d == distance[rows]) & (j < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = j, d[better]
    return cluster, distance


class Clustering:
    """Vectors stored for clustering, and centroids moved round by round.

    ``order`` ranks the vectors that the ``k`` centroids start from; it may use ``id``.
    """

    def __init__(self, df: DataFrame, work: Workspace, order: Column, k: int = 8, id_column: str = "vec_id",
                 column: str = "embedding", dims: int = 64, leading: int = 16):
        self.dims = dims
        whole = work.keep(integer_vectors(df, id_column, column, dims), "integers")
        first = whole.orderBy(order, "x").limit(k).collect()
        self.centroids = np.array([r.x for r in first], np.int64).reshape(-1, dims)
        self.rotation = rotation = Rotation(Moments(whole, dims), leading)

        def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                near, rest = rotation.split(matrix(batch.column(1), dims))
                near = pa.FixedSizeListArray.from_arrays(near.ravel(), near.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, near.cast(pa.list_(pa.float64())), pa.array(rest)], ["id", "x", "near", "rest"])

        id_type = whole.schema["id"].dataType.simpleString()
        self.stored = work.keep(whole.mapInArrow(
            rotate, f"id {id_type}, x array<int>, near array<double>, rest double"), "rotated")

    def _search(self):
        dims, centroids, rotation = self.dims, self.centroids, self.rotation

        def search(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            x = matrix(batch.column("x"), dims).astype(np.int64)
            near = matrix(batch.column("near"), rotation.axes.shape[1])
            return x, *nearest(x, near, batch.column("rest").to_numpy(), centroids, rotation)

        return search

    def move(self) -> None:
        """One round: every centroid with members becomes their mean, rounded down."""
        search, shape = self._search(), (len(self.centroids), self.dims + 1)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape, np.int64)
            for batch in batches:
                if batch.num_rows:
                    x, cluster, _ = search(batch)
                    for j in np.unique(cluster):
                        members = x[cluster == j]
                        sums[j] += np.append(members.sum(axis=0), len(members))
            row, col = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row, pa.int32()), pa.array(col, pa.int32()),
                 pa.array([Decimal(int(t)) for t in sums[row, col]], pa.decimal128(38, 0))], ["cluster", "dim", "total"])

        parts = self.stored.mapInArrow(add_up, "cluster int, dim int, total decimal(38,0)")
        sums = {(r.cluster, r.dim): int(r.total)
                for r in parts.groupBy("cluster", "dim").agg(F.sum("total").alias("total")).collect()}
        for j in range(len(self.centroids)):
            if n := sums.get((j, self.dims)):
                self.centroids[j] = [sums.get((j, i), 0) // n for i in range(self.dims)]

    def assigned(self) -> DataFrame:
        """``id``, ``cluster`` and ``distance`` (squared) of every vector."""
        search = self._search()

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    _, cluster, distance = search(batch)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                        ["id", "cluster", "distance"])

        id_type = self.stored.schema["id"].dataType.simpleString()
        return self.stored.mapInArrow(assign, f"id {id_type}, cluster int, distance long")
