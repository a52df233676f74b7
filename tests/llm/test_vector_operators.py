"""Clustering and whitening of vectors against plain numpy over the same rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from serieslake.llm import queries
from serieslake.llm.centroids import Clustering
from serieslake.llm.storage import Workspace
from serieslake.llm.whitening import eigenvectors, whitened

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, id string"


def vectors(n: int = 700) -> list[tuple]:
    """Made-up vectors in groups, with repeated, missing, short and non-finite ones."""
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.2, (9, 64))
    data = (centres[rng.integers(0, 9, n)] + rng.normal(0, 0.1, (n, 64))).astype(np.float32)
    rows = [(i, v.tolist(), 1, "x", "y") for i, v in enumerate(data)]
    rows += [(n + i, rows[3][1], None, None, None) for i in range(60)] + [rows[5]]
    nan, none = list(rows[0][1]), list(rows[0][1])
    nan[7], none[9] = float("nan"), None
    return rows + [(2000, None, 1, "", ""), (2001, [], 1, "", ""), (2002, nan, 1, "", ""), (2003, none, 1, "", ""),
                   (2004, rows[0][1][:63], 1, "", ""), (2005, [float("inf")] * 64, 1, "", "")]


@pytest.fixture(scope="module")
def folder(spark):
    path = Workspace(spark, "vector-tests").folder
    spark.createDataFrame(vectors(), SCHEMA).repartition(5).write.parquet(f"{path}/embeddings.parquet")
    return path


def integers() -> tuple[list[int], list[list[int]]]:
    good = [(r[0], r[1]) for r in vectors() if r[1] and len(r[1]) == 64 and None not in r[1] and np.isfinite(r[1]).all()]
    return [i for i, _ in good], np.floor(1024 * np.array([v for _, v in good], np.float32).astype(float)).astype(int).tolist()


def test_clusters_equal_a_full_search(spark, folder):
    ids, x = integers()
    by_hash = sorted(zip(ids, x, strict=True), key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in by_hash[:8]]

    def assign():
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for v in x]
        return [(d.index(min(d)), min(d)) for d in distances]

    for _ in range(10):
        found = assign()
        for j in range(8):
            if members := [v for v, (c, _) in zip(x, found, strict=True) if c == j]:
                centroids[j] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    found = assign()
    inertia = [sum(d for c, d in found if c == j) for j in range(8)]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    wanted = sorted((i, c, d, inertia[c], sum(inertia), digest[c]) for i, (c, d) in zip(ids, found, strict=True))
    got = queries.embedding_clusters(spark, folder)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, got.collect())) == wanted


def test_whitened_vectors_equal_a_plain_decomposition(spark, folder):
    ids, x = integers()
    x = np.array(x) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    wanted = centred @ axes / np.sqrt(values)
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    rows = queries.whitened_embeddings(spark, folder).collect()
    assert len(rows) == 8 * n and {r.n for r in rows} == {n} and {r.component for r in rows} == set(range(1, 9))
    place, sign = {}, {}
    for i, v in enumerate(ids):
        place[v] = i
    for r in rows:
        w = wanted[place[r.vec_id], r.component - 1]
        assert r.deviation == deviation[place[r.vec_id]]
        if abs(w) > 1e-3:
            assert sign.setdefault(r.component, np.sign(r.whitened * w)) == np.sign(r.whitened * w)
        assert abs(abs(r.whitened) - abs(w)) < 1e-8
        assert abs(r.explained - values[r.component - 1] / np.trace(centred.T @ centred / n)) < 1e-10
        assert 0 <= r.identity_error < 1e-9


@pytest.mark.parametrize("spectrum", [
    [5, 5, 5, 2, 2, 1e-3], [1 + 1e-9, 1, 1 - 1e-9, 0.5, 0.5 + 1e-12, 0], [1e12, 1, 1, 1e-3, 1e-3, 1e-6], [3] * 6])
def test_refined_eigenvectors_tell_close_eigenvalues_apart(spectrum):
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(6, 6)))[0].astype(np.longdouble)
    for _ in range(3):
        basis = basis @ (3 * np.eye(6) - basis.T @ basis) / 2
    a = basis * np.array(spectrum, np.longdouble) @ basis.T
    values, x = eigenvectors((a + a.T) / 2)
    assert np.abs(x.T @ x - np.eye(6)).max() < 1e-15
    assert np.abs(values - sorted(spectrum, reverse=True)).max() < 1e-15 * max(spectrum)
    assert np.abs(a @ x - x * values).max() < 1e-15 * max(spectrum)


def test_vectors_without_spread_and_empty_tables(spark):
    work = Workspace(spark, "vector-tests")
    none = spark.createDataFrame([], SCHEMA)
    same = spark.createDataFrame([(1, [0.5] * 64, 1, "", ""), (None, [0.5] * 64, 1, "", ""), (2, [3e38] * 64, 1, "", "")], SCHEMA)
    for df, n in ((none, 0), (same.where("vec_id is null or vec_id < 2"), 2), (same, 3)):
        found = Clustering(df, work, F.col("id"))
        found.move()
        assert found.assigned().count() == n
        rows = whitened(df, work).collect()
        assert len(rows) == n
        if n == 2:
            assert all(r["values"] == [None] * 8 and r.deviation == 0 and r.identity_error is None for r in rows)
