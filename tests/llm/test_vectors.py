"""Whitening and clustering of made-up vectors against plain numpy."""

import hashlib

import numpy as np
import pytest

from tillstar.llm.clustering import cluster_vectors, lower_bounds, with_inertia
from tillstar.llm.vectors import whole_vectors
from tillstar.llm.whitening import (
    count_above, fit_whitening, identity_error, largest_components, squared_deviation, whiten,
)

WRONG = [None, [1.0, None, 0.0], [float("nan"), 0.0, 0.0], [0.0, float("-inf"), 0.0]]


def table(spark, rows):
    return spark.createDataFrame([(i, None if r is None else [None if v is None else float(v) for v in r], 7)
                                  for i, r in enumerate(rows)], "vec_id long, embedding array<float>, x int")


def test_whole_vectors_leave_out_unusable_rows(spark):
    rows = whole_vectors(table(spark, [*WRONG, [0.5, -0.0001, 1.0], [], [1.0]]), scale=10, shift=100).collect()
    assert {r.vec_id: r.x for r in rows} == {4: [105, 99, 110], 5: [], 6: [110]}
    assert [r.vec_id for r in whole_vectors(table(spark, [*WRONG, [1.0]]), size=1).collect()] == [4]


@pytest.mark.parametrize("levels", [np.arange(12, 0, -1), np.r_[9, 8, 7, 5, 5, 5, np.ones(6)], np.r_[4, 2, np.zeros(10)],
                                    np.ones(12), np.array([3.0])])
def test_largest_components(levels):
    size = len(levels)
    turned, _ = np.linalg.qr(np.random.RandomState(2).normal(size=(size, size)))
    matrix = turned * levels @ turned.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = largest_components(matrix, 4)
    assert np.allclose(values, levels[:4], atol=1e-12) and values.shape == (min(4, size),)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert count_above(matrix, 1.5) == (levels > 1.5).sum()


def test_whitened_vectors(spark):
    rng = np.random.RandomState(4)
    data = rng.normal(size=(500, 6)) @ rng.normal(size=(6, 6))
    vectors = whole_vectors(table(spark, [*data, *WRONG, data[0], [1.0]]), shift=100_000).repartition(5)
    x = np.floor(1024 * np.vstack([data, data[:1]]).astype(np.float32).astype(float)).astype(int) + 100_000
    model = fit_whitening(vectors, components=3)
    assert model.count == 501 and model.sums == x.sum(axis=0).tolist()
    values, found = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(model.variances, values[::-1][:3]) and np.isclose(model.total_variance, values.sum())
    rows = whiten(vectors, model)
    want = (x - x.mean(axis=0)) @ found[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = {r.vec_id: r for r in rows.withColumn("deviation", squared_deviation("x", model)).collect()}
    assert len(got) == 501 and identity_error(rows, 3) < 1e-9
    for i in range(500):
        assert np.allclose(np.abs(got[i].whitened), np.abs(want[i]))
        assert int(got[i].deviation) == sum((501 * int(v) - int(s)) ** 2 for v, s in zip(x[i], x.sum(axis=0)))


def test_whitening_without_variance_or_rows(spark):
    for rows in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        vectors = whole_vectors(table(spark, rows))
        model = fit_whitening(vectors)
        assert model.count == len([r for r in rows if r]) and len(model.variances) == 0
        assert all(r.whitened == [] for r in whiten(vectors, model).collect())
    flat = whole_vectors(table(spark, [[1.0, 2.0], [3.0, 2.0]]))
    assert np.allclose(np.abs([r.whitened for r in whiten(flat, fit_whitening(flat)).collect()]), [[1.0], [1.0]])


def plain_clusters(x, start, rounds):
    centroids = start.copy()
    for turn in range(rounds + 1):
        squares = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = squares.argmin(axis=1)
        if turn < rounds:
            for k in set(cluster.tolist()):
                centroids[k] = x[cluster == k].sum(axis=0) // (cluster == k).sum()
    return cluster, squares.min(axis=1), centroids


@pytest.mark.parametrize("spread", [0.0, 1.0, 8.0])
def test_clusters_equal_plain_search(spark, spread):
    rng = np.random.RandomState(6)
    data = rng.normal(size=(400, 5)) + spread * rng.normal(size=(6, 5))[rng.randint(6, size=400)]
    data[300:] = np.round(data[300:])  # ties and repeated rows
    scale = 4 if spread == 0 else 1024
    vectors = whole_vectors(table(spark, data), scale=scale)
    x = np.array([r.x for r in vectors.orderBy("vec_id").collect()])

    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    cluster, distance, centroids = plain_clusters(x, x[order], 10)
    rows = with_inertia(cluster_vectors(vectors.repartition(4))).collect()
    assert len(rows) == 400
    for r in rows:
        assert (r.cluster, r.distance, r.centroid) == (cluster[r.vec_id], distance[r.vec_id], centroids[r.cluster].tolist())
        assert r.cluster_inertia == distance[cluster == r.cluster].sum() and r.inertia == distance.sum()


def test_bounds_stay_below_distances():
    rng = np.random.RandomState(8)
    x, centroids, pivots = (rng.randint(-900, 900, size=(n, 3)) for n in (300, 5, 4))
    to_pivots = np.sqrt(((x[:, None] - pivots[None]) ** 2).sum(axis=2))
    real = np.sqrt(((x[:, None] - centroids[None]) ** 2).sum(axis=2))
    bounds = lower_bounds(to_pivots, centroids, pivots)
    assert (bounds <= real * (1 + 1e-12)).all() and (bounds > 0.5 * real).mean() > 0.3


def test_few_and_no_vectors(spark):
    few = whole_vectors(table(spark, [[1.0, 2.0], [1.0, 2.0], [5.0, 0.0]]))
    rows = cluster_vectors(few).collect()
    assert len(rows) == 3 and {r.distance for r in rows} == {0} and len({r.cluster for r in rows}) == 2
    assert with_inertia(cluster_vectors(few.limit(0))).count() == 0
