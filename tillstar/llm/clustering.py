"""Centroid clustering with Ptolemaic pivots, exact in whole numbers.

Every vector keeps its distances to a few fixed pivots. For a pair of pivots p
and q, Ptolemy's inequality bounds the distance of vector x and centroid c from
below: d(x,c) * d(p,q) >= |d(x,p) * d(c,q) - d(x,q) * d(c,p)|. The centroid with
the smallest bound is measured first; others are measured only if their bound,
less a margin for rounding, does not lie above that distance.

The pivots are the first centroids. In each round every task adds up the
vectors of each cluster, so only sums of fixed size travel.

Vectors at the same distance from several centroids go to the one with the
smallest number. Repeated rows count each for itself; rows without ``vec_id``
are clustered too, but start no cluster unless others are lacking. With fewer
vectors than ``clusters`` there are as many clusters as vectors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Share by which a bound is lowered: far more than its rounding errors.
MARGIN = 1e-9


def _lists(column: pa.Array, kind: type) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of all rows of ``a`` to all rows of ``b``."""
    return np.sqrt(np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1).astype(np.float64))


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Per vector and centroid, a number that their distance does not fall below."""
    ours, between = _distances(centroids, pivots), _distances(pivots, pivots)
    bounds = np.zeros((len(to_pivots), len(centroids)))
    for p in range(len(pivots)):
        for q in range(p + 1, len(pivots)):
            if between[p, q] > 0:
                ahead, behind = np.outer(to_pivots[:, p], ours[:, q]), np.outer(to_pivots[:, q], ours[:, p])
                # Rounding grows with the products, not with their difference.
                gap = np.abs(ahead - behind) - MARGIN * (ahead + behind)
                np.maximum(bounds, gap / between[p, q], out=bounds)
    return bounds


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    cluster = bounds.argmin(axis=1)
    distance = ((x - centroids[cluster]) ** 2).sum(axis=1)
    first = cluster.copy()
    for number, centroid in enumerate(centroids):
        # Exact squares decide: a centroid is passed over only if surely farther.
        open_ = np.flatnonzero((bounds[:, number] ** 2 * (1 - MARGIN) <= distance) & (first != number))
        found = ((x[open_] - centroid) ** 2).sum(axis=1)
        better = (found < distance[open_]) | ((found == distance[open_]) & (number < cluster[open_]))
        cluster[open_[better]], distance[open_[better]] = number, found[better]
    return cluster, distance


def _start(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose salted ids have the smallest hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "x").limit(clusters).select("x").collect()
    return np.array([r["x"] for r in rows], dtype=np.int64)


def _sums(cached: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> dict[int, tuple[int, np.ndarray]]:
    """Per cluster the number of vectors and their sum."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
        for batch in batches:
            x = _lists(batch.column("x"), np.int64)
            cluster, _ = nearest(x, _lists(batch.column("to_pivots"), np.float64), centroids, pivots)
            for number in np.unique(cluster):
                mine = x[cluster == number]
                sums[number, 0] += len(mine)
                sums[number, 1:] += mine.sum(axis=0)
        number, place = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(number.ravel()), pa.array(place.ravel()), pa.array(sums.ravel())],
                                         names=["cluster", "place", "total"])

    total = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=object)
    for row in (cached.select("x", "to_pivots").mapInArrow(partial, "cluster long, place long, total long")
                .groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect()):
        total[row["cluster"], row["place"]] = row["total"]
    return {number: (line[0], line[1:]) for number, line in enumerate(total) if line[0]}


def cluster_vectors(vectors: DataFrame, *, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Clusters ``vectors`` (``vec_id``; ``x``, whole numbers below 2**26, all
    of one length) around ``clusters`` centroids that move ``rounds`` times.

    Returns per row ``vec_id``, ``cluster``, ``distance`` (squared) and the
    cluster's ``centroid``.
    """
    spark = vectors.sparkSession
    pivots = _start(vectors, clusters, seed)
    if not len(pivots):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, centroid array<bigint>")

    def with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _distances(_lists(batch.column("x"), np.int64), pivots)
            ends = np.arange(len(near) + 1, dtype=np.int32) * len(pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, near.ravel())],
                                             names=["vec_id", "x", "to_pivots"])

    cached = stage(vectors.select("vec_id", "x").mapInArrow(
        with_pivots, "vec_id long, x array<bigint>, to_pivots array<double>"), "vectors")
    centroids = pivots
    for _ in range(rounds):
        moved = centroids.copy()
        for number, (count, total) in _sums(cached, centroids, pivots).items():
            moved[number] = [t // count for t in total]
        if (moved == centroids).all():
            break  # all further rounds would repeat this one
        centroids = moved

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = nearest(_lists(batch.column("x"), np.int64), _lists(batch.column("to_pivots"), np.float64),
                            centroids, pivots)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(found[0].astype(np.int32)), pa.array(found[1])],
                names=["vec_id", "cluster", "distance"])

    places = F.array(*(F.array(*map(F.lit, c)).cast("array<bigint>") for c in centroids.tolist()))
    return (cached.mapInArrow(assigned, "vec_id long, cluster int, distance long")
            .withColumn("centroid", places[F.col("cluster")]))


def with_inertia(clustered: DataFrame) -> DataFrame:
    """Adds ``cluster_inertia`` and ``inertia``: the squared distances summed
    over the row's cluster and over all rows."""
    clustered = stage(clustered, "clustered")
    sums = clustered.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row per cluster, so this window is as small as their number.
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return clustered.join(F.broadcast(sums), "cluster")
