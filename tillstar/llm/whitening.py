"""Embedding whitening: the strongest components of a covariance, found by
contour integration.

The covariance is added up over all vectors. Its largest eigenvalues are then
enclosed in an interval: the inertia of a shifted matrix tells how many
eigenvalues lie above the shift. Complex shifted solves on a circle around the
interval project a block of vectors onto its eigenvectors, and the Rayleigh-Ritz
method extracts them. The work is done when as many are found as the inertia
counts. All this happens on a matrix whose size is fixed by the vectors' length.

Components without variance cannot be whitened and are left out, as are vectors
of another length than most have (of equally common lengths, the largest).
Repeated rows count each for itself.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Points on the upper half of the circle.
NODES = 16


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def vector_sums(vectors: DataFrame, column: str) -> tuple[int, list[int]]:
    """How many vectors have the usual length, and the exact sum of each of
    their entries."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            size = batch.column("size").to_numpy()
            for length in np.unique(size).tolist():
                x = _matrix(batch.column("x").filter(pa.array(size == length)))
                sums[length] = sums.get(length, 0) + np.append(x.sum(axis=0), len(x))
        for length, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(length + 1, length)), pa.array(np.arange(length + 1)), pa.array(total)],
                names=["size", "place", "total"])

    rows = (vectors.select(F.size(column).cast("long").alias("size"), F.col(column).alias("x"))
            .where("size > 0").mapInArrow(partial, "size long, place long, total long")
            .groupBy("size", "place").agg(F.sum("total").alias("total")))
    usual = rows.where("place = size").orderBy(F.desc("total"), F.desc("size")).first()
    if usual is None:
        return 0, []
    sums = {r["place"]: r["total"] for r in rows.where(F.col("size") == usual["size"]).collect()}
    return usual["total"], [sums[k] for k in range(usual["size"])]


def covariance(vectors: DataFrame, column: str, mean: np.ndarray) -> np.ndarray:
    """The covariance with divisor n. Entries are centred before they are
    multiplied; what ``mean`` is off by is corrected at the end."""
    size = len(mean)
    upper = np.triu_indices(size + 1)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size + 1, size + 1))
        for batch in batches:
            x = np.column_stack([_matrix(batch.column(0)) - mean, np.ones(batch.num_rows)])
            sums += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), pa.array(sums[upper])],
                                         names=["i", "j", "total"])

    rows = (vectors.where(F.size(column) == size).select(column).mapInArrow(partial, "i long, j long, total double")
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    sums = np.zeros((size + 1, size + 1))
    for row in rows:
        sums[row["i"], row["j"]] = sums[row["j"], row["i"]] = row["total"]
    off = sums[:-1, -1] / sums[-1, -1]
    return sums[:-1, :-1] / sums[-1, -1] - np.outer(off, off)


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie above ``shift``: the positive pivots of the
    shifted matrix (Sylvester's law of inertia)."""
    rest, count = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        k = int(np.abs(np.diag(rest)).argmax())
        pivot = rest[k, k] or np.finfo(float).tiny
        count += pivot > 0
        line = np.delete(rest[k], k)
        rest = np.delete(np.delete(rest, k, 0), k, 1) - np.outer(line, line / pivot)
    return int(count)


def _eigenvalue(matrix: np.ndarray, number: int, bound: float) -> float:
    """The eigenvalue at place ``number`` from above, by bisection."""
    low, high = -bound, bound
    for _ in range(48):
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)
    return (low + high) / 2


def largest_components(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors
    as columns, whose largest entry is positive."""
    size, bound = len(matrix), float(np.abs(matrix).sum(axis=1).max()) * 1.01 or 1.0
    number = wanted = min(wanted, size)
    low = -bound
    while number < size:  # the interval ends in a gap, so equal eigenvalues stay together
        last = _eigenvalue(matrix, number, bound)
        inside = count_above(matrix, last - 1e-10 * bound)
        if inside <= number:
            low = (last + _eigenvalue(matrix, number + 1, bound)) / 2
            break
        number = inside
    high = _eigenvalue(matrix, 1, bound)
    high += max(high - low, 1e-10 * bound) * 0.05
    inside = count_above(matrix, low)

    centre, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(NODES) + 0.5) / NODES)
    block = np.random.RandomState(5).normal(size=(size, min(size, 2 * inside + 4)))
    for _ in range(200):
        solved = [radius * t * np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, block) for t in turns]
        basis, _ = np.linalg.qr(sum(solved).real / NODES)
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ mixed
        found = np.flatnonzero((values > low) & (values < high))
        error = np.abs(matrix @ block[:, found] - block[:, found] * values[found]).max(initial=0)
        if len(found) == inside and error < 1e-13 * bound:
            break
    else:
        raise ArithmeticError(f"{len(found)} of {inside} components found, with an error of {error}")
    top = found[::-1][:wanted]
    vectors = block[:, top]
    return values[top], vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(top))])


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``count`` vectors with the entry sums ``sums``."""

    count: int
    sums: list[int]
    variances: np.ndarray   # of the components, falling
    components: np.ndarray  # unit vectors as columns
    total_variance: float


def fit_whitening(vectors: DataFrame, *, column: str = "x", components: int = 8) -> Whitening:
    """Fits the strongest components to the whole-number vectors of ``column``."""
    count, sums = vector_sums(vectors, column)
    if not count:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    spread = covariance(vectors, column, np.array([float(s // count) for s in sums]))
    total = float(np.trace(spread))
    if total <= 0:
        return Whitening(count, sums, np.zeros(0), np.zeros((len(sums), 0)), 0.0)
    values, found = largest_components(spread, components)
    real = values > 1e-12 * total
    return Whitening(count, sums, values[real], found[:, real], total)


def whiten(vectors: DataFrame, model: Whitening, *, column: str = "x") -> DataFrame:
    """``vectors`` with ``whitened``: the centred vector's share in every
    component, scaled to variance one. An existing column is replaced."""
    mean = np.array(model.sums, dtype=float) / max(model.count, 1)
    scaled = model.components / np.sqrt(model.variances)
    kept = vectors.where(F.size(column) == len(mean)).select(*(c for c in vectors.columns if c != "whitened"))
    schema = T.StructType([*kept.schema.fields, T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = (_matrix(batch.column(column)) - mean) @ scaled
                ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, values.ravel())],
                                                 names=schema.names)

    return kept.mapInArrow(whitened, schema)


def squared_deviation(column: str, model: Whitening):
    """Sum over the entries of (count * entry - sum of the entry)^2, exactly."""
    sums = F.array(*(F.lit(s).cast("decimal(28,0)") for s in model.sums))
    off = F.zip_with(column, sums, lambda x, s: (x * F.lit(model.count).cast("decimal(19,0)") - s).cast("decimal(19,0)"))
    return F.aggregate(off, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the
    identity."""
    if not components:
        return 0.0
    return float(np.abs(covariance(whitened, "whitened", np.zeros(components)) - np.eye(components)).max())
