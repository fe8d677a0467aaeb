"""Quality classifier: random Fourier features over document statistics.

The features approximate a Gaussian kernel; each partition adds up its own
normal equations, so fitting sees every labelled row once and only sums of
fixed size travel. Ridge scores are calibrated by isotonic regression on
out-of-fold scores.

Null or empty texts have all-zero statistics and are scored like any other
text. Labels that are null are ignored; of several labels for one document,
the smallest counts. Without both classes among the labels, every score is the
observed share of good documents (0.5 without any label).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.words import byte_set, find_words, small_batches, text_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CLASSES = {
    "upper": byte_set((0x41, 0x5A)),
    "digit": byte_set((0x30, 0x39)),
    "space": byte_set((0x09, 0x0D), (0x20, 0x20)),
    "stop": byte_set((0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B)),
    "shout": byte_set((0x21, 0x21), (0x3F, 0x3F)),
    "symbol": byte_set((0x23, 0x26), (0x2A, 0x2B), (0x3C, 0x3E), (0x5E, 0x5E), (0x7C, 0x7C), (0x7E, 0x7E)),
    "accent": byte_set((0x80, 0xFF)),
}
STATISTICS = ("log_words", "word_bytes", *_CLASSES, "line_words", "distinct_words", "repeated_runs")


def document_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` per text, from its whole content."""
    data, offsets = text_bytes(texts)
    words = find_words(texts, fold_case=True)
    size = np.maximum(np.diff(offsets), 1)
    count = np.diff(words.bounds)
    out = np.zeros((len(size), len(STATISTICS)))
    out[:, 0] = np.log1p(count)
    out[:, 1] = np.diff(offsets) / np.maximum(count, 1)
    for k, members in enumerate(_CLASSES.values()):
        out[:, 2 + k] = np.diff(np.searchsorted(np.flatnonzero(members[data]), offsets)) / size
    lines = np.diff(np.searchsorted(np.flatnonzero(data == 0x0A), offsets)) + 1
    out[:, -3] = np.log1p(count / lines)
    out[:, -2] = _distinct(words.hashes, words.owner(), len(size)) / np.maximum(count, 1)
    start, runs = words.windows(5)
    total = np.bincount(words.owner()[start], minlength=len(size))
    out[:, -1] = 1 - _distinct(runs, words.owner()[start], len(size)) / np.maximum(total, 1)
    out[total == 0, -1] = 0
    out[count == 0] = 0
    return out


def _distinct(values: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    first = np.ones(len(values), dtype=bool)
    first[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[first], minlength=owners)


@dataclass(frozen=True)
class QualityModel:
    """A fitted scorer; every array has a size fixed by the parameters."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(statistics), 1))])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Calibrated scores from 0 to 1, higher for better texts."""
        raw = self.features(document_statistics(texts)) @ self.weights
        return np.clip(np.interp(raw, self.knots, self.levels), 0, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, *, waves: int = 192, bandwidth: float = 4.0,
                ridge: float = 1e-3, folds: int = 4, bins: int = 512) -> QualityModel:
    """Fits the model to all labelled documents.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and
    ``quality`` (1 good, 0 bad). Statistics are computed where the texts lie;
    only their few numbers are joined with the labels.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
             .groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality")))
    statistics = docs.select("doc_id", "text").mapInArrow(
        _statistics_rows, "doc_id long, stats array<double>")
    rows = statistics.join(known, "doc_id").withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(folds)))
    rows = rows.persist()
    try:
        width = len(STATISTICS)
        moments = rows.agg(F.count("*").alias("n"), F.avg("quality").alias("share"), *(
            f(F.col("stats")[k]).alias(f"{name}{k}")
            for k in range(width) for name, f in (("m", F.avg), ("s", F.stddev_pop)))).first()
        draw = np.random.RandomState(11)
        model = QualityModel(
            mean=np.array([moments[f"m{k}"] or 0.0 for k in range(width)]),
            scale=np.array([moments[f"s{k}"] or 1.0 for k in range(width)]),
            directions=draw.normal(size=(width, waves)) / bandwidth,
            phases=draw.uniform(0, 2 * np.pi, waves),
            weights=np.zeros(waves + 1), knots=np.zeros(1),
            levels=np.array([0.5 if moments["share"] is None else moments["share"]]))
        if not moments["n"] or moments["share"] in (0.0, 1.0):
            return model
        sums = _normal_equations(rows, model, folds)
        total = sum(sums.values())
        solve = lambda s: np.linalg.solve(s[:, :-1] + ridge * s[-1, -2] * np.eye(waves + 1), s[:, -1])
        held_out = {fold: replace(model, weights=solve(total - s)) for fold, s in sums.items()}
        counts = rows.mapInPandas(lambda parts: _fold_scores(parts, held_out, bins), "bin long, quality double") \
            .groupBy("bin").agg(F.count("*").alias("n"), F.avg("quality").alias("share")).orderBy("bin").collect()
        knots, levels = isotonic([r["bin"] / bins for r in counts], [r["share"] for r in counts],
                                 [r["n"] for r in counts])
        return replace(model, weights=solve(total), knots=knots, levels=levels)
    finally:
        rows.unpersist()


def _statistics_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        values = pa.ListArray.from_arrays(
            np.arange(batch.num_rows + 1, dtype=np.int32) * len(STATISTICS),
            pa.array(document_statistics(batch.column("text")).ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), values], ["doc_id", "stats"])


def _normal_equations(rows: DataFrame, model: QualityModel, folds: int) -> dict[int, np.ndarray]:
    """Per fold the sums of features times [features, label], added up first
    in every partition, then by matrix row across partitions."""
    def partial(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(model.weights)
        sums = np.zeros((folds, size, size + 1))
        for part in parts:
            x = model.features(np.stack(part["stats"].to_numpy())) if len(part) else np.zeros((0, size))
            both = np.column_stack([x, part["quality"]])
            for fold in range(folds):
                mine = part["fold"].to_numpy() == fold
                sums[fold] += x[mine].T @ both[mine]
        yield pd.DataFrame({"fold": np.repeat(np.arange(folds), size), "line": np.tile(np.arange(size), folds),
                            "sums": list(sums.reshape(folds * size, size + 1))})

    def added(part: pd.DataFrame) -> pd.DataFrame:
        return part.groupby(["fold", "line"], as_index=False)["sums"].agg(lambda s: np.sum(np.stack(s), axis=0))

    schema = "fold long, line long, sums array<double>"
    found = (rows.mapInPandas(partial, schema).groupBy("fold", F.floor(F.col("line") / 16))
             .applyInPandas(added, schema).collect())
    out: dict[int, np.ndarray] = {f: np.zeros((len(model.weights), len(model.weights) + 1)) for f in range(folds)}
    for row in found:
        out[row["fold"]][row["line"]] = row["sums"]
    return out


def _fold_scores(parts: Iterator[pd.DataFrame], models: dict[int, QualityModel],
                 bins: int) -> Iterator[pd.DataFrame]:
    for part in parts:
        if not len(part):
            continue
        stats, raw = np.stack(part["stats"].to_numpy()), np.zeros(len(part))
        for fold, model in models.items():
            mine = part["fold"].to_numpy() == fold
            raw[mine] = model.features(stats[mine]) @ model.weights
        yield pd.DataFrame({"bin": np.rint(np.clip(raw, -1, 2) * bins).astype(np.int64), "quality": part["quality"]})


def isotonic(at: list[float], value: list[float], weight: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Weighted isotonic regression; returns the ends of its level stretches,
    to be read with linear interpolation."""
    blocks: list[list[float]] = []  # mean, weight, first, last
    for x, y, w in zip(at, value, weight, strict=True):
        blocks.append([y, w, x, x])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            y1, w1, _, last = blocks.pop()
            y0, w0, first, _ = blocks.pop()
            blocks.append([(y0 * w0 + y1 * w1) / (w0 + w1), w0 + w1, first, last])
    return (np.array([x for b in blocks for x in b[2:]]), np.array([b[0] for b in blocks for _ in range(2)]))


def score_quality(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the score of each row's ``text`` as a further column (an
    existing column of that name is replaced)."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        whole = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [model.score(b.column("text")) for b in small_batches(iter([whole]))]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(column, score(F.col("text")))
