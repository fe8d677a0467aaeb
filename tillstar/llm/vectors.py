"""Embedding vectors as whole numbers, whose sums are exact in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_vectors(vectors: DataFrame, *, column: str = "embedding", scale: int = 1024, shift: int = 0,
                  size: int | None = None) -> DataFrame:
    """``vec_id`` and ``x``: floor(scale * entry) + shift of every entry.

    Rows are left out whose vector is null, holds a null or an entry that is not
    finite, or has another length than ``size``, if that is given.
    """
    usable = f"`{column}` IS NOT NULL AND NOT exists(`{column}`, v -> v IS NULL OR isnan(v) OR abs(v) = double('Infinity'))"
    kept = vectors.where(usable if size is None else f"{usable} AND size(`{column}`) = {size}")
    return kept.select("vec_id", F.transform(
        column, lambda v: F.floor(v.cast("double") * F.lit(float(scale))) + F.lit(shift)).alias("x"))
