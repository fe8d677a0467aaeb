"""Dense surrogate keys numbered in natural-key order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import stage


def number_rows(df: DataFrame, order: Sequence[str], key: str, offset: int = 0) -> DataFrame:
    """Adds ``key`` = ``offset`` + 1..N in ascending order of ``order``
    (binary order for text), which must be unique per row.

    The rows are range-partitioned on ``order`` and written with their
    positions (range bounds are sampled, so they must be fixed before positions
    are read). A row's key is its partition's starting offset plus its position
    there, so no task ever holds more than one range.
    """
    ranged = stage(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumns({
        "_part": F.spark_partition_id(),
        "_pos": F.monotonically_increasing_id(),
    }), "ranges")
    # One row per partition. As plain values in the key's expression they leave
    # the written table's size known, so Spark can tell whether to broadcast it.
    shifts, before = {}, offset + 1
    for row in (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.min("_pos").alias("first"))
                .orderBy("_part").collect()):
        shifts[row["_part"]] = before - row["first"]
        before += row["n"]
    shift = F.array(*(F.lit(shifts.get(p, 0)).cast("long") for p in range(max(shifts, default=0) + 1)))
    return ranged.withColumn(key, F.col("_pos") + shift[F.col("_part")]).drop("_part", "_pos")
