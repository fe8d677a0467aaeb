"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.session import stage


def smallest_reachable(edges: DataFrame, left: str, right: str) -> DataFrame:
    """For every node of ``edges``, the smallest node reachable from it:
    columns ``node`` and ``component``.

    Every round takes over the smallest label among neighbours and then the
    label's own label, so long chains shorten by half each time. Labels are
    written to the shared folder after each round.
    """
    a, b = F.col(left).alias("node"), F.col(right).alias("other")
    edges = stage(edges.select(a, b).union(edges.select(b.alias("node"), a.alias("other"))).distinct(), "edges")
    labels = stage(edges.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("component")), "labels")
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("was"),
                                                 F.least("component", "near").alias("via"))
        ends = labels.select(F.col("node").alias("via"), F.col("component").alias("end"))
        after = stage(lower.join(ends, "via").select("node", "was", F.least("via", "end").alias("component")), "labels")
        labels = after.drop("was")
        if after.where("component <> was").isEmpty():
            return labels
