"""Accepted sales that stay current while raw rows stream in.

The table holds the latest version of every transaction seen so far, also of
rejected ones, so a late older version can never take the place of a newer one.
Each micro-batch is reduced to one version per transaction and rewrites only the
parts that it touches. A batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators import quality
from tillstar.operators.cleanse import LINEAGE, derive_total_amount
from tillstar.plans.corrections import PART_IDS
from tillstar.plans.silver import bronze_from_raw, tag_rows
from tillstar.sources.parts import read_parts, replace_rows

SALE_COLUMNS = (
    "transaction_id", "customer_id", "transaction_date", "products", "product_category", "product_brand", "country",
    "payment_method", "shipping_method", "order_status", "total_purchases", "amount", "total_amount", "ratings",
)


def merge_sales(raw: DataFrame, path: str, part_ids: int = PART_IDS) -> None:
    """Brings raw rows into the table of current sales at ``path``.

    The latest time wins (missing times last), then the greatest file name and
    line, as in a run over all rows at once.
    """
    latest = quality.dedup_keep_latest(tag_rows(bronze_from_raw(raw))).where("transaction_id IS NOT NULL")
    sales = derive_total_amount(latest).withColumnRenamed("transaction_ts", "transaction_date").select(
        *SALE_COLUMNS, "error_reason", F.struct(F.col("transaction_date").isNotNull().alias("dated"),
                                                "transaction_date", *LINEAGE).alias("version"))
    replace_rows(sales, path, "transaction_id", F.floor(F.col("transaction_id") / part_ids),
                 F.expr("after.version > before.version"))


def current_sales(spark: SparkSession, path: str) -> DataFrame | None:
    """The accepted sales; None before the first batch. A transaction whose
    latest version is rejected is absent."""
    stored = read_parts(spark, path)
    return None if stored is None else stored.where("error_reason IS NULL").select(*SALE_COLUMNS)


def start_live_sales(raw: DataFrame, path: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Starts merging the streaming rows ``raw`` into the table at ``path``.
    Without ``processing_time`` the query stops once it has read all there is."""
    writer = (raw.writeStream.foreachBatch(lambda batch, _: merge_sales(batch, path))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
