"""Sales that stay up to date: loads add new transactions and replace those
that were corrected, and stored totals follow.

``sales`` holds the facts in parts of neighbouring transaction ids, so a load
rewrites only parts that it has transactions for. ``sales_totals`` is brought
up to date from the changes of the loads that it has not seen, also those of a
run that stopped before the totals were written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.bronze import Warehouse
from tillstar.plans.pipeline import append_members, read_prior
from tillstar.plans.silver import run_silver
from tillstar.sources.parts import last_load, read_changes, read_parts, replace_rows, write_parts

#: Transaction ids in one part of the stored sales.
PART_IDS = 1 << 20
TOTAL_GROUPS = ("year", "month", "country", "product_category")


def _part(ids: int):
    return F.floor(F.col("transaction_id") / ids)


def load_sales(facts: DataFrame, warehouse: Warehouse, part_ids: int = PART_IDS) -> None:
    """Stores the facts of an earlier load, on which corrections build."""
    after = F.struct(*facts.columns)
    write_parts(facts, warehouse.path("sales"), _part(part_ids), changes=facts.select(
        F.lit(None).cast(facts.select(after.alias("s")).schema["s"].dataType).alias("before"), after.alias("after")))


def correct_sales(spark: SparkSession, bronze: DataFrame, warehouse: Warehouse,
                  run_ts: _dt.datetime | None = None, part_ids: int = PART_IDS) -> None:
    """Brings the accepted rows of ``bronze`` into the stored sales.

    A row replaces the stored one of its transaction unless its day is earlier;
    a missing day counts as the earliest. New members are appended to the
    dimensions first, so a run repeated after a stop finds them there.
    """
    prior = read_prior(spark, warehouse)
    prior.facts = None
    run = run_silver(bronze, run_ts, prior)
    append_members(run.dims, warehouse)
    stored = read_parts(spark, warehouse.path("sales"))
    fact = run.fact if stored is None else run.fact.select(
        *(F.col(f.name).cast(f.dataType) for f in stored.schema if f.name in run.fact.columns))
    earlier = F.expr("after.transaction_date < before.transaction_date "
                     "OR (after.transaction_date IS NULL AND before.transaction_date IS NOT NULL)")
    replace_rows(fact, warehouse.path("sales"), "transaction_id", _part(part_ids), ~F.coalesce(earlier, F.lit(False)))


def read_sales(spark: SparkSession, warehouse: Warehouse) -> DataFrame | None:
    return read_parts(spark, warehouse.path("sales"))


def _grouped(facts: DataFrame, spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Signed facts (``sign`` 1 or -1) added up by month, country and category.
    Rows without a member in one of the three dimensions are left out."""
    dims = read_prior(spark, warehouse)
    sums = facts.groupBy("date_id", "customer_key", "product_key").agg(
        F.sum("sign").alias("sales"), F.sum(F.when(F.col("order_status") == "Delivered", F.col("sign")).otherwise(0)).alias("delivered"),
        F.sum(F.when(F.col("total_amount").isNotNull(), F.col("sign")).otherwise(0)).alias("priced"),
        F.sum(F.coalesce("total_amount", F.lit(0)) * F.col("sign")).alias("total"))
    return (sums.join(dims.dates.select(F.col("date_key").alias("date_id"), "year", "month"), "date_id")
            .join(dims.customers.select("customer_key", "country"), "customer_key")
            .join(dims.products.select("product_key", "product_category"), "product_key")
            .select(*TOTAL_GROUPS, "sales", "delivered", "priced", "total"))


def update_totals(spark: SparkSession, warehouse: Warehouse) -> None:
    """Adds the changes of all loads since the last update to the stored totals."""
    path, sales = warehouse.path("sales_totals"), warehouse.path("sales")
    changes = read_changes(spark, sales, last_load(spark, path))
    if changes is None:
        return
    signed = changes.where("after IS NOT NULL").select("after.*", F.lit(1).alias("sign")).unionByName(
        changes.where("before IS NOT NULL").select("before.*", F.lit(-1).alias("sign")))
    rows, stored = _grouped(signed, spark, warehouse), read_parts(spark, path)
    if stored is not None:
        rows = rows.unionByName(stored)
    totals = rows.groupBy(*TOTAL_GROUPS).agg(*(F.sum(c).cast("long").alias(c) for c in ("sales", "delivered", "priced")),
                                             F.sum("total").cast("decimal(28,4)").alias("total")).where("sales > 0")
    # The totals carry the number of the sales load that they stand for.
    write_parts(totals, path, F.lit(0), load=last_load(spark, sales), written=[0])


def read_totals(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Sales by month, country and category: how many, how many delivered, and
    their sum (null if no sale has an amount)."""
    stored = read_parts(spark, warehouse.path("sales_totals"))
    if stored is None:
        return spark.createDataFrame([], "year int, month int, country string, product_category string, "
                                         "sales long, delivered long, total_sales decimal(28,4)")
    return stored.select(*TOTAL_GROUPS, "sales", "delivered", F.when(F.col("priced") > 0, F.col("total")).alias("total_sales"))
