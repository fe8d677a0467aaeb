"""The customer dimension with every version of a customer's attributes.

A version is an unbroken run of a customer's sales with equal attributes. Runs
are found within single days first, which spreads a customer with very many
sales over many tasks. Only one row per day then tells how the days continue
each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.dimensions import Dimension, fill_natural_keys
from tillstar.operators.facts import lookup_customer_key
from tillstar.schema import CUSTOMER_ATTRIBUTES
from tillstar.session import stage

HISTORY_COLUMNS = ("customer_id", "version", "customer_key", *CUSTOMER_ATTRIBUTES, "valid_from", "valid_to", "is_current")


def customer_versions(silver: DataFrame) -> DataFrame:
    """``customer_id``, ``version`` from 1, the attributes, ``valid_from`` and
    ``valid_to`` (exclusive; null for the last version).

    Sales are ordered by time, then by transaction id. A return to earlier
    values is a new version. Sales without a time count only for customers who
    have no others: the one with the highest id gives their single version.
    """
    rows = fill_natural_keys(silver, CUSTOMER_ATTRIBUTES).select(
        "customer_id", "transaction_id", F.col("transaction_date").alias("at"), F.struct(*CUSTOMER_ATTRIBUTES).alias("v"))
    starts = _runs_within_days(rows.where("at IS NOT NULL"))

    in_order = Window.partitionBy("customer_id").orderBy("day")
    before, after = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(1, Window.unboundedFollowing)
    # Most days have one run, which both opens and closes them; only others are gathered.
    single = F.expr("run = 1 AND next IS NULL")
    days = starts.where(~single).groupBy("customer_id", "day").agg(
        F.min_by("v", "run").alias("opening"), F.max_by("v", "run").alias("closing"), F.count(F.lit(1)).alias("runs"),
        F.min("at").alias("first"), F.min(F.when(F.col("run") > 1, F.col("at"))).alias("second"))
    days = days.unionByName(starts.where(single).select(
        "customer_id", "day", F.col("v").alias("opening"), F.lit(None).cast(starts.schema["v"].dataType).alias("closing"),
        F.lit(1).cast("long").alias("runs"), F.col("at").alias("first"), F.lit(None).cast("timestamp").alias("second")))
    last = F.lag(F.coalesce("closing", "opening")).over(in_order)
    days = days.withColumn("continued", F.coalesce(last == F.col("opening"), F.lit(False)))
    days = days.withColumn("new", F.when(F.col("continued"), F.col("second")).otherwise(F.col("first"))).select(
        F.col("customer_id").alias("_customer"), F.col("day").alias("_day"), "continued",
        F.coalesce(F.sum(F.col("runs") - F.col("continued").cast("int")).over(before), F.lit(0)).alias("earlier"),
        F.min("new").over(after).alias("next_day"))

    dated = (starts.join(days, (F.col("customer_id") == F.col("_customer")) & (F.col("day") == F.col("_day")))
             .where("run > 1 OR NOT continued").select(
        "customer_id", (F.col("earlier") + F.col("run") - F.col("continued").cast("int")).cast("int").alias("version"),
        "v", F.col("at").alias("valid_from"), F.coalesce("next", "next_day").alias("valid_to")))
    undated = (rows.groupBy("customer_id").agg(F.max("at").alias("valid_from"), F.max_by("v", "transaction_id").alias("v"))
               .where("valid_from IS NULL").select("customer_id", F.lit(1).alias("version"), "v", "valid_from",
                                                   F.lit(None).cast("timestamp").alias("valid_to")))
    return dated.unionByName(undated).select("customer_id", "version", "v.*", "valid_from", "valid_to")


def _runs_within_days(rows: DataFrame) -> DataFrame:
    """The first row of each run of equal attributes in a customer's day, with
    the ``run``'s number in that day and the time of the ``next`` one."""
    in_day = Window.partitionBy("customer_id", "day").orderBy("at", "transaction_id")
    changed = ~F.col("v").eqNullSafe(F.lag("v").over(in_day))
    starts = rows.withColumn("day", F.to_date("at")).withColumn("changed", changed).where("changed")
    return stage(starts.select("customer_id", "day", "at", "v", F.row_number().over(in_day).alias("run"),
                               F.lead("at").over(in_day).alias("next")), "runs")


def customer_history(silver: DataFrame, customers: Dimension) -> DataFrame:
    """All versions with the customer's surrogate key from ``customers``."""
    keyed = lookup_customer_key(customer_versions(silver), customers)
    return keyed.withColumn("is_current", F.col("valid_to").isNull()).select(*HISTORY_COLUMNS)
