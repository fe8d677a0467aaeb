"""Cleansing of Bronze rows into typed, normalised rows, and the steps that
finish accepted rows: line totals, imputation and the Silver projection."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar import functions as fn
from tillstar.schema import CLEAN_COLUMNS, MONEY, SILVER_COLUMNS
from tillstar.session import stage

LINEAGE = ("source_file", "line_no")


def clean_transform(bronze: DataFrame, keep: Sequence[str] = LINEAGE) -> DataFrame:
    """Applies every column rule to every Bronze row; no row is dropped.

    ``bronze`` holds the contract columns with the integer columns already
    cast; ``keep`` names lineage columns passed through in front.
    """
    ts = fn.parse_multi_format_date("date")
    staged = bronze.select(*keep, *[c for c in bronze.columns if c not in keep],
                           ts.alias("transaction_ts"))
    return staged.select(
        *keep,
        F.col("transaction_id"),
        fn.customer_id_text("customer_id").alias("customer_id"),
        "name", "email",
        fn.normalize_phone("phone").alias("phone"),
        "address", "city", "state",
        fn.normalize_zipcode("zipcode").alias("zipcode"),
        "country",
        fn.clean_age("age").alias("age"),
        fn.map_gender("gender").alias("gender"),
        fn.map_income("income").alias("income"),
        F.coalesce("customer_segment", F.lit("Unknown")).alias("customer_segment"),
        "total_purchases",
        fn.clean_amount("amount").alias("amount"),
        fn.default_category("product_category").alias("product_category"),
        F.coalesce("product_brand", F.lit("Unknown Brand")).alias("product_brand"),
        "product_type",
        F.coalesce("feedback", F.lit("No Feedback")).alias("feedback"),
        "shipping_method",
        fn.map_payment("payment_method").alias("payment_method"),
        "order_status",
        fn.clean_ratings("ratings").alias("ratings"),
        fn.default_product("products").alias("products"),
        fn.date_id("transaction_ts").alias("date_id"),
        *(["total_amount"] if "total_amount" in bronze.columns else []),
        "transaction_ts",
    )


def derive_total_amount(df: DataFrame) -> DataFrame:
    """Parses and rounds the line total; a missing total is not recomputed.

    Only when the column is absent altogether is it quantity times the
    cleaned unit price, unrounded (taken before imputation).
    """
    if "total_amount" in df.columns:
        total = fn.round_total_amount("total_amount")
    else:
        total = (F.col("total_purchases") * F.col("amount")).try_cast(MONEY)
    return df.withColumn("total_amount", total)


def rounded_mean(total: Column, count: Column, scale: int = 4) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places.

    Computed on exact integers: the decimal quotient only gives a first guess
    of the whole part, which the exact remainder then corrects, so no
    intermediate rounding can push a value across a half-way point.
    """
    units = (total * F.lit(10 ** scale)).cast("decimal(38,0)")
    mag = F.abs(units)
    guess = F.floor(mag / count).cast("decimal(38,0)")
    whole = (F.when(guess * count > mag, guess - 1)
             .when((guess + 1) * count <= mag, guess + 1)
             .otherwise(guess))
    rem = mag - whole * count
    rounded = whole + F.when(rem * 2 >= count, 1).otherwise(0)
    signed = F.when(units < 0, -rounded).otherwise(rounded)
    return (signed.cast("decimal(36,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(MONEY)


def impute_amount(rows: DataFrame, group: str = "product_category") -> DataFrame:
    """Fills a null ``amount`` with its group's mean over ``rows``, else the
    mean over all rows; both rounded to four places. Stays null when no
    amount is known at all."""
    # One row per group; written because the overall mean and the join share it.
    stats = stage(rows.groupBy(group).agg(
        F.sum("amount").alias("_sum"), F.count("amount").alias("_n")), "amounts")
    overall = stats.agg(
        rounded_mean(F.sum("_sum"), F.sum("_n")).alias("_overall")).scalar()
    means = stats.where(F.col("_n") > 0).select(
        group, rounded_mean(F.col("_sum"), F.col("_n")).alias("_group_mean"))
    filled = rows.join(means, group, "left")
    return (filled
            .withColumn("amount", F.coalesce("amount", "_group_mean", overall))
            .drop("_group_mean"))


def silver_projection(rows: DataFrame, run_ts) -> DataFrame:
    """Narrows to the 29 Silver columns, renaming the transaction time and
    stamping one processing time for the run."""
    staged = rows.withColumns({
        "transaction_date": F.col("transaction_ts"),
        "processing_timestamp": F.lit(run_ts).cast("timestamp"),
    })
    return staged.select(*SILVER_COLUMNS)


__all__ = [
    "CLEAN_COLUMNS", "clean_transform", "derive_total_amount", "impute_amount",
    "rounded_mean", "silver_projection",
]
