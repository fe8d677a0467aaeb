"""Surrogate-key lookups and the sales fact.

Dimensions are written tables, so Spark knows their size: it broadcasts small
ones, and adaptive execution splits the hot keys of the others."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.cleansing import UNKNOWN_CUSTOMER
from tillstar.operators.dimensions import UNKNOWN, Dimension
from tillstar.schema import FACT_COLUMNS, PRODUCT_NATURAL_KEY


@dataclass
class Dimensions:
    customers: Dimension
    products: Dimension
    payments: Dimension
    shippings: Dimension
    dates: Dimension


def _members(dim: Dimension, key: str, *natural: str) -> DataFrame:
    """Natural keys with their surrogate key: the smallest one where an existing
    dimension repeats a member."""
    if dim.unique:
        return dim.df.select(*natural, key)
    return dim.df.groupBy(*natural).agg(F.min(key).alias(key))


def lookup_customer_key(rows: DataFrame, customers: Dimension) -> DataFrame:
    side = _members(customers, "customer_key", "customer_id")
    return rows.join(side, "customer_id", "left")


def lookup_product_key(rows: DataFrame, products: Dimension) -> DataFrame:
    """Matches on all four product columns; a null type matches as the
    dimension stores it ('unknown'). The row keeps its own product_type."""
    side = _members(products, "product_key", *PRODUCT_NATURAL_KEY).withColumnRenamed("product_type", "_ptype")
    staged = rows.withColumn("_ptype", F.coalesce("product_type", F.lit(UNKNOWN)))
    keys = ["products", "product_category", "product_brand", "_ptype"]
    return staged.join(side, keys, "left").drop("_ptype")


def lookup_payment_key(rows: DataFrame, payments: Dimension) -> DataFrame:
    """Matches on method and status, a null status as 'unknown'; a null
    method finds no key. The row keeps its own (possibly null) status."""
    side = _members(payments, "payment_id", "payment_method", "order_status").withColumnRenamed("order_status", "_status")
    staged = rows.withColumn("_status", F.coalesce("order_status", F.lit(UNKNOWN)))
    return staged.join(side, ["payment_method", "_status"], "left").drop("_status")


def lookup_shipping_key(rows: DataFrame, shippings: Dimension) -> DataFrame:
    side = _members(shippings, "shipping_id", "shipping_method")
    return rows.join(side, "shipping_method", "left")


def lookup_date_key(rows: DataFrame, dates: Dimension) -> DataFrame:
    """Reduces transaction_date to its day and replaces date_id with the
    calendar key of that day."""
    side = _members(dates, "date_key", "date").toDF("_day", "_date_key")
    staged = rows.withColumn("_day", F.to_date("transaction_date"))
    joined = staged.join(side, "_day", "left")
    return (joined.withColumns({"transaction_date": F.col("_day"),
                                "date_id": F.col("_date_key").cast("int")})
            .drop("_day", "_date_key"))


def fact_sales(silver: DataFrame, dims: Dimensions) -> DataFrame:
    """One fact row per accepted transaction with its five keys and measures.
    Every lookup is a left join against a unique natural key, so no row is
    added or dropped."""
    rows = lookup_date_key(silver, dims.dates)
    rows = lookup_customer_key(rows, dims.customers)
    rows = lookup_product_key(rows, dims.products)
    rows = lookup_payment_key(rows, dims.payments)
    rows = lookup_shipping_key(rows, dims.shippings)
    return rows.select(
        F.col("transaction_id").cast("int"),
        "transaction_date",
        F.col("date_id").cast("int"),
        *[F.col(c).cast("long") for c in ("customer_key", "product_key", "payment_id",
                                           "shipping_id")],
        "amount", "total_amount", "total_purchases", "order_status", "ratings",
        "feedback", "processing_timestamp",
    ).select(*FACT_COLUMNS)


def fact_incremental(fact: DataFrame, existing: DataFrame) -> DataFrame:
    """Fact rows whose transaction id is not in ``existing`` yet; later
    corrections of loaded ids are ignored (the fact is insert-only)."""
    loaded = existing.select(F.col("transaction_id").cast("int").alias("transaction_id"))
    return fact.join(loaded, "transaction_id", "left_anti")


def match_unknown_customers(silver: DataFrame, customers: Dimension) -> DataFrame:
    """Each sale without a customer id, with the one known customer whose sales
    carry the same email address in any case. No match, a missing email or an
    address that several customers use leaves both columns null."""
    unknown = F.col("customer_id") == UNKNOWN_CUSTOMER
    email = F.lower("email").alias("_email")
    owners = (silver.where(~unknown).where("email IS NOT NULL").groupBy(email)
              .agg(F.min("customer_id").alias("customer_id"), F.max("customer_id").alias("_other"))
              .where("customer_id = _other").drop("_other"))
    keyed = lookup_customer_key(owners, customers)
    return (silver.where(unknown).select("transaction_id", email).join(keyed, "_email", "left")
            .select("transaction_id", "customer_id", "customer_key"))
