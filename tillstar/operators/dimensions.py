"""Dimension builders: natural-key candidates from accepted rows, dense
surrogate keys, insert-only merges with an existing dimension, and the
calendar."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators.keys import number_rows
from tillstar.schema import (
    CUSTOMER_ATTRIBUTES, CUSTOMER_COLUMNS, DATE_COLUMNS, PAYMENT_COLUMNS,
    PRODUCT_COLUMNS, PRODUCT_NATURAL_KEY, SHIPPING_COLUMNS,
)
from tillstar.session import stage

UNKNOWN = "unknown"


@dataclass
class Dimension:
    """A dimension table and the rows this load appended (all on a first load).
    ``unique`` if no two rows can hold the same natural key."""

    df: DataFrame
    added: DataFrame
    unique: bool = False


def fill_natural_keys(df: DataFrame, columns: Sequence[str], text: str = UNKNOWN,
                      number: int = 0) -> DataFrame:
    """Replaces nulls in ``columns`` with a sentinel of the column's type:
    ``text`` for strings, ``number`` for numeric columns."""
    types = dict(df.dtypes)
    fills = {}
    for c in columns:
        default = F.lit(text) if types[c] == "string" else F.lit(number).cast(types[c])
        fills[c] = F.coalesce(F.col(c), default)
    return df.withColumns(fills)


def customer_candidates(rows: DataFrame) -> DataFrame:
    """One row per customer_id with the attributes of its latest row (latest
    transaction time, nulls last, then highest transaction id). A max-by
    aggregate, so a customer holding many rows is combined map-side."""
    latest = F.max_by(
        F.struct(*[F.col(c) for c in CUSTOMER_ATTRIBUTES]),
        F.struct(F.col("transaction_date").isNotNull(), F.col("transaction_date"),
                 F.col("transaction_id")))
    picked = rows.groupBy("customer_id").agg(latest.alias("_a"))
    flat = picked.select("customer_id", *[F.col(f"_a.{c}").alias(c) for c in CUSTOMER_ATTRIBUTES])
    return fill_natural_keys(flat, CUSTOMER_ATTRIBUTES)


def customer_attribute_versions(rows: DataFrame) -> DataFrame:
    """Customers whose accepted rows carry more than one version of their
    attributes: (customer_id, versions, rows). The insert-only dimension keeps
    one version, so these are the customers whose other versions it drops.
    Versions are deduplicated before the count, so a customer with many rows
    but few versions never sends all its rows to one task."""
    attrs = F.struct(*[F.col(c) for c in CUSTOMER_ATTRIBUTES])
    per_version = rows.groupBy("customer_id", attrs.alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"))
    return (per_version.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("_n").alias("rows"))
            .where(F.col("versions") > 1))


def product_candidates(rows: DataFrame) -> DataFrame:
    keyed = fill_natural_keys(rows.select(*PRODUCT_NATURAL_KEY), ["product_type"])
    return fill_natural_keys(keyed, PRODUCT_NATURAL_KEY).distinct()


def payment_candidates(rows: DataFrame) -> DataFrame:
    pairs = rows.where(F.col("payment_method").isNotNull()).select("payment_method", "order_status")
    return fill_natural_keys(pairs, ["order_status"]).distinct()


def shipping_candidates(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("shipping_method").isNotNull()).select("shipping_method").distinct()


def merge_dimension(candidates: DataFrame, natural_key: Sequence[str], key: str,
                    columns: Sequence[str], existing: DataFrame | None = None) -> Dimension:
    """Insert-only dimension load.

    Without ``existing`` (first load) every candidate is numbered 1..N in
    natural-key order. With it, only natural keys it lacks are appended,
    numbered from its maximum key plus 1; existing rows never change. New rows
    are written, so lookups know their size.
    """
    if existing is None:
        dim = number_rows(candidates, natural_key, key).select(*columns)
        return Dimension(dim, dim, unique=True)
    existing = existing.select(*columns)
    new = candidates.join(existing.select(*natural_key), list(natural_key), "left_anti")
    last = int(existing.agg(F.max(key)).first()[0] or 0)
    added = number_rows(new, natural_key, key, last).select(*columns)
    return Dimension(existing.unionByName(added), added)


def dim_customer(rows: DataFrame, existing: DataFrame | None = None) -> Dimension:
    return merge_dimension(customer_candidates(rows), ["customer_id"], "customer_key",
                           CUSTOMER_COLUMNS, existing)


def dim_product(rows: DataFrame, existing: DataFrame | None = None) -> Dimension:
    return merge_dimension(product_candidates(rows), PRODUCT_NATURAL_KEY, "product_key",
                           PRODUCT_COLUMNS, existing)


def dim_payment(rows: DataFrame, existing: DataFrame | None = None) -> Dimension:
    return merge_dimension(payment_candidates(rows), ["payment_method", "order_status"],
                           "payment_id", PAYMENT_COLUMNS, existing)


def dim_shipping(rows: DataFrame, existing: DataFrame | None = None) -> Dimension:
    return merge_dimension(shipping_candidates(rows), ["shipping_method"], "shipping_id",
                           SHIPPING_COLUMNS, existing)


def calendar_rows(days: DataFrame, column: str = "date") -> DataFrame:
    """Date parts of each day: date_key yyyyMMdd, year, month, day and
    day_of_week from 1 (Sunday) to 7 (Saturday)."""
    d = F.col(column)
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        d.alias("date"),
        F.year(d).alias("year"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), F.dayofweek(d).alias("day_of_week"),
    )


def dim_date(rows: DataFrame, existing: DataFrame | None = None,
             as_of: _dt.date | None = None, lookback_days: int = 5 * 365) -> Dimension:
    """Every day from the earliest to the latest transaction day, inclusive.

    With no transaction date at all, the range is ``as_of`` (default: the
    current date) minus ``lookback_days`` to ``as_of``. With ``existing``,
    only days it lacks are appended, so existing keys never change. The key
    is the day itself (yyyyMMdd), so it is stable across loads.
    """
    day = F.to_date("transaction_date")
    bounds = rows.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    end = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    none = F.col("lo").isNull()
    lo = F.when(none, F.date_sub(end, lookback_days)).otherwise(F.col("lo"))
    hi = F.when(none, end).otherwise(F.col("hi"))
    days = bounds.select(F.explode(F.sequence(lo, hi, F.expr("interval 1 day"))).alias("date"))
    cal = calendar_rows(days)
    if existing is None:
        cal = stage(cal.select(*DATE_COLUMNS), "date_key")
        return Dimension(cal, cal, unique=True)
    existing = existing.select(
        F.col("date_key").cast("int").alias("date_key"), "date", "year", "month", "day",
        "day_of_week")
    added = stage(cal.join(existing.select("date"), "date", "left_anti").select(*DATE_COLUMNS), "date_key")
    return Dimension(existing.unionByName(added), added)


def empty_like(spark, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
