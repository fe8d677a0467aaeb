"""Summaries that answer many questions from few rows: a sales cube with all
subtotals, and daily sketches of the customers who bought."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.reports import Star, age_band

#: Size of a sketch as a power of two; estimates are off by about 0.8 %.
SKETCH_SIZE = 14


def sales_cube(star: Star) -> DataFrame:
    """Sales, customers and line sales by month, country and category, with all
    subtotals. ``by_month``, ``by_country`` and ``by_category`` tell which parts
    a row is split by, so a sale without a date never mixes with a total.

    Sales are added up per customer before and after they are spread over the
    subtotals, so customers are counted without a list of them.
    """
    per_key = star.sales("customer_key", "product_key").groupBy(
        F.trunc("transaction_date", "month").alias("m"), "customer_key", "product_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("s"))
    rows = (per_key.join(star.customers.select("customer_key", "country"), "customer_key")
            .join(star.products.select("product_key", "product_category"), "product_key")
            .groupBy("m", "country", "product_category", "customer_key").agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
    parts = [F.col(c) for c in ("m", "country", "product_category")]
    sets = [[*chosen, F.col("customer_key")] for k in range(4) for chosen in combinations(parts, k)]
    flags = dict(by_month="m", by_country="country", by_category="product_category")
    spread = rows.groupingSets(sets, *parts, F.col("customer_key")).agg(
        *(F.grouping(c).alias(f) for f, c in flags.items()), F.sum("n").alias("n"), F.sum("s").alias("s"))
    return (spread.groupBy(*flags, "m", "country", "product_category")
            .agg(F.sum("n").alias("sales"), F.count(F.lit(1)).alias("customers"), F.sum("s").cast("double").alias("total_sales"))
            .select(*((F.col(f) == 0).alias(f) for f in flags), F.year("m").alias("year"), F.month("m").alias("month"),
                    "country", "product_category", "sales", "customers", "total_sales"))


def daily_customers(star: Star) -> DataFrame:
    """One sketch of the purchasing customers per day and age band. Sketches of
    any days can be merged without counting a customer twice."""
    sales = star.sales("customer_key").where("transaction_date IS NOT NULL").select("transaction_date", "customer_key").distinct()
    return (sales.join(star.customers.select("customer_key", "age"), "customer_key")
            .groupBy(F.col("transaction_date").alias("date"), age_band(F.col("age")).alias("age_group"))
            .agg(F.hll_sketch_agg("customer_key", F.lit(SKETCH_SIZE)).alias("customers")))


def customers_between(daily: DataFrame, first, last) -> DataFrame:
    """Different customers per age band who bought from ``first`` to ``last``."""
    return (daily.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
            .groupBy("age_group").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers")))


def active_customers(daily: DataFrame, months: int = 12) -> DataFrame:
    """For each month up to the latest sale: the different customers per age
    band who bought in it or in the ``months`` - 1 months before."""
    monthly = daily.groupBy(F.trunc("date", "month").alias("m"), "age_group").agg(F.hll_union_agg("customers").alias("customers"))
    last = monthly.agg(F.max("m")).scalar()
    windows = F.sequence("m", F.least(F.add_months("m", months - 1), last), F.expr("interval 1 month"))
    return (monthly.select(F.explode(windows).alias("month_start"), "age_group", "customers")
            .groupBy("month_start", "age_group").agg(F.hll_union_agg("customers").alias("customers"))
            .select(F.year("month_start").alias("year"), F.month("month_start").alias("month"), "age_group",
                    F.hll_sketch_estimate("customers").alias("customers")))
