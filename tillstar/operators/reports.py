"""Business reports over the star schema.

Reports join the fact to dimensions by inner equality on surrogate keys,
so fact rows with a null key drop out. Customers and products can be many and
some sell far more than others, so facts are added up per key before they meet
these dimensions. "Line sales" sum ``total_amount``;
"unit-price sales", spend and revenue sum ``amount`` (each report takes the
measure as a parameter). Money is summed
exactly as decimal and turned into double only for output.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.cleansing import UNKNOWN_CUSTOMER, UNKNOWN_PRODUCT
from tillstar.operators import dimensions as dims
from tillstar.operators import facts
from tillstar.operators.dimensions import Dimension
from tillstar.schema import FACT_COLUMNS, PRODUCT_NATURAL_KEY
from tillstar.session import stage


@dataclass
class Star:
    """The tables of a loaded star."""

    fact: DataFrame
    customers: DataFrame
    products: DataFrame
    payments: DataFrame
    shippings: DataFrame
    dates: DataFrame

    def sales(self, *keys: str) -> DataFrame:
        """The fact, of which a report uses the surrogate ``keys`` and measures."""
        return self.fact


class SilverStar:
    """The star of accepted rows that no one has loaded yet. Dimensions are built
    on first use, and sales get only the surrogate keys that a report asks for."""

    _BUILD = {"customers": dims.dim_customer, "products": dims.dim_product, "payments": dims.dim_payment,
              "shippings": dims.dim_shipping, "dates": dims.dim_date}
    _LOOKUP = {"date_id": (facts.lookup_date_key, "dates"), "customer_key": (facts.lookup_customer_key, "customers"),
               "product_key": (facts.lookup_product_key, "products"), "payment_id": (facts.lookup_payment_key, "payments"),
               "shipping_id": (facts.lookup_shipping_key, "shippings")}

    def __init__(self, silver: DataFrame):
        self._silver = silver
        self._built: dict[str, Dimension] = {}

    def _dimension(self, name: str) -> Dimension:
        if name not in self._built:
            self._built[name] = self._BUILD[name](self._silver)
        return self._built[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name not in self._BUILD:
            raise AttributeError(name)
        return self._dimension(name).df

    def sales(self, *keys: str) -> DataFrame:
        rows = self._silver.drop("date_id").withColumn("transaction_date", F.to_date("transaction_date"))
        for key in keys:
            lookup, dimension = self._LOOKUP[key]
            rows = lookup(rows, self._dimension(dimension))
        return rows.select(*(c for c in FACT_COLUMNS if c in rows.columns))


def _money(c: Column) -> Column:
    return c.cast("double")


def percent_2dp(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to two places, as
    double. Both are non-negative counts; the rounding is done on exact
    integers (a floating quotient only gives a first guess)."""
    num = part * 20000 + whole
    den = whole * 2
    guess = F.floor(num / den)
    exact = (F.when(guess * den > num, guess - 1)
             .when((guess + 1) * den <= num, guess + 1)
             .otherwise(guess))
    return F.when(whole > 0, exact.cast("double") / 100)


def _with_dates(star: Star, *keys: str) -> DataFrame:
    days = star.dates.select("date_key", "date", "year", "month")
    return star.sales("date_id", *keys).join(days, F.col("date_id") == F.col("date_key"))


def age_band(age: Column) -> Column:
    return (F.when(age.between(10, 20), "Teen")
            .when(age.between(21, 35), "Young Adult")
            .when(age.between(36, 50), "Adult")
            .otherwise("Senior"))


def _purchasing_customers(star: Star) -> DataFrame:
    return star.customers.join(star.sales("customer_key").select("customer_key").distinct(), "customer_key", "left_semi")


def customers_by_age_group(star: Star) -> DataFrame:
    """Distinct purchasing customers per age band. A customer row is unique
    per customer_id, so counting semi-joined rows counts distinct ids."""
    return (_purchasing_customers(star)
            .groupBy(age_band(F.col("age")).alias("age_group"))
            .agg(F.count(F.lit(1)).alias("customer_count")))


def customers_by_age_group_approx(star: Star, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct purchasing customers per band (HyperLogLog++).
    Sales go straight into one sketch per band, without a distinct list."""
    sales = star.sales("customer_key").select("customer_key").join(star.customers.select("customer_key", "age"), "customer_key")
    return (sales.groupBy(age_band(F.col("age")).alias("age_group"))
            .agg(F.approx_count_distinct("customer_key", rsd).alias("customer_count")))


def _dimension_counts(star: Star, column: str) -> DataFrame:
    return star.customers.groupBy(column).agg(F.count(F.lit(1)).alias("customers"))


def customers_by_gender(star: Star) -> DataFrame:
    return _dimension_counts(star, "gender")


def customers_by_income(star: Star) -> DataFrame:
    return _dimension_counts(star, "income")


def customers_by_segment(star: Star) -> DataFrame:
    return _dimension_counts(star, "customer_segment")


def sales_daily(star: Star, measure: str = "total_amount") -> DataFrame:
    return (_with_dates(star).groupBy("date")
            .agg(_money(F.sum(measure)).alias("total_sales")).orderBy("date"))


def sales_monthly(star: Star, measure: str = "total_amount") -> DataFrame:
    return (_with_dates(star).groupBy("year", "month")
            .agg(_money(F.sum(measure)).alias("total_sales"))
            .orderBy("year", "month"))


def sales_yearly(star: Star, measure: str = "total_amount") -> DataFrame:
    return (_with_dates(star).groupBy("year")
            .agg(_money(F.sum(measure)).alias("total_sales")).orderBy("year"))


def sales_by_month_country(star: Star, measure: str = "total_amount") -> DataFrame:
    sales = _with_dates(star, "customer_key").groupBy("year", "month", "customer_key").agg(F.sum(measure).alias("_s"))
    return (sales.join(star.customers.select("customer_key", "country"), "customer_key")
            .groupBy("year", "month", "country")
            .agg(F.sum("_s").alias("_s"))
            .orderBy("year", "month", F.col("_s").desc())
            .select("year", "month", "country", _money(F.col("_s")).alias("total_sales")))


def _per_product(star: Star, *totals: Column) -> DataFrame:
    return star.sales("product_key").groupBy("product_key").agg(*totals).join(star.products, "product_key")


def brand_performance(star: Star, measure: str = "amount") -> DataFrame:
    products = _per_product(
        star, F.count("order_status").alias("_orders"),
        F.count_if(F.col("order_status") == "Delivered").alias("_delivered"),
        F.sum(measure).alias("_s"), F.sum("ratings").alias("_stars"), F.count("ratings").alias("_rated"))
    agg = products.groupBy("product_category", "product_brand").agg(
        F.sum("_orders").alias("total_orders"), F.sum("_delivered").alias("delivered_orders"),
        F.sum("_s").alias("_s"), F.try_divide(F.sum("_stars"), F.sum("_rated")).alias("avg_rating"))
    return (agg.orderBy(F.col("_s").desc())
            .select("product_category", "product_brand", "total_orders", "delivered_orders",
                    _money(F.col("_s")).alias("total_sales"), "avg_rating"))


def top_products_by_sales(star: Star, n: int = 5, measure: str = "total_amount") -> DataFrame:
    keys = ["products", "product_category", "product_brand"]
    agg = _per_product(star, F.sum(measure).alias("_s")).groupBy(*keys).agg(F.sum("_s").alias("_s"))
    return (agg.orderBy(F.col("_s").desc_nulls_last(), *keys).limit(n)
            .select(*keys, _money(F.col("_s")).alias("total_sales")))


def bottom_brands_by_sales(star: Star, n: int = 5, measure: str = "amount") -> DataFrame:
    keys = ["product_category", "product_brand"]
    agg = _per_product(star, F.sum(measure).alias("_s")).groupBy(*keys).agg(F.sum("_s").alias("_s"))
    return (agg.orderBy(F.col("_s").asc_nulls_first(), *keys).limit(n)
            .select(*keys, _money(F.col("_s")).alias("total_sales")))


def shipping_status_counts(star: Star) -> DataFrame:
    rows = star.sales("shipping_id").join(star.shippings, "shipping_id")
    return (rows.groupBy("shipping_method", "order_status")
            .agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy("shipping_method", F.col("order_count").desc()))


def delivery_success_share(star: Star) -> DataFrame:
    result = F.when(F.col("order_status") == "Delivered", "Success").otherwise("Failure")
    counts = star.sales().groupBy(result.alias("delivery_result")).agg(
        F.count(F.lit(1)).alias("order_count"))
    # At most two rows, so the window over all of them is tiny.
    total = F.sum("order_count").over(Window.partitionBy())
    return counts.withColumn("percentage", percent_2dp(F.col("order_count"), total))


def payment_reliability(star: Star) -> DataFrame:
    rows = star.sales("payment_id").select("payment_id", "order_status").join(
        star.payments.select("payment_id", "payment_method"), "payment_id")
    delivered = F.col("order_status") == "Delivered"
    agg = rows.groupBy("payment_method").agg(
        F.count_if(delivered).alias("successful_orders"),
        F.count_if(F.col("order_status").isNotNull() & ~delivered).alias("failed_orders"),
        F.count(F.lit(1)).alias("_all"))
    return (agg.withColumn("reliability_percent",
                           percent_2dp(F.col("successful_orders"), F.col("_all")))
            .drop("_all").orderBy(F.col("reliability_percent").desc()))


def _per_customer(star: Star, *totals: Column) -> DataFrame:
    """Totals of each customer; the dimension has one row per customer."""
    return (star.sales("customer_key").groupBy("customer_key").agg(*totals)
            .join(star.customers.select("customer_key", "customer_id", "name"), "customer_key"))


def loyalty_by_frequency(star: Star, measure: str = "amount") -> DataFrame:
    agg = _per_customer(
        star,
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(measure).alias("_spend"),
        F.max("transaction_date").alias("last_purchase"))
    segment = (F.when((F.col("total_orders") >= 10) & (F.col("_spend") > 10000), "VIP")
               .when(F.col("total_orders") >= 3, "Regular")
               .otherwise("At Risk"))
    return agg.select("customer_id", "total_orders", _money(F.col("_spend")).alias("total_spend"),
                      "last_purchase", segment.alias("loyalty_segment"))


def loyalty_by_spend(star: Star, measure: str = "amount") -> DataFrame:
    agg = _per_customer(
        star,
        F.count("order_status").alias("total_purchases"),
        F.sum(measure).alias("_spent"),
        F.max("transaction_date").alias("last_purchase_date"))
    spent = F.col("_spent")
    segment = (F.when(spent >= 5000, "VIP")
               .when(spent.between(1000, 4999), "Regular")
               .otherwise("At Risk"))
    return (agg.orderBy(spent.desc())
            .select("customer_id", "name", "total_purchases", _money(spent).alias("total_spent"),
                    "last_purchase_date", segment.alias("loyalty_segment")))


def _product_revenue(star: Star, measure: str) -> DataFrame:
    return _per_product(star, F.sum(measure).alias("_r"))


def top_products_by_revenue(star: Star, n: int = 5, measure: str = "amount") -> DataFrame:
    return (_product_revenue(star, measure).orderBy(F.col("_r").desc_nulls_last(), "product_key")
            .limit(n).select("products", "product_category", _money(F.col("_r")).alias("revenue")))


def bottom_products_by_revenue(star: Star, n: int = 5, measure: str = "amount") -> DataFrame:
    return (_product_revenue(star, measure).orderBy(F.col("_r").asc_nulls_first(), "product_key")
            .limit(n).select("products", "product_category", _money(F.col("_r")).alias("revenue")))


def customer_retention(star: Star) -> DataFrame:
    """Customers by the month of their first purchase, and how many of them
    buy in each later month. A customer's months are few, so they are gathered
    per customer; several purchases in one month count once."""
    months = (star.sales("customer_key").where("transaction_date IS NOT NULL").groupBy("customer_key")
              .agg(F.collect_set(F.trunc("transaction_date", "month")).alias("months"))
              .join(star.customers.select("customer_key"), "customer_key")
              .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")))
    since = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    active = months.groupBy("cohort", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    # All of a cohort buys in its first month. This window holds one row a month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.select(F.year("cohort").alias("cohort_year"), F.month("cohort").alias("cohort_month"),
                         "months_since", "active_customers", (F.col("active_customers") / size).alias("retention"))


def delivery_times(versions: DataFrame) -> DataFrame:
    """Days from an order's first open version to its first delivered one, per
    shipping method: ``orders``, ``median_days`` and ``p90_days``.

    ``versions`` are cleansed rows before deduplication, which keeps only the
    last state of an order. Orders that were never seen open, are not delivered
    or were delivered before they opened are left out.
    """
    known = versions.where("transaction_id IS NOT NULL AND transaction_ts IS NOT NULL AND order_status IS NOT NULL")
    delivered = F.col("order_status") == "Delivered"
    # Of several delivering versions at one time, the first method counts, a missing one last.
    arrival = F.struct("transaction_ts", F.col("shipping_method").isNull().alias("unknown"), "shipping_method")
    orders = known.groupBy("transaction_id").agg(F.min(F.when(~delivered, F.col("transaction_ts"))).alias("opened"),
                                                 F.min(F.when(delivered, arrival)).alias("arrival"))
    days = orders.where("arrival.transaction_ts >= opened").select(
        "arrival.shipping_method", F.datediff("arrival.transaction_ts", "opened").alias("days"))
    return days.groupBy("shipping_method").agg(
        F.count(F.lit(1)).alias("orders"), F.expr("percentile(days, 0.5)").alias("median_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY days)").cast("int").alias("p90_days"))


def products_bought_together(star: Star) -> DataFrame:
    """Pairs of products that a customer bought both of, with ``lift``: how much
    more often than if customers chose them independently. A customer has no
    more rows here than there are products, however much they buy. The rows that
    stand for unknown customers and products are left out."""
    sales = star.sales("customer_key", "product_key").select("customer_key", "product_key").distinct()
    bought = stage(
        sales.join(star.customers.where(F.col("customer_id") != UNKNOWN_CUSTOMER).select("customer_key"), "customer_key")
        .join(star.products.where(F.col("products") != UNKNOWN_PRODUCT).select("product_key", "products"), "product_key")
        .select("customer_key", "products").distinct(), "bought")
    buyers = bought.groupBy("products").agg(F.count(F.lit(1)).alias("n"))
    everyone = bought.agg(F.count_distinct("customer_key")).scalar()
    pairs = (bought.alias("a").join(bought.alias("b"), "customer_key").where("a.products < b.products")
             .groupBy(F.col("a.products").alias("product_a"), F.col("b.products").alias("product_b"))
             .agg(F.count(F.lit(1)).alias("customers_both")))
    return (pairs.join(buyers.toDF("product_a", "customers_a"), "product_a").join(buyers.toDF("product_b", "customers_b"), "product_b")
            .select("product_a", "product_b", "customers_both", "customers_a", "customers_b",
                    (F.col("customers_both") * everyone / (F.col("customers_a") * F.col("customers_b"))).alias("lift")))


def star_integrity(star: Star) -> DataFrame:
    """Per foreign key of the fact: rows without a key, rows whose key the
    dimension lacks, and dimension rows that repeat a natural key."""
    links = [("date_id", star.dates, "date_key", ["date"]),
             ("customer_key", star.customers, "customer_key", ["customer_id"]),
             ("product_key", star.products, "product_key", PRODUCT_NATURAL_KEY),
             ("payment_id", star.payments, "payment_id", ["payment_method", "order_status"]),
             ("shipping_id", star.shippings, "shipping_id", ["shipping_method"])]
    found = []
    for column, members, key, natural in links:
        known = members.select(F.col(key).alias("_key")).distinct().withColumn("_known", F.lit(True))
        used = (star.fact.groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
                .join(known, "_key", "left"))
        missing = F.col("_key").isNull()
        found.append(used.select(
            F.lit(column).alias("key_column"), F.when(missing, F.col("_n")).otherwise(0).alias("null_rows"),
            F.when(~missing & F.col("_known").isNull(), F.col("_n")).otherwise(0).alias("orphan_rows"),
            F.lit(0).cast("long").alias("repeated_members")))
        found.append(members.groupBy(*natural).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("_n")).select(
            F.lit(column).alias("key_column"), F.lit(0).cast("long").alias("null_rows"),
            F.lit(0).cast("long").alias("orphan_rows"), F.col("_n").alias("repeated_members")))
    return reduce(DataFrame.unionByName, found).groupBy("key_column").agg(
        *(F.sum(c).alias(c) for c in ("null_rows", "orphan_rows", "repeated_members")))
