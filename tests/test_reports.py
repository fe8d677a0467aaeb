"""Reports over a small hand-built star. All values are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillstar.operators import reports
from tillstar.operators.reports import Star


def _star(spark):
    fact = spark.createDataFrame([
        (1, dt.date(2023, 1, 1), 20230101, 1, 1, 1, 1, Decimal("3000"), Decimal("10"), "Delivered"),
        (2, dt.date(2023, 1, 1), 20230101, 1, 2, 2, 1, Decimal("2500"), Decimal("20"), "Shipped"),
        (3, dt.date(2023, 2, 1), 20230201, 2, 2, 1, 2, Decimal("4999.5"), None, None),
        (4, None, None, 2, 3, None, None, Decimal("1"), Decimal("5"), "Delivered"),
        (5, dt.date(2023, 2, 2), 20230202, 3, 3, 1, 2, None, Decimal("1"), "Delivered"),
    ], "transaction_id int, transaction_date date, date_id int, customer_key long, "
       "product_key long, payment_id long, shipping_id long, amount decimal(18,4), "
       "total_amount decimal(18,4), order_status string")
    customers = spark.createDataFrame([
        (1, "c1", "Ann", 15, "Female", "High", "New", "UK"),
        (2, "c2", "Bob", 0, "Male", "unknown", "New", "US"),
        (3, "c3", "Cy", 40, "Male", "Low", "Regular", "US"),
        (4, "c4", "Di", 25, "Female", "Low", "Regular", "US"),
    ], "customer_key long, customer_id string, name string, age int, gender string, "
       "income string, customer_segment string, country string")
    products = spark.createDataFrame([
        (1, "P", "Cat", "B1", "t1"), (2, "P", "Cat", "B1", "t2"), (3, "Q", "Cat", "B2", "t1"),
    ], "product_key long, products string, product_category string, product_brand string, "
       "product_type string")
    payments = spark.createDataFrame([(1, "Cash", "Delivered"), (2, "Cash", "Shipped")],
                                     "payment_id long, payment_method string, order_status string")
    shippings = spark.createDataFrame([(1, "Express"), (2, "Standard")],
                                      "shipping_id long, shipping_method string")
    dates = spark.createDataFrame([
        (20230101, dt.date(2023, 1, 1), 2023, 1), (20230201, dt.date(2023, 2, 1), 2023, 2),
        (20230202, dt.date(2023, 2, 2), 2023, 2)],
        "date_key int, date date, year int, month int")
    return Star(fact, customers, products, payments, shippings, dates)


def test_sales_trends(spark):
    star = _star(spark)
    assert [tuple(r) for r in reports.sales_monthly(star).collect()] == [
        (2023, 1, 30.0), (2023, 2, 1.0)]
    assert [tuple(r) for r in reports.sales_daily(star).collect()] == [
        (dt.date(2023, 1, 1), 30.0), (dt.date(2023, 2, 1), None), (dt.date(2023, 2, 2), 1.0)]


def test_age_bands_count_purchasing_customers(spark):
    got = dict(reports.customers_by_age_group(_star(spark)).collect())
    assert got == {"Teen": 1, "Senior": 1, "Adult": 1}
    assert dict(reports.customers_by_age_group_approx(_star(spark)).collect()) == got


def test_delivery_share_and_reliability(spark):
    star = _star(spark)
    share = {r.delivery_result: (r.order_count, r.percentage)
             for r in reports.delivery_success_share(star).collect()}
    assert share == {"Success": (3, 60.0), "Failure": (2, 40.0)}
    rel = [tuple(r) for r in reports.payment_reliability(star).collect()]
    # Three Cash rows: two delivered, one shipped (row 2), one null status.
    assert rel == [("Cash", 2, 1, 50.0)]


def test_percent_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 0), (5, 2000)], "p long, w long")
    got = [r[0] for r in df.select(reports.percent_2dp(df.p, df.w)).collect()]
    assert got == [12.5, 33.33, 66.67, None, 0.25]


def test_loyalty_segments(spark):
    star = _star(spark)
    spend = {r.customer_id: r.loyalty_segment for r in reports.loyalty_by_spend(star).collect()}
    # c1 spends 5500 (VIP); c2 spends 5000.5 (VIP); c3 has null spend (At Risk).
    assert spend == {"c1": "VIP", "c2": "VIP", "c3": "At Risk"}
    freq = {r.customer_id: (r.total_orders, r.loyalty_segment)
            for r in reports.loyalty_by_frequency(star).collect()}
    assert freq["c1"] == (2, "At Risk")


def test_top_and_bottom_lists(spark):
    star = _star(spark)
    top = [tuple(r) for r in reports.top_products_by_sales(star).collect()]
    assert top == [("P", "Cat", "B1", 30.0), ("Q", "Cat", "B2", 6.0)]
    bottom = [tuple(r) for r in reports.bottom_products_by_revenue(star).collect()]
    assert bottom == [("Q", "Cat", 1.0), ("P", "Cat", 3000.0), ("P", "Cat", 7499.5)]
    brands = [tuple(r) for r in reports.bottom_brands_by_sales(star).collect()]
    assert brands == [("Cat", "B2", 1.0), ("Cat", "B1", 10499.5)]


def test_retention_counts_each_customer_once_a_month(spark):
    star = _star(spark)
    again = star.fact.where("transaction_id = 1").withColumn("transaction_date", F.lit("2023-03-09").cast("date"))
    star.fact = star.fact.union(again).union(again)
    got = sorted(tuple(r) for r in reports.customer_retention(star).collect())
    assert got == [(2023, 1, 0, 1, 1.0), (2023, 1, 2, 1, 1.0), (2023, 2, 0, 2, 1.0)]


def test_integrity_finds_missing_orphaned_and_repeated_keys(spark):
    star = _star(spark)
    star.customers = star.customers.where("customer_key <> 3").union(star.customers.where("customer_key = 1"))
    star.shippings = star.shippings.limit(0)
    got = {tuple(r) for r in reports.star_integrity(star).collect()}
    assert got == {("date_id", 1, 0, 0), ("customer_key", 0, 1, 1), ("product_key", 0, 0, 0),
                   ("payment_id", 1, 0, 0), ("shipping_id", 1, 4, 0)}
