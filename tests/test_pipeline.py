"""Silver pipeline behaviour on small made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.rows import raw_frame
from tillstar.operators import keys, quality
from tillstar.operators.cleanse import impute_amount, rounded_mean
from tillstar.operators.facts import match_unknown_customers
from tillstar.plans.silver import bronze_from_raw, run_silver, tag_rows

RUN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _tagged(spark, rows):
    return tag_rows(bronze_from_raw(raw_frame(spark, rows)))


def test_latest_version_wins_with_ties_and_null_ids(spark):
    rows = [
        # Two versions of id 1: the later date wins even from an earlier file.
        {"transaction_id": "1", "date": "2023-01-05", "source_file": "b", "line_no": 2},
        {"transaction_id": "1", "date": "2023-01-06", "source_file": "a", "line_no": 2},
        # Same time: the greatest source_file, then line_no, wins.
        {"transaction_id": "2", "date": "2023-01-05", "source_file": "a", "line_no": 3},
        {"transaction_id": "2", "date": "2023-01-05", "source_file": "a", "line_no": 4},
        # A null time loses to any time.
        {"transaction_id": "3", "date": "junk", "source_file": "z", "line_no": 9},
        {"transaction_id": "3", "date": "2020-01-01", "source_file": "a", "line_no": 5},
        # Null ids form one group; "123.0" and "TX-5" parse to 123 and null.
        {"transaction_id": None, "source_file": "a", "line_no": 6},
        {"transaction_id": "TX-5", "source_file": "a", "line_no": 7},
        {"transaction_id": "123.0", "source_file": "a", "line_no": 8},
    ]
    tagged = _tagged(spark, rows)
    kept = {(r.source_file, r.line_no) for r in quality.dedup_keep_latest(tagged).collect()}
    assert kept == {("a", 2), ("a", 4), ("a", 5), ("a", 7), ("a", 8)}
    reasons = {(r.source_file, r.line_no): r.error_reason for r in tagged.collect()}
    assert reasons[("a", 7)] == "mandatory_null"
    assert reasons[("a", 6)] == "duplicate_transaction"
    assert reasons[("b", 2)] == "duplicate_transaction"


def test_first_failing_rule_is_charged(spark):
    rows = [
        {"transaction_id": "1", "email": "bad", "gender": "X", "source_file": "f", "line_no": 1},
        {"transaction_id": "2", "ratings": None, "email": "bad", "source_file": "f", "line_no": 2},
        {"transaction_id": "3", "income": "Rich", "source_file": "f", "line_no": 3},
        {"transaction_id": "4", "payment_method": "Barter", "source_file": "f", "line_no": 4},
        {"transaction_id": "5", "age": "5", "amount": "-3", "source_file": "f", "line_no": 5},
        {"transaction_id": "6", "customer_id": None, "source_file": "f", "line_no": 6},
    ]
    got = {r.transaction_id: r.error_reason for r in _tagged(spark, rows).collect()}
    # Age and amount are nulled by cleansing, so their rules never fire; a
    # missing customer becomes Unknown_Customer and is accepted.
    assert got == {1: "invalid_email", 2: "invalid_ratings", 3: "invalid_income",
                   4: "invalid_payment", 5: None, 6: None}


def test_reconciliation_accounts_for_every_row(spark):
    rows = [{"transaction_id": str(i % 7), "source_file": "f", "line_no": i,
             "email": "x" if i % 5 == 0 else "a.b@c.de"} for i in range(40)]
    tagged = _tagged(spark, rows)
    counts = {r.outcome: r.row_count for r in quality.reconciliation(tagged).collect()}
    assert sum(counts.values()) == 40
    assert counts["accepted"] + counts.get("invalid_email", 0) == 7


def test_rounded_mean_is_exact_at_half_points(spark):
    df = spark.createDataFrame(
        [(Decimal("0.0001"), 2), (Decimal("0.0003"), 2), (Decimal("-0.0001"), 2),
         (Decimal("1.0000"), 3), (Decimal("100.0100"), 201), (Decimal("2.0000"), 3)],
        "s decimal(28,4), n long")
    got = [r[0] for r in df.select(rounded_mean(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("0.0001"), Decimal("0.0002"), Decimal("-0.0001"),
                   Decimal("0.3333"), Decimal("0.4976"), Decimal("0.6667")]


def test_impute_uses_category_then_overall_mean(spark):
    rows = spark.createDataFrame(
        [(1, "A", Decimal("1.0000")), (2, "A", Decimal("2.0000")), (3, "A", None),
         (4, "B", None), (5, "C", Decimal("10.0000"))],
        "transaction_id int, product_category string, amount decimal(18,4)")
    got = {r.transaction_id: r.amount for r in impute_amount(rows).collect()}
    assert got[3] == Decimal("1.5000")
    assert got[4] == Decimal("4.3333")


def test_keys_are_dense_in_binary_order(spark):
    ids = ["10007", "1000999", "Unknown_Customer", "9", "10", "1", "b", "B", "é", "a"]
    df = spark.createDataFrame([(i,) for i in ids], "customer_id string").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several ranges
    try:
        got = [tuple(r) for r in keys.number_rows(df, ["customer_id"], "k", offset=100).orderBy("k").collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == [(c, 101 + n) for n, c in enumerate(sorted(ids, key=lambda s: s.encode("utf-8")))]


def test_star_keys_unique_and_lookups_keep_rows(spark):
    rows = [{"transaction_id": str(i), "customer_id": str(i % 4) if i % 9 else None,
             "product_type": None if i % 3 == 0 else "Novel",
             "order_status": None if i % 4 == 0 else "Shipped",
             "shipping_method": None if i % 5 == 0 else "Express",
             "payment_method": None if i % 6 == 0 else "Cash",
             "date": f"2023-01-{1 + i % 20:02d}", "source_file": "f", "line_no": i}
            for i in range(60)]
    run = run_silver(bronze_from_raw(raw_frame(spark, rows)), RUN)
    fact = run.fact.collect()
    assert len(fact) == 60
    assert len({r.transaction_id for r in fact}) == 60
    assert all(r.customer_key is not None and r.product_key is not None for r in fact)
    assert all((r.shipping_id is None) == (int(r.transaction_id) % 5 == 0) for r in fact)
    assert all((r.payment_id is None) == (int(r.transaction_id) % 6 == 0) for r in fact)
    for dim, key in ((run.dims.customers, "customer_key"), (run.dims.products, "product_key"),
                     (run.dims.payments, "payment_id"), (run.dims.shippings, "shipping_id")):
        keys_ = [r[0] for r in dim.df.select(key).collect()]
        assert sorted(keys_) == list(range(1, len(keys_) + 1))
    cal = run.dims.dates.df.orderBy("date").collect()
    assert cal[0].date == dt.date(2023, 1, 1) and cal[-1].date == dt.date(2023, 1, 20)
    assert [r.date_key for r in cal][:2] == [20230101, 20230102]
    assert cal[0].day_of_week == 1  # 2023-01-01 was a Sunday


def test_incremental_load_appends_only_new(spark):
    first = [{"transaction_id": str(i), "customer_id": str(i), "source_file": "f",
              "line_no": i, "date": "2023-01-02"} for i in range(5)]
    run1 = run_silver(bronze_from_raw(raw_frame(spark, first)), RUN)
    from tillstar.plans.silver import PriorState
    prior = PriorState(run1.dims.customers.df, run1.dims.products.df, run1.dims.payments.df,
                       run1.dims.shippings.df, run1.dims.dates.df, run1.fact)
    second = first + [{"transaction_id": "9", "customer_id": "0", "source_file": "g",
                       "line_no": 1, "date": "2022-12-30"},
                      {"transaction_id": "10", "customer_id": "77", "source_file": "g",
                       "line_no": 2, "date": "2023-01-04"}]
    run2 = run_silver(bronze_from_raw(raw_frame(spark, second)), RUN, prior)
    new = {r.transaction_id: r for r in run2.new_fact.collect()}
    assert set(new) == {9, 10}
    customers = {r.customer_id: r.customer_key for r in run2.dims.customers.df.collect()}
    old = {r.customer_id: r.customer_key for r in run1.dims.customers.df.collect()}
    assert all(customers[c] == k for c, k in old.items())
    assert customers["77"] == max(old.values()) + 1
    days = {r.date for r in run2.dims.dates.df.collect()}
    assert dt.date(2022, 12, 30) in days and dt.date(2023, 1, 4) in days
    assert new[9].date_id == 20221230


def test_hot_key_and_copies_keep_one_row(spark):
    # A third of the rows share one transaction id; exact copies of a line
    # (same content, different lines) and a re-delivered file collapse too.
    rows = [{"transaction_id": "42", "date": f"2023-01-{1 + i % 28:02d}",
             "source_file": "hot", "line_no": i} for i in range(30)]
    rows += [{"transaction_id": str(100 + i), "source_file": "a", "line_no": i}
             for i in range(60)]
    rows += [{"transaction_id": str(100 + i), "source_file": "b", "line_no": i}
             for i in range(60)]
    tagged = _tagged(spark, rows)
    kept = quality.dedup_keep_latest(tagged).collect()
    assert len(kept) == 61
    hot = [r for r in kept if r.transaction_id == 42]
    assert len(hot) == 1 and hot[0].transaction_ts == dt.datetime(2023, 1, 28)
    assert {r.source_file for r in kept if r.transaction_id != 42} == {"b"}


def test_results_do_not_depend_on_session_time_zone(spark):
    rows = [{"transaction_id": "1", "date": "2023-01-05 23:30:00", "source_file": "f",
             "line_no": 1}]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    run = run_silver(bronze_from_raw(raw_frame(spark, rows)), RUN)
    assert run.fact.first().date_id == 20230105
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_unknown_sales_find_the_one_customer_with_their_email(spark):
    # Made-up addresses: one owner, two owners, no owner, none at all.
    sales = [("1", "7", "Ann@x.test"), ("2", "7", "ann@x.test"), ("3", "8", "two@x.test"), ("4", "9", "two@x.test"),
             ("5", None, "ANN@x.test"), ("6", None, "two@x.test"), ("7", None, "no@x.test"), ("8", None, "ann@x.test")]
    rows = [{"transaction_id": t, "customer_id": c, "email": e, "source_file": "f", "line_no": int(t)}
            for t, c, e in sales]
    run = run_silver(bronze_from_raw(raw_frame(spark, rows)), RUN)
    key = {r.customer_id: r.customer_key for r in run.dims.customers.df.collect()}["7"]
    got = {tuple(r) for r in match_unknown_customers(run.silver, run.dims.customers).collect()}
    assert got == {(5, "7", key), (8, "7", key), (6, None, None), (7, None, None)}


def test_latest_versions_are_flagged_where_the_rows_lie(spark):
    rows = spark.range(3000).selectExpr(
        "IF(id % 50 = 0, NULL, int(IF(id < 2000, id, id % 700))) AS transaction_id",
        "IF(id % 7 = 0, NULL, timestamp_seconds(id * 7919 % 1000)) AS transaction_ts",
        "concat('file ', id % 3) AS source_file", "id AS line_no")
    found = quality.flag_latest_in_place(rows)
    want = quality.flag_latest(rows).select(*found.columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
    assert found.where("_latest").count() == rows.select("transaction_id").distinct().count()
