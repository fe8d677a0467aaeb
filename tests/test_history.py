"""Customer versions, the sales cube and sketches of active customers."""

import datetime as dt
import os

from tests.compare import duckdb_connection
from tests.rows import raw_frame
from tillstar.operators import reports, summaries
from tillstar.operators.dimensions import dim_customer
from tillstar.operators.history import customer_history
from tillstar.plans import reference_sql, retail
from tillstar.plans.silver import accepted_only, bronze_from_raw


def silver(spark, rows):
    return accepted_only(bronze_from_raw(raw_frame(spark, [
        {"transaction_id": str(i), "source_file": "f", "line_no": i, **r} for i, r in enumerate(rows)])))


def test_versions_with_a_return_to_earlier_values(spark):
    sales = [("1", "A", "2023-01-01 08:00:00"), ("1", "A", "2023-01-01 09:00:00"), ("1", "A", "2023-01-03 08:00:00"),
             ("1", "B", "2023-01-03 09:00:00"), ("1", "B", "2023-01-07 08:00:00"), ("1", "A", "2023-01-07 08:00:00"),
             ("1", "Z", "junk"), ("2", "A", "junk"), ("2", "B", "junk"), ("3", None, "2023-01-01")]
    rows = silver(spark, [{"customer_id": c, "city": city, "date": d} for c, city, d in sales])
    got = {(r.customer_id, r.version): (r.city, r.valid_from, r.valid_to, r.is_current)
           for r in customer_history(rows, dim_customer(rows)).collect()}
    at = lambda day, hour: dt.datetime(2023, 1, day, hour)
    assert got == {("1", 1): ("A", at(1, 8), at(3, 9), False), ("1", 2): ("B", at(3, 9), at(7, 8), False),
                   ("1", 3): ("A", at(7, 8), None, True), ("2", 1): ("B", None, None, True),
                   ("3", 1): ("unknown", at(1, 0), None, True)}


def test_one_very_large_customer(spark):
    # Three sales a day; the city changes every 7 sales, so within and between days.
    rows = silver(spark, [{"customer_id": "1", "city": f"c{i // 7 % 2}", "date": f"202{i // 900}-{1 + i // 75 % 12:02d}-{1 + i // 3 % 25:02d} 0{i % 3}:00:00"}
                          for i in range(2700)])
    history = customer_history(rows, dim_customer(rows)).orderBy("version").collect()
    assert [r.version for r in history] == list(range(1, 2700 // 7 + 2))
    assert all(a.valid_to == b.valid_from and a.city != b.city for a, b in zip(history, history[1:]))
    plan = customer_history(rows, dim_customer(rows))._jdf.queryExecution().toString()
    assert "windowspecdefinition(customer_id#" in plan  # over one row a day
    current, customer = history[-1], dim_customer(rows).df.first()
    assert (current.city, current.customer_key) == (customer.city, customer.customer_key)


def test_cube_keeps_missing_dates_apart_from_totals(spark):
    sales = [("1", "UK", "Toys", "2023-01-05", "1.00"), ("1", "UK", "Toys", "2023-01-06", "2.00"),
             ("2", "UK", "Books", "junk", "4.00"), ("3", "USA", "Toys", "2023-02-01", None)]
    star = reports.SilverStar(silver(spark, [
        {"customer_id": c, "country": land, "product_category": kind, "date": d, "total_amount": t} for c, land, kind, d, t in sales]))
    got = {tuple(r)[:7]: tuple(r)[7:] for r in summaries.sales_cube(star).collect()}
    assert len(got) == 3 + 3 + 3 + 3 + 3 + 2 + 2 + 1
    assert got[False, False, False, None, None, None, None] == (4, 3, 7.0)
    assert got[True, False, False, None, None, None, None] == (1, 1, 4.0)
    assert got[True, True, False, 2023, 1, "UK", None] == (2, 1, 3.0)
    assert got[False, True, True, None, None, "USA", "Toys"] == (1, 1, None)


def test_active_customers_come_close_to_exact_counts(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    want = {r[:3]: r[3] for r in duckdb_connection(tables).execute(reference_sql.EXACT_ACTIVE_CUSTOMERS_SQL).fetchall()}
    got = {tuple(r)[:3]: r.customers for r in retail.active_customers(spark, tables).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in want.items())


def test_sketches_answer_any_range(spark):
    rows = [{"customer_id": str(i % 700), "age": "15" if i % 700 < 200 else "40", "date": f"2023-01-{1 + i % 28:02d}"} for i in range(3000)]
    daily = summaries.daily_customers(reports.SilverStar(silver(spark, rows)))
    for first, last in ((1, 28), (3, 9), (20, 20)):
        exact = {("Teen" if young else "Adult"): len({i % 700 for i in range(3000) if first <= 1 + i % 28 <= last and (i % 700 < 200) == young})
                 for young in (True, False)}
        found = summaries.customers_between(daily, dt.date(2023, 1, first), dt.date(2023, 1, last)).collect()
        assert all(abs(r.customers - exact[r.age_group]) <= max(1, 0.05 * exact[r.age_group]) for r in found) and len(found) == 2
