"""Corrected sales, their totals and replayed rejects, on small made-up rows."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest

from tests.rows import raw_frame
from tillstar.plans import corrections, pipeline, replay
from tillstar.plans.bronze import Warehouse
from tillstar.plans.silver import bronze_from_raw
from tillstar.sources import parts

RUN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


class Stopped(Exception):
    pass


def bronze(spark, *rows):
    return bronze_from_raw(raw_frame(spark, [{"source_file": "f", "line_no": i, **r} for i, r in enumerate(rows)]))


def sale(number, date="2023-01-05", **more):
    return {"transaction_id": str(number), "date": date, **more}


def state(spark, wh):
    return {r.transaction_id: r for r in corrections.read_sales(spark, wh).collect()}


def recounted(spark, wh):
    """The totals counted anew from all stored sales."""
    dims = pipeline.read_prior(spark, wh)
    days = {r.date_key: (r.year, r.month) for r in dims.dates.collect()}
    country = {r.customer_key: r.country for r in dims.customers.collect()}
    category = {r.product_key: r.product_category for r in dims.products.collect()}
    found = {}
    for r in state(spark, wh).values():
        if r.date_id is not None:
            group = (*days[r.date_id], country[r.customer_key], category[r.product_key])
            n, delivered, total = found.get(group, (0, 0, None))
            total = total if r.total_amount is None else (total or 0) + r.total_amount
            found[group] = (n + 1, delivered + (r.order_status == "Delivered"), total)
    return found


def totals(spark, wh):
    return {tuple(r)[:4]: tuple(r)[4:] for r in corrections.read_totals(spark, wh).collect()}


def test_corrections_replace_add_and_keep(spark, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    load = lambda *rows: corrections.correct_sales(spark, bronze(spark, *rows), wh, part_ids=10)
    load(sale(1, order_status="Pending"), sale(2), sale(3, "junk"), sale(25, customer_id="7"), sale(26, total_amount="5.00"))
    first = state(spark, wh)
    assert set(first) == {1, 2, 3, 25, 26} and first[3].transaction_date is None
    load(sale(1, order_status="Delivered", customer_id="8"), sale(2, "2023-01-04", order_status="Pending"),
         sale(3, "2023-02-01"), sale(4))
    second = state(spark, wh)
    assert set(second) == {1, 2, 3, 4, 25, 26}
    assert second[1].order_status == "Delivered" and second[1].customer_key not in (first[1].customer_key, None)
    assert second[2] == first[2]  # the correction was older
    assert second[3].transaction_date == dt.date(2023, 2, 1)
    assert second[25] == first[25] and second[26] == first[26]
    # Only the part with new rows was written again.
    assert [f for f in os.listdir(os.path.join(wh.path("sales"), "data", "load=2")) if "SUCCESS" not in f] == ["part=0"]


def test_a_stopped_load_changes_nothing_until_it_is_repeated(spark, scratch, monkeypatch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    corrections.correct_sales(spark, bronze(spark, sale(1), sale(2)), wh)
    before = state(spark, wh)
    rows = bronze(spark, sale(1, order_status="Pending"), sale(3, customer_id="9"))
    write = parts.write_table

    def stops(df, path, *args, **kwargs):
        if "/loads/" in path:
            raise Stopped
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(parts, "write_table", stops)
    with pytest.raises(Stopped):
        corrections.correct_sales(spark, rows, wh)
    assert state(spark, wh) == before
    monkeypatch.undo()
    corrections.correct_sales(spark, rows, wh)
    after = state(spark, wh)
    assert set(after) == {1, 2, 3} and after[1].order_status == "Pending" and after[2] == before[2]
    ids = [r.customer_id for r in pipeline.read_prior(spark, wh).customers.collect()]
    assert len(ids) == len(set(ids)) == 2


def test_totals_follow_three_loads_one_of_them_repeated(spark, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    loads = [
        [sale(i, f"2023-0{1 + i % 3}-05", customer_id=str(i % 5), country="UK" if i % 5 else "USA") for i in range(30)],
        [sale(3, "2023-06-01"), sale(4, order_status="Pending"), sale(5, "2023-03-06", total_amount=None),
         sale(40, "junk"), sale(41, product_category="Toys", total_amount=None)],
        [sale(41, product_category="Garden"), sale(5, "2023-03-07", total_amount="1.00")],
    ]
    corrections.update_totals(spark, wh)
    assert totals(spark, wh) == {}
    for n in (0, 1, 1, 2):
        corrections.correct_sales(spark, bronze(spark, *loads[n]), wh, part_ids=16)
        if n != 2:  # the last two loads reach the totals together
            corrections.update_totals(spark, wh)
            assert totals(spark, wh) == recounted(spark, wh)
    corrections.update_totals(spark, wh)
    corrections.update_totals(spark, wh)
    got = totals(spark, wh)
    assert got == recounted(spark, wh) and not any(g[3] == "Toys" for g in got)
    assert sum(v[0] for v in got.values()) == 31


def silver_with_rejects(spark, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    rows = [sale(1, amount="4.00"), sale(2, ratings=None, amount=None, customer_id="55"), sale(3, ratings="9", amount="7.00"),
            sale(4, ratings=None, email="bad"), sale(5, email="bad"), sale(6, "2023-01-04"), sale(6, ratings=None, amount="9.00"),
            sale(7, ratings=None, payment_method="Barter")]
    pipeline.silver_job(spark, bronze(spark, *rows), wh, "b1")
    return wh


def outcomes(spark, wh):
    """How often each transaction is a fact or an open reject."""
    facts = spark.read.parquet(wh.path("silver_retail")).select("transaction_id")
    rejects = spark.read.parquet(wh.path("quarantine/rows")).select("transaction_id")
    return Counter(r[0] for r in facts.union(rejects).collect())


WHOLE = {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 2, 7: 1}  # transaction 6 came in two versions


def test_unrated_sales_are_replayed_once(spark, scratch):
    wh = silver_with_rejects(spark, scratch)
    keys = {r.customer_id: r.customer_key for r in pipeline.read_prior(spark, wh).customers.collect()}
    added = {r.transaction_id: r for r in replay.replay_unrated(spark, wh, "b1", RUN).collect()}
    assert set(added) == {2, 3, 6} and {r.ratings for r in added.values()} == {0}
    assert added[2].amount == Decimal("8.0000")  # the mean of the recovered sales
    after = {r.customer_id: r.customer_key for r in pipeline.read_prior(spark, wh).customers.collect()}
    assert after == {**keys, "55": max(keys.values()) + 1} and added[2].customer_key == after["55"]
    assert outcomes(spark, wh) == WHOLE
    assert replay.replay_unrated(spark, wh, "b1").count() == 0 and outcomes(spark, wh) == WHOLE
    assert replay.replay_unrated(spark, wh, "unknown batch").count() == 0


@pytest.mark.parametrize("stop_before", ["quarantine/rows", "open", "silver_retail"])
def test_a_stopped_replay_is_completed(spark, scratch, monkeypatch, stop_before):
    wh = silver_with_rejects(spark, scratch)
    write, append = replay.write_table, replay.create_or_append

    def stops(how):
        def run(df, path, *args, **kwargs):
            if stop_before in path:
                raise Stopped
            return how(df, path, *args, **kwargs)
        return run

    monkeypatch.setattr(replay, "write_table", stops(write))
    monkeypatch.setattr(replay, "create_or_append", stops(append))
    with pytest.raises(Stopped):
        replay.replay_unrated(spark, wh, "b1", RUN)
    monkeypatch.undo()
    replay.replay_unrated(spark, wh, "b1", RUN)
    assert outcomes(spark, wh) == WHOLE
    assert spark.read.parquet(wh.path("silver_retail")).count() == 4
