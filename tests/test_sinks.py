"""Warehouse writes: Silver job reruns, create-or-append, reject stores,
metrics and JDBC round trips."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.rows import raw_frame
from tillstar.plans.bronze import Warehouse
from tillstar.plans.pipeline import silver_job
from tillstar.plans.silver import bronze_from_raw
from tillstar.sources import sinks, tables
from tillstar.sources.sinks import error_records

ROWS = [
    {"transaction_id": "1", "source_file": "f", "line_no": 1},
    {"transaction_id": "1", "date": "2023-02-01", "source_file": "f", "line_no": 2},
    {"transaction_id": "2", "email": "bad", "source_file": "f", "line_no": 3},
    {"transaction_id": None, "source_file": "f", "line_no": 4},
    {"transaction_id": "3", "customer_id": "7", "source_file": "f", "line_no": 5},
]


def test_silver_rerun_replaces_rejects_and_appends_nothing(spark, scratch):
    wh = Warehouse(os.path.join(scratch, "wh"))
    bronze = bronze_from_raw(raw_frame(spark, ROWS))
    t1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    first = silver_job(spark, bronze, wh, "batch-1", t1)
    fact1 = sorted(tuple(r) for r in spark.read.parquet(first.fact_path).collect())
    silver_job(spark, bronze, wh, "batch-1", t2)
    fact2 = sorted(tuple(r) for r in spark.read.parquet(first.fact_path).collect())
    assert fact1 == fact2 and len(fact1) == 2
    for table in ("silver_customer", "silver_product", "silver_payment", "silver_shipping",
                  "silver_date"):
        df = spark.read.parquet(wh.path(table))
        assert df.count() == df.distinct().count()
    rejects = sorted((r.error_reason, r.transaction_id or 0)
                     for r in spark.read.parquet(wh.path("quarantine/rows")).collect())
    assert rejects == [("duplicate_transaction", 1), ("invalid_email", 2),
                       ("mandatory_null", 0)]
    dq = spark.read.parquet(wh.path("dq_report"))
    assert dq.count() == 20 and dq.select("run_ts").distinct().count() == 2
    csvs = [n for n in os.listdir(wh.path("dq_csv")) if n.startswith("dq_")]
    assert len(csvs) == 2


def test_error_records_pack_other_columns(spark):
    df = spark.createDataFrame([(1, "a", None, 2.5, "duplicate_transaction")],
                               "transaction_id int, s string, n string, x double, "
                               "error_reason string")
    row = error_records(df).first()
    assert json.loads(row.row_json) == {"s": "a", "x": 2.5}


def test_create_or_append(spark, scratch):
    target = os.path.join(scratch, "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert tables.create_or_append(df, target)
    assert not tables.create_or_append(df.limit(0), target)
    assert tables.create_or_append(df, target)
    assert spark.read.parquet(target).count() == 4
    assert tables.read_table(spark, os.path.join(scratch, "absent")) is None


def test_read_table_propagates_other_errors(spark, scratch):
    path = os.path.join(scratch, "not-parquet")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.parquet"), "w") as fh:
        fh.write("made-up bytes that are not parquet")
    with pytest.raises(Exception) as info:
        tables.read_table(spark, path).collect()
    assert not isinstance(info.value, AnalysisException) or "PATH_NOT_FOUND" not in str(info.value)


def test_error_json_round_trips_the_rejected_rows(spark, scratch):
    from pyspark.sql import functions as F

    from tillstar.operators import quality
    from tillstar.plans.silver import tag_rows

    tagged = tag_rows(bronze_from_raw(raw_frame(spark, ROWS)))
    rejected = quality.rejects(tagged).drop("_latest").where(
        F.col("error_reason").isin("duplicate_transaction", "mandatory_null"))
    records = error_records(rejected)
    schema = rejected.drop("transaction_id", "error_reason").schema
    parsed = records.select("transaction_id", F.from_json("row_json", schema).alias("r"),
                            "error_reason").select("transaction_id", "r.*", "error_reason")
    assert parsed.select(*rejected.columns).exceptAll(rejected).count() == 0
    assert rejected.exceptAll(parsed.select(*rejected.columns)).count() == 0
    assert all("null" not in r.row_json for r in records.collect())


def test_quarantine_rerun_leaves_only_new_rejects(spark, scratch):
    path = os.path.join(scratch, "rejects")
    rejects = spark.createDataFrame([(1, "a"), (2, "b")], "transaction_id int, error_reason string")
    sinks.quarantine_rows(rejects, path, "x")
    sinks.quarantine_rows(rejects, path, "y")
    sinks.quarantine_rows(rejects.where("transaction_id = 1").withColumn("error_reason", F.lit("c")), path, "x")
    rows = {(r.batch_id, r.transaction_id, r.error_reason) for r in spark.read.parquet(path).collect()}
    assert rows == {("x", 1, "c"), ("y", 1, "a"), ("y", 2, "b")}
    sinks.quarantine_rows(rejects.limit(0), path, "x")
    assert spark.read.parquet(path).where("batch_id = 'x'").count() == 0
