"""Jobs that write the warehouse: the Silver job with its sinks, and the
scheduled run from landing files to the star.

Warehouse layout (Parquet folders below one root):

=====================  =====================================================
``bronze``             raw rows, partitioned by ingestion batch
``ingestion_log``      one audit row per new landing file and run
``ingest_ledger``      finished (file_path, modified_at) pairs
``silver_customer`` …  the five dimensions, insert-only
``silver_retail``      the sales fact, insert-only
``quarantine/rows``    rejected rows at full width, by batch and reason
``quarantine/files``   copies of rejected landing files
``silver_errors``      duplicate and mandatory-field rejects as JSON rows
``dq_report``          data-quality metrics with the run time
``dq_csv``             one header CSV of metrics per run
``silver_batches``     Bronze batches whose rows have reached the star
=====================  =====================================================
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators import quality
from tillstar.operators.cleanse import LINEAGE
from tillstar.operators.facts import Dimensions
from tillstar.plans.bronze import Warehouse, committed_bronze, ingest_landing, read_bronze
from tillstar.plans.silver import PriorState, SilverRun, run_silver
from tillstar.session import run_timestamp, stage
from tillstar.sources import sinks
from tillstar.sources.tables import create_or_append, read_table, write_table

DIMENSION_TABLES = {
    "customers": "silver_customer",
    "products": "silver_product",
    "payments": "silver_payment",
    "shippings": "silver_shipping",
    "dates": "silver_date",
}
FACT_TABLE = "silver_retail"


@dataclass
class SilverJobResult:
    run: SilverRun
    batch_id: str
    fact_path: str
    appended: DataFrame    # the fact rows this run appended (staged)


def read_prior(spark: SparkSession, warehouse: Warehouse) -> PriorState:
    """Existing dimensions and fact of the warehouse (None where absent)."""
    t = {k: read_table(spark, warehouse.path(v)) for k, v in DIMENSION_TABLES.items()}
    return PriorState(facts=read_table(spark, warehouse.path(FACT_TABLE)), **t)


def append_members(dims: Dimensions, warehouse: Warehouse) -> None:
    """Appends the members that a run added to the stored dimensions. The tables
    are independent, so they are written side by side."""
    with ThreadPoolExecutor(max_workers=len(DIMENSION_TABLES)) as pool:
        list(pool.map(lambda item: create_or_append(getattr(dims, item[0]).added, warehouse.path(item[1])),
                      DIMENSION_TABLES.items()))


def silver_job(spark: SparkSession, bronze: DataFrame, warehouse: Warehouse,
               batch_id: str, run_ts: _dt.datetime | None = None,
               as_of: _dt.date | None = None, keep: Sequence[str] = LINEAGE,
               tiebreak: Sequence[str] = LINEAGE,
               identity: Sequence[str] = LINEAGE) -> SilverJobResult:
    """Runs the Silver job over ``bronze`` and writes its outputs.

    Dimensions append only members they lack; the fact appends only
    transactions not loaded before (materialised before the append, since
    they were found by an anti join against the same table). Rejects are
    written per ``batch_id`` with partition overwrite, so rerunning a batch
    replaces its rejects; metrics are appended per run.
    """
    run_ts = run_ts or run_timestamp()
    prior = read_prior(spark, warehouse)
    run = run_silver(bronze, run_ts, prior, as_of, keep, tiebreak, identity)
    append_members(run.dims, warehouse)
    fact_path = warehouse.path(FACT_TABLE)
    appended = stage(run.new_fact, "new-fact")
    create_or_append(appended, fact_path)

    rejected = run.rejects().drop("_latest")
    sinks.quarantine_rows(rejected, warehouse.path("quarantine/rows"), batch_id)
    record_rejects = rejected.where(
        F.col("error_reason").isin(quality.DUPLICATE, quality.MANDATORY_NULL))
    sinks.write_error_records(record_rejects, warehouse.path("silver_errors"), batch_id)
    sinks.write_dq_report(run.dq_metrics(), warehouse.path("dq_report"),
                          warehouse.path("dq_csv"), run_ts)
    return SilverJobResult(run, batch_id, fact_path, appended)


def landing_to_star(spark: SparkSession, landing_root: str, warehouse: Warehouse,
                    run_ts: _dt.datetime | None = None, folder: str = "landing",
                    as_of: _dt.date | None = None) -> SilverJobResult | None:
    """One scheduled run: ingest new landing files into Bronze, then bring
    every Bronze batch into the star that has not reached it, also those that
    an earlier run left behind. Returns None when there is none.

    Several waiting batches are handled as one, under the name of the oldest,
    so a repeated attempt replaces the rejects of the one that failed.

    Versions with equal times are ordered by file name, then by line; a file
    that was sent again under its name wins over its earlier delivery.
    """
    run_ts = run_ts or run_timestamp()
    ingest_landing(spark, landing_root, warehouse, run_ts, folder)
    bronze = committed_bronze(spark, warehouse)
    if bronze is None:
        return None
    done = read_table(spark, warehouse.path("silver_batches"), T.StructType([T.StructField("ingest_batch", T.StringType())]))
    waiting = bronze.join(done, "ingest_batch", "left_anti")
    batches = [r[0] for r in waiting.select("ingest_batch").distinct().orderBy("ingest_batch").collect()]
    if not batches:
        return None
    lineage = (*LINEAGE, "ingest_batch")
    result = silver_job(spark, waiting, warehouse, batches[0], run_ts, as_of,
                        keep=lineage, tiebreak=lineage, identity=lineage)
    write_table(spark.createDataFrame([(b,) for b in batches], "ingest_batch string"),
                warehouse.path("silver_batches"), "append")
    return result


def read_fact(spark: SparkSession, warehouse: Warehouse) -> DataFrame | None:
    return read_table(spark, warehouse.path(FACT_TABLE))


__all__ = ["silver_job", "landing_to_star", "read_prior", "read_fact", "read_bronze",
           "Warehouse", "SilverJobResult"]
