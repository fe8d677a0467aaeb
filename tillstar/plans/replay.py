"""Second chances for quarantined sales: rows that were rejected only because
they lack a valid rating move from the reject store to the fact.

The move is planned first: the rows to add and the rejects that remain are
written to ``quarantine/replay``. A run that stops while it moves them is
completed by the next one from there, so no row is lost or added twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.rules import RULES, first_failing_rule
from tillstar.operators.cleanse import derive_total_amount, impute_amount, silver_projection
from tillstar.operators.facts import fact_sales
from tillstar.plans.bronze import Warehouse
from tillstar.plans.pipeline import FACT_TABLE, append_members, read_prior
from tillstar.plans.silver import build_dimensions
from tillstar.session import run_timestamp, stage, use_utc
from tillstar.sources.tables import create_or_append, read_table, write_table

UNRATED = "invalid_ratings"


def replay_unrated(spark: SparkSession, warehouse: Warehouse, batch_id: str,
                   run_ts: _dt.datetime | None = None) -> DataFrame:
    """Recovers the unrated sales of one batch; returns the fact rows added.

    A reject is recovered if it passes all rules but the one on ratings and its
    transaction is not in the fact. Missing prices are filled with means over
    the recovered rows. Existing dimension keys never change.
    """
    use_utc(spark)
    _complete(spark, warehouse)
    rejects = read_table(spark, _store(warehouse, batch_id))
    facts = read_table(spark, warehouse.path(FACT_TABLE))
    if rejects is None or facts is None:
        return spark.createDataFrame([], facts.schema if facts is not None else "transaction_id int")
    passing = first_failing_rule([r for r in RULES if r[0] != UNRATED]).isNull()
    loaded = facts.select("transaction_id").withColumn("_loaded", F.lit(True)).distinct()
    judged = stage(rejects.join(loaded, "transaction_id", "left").withColumn(
        "_recovered", passing & F.col("_loaded").isNull()), "judged")

    recovered = judged.where("_recovered").select(*rejects.columns)
    silver = stage(silver_projection(impute_amount(derive_total_amount(recovered)), run_ts or run_timestamp()), "recovered")
    if silver.isEmpty():
        return facts.limit(0)
    dims = build_dimensions(silver, read_prior(spark, warehouse))
    append_members(dims, warehouse)
    added = stage(fact_sales(silver, dims), "added")
    plan = warehouse.path("quarantine/replay")
    write_table(added, f"{plan}/facts", "overwrite")
    write_table(judged.where("NOT _recovered").select(*rejects.columns), f"{plan}/rejects", "overwrite")
    _note(spark, plan, [batch_id])
    _complete(spark, warehouse)
    return added


def _store(warehouse: Warehouse, batch_id: str) -> str:
    return warehouse.path(f"quarantine/rows/batch_id={batch_id}/error_reason={UNRATED}")


def _note(spark: SparkSession, plan: str, batches: list[str]) -> None:
    """Names the batch whose move is under way, if any."""
    write_table(spark.createDataFrame([(b,) for b in batches], "batch_id string").coalesce(1), f"{plan}/open", "overwrite")


def _complete(spark: SparkSession, warehouse: Warehouse) -> None:
    """Carries out the planned move, or what is left of it."""
    plan = warehouse.path("quarantine/replay")
    open_ = read_table(spark, f"{plan}/open")
    for row in open_.collect() if open_ is not None else ():
        facts = spark.read.parquet(f"{plan}/facts")
        loaded = spark.read.parquet(warehouse.path(FACT_TABLE)).select("transaction_id")
        create_or_append(stage(facts.join(loaded, "transaction_id", "left_anti").select(*facts.columns), "missing"),
                         warehouse.path(FACT_TABLE))
        write_table(spark.read.parquet(f"{plan}/rejects"), _store(warehouse, row["batch_id"]), "overwrite")
        _note(spark, plan, [])
