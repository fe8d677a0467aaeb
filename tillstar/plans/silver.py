"""The Silver job: Bronze rows to the star schema.

Order of steps: cleanse, deduplicate (keep the latest version of each
transaction), reject missing mandatory fields, apply the business rules,
parse line totals, impute unit prices, project to Silver columns, then
build the five dimensions and the sales fact.

The tagged rows (every Bronze row with its outcome) are staged as a Parquet table
in the shared checkpoint folder, because rejects, metrics, five dimensions and
the fact all start from them. What turns an accepted row into a Silver row is
cheap, and each output only does it for the columns that it reads.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators import quality
from tillstar.operators.bronze import to_bronze
from tillstar.operators.cleanse import (
    LINEAGE, clean_transform, derive_total_amount, impute_amount, silver_projection,
)
from tillstar.operators.dimensions import (
    Dimension, dim_customer, dim_date, dim_payment, dim_product, dim_shipping,
)
from tillstar.operators.facts import Dimensions, fact_incremental, fact_sales
from tillstar.operators.reports import Star
from tillstar.session import run_timestamp, stage, use_utc


@dataclass
class PriorState:
    """Warehouse tables left by an earlier load (all optional)."""

    customers: DataFrame | None = None
    products: DataFrame | None = None
    payments: DataFrame | None = None
    shippings: DataFrame | None = None
    dates: DataFrame | None = None
    facts: DataFrame | None = None


@dataclass
class SilverRun:
    """Everything one Silver run produces, as DataFrames."""

    run_ts: _dt.datetime
    tagged: DataFrame      # cleaned rows with ``_latest`` and ``error_reason``
    silver: DataFrame      # accepted rows, Silver columns
    dims: Dimensions       # merged dimensions after this run
    fact: DataFrame        # fact rows of this run's accepted transactions
    new_fact: DataFrame    # the part of ``fact`` not loaded before

    def star(self) -> Star:
        return Star(self.fact, self.dims.customers.df, self.dims.products.df,
                    self.dims.payments.df, self.dims.shippings.df, self.dims.dates.df)

    def deduped(self) -> DataFrame:
        return quality.dedup_keep_latest(self.tagged)

    def rejects(self) -> DataFrame:
        return quality.rejects(self.tagged)

    def dq_metrics(self) -> DataFrame:
        return quality.dq_metrics(self.deduped(), self.silver)


def bronze_from_raw(raw: DataFrame, keep: Sequence[str] = LINEAGE) -> DataFrame:
    """Raw text rows (as a CSV reader returns them) to Bronze shape."""
    return to_bronze(raw, keep)


def tag_rows(bronze: DataFrame, keep: Sequence[str] = LINEAGE,
             tiebreak: Sequence[str] = LINEAGE,
             identity: Sequence[str] = LINEAGE) -> DataFrame:
    """Cleansed Bronze rows with ``_latest`` and ``error_reason``.

    ``identity`` must be unique per Bronze row; ``tiebreak`` orders versions
    of one transaction that share the same time (greatest wins).
    """
    use_utc(bronze.sparkSession)
    if bronze.rdd.getNumPartitions() >= bronze.sparkSession.sparkContext.defaultParallelism:
        return quality.tag_rejects(quality.flag_latest_in_place(
            clean_transform(bronze, keep), tiebreak=tiebreak, identity=identity))
    # A table in few pieces is spread first, to keep all tasks busy. The join that flags the latest versions needs the rows partitioned by
    # identity. Doing it before cleansing costs no further shuffle, and cleansing
    # runs in parallel however the input was split. The search for the latest
    # versions needs few columns and starts from the rows where they lie.
    spread = bronze.repartition(*[F.col(c) for c in identity])
    flagged = quality.flag_latest(clean_transform(spread, keep), tiebreak=tiebreak, identity=identity,
                                  versions=clean_transform(bronze, keep))
    return quality.tag_rejects(flagged)


def accepted_silver(tagged: DataFrame, run_ts) -> DataFrame:
    """Accepted rows finished into Silver rows: line totals parsed, missing
    unit prices imputed from the accepted rows, columns narrowed."""
    survivors = quality.accepted(tagged)
    return silver_projection(impute_amount(derive_total_amount(survivors)), run_ts)


def build_dimensions(silver: DataFrame, prior: PriorState | None = None,
                     as_of: _dt.date | None = None) -> Dimensions:
    """The five dimensions of ``silver`` merged into ``prior``.

    They are independent, so their (small) jobs are submitted from parallel
    driver threads and share the cluster instead of queueing one by one.
    """
    prior = prior or PriorState()
    builds = {
        "customers": lambda: dim_customer(silver, prior.customers),
        "products": lambda: dim_product(silver, prior.products),
        "payments": lambda: dim_payment(silver, prior.payments),
        "shippings": lambda: dim_shipping(silver, prior.shippings),
        "dates": lambda: dim_date(silver, prior.dates, as_of=as_of),
    }
    with ThreadPoolExecutor(max_workers=len(builds)) as pool:
        futures = {name: pool.submit(build) for name, build in builds.items()}
        return Dimensions(**{name: f.result() for name, f in futures.items()})


def run_silver(bronze: DataFrame, run_ts: _dt.datetime | None = None,
               prior: PriorState | None = None, as_of: _dt.date | None = None,
               keep: Sequence[str] = LINEAGE, tiebreak: Sequence[str] = LINEAGE,
               identity: Sequence[str] = LINEAGE) -> SilverRun:
    """Runs the Silver job over ``bronze`` and returns its outputs (lazily,
    apart from the tagged rows and the dimensions)."""
    run_ts = run_ts or run_timestamp()
    tagged = stage(tag_rows(bronze, keep, tiebreak, identity), "tagged")
    silver = accepted_silver(tagged, run_ts)
    dims = build_dimensions(silver, prior, as_of)
    fact = fact_sales(silver, dims)
    new_fact = fact if prior is None or prior.facts is None else fact_incremental(fact, prior.facts)
    return SilverRun(run_ts, tagged, silver, dims, fact, new_fact)


def accepted_only(bronze: DataFrame, run_ts=None, keep: Sequence[str] = LINEAGE) -> DataFrame:
    """Accepted Silver rows only (no dimensions), from a staged table."""
    accepted = stage(quality.accepted(tag_rows(bronze, keep)), "accepted")
    return accepted_silver(accepted, run_ts or run_timestamp())


def monthly_sales(silver: DataFrame) -> DataFrame:
    """Monthly line sales straight from accepted rows: the calendar key of a
    day is the day itself, so grouping by the parsed day's year and month
    equals the star's calendar join."""
    day = F.to_date("transaction_date")
    return (silver.where(F.col("transaction_date").isNotNull())
            .groupBy(F.year(day).alias("year"), F.month(day).alias("month"))
            .agg(F.sum("total_amount").cast("double").alias("total_sales"))
            .orderBy("year", "month"))


__all__ = ["Dimension", "PriorState", "SilverRun", "run_silver", "tag_rows",
           "accepted_silver", "build_dimensions", "bronze_from_raw", "monthly_sales"]
