"""Ready-made plans over a folder of retail tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet file per table (``retail_rows.parquet``, ``landing_files.parquet``,
``prior_customers.parquet`` ...), and returns a DataFrame. Raw rows carry
``source_file`` and ``line_no``, which identify a row and order versions of
a transaction that share the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar import functions as fn
from tillstar.functions import rules
from tillstar.operators import bronze as ops_bronze
from tillstar.operators import facts, history, quality, reports, summaries
from tillstar.operators.cleanse import LINEAGE, clean_transform as clean_rows
from tillstar.operators.cleanse import derive_total_amount as parse_totals
from tillstar.operators.cleanse import impute_amount as impute_rows
from tillstar.operators.dimensions import fill_natural_keys as fill_keys
from tillstar.operators import dimensions as dims_ops
from tillstar.operators.dimensions import merge_dimension, customer_candidates
from tillstar.plans.silver import (
    PriorState, accepted_only, accepted_silver, bronze_from_raw, monthly_sales, run_silver, tag_rows,
)
from tillstar.plans.bronze import Warehouse
from tillstar.plans.pipeline import silver_job
from tillstar.plans.replay import replay_unrated
from tillstar.schema import CONTRACT_COLUMNS, CUSTOMER_COLUMNS, INT_COLUMNS
from tillstar.session import run_timestamp, stage, temporary_folder, use_utc
from tillstar.sources import landing, sinks, tables


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "retail_rows")


def bronze_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze as loaded from the raw rows: integers cast, names stripped."""
    return bronze_from_raw(raw_rows(spark, tables_dir))


def _per_row(spark, tables_dir, **outputs) -> DataFrame:
    raw = raw_rows(spark, tables_dir)
    return raw.select(*LINEAGE, *[expr.alias(name) for name, expr in outputs.items()])


# ---------------------------------------------------------------- columns

def clean_amount(spark, tables_dir):
    return _per_row(spark, tables_dir, amount=fn.clean_amount("amount"))


def normalize_phone(spark, tables_dir):
    return _per_row(spark, tables_dir, phone=fn.normalize_phone("phone"))


def normalize_zipcode(spark, tables_dir):
    return _per_row(spark, tables_dir, zipcode=fn.normalize_zipcode("zipcode"))


def default_product(spark, tables_dir):
    return _per_row(spark, tables_dir, products=fn.default_product("products"))


def default_category(spark, tables_dir):
    return _per_row(spark, tables_dir,
                    product_category=fn.default_category("product_category"))


def default_customer_id(spark, tables_dir):
    return _per_row(spark, tables_dir,
                    customer_id=fn.customer_id_text(fn.parse_int("customer_id")))


def clean_ratings(spark, tables_dir):
    return _per_row(spark, tables_dir, ratings=fn.clean_ratings(fn.parse_int("ratings")))


def clean_age(spark, tables_dir):
    return _per_row(spark, tables_dir, age=fn.clean_age(fn.parse_int("age")))


def map_gender(spark, tables_dir):
    return _per_row(spark, tables_dir, gender=fn.map_gender("gender"))


def map_income(spark, tables_dir):
    return _per_row(spark, tables_dir, income=fn.map_income("income"))


def map_payment(spark, tables_dir):
    return _per_row(spark, tables_dir, payment_method=fn.map_payment("payment_method"))


def parse_multi_format_date(spark, tables_dir):
    return _per_row(spark, tables_dir, transaction_ts=fn.parse_multi_format_date("date"))


def derive_date_id(spark, tables_dir):
    return _per_row(spark, tables_dir,
                    date_id=fn.date_id(fn.parse_multi_format_date("date")))


def fill_defaults(spark, tables_dir):
    return _per_row(spark, tables_dir,
                    feedback=F.coalesce("feedback", F.lit("No Feedback")),
                    product_brand=F.coalesce("product_brand", F.lit("Unknown Brand")),
                    customer_segment=F.coalesce("customer_segment", F.lit("Unknown")))


def cast_int_columns(spark, tables_dir):
    return _per_row(spark, tables_dir, **{c: fn.parse_int(c) for c in INT_COLUMNS})


def strip_name_delimiters(spark, tables_dir):
    return _per_row(spark, tables_dir, name=fn.strip_name_delimiters("name"))


def derive_total_amount(spark, tables_dir):
    return parse_totals(raw_rows(spark, tables_dir)).select(*LINEAGE, "total_amount")


def clean_transform(spark, tables_dir):
    return clean_rows(bronze_rows(spark, tables_dir))


def align_columns(spark, tables_dir):
    return ops_bronze.align_columns(raw_rows(spark, tables_dir), CONTRACT_COLUMNS, LINEAGE)


def add_lineage(spark, tables_dir):
    raw = raw_rows(spark, tables_dir).select(F.col("source_file").alias("file_path"), "line_no")
    return ops_bronze.add_lineage(raw, "file_path", run_timestamp())


# ------------------------------------------------------------------ rules

def rule_invalid_age(spark, tables_dir):
    return _per_row(spark, tables_dir, failed=rules.invalid_age(fn.parse_int("age")))


def rule_negative_amounts(spark, tables_dir):
    return _per_row(spark, tables_dir, failed=rules.negative_amounts(fn.signed_amount("amount")))


def rule_invalid_ratings(spark, tables_dir):
    ratings = fn.clean_ratings(fn.parse_int("ratings"))
    return _per_row(spark, tables_dir, failed=rules.invalid_ratings(ratings))


def rule_invalid_email(spark, tables_dir):
    return _per_row(spark, tables_dir, failed=rules.invalid_email(F.col("email")))


def rule_invalid_gender(spark, tables_dir):
    return _per_row(spark, tables_dir, failed=rules.invalid_gender(fn.map_gender("gender")))


def rule_invalid_income(spark, tables_dir):
    return _per_row(spark, tables_dir, failed=rules.invalid_income(fn.map_income("income")))


def rule_invalid_payment(spark, tables_dir):
    return _per_row(spark, tables_dir,
                    failed=rules.invalid_payment(fn.map_payment("payment_method")))


# ------------------------------------------------------- dedup and checks

def _tagged(spark, tables_dir) -> DataFrame:
    return tag_rows(bronze_rows(spark, tables_dir))


def dedup_keep_latest(spark, tables_dir):
    return quality.dedup_keep_latest(_tagged(spark, tables_dir)).select(
        *LINEAGE, "transaction_id", "transaction_ts")


def duplicate_rejects(spark, tables_dir):
    return quality.duplicate_rejects(_tagged(spark, tables_dir)).select(
        *LINEAGE, "transaction_id", "error_reason")


def reject_mandatory_nulls(spark, tables_dir):
    tagged = _tagged(spark, tables_dir)
    return tagged.where(F.col("error_reason") == quality.MANDATORY_NULL).select(
        *LINEAGE, "error_reason")


def business_rule_cascade(spark, tables_dir):
    """Moves the rows that fail a business rule to a quarantine store, by
    reason, and returns how many each rule rejected."""
    tagged = stage(_tagged(spark, tables_dir), "tagged")
    failed = quality.rejects(tagged).where(
        ~F.col("error_reason").isin(quality.DUPLICATE, quality.MANDATORY_NULL)).drop("_latest")
    sinks.quarantine_rows(failed, _warehouse(spark).path("quarantine/rows"), "retail_rows")
    return quality.rule_reject_counts(tagged)


def batch_reconciliation(spark, tables_dir):
    return quality.reconciliation(_tagged(spark, tables_dir))


def rejects_by_file(spark, tables_dir):
    """Outcome counts per landing file of a Silver run over the raw rows."""
    return quality.outcomes_by_source(_tagged(spark, tables_dir))


def distinct_by_key(spark, tables_dir):
    return quality.distinct_by_key(clean_rows(bronze_rows(spark, tables_dir))).select(
        "transaction_id", *LINEAGE)


def impute_amount(spark, tables_dir):
    survivors = quality.accepted(_tagged(spark, tables_dir))
    return impute_rows(survivors).select("transaction_id", "amount")


def silver_projection(spark, tables_dir):
    return accepted_only(bronze_rows(spark, tables_dir))


def fill_natural_keys(spark, tables_dir):
    silver = silver_projection(spark, tables_dir)
    return fill_keys(silver.select("transaction_id", "product_type", "order_status", "age"),
                     ["product_type", "order_status", "age"])


def monthly_sales_from_raw(spark, tables_dir):
    """One lazy plan that reads only what dates, totals and checks need."""
    sold = parse_totals(quality.accepted(_tagged(spark, tables_dir)))
    return monthly_sales(sold.withColumnRenamed("transaction_ts", "transaction_date"))


# ------------------------------------------------------------------- star

def silver_run(spark, tables_dir, prior: PriorState | None = None):
    return run_silver(bronze_rows(spark, tables_dir), prior=prior)


def dq_metrics(spark, tables_dir):
    tagged = stage(_tagged(spark, tables_dir), "tagged")
    silver = accepted_silver(tagged, run_timestamp())
    return quality.dq_metrics(quality.dedup_keep_latest(tagged), silver)


def dim_customer(spark, tables_dir):
    return dims_ops.dim_customer(silver_projection(spark, tables_dir)).df


def dim_product(spark, tables_dir):
    return dims_ops.dim_product(silver_projection(spark, tables_dir)).df


def dim_payment(spark, tables_dir):
    return dims_ops.dim_payment(silver_projection(spark, tables_dir)).df


def dim_shipping(spark, tables_dir):
    return dims_ops.dim_shipping(silver_projection(spark, tables_dir)).df


def dim_date(spark, tables_dir):
    return dims_ops.dim_date(silver_projection(spark, tables_dir)).df


def dim_initial_load(spark, tables_dir):
    return dim_customer(spark, tables_dir).select("customer_id", "customer_key")


def customer_attribute_versions(spark, tables_dir):
    """Customers with more than one attribute version among accepted rows."""
    silver = accepted_only(bronze_rows(spark, tables_dir))
    return dims_ops.customer_attribute_versions(silver)


def dim_incremental_upsert(spark, tables_dir):
    silver = accepted_only(bronze_rows(spark, tables_dir))
    prior = read_table(spark, tables_dir, "prior_customers")
    return merge_dimension(customer_candidates(silver), ["customer_id"], "customer_key",
                           CUSTOMER_COLUMNS, prior).df


def _fact(spark, tables_dir):
    return silver_run(spark, tables_dir).fact


def lookup_customer_key(spark, tables_dir):
    silver = silver_projection(spark, tables_dir)
    return facts.lookup_customer_key(silver, dims_ops.dim_customer(silver)).select("transaction_id", "customer_key")


def lookup_product_key(spark, tables_dir):
    silver = silver_projection(spark, tables_dir)
    return facts.lookup_product_key(silver, dims_ops.dim_product(silver)).select("transaction_id", "product_key")


def lookup_payment_key(spark, tables_dir):
    silver = silver_projection(spark, tables_dir)
    return facts.lookup_payment_key(silver, dims_ops.dim_payment(silver)).select("transaction_id", "payment_id")


def lookup_shipping_key(spark, tables_dir):
    silver = silver_projection(spark, tables_dir)
    return facts.lookup_shipping_key(silver, dims_ops.dim_shipping(silver)).select("transaction_id", "shipping_id")


def lookup_date_key(spark, tables_dir):
    silver = silver_projection(spark, tables_dir)
    return facts.lookup_date_key(silver, dims_ops.dim_date(silver)).select(
        "transaction_id", "transaction_date", "date_id")


def customer_history(spark, tables_dir):
    """Every version of the customers' attributes with its validity range."""
    silver = silver_projection(spark, tables_dir)
    return history.customer_history(silver, dims_ops.dim_customer(silver))


def unknown_customer_match(spark, tables_dir):
    """Sales without a customer id and the customer their email points to."""
    silver = silver_projection(spark, tables_dir)
    return facts.match_unknown_customers(silver, dims_ops.dim_customer(silver))


def fact_sales(spark, tables_dir):
    return _fact(spark, tables_dir)


def prior_state(spark, tables_dir) -> PriorState:
    names = ("prior_customers", "prior_products", "prior_payments", "prior_shippings",
             "prior_dates", "prior_facts")
    return PriorState(*[read_table(spark, tables_dir, n) for n in names])


def fact_incremental(spark, tables_dir):
    """Appends the sales that a copy of the loaded fact table lacks; returns
    the appended rows."""
    loaded = read_table(spark, tables_dir, "prior_facts")
    new = stage(silver_run(spark, tables_dir, PriorState(facts=loaded)).new_fact, "new-fact")
    target = f"{temporary_folder(spark, 'fact')}/silver_retail"
    tables.create_or_append(loaded.select(*[F.col(f.name).cast(f.dataType) for f in new.schema]), target)
    tables.create_or_append(new, target)
    return new


def silver_incremental_load(spark, tables_dir):
    return silver_run(spark, tables_dir, prior_state(spark, tables_dir)).new_fact


# ---------------------------------------------------------------- reports

def _star(spark, tables_dir) -> reports.SilverStar:
    return reports.SilverStar(accepted_only(bronze_rows(spark, tables_dir)))


def customers_by_age_group(spark, tables_dir):
    return reports.customers_by_age_group(_star(spark, tables_dir))


def customers_by_age_group_approx(spark, tables_dir):
    return reports.customers_by_age_group_approx(_star(spark, tables_dir))


def customers_by_gender(spark, tables_dir):
    return reports.customers_by_gender(_star(spark, tables_dir))


def customers_by_income(spark, tables_dir):
    return reports.customers_by_income(_star(spark, tables_dir))


def customers_by_segment(spark, tables_dir):
    return reports.customers_by_segment(_star(spark, tables_dir))


def sales_daily(spark, tables_dir):
    return reports.sales_daily(_star(spark, tables_dir))


def sales_monthly(spark, tables_dir):
    return reports.sales_monthly(_star(spark, tables_dir))


def sales_yearly(spark, tables_dir):
    return reports.sales_yearly(_star(spark, tables_dir))


def sales_by_month_country(spark, tables_dir):
    return reports.sales_by_month_country(_star(spark, tables_dir))


def brand_performance(spark, tables_dir):
    return reports.brand_performance(_star(spark, tables_dir))


def top_products_by_sales(spark, tables_dir):
    return reports.top_products_by_sales(_star(spark, tables_dir))


def bottom_brands_by_sales(spark, tables_dir):
    return reports.bottom_brands_by_sales(_star(spark, tables_dir))


def shipping_status_counts(spark, tables_dir):
    return reports.shipping_status_counts(_star(spark, tables_dir))


def delivery_success_share(spark, tables_dir):
    return reports.delivery_success_share(_star(spark, tables_dir))


def payment_reliability(spark, tables_dir):
    return reports.payment_reliability(_star(spark, tables_dir))


def loyalty_by_frequency(spark, tables_dir):
    return reports.loyalty_by_frequency(_star(spark, tables_dir))


def loyalty_by_spend(spark, tables_dir):
    return reports.loyalty_by_spend(_star(spark, tables_dir))


def top_products_by_revenue(spark, tables_dir):
    return reports.top_products_by_revenue(_star(spark, tables_dir))


def bottom_products_by_revenue(spark, tables_dir):
    return reports.bottom_products_by_revenue(_star(spark, tables_dir))


def customer_retention(spark, tables_dir):
    """How many customers of each first-purchase month buy again later."""
    return reports.customer_retention(_star(spark, tables_dir))


def products_bought_together(spark, tables_dir):
    """Products that the same customers buy more often than chance would have it."""
    return reports.products_bought_together(_star(spark, tables_dir))


def _settled_rows(spark, tables_dir) -> DataFrame:
    """Bronze with swapped days and months put right by the month column, and
    the day as it would have been booked."""
    raw = raw_rows(spark, tables_dir)
    settled = raw.withColumns({"booked_date": F.to_date(fn.parse_multi_format_date("date")),
                               "date": fn.settle_day_and_month("date", "month")})
    return bronze_from_raw(settled, (*LINEAGE, "booked_date"))


def redated_sales(spark, tables_dir):
    """Loads the star with every sale on its true day; returns that day beside
    the one that the date alone would have given."""
    wh, keep = _warehouse(spark), (*LINEAGE, "booked_date")
    result = silver_job(spark, _settled_rows(spark, tables_dir), wh, "retail_rows", keep=keep)
    booked = quality.accepted(result.run.tagged).select("transaction_id", "booked_date")
    return spark.read.parquet(result.fact_path).join(booked, "transaction_id").select(
        "transaction_id", "transaction_date", "booked_date")


def delivery_times(spark, tables_dir):
    """Days until delivery per shipping method, from all versions of the orders."""
    return reports.delivery_times(clean_rows(_settled_rows(spark, tables_dir)))


def sales_cube(spark, tables_dir):
    """Sales by month, country and category with every subtotal."""
    return summaries.sales_cube(_star(spark, tables_dir))


def active_customers(spark, tables_dir):
    """Customers active within a year up to each month, by age band, from stored
    daily sketches."""
    return summaries.active_customers(stage(summaries.daily_customers(_star(spark, tables_dir)), "daily-customers"))


def star_integrity(spark, tables_dir):
    """Missing, orphaned and repeated keys of the loaded star."""
    prior = prior_state(spark, tables_dir)
    return reports.star_integrity(reports.Star(
        prior.facts, prior.customers, prior.products, prior.payments, prior.shippings, prior.dates))


# ---------------------------------------------------------- landing files

def _landing_files(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def filename_gate(spark, tables_dir):
    return landing.filename_gate(_landing_files(spark, tables_dir))


def normalize_headers(spark, tables_dir):
    return landing.normalize_headers(_landing_files(spark, tables_dir))


def schema_drift_check(spark, tables_dir):
    return landing.schema_drift_check(_landing_files(spark, tables_dir))


def incremental_files(spark, tables_dir):
    return landing.incremental_files(_landing_files(spark, tables_dir),
                                     read_table(spark, tables_dir, "ingest_ledger"))


def skip_empty_files(spark, tables_dir):
    """CSV files directly in landing/ with a header and no data line."""
    files = _landing_files(spark, tables_dir)
    csv = files.where(landing.in_folder(F.col("file_path"))
                      & F.col("file_name").endswith(".csv") & F.col("header").isNotNull())
    loaded = raw_rows(spark, tables_dir).select(F.col("source_file").alias("file_path")).distinct()
    return csv.join(loaded, "file_path", "left_anti").select("file_path")


def add_missing_columns(spark, tables_dir):
    """Rows of valid-named landing files whose header lacks contract columns,
    padded: present columns typed as declared, absent ones typed nulls."""
    files = _landing_files(spark, tables_dir)
    names = landing.header_columns(F.col("header"))
    drift = landing.schema_drift(names)
    lacking = files.where(landing.in_folder(F.col("file_path"))
                          & landing.valid_file_name(F.col("file_name"))
                          & F.col("header").isNotNull()
                          & (F.size(drift["missing"]) > 0)).select(
        F.col("file_path").alias("source_file"), names.alias("_names"))
    rows = raw_rows(spark, tables_dir).join(lacking, "source_file")
    present = rows.select(*LINEAGE, *[
        F.when(F.array_contains("_names", c), F.col(c)).alias(c) for c in CONTRACT_COLUMNS])
    return ops_bronze.add_missing_columns(present, LINEAGE)


# ------------------------------------------------------------------ sinks

def _warehouse(spark) -> Warehouse:
    return Warehouse(temporary_folder(spark, "warehouse"))


def _silver_job(spark, tables_dir, warehouse: Warehouse, batch_id: str = "retail_rows"):
    return silver_job(spark, bronze_rows(spark, tables_dir), warehouse, batch_id)


def silver_build(spark, tables_dir):
    """Runs the Silver job into a fresh warehouse; returns the fact table
    read back from storage."""
    wh = _warehouse(spark)
    result = _silver_job(spark, tables_dir, wh)
    return spark.read.parquet(result.fact_path)


def silver_build_rerun(spark, tables_dir):
    """Runs the Silver job twice on the same batch; returns the reject store
    after the second run (transaction_id, error_reason)."""
    wh = _warehouse(spark)
    _silver_job(spark, tables_dir, wh)
    _silver_job(spark, tables_dir, wh)
    return spark.read.parquet(wh.path("quarantine/rows")).select("transaction_id", "error_reason")


def quarantine_replay(spark, tables_dir):
    """Loads the star, then moves sales that only lack a rating from the reject
    store into the fact; returns the fact rows added."""
    wh = _warehouse(spark)
    _silver_job(spark, tables_dir, wh)
    return replay_unrated(spark, wh, "retail_rows")


def quarantine_sink(spark, tables_dir):
    wh = _warehouse(spark)
    _silver_job(spark, tables_dir, wh)
    return spark.read.parquet(wh.path("quarantine/rows")).select("transaction_id", "error_reason")


def error_records_json(spark, tables_dir):
    wh = _warehouse(spark)
    _silver_job(spark, tables_dir, wh)
    return spark.read.parquet(wh.path("silver_errors")).select(
        "transaction_id", "row_json", "error_reason")


def create_or_append(spark, tables_dir):
    """First load creates the fact table, an empty load changes nothing,
    a third load appends the same rows again."""
    fact = silver_run(spark, tables_dir).fact
    target = f"{temporary_folder(spark, 'fact')}/silver_retail"
    tables.create_or_append(fact, target)
    tables.create_or_append(fact.limit(0), target)
    tables.create_or_append(fact, target)
    return spark.read.parquet(target)


def dq_report_sink(spark, tables_dir):
    wh = _warehouse(spark)
    _silver_job(spark, tables_dir, wh)
    return spark.read.parquet(wh.path("dq_report"))
