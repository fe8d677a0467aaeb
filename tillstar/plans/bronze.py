"""The Bronze job: new landing CSV files into the Bronze table.

One run:

1. lists the landing folder and keeps ``.csv`` files whose (path, time) is
   not in the ingestion ledger;
2. reads each new file's header and judges its name and its columns;
3. scans accepted files together, apart for each number of columns, binds
   columns by name, numbers each file's lines, casts the integer columns, strips name
   delimiters and stamps lineage;
4. appends the rows to Bronze (one write per scan; files that cannot be read
   do not stop the others);
5. copies rejected files to quarantine (bad names; missing columns; a copy
   of files with extra columns, whose contract columns still load);
6. appends one audit row per new file with true row counts, then records
   finished files in the ledger. Files whose processing failed are not
   recorded, so the next run retries them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators.bronze import add_lineage, to_bronze
from tillstar.schema import BRONZE_COLUMNS, bronze_schema
from tillstar.session import materialize, run_timestamp, use_utc
from tillstar.sources import landing
from tillstar.sources.sinks import batch_label
from tillstar.sources.tables import read_table, write_table

BATCH_COLUMN = "ingest_batch"

AUDIT_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("errors", T.IntegerType()),
    T.StructField("message", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("run_ts", T.TimestampType()),
])


@dataclass
class Warehouse:
    """Table locations below one warehouse folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def audit(self) -> str:
        return self.path("ingestion_log")

    @property
    def ledger(self) -> str:
        return self.path("ingest_ledger")

    @property
    def quarantine_files(self) -> str:
        return self.path("quarantine/files")


@dataclass
class IngestReport:
    run_ts: _dt.datetime
    batch: str
    files: int            # new CSV files seen
    failed: list[str]     # paths whose processing failed (retried next run)


def committed_bronze(spark: SparkSession, warehouse: Warehouse) -> DataFrame | None:
    """Bronze rows, with their batch, of finished ingestion runs. A run counts
    once its files are in the ledger; rows of a run that stopped earlier are
    ignored, since the next run loads the same files again."""
    table = read_table(spark, warehouse.bronze)
    if table is None:
        return None
    use_utc(spark)
    ledger = read_table(spark, warehouse.ledger, landing.LEDGER_SCHEMA)
    finished = ledger.select(F.date_format("finished_at", "yyyyMMdd'T'HHmmssSSSSSS'Z'").alias(BATCH_COLUMN)).distinct()
    return table.join(finished, BATCH_COLUMN, "left_semi")


def read_bronze(spark: SparkSession, warehouse: Warehouse, *more: str) -> DataFrame:
    """The committed Bronze rows. ``more`` names further columns: ``line_no``,
    the row's line in its file, and ``ingest_batch``."""
    table = committed_bronze(spark, warehouse)
    if table is None:
        kinds = {"line_no": T.LongType()}
        return spark.createDataFrame([], T.StructType(
            [*bronze_schema().fields, *(T.StructField(c, kinds.get(c, T.StringType())) for c in more)]))
    return table.select(*BRONZE_COLUMNS, *more)


def ingest_landing(spark: SparkSession, landing_root: str, warehouse: Warehouse,
                   run_ts: _dt.datetime | None = None, folder: str = "landing",
                   on_missing: str = "quarantine", only_paths: Sequence[str] | None = None,
                   manifest: DataFrame | None = None) -> IngestReport:
    """Runs one Bronze ingestion (see the module docstring).

    ``on_missing='pad'`` loads files lacking contract columns with typed
    nulls instead of quarantining them. ``only_paths`` restricts the run to
    some of the new files (the rest stay new for the next run).
    ``manifest`` replaces the folder listing (file_path, file_name,
    modified_at), e.g. for a file stream's micro-batch.
    """
    use_utc(spark)
    run_ts = run_ts or run_timestamp()
    batch = batch_label(run_ts)
    if manifest is None:
        manifest = landing.list_landing_files(spark, landing_root, folder)
    ledger = read_table(spark, warehouse.ledger, landing.LEDGER_SCHEMA)
    new = landing.incremental_files(manifest, ledger, folder)
    if only_paths is not None:
        chosen = spark.createDataFrame([(p,) for p in only_paths], "file_path string").distinct()
        new = new.join(chosen, "file_path", "left_semi")

    drift = landing.schema_drift(landing.header_columns(F.col("header")))
    judged = materialize(landing.read_headers(new, landing_root).withColumns({
        "valid_name": landing.valid_file_name(F.col("file_name")),
        "missing": drift["missing"],
        "extra": drift["extra"],
    }))
    # The new-file manifest is file metadata (one row per file), which the
    # driver needs anyway to plan the scans.
    decisions = judged.where(F.col("header").isNotNull()).select(
        "file_path", "file_name", "header", "valid_name", "missing", "extra").collect()
    failed = {r["file_path"]: r["read_error"] for r in judged.where("read_error IS NOT NULL")
              .select("file_path", "read_error").collect()}
    if not decisions and not failed:
        return IngestReport(run_ts, batch, 0, [])  # nothing new: write nothing

    readable = [d for d in decisions if d["valid_name"]]
    loadable = [d for d in readable if not d["missing"] or on_missing == "pad"]
    failed |= _load(spark, landing_root, warehouse, batch, run_ts,
                    [(d["file_path"], d["header"]) for d in loadable])

    quarantined = [d for d in decisions if not d["valid_name"]
                   or d["missing"] or d["extra"]]
    _quarantine(spark, landing_root, warehouse, quarantined, judged)

    counts = _row_counts(spark, landing_root, warehouse, batch, judged, readable, loadable,
                         on_missing)
    _write_audit(judged, counts, warehouse, run_ts, failed, on_missing)
    done = judged.where(F.col("header").isNotNull() & ~F.col("file_path").isin(list(failed)))
    write_table(done.select("file_path", "modified_at",
                            F.lit(run_ts).cast("timestamp").alias("finished_at")),
                warehouse.ledger, "append")
    return IngestReport(run_ts, batch, len(decisions) + sum(p not in {d["file_path"] for d in decisions} for p in failed), sorted(failed))


def _load(spark, root, warehouse, batch, run_ts, files) -> dict[str, str]:
    """Appends the files to Bronze; returns those that cannot be read, with the
    error. Files that fail together are halved until only these remain."""
    groups = landing.scan_csv_groups(spark, root, files)
    loaded: set[str] = set()
    while True:
        try:
            paths, rows = next(groups)
        except StopIteration:
            return {}
        except Exception as error:
            left = [f for f in files if f[0] not in loaded]
            if landing.can_read(spark, root, left):
                raise  # the files are readable, so the storage is at fault
            if len(left) == 1:
                return {left[0][0]: str(error).split("\n", 1)[0][:500]}
            half = len(left) // 2
            return (_load(spark, root, warehouse, batch, run_ts, left[:half])
                    | _load(spark, root, warehouse, batch, run_ts, left[half:]))
        staged = add_lineage(to_bronze(rows, keep=("file_path", "line_no")), "file_path", run_ts)
        write_table(staged.select(*BRONZE_COLUMNS, "line_no", F.lit(batch).alias(BATCH_COLUMN)),
                    warehouse.bronze, "append", (BATCH_COLUMN,))
        loaded.update(paths)


def _quarantine(spark, root, warehouse, quarantined, judged) -> None:
    if not quarantined:
        return
    bad_name = judged.where(~F.col("valid_name") & F.col("header").isNotNull())
    bad_schema = judged.where(F.col("valid_name") & F.col("header").isNotNull()
                              & ((F.size("missing") > 0) | (F.size("extra") > 0)))
    landing.copy_files(bad_name, root, f"{warehouse.quarantine_files}/invalid_name").collect()
    landing.copy_files(bad_schema, root, f"{warehouse.quarantine_files}/bad_schema").collect()


def _row_counts(spark, root, warehouse, batch, judged, readable, loadable,
                on_missing) -> DataFrame:
    """(file_path, rows_read, rows_written) of this run. Rows written are
    counted from the Bronze batch just written; files not loaded are
    counted by a scan that reads no column values."""
    written = (read_table(spark, warehouse.bronze)
               if loadable else None)
    schema = "file_path string, rows_read long, rows_written long"
    parts = []
    if written is not None:
        per_file = (written.where(F.col(BATCH_COLUMN) == batch)
                    .groupBy("source_file").agg(F.count(F.lit(1)).alias("n")))
        load_ok = F.col("valid_name") & F.col("header").isNotNull()
        if on_missing != "pad":
            load_ok = load_ok & (F.size("missing") == 0)
        names = judged.where(load_ok).select(
            "file_path", F.col("file_name").alias("source_file"))
        parts.append(names.join(per_file, "source_file", "left").select(
            "file_path", F.coalesce("n", F.lit(0)).cast("long").alias("rows_read"),
            F.coalesce("n", F.lit(0)).cast("long").alias("rows_written")))
    skipped = [d for d in readable if d["missing"]] if on_missing != "pad" else []
    if skipped:
        scan = landing.scan_csv(spark, root, [(d["file_path"], d["header"]) for d in skipped])
        parts.append(scan.groupBy("file_path").agg(
            F.count(F.lit(1)).cast("long").alias("rows_read"),
            F.lit(0).cast("long").alias("rows_written")))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_audit(judged, counts, warehouse, run_ts, failed, on_missing) -> None:
    drifted = (F.size("missing") > 0) | (F.size("extra") > 0)
    drift_message = F.concat(
        F.lit("Schema mismatch; missing: ["), F.array_join("missing", ", "),
        F.lit("]; extra: ["), F.array_join("extra", ", "), F.lit("]"))
    rows = (judged.where(F.col("header").isNotNull() | F.col("read_error").isNotNull())
            .join(counts, "file_path", "left"))
    is_failed = F.col("file_path").isin(list(failed)) if failed else F.lit(False)
    error = F.create_map(*[F.lit(x) for pair in failed.items() for x in pair])[F.col("file_path")] if failed else F.lit("")
    loaded_missing = F.lit(on_missing == "pad")
    audit = rows.select(
        F.col("file_name").alias("source_file"),
        F.when(F.col("valid_name"), F.coalesce("rows_read", F.lit(0))).otherwise(0)
        .cast("long").alias("rows_read"),
        F.when(is_failed | ~F.col("valid_name"), 0)
        .when((F.size("missing") > 0) & ~loaded_missing, 0)
        .otherwise(F.coalesce("rows_written", F.lit(0))).cast("long").alias("rows_written"),
        F.when(is_failed | ~F.col("valid_name") | drifted, 1).otherwise(0)
        .cast("int").alias("errors"),
        F.when(is_failed, F.concat(F.lit("Failed: "), error))
        .when(~F.col("valid_name"), F.lit("Invalid filename"))
        .when(drifted, drift_message).otherwise(F.lit("OK")).alias("message"),
        "file_path",
        F.lit(run_ts).cast("timestamp").alias("run_ts"),
    )
    write_table(audit, warehouse.audit, "append")


def read_audit(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return read_table(spark, warehouse.audit, AUDIT_SCHEMA)


def read_ledger(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return read_table(spark, warehouse.ledger, landing.LEDGER_SCHEMA)


def watermark(ledger: DataFrame) -> DataFrame:
    """The latest finished modification time in the ledger."""
    return ledger.agg(F.max("modified_at").alias("watermark"))
