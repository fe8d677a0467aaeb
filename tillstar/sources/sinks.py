"""Reject stores and the data-quality report sink."""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.sources.files import write_text

from tillstar.sources.tables import write_table


def batch_label(run_ts: _dt.datetime) -> str:
    return run_ts.astimezone(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") \
        if run_ts.tzinfo else run_ts.strftime("%Y%m%dT%H%M%S%fZ")


def quarantine_rows(rejects: DataFrame, path: str, batch_id: str) -> None:
    """Rejected rows at full width, partitioned by batch and reason. A rerun
    of the same batch replaces all its rows, also when it has fewer reasons
    or no rejects left."""
    write_table(rejects, f"{path}/batch_id={batch_id}", "overwrite", ("error_reason",))


def error_records(rejects: DataFrame, key: str = "transaction_id") -> DataFrame:
    """(key, row_json, error_reason): every other column packed as JSON.
    Null fields are left out of the JSON object."""
    rest = [c for c in rejects.columns if c not in (key, "error_reason")]
    return rejects.select(key, F.to_json(F.struct(*rest)).alias("row_json"), "error_reason")


def write_error_records(rejects: DataFrame, path: str, batch_id: str) -> None:
    write_table(error_records(rejects), f"{path}/batch_id={batch_id}", "overwrite")


def write_dq_report(metrics: DataFrame, table_path: str, csv_folder: str,
                    run_ts: _dt.datetime) -> str:
    """Appends the run's metrics with its ``run_ts`` to the metrics table and
    writes them as one header CSV file named ``dq_<run timestamp>.csv``.
    Returns the file written."""
    stamped = metrics.withColumn("run_ts", F.lit(run_ts).cast("timestamp"))
    write_table(stamped, table_path, "append")
    target = f"{csv_folder.rstrip('/')}/dq_{batch_label(run_ts)}.csv"
    lines = metrics.select(F.concat_ws(",", "metric_name", F.col("metric_value").cast("string"))
                           .alias("line"))

    def write_csv(batches):
        # The ten metric rows of one run, gathered by coalesce(1) into one
        # task so they land in one file of the requested name.
        body = [line for pdf in batches for line in pdf["line"]]
        write_text(target, "metric_name,metric_value\n" + "".join(f"{b}\n" for b in body))
        yield pd.DataFrame({"written": [len(body)]})

    lines.coalesce(1).mapInPandas(write_csv, "written long").collect()
    return target
