"""Warehouse tables stored as Parquet folders."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ABSENT = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _is_absent(exc: AnalysisException) -> bool:
    condition = exc.getCondition() or ""
    return condition in _ABSENT or any(c in str(exc) for c in _ABSENT)


def read_table(spark: SparkSession, path: str,
               schema: T.StructType | None = None) -> DataFrame | None:
    """The table at ``path``; None (or an empty table of ``schema``) when it
    does not exist. Only a not-found condition counts as absent: any other
    error propagates rather than being mistaken for a missing table."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if not _is_absent(exc):
            raise
    return None if schema is None else spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    return read_table(spark, path) is not None


def write_table(df: DataFrame, path: str, mode: str = "append",
                partition_by: tuple[str, ...] = ()) -> None:
    """Writes ``df`` to the Parquet table at ``path``; errors propagate."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def create_or_append(df: DataFrame, path: str) -> bool:
    """Creates the table on the first load, appends afterwards. An empty
    batch changes nothing. Returns whether rows were written."""
    if df.isEmpty():
        return False
    exists = table_exists(df.sparkSession, path)
    write_table(df, path, "append" if exists else "errorifexists")
    return True
