"""Session-level helpers: materialising intermediate results and locating
the shared folder the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import atexit
import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the session.

    Raises when none is configured: intermediate results must go to storage
    every executor can reach, never to a machine-local folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: writes ``df`` to the shared checkpoint folder and
    cuts its lineage, so later stages and retries never recompute it and
    values drawn from sampling or row positions stay fixed."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tillstar-{name}-{uuid.uuid4().hex}"


def run_timestamp() -> _dt.datetime:
    """The current UTC time, used as one run timestamp for every row."""
    return _dt.datetime.now(_dt.timezone.utc)


def use_utc(spark: SparkSession) -> None:
    """Pins the session time zone to UTC: transaction times carry no zone
    and are read as UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


_STAGED: list[str] = []


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Writes ``df`` as a Parquet table in the shared checkpoint folder and
    returns it read back. Like ``materialize`` it cuts lineage, and readers
    of the table get column pruning and filter pushdown, which matters when
    several consumers each need a few columns of a wide intermediate.

    Staged tables live until ``release_staged()`` or the end of the process.
    """
    path = scratch_folder(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    if not _STAGED:
        atexit.register(release_staged)
    _STAGED.append(path)
    return df.sparkSession.read.parquet(path)


def temporary_folder(spark: SparkSession, name: str) -> str:
    """A fresh scratch folder (see ``scratch_folder``) that is deleted with
    the staged tables, for tables a plan writes only to read them back."""
    path = scratch_folder(spark, name)
    if not _STAGED:
        atexit.register(release_staged)
    _STAGED.append(path)
    return path


def release_staged() -> None:
    """Deletes the tables this process staged (and nothing else). Call it
    once no DataFrame read from a staged table is needed any more."""
    from tillstar.sources.files import delete_folder

    while _STAGED:
        path = _STAGED.pop()
        try:
            delete_folder(path)
        except Exception:  # a folder that cannot be removed is left behind
            pass
