"""A stored table whose rows can be replaced.

The table is cut into parts. A load writes only the parts that it changes, and
readers see it as a whole or not at all. Below the table's folder lie:

``data/load=7/part=3``  the rows of part 3 as load 7 left them
``changes/load=7``      the rows that load 7 changed, as ``before`` and ``after``
``loads/load=7``        the parts that load 7 wrote; one small file, written last

A load that stopped earlier left no file in ``loads``. The next one takes its
number and writes over what it left. One job at a time may write a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.session import stage
from tillstar.sources.tables import read_table, write_table

_LOADS = T.StructType([T.StructField("part", T.IntegerType()), T.StructField("rows", T.LongType()),
                       T.StructField("load", T.IntegerType())])


def last_load(spark: SparkSession, path: str) -> int:
    """The number of the latest finished load; 0 for a table without any."""
    return read_table(spark, f"{path}/loads", _LOADS).agg(F.max("load")).first()[0] or 0


def read_parts(spark: SparkSession, path: str, parts: Sequence[int] | None = None) -> DataFrame | None:
    """The table's current rows, of all or some parts; None if it has none."""
    latest = (read_table(spark, f"{path}/loads", _LOADS).groupBy("part")
              .agg(F.max_by("load", "load").alias("load"), F.max_by("rows", "load").alias("rows")).where("rows > 0"))
    if parts is not None:
        latest = latest.where(F.col("part").isin(list(parts)))
    folders = [f"{path}/data/load={r['load']}/part={r['part']}" for r in latest.collect()]  # one per part
    return spark.read.parquet(*folders) if folders else None


def read_changes(spark: SparkSession, path: str, after: int) -> DataFrame | None:
    """``before`` and ``after`` of every row changed by loads later than ``after``."""
    loads = range(after + 1, last_load(spark, path) + 1)
    return spark.read.parquet(*(f"{path}/changes/load={n}" for n in loads)) if loads else None


def write_parts(rows: DataFrame, path: str, part: Column, *, load: int | None = None,
                changes: DataFrame | None = None, written: Sequence[int] = ()) -> int:
    """Stores ``rows`` as the new content of their parts and returns the load's
    number. ``written`` names further parts, which are empty from now on."""
    spark = rows.sparkSession
    load = load or last_load(spark, path) + 1
    target = f"{path}/data/load={load}"
    rows.withColumn("part", part.cast("int")).repartition("part").write.mode("overwrite").partitionBy("part").parquet(target)
    if changes is not None:
        write_table(changes, f"{path}/changes/load={load}", "overwrite")
    stored = read_table(spark, target, T.StructType([_LOADS["part"]]))
    counts = (stored.select(F.col("part").cast("int"), F.lit(1).alias("n"))
              .unionByName(spark.createDataFrame([(p, 0) for p in written], "part int, n int"))
              .groupBy("part").agg(F.sum("n").cast("long").alias("rows")))
    write_table(counts.coalesce(1), f"{path}/loads/load={load}", "overwrite")
    return load


def replace_rows(incoming: DataFrame, path: str, key: str, part: Column, wins: Column) -> int:
    """Puts ``incoming`` (unique by ``key``) in the place of the stored rows with
    the same key, and adds those with a new key.

    ``part`` must follow from the key. ``wins`` says whether a row replaces its
    stored version; it may use the structs ``before`` and ``after``.
    """
    spark = incoming.sparkSession
    incoming = stage(incoming.withColumn("_part", part.cast("int")), "incoming")
    touched = [r[0] for r in incoming.select("_part").distinct().collect()]
    columns = [c for c in incoming.columns if c != "_part"]
    stored = read_parts(spark, path, touched)
    if stored is None:
        stored = incoming.select(*columns).limit(0)
    new = incoming.select(F.col(key).alias("_new"), F.struct(*columns).alias("after"))
    kind = new.schema["after"].dataType
    old = stored.select(F.col(key).alias("_old"), F.struct(*columns).cast(kind).alias("before"))
    both = old.join(new, F.col("_old") == F.col("_new"), "full").select("before", "after")
    changed = F.col("after").isNotNull() & (F.col("before").isNull() | F.coalesce(wins, F.lit(False)))
    both = stage(both.withColumn("changed", changed), "merged")
    result = both.select(F.when(F.col("changed"), F.col("after")).otherwise(F.col("before")).alias("r")).select("r.*")
    return write_parts(result, path, part, changes=both.where("changed").select("before", "after"))
