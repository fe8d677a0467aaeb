"""Landing files as a file stream.

The stream source lists new ``.csv`` files in the landing folder (path and
modification time only, never contents) and remembers processed files in
its checkpoint. Each micro-batch hands its files to the batch ingestion job
as a manifest, so gates, casts, quarantine, audit rows and the ledger are
exactly those of a batch run. A restart resumes from the checkpoint and
adds only files not processed before; with ``available_now`` the query
stops once no new file remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.plans.bronze import Warehouse, ingest_landing
from tillstar.sources.landing import join_path


# The fixed schema of the binary file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def landing_file_stream(spark: SparkSession, landing_root: str, folder: str = "landing",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming manifest (file_path, file_name, modified_at) of new files.
    ``max_files_per_trigger`` bounds a micro-batch when a backlog builds up."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    # Files copied with their original times may be far older than the newest.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = (reader.load(join_path(landing_root, f"{folder}/*.csv"))
             .select("path", "modificationTime"))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return files.select(F.concat(F.lit(f"{folder}/"), name).alias("file_path"),
                        name.alias("file_name"),
                        F.col("modificationTime").alias("modified_at"))


def start_landing_stream(spark: SparkSession, landing_root: str, warehouse: Warehouse,
                         checkpoint: str, folder: str = "landing",
                         available_now: bool = True,
                         processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Starts ingesting landing files into Bronze as a stream."""

    def ingest(batch: DataFrame, epoch_id: int) -> None:
        report = ingest_landing(batch.sparkSession, landing_root, warehouse, folder=folder,
                                manifest=batch)
        if report.failed:
            # The checkpoint must not pass these files; the ledger keeps the
            # others from loading twice when the batch is repeated.
            raise RuntimeError(f"{len(report.failed)} landing files failed, first {report.failed[0]}")

    writer = (landing_file_stream(spark, landing_root, folder, max_files_per_trigger).writeStream
              .foreachBatch(ingest).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
