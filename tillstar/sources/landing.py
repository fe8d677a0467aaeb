"""The landing directory: file manifest, incremental selection against the
ingestion ledger, file-name and header gates, and the CSV scan.

A manifest row describes one file: ``file_path`` (relative to the landing
root, e.g. ``landing/retail_20240101_120000.csv``), ``file_name`` and
``modified_at``. Headers are read per file by a small task-side helper, so
files with reordered, padded or mixed-case headers are scanned together and
bound to columns by name, never by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators.bronze import normalize_names
from tillstar.schema import CONTRACT_COLUMNS
from tillstar.session import stage
from tillstar.sources.files import copy_file, first_line

# Accepted landing file names: retail_, 8 digits, _, 6 digits, .csv.
FILENAME_PATTERN = r"^retail_[0-9]{8}_[0-9]{6}\.csv\z"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])
LEDGER_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
])


def join_path(root: str, relative: str) -> str:
    return f"{root.rstrip('/')}/{relative}"


def list_landing_files(spark: SparkSession, root: str, folder: str = "landing") -> DataFrame:
    """Manifest of the ``.csv`` files directly inside ``root/folder``.

    The file source lists in parallel and, with only path and time selected,
    never reads file contents.
    """
    pattern = join_path(root, f"{folder}/*.csv")
    try:
        listing = (spark.read.format("binaryFile").load(pattern)
                   .select("path", "modificationTime"))
        listing.schema  # resolves the glob now
    except Exception as exc:  # an empty folder is an empty manifest
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], MANIFEST_SCHEMA)
        raise
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return listing.select(
        F.concat(F.lit(f"{folder}/"), name).alias("file_path"),
        name.alias("file_name"),
        F.col("modificationTime").alias("modified_at"))


def in_folder(file_path: Column, folder: str = "landing") -> Column:
    """True for paths directly inside ``folder`` (no further slash)."""
    return file_path.rlike(r"^" + re.escape(folder) + r"/[^/]+\z")


def incremental_files(manifest: DataFrame, ledger: DataFrame | None,
                      folder: str = "landing") -> DataFrame:
    """Files directly in ``folder`` ending in ``.csv`` whose (file_path,
    modified_at) is not in the ledger. A file changed after loading has a new
    time and is selected again. Names are judged later by the file gate."""
    candidates = manifest.where(in_folder(F.col("file_path"), folder)
                                & F.col("file_name").endswith(".csv"))
    candidates = candidates.select("file_path", "file_name", "modified_at")
    if ledger is None:
        return candidates
    done = ledger.select("file_path", "modified_at").distinct()
    return (candidates.join(done, ["file_path", "modified_at"], "left_anti")
            .select("file_path", "file_name", "modified_at"))


def files_after_watermark(manifest: DataFrame, watermark, folder: str = "landing") -> DataFrame:
    """The watermark form of incremental selection: ``.csv`` files directly
    in ``folder`` modified strictly after ``watermark`` (every such file
    when it is None). The ledger form (``incremental_files``) is preferred:
    it also retries failed files and picks up files whose time moved back."""
    candidates = manifest.where(in_folder(F.col("file_path"), folder)
                                & F.col("file_name").endswith(".csv"))
    if watermark is not None:
        candidates = candidates.where(F.col("modified_at") > F.lit(watermark).cast("timestamp"))
    return candidates.select("file_path", "file_name", "modified_at")


def valid_file_name(file_name: Column) -> Column:
    return F.coalesce(file_name.rlike(FILENAME_PATTERN), F.lit(False))


def filename_gate(manifest: DataFrame) -> DataFrame:
    return manifest.select("file_path", valid_file_name(F.col("file_name")).alias("valid"))


def header_columns(header: Column) -> Column:
    """Header text to column names: split on commas, trimmed, lower-cased."""
    return F.transform(F.split(header, ","),
                       lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")))


def schema_drift(columns: Column, contract: Sequence[str] = CONTRACT_COLUMNS) -> dict[str, Column]:
    """Missing and extra column names (sorted) and the error count (0 or 1)."""
    expected = F.array(*[F.lit(c) for c in contract])
    missing = F.array_sort(F.array_except(expected, columns))
    extra = F.array_sort(F.array_except(columns, expected))
    errors = F.when((F.size(missing) > 0) | (F.size(extra) > 0), 1).otherwise(0)
    return {"missing": missing, "extra": extra, "errors": errors}


def normalize_headers(files: DataFrame) -> DataFrame:
    """(file_path, columns) for every file with a header."""
    return files.where(F.col("header").isNotNull()).select(
        "file_path", header_columns(F.col("header")).alias("columns"))


def schema_drift_check(files: DataFrame) -> DataFrame:
    """(file_path, missing, extra, errors) for every file with a header."""
    named = normalize_headers(files)
    drift = schema_drift(F.col("columns"))
    return named.select("file_path", drift["missing"].alias("missing"),
                        drift["extra"].alias("extra"), drift["errors"].cast("int").alias("errors"))


def read_headers(files: DataFrame, root: str) -> DataFrame:
    """Adds ``header``, each file's first line (null for an empty file), and
    ``read_error``, why a file could not be opened (null if it could).

    Runs as a vectorised per-partition task over the manifest: one small
    read per file, spread over the cluster.
    """
    root_ = root.rstrip("/")

    def first_lines(batches):
        for pdf in batches:
            pdf = pdf.copy()
            found = [read(f"{root_}/{p}") for p in pdf["file_path"]]
            pdf["header"], pdf["read_error"] = [h for h, _ in found], [e for _, e in found]
            yield pdf

    def read(path):
        try:
            return first_line(path), None
        except OSError as error:  # gone or unreadable: only this file fails
            return None, str(error)

    schema = T.StructType(files.schema.fields + [T.StructField("header", T.StringType()),
                                                 T.StructField("read_error", T.StringType())])
    return files.mapInPandas(first_lines, schema)


def copy_files(files: DataFrame, root: str, target: str) -> DataFrame:
    """Copies each ``file_path`` below ``root`` to ``target/<file_name>``;
    returns (file_path, copied_to)."""
    root_, target_ = root.rstrip("/"), target.rstrip("/")

    def copy(batches):
        for pdf in batches:
            out = []
            for path, name in zip(pdf["file_path"], pdf["file_name"]):
                dst = f"{target_}/{name}"
                copy_file(f"{root_}/{path}", dst)
                out.append(dst)
            yield pd.DataFrame({"file_path": pdf["file_path"], "copied_to": out})

    return files.select("file_path", "file_name").mapInPandas(
        copy, "file_path string, copied_to string")


# Sentinel no CSV field holds, so an unquoted empty field reads as null while
# a quoted empty field ("") reads as empty text.
_NO_NULL_TEXT = "\u0000"


def _by_width(files: Sequence[tuple[str, str]]) -> list[tuple[int, dict[str, list[str]]]]:
    """The (file_path, header) pairs as normalised column names by path, apart
    for each number of columns."""
    widths: dict[int, dict[str, list[str]]] = {}
    for path, header in files:
        names = normalize_names(header.split(","))
        widths.setdefault(len(names), {})[path] = names
    return sorted(widths.items())


def _scan_paths(spark: SparkSession, root: str, width: int, paths: Sequence[str],
                whole_files: bool = False) -> DataFrame:
    """Rows of files with ``width`` columns: the values as text in file order
    (``_0``, ``_1``, ...), ``file_path`` and where the row stands. ``_pos`` rises
    along a block of a file, ``_broken`` marks rows with another number of values.

    ``whole_files`` reads values with line breaks, one file in one task;
    otherwise large files are read in several blocks.
    """
    values = [f"_{i}" for i in range(width)]
    reader = (spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in (*values, "_malformed")]))
              .option("header", True).option("escape", '"').option("multiLine", whole_files)
              # Missing values only show while all columns are parsed.
              .option("columnNameOfCorruptRecord", "_malformed").option("columnPruning", False)
              .option("nullValue", _NO_NULL_TEXT).option("mode", "PERMISSIVE"))
    root_ = root.rstrip("/")
    rel = F.substring(F.col("_metadata.file_path"), len(_uri_prefix(root_)) + 2, 1 << 20)
    return reader.csv([f"{root_}/{p}" for p in paths]).select(
        *values, rel.alias("file_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"), F.col("_malformed").isNotNull().alias("_broken"))


def _bind_rows(rows: DataFrame, names: dict[str, list[str]], contract: Sequence[str]) -> DataFrame:
    """Scanned rows as the ``contract`` columns, ``file_path`` and ``line_no``.

    Every file's own column ``names`` say where its values stand. The header is
    line 1, and a record counts as one line; for this, only row counts per block
    are compared. What is joined to the rows is one small record per block.
    """
    places = rows.sparkSession.createDataFrame(
        [(path, [found.index(c) if c in found else None for c in contract]) for path, found in names.items()],
        "file_path string, _places array<int>")
    blocks = rows.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("file_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    starts = (blocks.select("file_path", "_block", (before + 2 - F.col("_first")).alias("_shift"))
              .join(places, "file_path"))
    values = F.array(*[c for c in rows.columns if re.fullmatch("_[0-9]+", c)])
    bound = (rows.select("file_path", "_block", "_pos", values.alias("_values"))
             .join(F.broadcast(starts), ["file_path", "_block"])
             .withColumn("_bound", F.transform("_places", lambda place: F.get("_values", place))))
    return bound.select(*[F.get("_bound", F.lit(i)).alias(c) for i, c in enumerate(contract)],
                        "file_path", (F.col("_pos") + F.col("_shift")).cast("long").alias("line_no"))


def scan_csv_groups(spark: SparkSession, root: str, files: Sequence[tuple[str, str]],
                    contract: Sequence[str] = CONTRACT_COLUMNS) -> Iterator[tuple[list[str], DataFrame]]:
    """One scan per number of columns, written to the checkpoint folder when its
    turn comes: (file_paths, rows).

    ``files`` lists (file_path, header) pairs. However many column orders they
    have, files with equally many columns are read together, and values bind by
    name. Rows hold the ``contract`` columns (absent ones are null) as text,
    ``file_path`` relative to ``root`` and ``line_no``.

    Files are read in blocks. Those in which a row lacks values, as it does
    where a quoted value breaks over lines, are then read again as a whole.
    """
    for width, names in _by_width(files):
        rows = stage(_scan_paths(spark, root, width, list(names)), "csv-rows")
        broken = [r["file_path"] for r in rows.where("_broken").select("file_path").distinct().collect()]
        if broken:
            again = stage(_scan_paths(spark, root, width, broken, whole_files=True), "csv-rows")
            rows = rows.join(again.select("file_path").distinct(), "file_path", "left_anti").unionByName(again)
        yield list(names), _bind_rows(rows, names, contract)


def can_read(spark: SparkSession, root: str, files: Sequence[tuple[str, str]]) -> bool:
    """Whether all rows of the (file_path, header) pairs can be read."""
    try:
        for width, names in _by_width(files):
            _scan_paths(spark, root, width, list(names)).write.format("noop").mode("overwrite").save()
    except Exception:
        return False
    return True


def scan_csv(spark: SparkSession, root: str, files: Sequence[tuple[str, str]],
             contract: Sequence[str] = CONTRACT_COLUMNS) -> DataFrame:
    """All files of ``files`` as one DataFrame (see ``scan_csv_groups``)."""
    groups = list(scan_csv_groups(spark, root, files, contract))
    if not groups:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in (*contract, "file_path")]
                              + [T.StructField("line_no", T.LongType())])
        return spark.createDataFrame([], schema)
    out = groups[0][1]
    for _, scan in groups[1:]:
        out = out.unionByName(scan)
    return out


def _uri_prefix(root: str) -> str:
    """``root`` as the file source reports paths (``file:`` for local)."""
    if "://" in root or root.startswith("file:"):
        return root if not root.startswith("file://") else "file:" + root[len("file://"):]
    return "file:" + root
