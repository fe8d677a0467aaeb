"""Row-shaping steps applied while raw rows enter Bronze."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions import parse_int, strip_name_delimiters as strip_delims
from tillstar.schema import CONTRACT_COLUMNS, INT_COLUMNS, contract_type


def normalize_names(names: Iterable[str]) -> list[str]:
    """Header names trimmed of surrounding white space and lower-cased."""
    return [n.strip().lower() for n in names]


def normalize_headers(df: DataFrame) -> DataFrame:
    """Renames every column to its trimmed, lower-cased name."""
    return df.toDF(*normalize_names(df.columns))


def cast_int_columns(df: DataFrame, columns: Sequence[str] = INT_COLUMNS) -> DataFrame:
    """Casts the integer contract columns from text, truncating fractions and
    nulling junk; other columns are untouched."""
    return df.withColumns({c: parse_int(c) for c in columns if c in df.columns})


def strip_name_delimiters(df: DataFrame, column: str = "name") -> DataFrame:
    return df.withColumn(column, strip_delims(column)) if column in df.columns else df


def align_columns(df: DataFrame, target: Sequence[str], keep: Sequence[str] = (),
                  types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Projects onto ``keep`` + ``target`` by name; absent target columns
    become typed nulls (text unless ``types`` says otherwise), others drop."""
    types = types or {}
    present = set(df.columns)
    cols: list[Column] = [F.col(c) for c in keep]
    for c in target:
        if c in present:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast(types.get(c, T.StringType())).alias(c))
    return df.select(*cols)


def add_missing_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pads absent contract columns with nulls of their declared type and
    casts the integer columns, so a file lacking columns can still load."""
    typed = cast_int_columns(df)
    return align_columns(typed, CONTRACT_COLUMNS, keep,
                         {c: contract_type(c) for c in CONTRACT_COLUMNS})


def resolve_null_types(df: DataFrame, zero_columns: Sequence[str] = ("age",)) -> DataFrame:
    """Gives untyped null columns a writable type: ``zero_columns`` become
    int 0, the rest null text. Typed columns keep their type and values."""
    fixes = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, T.NullType):
            if field.name.lower() in zero_columns:
                fixes[field.name] = F.lit(0).cast("int")
            else:
                fixes[field.name] = F.col(field.name).cast("string")
    return df.withColumns(fixes) if fixes else df


def base_name(path: Column) -> Column:
    """The text after the last slash of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def add_lineage(df: DataFrame, path_column: str, ingestion_time) -> DataFrame:
    """Stamps ``source_file`` (base name of the file) and ``ingestion_time``."""
    return df.withColumns({
        "source_file": base_name(F.col(path_column)),
        "ingestion_time": F.lit(ingestion_time).cast("timestamp"),
    })


def to_bronze(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw text rows to Bronze shape: contract columns in declared order,
    integer columns cast, names stripped of delimiters."""
    aligned = align_columns(raw, CONTRACT_COLUMNS, keep)
    return strip_name_delimiters(cast_int_columns(aligned))
