"""Readers for raw tables: Parquet, CSV or gzip CSV, always typed by declaration.

A raw folder holds one table per name, as ``<name>.parquet`` (file or folder),
``<name>.csv`` or ``<name>.csv.gz``. Parquet is preferred because it is typed
and splittable; gzip and multi-line CSV cannot be split, so text exports should
be converted once with :func:`ingest_raw_tables` and read as Parquet afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from staylens.sources.schemas import RAW_SCHEMAS, RAW_TABLES

# Text tokens that a CSV export uses for a missing value.
TEXT_NULL_TOKENS = ("", "NA", "N/A", "None", "NULL", "nan", "NaN", "null", "<NA>", "NaT", "n/a", "#N/A")

# A plain decimal number, optionally signed and in exponent form; this keeps
# Spark from reading suffixed text such as "1d" or "2f" as a number.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


class MissingTableError(FileNotFoundError):
    """Raised when a raw folder has no file for a table."""


def _is_missing_path(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def _coerce_text(column: str, dtype: T.DataType) -> Column:
    """Turn a CSV text column into the declared type; bad values become null."""
    raw = F.col(column)
    text = F.when(~raw.isin(*TEXT_NULL_TOKENS), raw)
    if isinstance(dtype, T.StringType):
        return text.alias(column)
    if isinstance(dtype, T.DoubleType):
        value = F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))
        return F.when(~F.isnan(value), value).alias(column)
    if isinstance(dtype, T.LongType):
        return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("bigint")).alias(column)
    if isinstance(dtype, T.TimestampNTZType):
        return F.trim(text).try_cast("timestamp_ntz").alias(column)
    if isinstance(dtype, T.DateType):
        return F.trim(text).try_cast("date").alias(column)
    return text.try_cast(dtype).alias(column)


def _conform_typed(df: DataFrame, schema: T.StructType, nan_as_null: bool) -> DataFrame:
    """Bring a typed (Parquet) table to the declared schema, by column name."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        col = F.col(field.name)
        if present[field.name] != field.dataType:
            col = col.try_cast(field.dataType)
        if nan_as_null and isinstance(field.dataType, T.DoubleType):
            col = F.when(~F.isnan(col), col)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text. Carriage returns inside quotes stay; those that end a line go."""
    df = spark.read.csv(
        path, header=True, inferSchema=False, multiLine=True, escape='"',
        nullValue=None, emptyValue="", mode="PERMISSIVE", lineSep="\n",
    )
    header = spark.read.text(path, lineSep="\n").first()
    if header is None or not header[0].endswith("\r"):
        return df
    # The last column of such a file keeps the line's carriage return where it isn't quoted.
    *others, last = df.columns
    value = F.col(f"`{last}`")
    stripped = F.when(value != "\r", F.regexp_replace(value, "\r$", "")).alias(last.removesuffix("\r"))
    return df.select(*[F.col(f"`{c}`") for c in others], F.when(value.endswith("\r"), stripped).otherwise(value).alias(last.removesuffix("\r")))


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    columns: list[str] | None = None,
    nan_as_null: bool = False,
) -> DataFrame:
    """Read raw table ``name`` from folder ``root`` with its declared schema.

    Looks for Parquet, then CSV, then gzip CSV. CSV values are coerced one by
    one: missing-value tokens, unreadable numbers and unreadable times become
    null, and date-only times read as midnight. ``columns`` prunes the result.
    NaN numbers stay NaN unless ``nan_as_null`` (CSV input always nulls them).
    """
    schema = RAW_SCHEMAS[name]
    if columns is not None:
        schema = T.StructType([schema[c] for c in columns])
    root = root.rstrip("/")
    for suffix in ("parquet", "csv", "csv.gz"):
        path = f"{root}/{name}.{suffix}"
        try:
            if suffix == "parquet":
                df = spark.read.parquet(path)
            else:
                df = _read_csv(spark, path)
        except AnalysisException as error:
            if _is_missing_path(error):
                continue
            raise
        if suffix == "parquet":
            return _conform_typed(df, schema, nan_as_null)
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        text = df.select(
            *[F.col(c) for c in df.columns if c in schema.fieldNames()],
            *[F.lit(None).cast("string").alias(c) for c in missing],
        )
        return text.select(*[_coerce_text(f.name, f.dataType) for f in schema.fields])
    raise MissingTableError(f"no parquet, csv or csv.gz file for table {name!r} in {root}")


def table_columns(spark: SparkSession, root: str, name: str) -> list[str]:
    """The columns that table ``name`` really has in folder ``root``, declared or not."""
    for suffix in ("parquet", "csv", "csv.gz"):
        path = f"{root.rstrip('/')}/{name}.{suffix}"
        try:
            return (spark.read.parquet(path) if suffix == "parquet" else _read_csv(spark, path)).columns
        except AnalysisException as error:
            if not _is_missing_path(error):
                raise
    raise MissingTableError(f"no parquet, csv or csv.gz file for table {name!r} in {root}")


def read_optional(
    spark: SparkSession, root: str, name: str, columns: list[str] | None = None
) -> DataFrame | None:
    """Like :func:`read_table`, but an absent table gives ``None``."""
    try:
        return read_table(spark, root, name, columns)
    except MissingTableError:
        return None


def ingest_raw_tables(
    spark: SparkSession, root: str, out_dir: str, tables: tuple[str, ...] = RAW_TABLES
) -> DataFrame:
    """Read every raw table with its declared schema and write it as typed Parquet.

    All rows are kept, repeated rows included; unreadable numbers and times and
    NaN numbers become null, text is copied unchanged. Returns one row per
    table with its name, row count and column count, counted from the written
    output (Parquet footers, no second pass over the data).
    """
    rows = []
    for name in tables:
        df = read_table(spark, root, name, nan_as_null=True)
        target = f"{out_dir.rstrip('/')}/{name}.parquet"
        df.write.mode("errorifexists").parquet(target)
        written = spark.read.parquet(target)
        rows.append((name, written.count(), len(written.columns)))
    schema = "table string, rows bigint, columns bigint"
    return spark.createDataFrame(rows, schema)
