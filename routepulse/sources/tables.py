"""Readers for the five input tables.

Each reader binds columns by *name* to a declared schema (extra columns are
dropped, absent optional columns come back as nulls) and never infers types
from the data. Parquet and header-first CSV inputs are both accepted; the
format follows the path suffix unless given. Values are not trimmed, case
folded, de-duplicated or filtered: exact repeats stay.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routepulse import schemas
from routepulse.functions import nan_to_null, parse_flag

# Integer columns that hold 0/1 flags and accept '1.0' / 'true' spellings.
_FLAG_COLUMNS = frozenset({"first_attempt", "idle_flag", "engine_on"})

# Double columns where NaN means "missing" and is read as null; other doubles
# (such as the reported speed) keep their values as sent.
_NAN_AS_NULL = frozenset(
    {"lat", "lon", "planned_km", "on_time_rate", "defect_rate", "compliance_rate", "avg_savings_rate"}
)


def _detect_format(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "csv" if path.rstrip("/").lower().endswith(".csv") else "parquet"


def _load_raw(spark: SparkSession, path: str, fmt: str, multiline: bool) -> DataFrame:
    try:
        if fmt == "csv":
            # Every field is read as text and typed below by column name: a CSV
            # schema given to the reader would bind by position instead.
            return (
                spark.read.option("header", True)
                .option("inferSchema", False)
                .option("escape", '"')
                .option("multiLine", multiline)
                .option("enforceSchema", False)
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .csv(path)
            )
        # Files of one folder may differ in their columns; every column counts.
        return spark.read.option("mergeSchema", True).format(fmt).load(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"input not found: {path}") from exc
        raise


def _coerce(c: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """Bring one input column to its declared type."""
    if isinstance(target, T.StringType):
        return c.cast("string")
    if name in _FLAG_COLUMNS:
        if isinstance(source, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            return c.cast("int")
        return parse_flag(c)
    if isinstance(target, T.DoubleType):
        value = c.cast("double") if not isinstance(source, T.StringType) else c.try_cast("double")
        return nan_to_null(value) if name in _NAN_AS_NULL else value
    if isinstance(target, T.LongType):
        if isinstance(source, T.StringType):
            return F.coalesce(c.try_cast("bigint"), c.try_cast("double").try_cast("bigint"))
        return c.cast("bigint")
    if isinstance(target, T.IntegerType):
        return c.try_cast("int") if isinstance(source, T.StringType) else c.cast("int")
    if isinstance(target, T.TimestampNTZType):
        if isinstance(source, T.TimestampNTZType):
            return c
        return c.try_cast("timestamp_ntz")
    if isinstance(target, T.DateType):
        if isinstance(source, T.DateType):
            return c
        return c.try_cast("date")
    return c.cast(target)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str | None = None,
    multiline: bool = False,
    optional: frozenset[str] = frozenset(),
) -> DataFrame:
    """Read ``path`` and return exactly the columns of ``schema``, typed and in order.

    Raises ``FileNotFoundError`` when the path does not exist and ``ValueError``
    when a column that is not ``optional`` is in none of its files. CSV files of
    one folder must share a header; reading one with another header fails.
    """
    raw = _load_raw(spark, path, _detect_format(path, fmt), multiline)
    source_types = {f.name: f.dataType for f in raw.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in source_types and f.name not in optional]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    columns = []
    for field in schema.fields:
        if field.name in source_types:
            value = _coerce(F.col(f"`{field.name}`"), source_types[field.name], field.dataType, field.name)
        else:
            value = F.lit(None)
        columns.append(value.cast(field.dataType).alias(field.name))
    return raw.select(*columns)


def scan_routes(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Planned routes; required."""
    return read_table(spark, path, schemas.ROUTES, fmt)


def scan_delivery_orders(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Order records as received; required."""
    return read_table(spark, path, schemas.DELIVERY_ORDERS, fmt)


def scan_gps_logs(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """GPS pings, keeping rows with missing time, route or coordinates; required."""
    return read_table(spark, path, schemas.GPS_LOGS, fmt)


def empty_table(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def scan_defects_optional(spark: SparkSession, path: str | None, fmt: str | None = None) -> DataFrame:
    """Defect reports, or an empty defect table when the input does not exist.

    Defect notes may hold line breaks, so CSV input is parsed multi-line.
    """
    if path is None:
        return empty_table(spark, schemas.DEFECTS)
    try:
        return read_table(spark, path, schemas.DEFECTS, fmt, multiline=True)
    except FileNotFoundError:
        return empty_table(spark, schemas.DEFECTS)


def scan_supplier_kpis(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Monthly supplier KPIs. Rate columns are optional (absent ones read as
    null) and NaN rates read as null; required."""
    rates = frozenset(f.name for f in schemas.SUPPLIER_KPIS.fields if f.name.endswith("_rate"))
    return read_table(spark, path, schemas.SUPPLIER_KPIS, fmt, optional=rates)


def supplier_rate_columns(spark: SparkSession, path: str, fmt: str | None = None) -> set[str]:
    """Names of the columns actually present in a supplier KPI input."""
    raw = _load_raw(spark, path, _detect_format(path, fmt), False)
    return set(raw.columns)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
