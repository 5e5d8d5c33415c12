"""Header-first delimited report writers.

A report is a folder of plain CSV files that any reader opens. It is written to
a location that does not exist yet, so no write can delete or mix with an
earlier report; a refresh gives each run a location of its own, such as a folder
named by date. A write that stops half way leaves no ``_SUCCESS`` file.

Nulls are written as empty fields, dates as yyyy-MM-dd, doubles with a
round-trip exact representation, and fields holding the delimiter, a quote
or a line break are quoted with quotes doubled. Leading and trailing white
space is kept.

By default a report is written by all tasks in parallel, range-partitioned on
the sort columns so that the part files follow the report order.
``single_file=True`` writes one file from one task and is meant for small
reports only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routepulse import schemas
from routepulse.runtime import hadoop_path_exists

# What the reader gives for a quoted empty field, to tell it from a missing one.
_EMPTY = "\x00"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_delimited(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    header: Sequence[str] | None = None,
    order_by: Sequence[Column | str] = (),
    single_file: bool = False,
) -> None:
    """Write ``columns`` of ``df`` as CSV files to the new folder ``path``.

    ``order_by`` may use columns that are not written (such as a position);
    they are dropped after sorting. ``header`` renames the written columns.
    Raises ``FileExistsError`` when there is something at ``path`` already.
    """
    require_new(df.sparkSession, path)
    out = df
    if single_file:
        out = out.coalesce(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    out = out.select(*columns)
    if header is not None:
        out = out.toDF(*header)
    out.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def require_new(spark: SparkSession, *paths: str) -> None:
    """Raise ``FileExistsError`` if there is something at one of the paths."""
    for path in paths:
        if hadoop_path_exists(spark, path):
            raise FileExistsError(f"there is something at {path}; write each report to a location of its own")


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, header: Sequence[str] | None = None
) -> DataFrame:
    """Read a report written by :func:`write_delimited` back with declared types.

    The file header must equal ``header`` (or the schema's field names); the
    columns are then typed by name.
    """
    names = list(header) if header is not None else schema.fieldNames()
    reader = spark.read.options(**_CSV_OPTIONS | {"emptyValue": _EMPTY})
    text_schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    raw = reader.option("enforceSchema", "false").option("multiLine", "true").schema(text_schema).csv(path)
    typed = raw.toDF(*schema.fieldNames())
    return typed.select(
        *[
            F.when(typed[f.name] == _EMPTY, "").otherwise(typed[f.name]).alias(f.name) if isinstance(f.dataType, T.StringType) else typed[f.name].try_cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def write_route_kpis(scoreboard: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the 15-column route KPI scoreboard, ascending by its six keys, nulls last."""
    order = [scoreboard[c].asc_nulls_last() for c in schemas.SCOREBOARD_KEY]
    write_delimited(scoreboard, path, schemas.DAILY_ROUTE_KPIS.fieldNames(), order_by=order, single_file=single_file)


def write_route_alerts(
    alerts: DataFrame, path: str, order_by: Sequence[Column | str] = (), single_file: bool = False
) -> None:
    """Write the route alert log under its report header; only the header when empty."""
    write_delimited(
        alerts,
        path,
        schemas.ROUTE_ALERTS.fieldNames(),
        header=schemas.ROUTE_ALERT_HEADER,
        order_by=order_by,
        single_file=single_file,
    )


def write_supplier_alerts(
    alerts: DataFrame, path: str, order_by: Sequence[Column | str] = (), single_file: bool = False
) -> None:
    """Write the six-column supplier alert table; only the header when empty."""
    write_delimited(alerts, path, schemas.SUPPLIER_ALERTS.fieldNames(), order_by=order_by, single_file=single_file)
