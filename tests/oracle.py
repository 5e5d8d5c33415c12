"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = ("routes", "delivery_orders", "gps_logs", "defects", "supplier_kpis")


def duckdb_rows(tables_dir: str, sql: str, tables=INPUT_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    return value


def assert_same_rows(actual: DataFrame, expected_cols: list[str], expected_rows: list[tuple], digits: int = 6, max_show: int = 10) -> None:
    """Multiset equality after rounding doubles to ``digits`` decimals."""
    assert actual.columns == expected_cols, (actual.columns, expected_cols)
    got = Counter(tuple(_norm(v, digits) for v in row) for row in actual.collect())
    want = Counter(tuple(_norm(v, digits) for v in row) for row in expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:max_show]}; unexpected e.g. {list(extra)[:max_show]}"
    )
