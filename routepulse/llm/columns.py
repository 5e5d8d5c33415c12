"""Columns of tables whose names are not known beforehand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def own_columns(table: DataFrame) -> list[Column]:
    """All columns by their exact names, which may hold dots and backticks."""
    return [F.col(f"`{name.replace('`', '``')}`") for name in table.columns]
