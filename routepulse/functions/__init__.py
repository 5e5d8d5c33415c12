"""Column expressions shared by the operators; all are built-in Spark functions."""

from routepulse.functions.expressions import (
    format_one_decimal,
    haversine_km,
    hours_between,
    nan_to_null,
    parse_flag,
    round_half_even,
    sla_target_hours,
)

__all__ = [
    "format_one_decimal",
    "haversine_km",
    "hours_between",
    "nan_to_null",
    "parse_flag",
    "round_half_even",
    "sla_target_hours",
]
