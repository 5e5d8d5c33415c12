"""Declared schemas of the input tables and of the reports.

Inputs are bound to these schemas by column name, never by position, and
never inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _TS = T.StringType(), T.DoubleType(), T.TimestampNTZType()
_I, _L, _DATE = T.IntegerType(), T.LongType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ROUTES = _schema(
    ("route_id", _S), ("route_date", _DATE), ("driver_id", _S), ("planned_start", _TS),
    ("planned_end", _TS), ("planned_km", _D), ("route_type", _S), ("station_id", _S),
    ("region", _S), ("carrier_id", _S),
)

DELIVERY_ORDERS = _schema(
    ("order_id", _S), ("route_id", _S), ("station_id", _S), ("region", _S), ("carrier_id", _S),
    ("promised_at", _TS), ("delivered_at", _TS), ("first_attempt", _I), ("updated_at", _TS),
)

GPS_LOGS = _schema(
    ("route_id", _S), ("ts", _TS), ("lat", _D), ("lon", _D), ("speed_kmh", _D),
    ("idle_flag", _I), ("engine_on", _I), ("seq", _L), ("received_at", _TS),
)

DEFECTS = _schema(
    ("order_id", _S), ("defect_type", _S), ("created_at", _TS), ("resolved_at", _TS), ("notes", _S),
)

SUPPLIER_KPIS = _schema(
    ("supplier", _S), ("month", _DATE), ("on_time_rate", _D), ("defect_rate", _D),
    ("compliance_rate", _D), ("avg_savings_rate", _D),
)

# Scoreboard key: one KPI row per distinct value of these six columns.
SCOREBOARD_KEY = ("route_date", "station_id", "region", "carrier_id", "route_id", "route_type")

# Keys an order shares with its planned route.
ROUTE_JOIN_KEYS = ("route_id", "station_id", "region", "carrier_id")

ROUTE_ACTUALS = _schema(
    ("route_id", _S), ("actual_start", _TS), ("actual_end", _TS), ("idle_seconds", _L),
    ("active_seconds", _L), ("actual_km", _D),
)

DAILY_ROUTE_KPIS = _schema(
    ("route_date", _DATE), ("station_id", _S), ("region", _S), ("carrier_id", _S),
    ("route_id", _S), ("route_type", _S), ("orders", _L), ("delivered", _L), ("otd_pct", _D),
    ("defect_rate_pct", _D), ("first_attempt_pct", _D), ("stops_per_hour", _D),
    ("duration_vs_sla_hr", _D), ("dist_variance_km", _D), ("idle_ratio_pct", _D),
)

ROUTE_ALERTS = _schema(
    ("date", _DATE), ("station", _S), ("route", _S), ("kpi_alert", _S), ("details", _S),
    ("severity", _S),
)

# Header written for the route alert report, in column order.
ROUTE_ALERT_HEADER = ("Date", "Station", "Route", "KPI Alert", "Details", "Severity")

SUPPLIER_ALERTS = _schema(
    ("supplier", _S), ("month", _DATE), ("kpi", _S), ("value", _D), ("threshold", _D),
    ("severity", _S),
)
