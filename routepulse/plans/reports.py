"""Batch report jobs: the daily full refresh and the supplier alert report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routepulse import config, schemas
from routepulse.operators.alerts import (
    DEFAULT_ROUTE_THRESHOLDS,
    RULE_POSITION,
    RouteAlertThresholds,
    route_alerts,
    supplier_alerts,
)
from routepulse.operators.gps import DEFAULT_CHUNKING, TraceChunking, route_actuals
from routepulse.operators.kpis import DEFAULT_KPI_SETTINGS, KEY, KpiSettings, daily_route_kpis
from routepulse.runtime import checkpoint_root
from routepulse.sources import (
    read_delimited,
    scan_defects_optional,
    scan_delivery_orders,
    scan_gps_logs,
    scan_routes,
    scan_supplier_kpis,
    write_route_alerts,
    write_route_kpis,
    write_supplier_alerts,
)
from routepulse.sources.tables import supplier_rate_columns
from routepulse.sources.writers import require_new


@dataclass(frozen=True)
class RouteReportInputs:
    orders: str
    routes: str
    gps_logs: str
    defects: str | None = None
    fmt: str | None = None


def load_route_inputs(spark: SparkSession, inputs: RouteReportInputs) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Scan the four inputs. Missing orders, routes or GPS raise FileNotFoundError
    here, before anything is written; missing defects mean no defective order."""
    orders = scan_delivery_orders(spark, inputs.orders, inputs.fmt)
    routes = scan_routes(spark, inputs.routes, inputs.fmt)
    gps = scan_gps_logs(spark, inputs.gps_logs, inputs.fmt)
    defects = scan_defects_optional(spark, inputs.defects, inputs.fmt)
    return orders, routes, gps, defects


def compute_scoreboard(
    orders: DataFrame,
    routes: DataFrame,
    gps: DataFrame,
    defects: DataFrame,
    settings: KpiSettings = DEFAULT_KPI_SETTINGS,
    chunking: TraceChunking = DEFAULT_CHUNKING,
) -> DataFrame:
    actuals = route_actuals(gps, chunking)
    return daily_route_kpis(orders, routes, actuals, defects, settings)


def refresh_route_reports(
    spark: SparkSession,
    inputs: RouteReportInputs,
    kpi_output: str,
    alerts_output: str,
    settings: KpiSettings = DEFAULT_KPI_SETTINGS,
    thresholds: RouteAlertThresholds = DEFAULT_ROUTE_THRESHOLDS,
    chunking: TraceChunking = DEFAULT_CHUNKING,
    single_file: bool = False,
) -> DataFrame:
    """Recompute the whole scoreboard history and write both reports to new locations.

    The scoreboard is computed once and checkpointed to the shared checkpoint
    folder; both writes read that copy, so the alert report always matches
    the scoreboard beside it and a rerun over unchanged input writes the
    same rows. Nothing is computed or written if an input is missing or there is
    something at an output location. Returns the checkpointed scoreboard.
    """
    require_new(spark, kpi_output, alerts_output)
    orders, routes, gps, defects = load_route_inputs(spark, inputs)
    checkpoint_root(spark)
    scoreboard = compute_scoreboard(orders, routes, gps, defects, settings, chunking).checkpoint(eager=True)
    write_route_kpis(scoreboard, kpi_output, single_file=single_file)
    alerts = route_alerts(scoreboard, thresholds, keep=KEY)
    order = [F.col(c).asc_nulls_last() for c in KEY] + [F.col(RULE_POSITION)]
    write_route_alerts(alerts, alerts_output, order_by=order, single_file=single_file)
    return scoreboard


def read_route_kpis(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, schemas.DAILY_ROUTE_KPIS)


def read_route_alerts(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, schemas.ROUTE_ALERTS, header=schemas.ROUTE_ALERT_HEADER)


def read_supplier_alerts(spark: SparkSession, path: str) -> DataFrame:
    return read_delimited(spark, path, schemas.SUPPLIER_ALERTS)


def supplier_alert_report(
    spark: SparkSession,
    kpis_input: str,
    output: str,
    rules=config.SUPPLIER_RULES,
    fmt: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Read supplier KPIs, apply the supplier rules and write the alert table to a new location.

    Rate columns missing from the input skip their rule. A missing input
    raises FileNotFoundError before anything is written. Returns the alerts.
    """
    kpis = scan_supplier_kpis(spark, kpis_input, fmt)
    present = supplier_rate_columns(spark, kpis_input, fmt)
    applicable = [r for r in rules if r.column in present]
    alerts = supplier_alerts(kpis, applicable)
    write_supplier_alerts(alerts, output, single_file=single_file)
    return alerts
