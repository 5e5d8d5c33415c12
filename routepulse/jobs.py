"""Ready-to-run jobs over a folder of input tables.

Each function takes a Spark session and a folder holding ``routes``,
``delivery_orders``, ``gps_logs``, ``defects`` and ``supplier_kpis`` as
parquet (``<folder>/<name>.parquet``) and returns the job's result as a
DataFrame. Jobs that write reports write them under a fresh folder below the
session's checkpoint folder and return what was written, read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routepulse import config, schemas
from routepulse.operators import alerts as alert_ops
from routepulse.operators import audit, history, hotspots
from routepulse.operators import gps as gps_ops
from routepulse.operators import kpis as kpi_ops
from routepulse.operators import orders as order_ops
from routepulse.operators import reviews
from routepulse.operators import routes as route_ops
from routepulse import streaming
from routepulse.plans import change_feed, incremental, reports
from routepulse.runtime import new_work_dir
from routepulse.sources import writers
from routepulse.sources import (
    scan_defects_optional,
    scan_delivery_orders,
    scan_gps_logs,
    scan_routes,
    scan_supplier_kpis,
    table_path,
)


def _orders(spark: SparkSession, d: str) -> DataFrame:
    return scan_delivery_orders(spark, table_path(d, "delivery_orders"))


def _routes(spark: SparkSession, d: str) -> DataFrame:
    return scan_routes(spark, table_path(d, "routes"))


def _gps(spark: SparkSession, d: str) -> DataFrame:
    return scan_gps_logs(spark, table_path(d, "gps_logs"))


def _defects(spark: SparkSession, d: str) -> DataFrame:
    return scan_defects_optional(spark, table_path(d, "defects"))


def _inputs(d: str) -> reports.RouteReportInputs:
    return reports.RouteReportInputs(
        orders=table_path(d, "delivery_orders"),
        routes=table_path(d, "routes"),
        gps_logs=table_path(d, "gps_logs"),
        defects=table_path(d, "defects"),
    )


# ---------------------------------------------------------------- scans


def scan_delivery_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _orders(spark, tables_dir)


def scan_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _routes(spark, tables_dir)


def scan_gps_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gps(spark, tables_dir)


def scan_defects_optional_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _defects(spark, tables_dir)


def scan_supplier_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_supplier_kpis(spark, table_path(tables_dir, "supplier_kpis"))


# ---------------------------------------------------------------- order flags


def delivered_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _orders(spark, tables_dir).select(*order_ops.ORDER_ID_COLUMNS, order_ops.delivered_flag().alias("delivered_flag"))


def on_time_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _orders(spark, tables_dir).select(*order_ops.ORDER_ID_COLUMNS, order_ops.on_time_flag().alias("on_time_flag"))


def first_attempt_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _orders(spark, tables_dir).select(
        *order_ops.ORDER_ID_COLUMNS, order_ops.first_attempt_flag().alias("first_attempt_flag")
    )


def defect_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = _orders(spark, tables_dir).select(*order_ops.ORDER_ID_COLUMNS)
    return order_ops.with_defect_flag(orders, _defects(spark, tables_dir))


def defective_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_ops.defective_orders(_defects(spark, tables_dir))


# ---------------------------------------------------------------- joins


def orders_with_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_ops.orders_with_routes(_orders(spark, tables_dir), _routes(spark, tables_dir))


def orders_with_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    actuals = gps_ops.route_actuals(_gps(spark, tables_dir))
    return order_ops.orders_with_actuals(_orders(spark, tables_dir), _routes(spark, tables_dir), actuals)


def unmatched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_ops.unmatched_orders(_orders(spark, tables_dir), _routes(spark, tables_dir))


def routes_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_ops.routes_without_orders(_routes(spark, tables_dir), _orders(spark, tables_dir))


def current_delivery_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per order; records without an order id are written beside them."""
    out = new_work_dir(spark, "current-orders")
    orders = _orders(spark, tables_dir)
    order_ops.orders_without_id(orders).write.parquet(f"{out}/without_id")
    order_ops.current_delivery_orders(orders).write.parquet(f"{out}/current")
    return spark.read.schema(schemas.DELIVERY_ORDERS).parquet(f"{out}/current")


def carrier_monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_ops.carrier_monthly_kpis(_orders(spark, tables_dir), _defects(spark, tables_dir))


def delivery_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotspots.delivery_hotspots(_orders(spark, tables_dir), _gps(spark, tables_dir), _defects(spark, tables_dir))


def input_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.input_audit(*reports.load_route_inputs(spark, _inputs(tables_dir)))


# ---------------------------------------------------------------- reviews


def promise_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.promise_shifts(_orders(spark, tables_dir))


def late_delivery_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.late_delivery_factors(_orders(spark, tables_dir), _routes(spark, tables_dir))


def defect_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.defect_backlog(_defects(spark, tables_dir))


def supplier_breach_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews.supplier_breach_streaks(_supplier_kpis(spark, tables_dir))


# ---------------------------------------------------------------- GPS


def gps_distance_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gps_ops.gps_distance_faults(_gps(spark, tables_dir))


def idle_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gps_ops.idle_spells(_gps(spark, tables_dir))


def valid_gps_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gps_ops.valid_gps_fixes(_gps(spark, tables_dir))


def gps_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gps_ops.gps_segments(_gps(spark, tables_dir))


def ordered_gps_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gps_ops.ordered_gps_trace(_gps(spark, tables_dir))


def route_time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gps_ops.route_time_summary(_gps(spark, tables_dir)).select("route_id", "actual_start", "actual_end")


def route_idle_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gps_ops.route_time_summary(_gps(spark, tables_dir)).select("route_id", "idle_seconds")


def route_active_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gps_ops.route_time_summary(_gps(spark, tables_dir)).select("route_id", "active_seconds")


def route_path_km(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gps_ops.route_path_km(_gps(spark, tables_dir))


def route_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gps_ops.route_actuals(_gps(spark, tables_dir))


def actual_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gps_ops.actual_hours(_gps(spark, tables_dir))


def idle_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gps_ops.idle_ratio(_gps(spark, tables_dir))


def routes_without_gps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_ops.routes_without_gps(_routes(spark, tables_dir), _gps(spark, tables_dir))


def active_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    times = gps_ops.route_time_summary(_gps(spark, tables_dir))
    return route_ops.active_hours(_routes(spark, tables_dir), times)


# ---------------------------------------------------------------- per-route measures


def sla_target_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return route_ops.route_sla_targets(_routes(spark, tables_dir))


def duration_vs_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    times = gps_ops.route_time_summary(_gps(spark, tables_dir))
    return route_ops.duration_vs_sla(_routes(spark, tables_dir), times)


def distance_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = gps_ops.route_path_km(_gps(spark, tables_dir))
    return route_ops.distance_variance(_routes(spark, tables_dir), path)


# ---------------------------------------------------------------- route-day KPIs


def _measures(spark: SparkSession, d: str, gps: bool, defects: bool) -> DataFrame:
    actuals = gps_ops.route_actuals(_gps(spark, d)) if gps else None
    defect_rows = _defects(spark, d) if defects else None
    return kpi_ops.route_day_measures(_orders(spark, d), _routes(spark, d), actuals, defect_rows)


def route_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_ops.route_day_counts(_orders(spark, tables_dir), _routes(spark, tables_dir))


def on_time_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measures(spark, tables_dir, gps=False, defects=False).select(*kpi_ops.KEY, "otd")


def defect_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measures(spark, tables_dir, gps=False, defects=True).select(*kpi_ops.KEY, "defect_rate")


def first_attempt_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measures(spark, tables_dir, gps=False, defects=False).select(*kpi_ops.KEY, "first_attempt")


def stops_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measures(spark, tables_dir, gps=True, defects=False).select(*kpi_ops.KEY, "stops_per_hour")


def mean_duration_vs_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measures(spark, tables_dir, gps=True, defects=False).select(*kpi_ops.KEY, "duration_vs_sla_hr")


def mean_distance_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measures(spark, tables_dir, gps=True, defects=False).select(*kpi_ops.KEY, "dist_variance_km")


def mean_idle_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _measures(spark, tables_dir, gps=True, defects=False).select(*kpi_ops.KEY, "idle_ratio")


def daily_route_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    o, r, g, d = reports.load_route_inputs(spark, _inputs(tables_dir))
    return reports.compute_scoreboard(o, r, g, d)


def station_day_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station managers' daily view: the scoreboard's counts and shares per station and day."""
    return kpi_ops.station_day_rollup(_measures(spark, tables_dir, gps=False, defects=True))


def ordered_scoreboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_ops.ordered_scoreboard(daily_route_kpis(spark, tables_dir))


# ---------------------------------------------------------------- alerts


def route_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_ops.route_alerts(daily_route_kpis(spark, tables_dir))


def _one_route_rule(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return alert_ops.route_alerts(daily_route_kpis(spark, tables_dir), only=[name])


def alert_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_route_rule(spark, tables_dir, "on_time")


def alert_defect_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_route_rule(spark, tables_dir, "defect_rate")


def alert_first_attempt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_route_rule(spark, tables_dir, "first_attempt")


def alert_idle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_route_rule(spark, tables_dir, "idle_time")


def alert_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_route_rule(spark, tables_dir, "distance")


def ordered_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_ops.ordered_route_alerts(daily_route_kpis(spark, tables_dir))


def _supplier_kpis(spark: SparkSession, d: str) -> DataFrame:
    return scan_supplier_kpis(spark, table_path(d, "supplier_kpis"))


def threshold_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alert_ops.threshold_alerts(_supplier_kpis(spark, tables_dir), config.SUPPLIER_ID_COLUMNS, config.SUPPLIER_RULES)


def _one_supplier_rule(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    return alert_ops.supplier_alerts(_supplier_kpis(spark, tables_dir), [alert_ops.supplier_rule(column)])


def supplier_alert_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_supplier_rule(spark, tables_dir, "on_time_rate")


def supplier_alert_defect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_supplier_rule(spark, tables_dir, "defect_rate")


def supplier_alert_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_supplier_rule(spark, tables_dir, "compliance_rate")


def supplier_alert_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _one_supplier_rule(spark, tables_dir, "avg_savings_rate")


# ---------------------------------------------------------------- report writers


def write_route_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "route-kpis")
    writers.write_route_kpis(daily_route_kpis(spark, tables_dir), out)
    return reports.read_route_kpis(spark, out)


def write_route_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "route-alerts")
    scoreboard = daily_route_kpis(spark, tables_dir)
    alerts = alert_ops.route_alerts(scoreboard, keep=kpi_ops.KEY)
    writers.write_route_alerts(alerts, out, order_by=[F.col(c).asc_nulls_last() for c in kpi_ops.KEY] + [F.col(alert_ops.RULE_POSITION)])
    return reports.read_route_alerts(spark, out)


def write_supplier_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_work_dir(spark, "supplier-alerts")
    writers.write_supplier_alerts(alert_ops.supplier_alerts(_supplier_kpis(spark, tables_dir)), out)
    return reports.read_supplier_alerts(spark, out)


def refresh_route_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "route-reports")
    reports.refresh_route_reports(spark, _inputs(tables_dir), f"{work}/daily_kpis", f"{work}/alerts")
    return reports.read_route_kpis(spark, f"{work}/daily_kpis")


def supplier_alert_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "supplier-report")
    reports.supplier_alert_report(spark, table_path(tables_dir, "supplier_kpis"), f"{work}/alerts")
    return reports.read_supplier_alerts(spark, f"{work}/alerts")


# ---------------------------------------------------------------- streaming and incremental


def gps_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the ping table into a typed ping table and return what was ingested."""
    work = new_work_dir(spark, "gps-ingest")
    streaming.ingest_gps_stream(spark, table_path(tables_dir, "gps_logs"), f"{work}/pings", f"{work}/checkpoint")
    return streaming.read_ingested_pings(spark, f"{work}/pings")


def streaming_route_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain route actuals from the ping stream; returns them once the stream is consumed."""
    work = new_work_dir(spark, "route-actuals-stream")
    store = streaming.run_scoreboard_stream(
        spark, f"{work}/store", f"{work}/checkpoint", gps_source=table_path(tables_dir, "gps_logs"), maintain=("route_actuals",)
    )
    return store.actuals()


def _scoreboard_stream(spark: SparkSession, tables_dir: str, name: str, maintain: tuple[str, ...]):
    work = new_work_dir(spark, name)
    return streaming.run_scoreboard_stream(
        spark,
        f"{work}/store",
        f"{work}/checkpoint",
        gps_source=table_path(tables_dir, "gps_logs"),
        orders_source=table_path(tables_dir, "delivery_orders"),
        defects_source=table_path(tables_dir, "defects"),
        routes_path=table_path(tables_dir, "routes"),
        maintain=maintain,
    )


def streaming_daily_route_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the scoreboard from streaming orders, pings and defects."""
    store = _scoreboard_stream(spark, tables_dir, "scoreboard-stream", ("daily_route_kpis",))
    return store.scoreboard()


def live_route_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the alert log alongside the streaming scoreboard."""
    store = _scoreboard_stream(spark, tables_dir, "alerts-stream", ("daily_route_kpis",))
    return store.alerts()


def incremental_kpi_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the tables into an incremental store in arrival batches; returns the stored scoreboard."""
    work = new_work_dir(spark, "incremental-scoreboard")
    o, r, g, d = reports.load_route_inputs(spark, _inputs(tables_dir))
    store = incremental.replay_in_arrival_batches(spark, o, r, g, d, f"{work}/store")
    return store.scoreboard()


# ---------------------------------------------------------------- history


def _scoreboard_by_day(spark: SparkSession, tables_dir: str, route_arrival: Column) -> DataFrame:
    orders, routes, gps, defects = reports.load_route_inputs(spark, _inputs(tables_dir))
    return history.scoreboard_by_day(
        orders.withColumn("arrived", F.to_date("updated_at")),
        routes.withColumn("arrived", route_arrival.cast("date")),
        gps.withColumn("arrived", F.to_date("received_at")),
        defects.withColumn("arrived", F.to_date("created_at")),
    )


def scoreboard_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of the scoreboard by day; a planned route arrives on the day after its route date."""
    feed = new_work_dir(spark, "scoreboard-changes")
    states = _scoreboard_by_day(spark, tables_dir, F.date_add("route_date", 1))
    # The tables hold whole days only, so the last day is complete too.
    change_feed.publish_changes(spark, history.scoreboard_changes(states), feed, through=date.max)
    return change_feed.read_changes(spark, feed)


def route_alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each breach of the daily refreshes first appeared and when it cleared; all planned routes are known from the start."""
    return history.route_alert_history(_scoreboard_by_day(spark, tables_dir, F.lit(None)))
