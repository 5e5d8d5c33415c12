"""Every table job against its reference SQL over the sf0.001 and odd tables."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same_rows, duckdb_rows

from routepulse import jobs
from routepulse.operators import gps_sql, kpis_sql, reviews_sql
from routepulse.sources import tables_sql

CASES = {
    "scan_delivery_orders_job": tables_sql.SCAN_DELIVERY_ORDERS_SQL,
    "scan_routes_job": tables_sql.SCAN_ROUTES_SQL,
    "scan_gps_logs_job": tables_sql.SCAN_GPS_LOGS_SQL,
    "scan_defects_optional_job": tables_sql.SCAN_DEFECTS_OPTIONAL_SQL,
    "scan_supplier_kpis_job": tables_sql.SCAN_SUPPLIER_KPIS_SQL,
    "delivered_flag": kpis_sql.DELIVERED_FLAG_SQL,
    "on_time_flag": kpis_sql.ON_TIME_FLAG_SQL,
    "first_attempt_flag": kpis_sql.FIRST_ATTEMPT_FLAG_SQL,
    "defect_flag": kpis_sql.DEFECT_FLAG_SQL,
    "defective_orders": kpis_sql.DEFECTIVE_ORDERS_SQL,
    "orders_with_routes": kpis_sql.ORDERS_WITH_ROUTES_SQL,
    "orders_with_actuals": kpis_sql.ORDERS_WITH_ACTUALS_SQL,
    "unmatched_orders": kpis_sql.UNMATCHED_ORDERS_SQL,
    "routes_without_orders": kpis_sql.ROUTES_WITHOUT_ORDERS_SQL,
    "valid_gps_fixes": gps_sql.VALID_GPS_FIXES_SQL,
    "gps_segments": gps_sql.GPS_SEGMENTS_SQL,
    "ordered_gps_trace": gps_sql.ORDERED_GPS_TRACE_SQL,
    "route_time_span": gps_sql.ROUTE_TIME_SPAN_SQL,
    "route_idle_seconds": gps_sql.ROUTE_IDLE_SECONDS_SQL,
    "route_active_seconds": gps_sql.ROUTE_ACTIVE_SECONDS_SQL,
    "route_path_km": gps_sql.ROUTE_PATH_KM_SQL,
    "route_actuals": gps_sql.ROUTE_ACTUALS_SQL,
    "actual_hours": gps_sql.ACTUAL_HOURS_SQL,
    "idle_ratio": gps_sql.IDLE_RATIO_SQL,
    "active_hours": gps_sql.ACTIVE_HOURS_SQL,
    "routes_without_gps": gps_sql.ROUTES_WITHOUT_GPS_SQL,
    "sla_target_hours": gps_sql.SLA_TARGET_HOURS_SQL,
    "duration_vs_sla": gps_sql.DURATION_VS_SLA_SQL,
    "distance_variance": gps_sql.DISTANCE_VARIANCE_SQL,
    "route_day_counts": kpis_sql.ROUTE_DAY_COUNTS_SQL,
    "on_time_rate": kpis_sql.ON_TIME_RATE_SQL,
    "defect_rate": kpis_sql.DEFECT_RATE_SQL,
    "first_attempt_rate": kpis_sql.FIRST_ATTEMPT_RATE_SQL,
    "stops_per_hour": kpis_sql.STOPS_PER_HOUR_SQL,
    "mean_duration_vs_sla": kpis_sql.MEAN_DURATION_VS_SLA_SQL,
    "mean_distance_variance": kpis_sql.MEAN_DISTANCE_VARIANCE_SQL,
    "mean_idle_ratio": kpis_sql.MEAN_IDLE_RATIO_SQL,
    "daily_route_kpis": kpis_sql.DAILY_ROUTE_KPIS_SQL,
    "ordered_scoreboard": kpis_sql.ORDERED_SCOREBOARD_SQL,
    "station_day_rollup": kpis_sql.STATION_DAY_ROLLUP_SQL,
    "route_alerts": kpis_sql.ROUTE_ALERTS_SQL,
    "alert_on_time": kpis_sql.ALERT_ON_TIME_SQL,
    "alert_defect_rate": kpis_sql.ALERT_DEFECT_RATE_SQL,
    "alert_first_attempt": kpis_sql.ALERT_FIRST_ATTEMPT_SQL,
    "alert_idle_time": kpis_sql.ALERT_IDLE_TIME_SQL,
    "alert_distance": kpis_sql.ALERT_DISTANCE_SQL,
    "ordered_alerts": kpis_sql.ORDERED_ALERTS_SQL,
    "threshold_alerts": kpis_sql.SUPPLIER_ALERTS_SQL,
    "supplier_alert_on_time": kpis_sql.SUPPLIER_ALERT_ON_TIME_SQL,
    "supplier_alert_defect": kpis_sql.SUPPLIER_ALERT_DEFECT_SQL,
    "supplier_alert_compliance": kpis_sql.SUPPLIER_ALERT_COMPLIANCE_SQL,
    "supplier_alert_savings": kpis_sql.SUPPLIER_ALERT_SAVINGS_SQL,
    "write_route_kpis": kpis_sql.DAILY_ROUTE_KPIS_SQL,
    "write_route_alerts": kpis_sql.ROUTE_ALERTS_SQL,
    "write_supplier_alerts": kpis_sql.SUPPLIER_ALERTS_SQL,
    "refresh_route_reports": kpis_sql.DAILY_ROUTE_KPIS_SQL,
    "supplier_alert_report": kpis_sql.SUPPLIER_ALERTS_SQL,
    "current_delivery_orders": kpis_sql.CURRENT_DELIVERY_ORDERS_SQL,
    "carrier_monthly_kpis": kpis_sql.CARRIER_MONTHLY_KPIS_SQL,
    "delivery_hotspots": kpis_sql.DELIVERY_HOTSPOTS_SQL,
    "input_audit": kpis_sql.INPUT_AUDIT_SQL,
    "idle_spells": gps_sql.IDLE_SPELLS_SQL,
    "gps_distance_faults": gps_sql.GPS_DISTANCE_FAULTS_SQL,
    "promise_shifts": reviews_sql.PROMISE_SHIFTS_SQL,
    "late_delivery_factors": reviews_sql.LATE_DELIVERY_FACTORS_SQL,
    "defect_backlog": reviews_sql.DEFECT_BACKLOG_SQL,
    "supplier_breach_streaks": reviews_sql.SUPPLIER_BREACH_STREAKS_SQL,
}

# The odd tables carry nulls, repeats and repeated keys; run the jobs whose
# logic those stress on them too.
ODD = {
    "scan_gps_logs_job", "defect_flag", "orders_with_routes", "unmatched_orders", "routes_without_orders",
    "gps_segments", "ordered_gps_trace", "route_actuals", "daily_route_kpis", "station_day_rollup", "route_alerts", "ordered_alerts",
    "threshold_alerts", "current_delivery_orders", "carrier_monthly_kpis", "delivery_hotspots", "input_audit", "idle_spells",
    "gps_distance_faults", "promise_shifts", "late_delivery_factors", "defect_backlog", "supplier_breach_streaks",
}


@pytest.mark.parametrize(
    ("name", "folder"),
    [(n, "sf0.001") for n in CASES] + [(n, "odd") for n in sorted(ODD)],
)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables_dir = os.path.join(data_root, folder)
    cols, rows = duckdb_rows(tables_dir, CASES[name])
    assert_same_rows(getattr(jobs, name)(spark, tables_dir), cols, rows, digits=6)
