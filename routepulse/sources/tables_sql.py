"""Reference SQL (DuckDB dialect) for the table readers: the declared columns,
in order, with NaN read as missing. The test suite compares the readers with
these over parquet inputs."""

SCAN_DELIVERY_ORDERS_SQL = """
SELECT order_id, route_id, station_id, region, carrier_id, promised_at, delivered_at,
       CAST(first_attempt AS INTEGER) AS first_attempt, updated_at
FROM delivery_orders
"""

SCAN_ROUTES_SQL = """
SELECT route_id, route_date, driver_id, planned_start, planned_end,
       CASE WHEN isnan(planned_km) THEN NULL ELSE planned_km END AS planned_km,
       route_type, station_id, region, carrier_id
FROM routes
"""

SCAN_GPS_LOGS_SQL = """
SELECT route_id, ts,
       CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
       CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
       speed_kmh,
       CAST(idle_flag AS INTEGER) AS idle_flag, CAST(engine_on AS INTEGER) AS engine_on,
       CAST(seq AS BIGINT) AS seq, received_at
FROM gps_logs
"""

SCAN_DEFECTS_OPTIONAL_SQL = "SELECT order_id, defect_type, created_at, resolved_at, notes FROM defects"

SCAN_SUPPLIER_KPIS_SQL = """
SELECT supplier, month,
       CASE WHEN isnan(on_time_rate) THEN NULL ELSE on_time_rate END AS on_time_rate,
       CASE WHEN isnan(defect_rate) THEN NULL ELSE defect_rate END AS defect_rate,
       CASE WHEN isnan(compliance_rate) THEN NULL ELSE compliance_rate END AS compliance_rate,
       CASE WHEN isnan(avg_savings_rate) THEN NULL ELSE avg_savings_rate END AS avg_savings_rate
FROM supplier_kpis
"""

# The ingested ping table holds every input row exactly once, values unchanged.
INGESTED_GPS_LOGS_SQL = """
SELECT route_id, ts, lat, lon, speed_kmh, CAST(idle_flag AS INTEGER) AS idle_flag,
       CAST(engine_on AS INTEGER) AS engine_on, CAST(seq AS BIGINT) AS seq, received_at
FROM gps_logs
"""
