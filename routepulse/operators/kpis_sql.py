"""Reference SQL (DuckDB dialect) for the order flags, joins, scoreboard and alerts.

Each statement restates what its query returns, row by row, over views named
``delivery_orders``, ``routes``, ``gps_logs``, ``defects`` and
``supplier_kpis``; the test suite compares the Spark jobs with them.
"""

from routepulse.operators.gps_sql import ROUTE_ACTUALS_CTES

_SLA_CASE = """
CASE route_type WHEN 'Same-Day' THEN 6.5::DOUBLE WHEN 'Prime' THEN 8.0::DOUBLE
                WHEN 'Standard' THEN 9.0::DOUBLE ELSE 8.0::DOUBLE END
"""

_ROUTE_MATCH = """
    o.route_id IS NOT DISTINCT FROM r.route_id AND o.station_id IS NOT DISTINCT FROM r.station_id
    AND o.region IS NOT DISTINCT FROM r.region AND o.carrier_id IS NOT DISTINCT FROM r.carrier_id
"""

DELIVERED_FLAG_SQL = """
SELECT order_id, updated_at, CASE WHEN delivered_at IS NOT NULL THEN 1 ELSE 0 END AS delivered_flag
FROM delivery_orders
"""

ON_TIME_FLAG_SQL = """
SELECT order_id, updated_at, CASE WHEN delivered_at <= promised_at THEN 1 ELSE 0 END AS on_time_flag
FROM delivery_orders
"""

FIRST_ATTEMPT_FLAG_SQL = """
SELECT order_id, updated_at, CAST(coalesce(first_attempt, 0) AS INTEGER) AS first_attempt_flag
FROM delivery_orders
"""

DEFECT_FLAG_SQL = """
SELECT o.order_id, o.updated_at,
       CASE WHEN EXISTS (SELECT 1 FROM defects d WHERE d.order_id IS NOT DISTINCT FROM o.order_id)
            THEN 1 ELSE 0 END AS defect_flag
FROM delivery_orders o
"""

DEFECTIVE_ORDERS_SQL = "SELECT DISTINCT order_id FROM defects"

ORDERS_WITH_ROUTES_SQL = (
    """
SELECT o.order_id, o.route_id, o.station_id, o.region, o.carrier_id, o.promised_at, o.delivered_at,
       o.first_attempt, o.updated_at, r.route_date, r.route_type, r.planned_km
FROM delivery_orders o LEFT JOIN routes r ON """
    + _ROUTE_MATCH
)

ORDERS_WITH_ACTUALS_SQL = (
    "WITH "
    + ROUTE_ACTUALS_CTES
    + """, owr AS ("""
    + ORDERS_WITH_ROUTES_SQL
    + """)
SELECT owr.*, a.actual_start, a.actual_end, a.idle_seconds, a.active_seconds, a.actual_km
FROM owr LEFT JOIN route_actuals a ON owr.route_id = a.route_id
"""
)

UNMATCHED_ORDERS_SQL = (
    """
SELECT o.order_id, o.route_id, o.station_id, o.region, o.carrier_id, o.updated_at
FROM delivery_orders o WHERE NOT EXISTS (SELECT 1 FROM routes r WHERE """
    + _ROUTE_MATCH
    + ")"
)

ROUTES_WITHOUT_ORDERS_SQL = (
    """
SELECT DISTINCT r.route_id, r.route_date, r.station_id, r.region, r.carrier_id, r.route_type, r.planned_km
FROM routes r WHERE NOT EXISTS (SELECT 1 FROM delivery_orders o WHERE """
    + _ROUTE_MATCH
    + ")"
)

# Every order row joined to its routes rows and GPS actuals, with the per-row
# measures, then the unrounded measures per scoreboard key and the rounded
# scoreboard.
SCOREBOARD_CTES = (
    ROUTE_ACTUALS_CTES
    + """,
flagged AS (
    SELECT o.*,
           CASE WHEN delivered_at IS NOT NULL THEN 1 ELSE 0 END AS delivered_flag,
           CASE WHEN delivered_at <= promised_at THEN 1 ELSE 0 END AS on_time_flag,
           coalesce(first_attempt, 0) AS first_attempt_flag,
           CASE WHEN EXISTS (SELECT 1 FROM defects d WHERE d.order_id IS NOT DISTINCT FROM o.order_id)
                THEN 1 ELSE 0 END AS defect_flag
    FROM delivery_orders o
),
joined AS (
    SELECT o.*, r.route_date, r.route_type, r.planned_km
    FROM flagged o LEFT JOIN routes r ON """
    + _ROUTE_MATCH
    + """
),
order_rows AS (
    SELECT j.*,
           coalesce(a.active_seconds, 0) / 3600.0::DOUBLE AS active_hours,
           CAST(a.idle_seconds AS DOUBLE) / nullif(CAST(a.active_seconds AS DOUBLE), 0) AS idle_ratio,
           date_diff('microsecond', a.actual_start, a.actual_end) / 1e6::DOUBLE / 3600.0::DOUBLE
             - """
    + _SLA_CASE
    + """ AS duration_vs_sla,
           a.actual_km - j.planned_km AS dist_var_km
    FROM joined j LEFT JOIN route_actuals a ON j.route_id = a.route_id
),
measures AS (
    SELECT route_date, station_id, region, carrier_id, route_id, route_type,
           CAST(count(*) AS BIGINT) AS orders,
           CAST(sum(delivered_flag) AS BIGINT) AS delivered,
           CAST(sum(on_time_flag) AS DOUBLE) / greatest(1, sum(delivered_flag)) AS otd,
           CAST(sum(defect_flag) AS DOUBLE) / greatest(1, count(*)) AS defect_rate,
           CAST(sum(first_attempt_flag) AS DOUBLE) / greatest(1, sum(delivered_flag)) AS first_attempt,
           CAST(sum(delivered_flag) AS DOUBLE) / greatest(0.1::DOUBLE, max(active_hours)) AS stops_per_hour,
           CASE WHEN min(duration_vs_sla) = max(duration_vs_sla) THEN min(duration_vs_sla) ELSE avg(duration_vs_sla) END AS duration_vs_sla_hr,
           CASE WHEN min(dist_var_km) = max(dist_var_km) THEN min(dist_var_km) ELSE avg(dist_var_km) END AS dist_variance_km,
           CASE WHEN min(idle_ratio) = max(idle_ratio) THEN min(idle_ratio) ELSE avg(idle_ratio) END AS idle_ratio,
           CAST(sum(on_time_flag) AS BIGINT) AS on_time_orders,
           CAST(sum(first_attempt_flag) AS BIGINT) AS first_attempt_orders,
           CAST(sum(defect_flag) AS BIGINT) AS defective_orders
    FROM order_rows
    GROUP BY route_date, station_id, region, carrier_id, route_id, route_type
),
scoreboard AS (
    SELECT route_date, station_id, region, carrier_id, route_id, route_type, orders, delivered,
           round_even(otd * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE + 0.0::DOUBLE AS otd_pct,
           round_even(defect_rate * 100.0::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE AS defect_rate_pct,
           round_even(first_attempt * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE + 0.0::DOUBLE AS first_attempt_pct,
           round_even(stops_per_hour * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE AS stops_per_hour,
           round_even(duration_vs_sla_hr * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE AS duration_vs_sla_hr,
           round_even(dist_variance_km * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0::DOUBLE AS dist_variance_km,
           round_even(idle_ratio * 100.0::DOUBLE * 10.0::DOUBLE, 0) / 10.0::DOUBLE + 0.0::DOUBLE AS idle_ratio_pct
    FROM measures
),
alerts AS (
    SELECT route_date AS date, station_id AS station, route_id AS route,
           'On-Time Delivery below target' AS kpi_alert,
           'OTD was ' || printf('%.1f', otd_pct) || '% vs target 95.0%' AS details,
           'WARN' AS severity, 0 AS rule_position,
           route_date, station_id, region, carrier_id, route_id, route_type
    FROM scoreboard WHERE otd_pct < 95
    UNION ALL
    SELECT route_date, station_id, route_id, 'Defect Rate too high',
           'Defect Rate was ' || printf('%.1f', defect_rate_pct) || '% vs target 2.0%', 'CRITICAL', 1,
           route_date, station_id, region, carrier_id, route_id, route_type
    FROM scoreboard WHERE defect_rate_pct > 2
    UNION ALL
    SELECT route_date, station_id, route_id, 'First-Attempt Delivery below target',
           'First attempt success was ' || printf('%.1f', first_attempt_pct) || '% vs target 95.0%', 'WARN', 2,
           route_date, station_id, region, carrier_id, route_id, route_type
    FROM scoreboard WHERE first_attempt_pct < 95
    UNION ALL
    SELECT route_date, station_id, route_id, 'Idle Time High',
           'Idle time ratio was ' || printf('%.1f', idle_ratio_pct) || '% vs target 25.0%', 'INFO', 3,
           route_date, station_id, region, carrier_id, route_id, route_type
    FROM scoreboard WHERE idle_ratio_pct > 25
    UNION ALL
    SELECT route_date, station_id, route_id,
           'Distance ' || CASE WHEN dist_variance_km > 0 THEN 'over' ELSE 'under' END || ' plan',
           'Actual distance was ' || printf('%.1f', abs(dist_variance_km)) || ' km '
             || CASE WHEN dist_variance_km > 0 THEN 'over' ELSE 'under' END || ' plan (threshold 10.0 km)',
           'INFO', 4,
           route_date, station_id, region, carrier_id, route_id, route_type
    FROM scoreboard WHERE abs(dist_variance_km) > 10
)
"""
)

_KEY = "route_date, station_id, region, carrier_id, route_id, route_type"
_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _KEY.split(", "))

DAILY_ROUTE_KPIS_SQL = "WITH " + SCOREBOARD_CTES + " SELECT * FROM scoreboard"

ORDERED_SCOREBOARD_SQL = (
    "WITH " + SCOREBOARD_CTES + f" SELECT *, row_number() OVER (ORDER BY {_ORDER}) AS position FROM scoreboard"
)

ROUTE_DAY_COUNTS_SQL = "WITH " + SCOREBOARD_CTES + f" SELECT {_KEY}, orders, delivered FROM measures"
ON_TIME_RATE_SQL = "WITH " + SCOREBOARD_CTES + f" SELECT {_KEY}, otd FROM measures"
DEFECT_RATE_SQL = "WITH " + SCOREBOARD_CTES + f" SELECT {_KEY}, defect_rate FROM measures"
FIRST_ATTEMPT_RATE_SQL = "WITH " + SCOREBOARD_CTES + f" SELECT {_KEY}, first_attempt FROM measures"
STOPS_PER_HOUR_SQL = "WITH " + SCOREBOARD_CTES + f" SELECT {_KEY}, stops_per_hour FROM measures"
MEAN_DURATION_VS_SLA_SQL = "WITH " + SCOREBOARD_CTES + f" SELECT {_KEY}, duration_vs_sla_hr FROM measures"
MEAN_DISTANCE_VARIANCE_SQL = "WITH " + SCOREBOARD_CTES + f" SELECT {_KEY}, dist_variance_km FROM measures"
MEAN_IDLE_RATIO_SQL = "WITH " + SCOREBOARD_CTES + f" SELECT {_KEY}, idle_ratio FROM measures"

_ALERT_COLUMNS = "date, station, route, kpi_alert, details, severity"

ROUTE_ALERTS_SQL = "WITH " + SCOREBOARD_CTES + f" SELECT {_ALERT_COLUMNS} FROM alerts"


def _one_rule(position: int) -> str:
    return "WITH " + SCOREBOARD_CTES + f" SELECT {_ALERT_COLUMNS} FROM alerts WHERE rule_position = {position}"


ALERT_ON_TIME_SQL = _one_rule(0)
ALERT_DEFECT_RATE_SQL = _one_rule(1)
ALERT_FIRST_ATTEMPT_SQL = _one_rule(2)
ALERT_IDLE_TIME_SQL = _one_rule(3)
ALERT_DISTANCE_SQL = _one_rule(4)

ORDERED_ALERTS_SQL = (
    "WITH "
    + SCOREBOARD_CTES
    + f""" SELECT {_ALERT_COLUMNS},
       row_number() OVER (ORDER BY {_ORDER}, rule_position) AS position FROM alerts"""
)

# Supplier rules on unrounded fractions; NaN and null never fire.
SUPPLIER_ALERTS_SQL = """
SELECT supplier, month, kpi, value, threshold, severity FROM (
    SELECT supplier, month, 'on_time_rate' AS kpi, on_time_rate AS value, 0.95::DOUBLE AS threshold,
           'WARN' AS severity, 0 AS rule_position
    FROM supplier_kpis WHERE on_time_rate < 0.95::DOUBLE AND NOT isnan(on_time_rate)
    UNION ALL
    SELECT supplier, month, 'defect_rate', defect_rate, 0.02::DOUBLE, 'CRITICAL', 1
    FROM supplier_kpis WHERE defect_rate > 0.02::DOUBLE AND NOT isnan(defect_rate)
    UNION ALL
    SELECT supplier, month, 'compliance_rate', compliance_rate, 0.95::DOUBLE, 'WARN', 2
    FROM supplier_kpis WHERE compliance_rate < 0.95::DOUBLE AND NOT isnan(compliance_rate)
    UNION ALL
    SELECT supplier, month, 'avg_savings_rate', avg_savings_rate, 0.03::DOUBLE, 'INFO', 3
    FROM supplier_kpis WHERE avg_savings_rate < 0.03::DOUBLE AND NOT isnan(avg_savings_rate)
)
"""


def _supplier_rule(kpi: str) -> str:
    return f"SELECT * FROM ({SUPPLIER_ALERTS_SQL}) WHERE kpi = '{kpi}'"


SUPPLIER_ALERT_ON_TIME_SQL = _supplier_rule("on_time_rate")
SUPPLIER_ALERT_DEFECT_SQL = _supplier_rule("defect_rate")
SUPPLIER_ALERT_COMPLIANCE_SQL = _supplier_rule("compliance_rate")
SUPPLIER_ALERT_SAVINGS_SQL = _supplier_rule("avg_savings_rate")

# Station-day rollup: ratios recomputed from the summed order counts.
STATION_DAY_ROLLUP_SQL = (
    "WITH "
    + SCOREBOARD_CTES
    + """
SELECT route_date, station_id, CAST(count(*) AS BIGINT) AS routes,
       CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(delivered) AS BIGINT) AS delivered,
       round_even(CAST(sum(on_time_orders) AS DOUBLE) / greatest(1, sum(delivered)) * 100.0::DOUBLE * 10.0::DOUBLE, 0)
         / 10.0::DOUBLE + 0.0::DOUBLE AS otd_pct,
       round_even(CAST(sum(defective_orders) AS DOUBLE) / greatest(1, sum(orders)) * 100.0::DOUBLE * 100.0::DOUBLE, 0)
         / 100.0::DOUBLE + 0.0::DOUBLE AS defect_rate_pct,
       round_even(CAST(sum(first_attempt_orders) AS DOUBLE) / greatest(1, sum(delivered)) * 100.0::DOUBLE * 10.0::DOUBLE, 0)
         / 10.0::DOUBLE + 0.0::DOUBLE AS first_attempt_pct
FROM measures GROUP BY route_date, station_id
"""
)

CURRENT_DELIVERY_ORDERS_SQL = """
SELECT DISTINCT * FROM delivery_orders o
WHERE order_id IS NOT NULL
  AND updated_at = (SELECT max(updated_at) FROM delivery_orders v WHERE v.order_id = o.order_id)
"""

CARRIER_MONTHLY_KPIS_SQL = """
SELECT carrier_id AS supplier, CAST(date_trunc('month', promised_at) AS DATE) AS month,
       count(*) FILTER (delivered_at <= promised_at) / greatest(1, count(delivered_at))::DOUBLE AS on_time_rate,
       count(*) FILTER (EXISTS (SELECT 1 FROM defects d WHERE d.order_id IS NOT DISTINCT FROM o.order_id))
           / count(*)::DOUBLE AS defect_rate
FROM delivery_orders o
WHERE carrier_id IS NOT NULL AND promised_at IS NOT NULL
GROUP BY ALL
"""

DELIVERY_HOTSPOTS_SQL = """
WITH fixes AS (
    SELECT route_id, ts, arg_max(lat, seq) AS lat, arg_max(lon, seq) AS lon FROM gps_logs
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon) AND ts IS NOT NULL
    GROUP BY route_id, ts
),
flagged AS (
    SELECT route_id, promised_at, delivered_at,
           EXISTS (SELECT 1 FROM defects d WHERE d.order_id IS NOT DISTINCT FROM o.order_id) AS defective
    FROM delivery_orders o WHERE delivered_at IS NOT NULL
),
placed AS (
    SELECT o.*, f.ts >= o.delivered_at - INTERVAL 10 MINUTE AS near, f.lat, f.lon
    FROM flagged o ASOF LEFT JOIN fixes f ON o.route_id = f.route_id AND o.delivered_at >= f.ts
)
SELECT CASE WHEN near THEN CAST(floor(100.0::DOUBLE * lat) AS BIGINT) END AS lat_cell,
       CASE WHEN near THEN CAST(floor(100.0::DOUBLE * lon) AS BIGINT) END AS lon_cell,
       count(*) AS deliveries, count(*) FILTER (delivered_at <= promised_at) AS on_time,
       count(*) FILTER (defective) AS defective
FROM placed GROUP BY 1, 2
"""

INPUT_AUDIT_SQL = (
    """
SELECT 'orders_repeated' AS check_name, count(order_id) - count(DISTINCT order_id) AS failed_rows, count(*) AS total_rows
FROM delivery_orders
UNION ALL SELECT 'orders_without_route', count(*) FILTER (NOT EXISTS (SELECT 1 FROM routes r WHERE """
    + _ROUTE_MATCH
    + """)), count(*) FROM delivery_orders o
UNION ALL SELECT 'orders_without_promise', count(*) FILTER (delivered_at IS NOT NULL AND promised_at IS NULL), count(*)
FROM delivery_orders
UNION ALL SELECT 'routes_repeated',
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT route_id, station_id, region, carrier_id FROM routes)), count(*)
FROM routes
UNION ALL SELECT 'routes_unknown_type',
    count(*) FILTER (route_type IS NULL OR route_type NOT IN ('Same-Day', 'Prime', 'Standard')), count(*) FROM routes
UNION ALL SELECT 'defects_without_order',
    count(*) FILTER (NOT EXISTS (SELECT 1 FROM delivery_orders o WHERE o.order_id = d.order_id)), count(*) FROM defects d
UNION ALL SELECT 'pings_repeated', count(*) - count(DISTINCT seq), count(*) FROM gps_logs
UNION ALL SELECT 'pings_without_route',
    count(*) FILTER (NOT EXISTS (SELECT 1 FROM routes r WHERE r.route_id = g.route_id)), count(*) FROM gps_logs g
UNION ALL SELECT 'pings_without_position', count(*) FILTER (lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)), count(*)
FROM gps_logs
UNION ALL SELECT 'pings_without_time', count(*) FILTER (ts IS NULL), count(*) FROM gps_logs
"""
)
