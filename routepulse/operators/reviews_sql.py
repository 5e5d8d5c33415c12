"""Reference SQL (DuckDB dialect) for the reviews of planners and managers, over views of the input tables."""

from routepulse.operators.kpis_sql import _ROUTE_MATCH, SUPPLIER_ALERTS_SQL

PROMISE_SHIFTS_SQL = """
WITH delivered AS (
    SELECT upper(trim(station_id)) AS station_id, CAST(hour(promised_at) AS INTEGER) AS promised_hour,
           date_diff('microsecond', promised_at, delivered_at) AS late
    FROM delivery_orders WHERE promised_at IS NOT NULL AND delivered_at IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, promised_hour ORDER BY late) AS place,
           count(*) OVER (PARTITION BY station_id, promised_hour) AS n
    FROM delivered
)
SELECT station_id, promised_hour, count(*) AS deliveries, count(*) FILTER (late <= 0) AS on_time,
       CAST(ceil(min(late) FILTER (100 * place >= 95 * n) / 60e6::DOUBLE) AS BIGINT) AS shift_minutes
FROM ranked GROUP BY station_id, promised_hour
"""

LATE_DELIVERY_FACTORS_SQL = (
    """
WITH delivered AS (
    SELECT o.station_id, o.carrier_id, r.driver_id, r.route_type,
           CAST(isodow(o.promised_at) AS VARCHAR) AS weekday, CAST(hour(o.promised_at) AS VARCHAR) AS hour,
           CASE WHEN o.delivered_at <= o.promised_at THEN 0 ELSE 1 END AS late
    FROM delivery_orders o LEFT JOIN routes r ON """
    + _ROUTE_MATCH
    + """
    WHERE o.delivered_at IS NOT NULL
),
numbered AS (SELECT row_number() OVER () AS id, * FROM delivered),
named AS (
    SELECT id, late, unnest(['carrier_id', 'driver_id', 'hour', 'route_type', 'station_id', 'weekday']) AS factor,
           unnest([carrier_id, driver_id, hour, route_type, station_id, weekday]) AS value
    FROM numbered
),
counted AS (
    SELECT factor AS factor_1, value AS value_1, NULL::VARCHAR AS factor_2, NULL::VARCHAR AS value_2, late FROM named
    UNION ALL
    SELECT a.factor, a.value, b.factor, b.value, a.late FROM named a JOIN named b ON a.id = b.id AND a.factor < b.factor
)
SELECT factor_1, value_1, factor_2, value_2, count(*) AS deliveries, CAST(sum(late) AS BIGINT) AS not_on_time,
       sum(late) / count(*) / nullif((SELECT avg(late) FROM delivered), 0) AS lift
FROM counted GROUP BY factor_1, value_1, factor_2, value_2
"""
)

DEFECT_BACKLOG_SQL = """
WITH reports AS (
    SELECT lower(trim(defect_type)) AS defect_type, CAST(created_at AS DATE) AS opened_on,
           CASE WHEN resolved_at < created_at THEN CAST(created_at AS DATE) ELSE CAST(resolved_at AS DATE) END AS resolved_on
    FROM (SELECT DISTINCT * FROM defects) WHERE created_at IS NOT NULL
),
days AS (
    SELECT CAST(unnest(generate_series(min(opened_on), max(greatest(opened_on, resolved_on)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM reports
)
SELECT day, t.defect_type, count(*) FILTER (opened_on = day) AS opened, count(*) FILTER (resolved_on = day) AS resolved,
       count(*) FILTER (opened_on <= day AND (resolved_on IS NULL OR resolved_on > day)) AS open_at_end,
       CAST(day - min(opened_on) FILTER (opened_on <= day AND (resolved_on IS NULL OR resolved_on > day)) AS INTEGER) AS oldest_open_days
FROM days CROSS JOIN (SELECT DISTINCT defect_type FROM reports) t JOIN reports r ON r.defect_type IS NOT DISTINCT FROM t.defect_type
GROUP BY day, t.defect_type
"""

SUPPLIER_BREACH_STREAKS_SQL = (
    """
WITH breaches AS (
    SELECT lower(trim(supplier)) AS supplier, kpi, severity, CAST(date_trunc('month', month) AS DATE) AS month,
           CASE WHEN kpi = 'defect_rate' THEN max(value) ELSE min(value) END AS value
    FROM ("""
    + SUPPLIER_ALERTS_SQL
    + """) WHERE month IS NOT NULL GROUP BY 1, 2, 3, 4
),
started AS (
    SELECT *, CASE WHEN lag(month) OVER w + INTERVAL 1 MONTH = month THEN 0 ELSE 1 END AS starts
    FROM breaches WINDOW w AS (PARTITION BY supplier, kpi ORDER BY month)
),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY supplier, kpi ORDER BY month) AS run FROM started)
SELECT supplier, kpi, min(month) AS first_month, max(month) AS last_month, count(*) AS months,
       CASE WHEN kpi = 'defect_rate' THEN max(value) ELSE min(value) END AS worst_value, severity
FROM runs GROUP BY supplier, kpi, severity, run
"""
)
