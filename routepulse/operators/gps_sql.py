"""Reference SQL (DuckDB dialect) for the GPS operators.

Each statement restates what its operator returns in the plainest form,
straight over the input tables (views named ``gps_logs``, ``routes``); the
test suite compares the Spark operators with them.
"""

# Great-circle distance in km between (plat, plon) and (lat, lon), with the
# haversine term clamped to 1.
_HAVERSINE = """
    2 * 6371.0::DOUBLE * atan2(sqrt(least_a), sqrt(1 - least_a))
"""

# Valid routed fixes, each with the previous valid fix of its route, and the
# per-route GPS actuals built from them.
ROUTE_ACTUALS_CTES = """
valid_fixes AS (
    SELECT route_id, ts, seq, lat, lon,
           lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
    FROM gps_logs
    WHERE route_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND NOT isnan(lat) AND NOT isnan(lon)
    WINDOW w AS (PARTITION BY route_id ORDER BY ts ASC NULLS LAST, seq ASC)
),
haversine_terms AS (
    SELECT *,
           CASE WHEN a > 1 THEN 1.0::DOUBLE ELSE a END AS least_a
    FROM (
        SELECT *,
               pow(sin(radians(lat - plat) / 2), 2)
               + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2) AS a
        FROM valid_fixes
    )
),
segments AS (
    SELECT route_id, ts, seq, lat, lon,
           CASE WHEN plat IS NULL THEN NULL ELSE """ + _HAVERSINE + """ END AS segment_km
    FROM haversine_terms
),
path AS (
    SELECT route_id, coalesce(sum(segment_km), 0.0)::DOUBLE AS km FROM segments GROUP BY route_id
),
times AS (
    SELECT route_id, min(ts) AS actual_start, max(ts) AS actual_end,
           CAST(60 * coalesce(sum(idle_flag), 0) AS BIGINT) AS idle_seconds,
           CAST(60 * coalesce(sum(engine_on), 0) AS BIGINT) AS active_seconds
    FROM gps_logs WHERE route_id IS NOT NULL GROUP BY route_id
),
route_actuals AS (
    SELECT t.route_id, t.actual_start, t.actual_end, t.idle_seconds, t.active_seconds,
           coalesce(p.km, 0.0)::DOUBLE AS actual_km
    FROM times t LEFT JOIN path p ON t.route_id = p.route_id
)
"""

ROUTE_ACTUALS_SQL = "WITH " + ROUTE_ACTUALS_CTES + " SELECT * FROM route_actuals"

GPS_SEGMENTS_SQL = "WITH " + ROUTE_ACTUALS_CTES + " SELECT route_id, seq, ts, lat, lon, segment_km FROM segments"

ROUTE_PATH_KM_SQL = "WITH " + ROUTE_ACTUALS_CTES + " SELECT route_id, actual_km FROM route_actuals"

ROUTE_TIME_SPAN_SQL = "WITH " + ROUTE_ACTUALS_CTES + " SELECT route_id, actual_start, actual_end FROM times"

ROUTE_IDLE_SECONDS_SQL = "WITH " + ROUTE_ACTUALS_CTES + " SELECT route_id, idle_seconds FROM times"

ROUTE_ACTIVE_SECONDS_SQL = "WITH " + ROUTE_ACTUALS_CTES + " SELECT route_id, active_seconds FROM times"

ACTUAL_HOURS_SQL = (
    "WITH " + ROUTE_ACTUALS_CTES + " SELECT route_id, "
    "date_diff('microsecond', actual_start, actual_end) / 1e6::DOUBLE / 3600.0::DOUBLE AS actual_hours FROM times"
)

IDLE_RATIO_SQL = (
    "WITH " + ROUTE_ACTUALS_CTES + " SELECT route_id, "
    "CAST(idle_seconds AS DOUBLE) / nullif(CAST(active_seconds AS DOUBLE), 0) AS idle_ratio FROM times"
)

VALID_GPS_FIXES_SQL = """
SELECT * FROM gps_logs
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
"""

ORDERED_GPS_TRACE_SQL = """
SELECT route_id, seq, ts,
       row_number() OVER (PARTITION BY route_id ORDER BY ts ASC NULLS LAST, seq ASC) AS position
FROM gps_logs WHERE route_id IS NOT NULL
"""

ROUTES_WITHOUT_GPS_SQL = """
SELECT DISTINCT route_id FROM routes r
WHERE NOT EXISTS (SELECT 1 FROM gps_logs g WHERE g.route_id = r.route_id)
"""

ACTIVE_HOURS_SQL = """
WITH times AS (
    SELECT route_id, CAST(60 * coalesce(sum(engine_on), 0) AS BIGINT) AS active_seconds
    FROM gps_logs WHERE route_id IS NOT NULL GROUP BY route_id
)
SELECT r.route_id, coalesce(t.active_seconds, 0) / 3600.0::DOUBLE AS active_hours
FROM (SELECT DISTINCT route_id FROM routes) r LEFT JOIN times t ON r.route_id = t.route_id
"""

_SLA_CASE = """
CASE route_type WHEN 'Same-Day' THEN 6.5::DOUBLE WHEN 'Prime' THEN 8.0::DOUBLE
                WHEN 'Standard' THEN 9.0::DOUBLE ELSE 8.0::DOUBLE END
"""

SLA_TARGET_HOURS_SQL = "SELECT route_id, route_type, " + _SLA_CASE + " AS target_hours FROM routes"

DURATION_VS_SLA_SQL = (
    "WITH " + ROUTE_ACTUALS_CTES + """
SELECT r.route_id, r.route_type,
       date_diff('microsecond', t.actual_start, t.actual_end) / 1e6::DOUBLE / 3600.0::DOUBLE
       - """ + _SLA_CASE + """ AS duration_vs_sla
FROM routes r LEFT JOIN times t ON r.route_id = t.route_id
"""
)

DISTANCE_VARIANCE_SQL = (
    "WITH " + ROUTE_ACTUALS_CTES + """
SELECT r.route_id, r.planned_km, a.actual_km - r.planned_km AS dist_var_km
FROM routes r LEFT JOIN route_actuals a ON r.route_id = a.route_id
"""
)

IDLE_SPELLS_SQL = """
WITH trace AS (
    SELECT *, row_number() OVER w AS place,
           sum(CASE WHEN idle_flag = 1 THEN 0 ELSE 1 END) OVER (w ROWS UNBOUNDED PRECEDING) AS breaks
    FROM gps_logs WHERE route_id IS NOT NULL
    WINDOW w AS (PARTITION BY route_id ORDER BY ts ASC NULLS LAST, seq)
)
SELECT route_id, arg_min(seq, place) AS first_seq, min(ts) AS started_at, max(ts) AS ended_at,
       60 * count(*) AS idle_seconds,
       arg_min(lat, place) FILTER (lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)) AS lat,
       arg_min(lon, place) FILTER (lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)) AS lon
FROM trace WHERE idle_flag = 1 GROUP BY route_id, breaks
"""

GPS_DISTANCE_FAULTS_SQL = (
    "WITH "
    + ROUTE_ACTUALS_CTES
    + """,
timed AS (
    SELECT *, lag(ts) OVER (PARTITION BY route_id ORDER BY ts ASC NULLS LAST, seq ASC) AS previous_ts FROM segments
),
parted AS (
    SELECT route_id, segment_km,
           CASE WHEN ts IS NULL OR previous_ts IS NULL THEN 'untimed'
                WHEN segment_km > 1 + 150 * date_diff('microsecond', previous_ts, ts) / 3600e6::DOUBLE THEN 'jump'
                ELSE 'driven' END AS part
    FROM timed WHERE segment_km IS NOT NULL
)
SELECT t.route_id, coalesce(sum(segment_km), 0) AS actual_km,
       coalesce(sum(segment_km) FILTER (part = 'driven'), 0) AS driven_km,
       coalesce(sum(segment_km) FILTER (part = 'jump'), 0) AS jump_km,
       coalesce(sum(segment_km) FILTER (part = 'untimed'), 0) AS untimed_km,
       count(*) FILTER (part = 'jump') AS jumps
FROM times t LEFT JOIN parted p ON t.route_id = p.route_id GROUP BY t.route_id
"""
)
