"""Reference DuckDB queries over the full history, used to validate the final results of the streaming jobs."""

from kerbside.plans.sql import FILE_AUDIT_SQL, PLAN_VERSIONS_SQL
from kerbside.tracks.sql import GEOLOCATED_PINGS, TIMED_PINGS

DISTINCT_PINGS_SQL = """
SELECT DISTINCT route_id, ts, lat, lon, speed_kmh, idle_flag, engine_on
FROM gps_logs
WHERE received_at <= ts + INTERVAL 72 HOUR
"""

IDLE_ALERTS_SQL = f"""
SELECT route_id, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(back) AS window_start, count(*) AS engine_pings,
       count(*) FILTER (idle_flag = 1) AS idle_pings, 100 * idle_pings / engine_pings AS idle_ratio_pct
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {TIMED_PINGS})
WHERE engine_on = 1 AND received_at <= ts + INTERVAL 2 HOUR
GROUP BY route_id, window_start
HAVING engine_pings >= 5 AND 4 * idle_pings > engine_pings
"""

TRACKING_SESSIONS_SQL = f"""
SELECT route_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS pings,
       count(*) FILTER (engine_on = 1) AS engine_pings
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY route_id ORDER BY ts) AS session
    FROM (
        SELECT *, ts > lag(ts) OVER (PARTITION BY route_id ORDER BY ts) + INTERVAL 15 MINUTE AS after_gap
        FROM {TIMED_PINGS}
        WHERE received_at <= ts + INTERVAL 24 HOUR
    )
)
GROUP BY route_id, session
"""

LAST_POSITIONS_SQL = f"""
SELECT route_id, seq, ts, lat, lon, idle_flag, engine_on
FROM {GEOLOCATED_PINGS}
QUALIFY 1 = row_number() OVER (PARTITION BY route_id ORDER BY ts DESC, seq DESC)
"""

HOURLY_OTD_SQL = """
SELECT station_id, date_trunc('hour', delivered_at) AS hour_start, count(*) AS delivered,
       count(*) FILTER (delivered_at <= promised_at) AS on_time, 100 * on_time / delivered AS otd_pct,
       100 * on_time < 95 * delivered AS below_target
FROM delivery_orders
WHERE delivered_at IS NOT NULL
GROUP BY station_id, hour_start
"""

DEFECTS_WITH_ORDERS_SQL = """
SELECT order_id, route_id, station_id, carrier_id, defect_type, created_at
FROM delivery_orders o JOIN defects d USING (order_id)
WHERE d.received_at BETWEEN o.received_at - INTERVAL 14 DAY AND o.received_at + INTERVAL 14 DAY
"""

LOADED_FILES_SQL = f"""
SELECT feed, count(*) AS files, count(*) FILTER (NOT loaded) AS skipped_files,
       (sum(accepted) FILTER (loaded))::BIGINT AS accepted, (sum(rejected) FILTER (loaded))::BIGINT AS rejected
FROM ({FILE_AUDIT_SQL})
JOIN (SELECT file_id, file_id = min(file_id) OVER (PARTITION BY feed, body) AS loaded FROM inbox_files) USING (file_id)
GROUP BY feed
"""

MISSED_DEPARTURES_SQL = f"""
SELECT route_id, planned_start + INTERVAL 30 MINUTE AS due_at, station_id, driver_id, first_heard_at
FROM ({PLAN_VERSIONS_SQL})
LEFT JOIN (SELECT route_id, min(received_at) AS first_heard_at FROM gps_logs GROUP BY route_id) USING (route_id)
WHERE valid_from <= due_at AND (valid_to <= due_at) IS NOT TRUE AND (first_heard_at <= due_at) IS NOT TRUE
  AND due_at <= greatest((SELECT max(received_at) FROM routes), (SELECT max(received_at) FROM gps_logs))
"""
