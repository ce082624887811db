"""Reference DuckDB SQL for the scoreboard and its intermediate datasets, used to validate the Spark jobs."""

from kerbside.functions.sql import km, nan_to_null_sql, round_half_even_sql, seconds

STANDARD_TARGET_HOURS = (
    "CASE route_type WHEN 'Same-Day' THEN 6.5 WHEN 'Standard' THEN 9 ELSE 8 END::DOUBLE"
)

PLAN_JOIN_CONDITION = """o.route_id IS NOT DISTINCT FROM r.route_id AND o.station_id IS NOT DISTINCT FROM r.station_id
    AND o.region IS NOT DISTINCT FROM r.region AND o.carrier_id IS NOT DISTINCT FROM r.carrier_id"""

GPS_LEGS_SQL = f"""
SELECT seq, route_id, ts, prev_seq, {km("prev_lat", "prev_lon", "lat", "lon")} AS leg_km
FROM (
    SELECT *, lag(seq) OVER path AS prev_seq, lag(lat) OVER path AS prev_lat, lag(lon) OVER path AS prev_lon
    FROM gps_logs
    WHERE route_id IS NOT NULL AND isfinite(lat) AND isfinite(lon)
    WINDOW path AS (PARTITION BY route_id ORDER BY ts NULLS LAST, seq)
)
WHERE prev_lat IS NOT NULL
"""

ROUTE_ACTUALS_SQL = f"""
SELECT route_id, min(g.ts) AS actual_start, max(g.ts) AS actual_end,
       60 * coalesce(sum(idle_flag), 0)::BIGINT AS idle_seconds,
       60 * coalesce(sum(engine_on), 0)::BIGINT AS active_seconds,
       coalesce(sum(leg_km), 0) AS actual_km
FROM gps_logs g LEFT JOIN ({GPS_LEGS_SQL}) USING (route_id, seq)
WHERE route_id IS NOT NULL
GROUP BY route_id
"""

FLAGGED_ORDERS_SQL = """
SELECT *, (delivered_at IS NOT NULL)::INT AS delivered_flag,
       coalesce(delivered_at <= promised_at, false)::INT AS on_time_flag,
       coalesce(first_attempt, 0) AS first_attempt_flag,
       (EXISTS (FROM defects d WHERE d.order_id IS NOT DISTINCT FROM o.order_id))::INT AS defect_flag
FROM delivery_orders o
"""

ORDER_FLAGS_SQL = f"""
SELECT order_id, route_id, delivered_flag, on_time_flag, first_attempt_flag, defect_flag FROM ({FLAGGED_ORDERS_SQL})
"""

PLANNED_ORDERS_SQL = f"""
SELECT o.*, route_date, route_type, {nan_to_null_sql("planned_km")} AS planned_km
FROM ({FLAGGED_ORDERS_SQL}) o LEFT JOIN routes r ON {PLAN_JOIN_CONDITION}
"""

CURRENT_ORDERS_SQL = """
SELECT * FROM delivery_orders
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY received_at DESC, route_id DESC, station_id DESC, region DESC, carrier_id DESC,
             promised_at DESC, delivered_at DESC, first_attempt DESC
)
"""

PLAN_SUBMISSIONS_SQL = f"""
SELECT * FROM (SELECT * REPLACE ({nan_to_null_sql("planned_km")} AS planned_km) FROM routes WHERE route_id IS NOT NULL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY route_id, received_at
    ORDER BY route_date DESC, driver_id DESC, planned_start DESC, planned_end DESC, planned_km DESC,
             route_type DESC, station_id DESC, region DESC, carrier_id DESC
)
"""

CURRENT_PLANS_SQL = f"""
SELECT * FROM ({PLAN_SUBMISSIONS_SQL}) QUALIFY received_at = max(received_at) OVER (PARTITION BY route_id)
"""

CURRENT_SUPPLIER_MONTHS_SQL = f"""
SELECT * FROM (
    SELECT supplier, date_trunc('month', month)::DATE AS month, received_at,
           {nan_to_null_sql("on_time_rate")} AS on_time_rate, {nan_to_null_sql("defect_rate")} AS defect_rate,
           {nan_to_null_sql("compliance_rate")} AS compliance_rate, {nan_to_null_sql("avg_savings_rate")} AS avg_savings_rate
    FROM supplier_kpis
    WHERE supplier IS NOT NULL AND month IS NOT NULL
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY supplier, month
    ORDER BY received_at DESC, on_time_rate DESC, defect_rate DESC, compliance_rate DESC, avg_savings_rate DESC
)
"""


def _order_metrics_sql(target_hours: str, ping_seconds: int) -> str:
    return f"""
    SELECT *, coalesce(active_seconds, 0) // 60 * {ping_seconds} / 3600 AS active_hours,
           idle_seconds / nullif(active_seconds, 0) AS idle_ratio,
           {target_hours} AS target_hours,
           {seconds("actual_start", "actual_end")} / 3600 AS actual_hours,
           actual_hours - target_hours AS duration_vs_sla,
           actual_km - planned_km AS dist_var_km
    FROM ({PLANNED_ORDERS_SQL}) LEFT JOIN ({ROUTE_ACTUALS_SQL}) USING (route_id)
    """


def scoreboard_sql(
    target_hours: str = STANDARD_TARGET_HOURS, ping_seconds: int = 60
) -> str:
    """Return SQL that aggregates the scoreboard from order-level rows. ``target_hours`` is a SQL expression."""
    return f"""
    SELECT route_date, station_id, region, carrier_id, route_id, route_type,
           count(*) AS orders, sum(delivered_flag)::BIGINT AS delivered,
           {round_half_even_sql("sum(on_time_flag) / greatest(1, sum(delivered_flag)) * 100", 1)} AS otd_pct,
           {round_half_even_sql("sum(defect_flag) / count(*) * 100", 2)} AS defect_rate_pct,
           {round_half_even_sql("sum(first_attempt_flag) / greatest(1, sum(delivered_flag)) * 100", 1)} AS first_attempt_pct,
           {round_half_even_sql("sum(delivered_flag) / greatest(0.1e0, max(active_hours))", 2)} AS stops_per_hour,
           {round_half_even_sql("max(duration_vs_sla)", 2)} AS duration_vs_sla_hr,
           {round_half_even_sql("avg(dist_var_km)", 2)} AS dist_variance_km,
           {round_half_even_sql("max(idle_ratio) * 100", 1)} AS idle_ratio_pct
    FROM ({_order_metrics_sql(target_hours, ping_seconds)})
    GROUP BY route_date, station_id, region, carrier_id, route_id, route_type
    """


ORDER_ROUTE_METRICS_SQL = f"""
SELECT order_id, route_id, route_date, route_type,
       active_hours, idle_ratio, target_hours, actual_hours, duration_vs_sla, dist_var_km
FROM ({_order_metrics_sql(STANDARD_TARGET_HOURS, 60)})
"""

SCOREBOARD_SQL = scoreboard_sql()

_FIVE_MINUTE_FLEET_HOURS = """CASE route_type WHEN 'Same-Day' THEN 6 WHEN 'Prime' THEN 7.5 WHEN 'Standard' THEN 9.5
                                              WHEN 'Bulky' THEN 7 ELSE 8.5 END::DOUBLE"""

FIVE_MINUTE_FLEET_SCOREBOARD_SQL = scoreboard_sql(
    _FIVE_MINUTE_FLEET_HOURS, ping_seconds=300
)

FIVE_MINUTE_FLEET_ORDERS_SQL = _order_metrics_sql(
    _FIVE_MINUTE_FLEET_HOURS, ping_seconds=300
)


def deduplicated_sql(query: str) -> str:
    """Wrap a query so that it reads the latest record per order, the latest plan per route and deduplicated pings."""
    return f"""
    WITH clean_orders AS ({CURRENT_ORDERS_SQL}),
         clean_routes AS ({CURRENT_PLANS_SQL}),
         clean_pings AS (SELECT min(seq) AS seq, * EXCLUDE (seq, received_at) FROM gps_logs GROUP BY ALL)
    SELECT * FROM (
        WITH delivery_orders AS (FROM clean_orders), routes AS (FROM clean_routes), gps_logs AS (FROM clean_pings)
        {query}
    )
    """


DEDUPLICATED_SCOREBOARD_SQL = deduplicated_sql(SCOREBOARD_SQL)
