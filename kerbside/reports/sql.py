"""Reference DuckDB SQL for the dashboard tables, used to validate the Spark jobs."""

from kerbside.functions.sql import normalize_text_sql, seconds
from kerbside.kpis.sql import (
    CURRENT_ORDERS_SQL,
    CURRENT_PLANS_SQL,
    CURRENT_SUPPLIER_MONTHS_SQL,
    FLAGGED_ORDERS_SQL,
    PLANNED_ORDERS_SQL,
    ROUTE_ACTUALS_SQL,
    SCOREBOARD_SQL,
)

_POOLED_RATES_SQL = """count(*) AS orders, sum(delivered_flag)::BIGINT AS delivered,
    100 * sum(on_time_flag) / greatest(1, sum(delivered_flag)) AS otd_pct,
    100 * sum(first_attempt_flag) / greatest(1, sum(delivered_flag)) AS first_attempt_pct,
    100 * sum(defect_flag) / count(*) AS defect_rate_pct"""

STATION_DAILY_KPIS_SQL = f"""
SELECT route_date, station_id, count(DISTINCT route_id) AS routes, {_POOLED_RATES_SQL}
FROM ({PLANNED_ORDERS_SQL})
GROUP BY route_date, station_id
"""

NETWORK_KPI_CUBE_SQL = f"""
SELECT grouping(region, carrier_id, route_type)::INT AS level, region, carrier_id, route_type, {_POOLED_RATES_SQL}
FROM ({PLANNED_ORDERS_SQL})
GROUP BY CUBE (region, carrier_id, route_type)
HAVING count(*) > 0
"""

STATION_ROLLING_OTD_SQL = f"""
WITH dated AS (FROM ({PLANNED_ORDERS_SQL}) WHERE route_date IS NOT NULL)
SELECT station_id, route_date, delivered AS delivered_7d, 100 * on_time / nullif(delivered, 0) AS otd_7d_pct,
       100 * on_time_before / nullif(delivered_before, 0) AS prior_otd_7d_pct,
       CASE WHEN delivered > 0 AND delivered_before > 0
            THEN ['down', 'flat', 'up'][2 + sign(on_time * delivered_before - on_time_before * delivered)] END AS trend
FROM (
    SELECT d.station_id, d.route_date,
           count(*) FILTER (o.route_date > d.route_date - 7 AND delivered_flag = 1) AS delivered,
           count(*) FILTER (o.route_date > d.route_date - 7 AND on_time_flag = 1) AS on_time,
           count(*) FILTER (o.route_date <= d.route_date - 7 AND delivered_flag = 1) AS delivered_before,
           count(*) FILTER (o.route_date <= d.route_date - 7 AND on_time_flag = 1) AS on_time_before
    FROM (SELECT DISTINCT station_id, route_date FROM dated) d
    JOIN dated o ON o.station_id IS NOT DISTINCT FROM d.station_id
                AND o.route_date BETWEEN d.route_date - 13 AND d.route_date
    GROUP BY ALL
)
"""

WORST_ROUTES_SQL = f"""
SELECT date_trunc('week', route_date)::DATE AS week_start,
       (rank() OVER (PARTITION BY station_id, week_start ORDER BY otd_pct, orders DESC))::INT AS position,
       route_date, station_id, region, carrier_id, route_id, route_type, orders, otd_pct
FROM ({SCOREBOARD_SQL})
WHERE route_date IS NOT NULL
QUALIFY "position" <= 3
"""

DRIVER_SCORECARD_SQL = f"""
SELECT driver_id, count(*) AS routes,
       coalesce(sum(n), 0)::BIGINT AS orders, coalesce(sum(done), 0)::BIGINT AS delivered,
       100 * coalesce(sum(on_time), 0) / greatest(1, sum(done)) AS otd_pct,
       100 * coalesce(sum(defective), 0) / greatest(1, sum(n)) AS defect_rate_pct,
       100 * sum(idle_seconds) / nullif(sum(active_seconds), 0) AS idle_ratio_pct,
       rank() OVER (ORDER BY coalesce(sum(on_time), 0) / greatest(1, sum(done)) DESC) AS otd_rank
FROM ({CURRENT_PLANS_SQL})
LEFT JOIN (
    SELECT route_id, count(*) AS n, sum(delivered_flag) AS done, sum(on_time_flag) AS on_time,
           sum(defect_flag) AS defective
    FROM ({FLAGGED_ORDERS_SQL}) GROUP BY route_id
) USING (route_id)
LEFT JOIN ({ROUTE_ACTUALS_SQL}) USING (route_id)
WHERE driver_id IS NOT NULL
GROUP BY driver_id
"""

SCHEDULE_ADHERENCE_SQL = f"""
SELECT route_id, route_date, station_id, {seconds("planned_start", "actual_start")} / 60 AS start_delay_min,
       {seconds("planned_end", "actual_end")} / 60 AS end_delay_min, end_delay_min - start_delay_min AS overrun_min
FROM ({CURRENT_PLANS_SQL}) LEFT JOIN ({ROUTE_ACTUALS_SQL}) USING (route_id)
"""

DOUBLE_BOOKINGS_SQL = f"""
WITH booked AS (FROM ({CURRENT_PLANS_SQL}) WHERE planned_start < planned_end)
SELECT driver_id, a.route_id AS route_a, b.route_id AS route_b,
       {seconds("greatest(a.planned_start, b.planned_start)", "least(a.planned_end, b.planned_end)")} / 60
           AS overlap_min
FROM booked a JOIN booked b USING (driver_id)
WHERE a.route_id < b.route_id AND overlap_min > 0
"""

LATENESS_PROFILE_SQL = """
SELECT *, 100 * orders / sum(orders) OVER (PARTITION BY region, promise_hour) AS share_pct
FROM (
    SELECT region, hour(promised_at)::INT AS promise_hour,
           CASE WHEN delivered_at IS NULL THEN 'undelivered'
                WHEN delivered_at < promised_at - INTERVAL 1 HOUR THEN 'early'
                WHEN delivered_at <= promised_at THEN 'on_time'
                WHEN delivered_at <= promised_at + INTERVAL 15 MINUTE THEN 'late_15m'
                WHEN delivered_at <= promised_at + INTERVAL 1 HOUR THEN 'late_1h'
                WHEN delivered_at <= promised_at + INTERVAL 24 HOUR THEN 'late_1d' ELSE 'later' END AS band,
           count(*) AS orders
    FROM delivery_orders
    WHERE promised_at IS NOT NULL
    GROUP BY ALL
)
"""

_NORMALISED_DEFECTS_SQL = f"""
SELECT *, if({normalize_text_sql("defect_type")} IN ('ndr', 'late', 'damaged', 'lost'), {normalize_text_sql("defect_type")}, 'other') AS type
FROM defects
"""

_DEDUPLICATED_DEFECTS_SQL = f"""
SELECT order_id, type, created_at, max(resolved_at) FILTER (resolved_at >= created_at) AS resolution
FROM ({_NORMALISED_DEFECTS_SQL})
WHERE created_at IS NOT NULL
GROUP BY order_id, type, created_at
"""

DEFECT_MIX_SQL = f"""
SELECT *,
       100 * affected_orders / (
           SELECT count(DISTINCT order_id) FROM delivery_orders o WHERE o.carrier_id IS NOT DISTINCT FROM mix.carrier_id
       ) AS rate_pct,
       100 * affected_orders / sum(affected_orders) OVER (PARTITION BY carrier_id) AS share_pct
FROM (
    SELECT carrier_id, type, count(DISTINCT order_id) AS affected_orders
    FROM delivery_orders JOIN ({_NORMALISED_DEFECTS_SQL}) USING (order_id)
    GROUP BY ALL
) mix
"""

DEFECT_BACKLOG_SQL = f"""
WITH cases AS ({_DEDUPLICATED_DEFECTS_SQL}),
     days AS (
         SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
         FROM (
             SELECT min(created_at)::DATE AS first_day, max(coalesce(resolution, created_at))::DATE AS last_day
             FROM cases
         )
     )
SELECT type, day, count(*) FILTER (created_at::DATE = day) AS opened,
       count(*) FILTER (resolution::DATE = day) AS resolved,
       count(*) FILTER (created_at::DATE <= day AND (resolution IS NULL OR resolution::DATE > day)) AS open_at_end
FROM (SELECT *, unnest((SELECT list(day) FROM days)) AS day FROM cases)
GROUP BY type, day
"""

RESOLUTION_CURVE_SQL = f"""
WITH aged AS (
    SELECT type, resolution,
           greatest(0, floor(
               {seconds("created_at", "coalesce(resolution, (SELECT max(received_at) FROM defects))")} / 86400
           ))::INT AS age_days
    FROM ({_DEDUPLICATED_DEFECTS_SQL})
)
SELECT type, age_days, at_risk, resolved,
       product(1 - resolved / at_risk) OVER (PARTITION BY type ORDER BY age_days) AS still_open_share
FROM (
    SELECT *, (SELECT count(*) FROM aged WHERE aged.type = step.type AND aged.age_days >= step.age_days) AS at_risk
    FROM (SELECT type, age_days, count(*) AS resolved FROM aged WHERE resolution IS NOT NULL GROUP BY ALL) step
)
"""

SUPPLIER_KPI_TRENDS_SQL = f"""
WITH stated AS (
    FROM ({CURRENT_SUPPLIER_MONTHS_SQL})
    UNPIVOT (value FOR kpi IN (on_time_rate, defect_rate, compliance_rate, avg_savings_rate))
)
SELECT s.supplier, s.month, s.kpi, s.value, m.value AS prior_month_value, y.value AS prior_year_value,
       rank() OVER (PARTITION BY s.month, s.kpi ORDER BY if(s.kpi = 'defect_rate', s.value, -s.value)) AS peer_rank,
       count(*) OVER (PARTITION BY s.month, s.kpi) AS peers
FROM stated s
LEFT JOIN stated m ON m.supplier = s.supplier AND m.kpi = s.kpi AND m.month = s.month - INTERVAL 1 MONTH
LEFT JOIN stated y ON y.supplier = s.supplier AND y.kpi = s.kpi AND y.month = s.month - INTERVAL 12 MONTH
"""

_SEGMENT_DIMENSIONS = (
    "station_id",
    "carrier_id",
    "route_type",
    "driver_id",
    "route_date",
)

LATE_SEGMENTS_SQL = f"""
WITH deliveries AS (
    SELECT o.station_id, o.carrier_id, route_type, driver_id, route_date,
           (delivered_at <= promised_at) IS NOT TRUE AS is_missed
    FROM delivery_orders o LEFT JOIN ({CURRENT_PLANS_SQL}) USING (route_id) WHERE delivered_at IS NOT NULL
), striking AS (
    SELECT * FROM (
        SELECT mask, {", ".join(f"if(mask & {1 << bit} > 0, {name}, NULL) AS {name}" for bit, name in enumerate(_SEGMENT_DIMENSIONS))},
               count(*) AS deliveries, count(*) FILTER (is_missed) AS missed
        FROM deliveries, range(1, 32) masks(mask)
        WHERE {" AND ".join(f"(mask & {1 << bit} = 0 OR {name} IS NOT NULL)" for bit, name in enumerate(_SEGMENT_DIMENSIONS))}
        GROUP BY ALL
    ), (SELECT count(*) AS all_deliveries, count(*) FILTER (is_missed) AS all_missed FROM deliveries)
    WHERE missed >= 10 AND missed * all_deliveries >= 2 * all_missed * deliveries
)
SELECT * EXCLUDE (mask, all_deliveries, all_missed), missed / deliveries / (all_missed / all_deliveries) AS lift
FROM striking s
WHERE NOT EXISTS (
    FROM striking b WHERE b.mask <> s.mask
    AND {" AND ".join(f"(b.{name} IS NULL OR b.{name} = s.{name})" for name in _SEGMENT_DIMENSIONS)}
)
"""

UNDELIVERED_FOLLOWUP_SQL = f"""
SELECT order_id, station_id, carrier_id, failed_at, delivered_at,
       CASE WHEN delivered_at IS NOT NULL THEN 'delivered'
            WHEN order_id IN (SELECT order_id FROM defects WHERE {normalize_text_sql("defect_type")} = 'lost') THEN 'lost'
            WHEN order_id IN (SELECT order_id FROM defects) THEN 'reported' ELSE 'unaccounted' END AS outcome,
       {seconds("promised_at", "greatest(promised_at, coalesce(delivered_at, newest))")} / 3600 AS overdue_hours
FROM ({CURRENT_ORDERS_SQL})
JOIN (
    SELECT order_id, min(received_at) AS failed_at FROM delivery_orders WHERE delivered_at IS NULL GROUP BY order_id
) USING (order_id), (SELECT max(received_at) AS newest FROM delivery_orders)
"""
