"""Reference DuckDB SQL for the data quality reports, used to validate the Spark jobs."""

from kerbside.functions.sql import normalize_text_sql, nan_to_null_sql, seconds
from kerbside.kpis.sql import CURRENT_PLANS_SQL, PLAN_JOIN_CONDITION

_NORMALISED_KEYS_MATCH = " AND ".join(
    f"{normalize_text_sql(f'o.{name}')} IS NOT DISTINCT FROM {normalize_text_sql(f'r.{name}')}"
    for name in ("route_id", "station_id", "region", "carrier_id")
)

UNMATCHED_ORDERS_SQL = f"""
SELECT route_id, station_id, region, carrier_id,
       CASE WHEN route_id IS NULL THEN 'no_route_id'
            WHEN EXISTS (FROM routes r WHERE {_NORMALISED_KEYS_MATCH}) THEN 'spelling'
            WHEN NOT EXISTS (FROM routes r WHERE r.route_id = o.route_id) THEN 'unknown_route'
            ELSE 'other_keys' END AS reason,
       orders
FROM (SELECT route_id, station_id, region, carrier_id, count(*) AS orders FROM delivery_orders GROUP BY ALL) o
WHERE NOT EXISTS (FROM routes r WHERE {PLAN_JOIN_CONDITION})
"""

LINK_REPAIRS_SQL = f"""
WITH plans AS ({CURRENT_PLANS_SQL}), judged AS (
    SELECT o.* EXCLUDE (reason),
           CASE WHEN route_id IS NULL THEN 'no_route_id' WHEN {normalize_text_sql("route_id")} = 'r-unassigned' THEN 'placeholder'
                WHEN route_id IN (SELECT route_id FROM plans) THEN 'other_keys'
                WHEN n = 1 THEN 'route_spelling' WHEN n > 1 THEN 'ambiguous' ELSE 'unknown_route' END AS repair
    FROM ({UNMATCHED_ORDERS_SQL}) o
    LEFT JOIN (SELECT {normalize_text_sql("route_id")} AS id, count(*) AS n FROM plans GROUP BY id) ON id = {normalize_text_sql("route_id")}
)
SELECT o.*, r.route_id IS NOT NULL AS repairable, r.route_id AS plan_route_id,
       r.station_id AS plan_station_id, r.region AS plan_region, r.carrier_id AS plan_carrier_id
FROM judged o LEFT JOIN plans r ON {normalize_text_sql("o.route_id")} = {normalize_text_sql("r.route_id")}
 AND (repair = 'route_spelling' OR repair = 'other_keys' AND o.route_id = r.route_id)
"""

ROUTE_FEED_COVERAGE_SQL = """
SELECT route_id, coalesce(p, 0) AS plan_rows, coalesce(o, 0) AS order_rows, coalesce(g, 0) AS ping_rows,
       coalesce(located, 0) AS located_pings, plan_rows = 1 AND order_rows >= 1 AND located_pings >= 2 AS complete
FROM (SELECT route_id, count(*) AS p FROM routes GROUP BY ALL)
FULL JOIN (SELECT route_id, count(*) AS o FROM delivery_orders GROUP BY ALL) USING (route_id)
FULL JOIN (
    SELECT route_id, count(*) AS g, count(*) FILTER (isfinite(lat) AND isfinite(lon)) AS located
    FROM gps_logs GROUP BY ALL
) USING (route_id)
WHERE route_id IS NOT NULL
"""

LATE_DEFECT_RECONCILIATION_SQL = f"""
SELECT order_id,
       CASE WHEN late IS NULL THEN 'unknown_order' WHEN late AND reported IS NOT TRUE THEN 'unreported_late'
            WHEN reported AND NOT late THEN 'unfounded_late' END AS finding,
       coalesce(reports, 0) AS defect_rows
FROM (SELECT order_id, bool_or(delivered_at > promised_at) IS TRUE AS late FROM delivery_orders GROUP BY order_id)
FULL JOIN (
    SELECT order_id, bool_or({normalize_text_sql("defect_type")} = 'late') AS reported, count(*) AS reports
    FROM defects GROUP BY order_id
) USING (order_id)
WHERE order_id IS NOT NULL AND finding IS NOT NULL
"""

MORNING_RESTATEMENTS_SQL = """
SELECT station_id, promised_at::DATE AS promise_date,
       count(*) FILTER (known) AS orders_first, count(*) AS orders_final,
       count(*) FILTER (known AND delivered_at <= promised_at) AS on_time_first,
       count(*) FILTER (delivered_at <= promised_at) AS on_time_final,
       count(*) FILTER (known AND defective_then) AS defective_first,
       count(*) FILTER (defective_now) AS defective_final
FROM (
    SELECT *, received_at < promised_at::DATE + INTERVAL 30 HOUR AS known,
           EXISTS (FROM defects d WHERE d.order_id IS NOT DISTINCT FROM o.order_id) AS defective_now,
           EXISTS (FROM defects d WHERE d.order_id IS NOT DISTINCT FROM o.order_id
                   AND d.received_at < o.promised_at::DATE + INTERVAL 30 HOUR) AS defective_then
    FROM delivery_orders o
    WHERE promised_at IS NOT NULL
)
GROUP BY ALL
"""


def _key_audit_sql(table: str, *key_cols: str) -> str:
    non_null_key_rows = (
        f"{table} WHERE {' AND '.join(f'{name} IS NOT NULL' for name in key_cols)}"
    )
    group_by_key = f"GROUP BY {', '.join(key_cols)}"
    distinct_rows = f"(SELECT DISTINCT COLUMNS(lambda name: name NOT IN ('seq', 'received_at')) FROM {non_null_key_rows})"
    return f"""
    SELECT '{table}' AS table_name, count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM {non_null_key_rows}) AS null_key_rows,
           (SELECT count(*) FROM (SELECT 1 FROM {non_null_key_rows} {group_by_key})) AS distinct_keys,
           (SELECT count(*) FROM (SELECT 1 FROM {non_null_key_rows} {group_by_key} HAVING count(*) > 1)) AS repeated_keys,
           (SELECT count(*) FROM (SELECT 1 FROM {distinct_rows} {group_by_key} HAVING count(*) > 1)) AS conflicting_keys
    FROM {table}
    """


KEY_AUDIT_SQL = " UNION ALL ".join(
    [
        _key_audit_sql("delivery_orders", "order_id"),
        _key_audit_sql("routes", "route_id"),
        _key_audit_sql("gps_logs", "route_id", "ts"),
        _key_audit_sql("defects", "order_id", "defect_type"),
        _key_audit_sql("supplier_kpis", "supplier", "month"),
    ]
)

VALUE_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS checked, count(*) FILTER ({condition}) AS failed FROM {table}"
    for table, name, condition in [
        ("delivery_orders", "promise_missing", "promised_at IS NULL"),
        (
            "delivery_orders",
            "first_attempt_range",
            "first_attempt < 0 OR first_attempt > 1",
        ),
        (
            "delivery_orders",
            "first_attempt_undelivered",
            "first_attempt > 0 AND delivered_at IS NULL",
        ),
        (
            "routes",
            "planned_km_unusable",
            "planned_km IS NULL OR isnan(planned_km) OR planned_km <= 0",
        ),
        ("routes", "plan_backwards", "planned_end < planned_start"),
        (
            "routes",
            "route_type_unknown",
            "route_type IS NULL OR route_type NOT IN ('Same-Day', 'Prime', 'Standard')",
        ),
        ("gps_logs", "ping_unplaced", "route_id IS NULL OR ts IS NULL"),
        (
            "gps_logs",
            "position_missing",
            "lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)",
        ),
        (
            "gps_logs",
            "position_impossible",
            f"abs({nan_to_null_sql('lat')}) > 90 OR abs({nan_to_null_sql('lon')}) > 180 OR lat = 0 AND lon = 0",
        ),
        ("gps_logs", "idle_engine_off", "idle_flag = 1 AND engine_on = 0"),
        ("defects", "resolved_backwards", "resolved_at < created_at"),
        (
            "supplier_kpis",
            "rate_above_one",
            f"""{nan_to_null_sql("on_time_rate")} > 1 OR {nan_to_null_sql("defect_rate")} > 1
                OR {nan_to_null_sql("compliance_rate")} > 1 OR {nan_to_null_sql("avg_savings_rate")} > 1""",
        ),
    ]
)

CADENCE_AUDIT_SQL = f"""
SELECT route_id, count(*) AS ping_times, median(gap) AS median_gap_s, max(gap) AS max_gap_s,
       count(*) FILTER (gap > 3 * typical) AS long_gaps, (median(gap) BETWEEN 30 AND 90) IS TRUE AS one_per_minute
FROM (
    SELECT *, median(gap) OVER (PARTITION BY route_id) AS typical
    FROM (
        SELECT route_id, {seconds("lag(ts) OVER (PARTITION BY route_id ORDER BY ts)", "ts")} AS gap
        FROM (SELECT DISTINCT route_id, ts FROM gps_logs WHERE route_id IS NOT NULL AND ts IS NOT NULL)
    )
)
GROUP BY route_id
"""

HEAVY_HITTER_ROUTES_SQL = """
SELECT ts::DATE AS day, route_id, (sum(count(*)) OVER (PARTITION BY ts::DATE))::BIGINT AS day_pings, count(*) AS pings
FROM gps_logs
WHERE route_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ts::DATE, route_id
QUALIFY 50 * pings >= day_pings
"""
