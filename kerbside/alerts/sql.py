"""DuckDB reference queries for validating the Spark alerts and alert reports."""

from kerbside.functions.sql import round_half_even_sql
from kerbside.kpis.sql import (
    CURRENT_SUPPLIER_MONTHS_SQL,
    FLAGGED_ORDERS_SQL,
    PLANNED_ORDERS_SQL,
    SCOREBOARD_SQL,
)
from kerbside.tracks.sql import DESPIKED_DISTANCE_SQL, TIME_WEIGHTED_ACTUALS_SQL

SCOREBOARD_KEY_SQL = "route_date, station_id, region, carrier_id, route_id, route_type"


def _kpi_values_sql(scoreboard: str) -> str:
    return f"""
    SELECT {SCOREBOARD_KEY_SQL}, orders, kpi, value
    FROM ({scoreboard}) UNPIVOT (value FOR kpi IN (
        otd_pct, defect_rate_pct, first_attempt_pct, stops_per_hour,
        duration_vs_sla_hr, dist_variance_km, idle_ratio_pct
    ))
    """


def breaches_sql(scoreboard: str, thresholds: tuple[int, ...]) -> str:
    """Build the query for KPI values that breach the on-time, defect, first-attempt, idle and distance thresholds."""
    otd, defects, first, idle, km = thresholds
    return f"""
    SELECT * FROM ({_kpi_values_sql(scoreboard)})
    WHERE CASE kpi WHEN 'otd_pct' THEN value < {otd} WHEN 'defect_rate_pct' THEN value > {defects}
                   WHEN 'first_attempt_pct' THEN value < {first} WHEN 'idle_ratio_pct' THEN value > {idle}
                   WHEN 'dist_variance_km' THEN abs(value) > {km} END
    """


def route_alerts_sql(scoreboard: str, thresholds: tuple[int, ...]) -> str:
    """Build the query that formats the rows from ``breaches_sql`` as the alert report."""
    otd, defects, first, idle, km = thresholds
    return f"""
    SELECT route_date AS "Date", station_id AS "Station", route_id AS "Route",
           CASE kpi WHEN 'otd_pct' THEN 'On-Time Delivery below target'
                WHEN 'defect_rate_pct' THEN 'Defect Rate too high'
                WHEN 'first_attempt_pct' THEN 'First-Attempt Delivery below target'
                WHEN 'idle_ratio_pct' THEN 'Idle Time High'
                ELSE printf('Distance %s plan', if(value > 0, 'over', 'under')) END AS "KPI Alert",
           CASE kpi WHEN 'otd_pct' THEN printf('OTD was %.1f%% vs target {otd}.0%%', value)
                WHEN 'defect_rate_pct' THEN printf('Defect Rate was %.1f%% vs target {defects}.0%%', value)
                WHEN 'first_attempt_pct' THEN printf('First attempt success was %.1f%% vs target {first}.0%%', value)
                WHEN 'idle_ratio_pct' THEN printf('Idle time ratio was %.1f%% vs target {idle}.0%%', value)
                ELSE printf('Actual distance was %.1f km %s plan (threshold {km}.0 km)',
                            abs(value), if(value > 0, 'over', 'under')) END AS "Details",
           CASE WHEN kpi = 'defect_rate_pct' THEN 'CRITICAL' WHEN kpi IN ('otd_pct', 'first_attempt_pct') THEN 'WARN'
                ELSE 'INFO' END AS "Severity"
    FROM ({breaches_sql(scoreboard, thresholds)})
    """


STANDARD_LIMITS = (95, 2, 95, 25, 10)

KPI_VALUES_SQL = _kpi_values_sql(SCOREBOARD_SQL)

BREACHES_SQL = breaches_sql(SCOREBOARD_SQL, STANDARD_LIMITS)

ROUTE_ALERTS_SQL = route_alerts_sql(SCOREBOARD_SQL, STANDARD_LIMITS)

RULE_TABLE_ALERTS_SQL = f"""
SELECT route_date, station_id, region, carrier_id, route_id, v.route_type, rule_id, kpi, value, threshold, severity
FROM ({KPI_VALUES_SQL}) v JOIN alert_rules r USING (kpi)
WHERE (r.route_type IS NULL OR r.route_type = v.route_type) AND NOT isnan(threshold)
  AND CASE comparison WHEN 'below' THEN value < threshold WHEN 'above' THEN value > threshold
                      WHEN 'beyond' THEN abs(value) > threshold END
"""

ALERT_DIGEST_SQL = f"""
SELECT "Date" AS route_date, "Station" AS station_id,
       count(*) FILTER ("Severity" = 'CRITICAL') AS critical_alerts,
       count(*) FILTER ("Severity" = 'WARN') AS warn_alerts,
       count(*) FILTER ("Severity" = 'INFO') AS info_alerts,
       count(DISTINCT "Route") AS routes_alerted,
       first("KPI Alert" ORDER BY frequency DESC, "KPI Alert") AS top_alert
FROM (SELECT *, count(*) OVER (PARTITION BY "Date", "Station", "KPI Alert") AS frequency FROM ({ROUTE_ALERTS_SQL}))
GROUP BY "Date", "Station"
"""

ALERT_STREAKS_SQL = f"""
SELECT "Station" AS station_id, "KPI Alert" AS alert, min("Date") AS first_date, max("Date") AS last_date,
       count(DISTINCT "Date")::INT AS days, count(*) AS alerts
FROM (
    SELECT *, "Date" - (dense_rank() OVER (PARTITION BY "Station", "KPI Alert" ORDER BY "Date"))::INT AS run
    FROM ({ROUTE_ALERTS_SQL})
    WHERE "Date" IS NOT NULL
)
GROUP BY "Station", "KPI Alert", run
HAVING count(DISTINCT "Date") >= 3
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT kpi, threshold::INT AS threshold, count(value) AS evaluated, count(*) FILTER (fires) AS alerts,
       coalesce(sum(orders) FILTER (fires), 0)::BIGINT AS orders_affected
FROM (
    SELECT *, CASE WHEN kpi IN ('otd_pct', 'first_attempt_pct') THEN value < threshold
                   WHEN kpi = 'dist_variance_km' THEN abs(value) > threshold ELSE value > threshold END AS fires
    FROM (
        SELECT kpi, unnest(range(low, high + 1)) AS threshold
        FROM (VALUES ('otd_pct', 50, 100), ('defect_rate_pct', 0, 25), ('first_attempt_pct', 50, 100),
                     ('idle_ratio_pct', 0, 60), ('dist_variance_km', 0, 50)) ranges(kpi, low, high)
    ) LEFT JOIN ({KPI_VALUES_SQL}) USING (kpi)
)
GROUP BY kpi, threshold
"""

KPI_OUTLIERS_SQL = f"""
SELECT {SCOREBOARD_KEY_SQL}, kpi, value, quantile_disc(value, 0.25) OVER peers AS q1, quantile_disc(value, 0.75) OVER peers AS q3
FROM ({KPI_VALUES_SQL})
WHERE kpi IN ('stops_per_hour', 'duration_vs_sla_hr', 'dist_variance_km', 'idle_ratio_pct')
WINDOW peers AS (PARTITION BY kpi, route_type)
QUALIFY round(value * 100) < 4 * round(q1 * 100) - 3 * round(q3 * 100)
     OR round(value * 100) > 4 * round(q3 * 100) - 3 * round(q1 * 100)
"""

GPS_ALERT_REVIEW_SQL = f"""
WITH remeasured AS (
    SELECT {SCOREBOARD_KEY_SQL}, {round_half_even_sql("max(idle_seconds / nullif(active_seconds, 0)) * 100", 1)} AS idle_ratio_pct,
           {round_half_even_sql("avg(clean_km - planned_km)", 2)} AS dist_variance_km
    FROM ({PLANNED_ORDERS_SQL})
    LEFT JOIN ({TIME_WEIGHTED_ACTUALS_SQL}) USING (route_id)
    LEFT JOIN ({DESPIKED_DISTANCE_SQL}) USING (route_id)
    GROUP BY {SCOREBOARD_KEY_SQL}
)
SELECT * EXCLUDE (was_raised, holds),
       CASE WHEN was_raised IS NOT TRUE THEN 'missed' WHEN holds THEN 'confirmed'
            WHEN NOT holds THEN 'false_alarm' ELSE 'unverifiable' END AS verdict
FROM (
    SELECT {SCOREBOARD_KEY_SQL}, kpi, max(value) AS reported_value, max(again) AS remeasured_value,
           if(kpi = 'idle_ratio_pct', reported_value > 25, abs(reported_value) > 10) AS was_raised,
           if(kpi = 'idle_ratio_pct', remeasured_value > 25, abs(remeasured_value) > 10) AS holds
    FROM (
        FROM ({KPI_VALUES_SQL}) WHERE kpi IN ('idle_ratio_pct', 'dist_variance_km')
        UNION ALL BY NAME FROM remeasured UNPIVOT (again FOR kpi IN (idle_ratio_pct, dist_variance_km))
    )
    GROUP BY {SCOREBOARD_KEY_SQL}, kpi
)
WHERE was_raised OR holds
"""


def supplier_alerts_sql(
    kpis: str, min_on_time: float = 0.95, max_defects: float = 0.02
) -> str:
    """Build the query that applies the supplier rules to ``kpis``, a table name or parenthesized subquery."""
    return f"""
    SELECT supplier, month, kpi, value,
           CASE kpi WHEN 'on_time_rate' THEN {min_on_time}e0 WHEN 'defect_rate' THEN {max_defects}e0
                    WHEN 'compliance_rate' THEN 0.95e0 ELSE 0.03e0 END AS threshold,
           CASE kpi WHEN 'defect_rate' THEN 'CRITICAL' WHEN 'avg_savings_rate' THEN 'INFO' ELSE 'WARN' END AS severity
    FROM {kpis} UNPIVOT (value FOR kpi IN (on_time_rate, defect_rate, compliance_rate, avg_savings_rate))
    WHERE NOT isnan(value) AND if(kpi = 'defect_rate', value > threshold, value < threshold)
    """


SUPPLIER_ALERTS_SQL = supplier_alerts_sql("supplier_kpis")

CURRENT_SUPPLIER_ALERTS_SQL = supplier_alerts_sql(f"({CURRENT_SUPPLIER_MONTHS_SQL})")

CARRIER_MONTHLY_ALERTS_SQL = supplier_alerts_sql(f"""(
    SELECT carrier_id AS supplier, date_trunc('month', promised_at)::DATE AS month,
           sum(on_time_flag) / greatest(1, sum(delivered_flag)) AS on_time_rate,
           sum(defect_flag) / count(*) AS defect_rate, NULL::DOUBLE AS compliance_rate, NULL::DOUBLE AS avg_savings_rate
    FROM ({FLAGGED_ORDERS_SQL})
    WHERE promised_at IS NOT NULL
    GROUP BY 1, 2
)""")

SUPPLIER_BREACH_STREAKS_SQL = f"""
SELECT supplier, kpi, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS months,
       if(kpi = 'defect_rate', max(value), min(value)) AS worst_value
FROM (
    SELECT *, month - to_months((row_number() OVER (PARTITION BY supplier, kpi ORDER BY month))::INT) AS run
    FROM ({CURRENT_SUPPLIER_ALERTS_SQL})
)
GROUP BY supplier, kpi, run
HAVING count(*) >= 3
"""
