"""Reference DuckDB SQL queries used to verify the stored output of the batch jobs."""

from kerbside.alerts.sql import (
    BREACHES_SQL,
    SCOREBOARD_KEY_SQL,
    ROUTE_ALERTS_SQL,
    breaches_sql,
    route_alerts_sql,
)
from kerbside.kpis.sql import (
    FIVE_MINUTE_FLEET_ORDERS_SQL,
    FIVE_MINUTE_FLEET_SCOREBOARD_SQL,
    PLAN_SUBMISSIONS_SQL,
    ROUTE_ACTUALS_SQL,
    SCOREBOARD_SQL,
    STANDARD_TARGET_HOURS,
    deduplicated_sql,
    scoreboard_sql,
)
from kerbside.sources.schemas import (
    DEFECTS,
    FEEDS,
    GPS,
    ORDERS,
    ROUTES,
    SUPPLIERS,
    TIMESTAMP_TYPE,
    FeedSchema,
)

SCOREBOARD_WITHOUT_DEFECTS_SQL = (
    f"SELECT * REPLACE (0e0 AS defect_rate_pct) FROM ({SCOREBOARD_SQL})"
)

BACKFILLED_SCOREBOARD_SQL = scoreboard_sql(
    f"if(route_type = 'Same-Day' AND route_date BETWEEN '2025-03-10' AND '2025-03-16', 6, {STANDARD_TARGET_HOURS})"
)

ARCHIVE_TOTALS_SQL = """
SELECT ts::DATE AS log_date, count(*) AS pings, count(DISTINCT route_id) AS routes,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT * EXCLUDE (seq, received_at) FROM gps_logs WHERE route_id IS NOT NULL AND ts IS NOT NULL)
GROUP BY log_date
"""

_PLAN_COLUMNS = "route_date, driver_id, planned_start, planned_end, planned_km, route_type, station_id, region, carrier_id"

PLAN_VERSIONS_SQL = f"""
SELECT route_id, (row_number() OVER arrivals)::INT AS version, {_PLAN_COLUMNS},
       received_at AS valid_from, lead(received_at) OVER arrivals AS valid_to
FROM (
    SELECT * FROM ({PLAN_SUBMISSIONS_SQL})
    QUALIFY row({_PLAN_COLUMNS}) IS DISTINCT FROM lag(row({_PLAN_COLUMNS})) OVER (PARTITION BY route_id ORDER BY received_at)
)
WINDOW arrivals AS (PARTITION BY route_id ORDER BY received_at)
"""


def _first_refresh_sql(query: str) -> str:
    return f"""
    WITH early_orders AS (FROM delivery_orders WHERE received_at < '2025-03-25 06:00:00'),
         early_routes AS (FROM routes WHERE received_at < '2025-03-25 06:00:00'),
         early_pings AS (FROM gps_logs WHERE received_at < '2025-03-25 06:00:00'),
         early_defects AS (FROM defects WHERE received_at < '2025-03-25 06:00:00')
    FROM (
        WITH delivery_orders AS (FROM early_orders), routes AS (FROM early_routes),
             gps_logs AS (FROM early_pings), defects AS (FROM early_defects)
        {query}
    )
    """


def _union_refreshes_sql(query: str) -> str:
    return f"(SELECT *, 1 AS run FROM ({_first_refresh_sql(query)}) UNION ALL SELECT *, 2 FROM ({query}))"


ALERT_LOG_SQL = f"""
SELECT {SCOREBOARD_KEY_SQL}, kpi, CASE sum(run) WHEN 1 THEN 'cleared' WHEN 2 THEN 'new' ELSE 'standing' END AS status,
       max(value) FILTER (run = 1) AS old_value, max(value) FILTER (run = 2) AS new_value
FROM {_union_refreshes_sql(BREACHES_SQL)}
GROUP BY {SCOREBOARD_KEY_SQL}, kpi
"""

_FLEET_RULES = (FIVE_MINUTE_FLEET_SCOREBOARD_SQL, (90, 5, 85, 40, 20))

FLEET_OUTPUTS_SQL = f"""
SELECT route_id, max(active_seconds) * 5 AS active_seconds, max(idle_seconds) * 5 AS idle_seconds,
       max(active_hours) AS active_hours, max(target_hours) AS target_hours, max(stops) AS dedup_stops_per_hour,
       max(stops_per_hour) AS merged_stops_per_hour, max(duration_vs_sla_hr) AS merged_duration_vs_sla_hr,
       min("Details") AS first_details, count("Details") AS alerts, count(kpi) AS logged_alerts
FROM (
    SELECT route_id, active_seconds, idle_seconds FROM ({ROUTE_ACTUALS_SQL})
    UNION ALL BY NAME SELECT route_id, active_hours, target_hours FROM ({FIVE_MINUTE_FLEET_ORDERS_SQL})
    UNION ALL BY NAME SELECT route_id, stops_per_hour AS stops FROM ({deduplicated_sql(_FLEET_RULES[0])})
    UNION ALL BY NAME SELECT route_id, stops_per_hour, duration_vs_sla_hr FROM ({FIVE_MINUTE_FLEET_SCOREBOARD_SQL})
    UNION ALL BY NAME SELECT "Route" AS route_id, "Details" FROM ({route_alerts_sql(*_FLEET_RULES)})
    UNION ALL BY NAME SELECT DISTINCT {SCOREBOARD_KEY_SQL}, kpi FROM {_union_refreshes_sql(breaches_sql(*_FLEET_RULES))}
)
GROUP BY route_id
"""

_PUBLISHED_LINES_SQL = f"""
SELECT 'scoreboard' AS report, station_id, route_date, line::VARCHAR AS line FROM ({SCOREBOARD_SQL}) line
UNION ALL SELECT 'alerts', "Station", "Date", line::VARCHAR FROM ({ROUTE_ALERTS_SQL}) line
"""

STATION_MANIFEST_SQL = f"""
SELECT report, station_id, week_start,
       CASE WHEN sum(old) = 0 THEN 'new' WHEN sum(new) = 0 THEN 'removed'
            WHEN bool_and(old = new) THEN 'unchanged' ELSE 'changed' END AS status,
       sum(old)::BIGINT AS old_rows, sum(new)::BIGINT AS new_rows,
       concat_ws('/', report, coalesce(week_start::VARCHAR, 'undated'), coalesce(
           lower(regexp_replace(station_id, '[^A-Za-z0-9]', '-', 'g'))[:40] || '-' || sha256(station_id)[:24],
           'no-station'
       )) || '.csv' AS path
FROM (
    SELECT report, station_id, date_trunc('week', route_date)::DATE AS week_start, line,
           count(*) FILTER (run = 1) AS old, count(*) FILTER (run = 2) AS new
    FROM {_union_refreshes_sql(_PUBLISHED_LINES_SQL)} GROUP BY ALL
)
GROUP BY report, station_id, week_start
"""

_FEED_COLUMNS = ", ".join(
    f"('{feed.name}', '{name}', '{'month' if name in feed.months else dtype}', {name in feed.required})"
    for feed in FEEDS
    for name, dtype in feed.columns.items()
)

_VALIDATED_LINES_CTE = rf"""
feed_columns(feed, name, kind, required) AS (VALUES {_FEED_COLUMNS}),
raw_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header
    FROM (
        SELECT file_id, feed, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
        FROM (
            SELECT *, regexp_split_to_array(regexp_replace(body, '^\x{{FEFF}}', ''), '\r?\n') AS parts FROM inbox_files
        )
    )
    WHERE line <> ''
),
fields AS (
    SELECT * EXCLUDE (field), if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS text
    FROM (
        SELECT file_id, feed, line_no, is_header, generate_subscripts(parts, 1) AS place, unnest(parts) AS field
        FROM (
            SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS parts FROM raw_lines
            WHERE regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+')
        )
    )
),
headers AS (SELECT file_id, feed, text AS name, min(place) AS place FROM fields WHERE is_header GROUP BY ALL),
widths AS (SELECT file_id, line_no, is_header, count(*) AS width FROM fields GROUP BY ALL),
files AS (
    SELECT file_id, feed, CASE
        WHEN NOT EXISTS (FROM feed_columns c WHERE c.feed = f.feed) THEN 'unknown_feed'
        WHEN file_id NOT IN (SELECT file_id FROM raw_lines) THEN 'empty'
        WHEN file_id IN (
            SELECT file_id FROM (FROM inbox_files JOIN feed_columns USING (feed) WHERE required)
            ANTI JOIN headers USING (file_id, name)
        ) THEN 'missing_column'
        ELSE 'ok' END AS status
    FROM inbox_files f
),
cells AS (
    SELECT file_id, line_no, place, name, text, CASE kind
        WHEN 'string' THEN true
        WHEN 'double' THEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        WHEN 'int' THEN text IN ('True', 'False') OR regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                        AND try_cast(trunc(try_cast(text AS DOUBLE)) AS INT) IS NOT NULL
        WHEN '{TIMESTAMP_TYPE}' THEN regexp_full_match(text, '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                        AND text >= '0001' AND try_cast(text AS TIMESTAMP) IS NOT NULL
        ELSE (regexp_full_match(text, '\d{{4}}-\d\d-\d\d')
              OR kind = 'month' AND regexp_full_match(text, '\d{{4}}-\d\d'))
             AND text >= '0001' AND try_cast((text || '-01')[:10] AS DATE) IS NOT NULL
        END AS is_valid
    FROM fields JOIN headers USING (file_id, feed, place) JOIN feed_columns USING (feed, name)
    WHERE NOT is_header AND text NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None')
),
checked_lines AS (
    SELECT file_id, line_no, feed,
           CASE WHEN status <> 'ok' THEN 'bad_file' WHEN width IS DISTINCT FROM header_width THEN 'field_count'
                WHEN invalid IS NOT NULL THEN 'bad_value' END AS reason,
           if(reason = 'bad_value', invalid, NULL) AS bad_column, line
    FROM (SELECT file_id, line_no, line FROM raw_lines WHERE NOT is_header) JOIN files USING (file_id)
    LEFT JOIN (SELECT file_id, line_no, width FROM widths) USING (file_id, line_no)
    LEFT JOIN (SELECT file_id, width AS header_width FROM widths WHERE is_header) USING (file_id)
    LEFT JOIN (SELECT file_id, line_no, arg_min(name, place) AS invalid FROM cells WHERE NOT is_valid GROUP BY ALL)
        USING (file_id, line_no)
)
"""

FILE_AUDIT_SQL = f"""
WITH {_VALIDATED_LINES_CTE}
SELECT file_id, files.feed, status, count(line_no) - count(reason) AS accepted, count(reason) AS rejected
FROM files LEFT JOIN checked_lines USING (file_id)
GROUP BY ALL
"""

QUARANTINE_SQL = (
    f"WITH {_VALIDATED_LINES_CTE} SELECT * FROM checked_lines WHERE reason IS NOT NULL"
)

_CAST_TEMPLATES = {
    "string": "{text}",
    "double": "{text}::DOUBLE",
    "int": "CASE {text} WHEN 'True' THEN 1 WHEN 'False' THEN 0 ELSE trunc(try_cast({text} AS DOUBLE))::INT END",
    "date": "({text} || '-01')[:10]::DATE",
    TIMESTAMP_TYPE: "{text}::TIMESTAMP",
}


def _accepted_rows_sql(feed: FeedSchema) -> str:
    cast_exprs = (
        _CAST_TEMPLATES[dtype].format(text=f"(max(text) FILTER (name = '{name}'))")
        + f" AS {name}"
        for name, dtype in feed.columns.items()
    )
    return f"""
    SELECT file_id, line_no, {", ".join(cast_exprs)}
    FROM checked_lines LEFT JOIN cells USING (file_id, line_no)
    WHERE feed = '{feed.name}' AND reason IS NULL
    GROUP BY file_id, line_no
    """


INGESTED_ORDERS_SQL = f"WITH {_VALIDATED_LINES_CTE} {_accepted_rows_sql(ORDERS)}"
INGESTED_ROUTES_SQL = f"WITH {_VALIDATED_LINES_CTE} {_accepted_rows_sql(ROUTES)}"
INGESTED_PINGS_SQL = f"WITH {_VALIDATED_LINES_CTE} {_accepted_rows_sql(GPS)}"
INGESTED_DEFECTS_SQL = f"WITH {_VALIDATED_LINES_CTE} {_accepted_rows_sql(DEFECTS)}"
INGESTED_SUPPLIER_KPIS_SQL = (
    f"WITH {_VALIDATED_LINES_CTE} {_accepted_rows_sql(SUPPLIERS)}"
)

INBOX_SCOREBOARD_SQL = f"""
WITH {_VALIDATED_LINES_CTE},
     delivery_orders AS ({_accepted_rows_sql(ORDERS)}),
     routes AS ({_accepted_rows_sql(ROUTES)}),
     gps_logs AS (SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS seq FROM ({_accepted_rows_sql(GPS)})),
     defects AS ({_accepted_rows_sql(DEFECTS)})
{SCOREBOARD_SQL}
"""
