"""DuckDB SQL reference implementations of the GPS analytics, used to validate the Spark jobs."""

from kerbside.functions.sql import VALID_POSITION, km, seconds

TIMED_PINGS = "(FROM gps_logs WHERE route_id IS NOT NULL AND ts IS NOT NULL)"
GEOLOCATED_PINGS = f"(FROM {TIMED_PINGS} WHERE {VALID_POSITION})"
TRACK_POINTS = (
    f"(FROM {GEOLOCATED_PINGS} QUALIFY seq = min(seq) OVER (PARTITION BY route_id, ts))"
)

_PATH_WINDOW = "WINDOW path AS (PARTITION BY route_id ORDER BY ts, seq)"

IDLE_EPISODES_SQL = f"""
SELECT route_id, min(ts) AS started_at, max(ts) AS ended_at,
       {seconds("min(ts)", "max(ts)")} AS seconds, count(*) AS pings
FROM (
    SELECT *, count(*) FILTER (NOT idles OR step > 900) OVER path AS run
    FROM (
        SELECT *, (idle_flag = 1 AND engine_on = 1) IS TRUE AS idles, {seconds("lag(ts) OVER path", "ts")} AS step
        FROM {TIMED_PINGS} {_PATH_WINDOW}
    ) {_PATH_WINDOW}
)
WHERE idles
GROUP BY route_id, run
HAVING max(ts) >= min(ts) + INTERVAL 5 MINUTE
"""

TIME_WEIGHTED_ACTUALS_SQL = f"""
SELECT route_id, sum(weight) AS tracked_seconds, sum(if(engine_on = 1, weight, 0)) AS active_seconds,
       sum(if(engine_on = 1 AND idle_flag = 1, weight, 0)) AS idle_seconds,
       100 * idle_seconds / nullif(active_seconds, 0) AS idle_ratio_pct,
       sum(weight * speed) / nullif(sum(weight) FILTER (speed IS NOT NULL), 0) AS mean_speed_kmh
FROM (
    SELECT *, least(900, coalesce({seconds("ts", "lead(ts) OVER path")}, 0)) AS weight,
           if(engine_on = 1 AND isfinite(speed_kmh) AND speed_kmh >= 0, speed_kmh, NULL) AS speed
    FROM {TIMED_PINGS} {_PATH_WINDOW}
)
GROUP BY route_id
"""

_LEG_KM = km("lag(lat) OVER path", "lag(lon) OVER path", "lat", "lon")

DESPIKED_DISTANCE_SQL = f"""
WITH legs AS (
         SELECT *, {_LEG_KM} AS leg, {seconds("lag(ts) OVER path", "ts")} / 3600 AS hours FROM {TRACK_POINTS} {_PATH_WINDOW}
     ),
     judged AS (SELECT *, (leg / hours > 130 AND lead(leg / hours) OVER path > 130) IS TRUE AS spike FROM legs {_PATH_WINDOW})
SELECT *
FROM (
    SELECT route_id, count(*) AS points, count(*) FILTER (spike) AS spikes, coalesce(sum(leg), 0) AS raw_km
    FROM judged GROUP BY route_id
) JOIN (
    SELECT route_id, coalesce(sum(clean_leg), 0) AS clean_km
    FROM (SELECT route_id, {_LEG_KM} AS clean_leg FROM judged WHERE NOT spike {_PATH_WINDOW}) GROUP BY route_id
) USING (route_id)
"""

DELIVERY_POSITIONS_SQL = f"""
SELECT order_id, o.route_id, station_id, delivered_at, seq AS ping_seq, lat, lon,
       {seconds("delivered_at", "ts")} AS offset_seconds
FROM (SELECT *, row_number() OVER () AS report FROM delivery_orders WHERE delivered_at IS NOT NULL) o
LEFT JOIN {GEOLOCATED_PINGS} g
  ON g.route_id = o.route_id AND ts BETWEEN delivered_at - INTERVAL 10 MINUTE AND delivered_at + INTERVAL 10 MINUTE
QUALIFY 1 = row_number() OVER (PARTITION BY report ORDER BY abs(offset_seconds), ts, seq)
"""

FENCE_VISITS_SQL = f"""
WITH fences AS (FROM stations WHERE {VALID_POSITION} AND isfinite(fence_km)),
     inside AS (
         SELECT seq, station_id, {km("g.lat", "g.lon", "f.lat", "f.lon")} AS distance
         FROM {GEOLOCATED_PINGS} g JOIN fences f ON g.lat BETWEEN f.lat - fence_km / 100 AND f.lat + fence_km / 100
         WHERE distance <= fence_km
         QUALIFY 1 = row_number() OVER (PARTITION BY seq ORDER BY distance, station_id)
     )
SELECT first(seq ORDER BY ts, seq) AS first_seq, route_id, station_id, min(ts) AS entered_at, max(ts) AS left_at,
       count(*) AS pings
FROM (
    SELECT *, row_number() OVER path - row_number() OVER (PARTITION BY route_id, station_id ORDER BY ts, seq) AS run
    FROM {GEOLOCATED_PINGS} LEFT JOIN inside USING (seq) {_PATH_WINDOW}
)
WHERE station_id IS NOT NULL
GROUP BY route_id, station_id, run
"""

IDLE_HEATMAP_SQL = f"""
SELECT floor(lat * 100)::INT AS cell_y, floor(lon * 100)::INT AS cell_x, count(*) AS engine_pings,
       count(*) FILTER (idle_flag = 1) AS idle_pings, 100 * idle_pings / engine_pings AS idle_ratio_pct,
       count(DISTINCT route_id) AS routes,
       avg(speed_kmh) FILTER (isfinite(speed_kmh) AND speed_kmh > 0) AS moving_speed_kmh
FROM gps_logs
WHERE engine_on = 1 AND {VALID_POSITION}
GROUP BY cell_y, cell_x
"""

IDLE_HOTSPOTS_SQL = f"""
WITH RECURSIVE idling AS (
        SELECT route_id, floor(lat * 1000)::INT AS y, floor(lon * 1000)::INT AS x FROM gps_logs
        WHERE route_id IS NOT NULL AND idle_flag = 1 AND engine_on = 1 AND {VALID_POSITION}
    ),
    hot AS (SELECT y, x FROM idling GROUP BY ALL HAVING count(DISTINCT route_id) >= 2),
    links AS (
        SELECT a.y, a.x, b.y AS next_y, b.x AS next_x
        FROM hot a JOIN hot b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND b.x BETWEEN a.x - 1 AND a.x + 1
    ),
    reached(origin, y, x) AS (
        SELECT [y, x], y, x FROM hot UNION SELECT origin, next_y, next_x FROM reached JOIN links USING (y, x)
    )
SELECT hotspot[1] AS cell_y, hotspot[2] AS cell_x, count(DISTINCT (y, x)) AS cells, count(*) AS idle_pings,
       count(DISTINCT route_id) AS routes
FROM idling JOIN (SELECT y, x, min(origin) AS hotspot FROM reached GROUP BY y, x) USING (y, x)
GROUP BY hotspot
"""

OVERLAPPING_ROUTES_SQL = f"""
WITH footprints AS (
    SELECT *, count(*) OVER (PARTITION BY day, route_id) AS size
    FROM (
        SELECT DISTINCT ts::DATE AS day, route_id, floor(lat * 100)::INT AS y, floor(lon * 100)::INT AS x
        FROM {GEOLOCATED_PINGS}
    )
    QUALIFY size >= 10
)
SELECT day, a.route_id AS route_a, b.route_id AS route_b, count(*) AS shared_cells,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM footprints a JOIN footprints b USING (day, y, x)
WHERE a.route_id < b.route_id
GROUP BY day, a.route_id, b.route_id, a.size, b.size
HAVING 5 * count(*) >= 2 * (a.size + b.size - count(*))
"""
