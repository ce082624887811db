"""Route actuals derived from GPS pings: start, end, idle time, engine-on time and distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.geo import great_circle_km, has_coordinates
from kerbside.functions.numbers import sum_columns, total
from kerbside.kpis.current import deduplicate_pings
from kerbside.kpis.settings import DEFAULT_SETTINGS, KpiSettings
from kerbside.operators.ordering import SLICE_COLUMN, SkewAwareWindow
from kerbside.sources.schemas import TIMESTAMP_TYPE

# A segment aggregates consecutive pings of one route. Its endpoints are stored so that adjacent segments can be merged.
SEGMENT_COLUMNS = {
    "actual_start": TIMESTAMP_TYPE,
    "actual_end": TIMESTAMP_TYPE,
    "idle_pings": "bigint",
    "engine_pings": "bigint",
    "actual_km": "double",
    "first_lat": "double",
    "first_lon": "double",
    "last_lat": "double",
    "last_lon": "double",
}
ACTUALS_COLUMNS = {
    "route_id": "string",
    "actual_start": TIMESTAMP_TYPE,
    "actual_end": TIMESTAMP_TYPE,
    "idle_seconds": "bigint",
    "active_seconds": "bigint",
    "actual_km": "double",
}


def route_actuals(
    pings: DataFrame,
    settings: KpiSettings = DEFAULT_SETTINGS,
    count_resent: bool = True,
) -> DataFrame:
    """Return one row per route with its first and last ping time, idle and engine-on seconds, and path length.

    Each ping represents ``settings.ping_seconds``. Duplicate pings are counted unless ``count_resent`` is false.
    A ping without coordinates still counts toward times and flags, but is skipped when computing distance.
    """
    route_pings = pings.where(F.col("route_id").isNotNull())
    counted_pings = route_pings if count_resent else deduplicate_pings(route_pings)
    return actuals_from_segments(
        aggregate_segments(counted_pings, ping_ordering(route_pings, ["route_id"])),
        settings,
    )


def gps_legs(pings: DataFrame) -> DataFrame:
    """Return one row per leg between consecutive positions of a route, with its great-circle distance."""
    valid_pings = pings.where(F.col("route_id").isNotNull() & has_coordinates())
    ordering = ping_ordering(valid_pings, ["route_id"])
    with_previous = ordering.neighbours(
        valid_pings, F.struct("seq", "lat", "lon"), before="previous"
    )
    return with_previous.where(F.col("previous").isNotNull()).select(
        "seq",
        "route_id",
        "ts",
        F.col("previous.seq").alias("prev_seq"),
        great_circle_km("previous.lat", "previous.lon", "lat", "lon").alias("leg_km"),
    )


def aggregate_segments(pings: DataFrame, ordering: SkewAwareWindow) -> DataFrame:
    """Aggregate pings into one segment per group of a :func:`ping_ordering`, shuffling the pings only once.

    A skewed group, such as the placeholder id for unplanned trips, is pre-aggregated per slice, so
    only the partial aggregates are merged in a single task.
    """
    has_position = has_coordinates()
    masked_pings = ordering.sliced(pings).withColumns(
        {axis: F.when(has_position, F.col(axis)) for axis in ("lat", "lon")}
    )
    with_previous = masked_pings.withColumns(
        {
            "from_lat": F.expr("lag(lat) IGNORE NULLS").over(ordering.window),
            "from_lon": F.expr("lag(lon) IGNORE NULLS").over(ordering.window),
            "place": F.when(
                F.col("lat").isNotNull(), F.row_number().over(ordering.window)
            ),
        }
    )
    segments = with_previous.groupBy(*ordering.slice_keys).agg(
        F.min("ts").alias("actual_start"),
        F.max("ts").alias("actual_end"),
        total("idle_flag").alias("idle_pings"),
        total("engine_on").alias("engine_pings"),
        total(great_circle_km("from_lat", "from_lon", "lat", "lon")).alias("actual_km"),
        F.min_by("lat", "place").alias("first_lat"),
        F.min_by("lon", "place").alias("first_lon"),
        F.max_by("lat", "place").alias("last_lat"),
        F.max_by("lon", "place").alias("last_lon"),
    )
    return (
        merge_segments(segments, ordering.keys, SLICE_COLUMN)
        if ordering.crowded
        else segments
    )


def merge_segments(
    segments: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Merge each group's segments in ``order_by`` order (nulls last), adding the distance between them.

    Assumes a small number of segments per group.
    """
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(order_by))
    with_previous = segments.withColumns(
        {
            "from_lat": F.expr("lag(last_lat) IGNORE NULLS").over(window),
            "from_lon": F.expr("lag(last_lon) IGNORE NULLS").over(window),
            "place": F.when(
                F.col("first_lat").isNotNull(), F.row_number().over(window)
            ),
        }
    )
    gap_km = great_circle_km("from_lat", "from_lon", "first_lat", "first_lon")
    return with_previous.groupBy(*keys).agg(
        F.min("actual_start").alias("actual_start"),
        F.max("actual_end").alias("actual_end"),
        *sum_columns("idle_pings", "engine_pings"),
        (total("actual_km") + total(gap_km)).alias("actual_km"),
        *(
            F.min_by(column, "place").alias(column)
            for column in ("first_lat", "first_lon")
        ),
        *(
            F.max_by(column, "place").alias(column)
            for column in ("last_lat", "last_lon")
        ),
    )


def actuals_from_segments(
    route_segments: DataFrame, settings: KpiSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute route actuals from one segment per route."""
    duration_columns = {
        "idle_seconds": F.col("idle_pings") * settings.ping_seconds,
        "active_seconds": F.col("engine_pings") * settings.ping_seconds,
    }
    return route_segments.withColumns(duration_columns).select(*ACTUALS_COLUMNS)


def ping_ordering(pings: DataFrame, keys: Sequence[str]) -> SkewAwareWindow:
    """Build a window that orders pings by timestamp (nulls last), breaking ties by log sequence number."""
    return SkewAwareWindow.fit(pings, keys, [F.col("ts").isNull(), "ts", "seq"])
