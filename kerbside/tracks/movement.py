"""Idle time, engine time and distance metrics, computed more precisely than in the scoreboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbside.functions.geo import great_circle_km, has_coordinates, is_valid_position
from kerbside.functions.numbers import to_flag, is_finite, percent, sum_columns
from kerbside.functions.times import hours_between, seconds_between
from kerbside.operators.ordering import SkewAwareWindow
from kerbside.tracks.pings import (
    is_engine_on,
    is_idling,
    filter_geolocated_pings,
    sessionize_by_state,
    build_time_ordering,
    filter_timed_pings,
)

MAX_STEP_SECONDS = 15 * 60
MAX_SPEED_KMH = 130.0

_PING_COLUMNS = ("ts", "lat", "lon", "speed_kmh", "idle_flag", "engine_on")
_STEP_COLUMNS = (
    "lasts",
    "leg",
    "is_point",
    "raw_leg",
    "too_fast_in",
    "too_fast_out",
    "clean_leg",
)


def idle_episodes(
    pings: DataFrame,
    min_seconds: float = 5 * 60,
    max_step_seconds: float = MAX_STEP_SECONDS,
) -> DataFrame:
    """Return continuous idling periods that last at least ``min_seconds``."""
    timed_pings = filter_timed_pings(pings).withColumn(
        "idles", F.when(is_idling(), True)
    )
    episodes = sessionize_by_state(
        timed_pings, build_time_ordering(timed_pings), "idles", max_step_seconds
    ).select(
        "route_id",
        F.col("first_ts").alias("started_at"),
        F.col("last_ts").alias("ended_at"),
        seconds_between("first_ts", "last_ts").alias("seconds"),
        "pings",
    )
    return episodes.where(F.col("seconds") >= min_seconds)


def compute_time_weighted_actuals(
    pings: DataFrame, max_step_seconds: float = MAX_STEP_SECONDS
) -> DataFrame:
    """Compute engine-on time, idle time and mean speed per route, weighting each ping by the time to the next.

    Weights are capped at ``max_step_seconds``, because a longer gap indicates signal loss.
    """
    metrics = route_movement(
        filter_timed_pings(pings), max_step_seconds=max_step_seconds
    )
    duration_columns = ("tracked_seconds", "active_seconds", "idle_seconds")
    return metrics.select(
        "route_id", *duration_columns, "idle_ratio_pct", "mean_speed_kmh"
    )


def compute_despiked_distance(
    pings: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Compute each route's distance with and without GPS spikes.

    A spike is a point whose implied inbound and outbound speeds both exceed ``max_speed_kmh``.
    """
    metrics = route_movement(
        filter_geolocated_pings(pings), max_speed_kmh=max_speed_kmh
    )
    return metrics.select("route_id", "points", "spikes", "raw_km", "clean_km")


def route_movement(
    pings: DataFrame,
    max_step_seconds: float = MAX_STEP_SECONDS,
    max_speed_kmh: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Compute the scoreboard's GPS totals, time-weighted actuals and despiked distance per route.

    See :func:`compute_time_weighted_actuals` and :func:`compute_despiked_distance` for the definitions.

    The pings are scanned, shuffled and sorted once. Skewed routes are processed in slices, and only the
    few boundary pings, whose neighbours are in other slices, go through a second pass over the whole route.
    """
    route_pings = pings.where(F.col("route_id").isNotNull()).select(
        "route_id", "seq", *_PING_COLUMNS
    )
    # Consecutive windows reuse a sort only if they order by plain columns.
    null_ts_flag = {"is_untimed": F.col("ts").isNull()}
    route_pings = route_pings.withColumns(null_ts_flag)
    ordering = SkewAwareWindow.fit(
        route_pings, ["route_id"], [*null_ts_flag, "ts", "seq"]
    )
    contributions = _ping_contributions()
    steps = _fill_step_columns(
        ordering.sliced(route_pings),
        ordering.window,
        not ordering.crowded,
        max_step_seconds,
        max_speed_kmh,
    )
    steps = steps.withColumns(
        {"actual_start": F.col("ts"), "actual_end": F.col("ts"), **contributions}
    )
    time_bounds = F.min("actual_start").alias("actual_start"), F.max(
        "actual_end"
    ).alias("actual_end")
    if ordering.crowded:
        # Pre-aggregate interior pings into one row per slice, with null ping and step columns.
        boundary_columns = (
            F.when(F.col("is_edge"), F.col(name)).alias(name)
            for name in ("seq", *_PING_COLUMNS, *_STEP_COLUMNS)
        )
        partial_totals = (
            steps.groupBy(*ordering.slice_keys, *boundary_columns)
            .agg(*time_bounds, *sum_columns(*contributions))
            .withColumns(null_ts_flag)
        )
        route_window = Window.partitionBy("route_id").orderBy(*ordering.order)
        final_contributions = {
            name: F.when(F.col("seq").isNull(), F.col(name)).otherwise(value)
            for name, value in contributions.items()
        }
        steps = _fill_step_columns(
            partial_totals, route_window, True, max_step_seconds, max_speed_kmh
        ).withColumns(final_contributions)
    ratios = {
        "idle_ratio_pct": percent("idle_seconds", "active_seconds"),
        "mean_speed_kmh": F.try_divide("speed_sum", "speed_seconds"),
    }
    totals = steps.groupBy("route_id").agg(*time_bounds, *sum_columns(*contributions))
    return totals.withColumns(ratios).drop("speed_sum", "speed_seconds")


def _ping_contributions() -> dict[str, Column]:
    """Return the per-ping expression to sum for each route total."""
    duration = F.col("lasts")
    speed = F.col("speed_kmh")
    has_speed = is_engine_on() & is_finite(speed) & (speed >= 0)
    return {
        "idle_pings": F.col("idle_flag"),
        "engine_pings": F.col("engine_on"),
        "actual_km": F.col("leg"),
        "tracked_seconds": duration,
        "active_seconds": F.when(is_engine_on(), duration),
        "idle_seconds": F.when(is_idling(), duration),
        "speed_seconds": F.when(has_speed, duration),
        "speed_sum": F.when(has_speed, speed * duration),
        "points": to_flag(F.col("is_point")),
        "spikes": to_flag(
            F.col("is_point") & F.col("too_fast_in") & F.col("too_fast_out")
        ),
        "raw_km": F.col("raw_leg"),
        "clean_km": F.col("clean_leg"),
    }


def _fill_step_columns(
    pings: DataFrame,
    window: WindowSpec,
    is_full_route: bool,
    max_step_seconds: float,
    max_speed_kmh: float,
) -> DataFrame:
    """Fill null ``_STEP_COLUMNS`` values from each ping's neighbours in ``window``.

    A point is the first ping with a valid position at a given timestamp. Unless ``is_full_route`` is true,
    values that depend on a ping outside the window stay null, and ``is_edge`` flags the boundary pings
    needed to resolve them in a second pass.
    """

    def add_neighbour_column(name: str, offset_func: str, value: Column) -> Column:
        nonlocal pings
        pings = pings.withColumn(name, value).withColumn(
            name, F.expr(f"{offset_func}({name}) IGNORE NULLS").over(window)
        )
        return F.col(name)

    def fill_column(
        name: str, condition: Column, value: Column, default: object
    ) -> Column:
        nonlocal pings
        existing = [F.col(name)] if name in pings.columns else []
        fallback = F.lit(default) if is_full_route else F.when(~condition, default)
        pings = pings.withColumn(
            name, F.coalesce(*existing, F.when(condition, value), fallback)
        )
        return F.col(name)

    def km_to(other: Column) -> Column:
        return great_circle_km(other["lat"], other["lon"], "lat", "lon")

    has_ts, has_coords = F.col("ts").isNotNull(), F.coalesce(
        has_coordinates(), F.lit(False)
    )
    is_geolocated = has_ts & F.coalesce(is_valid_position(), F.lit(False))
    gps_fix = F.struct("ts", "lat", "lon")

    gap_seconds = seconds_between(
        "ts", add_neighbour_column("next_ts", "lead", F.col("ts"))
    )
    fill_column(
        "lasts",
        has_ts,
        F.when(gap_seconds > max_step_seconds, max_step_seconds).otherwise(gap_seconds),
        0.0,
    )
    fill_column(
        "leg",
        has_coords,
        km_to(add_neighbour_column("last_located", "lag", F.when(has_coords, gps_fix))),
        0.0,
    )
    is_new_ts = add_neighbour_column(
        "last_placed_ts", "lag", F.when(is_geolocated, F.col("ts"))
    ) != F.col("ts")
    is_point = fill_column(
        "is_point",
        is_geolocated,
        F.coalesce(is_new_ts, F.lit(is_full_route or None)),
        False,
    )

    # An unresolved neighbour becomes a non-null struct with a null fix, so IGNORE NULLS does not skip past it.
    point_struct = F.when(
        ~is_point.eqNullSafe(False), F.struct(F.when(is_point, gps_fix).alias("fix"))
    )
    prev_fix, next_fix = (
        add_neighbour_column("last_point", "lag", point_struct)["fix"],
        add_neighbour_column("next_point", "lead", point_struct)["fix"],
    )
    raw_leg = fill_column("raw_leg", is_point, km_to(prev_fix), 0.0)
    speed_in = F.try_divide(raw_leg, hours_between(prev_fix["ts"], "ts"))
    too_fast_in = fill_column("too_fast_in", is_point, speed_in > max_speed_kmh, False)
    speed_out = F.try_divide(km_to(next_fix), hours_between("ts", next_fix["ts"]))
    is_clean = is_point & ~(
        too_fast_in
        & fill_column("too_fast_out", is_point, speed_out > max_speed_kmh, False)
    )
    clean_struct = F.when(
        ~is_clean.eqNullSafe(False), F.struct(F.when(is_clean, gps_fix).alias("fix"))
    )
    fill_column(
        "clean_leg",
        is_clean,
        km_to(add_neighbour_column("last_sound", "lag", clean_struct)["fix"]),
        0.0,
    )
    if is_full_route:
        return pings

    is_boundary = F.greatest(*(F.col(name).isNull() for name in _STEP_COLUMNS))
    for i, (offset_func, condition) in enumerate(
        (("lag", has_ts), ("lead", has_coords), ("lead", is_clean))
    ):
        is_boundary |= (
            condition
            & add_neighbour_column(
                f"another_{i}", offset_func, F.when(condition, True)
            ).isNull()
        )
    return pings.withColumn("is_edge", is_boundary)
