"""Estimate drivers' on-time rates, adjusted for station-day effects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import percent
from kerbside.kpis.current import get_latest_plans
from kerbside.kpis.orders import count_outcomes, with_delivery_flags
from kerbside.operators.conjugate_gradient import solve
from kerbside.operators.joins import prepare_join, salted_join
from kerbside.sources.storage import checkpoint

_DRIVER_KEYS = ["driver_id"]
_STATION_DAY_KEYS = ["station_id", "route_date"]


def compute_adjusted_otd(
    orders: DataFrame, routes: DataFrame, penalty: float = 2.0
) -> DataFrame:
    """Compute each driver's mean on-time rate per route, both raw and adjusted for station-day effects.

    A route's rate is modelled as the global mean plus a driver effect and a station-day (shift) effect.
    The effects are fitted by ridge regression with L2 weight ``penalty``. Shift effects are eliminated
    from the normal equations, and the reduced system is solved by conjugate gradients. Drivers, shifts
    and driver-shift pairs all stay distributed as DataFrames.
    """
    counts = count_outcomes(with_delivery_flags(orders), ["route_id"]).where(
        F.col("delivered") > 0
    )
    route_outcomes = (
        get_latest_plans(routes)
        .dropna(subset=[*_DRIVER_KEYS, *_STATION_DAY_KEYS])
        .join(counts, "route_id")
    )
    driver_shifts = checkpoint(
        route_outcomes.groupBy(*_DRIVER_KEYS, *_STATION_DAY_KEYS).agg(
            F.count("*").alias("routes"),
            F.sum(percent("on_time", "delivered")).alias("rate_sum"),
        )
    )
    global_mean = (
        driver_shifts.agg(F.try_divide(F.sum("rate_sum"), F.sum("routes"))).first()[0]
        or 0.0
    )

    route_count = F.col("routes")
    residual_sum = F.col("rate_sum") - global_mean * F.col("routes")
    shifts = driver_shifts.groupBy(*_STATION_DAY_KEYS).agg(
        (F.sum(route_count) + penalty).alias("shift_weight"),
        F.sum(residual_sum).alias("shift_excess"),
    )
    driver_shifts = checkpoint(salted_join(driver_shifts, shifts, _STATION_DAY_KEYS))
    join_on_driver = prepare_join(driver_shifts, _DRIVER_KEYS)
    join_on_shift = prepare_join(driver_shifts, _STATION_DAY_KEYS)
    shift_share = route_count / F.col("shift_weight")
    equations = driver_shifts.groupBy(*_DRIVER_KEYS).agg(
        (F.sum(route_count) + penalty).alias("diagonal"),
        F.sum(residual_sum - shift_share * F.col("shift_excess")).alias("target"),
    )

    def apply_shift_coupling(vector: DataFrame) -> DataFrame:
        per_shift = (
            join_on_driver(vector)
            .groupBy(*_STATION_DAY_KEYS)
            .agg(F.sum(route_count * F.col("value")).alias("value"))
        )
        return join_on_shift(per_shift).select(
            *_DRIVER_KEYS, (-shift_share * F.col("value")).alias("value")
        )

    effects = solve(equations, _DRIVER_KEYS, apply_shift_coupling)
    raw_otd = driver_shifts.groupBy(*_DRIVER_KEYS).agg(
        F.sum(route_count).alias("routes"),
        (F.sum("rate_sum") / F.sum(route_count)).alias("raw_otd_pct"),
    )
    return raw_otd.join(
        effects.select(
            *_DRIVER_KEYS, (F.col("solution") + global_mean).alias("adjusted_otd_pct")
        ),
        _DRIVER_KEYS,
    )
