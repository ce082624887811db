"""The route-day scoreboard: two counts and seven KPIs for every route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import nan_to_null, round_half_even, safe_ratio
from kerbside.functions.times import hours_between
from kerbside.kpis.actuals import route_actuals
from kerbside.kpis.current import get_latest_orders, get_latest_plans
from kerbside.kpis.orders import ORDER_COUNTS, count_outcomes, with_order_flags
from kerbside.kpis.settings import DEFAULT_SETTINGS, KpiSettings
from kerbside.operators.joins import join_on, many_to_many_left_join, salted_join
from kerbside.operators.skew import SkewedGroups
from kerbside.sources.tables import Deliveries

# An order joins to a plan only if all four columns match.
PLAN_JOIN_KEY = ("route_id", "station_id", "region", "carrier_id")

KEY_COLUMNS = {
    "route_date": "date",
    "station_id": "string",
    "region": "string",
    "carrier_id": "string",
    "route_id": "string",
    "route_type": "string",
}
SCOREBOARD_KEY = tuple(KEY_COLUMNS)
KPIS = (
    "otd_pct",
    "defect_rate_pct",
    "first_attempt_pct",
    "stops_per_hour",
    "duration_vs_sla_hr",
    "dist_variance_km",
    "idle_ratio_pct",
)
SCOREBOARD_COLUMNS = {
    **KEY_COLUMNS,
    "orders": "bigint",
    "delivered": "bigint",
    **dict.fromkeys(KPIS, "double"),
}


def build_scoreboard(
    inputs: Deliveries,
    settings: KpiSettings = DEFAULT_SETTINGS,
    actuals: DataFrame | None = None,
) -> DataFrame:
    """Build the scoreboard, with one row per route, day, station, region, carrier and route type that has orders.

    Orders and pings are each aggregated to route level before joining, so the joins process only a few
    rows per route regardless of order or ping volume. Orders without a plan get a row with a null date.
    Pass ``actuals`` to reuse route actuals already computed from the same pings and settings.
    """
    actuals = route_actuals(inputs.pings, settings) if actuals is None else actuals
    counts = route_counts(
        with_order_flags(inputs.orders, inputs.defects), inputs.routes
    )
    return score_routes(counts, actuals, settings)


def deduplicated_scoreboard(
    inputs: Deliveries, settings: KpiSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the scoreboard from the latest record per order, the latest plan per route and deduplicated pings."""
    counts = route_counts(
        with_order_flags(get_latest_orders(inputs.orders), inputs.defects),
        get_latest_plans(inputs.routes),
    )
    return score_routes(
        counts, route_actuals(inputs.pings, settings, count_resent=False), settings
    )


def score_routes(
    counts: DataFrame, actuals: DataFrame, settings: KpiSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the rounded KPIs from :func:`route_counts` and route actuals, joined on ``route_id`` only."""
    with_actuals = join_on(counts, actuals, ["route_id"], "left")
    clamped_active_hours = F.greatest("active_hours", F.lit(settings.min_active_hours))
    kpis = {
        "otd_pct": rounded_otd_pct(),
        "defect_rate_pct": round_half_even(safe_ratio("defective", "orders") * 100, 2),
        "first_attempt_pct": round_half_even(
            safe_ratio("first_attempts", "delivered") * 100, 1
        ),
        "stops_per_hour": round_half_even(F.col("delivered") / clamped_active_hours, 2),
        "duration_vs_sla_hr": round_half_even("duration_vs_sla", 2),
        "dist_variance_km": round_half_even("dist_var_km", 2),
        "idle_ratio_pct": round_half_even(F.col("idle_ratio") * 100, 1),
    }
    return (
        with_actuals.withColumns(_route_metrics(settings))
        .withColumns(kpis)
        .select(*SCOREBOARD_COLUMNS)
    )


def rounded_otd_pct() -> Column:
    """Return the percentage of delivered orders that were on time, rounded as on the scoreboard."""
    return round_half_even(safe_ratio("on_time", "delivered") * 100, 1)


def route_counts(flagged_orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Aggregate order and flag counts by ``SCOREBOARD_KEY``, with the mean ``planned_km``."""
    return join_plans(count_outcomes(flagged_orders, PLAN_JOIN_KEY), routes)


def join_plans(counts: DataFrame, routes: DataFrame) -> DataFrame:
    """Join counts grouped by ``PLAN_JOIN_KEY`` to their plans, producing the :func:`route_counts` result.

    An order counts once for every plan row that it matches. To avoid join fan-out, duplicate plans are
    aggregated to one row and the counts are multiplied by the number of plan rows.
    """
    planned_km = nan_to_null("planned_km")
    # Averaging identical values can introduce floating-point error, which is enough to flip a rounding tie.
    mean_km = F.when(
        F.min(planned_km) == F.max(planned_km), F.max(planned_km)
    ).otherwise(F.avg(planned_km))
    plans = routes.groupBy(*SCOREBOARD_KEY).agg(
        F.count("*").alias("plan_rows"), mean_km.alias("planned_km")
    )
    multiplier = F.coalesce("plan_rows", F.lit(1))
    scaled_counts = {
        name: F.col(name) * multiplier
        for name in ORDER_COUNTS
        if name in counts.columns
    }
    return (
        join_on(counts, plans, PLAN_JOIN_KEY, "left")
        .withColumns(scaled_counts)
        .drop("plan_rows")
    )


def order_route_metrics(
    orders: DataFrame,
    routes: DataFrame,
    pings: DataFrame,
    settings: KpiSettings = DEFAULT_SETTINGS,
    actuals: DataFrame | None = None,
) -> DataFrame:
    """Join each order to every matching plan and add its route's unrounded variance from the SLA and plan.

    Pass ``actuals`` to reuse route actuals already computed from the same pings and settings.
    """
    actuals = route_actuals(pings, settings) if actuals is None else actuals
    order_keys = orders.select("order_id", *PLAN_JOIN_KEY)
    plans = routes.select(*SCOREBOARD_KEY, "planned_km")
    # Join plans last, because duplicate plans fan out the rows.
    with_actuals = salted_join(order_keys, actuals, ["route_id"], "left")
    with_plans = many_to_many_left_join(
        with_actuals, plans, PLAN_JOIN_KEY, SkewedGroups.find(order_keys, PLAN_JOIN_KEY)
    )
    metrics = _route_metrics(settings)
    return with_plans.withColumns(metrics).select(
        "order_id", "route_id", "route_date", "route_type", *metrics
    )


def _route_metrics(settings: KpiSettings) -> dict[str, Column]:
    """Return a route's actual-versus-plan metrics. Without GPS data, engine-on time is 0 and the variances are null."""
    actual_hours = hours_between("actual_start", "actual_end")
    target_hours = settings.target_hours()
    return {
        "active_hours": F.coalesce("active_seconds", F.lit(0)) / 3600,
        "idle_ratio": F.try_divide("idle_seconds", "active_seconds"),
        "target_hours": target_hours,
        "actual_hours": actual_hours,
        "duration_vs_sla": actual_hours - target_hours,
        "dist_var_km": nan_to_null(F.col("actual_km") - F.col("planned_km")),
    }
