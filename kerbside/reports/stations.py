"""Order KPIs by station and across the network. Rates are pooled over orders, never averaged over routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.numbers import percent, safe_ratio, sum_columns, total
from kerbside.functions.times import week_start
from kerbside.kpis.orders import with_delivery_flags, with_order_flags
from kerbside.kpis.scoreboard import SCOREBOARD_KEY, rounded_otd_pct, route_counts
from kerbside.operators.joins import join_on


def compute_station_daily_kpis(
    orders: DataFrame, routes: DataFrame, defects: DataFrame
) -> DataFrame:
    """Aggregate route counts, order counts and rates by station and day. Orders without a route plan get a null date."""
    return (
        route_counts(with_order_flags(orders, defects), routes)
        .groupBy("route_date", "station_id")
        .agg(F.count_distinct("route_id").alias("routes"), *_pooled_rate_columns())
    )


def build_network_kpi_cube(
    orders: DataFrame, routes: DataFrame, defects: DataFrame
) -> DataFrame:
    """Aggregate rates by region, carrier and route type, including all subtotals.

    ``level`` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for region, 2 for carrier and
    1 for route type. It distinguishes a subtotal from an actual null value.
    """
    cube = route_counts(with_order_flags(orders, defects), routes).cube(
        "region", "carrier_id", "route_type"
    )
    totals = cube.agg(
        *_pooled_rate_columns(), F.grouping_id().cast("int").alias("level")
    )
    return totals.select("level", *totals.columns[:-1])


def compute_station_rolling_otd(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute each station's on-time rate over a rolling seven calendar days and compare it with the prior seven."""
    daily = (
        _get_dated_route_counts(orders, routes)
        .groupBy("station_id", "route_date")
        .agg(*sum_columns("delivered", "on_time"))
    )
    date_window = Window.partitionBy("station_id").orderBy(F.unix_date("route_date"))
    on_time, delivered = (
        F.sum(name).over(date_window.rangeBetween(-6, 0))
        for name in ("on_time", "delivered")
    )
    prior_on_time, prior_delivered = (
        F.sum(name).over(date_window.rangeBetween(-13, -7))
        for name in ("on_time", "delivered")
    )
    # Cross-multiply as decimals so that the two ratios are compared exactly.
    cross_diff = (
        on_time.cast("decimal(18)") * prior_delivered
        - prior_on_time.cast("decimal(18)") * delivered
    )
    trend = F.when(cross_diff > 0, "up").when(cross_diff < 0, "down").otherwise("flat")
    return daily.select(
        "station_id",
        "route_date",
        delivered.alias("delivered_7d"),
        percent(on_time, delivered).alias("otd_7d_pct"),
        percent(prior_on_time, prior_delivered).alias("prior_otd_7d_pct"),
        F.when((delivered > 0) & (prior_delivered > 0), trend).alias("trend"),
    )


def find_worst_routes(
    orders: DataFrame, routes: DataFrame, places: int = 3
) -> DataFrame:
    """Return the worst routes per station and week, ranked by lowest on-time rate, then most orders. Ties are kept.

    Ranks are computed over the distinct pairs of rounded rate and order count, which have low
    cardinality even for the largest station.
    """
    weekly_routes = _get_dated_route_counts(orders, routes).withColumns(
        {"week_start": week_start("route_date"), "otd_pct": rounded_otd_pct()}
    )
    rank_key = ["station_id", "week_start", "otd_pct", "orders"]
    rank_window = Window.partitionBy("station_id", "week_start").orderBy(
        "otd_pct", F.desc("orders")
    )
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        weekly_routes.groupBy(*rank_key)
        .count()
        .select(*rank_key, rank.alias("position"))
    )
    worst_routes = join_on(
        weekly_routes, ranks.where(F.col("position") <= places), rank_key
    )
    return worst_routes.select(
        "week_start",
        F.col("position").cast("int"),
        *SCOREBOARD_KEY,
        "orders",
        "otd_pct",
    )


def _get_dated_route_counts(orders: DataFrame, routes: DataFrame) -> DataFrame:
    return route_counts(with_delivery_flags(orders), routes).where(
        F.col("route_date").isNotNull()
    )


def _pooled_rate_columns() -> list[Column]:
    return [
        *sum_columns("orders", "delivered"),
        (safe_ratio(total("on_time"), total("delivered")) * 100).alias("otd_pct"),
        (safe_ratio(total("first_attempts"), total("delivered")) * 100).alias(
            "first_attempt_pct"
        ),
        (safe_ratio(total("defective"), total("orders")) * 100).alias(
            "defect_rate_pct"
        ),
    ]
