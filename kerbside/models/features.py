"""Route features available before dispatch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.text import normalize_text
from kerbside.functions.times import hours_between
from kerbside.kpis.current import get_latest_plans
from kerbside.models.linear import clip

PLAN_CATEGORICAL_COLUMNS = ("route_type", "carrier_id", "station_id", "driver_id")

_BASELINE_ORDER_COUNT = 25


def build_plan_features(routes: DataFrame) -> DataFrame:
    """Return the latest plans with normalised categorical columns and ``planned_hours`` (null unless positive)."""
    hours = hours_between("planned_start", "planned_end")
    normalized_columns = {
        name: normalize_text(name) for name in PLAN_CATEGORICAL_COLUMNS
    }
    return get_latest_plans(routes).withColumns(
        {**normalized_columns, "planned_hours": F.when(hours > 0, hours)}
    )


def compute_route_loads(orders: DataFrame) -> DataFrame:
    """Compute each route's distinct order count, ``route_orders``, and its clipped log ratio to a baseline, ``load``."""
    orders_by_route = orders.where(F.col("route_id").isNotNull()).groupBy("route_id")
    route_orders = F.count_distinct("order_id")
    return orders_by_route.agg(
        route_orders.alias("route_orders"),
        clip(F.log(route_orders / _BASELINE_ORDER_COUNT), -2, 2).alias("load"),
    )
