"""Driver performance and schedule reports, based on each route's latest plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import percent, safe_ratio, sum_columns
from kerbside.functions.times import minutes_between
from kerbside.kpis.actuals import route_actuals
from kerbside.kpis.current import get_latest_plans
from kerbside.kpis.orders import count_outcomes, with_order_flags
from kerbside.operators.intervals import find_overlapping_pairs
from kerbside.operators.ranking import rank_descending
from kerbside.sources.storage import checkpoint
from kerbside.sources.tables import Deliveries


def build_driver_scorecard(inputs: Deliveries) -> DataFrame:
    """Aggregate each driver's workload, service rates and idle ratio over the full history, ranked by on-time rate."""
    route_outcomes = count_outcomes(
        with_order_flags(inputs.orders, inputs.defects), ["route_id"]
    )
    driver_totals = checkpoint(
        get_latest_plans(inputs.routes)
        .where(F.col("driver_id").isNotNull())
        .join(route_outcomes, "route_id", "left")
        .join(route_actuals(inputs.pings), "route_id", "left")
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("routes"),
            *sum_columns(
                "orders",
                "delivered",
                "on_time",
                "defective",
                "idle_seconds",
                "active_seconds",
            ),
        )
    )
    return rank_descending(
        driver_totals,
        safe_ratio("on_time", "delivered"),
        (0.5, 1.0),
        ["driver_id"],
        "otd_rank",
    ).select(
        "driver_id",
        "routes",
        "orders",
        "delivered",
        (safe_ratio("on_time", "delivered") * 100).alias("otd_pct"),
        (safe_ratio("defective", "orders") * 100).alias("defect_rate_pct"),
        percent("idle_seconds", "active_seconds").alias("idle_ratio_pct"),
        "otd_rank",
    )


def compute_schedule_adherence(routes: DataFrame, pings: DataFrame) -> DataFrame:
    """Compute each route's start delay, end delay and duration overrun against its plan, in minutes."""
    start_delay = minutes_between("planned_start", "actual_start")
    end_delay = minutes_between("planned_end", "actual_end")
    return (
        get_latest_plans(routes)
        .join(route_actuals(pings), "route_id", "left")
        .select(
            "route_id",
            "route_date",
            "station_id",
            start_delay.alias("start_delay_min"),
            end_delay.alias("end_delay_min"),
            (end_delay - start_delay).alias("overrun_min"),
        )
    )


def find_double_bookings(routes: DataFrame) -> DataFrame:
    """Find pairs of routes with the same driver and overlapping planned times, with the overlap in minutes."""
    assigned_plans = get_latest_plans(routes).where(
        F.col("driver_id").isNotNull() & (F.col("planned_start") < F.col("planned_end"))
    )
    pairs = find_overlapping_pairs(
        assigned_plans, ["driver_id"], "route_id", "planned_start", "planned_end"
    )
    overlap_end = F.least("earlier.planned_end", "later.planned_end")
    return pairs.select(
        "driver_id",
        F.least("earlier.route_id", "later.route_id").alias("route_a"),
        F.greatest("earlier.route_id", "later.route_id").alias("route_b"),
        minutes_between("later.planned_start", overlap_end).alias("overlap_min"),
    )
