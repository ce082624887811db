"""Segment analysis of deliveries that miss their promised time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import sum_columns
from kerbside.kpis.current import get_latest_plans
from kerbside.kpis.orders import is_on_time
from kerbside.operators.joins import join_on, lookup_join
from kerbside.sources.storage import checkpoint

SEGMENT_DIMENSIONS = (
    "station_id",
    "carrier_id",
    "route_type",
    "driver_id",
    "route_date",
)


def find_late_segments(
    orders: DataFrame, routes: DataFrame, min_missed: int = 10, min_lift: int = 2
) -> DataFrame:
    """Find the broadest segments of ``SEGMENT_DIMENSIONS`` with at least ``min_lift`` times the overall miss rate.

    Rolled-up dimensions are null. A delivery without a promised time counts as missed. Orders are
    pre-aggregated to route level before the cube is computed.
    """
    missed_count = F.count("*") - F.count_if(is_on_time())
    deliveries_by_route = orders.where(F.col("delivered_at").isNotNull()).groupBy(
        "route_id", "station_id", "carrier_id"
    )
    route_counts = checkpoint(
        deliveries_by_route.agg(
            F.count("*").alias("deliveries"), missed_count.alias("missed")
        )
    )
    total_deliveries, total_missed = route_counts.agg(
        *sum_columns("deliveries", "missed")
    ).first()

    has_null_group_key = F.greatest(
        *((F.grouping(name) == 0) & F.col(name).isNull() for name in SEGMENT_DIMENSIONS)
    )
    cube = route_counts.join(
        get_latest_plans(routes).drop("station_id", "carrier_id"), "route_id", "left"
    ).cube(*SEGMENT_DIMENSIONS)
    segments = cube.agg(
        *sum_columns("deliveries", "missed"), has_null_group_key.alias("fixes_null")
    )
    missed, deliveries = (
        F.col(name).cast("decimal(19, 0)") for name in ("missed", "deliveries")
    )
    meets_thresholds = (missed >= min_missed) & (
        missed * total_deliveries >= deliveries * (min_lift * total_missed)
    )
    candidates = checkpoint(
        segments.where(meets_thresholds & ~F.col("fixes_null")).drop("fixes_null")
    )

    # ``freed`` is a bitmask: each set bit rolls up one dimension by setting it to null.
    masked_dimensions = {
        name: F.when(F.getbit("freed", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(SEGMENT_DIMENSIONS)
    }
    ancestors = candidates.withColumns({"own": F.struct(*SEGMENT_DIMENSIONS)})
    ancestors = ancestors.withColumn(
        "freed", F.explode(F.lit(list(range(2 ** len(SEGMENT_DIMENSIONS)))))
    ).withColumns(masked_dimensions)
    subsumed = lookup_join(
        ancestors.where(F.struct(*SEGMENT_DIMENSIONS) != F.col("own")),
        candidates,
        SEGMENT_DIMENSIONS,
        "semi",
    )
    lift = (
        F.col("missed")
        / F.col("deliveries")
        / F.try_divide(F.lit(total_missed), F.lit(total_deliveries))
    )
    return join_on(
        candidates, subsumed.select("own.*"), SEGMENT_DIMENSIONS, "anti"
    ).withColumn("lift", lift)
