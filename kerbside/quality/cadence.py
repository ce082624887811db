"""Audit actual GPS ping frequency, since the scoreboard assumes that each ping covers a fixed interval."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.numbers import total
from kerbside.functions.times import seconds_between
from kerbside.kpis.settings import DEFAULT_SETTINGS
from kerbside.operators.joins import lookup_join
from kerbside.sources.storage import checkpoint
from kerbside.tracks.pings import build_time_ordering, filter_timed_pings

_LONG_GAP_MULTIPLIER = 3


def audit_cadence(
    pings: DataFrame, expected_seconds: int = DEFAULT_SETTINGS.ping_seconds
) -> DataFrame:
    """Compute each route's exact median and maximum gap between distinct ping timestamps, and its long gap count.

    ``one_per_minute`` is true when the median is within 50% of ``expected_seconds``.
    The median is computed from a histogram of gap lengths. The histogram stays small even for a high-volume
    route, because the distinct gap lengths cannot sum to more than the route's time span.
    """
    timed_pings = filter_timed_pings(pings)
    with_previous_ts = build_time_ordering(timed_pings).neighbours(
        timed_pings, "ts", before="previous_ts"
    )
    histogram = with_previous_ts.groupBy(
        "route_id", seconds_between("previous_ts", "ts").alias("gap")
    ).count()

    gap = F.when(F.col("gap") > 0, F.col("gap"))
    gap_count = F.when(F.col("gap") > 0, F.col("count"))
    route_window = Window.partitionBy("route_id")
    cumulative_histogram = histogram.withColumns(
        {
            "reached": F.sum(gap_count).over(route_window.orderBy("gap")),
            "all_gaps": F.sum(gap_count).over(route_window),
        }
    )

    def min_gap_where(condition: Column) -> Column:
        return F.min(F.when(condition, gap)).over(route_window)

    midpoint_offset = 2 * F.col("reached") - F.col("all_gaps")
    median = (
        min_gap_where(midpoint_offset >= 0) + min_gap_where(midpoint_offset > 0)
    ) / 2
    gap_stats = (
        cumulative_histogram.withColumn("median", median)
        .groupBy("route_id")
        .agg(
            (total(gap_count) + 1).alias("ping_times"),
            F.max("median").alias("median_gap_s"),
            F.max(gap).alias("max_gap_s"),
            total(
                F.when(gap > _LONG_GAP_MULTIPLIER * F.col("median"), gap_count)
            ).alias("long_gaps"),
        )
    )
    within_tolerance = F.col("median_gap_s").between(
        expected_seconds * 0.5, expected_seconds * 1.5
    )
    return gap_stats.withColumn(
        "one_per_minute", F.coalesce(within_tolerance, F.lit(False))
    )


def find_heavy_hitter_routes(pings: DataFrame, min_percent: float = 2) -> DataFrame:
    """Find route ids with at least ``min_percent`` of a day's pings, which suggests a shared or stuck tracker id.

    Counts are exact, and partial aggregation reduces the log to one row per day and route before the shuffle.
    """
    by_day_and_route = filter_timed_pings(pings).groupBy(
        F.to_date("ts").alias("day"), "route_id"
    )
    counts = checkpoint(by_day_and_route.agg(F.count("*").alias("pings")))
    day_totals = counts.groupBy("day").agg(F.sum("pings").alias("day_pings"))
    with_totals = lookup_join(counts, day_totals, ["day"]).select(
        "day", "route_id", "day_pings", "pings"
    )
    return with_totals.where(F.col("pings") * 100 >= F.col("day_pings") * min_percent)
