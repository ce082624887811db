"""Route alert summaries for managers: daily station digests and multi-day streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import total
from kerbside.operators.streaks import aggregate_streaks

SEVERITIES = ("CRITICAL", "WARN", "INFO")


def alert_digest(alerts: DataFrame) -> DataFrame:
    """Return alert counts by severity, affected route count and the most frequent alert per station and day."""
    keys = ["route_date", "station_id"]
    severity_filters = {
        f"{severity.lower()}_alerts": F.col("severity") == severity
        for severity in SEVERITIES
    }
    # Use grouping sets to count by alert text and by route in a single scan.
    counts_df = alerts.groupingSets(
        [[*keys, "alert"], [*keys, "route_id"]], *keys, "alert", "route_id"
    ).agg(
        F.count("*").alias("alerts"),
        *(
            F.count_if(matches).alias(name)
            for name, matches in severity_filters.items()
        ),
    )
    is_alert_group = F.col("alert").isNotNull()
    return counts_df.groupBy(*keys).agg(
        *(
            total(F.when(is_alert_group, F.col(name))).alias(name)
            for name in severity_filters
        ),
        F.count("route_id").alias("routes_alerted"),
        F.min_by(
            "alert", F.when(is_alert_group, F.struct(-F.col("alerts"), "alert"))
        ).alias("top_alert"),
    )


def alert_streaks(alerts: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive days on which a station raised the same alert."""
    daily_df = (
        alerts.where(F.col("route_date").isNotNull())
        .groupBy("station_id", "alert", "route_date")
        .count()
    )
    streaks_df = aggregate_streaks(
        daily_df,
        ["station_id", "alert"],
        F.unix_date("route_date"),
        F.min("route_date").alias("first_date"),
        F.max("route_date").alias("last_date"),
        F.count("*").cast("int").alias("days"),
        F.sum("count").alias("alerts"),
    )
    return streaks_df.where(F.col("days") >= min_days)
