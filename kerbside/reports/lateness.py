"""Distribution of delivery lateness relative to the promised time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.numbers import percent
from kerbside.functions.times import minutes_between, week_start

_QUANTILES = {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99}


def lateness_profile(orders: DataFrame) -> DataFrame:
    """Count orders by region, promised hour of day and lateness band, with each band's share of its region and hour."""
    minutes_late = minutes_between("promised_at", "delivered_at")
    band = (
        F.when(F.col("delivered_at").isNull(), "undelivered")
        .when(F.col("minutes") < -60, "early")
        .when(F.col("minutes") <= 0, "on_time")
        .when(F.col("minutes") <= 15, "late_15m")
        .when(F.col("minutes") <= 60, "late_1h")
        .when(F.col("minutes") <= 24 * 60, "late_1d")
        .otherwise("later")
    )
    counts = (
        orders.where(F.col("promised_at").isNotNull())
        .withColumn("minutes", minutes_late)
        .groupBy(
            "region", F.hour("promised_at").alias("promise_hour"), band.alias("band")
        )
        .agg(F.count("*").alias("orders"))
    )
    total_orders = F.sum("orders").over(Window.partitionBy("region", "promise_hour"))
    return counts.withColumn("share_pct", percent("orders", total_orders))


def compute_lateness_quantiles(
    orders: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Compute approximate p50, p90 and p99 of minutes late per carrier and week, using mergeable sketches."""
    minutes_late = minutes_between("promised_at", "delivered_at")
    quantiles = F.percentile_approx(
        minutes_late, list(_QUANTILES.values()), round(1 / relative_error)
    )
    return (
        orders.dropna(subset=["promised_at", "delivered_at"])
        .groupBy("carrier_id", week_start("promised_at").alias("week_start"))
        .agg(
            F.count("*").alias("deliveries"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
