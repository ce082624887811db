"""Forecast each station's daily orders for the coming week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.numbers import total
from kerbside.functions.times import timestamp_ntz_literal

_DAYS_PER_WEEK = 7


def forecast_volumes(
    orders: DataFrame,
    first_day: date,
    half_life_weeks: float = 8.0,
    pooling_weeks: float = 20.0,
) -> DataFrame:
    """Forecast seven days of orders per station starting on ``first_day``, using only orders promised before it.

    A station's weekday mean is noisy because it is based on few weeks. It is shrunk towards a prior: the
    station's overall level scaled by the network-wide weekday seasonality, weighted as ``pooling_weeks``
    weeks of data. Historical weights decay exponentially with a half-life of ``half_life_weeks``.
    """
    decay = 0.5 ** (1 / half_life_weeks)
    day_offset = F.datediff(F.to_date("promised_at"), F.lit(first_day))
    daily_counts = (
        orders.where(
            F.col("station_id").isNotNull()
            & (F.col("promised_at") < timestamp_ntz_literal(first_day))
        )
        .groupBy("station_id", day_offset.alias("offset"))
        .count()
    )
    weekday_totals = daily_counts.groupBy("station_id").agg(
        F.inline(
            F.array(
                *(_weighted_weekday_totals(day, decay) for day in range(_DAYS_PER_WEEK))
            )
        )
    )
    seasonality = weekday_totals.groupBy("weekday").agg(
        F.try_divide(F.sum("orders"), F.sum("weeks")).alias("typical")
    )

    station_window = Window.partitionBy("station_id")
    level = F.try_divide(
        F.sum("orders").over(station_window),
        F.sum(F.col("weeks") * F.col("typical")).over(station_window),
    )
    prior_mean = F.coalesce(
        level * F.coalesce("typical", F.avg("typical").over(station_window)), F.lit(0.0)
    )
    forecast = (F.col("orders") + prior_mean * pooling_weeks) / (
        F.col("weeks") + pooling_weeks
    )
    # The seasonality table has only seven rows, so it is safe to broadcast.
    return weekday_totals.join(F.broadcast(seasonality), "weekday").select(
        "station_id",
        F.date_add(F.lit(first_day), "weekday").alias("day"),
        "last_week_orders",
        forecast.alias("forecast_orders"),
    )


def _weighted_weekday_totals(weekday: int, decay: float) -> Column:
    """Sum a station's decay-weighted orders and weeks for one weekday since its first order. Missing days count as 0."""
    offset, count = F.col("offset"), F.col("count")
    weight = F.pow(decay, (weekday - offset) / _DAYS_PER_WEEK - 1)
    observed_weeks = F.floor((weekday - F.min(offset)) / _DAYS_PER_WEEK)
    return F.struct(
        F.lit(weekday).alias("weekday"),
        total(F.when(F.pmod(offset, _DAYS_PER_WEEK) == weekday, count * weight)).alias(
            "orders"
        ),
        ((1 - F.pow(decay, observed_weeks)) / (1 - decay)).alias("weeks"),
        total(F.when(offset == weekday - _DAYS_PER_WEEK, count)).alias(
            "last_week_orders"
        ),
    )
