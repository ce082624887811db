"""Gaps-and-islands aggregation over consecutive calendar periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def aggregate_streaks(
    periods: DataFrame, keys: Sequence[str], period_number: Column, *agg_exprs: Column
) -> DataFrame:
    """Compute ``agg_exprs`` over each maximal run of consecutive period numbers per key.

    ``periods`` must have one row per key and period, so the number of calendar periods bounds each window.
    """
    streak_id = period_number - F.row_number().over(
        Window.partitionBy(*keys).orderBy(period_number)
    )
    return (
        periods.withColumn("_run", streak_id)
        .groupBy(*keys, "_run")
        .agg(*agg_exprs)
        .drop("_run")
    )
