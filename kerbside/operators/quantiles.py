"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.joins import lookup_join
from kerbside.operators.ordering import SkewAwareWindow
from kerbside.sources.storage import checkpoint


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute nearest-rank quantiles per group: for each named p, the value at rank ceil(p * n) of n sorted values.

    Spark's exact percentiles collect a group's values in a single task. This builds a histogram
    instead, and locates each rank from the cumulative counts.
    """
    histogram = checkpoint(
        df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("count").alias("size"))
    value_window = SkewAwareWindow.fit(histogram, keys, [value_col])
    cumulative_counts = value_window.running_sum(
        lookup_join(histogram, group_sizes, keys), "count", "reached"
    )
    return cumulative_counts.groupBy(*keys).agg(
        *(
            F.min(
                F.when(F.col("reached") >= F.col("size") * fraction, F.col(value_col))
            ).alias(name)
            for name, fraction in quantiles.items()
        )
    )
