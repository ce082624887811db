"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the maximum row for each key, comparing ``order_by`` and then the other columns in schema order.

    Nulls sort lowest. The result is independent of row order, and partial aggregation before the
    shuffle lets a key have any number of duplicates. Also supports streaming DataFrames.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*sort_cols)).alias("winner"))
    return max_rows.select(
        *(name if name in keys else f"winner.{name}" for name in df.columns)
    )


def get_latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each key by ``received_at``, breaking ties by taking the maximum row."""
    return get_max_row_per_key(df, keys, ["received_at"])
