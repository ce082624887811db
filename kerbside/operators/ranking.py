"""Global ranking without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.ordering import SkewAwareWindow

_NUM_BUCKETS = 64


def rank_descending(
    df: DataFrame,
    value: Column,
    expected_range: tuple[float, float],
    id_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the global rank by a numeric ``value``: 1 plus the number of rows with a higher value. Scans ``df`` twice.

    Rows are ranked within equal-width buckets, then offset by the row count of all higher-valued buckets.
    ``expected_range`` only sets the bucket boundaries: out-of-range or skewed values still rank correctly.
    """
    low, high = expected_range
    bucketed = df.withColumn(
        "_band",
        F.width_bucket(-value, F.lit(-high), F.lit(-low), _NUM_BUCKETS).cast("int"),
    )
    bucket_sizes = dict(bucketed.groupBy("_band").count().collect())
    rank_offsets = list(
        accumulate(
            (bucket_sizes.get(bucket, 0) for bucket in range(_NUM_BUCKETS + 1)),
            initial=0,
        )
    )
    ranked = SkewAwareWindow.fit(bucketed, ["_band"], [-value, *id_cols]).rank(
        bucketed, output_col
    )
    return ranked.select(
        *df.columns,
        (F.col(output_col) + F.lit(rank_offsets)[F.col("_band")]).alias(output_col),
    )
