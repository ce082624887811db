"""Interval overlap self-join that never compares non-overlapping intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.operators.joins import join_on
from kerbside.operators.ordering import SkewAwareWindow
from kerbside.sources.storage import checkpoint

_CANDIDATES_PER_BLOCK = 1_000


def find_overlapping_pairs(
    intervals: DataFrame, keys: Sequence[str], id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return one row per pair of overlapping intervals with the same keys, as structs ``earlier`` and ``later``.

    ``id_col`` must be unique, and every interval must start before it ends. Intervals that only
    share an endpoint do not overlap.

    Intervals are numbered by start within each key. Those that start during a given interval have consecutive
    numbers, so an equi-join finds the overlaps and the cost is proportional to the input and output size.
    """
    interval_cols = (id_col, start_col, end_col)
    endpoints = F.array(
        F.struct(F.col(start_col).alias("moment"), F.lit(1).alias("opens")),
        F.struct(F.col(end_col).alias("moment"), F.lit(0).alias("opens")),
    )
    events = checkpoint(intervals.select(*keys, *interval_cols)).select(
        "*", F.inline(endpoints)
    )
    counted = SkewAwareWindow.fit(
        events, keys, ["moment", "opens", id_col]
    ).running_sum(events, "opens", "started")
    numbered = checkpoint(
        counted.groupBy(*keys, *interval_cols).agg(
            F.min("started").alias("number"), F.max("started").alias("last_partner")
        )
    )

    # Repartition by block before exploding, so an interval with many overlaps is spread across tasks.
    block_starts = F.sequence(
        F.col("number") + 1, "last_partner", F.lit(_CANDIDATES_PER_BLOCK)
    )
    block_end = F.least(
        F.col("block_start") + _CANDIDATES_PER_BLOCK - 1, "last_partner"
    )
    earlier = (
        numbered.where(F.col("last_partner") > F.col("number"))
        .withColumn("block_start", F.explode(block_starts))
        .repartition(id_col, "block_start")
        .withColumn("number", F.explode(F.sequence("block_start", block_end)))
        .select(*keys, "number", F.struct(*interval_cols).alias("earlier"))
    )
    later = numbered.select(*keys, "number", F.struct(*interval_cols).alias("later"))
    return join_on(earlier, later, [*keys, "number"]).drop("number")
