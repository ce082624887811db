"""Summarise the values in a batch as a few key ranges, for predicate pushdown and data skipping."""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions import ColumnOrName, as_column
from kerbside.functions.times import timestamp_ntz_literal
from kerbside.operators.skew import fits_one_task, sample_for_skew

_MAX_RANGES = 40
_PREFIX_LENGTHS = [*range(17), 64]


@dataclass(frozen=True)
class KeyRanges:
    """Inclusive (min, max) ranges, plus a flag for whether null is included."""

    bounds: Sequence[tuple]
    has_null: bool

    @classmethod
    def covering(
        cls, df: DataFrame, low: ColumnOrName, high: ColumnOrName | None = None
    ) -> KeyRanges:
        """Build up to a few dozen ranges that cover every value, or every interval from ``low`` to ``high``.

        Values are grouped by the longest string prefix that yields at most ``_MAX_RANGES`` groups. An outlier,
        such as an old ID or timestamp, therefore gets its own range instead of widening another.
        """
        intervals = df.select(
            as_column(low).alias("low"),
            as_column(low if high is None else high).alias("high"),
        )
        # A prefix length that yields too many groups in a sample also does on the full data, so it can be skipped.
        max_length = _PREFIX_LENGTHS[-1]
        if not fits_one_task(intervals):
            max_length, _ = _group_by_prefix(sample_for_skew(intervals), max_length)
        _, group_bounds = _group_by_prefix(intervals, max_length)
        bounds = [(lower, upper) for lower, upper in group_bounds if lower is not None]
        return cls(bounds, len(bounds) < len(group_bounds))

    def __bool__(self) -> bool:
        return bool(self.bounds) or self.has_null

    def contain(self, column: str) -> Column:
        """Build a range predicate that Parquet scans can evaluate against their min/max statistics."""
        literals = (
            [
                timestamp_ntz_literal(end) if isinstance(end, datetime) else end
                for end in pair
            ]
            for pair in self.bounds
        )
        predicates = (F.col(column).between(*pair) for pair in literals)
        return reduce(operator.or_, predicates, F.col(column).isNull() & self.has_null)


def prune_by_key_ranges(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Filter a large stored table to the ranges that cover ``keys``. Small tables are returned unchanged."""
    return (
        df
        if fits_one_task(df)
        else df.where(KeyRanges.covering(keys, column).contain(column))
    )


def _group_by_prefix(intervals: DataFrame, max_length: int) -> tuple[int, list[tuple]]:
    """Return the largest prefix length up to ``max_length`` with at most ``_MAX_RANGES`` groups, and their bounds.

    The input is aggregated once, by the longest prefix. Shorter prefixes are rolled up from that result.
    """

    def aggregate_bounds(df: DataFrame, length: Column) -> DataFrame:
        prefix = F.substring(F.col("low").cast("string"), F.lit(1), F.col("length"))
        groups = df.withColumn("length", length).groupBy("length", prefix)
        return groups.agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        ).select("length", "low", "high")

    lengths = [length for length in _PREFIX_LENGTHS if length <= max_length]
    groups = aggregate_bounds(
        aggregate_bounds(intervals, F.lit(max_length)), F.explode(F.lit(lengths))
    )
    coarsest_groups = groups.orderBy("length").take(len(lengths) * _MAX_RANGES + 1)
    group_counts = Counter(group.length for group in coarsest_groups)
    best_length = max(
        takewhile(lambda length: group_counts[length] <= _MAX_RANGES, lengths)
    )
    return best_length, [
        (group.low, group.high)
        for group in coarsest_groups
        if group.length == best_length
    ]
