"""Skew-aware window functions over ordered groups of any size.

A Spark window sorts each group in a single task. Here a skewed group is range-partitioned into slices
and the window runs per slice. State that crosses slice boundaries (the preceding value, the running
total) comes from a summary table with one row per slice. When no group is skewed, each method uses
a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbside.functions import ColumnOrName, as_column
from kerbside.operators.joins import join_on
from kerbside.operators.skew import (
    SkewedGroups,
    fits_one_task,
    group_hash,
    sample_for_skew,
)
from kerbside.sources.storage import checkpoint

SLICE_COLUMN = "_slice"

_CANDIDATES_PER_BOUNDARY = 20


@dataclass(frozen=True, eq=False)
class SkewAwareWindow:
    """A window partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    ``order`` should be unique within a group, since tied rows always share a slice. Chained calls
    on one DataFrame share a single shuffle. They may leave a ``_slice`` column in the output.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    crowded: SkewedGroups | None = None
    cuts: Column | None = None
    cut_count: int = 0

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> SkewAwareWindow:
        """Compute slice boundaries in one pass over the key and order columns of ``df``.

        A row's slice depends only on its own values, so the result applies to any DataFrame with these
        columns. Fitting on the raw input avoids computing a derived DataFrame twice.
        """
        if fits_one_task(df):
            return cls(keys, order)
        sample = sample_for_skew(
            df.select(*keys, _sort_key(group_hash(keys), *order).alias("position"))
        ).persist()
        try:
            skewed = SkewedGroups.in_sample(sample, keys)
            return (
                cls(keys, order, skewed, *_compute_range_boundaries(sample, skewed))
                if skewed
                else cls(keys, order)
            )
        finally:
            sample.unpersist()

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice after :meth:`sliced`; each slice fits in one task."""
        return [SLICE_COLUMN, *self.keys] if self.crowded else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        """The window spec over a single slice."""
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice number, which increases with sort order within each group, if any group is skewed."""
        if not self.crowded or SLICE_COLUMN in df.columns:
            return df
        position = F.col("_position")
        slice_index = F.col(SLICE_COLUMN)
        skewed_sort_key = F.when(
            self.crowded.contain_row(), _sort_key(group_hash(self.keys), *self.order)
        )
        df = df.withColumns({"_position": skewed_sort_key, SLICE_COLUMN: F.lit(0)})
        # Binary search over the boundaries, with one projection per step so that the generated code compiles.
        for stride in (
            2**power for power in reversed(range(self.cut_count.bit_length()))
        ):
            is_past_boundary = position >= F.get(self.cuts, slice_index + (stride - 1))
            df = df.withColumn(
                SLICE_COLUMN,
                slice_index + F.when(is_past_boundary, stride).otherwise(0),
            )
        # Any constant works for a non-skewed group; its hash is used because it sorts faster than its keys.
        return df.withColumn(
            SLICE_COLUMN,
            F.when(position.isNull(), group_hash(self.keys)).otherwise(slice_index),
        ).drop(position)

    def neighbours(
        self,
        df: DataFrame,
        value: ColumnOrName,
        before: str | None = None,
        after: str | None = None,
    ) -> DataFrame:
        """Add the previous non-null ``value`` (lag) as ``before`` and the next one (lead) as ``after``."""
        directions = [(before, "lag", F.max_by), (after, "lead", F.min_by)]
        directions = [direction for direction in directions if direction[0]]
        df = self.sliced(df).withColumn("_value", as_column(value))
        position = F.when(F.col("_value").isNotNull(), _sort_key(*self.order))
        return self._scan(
            df,
            within={
                name: _nearest_non_null(offset_fn, "_value").over(self.window)
                for name, offset_fn, _ in directions
            },
            per_slice={
                name: agg_fn("_value", position) for name, _, agg_fn in directions
            },
            across={
                name: _nearest_non_null(offset_fn, name).over(self._along_slices)
                for name, offset_fn, _ in directions
            },
            combine=F.coalesce,
        ).drop("_value")

    def running_sum(
        self, df: DataFrame, value: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add the cumulative sum of a non-null ``value`` within each group, including the current row."""
        return self._scan(
            self.sliced(df),
            within={
                output_col: F.sum(value).over(
                    self.window.rowsBetween(Window.unboundedPreceding, 0)
                )
            },
            per_slice={output_col: F.sum(value)},
            across={
                output_col: F.sum(output_col).over(
                    self._along_slices.rowsBetween(Window.unboundedPreceding, -1)
                )
            },
            combine=lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
        )

    def fill_forward(
        self, df: DataFrame, value: ColumnOrName, output_col: str
    ) -> DataFrame:
        """Add the last non-null ``value`` up to and including the current row."""
        with_previous = self.neighbours(df, value, before=output_col)
        return with_previous.withColumn(output_col, F.coalesce(value, output_col))

    def rank(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the rank within each group by the first ``order`` column: 1 plus the number of strictly earlier rows."""
        if not self.crowded:
            rank_window = Window.partitionBy(*self.keys).orderBy(self.order[0])
            return df.withColumn(output_col, F.rank().over(rank_window).cast("long"))
        value = F.struct(as_column(self.order[0]).alias("value"))
        numbered = self.running_sum(
            self.neighbours(df, value, before="_last"), F.lit(1), "_number"
        )
        tie_start_number = F.when(~value.eqNullSafe(F.col("_last")), F.col("_number"))
        return self.fill_forward(numbered, tie_start_number, output_col).drop(
            "_last", "_number"
        )

    @property
    def _along_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def _scan(
        self,
        df: DataFrame,
        within: dict[str, Column],
        per_slice: dict[str, Column],
        across: dict[str, Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Compute each column within its slice, then combine it with the value carried over from other slices."""
        local_results = df.withColumns(within)
        if not self.crowded:
            return local_results
        carry_over = (
            df.where(self.crowded.contain_row())
            .groupBy(*self.slice_keys)
            .agg(*(agg_expr.alias(name) for name, agg_expr in per_slice.items()))
            .select(
                *self.slice_keys,
                *(
                    window_expr.alias(f"_outside_{name}")
                    for name, window_expr in across.items()
                ),
            )
        )
        # Safe to broadcast: one row per slice, and only a few slices per shuffle partition at any input size.
        joined = join_on(
            local_results, F.broadcast(carry_over), self.slice_keys, "left"
        )
        combined = {
            name: combine(F.col(name), F.col(f"_outside_{name}")) for name in within
        }
        return joined.withColumns(combined).select(*local_results.columns)


def _sort_key(*fields: ColumnOrName) -> Column:
    return F.struct(
        *(as_column(field).alias(f"field{index}") for index, field in enumerate(fields))
    )


def _nearest_non_null(offset_fn: str, column: str) -> Column:
    return F.expr(f"{offset_fn}(`{column}`) IGNORE NULLS")


def _compute_range_boundaries(
    sample: DataFrame, skewed: SkewedGroups
) -> tuple[Column, int]:
    """Return an ascending array of evenly spaced range boundaries for the skewed rows, and its length.

    Only a few candidates are collected per slice, so their number does not grow with the table. The
    checkpoint keeps the boundaries stable across tasks and retries, and out of the query plan text.
    """
    step = min(_CANDIDATES_PER_BOUNDARY, skewed.sampled_rows_per_piece)
    candidates = sample.where(skewed.contain_row()).sample(
        step / skewed.sampled_rows_per_piece, seed=1
    )
    sorted_keys = F.sort_array(F.collect_list("position"))
    boundaries = checkpoint(
        candidates.agg(
            F.filter(sorted_keys, lambda _, index: index % step == step - 1).alias(
                "cuts"
            )
        )
    )
    return boundaries.scalar(), boundaries.select(F.size("cuts")).first()[0]
