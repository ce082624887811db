"""As-of join that matches each row to the reading nearest in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.times import seconds_between
from kerbside.operators.joins import lookup_join
from kerbside.operators.ordering import SLICE_COLUMN, SkewAwareWindow
from kerbside.operators.skew import deterministic_salt
from kerbside.sources.storage import staged


def join_nearest_in_time(
    df: DataFrame,
    readings: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    reading_time_col: str,
    tiebreaker_col: str,
    max_seconds: float,
) -> DataFrame:
    """Add a ``nearest`` struct to each row: the closest reading with the same keys within ``max_seconds``, if any.

    Ties go to the earlier reading, then to the lowest ``tiebreaker_col``, a unique integer. Timestamps must
    not be null. Both sides are unioned, then shuffled and sorted once per key, so no candidate pairs are generated.
    """
    row_events = df.select(
        *keys,
        F.col(row_time_col).alias("moment"),
        deterministic_salt(*df.columns).alias("tie"),
        F.struct(*(name for name in df.columns if name not in keys)).alias("row"),
    )
    reading_events = readings.select(
        *keys,
        F.col(reading_time_col).alias("moment"),
        F.col(tiebreaker_col).alias("tie"),
        F.struct(*(name for name in readings.columns if name not in keys)).alias(
            "reading"
        ),
    )
    events = row_events.unionByName(reading_events, allowMissingColumns=True)
    events = events.withColumn("is_row", F.col("reading").isNull())
    with_adjacent = _with_adjacent_readings(
        events, SkewAwareWindow.fit(events, keys, ["moment", "is_row", "tie"])
    )

    gap_before = seconds_between("earlier.moment", "moment")
    gap_after = seconds_between("moment", "later.moment")
    nearest = F.when(
        gap_before <= F.least(gap_after, F.lit(max_seconds)), F.col("earlier.reading")
    ).when(gap_after <= max_seconds, F.col("later.reading"))
    original_cols = (name if name in keys else f"row.{name}" for name in df.columns)
    return with_adjacent.where("is_row").select(
        *original_cols, nearest.alias("nearest")
    )


def _with_adjacent_readings(
    events: DataFrame, time_window: SkewAwareWindow
) -> DataFrame:
    """Add the nearest reading at or before each event as ``earlier``, and at or after it as ``later``.

    The best match is the maximum struct for ``earlier`` and the minimum for ``later``. Each slice of a skewed
    key therefore needs only one value from each side, and retains only its own first and last readings.
    """
    is_reading = ~F.col("is_row")
    window = time_window.window
    with_candidates = time_window.sliced(events).withColumns(
        {
            "earlier": F.when(
                is_reading,
                F.struct("moment", F.bitwise_not("tie").alias("tie"), "reading"),
            ),
            "later": F.when(is_reading, F.struct("moment", "tie", "reading")),
        }
    )
    prev_reading, next_reading = (
        F.expr(f"{offset_fn}(later) IGNORE NULLS").over(window)
        for offset_fn in ("lag", "lead")
    )
    with_adjacent = with_candidates.withColumns(
        {
            "earlier": F.max("earlier").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "later": F.coalesce("later", next_reading),
            "is_outermost": prev_reading.isNull() | next_reading.isNull(),
        }
    )
    if not time_window.crowded:
        return with_adjacent
    with_adjacent = staged(
        with_adjacent.where("is_row OR is_outermost").drop(
            "reading", "tie", "is_outermost"
        ),
        "nearest",
    )
    slices = with_adjacent.where(time_window.crowded.contain_row()).groupBy(
        *time_window.slice_keys
    )
    preceding_window = Window.partitionBy(*time_window.keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_readings = slices.agg(
        F.max(F.max("earlier"))
        .over(preceding_window.orderBy(SLICE_COLUMN))
        .alias("before"),
        F.min(F.min("later"))
        .over(preceding_window.orderBy(F.desc(SLICE_COLUMN)))
        .alias("after"),
    )
    joined = lookup_join(
        with_adjacent, boundary_readings, time_window.slice_keys, "left"
    )
    return joined.withColumns(
        {"earlier": F.greatest("earlier", "before"), "later": F.least("later", "after")}
    )
