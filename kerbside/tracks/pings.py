"""Ping filters, ordering and sessionization shared by the GPS jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.geo import is_valid_position
from kerbside.functions.times import seconds_between
from kerbside.operators.ordering import SLICE_COLUMN, SkewAwareWindow


def is_engine_on() -> Column:
    """Return a predicate that is true when the engine is running."""
    return F.col("engine_on") == 1


def is_idling() -> Column:
    """Return a predicate that is true when the van is stationary with its engine running."""
    return is_engine_on() & (F.col("idle_flag") == 1)


def filter_timed_pings(pings: DataFrame) -> DataFrame:
    """Return pings with a non-null route ID and timestamp."""
    return pings.where(F.col("route_id").isNotNull() & F.col("ts").isNotNull())


def filter_geolocated_pings(pings: DataFrame) -> DataFrame:
    """Return pings with a route ID, a timestamp and a valid position."""
    return filter_timed_pings(pings).where(is_valid_position())


def build_time_ordering(pings: DataFrame) -> SkewAwareWindow:
    """Build a skew-aware window over timed pings, partitioned by route and ordered by timestamp, then ``seq``."""
    return SkewAwareWindow.fit(pings, ["route_id"], ["ts", "seq"])


def sessionize_by_state(
    pings: DataFrame,
    ordering: SkewAwareWindow,
    state_col: str,
    max_step_seconds: float | None = None,
) -> DataFrame:
    """Return one row per session: a maximal run of a route's consecutive pings with the same non-null ``state_col``.

    A gap longer than ``max_step_seconds`` also ends a session. The output has ``route_id``, the state column,
    ``first_seq``, ``first_ts``, ``last_ts`` and ``pings``. The pings are shuffled once: sessions are built
    within slices, and only those at a slice boundary are considered for merging.
    """

    def continues_session(prev_row: Column, ts_col: str) -> Column:
        is_within_gap = (
            max_step_seconds is None
            or seconds_between(prev_row["ts"], ts_col) <= max_step_seconds
        )
        return (F.col(state_col) == prev_row[state_col]) & is_within_gap

    def forward_fill_session_id(is_session_start: Column, seq_col: str) -> Column:
        return F.last(F.when(is_session_start, F.col(seq_col)), ignorenulls=True)

    previous = F.col("previous")
    lagged = ordering.sliced(pings).withColumn(
        "previous", F.lag(F.struct("ts", state_col)).over(ordering.window)
    )
    is_boundary = (
        previous.isNull() | F.lead("seq").over(ordering.window).isNull()
        if ordering.crowded
        else F.lit(False)
    )
    sessions = (
        lagged.withColumn("at_edge", is_boundary)
        .where(F.col(state_col).isNotNull() | F.col("at_edge"))
        .withColumn(
            "first_seq",
            forward_fill_session_id(
                ~continues_session(previous, "ts").eqNullSafe(True), "seq"
            ).over(ordering.window),
        )
        .groupBy(*ordering.slice_keys, state_col, "first_seq")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("pings"),
            F.max("at_edge").alias("at_edge"),
        )
    )
    if not ordering.crowded:
        return sessions.drop("at_edge")
    merge_window = Window.partitionBy("route_id", "apart").orderBy(
        "first_ts", "first_seq"
    )
    should_merge = continues_session(previous, "first_ts") & (
        previous[SLICE_COLUMN] != F.col(SLICE_COLUMN)
    )
    return (
        sessions.withColumn("apart", F.when(~F.col("at_edge"), F.col("first_seq")))
        .withColumn(
            "previous",
            F.lag(F.struct(F.col("last_ts").alias("ts"), state_col, SLICE_COLUMN)).over(
                merge_window
            ),
        )
        .withColumn(
            "first_seq",
            forward_fill_session_id(~should_merge.eqNullSafe(True), "first_seq").over(
                merge_window
            ),
        )
        .where(F.col(state_col).isNotNull())
        .groupBy("route_id", "apart", state_col, "first_seq")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("pings").alias("pings"),
        )
        .drop("apart")
    )
