"""Simplify GPS traces for mapping and storage while preserving their shape.

Uses Douglas-Peucker: a span is split whenever one of its points is too far from its chord. The split point
is chosen by distance from the chord, weighted slightly towards the span's midpoint in time. This retains
about as few points as the standard algorithm and avoids its quadratic worst case on zigzag traces, where
each pass would split off only one point.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.vectors import distance_to_arc_km, unit_vectors
from kerbside.operators.joins import lookup_join
from kerbside.operators.skew import SkewedGroups, get_max_group_rows
from kerbside.sources.storage import checkpoint, staged
from kerbside.tracks.pings import filter_geolocated_pings

_FIX_COLUMNS = ["seq", "ts", "lat", "lon"]
_POINT_COLUMNS = ["seq", "route_id", "ts", "lat", "lon"]
_SPAN_KEYS = ["route_id", "span"]
_MIDPOINT_BIAS_EXPONENT = 0.05


def simplify_traces(pings: DataFrame, tolerance_km: float = 0.05) -> DataFrame:
    """Simplify each route's daily trace, keeping all dropped points within ``tolerance_km`` of the resulting line.

    Each task simplifies whole batches of traces at once. Traces too large for one task are first split in
    Spark using the same rule, so the result does not depend on the skew threshold.
    """
    geolocated_pings = filter_geolocated_pings(pings).select(*_POINT_COLUMNS)
    spans = geolocated_pings.withColumns(
        {"span": F.to_date("ts").cast("timestamp_ntz"), "is_shared_end": F.lit(False)}
    )
    if skewed_groups := SkewedGroups.find(spans, _SPAN_KEYS):
        split_spans = _split_oversized_spans(
            spans.where(skewed_groups.contain_row()), tolerance_km
        )
        spans = reduce(
            DataFrame.unionByName,
            split_spans,
            spans.where(~skewed_groups.contain_row()),
        )
    prev_ts = F.lag("ts").over(Window.partitionBy(*_SPAN_KEYS).orderBy("ts", "seq"))
    points = (
        spans.withColumn("previous", prev_ts)
        .where(~F.col("ts").eqNullSafe(F.col("previous")))
        .sortWithinPartitions(*_SPAN_KEYS, "ts", "seq")
        .select(
            *_POINT_COLUMNS,
            "is_shared_end",
            F.col("previous").isNull().alias("opens_span"),
        )
    )
    return points.mapInArrow(
        partial(_simplify_batches, tolerance_km), geolocated_pings.schema
    )


def _split_oversized_spans(
    traces: DataFrame, tolerance_km: float
) -> Iterator[DataFrame]:
    """Split traces iteratively, with one aggregation per pass.

    Yields each span, including both endpoints, once it is within tolerance or small enough for one task.
    """

    @F.arrow_udf("km double, badness double")
    def chord_distance_udf(point: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
        vectors, times = zip(
            *(
                _extract_vectors_and_times(pa.Table.from_struct_array(gps_fix))
                for gps_fix in (point, start, end)
            )
        )
        return pa.StructArray.from_arrays(
            _compute_chord_distances(vectors, times), ["km", "badness"]
        )

    points = traces.groupBy(*_SPAN_KEYS, "ts").agg(
        F.min_by(F.struct(*_FIX_COLUMNS), "seq").alias("point")
    )
    points = checkpoint(points)
    endpoints = points.groupBy(*_SPAN_KEYS).agg(
        F.min_by("point", "ts").alias("start"), F.max_by("point", "ts").alias("end")
    )
    endpoints = checkpoint(endpoints)
    # Spans are half-open, [start, end), so the last point of a trace is emitted as its own span.
    yield endpoints.select(
        "route_id",
        "end.*",
        F.col("end.ts").alias("span"),
        F.lit(False).alias("is_shared_end"),
    )
    points = lookup_join(points, endpoints, _SPAN_KEYS).where(
        F.col("ts") < F.col("end.ts")
    )
    while True:
        points = points.select(
            "route_id", F.col("start.ts").alias("span"), "ts", "point", "start", "end"
        )
        points = staged(points, "spans")
        span_stats = points.withColumn(
            "offset", chord_distance_udf("point", "start", "end")
        ).groupBy(*_SPAN_KEYS)
        span_stats = span_stats.agg(
            (F.max("offset.km") > tolerance_km).alias("is_loose"),
            (F.count("*") <= get_max_group_rows(traces.sparkSession)).alias("fits"),
            F.min_by("point", F.struct(-F.col("offset.badness"), "ts")).alias("worst"),
        )
        span_stats = staged(span_stats, "spans")
        points = lookup_join(points, span_stats, _SPAN_KEYS)

        needs_split = F.col("is_loose") & ~F.col("fits")
        is_start = F.col("ts") == F.col("span")
        exploded_points = F.posexplode(
            F.array_compact(F.array("point", F.when(is_start, F.col("end"))))
        )
        finished_spans = points.where(
            ~needs_split & (F.col("is_loose") | is_start)
        ).select(*_SPAN_KEYS, exploded_points)
        yield finished_spans.select(
            *_SPAN_KEYS, "col.*", (F.col("pos") == 1).alias("is_shared_end")
        )
        if span_stats.where(needs_split).isEmpty():
            return
        is_before_split = F.col("ts") < F.col("worst.ts")
        start = F.when(is_before_split, F.col("start")).otherwise(F.col("worst"))
        end = F.when(is_before_split, F.col("worst")).otherwise(F.col("end"))
        points = points.where(needs_split).withColumns({"start": start, "end": end})


def _simplify_batches(
    tolerance_km: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for spans in _rebatch_by_span(batches):
        keep_mask = _douglas_peucker(
            *_extract_vectors_and_times(spans),
            spans["opens_span"].to_numpy(),
            tolerance_km,
        )
        yield from spans.select(_POINT_COLUMNS).filter(
            keep_mask & ~spans["is_shared_end"].to_numpy()
        ).to_batches()


def _rebatch_by_span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup record batches into tables that contain only complete spans."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        span_starts = np.flatnonzero(batch["opens_span"].to_numpy(zero_copy_only=False))
        if span_starts.size and span_starts[-1] > 0:
            yield pa.Table.from_batches([*buffer, batch[: span_starts[-1]]])
            buffer = [batch[span_starts[-1] :]]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _extract_vectors_and_times(points: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        unit_vectors(points["lat"].to_numpy(), points["lon"].to_numpy()),
        points["ts"].cast(pa.int64()).to_numpy(),
    )


def _compute_chord_distances(
    vectors: tuple[np.ndarray, ...], times: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's raw and midpoint-weighted distance from its span's chord.

    Both arguments are ``(point, span start, span end)`` tuples of arrays.
    """
    distance_km, (point_ts, start_ts, end_ts) = distance_to_arc_km(*vectors), times
    return (
        distance_km,
        distance_km
        * (np.minimum(point_ts - start_ts, end_ts - point_ts) / (end_ts - start_ts))
        ** _MIDPOINT_BIAS_EXPONENT,
    )


def _douglas_peucker(
    vectors: np.ndarray,
    times: np.ndarray,
    is_span_start: np.ndarray,
    tolerance_km: float,
) -> np.ndarray:
    """Return a boolean mask of the points to keep.

    Each pass splits every span that exceeds the tolerance at its highest-scoring point, taking the earliest on ties.
    """
    keep_mask = is_span_start | np.roll(is_span_start, -1)
    pending = np.flatnonzero(~keep_mask)
    while pending.size:
        anchors = np.flatnonzero(keep_mask)
        next_anchor = np.searchsorted(anchors, pending)
        indices = (pending, anchors[next_anchor - 1], anchors[next_anchor])
        distance_km, scores = _compute_chord_distances(
            tuple(vectors[idx] for idx in indices), tuple(times[idx] for idx in indices)
        )

        is_first = np.diff(next_anchor, prepend=-1) > 0
        span_ids = np.cumsum(is_first) - 1
        span_offsets = np.flatnonzero(is_first)
        exceeds_tolerance = (
            np.maximum.reduceat(distance_km, span_offsets)[span_ids] > tolerance_km
        )
        split_candidates = np.flatnonzero(
            exceeds_tolerance
            & (scores == np.maximum.reduceat(scores, span_offsets)[span_ids])
        )
        keep_mask[
            pending[
                split_candidates[np.diff(span_ids[split_candidates], prepend=-1) > 0]
            ]
        ] = True
        pending = pending[exceeds_tolerance & ~keep_mask[pending]]
    return keep_mask
