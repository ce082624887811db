"""Split pings that many vans logged under one route id into per-van trips.

Each ping is linked to the nearest later ping, in time and space, that its van could have reached. This is
ambiguous where vans share a road, so the tracker's ping interval (``beat``) breaks the tie: a run of evenly
spaced pings too long to occur by chance belongs to one van. Intervals are inferred from the data, never assumed.

Time and space are partitioned into fixed-size blocks, regardless of input size. Each block overlaps its
neighbours by a margin, and a cross-block link is kept only if both blocks produce it. Legs too long for
that margin are linked in a second pass, from trip ends to trip starts, by the same rules: within the
speed limit, a gap may last up to 20 minutes, or up to 2 hours if it matches the ping interval.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    is_valid_position,
    unit_vector,
)
from kerbside.functions.numbers import total
from kerbside.functions.times import epoch_seconds, hours_between
from kerbside.functions.vectors import (
    arc_km,
    is_worth_a_grid,
    find_neighbor_candidates,
    unit_vectors,
)
from kerbside.operators.joins import salted_join
from kerbside.operators.skew import estimate_partitions
from kerbside.sources.schemas import PLACEHOLDER_ROUTE
from kerbside.sources.storage import staged
from kerbside.tracks.movement import MAX_SPEED_KMH

_FIX_COLUMNS = ["ts", "lat", "lon"]
_LINKED_FIXES_SCHEMA = (
    "fix long, ts timestamp_ntz, lat double, lon double, pings long, piece long, previous long, next long, km double,"
    " seconds double, beat double, beats_seen double"
)

_MAX_SPEED_KM_PER_SECOND = MAX_SPEED_KMH / 3600
_NOISE_KM = 0.2
_JITTER_SECONDS = 3
_MAX_INTERVAL_SECONDS = 20 * 60
_MAX_GAP_SECONDS = 2 * 3600
# Legs up to this length fit well within the block margin and are linked per block. Longer ones are linked across blocks.
_SHORT_LEG_KM = 40
# Block dimensions as (size, overlap margin).
_BLOCK_SECONDS = (12 * 3600, 2.5 * 3600)
_BLOCK_KM = (300, 50)
# Expanding search windows for the next fix, in seconds of time gap plus driving time.
_SEARCH_WINDOWS_SECONDS = (25, 100, 400, 1600, math.inf)

_MIN_TRACK_POINTS = 6
_FALSE_TRACK_PROBABILITY = 1e-9
_MIN_TRIP_POINTS = 3


class TripSplitResult(NamedTuple):
    """``summary`` has one row per trip; ``pings`` maps each ping's ``seq`` to its ``trip_id``."""

    summary: DataFrame
    pings: DataFrame


def split_into_trips(
    pings: DataFrame, route_id: str = PLACEHOLDER_ROUTE
) -> TripSplitResult:
    """Assign every ping of a shared route id to a trip.

    A trip's id is the ``seq`` of its first ping. Pings that match no track, such as GPS spikes, are kept as short
    trips flagged ``is_stray``. Pings without a timestamp or a valid position share one such row with a null id.
    """
    route_pings = pings.where(F.col("route_id") == route_id).select(
        "seq", *_FIX_COLUMNS
    )
    is_valid = F.coalesce(F.col("ts").isNotNull() & is_valid_position(), F.lit(False))
    fixes = (
        route_pings.where(is_valid)
        .groupBy(*_FIX_COLUMNS)
        .agg(F.min("seq").alias("fix"), F.count("*").alias("pings"))
    )
    blocks = (
        _assign_blocks(fixes)
        .repartition(estimate_partitions(pings), "block")
        .groupBy("block")
    )
    fixes = _with_trip_ids(
        staged(
            blocks.applyInArrow(_link_fixes_in_block, _LINKED_FIXES_SCHEMA),
            "trip-links",
        )
    )
    fixes = _merge_trips_across_long_legs(fixes)
    invalid_pings = route_pings.where(~is_valid).select(
        F.lit(1).cast("long").alias("pings")
    )
    summary = _summarize_trips(
        fixes.unionByName(invalid_pings, allowMissingColumns=True)
    )
    return TripSplitResult(
        summary,
        salted_join(
            route_pings, fixes.select(*_FIX_COLUMNS, "trip_id"), _FIX_COLUMNS, "left"
        ).select("seq", "trip_id"),
    )


def _assign_blocks(fixes: DataFrame) -> DataFrame:
    """Replicate each fix to its own ``block``, flagged ``is_home``, and to every block whose margin contains it."""
    axes = [
        (F.col("seconds"), *_BLOCK_SECONDS),
        *((axis * EARTH_RADIUS_KM, *_BLOCK_KM) for axis in unit_vector()),
    ]
    fixes = fixes.withColumns(
        {"seconds": epoch_seconds("ts"), "block": F.lit(0), "is_home": F.lit(True)}
    )
    for value, size, margin in axes:
        cells = F.sequence(
            F.floor((value - margin) / size), F.floor((value + margin) / size)
        )
        is_home = F.col("is_home") & (F.col("cell") == F.floor(value / size))
        fixes = fixes.withColumn("cell", F.explode(cells))
        fixes = fixes.withColumns(
            {"block": F.xxhash64("block", "cell"), "is_home": is_home}
        )
    return fixes


def _with_trip_ids(linked_fixes: DataFrame) -> DataFrame:
    """Add ``trip_id`` by following the cross-block links between trip segments (``piece``)."""
    incoming = (
        linked_fixes.where(F.col("fix") == F.col("piece"))
        .select("previous", "piece")
        .dropna()
    )
    outgoing = linked_fixes.select(
        F.col("fix").alias("previous"),
        F.col("piece").alias("trip_id"),
        F.col("next").alias("piece"),
    )
    roots = _resolve_root_segments(incoming.join(outgoing, ["previous", "piece"]))
    return linked_fixes.join(roots, "piece", "left").withColumn(
        "trip_id", F.coalesce("trip_id", "piece")
    )


def _resolve_root_segments(links: DataFrame) -> DataFrame:
    """Resolve each segment's ``trip_id`` from its predecessor to its root segment by pointer jumping."""
    ancestors = staged(links.select("piece", "trip_id"), "trip-pieces")
    while True:
        joined = ancestors.join(ancestors.toDF("trip_id", "further"), "trip_id", "left")
        if joined.where(F.col("further").isNotNull()).isEmpty():
            return ancestors
        ancestors = staged(
            joined.select("piece", F.coalesce("further", "trip_id").alias("trip_id")),
            "trip-pieces",
        )


def _merge_trips_across_long_legs(fixes: DataFrame) -> DataFrame:
    """Merge trips connected by a long leg, lowest cost first, and set ``km`` on the fix that ends each leg."""
    candidates, legs = staged(_find_long_leg_candidates(fixes), "trip-offers"), []
    while not candidates.isEmpty():
        best = F.min_by(
            F.struct(*candidates.columns), F.struct("cost", "trip_id", "piece")
        ).alias("leg")
        best_per_end, best_per_start = (
            candidates.groupBy(key).agg(best).select("leg.*")
            for key in ("trip_id", "piece")
        )
        legs.append(
            matched := staged(best_per_end.intersect(best_per_start), "trip-legs")
        )
        remaining = candidates.join(matched.select("trip_id"), "trip_id", "anti").join(
            matched.select("piece"), "piece", "anti"
        )
        candidates = staged(remaining, "trip-offers")
    if not legs:
        return fixes
    links = reduce(DataFrame.unionByName, legs)
    trip_mapping = (
        _resolve_root_segments(links)
        .join(links.select("piece", "km"), "piece")
        .toDF("trip_id", "first_trip", "leg_km")
    )
    km = F.coalesce(F.when(F.col("fix") == F.col("trip_id"), F.col("leg_km")), "km")
    return fixes.join(trip_mapping, "trip_id", "left").withColumns(
        {"km": km, "trip_id": F.coalesce("first_trip", "trip_id")}
    )


def _find_long_leg_candidates(fixes: DataFrame) -> DataFrame:
    """Return every feasible long leg from the end of one trip (``trip_id``) to the start of a later one (``piece``)."""
    fix = F.struct("seconds", "lat", "lon", "beat", "beats_seen")
    time_order = F.struct("seconds", "fix")
    trips = fixes.groupBy("trip_id").agg(
        F.min_by(fix, time_order).alias("start"), F.max_by(fix, time_order).alias("end")
    )
    max_gap = F.when(F.col("end.beat") > 0, _MAX_GAP_SECONDS).otherwise(
        _MAX_INTERVAL_SECONDS
    )
    ends = _explode_reachable_cells(trips.select("trip_id", "end"), "end", max_gap)
    starts = _explode_reachable_cells(
        trips.select(F.col("trip_id").alias("piece"), "start"), "start", F.lit(0)
    )

    end, start = F.col("end"), F.col("start")
    gap = start.seconds - end.seconds
    km = great_circle_km(end.lat, end.lon, start.lat, start.lon)
    is_valid_gap = (gap <= _MAX_INTERVAL_SECONDS) | (
        gap <= _MAX_GAP_SECONDS
    ) & _matches_ping_interval(end, start)
    is_drivable = (km > _SHORT_LEG_KM) & (
        km <= _NOISE_KM + gap * _MAX_SPEED_KM_PER_SECOND
    )
    legs = ends.join(starts, "cell").where(is_valid_gap & is_drivable)
    return legs.select(
        "trip_id",
        "piece",
        km.alias("km"),
        (gap + km / _MAX_SPEED_KM_PER_SECOND).alias("cost"),
    )


def _explode_reachable_cells(
    trips: DataFrame, fix_col: str, seconds: Column
) -> DataFrame:
    """Explode each row into every space-time grid ``cell`` reachable from ``fix_col`` within ``seconds``."""
    time = F.col(f"{fix_col}.seconds")
    radius_km = _NOISE_KM + seconds * _MAX_SPEED_KM_PER_SECOND
    coords = (
        axis * EARTH_RADIUS_KM
        for axis in unit_vector(f"{fix_col}.lat", f"{fix_col}.lon")
    )
    ranges = [
        (time, time + seconds, _MAX_INTERVAL_SECONDS),
        *((axis - radius_km, axis + radius_km, _BLOCK_KM[0]) for axis in coords),
    ]
    trips = trips.withColumn("cell", F.lit(0))
    for low, high, size in ranges:
        trips = trips.withColumn(
            "step", F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))
        )
        trips = trips.withColumn("cell", F.xxhash64("cell", "step"))
    return trips.drop("step")


def _matches_ping_interval(end: Column, start: Column) -> Column:
    """Check that two tracks have the same ping interval and that the gap between them is a multiple of it."""
    reference = F.when(end.beats_seen >= start.beats_seen, end).otherwise(start)
    gap = start.seconds - end.seconds
    n_intervals = F.rint(gap / F.greatest(reference.beat, F.lit(1)))
    is_aligned = F.abs(gap - n_intervals * reference.beat) <= _JITTER_SECONDS * (
        1 + n_intervals / F.greatest(reference.beats_seen, F.lit(1))
    )
    return (
        (end.beat > 0)
        & (start.beat > 0)
        & (F.abs(end.beat - start.beat) <= _JITTER_SECONDS)
        & is_aligned
    )


def _summarize_trips(fixes: DataFrame) -> DataFrame:
    time_order = F.struct("ts", "fix")
    return fixes.groupBy("trip_id").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        hours_between(F.min("ts"), F.max("ts")).alias("duration_hours"),
        total(F.when(F.col("fix") != F.col("trip_id"), F.col("km"))).alias(
            "distance_km"
        ),
        F.sum("pings").alias("pings"),
        *(F.min_by(axis, time_order).alias(f"start_{axis}") for axis in ("lat", "lon")),
        *(F.max_by(axis, time_order).alias(f"end_{axis}") for axis in ("lat", "lon")),
        (F.count("fix") < _MIN_TRIP_POINTS).alias("is_stray"),
    )


def _link_fixes_in_block(block: pa.Table) -> pa.Table:
    """Return the block's own fixes with their segment's first fix (``piece``), leg distance and cross-block links."""
    block = block.sort_by([("seconds", "ascending"), ("fix", "ascending")])
    ids = block["fix"].to_numpy()
    is_home = block["is_home"].to_numpy()
    linker = _FixLinker(
        block["seconds"].to_numpy(),
        unit_vectors(block["lat"].to_numpy(), block["lon"].to_numpy()),
    )
    if is_home.any():
        linker.link_all()
    indices = linker.own
    previous = linker.previous
    following = linker.following()
    columns = {
        "piece": ids[_find_chain_heads(np.where(is_home[previous], previous, indices))],
        "previous": pa.array(ids[previous], mask=is_home[previous]),
        "next": pa.array(ids[following], mask=is_home[following]),
        "km": linker.km(previous, indices),
        "seconds": block["seconds"].cast(pa.float64()),
        "beat": linker.beat,
        "beats_seen": linker.beats_seen,
    }
    return pa.table(
        {**{name: block[name] for name in ("fix", *_FIX_COLUMNS, "pings")}, **columns}
    ).filter(is_home)


def _find_chain_heads(previous: np.ndarray) -> np.ndarray:
    while not np.array_equal(previous, previous[previous]):
        previous = previous[previous]
    return previous


def _is_group_min(group: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that are the minimum of their group, comparing ``sort_keys`` lexicographically."""
    is_min = True
    group = group - group.min(initial=np.iinfo(group.dtype).max)
    for key in sort_keys:
        key = np.where(is_min, key, np.inf)
        group_min = np.full(group.max(initial=0) + 1, np.inf)
        np.minimum.at(group_min, group, key)
        is_min = key == group_min[group]
    return is_min


class _FixLinker:
    """Link a block's fixes, which must be sorted by time. A fix with no predecessor is its own ``previous``."""

    def __init__(self, seconds: np.ndarray, places: np.ndarray):
        self._seconds, self._places = seconds, places
        self.own = np.arange(len(seconds))
        self.previous = self.own.copy()
        self.beat = np.zeros(len(seconds))
        self.beats_seen = np.zeros(len(seconds))
        self._seeks_beat = np.ones(len(seconds), bool)

    def km(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the distance in km between each pair of fixes."""
        return arc_km(self._at(first), self._at(second))

    def following(self) -> np.ndarray:
        """Return the index of each fix's successor, or its own index if it has none."""
        following = self.own.copy()
        has_previous = self.previous != self.own
        following[self.previous[has_previous]] = self.own[has_previous]
        return following

    def link_all(self) -> None:
        """Detect tracks, shortest interval first; extend them across missing pings; then link the rest by proximity."""
        gap, extended_interval = _JITTER_SECONDS, 0.0
        while (
            gap <= _MAX_INTERVAL_SECONDS and self._seeks_beat.sum() >= _MIN_TRACK_POINTS
        ):
            # Extend existing tracks first so that their leftover pings are not mistaken for a longer interval.
            if extended_interval < self.beat.max() < gap - 3 * _JITTER_SECONDS:
                extended_interval = self.beat.max()
                self._continue_tracks()
            while self._pairs_near(gap + 1) > self._pairs_near(gap):
                gap += 1
            self._find_tracks(gap)
            unassigned_times = self._seconds[self._seeks_beat]
            next_gaps = (
                np.append(unassigned_times, np.inf)[
                    np.searchsorted(
                        unassigned_times, unassigned_times + gap, side="right"
                    )
                ]
                - unassigned_times
            )
            gap = max(gap + _JITTER_SECONDS, next_gaps.min(initial=np.inf))
        self._continue_tracks()
        self._link(*self._loose_ends_and_starts(self.own), (0, _MAX_INTERVAL_SECONDS))

    def _at(self, indices: np.ndarray) -> np.ndarray:
        return self._places.take(indices, axis=0)

    def _loose_ends_and_starts(
        self, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            indices[self.following()[indices] == indices],
            indices[self.previous[indices] == indices],
        )

    def _pairs_near(self, gap: float) -> int:
        """Count pairs of unassigned fixes about ``gap`` seconds apart. The count peaks at a ping interval."""
        unassigned_times = self._seconds[self._seeks_beat]
        stops = np.searchsorted(
            unassigned_times, unassigned_times + gap + _JITTER_SECONDS, side="right"
        )
        return (
            stops
            - np.searchsorted(
                unassigned_times, unassigned_times + gap - _JITTER_SECONDS
            )
        ).sum()

    def _continue_tracks(self) -> None:
        for indices in (np.flatnonzero(self.beat), self.own):
            self._link(
                *self._loose_ends_and_starts(indices),
                (0, _MAX_GAP_SECONDS),
                on_beat=True,
            )
            self._take_in_extra_pings()
        self._seeks_beat &= (self.previous == self.own) & (self.following() == self.own)

    def _find_tracks(self, gap: float) -> None:
        """Link fixes ``gap`` seconds apart and keep the chains too long to be chance, given how many pings they skip."""
        unassigned = np.flatnonzero(self._seeks_beat)
        self._link(
            unassigned, unassigned, (gap - _JITTER_SECONDS, gap + _JITTER_SECONDS)
        )
        head = _find_chain_heads(unassigned.searchsorted(self.previous[unassigned]))
        n_links = np.bincount(head)[head] - 1
        is_track = n_links + 1 >= _MIN_TRACK_POINTS
        if is_track.any():
            n_skipped = np.zeros(len(self.own), int)
            for ends, _ in self._passed_on_the_way(unassigned[is_track], self.own):
                np.add.at(n_skipped, ends, 1)
            skipped_per_link = np.bincount(head, n_skipped[unassigned])[
                head
            ] / np.maximum(n_links, 1)
            false_link_prob = np.minimum(
                (skipped_per_link + 1) * (2 * _JITTER_SECONDS + 1) / gap, 1
            )
            is_track &= n_links * np.log(false_link_prob) <= math.log(
                _FALSE_TRACK_PROBABILITY
            )
            duration = np.bincount(
                head,
                self._seconds[unassigned] - self._seconds[self.previous[unassigned]],
            )[head]
            self.beat[unassigned], self.beats_seen[unassigned] = (
                is_track * duration / np.maximum(n_links, 1),
                is_track * n_links,
            )
            # A spurious chain that skips several pings per link indicates a tracker with no fixed interval.
            self._seeks_beat[unassigned] = ~is_track & (skipped_per_link < 2)
        self.previous[unassigned[~is_track]] = unassigned[~is_track]

    def _keeps_the_beat(self, end: np.ndarray, start: np.ndarray) -> np.ndarray:
        reference = np.where(self.beats_seen[end] >= self.beats_seen[start], end, start)
        gap = self._seconds[start] - self._seconds[end]
        interval = self.beat[reference]
        n_intervals = np.rint(gap / np.maximum(interval, 1))
        is_aligned = np.abs(gap - n_intervals * interval) <= _JITTER_SECONDS * (
            1 + n_intervals / np.maximum(self.beats_seen[reference], 1)
        )
        intervals_match = np.abs(self.beat[end] - self.beat[start]) <= _JITTER_SECONDS
        is_isolated_ping = (self.beat[end] * self.beat[start] == 0) & (
            gap <= _MAX_INTERVAL_SECONDS
        )
        return (interval > 0) & is_aligned & (intervals_match | is_isolated_ping)

    def _take_in_extra_pings(self) -> None:
        """Insert unlinked fixes that lie along an existing link, such as pings sent outside the regular interval."""
        ends = self.own
        unlinked = np.flatnonzero(
            (self.previous == self.own) & (self.following() == self.own)
        )
        while batches := list(self._passed_on_the_way(ends, unlinked)):
            ends, extra = map(np.concatenate, zip(*batches))
            is_latest_link = _is_group_min(extra, -self.previous[ends])
            end = ends[is_latest_link]
            extra = extra[is_latest_link]
            is_first = _is_group_min(end, extra)
            end, extra = end[is_first], extra[is_first]
            self.previous[extra], self.previous[end] = self.previous[end], extra
            # A link with no unlinked fix along it cannot gain one later, so it is not checked again.
            ends = np.union1d(ends, extra)
            unlinked = unlinked[self.previous[unlinked] == unlinked]

    def _passed_on_the_way(
        self, ends: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (link end, candidate) where the candidate lies between the link's endpoints in time and space."""
        ends = ends[self.previous[ends] + 1 < ends]
        starts = self.previous[ends]
        max_path_km = 1.5 * self.km(starts, ends)
        midpoints = (self._at(starts) + self._at(ends)) / 2
        index_bounds = candidates.searchsorted(
            starts, side="right"
        ), candidates.searchsorted(ends)
        for link_idx, candidate_idx in find_neighbor_candidates(
            self._at(candidates),
            midpoints,
            (max_path_km + _NOISE_KM) / 2,
            *index_bounds,
        ):
            end = ends[link_idx]
            candidate = candidates[candidate_idx]
            is_on_path = (
                self.km(starts[link_idx], candidate)
                + self.km(candidate, end)
                - max_path_km[link_idx]
                <= _NOISE_KM
            )
            yield end[is_on_path], candidate[is_on_path]

    def _link(
        self,
        ends: np.ndarray,
        starts: np.ndarray,
        gap_range: tuple[float, float],
        on_beat: bool = False,
    ) -> None:
        """Greedily match chain ends to the chain starts reachable within ``gap_range`` seconds, nearest first."""
        while ends.size:
            searches = [(ends, starts)]
            if on_beat:
                has_interval = self.beat[ends] > 0
                searches = [
                    (ends[has_interval], starts),
                    (ends[~has_interval], starts[self.beat[starts] > 0]),
                ]
            if not (
                candidates := [
                    batch
                    for search in searches
                    for batch in self._bids(*search, gap_range, on_beat)
                ]
            ):
                return
            end, start, cost = map(np.concatenate, zip(*candidates))
            is_matched = _is_group_min(start, cost, end)
            self.previous[start[is_matched]] = end[is_matched]
            ends = np.sort(end[~is_matched])
            starts = starts[self.previous[starts] == starts]

    def _bids(
        self,
        ends: np.ndarray,
        starts: np.ndarray,
        gap_range: tuple[float, float],
        on_beat: bool,
    ) -> Iterator[tuple]:
        """Yield batches of (end, nearest start, cost). For dense data, the search window expands incrementally."""
        (min_gap, max_gap), start_times, end_times = (
            gap_range,
            self._seconds[starts],
            self._seconds[ends],
        )
        first = (
            start_times.searchsorted(end_times + min_gap)
            if min_gap > 0
            else starts.searchsorted(ends, side="right")
        )
        stop = start_times.searchsorted(end_times + (max_gap + 1))
        # Candidates within the jitter of one interval are ranked by distance only.
        base_cost = max_gap if min_gap > 0 else 0
        max_km = min(_NOISE_KM + max_gap * _MAX_SPEED_KM_PER_SECOND, _SHORT_LEG_KM)
        for window in (
            _SEARCH_WINDOWS_SECONDS
            if is_worth_a_grid(stop - first, len(starts))
            else _SEARCH_WINDOWS_SECONDS[-1:]
        ):
            window_stop = (
                stop
                if base_cost + window >= max_gap
                else np.minimum(
                    stop, start_times.searchsorted(end_times + (window + 1))
                )
            )
            radius = min(window * _MAX_SPEED_KM_PER_SECOND, max_km)
            for end_idx, start_idx in find_neighbor_candidates(
                self._at(starts), self._at(ends), radius, first, window_stop
            ):
                end, start = ends[end_idx], starts[start_idx]
                gap = start_times[start_idx] - end_times[end_idx]
                km = self.km(end, start)
                cost = (base_cost or gap) + km / _MAX_SPEED_KM_PER_SECOND
                is_drivable = km <= np.minimum(
                    _NOISE_KM + gap * _MAX_SPEED_KM_PER_SECOND, _SHORT_LEG_KM
                )
                feasible = np.flatnonzero(
                    is_drivable & (gap <= max_gap) & (cost <= base_cost + window)
                )
                if on_beat:
                    feasible = feasible[
                        self._keeps_the_beat(end[feasible], start[feasible])
                    ]
                if feasible.size:
                    best = feasible[
                        _is_group_min(
                            end_idx[feasible], cost[feasible], start[feasible]
                        )
                    ]
                    stop[end_idx[best]] = 0
                    yield end[best], start[best], cost[best]
