"""Estimate the distance each route could save by reordering its stops.

The search uses 2-opt, which reverses segments of the path. A reversal saves at most twice the shorter leg
it cuts, so legs that are a tiny fraction of the total are never cut, and the stops they connect are
contracted into one chain. Skewed route-days are contracted slice by slice, so the final single-task
search only considers chain endpoints.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.vectors import arc_km, pairwise_km, unit_vectors
from kerbside.operators.joins import lookup_join
from kerbside.operators.ordering import SLICE_COLUMN, SkewAwareWindow
from kerbside.operators.skew import SkewedGroups, estimate_partitions
from kerbside.sources.storage import staged

MIN_GAIN_SHARE = 0.001

_TOUR_KEYS = ["route_id", "day"]
_DRIVEN_ORDER_COLUMNS = ["ping_ts", "ping_seq"]
_RESULT_SCHEMA = "route_id string, day date, stops bigint, driven_km double, visit_order array<bigint>, proposed_km double"
_SLICE_SCHEMA = "route_id string, day date, slice bigint, ids array<bigint>, sizes array<bigint>, ends array<double>, km double"
_INITIAL_CANDIDATE_LEGS = 50
# Masks that spread 32 bits across the even bit positions of a 64-bit integer, after shifts by 16, 8, 4, 2 and 1.
_BIT_INTERLEAVE_MASKS = (
    0x0000FFFF0000FFFF,
    0x00FF00FF00FF00FF,
    0x0F0F0F0F0F0F0F0F,
    0x3333333333333333,
    0x5555555555555555,
)


def resequence_stops(positions: DataFrame, min_stops: int = 3) -> DataFrame:
    """Return the driven stop-to-stop distance and an optimized stop order for each route and day.

    ``positions`` holds delivery positions; deliveries matched to the same ping count as one stop. The first
    stop stays fixed. The search starts from the driven order or the Z-order, whichever is shorter. Regardless
    of tour size, it ends when no segment reversal saves more than ``MIN_GAIN_SHARE`` of the total distance.
    Slicing does not affect the result.
    """
    deliveries = positions.where(F.col("ping_seq").isNotNull()).withColumn(
        "day", F.to_date("delivered_at")
    )
    stops = staged(
        deliveries.select(*_TOUR_KEYS, *_DRIVEN_ORDER_COLUMNS, "lat", "lon")
        .distinct()
        .withColumn("curve", _z_order_index()),
        "stops",
    )
    skewed_groups = SkewedGroups.find(stops, _TOUR_KEYS)
    is_skewed = skewed_groups.contain_row() if skewed_groups else F.lit(False)
    tours = _collect_paths(
        stops.where(~is_skewed), _TOUR_KEYS, _DRIVEN_ORDER_COLUMNS
    ).mapInPandas(_optimize_tour_batches, _RESULT_SCHEMA)
    if skewed_groups:
        slices = _build_slice_chains(stops.where(is_skewed))
        tours = tours.union(
            slices.groupBy(*_TOUR_KEYS).applyInPandas(
                _optimize_sliced_tour, _RESULT_SCHEMA
            )
        )
    return tours.where(F.col("stops") >= min_stops)


class ChainedPath(NamedTuple):
    """A path split into chains at every leg that a reversal with sufficient gain could cut.

    Attributes:
        ids: All stop IDs in visit order.
        sizes: The number of stops in each chain.
        ends: The unit vectors of each chain's first and last stop, interleaved.
        inner_km: The total length of all legs within chains.
    """

    ids: np.ndarray
    sizes: np.ndarray
    ends: np.ndarray
    inner_km: float

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> ChainedPath:
        """Build a path by contracting legs that are too short to cut, even relative to their own combined length."""
        leg_km = arc_km(vectors[:-1], vectors[1:])
        sorted_km = np.sort(leg_km)
        is_inner = leg_km <= sorted_km[
            sorted_km <= MIN_GAIN_SHARE / 2 * sorted_km.cumsum()
        ].max(initial=0)
        bounds = np.concatenate([[0], np.flatnonzero(~is_inner) + 1, [len(ids)]])
        endpoint_indices = np.column_stack([bounds[:-1], bounds[1:] - 1]).ravel()
        return cls(
            ids, np.diff(bounds), vectors[endpoint_indices], leg_km[is_inner].sum()
        )

    @property
    def km(self) -> float:
        """The total path length in kilometres."""
        return self.inner_km + arc_km(self.ends[1:-1:2], self.ends[2::2]).sum()

    def reordered(self, order: np.ndarray) -> ChainedPath:
        """Return a new path that visits the chain endpoints in ``order``."""
        chain_indices, is_reversed = np.divmod(order[::2], 2)
        sizes = self.sizes[chain_indices]
        entry_indices = (np.cumsum(self.sizes) - self.sizes)[
            chain_indices
        ] + is_reversed * (sizes - 1)
        offsets = np.arange(len(self.ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        ids = self.ids[
            np.repeat(entry_indices, sizes)
            + np.repeat(1 - 2 * is_reversed, sizes) * offsets
        ]
        return ChainedPath(ids, sizes, self.ends[order], self.inner_km)


def _z_order_index() -> Column:
    """Return the Z-order (Morton) index of a position."""
    shift_masks = F.lit(
        [[16 >> i, mask] for i, mask in enumerate(_BIT_INTERLEAVE_MASKS)]
    )

    def spread_bits(bits: Column, shift_mask: Column) -> Column:
        return bits.bitwiseOR(
            F.call_function("shiftleft", bits, shift_mask[0].cast("int"))
        ).bitwiseAND(shift_mask[1])

    lat_bits, lon_bits = (
        F.aggregate(shift_masks, F.floor((F.col(axis) + 180) * 2**16), spread_bits)
        for axis in ("lat", "lon")
    )
    return 2 * lat_bits + lon_bits


def _collect_paths(
    stops: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Collect each group's stops into one row of arrays, sorted by ``order_by``."""
    stop = F.struct(
        F.struct(*order_by).alias("place"), "ping_seq", "lat", "lon", "curve"
    )
    groups = stops.repartition(estimate_partitions(stops), *keys).groupBy(*keys)
    paths = groups.agg(F.sort_array(F.collect_list(stop)).alias("stops"))
    return paths.select(
        *keys, "stops.ping_seq", "stops.lat", "stops.lon", "stops.curve"
    )


def _build_slice_chains(stops: DataFrame) -> DataFrame:
    """Build the chains for each slice, in both driven order (``start`` = 0) and Z-order (``start`` = 1)."""
    first_stops = stops.groupBy(*_TOUR_KEYS).agg(
        F.min(F.struct(*_DRIVEN_ORDER_COLUMNS)).alias("first")
    )
    z_index = F.when(F.struct(*_DRIVEN_ORDER_COLUMNS) == F.col("first"), -1).otherwise(
        F.col("curve")
    )
    stops = staged(
        lookup_join(stops, first_stops, _TOUR_KEYS)
        .withColumn("curve", z_index)
        .drop("first"),
        "crowded-stops",
    )

    def build_chains(order_by: Sequence[str], ordering_id: int) -> DataFrame:
        ordering = SkewAwareWindow.fit(stops, _TOUR_KEYS, order_by)
        sliced = ordering.sliced(stops).withColumn(
            "slice", F.col(SLICE_COLUMN) if ordering.crowded else F.lit(0)
        )
        chains = _collect_paths(sliced, [*_TOUR_KEYS, "slice"], order_by).mapInPandas(
            _chain_slice_batches, _SLICE_SCHEMA
        )
        return chains.withColumn("start", F.lit(ordering_id))

    return build_chains(_DRIVEN_ORDER_COLUMNS, 0).union(
        build_chains(["curve", *_DRIVEN_ORDER_COLUMNS], 1)
    )


def _chain_slice_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for slices in batches:
        for row in slices.itertuples():
            ids, sizes, endpoints, inner_km = ChainedPath.of(
                row.ping_seq, unit_vectors(row.lat, row.lon)
            )
            yield pd.DataFrame(
                [
                    (
                        row.route_id,
                        row.day,
                        row.slice,
                        ids,
                        sizes,
                        endpoints.ravel(),
                        inner_km,
                    )
                ]
            )


def _optimize_sliced_tour(tour: tuple, slices: pd.DataFrame) -> pd.DataFrame:
    initial_paths = []
    for _, group in slices.sort_values("slice").groupby("start"):
        ids, sizes, endpoints = (
            np.concatenate(group[name].tolist()) for name in ("ids", "sizes", "ends")
        )
        initial_paths.append(
            ChainedPath(ids, sizes, endpoints.reshape(-1, 3), group["km"].sum())
        )
    return pd.DataFrame([(*tour, *_optimize_stop_order(*initial_paths))])


def _optimize_tour_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for tours in batches:
        results = []
        for tour in tours.itertuples():
            ids = tour.ping_seq
            vectors = unit_vectors(tour.lat, tour.lon)
            z_order = np.append(0, 1 + np.argsort(tour.curve[1:], kind="stable"))
            result = _optimize_stop_order(
                ChainedPath.of(ids, vectors),
                ChainedPath.of(ids[z_order], vectors[z_order]),
            )
            results.append((tour.route_id, tour.day, *result))
        yield pd.DataFrame(results)


def _optimize_stop_order(
    driven_path: ChainedPath, z_order_path: ChainedPath
) -> tuple[int, float, np.ndarray, float]:
    """Return the stop count, the driven distance, the best order found and its distance."""
    # Treat floating-point differences as a tie, so the choice does not depend on summation order.
    initial_path = (
        z_order_path if z_order_path.km < driven_path.km * (1 - 1e-9) else driven_path
    )
    best_path = initial_path.reordered(_two_opt(initial_path))
    return len(driven_path.ids), driven_path.km, best_path.ids, best_path.km


def _two_opt(path: ChainedPath) -> np.ndarray:
    """Return the chain endpoint order after applying the best 2-opt reversal until none has sufficient gain.

    The longest legs are tried first. Every leg long enough to yield the minimum gain is tried before stopping.
    """
    order = np.arange(len(path.ends))
    candidate_limit = _INITIAL_CANDIDATE_LEGS
    while True:
        endpoints = path.ends[order]
        exits = endpoints[1:-1:2]
        entries = endpoints[2::2]
        leg_km = arc_km(exits, entries)
        min_gain = MIN_GAIN_SHARE * (path.inner_km + leg_km.sum())
        num_candidates = np.count_nonzero(leg_km > min_gain / 2)
        if not num_candidates:
            return order
        cuts = np.sort(
            np.argsort(-leg_km, kind="stable")[: min(candidate_limit, num_candidates)]
        )
        pair_gains = (
            leg_km[cuts, None]
            + leg_km[cuts]
            - pairwise_km(exits[cuts])
            - pairwise_km(entries[cuts])
        )
        gains = np.column_stack(
            [np.triu(pair_gains, 1), leg_km[cuts] - arc_km(exits[cuts], endpoints[-1])]
        )
        first, last = np.unravel_index(gains.argmax(), gains.shape)
        if gains[first, last] > min_gain:
            segment = slice(
                2 * cuts[first] + 2, 2 * cuts[last] + 2 if last < len(cuts) else None
            )
            order[segment], candidate_limit = (
                order[segment][::-1],
                _INITIAL_CANDIDATE_LEGS,
            )
        elif candidate_limit < num_candidates:
            candidate_limit *= 3
        else:
            return order
