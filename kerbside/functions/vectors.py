"""Geometry on NumPy arrays of unit vectors, for the steps that run inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from kerbside.functions.geo import EARTH_RADIUS_KM

_PAIRS_PER_BATCH = 2**15
# Looking a centre up in a grid, and filing a place in it, cost about as much as comparing this many pairs.
_PAIRS_PER_LOOKUP, _PAIRS_PER_FILING = 24, 2
_MIN_CELL_KM = 0.25
_CELLS_PER_ROW = 2**16


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Positions in degrees as rows of x, y, z."""
    north, east = np.radians(lat), np.radians(lon)
    return np.column_stack(
        [np.cos(north) * np.cos(east), np.cos(north) * np.sin(east), np.sin(north)]
    )


def dot(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dot products along the last axis."""
    return np.einsum("...i,...i->...", first, second)


def arc_km(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Great-circle distances between unit vectors; the two arrays broadcast."""
    chord = first - second
    return (
        2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(np.sqrt(dot(chord, chord)) / 2, 1.0))
    )


def pairwise_km(places: np.ndarray) -> np.ndarray:
    """The distance matrix of a few unit vectors, by one matrix product of their offsets from the first."""
    offsets = places - places[0]
    products = offsets @ offsets.T
    squared_chords = products.diagonal()[:, None] + products.diagonal() - 2 * products
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(squared_chords.clip(0, 4)) / 2)


def distance_to_arc_km(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """The distance of each point from the shortest arc between its start and its end."""
    normal = np.cross(starts, ends - starts)
    length = np.sqrt(dot(normal, normal))
    is_abreast = (
        (length > 1e-12)
        & (dot(np.cross(normal, starts), points - starts) >= 0)
        & (dot(np.cross(ends, normal), points - ends) >= 0)
    )
    sine = np.abs(dot(normal, points - starts)) / np.where(is_abreast, length, 1.0)
    sideways = EARTH_RADIUS_KM * np.arcsin(np.minimum(sine, 1.0))
    return np.where(
        is_abreast, sideways, np.minimum(arc_km(points, starts), arc_km(points, ends))
    )


def is_worth_a_grid(counts: np.ndarray, places: int) -> bool:
    """Whether a grid of the places is cheaper than comparing each centre with its count of them."""
    return (
        counts.sum()
        > _PAIRS_PER_BATCH
        + _PAIRS_PER_LOOKUP * np.count_nonzero(counts)
        + _PAIRS_PER_FILING * places
    )


def find_neighbor_candidates(
    places: np.ndarray,
    centres: np.ndarray,
    km: np.ndarray | float,
    first: np.ndarray,
    stop: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each centre with all of its ``places[first:stop]`` that lie within ``km``, and with some further ones.

    Yields the numbers of centres and of places in batches. A centre's pairs are all in one batch.
    """
    counts = np.maximum(stop - first, 0)
    if is_worth_a_grid(counts, len(places)):
        # In a flat view no distance grows, so a circle lies in four cells that are wider than it.
        axes = np.argsort(np.abs(places[0]))[:2]
        steps = np.array([_CELLS_PER_ROW, 1]) * len(places)
        widths = (counts > _PAIRS_PER_LOOKUP) * 2 ** np.ceil(
            np.log2(np.maximum(2.01 * km, _MIN_CELL_KM))
        )
        for width in np.unique(widths[widths > 0]):
            asking, scale = np.flatnonzero(widths == width), EARTH_RADIUS_KM / width
            if is_worth_a_grid(counts[asking], len(places)):
                filed = np.sort(
                    np.floor(places[:, axes] * scale).astype(int) @ steps
                    + np.arange(len(places))
                )
                corner = (
                    np.floor(centres[asking][:, axes] * scale - 0.5).astype(int) @ steps
                )
                cells = corner[:, None] + [0, *steps, steps.sum()]
                low, high = (
                    filed.searchsorted(cells + bound[asking, None])
                    for bound in (first, stop)
                )
                for centre, found in _expand_ranges(low, high - low):
                    yield asking[centre], filed[found] % len(places)
                counts[asking] = 0
    if counts.any():
        yield from _expand_ranges(first[:, None], counts[:, None])


def _expand_ranges(
    first: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For rows of ranges, each row's number beside every number in its ranges, in batches of whole rows."""
    totals = counts.sum(axis=1)
    cuts = totals.cumsum().searchsorted(
        np.arange(0, totals.sum(), _PAIRS_PER_BATCH), side="right"
    )
    for low, high in pairwise([*cuts, len(totals)]):
        rows = np.arange(low, high).repeat(totals[low:high])
        sizes = counts[low:high].ravel()
        yield rows, np.arange(len(rows)) + (
            first[low:high].ravel() + sizes - sizes.cumsum()
        ).repeat(sizes)
