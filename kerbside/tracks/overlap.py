"""Detect routes with overlapping coverage that are candidates for merging."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import cell_id, grid_cell
from kerbside.operators.similar_sets import find_similar_pairs
from kerbside.tracks.maps import COARSE_GRID
from kerbside.tracks.pings import filter_geolocated_pings

MIN_OVERLAP = Fraction(2, 5)


def find_overlapping_routes(
    pings: DataFrame, min_overlap: Fraction = MIN_OVERLAP, min_cells: int = 10
) -> DataFrame:
    """Return route pairs whose grid cells on the same day have a Jaccard similarity of at least ``min_overlap``."""
    route_cells = filter_geolocated_pings(pings).select(
        F.to_date("ts").alias("day"),
        F.col("route_id").alias("set_id"),
        cell_id(*grid_cell(COARSE_GRID).values()).alias("element"),
    )
    pairs = find_similar_pairs(route_cells, ["day"], min_overlap, min_cells)
    return pairs.withColumnsRenamed(
        {"set_a": "route_a", "set_b": "route_b", "shared": "shared_cells"}
    )
