"""Geospatial expressions for coordinates, distances and grid cells, using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions import ColumnOrName, as_column
from kerbside.functions.numbers import is_finite

EARTH_RADIUS_KM = 6371.0


def has_coordinates(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that both coordinates are finite, without validating their range."""
    return is_finite(lat) & is_finite(lon)


def is_valid_position(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that the coordinates are in range and not (0, 0), which trackers send when they have no GPS fix."""
    lat, lon = as_column(lat), as_column(lon)
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def great_circle_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the haversine distance in km between two positions in degrees, or null if any coordinate is null.

    Near antipodes, and for out-of-range latitudes, rounding error can push the haversine just outside
    [0, 1]. ``abs`` keeps the square roots from returning NaN and, unlike ``least``, propagates nulls.
    """
    haversine = _haversine(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * _haversine(lon1, lon2)
    return F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine))) * (
        2 * EARTH_RADIUS_KM
    )


def unit_vector(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> tuple[Column, Column, Column]:
    """Convert a position to (x, y, z) on the unit sphere, avoiding edge cases at the antimeridian and poles."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the ``cell_y`` and ``cell_x`` indices of a valid position on a regular latitude/longitude grid."""
    return {
        "cell_y": F.floor(F.col("lat") * cells_per_degree).cast("int"),
        "cell_x": F.floor(F.col("lon") * cells_per_degree).cast("int"),
    }


def cell_id(cell_y: ColumnOrName = "cell_y", cell_x: ColumnOrName = "cell_x") -> Column:
    """Encode a grid cell as a unique long that sorts by ``cell_y``, then ``cell_x``."""
    return as_column(cell_y).cast("long") * 2**32 + as_column(cell_x)


def _haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the haversine of ``end - start`` in degrees. Halving first prevents overflow on extreme values."""
    return F.pow(F.sin(F.radians(as_column(end) / 2 - as_column(start) / 2)), 2)
