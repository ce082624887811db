"""Match GPS pings to deliveries and station geofences."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    is_valid_position,
    unit_vector,
)
from kerbside.functions.numbers import is_finite
from kerbside.functions.times import seconds_between
from kerbside.operators.joins import lookup_join
from kerbside.operators.nearest import join_nearest_in_time
from kerbside.tracks.pings import (
    filter_geolocated_pings,
    sessionize_by_state,
    build_time_ordering,
)

# Grid cells range from 2^0 km to 2^14 km wide; the largest exceeds the Earth's diameter.
_GRID_LEVEL_RANGE = (0, 14)


def match_delivery_positions(
    orders: DataFrame, pings: DataFrame, max_seconds: float = 10 * 60
) -> DataFrame:
    """Left-join each delivered order to its route's nearest ping in time, within ``max_seconds``."""
    delivered_orders = orders.where(F.col("delivered_at").isNotNull()).select(
        "order_id", "route_id", "station_id", "delivered_at"
    )
    geolocated_pings = filter_geolocated_pings(pings).select(
        "route_id", "seq", "ts", "lat", "lon"
    )
    return join_nearest_in_time(
        delivered_orders,
        geolocated_pings,
        ["route_id"],
        "delivered_at",
        "ts",
        "seq",
        max_seconds,
    ).select(
        *delivered_orders.columns,
        F.col("nearest.seq").alias("ping_seq"),
        F.col("nearest.ts").alias("ping_ts"),
        "nearest.lat",
        "nearest.lon",
        seconds_between("delivered_at", "nearest.ts").alias("offset_seconds"),
    )


def find_geofence_visits(pings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per run of a route's consecutive pings inside the same station's geofence."""
    geolocated_pings = filter_geolocated_pings(pings).select(
        "route_id", "seq", "ts", "lat", "lon"
    )
    return sessionize_by_state(
        with_enclosing_station(geolocated_pings, stations),
        build_time_ordering(geolocated_pings),
        "station_id",
    ).select(
        "first_seq",
        "route_id",
        "station_id",
        F.col("first_ts").alias("entered_at"),
        F.col("last_ts").alias("left_at"),
        "pings",
    )


def with_enclosing_station(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the ``station_id`` of the nearest station whose geofence contains each valid position.

    Geofences are bucketed into levels by rounding their radius up to a power of two. Each level has a 3D grid
    with cells of that width, and a station is indexed under its own cell and the adjacent ones. A position
    is compared only with the stations indexed under its cell at each level, so a large geofence does not
    slow down lookups for the others. The date line and the poles need no special handling.
    """
    level = F.least(
        F.greatest(F.ceil(F.log2("fence_km")), F.lit(_GRID_LEVEL_RANGE[0])),
        F.lit(_GRID_LEVEL_RANGE[1]),
    ).cast("int")
    geofences = stations.where(is_valid_position() & is_finite("fence_km")).withColumn(
        "level", level
    )
    neighbour_offsets = F.lit(
        [list(offset) for offset in product((-1, 0, 1), repeat=3)]
    )

    def match_geofence(geofence: Column) -> Column:
        distance_km = great_circle_km("lat", "lon", geofence["lat"], geofence["lon"])
        return F.when(
            distance_km <= geofence["fence_km"],
            F.struct(
                distance_km.alias("km"), geofence["station_id"].alias("station_id")
            ),
        )

    matched = positions.withColumn(
        "nearest", F.lit(None).cast("struct<km: double, station_id: string>")
    )
    for (level,) in geofences.select("level").distinct().collect():
        cell_coords = [
            F.floor(axis * (EARTH_RADIUS_KM / 2**level)) for axis in unit_vector()
        ]
        spatial_index = (
            geofences.where(F.col("level") == level)
            .withColumn("step", F.explode(neighbour_offsets))
            .groupBy(
                F.xxhash64(
                    *(axis + F.col("step")[i] for i, axis in enumerate(cell_coords))
                ).alias("cube")
            )
            .agg(
                F.collect_list(F.struct("station_id", "lat", "lon", "fence_km")).alias(
                    "fences"
                )
            )
        )
        matched = lookup_join(
            matched.withColumn("cube", F.xxhash64(*cell_coords)),
            spatial_index,
            ["cube"],
            "left",
        )
        nearest = F.least("nearest", F.array_min(F.transform("fences", match_geofence)))
        matched = matched.select(*positions.columns, nearest.alias("nearest"))
    return matched.select(*positions.columns, "nearest.station_id")
