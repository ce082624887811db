"""Cluster each station's delivery points into zones for route planning."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.geo import (
    EARTH_RADIUS_KM,
    great_circle_km,
    is_valid_position,
    unit_vector,
)
from kerbside.functions.vectors import arc_km, unit_vectors
from kerbside.operators.joins import lookup_join
from kerbside.sources.storage import checkpoint

_CELLS_PER_RADIUS = 400
_CONVERGENCE_TOLERANCE_KM = 0.1
_MAX_SEED_ITERATIONS = 100


def delivery_zones(
    positions: DataFrame,
    stations: DataFrame,
    num_zones: int = 5,
    radius_km: float = 50.0,
) -> DataFrame:
    """Run spherical k-means on the delivery positions within ``radius_km`` of their station.

    Each station's centroids are initialised from a grid aggregate whose size depends on the radius, not on
    the number of deliveries. Spark then runs Lloyd iterations over all points of the unconverged stations
    until every centroid is at the mean of its assigned points. This typically takes few iterations.
    """
    points = checkpoint(_get_points_near_station(positions, stations, radius_km))
    centroids = _init_centroids(points, num_zones, radius_km / _CELLS_PER_RADIUS)
    converged_dfs = []
    while True:
        clusters = checkpoint(_lloyd_step(points, checkpoint(centroids), num_zones))
        converged_dfs.append(clusters.where("is_settled"))
        unconverged = clusters.where(~F.col("is_settled"))
        if unconverged.isEmpty():
            result = reduce(DataFrame.union, converged_dfs)
            return result.select(
                "station_id",
                "zone",
                "centre.lat",
                "centre.lon",
                "deliveries",
                "station_deliveries",
            )
        centroids = _update_centroids(unconverged, num_zones)


def _get_points_near_station(
    positions: DataFrame, stations: DataFrame, radius_km: float
) -> DataFrame:
    """Return the distinct positions within ``radius_km`` of each station, with their ``deliveries`` count."""
    station_locations = stations.where(is_valid_position()).select(
        "station_id", F.struct("lat", "lon").alias("yard")
    )
    points = positions.groupBy("station_id", "lat", "lon").agg(
        F.count("*").alias("deliveries")
    )
    is_within_radius = (
        great_circle_km("lat", "lon", "yard.lat", "yard.lon") <= radius_km
    )
    return (
        lookup_join(points, station_locations, ["station_id"])
        .where(is_within_radius)
        .drop("yard")
    )


def _mean_position() -> Column:
    """Return the delivery-weighted spherical mean. Integer sums make the result independent of row order."""
    weight = F.col("deliveries").cast("decimal(13)")
    x, y, z = (
        F.sum(F.rint(axis * 1e12).cast("long") * weight).cast("double")
        for axis in unit_vector()
    )
    return F.struct(
        F.degrees(F.atan2(z, F.hypot(x, y))).alias("lat"),
        F.degrees(F.atan2(y, x)).alias("lon"),
    )


def _init_centroids(points: DataFrame, num_zones: int, cell_km: float) -> DataFrame:
    cell_id = F.xxhash64(
        *(F.floor(axis * (EARTH_RADIUS_KM / cell_km)) for axis in unit_vector())
    )
    cells = points.groupBy("station_id", cell_id).agg(
        _mean_position().alias("mean"), F.sum("deliveries").alias("weight")
    )
    return (
        cells.select("station_id", "mean.*", "weight", F.lit(num_zones).alias("zones"))
        .groupBy("station_id")
        .applyInPandas(
            _fit_k_means,
            "station_id string, centres array<struct<lat double, lon double>>",
        )
    )


def _fit_k_means(cells: pd.DataFrame) -> pd.DataFrame:
    """Fit weighted k-means on one station's grid cells, using k-means++ initialisation with a fixed seed."""
    cells = cells.sort_values(["lat", "lon"])
    vectors = unit_vectors(cells["lat"].to_numpy(), cells["lon"].to_numpy())
    weights = cells["weight"].to_numpy()
    rng = np.random.default_rng(0)
    centroids = vectors[[weights.argmax()]]
    while len(centroids) < cells["zones"].iloc[0]:
        cost = weights * arc_km(vectors[:, None], centroids).min(axis=1) ** 2
        if not cost.any():
            break
        centroids = np.vstack(
            [centroids, vectors[rng.choice(len(vectors), p=cost / cost.sum())]]
        )
    labels = None
    for _ in range(_MAX_SEED_ITERATIONS):
        previous_labels, labels = labels, (vectors @ centroids.T).argmax(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        weighted_sums = np.array(
            [
                weights[labels == zone] @ vectors[labels == zone]
                for zone in np.unique(labels)
            ]
        )
        centroids = weighted_sums / np.linalg.norm(weighted_sums, axis=1, keepdims=True)
    x, y, z = centroids.T
    coordinates = pd.DataFrame(
        {
            "lat": np.degrees(np.arctan2(z, np.hypot(x, y))),
            "lon": np.degrees(np.arctan2(y, x)),
        }
    )
    return pd.DataFrame(
        {
            "station_id": [cells["station_id"].iloc[0]],
            "centres": [coordinates.to_dict("records")],
        }
    )


def _lloyd_step(points: DataFrame, centroids: DataFrame, num_zones: int) -> DataFrame:
    """Assign each point to its nearest centroid and return statistics for each non-empty cluster."""

    def distance_to(centroid: Column, index: Column) -> Column:
        return F.struct(
            great_circle_km("lat", "lon", centroid["lat"], centroid["lon"]).alias("km"),
            index.alias("index"),
        )

    clusters = (
        lookup_join(points, centroids, ["station_id"])
        .select(
            "*", F.inline(F.array(F.array_min(F.transform("centres", distance_to))))
        )
        .groupBy(
            "station_id", "index", F.col("centres")[F.col("index")].alias("centre")
        )
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("positions"),
            _mean_position().alias("mean"),
            F.max(F.struct("km", "lat", "lon")).alias("farthest"),
        )
    )
    station_window = Window.partitionBy("station_id")
    centroid_shift_km = great_circle_km(
        "centre.lat", "centre.lon", "mean.lat", "mean.lon"
    )
    is_converged = centroid_shift_km <= F.least(
        F.lit(_CONVERGENCE_TOLERANCE_KM), F.col("farthest.km") / 20 + 1e-6
    )
    has_all_zones = F.count("*").over(station_window) == F.least(
        F.sum("positions").over(station_window), F.lit(num_zones)
    )
    can_split = F.bool_or(_is_splittable()).over(station_window)
    return clusters.withColumns(
        {
            "zone": F.row_number().over(station_window.orderBy("index")),
            "station_deliveries": F.sum("deliveries").over(station_window),
            "is_settled": F.bool_and(is_converged).over(station_window)
            & (has_all_zones | ~can_split),
        }
    )


def _is_splittable() -> Column:
    return (F.col("positions") > 1) & (F.col("farthest.km") > 1e-6)


def _update_centroids(clusters: DataFrame, num_zones: int) -> DataFrame:
    """Move centroids to their cluster means. If a station has too few, add one at the point farthest from its centroid."""
    farthest_point = F.max(F.when(_is_splittable(), F.col("farthest"))).dropFields("km")
    means = F.sort_array(F.collect_list("mean"))
    centroids = F.slice(
        F.array_compact(F.array_append(means, farthest_point)), 1, num_zones
    )
    return clusters.groupBy("station_id").agg(centroids.alias("centres"))
