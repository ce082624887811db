"""GPS analytics queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.storage import new_workspace_path
from kerbside.sources.tables import Deliveries, read_table
from kerbside.tracks import maps, movement, overlap, places
from kerbside.tracks.resequencing import resequence_stops
from kerbside.tracks.simplification import simplify_traces
from kerbside.tracks.trips import split_into_trips


def idle_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the start, end and duration of each idling episode."""
    return movement.idle_episodes(read_table(spark, tables_dir, "gps_logs"))


def time_weighted_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute engine-on time, idle time and mean speed, weighted by the elapsed time between pings."""
    return movement.compute_time_weighted_actuals(
        read_table(spark, tables_dir, "gps_logs")
    )


def despiked_route_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute route distance, excluding invalid positions and GPS spikes."""
    return movement.compute_despiked_distance(read_table(spark, tables_dir, "gps_logs"))


def delivery_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geolocate each delivery using its route's nearest ping in time."""
    inputs = Deliveries.read(spark, tables_dir)
    return places.match_delivery_positions(inputs.orders, inputs.pings).drop("ping_ts")


def station_fence_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the entry and exit times of each visit to a station geofence."""
    return places.find_geofence_visits(
        read_table(spark, tables_dir, "gps_logs"),
        read_table(spark, tables_dir, "stations"),
    )


def idle_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate idling and driving speed into grid cells about one kilometre wide."""
    return maps.build_idle_heatmap(read_table(spark, tables_dir, "gps_logs"))


def idle_hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster adjacent grid cells where multiple routes idle into hotspots."""
    return maps.find_idle_hotspots(read_table(spark, tables_dir, "gps_logs"))


def area_coverage_estimates(
    spark: SparkSession, tables_dir: str, summaries_path: str | None = None
) -> DataFrame:
    """Estimate each carrier's area coverage per day and trailing week from stored daily summaries."""
    inputs = Deliveries.read(spark, tables_dir)
    coverage = maps.AreaCoverage(
        spark, summaries_path or new_workspace_path(spark, "area-coverage")
    )
    coverage.summarise(inputs.pings, inputs.routes)
    return coverage.daily_and_weekly()


def trace_simplification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simplify GPS traces with a tolerance of 50 metres."""
    return simplify_traces(read_table(spark, tables_dir, "gps_logs"))


def overlapping_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return pairs of routes whose coverage overlaps substantially on the same day."""
    return overlap.find_overlapping_routes(read_table(spark, tables_dir, "gps_logs"))


def stop_resequencing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each route's stop-to-stop distance in the driven order and in an optimized order."""
    inputs = Deliveries.read(spark, tables_dir)
    return resequence_stops(
        places.match_delivery_positions(inputs.orders, inputs.pings)
    )


def unassigned_track_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the placeholder route's pings into single-van trips and return their duration and distance."""
    return split_into_trips(read_table(spark, tables_dir, "gps_logs")).summary
