"""Map layers: idle heatmaps, idle hotspots and area coverage per carrier."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.geo import cell_id, grid_cell, is_valid_position
from kerbside.functions.numbers import is_finite, percent
from kerbside.kpis.current import get_latest_plans
from kerbside.operators.grid_components import label_components
from kerbside.operators.joins import salted_join
from kerbside.sources.storage import checkpoint, get_overwrite_writer
from kerbside.tracks.pings import is_engine_on, is_idling, filter_geolocated_pings

# Cells per degree: a coarse cell is about 1 km across, a fine one about 100 m.
COARSE_GRID = 100
FINE_GRID = 1000

_CELL_KEYS = ["cell_y", "cell_x"]
# 2^14 registers give a standard error below 1%.
_SKETCH_BITS = 14
_SUMMARY_SCHEMA = "carrier_id string, day date, pings bigint, cells binary"


def build_idle_heatmap(
    pings: DataFrame, cells_per_degree: int = COARSE_GRID
) -> DataFrame:
    """Aggregate engine-on pings per grid cell: ping counts, idle ratio, distinct routes and average moving speed."""
    speed = F.col("speed_kmh")
    return (
        pings.where(is_engine_on() & is_valid_position())
        .withColumns(grid_cell(cells_per_degree))
        .groupBy(*_CELL_KEYS)
        .agg(
            F.count("*").alias("engine_pings"),
            F.count_if(is_idling()).alias("idle_pings"),
            percent(F.count_if(is_idling()), F.count("*")).alias("idle_ratio_pct"),
            F.count_distinct("route_id").alias("routes"),
            F.avg(F.when(is_finite(speed) & (speed > 0), speed)).alias(
                "moving_speed_kmh"
            ),
        )
    )


def find_idle_hotspots(
    pings: DataFrame, cells_per_degree: int = FINE_GRID, min_routes: int = 2
) -> DataFrame:
    """Find connected components of cells where at least ``min_routes`` routes idled, keyed by their lowest-ID cell."""
    idle_pings = pings.where(
        F.col("route_id").isNotNull() & is_idling() & is_valid_position()
    )
    idle_counts = checkpoint(
        idle_pings.withColumns(grid_cell(cells_per_degree))
        .groupBy(*_CELL_KEYS, "route_id")
        .count()
    )
    hot_cells = checkpoint(
        idle_counts.groupBy(*_CELL_KEYS)
        .count()
        .where(F.col("count") >= min_routes)
        .select(*_CELL_KEYS)
    )
    # Each cell contributes one row with a null route_id, for the cell count, plus one row per route that idled in it.
    components = label_components(hot_cells)
    component_rows = salted_join(idle_counts, components, _CELL_KEYS).unionByName(
        components, allowMissingColumns=True
    )
    return (
        component_rows.groupBy("component")
        .agg(
            *(F.min_by(axis, cell_id()).alias(axis) for axis in _CELL_KEYS),
            F.count_if(F.col("route_id").isNull()).alias("cells"),
            F.sum("count").alias("idle_pings"),
            F.count_distinct("route_id").alias("routes"),
        )
        .drop("component")
    )


class AreaCoverage:
    """Persisted daily HyperLogLog sketches of the grid cells visited by each carrier's vans.

    Sketches are mergeable, so any date range can be queried without rescanning the pings.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def summarise(self, pings: DataFrame, routes: DataFrame) -> None:
        """Overwrite the daily summaries, attributing each ping to the carrier in its route's latest plan."""
        visits = filter_geolocated_pings(pings).select(
            "route_id",
            F.to_date("ts").alias("day"),
            cell_id(*grid_cell(FINE_GRID).values()).alias("cell"),
        )
        carrier_visits = salted_join(
            visits,
            get_latest_plans(routes).select("route_id", "carrier_id"),
            ["route_id"],
        )
        summaries = carrier_visits.groupBy("carrier_id", "day").agg(
            F.count("*").alias("pings"),
            F.hll_sketch_agg("cell", _SKETCH_BITS).alias("cells"),
        )
        get_overwrite_writer(summaries, self._path).parquet(self._path)

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Return each carrier's ping count and approximate distinct cell count over an inclusive date range."""
        return (
            self._summaries()
            .where(F.col("day").between(start_date, end_date))
            .groupBy("carrier_id")
            .agg(
                F.sum("pings").alias("pings"),
                F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("cells"),
            )
        )

    def daily_and_weekly(self) -> DataFrame:
        """Return daily and trailing 7-day approximate distinct cell counts for each carrier and day with pings."""
        exploded = self._summaries().withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        is_same_day = F.col("age") == 0
        rolling_coverage = exploded.groupBy(
            "carrier_id", F.date_add("day", "age").alias("day")
        ).agg(
            F.max(F.when(is_same_day, F.col("pings"))).alias("pings"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("cells"))).alias(
                "cells_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("cells_7d"),
        )
        return rolling_coverage.where(F.col("pings").isNotNull())

    def _summaries(self) -> DataFrame:
        return self._spark.read.schema(_SUMMARY_SCHEMA).parquet(self._path)
