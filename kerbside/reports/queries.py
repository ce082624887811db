"""Entry points that compute the dashboard tables from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.reports import (
    defects,
    drivers,
    lateness,
    segments,
    stations,
    suppliers,
    undelivered,
)
from kerbside.sources.tables import Deliveries, read_table


def station_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return daily KPIs for each station."""
    inputs = Deliveries.read(spark, tables_dir)
    return stations.compute_station_daily_kpis(
        inputs.orders, inputs.routes, inputs.defects
    )


def network_kpi_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return KPIs by region, carrier and route type, including all subtotals."""
    inputs = Deliveries.read(spark, tables_dir)
    return stations.build_network_kpi_cube(inputs.orders, inputs.routes, inputs.defects)


def station_rolling_otd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each station's rolling seven-day on-time rate and its week-over-week trend."""
    inputs = Deliveries.read(spark, tables_dir)
    return stations.compute_station_rolling_otd(inputs.orders, inputs.routes)


def worst_routes_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the three routes with the lowest on-time rate per station and week."""
    inputs = Deliveries.read(spark, tables_dir)
    return stations.find_worst_routes(inputs.orders, inputs.routes)


def driver_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each driver's workload, service rates, idle ratio and on-time rank."""
    return drivers.build_driver_scorecard(Deliveries.read(spark, tables_dir))


def schedule_adherence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each route's planned start and end with the actual times from GPS."""
    inputs = Deliveries.read(spark, tables_dir)
    return drivers.compute_schedule_adherence(inputs.routes, inputs.pings)


def driver_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return pairs of overlapping routes assigned to the same driver."""
    return drivers.find_double_bookings(read_table(spark, tables_dir, "routes"))


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distribution of delivery lateness by region and promised hour of day."""
    return lateness.lateness_profile(read_table(spark, tables_dir, "delivery_orders"))


def lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 lateness per carrier and week."""
    return lateness.compute_lateness_quantiles(
        read_table(spark, tables_dir, "delivery_orders")
    )


def defect_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each carrier's defect rate by defect type."""
    inputs = Deliveries.read(spark, tables_dir)
    return defects.defect_mix(inputs.orders, inputs.defects)


def defect_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return daily counts of opened, resolved and still-open defects by type."""
    return defects.defect_backlog(read_table(spark, tables_dir, "defects"))


def defect_resolution_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the time-to-resolution curve for each defect type, treating unresolved defects as censored."""
    return defects.compute_resolution_curve(read_table(spark, tables_dir, "defects"))


def order_audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a deterministic sample of orders stratified by station and defect flag, with sampling weights."""
    inputs = Deliveries.read(spark, tables_dir)
    return defects.draw_audit_sample(inputs.orders, inputs.defects)


def supplier_kpi_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each supplier's monthly KPIs with prior-month and prior-year values and peer rank."""
    return suppliers.compute_kpi_trends(read_table(spark, tables_dir, "supplier_kpis"))


def late_delivery_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the broadest station, carrier, route type, driver and date segments with at least twice the overall miss rate."""
    inputs = Deliveries.read(spark, tables_dir)
    return segments.find_late_segments(inputs.orders, inputs.routes)


def undelivered_order_followup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the current outcome of every order that was ever reported undelivered."""
    inputs = Deliveries.read(spark, tables_dir)
    return undelivered.build_undelivered_followup(inputs.orders, inputs.defects)
