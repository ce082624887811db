"""Queries that compute the scoreboard and its intermediate datasets from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.config import DEFAULT_CONFIG, FIVE_MINUTE_FLEET_CONFIG, Config
from kerbside.kpis import actuals, scoreboard
from kerbside.kpis.orders import FLAG_COUNTS, with_order_flags
from kerbside.sources.tables import Deliveries, read_table


def route_actuals(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return each route's actual start, end, idle time, engine-on time and path length."""
    return actuals.route_actuals(read_table(spark, tables_dir, "gps_logs"), config.kpis)


def gps_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the legs between consecutive positions of each route, with their distances."""
    return actuals.gps_legs(read_table(spark, tables_dir, "gps_logs"))


def order_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the delivered, on-time, first-attempt and defect flags for each order row."""
    inputs = Deliveries.read(spark, tables_dir)
    return with_order_flags(inputs.orders, inputs.defects).select(
        "order_id", "route_id", *FLAG_COUNTS.values()
    )


def order_route_metrics(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return each order with its route plan and the route's variance from the SLA and planned distance."""
    inputs = Deliveries.read(spark, tables_dir)
    return scoreboard.order_route_metrics(
        inputs.orders, inputs.routes, inputs.pings, config.kpis
    )


def daily_kpis(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """The route-day scoreboard."""
    return scoreboard.build_scoreboard(Deliveries.read(spark, tables_dir), config.kpis)


def refresh_custom_settings(
    spark: SparkSession, tables_dir: str, config: Config = FIVE_MINUTE_FLEET_CONFIG
) -> DataFrame:
    """Build the scoreboard with fleet-specific SLA hours and ping interval."""
    return daily_kpis(spark, tables_dir, config)


def deduplicated_scoreboard(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Build the scoreboard from deduplicated orders, plans and pings to avoid double counting."""
    return scoreboard.deduplicated_scoreboard(
        Deliveries.read(spark, tables_dir), config.kpis
    )
