"""Alerts and alert reports, computed from a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.alerts import review, routes, summaries, suppliers, tuning
from kerbside.config import DEFAULT_CONFIG, Config
from kerbside.kpis.queries import daily_kpis
from kerbside.sources.tables import Deliveries, read_table


def route_alerts(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return a human-readable alert for each breach of the five route rules."""
    return routes.format_alert_report(_build_route_alerts(spark, tables_dir, config))


def rule_table_alerts(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Return route alerts based on the manager-maintained rule table."""
    return routes.rule_table_alerts(
        daily_kpis(spark, tables_dir, config),
        read_table(spark, tables_dir, "alert_rules"),
    )


def alert_digest(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate route alerts to one row per station and day."""
    return summaries.alert_digest(_build_route_alerts(spark, tables_dir, config))


def alert_streaks(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Find alerts raised at the same station on three or more consecutive days."""
    return summaries.alert_streaks(_build_route_alerts(spark, tables_dir, config))


def threshold_sweep(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Count the alerts that each route rule would raise at each candidate threshold."""
    return tuning.threshold_sweep(daily_kpis(spark, tables_dir, config))


def route_kpi_outliers(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Find routes whose KPIs are outliers for their route type."""
    return tuning.kpi_outliers(daily_kpis(spark, tables_dir, config))


def gps_alert_review(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Classify idle and distance alerts as confirmed, false alarms or missed using cleaned GPS data."""
    inputs = Deliveries.read(spark, tables_dir)
    return review.review_gps_alerts(
        inputs.orders, inputs.routes, inputs.pings, config.route_rules
    )


def carrier_monthly_alerts(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Apply the supplier rules to carriers, using monthly rates computed from their orders."""
    inputs = Deliveries.read(spark, tables_dir)
    kpis = suppliers.carrier_monthly_kpis(inputs.orders, inputs.defects)
    return suppliers.supplier_alerts(kpis, config.supplier_rules).select(
        *suppliers.SUPPLIER_ALERT_COLUMNS
    )


def supplier_breach_streaks(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Find suppliers that breach the same rule for three or more consecutive months."""
    return suppliers.breach_streaks(
        read_table(spark, tables_dir, "supplier_kpis"), config.supplier_rules
    )


def _build_route_alerts(
    spark: SparkSession, tables_dir: str, config: Config
) -> DataFrame:
    return routes.route_alerts(
        daily_kpis(spark, tables_dir, config), config.route_rules
    )
