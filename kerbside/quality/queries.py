"""Data quality reports, computed from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.quality import cadence, keys, reconciliation, values
from kerbside.sources.storage import new_workspace_path
from kerbside.sources.tables import Deliveries, read_table


def unmatched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify why orders fail to join to a route plan and end up in undated scoreboard rows."""
    inputs = Deliveries.read(spark, tables_dir)
    return reconciliation.classify_unmatched_orders(inputs.orders, inputs.routes)


def order_link_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest join key corrections that would link unmatched orders to their intended plans."""
    inputs = Deliveries.read(spark, tables_dir)
    return reconciliation.suggest_link_repairs(inputs.orders, inputs.routes)


def route_feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report plan, order and ping coverage per route, to find routes that are missing from a feed."""
    inputs = Deliveries.read(spark, tables_dir)
    return reconciliation.compute_route_feed_coverage(
        inputs.orders, inputs.routes, inputs.pings
    )


def late_defect_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find orders whose delivery times disagree with the defect log, and defects that reference unknown orders."""
    inputs = Deliveries.read(spark, tables_dir)
    return reconciliation.reconcile_late_defects(inputs.orders, inputs.defects)


def morning_report_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much late-arriving rows changed each station's metrics after the next morning's report."""
    inputs = Deliveries.read(spark, tables_dir)
    return reconciliation.compute_morning_restatements(inputs.orders, inputs.defects)


def repeated_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count duplicate and conflicting business keys in each of the five feeds."""
    return keys.audit_keys(
        {name: read_table(spark, tables_dir, name) for name in keys.BUSINESS_KEYS}
    )


def input_value_checks(
    spark: SparkSession, tables_dir: str, failures_dir: str | None = None
) -> DataFrame:
    """Count input values that would distort the KPIs and write the failing rows to ``failures_dir``."""
    checks = values.build_standard_checks()
    tables = {name: read_table(spark, tables_dir, name) for name in checks}
    return values.run_checks(
        tables, checks, failures_dir or new_workspace_path(spark, "failed-checks")
    )


def gps_cadence_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether each route's tracker pings once a minute."""
    return cadence.audit_cadence(read_table(spark, tables_dir, "gps_logs"))


def ping_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find route ids that account for a disproportionate share of a day's GPS pings."""
    return cadence.find_heavy_hitter_routes(read_table(spark, tables_dir, "gps_logs"))
