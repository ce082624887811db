"""Replay historical Parquet tables through a streaming job and return its stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.streaming.departures import MissedDepartures
from kerbside.streaming.inbox import InboxLoader
from kerbside.streaming.orders import DefectsWithOrders, HourlyOtd
from kerbside.streaming.pings import (
    IdleAlerts,
    LastPositions,
    LiveRouteActuals,
    PingDedup,
    TrackingSessions,
)
from kerbside.streaming.suppliers import LiveSupplierAlerts


def stream_route_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each route's actual times, idle time and distance, including late and out-of-order pings."""
    return LiveRouteActuals.replay(spark, tables_dir)


def stream_ping_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the deduplicated GPS pings."""
    return PingDedup.replay(spark, tables_dir)


def stream_idle_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the sliding one-hour windows in which a route's idle ratio exceeded 25%."""
    return IdleAlerts.replay(spark, tables_dir)


def stream_tracking_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each route's sessions of continuous tracking."""
    return TrackingSessions.replay(spark, tables_dir)


def stream_last_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each route's last known position."""
    return LastPositions.replay(spark, tables_dir)


def stream_hourly_otd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the on-time delivery rate per station and delivery hour, flagged when below target."""
    return HourlyOtd.replay(spark, tables_dir)


def stream_order_defect_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each defect report enriched with its order's route, station and carrier."""
    return DefectsWithOrders.replay(spark, tables_dir)


def stream_supplier_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return supplier alerts, updated as monthly KPI records and their restatements arrive."""
    return LiveSupplierAlerts.replay(spark, tables_dir)


def stream_inbox_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load raw files, skipping duplicates, and return file and line counts per feed."""
    return InboxLoader.replay(spark, tables_dir)


def stream_missed_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return planned routes with no ping received by 30 minutes after their planned start."""
    return MissedDepartures.replay(spark, tables_dir)
