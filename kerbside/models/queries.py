"""Train and apply the models on a directory of Parquet tables.

If ``store`` is given, a query loads the model from that path, training and saving one first if none exists.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbside.config import DEFAULT_CONFIG, Config
from kerbside.kpis.actuals import actuals_from_segments
from kerbside.kpis.orders import with_order_flags
from kerbside.kpis.scoreboard import route_counts, score_routes
from kerbside.models import order_risk, route_duration, zones
from kerbside.models.anomalies import rank_anomalies
from kerbside.models.driver_effects import compute_adjusted_otd
from kerbside.models.volume import forecast_volumes
from kerbside.sources.storage import checkpoint, new_workspace_path
from kerbside.sources.tables import Deliveries, read_table
from kerbside.tracks.movement import route_movement
from kerbside.tracks.places import match_delivery_positions

DEFAULT_CUTOFF = date(2025, 4, 1)
DEFAULT_FORECAST_START = date(2025, 4, 7)


def late_delivery_risk(
    spark: SparkSession,
    tables_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    store: str | None = None,
) -> DataFrame:
    """Predict the probability of late delivery for each order promised on or after ``cutoff``."""
    inputs = Deliveries.read(spark, tables_dir)
    model_path = store or new_workspace_path(spark, "late-model")
    return order_risk.predict_late_delivery_risk(
        inputs.orders, inputs.routes, cutoff, model_path
    )


def defect_risk(
    spark: SparkSession,
    tables_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    store: str | None = None,
) -> DataFrame:
    """Predict the probability of a defect report for each order promised on or after ``cutoff``."""
    inputs = Deliveries.read(spark, tables_dir)
    model_path = store or new_workspace_path(spark, "defect-model")
    return order_risk.predict_defect_risk(
        inputs.orders, inputs.routes, inputs.defects, cutoff, model_path
    )


def route_duration_model(
    spark: SparkSession,
    tables_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    store: str | None = None,
) -> DataFrame:
    """Predict the actual duration of each route dated on or after ``cutoff``."""
    inputs = Deliveries.read(spark, tables_dir)
    model_path = store or new_workspace_path(spark, "duration-model")
    return route_duration.predict_durations(
        inputs.orders, inputs.routes, inputs.pings, cutoff, model_path
    )


def route_finish_eta(
    spark: SparkSession,
    tables_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    store: str | None = None,
) -> DataFrame:
    """Predict the end time of each route dated on or after ``cutoff``, as of four hours after its start."""
    inputs = Deliveries.read(spark, tables_dir)
    model_path = store or new_workspace_path(spark, "finish-model")
    return route_duration.predict_finish(
        inputs.orders, inputs.routes, inputs.pings, cutoff, model_path
    )


def station_volume_forecast(
    spark: SparkSession, tables_dir: str, first_day: date = DEFAULT_FORECAST_START
) -> DataFrame:
    """Forecast each station's daily order volume for the week starting on ``first_day``."""
    return forecast_volumes(read_table(spark, tables_dir, "delivery_orders"), first_day)


def driver_adjusted_otd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each driver's on-time rate, adjusted for station-day effects."""
    inputs = Deliveries.read(spark, tables_dir)
    return compute_adjusted_otd(inputs.orders, inputs.routes)


def delivery_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster each station's delivery points into five zones."""
    inputs = Deliveries.read(spark, tables_dir)
    positions = match_delivery_positions(inputs.orders, inputs.pings)
    return zones.delivery_zones(positions, read_table(spark, tables_dir, "stations"))


def route_anomaly_model(
    spark: SparkSession, tables_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Rank the routes that trigger no alert by an anomaly score over their KPIs and GPS behaviour."""
    inputs = Deliveries.read(spark, tables_dir)
    movement = checkpoint(route_movement(inputs.pings))
    counts = route_counts(
        with_order_flags(inputs.orders, inputs.defects), inputs.routes
    )
    scoreboard = score_routes(
        counts, actuals_from_segments(movement, config.kpis), config.kpis
    )
    return rank_anomalies(scoreboard, movement, config.route_rules)
