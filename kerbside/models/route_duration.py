"""Predict route duration before dispatch and again after the first hours en route.

Both models predict the log ratio of actual to planned hours. They train on routes dated before a cutoff
date and score routes dated on or after it.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.times import hours_between
from kerbside.models.features import (
    PLAN_CATEGORICAL_COLUMNS,
    build_plan_features,
    compute_route_loads,
)
from kerbside.models.linear import LinearModel, clip
from kerbside.operators.joins import salted_join
from kerbside.sources.storage import checkpoint
from kerbside.tracks.pings import filter_timed_pings

DISPATCH_MODEL = LinearModel(
    categories=PLAN_CATEGORICAL_COLUMNS, numbers=("load",), is_binary=False, penalty=10
)
EN_ROUTE_MODEL = replace(
    DISPATCH_MODEL, numbers=("load", "start_delay", "lateness_so_far", "pace")
)

ETA_HOURS = 4
# Durations outside this range indicate bad GPS timestamps and are excluded from training.
_DURATION_BOUNDS_HOURS = (1, 16)


def predict_durations(
    orders: DataFrame,
    routes: DataFrame,
    pings: DataFrame,
    cutoff: date,
    model_path: str,
) -> DataFrame:
    """Return planned and predicted hours per route dated on or after ``cutoff``, using only its plan and order count."""
    route_features = checkpoint(_build_route_features(orders, routes))
    _train(
        DISPATCH_MODEL,
        route_features.join(_get_actual_spans(pings), "route_id"),
        cutoff,
        model_path,
    )
    scored = _predict_hours(DISPATCH_MODEL, route_features, cutoff, model_path)
    return scored.select("route_id", "planned_hours", "predicted_hours")


def predict_finish(
    orders: DataFrame,
    routes: DataFrame,
    pings: DataFrame,
    cutoff: date,
    model_path: str,
) -> DataFrame:
    """Predict end times for routes dated on or after ``cutoff`` and still active ``ETA_HOURS`` after their first ping.

    Besides the plan, features use only the actual start and the deliveries up to that time (``as_of``).
    """
    active_routes = checkpoint(
        _build_route_features(orders, routes)
        .join(_get_actual_spans(pings), "route_id")
        .withColumn("as_of", F.col("actual_start") + F.lit(timedelta(hours=ETA_HOURS)))
        .where(F.col("actual_end") > F.col("as_of"))
    )
    completion_ratio = (F.coalesce("orders_done", F.lit(0)) + 0.5) / (
        F.col("route_orders") + 1
    )
    route_features = checkpoint(
        active_routes.join(
            _compute_route_progress(orders, active_routes), "route_id", "left"
        ).withColumns(
            {
                "start_delay": clip(
                    hours_between("planned_start", "actual_start"), -3, 3
                ),
                "pace": clip(
                    F.log2(completion_ratio * F.col("planned_hours") / ETA_HOURS), -1, 1
                ),
            }
        )
    )
    _train(EN_ROUTE_MODEL, route_features, cutoff, model_path)

    # A first ping far from the planned start indicates a clock error, so fall back to the planned start.
    is_start_plausible = F.abs(hours_between("planned_start", "actual_start")) <= 12
    start_time = F.when(is_start_plausible, F.col("actual_start")).otherwise(
        F.col("planned_start")
    )
    predicted_end = start_time + F.lit(timedelta(seconds=1)) * F.rint(
        F.col("predicted_hours") * 3600
    )
    scored = _predict_hours(
        EN_ROUTE_MODEL, route_features.drop("actual_end"), cutoff, model_path
    )
    return scored.select(
        "route_id", "as_of", F.greatest(predicted_end, "as_of").alias("predicted_end")
    )


def _build_route_features(orders: DataFrame, routes: DataFrame) -> DataFrame:
    plans = build_plan_features(routes).dropna(subset=["route_date", "planned_hours"])
    return plans.join(compute_route_loads(orders), "route_id", "left")


def _get_actual_spans(pings: DataFrame) -> DataFrame:
    pings_by_route = filter_timed_pings(pings).groupBy("route_id")
    return pings_by_route.agg(
        F.min("ts").alias("actual_start"), F.max("ts").alias("actual_end")
    )


def _compute_route_progress(orders: DataFrame, active_routes: DataFrame) -> DataFrame:
    """Compute each route's delivered order count and mean lateness in hours (shifted and clipped) up to ``as_of``."""
    deliveries = orders.select("route_id", "order_id", "promised_at", "delivered_at")
    return (
        salted_join(
            deliveries,
            active_routes.select("route_id", "actual_start", "as_of"),
            ["route_id"],
        )
        .where(F.col("delivered_at").between(F.col("actual_start"), F.col("as_of")))
        .groupBy("route_id")
        .agg(
            F.count_distinct("order_id").alias("orders_done"),
            F.avg(clip(hours_between("promised_at", "delivered_at") + 1, -3, 3)).alias(
                "lateness_so_far"
            ),
        )
    )


def _train(
    model: LinearModel, tracked_routes: DataFrame, cutoff: date, model_path: str
) -> None:
    actual_hours = hours_between("actual_start", "actual_end")
    history = tracked_routes.where(
        (F.col("route_date") < cutoff) & actual_hours.between(*_DURATION_BOUNDS_HOURS)
    )
    model.train(
        history.withColumn("label", F.log(actual_hours / F.col("planned_hours"))),
        model_path,
    )


def _predict_hours(
    model: LinearModel, route_features: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    scored = model.predict(
        route_features.where(F.col("route_date") >= cutoff), model_path
    )
    predicted_hours = F.col("planned_hours") * F.exp("prediction")
    return scored.withColumn(
        "predicted_hours", clip(predicted_hours, *_DURATION_BOUNDS_HOURS)
    )
