"""Predict each order's risk of late delivery and of a defect report from its route plan.

Both models train on orders promised before a cutoff date and score orders promised on or after it.
To avoid target leakage, no feature depends on the outcome of a scored order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.text import normalize_text
from kerbside.functions.times import hours_between, timestamp_ntz_literal
from kerbside.kpis.orders import is_on_time, with_defect_flag
from kerbside.models.features import (
    PLAN_CATEGORICAL_COLUMNS,
    build_plan_features,
    compute_route_loads,
)
from kerbside.models.linear import LinearModel, clip
from kerbside.operators.joins import salted_join
from kerbside.sources.storage import checkpoint

RISK_MODEL = LinearModel(
    categories=(*PLAN_CATEGORICAL_COLUMNS, "stage"),
    numbers=("load", "depth"),
    is_binary=True,
    penalty=20,
)

_PRE_DELIVERY_COLUMNS = (
    "order_id",
    "route_id",
    "station_id",
    "carrier_id",
    "promised_at",
)


def predict_late_delivery_risk(
    orders: DataFrame, routes: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Predict the probability of late delivery for each order promised on or after ``cutoff``."""
    history = _filter_promised_before(orders, cutoff).where(
        F.col("delivered_at").isNotNull()
    )
    return _train_and_score(
        history.withColumn("label", ~is_on_time()), orders, routes, cutoff, model_path
    )


def predict_defect_risk(
    orders: DataFrame,
    routes: DataFrame,
    defects: DataFrame,
    cutoff: date,
    model_path: str,
) -> DataFrame:
    """Predict the probability of a defect report for each order promised on or after ``cutoff``."""
    history = with_defect_flag(
        _filter_promised_before(orders, cutoff).select(*_PRE_DELIVERY_COLUMNS), defects
    )
    return _train_and_score(
        history.withColumnRenamed("defect_flag", "label"),
        orders,
        routes,
        cutoff,
        model_path,
    )


def _filter_promised_before(orders: DataFrame, cutoff: date) -> DataFrame:
    return orders.where(F.col("promised_at") < timestamp_ntz_literal(cutoff))


def _train_and_score(
    history: DataFrame,
    orders: DataFrame,
    routes: DataFrame,
    cutoff: date,
    model_path: str,
) -> DataFrame:
    plans = build_plan_features(routes).select(
        "route_id",
        "route_type",
        "driver_id",
        "planned_start",
        "planned_hours",
        F.struct("station_id", "carrier_id").alias("plan"),
    )
    route_features = checkpoint(
        compute_route_loads(orders).join(plans, "route_id", "left")
    )
    RISK_MODEL.train(
        _with_features(history.select(*_PRE_DELIVERY_COLUMNS, "label"), route_features),
        model_path,
    )
    upcoming = orders.where(
        F.col("promised_at") >= timestamp_ntz_literal(cutoff)
    ).select(*_PRE_DELIVERY_COLUMNS)
    scored = RISK_MODEL.predict(_with_features(upcoming, route_features), model_path)
    return scored.select(
        "order_id", "route_id", "promised_at", F.col("prediction").alias("risk")
    )


def _with_features(orders: DataFrame, route_features: DataFrame) -> DataFrame:
    """Add model features. Delays accumulate along a route, so promised times are bucketed by fifths of the planned duration."""
    progress_bucket = F.floor(
        clip(
            hours_between("planned_start", "promised_at") / F.col("planned_hours"),
            0,
            1.5,
        )
        * 5
    )
    return salted_join(orders, route_features, ["route_id"], "left").withColumns(
        {
            **{
                name: F.coalesce(f"plan.{name}", normalize_text(name))
                for name in ("station_id", "carrier_id")
            },
            "stage": F.concat_ws("/", "route_type", progress_bucket),
            "depth": (progress_bucket - 2) / 5,
        }
    )
