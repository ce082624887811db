"""Outcomes of orders that were ever reported undelivered. The on-time rate ignores undelivered orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.times import hours_between
from kerbside.reports.defects import defect_type
from kerbside.sources.schemas import ORDERS


def build_undelivered_followup(orders: DataFrame, defects: DataFrame) -> DataFrame:
    """Return the first failure time and current outcome of each order that has a record with no delivery time.

    ``outcome`` is ``delivered`` if the latest record has a delivery time, otherwise ``lost`` or ``reported``
    based on the order's defects, or ``unaccounted`` if it has none. ``overdue_hours`` is measured from the
    promised time to the delivery time, falling back to the latest ``received_at`` across all orders.
    """
    record = F.struct(
        "received_at", *(name for name in ORDERS.columns if name != "order_id")
    )
    failed_at = F.min(
        F.when(F.col("delivered_at").isNull(), F.col("received_at"))
    ).alias("failed_at")
    failed_orders = (
        orders.groupBy("order_id")
        .agg(failed_at, F.max(record).alias("latest"))
        .dropna()
    )
    defect_flags = defects.groupBy("order_id").agg(
        F.max(defect_type() == "lost").alias("is_lost")
    )
    outcome = (
        F.when(F.col("latest.delivered_at").isNotNull(), "delivered")
        .when(F.col("is_lost"), "lost")
        .when(~F.col("is_lost"), "reported")
        .otherwise("unaccounted")
    )
    end_time = F.coalesce(
        "latest.delivered_at", orders.agg(F.max("received_at")).scalar()
    )
    joined = failed_orders.join(defect_flags, "order_id", "left").withColumn(
        "hours", hours_between("latest.promised_at", end_time)
    )
    return joined.select(
        "order_id",
        "latest.station_id",
        "latest.carrier_id",
        "failed_at",
        "latest.delivered_at",
        outcome.alias("outcome"),
        F.when(F.col("hours") < 0, 0.0)
        .otherwise(F.col("hours"))
        .alias("overdue_hours"),
    )
