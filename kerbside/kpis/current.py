"""Deduplication and versioning for feeds that contain duplicate and corrected records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import to_flag, nan_to_null
from kerbside.functions.times import month_start
from kerbside.operators.latest import get_max_row_per_key, get_latest_per_key
from kerbside.operators.ordering import SkewAwareWindow
from kerbside.sources.schemas import GPS, ORDERS, ROUTES, SUPPLIER_RATES, TIMESTAMP_TYPE

_PLAN_FIELDS = {
    name: data_type for name, data_type in ROUTES.columns.items() if name != "route_id"
}
PLAN_VERSION_COLUMNS = {
    "route_id": "string",
    "version": "int",
    **_PLAN_FIELDS,
    "valid_from": TIMESTAMP_TYPE,
    "valid_to": TIMESTAMP_TYPE,
}


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return the latest record for each non-null order id."""
    valid_orders = orders.where(F.col("order_id").isNotNull()).select(
        *ORDERS.columns, "received_at"
    )
    return get_latest_per_key(valid_orders, ["order_id"])


def get_latest_plans(routes: DataFrame) -> DataFrame:
    """Return the latest plan for each non-null route id."""
    return get_latest_per_key(_clean_plans(routes), ["route_id"]).drop("received_at")


def get_latest_supplier_months(supplier_kpis: DataFrame) -> DataFrame:
    """Return the latest reported rates for each supplier and calendar month."""
    monthly_rates = supplier_kpis.dropna(subset=["supplier", "month"]).select(
        "supplier",
        month_start("month").alias("month"),
        *(nan_to_null(rate).alias(rate) for rate in SUPPLIER_RATES),
        "received_at",
    )
    return get_latest_per_key(monthly_rates, ["supplier", "month"]).drop("received_at")


def deduplicate_pings(pings: DataFrame) -> DataFrame:
    """Remove duplicate pings, keeping the lowest ``seq`` of each."""
    return pings.groupBy(*GPS.columns).agg(F.min("seq").alias("seq"))


def plan_versions(routes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each route's plan, with a validity period per version.

    Resending an unchanged plan does not create a version. The current version has a null ``valid_to``.
    """
    plans = _clean_plans(routes)
    ordering = SkewAwareWindow.fit(plans, ["route_id"], ["received_at"])
    tracked_fields = F.struct(*_PLAN_FIELDS)
    submissions = get_max_row_per_key(plans, ["route_id", "received_at"])
    with_previous = ordering.neighbours(submissions, tracked_fields, before="replaced")
    has_changed = ~tracked_fields.eqNullSafe(F.col("replaced"))
    with_version = ordering.running_sum(with_previous, to_flag(has_changed), "version")
    with_valid_to = ordering.neighbours(
        with_version, F.when(has_changed, F.col("received_at")), after="valid_to"
    )
    return (
        with_valid_to.where(has_changed)
        .withColumns(
            {
                "version": F.col("version").cast("int"),
                "valid_from": F.col("received_at"),
            }
        )
        .select(*PLAN_VERSION_COLUMNS)
    )


def _clean_plans(routes: DataFrame) -> DataFrame:
    valid_plans = routes.where(F.col("route_id").isNotNull()).select(
        *ROUTES.columns, "received_at"
    )
    return valid_plans.withColumn("planned_km", nan_to_null("planned_km"))
