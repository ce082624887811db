"""Reconciliation reports across orders, plans, pings and defects, and restatements caused by late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import has_coordinates
from kerbside.functions.text import normalize_text
from kerbside.kpis.current import get_latest_plans
from kerbside.kpis.orders import is_on_time
from kerbside.kpis.scoreboard import PLAN_JOIN_KEY
from kerbside.operators.joins import join_on, salted_join
from kerbside.sources.schemas import PLACEHOLDER_ROUTE


def classify_unmatched_orders(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Count the orders that match no plan, grouped by ``PLAN_JOIN_KEY``, and classify the reason for each mismatch."""
    normalised_cols = {f"folded_{name}": normalize_text(name) for name in PLAN_JOIN_KEY}
    plan_keys = routes.select(*PLAN_JOIN_KEY).distinct()
    normalised_keys = (
        plan_keys.withColumns(normalised_cols)
        .select(*normalised_cols)
        .distinct()
        .withColumn("is_misspelt", F.lit(True))
    )
    route_ids = (
        plan_keys.select("route_id").distinct().withColumn("is_planned", F.lit(True))
    )

    unmatched = join_on(
        _count_unmatched_orders(orders, routes).withColumns(normalised_cols),
        normalised_keys,
        list(normalised_cols),
        "left",
    )
    reason = (
        F.when(F.col("route_id").isNull(), "no_route_id")
        .when(F.col("is_misspelt"), "spelling")
        .when(F.col("is_planned"), "other_keys")
        .otherwise("unknown_route")
    )
    return join_on(unmatched, route_ids, ["route_id"], "left").select(
        *PLAN_JOIN_KEY, reason.alias("reason"), "orders"
    )


def suggest_link_repairs(
    orders: DataFrame,
    routes: DataFrame,
    placeholders: Sequence[str] = (PLACEHOLDER_ROUTE,),
) -> DataFrame:
    """Suggest a ``repair`` type and a corrected join key for the orders that match no plan.

    Two types are ``repairable``: ``other_keys`` uses the latest plan with the same route id, and
    ``route_spelling`` uses the only plan whose id matches after normalisation. The rest suggest no plan:
    ``no_route_id``, ``ambiguous``, ``unknown_route`` and ``placeholder``. A placeholder id (compared after
    normalisation) is shared by the unplanned trips of all stations, so its plan cannot be used to correct an order.
    """
    plans = get_latest_plans(routes).select(
        "route_id", F.struct(*PLAN_JOIN_KEY).alias("exact")
    )
    normalised_plans = plans.groupBy(normalize_text("route_id").alias("folded_id"))
    normalised_plans = normalised_plans.agg(
        F.count("*").alias("alike"), F.max("exact").alias("respelt")
    )
    unmatched = _count_unmatched_orders(orders, routes).withColumn(
        "folded_id", normalize_text("route_id")
    )
    candidates = join_on(
        join_on(unmatched, plans, ["route_id"], "left"),
        normalised_plans,
        ["folded_id"],
        "left",
    )
    repair = (
        F.when(F.col("route_id").isNull(), "no_route_id")
        .when(
            F.col("folded_id").isin(
                [normalize_text(F.lit(name)) for name in placeholders]
            ),
            "placeholder",
        )
        .when(F.col("exact").isNotNull(), "other_keys")
        .when(F.col("alike") == 1, "route_spelling")
        .when(F.col("alike") > 1, "ambiguous")
        .otherwise("unknown_route")
    )
    is_repairable = repair.isin("other_keys", "route_spelling")
    suggested_key = F.when(is_repairable, F.coalesce("exact", "respelt"))
    suggested_cols = (
        suggested_key[name].alias(f"plan_{name}") for name in PLAN_JOIN_KEY
    )
    return candidates.select(
        *PLAN_JOIN_KEY,
        "orders",
        repair.alias("repair"),
        is_repairable.alias("repairable"),
        *suggested_cols,
    )


def compute_route_feed_coverage(
    orders: DataFrame, routes: DataFrame, pings: DataFrame
) -> DataFrame:
    """Count each route's rows in the plan, order and GPS feeds.

    A route is complete if it has exactly one plan, at least one order and at least two pings with coordinates.
    """
    feed_rows = (
        routes.select("route_id", F.lit(True).alias("is_plan"))
        .unionByName(
            orders.select("route_id", F.lit(True).alias("is_order")),
            allowMissingColumns=True,
        )
        .unionByName(
            pings.select(
                "route_id",
                F.lit(True).alias("is_ping"),
                has_coordinates().alias("is_located"),
            ),
            allowMissingColumns=True,
        )
    )
    counts = (
        feed_rows.where(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(
            F.count_if("is_plan").alias("plan_rows"),
            F.count_if("is_order").alias("order_rows"),
            F.count_if("is_ping").alias("ping_rows"),
            F.count_if("is_located").alias("located_pings"),
        )
    )
    is_complete = (
        (F.col("plan_rows") == 1)
        & (F.col("order_rows") >= 1)
        & (F.col("located_pings") >= 2)
    )
    return counts.withColumn("complete", is_complete)


def reconcile_late_defects(orders: DataFrame, defects: DataFrame) -> DataFrame:
    """Find late orders with no late defect, late defects on orders that were not late, and defects on unknown orders."""
    order_rows = orders.select(
        "order_id", F.lit(True).alias("is_order"), (~is_on_time()).alias("is_late")
    )
    defect_rows = defects.select(
        "order_id",
        F.lit(False).alias("is_order"),
        (normalize_text("defect_type") == "late").alias("is_late"),
    )
    is_order = F.col("is_order")
    is_late = F.col("is_late")
    was_late = F.count_if(is_order & is_late) > 0
    was_reported = F.count_if(~is_order & is_late) > 0
    finding = (
        F.when(F.count_if(is_order) == 0, "unknown_order")
        .when(was_late & ~was_reported, "unreported_late")
        .when(was_reported & ~was_late, "unfounded_late")
    )
    return (
        order_rows.union(defect_rows)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(finding.alias("finding"), F.count_if(~is_order).alias("defect_rows"))
        .where(F.col("finding").isNotNull())
    )


def compute_morning_restatements(
    orders: DataFrame, defects: DataFrame, report_hour: int = 6
) -> DataFrame:
    """Compare counts per station and promise date as of ``report_hour`` the next morning with the current counts."""
    first_defects = defects.groupBy("order_id").agg(
        F.min("received_at").alias("defect_received_at")
    )
    promised_orders = orders.where(F.col("promised_at").isNotNull()).select(
        "order_id", "station_id", "promised_at", "delivered_at", "received_at"
    )
    report_cutoff = F.to_date("promised_at").cast("timestamp_ntz") + F.lit(
        timedelta(days=1, hours=report_hour)
    )
    received_before_cutoff = F.col("received_at") < report_cutoff
    return (
        salted_join(promised_orders, first_defects, ["order_id"], "left")
        .groupBy("station_id", F.to_date("promised_at").alias("promise_date"))
        .agg(
            F.count_if(received_before_cutoff).alias("orders_first"),
            F.count("*").alias("orders_final"),
            F.count_if(received_before_cutoff & is_on_time()).alias("on_time_first"),
            F.count_if(is_on_time()).alias("on_time_final"),
            F.count_if(
                received_before_cutoff & (F.col("defect_received_at") < report_cutoff)
            ).alias("defective_first"),
            F.count("defect_received_at").alias("defective_final"),
        )
    )


def _count_unmatched_orders(orders: DataFrame, routes: DataFrame) -> DataFrame:
    counts = orders.groupBy(*PLAN_JOIN_KEY).agg(F.count("*").alias("orders"))
    return join_on(
        counts, routes.select(*PLAN_JOIN_KEY).distinct(), PLAN_JOIN_KEY, "anti"
    )
