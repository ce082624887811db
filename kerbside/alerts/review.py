"""Validate idle and distance alerts to separate real breaches from GPS data errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.alerts.routes import ROUTE_RULES
from kerbside.functions.numbers import round_half_even
from kerbside.kpis.scoreboard import SCOREBOARD_KEY, route_counts
from kerbside.operators.joins import join_on
from kerbside.operators.rules import ThresholdRule
from kerbside.tracks.movement import route_movement


def review_gps_alerts(
    orders: DataFrame,
    routes: DataFrame,
    pings: DataFrame,
    rules: Sequence[ThresholdRule] = ROUTE_RULES,
) -> DataFrame:
    """Evaluate the idle ratio and distance rules on each route's reported and remeasured values.

    The reported (scoreboard) values count idle pings even with the engine off and include GPS spikes.
    The remeasured values weight pings by actual duration and exclude impossible positions. The ``verdict``
    is ``confirmed`` if both breach the rule, ``false_alarm`` if only the reported value does, ``missed``
    if only the remeasured value does, and ``unverifiable`` if an alert's route has no usable pings.
    """
    # Reported and remeasured value for each KPI, rounded to match the scoreboard.
    kpi_values = {
        "idle_ratio_pct": [
            round_half_even(name, 1) for name in ("ping_idle_pct", "idle_ratio_pct")
        ],
        "dist_variance_km": [
            round_half_even(F.col(km) - F.col("planned_km"), 2)
            for km in ("actual_km", "clean_km")
        ],
    }
    movement_df = route_movement(pings).withColumn(
        "ping_idle_pct", F.try_divide("idle_pings", "engine_pings") * 100
    )
    movement_df = movement_df.withColumn(
        "clean_km", F.when(F.col("points") > 0, F.col("clean_km"))
    )
    reviews = F.array(
        *(
            _build_review_struct(rule, *kpi_values[rule.kpi])
            for rule in rules
            if rule.kpi in kpi_values
        )
    )
    joined_df = join_on(route_counts(orders, routes), movement_df, ["route_id"])
    return joined_df.select(*SCOREBOARD_KEY, F.inline(reviews)).where(
        F.col("verdict").isNotNull()
    )


def _build_review_struct(
    rule: ThresholdRule, reported: Column, remeasured: Column
) -> Column:
    reported_breach = rule.fires(reported)
    remeasured_breach = rule.fires(remeasured)
    verdict = (
        F.when(reported_breach & remeasured_breach, "confirmed")
        .when(reported_breach & ~remeasured_breach, "false_alarm")
        .when(reported_breach, "unverifiable")
        .when(remeasured_breach, "missed")
    )
    return F.struct(
        F.lit(rule.kpi).alias("kpi"),
        reported.alias("reported_value"),
        remeasured.alias("remeasured_value"),
        verdict.alias("verdict"),
    )
