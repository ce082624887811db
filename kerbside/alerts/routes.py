"""Human-readable scoreboard alerts, from rules defined in code or in a manager-maintained table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import format_one_decimal
from kerbside.functions.text import fill_template
from kerbside.kpis.scoreboard import KPIS, SCOREBOARD_KEY
from kerbside.operators.joins import lookup_join
from kerbside.operators.rules import ThresholdRule, find_breaches, is_breach


@dataclass(frozen=True)
class RouteRule(ThresholdRule):
    """A threshold rule with message templates. Both may use ``{value}``, ``{threshold}`` and ``{direction}``."""

    title: str
    details: str


# Default route rules and their message templates, in report order. Thresholds are in the scoreboard's units.
ROUTE_RULES = (
    RouteRule(
        "otd_pct",
        "below",
        95.0,
        "WARN",
        "On-Time Delivery below target",
        "OTD was {value}% vs target {threshold}%",
    ),
    RouteRule(
        "defect_rate_pct",
        "above",
        2.0,
        "CRITICAL",
        "Defect Rate too high",
        "Defect Rate was {value}% vs target {threshold}%",
    ),
    RouteRule(
        "first_attempt_pct",
        "below",
        95.0,
        "WARN",
        "First-Attempt Delivery below target",
        "First attempt success was {value}% vs target {threshold}%",
    ),
    RouteRule(
        "idle_ratio_pct",
        "above",
        25.0,
        "INFO",
        "Idle Time High",
        "Idle time ratio was {value}% vs target {threshold}%",
    ),
    RouteRule(
        "dist_variance_km",
        "beyond",
        10.0,
        "INFO",
        "Distance {direction} plan",
        "Actual distance was {value} km {direction} plan (threshold {threshold} km)",
    ),
)

# Maps each report header to its source column in the alerts DataFrame.
_REPORT_HEADER_MAP = {
    "Date": "route_date",
    "Station": "station_id",
    "Route": "route_id",
    "KPI Alert": "alert",
    "Details": "details",
    "Severity": "severity",
}
REPORT_COLUMNS = {**dict.fromkeys(_REPORT_HEADER_MAP, "string"), "Date": "date"}


def route_alerts(
    scoreboard: DataFrame, rules: Sequence[RouteRule] = ROUTE_RULES
) -> DataFrame:
    """Return one row per scoreboard row and breached rule. Rules are evaluated on the rounded, reported KPIs."""
    return find_breaches(scoreboard, SCOREBOARD_KEY, rules, _build_alert_columns)


def format_alert_report(alerts: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the alert columns under their report headers, followed by any ``extra_cols``."""
    return alerts.select(
        *(F.col(column).alias(header) for header, column in _REPORT_HEADER_MAP.items()),
        *extra_cols,
    )


def rule_table_alerts(scoreboard: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Return one row per scoreboard row and breached rule in ``rule_table``.

    A rule with a ``route_type`` applies to that type only. A rule with an unknown KPI or comparison,
    or without a threshold, never fires.
    """
    unpivoted_df = scoreboard.unpivot(list(SCOREBOARD_KEY), list(KPIS), "kpi", "value")
    joined_df = lookup_join(
        unpivoted_df, rule_table.withColumnRenamed("route_type", "applies_to"), ["kpi"]
    )
    rule_applies = F.col("applies_to").isNull() | (
        F.col("applies_to") == F.col("route_type")
    )
    breaches_df = joined_df.where(
        rule_applies
        & is_breach(F.col("value"), F.col("comparison"), F.col("threshold"))
    )
    return breaches_df.select(
        *SCOREBOARD_KEY, "rule_id", "kpi", "value", "threshold", "severity"
    )


def _build_alert_columns(rule: RouteRule) -> dict[str, Column]:
    value = F.col(rule.kpi)
    template_args = {
        "value": format_one_decimal(
            F.abs(value) if rule.comparison == "beyond" else value
        ),
        "threshold": F.lit(f"{rule.threshold:.1f}"),
        "direction": F.when(value > 0, "over").otherwise("under"),
    }
    return {
        "kpi": F.lit(rule.kpi),
        "value": value,
        "alert": fill_template(rule.title, **template_args),
        "details": fill_template(rule.details, **template_args),
        "severity": F.lit(rule.severity),
    }
