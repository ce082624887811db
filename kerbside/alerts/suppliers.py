"""Alerts on monthly supplier KPIs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import safe_ratio
from kerbside.functions.times import month_index, month_start
from kerbside.kpis.current import get_latest_supplier_months
from kerbside.kpis.orders import count_outcomes, with_order_flags
from kerbside.operators.rules import ThresholdRule, find_breaches
from kerbside.operators.streaks import aggregate_streaks

# Default supplier rules, in report order. Thresholds are fractions.
SUPPLIER_RULES = (
    ThresholdRule("on_time_rate", "below", 0.95, "WARN"),
    ThresholdRule("defect_rate", "above", 0.02, "CRITICAL"),
    ThresholdRule("compliance_rate", "below", 0.95, "WARN"),
    ThresholdRule("avg_savings_rate", "below", 0.03, "INFO"),
)

SUPPLIER_MONTH = ("supplier", "month")
SUPPLIER_ALERT_COLUMNS = {
    "supplier": "string",
    "month": "date",
    "kpi": "string",
    "value": "double",
    "threshold": "double",
    "severity": "string",
}


def supplier_alerts(
    kpis: DataFrame, rules: Sequence[ThresholdRule] = SUPPLIER_RULES
) -> DataFrame:
    """Return one row per KPI row and breached rule, with ``rule_no``. Rules on missing columns are skipped."""
    return find_breaches(kpis, SUPPLIER_MONTH, rules, _build_alert_columns)


def carrier_monthly_kpis(orders: DataFrame, defects: DataFrame) -> DataFrame:
    """Compute on-time and defect rates per carrier and ``promised_at`` month, using supplier KPI column names."""
    flagged_df = with_order_flags(
        orders.where(F.col("promised_at").isNotNull()), defects
    )
    keys = [
        F.col("carrier_id").alias("supplier"),
        month_start("promised_at").alias("month"),
    ]
    return count_outcomes(flagged_df, keys).select(
        *SUPPLIER_MONTH,
        safe_ratio("on_time", "delivered").alias("on_time_rate"),
        safe_ratio("defective", "orders").alias("defect_rate"),
    )


def breach_streaks(
    kpis: DataFrame,
    rules: Sequence[ThresholdRule] = SUPPLIER_RULES,
    min_months: int = 3,
) -> DataFrame:
    """Find streaks of consecutive months in which a supplier breaches the same rule, using each month's latest KPIs."""
    comparison = F.lit([rule.comparison for rule in rules])[F.col("rule_no")]
    value = F.col("value")
    breach_score = (
        F.when(comparison == "below", -value)
        .when(comparison == "above", value)
        .otherwise(F.abs(value))
    )
    streaks_df = aggregate_streaks(
        supplier_alerts(get_latest_supplier_months(kpis), rules),
        ["supplier", "kpi", "rule_no"],
        month_index("month"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count("*").cast("int").alias("months"),
        F.max_by(value, breach_score).alias("worst_value"),
    )
    return streaks_df.where(F.col("months") >= min_months).drop("rule_no")


def _build_alert_columns(rule: ThresholdRule) -> dict[str, Column]:
    return {
        "kpi": F.lit(rule.kpi),
        "value": F.col(rule.kpi),
        "threshold": F.lit(float(rule.threshold)),
        "severity": F.lit(rule.severity),
    }
