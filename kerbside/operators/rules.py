"""Declarative threshold rules, evaluated to produce one row per breach."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import nan_to_null

COMPARISONS: Mapping[str, Callable[[Column, Column], Column]] = {
    "below": lambda value, threshold: value < threshold,
    "above": lambda value, threshold: value > threshold,
    "beyond": lambda value, threshold: F.abs(value) > threshold,
}


@dataclass(frozen=True)
class ThresholdRule:
    """A rule that fires when the ``kpi`` column is strictly below, above or (in absolute value) beyond a threshold."""

    kpi: str
    comparison: str
    threshold: float
    severity: str

    def __post_init__(self) -> None:
        if self.comparison not in COMPARISONS:
            raise ValueError(
                f"comparison must be one of {list(COMPARISONS)}, not {self.comparison!r}"
            )
        if math.isnan(self.threshold):
            raise ValueError(f"The threshold of {self.kpi} is not a number")

    def fires(self, value: Column | None = None) -> Column:
        """Return whether ``value`` (the KPI column by default) breaches the rule, or null if it is null or NaN."""
        return COMPARISONS[self.comparison](
            nan_to_null(self.kpi if value is None else value), F.lit(self.threshold)
        )


AnyRule = TypeVar("AnyRule", bound=ThresholdRule)


def is_breach(value: Column, comparison: Column, threshold: Column) -> Column:
    """Evaluate a rule stored in columns. Null, NaN and unknown comparisons return null, so they never fire."""
    value, threshold = nan_to_null(value), nan_to_null(threshold)
    return F.coalesce(
        *(
            F.when(comparison == name, compare(value, threshold))
            for name, compare in COMPARISONS.items()
        )
    )


def override_thresholds(
    rules: Sequence[AnyRule], thresholds: Mapping[str, float]
) -> tuple[AnyRule, ...]:
    """Return a copy of the rules with the thresholds of the given KPIs replaced."""
    unknown_kpis = sorted(set(thresholds) - {rule.kpi for rule in rules})
    if unknown_kpis:
        raise ValueError(f"No rule watches {', '.join(unknown_kpis)}")
    return tuple(
        replace(rule, threshold=float(thresholds.get(rule.kpi, rule.threshold)))
        for rule in rules
    )


def find_breaches(
    df: DataFrame,
    keep_cols: Sequence[str],
    rules: Sequence[AnyRule],
    get_alert_fields: Callable[[AnyRule], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per input row and breached rule, in a single pass without a shuffle.

    The result contains ``keep_cols``, ``rule_no`` (the rule's index in ``rules``) and the columns
    returned by ``get_alert_fields``. A rule whose KPI column is missing never fires.
    """
    if not rules:
        raise ValueError("At least one rule is needed")
    missing_cols = {
        rule.kpi: F.lit(None).cast("double")
        for rule in rules
        if rule.kpi not in df.columns
    }

    def build_alert(rule_no: int, rule: AnyRule) -> Column:
        fields = {"rule_no": F.lit(rule_no), **get_alert_fields(rule)}
        return F.when(
            rule.fires(),
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    alerts = F.explode(
        F.array(*(build_alert(rule_no, rule) for rule_no, rule in enumerate(rules)))
    )
    evaluated = df.withColumns(missing_cols).select(*keep_cols, alerts.alias("_alert"))
    return evaluated.where(F.col("_alert").isNotNull()).select(*keep_cols, "_alert.*")
