"""Threshold tuning: alert counts per candidate threshold, and detection of outliers that fixed thresholds miss."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.alerts.routes import ROUTE_RULES
from kerbside.functions.numbers import nan_to_null, sum_columns
from kerbside.kpis.scoreboard import SCOREBOARD_KEY
from kerbside.operators.joins import lookup_join
from kerbside.operators.quantiles import compute_exact_quantiles
from kerbside.operators.rules import ThresholdRule
from kerbside.sources.storage import checkpoint

# Inclusive (min, max) range of integer thresholds to evaluate for each KPI.
SWEEP_RANGES = {
    "otd_pct": (50, 100),
    "defect_rate_pct": (0, 25),
    "first_attempt_pct": (50, 100),
    "idle_ratio_pct": (0, 60),
    "dist_variance_km": (0, 50),
}
OUTLIER_KPIS = (
    "stops_per_hour",
    "duration_vs_sla_hr",
    "dist_variance_km",
    "idle_ratio_pct",
)


def threshold_sweep(
    scoreboard: DataFrame,
    ranges: Mapping[str, tuple[int, int]] = SWEEP_RANGES,
    rules: Sequence[ThresholdRule] = ROUTE_RULES,
) -> DataFrame:
    """Count the alerts and affected orders for each rule at every integer threshold in its range.

    Each scoreboard row is bucketed once per rule, under the most lenient threshold it breaches.
    A cumulative sum from lenient to strict then gives the totals for every threshold.
    """
    sweeps = [(rule, *ranges[rule.kpi]) for rule in rules if rule.kpi in ranges]
    bucketed_df = scoreboard.select(
        F.inline(F.array(*(_most_lenient_breach(*sweep) for sweep in sweeps))), "orders"
    )
    candidates_df = scoreboard.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.concat(*(_candidate_thresholds(*sweep) for sweep in sweeps)))
    )
    histogram_df = (
        bucketed_df.where(F.col("leniency").isNotNull())
        .withColumn("rows", F.lit(1))
        .unionByName(candidates_df, allowMissingColumns=True)
        .groupBy("kpi", "leniency")
        .agg(F.max("threshold").alias("threshold"), *sum_columns("rows", "orders"))
    )
    kpi_window = Window.partitionBy("kpi")
    cumulative_window = kpi_window.orderBy(F.desc("leniency"))
    return histogram_df.select(
        "kpi",
        "threshold",
        F.sum("rows").over(kpi_window).alias("evaluated"),
        F.sum("rows").over(cumulative_window).alias("alerts"),
        F.sum("orders").over(cumulative_window).alias("orders_affected"),
    ).where(F.col("threshold").isNotNull())


def kpi_outliers(
    scoreboard: DataFrame, kpis: Sequence[str] = OUTLIER_KPIS, iqr_factor: int = 3
) -> DataFrame:
    """Return KPI values more than ``iqr_factor`` interquartile ranges outside the quartiles of their route type."""
    unpivoted_df = (
        checkpoint(scoreboard.select(*SCOREBOARD_KEY, *kpis))
        .unpivot(list(SCOREBOARD_KEY), list(kpis), "kpi", "value")
        .where(F.col("value").isNotNull())
    )
    group_keys = ["kpi", "route_type"]
    quartiles_df = checkpoint(
        compute_exact_quantiles(
            unpivoted_df, group_keys, "value", {"q1": 0.25, "q3": 0.75}
        )
    )
    # Compare in integer hundredths so floating-point error cannot flag a value that lies exactly on a bound.
    value, q1, q3 = (F.rint(F.col(name) * 100) for name in ("value", "q1", "q3"))
    lower_bound = nan_to_null(q1 - iqr_factor * (q3 - q1))
    upper_bound = nan_to_null(q3 + iqr_factor * (q3 - q1))
    return lookup_join(unpivoted_df, quartiles_df, group_keys).where(
        (value < lower_bound) | (value > upper_bound)
    )


def _leniency_sign(rule: ThresholdRule) -> int:
    """Return 1 if a higher threshold is more lenient, or -1 if a lower one is."""
    return -1 if rule.comparison == "below" else 1


def _most_lenient_breach(rule: ThresholdRule, low: int, high: int) -> Column:
    value = F.abs(rule.kpi) if rule.comparison == "beyond" else F.col(rule.kpi)
    strictest, most_lenient = sorted(
        (low * _leniency_sign(rule), high * _leniency_sign(rule))
    )
    clamped = F.least(
        F.greatest(value * _leniency_sign(rule), F.lit(strictest)),
        F.lit(most_lenient + 1),
    )
    leniency = F.when(value.isNotNull(), F.ceil(clamped) - 1)
    return F.struct(
        F.lit(rule.kpi).alias("kpi"), leniency.cast("int").alias("leniency")
    )


def _candidate_thresholds(rule: ThresholdRule, low: int, high: int) -> Column:
    def build_candidate(threshold: Column) -> Column:
        leniency = threshold * _leniency_sign(rule)
        return F.struct(
            F.lit(rule.kpi).alias("kpi"),
            leniency.alias("leniency"),
            threshold.alias("threshold"),
        )

    return F.transform(F.sequence(F.lit(low), F.lit(high)), build_candidate)
