"""Detect routes that are multivariate outliers in KPIs and GPS behaviour but trigger no threshold alert."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.alerts.routes import ROUTE_RULES
from kerbside.functions.numbers import is_finite
from kerbside.kpis.scoreboard import SCOREBOARD_KEY
from kerbside.operators.joins import join_on
from kerbside.operators.ranking import rank_descending
from kerbside.operators.rules import ThresholdRule
from kerbside.sources.storage import checkpoint

# Added to the diagonal of the correlation matrix so that collinear features cannot inflate a score.
_SHRINKAGE = 0.05
# Routes scoring above this in the initial fit are excluded from the refit, so that it models only inliers.
_OUTLIER_SCORE_THRESHOLD = 1.6


def _feature_columns() -> dict[str, Column]:
    """Return feature expressions by name. Long-tailed features use a log transform, or ``asinh`` if signed."""
    active_hours = F.col("active_seconds") / 3600
    return {
        "orders": F.log("orders"),
        "delivered_share": F.col("delivered") / F.col("orders"),
        "otd_pct": F.col("otd_pct"),
        "defect_rate_pct": F.col("defect_rate_pct"),
        "first_attempt_pct": F.col("first_attempt_pct"),
        "duration_vs_sla_hr": F.asinh("duration_vs_sla_hr"),
        "dist_variance_km": F.asinh(F.col("dist_variance_km") / 10),
        "idle_ratio_pct": F.col("idle_ratio_pct"),
        "stops_per_engine_hour": F.log1p(F.try_divide("delivered", active_hours)),
        "engine_on_share": F.try_divide("active_seconds", "tracked_seconds"),
        "mean_speed_kmh": F.log1p("mean_speed_kmh"),
        "km_per_order": F.when(
            F.col("points") > 0, F.log1p(F.col("clean_km") / F.col("orders"))
        ),
    }


@dataclass(frozen=True)
class _FeatureStats:
    """Mean, standard deviation and inverse correlation matrix of the ``features`` array. Nulls are mean-imputed."""

    mean: np.ndarray
    spread: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(
        cls, routes: DataFrame, num_features: int, min_stddev: np.ndarray | float = 1e-6
    ) -> _FeatureStats:
        values = [F.col("features")[index] for index in range(num_features)]
        moments = routes.agg(
            F.array(*map(F.avg, values)), F.array(*map(F.stddev_pop, values))
        ).first()
        mean, stddev = np.nan_to_num(np.array(moments, float))
        marginal_stats = cls(mean, np.maximum(stddev, min_stddev), np.eye(num_features))

        z_scores = routes.select(marginal_stats.deviations().alias("z")).select(
            "z", F.posexplode("z")
        )
        mean_products = F.array(
            *(F.avg(F.col("col") * F.col("z")[index]) for index in range(num_features))
        )
        correlations = np.zeros((num_features, num_features))
        for index, row in z_scores.groupBy("pos").agg(mean_products).collect():
            correlations[index] = row
        np.fill_diagonal(correlations, 1 + _SHRINKAGE)
        return cls(mean, marginal_stats.spread, np.linalg.inv(correlations))

    def deviations(self) -> Column:
        z_scores = (
            (F.col("features")[index] - mean) / stddev
            for index, (mean, stddev) in enumerate(
                zip(self.mean.tolist(), self.spread.tolist())
            )
        )
        return F.array(*(F.coalesce(z_score, F.lit(0.0)) for z_score in z_scores))

    def score(self, routes: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``surprises``, each feature's standardised residual given the other features."""
        weighted_z = F.transform(
            F.lit(self.precision.tolist()), lambda row: _dot_product(row, F.col("z"))
        )
        residuals = F.zip_with(
            "pulls", F.lit(np.sqrt(np.diag(self.precision)).tolist()), operator.truediv
        )
        score = F.sqrt(F.abs(_dot_product(F.col("pulls"), F.col("z"))) / len(self.mean))
        standardised = routes.withColumn("z", self.deviations()).withColumn(
            "pulls", weighted_z
        )
        return standardised.withColumns(
            {"anomaly_score": F.round(score, 6), "surprises": residuals}
        )


def rank_anomalies(
    scoreboard: DataFrame,
    movement: DataFrame,
    rules: Sequence[ThresholdRule] = ROUTE_RULES,
) -> DataFrame:
    """Rank the planned, tracked routes that trigger no alert by anomaly score.

    ``anomaly_score`` is the Mahalanobis distance from the inlier routes, scaled so that about 1 is typical.
    It is high for rare combinations, such as many stops over a short distance, even if each individual
    value is common. ``main_factor`` is the feature with the largest absolute residual given the other
    features, and ``factor_surprise`` is that signed residual in standard deviations.
    ``movement`` comes from :func:`kerbside.tracks.movement.route_movement`.
    """
    features = _feature_columns()
    tracked_movement = movement.where(F.col("actual_start").isNotNull()).drop(
        "idle_ratio_pct"
    )
    routes = checkpoint(
        join_on(
            scoreboard.where(F.col("route_date").isNotNull()),
            tracked_movement,
            ["route_id"],
        ).select(
            *SCOREBOARD_KEY,
            F.array(
                *(F.when(is_finite(value), value) for value in features.values())
            ).alias("features"),
            F.coalesce(
                reduce(operator.or_, (rule.fires() for rule in rules)), F.lit(False)
            ).alias("is_alerted"),
        )
    )
    initial_stats = _FeatureStats.fit(routes, len(features))
    inliers = initial_stats.score(routes).where(
        F.col("anomaly_score") <= _OUTLIER_SCORE_THRESHOLD
    )
    scored = _FeatureStats.fit(inliers, len(features), initial_stats.spread / 2).score(
        routes.where(~F.col("is_alerted"))
    )

    abs_residuals = F.transform("surprises", lambda residual: F.abs(residual))
    main_factor_index = F.array_position(
        abs_residuals, F.array_max(abs_residuals)
    ).cast("int")
    explained = scored.select(
        *SCOREBOARD_KEY,
        "anomaly_score",
        F.element_at(F.lit(list(features)), main_factor_index).alias("main_factor"),
        F.round(F.element_at("surprises", main_factor_index), 2).alias(
            "factor_surprise"
        ),
    )
    return rank_descending(
        checkpoint(explained),
        F.col("anomaly_score"),
        (0.0, 3.0),
        SCOREBOARD_KEY,
        "anomaly_rank",
    )


def _dot_product(left: Column, right: Column) -> Column:
    return F.aggregate(F.zip_with(left, right, operator.mul), F.lit(0.0), operator.add)
