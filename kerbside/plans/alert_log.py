"""Persistent log of route alerts, tracking each as new, standing or cleared."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.alerts.routes import ROUTE_RULES, RouteRule, route_alerts
from kerbside.kpis.scoreboard import KEY_COLUMNS, build_scoreboard
from kerbside.kpis.settings import KpiSettings
from kerbside.sources.stored import KeyedTable
from kerbside.sources.tables import Deliveries

ALERT_KEY = (*KEY_COLUMNS, "kpi")
LOG_COLUMNS = {
    **KEY_COLUMNS,
    "kpi": "string",
    "status": "string",
    "old_value": "double",
    "new_value": "double",
}


class AlertLog:
    """Alert state table with one row per scoreboard key and KPI that has raised an alert in any refresh."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[RouteRule] = ROUTE_RULES
    ):
        self.table = KeyedTable(spark, folder, LOG_COLUMNS, ALERT_KEY)
        self._rules = rules

    def catch_up(
        self,
        history: Deliveries,
        refresh_times: Sequence[datetime],
        settings: KpiSettings,
        actuals: DataFrame | None = None,
    ) -> None:
        """Backfill any ``refresh_times`` not yet logged, then log a refresh over all of ``history``.

        Pass ``actuals`` to reuse route actuals already computed for the full history with the same settings.
        """
        next_refresh_no = self.table.last_batch() + 1
        for refresh_no, cutoff in enumerate(
            [*refresh_times[next_refresh_no:], None], next_refresh_no
        ):
            precomputed_actuals = actuals if cutoff is None else None
            self.merge(
                build_scoreboard(
                    history.received(before=cutoff), settings, precomputed_actuals
                ),
                refresh_no,
            )

    def merge(self, scoreboard: DataFrame, refresh_no: int) -> None:
        """Diff a refresh's alerts against the open ones and upsert. Cleared alerts are unchanged unless raised again."""
        current_alerts = route_alerts(scoreboard, self._rules).select(
            *ALERT_KEY, F.col("value").alias("new_value")
        )
        open_alerts = self.table.read().where(F.col("status") != "cleared")
        updates = (
            open_alerts.select(*ALERT_KEY, F.col("new_value").alias("old_value"))
            .unionByName(current_alerts, allowMissingColumns=True)
            .groupBy(*ALERT_KEY)
            .agg(
                F.max("old_value").alias("old_value"),
                F.max("new_value").alias("new_value"),
            )
        )
        status = (
            F.when(F.col("old_value").isNull(), "new")
            .when(F.col("new_value").isNull(), "cleared")
            .otherwise("standing")
        )
        self.table.upsert(updates.withColumn("status", status), refresh_no)
