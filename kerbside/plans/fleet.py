"""Write all outputs for a fleet from a single config and compare them by route."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import Config
from kerbside.functions.numbers import sum_columns
from kerbside.kpis.actuals import route_actuals
from kerbside.kpis.scoreboard import deduplicated_scoreboard, order_route_metrics
from kerbside.plans.alert_log import AlertLog
from kerbside.plans.refresh import Reports, publish
from kerbside.plans.stored_scoreboard import IncrementalScoreboard
from kerbside.sources.storage import get_overwrite_writer, run_concurrently
from kerbside.sources.tables import Deliveries


class FleetOutputs:
    """Route actuals, order metrics, two scoreboards, the alert report and the alert log, stored in one folder.

    Reruns overwrite the plain Parquet tables and the report, and incrementally update the merged scoreboard
    and the alert log.
    """

    def __init__(self, spark: SparkSession, folder: str, config: Config):
        self._spark = spark
        self._folder = folder
        self._config = config
        self.merged = IncrementalScoreboard(
            spark, f"{folder}/merged_scoreboard", config.kpis
        )
        self.reports = Reports.under(f"{folder}/report")
        self.log = AlertLog(spark, f"{folder}/alert_log", config.route_rules)

    def write(
        self,
        inputs: Deliveries,
        update_times: Sequence[datetime] = (),
        refresh_times: Sequence[datetime] = (),
    ) -> None:
        """Write all six outputs.

        The merged scoreboard is first updated as of each of ``update_times``, and the alert log as of each of
        ``refresh_times``.
        """
        settings = self._config.kpis

        def merge_and_publish() -> None:
            self.merged.catch_up(inputs, update_times)
            publish(self.merged.table.read(), self.reports, self._config.route_rules)

        def write_actuals_and_downstream() -> None:
            self._replace("route_actuals", route_actuals(inputs.pings, settings))
            actuals = self._read("route_actuals")
            downstream_jobs = [
                lambda: self.log.catch_up(inputs, refresh_times, settings, actuals),
                lambda: self._replace(
                    "order_route_metrics",
                    order_route_metrics(*inputs[:3], settings, actuals),
                ),
            ]
            run_concurrently(self._spark, downstream_jobs)

        jobs = [
            merge_and_publish,
            write_actuals_and_downstream,
            lambda: self._replace(
                "deduplicated_scoreboard", deduplicated_scoreboard(inputs, settings)
            ),
        ]
        run_concurrently(self._spark, jobs)

    def side_by_side(self) -> DataFrame:
        """Return one row per route id found in any output, with each output's config-dependent metrics."""
        metric_dfs = [
            self._read("route_actuals").select(
                "route_id", "active_seconds", "idle_seconds"
            ),
            self._read("order_route_metrics").select(
                "route_id", "active_hours", "target_hours"
            ),
            self._read("deduplicated_scoreboard").selectExpr(
                "route_id", "stops_per_hour AS dedup_stops_per_hour"
            ),
            self.merged.table.read().selectExpr(
                "route_id",
                "stops_per_hour AS merged_stops_per_hour",
                "duration_vs_sla_hr AS merged_duration_vs_sla_hr",
            ),
        ]
        alert_dfs = [
            self.reports.read_alerts(self._spark).selectExpr(
                "Route AS route_id", "Details", "1 AS alerts"
            ),
            self.log.table.read().selectExpr("route_id", "1 AS logged_alerts"),
        ]
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            metric_dfs + alert_dfs,
        )
        return combined.groupBy("route_id").agg(
            *(F.max(name).alias(name) for df in metric_dfs for name in df.columns[1:]),
            F.min("Details").alias("first_details"),
            *sum_columns("alerts", "logged_alerts"),
        )

    def _replace(self, name: str, df: DataFrame) -> None:
        get_overwrite_writer(df, f"{self._folder}/{name}").parquet(
            f"{self._folder}/{name}"
        )

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{name}")
