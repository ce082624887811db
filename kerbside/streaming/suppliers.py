"""Streaming supplier alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside.alerts.suppliers import (
    SUPPLIER_ALERT_COLUMNS,
    SUPPLIER_MONTH,
    SUPPLIER_RULES,
    supplier_alerts,
)
from kerbside.kpis.current import get_latest_supplier_months
from kerbside.operators.rules import ThresholdRule
from kerbside.sources.stored import KeyedTable
from kerbside.streaming.job import StatefulStreamJob


class LiveSupplierAlerts(StatefulStreamJob):
    """Alert on the latest KPI record per supplier and month, retracting alerts that a restatement clears.

    A month may be restated at any time, so the state keeps one row per supplier and month.
    """

    sources = ("supplier_kpis",)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[ThresholdRule] = SUPPLIER_RULES,
    ):
        super().__init__(spark, folder)
        self._rules = rules
        self._alerts = KeyedTable(
            spark, f"{folder}/alerts", SUPPLIER_ALERT_COLUMNS, SUPPLIER_MONTH
        )

    def transform(self, supplier_kpis: DataFrame) -> DataFrame:
        return get_latest_supplier_months(supplier_kpis)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._alerts.upsert(supplier_alerts(batch, self._rules), batch_id, clear=batch)

    def read(self) -> DataFrame:
        return self._alerts.read()
