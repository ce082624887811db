"""Generate the supplier alert report from the monthly supplier KPI file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.alerts.suppliers import (
    SUPPLIER_ALERT_COLUMNS,
    SUPPLIER_MONTH,
    SUPPLIER_RULES,
    supplier_alerts,
)
from kerbside.operators.rules import ThresholdRule
from kerbside.sources.csv_files import LOOSE, Dialect, read_feed, read_report, write_csv
from kerbside.sources.schemas import SUPPLIERS
from kerbside.sources.storage import checkpoint


def report_supplier_alerts(
    spark: SparkSession,
    kpis_path: str,
    alerts_path: str,
    rules: Sequence[ThresholdRule] = SUPPLIER_RULES,
    dialect: Dialect = LOOSE,
) -> DataFrame:
    """Replace the alert CSV, ordered by supplier, month and rule, and return its rows as written.

    The header of the input decides which rules apply. If nothing fires the output is a header alone.
    An absent or malformed input fails the run before anything is written.
    """
    kpis = read_feed(spark, kpis_path, SUPPLIERS.columns, SUPPLIERS.required, dialect)
    alerts = checkpoint(supplier_alerts(kpis, rules))
    sorted_alerts = alerts.orderBy(
        *map(F.asc_nulls_last, SUPPLIER_MONTH), "rule_no", "value"
    )
    write_csv(sorted_alerts.select(*SUPPLIER_ALERT_COLUMNS), alerts_path)
    return read_report(spark, alerts_path, SUPPLIER_ALERT_COLUMNS)
