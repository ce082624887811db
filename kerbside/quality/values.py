"""Row-level data quality checks on the input tables."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import nan_to_null
from kerbside.kpis.settings import DEFAULT_SETTINGS, KpiSettings
from kerbside.sources.schemas import SUPPLIER_RATES
from kerbside.sources.storage import get_overwrite_writer, run_concurrently

# Table name -> check name -> condition that is true for failing rows.
Checks = Mapping[str, Mapping[str, Column]]


def build_standard_checks(settings: KpiSettings = DEFAULT_SETTINGS) -> Checks:
    """Build checks for invalid values that would silently distort a KPI. NaN is treated as missing."""
    lat, lon, planned_km = map(nan_to_null, ("lat", "lon", "planned_km"))
    first_attempt = F.col("first_attempt")
    return {
        "delivery_orders": {
            "promise_missing": F.col("promised_at").isNull(),
            "first_attempt_range": ~first_attempt.between(0, 1),
            "first_attempt_undelivered": (first_attempt > 0)
            & F.col("delivered_at").isNull(),
        },
        "routes": {
            "planned_km_unusable": planned_km.isNull() | (planned_km <= 0),
            "plan_backwards": F.col("planned_end") < F.col("planned_start"),
            "route_type_unknown": F.col("route_type").isNull()
            | ~F.col("route_type").isin(*settings.sla_hours),
        },
        "gps_logs": {
            "ping_unplaced": F.col("route_id").isNull() | F.col("ts").isNull(),
            "position_missing": lat.isNull() | lon.isNull(),
            "position_impossible": (F.abs(lat) > 90)
            | (F.abs(lon) > 180)
            | ((lat == 0) & (lon == 0)),
            "idle_engine_off": (F.col("idle_flag") == 1) & (F.col("engine_on") == 0),
        },
        "defects": {"resolved_backwards": F.col("resolved_at") < F.col("created_at")},
        "supplier_kpis": {
            "rate_above_one": F.greatest(*map(nan_to_null, SUPPLIER_RATES)) > 1
        },
    }


def run_checks(
    tables: Mapping[str, DataFrame], checks: Checks, failures_dir: str
) -> DataFrame:
    """Write each table's failing rows to ``<failures_dir>/<table>`` and return one summary row per check.

    Failing rows are written with all their columns plus ``failed_checks``, the names of the checks they failed.
    """
    jobs = [
        partial(_check_table, tables[name], checks[name], f"{failures_dir}/{name}")
        for name in checks
    ]
    spark = next(iter(tables.values())).sparkSession
    return reduce(DataFrame.union, run_concurrently(spark, jobs)).select(
        "check_name", "checked", "failed"
    )


def _check_table(
    rows: DataFrame, conditions: Mapping[str, Column], failures_path: str
) -> DataFrame:
    """Write the failing rows and return the checked and failed row counts for each check.

    Failures are counted from the written output, so the source table's columns are scanned only once.
    """
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    failing_rows = rows.where(reduce(operator.or_, conditions.values())).withColumn(
        "failed_checks", failed_checks
    )
    get_overwrite_writer(failing_rows, failures_path).parquet(failures_path)
    written_failures = rows.sparkSession.read.schema(
        "failed_checks array<string>"
    ).parquet(failures_path)
    combined = rows.select(F.lit(1).alias("checked")).unionByName(
        written_failures, allowMissingColumns=True
    )
    return combined.agg(
        F.count("checked").alias("checked"),
        *(
            F.count_if(F.array_contains("failed_checks", name)).alias(name)
            for name in conditions
        ),
    ).unpivot("checked", list(conditions), "check_name", "failed")
