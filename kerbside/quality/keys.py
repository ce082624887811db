"""Audit tables for duplicate and conflicting business keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import total

BUSINESS_KEYS = {
    "delivery_orders": ("order_id",),
    "routes": ("route_id",),
    "gps_logs": ("route_id", "ts"),
    "defects": ("order_id", "defect_type"),
    "supplier_kpis": ("supplier", "month"),
}

# Added by the loader, so rows that differ only in these columns are duplicates rather than conflicts.
_INGEST_METADATA_COLUMNS = ("seq", "received_at")


def audit_keys(
    tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = BUSINESS_KEYS
) -> DataFrame:
    """Count each table's total rows, rows with a null key column, and distinct, duplicate and conflicting keys."""
    audits = (
        _audit(df, keys[name]).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, audits)


def _audit(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    variants = df.groupBy(
        *(name for name in df.columns if name not in _INGEST_METADATA_COLUMNS)
    ).count()
    key_counts = variants.groupBy(*key_columns).agg(
        F.sum("count").alias("rows"), F.count("*").alias("variants")
    )
    has_complete_key = reduce(
        lambda acc, name: acc & F.col(name).isNotNull(), key_columns, F.lit(True)
    )
    return key_counts.agg(
        total("rows").alias("total_rows"),
        total(F.when(~has_complete_key, F.col("rows"))).alias("null_key_rows"),
        F.count_if(has_complete_key).alias("distinct_keys"),
        F.count_if(has_complete_key & (F.col("rows") > 1)).alias("repeated_keys"),
        F.count_if(has_complete_key & (F.col("variants") > 1)).alias(
            "conflicting_keys"
        ),
    )
