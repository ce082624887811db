"""Supplier KPI trends and peer rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.times import month_index
from kerbside.kpis.current import get_latest_supplier_months
from kerbside.operators.joins import lookup_join
from kerbside.operators.ordering import SkewAwareWindow
from kerbside.sources.schemas import SUPPLIER_RATES
from kerbside.sources.storage import checkpoint

_LOWER_IS_BETTER = ("defect_rate",)


def compute_kpi_trends(supplier_kpis: DataFrame) -> DataFrame:
    """Return the latest value per supplier, month and KPI, with its 1- and 12-month lags and its peer rank."""
    month_window = Window.partitionBy("supplier", "kpi").orderBy(month_index("month"))
    kpi_values = checkpoint(
        get_latest_supplier_months(supplier_kpis)
        .unpivot(["supplier", "month"], list(SUPPLIER_RATES), "kpi", "value")
        .where(F.col("value").isNotNull())
        .withColumns(
            {
                "prior_month_value": F.max("value").over(
                    month_window.rangeBetween(-1, -1)
                ),
                "prior_year_value": F.max("value").over(
                    month_window.rangeBetween(-12, -12)
                ),
            }
        )
    )
    peer_group = ["month", "kpi"]
    sort_key = F.when(F.col("kpi").isin(*_LOWER_IS_BETTER), F.col("value")).otherwise(
        -F.col("value")
    )
    ranked = SkewAwareWindow.fit(kpi_values, peer_group, [sort_key, "supplier"]).rank(
        kpi_values, "peer_rank"
    )
    peer_counts = kpi_values.groupBy(*peer_group).agg(F.count("*").alias("peers"))
    return lookup_join(ranked, peer_counts, peer_group).select(
        *kpi_values.columns, "peer_rank", "peers"
    )
