"""Order state and route plan history tables, updated incrementally as corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.kpis.current import PLAN_VERSION_COLUMNS, get_latest_orders, plan_versions
from kerbside.operators.joins import lookup_join
from kerbside.sources.ranges import prune_by_key_ranges
from kerbside.sources.schemas import TABLE_SCHEMAS
from kerbside.sources.storage import checkpoint
from kerbside.sources.stored import AppendOnlyTable, KeyedTable


class OrderState:
    """The latest record for each order. Batches may arrive out of order and may contain duplicates."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/orders", TABLE_SCHEMAS["delivery_orders"], ["order_id"]
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", TABLE_SCHEMAS["delivery_orders"]
        )

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert the latest record for each order and quarantine rows with a null ``order_id``."""
        self.quarantine.append(updates.where(F.col("order_id").isNull()), batch_id)
        existing = self.table.read_keys(updates.select("order_id").distinct())
        self.table.upsert(
            get_latest_orders(existing.unionByName(updates.select(*existing.columns))),
            batch_id,
        )


class PlanHistory:
    """The version history (SCD Type 2) of each route's plan.

    Raw submissions are also retained, because a late-arriving plan can fall between two submissions
    that were previously collapsed into one version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(
            spark, f"{folder}/versions", PLAN_VERSION_COLUMNS, ["route_id"]
        )
        self._sent = AppendOnlyTable(spark, f"{folder}/sent", TABLE_SCHEMAS["routes"])

    def merge(self, plans: DataFrame, batch_id: int) -> None:
        """Recompute the version history of the routes in a batch, closing any superseded versions."""
        if self.table.has_applied(batch_id):
            return
        self._sent.append(plans, batch_id)
        route_ids = plans.select("route_id").distinct()
        submissions = lookup_join(
            prune_by_key_ranges(self._sent.read(), route_ids, "route_id"),
            route_ids,
            ["route_id"],
            "semi",
        )
        self.table.upsert(plan_versions(checkpoint(submissions)), batch_id)
