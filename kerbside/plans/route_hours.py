"""Update route actuals incrementally as pings arrive, without reprocessing a route's full history."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.times import hour_start
from kerbside.kpis.actuals import (
    SEGMENT_COLUMNS,
    actuals_from_segments,
    merge_segments,
    ping_ordering,
    aggregate_segments,
)
from kerbside.kpis.settings import DEFAULT_SETTINGS, KpiSettings
from kerbside.operators.joins import lookup_join
from kerbside.sources.ranges import KeyRanges
from kerbside.sources.schemas import TABLE_SCHEMAS, TIMESTAMP_TYPE
from kerbside.sources.storage import checkpoint
from kerbside.sources.stored import KeyedTable

_ROUTE_HOUR_KEYS = ("route_id", "hour")
_HOUR_END_OFFSET = timedelta(hours=1, microseconds=-1)


class HourlyRouteSummary:
    """Stored ping aggregates per route and hour.

    In-order pings are merged into the existing aggregate for their hour. A late ping splits an existing leg,
    so its route-hour is recomputed from raw pings. No other hours are reprocessed, even for a placeholder
    route that receives new pings in every batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            path,
            {"route_id": "string", "hour": TIMESTAMP_TYPE, **SEGMENT_COLUMNS},
            _ROUTE_HOUR_KEYS,
        )

    def update(
        self,
        new_pings: DataFrame,
        read_earlier_pings: Callable[[KeyRanges], DataFrame],
        batch_id: int,
    ) -> None:
        """Merge ``new_pings`` into the hourly aggregates.

        ``read_earlier_pings`` is called only if there are late pings, with the time ranges covering their hours.
        """
        if self.table.has_applied(batch_id):
            return
        incoming = checkpoint(
            _summarise_by_hour(_with_hour(new_pings)).withColumn("is_new", F.lit(True))
        )
        existing = self.table.read_keys(incoming.select(*_ROUTE_HOUR_KEYS)).withColumn(
            "is_new", F.lit(False)
        )
        hour_window = Window.partitionBy(*_ROUTE_HOUR_KEYS)
        is_new = F.col("is_new")
        existing_end = F.max(F.when(~is_new, F.col("actual_end"))).over(hour_window)
        starts_after_existing = existing_end < F.min(
            F.when(is_new, F.col("actual_start"))
        ).over(hour_window)
        in_order = F.min(is_new).over(hour_window) | starts_after_existing.eqNullSafe(
            True
        )
        combined = checkpoint(
            existing.unionByName(incoming).withColumn("in_order", in_order)
        )

        segments = merge_segments(
            combined.where("in_order"), _ROUTE_HOUR_KEYS, "is_new"
        )
        late_keys = combined.where(is_new & ~F.col("in_order")).select(
            *_ROUTE_HOUR_KEYS
        )
        if time_ranges := KeyRanges.covering(
            late_keys, "hour", F.col("hour") + F.lit(_HOUR_END_OFFSET)
        ):
            pings = _with_hour(read_earlier_pings(time_ranges)).union(
                _with_hour(new_pings.where(time_ranges.contain("ts")))
            )
            pings_to_reprocess = checkpoint(
                lookup_join(pings, late_keys, _ROUTE_HOUR_KEYS, "semi")
            )
            segments = segments.unionByName(_summarise_by_hour(pings_to_reprocess))
        self.table.upsert(segments, batch_id)

    def actuals(
        self, route_ids: DataFrame, settings: KpiSettings = DEFAULT_SETTINGS
    ) -> DataFrame:
        """Compute actuals for the given routes by merging their hourly segments."""
        return actuals_from_segments(
            merge_segments(self.table.read_keys(route_ids), ["route_id"], "hour"),
            settings,
        )


def _with_hour(pings: DataFrame) -> DataFrame:
    return pings.where(F.col("route_id").isNotNull()).select(
        *TABLE_SCHEMAS["gps_logs"], hour_start("ts").alias("hour")
    )


def _summarise_by_hour(pings: DataFrame) -> DataFrame:
    return aggregate_segments(pings, ping_ordering(pings, _ROUTE_HOUR_KEYS))
