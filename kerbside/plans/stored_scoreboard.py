"""Maintain a stored scoreboard without a full recompute, by upserting affected routes or backfilling a date range."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.numbers import sum_columns
from kerbside.kpis.orders import ORDER_COUNTS, count_outcomes, with_order_flags
from kerbside.kpis.scoreboard import (
    PLAN_JOIN_KEY,
    SCOREBOARD_COLUMNS,
    build_scoreboard,
    score_routes,
    join_plans,
)
from kerbside.kpis.settings import DEFAULT_SETTINGS, KpiSettings
from kerbside.operators.joins import join_on, lookup_join
from kerbside.plans.route_hours import HourlyRouteSummary
from kerbside.sources.arrivals import get_arrival_range
from kerbside.sources.ranges import prune_by_key_ranges
from kerbside.sources.schemas import to_ddl
from kerbside.sources.storage import (
    checkpoint,
    glob_paths,
    get_overwrite_writer,
    run_concurrently,
)
from kerbside.sources.stored import KeyedTable
from kerbside.sources.tables import Deliveries

_COUNT_COLUMNS = {
    **dict.fromkeys(PLAN_JOIN_KEY, "string"),
    **dict.fromkeys(ORDER_COUNTS, "bigint"),
}


class IncrementalScoreboard:
    """A scoreboard in which each batch replaces only the rows of the affected routes.

    Order counts and GPS totals are stored as running aggregates. Historical rows are read only for the order
    ids in new defects and orders, the plans of affected routes, and the hours that contain a late ping.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT_SETTINGS
    ):
        self.table = KeyedTable(
            spark, f"{folder}/scoreboard", SCOREBOARD_COLUMNS, ["route_id"]
        )
        self._counts = KeyedTable(
            spark, f"{folder}/order_counts", _COUNT_COLUMNS, ["route_id"]
        )
        self._hours = HourlyRouteSummary(spark, f"{folder}/route_hours")
        self._spark, self._settings = spark, settings

    def catch_up(
        self, inputs: Deliveries, update_times: Sequence[datetime] = ()
    ) -> None:
        """Apply all rows received since the last call, in batches split at ``update_times``.

        A batch id is the batch's end time in microseconds, so each table's last batch id is also its
        high-water mark. A partially applied batch is completed first.
        """
        _, last_arrival = get_arrival_range(inputs)
        if last_arrival is None:
            return
        *cutoffs, end = (
            (ts - datetime.min) // timedelta.resolution
            for ts in (*update_times, last_arrival)
        )
        committed = self.table.last_batch()
        started = max(self._counts.last_batch(), self._hours.table.last_batch())
        for bounds in pairwise(
            sorted(
                {
                    committed,
                    started,
                    *(
                        cutoff
                        for cutoff in (*cutoffs, end + 1)
                        if started < cutoff <= end + 1
                    ),
                }
            )
        ):
            since, before = (
                datetime.min + bound * timedelta.resolution if bound >= 0 else None
                for bound in bounds
            )
            self.advance(inputs, since, before, batch_id=bounds[1])

    def advance(
        self,
        inputs: Deliveries,
        since: datetime | None,
        before: datetime | None,
        batch_id: int,
    ) -> None:
        """Apply the rows of ``inputs`` received in ``[since, before)``; ``since`` is None for the first batch.

        All rows of an affected route are replaced, so a route's undated row is removed once its plan arrives.
        """
        if self.table.has_applied(batch_id):
            return
        batch = inputs.received(since, before)
        previous = (
            inputs.received(before=since)
            if since
            else Deliveries(*(df.limit(0) for df in inputs))
        )

        def update_hourly_summary() -> None:
            self._hours.update(
                batch.pings,
                lambda time_ranges: previous.pings.where(time_ranges.contain("ts")),
                batch_id,
            )

        def update_order_counts() -> DataFrame:
            deltas = checkpoint(compute_count_deltas(previous, batch))
            existing = self._counts.read_keys(deltas.select("route_id").distinct())
            self._counts.upsert(
                existing.unionByName(deltas)
                .groupBy(*PLAN_JOIN_KEY)
                .agg(*sum_columns(*ORDER_COUNTS)),
                batch_id,
            )
            return checkpoint(get_affected_routes(deltas, batch))

        _, affected_ids = run_concurrently(
            self._spark, [update_hourly_summary, update_order_counts]
        )
        [routes] = _filter_by_routes(
            affected_ids, inputs.received(before=before).routes
        )
        counts = join_plans(self._counts.read_keys(affected_ids), routes)
        self.table.upsert(
            score_routes(
                counts,
                self._hours.actuals(affected_ids, self._settings),
                self._settings,
            ),
            batch_id,
        )


class PartitionedScoreboard:
    """A scoreboard stored as Parquet and partitioned by ``route_date``, so individual days can be backfilled."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def read(self) -> DataFrame:
        """Read all partitions of the scoreboard."""
        return (
            self._spark.read.schema(to_ddl(SCOREBOARD_COLUMNS))
            .parquet(self._path)
            .select(*SCOREBOARD_COLUMNS)
        )

    def rebuild(
        self, inputs: Deliveries, settings: KpiSettings = DEFAULT_SETTINGS
    ) -> None:
        """Recompute the scoreboard and overwrite all partitions."""
        self._write(build_scoreboard(inputs, settings), "static")

    def backfill(
        self, inputs: Deliveries, first_day: date, last_day: date, settings: KpiSettings
    ) -> None:
        """Recompute the partitions in an inclusive date range, leaving all other partitions untouched.

        All orders, pings and defects of the routes planned in that range are included, regardless of their own dates.
        """
        in_range = F.col("route_date").between(first_day, last_day)
        route_ids = checkpoint(
            inputs.routes.where(in_range).select("route_id").distinct()
        )
        route_inputs = Deliveries(
            *_filter_by_routes(route_ids, inputs.orders, inputs.routes, inputs.pings),
            inputs.defects,
        )
        recomputed = checkpoint(
            build_scoreboard(route_inputs, settings).where(in_range)
        )
        self._write(recomputed, "dynamic")
        written_days = {
            str(row.route_date)
            for row in recomputed.select("route_date").distinct().collect()
        }
        for folder in glob_paths(self._spark, f"{self._path}/route_date=*"):
            day = folder.rpartition("=")[2]
            if str(first_day) <= day <= str(last_day) and day not in written_days:
                # Dynamic partition overwrite skips partitions with no output rows, so clear stale ones explicitly.
                get_overwrite_writer(
                    recomputed.drop("route_date").limit(0), folder
                ).parquet(folder)

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = get_overwrite_writer(
            df.hint("rebalance", "route_date"), self._path
        ).partitionBy("route_date")
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(self._path)


def compute_count_deltas(previous: Deliveries, batch: Deliveries) -> DataFrame:
    """Compute order count increments from a batch's orders and from earlier orders receiving their first defect."""
    batch_defect_ids = batch.defects.select("order_id").distinct()
    batch_order_ids = batch.orders.select("order_id").union(batch_defect_ids)
    prior_defect_ids = (
        prune_by_key_ranges(previous.defects, batch_order_ids, "order_id")
        .select("order_id")
        .distinct()
    )
    new_defect_ids = checkpoint(
        join_on(batch_defect_ids, prior_defect_ids, ["order_id"], "anti")
    )
    newly_defective = lookup_join(
        prune_by_key_ranges(previous.orders, new_defect_ids, "order_id"),
        new_defect_ids,
        ["order_id"],
        "semi",
    )
    return count_outcomes(
        with_order_flags(batch.orders, prior_defect_ids.union(batch_defect_ids)),
        PLAN_JOIN_KEY,
    ).unionByName(
        newly_defective.groupBy(*PLAN_JOIN_KEY).agg(F.count("*").alias("defective")),
        allowMissingColumns=True,
    )


def get_affected_routes(deltas: DataFrame, batch: Deliveries) -> DataFrame:
    """Return the distinct route ids, including null, with a new plan, ping or :func:`compute_count_deltas` row."""
    route_id_dfs = (df.select("route_id") for df in (deltas, batch.routes, batch.pings))
    return reduce(DataFrame.union, route_id_dfs).distinct()


def _filter_by_routes(route_ids: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    return [
        lookup_join(
            prune_by_key_ranges(df, route_ids, "route_id"),
            route_ids,
            ["route_id"],
            "semi",
        )
        for df in tables
    ]
