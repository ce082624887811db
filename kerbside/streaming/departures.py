"""Warnings for planned routes that have no GPS pings well after their planned start."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.times import timestamp_ntz_literal
from kerbside.plans.history import PlanHistory
from kerbside.sources.schemas import TABLE_SCHEMAS, TIMESTAMP_TYPE
from kerbside.sources.storage import checkpoint, create_empty_df
from kerbside.sources.stored import KeyedTable
from kerbside.streaming.job import StreamJob


class MissedDepartures(StreamJob):
    """Emit one warning per plan version that is active ``grace`` after its start with no ping received for its route.

    A version is evaluated once both streams have passed that deadline, ``due_at``, or have ended. A later ping
    populates ``first_heard_at`` but does not clear the warning. Late data is never dropped: a route is
    re-evaluated whenever its plans or its first ping change.
    """

    sources = ("routes", "gps_logs")
    _COLUMNS = {
        "route_id": "string",
        "due_at": TIMESTAMP_TYPE,
        "station_id": "string",
        "driver_id": "string",
        "first_heard_at": TIMESTAMP_TYPE,
    }

    def __init__(
        self, spark: SparkSession, folder: str, grace: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self._grace = grace
        self._plans = PlanHistory(spark, f"{folder}/plans")
        self._heard = KeyedTable(
            spark,
            f"{folder}/heard",
            {"route_id": "string", "first_heard_at": TIMESTAMP_TYPE},
            ["route_id"],
        )
        self._clocks = KeyedTable(
            spark,
            f"{folder}/clocks",
            {"is_plan": "boolean", "reached": TIMESTAMP_TYPE},
            ["is_plan"],
        )
        self._warnings = KeyedTable(
            spark, f"{folder}/warnings", self._COLUMNS, ["route_id"]
        )

    def transform(self, routes: DataFrame, pings: DataFrame) -> DataFrame:
        ping_arrivals = pings.select(
            "route_id", "received_at", F.lit(False).alias("is_plan")
        )
        return routes.withColumn("is_plan", F.lit(True)).unionByName(
            ping_arrivals, allowMissingColumns=True
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. Stream progress is committed last, so a retried batch sees its previous values."""
        if self._clocks.has_applied(batch_id):
            return
        arrivals = batch.groupBy("is_plan", "route_id")
        arrivals = checkpoint(
            arrivals.agg(
                F.min("received_at").alias("first"),
                F.max("received_at").alias("reached"),
            )
        )
        self._plans.merge(
            batch.where("is_plan").select(*TABLE_SCHEMAS["routes"]), batch_id
        )

        first_pings = (
            arrivals.where(~F.col("is_plan")).select("route_id", "first").dropna()
        )
        joined = first_pings.join(
            self._heard.read_keys(first_pings.select("route_id")), "route_id", "left"
        )
        updates = joined.where("first_heard_at IS NULL OR first < first_heard_at")
        self._heard.upsert(
            updates.withColumn("first_heard_at", F.col("first")), batch_id
        )

        previous_progress = self._clocks.read()
        progress = previous_progress.union(arrivals.select(*previous_progress.columns))
        progress = progress.groupBy("is_plan").agg(F.max("reached").alias("reached"))
        self._judge(
            arrivals.select("route_id"),
            _min_stream_time(previous_progress),
            _min_stream_time(progress),
            2 * batch_id,
        )
        self._clocks.upsert(progress, batch_id)

    def finish(self) -> None:
        """Evaluate all plan versions due up to the latest arrival time in either stream."""
        progress = self._clocks.read()
        if last_arrival := progress.agg(F.max("reached")).first()[0]:
            empty_routes = create_empty_df(self.spark, "route_id string")
            write_id = 2 * self._clocks.last_batch() + 1
            self._judge(
                empty_routes,
                _min_stream_time(progress),
                last_arrival + timedelta.resolution,
                write_id,
            )

    def read(self) -> DataFrame:
        return self._warnings.read()

    def _judge(
        self, updated_routes: DataFrame, start: datetime, end: datetime, write_id: int
    ) -> None:
        """Recompute warnings due before ``end`` for updated routes and routes that became due since ``start``."""
        newly_due = F.col("planned_start").between(
            *(
                timestamp_ntz_literal(bound) - F.lit(self._grace)
                for bound in (start, end)
            )
        )
        routes = checkpoint(
            self._plans.table.read()
            .where(newly_due)
            .select("route_id")
            .union(updated_routes)
            .distinct()
        )
        versions = self._plans.table.read_keys(routes).withColumn(
            "due_at", F.col("planned_start") + F.lit(self._grace)
        )
        active_versions = versions.where(
            "valid_from <= due_at AND (valid_to IS NULL OR valid_to > due_at)"
        )
        due_versions = active_versions.where(
            F.col("due_at") < timestamp_ntz_literal(end)
        )
        due_versions = due_versions.join(
            self._heard.read_keys(routes), "route_id", "left"
        )
        self._warnings.upsert(
            due_versions.where("first_heard_at IS NULL OR first_heard_at > due_at"),
            write_id,
            clear=routes,
        )


def _min_stream_time(progress: DataFrame) -> datetime:
    stream_times = [row.reached for row in progress.collect()]
    return min(stream_times) if len(stream_times) == 2 else datetime.min
