"""Streaming jobs over the GPS stream."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.numbers import to_flag, percent, sum_columns
from kerbside.functions.times import epoch_seconds, from_instant
from kerbside.kpis.actuals import ACTUALS_COLUMNS
from kerbside.kpis.settings import DEFAULT_SETTINGS, KpiSettings
from kerbside.operators.latest import get_max_row_per_key
from kerbside.plans.route_hours import HourlyRouteSummary
from kerbside.sources.ranges import KeyRanges
from kerbside.sources.schemas import GPS, TABLE_SCHEMAS, TIMESTAMP_TYPE
from kerbside.sources.storage import cached, checkpoint, run_concurrently
from kerbside.sources.stored import AppendOnlyTable, KeyedTable, DatePartitionedLog
from kerbside.streaming.job import StatefulStreamJob, StreamJob, with_event_time
from kerbside.tracks.pings import (
    is_engine_on,
    is_idling,
    filter_geolocated_pings,
    filter_timed_pings,
)


class LiveRouteActuals(StreamJob):
    """Maintain each route's actual times, idle time and distance, including late and out-of-order pings.

    Pings are stored in a date-partitioned log and re-read only for the hours affected by a late ping.
    """

    sources = ("gps_logs",)

    def __init__(
        self, spark: SparkSession, folder: str, settings: KpiSettings = DEFAULT_SETTINGS
    ):
        super().__init__(spark, folder)
        self._settings = settings
        self._log = DatePartitionedLog(
            spark, f"{folder}/pings", TABLE_SCHEMAS["gps_logs"]
        )
        self._hours = HourlyRouteSummary(spark, f"{folder}/route_hours")
        self._actuals = KeyedTable(
            spark, f"{folder}/actuals", ACTUALS_COLUMNS, ["route_id"]
        )

    def transform(self, pings: DataFrame) -> DataFrame:
        return pings.where(F.col("route_id").isNotNull())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.update(
            batch,
            lambda time_ranges: self._log.read_during(time_ranges, before=batch_id),
            batch_id,
        )
        actuals = self._hours.actuals(
            checkpoint(batch.select("route_id").distinct()), self._settings
        )
        writes = [
            partial(self._log.append, batch, batch_id),
            partial(self._actuals.upsert, actuals, batch_id),
        ]
        run_concurrently(self.spark, writes)

    def read(self) -> DataFrame:
        return self._actuals.read()


class PingDedup(StreamJob):
    """Deduplicate re-sent pings. Pings that have no timestamp or arrive too late are quarantined in ``set_aside``.

    Each batch is compared with the stored pings in the same time ranges, so no watermark can drop rows.
    Duplicates are partially aggregated before the shuffle, so a heavily repeated ping causes no skew.
    As in the archive, 0.0 and -0.0 compare equal, and the first occurrence's representation is kept.
    """

    sources = ("gps_logs",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: timedelta = timedelta(hours=72),
    ):
        super().__init__(spark, folder)
        self._max_delay = max_delay
        self._pings = DatePartitionedLog(spark, f"{folder}/pings", GPS.columns)
        self.set_aside = AppendOnlyTable(
            spark, f"{folder}/set_aside", TABLE_SCHEMAS["gps_logs"]
        )

    def transform(self, pings: DataFrame) -> DataFrame:
        return pings.withColumn(
            "is_accepted", _arrived_within(self._max_delay).eqNullSafe(True)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        accepted = batch.where("is_accepted")
        existing = self._pings.read_during(
            KeyRanges.covering(accepted, "ts"), before=batch_id
        )
        double_aliases = {
            name: f"first_{name}"
            for name, dtype in GPS.columns.items()
            if dtype == "double"
        }
        grouped = accepted.unionByName(existing, allowMissingColumns=True).groupBy(
            *GPS.columns
        )
        first_values = (
            F.min_by(name, "seq").alias(alias) for name, alias in double_aliases.items()
        )
        deduplicated = grouped.agg(
            F.max(F.col("is_accepted").isNull()).alias("is_held"), *first_values
        )
        new_pings = deduplicated.where(~F.col("is_held")).withColumns(
            {name: F.col(alias) for name, alias in double_aliases.items()}
        )
        self._pings.append(new_pings, batch_id)
        self.set_aside.append(batch.where(~F.col("is_accepted")), batch_id)

    def read(self) -> DataFrame:
        return self._pings.read()


class IdleAlerts(StatefulStreamJob):
    """Alert on excessive idling per route in sliding one-hour windows. Later pings in a window can retract its alert."""

    sources = ("gps_logs",)
    output_mode = "update"
    has_watermark = True
    _COLUMNS = {
        "route_id": "string",
        "window_start": TIMESTAMP_TYPE,
        "engine_pings": "bigint",
        "idle_pings": "bigint",
        "idle_ratio_pct": "double",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_idle_ratio: float = 0.25,
        min_pings: int = 5,
        max_delay: timedelta = timedelta(hours=2),
    ):
        super().__init__(spark, folder)
        self._max_idle_share = max_idle_ratio
        self._min_pings = min_pings
        self._max_delay = max_delay
        self._alerts = KeyedTable(
            spark, f"{folder}/alerts", self._COLUMNS, ["route_id", "window_start"]
        )

    def transform(self, pings: DataFrame) -> DataFrame:
        engine_on_pings = filter_timed_pings(pings).where(
            is_engine_on() & _arrived_within(self._max_delay)
        )

        def with_watermark_on(time_col: str) -> DataFrame:
            events = with_event_time(
                engine_on_pings, time_col, self._max_delay, "moment"
            )
            return events.select("route_id", is_idling().alias("idles"), "moment")

        # Spark uses the minimum of the two watermarks. The arrival-time stream adds no rows, but
        # prevents a future-dated ping from closing every open window.
        arrival_watermark_stream = with_watermark_on("received_at").where(
            F.col("moment").isNull()
        )
        return (
            with_watermark_on("ts")
            .union(arrival_watermark_stream)
            .groupBy("route_id", F.window("moment", "60 minutes", "15 minutes"))
            .agg(
                F.count("*").alias("engine_pings"),
                F.count_if("idles").alias("idle_pings"),
            )
            .withColumn("window_start", from_instant("window.start"))
            .withColumn("idle_ratio_pct", percent("idle_pings", "engine_pings"))
            .where(
                (F.col("engine_pings") >= self._min_pings) & (F.col("idle_pings") > 0)
            )
            .select(*self._COLUMNS)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        alerts = batch.where(
            F.col("idle_pings") > F.col("engine_pings") * self._max_idle_share
        )
        self._alerts.upsert(alerts, batch_id, clear=batch)

    def read(self) -> DataFrame:
        return self._alerts.read()


class TrackingSessions(StreamJob):
    """Sessionise each route's pings into periods of continuous tracking; gaps between sessions indicate signal loss.

    Spark's session windows emit a session only after it closes. This job merges each batch into the stored
    sessions of its routes instead, so open sessions are visible and a late ping can merge two sessions.
    """

    sources = ("gps_logs",)
    _COLUMNS = {
        "route_id": "string",
        "first_ts": TIMESTAMP_TYPE,
        "last_ts": TIMESTAMP_TYPE,
        "pings": "bigint",
        "engine_pings": "bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = timedelta(minutes=15),
        max_delay: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, folder)
        self._max_gap = max_gap
        self._max_delay = max_delay
        self._sessions = KeyedTable(
            spark, f"{folder}/sessions", self._COLUMNS, ["route_id"]
        )

    def transform(self, pings: DataFrame) -> DataFrame:
        return (
            filter_timed_pings(pings)
            .where(_arrived_within(self._max_delay))
            .select(
                "route_id",
                F.col("ts").alias("first_ts"),
                F.col("ts").alias("last_ts"),
                F.lit(1).alias("pings"),
                to_flag(is_engine_on()).alias("engine_pings"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Pings in the same time bucket of length max_gap always share a session. Pre-aggregating by
        # bucket reduces a route to a few rows per hour, however many pings it has.
        time_bucket = F.floor(epoch_seconds("first_ts") / self._max_gap.total_seconds())
        route_window = Window.partitionBy("route_id").orderBy("first_ts")
        session_timeout = F.max("last_ts").over(
            route_window.rowsBetween(Window.unboundedPreceding, -1)
        ) + F.lit(self._max_gap)
        with cached(self._merged(batch, time_bucket)) as bucketed:
            existing_sessions = self._sessions.read_keys(
                bucketed.select("route_id").distinct()
            )
            intervals = existing_sessions.unionByName(bucketed).withColumn(
                "opens", to_flag(F.col("first_ts") > session_timeout)
            )
            self._sessions.upsert(
                self._merged(intervals, F.sum("opens").over(route_window)), batch_id
            )

    def read(self) -> DataFrame:
        return self._sessions.read()

    def _merged(self, intervals: DataFrame, group_id: Column) -> DataFrame:
        return (
            intervals.withColumn("number", group_id)
            .groupBy("route_id", "number")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                *sum_columns("pings", "engine_pings"),
            )
            .select(*self._COLUMNS)
        )


class LastPositions(StatefulStreamJob):
    """Maintain each route's last known position. A late-arriving older ping never overwrites a newer one."""

    sources = ("gps_logs",)
    output_mode = "update"
    _COLUMNS = {
        name: TABLE_SCHEMAS["gps_logs"][name]
        for name in ("route_id", "seq", "ts", "lat", "lon", "idle_flag", "engine_on")
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._positions = KeyedTable(
            spark, f"{folder}/positions", self._COLUMNS, ["route_id"]
        )

    def transform(self, pings: DataFrame) -> DataFrame:
        return get_max_row_per_key(
            filter_geolocated_pings(pings).select(*self._COLUMNS),
            ["route_id"],
            ["ts", "seq"],
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._positions.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self._positions.read()


def _arrived_within(max_delay: timedelta) -> Column:
    return F.col("received_at") <= F.col("ts") + F.lit(max_delay)
