"""Streaming jobs over the order and defect streams."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.numbers import percent
from kerbside.functions.times import hour_start
from kerbside.kpis.orders import is_on_time
from kerbside.operators.skew import deterministic_salt, get_shuffle_partitions
from kerbside.sources.schemas import TIMESTAMP_TYPE
from kerbside.sources.storage import glob_paths, write_file
from kerbside.sources.stored import AppendOnlyTable, KeyedTable
from kerbside.streaming.job import StatefulStreamJob, with_event_time


class HourlyOtd(StatefulStreamJob):
    """Compute the on-time delivery rate per station and delivery hour.

    There is no watermark, so late data is never dropped; the state is two counts per station and hour.
    """

    sources = ("delivery_orders",)
    output_mode = "update"
    _COLUMNS = {
        "station_id": "string",
        "hour_start": TIMESTAMP_TYPE,
        "delivered": "bigint",
        "on_time": "bigint",
        "otd_pct": "double",
        "below_target": "boolean",
    }

    def __init__(self, spark: SparkSession, folder: str, target_pct: float = 95):
        super().__init__(spark, folder)
        self._target_pct = target_pct
        self._hours = KeyedTable(
            spark, f"{folder}/hours", self._COLUMNS, ["station_id", "hour_start"]
        )

    def transform(self, orders: DataFrame) -> DataFrame:
        return (
            orders.where(F.col("delivered_at").isNotNull())
            .groupBy("station_id", hour_start("delivered_at").alias("hour_start"))
            .agg(
                F.count("*").alias("delivered"),
                F.count_if(is_on_time()).alias("on_time"),
            )
            .withColumn("otd_pct", percent("on_time", "delivered"))
            .withColumn(
                "below_target",
                F.col("on_time") * 100 < F.col("delivered") * self._target_pct,
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()


class DefectsWithOrders(StatefulStreamJob):
    """Join each defect to every record of its order that arrives within ``max_wait`` before or after it.

    The join is salted so that a hot order ID cannot skew one task's state: orders are spread across salt
    buckets, and the far fewer defects are replicated to every bucket. The bucket count scales with the square
    root of the shuffle partition count, balancing skew against replication, and is fixed at the job's first start.
    """

    sources = ("delivery_orders", "defects")
    has_watermark = True
    _COLUMNS = {
        "order_id": "string",
        "route_id": "string",
        "station_id": "string",
        "carrier_id": "string",
        "defect_type": "string",
        "created_at": TIMESTAMP_TYPE,
    }
    # Watermark delay: how far out of order the loader's arrival timestamps may be.
    _DISORDER = timedelta(hours=1)

    def __init__(
        self, spark: SparkSession, folder: str, max_wait: timedelta = timedelta(days=14)
    ):
        super().__init__(spark, folder)
        self._max_wait = max_wait
        self._pairs = AppendOnlyTable(spark, f"{folder}/pairs", self._COLUMNS)

    def transform(self, orders: DataFrame, defects: DataFrame) -> DataFrame:
        orders, defects = (
            with_event_time(
                stream.where(F.col("order_id").isNotNull()),
                "received_at",
                self._DISORDER,
                event_time_col,
            )
            for stream, event_time_col in (
                (orders, "order_arrival"),
                (defects, "defect_arrival"),
            )
        )
        num_buckets = self._lanes()
        salt = F.pmod(
            deterministic_salt("route_id", "received_at"), F.lit(num_buckets)
        ).cast("int")
        salted_orders = orders.select(
            "order_id",
            "route_id",
            "station_id",
            "carrier_id",
            "order_arrival",
            salt.alias("lane"),
        )
        replicated_defects = defects.select(
            F.col("order_id").alias("defect_order_id"),
            "defect_type",
            "created_at",
            "defect_arrival",
            F.explode(F.lit(list(range(num_buckets)))).alias("defect_lane"),
        )
        # Use seconds, because adding days to a timestamp follows daylight saving in the session time zone.
        arrival = F.col("order_arrival")
        tolerance = F.make_interval(secs=F.lit(self._max_wait.total_seconds()))
        join_conditions = [
            F.col("order_id") == F.col("defect_order_id"),
            F.col("lane") == F.col("defect_lane"),
            F.col("defect_arrival").between(arrival - tolerance, arrival + tolerance),
        ]
        return salted_orders.join(replicated_defects, join_conditions).select(
            *self._COLUMNS
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._pairs.append(batch, batch_id)

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _lanes(self) -> int:
        for marker_path in glob_paths(self.spark, f"{self.folder}/lanes=*"):
            return int(marker_path.rpartition("=")[2])
        num_buckets = math.isqrt(8 * get_shuffle_partitions(self.spark))
        write_file(self.spark, f"{self.folder}/lanes={num_buckets}")
        return num_buckets
