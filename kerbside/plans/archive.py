"""Deduplicated archive of GPS pings, partitioned by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources.schemas import GPS, TABLE_SCHEMAS, to_ddl
from kerbside.sources.storage import create_empty_df, exists
from kerbside.sources.stored import AppendOnlyTable, filter_to_batch_dates

_ARCHIVE_COLUMNS = {**TABLE_SCHEMAS["gps_logs"], "log_date": "date", "batch": "bigint"}


class PingArchive:
    """Parquet table partitioned by ``log_date``, with a quarantine for pings missing a route ID or timestamp."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = f"{folder}/pings"
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", TABLE_SCHEMAS["gps_logs"]
        )

    def load(self, pings: DataFrame, batch_id: int) -> None:
        """Insert the pings that are not already in the archive.

        Only the date partitions present in the batch are read. Each batch writes its own subpartition per
        date, so retrying an interrupted load just overwrites them. The quarantine is written last and acts
        as the batch's commit marker.
        """
        if batch_id in self.quarantine.batches():
            return
        is_valid = F.col("route_id").isNotNull() & F.col("ts").isNotNull()
        valid_pings = pings.where(is_valid).withColumn("log_date", F.to_date("ts"))
        existing_pings = filter_to_batch_dates(
            self.read(), valid_pings, "log_date"
        ).where(F.col("batch") != batch_id)
        new_pings = (
            valid_pings.unionByName(existing_pings, allowMissingColumns=True)
            .groupBy(*GPS.columns, "log_date")
            .agg(*(F.min(name).alias(name) for name in ("seq", "received_at", "batch")))
            .where(F.col("batch").isNull())
            .withColumn("batch", F.lit(batch_id))
        )
        writer = (
            new_pings.select(*_ARCHIVE_COLUMNS)
            .hint("rebalance", "log_date")
            .write.partitionBy("log_date", "batch")
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._path
        )
        self.quarantine.append(pings.where(~is_valid), batch_id)

    def read(self) -> DataFrame:
        """Return all archived pings."""
        if not exists(self._spark, self._path):
            return create_empty_df(self._spark, to_ddl(_ARCHIVE_COLUMNS))
        return self._spark.read.schema(to_ddl(_ARCHIVE_COLUMNS)).parquet(self._path)

    def daily_totals(self) -> DataFrame:
        """Return the ping count, distinct route count and first and last timestamps for each date."""
        return (
            self.read()
            .groupBy("log_date")
            .agg(
                F.count("*").alias("pings"),
                F.count_distinct("route_id").alias("routes"),
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
            )
        )
