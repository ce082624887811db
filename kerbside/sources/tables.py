"""Readers for the delivery network's Parquet tables, each stored as ``<tables_dir>/<name>.parquet``."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.times import timestamp_ntz_literal
from kerbside.sources.schemas import TABLE_SCHEMAS, to_ddl


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids schema inference from the Parquet footers."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{tables_dir}/{name}.parquet"
    )


def received(
    df: DataFrame, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Filter on ``received_at`` from ``since`` (inclusive) to ``before`` (exclusive). None means unbounded."""
    if since is not None:
        df = df.where(F.col("received_at") >= timestamp_ntz_literal(since))
    if before is not None:
        df = df.where(F.col("received_at") < timestamp_ntz_literal(before))
    return df


class Deliveries(NamedTuple):
    """The four input tables of the scoreboard."""

    orders: DataFrame
    routes: DataFrame
    pings: DataFrame
    defects: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> Deliveries:
        """Read the input tables from ``tables_dir``."""
        table_names = ("delivery_orders", "routes", "gps_logs", "defects")
        return cls(*(read_table(spark, tables_dir, name) for name in table_names))

    def received(
        self, since: datetime | None = None, before: datetime | None = None
    ) -> Deliveries:
        """Filter every input to the rows received in the given period."""
        return Deliveries(*(received(df, since, before) for df in self))
