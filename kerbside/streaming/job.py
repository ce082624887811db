"""Base classes and helpers for streaming jobs: sources, checkpoints, event time and historical replay."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from kerbside.functions.times import to_instant
from kerbside.operators.skew import PARTITIONS_SETTING, estimate_partitions
from kerbside.sources.arrivals import DEFAULT_BATCHES, split_arrival_periods
from kerbside.sources.schemas import TABLE_SCHEMAS, to_ddl
from kerbside.sources.storage import cached, new_workspace_path, temporary_workspace
from kerbside.sources.tables import read_table, received

_QUERY_START_LOCK = threading.Lock()
_PROGRESS_SECONDS = 10


def build_file_stream_reader(
    spark: SparkSession, schema: str, max_files: int | None = None
) -> DataStreamReader:
    """Build a file stream reader with an explicit schema, limited to ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(schema)
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def with_event_time(
    stream: DataFrame, time_col: str, delay: timedelta, event_time_col: str
) -> DataFrame:
    """Derive ``event_time_col`` from the wall-clock column ``time_col`` and set a watermark of ``delay`` on it."""
    return stream.withColumn(event_time_col, to_instant(time_col)).withWatermark(
        event_time_col, f"{delay.total_seconds()} seconds"
    )


class StreamJob(ABC):
    """A streaming query and the tables it maintains, all stored under one directory.

    On restart, Spark retries the unfinished micro-batch with the same batch ID, and the tables skip
    batch IDs they have already applied. These idempotent writes give exactly-once results.

    Attributes:
        has_watermark: Whether the job evicts state as arrival time advances. If so, it must read all available
            files in one micro-batch, since one file could advance the watermark past another that landed with it.
    """

    sources: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"
    has_watermark: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, given one stream per table in ``sources``."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def finish(self) -> None:
        """Finalise any pending results once the sources have permanently ended."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``; if omitted, process the available data and stop."""
        trigger: Mapping[str, object] = (
            {"processingTime": every} if every else {"availableNow": True}
        )
        return (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._process)
            .start()
        )

    def watch(
        self, landing_dir: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Call :meth:`start` on Parquet files arriving in ``<landing_dir>/<table>``, up to ``max_files`` per batch."""
        if max_files and self.has_watermark:
            raise ValueError(
                f"{type(self).__name__} keeps a watermark, and would lose rows under a limit on files"
            )
        streams = (
            build_file_stream_reader(
                self.spark, to_ddl(TABLE_SCHEMAS[table]), max_files
            ).parquet(f"{landing_dir}/{table}")
            for table in self.sources
        )
        return self.start(*streams, every=every)

    def wait_for(self, query: StreamingQuery) -> None:
        """Block until the query terminates.

        Raises:
            RuntimeError: Files landed far out of arrival order and the watermark dropped their rows. The files
                remain in the landing directory, so rerunning with a new job directory ingests them all.
        """
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(_PROGRESS_SECONDS)
            state_operators = (
                operator
                for progress in query.recentProgress
                for operator in progress.stateOperators
            )
            if self.has_watermark and any(
                operator.numRowsDroppedByWatermark for operator in state_operators
            ):
                query.stop()
                raise RuntimeError(
                    f"Rows landed out of arrival order and are missing from {self.folder}"
                )

    @classmethod
    def replay(
        cls, spark: SparkSession, tables_dir: str, num_batches: int = DEFAULT_BATCHES
    ) -> DataFrame:
        """Replay ``tables_dir`` through a new job in arrival order, resuming from its checkpoint for each batch."""
        job = cls(spark, new_workspace_path(spark, cls.__name__))
        history = {table: read_table(spark, tables_dir, table) for table in cls.sources}
        with temporary_workspace(spark, "landing") as landing_dir:
            for period in split_arrival_periods(list(history.values()), num_batches):
                for table, df in history.items():
                    received(df, *period).write.mode("append").parquet(
                        f"{landing_dir}/{table}"
                    )
                with _scoped_shuffle_partitions(*history.values()):
                    query = job.watch(landing_dir)
                job.wait_for(query)
        job.finish()
        return job.read()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self.store(batch, batch_id)


class StatefulStreamJob(StreamJob):
    """A job whose ``transform`` is stateful, such as a streaming aggregation or a stream-stream join.

    Spark updates the state store as a micro-batch is evaluated. Each batch is therefore materialised exactly
    once into a cache, whether ``store`` then reads it several times or, on a retry, not at all.
    """

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # The extra column hides the sort order of an aggregated batch, which Spark 4.1 fails to cache.
        with cached(batch.withColumn("_batch_id", F.lit(batch_id))) as cached_batch:
            if not cached_batch.isEmpty():
                self.store(cached_batch.drop("_batch_id"), batch_id)


@contextmanager
def _scoped_shuffle_partitions(*tables: DataFrame) -> Iterator[None]:
    """Temporarily size shuffle partitions to fit ``tables``, for a query started inside this block.

    Each state partition writes its own files in every micro-batch, and a query reads the partition
    count from the session config when it starts.
    """
    conf = tables[0].sparkSession.conf
    with _QUERY_START_LOCK:
        original_partitions = conf.get(PARTITIONS_SETTING)
        conf.set(PARTITIONS_SETTING, estimate_partitions(*tables))
        try:
            yield
        finally:
            conf.set(PARTITIONS_SETTING, original_partitions)
