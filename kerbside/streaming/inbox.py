"""Ingest raw partner files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.joins import join_on
from kerbside.plans.inbox import InboxTables
from kerbside.sources.schemas import FEEDS
from kerbside.sources.stored import AppendOnlyTable
from kerbside.streaming.job import StreamJob, build_file_stream_reader


class InboxLoader(StreamJob):
    """Load each file once, deduplicating on feed and body no matter how late a duplicate arrives.

    Files are tracked by SHA-256 digest in a ledger table rather than in streaming state, because the
    entries must never expire. Comparing digests also avoids shuffling the file bodies.
    """

    sources = ("inbox_files",)
    _DELIVERY = ("feed", "digest")
    _LEDGER_COLUMNS = {
        "feed": "string",
        "digest": "string",
        "files": "bigint",
        "loaded_file_id": "bigint",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._ledger = AppendOnlyTable(spark, f"{folder}/ledger", self._LEDGER_COLUMNS)
        self.tables = InboxTables(spark, f"{folder}/tables")

    def transform(self, files: DataFrame) -> DataFrame:
        return files.withColumn("digest", F.sha2("body", 256))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        unique_files = batch.groupBy(*self._DELIVERY).agg(
            F.count("*").alias("files"), F.min("file_id").alias("file_id")
        )
        already_loaded = self._ledger.read(before=batch_id).where(
            F.col("loaded_file_id").isNotNull()
        )
        joined = join_on(
            unique_files, already_loaded.drop("files"), self._DELIVERY, "left"
        )
        file_id_to_load = F.when(F.col("loaded_file_id").isNull(), F.col("file_id"))
        self._ledger.append(
            joined.withColumn("loaded_file_id", file_id_to_load), batch_id
        )
        new_file_ids = self._ledger.read_batches([batch_id]).select(
            F.col("loaded_file_id").alias("file_id")
        )
        self.tables.load(batch.join(new_file_ids, "file_id", "semi"), batch_id)

    def read(self) -> DataFrame:
        """Return per-feed counts of received and skipped files, and of accepted and quarantined lines."""
        combined = self._ledger.read().unionByName(
            self.tables.quarantine().select("feed", F.lit(False).alias("is_accepted")),
            allowMissingColumns=True,
        )
        for feed in FEEDS:
            accepted = self.tables.rows(feed).select(
                F.lit(feed.name).alias("feed"), F.lit(True).alias("is_accepted")
            )
            combined = combined.unionByName(accepted, allowMissingColumns=True)
        return combined.groupBy("feed").agg(
            F.sum("files").alias("files"),
            (F.sum("files") - F.count("loaded_file_id")).alias("skipped_files"),
            F.count_if("is_accepted").alias("accepted"),
            F.count_if(~F.col("is_accepted")).alias("rejected"),
        )


class InboxFolderLoader(InboxLoader):
    """An :class:`InboxLoader` that reads CSV files directly. ``paths`` maps each ``file_id`` to its source path."""

    _FILE_SCHEMA = (
        "path string, modificationTime timestamp, length long, content binary"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.paths = AppendOnlyTable(
            spark, f"{folder}/paths", {"file_id": "bigint", "path": "string"}
        )

    def watch(
        self, landing_dir: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start a streaming query over files arriving at ``<landing_dir>/<feed>/<name>``."""
        reader = build_file_stream_reader(
            self.spark, self._FILE_SCHEMA, max_files
        ).format("binaryFile")
        files = reader.load(f"{landing_dir}/*").select(
            F.xxhash64("path").alias("file_id"),
            F.split_part("path", F.lit("/"), F.lit(-2)).alias("feed"),
            F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
            "path",
        )
        return self.start(files, every=every)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.paths.append(batch, batch_id)
        super().store(batch, batch_id)
