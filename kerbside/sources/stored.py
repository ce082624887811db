"""Parquet tables that are loaded idempotently in numbered batches.

Each batch is written to its own directory and becomes visible only once Spark has committed it. A partially
written batch is invisible and is overwritten on retry; a batch that is replayed after its commit is
skipped. Committed directories are immutable. Each table supports a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.joins import join_on
from kerbside.operators.skew import estimated_bytes
from kerbside.sources.ranges import KeyRanges, prune_by_key_ranges
from kerbside.sources.schemas import ColumnTypes, to_ddl
from kerbside.sources.storage import create_empty_df, exists, glob_paths

_BATCH_COLUMN = "batch"
_SEGMENT_COLUMN = "batches"
_TOMBSTONE_COLUMN = "removed"
# Regardless of the session config, clear any partial output of a failed attempt and write the _SUCCESS marker.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table, optionally partitioned within each batch."""

    spark: SparkSession
    path: str
    columns: ColumnTypes
    partition_by: Sequence[str] = ()

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = glob_paths(self.spark, f"{self._folder('*')}/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix(f"{_BATCH_COLUMN}="))
            for marker in markers
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless it is already committed."""
        if not exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS"):
            writer = (
                df.select(*self.columns)
                .write.partitionBy(*self.partition_by)
                .mode("overwrite")
            )
            writer.options(**_WRITE_OPTIONS).parquet(self._folder(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID below ``before``."""
        batch_ids = [
            batch_id
            for batch_id in self.batches()
            if before is None or batch_id < before
        ]
        return self.read_batches(batch_ids).drop(_BATCH_COLUMN)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with the batch ID in a ``batch`` column."""
        columns = {**self.columns, _BATCH_COLUMN: "bigint"}
        if not batch_ids:
            return create_empty_df(self.spark, to_ddl(columns))
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids)).select(*columns)

    def _folder(self, batch_id: int | str) -> str:
        return f"{self.path}/{_BATCH_COLUMN}={batch_id}"


class _Segment(NamedTuple):
    """One directory of a keyed table, holding the net changes of batches ``first`` through ``last``."""

    first: int
    last: int


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key. A key may have several rows.

    Each batch writes a segment with only the changed keys, sorted by key; on read, newer segments override older
    ones. Above ``max_folders`` segments, size-tiered compaction merges the newest. A large, old segment is thus
    rewritten only after a comparable volume of changes, and a lookup scans only the key ranges that it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: ColumnTypes,
        key: Sequence[str],
        max_folders: int = 16,
    ):
        self.columns = columns
        self.key = key
        self._spark = spark
        self._path = path
        self._max_folders = max_folders

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return max((segment.last for segment in self._runs()), default=-1)

    def has_applied(self, batch_id: int) -> bool:
        """Return whether this batch or a later one has been committed."""
        return batch_id <= self.last_batch()

    def read(self) -> DataFrame:
        """Read the current snapshot. Later batches do not affect the returned DataFrame."""
        return (
            self._net(self._runs())
            .where(~F.col(_TOMBSTONE_COLUMN))
            .select(*self.columns)
        )

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the current rows that match ``keys``, which must be distinct and include at least the first key column."""
        candidates = (
            self._net(self._runs(), keys)
            .where(~F.col(_TOMBSTONE_COLUMN))
            .select(*self.columns)
        )
        return join_on(candidates, keys, keys.columns, "semi")

    def upsert(
        self, df: DataFrame, batch_id: int, clear: DataFrame | None = None
    ) -> None:
        """Insert or replace the rows of every key in ``df``, and delete the keys in ``clear`` that are not in ``df``."""
        if self.has_applied(batch_id):
            return
        changes = df.select(*self.columns, F.lit(False).alias(_TOMBSTONE_COLUMN))
        if clear is not None:
            changes = changes.unionByName(
                clear.select(*self.key, F.lit(True).alias(_TOMBSTONE_COLUMN)),
                allowMissingColumns=True,
            )
        self._write(changes, _Segment(batch_id, batch_id))
        if len(segments := self._runs()) > self._max_folders:
            self._merge_newest(segments)

    def _merge_newest(self, segments: Sequence[_Segment]) -> None:
        sizes = [estimated_bytes(self._scan([segment])) for segment in segments]
        merge_count = next(
            (i for i in range(2, len(segments)) if sizes[i] > 2 * sum(sizes[:i])),
            len(segments),
        )
        compacted = self._net(segments[:merge_count]).where(
            ~F.col(_TOMBSTONE_COLUMN) | (merge_count < len(segments))
        )
        self._write(
            compacted.repartitionByRange(*self.key),
            _Segment(segments[merge_count - 1].first, segments[0].last),
        )

    def _net(
        self, segments: Sequence[_Segment], keys: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows and tombstones from its newest segment, optionally pruned to the ranges of ``keys``."""
        df = (
            self._scan(segments)
            if keys is None
            else prune_by_key_ranges(self._scan(segments), keys, self.key[0])
        )
        if len(segments) <= 1:
            return df.drop(_SEGMENT_COLUMN)
        is_oldest = (
            F.col(_SEGMENT_COLUMN) == f"{segments[-1].first}-{segments[-1].last}"
        )
        changed = df.where(~is_oldest).withColumn(
            _SEGMENT_COLUMN, F.substring_index(_SEGMENT_COLUMN, "-", 1).cast("long")
        )
        unchanged = join_on(
            df.where(is_oldest), changed.select(*self.key).distinct(), self.key, "anti"
        )
        if len(segments) > 2:
            latest_segments = changed.groupBy(*self.key).agg(
                F.max(_SEGMENT_COLUMN).alias(_SEGMENT_COLUMN)
            )
            changed = join_on(
                changed, latest_segments, [*self.key, _SEGMENT_COLUMN], "semi"
            )
        return unchanged.drop(_SEGMENT_COLUMN).union(changed.drop(_SEGMENT_COLUMN))

    def _runs(self) -> list[_Segment]:
        """List the committed segments that compaction has not superseded, newest first."""
        names = (
            directory.rpartition("=")[2]
            for directory in glob_paths(
                self._spark, f"{self._path}/{_SEGMENT_COLUMN}=*"
            )
        )
        active: list[_Segment] = []
        for segment in sorted(
            (_Segment(*map(int, name.split("-"))) for name in names),
            key=lambda s: (-s.last, s.first),
        ):
            if (not active or segment.last < active[-1].first) and exists(
                self._spark, f"{self._folder(segment)}/_SUCCESS"
            ):
                active.append(segment)
        return active

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        schema = to_ddl(
            {**self.columns, _TOMBSTONE_COLUMN: "boolean", _SEGMENT_COLUMN: "string"}
        )
        if not segments:
            return create_empty_df(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*map(self._folder, segments))
        )

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        writer = df.sortWithinPartitions(*self.key).write.mode("overwrite")
        writer.options(**_WRITE_OPTIONS).parquet(self._folder(segment))

    def _folder(self, segment: _Segment) -> str:
        return f"{self._path}/{_SEGMENT_COLUMN}={segment.first}-{segment.last}"


@dataclass(frozen=True)
class DatePartitionedLog:
    """An append-only table, partitioned by the date of its ``ts`` column and then by batch.

    A batch that is retried after a failure overwrites its own partitions.
    """

    spark: SparkSession
    path: str
    columns: ColumnTypes

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch. Rows with a null timestamp go to the ``day=none`` partition."""
        day = F.coalesce(F.to_date("ts").cast("string"), F.lit("none"))
        partitioned = df.select(
            *self.columns, day.alias("day"), F.lit(batch_id).alias(_BATCH_COLUMN)
        ).hint("rebalance", "day")
        writer = partitioned.sortWithinPartitions(
            "day", _BATCH_COLUMN, "ts"
        ).write.partitionBy("day", _BATCH_COLUMN)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan(self._days()).select(*self.columns)

    def read_during(self, time_ranges: KeyRanges, before: int) -> DataFrame:
        """Read the rows in ``time_ranges`` from batches below ``before``, without listing the files of other days."""
        date_ranges = [
            (str(low.date()), str(high.date())) for low, high in time_ranges.bounds
        ]
        date_ranges += [("none", "none")] * time_ranges.has_null
        days = [
            day
            for day in self._days()
            if any(start <= day <= end for start, end in date_ranges)
        ]
        return (
            self._scan(days)
            .where(time_ranges.contain("ts") & (F.col(_BATCH_COLUMN) < before))
            .select(*self.columns)
        )

    def _days(self) -> list[str]:
        return [
            directory.rpartition("=")[2]
            for directory in glob_paths(self.spark, f"{self.path}/day=*")
        ]

    def _scan(self, days: Sequence[str]) -> DataFrame:
        schema = to_ddl({**self.columns, "day": "string", _BATCH_COLUMN: "bigint"})
        if not days:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/day={day}" for day in days))


def filter_to_batch_dates(
    stored_df: DataFrame, batch_df: DataFrame, date_column: str
) -> DataFrame:
    """Filter a table to the values of ``date_column``, including null, that occur in a batch.

    A batch has few dates, and passing them as literals lets Spark prune the other partitions before any shuffle.
    """
    dates = [
        row[date_column] for row in batch_df.select(date_column).distinct().collect()
    ]
    is_batch_date = (
        F.col(date_column)
        .cast("string")
        .isin(*(date.isoformat() for date in dates if date))
    )
    return stored_df.where(
        is_batch_date | F.col(date_column).isNull() if None in dates else is_batch_date
    )
