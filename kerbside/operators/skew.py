"""Detect skewed groups that are too large for a single task.

Sizes are estimated from a small sample of the key columns. The estimate only affects how work is
distributed across tasks: every row is processed, and results do not depend on which groups are detected.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
GROUP_ROWS_SETTING = "spark.kerbside.maxGroupRows"
DEFAULT_GROUP_ROWS = 100_000

# Expected sample count for a group at the size limit, which estimates its size to within about 7%.
_SAMPLED_ROWS_AT_LIMIT = 200
# Each split is a quarter of the limit, or larger if that would give more than four splits per shuffle partition.
_SPLITS_AT_LIMIT = 4
_SPLITS_PER_PARTITION = 4
# Compressed Parquet sizes: a typical row, and the minimum and maximum input per task.
_STORED_BYTES_PER_ROW = 16
_MIN_TASK_BYTES = 64 * 2**10
_MAX_TASK_BYTES = 16 * 2**20


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(PARTITIONS_SETTING))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, based on file sizes. Does not trigger a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to skip skew detection."""
    return (
        estimated_bytes(rows)
        <= get_max_group_rows(rows.sparkSession) * _STORED_BYTES_PER_ROW
    )


def estimate_partitions(*dfs: DataFrame) -> int:
    """Estimate the partition count for a shuffle that Spark cannot resize at runtime, or whose rows are expensive.

    Aims to use all cores and keep tasks small, capped at the session's shuffle partition setting.
    """
    spark = dfs[0].sparkSession
    total_bytes = sum(map(estimated_bytes, dfs))
    parallelism = min(
        total_bytes // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return min(
        max(parallelism, total_bytes // _MAX_TASK_BYTES, 2),
        get_shuffle_partitions(spark),
    )


def group_hash(keys: Sequence[str]) -> Column:
    """Hash the group keys. Collisions are harmless: colliding groups are just split the same way."""
    return F.xxhash64(*keys)


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Return a sample just large enough to detect groups that exceed :func:`get_max_group_rows`."""
    return rows.sample(
        fraction=min(
            1.0, _SAMPLED_ROWS_AT_LIMIT / get_max_group_rows(rows.sparkSession)
        ),
        seed=0,
    )


@dataclass(frozen=True)
class SkewedGroups:
    """The skewed groups to split, identified by :func:`group_hash`, with their sampled row counts."""

    keys: Sequence[str]
    sampled_rows: Mapping[int, int] = field(default_factory=dict)
    sampled_rows_per_piece: int = 1

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> SkewedGroups:
        """Detect skewed groups in one pass over the key columns."""
        return (
            cls(keys)
            if fits_one_task(rows)
            else cls.in_sample(sample_for_skew(rows.select(*keys)), keys)
        )

    @classmethod
    def in_sample(cls, sample: DataFrame, keys: Sequence[str]) -> SkewedGroups:
        """Detect skewed groups in a sample from :func:`sample_for_skew`.

        A group smaller than half an average shuffle partition gains nothing from splitting, regardless of
        its row count. There are therefore at most two skewed groups per partition.
        """
        limit = min(_SAMPLED_ROWS_AT_LIMIT, get_max_group_rows(sample.sparkSession))
        num_partitions = get_shuffle_partitions(sample.sparkSession)
        group_sizes = (
            sample.select(group_hash(keys).alias("group"))
            .rollup("group")
            .count()
            .where(F.col("count") > limit)
        )
        largest_groups = dict(
            group_sizes.orderBy(F.desc("count")).take(2 * num_partitions + 1)
        )
        half_partition_rows = largest_groups.pop(None, 0) / num_partitions / 2
        skewed_sizes = {
            group: size
            for group, size in largest_groups.items()
            if size > half_partition_rows
        }
        rows_per_split = max(
            limit / _SPLITS_AT_LIMIT,
            sum(skewed_sizes.values()) / num_partitions / _SPLITS_PER_PARTITION,
        )
        return cls(keys, skewed_sizes, math.ceil(rows_per_split))

    def __bool__(self) -> bool:
        return bool(self.sampled_rows)

    def contain_row(self) -> Column:
        """Return whether each row belongs to a skewed group."""
        return group_hash(self.keys).isin(*self.sampled_rows)

    def pieces_of_row(self) -> Column:
        """Return the number of splits for each row's group, or 1 if the group is not skewed."""
        split_counts = [
            math.ceil(size / self.sampled_rows_per_piece)
            for size in self.sampled_rows.values()
        ]
        splits_by_group = F.map_from_arrays(
            F.lit(list(self.sampled_rows)).cast("array<long>"), F.lit(split_counts)
        )
        return F.when(
            self.contain_row(), splits_by_group[group_hash(self.keys)]
        ).otherwise(1)


def deterministic_salt(*columns: str) -> Column:
    """Return a salt that distributes rows across tasks, including exact duplicates.

    Duplicates get different salts only if they are in different input partitions. Unlike a random salt,
    it does not depend on row order, so a retried task sends every row to the same partition.
    """
    return F.xxhash64(*columns, F.spark_partition_id())
