"""Shared storage helpers: scratch directories, reliable checkpoints and listings on any Hadoop file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_OUTPUT_ENTRY_PATTERN = re.compile(r"\.?part-|\.?_|\.spark-staging-|\w+=")

Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which all executors can access and which survives executor loss.

    On a cluster, configure it with ``spark.checkpoint.dir``. It is optional only in local mode,
    which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {SHARED_DIR_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="kerbside-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_workspace_path(
    spark: SparkSession, purpose: str, within: str | None = None
) -> str:
    """Return a unique path for the files of one run, by default under the shared directory."""
    return (
        f"{(within or get_shared_dir(spark)).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_workspace(
    spark: SparkSession, purpose: str, within: str | None = None
) -> Iterator[str]:
    """Create a directory at a :func:`new_workspace_path`, and delete it recursively on exit."""
    workspace_dir = new_workspace_path(spark, purpose, within)
    fs, hadoop_path = _get_fs_and_path(spark, workspace_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield workspace_dir
    finally:
        fs.delete(hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise a DataFrame like :func:`checkpoint`, but as Parquet, for column pruning and accurate size statistics.

    A checkpoint inherits Spark's size estimate, which grows without bound over iterative joins.
    """
    staging_dir = new_workspace_path(rows.sparkSession, purpose)
    rows.write.parquet(staging_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame for reuse across several writes, and unpersist it on exit."""
    try:
        rows.persist().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Check that a path contains nothing but previous Spark output, since overwriting would delete anything else.

    Raises:
        FileExistsError: The path is a file, or has entries other than part files, partitions and marker files.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        for entry in fs.listStatus(hadoop_path):
            if not _OUTPUT_ENTRY_PATTERN.match(entry.getPath().getName()):
                raise FileExistsError(
                    f"{path} will not be replaced: {entry.getPath()} is not an earlier output"
                )


def get_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer in overwrite mode, after checking that ``path`` contains nothing but previous output."""
    check_safe_to_overwrite(rows.sparkSession, path)
    return rows.write.mode("overwrite")


def write_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, or an empty marker file if no text is given."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Atomically rename a file within its file system, so that readers see either the old content or the new."""
    sc = spark.sparkContext
    hadoop, (fs, target_path) = sc._jvm.org.apache.hadoop.fs, _get_fs_and_path(
        spark, target
    )
    rename_options = sc._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    fs.mkdirs(target_path.getParent())
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), sc._jsc.hadoopConfiguration()
    )
    file_context.rename(hadoop.Path(source), target_path, rename_options)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, pattern = _get_fs_and_path(spark, path)
    return bool(fs.globStatus(pattern))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty and can eliminate from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>))").limit(
        0
    )


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
