"""SparkSession builders for the CLI and the tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Results do not depend on these settings, so the library also works with an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

LOCAL_JVM_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
_LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
}


def build_session(
    app_name: str = "kerbside", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; master and resources come from ``spark-submit``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def build_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session in local mode."""
    return build_session(
        settings={
            "spark.master": f"local[{cores}]",
            **_LOCAL_SETTINGS,
            **(settings or {}),
        }
    )
