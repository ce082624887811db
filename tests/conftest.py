from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbside.operators.joins import BROADCAST_BYTES_SETTING
from kerbside.operators.skew import GROUP_ROWS_SETTING
from kerbside.session import LOCAL_JVM_OPTIONS, build_local_session
from tests.messy import generate_messy_tables
from tests.support import write_tables

# The suite's many short jobs run faster without the optimising JIT compiler.
_FAST_STARTUP_JVM_OPTIONS = f"{LOCAL_JVM_OPTIONS} -XX:TieredStopAtLevel=1"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Spark session in a time zone with daylight saving, to expose unintended time zone conversions."""
    session = build_local_session(
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def splitting_spark(spark: SparkSession) -> SparkSession:
    """Spark session that forces the large-data code paths: small groups are split and auto-broadcast is disabled."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, 8)
    session.conf.set(BROADCAST_BYTES_SETTING, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["spark", "splitting_spark"], ids=["plain", "split"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample networks sf0.001, sf0.01 and sf0.1."""
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(path)


@pytest.fixture(scope="session")
def sample_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
