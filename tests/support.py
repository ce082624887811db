"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.schemas import TABLE_SCHEMAS, TIMESTAMP_TYPE, to_ddl

MONDAY = datetime(2025, 3, 3)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    TIMESTAMP_TYPE: pa.timestamp("us"),
}


def make_timestamp(
    hours: float = 0, minutes: float = 0, seconds: float = 0, days: float = 0
) -> datetime:
    """Return the timestamp at the given offset from midnight on ``MONDAY``."""
    return MONDAY + timedelta(days=days, hours=hours, minutes=minutes, seconds=seconds)


def day(offset: int = 0) -> date:
    """Return the date ``offset`` days after ``MONDAY``."""
    return make_timestamp(days=offset).date()


def on_route(route_id: str | None, **others: object) -> dict[str, object]:
    """Build a row with the four order-to-route join keys. ``others`` adds columns or overrides the defaults."""
    return {
        "route_id": route_id,
        "station_id": "S1",
        "region": "West",
        "carrier_id": "C1",
        **others,
    }


def make_order(
    route_id: str | None, minutes_late: float | None, **others: object
) -> dict[str, object]:
    """Build an order promised for noon on ``MONDAY``; it is undelivered if ``minutes_late`` is None."""
    delivered_at = None if minutes_late is None else make_timestamp(12, minutes_late)
    return on_route(
        route_id,
        **{"promised_at": make_timestamp(12), "delivered_at": delivered_at, **others},
    )


def make_arrow_table(table_name: str, rows: Iterable[Mapping[str, object]]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted columns are null, except ``seq`` (row number) and ``received_at`` (``MONDAY``)."""
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type])
        for column, data_type in TABLE_SCHEMAS[table_name].items()
    )
    return pa.Table.from_pylist(
        [{"seq": seq, "received_at": MONDAY, **row} for seq, row in enumerate(rows, 1)],
        schema,
    )


def table(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLE_SCHEMAS[table_name])
    )


def write_tables(folder: Path, **tables: Iterable[Mapping[str, object]]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_landing_file(
    landing_dir: Path, table_name: str, rows: Iterable[Mapping[str, object]]
) -> None:
    """Write the rows to a new Parquet file in the table's streaming source directory."""
    (landing_dir / table_name).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        landing_dir / table_name / f"{uuid.uuid4().hex}.parquet",
    )


def run_duckdb_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(tables_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, preserving their order."""
    columns = (data.toArrow() if isinstance(data, DataFrame) else data).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(
    actual: DataFrame | Sequence[tuple], expected: DataFrame | Sequence[tuple]
) -> None:
    """Assert that the rows match, ignoring order. Doubles may differ by rounding error; null and NaN are distinct."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row == expected_row
            or len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_duckdb_sql(tables_dir, sql)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def count_scanned_rows(df: DataFrame) -> int:
    """Collect the DataFrame and count the rows its Parquet scans read after data skipping."""
    df.collect()
    return count_operator_output_rows(df, "Scan parquet")


def count_operator_output_rows(df: DataFrame, operator_prefix: str) -> int:
    """Sum ``numOutputRows`` over physical operators matching the name prefix. ``df`` must already have been collected."""
    count = 0
    plans = [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        if plan.nodeName().startswith(operator_prefix):
            count += plan.longMetric("numOutputRows").value()
        elif plan.nodeName() == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            plans.append(plan.plan())
        plans += map(plan.children().apply, range(plan.children().size()))
    return count


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def haversine_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Compute the great-circle distance in kilometres in plain Python."""
    lat1_rad, lon1_rad, lat2_rad, lon2_rad = map(math.radians, (lat1, lon1, lat2, lon2))
    lon_term = (
        math.cos(lat1_rad)
        * math.cos(lat2_rad)
        * math.sin((lon2_rad - lon1_rad) / 2) ** 2
    )
    return (
        2
        * 6371
        * math.asin(
            math.sqrt(min(1.0, math.sin((lat2_rad - lat1_rad) / 2) ** 2 + lon_term))
        )
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return (
            math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-8)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
