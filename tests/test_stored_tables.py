"""Tests for incrementally updated tables: replays, failure recovery, late data, and the scope of each write."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from kerbside.kpis.scoreboard import SCOREBOARD_COLUMNS
from kerbside.kpis.settings import KpiSettings
from kerbside.kpis.sql import CURRENT_ORDERS_SQL
from kerbside.plans.alert_log import AlertLog
from kerbside.plans.archive import PingArchive
from kerbside.plans.history import OrderState, PlanHistory
from kerbside.plans.sql import PLAN_VERSIONS_SQL
from kerbside.plans.stored_scoreboard import (
    PartitionedScoreboard,
    IncrementalScoreboard,
    compute_count_deltas,
    get_affected_routes,
)
from kerbside.sources.ranges import KeyRanges
from kerbside.sources.schemas import TABLE_SCHEMAS, to_ddl
from kerbside.sources.storage import (
    new_workspace_path,
    get_shared_dir,
    temporary_workspace,
    write_file,
)
from kerbside.sources.stored import AppendOnlyTable, KeyedTable, DatePartitionedLog
from kerbside.sources.tables import Deliveries, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    count_operator_output_rows,
    count_scanned_rows,
    table,
    write_tables,
)


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def test_keyed_table_handles_replays_failed_writes_and_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), {"key": "string", "value": "int"}, ["key"], max_folders=3
    )

    def make_df(*rows):
        return spark.createDataFrame(list(rows), "key string, value int")

    assert keyed_table.read().isEmpty()
    keyed_table.upsert(make_df(("a", 1), ("a", 2), ("b", 3), (None, 4)), 0)
    keyed_table.upsert(
        make_df(("a", 5), ("c", 6)), 1, clear=make_df(("a", 0), ("b", 0))
    )
    keyed_table.upsert(make_df(("a", 99)), 1)
    with pytest.raises(Exception, match="lost"):
        keyed_table.upsert(
            make_df(("c", 99)).withColumn("value", F.raise_error("lost").cast("int")), 2
        )
    assert_same_rows(keyed_table.read(), [("a", 5), ("c", 6), (None, 4)])

    keyed_table.upsert(make_df((None, 7), ("b", 8)), 2, clear=make_df(("c", 0)))
    assert_same_rows(keyed_table.read(), [("a", 5), ("b", 8), (None, 7)])
    keyed_table.upsert(make_df(("b", 9)), 3)
    assert (tmp_path / "batches=0-3").exists()
    keyed_table.upsert(make_df(("c", 10)), 4)
    assert_same_rows(keyed_table.read(), [("a", 5), ("b", 9), ("c", 10), (None, 7)])


def test_small_batches_avoid_full_table_scan_and_rewrite(splitting_spark, tmp_path):
    keyed_table = KeyedTable(
        splitting_spark,
        str(tmp_path),
        {"key": "string", "value": "int"},
        ["key"],
        max_folders=3,
    )
    initial_df = splitting_spark.range(1_000_000, 2_000_000).selectExpr(
        "concat('O-', id) AS key", "0 AS value"
    )
    keyed_table.upsert(initial_df, 0)
    keys_df = splitting_spark.createDataFrame(
        [("O-1000007",), ("O-1999990",), (None,)], "key string"
    )
    for batch_id in range(1, 4):
        keyed_table.upsert(
            keys_df.where("key > 'O-15'").withColumn("value", F.lit(batch_id)),
            batch_id,
            clear=keys_df,
        )

    assert (tmp_path / "batches=1-3").exists() and not (
        tmp_path / "batches=0-3"
    ).exists()
    assert_same_rows(keyed_table.read_keys(keys_df), [("O-1999990", 3)])
    assert count_scanned_rows(keyed_table.read_keys(keys_df)) < 50_000


def test_date_partitioned_log_reads_only_requested_partitions(spark, tmp_path):
    log = DatePartitionedLog(spark, str(tmp_path), TABLE_SCHEMAS["gps_logs"])
    log.append(
        table(
            spark,
            "gps_logs",
            [
                {"ts": make_timestamp(hour, days=day)}
                for day in range(9)
                for hour in (8, 9)
            ]
            + [{}],
        ),
        0,
    )
    time_ranges = KeyRanges.covering(
        table(
            spark,
            "gps_logs",
            [{"ts": make_timestamp(9)}, {"ts": make_timestamp(8, days=7)}, {}],
        ),
        "ts",
    )
    assert_same_rows(
        log.read_during(time_ranges, before=1).select("ts"),
        [(make_timestamp(9),), (make_timestamp(8, days=7),), (None,)],
    )
    assert len(log.read_during(time_ranges, before=1).inputFiles()) == 3


def test_key_ranges_of_large_batch_are_computed_without_row_explosion(
    spark, monkeypatch
):
    offset_seconds_sql = "CASE id WHEN 0 THEN NULL WHEN 1 THEN -400 * 86400 ELSE id END"
    timestamps_df = spark.range(5 * 86_400).selectExpr(
        f"TIMESTAMP_NTZ '{make_timestamp()}' + {offset_seconds_sql} * INTERVAL 1 SECOND AS ts"
    )
    original_collect = type(timestamps_df).collect
    collected_dfs = []
    monkeypatch.setattr(
        type(timestamps_df),
        "collect",
        lambda df: collected_dfs.append(df) or original_collect(df),
    )

    ranges = KeyRanges.covering(timestamps_df, "ts")
    hour_ranges = [
        (24 * day + start, 24 * day + end)
        for day in range(5)
        for start, end in ((0, 10), (10, 20), (20, 24))
    ]
    recent_bounds = [
        (
            max(make_timestamp(start), make_timestamp(seconds=2)),
            make_timestamp(end, seconds=-1),
        )
        for start, end in hour_ranges
    ]
    assert ranges.has_null and sorted(ranges.bounds) == [
        (make_timestamp(days=-400), make_timestamp(days=-400)),
        *recent_bounds,
    ]
    assert (
        sum(count_operator_output_rows(df, "Generate") for df in collected_dfs) < 86_400
    )
    assert not KeyRanges.covering(timestamps_df.limit(0), "ts")


@pytest.mark.parametrize(
    ("store", "source", "sql"),
    [
        (OrderState, "delivery_orders", CURRENT_ORDERS_SQL),
        (PlanHistory, "routes", PLAN_VERSIONS_SQL),
    ],
    ids=["orders", "plans"],
)
def test_merge_is_idempotent_and_independent_of_batch_boundaries(
    spark, messy_dir, tmp_path, store, source, sql
):
    source_df = read_table(spark, messy_dir, source)
    state = store(spark, str(tmp_path))
    for batch_id, bucket in enumerate([2, 0, 1, 2]):
        state.merge(
            source_df.where(F.pmod(F.xxhash64(*source_df.columns), 3) == bucket),
            batch_id,
        )
    assert_matches_sql(state.table.read(), messy_dir, sql)


def test_archive_writes_each_ping_once_to_its_date_partition(
    spark, tmp_path, monkeypatch
):
    archive = PingArchive(spark, str(tmp_path))
    monday_ping, tuesday_ping = (
        {"route_id": "R", "ts": make_timestamp(9, days=day), "lat": float("nan")}
        for day in (0, 1)
    )
    archive.load(
        table(spark, "gps_logs", [monday_ping, tuesday_ping, {"route_id": "R"}]), 0
    )
    files_before = list_parquet_files(tmp_path / "pings")

    late_df = table(
        spark,
        "gps_logs",
        [monday_ping, {**monday_ping, "lat": None}, {"ts": make_timestamp(9)}],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendOnlyTable, "append", Mock(side_effect=InterruptedError))
        archive.load(late_df, 1)
    for batch_id in (1, 1, 2):
        archive.load(late_df, batch_id)

    assert [
        file.parents[1].name
        for file in list_parquet_files(tmp_path / "pings") ^ files_before
    ] == ["log_date=2025-03-03"]
    assert_same_rows(
        archive.daily_totals().select("log_date", "pings"),
        [(date(2025, 3, 3), 2), (date(2025, 3, 4), 1)],
    )
    assert archive.quarantine.read(before=2).count() == 2


def test_late_plans_and_defects_update_only_affected_routes(spark, tmp_path):
    orders = [
        {"order_id": f"of {route_id}", "route_id": route_id}
        for route_id in ("planned late", "blamed", "quiet", None)
    ]
    late_arrival = {"received_at": make_timestamp(days=5)}
    routes = [
        {"route_id": "planned late", "route_date": date(2025, 3, 3), **late_arrival}
    ]
    defects = [
        {"order_id": "of blamed", **late_arrival},
        {"order_id": "of None", **late_arrival},
    ]
    inputs = Deliveries.read(
        spark,
        write_tables(tmp_path, delivery_orders=orders, routes=routes, defects=defects),
    )

    scoreboard = IncrementalScoreboard(spark, str(tmp_path / "scoreboard"))
    scoreboard.advance(inputs, None, make_timestamp(days=1), 0)
    for _ in range(2):
        scoreboard.advance(inputs, make_timestamp(days=1), None, 1)

    previous_inputs = inputs.received(before=make_timestamp(days=1))
    new_inputs = inputs.received(make_timestamp(days=1))
    affected_routes_df = get_affected_routes(
        compute_count_deltas(previous_inputs, new_inputs), new_inputs
    )
    assert_same_rows(affected_routes_df, [("planned late",), ("blamed",), (None,)])
    assert_same_rows(
        scoreboard.table.read().select("route_id", "route_date", "defect_rate_pct"),
        [
            ("planned late", date(2025, 3, 3), 0.0),
            ("blamed", None, 100.0),
            ("quiet", None, 0.0),
            (None, None, 100.0),
        ],
    )


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    routes = [
        {"route_id": str(day), "route_date": date(2025, 3, day)} for day in (3, 4, 5)
    ]
    pings = [
        {"route_id": route["route_id"], "ts": make_timestamp(hour)}
        for route in routes
        for hour in (8, 16)
    ]
    inputs = Deliveries.read(
        spark,
        write_tables(tmp_path, delivery_orders=routes, routes=routes, gps_logs=pings),
    )
    scoreboard = PartitionedScoreboard(spark, str(tmp_path / "scoreboard"))
    scoreboard.rebuild(inputs)
    files_before = list_parquet_files(tmp_path / "scoreboard/route_date=2025-03-03")

    filtered_inputs = inputs._replace(
        orders=inputs.orders.where(F.col("route_id") != "5")
    )
    for _ in range(2):
        scoreboard.backfill(
            filtered_inputs,
            date(2025, 3, 4),
            date(2025, 3, 9),
            KpiSettings(default_sla_hours=6),
        )

    assert_same_rows(
        scoreboard.read().select("route_id", "duration_vs_sla_hr"),
        [("3", 0.0), ("4", 2.0)],
    )
    assert (
        list_parquet_files(tmp_path / "scoreboard/route_date=2025-03-03")
        == files_before
    )


def test_alert_log_tracks_new_standing_and_cleared_statuses(spark, tmp_path):
    log = AlertLog(spark, str(tmp_path))
    refreshes = [
        {"A": 10.0, "B": 20.0, "C": 30.0},
        {"A": 11.0, "B": 99.0},
        {"A": 12.0, "B": 22.0, "C": 99.0},
    ]
    for refresh_id in (0, 1, 1, 2, 2):
        rows = [
            {"route_id": route_id, "otd_pct": otd}
            for route_id, otd in refreshes[refresh_id].items()
        ]
        log.merge(spark.createDataFrame(rows, to_ddl(SCOREBOARD_COLUMNS)), refresh_id)
    assert_same_rows(
        log.table.read().select("route_id", "status", "old_value", "new_value"),
        [
            ("A", "standing", 11.0, 12.0),
            ("B", "new", None, 22.0),
            ("C", "cleared", 30.0, None),
        ],
    )


def test_workspaces_use_shared_dir_and_only_temporary_ones_are_deleted(spark):
    persistent_dir = new_workspace_path(spark, "anything")
    with temporary_workspace(spark, "anything") as temp_dir:
        for directory in (persistent_dir, temp_dir):
            assert directory.startswith(spark.conf.get("spark.checkpoint.dir"))
            write_file(spark, f"{directory}/file")
    assert Path(persistent_dir, "file").exists() and not Path(temp_dir).exists()


def test_shared_dir_must_be_configured_on_a_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_spark)
