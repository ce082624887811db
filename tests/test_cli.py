import json
from datetime import date
from pathlib import Path

import pytest

from kerbside.cli import available_reports, main
from kerbside.config import Config
from kerbside.quality.queries import input_value_checks
from kerbside.reports.sql import LATENESS_PROFILE_SQL
from kerbside.streaming.orders import HourlyOtd
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    write_landing_file,
    write_tables,
)


def test_list_prints_every_report_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(available_reports())
    assert "daily_kpis: The route-day scoreboard." in lines


def test_every_report_is_documented():
    catalogue = (Path(__file__).parents[1] / "docs/reports.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in available_reports() if f"| `{name}` |" not in catalogue
    ] == []


def test_report_overwrites_existing_output(spark, sample_dir, tmp_path):
    command = [
        "report",
        "lateness_profile",
        "--tables",
        sample_dir,
        "--out",
        str(tmp_path),
    ]
    main([*command, "--format", "csv"])
    main(command)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "lateness_profile")),
        sample_dir,
        LATENESS_PROFILE_SQL,
    )


def test_report_accepts_only_supported_options(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        delivery_orders=[{"station_id": "S", "promised_at": make_timestamp(9)}],
    )
    options = [
        "--tables",
        tables_dir,
        "--out",
        str(tmp_path),
        "--first-day",
        "2025-03-10",
    ]
    main(["report", "station_volume_forecast", *options])
    forecast = spark.read.parquet(str(tmp_path / "station_volume_forecast"))
    assert_same_rows(
        forecast.where("last_week_orders = 1").select("day"), [(date(2025, 3, 10),)]
    )
    with pytest.raises(SystemExit, match="defect_mix takes no first_day"):
        main(["report", "defect_mix", *options])


def test_route_alerts_use_configured_thresholds(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, delivery_orders=[{"route_id": "R", "first_attempt": 1}]
    )
    (tmp_path / "fleet.json").write_text('{"route_thresholds": {"otd_pct": 7}}')
    main(
        [
            "report",
            "route_alerts",
            f"--tables={tables_dir}",
            f"--out={tmp_path}",
            f"--config={tmp_path}/fleet.json",
        ]
    )
    alerts = spark.read.parquet(str(tmp_path / "route_alerts"))
    assert_same_rows(alerts.select("Details"), [("OTD was 0.0% vs target 7.0%",)])


@pytest.mark.parametrize(
    ("name", "column", "value"),
    [
        ("route_actuals", "active_seconds", 1800),
        ("order_route_metrics", "active_hours", 0.5),
        ("deduplicated_scoreboard", "stops_per_hour", 2.0),
        ("route_anomaly_model", "route_id", "R"),
    ],
)
def test_reports_use_fleet_config(spark, tmp_path, name, column, value):
    row = {
        "order_id": "O",
        "route_id": "R",
        "delivered_at": make_timestamp(9),
        "ts": make_timestamp(9),
        "engine_on": 1,
        "route_date": make_timestamp(0),
    }
    tables_dir = write_tables(
        tmp_path, delivery_orders=[row], gps_logs=[row], routes=[row]
    )
    config = {
        "kpis": {"ping_seconds": 1800},
        "route_thresholds": {"otd_pct": 0, "first_attempt_pct": 0},
    }
    (tmp_path / "fleet.json").write_text(json.dumps(config))
    main(
        [
            "report",
            name,
            f"--tables={tables_dir}",
            f"--out={tmp_path}",
            f"--config={tmp_path}/fleet.json",
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / name)).select(column), [(value,)]
    )


def test_persistent_store_merges_daily_increments_idempotently(spark, tmp_path):
    orders = [
        {"order_id": str(day), "route_id": "R", "received_at": make_timestamp(days=day)}
        for day in range(2)
    ]
    name = "scoreboard_incremental_merge"
    path_options = [f"--out={tmp_path}", f"--store={tmp_path}/store"]
    for day in (0, 1, 1):
        tables_dir = write_tables(tmp_path / f"day{day}", delivery_orders=[orders[day]])
        main(["report", name, f"--tables={tables_dir}", *path_options])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / name)).select("route_id", "orders"),
        [("R", 2)],
    )


def test_stream_processes_backlog_with_configured_thresholds(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "delivery_orders",
        [
            {"delivered_at": make_timestamp(9), "promised_at": make_timestamp(hour)}
            for hour in (8, 10)
        ],
    )
    (tmp_path / "fleet.json").write_text('{"route_thresholds": {"otd_pct": 50}}')
    store = str(tmp_path / "store")
    main(
        [
            "stream",
            "hourly-otd",
            f"--landing={tmp_path}",
            f"--store={store}",
            f"--config={tmp_path}/fleet.json",
        ]
    )
    assert_same_rows(
        HourlyOtd(spark, store).read().select("otd_pct", "below_target"),
        [(50.0, False)],
    )


def test_config_rejects_unknown_section(tmp_path):
    (tmp_path / "fleet.json").write_text('{"thresholds": {}}')
    with pytest.raises(ValueError, match="unknown sections"):
        Config.from_file(str(tmp_path / "fleet.json"))


def test_invalid_rows_are_written_with_failed_checks(spark, tmp_path):
    valid_ping = {"route_id": "R", "ts": make_timestamp(9), "lat": 1.0, "lon": 1.0}
    tables_dir = write_tables(
        tmp_path, gps_logs=[valid_ping, {**valid_ping, "ts": None, "lat": 91.0}]
    )
    input_value_checks(spark, tables_dir, str(tmp_path / "failures"))
    failures = spark.read.parquet(str(tmp_path / "failures/gps_logs"))
    assert_same_rows(
        failures.select("seq", "failed_checks"),
        [(2, ["ping_unplaced", "position_impossible"])],
    )


@pytest.mark.parametrize(
    "name",
    ["ingest_defect_files", "defect_backlog", "delivery_zones", "stream_last_position"],
)
def test_empty_tables_produce_empty_report(spark, empty_dir, name):
    assert available_reports()[name](spark, empty_dir).isEmpty()
