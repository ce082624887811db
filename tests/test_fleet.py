"""Tests that fleet outputs avoid redundant scans of the GPS pings."""

from unittest.mock import Mock

from kerbside.config import FIVE_MINUTE_FLEET_CONFIG
from kerbside.kpis.actuals import route_actuals
from kerbside.operators.joins import BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
from kerbside.plans.fleet import FleetOutputs
from kerbside.plans.route_hours import HourlyRouteSummary
from kerbside.sources.tables import Deliveries
from tests.support import (
    assert_same_rows,
    make_timestamp,
    on_route,
    settings,
    table,
    write_tables,
)


def make_pings(*minutes):
    positions = (
        {"ts": make_timestamp(9, minute), "lat": 50.0, "lon": float(minute % 2)}
        for minute in minutes
    )
    return [
        {"route_id": "R", "engine_on": 1, "received_at": make_timestamp(10), **position}
        for position in positions
    ]


def test_order_metrics_and_alert_log_reuse_materialized_actuals(
    spark, tmp_path, monkeypatch
):
    orders = [on_route("R", order_id="O-1", received_at=make_timestamp(10))]
    inputs = Deliveries.read(
        spark,
        write_tables(
            tmp_path / "in", delivery_orders=orders, gps_logs=make_pings(0, 5, 10)
        ),
    )
    route_actuals_spy = Mock(wraps=route_actuals)
    for module in ("plans.fleet", "kpis.scoreboard"):
        monkeypatch.setattr(f"kerbside.{module}.route_actuals", route_actuals_spy)

    outputs = FleetOutputs(spark, str(tmp_path / "out"), FIVE_MINUTE_FLEET_CONFIG)
    outputs.write(inputs)
    assert sorted(
        call.kwargs.get("count_resent", True)
        for call in route_actuals_spy.call_args_list
    ) == [False, True]
    assert_same_rows(
        outputs.side_by_side().select(
            "active_seconds", "active_hours", "logged_alerts"
        ),
        [(900, 0.25, 2)],
    )


def test_late_ping_triggers_single_scan_of_earlier_pings(splitting_spark, tmp_path):
    pings = table(splitting_spark, "gps_logs", make_pings(0, 10, 5))
    rows_read = splitting_spark.sparkContext.accumulator(0)
    earlier_pings = pings.where("seq < 3")
    summary = HourlyRouteSummary(splitting_spark, str(tmp_path))

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    summary.update(earlier_pings, Mock(side_effect=AssertionError), 0)
    with settings(splitting_spark, {BROADCAST_BYTES_SETTING: DEFAULT_BROADCAST_BYTES}):
        summary.update(
            pings.where("seq = 3"),
            lambda _: earlier_pings.mapInArrow(count_rows, earlier_pings.schema),
            1,
        )
    assert rows_read.value == 2
    assert_same_rows(
        summary.actuals(pings.select("route_id").distinct()), route_actuals(pings)
    )
