"""Tests for the dashboard reports, using small datasets with hand-computed expected results."""

from datetime import date

import pytest

from kerbside.reports import defects, drivers, stations
from kerbside.reports.lateness import lateness_profile
from kerbside.reports.segments import find_late_segments
from kerbside.reports.suppliers import compute_kpi_trends
from kerbside.reports.undelivered import build_undelivered_followup
from kerbside.sources.tables import Deliveries
from tests.support import (
    assert_same_rows,
    make_timestamp,
    day,
    make_order,
    on_route,
    table,
)


@pytest.fixture
def network(spark):
    """Routes A and B on the same day and C a week later. On-time deliveries: A 3 of 3, B 0 of 1, C 1 of 2."""
    minutes_late = {"A": [-5, -5, 0], "B": [5, None], "C": [0, 5]}
    orders = [
        make_order(
            route_id,
            minutes,
            order_id=f"{route_id}{index}",
            first_attempt=int(route_id == "A"),
        )
        for route_id, delays in minutes_late.items()
        for index, minutes in enumerate(delays)
    ]
    routes = [
        on_route(
            "A",
            route_date=day(),
            route_type="Prime",
            driver_id="D1",
            planned_start=make_timestamp(8),
            planned_end=make_timestamp(16),
        ),
        on_route("B", route_date=day(), route_type=None, driver_id="D2"),
        on_route("C", route_date=day(7), route_type="Prime", driver_id="D2"),
    ]
    idle_flags = {make_timestamp(8, 10): 1, make_timestamp(17): 0}
    pings = [
        {"route_id": "A", "ts": ts, "idle_flag": flag, "engine_on": 1}
        for ts, flag in idle_flags.items()
    ]
    tables = {
        "delivery_orders": orders,
        "routes": routes,
        "gps_logs": pings,
        "defects": [{"order_id": "B1"}] * 2,
    }
    return Deliveries(*(table(spark, name, rows) for name, rows in tables.items()))


@pytest.fixture
def losses(spark):
    """Four same-day defects received five days later: two resolved after one day, one after three, and one open."""
    resolved_at_by_order = {
        "a": make_timestamp(days=1),
        "b": make_timestamp(days=1),
        "c": make_timestamp(days=3),
        "d": None,
    }
    common_fields = {
        "defect_type": "lost",
        "created_at": make_timestamp(),
        "received_at": make_timestamp(days=5),
    }
    rows = [
        {"order_id": order_id, "resolved_at": ts, **common_fields}
        for order_id, ts in resolved_at_by_order.items()
    ]
    return table(
        spark,
        "defects",
        [*rows, {**rows[0], "defect_type": "LOST", "resolved_at": None}],
    )


def test_station_rates_are_aggregated_over_orders(network):
    assert_same_rows(
        stations.compute_station_daily_kpis(
            network.orders, network.routes, network.defects
        ),
        [
            (day(), "S1", 2, 5, 4, 75.0, 75.0, 20.0),
            (day(7), "S1", 1, 2, 2, 50.0, 0.0, 0.0),
        ],
    )


def test_cube_distinguishes_subtotal_from_null_route_type(network):
    cube_df = stations.build_network_kpi_cube(
        network.orders, network.routes, network.defects
    ).where("level >= 6")
    expected = [(6, "Prime", 5, 80.0), (6, None, 2, 0.0), (7, None, 7, 400 / 6)]
    assert_same_rows(
        cube_df.select("level", "route_type", "orders", "otd_pct"), expected
    )


def test_rolling_otd_window_spans_seven_calendar_days(network):
    assert_same_rows(
        stations.compute_station_rolling_otd(network.orders, network.routes),
        [("S1", day(), 4, 75.0, None, None), ("S1", day(7), 2, 50.0, 75.0, "down")],
    )


def test_worst_routes_are_ranked_per_week(network):
    worst_routes_df = stations.find_worst_routes(
        network.orders, network.routes, places=1
    )
    assert_same_rows(
        worst_routes_df.select("week_start", "route_id", "otd_pct"),
        [(day(), "B", 0.0), (day(7), "C", 50.0)],
    )


def test_drivers_are_ranked_across_all_their_routes(network):
    expected = [
        ("D1", 1, 3, 3, 100.0, 0.0, 50.0, 1),
        ("D2", 2, 4, 3, 100 / 3, 25.0, None, 2),
    ]
    assert_same_rows(drivers.build_driver_scorecard(network), expected)


def test_overrun_is_end_delay_minus_start_delay(network):
    delays_df = drivers.compute_schedule_adherence(network.routes, network.pings).drop(
        "route_date", "station_id"
    )
    assert_same_rows(
        delays_df,
        [("A", 10.0, 60.0, 50.0), ("B", None, None, None), ("C", None, None, None)],
    )


def test_back_to_back_shifts_are_not_double_bookings(spark):
    shifts = {
        "A": ("D1", 8, 16),
        "B": ("D1", 10, 11),
        "C": ("D1", 16, 20),
        "D": ("D2", 8, 16),
    }
    routes = [
        on_route(
            route_id,
            driver_id=driver_id,
            planned_start=make_timestamp(start),
            planned_end=make_timestamp(end),
        )
        for route_id, (driver_id, start, end) in shifts.items()
    ]
    assert_same_rows(
        drivers.find_double_bookings(table(spark, "routes", routes)),
        [("D1", "A", "B", 60.0)],
    )


def test_only_broadest_late_segment_is_reported(network):
    segments_df = find_late_segments(network.orders, network.routes, min_missed=2)
    assert_same_rows(
        segments_df.select("station_id", "driver_id", "deliveries", "lift"),
        [(None, "D2", 3, 2.0)],
    )


def test_lateness_bands_include_upper_bound(spark):
    orders = [
        make_order("R", minutes)
        for minutes in (-61, -60, 0, 15, 16, 60, 61, 1440, 1441, None)
    ]
    counts = {
        "early": 1,
        "on_time": 2,
        "late_15m": 1,
        "late_1h": 2,
        "late_1d": 2,
        "later": 1,
        "undelivered": 1,
    }
    expected = [
        ("West", 12, band, count, count * 10.0) for band, count in counts.items()
    ]
    assert_same_rows(
        lateness_profile(table(spark, "delivery_orders", orders)), expected
    )


def test_defect_mix_counts_each_order_once_per_defect_type(spark, network):
    reports = [
        ("A0", "late"),
        ("A0", " LATE"),
        ("A1", "late"),
        ("A1", "dog ate it"),
        ("unknown", "lost"),
    ]
    defects_df = table(
        spark,
        "defects",
        [
            {"order_id": order_id, "defect_type": defect_type}
            for order_id, defect_type in reports
        ],
    )
    expected = [
        ("C1", "late", 2, 200 / 7, 200 / 3),
        ("C1", "other", 1, 100 / 7, 100 / 3),
    ]
    assert_same_rows(defects.defect_mix(network.orders, defects_df), expected)


def test_backlog_carries_forward_on_days_without_activity(losses):
    daily_counts = [(4, 0, 4), (0, 2, 2), (0, 0, 2), (0, 1, 1)]
    expected = [
        ("lost", day(offset), *counts) for offset, counts in enumerate(daily_counts)
    ]
    assert_same_rows(defects.defect_backlog(losses), expected)


def test_resolution_curve_keeps_open_defects_in_risk_set(losses):
    assert_same_rows(
        defects.compute_resolution_curve(losses),
        [("lost", 1, 4, 2, 0.5), ("lost", 3, 2, 1, 0.25)],
    )


def test_undelivered_followup_uses_latest_report(spark):
    orders = [
        make_order("R", None, order_id=order_id, received_at=make_timestamp(13))
        for order_id in "abcd"
    ]
    orders += [
        make_order("R", 120, order_id=order_id, received_at=make_timestamp(18))
        for order_id in "ae"
    ]
    reports = [
        {"order_id": order_id, "defect_type": defect_type}
        for order_id, defect_type in (("a", "lost"), ("b", "lost"), ("c", "NDR"))
    ]
    followup_df = build_undelivered_followup(
        table(spark, "delivery_orders", orders), table(spark, "defects", reports)
    )
    assert_same_rows(
        followup_df.select("order_id", "outcome", "overdue_hours"),
        [
            ("a", "delivered", 2.0),
            ("b", "lost", 6.0),
            ("c", "reported", 6.0),
            ("d", "unaccounted", 6.0),
        ],
    )


def test_supplier_trends_use_calendar_months_and_rank_lowest_defect_rate_first(spark):
    last_year = date(2024, 1, 1)
    december = date(2024, 12, 1)
    january = date(2025, 1, 1)
    defect_rates = [
        ("A", last_year, 0.05),
        ("A", january, 0.03),
        ("B", december, 0.02),
        ("B", january, 0.01),
    ]
    rows = [
        {"supplier": supplier, "month": month, "defect_rate": rate}
        for supplier, month, rate in defect_rates
    ]
    assert_same_rows(
        compute_kpi_trends(table(spark, "supplier_kpis", rows)).drop("kpi"),
        [
            ("A", last_year, 0.05, None, None, 1, 1),
            ("A", january, 0.03, None, 0.05, 2, 2),
            ("B", december, 0.02, None, None, 1, 1),
            ("B", january, 0.01, 0.02, None, 1, 2),
        ],
    )
