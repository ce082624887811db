"""Tests for the data quality jobs, using small inputs with hand-computed expected results."""

import pytest

from kerbside.quality import reconciliation
from kerbside.quality.cadence import audit_cadence, find_heavy_hitter_routes
from kerbside.quality.keys import audit_keys
from kerbside.quality.values import run_checks, build_standard_checks
from kerbside.sources.schemas import PLACEHOLDER_ROUTE
from tests.support import (
    assert_same_rows,
    make_timestamp,
    day,
    make_order,
    on_route,
    table,
)


@pytest.fixture
def mislinked(spark):
    orders = [
        on_route(route_id)
        for route_id in ("R-1", " r-1", " r-1", "r-2a", "R-7", None, "r-unassigned ")
    ]
    orders += [
        on_route(route_id, station_id="S9") for route_id in ("R-1", PLACEHOLDER_ROUTE)
    ]
    plans = [
        on_route(route_id) for route_id in ("R-1", "R-2a", "R-2A", PLACEHOLDER_ROUTE)
    ]
    return table(spark, "delivery_orders", orders), table(spark, "routes", plans)


def test_unmatched_orders_are_counted_by_reason(mislinked):
    assert_same_rows(
        reconciliation.classify_unmatched_orders(*mislinked).select(
            "route_id", "reason", "orders"
        ),
        [
            (" r-1", "spelling", 2),
            ("r-2a", "spelling", 1),
            ("r-unassigned ", "spelling", 1),
            ("R-1", "other_keys", 1),
            (PLACEHOLDER_ROUTE, "other_keys", 1),
            ("R-7", "unknown_route", 1),
            (None, "no_route_id", 1),
        ],
    )


def test_link_repair_requires_unique_non_placeholder_plan(mislinked):
    repairs = reconciliation.suggest_link_repairs(*mislinked)
    matched_to_first_plan = (True, "R-1", "S1", "C1")
    not_repairable = (False, None, None, None)
    assert_same_rows(
        repairs.select(
            "route_id",
            "repair",
            "repairable",
            "plan_route_id",
            "plan_station_id",
            "plan_carrier_id",
        ),
        [
            (" r-1", "route_spelling", *matched_to_first_plan),
            ("R-1", "other_keys", *matched_to_first_plan),
            ("r-2a", "ambiguous", *not_repairable),
            ("R-7", "unknown_route", *not_repairable),
            (None, "no_route_id", *not_repairable),
            (PLACEHOLDER_ROUTE, "placeholder", *not_repairable),
            ("r-unassigned ", "placeholder", *not_repairable),
        ],
    )


def test_complete_route_requires_one_plan_an_order_and_two_positions(spark):
    route_ids = ["whole", "replanned", "lost"]
    pings = [
        {"route_id": route_id, "lat": 1.0, "lon": 1.0} for route_id in route_ids * 2
    ]
    pings[-1]["lat"] = None
    coverage = reconciliation.compute_route_feed_coverage(
        table(spark, "delivery_orders", map(on_route, [*route_ids, None])),
        table(spark, "routes", map(on_route, [*route_ids, "replanned"])),
        table(spark, "gps_logs", pings),
    )
    expected = [
        ("whole", 1, 1, 2, 2, True),
        ("replanned", 2, 1, 2, 2, False),
        ("lost", 1, 1, 2, 1, False),
    ]
    assert_same_rows(coverage, expected)


def test_late_orders_are_reconciled_with_late_defects(spark):
    minutes_late = {"agreed": 5, "hushed": 5, "blamed": 0, "fine": -5}
    orders = [
        make_order("R", minutes, order_id=order_id)
        for order_id, minutes in minutes_late.items()
    ]
    defect_reports = [
        ("agreed", " Late"),
        ("hushed", "damaged"),
        ("blamed", "late"),
        ("blamed", "lost"),
        ("ghost", "late"),
    ]
    defects = [
        {"order_id": order_id, "defect_type": defect_type}
        for order_id, defect_type in defect_reports
    ]
    assert_same_rows(
        reconciliation.reconcile_late_defects(
            table(spark, "delivery_orders", orders), table(spark, "defects", defects)
        ),
        [
            ("hushed", "unreported_late", 1),
            ("blamed", "unfounded_late", 2),
            ("ghost", "unknown_order", 1),
        ],
    )


def test_rows_received_at_or_after_6am_next_day_are_restatements(spark):
    arrival_times = {
        "a": make_timestamp(13),
        "b": make_timestamp(5, 59, days=1),
        "c": make_timestamp(6, days=1),
    }
    orders = [
        make_order("R", 0, order_id=order_id, received_at=received_at)
        for order_id, received_at in arrival_times.items()
    ]
    defects = [
        {"order_id": "a", "received_at": make_timestamp(14)},
        {"order_id": "b", "received_at": make_timestamp(days=3)},
    ]
    assert_same_rows(
        reconciliation.compute_morning_restatements(
            table(spark, "delivery_orders", orders), table(spark, "defects", defects)
        ),
        [("S1", day(), 2, 3, 2, 3, 1, 2)],
    )


def test_duplicate_key_conflicts_ignore_ingestion_metadata(spark):
    plans = [
        on_route(route_id) for route_id in ("once", "resent", "changed", None, None)
    ]
    plans += [
        on_route("resent", received_at=make_timestamp(9)),
        on_route("changed", planned_km=5.0),
    ]
    assert_same_rows(
        audit_keys({"routes": table(spark, "routes", plans)}),
        [("routes", 7, 2, 3, 2, 1)],
    )


def test_check_failures_are_counted_and_rows_quarantined(spark, tmp_path):
    coordinates = [(50.0, 1.0), (0.0, 0.0), (91.0, 1.0), (float("nan"), 1.0)]
    pings = [
        {"route_id": "R", "ts": make_timestamp(9), "lat": lat, "lon": lon}
        for lat, lon in coordinates
    ]
    pings[1] |= {"idle_flag": 1, "engine_on": 0}
    checks = {"gps_logs": build_standard_checks()["gps_logs"]}
    report = run_checks(
        {"gps_logs": table(spark, "gps_logs", pings)}, checks, str(tmp_path)
    )
    failure_counts = {
        "ping_unplaced": 0,
        "position_missing": 1,
        "position_impossible": 2,
        "idle_engine_off": 1,
    }
    assert_same_rows(
        report, [(name, 4, count) for name, count in failure_counts.items()]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/gps_logs").select("seq", "failed_checks"),
        [
            (2, ["position_impossible", "idle_engine_off"]),
            (3, ["position_impossible"]),
            (4, ["position_missing"]),
        ],
    )


def test_cadence_is_median_gap_between_distinct_timestamps(either_spark):
    minutes_by_route = {
        "steady": [0, 1, 2, 3, 13] * 3,
        "sparse": [0, 4, 10],
        "single": [0],
    }
    pings = [
        {"route_id": route_id, "ts": make_timestamp(9, minute)}
        for route_id, minutes in minutes_by_route.items()
        for minute in minutes
    ]
    assert_same_rows(
        audit_cadence(table(either_spark, "gps_logs", pings)),
        [
            ("steady", 5, 60.0, 600.0, 1, True),
            ("sparse", 3, 300.0, 360.0, 0, False),
            ("single", 1, None, None, 0, False),
        ],
    )


def test_heavy_hitter_routes_meet_min_percent_of_daily_pings(spark):
    pings = [
        {"route_id": route_id, "ts": make_timestamp(9)} for route_id in "aaaaabbc"
    ] + [{"route_id": "c", "ts": make_timestamp(days=1)}]
    assert_same_rows(
        find_heavy_hitter_routes(table(spark, "gps_logs", pings), min_percent=25),
        [(day(), "a", 8, 5), (day(), "b", 8, 2), (day(1), "c", 1, 1)],
    )
