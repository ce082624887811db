"""Tests for alert reviews, digests and tuning, using small inputs with hand-computed results."""

from datetime import date

from pyspark.sql import functions as F

from kerbside.alerts.review import review_gps_alerts
from kerbside.alerts.routes import rule_table_alerts
from kerbside.alerts.summaries import alert_digest, alert_streaks
from kerbside.alerts.suppliers import breach_streaks, carrier_monthly_kpis
from kerbside.alerts.tuning import kpi_outliers, threshold_sweep
from kerbside.kpis.scoreboard import KPIS, SCOREBOARD_KEY
from tests.support import (
    assert_same_rows,
    make_timestamp,
    day,
    make_order,
    on_route,
    table,
)

ALERT_SCHEMA = (
    "route_date date, station_id string, route_id string, alert string, severity string"
)


def ping(minute, lat=50.0, idle=0, engine=1):
    ts = None if minute is None else make_timestamp(9, minute)
    return {"ts": ts, "lat": lat, "lon": 1.0, "idle_flag": idle, "engine_on": engine}


def make_scoreboard(spark, kpi, values):
    """Build a scoreboard of Prime routes with ten orders each and every KPI null except ``kpi``."""
    null_kpis = {name: F.lit(None).cast("double") for name in KPIS if name != kpi}
    df = spark.createDataFrame(
        [(10, value) for value in values], f"orders long, {kpi} double"
    )
    return df.withColumns(
        {
            **dict.fromkeys(SCOREBOARD_KEY, F.lit("any")),
            "route_type": F.lit("Prime"),
            **null_kpis,
        }
    )


def test_gps_alerts_are_classified_as_confirmed_false_alarm_missed_or_unverifiable(
    spark,
):
    tracks = {
        "idler": [ping(minute, idle=1) for minute in range(5)],
        "parked": [
            *map(ping, range(4)),
            ping(4, idle=1, engine=0),
            ping(5, idle=1, engine=0),
        ],
        "long wait": [ping(0, idle=1), *map(ping, range(10, 14))],
        "no clock": [ping(None, idle=1)] * 2,
        "spike": [ping(0), ping(1, lat=51.0), ping(2)],
        "detour": [ping(0), ping(60, lat=51.0)],
        "sound": [ping(0), ping(1)],
    }
    reviews_df = review_gps_alerts(
        table(spark, "delivery_orders", map(on_route, tracks)),
        table(
            spark, "routes", [on_route(route_id, planned_km=1.0) for route_id in tracks]
        ),
        table(
            spark,
            "gps_logs",
            [
                {"route_id": route_id, **point}
                for route_id, track in tracks.items()
                for point in track
            ],
        ),
    )
    # One degree of latitude is 111.195 km, and the "long wait" route idles for 10 of its 13 minutes.
    assert_same_rows(
        reviews_df.select(
            "route_id", "kpi", "reported_value", "remeasured_value", "verdict"
        ),
        [
            ("idler", "idle_ratio_pct", 100.0, 100.0, "confirmed"),
            ("parked", "idle_ratio_pct", 50.0, 0.0, "false_alarm"),
            ("long wait", "idle_ratio_pct", 20.0, 76.9, "missed"),
            ("no clock", "idle_ratio_pct", 100.0, None, "unverifiable"),
            ("spike", "dist_variance_km", 221.39, -1.0, "false_alarm"),
            ("detour", "dist_variance_km", 110.19, 110.19, "confirmed"),
        ],
    )


def test_digest_counts_severities_and_routes_and_breaks_ties_alphabetically(spark):
    alerts = [
        ("R1", "Late", "WARN"),
        ("R2", "Late", "WARN"),
        ("R1", "Idle", "INFO"),
        ("R3", "Idle", "INFO"),
    ]
    rows = [(day(), "S1", *alert) for alert in alerts] + [
        (None, "S1", None, "Defects", "CRITICAL")
    ]
    digest_df = alert_digest(spark.createDataFrame(rows, ALERT_SCHEMA))
    assert_same_rows(
        digest_df,
        [(day(), "S1", 0, 2, 2, 3, "Idle"), (None, "S1", 1, 0, 0, 0, "Defects")],
    )


def test_day_without_alerts_ends_streak(spark):
    rows = [(day(offset), "S1", "R", "Late", "WARN") for offset in (0, 1, 1, 2, 4, 5)]
    assert_same_rows(
        alert_streaks(spark.createDataFrame(rows, ALERT_SCHEMA)),
        [("S1", "Late", day(), day(2), 3, 4)],
    )


def test_table_rule_fires_only_if_valid_and_route_type_matches(spark):
    rule_overrides = [
        {},
        {"route_type": "Prime"},
        {"route_type": "Bulky"},
        {"threshold": None},
        {"kpi": "smiles"},
    ]
    base_rule = {"kpi": "otd_pct", "comparison": "below", "threshold": 90.0}
    rules_df = table(
        spark,
        "alert_rules",
        [
            {"rule_id": rule_id, **base_rule, **overrides}
            for rule_id, overrides in enumerate(rule_overrides)
        ],
    )
    alerts_df = rule_table_alerts(
        make_scoreboard(spark, "otd_pct", [89.9, 90.0, None]), rules_df
    )
    assert_same_rows(alerts_df.select("rule_id", "value"), [(0, 89.9), (1, 89.9)])


def test_threshold_sweep_counts_values_strictly_beyond_each_threshold(spark):
    scoreboard_df = make_scoreboard(
        spark, "dist_variance_km", [0.0, -1.5, 2.0, 40.0, None]
    )
    sweep_df = threshold_sweep(scoreboard_df, {"dist_variance_km": (0, 2)}).drop("kpi")
    assert_same_rows(sweep_df, [(0, 4, 3, 30), (1, 4, 3, 30), (2, 4, 1, 10)])


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    scoreboard_df = make_scoreboard(
        spark, "stops_per_hour", [4.0, 10.0, 10.0, 11.0, 11.0, 11.0, 12.0, 12.0, 18.01]
    )
    assert_same_rows(
        kpi_outliers(scoreboard_df).select("value", "q1", "q3"), [(18.01, 10.0, 12.0)]
    )


def test_carrier_on_time_rate_is_per_delivery_and_defect_rate_is_per_order(spark):
    orders = [
        make_order("R", minutes, order_id=str(minutes)) for minutes in (-5, 0, 5, None)
    ]
    kpis_df = carrier_monthly_kpis(
        table(spark, "delivery_orders", orders),
        table(spark, "defects", [{"order_id": "5"}]),
    )
    assert_same_rows(kpis_df, [("C1", date(2025, 3, 1), 2 / 3, 1 / 4)])


def test_restated_month_ends_supplier_breach_streak(spark):
    months = [
        date(2024, 11, 1),
        date(2024, 12, 1),
        *(date(2025, month, 1) for month in (1, 2, 3)),
    ]
    rates = [0.9, 0.8, 0.9, 0.5, 0.9]
    rows = [
        {"supplier": "A", "month": month, "on_time_rate": rate}
        for month, rate in zip(months, rates)
    ]
    rows.append({**rows[3], "on_time_rate": 0.95, "received_at": make_timestamp(9)})
    streaks_df = breach_streaks(table(spark, "supplier_kpis", rows))
    assert_same_rows(streaks_df, [("A", "on_time_rate", months[0], months[2], 3, 0.8)])
