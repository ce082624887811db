"""Micro-batch tests for streaming jobs: late and future-dated rows, retractions, bounded state, and recovery."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from kerbside.sources.schemas import SUPPLIERS
from kerbside.sources.stored import DatePartitionedLog
from kerbside.streaming.departures import MissedDepartures
from kerbside.streaming.inbox import InboxLoader
from kerbside.streaming.orders import DefectsWithOrders, HourlyOtd
from kerbside.streaming.pings import (
    IdleAlerts,
    LastPositions,
    LiveRouteActuals,
    PingDedup,
    TrackingSessions,
)
from kerbside.streaming.suppliers import LiveSupplierAlerts
from tests.support import (
    assert_same_rows,
    make_timestamp,
    haversine_km,
    write_landing_file,
)


class StreamingJobRunner:
    """Test harness that restarts a streaming job from its checkpoint for each batch."""

    def __init__(self, job_type, spark, folder):
        self.job = job_type(spark, str(folder / "job"))
        self.landing = folder / "landing"
        self.state_rows = None

    def feed(self, *source_rows, stop_once=False):
        """Write a landing file for each source, process all available data, and return the job's output.

        With `stop_once`, the first attempt fails after the tables are written but before Spark commits the batch.
        """
        for name, rows in zip(self.job.sources, source_rows):
            write_landing_file(self.landing, name, rows)
        if stop_once:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="Interrupted"
            ):
                patch.setattr(self.job, "store", self._store_and_stop)
                self.job.watch(str(self.landing)).awaitTermination()
        query = self.job.watch(str(self.landing))
        self.job.wait_for(query)
        self.state_rows = sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )
        return self.job.read()

    def _store_and_stop(self, batch_df, batch_id):
        type(self.job).store(self.job, batch_df, batch_id)
        raise InterruptedError


def make_ping(ts, received_at=None, **values):
    defaults = {"route_id": "R", "lat": 1.0, "lon": 1.0, "engine_on": 1}
    return {**defaults, "ts": ts, "received_at": received_at or ts, **values}


def test_late_ping_splits_leg_spanning_multiple_days(spark, tmp_path):
    runner = StreamingJobRunner(LiveRouteActuals, spark, tmp_path)
    runner.feed(
        [
            make_ping(make_timestamp(23), lat=0.0, lon=0.0),
            make_ping(make_timestamp(1, days=2), lat=0.0, lon=2.0),
        ]
    )
    actuals_df = runner.feed(
        [
            make_ping(make_timestamp(12, days=1), make_timestamp(days=9)),
            make_ping(None, make_timestamp(days=9), lat=0.0, lon=3.0),
        ],
        stop_once=True,
    )
    expected_km = 2 * haversine_km(0, 0, 1, 1) + haversine_km(0, 2, 0, 3)
    assert_same_rows(
        actuals_df,
        [("R", make_timestamp(23), make_timestamp(1, days=2), 0, 240, expected_km)],
    )


def test_pings_are_deduplicated_across_batches_without_streaming_state(spark, tmp_path):
    runner = StreamingJobRunner(PingDedup, spark, tmp_path)
    runner.feed(
        [
            make_ping(make_timestamp(1)),
            make_ping(make_timestamp(days=40), make_timestamp(1)),
            make_ping(None, make_timestamp(1)),
            make_ping(None, make_timestamp(1)),
        ]
    )
    ping_at_cutoff = make_ping(make_timestamp(1), make_timestamp(1, days=3))
    ping_after_cutoff = make_ping(
        make_timestamp(1), make_timestamp(1, days=3, seconds=1), seq=9
    )
    runner.feed(
        [ping_at_cutoff, ping_after_cutoff, make_ping(make_timestamp(days=30))],
        stop_once=True,
    )
    assert runner.state_rows == 0
    pings_df = runner.feed([make_ping(make_timestamp(days=40))])
    assert_same_rows(
        pings_df.select("ts"),
        [(make_timestamp(1),), (make_timestamp(days=30),), (make_timestamp(days=40),)],
    )
    assert runner.job.set_aside.read().count() == 3


def test_in_order_pings_do_not_reread_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        DatePartitionedLog, "read_during", Mock(side_effect=AssertionError)
    )
    runner = StreamingJobRunner(LiveRouteActuals, spark, tmp_path)
    runner.feed([make_ping(make_timestamp(9), lon=1.0)])
    actuals_df = runner.feed(
        [
            make_ping(make_timestamp(9, 1), lon=2.0),
            make_ping(make_timestamp(10), lon=3.0),
        ]
    )
    assert_same_rows(
        actuals_df,
        [
            (
                "R",
                make_timestamp(9),
                make_timestamp(10),
                0,
                180,
                2 * haversine_km(1, 1, 1, 2),
            )
        ],
    )


@pytest.mark.parametrize(
    ("job_type", "rows"), [(PingDedup, 15), (IdleAlerts, 12), (DefectsWithOrders, 3)]
)
def test_out_of_order_files_lose_no_rows_with_any_supported_max_files(
    spark, tmp_path, job_type, rows
):
    for day in (60, 0, 30):
        signed_zero_fields = [
            {"speed_kmh": zero, "idle_flag": 1} for zero in (-0.0, 0.0)
        ]
        write_landing_file(
            tmp_path,
            "gps_logs",
            [
                make_ping(make_timestamp(9, minute, days=day), **fields)
                for minute in range(5)
                for fields in signed_zero_fields
            ],
        )
        for name in ("delivery_orders", "defects"):
            write_landing_file(
                tmp_path,
                name,
                [{"order_id": str(day), "received_at": make_timestamp(days=day)}],
            )
    for max_files in (None, 1):
        job = job_type(spark, f"{tmp_path}/job-{max_files}")
        if max_files and job.has_watermark:
            with pytest.raises(ValueError, match="would lose rows"):
                job.watch(str(tmp_path), max_files=max_files)
        else:
            job.wait_for(job.watch(str(tmp_path), max_files=max_files))
            assert job.read().count() == rows


def test_rows_dropped_by_watermark_raise_error(spark, tmp_path):
    runner = StreamingJobRunner(IdleAlerts, spark, tmp_path)
    runner.feed([make_ping(make_timestamp(days=9))])
    with pytest.raises(RuntimeError, match="out of arrival order"):
        runner.feed([make_ping(make_timestamp(9))])


def test_missed_departure_warning_waits_for_both_streams_and_is_not_retracted(
    spark, tmp_path
):
    def make_plan(route_id, planned_start, received_at=make_timestamp(0)):
        return {
            "route_id": route_id,
            "planned_start": planned_start,
            "received_at": received_at,
        }

    runner = StreamingJobRunner(MissedDepartures, spark, tmp_path)
    plans = [
        make_plan(route_id, make_timestamp(8)) for route_id in ("R", "silent", "moved")
    ] + [make_plan("moved", make_timestamp(11), make_timestamp(8, 30))]
    assert runner.feed(
        plans, [make_ping(make_timestamp(8, 30)), make_ping(make_timestamp(9))]
    ).isEmpty()
    warnings_df = runner.feed(
        [make_plan("silent", make_timestamp(20), make_timestamp(10))],
        [make_ping(make_timestamp(11, 30), route_id="silent")],
        stop_once=True,
    )
    assert_same_rows(
        warnings_df,
        [("silent", make_timestamp(8, 30), None, None, make_timestamp(11, 30))],
    )
    runner.job.finish()
    assert_same_rows(
        runner.job.read().select("route_id", "due_at"),
        [("silent", make_timestamp(8, 30)), ("moved", make_timestamp(11, 30))],
    )


def test_idle_alerts_tolerate_future_dated_ping_and_can_be_retracted(spark, tmp_path):
    runner = StreamingJobRunner(IdleAlerts, spark, tmp_path)
    pings = [
        make_ping(make_timestamp(10, minute), idle_flag=int(minute < 2))
        for minute in range(5)
    ]
    assert (
        runner.feed(
            [*pings, make_ping(make_timestamp(days=300), make_timestamp(10))]
        ).count()
        == 4
    )

    alerts_df = runner.feed(
        [
            make_ping(make_timestamp(10, minute), make_timestamp(12, 15))
            for minute in (14, 15, 16, 17)
        ],
        stop_once=True,
    )
    assert_same_rows(alerts_df, [("R", make_timestamp(9, 15), 5, 2, 40.0)])
    runner.feed([make_ping(make_timestamp(days=2))])
    assert runner.state_rows == 8


def test_late_ping_merges_two_sessions(spark, tmp_path):
    runner = StreamingJobRunner(TrackingSessions, spark, tmp_path)
    assert (
        runner.feed(
            [
                make_ping(make_timestamp(8)),
                make_ping(make_timestamp(10)),
                make_ping(make_timestamp(10, 30), engine_on=0),
            ]
        ).count()
        == 3
    )
    sessions_df = runner.feed(
        [
            make_ping(make_timestamp(10, 15), make_timestamp(10, 15, days=1)),
            make_ping(make_timestamp(8, 1), make_timestamp(9, days=1)),
        ],
        stop_once=True,
    )
    assert_same_rows(
        sessions_df,
        [
            ("R", make_timestamp(8), make_timestamp(8), 1, 1),
            ("R", make_timestamp(10), make_timestamp(10, 30), 3, 2),
        ],
    )


def test_stale_or_invalid_ping_does_not_overwrite_last_position(spark, tmp_path):
    runner = StreamingJobRunner(LastPositions, spark, tmp_path)
    runner.feed([make_ping(make_timestamp(10), seq=5, lat=2.0)])
    ignored_pings = [
        make_ping(make_timestamp(9), make_timestamp(11), seq=6),
        make_ping(make_timestamp(10), make_timestamp(11), seq=4),
        make_ping(make_timestamp(11), lat=91.0),
    ]
    positions_df = runner.feed(ignored_pings, stop_once=True)
    assert_same_rows(positions_df.select("seq", "lat"), [(5, 2.0)])


def test_late_delivery_report_updates_hourly_otd(spark, tmp_path):
    runner = StreamingJobRunner(HourlyOtd, spark, tmp_path)
    runner.feed(
        [{"delivered_at": make_timestamp(10, 59), "promised_at": make_timestamp(11)}]
        * 19
        + [{"delivered_at": make_timestamp(10)}]
    )
    hourly_otd_df = runner.feed(
        [
            {
                "delivered_at": make_timestamp(10, 5),
                "received_at": make_timestamp(days=60),
            }
        ],
        stop_once=True,
    )
    assert_same_rows(
        hourly_otd_df, [(None, make_timestamp(10), 21, 19, 100 * 19 / 21, True)]
    )


def test_defects_join_orders_regardless_of_arrival_order(spark, tmp_path):
    runner = StreamingJobRunner(DefectsWithOrders, spark, tmp_path)
    runner.feed(
        [{"order_id": "first"}, {"order_id": "too early"}],
        [{"order_id": "second"}, {"order_id": None}],
    )
    joined_df = runner.feed(
        [
            {"order_id": order_id, "received_at": make_timestamp(days=14)}
            for order_id in ("second", "second", None)
        ],
        [
            {"order_id": "first", "received_at": make_timestamp(days=14)},
            {"order_id": "too early", "received_at": make_timestamp(1, days=14)},
        ],
        stop_once=True,
    )
    assert_same_rows(
        joined_df.select("order_id"), [("first",), ("second",), ("second",)]
    )


def test_restatement_retracts_supplier_alert(spark, tmp_path):
    runner = StreamingJobRunner(LiveSupplierAlerts, spark, tmp_path)
    january_kpis = {"month": date(2025, 1, 1), "on_time_rate": 0.5}
    assert (
        runner.feed(
            [{**january_kpis, "supplier": supplier} for supplier in "AB"]
        ).count()
        == 2
    )
    restated_fields = {
        "month": date(2025, 1, 20),
        "received_at": make_timestamp(days=1),
    }
    restatements = [
        {**restated_fields, "supplier": "A"},
        {**restated_fields, "supplier": "B", "defect_rate": 0.1},
    ]
    alerts_df = runner.feed(restatements, stop_once=True)
    assert_same_rows(
        alerts_df, [("B", date(2025, 1, 1), "defect_rate", 0.1, 0.02, "CRITICAL")]
    )


def test_duplicate_file_is_skipped(spark, tmp_path):
    runner = StreamingJobRunner(InboxLoader, spark, tmp_path)
    first_file, second_file = (
        {"feed": "suppliers", "body": f"supplier,month\n{supplier},2024-01\n{supplier}"}
        for supplier in "AB"
    )
    runner.feed([{**first_file, "file_id": 1}, {**first_file, "file_id": 2}])
    totals_df = runner.feed(
        [
            {**first_file, "file_id": 3, "received_at": make_timestamp(days=900)},
            {**second_file, "file_id": 4},
        ],
        stop_once=True,
    )
    assert_same_rows(totals_df, [("suppliers", 4, 2, 2, 2)])
    assert_same_rows(
        runner.job.tables.rows(SUPPLIERS).select("file_id", "supplier"),
        [(1, "A"), (4, "B")],
    )
