"""Test GPS jobs with no unique correct output against brute-force references and their documented invariants."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.functions.vectors import arc_km, find_neighbor_candidates, unit_vectors
from kerbside.kpis.sql import CURRENT_PLANS_SQL
from kerbside.operators.skew import GROUP_ROWS_SETTING
from kerbside.sources.schemas import PLACEHOLDER_ROUTE
from kerbside.sources.tables import read_table
from kerbside.tracks import queries
from kerbside.tracks.maps import AreaCoverage
from kerbside.tracks.places import match_delivery_positions, with_enclosing_station
from kerbside.tracks.resequencing import MIN_GAIN_SHARE, ChainedPath, resequence_stops
from kerbside.tracks.simplification import simplify_traces
from kerbside.tracks.sql import DELIVERY_POSITIONS_SQL, GEOLOCATED_PINGS, TRACK_POINTS
from kerbside.tracks.trips import _FixLinker, split_into_trips
from tests.support import (
    collect_tuples,
    assert_same_rows,
    make_timestamp,
    haversine_km,
    run_duckdb_sql,
    settings,
    table,
)


def bearing(origin, target):
    lat1, lon1, lat2, lon2 = map(math.radians, (*origin, *target))
    northward = math.cos(lat1) * math.sin(lat2) - math.sin(lat1) * math.cos(
        lat2
    ) * math.cos(lon2 - lon1)
    return math.atan2(math.sin(lon2 - lon1) * math.cos(lat2), northward)


def cross_track_distance_km(point, start, end):
    """Return the distance from a point to an arc using spherical trigonometry, independent of the job's vector math."""
    angular_dist = haversine_km(*start, *point) / 6371
    bearing_diff = bearing(start, point) - bearing(start, end)
    along_track_km = 6371 * math.atan2(
        math.sin(angular_dist) * math.cos(bearing_diff), math.cos(angular_dist)
    )
    if 0 < along_track_km < haversine_km(*start, *end):
        return 6371 * abs(math.asin(math.sin(angular_dist) * math.sin(bearing_diff)))
    return min(haversine_km(*start, *point), haversine_km(*end, *point))


def douglas_peucker_size(points):
    offsets = [
        cross_track_distance_km(point, points[0], points[-1]) for point in points[1:-1]
    ]
    if max(offsets, default=0) <= 0.05:
        return min(len(points), 2)
    split_idx = offsets.index(max(offsets)) + 1
    return (
        douglas_peucker_size(points[: split_idx + 1])
        + douglas_peucker_size(points[split_idx:])
        - 1
    )


def validate_simplified_traces(simplified_rows, tables_dir):
    """Assert that each simplified trace keeps its endpoints and stays within tolerance; return the original traces."""
    points = collect_tuples(
        run_duckdb_sql(
            tables_dir,
            f"SELECT seq, route_id, ts, lat, lon FROM {TRACK_POINTS} ORDER BY ts",
        )
    )
    retained_points = set(simplified_rows)
    assert len(retained_points) == len(simplified_rows) and retained_points <= set(
        points
    )
    traces = defaultdict(list)
    for point in points:
        traces[point[1], point[2].date()].append(point)
    for trace in traces.values():
        retained_indices = [
            idx for idx, point in enumerate(trace) if point in retained_points
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(trace) - 1)
        for start, end in pairwise(retained_indices):
            assert all(
                cross_track_distance_km(p[3:], trace[start][3:], trace[end][3:])
                < 0.05001
                for p in trace[start + 1 : end]
            )
    return [[point[3:] for point in trace] for trace in traces.values()]


def test_simplification_preserves_shape_with_size_close_to_douglas_peucker(
    spark, sample_dir
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 300}):
        simplified_rows = collect_tuples(
            queries.trace_simplification(spark, sample_dir)
        )
    assert len(simplified_rows) <= 1.01 * sum(
        map(
            douglas_peucker_size,
            validate_simplified_traces(simplified_rows, sample_dir),
        )
    )


def test_simplification_of_messy_traces_matches_with_and_without_skew_splitting(
    spark, splitting_spark, messy_dir
):
    simplified_rows = collect_tuples(
        queries.trace_simplification(splitting_spark, messy_dir)
    )
    assert len(simplified_rows) <= 1.25 * sum(
        map(
            douglas_peucker_size, validate_simplified_traces(simplified_rows, messy_dir)
        )
    )
    assert_same_rows(queries.trace_simplification(spark, messy_dir), simplified_rows)


def test_simplification_of_large_traces_reduces_line_to_endpoints_and_preserves_zigzag(
    spark,
):
    def make_trace(route_id, points, lon_expr):
        ts_expr = "TIMESTAMP_NTZ '2025-03-03' + id * INTERVAL 0.2 SECONDS AS ts"
        return spark.range(points).selectExpr(
            "id AS seq",
            f"'{route_id}' AS route_id",
            ts_expr,
            "id / 1e4 + 1 AS lat",
            lon_expr,
        )

    line_df = make_trace("line", 400_000, "7e0 AS lon")
    shuttle_df = make_trace("shuttle", 20_000, "1e0 + id % 2 AS lon")
    zigzag_df = make_trace("zigzag", 100_000, "1e0 + id % 2 / 100 AS lon").withColumn(
        "lat", (F.col("lat") - 1) * 6
    )
    with settings(spark, {GROUP_ROWS_SETTING: 30_000}):
        simplified_df = simplify_traces(
            line_df.union(zigzag_df).union(shuttle_df.withColumn("lat", F.lit(1.0)))
        )
    assert dict(simplified_df.groupBy("route_id").count().collect()) == {
        "line": 2,
        "zigzag": 100_000,
        "shuttle": 2,
    }


def test_geofence_join_matches_brute_force_for_any_radius(spark):
    rng = np.random.default_rng(0)
    radii = [0.3, 0.9, 2.0, 7.5, 0.0, -1.0] * 5 + [5_000.0, 1e300]
    centres = rng.normal([50, 179.8], 0.03, (len(radii), 2)).tolist()
    geofences = [
        (f"S{number}", *centre, radius)
        for number, (centre, radius) in enumerate(zip(centres, radii))
    ]
    points = np.vstack(
        [
            rng.normal([50, 179.8], 0.05, (300, 2)),
            rng.uniform(-90, 90, (100, 2)),
            centres,
        ]
    ).tolist()

    stations_df = spark.createDataFrame(
        geofences, "station_id string, lat double, lon double, fence_km double"
    )
    actual_df = with_enclosing_station(
        spark.createDataFrame(points, "lat double, lon double"), stations_df
    )
    distances = [
        [(haversine_km(*point, lat, lon), name, km) for name, lat, lon, km in geofences]
        for point in points
    ]
    assert_same_rows(
        actual_df,
        [
            (*point, min(c for c in candidates if c[0] <= c[2])[1])
            for point, candidates in zip(points, distances)
        ],
    )


def test_delivery_matches_nearest_ping_with_ties_broken_by_timestamp_then_seq(
    either_spark,
):
    pings = [
        {"route_id": "R", "ts": make_timestamp(9, minute), "lat": 50.0, "lon": 1.0}
        for minute in [0] * 40 + [10] * 40
    ]
    ping_seq_by_minute = {
        -11: None,
        -10: 1,
        0: 1,
        5: 1,
        6: 41,
        10: 41,
        20: 41,
        21: None,
    }
    orders = [
        {
            "order_id": str(minute),
            "route_id": "R",
            "delivered_at": make_timestamp(9, minute),
        }
        for minute in ping_seq_by_minute
    ]
    inputs = table(either_spark, "delivery_orders", orders * 9), table(
        either_spark, "gps_logs", pings
    )
    expected = [(str(minute), seq) for minute, seq in ping_seq_by_minute.items()]
    assert_same_rows(
        match_delivery_positions(*inputs).select("order_id", "ping_seq"), expected * 9
    )


def path_length_km(path):
    return sum(haversine_km(*start, *end) for start, end in pairwise(path))


def assert_two_opt_converged(path):
    max_gain_km = MIN_GAIN_SHARE * path_length_km(path) + 1e-9
    for first, last in combinations(range(1, len(path)), 2):
        before = path[first - 1]
        after = path[last + 1 : last + 2]
        current_km = path_length_km([before, path[first]]) + path_length_km(
            [path[last], *after]
        )
        assert (
            current_km
            - path_length_km([before, path[last]])
            - path_length_km([path[first], *after])
            <= max_gain_km
        )


@pytest.mark.parametrize("network", ["sample_dir", "messy_dir"])
def test_resequencing_visits_all_stops_and_converges_under_two_opt(
    spark, request, network
):
    tables_dir = request.getfixturevalue(network)
    stops_sql = f"""SELECT DISTINCT p.route_id, delivered_at::DATE, seq, g.lat, g.lon, ts
                FROM ({DELIVERY_POSITIONS_SQL}) p JOIN gps_logs g ON seq = ping_seq ORDER BY ts"""
    tours = defaultdict(dict)
    for route_id, day, seq, lat, lon, _ in collect_tuples(
        run_duckdb_sql(tables_dir, stops_sql)
    ):
        tours[route_id, day][seq] = (lat, lon)

    proposals = queries.stop_resequencing(spark, tables_dir).collect()
    assert sorted((row.route_id, row.day) for row in proposals) == sorted(
        key for key in tours if len(tours[key]) >= 3
    )
    for row in proposals:
        driven_stops = tours[row.route_id, row.day]
        path = [driven_stops[seq] for seq in row.visit_order]
        assert (row.stops, row.visit_order[0], sorted(row.visit_order)) == (
            len(driven_stops),
            [*driven_stops][0],
            sorted(driven_stops),
        )
        assert (row.driven_km, row.proposed_km) == pytest.approx(
            (path_length_km(driven_stops.values()), path_length_km(path))
        )
        assert row.proposed_km <= row.driven_km
        assert_two_opt_converged(path)


def test_resequencing_of_large_tour_converges_under_two_opt(either_spark):
    points = (np.random.default_rng(0).random((700, 2)) / 10 + 50).tolist()
    rows = [
        ("R", make_timestamp(12), seq, make_timestamp(seconds=seq), *point)
        for seq, point in enumerate(points)
    ]
    schema = "route_id string, delivered_at timestamp_ntz, ping_seq long, ping_ts timestamp_ntz, lat double, lon double"
    (tour,) = resequence_stops(either_spark.createDataFrame(rows, schema)).collect()
    assert tour.visit_order[0] == 0 and sorted(tour.visit_order) == list(range(700))
    assert tour.proposed_km < tour.driven_km / 2
    assert_two_opt_converged([points[seq] for seq in tour.visit_order])


def test_resequencing_of_large_clustered_tour_matches_with_and_without_skew_splitting(
    spark,
):
    positions_df = spark.range(60_000).selectExpr(
        "'R' AS route_id",
        "TIMESTAMP_NTZ '2025-03-03' AS delivered_at",
        "id AS ping_seq",
        "TIMESTAMP_NTZ '2025-03-03' + id * INTERVAL 1 SECOND AS ping_ts",
        "40 + pmod(hash(id % 30), 97) / 10 + pmod(hash(id, 1), 9973) / 1e5 AS lat",
        "pmod(hash(id % 30, 2), 97) / 10 + pmod(hash(id, 3), 9973) / 1e5 AS lon",
    )
    with settings(spark, {GROUP_ROWS_SETTING: 20_000}):
        (split_tour,) = resequence_stops(positions_df).collect()
    assert_same_rows(resequence_stops(positions_df), [tuple(split_tour)])
    assert split_tour.visit_order[0] == 0 and sorted(split_tour.visit_order) == list(
        range(60_000)
    )
    points = collect_tuples(positions_df.select("lat", "lon"))
    assert split_tour.driven_km == pytest.approx(path_length_km(points))
    assert split_tour.proposed_km == pytest.approx(
        path_length_km([points[seq] for seq in split_tour.visit_order])
    )


def test_chained_path_splits_only_at_long_legs():
    lat = np.arange(30_000) / 1e4 + np.arange(30_000) // 10_000
    assert (
        ChainedPath.of(
            np.arange(30_000), unit_vectors(lat, np.zeros(30_000))
        ).sizes.tolist()
        == [10_000] * 3
    )


@pytest.mark.parametrize("network", ["sample_dir", "messy_dir"])
def test_coverage_estimates_are_close_to_exact_counts(
    spark, request, network, tmp_path
):
    tables_dir = request.getfixturevalue(network)
    visits_sql = f"""(SELECT carrier_id, ts::DATE AS day, [floor(lat * 1000), floor(lon * 1000)] AS cell
                  FROM {GEOLOCATED_PINGS} JOIN ({CURRENT_PLANS_SQL}) USING (route_id))"""
    exact_counts_sql = f"""
        SELECT d.carrier_id, d.day, count(*) FILTER (v.day = d.day), count(DISTINCT cell) FILTER (v.day = d.day),
               count(DISTINCT cell)
        FROM (SELECT DISTINCT carrier_id, day FROM {visits_sql}) d
        JOIN {visits_sql} v ON v.carrier_id IS NOT DISTINCT FROM d.carrier_id AND v.day BETWEEN d.day - 6 AND d.day
        GROUP BY ALL"""
    expected = {
        row[:3]: row[3:]
        for row in collect_tuples(run_duckdb_sql(tables_dir, exact_counts_sql))
    }
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(
            queries.area_coverage_estimates(spark, tables_dir, str(tmp_path))
        )
    }
    assert actual.keys() == expected.keys()
    assert all(
        actual[key] == pytest.approx(cells, rel=0.03, abs=1)
        for key, cells in expected.items()
    )

    week_df = AreaCoverage(spark, str(tmp_path)).between(
        date(2025, 3, 4), date(2025, 3, 10)
    )
    week_cells = dict(collect_tuples(week_df.select("carrier_id", "cells")))
    for (carrier, day, _), (_, cells_7d) in expected.items():
        if day == date(2025, 3, 10):
            assert week_cells[carrier] == pytest.approx(cells_7d, rel=0.03)


def test_trips_separate_vans_on_same_road_across_midnight_and_antimeridian(
    either_spark,
):
    def make_van_pings(start_seconds, step_seconds, lat):
        timestamps = (
            make_timestamp(47, seconds=start_seconds + step * step_seconds + step % 3)
            for step in range(100)
        )
        lons = ((179.9 + step * 0.002 + 180) % 360 - 180 for step in range(100))
        return [
            {"route_id": PLACEHOLDER_ROUTE, "ts": ts, "lat": lat, "lon": lon}
            for ts, lon in zip(timestamps, lons)
        ]

    van_pings = [
        make_van_pings(0, 60, -17.0),
        make_van_pings(20, 60, -17.0),
        make_van_pings(0, 300, -17.5),
    ]
    van_pings[0][50]["lat"] = -18.5
    edge_cases = [
        van_pings[1][0],
        {"route_id": PLACEHOLDER_ROUTE, "ts": make_timestamp(47)},
        {**van_pings[2][0], "route_id": "other"},
    ]
    trips_df = split_into_trips(
        table(
            either_spark,
            "gps_logs",
            [*van_pings[0], *van_pings[1], *van_pings[2], *edge_cases],
        )
    ).summary

    expected = [
        (1, 99, False),
        (51, 1, True),
        (101, 101, False),
        (201, 100, False),
        (None, 1, True),
    ]
    assert_same_rows(trips_df.select("trip_id", "pings", "is_stray"), expected)
    first_trip = trips_df.where("trip_id = 1").first()
    assert first_trip.duration_hours == 99 / 60
    assert first_trip.distance_km == pytest.approx(
        haversine_km(-17, 0, -17, 0.198), rel=1e-4
    )


def test_each_van_yields_one_trip_at_any_ping_rate(spark):
    rng = np.random.default_rng(0)
    intervals_by_van = [
        np.full(4_000, seconds) for seconds in (1, 10, 30, 45, 120, 900)
    ]
    intervals_by_van += [
        rng.integers(*bounds, 4_000)
        for bounds in ((2, 10), (5, 20), (10, 120), (30, 400))
    ]
    intervals_by_van += [
        np.repeat([30, 120], [50, 999]),
        np.tile([60] * 19 + [25, 35], 50),
    ]
    pings, expected_km = [], []
    for van, intervals in enumerate(intervals_by_van):
        offsets = [
            seconds
            for seconds in [0, *np.cumsum(intervals).tolist()]
            if seconds <= 5 * 3600
        ]
        fixes = [
            {
                "ts": make_timestamp(9, seconds=seconds),
                "lat": 40 + seconds / 7200,
                "lon": 5.0 + van,
            }
            for seconds in offsets
        ]
        pings += [{"route_id": PLACEHOLDER_ROUTE, **fix} for fix in fixes]
        expected_km.append(haversine_km(40, 0, fixes[-1]["lat"], 0))
    trips = (
        split_into_trips(table(spark, "gps_logs", pings))
        .summary.orderBy("trip_id")
        .collect()
    )
    assert [trip.start_lon for trip in trips] == [
        5.0 + van for van in range(len(intervals_by_van))
    ]
    assert [trip.distance_km for trip in trips] == pytest.approx(expected_km, rel=0.001)


def test_trip_continues_after_signal_gap_regardless_of_distance(either_spark):
    def make_segment(start_seconds, lat, lon):
        fixes = (
            {
                "ts": make_timestamp(11, seconds=start_seconds + 60 * step),
                "lat": lat + step / 200,
            }
            for step in range(31)
        )
        return [{"route_id": PLACEHOLDER_ROUTE, "lon": lon, **fix} for fix in fixes]

    # Signal gaps of 45 minutes over 60 km and 2 hours over 250 km.
    trip_with_gaps = [
        *make_segment(0, 40, 5.0),
        *make_segment(75 * 60, 40.69, 5.0),
        *make_segment(225 * 60, 43.09, 5.0),
    ]
    later_candidate = make_segment(85 * 60, 39.5, 5.0)
    too_fast = [*make_segment(0, 40, 25.0), *make_segment(75 * 60, 41.15, 25.0)]
    out_of_phase = [
        *make_segment(0, 40, 45.0),
        *make_segment(75 * 60 + 30, 40.69, 45.0),
    ]
    trips = split_into_trips(
        table(
            either_spark,
            "gps_logs",
            [*trip_with_gaps, *later_candidate, *too_fast, *out_of_phase],
        )
    )

    expected = [(1, 93), (94, 31), (125, 31), (156, 31), (187, 31), (218, 31)]
    assert_same_rows(trips.summary.select("trip_id", "pings"), expected)
    assert trips.summary.where("trip_id = 1").first().distance_km == pytest.approx(
        haversine_km(40, 5, 43.24, 5)
    )


def test_trips_recover_known_routes_when_route_ids_are_masked(
    spark, splitting_spark, sample_dir
):
    pings_df, split_pings_df = (
        read_table(session, sample_dir, "gps_logs").where(
            F.col("route_id") != PLACEHOLDER_ROUTE
        )
        for session in (spark, splitting_spark)
    )
    trips, split_trips = (
        split_into_trips(df.withColumn("route_id", F.lit(PLACEHOLDER_ROUTE)))
        for df in (pings_df, split_pings_df)
    )
    assert_same_rows(split_trips.summary, trips.summary)
    pair_counts = Counter(
        collect_tuples(
            trips.pings.dropna().join(pings_df, "seq").select("route_id", "trip_id")
        )
    )

    def compute_purity(key_idx):
        max_counts = defaultdict(int)
        for pair, count in pair_counts.items():
            max_counts[pair[key_idx]] = max(max_counts[pair[key_idx]], count)
        return sum(max_counts.values()) / pair_counts.total()

    assert (
        trips.summary.agg(F.sum("pings")).first()[0]
        == trips.pings.count()
        == pings_df.count()
    )
    assert compute_purity(0) > 0.98
    assert compute_purity(1) > 0.98


@pytest.mark.parametrize("vans", [10, 100])
def test_grid_linking_in_dense_area_matches_brute_force_with_bounded_distance_computations(
    monkeypatch, vans
):
    rng = np.random.default_rng(0)
    seconds = (
        rng.uniform(0, 600, (vans, 1))
        + rng.choice([60, 300], (vans, 1)) * np.arange(120)
    ).ravel()
    random_walks = rng.normal(50, 0.04, (2, vans, 1)) + rng.normal(
        0, 0.002, (2, vans, 120)
    ).cumsum(axis=2)
    time_order = np.argsort(seconds)
    budget = [400 * len(seconds)]

    def counting_arc_km(first, second):
        budget[0] -= len(first)
        assert budget[0] >= 0
        return arc_km(first, second)

    def compute_links():
        linker = _FixLinker(
            seconds[time_order], unit_vectors(*random_walks.reshape(2, -1))[time_order]
        )
        linker.link_all()
        return linker.previous.tolist()

    with monkeypatch.context() as patch:
        patch.setattr("kerbside.tracks.trips.arc_km", counting_arc_km)
        grid_links = compute_links()
    # Disable the grid index to force a brute-force search. The patch target must name is_worth_a_grid.
    for module in ("tracks.trips", "functions.vectors"):
        monkeypatch.setattr(f"kerbside.{module}.is_worth_a_grid", lambda *_: False)
    assert grid_links == compute_links()


@pytest.mark.parametrize("town", [(50, 8), (-17, 180), (89.7, 0)])
def test_grid_search_finds_each_neighbor_once_and_prunes_most_other_points(town):
    rng = np.random.default_rng(0)
    points, centres = (
        unit_vectors(*rng.normal(town, 0.1, (count, 2)).T) for count in (2_000, 1_000)
    )
    radii_km = rng.uniform(0, 1, 1_000)
    start = rng.integers(0, 900, 1_000)
    stop = rng.integers(800, 2_001, 1_000)
    candidates = [
        pair
        for batch in find_neighbor_candidates(points, centres, radii_km, start, stop)
        for pair in zip(*batch)
    ]
    neighbors = np.argwhere(arc_km(centres[:, None], points) <= radii_km[:, None])
    assert {
        (centre, point)
        for centre, point in neighbors
        if start[centre] <= point < stop[centre]
    } <= set(candidates)
    assert all(start[centre] <= point < stop[centre] for centre, point in candidates)
    assert len(set(candidates)) == len(candidates) < (stop - start).sum() / 5
