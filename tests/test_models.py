"""Model tests covering holdout accuracy, data leakage, exact solutions and edge cases."""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kerbside.functions.sql import VALID_POSITION, km
from kerbside.functions.times import hours_between, timestamp_ntz_literal
from kerbside.functions.vectors import arc_km, unit_vectors
from kerbside.kpis.actuals import route_actuals
from kerbside.kpis.current import get_latest_plans
from kerbside.kpis.orders import with_order_flags
from kerbside.kpis.scoreboard import SCOREBOARD_COLUMNS, build_scoreboard
from kerbside.kpis.sql import CURRENT_PLANS_SQL
from kerbside.models import order_risk, queries, route_duration
from kerbside.models.anomalies import rank_anomalies
from kerbside.models.linear import LinearModel
from kerbside.models.queries import DEFAULT_CUTOFF, DEFAULT_FORECAST_START
from kerbside.models.volume import forecast_volumes
from kerbside.models.zones import delivery_zones
from kerbside.sources.schemas import to_ddl
from kerbside.sources.tables import Deliveries
from kerbside.tracks.movement import route_movement
from kerbside.tracks.sql import DELIVERY_POSITIONS_SQL
from tests.support import assert_same_rows, make_timestamp, run_duckdb_sql, table


@pytest.fixture(scope="module")
def large(spark, large_sample_dir):
    return Deliveries.read(spark, large_sample_dir)


@pytest.fixture(scope="module")
def messy(spark, messy_dir):
    return Deliveries.read(spark, messy_dir)


@pytest.fixture(scope="module")
def result_of(spark, splitting_spark, large_sample_dir, messy_dir):
    """Look up a model's result on a dataset. Models are fitted concurrently, as each runs many small sequential jobs."""
    iterative_queries = [queries.driver_adjusted_otd, queries.delivery_zones]
    supervised_queries = [
        queries.late_delivery_risk,
        queries.defect_risk,
        queries.route_duration_model,
        queries.route_finish_eta,
    ]
    runs = [
        (query, spark, large_sample_dir)
        for query in supervised_queries + iterative_queries
    ]
    runs += [(query, splitting_spark, messy_dir) for query in iterative_queries]
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            (query, tables_dir): pool.submit(query, session, tables_dir)
            for query, session, tables_dir in runs
        }
        yield lambda query, tables_dir=large_sample_dir: futures[
            query, tables_dir
        ].result()


def area_under_roc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


@pytest.mark.parametrize(
    ("query", "label", "least_area"),
    [
        (queries.late_delivery_risk, "int(delivered_at > promised_at)", 0.82),
        (queries.defect_risk, "defect_flag", 0.66),
    ],
)
def test_risk_models_meet_holdout_auc_and_calibration(
    result_of, large, query, label, least_area
):
    join_keys = ["order_id", "route_id", "promised_at"]
    risks = result_of(query).groupBy(join_keys).agg(F.avg("risk").alias("risk"))
    outcomes = (
        with_order_flags(large.orders, large.defects)
        .join(risks, join_keys)
        .selectExpr(f"{label} AS label", "risk")
    )
    scored = outcomes.dropna().toPandas()
    assert area_under_roc(scored["label"], scored["risk"]) >= least_area
    assert scored["risk"].mean() == pytest.approx(scored["label"].mean(), abs=0.01)


def test_duration_model_beats_plan_baseline(result_of, large):
    routes = result_of(queries.route_duration_model).join(
        route_actuals(large.pings), "route_id"
    )
    eval_df = routes.withColumn(
        "hours", hours_between("actual_start", "actual_end")
    ).where("hours BETWEEN 1 AND 16")
    model_mae, plan_mae = eval_df.selectExpr(
        "avg(abs(predicted_hours - hours))", "avg(abs(planned_hours - hours))"
    ).first()
    assert model_mae <= 0.6 * plan_mae


def test_finish_eta_beats_plan_baseline(result_of, large):
    routes = result_of(queries.route_finish_eta).join(
        route_actuals(large.pings), "route_id"
    )
    eval_df = routes.join(get_latest_plans(large.routes), "route_id").where(
        hours_between("as_of", "actual_end") <= 12
    )
    mae_exprs = (
        F.avg(F.abs(hours_between(column, "actual_end")))
        for column in ("predicted_end", "planned_end")
    )
    model_mae, plan_mae = eval_df.agg(*mae_exprs).first()
    assert model_mae <= 0.45 * plan_mae


def test_training_handles_outliers_raises_on_nonconvergence_and_reuses_saved_model(
    spark, tmp_path
):
    rows = [
        (kind, base + step / 1000)
        for kind, base in (("a", 1.0), (None, 2.0))
        for step in range(-20, 21)
    ]
    train_df = spark.createDataFrame(
        [*rows, ("a", 500.0)], "kind string, label double"
    ).coalesce(1)
    model = LinearModel(["kind"], [], is_binary=False, penalty=1)
    path = str(tmp_path / "model")
    with pytest.raises(ArithmeticError, match="did not converge"):
        replace(model, give_up_after=2).train(train_df, path)
    model.train(train_df, path)
    model.train(train_df.limit(0), path)
    predictions = dict(
        model.predict(train_df, path).select("kind", "prediction").distinct().collect()
    )
    assert predictions == pytest.approx({"a": 1, None: 2}, abs=0.02)


def test_volume_forecast_beats_last_week_baseline(spark, large_sample_dir, large):
    actual = large.orders.groupBy(
        "station_id", F.to_date("promised_at").alias("day")
    ).count()
    eval_df = queries.station_volume_forecast(spark, large_sample_dir).join(
        actual, ["station_id", "day"], "left"
    )
    error_exprs = (
        f"sum(abs({column} - coalesce(count, 0)))"
        for column in ("forecast_orders", "last_week_orders")
    )
    model_error, baseline_error = eval_df.selectExpr(*error_exprs).first()
    assert model_error <= 0.85 * baseline_error


def assert_same_predictions(left, right):
    """Compare predictions with a tolerance, since training sums floats in a nondeterministic order."""
    left, right = (df.orderBy(*df.columns).toPandas() for df in (left, right))
    pd.testing.assert_frame_equal(left, right, rtol=1e-6)


def test_risk_model_scores_messy_orders_without_label_leakage(messy, tmp_path):
    is_scored = F.col("promised_at") >= timestamp_ntz_literal(DEFAULT_CUTOFF)
    outcome_columns = ("delivered_at", "first_attempt")
    masked_orders = messy.orders.withColumns(
        {name: F.when(~is_scored, F.col(name)) for name in outcome_columns}
    )
    risks, masked_risks = (
        order_risk.predict_late_delivery_risk(
            orders, messy.routes, DEFAULT_CUTOFF, str(tmp_path / name)
        )
        for name, orders in {"seeing": messy.orders, "blind": masked_orders}.items()
    )
    scored = messy.orders.where(is_scored).select("order_id", "route_id", "promised_at")
    assert_same_rows(risks.where("risk BETWEEN 0 AND 1").drop("risk"), scored)
    assert_same_predictions(risks, masked_risks)


def test_finish_eta_handles_messy_routes_without_future_leakage(messy, tmp_path):
    etas = route_duration.predict_finish(
        messy.orders, messy.routes, messy.pings, DEFAULT_CUTOFF, str(tmp_path / "a")
    )
    assert 0 < etas.count() == etas.where("predicted_end >= as_of").count()

    def delay_future_events(df, time_col):
        delay = F.when(
            F.col(time_col) > F.col("as_of"), F.lit(timedelta(hours=3))
        ).otherwise(F.lit(timedelta(0)))
        return (
            df.join(etas, "route_id", "left")
            .withColumn(time_col, F.col(time_col) + delay)
            .select(df.columns)
        )

    orders = delay_future_events(messy.orders, "delivered_at")
    pings = delay_future_events(messy.pings, "ts")
    recomputed_etas = route_duration.predict_finish(
        orders, messy.routes, pings, DEFAULT_CUTOFF, str(tmp_path / "b")
    )
    assert_same_rows(recomputed_etas, etas)


def test_models_fall_back_to_baseline_without_training_data(messy, tmp_path):
    cutoff = date(2000, 1, 1)
    risks = order_risk.predict_defect_risk(
        messy.orders, messy.routes, messy.defects, cutoff, str(tmp_path / "risk")
    )
    assert_same_rows(risks.select("risk").distinct(), [(0.5,)])
    durations = route_duration.predict_durations(
        messy.orders, messy.routes, messy.pings, cutoff, str(tmp_path / "hours")
    )
    assert_same_rows(
        durations.where("planned_hours = 6").select("predicted_hours").distinct(),
        [(6.0,)],
    )


def test_constant_weekly_pattern_is_forecast_exactly(spark):
    weekly_pattern = [9, 8, 7, 6, 5, 2, 0]
    history = [
        {"station_id": "S", "promised_at": make_timestamp(12, days=day)}
        for day in range(35)
        for _ in range(weekly_pattern[day % 7])
    ]
    ignored = [
        {"station_id": "S", "promised_at": make_timestamp(days=35)},
        {"station_id": "S"},
        {"promised_at": make_timestamp(12)},
    ]
    forecast = forecast_volumes(
        table(spark, "delivery_orders", history + ignored), DEFAULT_FORECAST_START
    )
    days = (DEFAULT_FORECAST_START + timedelta(offset) for offset in range(7))
    assert_same_rows(
        forecast,
        [
            ("S", day, orders, float(orders))
            for day, orders in zip(days, weekly_pattern)
        ],
    )


def test_station_with_single_order_gets_forecast(spark):
    orders = table(
        spark,
        "delivery_orders",
        [{"station_id": "S", "promised_at": make_timestamp(12, days=33)}],
    )
    forecasts = [
        row.forecast_orders
        for row in forecast_volumes(orders, DEFAULT_FORECAST_START).collect()
    ]
    assert len(forecasts) == 7 and all(0 <= volume < math.inf for volume in forecasts)


@pytest.mark.parametrize("network", ["large_sample_dir", "messy_dir"])
def test_driver_effects_match_closed_form_ridge_solution(request, result_of, network):
    tables_dir = request.getfixturevalue(network)
    route_otd_sql = f"""SELECT driver_id, p.station_id || route_date AS shift,
                       100 * count(*) FILTER (delivered_at <= promised_at) / count(*) AS rate
                FROM ({CURRENT_PLANS_SQL}) p JOIN delivery_orders USING (route_id)
                WHERE delivered_at IS NOT NULL GROUP BY route_id, driver_id, shift"""
    routes = run_duckdb_sql(tables_dir, route_otd_sql).to_pandas().dropna()
    driver_dummies = pd.get_dummies(routes["driver_id"], dtype=float)
    design = np.hstack([driver_dummies, pd.get_dummies(routes["shift"], dtype=float)])
    mean = routes["rate"].mean()
    effects = np.linalg.solve(
        design.T @ design + 2 * np.eye(design.shape[1]),
        design.T @ (routes["rate"] - mean),
    )

    expected = routes.groupby("driver_id")["rate"].agg(["size", "mean"])
    expected["adjusted"] = mean + effects[: len(expected)]
    assert_same_rows(
        result_of(queries.driver_adjusted_otd, tables_dir),
        list(expected.itertuples(name=None)),
    )


def assert_valid_zones(zones, points):
    assert set(zones["station_id"]) == set(points["station_id"])
    for station, station_points in points.groupby("station_id"):
        station_zones = zones[zones["station_id"] == station].sort_values("zone")
        vectors, centroids = (
            unit_vectors(pdf["lat"].to_numpy(), pdf["lon"].to_numpy())
            for pdf in (station_points, station_zones)
        )
        distances = arc_km(vectors[:, None], centroids)
        nearest_zone = distances.argmin(axis=1)
        distinct_count = len(station_points.drop_duplicates())

        assert station_zones["zone"].tolist() == list(
            range(1, min(5, distinct_count) + 1)
        )
        assert (
            station_zones["deliveries"].tolist() == np.bincount(nearest_zone).tolist()
        )
        assert set(station_zones["station_deliveries"]) == {len(station_points)}
        for zone, centroid in enumerate(centroids):
            assert (
                arc_km(centroid, spherical_mean(vectors[nearest_zone == zone])) <= 0.1
            )
        if distinct_count >= 100:
            assert (distances.min(axis=1) ** 2).sum() <= 0.4 * (
                arc_km(vectors, spherical_mean(vectors)) ** 2
            ).sum()


def spherical_mean(vectors):
    return vectors.sum(axis=0) / np.linalg.norm(vectors.sum(axis=0))


@pytest.mark.parametrize("network", ["large_sample_dir", "messy_dir"])
def test_zone_clustering_converges(request, result_of, network):
    tables_dir = request.getfixturevalue(network)
    points_sql = f"""SELECT station_id, p.lat, p.lon
                 FROM ({DELIVERY_POSITIONS_SQL}) p JOIN (FROM stations WHERE {VALID_POSITION}) s USING (station_id)
                 WHERE {km("p.lat", "p.lon", "s.lat", "s.lon")} <= 50"""
    zones = result_of(queries.delivery_zones, tables_dir)
    assert_valid_zones(
        zones.toPandas(), run_duckdb_sql(tables_dir, points_sql).to_pandas()
    )


def test_tightly_packed_points_yield_all_zones_deterministically(spark):
    offsets = np.random.default_rng(0).random((150, 2)) / 1e4
    rows = [
        ("tight", 10 + lat_offset, 20 + lon_offset)
        for lat_offset, lon_offset in offsets.tolist()
    ]
    rows += [("two", 10.0, 20.1)] * 3 + [("two", 10.0, 20.0)]
    points = pd.DataFrame(rows, columns=["station_id", "lat", "lon"])
    stations = table(
        spark,
        "stations",
        [{"station_id": name, "lat": 10.0, "lon": 20.0} for name in ("tight", "two")],
    )
    zones = delivery_zones(spark.createDataFrame(points), stations)
    assert_valid_zones(zones.toPandas(), points)
    assert sorted(
        delivery_zones(spark.createDataFrame(points[::-1]), stations).collect()
    ) == sorted(zones.collect())


def test_anomalous_route_within_alert_thresholds_ranks_first(spark, sample_dir):
    inputs = Deliveries.read(spark, sample_dir)
    scoreboard = build_scoreboard(inputs).checkpoint()
    ranked = (
        rank_anomalies(scoreboard, route_movement(inputs.pings))
        .orderBy("anomaly_rank")
        .collect()
    )
    scores = [row.anomaly_score for row in ranked]
    assert scores == sorted(scores, reverse=True) and 0.5 < np.median(scores) < 1.5
    alerted = scoreboard.where(
        "route_date IS NOT NULL AND (otd_pct < 95 OR defect_rate_pct > 2)"
    )
    assert not {row.route_id for row in ranked} & {
        row.route_id for row in alerted.collect()
    }

    least_anomalous_id = ranked[-1].route_id
    reduced_speed = F.when(
        F.col("route_id") == least_anomalous_id, F.col("speed_kmh") / 5
    ).otherwise(F.col("speed_kmh"))
    reranked = rank_anomalies(
        scoreboard, route_movement(inputs.pings.withColumn("speed_kmh", reduced_speed))
    )
    top_anomaly = reranked.where("anomaly_rank = 1").first()
    assert (top_anomaly.route_id, top_anomaly.main_factor) == (
        least_anomalous_id,
        "mean_speed_kmh",
    ) and top_anomaly.factor_surprise < -3


def test_multivariate_outlier_is_top_anomaly(either_spark):
    def make_route(route_id, orders, overrun, **overrides):
        defaults = {"route_date": date(2025, 3, 3), "delivered": orders}
        return {
            **defaults,
            "route_id": route_id,
            "orders": orders,
            "duration_vs_sla_hr": overrun,
            **overrides,
        }

    # Duration increases with order count, except for one outlier with few orders and a long duration.
    eligible = [
        make_route(f"R{orders}", orders, math.log(orders / 30))
        for orders in range(10, 90)
    ]
    eligible += [
        make_route("small and slow", 15, 0.8),
        make_route("unknown", 40, None),
        make_route("endless", 40, math.inf),
    ]
    excluded = [
        make_route("alerted", 15, 0.8, otd_pct=50.0),
        make_route("undated", 15, 0.8, route_date=None),
    ]
    pings = table(
        either_spark,
        "gps_logs",
        [
            {"route_id": row["route_id"], "ts": make_timestamp(9)}
            for row in eligible + excluded
        ],
    )
    untracked = [make_route("untracked", 15, 0.8), make_route(None, 15, 0.8)]
    scoreboard = either_spark.createDataFrame(
        eligible + excluded + untracked, to_ddl(SCOREBOARD_COLUMNS)
    )

    ranked = (
        rank_anomalies(scoreboard, route_movement(pings))
        .orderBy("anomaly_rank")
        .collect()
    )
    assert sorted(row.route_id for row in ranked) == sorted(
        row["route_id"] for row in eligible
    )
    assert ranked[0].route_id == "small and slow" and ranked[0].main_factor in (
        "orders",
        "duration_vs_sla_hr",
    )
    for row in ranked:
        assert math.isfinite(row.anomaly_score)
        assert row.anomaly_rank == 1 + sum(
            other.anomaly_score > row.anomaly_score for other in ranked
        )
