"""Scalability tests covering physical plan shape and the distribution of skewed keys across tasks."""

import re

import pytest
from pyspark.sql import functions as F

from kerbside.alerts import queries as alerts
from kerbside.alerts.suppliers import supplier_alerts
from kerbside.kpis import queries as kpis
from kerbside.kpis.actuals import gps_legs, ping_ordering, route_actuals
from kerbside.operators.joins import (
    BROADCAST_BYTES_SETTING,
    lookup_join,
    many_to_many_left_join,
    salted_join,
)
from kerbside.operators.skew import GROUP_ROWS_SETTING
from kerbside.reports import queries as reports
from kerbside.sources.tables import read_table
from kerbside.tracks import queries as tracks
from kerbside.tracks.movement import idle_episodes, route_movement
from kerbside.tracks.places import match_delivery_positions
from tests.support import settings

ROW_COUNT = 300_000
LARGE_DATA_CONF = {
    GROUP_ROWS_SETTING: 10_000,
    BROADCAST_BYTES_SETTING: 100_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_route_actuals_scan_and_shuffle_pings_once(spark, sample_dir, plan_of):
    plan = plan_of(kpis.route_actuals(spark, sample_dir))
    assert [operators(plan).count(name) for name in ("Scan", "Exchange", "Sort")] == [
        1,
        1,
        1,
    ]
    assert "PushedFilters: [IsNotNull(route_id)]" in plan
    assert "speed_kmh" not in plan and "received_at" not in plan


@pytest.mark.parametrize(
    "query",
    [tracks.idle_episodes, tracks.despiked_route_distance, tracks.delivery_positions],
)
def test_chained_windows_share_one_shuffle_and_sort(spark, sample_dir, plan_of, query):
    operator_names = operators(plan_of(query(spark, sample_dir)))
    assert (operator_names.count("Exchange"), operator_names.count("Sort")) == (1, 1)


@pytest.mark.parametrize("job", [route_movement, idle_episodes, route_actuals])
def test_skewed_route_adds_one_summary_shuffle_and_no_extra_scan(
    either_spark, sample_dir, plan_of, job
):
    plan = plan_of(job(read_table(either_spark, sample_dir, "gps_logs")))
    assert plan.count(") Scan parquet") == 1
    assert (
        operators(plan).count("Exchange")
        == operators(plan).count("Sort")
        == 1 + ("_slice" in plan)
    )


def with_skewed_route_id(df):
    return df.withColumn(
        "route_id", F.expr("if(crc32(route_id) % 3 = 0, 'hot', route_id)")
    )


def test_skewed_route_legs_add_one_scan_and_summary_shuffles(
    splitting_spark, sample_dir, plan_of
):
    plan = plan_of(
        gps_legs(
            with_skewed_route_id(read_table(splitting_spark, sample_dir, "gps_logs"))
        )
    )
    assert (
        "_slice" in plan
        and plan.count(") Scan parquet") == 2
        and operators(plan).count("Exchange") <= 3
    )


def test_skewed_route_delivery_positions_are_matched_in_one_pass_after_sampling(
    splitting_spark, sample_dir, plan_of
):
    orders_df, pings_df = (
        read_table(splitting_spark, sample_dir, name)
        for name in ("delivery_orders", "gps_logs")
    )
    rows_read = splitting_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    positions_df = match_delivery_positions(
        with_skewed_route_id(orders_df),
        with_skewed_route_id(pings_df).mapInArrow(count_rows, pings_df.schema),
    )
    positions_df.collect()
    assert "_slice" in plan_of(positions_df) and rows_read.value == 2 * pings_df.count()


def test_supplier_alert_rules_do_not_shuffle(spark, sample_dir, plan_of):
    operator_names = operators(
        plan_of(supplier_alerts(read_table(spark, sample_dir, "supplier_kpis")))
    )
    assert (operator_names.count("Scan"), operator_names.count("Exchange")) == (1, 0)


@pytest.mark.parametrize(
    "query",
    [
        alerts.rule_table_alerts,
        alerts.threshold_sweep,
        reports.driver_double_bookings,
        tracks.station_fence_visits,
    ],
)
def test_join_queries_use_equi_joins_and_no_python_udfs(
    spark, sample_dir, plan_of, query
):
    operator_names = operators(plan_of(query(spark, sample_dir)))
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas|Arrow", " ".join(operator_names)
    )


def test_stratified_sample_applies_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert (
        operators(plan_of(reports.order_audit_sample(spark, sample_dir))).count(
            "WindowGroupLimit"
        )
        == 2
    )


@pytest.mark.parametrize(
    "hot_time", ["id", "0", "NULL"], ids=["spread", "one instant", "no time"]
)
def test_skewed_route_is_split_into_bounded_slices(spark, hot_time):
    pings_df = spark.range(ROW_COUNT).selectExpr(
        "id AS seq",
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS route_id",
        f"CAST(timestamp_seconds(if(id % 3 = 0, {hot_time}, id)) AS timestamp_ntz) AS ts",
    )
    with settings(spark, LARGE_DATA_CONF):
        ordering = ping_ordering(pings_df, ["route_id"])
    slice_sizes_df = ordering.sliced(pings_df).groupBy(*ordering.slice_keys).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] <= 10_000
    assert slice_sizes_df.where("route_id <> 'hot'").count() == 1000


def with_copies_on_the_right(facts, details, keys):
    return many_to_many_left_join(
        details, facts.withColumn("is_fact", F.lit(True)), keys
    ).where("is_fact")


@pytest.mark.parametrize(
    "join", [salted_join, lookup_join, many_to_many_left_join, with_copies_on_the_right]
)
def test_skewed_join_key_does_not_overload_any_task(spark, plan_of, join):
    facts_df = spark.range(ROW_COUNT, numPartitions=48).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = join(
            facts_df,
            spark.range(ROW_COUNT).selectExpr("id AS key", "id AS tag"),
            ["key"],
        )
        assert "Broadcast" not in plan_of(joined_df)
        rows_per_task = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(rows_per_task) == ROW_COUNT
    assert max(rows_per_task) <= 2 * ROW_COUNT / 16


@pytest.mark.parametrize(("text_length", "is_broadcast"), [(10, True), (20_000, False)])
def test_lookup_table_is_broadcast_only_within_byte_limit(
    spark, plan_of, text_length, is_broadcast
):
    lookup_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), text_length))
    with settings(spark, LARGE_DATA_CONF):
        assert (
            "Broadcast"
            in plan_of(lookup_join(spark.range(ROW_COUNT), lookup_df, ["id"]))
        ) == is_broadcast
