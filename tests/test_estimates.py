"""Tests that compare approximate and sampled reports with exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbside.functions.sql import seconds
from kerbside.reports import queries
from kerbside.reports.defects import draw_audit_sample
from kerbside.sources.tables import Deliveries
from tests.support import collect_tuples, assert_same_rows, run_duckdb_sql


@pytest.fixture(params=["large_sample_dir", "messy_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def test_lateness_quantiles_are_within_rank_error(spark, tables_dir):
    exact_sql = f"""SELECT carrier_id, date_trunc('week', promised_at)::DATE, list(minutes ORDER BY minutes)
                FROM (SELECT *, {seconds("promised_at", "delivered_at")} / 60 AS minutes FROM delivery_orders)
                WHERE minutes IS NOT NULL GROUP BY ALL"""
    groups = {
        (carrier, week): values
        for carrier, week, values in collect_tuples(
            run_duckdb_sql(tables_dir, exact_sql)
        )
    }
    actual = collect_tuples(queries.lateness_quantiles(spark, tables_dir))
    assert len(actual) == len(groups)
    for carrier, week, deliveries, *estimates in actual:
        values = groups[carrier, week]
        assert deliveries == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.001) * deliveries)
            max_rank = math.ceil((quantile + 0.001) * deliveries)
            assert (
                values[max(min_rank - 1, 0)]
                <= estimate
                <= values[min(max_rank, deliveries - 1)]
            )


def test_audit_sample_is_uniform_with_expected_size_per_stratum(spark, tables_dir):
    strata_sql = """SELECT station_id, (EXISTS (FROM defects d WHERE d.order_id = o.order_id))::INT,
                      list(DISTINCT order_id ORDER BY order_id)
               FROM delivery_orders o WHERE station_id IS NOT NULL AND order_id IS NOT NULL GROUP BY 1, 2"""
    strata = {
        (station, flag): ids
        for station, flag, ids in collect_tuples(run_duckdb_sql(tables_dir, strata_sql))
    }
    sample = queries.order_audit_sample(spark, tables_dir).collect()

    assert Counter((row.station_id, row.defect_flag) for row in set(sample)) == {
        stratum: min(20, len(ids)) for stratum, ids in strata.items()
    }
    relative_ranks = []
    for row in sample:
        ids = strata[row.station_id, row.defect_flag]
        assert (row.stratum_orders, row.weight) == (
            len(ids),
            len(ids) / min(20, len(ids)),
        )
        relative_ranks.append((ids.index(row.order_id) + 0.5) / len(ids))
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=1 / math.sqrt(len(relative_ranks))
    )


def test_audit_sample_ignores_row_order_and_duplicates(spark, messy_dir):
    inputs = Deliveries.read(spark, messy_dir)
    shuffled_orders = (
        inputs.orders.union(inputs.orders).orderBy(F.desc("promised_at")).repartition(3)
    )
    assert_same_rows(
        draw_audit_sample(shuffled_orders, inputs.defects),
        draw_audit_sample(inputs.orders, inputs.defects),
    )
