import random
from fractions import Fraction
from itertools import accumulate, combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.operators.conjugate_gradient import solve
from kerbside.operators.grid_components import label_components
from kerbside.operators.intervals import find_overlapping_pairs
from kerbside.operators.joins import join_on, lookup_join, salted_join
from kerbside.operators.ordering import SkewAwareWindow
from kerbside.operators.quantiles import compute_exact_quantiles
from kerbside.operators.ranking import rank_descending
from kerbside.operators.rules import ThresholdRule, override_thresholds
from kerbside.operators.similar_sets import find_similar_pairs
from kerbside.sources.storage import staged
from tests.support import collect_tuples, assert_same_rows


@pytest.fixture(scope="module")
def readings():
    """Return (key, time, unique id, value) rows skewed towards two hot keys, one of which is null."""
    rng = random.Random(0)
    keys = ["hot"] * 5 + [None] * 3 + list("abcdefghijklmnop")
    return [
        (rng.choice(keys), rng.randrange(12), row_id, rng.choice([None] * 6 + [row_id]))
        for row_id in range(400)
    ]


def make_readings_df(spark, readings):
    return spark.createDataFrame(readings, "key string, time int, id int, value int")


def test_skew_aware_window_matches_sequential_reference(either_spark, readings):
    df = make_readings_df(either_spark, readings)
    window = SkewAwareWindow.fit(df, ["key"], ["time", "id"])
    df = window.neighbours(df, "value", before="before", after="after")
    df = window.rank(window.running_sum(df, "time", "sum"), "rank")

    expected = []
    for key in {reading[0] for reading in readings}:
        _, times, ids, values = zip(
            *sorted(reading for reading in readings if reading[0] == key)
        )
        for i, running_sum in enumerate(accumulate(times)):
            before = next(
                (value for value in reversed(values[:i]) if value is not None), None
            )
            after = next(
                (value for value in values[i + 1 :] if value is not None), None
            )
            expected.append(
                (ids[i], before, after, running_sum, times.index(times[i]) + 1)
            )
    assert_same_rows(df.select("id", "before", "after", "sum", "rank"), expected)


@pytest.mark.parametrize("join", [join_on, salted_join, lookup_join])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_joins_are_null_safe(splitting_spark, readings, join, how):
    right_rows = [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("unused", 5)]
    right = splitting_spark.createDataFrame(right_rows, ["key", "tag"])
    joined = join(make_readings_df(splitting_spark, readings), right, ["key"], how)

    matches = {
        reading: [(tag,) for key, tag in right_rows if key == reading[0]]
        for reading in readings
    }
    expected = {
        "inner": [reading + tag for reading, tags in matches.items() for tag in tags],
        "left": [
            reading + tag
            for reading, tags in matches.items()
            for tag in tags or [(None,)]
        ],
        "semi": [reading for reading, tags in matches.items() if tags],
        "anti": [reading for reading, tags in matches.items() if not tags],
    }
    assert_same_rows(joined, expected[how])


def test_global_rank_handles_ties_and_out_of_range_values(either_spark, readings):
    ranked = rank_descending(
        make_readings_df(either_spark, readings),
        F.col("time"),
        (3.0, 8.0),
        ["id"],
        "rank",
    )
    expected = [
        (*reading, 1 + sum(other[1] > reading[1] for other in readings))
        for reading in readings
    ]
    assert_same_rows(ranked, expected)


def test_exact_quantiles(splitting_spark, readings):
    actual = compute_exact_quantiles(
        make_readings_df(splitting_spark, readings),
        ["key"],
        "id",
        {"low": 0.25, "high": 0.75},
    )
    groups = {
        key: [reading[2] for reading in readings if reading[0] == key]
        for key, *_ in readings
    }
    quartiles = {
        key: np.quantile(ids, [0.25, 0.75], method="inverted_cdf").tolist()
        for key, ids in groups.items()
    }
    assert_same_rows(actual, [(key, *values) for key, values in quartiles.items()])


def test_overlapping_pairs_include_long_interval_and_exclude_adjacent_intervals(spark):
    intervals = [("k", i, i, i + 1) for i in range(2500)]
    intervals += [("k", -1, 3, 2400), ("other", -2, 0, 9)]
    df = spark.createDataFrame(intervals, "key string, id int, start int, end int")
    pairs = find_overlapping_pairs(df, ["key"], "id", "start", "end").select(
        "earlier.id", "later.start"
    )
    assert_same_rows(pairs, [(-1, i) for i in range(3, 2400)])


def test_connected_components_span_multiple_tiles(spark):
    rng = random.Random(1)
    cells = {(rng.randrange(-25, 25), rng.randrange(-25, 25)) for _ in range(900)}
    cells |= {(100 + step % 2, step) for step in range(-1500, 1500)}

    expected, unvisited = [], set(cells)
    while unvisited:
        min_cell = min(unvisited)
        frontier = {min_cell}
        while frontier:
            unvisited -= frontier
            expected += [
                (*cell, min_cell[0] * 2**32 + min_cell[1]) for cell in frontier
            ]
            frontier = unvisited & {
                (y + dy, x + dx)
                for y, x in frontier
                for dy in (-1, 0, 1)
                for dx in (-1, 0, 1)
            }
    df = spark.createDataFrame(sorted(cells), "cell_y int, cell_x int")
    assert_same_rows(label_components(df, first_tile_bits=4), expected)


@pytest.mark.parametrize("threshold", [Fraction(2, 5), Fraction(3, 4)])
def test_similar_pairs_match_brute_force(either_spark, threshold):
    rng = random.Random(2)
    sets = {
        set_id: {0, *(rng.randrange(-8, 8) * 21 for _ in range(rng.randrange(14)))}
        for set_id in range(90)
    }
    sets |= {90: {0, 21, 1000, 1001, 1002}, 91: {0, 21, 42}}
    members = [
        ("day", set_id, element)
        for set_id, elements in sets.items()
        for element in elements
    ] * 2
    df = either_spark.createDataFrame(members, "key string, set_id int, element long")

    overlaps = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    expected = [
        ("day", a, b, intersection, intersection / union)
        for a, b, intersection, union in overlaps
        if Fraction(intersection, union) >= threshold
        and min(len(sets[a]), len(sets[b])) >= 3
    ]
    assert_same_rows(find_similar_pairs(df, ["key"], threshold, min_size=3), expected)


def test_similar_pairs_cover_all_set_sizes_and_stage_only_large_set_candidates(
    either_spark, monkeypatch
):
    sets = [
        set(range(-size // 2, size // 2))
        for size in (10, 12, 20, 100, 204, 206, 400, 512, 513, 1_280, 1_300)
    ]
    members = [
        (set_id, element)
        for set_id, elements in enumerate(sets)
        for element in elements
    ]
    members_df = either_spark.createDataFrame(members, "set_id int, element long")
    staged_dfs = {}
    monkeypatch.setattr(
        "kerbside.operators.similar_sets.staged",
        lambda df, name: staged_dfs.setdefault(name, staged(df, name)),
    )

    subset_pairs = [
        (a, b, len(sets[a]), len(sets[a]) / len(sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    ]
    assert_same_rows(
        find_similar_pairs(members_df, [], Fraction(2, 5)),
        [pair for pair in subset_pairs if pair[3] >= 0.4],
    )
    assert min(row.large_size for row in staged_dfs["candidates"].collect()) == 513


def test_solver_converges_or_raises_at_max_steps(spark):
    equations = spark.createDataFrame(
        [(0, 4.0, 1.0), (1, 3.0, 2.0)], "key int, diagonal double, target double"
    )

    def multiply_off_diagonal(vector):
        return vector.withColumn("key", 1 - F.col("key"))

    assert dict(
        collect_tuples(solve(equations, ["key"], multiply_off_diagonal))
    ) == pytest.approx({0: 1 / 11, 1: 7 / 11})
    with pytest.raises(RuntimeError, match="did not converge"):
        solve(equations, ["key"], multiply_off_diagonal, max_steps=1)


def test_rules_reject_unknown_comparison_or_metric():
    with pytest.raises(ValueError, match="comparison"):
        ThresholdRule("otd_pct", "near", 1.0, "WARN")
    with pytest.raises(ValueError, match="No rule watches otd"):
        override_thresholds(
            [ThresholdRule("otd_pct", "below", 1.0, "WARN")], {"otd": 2}
        )
