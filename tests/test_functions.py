import math
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.functions.geo import great_circle_km
from kerbside.functions.numbers import format_one_decimal, round_half_even
from kerbside.functions.text import normalize_text
from kerbside.functions.times import (
    from_instant,
    hour_start,
    seconds_between,
    to_instant,
    timestamp_ntz_literal,
)
from kerbside.functions.vectors import distance_to_arc_km, unit_vectors
from tests.support import collect_tuples


def evaluate_columns(spark, *columns):
    return collect_tuples(
        spark.range(1).select(
            *(column.alias(f"c{i}") for i, column in enumerate(columns))
        )
    )[0]


def test_great_circle_distances(spark):
    cases = {
        (0, 0, 0, 1): 111.194927,
        (0, 179.5, 0, -179.5): 111.194927,
        (60, 0, 60, 1): 55.596934,
        (0, 0, 0, 180): 20015.086796,
        (12.5, 7.25, 12.5, 7.25): 0.0,
        (None, 0, 0, 1): None,
    }
    actual = evaluate_columns(
        spark, *(great_circle_km(*map(F.lit, case)) for case in cases)
    )
    assert actual == pytest.approx(tuple(cases.values()))


def test_distance_is_not_nan_at_antipodes_or_beyond_pole(spark):
    lat = F.col("id") / 100
    to_antipode = great_circle_km(lat, F.lit(10), -lat, F.lit(-170))
    to_same_point = great_circle_km(lat, F.lit(10), 180 - lat, F.lit(190))
    far, near = np.array(
        collect_tuples(
            spark.range(9000).select(
                to_antipode.alias("far"), to_same_point.alias("near")
            )
        )
    ).T
    assert far == pytest.approx(math.pi * 6371, abs=1e-3)
    assert near == pytest.approx(0, abs=1e-3)


@pytest.mark.parametrize("decimals", [1, 2])
def test_round_half_even_matches_numpy(spark, decimals):
    values = np.array(
        [part / total * 100 for total in range(1, 200) for part in range(-total, total)]
    )
    rounded = spark.createDataFrame(pa.table({"value": values})).select(
        round_half_even("value", decimals)
    )
    assert [value for (value,) in collect_tuples(rounded)] == values.round(
        decimals
    ).tolist()


def test_round_half_even_avoids_negative_zero(spark):
    assert str(evaluate_columns(spark, round_half_even(F.lit(-0.001), 2))) == "(0.0,)"


def test_format_one_decimal_matches_python(spark):
    formatted = spark.range(0, 200_000, 5).select(
        F.col("id") / 100, format_one_decimal(F.col("id") / 100)
    )
    assert all(text == f"{value:.1f}" for value, text in collect_tuples(formatted))


def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 250)
    start = timestamp_ntz_literal(datetime(2025, 3, 9, 1, 30))
    end = timestamp_ntz_literal(dst_gap_time)
    actual = evaluate_columns(
        spark,
        seconds_between(start, end),
        hour_start(end),
        from_instant(to_instant(end)),
    )
    assert actual == (3600.00025, datetime(2025, 3, 9, 2), dst_gap_time)


def test_normalize_text_only_trims_spaces_and_lowercases_ascii(spark):
    assert evaluate_columns(
        spark, normalize_text(F.lit("\N{NO-BREAK SPACE} ØST Side\t "))
    ) == ("Øst side\t",)


def test_distance_to_arc_is_cross_track_or_to_nearest_endpoint():
    points = unit_vectors(np.array([0.01, 0.0, 0.0]), np.array([180.0, -178.0, 5.0]))
    starts = unit_vectors(np.zeros(3), np.array([179.0, 179.0, 4.0]))
    ends = unit_vectors(np.zeros(3), np.array([-179.0, -179.0, 4.0]))
    assert distance_to_arc_km(points, starts, ends) == pytest.approx(
        [1.11194927, 111.194927, 111.194927]
    )
