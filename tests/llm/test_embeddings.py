import math

import numpy as np
import pytest

from kerbside.llm.embeddings import (
    BinaryQuantizer,
    CosineSettings,
    near_duplicate_vectors,
)
from tests.llm.support import make_df, find_connected_components
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def test_cosine_estimates_are_unbiased_and_match_predicted_deviation():
    vector, query = np.zeros((2, 1, 48))
    vector[0, 0], query[0, :2] = 1, (0.8, 0.6)
    z_scores = []
    for seed in range(600):
        quantizer = BinaryQuantizer(seed)
        code, factor = quantizer.encode(vector)
        z_scores.append(
            (quantizer.estimate(code, factor, query)[0, 0] - 0.8)
            / quantizer.deviation(code, factor, 0.8)[0]
        )
    assert np.mean(z_scores) == pytest.approx(0, abs=0.15)
    assert np.std(z_scores) == pytest.approx(1, abs=0.1)


@pytest.mark.parametrize(("dimensions", "tile_rows"), [(64, 1_500), (64, 40), (4, 25)])
def test_clusters_near_threshold_match_brute_force(
    splitting_spark, dimensions, tile_rows
):
    rng = np.random.RandomState(dimensions)
    centroids = rng.normal(size=(40, dimensions))[
        np.maximum(rng.randint(-20, 40, 500), 0)
    ]
    vectors = (centroids + 0.27 * rng.normal(size=centroids.shape)) * rng.uniform(
        0.1, 9, (500, 1)
    )
    vectors[::10] = vectors[0]
    labels = (rng.uniform(size=500) < 0.2).astype(int)

    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(500, dtype=bool)
    )
    roots = find_connected_components(range(500), np.argwhere(adjacency).tolist())
    expected = [
        (node, int(adjacency[node].sum()), root, root == node)
        for node, root in roots.items()
    ]

    df = make_df(
        splitting_spark, zip(range(500), vectors.tolist(), labels.tolist()), SCHEMA
    )
    assert_same_rows(
        near_duplicate_vectors(df, CosineSettings(tile_rows=tile_rows)), expected
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(10 + index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)]
    singletons = [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0], 2),
        (33, [1.0, 2.0, 0.0], 1),
    ]
    rows += [*singletons, (None, [1.0, 2.0], 1)]
    duplicates = [
        (1, [1.0, 2.0], 1),
        (2, [1.0, 2.0], 1),
        (3, [1e200, 2e200], 1),
        (4, [1e-200, 2e-200], 1),
    ]
    actual = near_duplicate_vectors(
        make_df(spark, [*rows, *duplicates, duplicates[0]], SCHEMA)
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (n, 3, 1, n == 1) for n in range(1, 5)
    ]
    assert_same_rows(actual, expected)


def test_handles_empty_input(spark):
    assert near_duplicate_vectors(make_df(spark, [], SCHEMA)).isEmpty()
