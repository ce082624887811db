from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm.groups import uniform
from kerbside.llm.mixing import Mixture, source_targets
from kerbside.llm.queries import repeating_weights, source_mixture
from tests.llm.support import EDGE_CASE_TEXTS, documents, split_words
from tests.support import assert_same_rows


def test_source_targets_cap_small_sources_and_redistribute_excess():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0, None: 5}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert source_targets(sizes, weights, 1_000) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
        None: 0,
    }
    with pytest.raises(ValueError):
        source_targets(sizes, {"a": -1}, 1_000)


def test_pareto_sampling_selects_ranked_prefix_closest_to_target(
    spark, sample_dir, sample_documents
):
    by_source = defaultdict(list)
    for row in (
        source_mixture(spark, sample_dir)
        .withColumn("draw", uniform("doc_id", "size"))
        .collect()
    ):
        assert row["size"] == len(split_words(sample_documents[row.doc_id]["text"]))
        assert row.taken == row.copies * row["size"] and row.copies <= 3
        by_source[row.source].append(row)
    assert sum(map(len, by_source.values())) == len(sample_documents)
    assert sum(
        rows[0].target - rows[0].source_size for rows in by_source.values()
    ) == pytest.approx(0, abs=1e-6)

    for rows in by_source.values():
        full_copies, remainder = divmod(rows[0].target, rows[0].source_size)
        assert sum(row.probability * row["size"] for row in rows) == pytest.approx(
            remainder
        )
        if remainder:
            rows.sort(
                key=lambda row: row.draw
                / (1 - row.draw)
                * (1 - row.probability)
                / row.probability
            )
        cutoff = np.abs(
            np.cumsum([0, *(row["size"] for row in rows)]) - remainder
        ).argmin()
        assert [row.copies for row in rows] == [
            full_copies + (rank < cutoff) for rank in range(len(rows))
        ]


def test_inclusion_probability_is_proportional_to_importance_and_capped_at_one(spark):
    docs_df = spark.range(9_000).select(
        F.col("id").alias("doc_id"),
        F.lit("one word").alias("text"),
        F.lit("a").alias("source"),
    )
    importance = F.lit([1.0, 4.0, 1_000.0])[(F.col("doc_id") % 3).cast("int")]
    allocation_df = Mixture(
        docs_df, {"a": 1}, share=1.5, importance=importance
    ).allocation()
    mean_copies = dict(
        allocation_df.groupBy(F.col("doc_id") % 3).avg("copies").collect()
    )
    assert mean_copies == {
        0: pytest.approx(1.1, abs=0.02),
        1: pytest.approx(1.4, abs=0.02),
        2: 2,
    }
    assert sum(mean_copies.values()) == pytest.approx(4.5)


def test_mixture_of_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [
        {"text": "word " * (1 + n % 9), "source": ["b", "b", "a", None][n % 4]}
        for n in range(60)
    ]
    rows += [
        *({"text": text, "source": "Z"} for text in EDGE_CASE_TEXTS),
        {"source": "empty"},
        *[{"doc_id": None, "text": "x"}] * 2,
    ]
    docs_df = documents(spark, rows)
    mixture = Mixture(docs_df, repeating_weights)
    assert_same_rows(
        mixture.allocation(),
        Mixture(docs_df.repartition(5), repeating_weights).allocation(),
    )

    copies = Counter()
    for row in mixture.allocation().collect():
        copies[row.doc_id] += row.copies
        assert row.copies == {"Z": 3, "empty": 0}.get(row.source, row.copies)
    assert mixture.documents().columns == docs_df.columns
    assert Counter(row.doc_id for row in mixture.documents().collect()) == copies


def test_empty_input_returns_no_rows(spark):
    assert Mixture(documents(spark, []), repeating_weights).documents().isEmpty()
