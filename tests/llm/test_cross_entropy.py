import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm.cross_entropy import cross_entropy_difference
from kerbside.llm.queries import read_corpus_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows

VOCABULARY_SIZE = 50_257


def extract_ngrams(token_ids: list[int], order: int) -> list[tuple]:
    padded = ["start"] * (order - 1) + token_ids
    return [tuple(padded[i : i + order]) for i in range(len(token_ids))]


def fit_witten_bell(ngrams: list[tuple]):
    counts_by_context = defaultdict(Counter)
    for ngram in ngrams:
        for start in range(len(ngram)):
            counts_by_context[ngram[start:-1]][ngram[-1]] += 1

    def probability(ngram: tuple) -> float:
        lower_order_prob = probability(ngram[1:]) if ngram[1:] else 1 / VOCABULARY_SIZE
        counts = counts_by_context[ngram[:-1]]
        return (
            (counts[ngram[-1]] + len(counts) * lower_order_prob)
            / (counts.total() + len(counts))
            if counts
            else lower_order_prob
        )

    return probability


@pytest.mark.parametrize(("order", "target_texts"), [(2, 5), (3, 5), (1, 0)])
def test_broadcast_and_joined_models_match_reference(
    either_spark, byte_vocabulary, plain_ids, order, target_texts
):
    rows = [
        {"doc_id": n, "text": text}
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(n, 60) for n in range(12))]
        )
    ]
    rows += [rows[-1], {"doc_id": None, "text": "no id"}]
    target = [generate_text(n, 80, "ka th an ku") for n in range(target_texts)]
    ngrams_by_doc = defaultdict(list)
    for row in rows:
        ngrams_by_doc[row["doc_id"]] += extract_ngrams(plain_ids(row["text"]), order)
    models = (
        fit_witten_bell(
            [
                ngram
                for text in target
                for ngram in extract_ngrams(plain_ids(text), order)
            ]
        ),
        fit_witten_bell(
            [ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams]
        ),
    )
    expected = [
        (doc_id, 0, None, None, None)
        for doc_id, ngrams in ngrams_by_doc.items()
        if not ngrams
    ]
    for doc_id, ngrams in (
        (doc_id, ngrams) for doc_id, ngrams in ngrams_by_doc.items() if ngrams
    ):
        losses = [
            -sum(math.log2(model(ngram)) for ngram in ngrams) / len(ngrams)
            for model in models
        ]
        expected.append((doc_id, len(ngrams), *losses, losses[0] - losses[1]))

    tables = (documents(either_spark, rows), documents(either_spark, target))
    assert_same_rows(
        cross_entropy_difference(*tables, byte_vocabulary, order), expected
    )


def test_held_out_high_quality_documents_score_below_low_quality(
    spark, sample_dir, byte_vocabulary
):
    corpus, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    in_target = F.col("doc_id") % 2 == 0
    target = corpus.join(labels.where(in_target & (F.col("quality") == 1)), "doc_id")
    scored = (
        cross_entropy_difference(corpus, target, byte_vocabulary)
        .join(labels.where(~in_target), "doc_id")
        .collect()
    )
    bad_scores, good_scores = (
        np.array([row.score for row in scored if row.quality == quality])
        for quality in (0, 1)
    )
    assert (good_scores[:, None] < bad_scores).mean() > 0.9


def test_handles_empty_input_and_rejects_unsupported_order(spark, byte_vocabulary):
    empty_df = documents(spark, [])
    assert cross_entropy_difference(empty_df, empty_df, byte_vocabulary).isEmpty()
    with pytest.raises(ValueError, match="order"):
        cross_entropy_difference(empty_df, empty_df, byte_vocabulary, order=5)
