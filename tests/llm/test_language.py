import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm.language import (
    LanguageModel,
    Lattice,
    PieceTrie,
    identify_languages,
    filter_by_language,
)
from kerbside.llm.queries import language_predictions
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, documents, generate_text

PIECES = [bytes([byte]) for byte in range(256)] + [
    piece.encode() for piece in (" a", "ab", "bab", "é", "b\n", " abab")
]
# Syllables for two synthetic test languages.
SYLLABLES = {"north": "ka ki ku sko sta rik", "south": "lé mi lo añ ou vé"}


def enumerate_segmentations(data: bytes) -> list[list[int]]:
    if not data:
        return [[]]
    prefix_ids = (
        piece_id for piece_id, piece in enumerate(PIECES) if data.startswith(piece)
    )
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in enumerate_segmentations(data[len(PIECES[piece_id]) :])
    ]


def test_lattice_matches_brute_force_segmentation():
    words = ["abab", "b", "éab", "ababab"]
    counts = np.array([1, 2, 3, 4])
    piece_probs = np.random.RandomState(0).dirichlet(np.ones(len(PIECES)))
    likelihoods, expected_counts = [], Counter()
    for word, count in zip(words, counts):
        segmentations = [
            (piece_ids, math.prod(piece_probs[piece_ids]))
            for piece_ids in enumerate_segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(prob for _, prob in segmentations))
        for piece_ids, prob in segmentations:
            for piece_id in piece_ids:
                expected_counts[piece_id] += count * prob / likelihoods[-1]

    lattice = Lattice(pa.array(words), PieceTrie(PIECES))
    assert lattice.log_likelihoods(np.log(piece_probs)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_uses(np.log(piece_probs), counts) == pytest.approx(
        [expected_counts[n] for n in range(len(PIECES))]
    )


@pytest.fixture(scope="module")
def model(spark, piece_vocabulary):
    rows = [
        {"text": generate_text(n, 50, syllables), "lang": lang}
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    rows += [
        {"text": None, "lang": "empty"},
        {"text": "123", "lang": "digits"},
        {"text": "unlabelled"},
        rows[0],
    ]
    return LanguageModel.fit(documents(spark, rows), piece_vocabulary)


def test_fit_skips_languages_without_letters_and_normalises_probabilities(model):
    assert model.languages == ["north", "south"]
    assert np.exp(model.log_probabilities).sum(axis=1) == pytest.approx(1)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mostly_south = (
        generate_text(1, 2_000, SYLLABLES["north"])
        + " "
        + generate_text(1, 1_000, SYLLABLES["south"]) * 900
    )
    predictions = index_by_id(
        identify_languages(
            documents(
                spark, [*EDGE_CASE_TEXTS, {"doc_id": None, "text": mostly_south}]
            ),
            model,
        )
    )
    assert (predictions[None]["lang_pred"], predictions[None]["score"]) == (
        "south",
        1.0,
    )
    assert [
        n for n in range(len(EDGE_CASE_TEXTS)) if predictions[n]["lang_pred"] == "und"
    ] == [0, 1, 2, 4]
    assert all(0 <= row["score"] <= 1 for row in predictions.values())


def test_filter_drops_unknown_and_unselected_languages(spark, model):
    north, south = (
        generate_text("new", 30, syllables) for syllables in SYLLABLES.values()
    )
    docs_df = documents(
        spark,
        [north, south, "совсем другой язык", None, "42", {"doc_id": 0, "text": north}],
    )
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 0, 1]
    assert [
        row.doc_id for row in filter_by_language(docs_df, model, ["south"]).collect()
    ] == [1]


def test_empty_training_set_predicts_undetermined(spark, piece_vocabulary):
    model = LanguageModel.fit(documents(spark, []), piece_vocabulary)
    assert identify_languages(documents(spark, ["text"]), model).collect() == [
        (0, "und", 0.0)
    ]
    assert filter_by_language(documents(spark, ["text"]), model).isEmpty()


def test_held_out_accuracy(spark, sample_dir, sample_documents):
    held_out = [
        row for row in language_predictions(spark, sample_dir).collect() if row.held_out
    ]
    assert (
        np.mean(
            [row.lang_pred == sample_documents[row.doc_id]["lang"] for row in held_out]
        )
        > 0.98
    )
