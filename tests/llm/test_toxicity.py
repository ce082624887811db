import math
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbside.llm.groups import sample_labelled_texts
from kerbside.llm.queries import toxicity_scores
from kerbside.llm.toxicity import (
    ToxicityModel,
    _select_candidate_cues,
    drop_toxic,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_df,
    generate_text,
)

# Synthetic insults used as test data.
INSULTS = ("zlurg", "vexpox", "grumbik")
MODEL = ToxicityModel({"zlurg": 12.0, "vex*": 20.0}, leak=0.1)


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, toxic int")


def test_sentence_scores_combine_by_noisy_or_and_spans_use_code_point_offsets(spark):
    text = "Café 🙂 is fine. A ZLURG! Calm again。zlurg zlurg\nthe end"
    [row] = score_toxicity(documents(spark, [text]), MODEL).collect()
    assert row.score == pytest.approx(1 - 0.9 * 0.5 * 0.5, abs=1e-4)
    assert [span.sentence for span in row.offending] == ["A ZLURG! ", "zlurg zlurg\n"]
    assert all(
        text[span.start : span.start + span.length] == span.sentence
        for span in row.offending
    )


def test_edge_case_and_long_texts_are_scored_without_truncation(spark):
    long_text = generate_text("long", 1_000) * 1_000
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, long_text, {"doc_id": None, "text": long_text + " vexing"}],
    )
    scored = index_by_id(score_toxicity(docs_df, MODEL))
    assert scored.pop(None)["predicted"] == 1
    assert all(
        math.isclose(row["score"], 0.1) and not row["predicted"]
        for row in scored.values()
    )


def test_drop_toxic_preserves_columns_and_duplicate_rows(spark):
    docs_df = documents(spark, [{"doc_id": 1, "text": "fine"}] * 2 + ["vexpox", None])
    filtered_df = drop_toxic(docs_df, MODEL)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 1, 3]


def test_learns_toxic_sentences_from_document_labels_despite_near_duplicates(spark):
    texts = [
        generate_text(n, 60)
        + (f" You {INSULTS[n % 3]}. " if n % 5 == 0 else " ")
        + generate_text(-n, 30)
        for n in range(300)
    ]
    texts += [
        f"{generate_text('copied', 80)} A quokka naps. You zlurg. {generate_text(n, 1)}"
        for n in range(100)
    ]
    labels = [
        (n, int(any(insult in text for insult in INSULTS)))
        for n, text in enumerate(texts)
    ]
    edge_case_labels = [labels[0], (None, 1), (9_999, 1), (1, None), (400, 0)]
    model = ToxicityModel.fit(
        documents(spark, [*texts, None]),
        make_labels_df(spark, labels + edge_case_labels),
    )

    unseen = [
        f"{generate_text('new', 40)} Such a {insult}. {generate_text('more', 40)}"
        for insult in INSULTS
    ]
    scored = index_by_id(
        score_toxicity(
            documents(
                spark, [*unseen, "A quokka naps.", generate_text("clean", 5_000)]
            ),
            model,
        )
    )
    assert [scored[n]["predicted"] for n in range(5)] == [1, 1, 1, 0, 0]
    for doc_id, insult in enumerate(INSULTS):
        assert [span["sentence"] for span in scored[doc_id]["offending"]] == [
            f"Such a {insult}. "
        ]


def test_learns_all_insults_despite_near_duplicates_of_long_toxic_document(spark):
    duplicated_text = generate_text(
        "copied", 5_000, "bla cro dwi flu gno kra mju plo qui sva tzu wry"
    )
    texts = [
        generate_text(n, 60)
        + (f" You {INSULTS[n % 3]}. " if n % 5 == 0 else " ")
        + generate_text(-n, 30)
        for n in range(300)
    ]
    texts += [f"{duplicated_text} You zlurg. {generate_text(n, 3)}" for n in range(300)]
    labels = [
        (n, int(any(insult in text for insult in INSULTS)))
        for n, text in enumerate(texts)
    ]
    model = ToxicityModel.fit(documents(spark, texts), make_labels_df(spark, labels))

    unseen = [f"{generate_text('new', 40)} Such a {insult}." for insult in INSULTS]
    scored = index_by_id(
        score_toxicity(
            documents(spark, [*unseen, duplicated_text, generate_text("clean", 5_000)]),
            model,
        )
    )
    assert [scored[n]["predicted"] for n in range(5)] == [1, 1, 1, 0, 0]


def test_candidate_cues_cover_thousands_of_distinct_insults(spark):
    # Synthetic insults: every three-letter string over the letters b to s.
    insults = ["".join(letters) for letters in product("bcdefghijklmnopqrs", repeat=3)]
    texts = [f"{insult}{punctuation}" for insult in insults for punctuation in ".!"]
    labels = [(n, int(n < len(texts))) for n in range(len(texts) + 100)]
    texts += [generate_text(n, 8, "ta ua va wa xa ya za") for n in range(100)]
    examples_df = sample_labelled_texts(
        documents(spark, texts), make_labels_df(spark, labels), "toxic", len(texts)
    )
    examples_df = examples_df.withColumns(
        {"toxic": F.col("toxic") == 1, "order": F.xxhash64("text")}
    )
    assert {cue.rstrip("*") for cue in _select_candidate_cues(examples_df)} == set(
        insults
    )


@pytest.mark.parametrize(
    "known", [[], [(0, 0), (1, 0)]], ids=["no labels", "only clean"]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, known):
    docs_df = documents(spark, ["some text", None])
    model = ToxicityModel.fit(docs_df, make_labels_df(spark, known))
    assert [row.predicted for row in score_toxicity(docs_df, model).collect()] == [0, 0]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_recall_and_precision(spark, large_sample_dir):
    scored = index_by_id(toxicity_scores(spark, large_sample_dir))
    labels = pq.read_table(f"{large_sample_dir}/labels.parquet").to_pylist()
    pairs = [
        (row["toxic"], scored[row["doc_id"]]["predicted"])
        for row in labels
        if scored[row["doc_id"]]["held_out"]
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives / (true_positives + pairs.count((1, 0))) > 0.9
    assert true_positives / (true_positives + pairs.count((0, 1))) > 0.9
