from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_df, generate_text

CLEAN_DOC_COUNT = 120


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a corpus of clean documents followed by duplicates, synthetic toxic texts and unknown-language texts."""
    clean = [
        {
            "text": generate_text(n, 80 + n),
            "lang": "xx",
            "source": ["a", "a", "b", None][n % 4],
        }
        for n in range(CLEAN_DOC_COUNT)
    ]
    duplicates = [
        clean[0],
        {**clean[1], "text": clean[1]["text"] + " the end"},
        {**clean[2], "doc_id": 2},
    ]
    toxic = [
        {
            "text": f"{generate_text(-n, 60)} You zlurg. {generate_text(n, 9)}",
            "lang": "xx",
        }
        for n in range(1, 41)
    ]
    rows = [
        *clean,
        *duplicates,
        *toxic,
        *(
            {"text": text}
            for text in [*EDGE_CASE_TEXTS[:3], "12 34", "совсем другой язык"]
        ),
    ]
    labels = [(n, int("zlurg" in (row["text"] or ""))) for n, row in enumerate(rows)]
    output_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_each_stage_produces_expected_output_and_keeps_clean_documents(
    spark, corpus_dir, tmp_path, plain_ids
):
    docs_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        stage(spark, docs_df, corpus_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        results[name] = docs_df.collect()

    assert len(results["toxicity"]) == input_df.count() - 40
    assert len(results["language_id"]) == CLEAN_DOC_COUNT + 3
    assert sorted(row.doc_id for row in results["near_dedup"]) == list(
        range(CLEAN_DOC_COUNT)
    )
    word_counts = Counter()
    token_counts = Counter()
    packed_counts = Counter()
    for row in results["mixing"]:
        word_counts[row.source] += len(row.text.split())
        token_counts[row.doc_id] += len(plain_ids(row.text)) + 1
    assert [
        8 * word_counts[source] / word_counts.total() for source in ("a", "b", None)
    ] == pytest.approx([5, 2, 1], abs=0.1)
    for piece in results["packing"]:
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == token_counts


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
