import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
import sentencepiece

from kerbside.llm.fertility import apply_fertility_rules, measure_fertility
from kerbside.llm.queries import fertility_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    split_words,
)


def compute_reference_counts(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_metrics_match_reference(spark, piece_vocabulary, byte_vocabulary, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *["a a a a a a"] * 2,
        "x <y>\n \nx <y>\n \nx <y> \nx <y>",
        generate_text("long", 30_000),
    ]
    metrics = index_by_id(
        measure_fertility(
            documents(spark, texts), {"p": piece_vocabulary, "b": byte_vocabulary}
        )
    )
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(piece_vocabulary))
    for doc_id, text in enumerate(texts):
        row = metrics[doc_id]
        assert compute_reference_counts(text).items() <= row.items()
        token_ids = [
            token for word in split_words(text) for token in tokenizer.encode(word)
        ]
        assert (row["p_tokens"], row["b_tokens"]) == (
            len(token_ids),
            sum(len(plain_ids(f" {w}")) for w in split_words(text)),
        )
        if not token_ids:
            assert row["p_entropy"] is row["b_chars_per_token"] is None
            continue
        assert row["p_chars_per_token"] == row["word_chars"] / len(token_ids)
        assert row["p_fallback_share"] == sum(map(tokenizer.is_byte, token_ids)) / len(
            token_ids
        )
        assert row["p_entropy"] == pytest.approx(
            sum(n * math.log2(len(token_ids) / n) for n in Counter(token_ids).values())
            / len(token_ids)
        )


def test_bands_reject_outliers_per_language_with_script_fallback(
    spark, piece_vocabulary
):
    greek = [{"text": generate_text(n, 150, "κα το με ρι λο σα")} for n in range(5)]
    clean = [{"text": generate_text(n, 20 + 10 * n), "lang": "en"} for n in range(40)]
    # Deliberately corrupted synthetic texts, keyed by the metric each should fail.
    rng = random.Random(0)
    corrupted = {
        "p_chars_per_token": " ".join(f"{rng.getrandbits(40):x}" for _ in range(200)),
        "p_fallback_share": " ".join(
            word + "\U0001f9a9" for word in generate_text("bytes", 200).split()
        ),
        "p_evenness": " ".join("ha" * rng.randint(1, 40) for _ in range(200)),
    }
    rows = [
        *({"text": text, "lang": "en"} for text in corrupted.values()),
        {**greek[0], "lang": "en"},
    ]
    rows += [
        *greek,
        {"text": generate_text("rare", 99), "lang": "rare"},
        *clean,
        *[clean[9]] * 60,
    ]
    results = index_by_id(
        apply_fertility_rules(documents(spark, [*rows, None]), {"p": piece_vocabulary})
    )
    assert [n for n in sorted(results) if not results[n]["kept"]] == [
        0,
        1,
        2,
        3,
        len(rows),
    ]
    assert all(metric in results[n]["outside"] for n, metric in enumerate(corrupted))
    assert [results[n]["band"] for n in (3, 4, 9)] == [
        "lang:en",
        "script:Greek",
        "script:Latin",
    ]


def test_bands_reject_low_quality_sample_documents_that_pass_base_rules(
    spark, sample_dir, sample_documents
):
    results = index_by_id(fertility_verdicts(spark, sample_dir))
    assert all(
        compute_reference_counts(row["text"]).items() <= results[doc_id].items()
        for doc_id, row in sample_documents.items()
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    labeled_results = ((label["quality"], results[label["doc_id"]]) for label in labels)
    confusion_matrix = Counter(
        (quality, row["kept"])
        for quality, row in labeled_results
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 0.5 * confusion_matrix[0, True]


def test_handles_empty_input(spark, piece_vocabulary):
    assert apply_fertility_rules(
        documents(spark, []).drop("lang"), {"p": piece_vocabulary}
    ).isEmpty()
