import random
from itertools import combinations

from kerbside.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from kerbside.llm.queries import text_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_connected_components,
)
from tests.support import assert_same_rows


def brute_force_deduplicate(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    candidate_pairs = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if 0 < 4 * len(shingles[a]) <= 5 * len(shingles[b]) <= 6.25 * len(shingles[a])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in find_connected_components(shingles, edges).items()
    ]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_sample_duplicates_match_brute_force(spark, sample_dir, sample_documents):
    expected = brute_force_deduplicate(
        {doc_id: row["text"] for doc_id, row in sample_documents.items()}, 2
    )
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert_same_rows(text_duplicates(spark, sample_dir), expected)


def test_large_clusters_chains_shared_passages_and_edge_cases_match_brute_force(
    splitting_spark,
):
    base_text = generate_text("base", 200)
    chain_words = generate_text("drift", 500).split()
    long_text = generate_text("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text] * 100,
        *(apply_random_edits(base_text, seed, 1 + seed % 7) for seed in range(150)),
        *(" ".join(chain_words[start : start + 150]) for start in range(0, 350, 10)),
        *(
            f"{generate_text('passage', 70)} {generate_text(seed, 20)}"
            for seed in range(60)
        ),
        *(
            base_text.upper(),
            "Three short words",
            "three\tSHORT words",
            "É",
            "é",
            long_text,
            f"new start {long_text}",
        ),
    ]
    random.Random(0).shuffle(texts)
    actual_df = find_near_duplicates(
        documents(splitting_spark, texts), MinHashSettings(tile_rows=20)
    )
    assert_same_rows(actual_df, brute_force_deduplicate(dict(enumerate(texts)), 5))


def test_deduplication_uses_inclusive_threshold_and_handles_duplicate_and_null_ids(
    spark,
):
    rows = [
        *("a b c d", "a b c d e", "p q r", "p q r s", None, ""),
        *[{"doc_id": 7, "text": "sent twice"}] * 2,
        *({"doc_id": None, "text": text} for text in ("a b c d", "no id")),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df, MinHashSettings(shingle_words=1))
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(0,), (2,), (3,), (4,), (5,), (7,), (None,), (None,)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_miss_probability_is_negligible_at_threshold():
    assert MinHashSettings().miss_probability(0.8) < 5e-4
    assert MinHashSettings().miss_probability(0.2) > 0.999
