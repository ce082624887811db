import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from kerbside.llm.packing import assemble_sequences, pack_documents
from kerbside.llm.queries import packed_pieces
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text


def reference_deficit_round_robin(
    queues: dict, weights: dict, window_tokens: int
) -> list:
    """Interleave the queues with sequential deficit round-robin, using exact fractions."""
    queues, deficits, scheduled = dict(queues), dict.fromkeys(queues, Fraction(0)), []
    while any(queues.values()):
        remaining_budget = Fraction(window_tokens)
        while remaining_budget and (
            backlogged := [
                source for source in queues if deficits[source] < len(queues[source])
            ]
        ):
            budget_per_weight = remaining_budget / sum(
                weights[source] for source in backlogged
            )
            for source in backlogged:
                quantum = min(
                    budget_per_weight * weights[source],
                    len(queues[source]) - deficits[source],
                )
                deficits[source] += quantum
                remaining_budget -= quantum
        for source, queue in queues.items():
            num_tokens = int(deficits[source])
            scheduled += queue[:num_tokens]
            queues[source], deficits[source] = (
                queue[num_tokens:],
                deficits[source] - num_tokens,
            )
    return scheduled


@pytest.mark.parametrize("window_sequences", [1, 3])
def test_distributed_packing_matches_sequential_round_robin(
    splitting_spark, byte_vocabulary, plain_ids, window_sequences
):
    weights = {"a": 700, "b": 200, "rare": 1, None: 100}
    rows = [
        {
            "text": generate_text(n, 5 + n * 7 % 90),
            "source": ["a", "a", "b", None][n % 4],
        }
        for n in range(80)
    ]
    rows += [
        *({"text": text, "source": "b"} for text in EDGE_CASE_TEXTS),
        *[{"doc_id": None, "text": "hi", "source": "rare"}] * 9,
    ]
    queues = {
        source: [
            i
            for row in rows
            if row["source"] == source
            for i in [*plain_ids(row["text"]), 0]
        ]
        for source in weights
    }

    pieces_df = pack_documents(
        documents(splitting_spark, rows, 4),
        byte_vocabulary,
        weights,
        64,
        window_sequences,
    )
    sequences = assemble_sequences(pieces_df, 64).orderBy("sequence_id").collect()
    packed = [token for row in sequences for token in row.input_ids[: row.n_tokens]]
    assert packed == reference_deficit_round_robin(
        queues, weights, 64 * window_sequences
    )
    assert [(row.sequence_id, row.n_tokens) for row in sequences[:-1]] == [
        (n, 64) for n in range(len(sequences) - 1)
    ]


def test_sample_is_fully_packed_and_sequences_preserve_source_proportions(
    spark, sample_dir, sample_documents, plain_ids
):
    token_ids = {
        doc_id: [*plain_ids(row["text"]), 0] for doc_id, row in sample_documents.items()
    }
    pieces = packed_pieces(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    source_counts = defaultdict(Counter)
    source_totals = Counter()
    for piece in pieces:
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        expected_ids = np.array(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(token_ids[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
        source_counts[piece.sequence_id][piece.source] += piece.length
        source_totals[piece.source] += piece.length
    assert doc_offsets == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    for sequence_id in range(len(sequence_lengths) - 1):
        assert sequence_lengths[sequence_id] == 1024
        assert all(
            abs(
                source_counts[sequence_id][source]
                - 1024 * source_totals[source] / source_totals.total()
            )
            < len(source_totals)
            for source in source_totals
        )


@pytest.mark.parametrize(
    ("texts", "padded"), [([None] * 4, [0] * 4), ([""] * 3, [0] * 3 + [9] * 13)]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, byte_vocabulary, texts, padded
):
    pieces_df = pack_documents(
        documents(spark, texts), byte_vocabulary, sequence_tokens=16
    )
    assert [
        row.input_ids for row in assemble_sequences(pieces_df, 16, pad_id=9).collect()
    ] == [padded]


def test_accepts_empty_input_and_rejects_missing_source_weight(spark, byte_vocabulary):
    assert assemble_sequences(
        pack_documents(documents(spark, []), byte_vocabulary)
    ).isEmpty()
    with pytest.raises(ValueError, match="positive weight"):
        pack_documents(documents(spark, ["text"]), byte_vocabulary, {"other": 1})
