"""Pack documents into sequences so that every window contains the sources in their target proportions.

Each source is a token queue, scheduled by deficit round-robin. One round fills one window: a source is
credited its share of the window, emits that many tokens rounded down, and carries the fraction into the
next round as its deficit. When a source is exhausted, its share is redistributed to the others.

Because documents can be split at any token, a source's credit after any round can be computed from the
queue lengths alone. Each partition therefore starts from the exact deficits left by all earlier partitions,
and the result matches a single sequential pass without shuffling the tokens.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.groups import source_totals
from kerbside.llm.ragged import RaggedArray
from kerbside.llm.texts import split_batches, sanitize_text
from kerbside.llm.vocabularies import broadcast_tokenizer
from kerbside.operators.joins import lookup_join
from kerbside.sources.storage import staged

SEQUENCE_TOKENS = 1024
ID_TYPE = np.dtype("<u4")

_MAX_CELLS_PER_BATCH = 2**18
_TOKENISED_SCHEMA = (
    "doc_id long, source string, block int, doc_tokens long, place long, ids binary"
)
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "source string, queue_start long, token_ids binary"
)


def pack_documents(
    documents: DataFrame,
    vocabulary: str | Path,
    weights: Mapping[str | None, float] | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    window_sequences: int = 1,
    eos_id: int = 0,
) -> DataFrame:
    """Split ``documents`` (doc_id, text, source) into pieces that fill every sequence except the last.

    Each document is encoded as its token ids followed by ``eos_id``; a null or empty text yields only
    ``eos_id``. A null source is treated as a regular source. Documents are queued in input order, and
    duplicate rows are packed separately. Other columns are ignored.

    Args:
        weights: A positive weight for every source. Defaults to each source's token count, so every window
            matches the corpus distribution and all queues are exhausted together.
        window_sequences: Number of sequences per window. With 1, every sequence has the target proportions.
            With the training batch size, every batch has them and pieces are proportionally longer.

    Returns:
        One row per piece: doc_id, ``start`` and ``length`` within the document, ``doc_tokens``, ``sequence_id``,
        ``offset`` within the sequence, source, ``queue_start`` (the document's offset in its queue, which
        distinguishes duplicate rows) and ``token_ids`` (little-endian unsigned 32-bit).
    """
    if min(sequence_tokens, window_sequences) < 1 or eos_id < 0:
        raise ValueError(
            "Sequences and windows must not be empty, nor the end id negative"
        )
    tokenised = _tokenise_documents(documents, vocabulary, eos_id)
    token_counts = source_totals(tokenised, "doc_tokens")
    weights = token_counts if weights is None else weights
    if invalid_sources := [
        source for source in token_counts if not 0 < weights.get(source, 0) < np.inf
    ]:
        raise ValueError(
            f"Every source needs a positive weight; these have none: {invalid_sources[:10]}"
        )
    window_tokens = sequence_tokens * window_sequences
    schedule = DeficitRoundRobin(
        [*token_counts.values()],
        [weights[source] for source in token_counts],
        window_tokens,
    )
    queue_ids = {source: queue_id for queue_id, source in enumerate(token_counts)}

    preceding_blocks = (
        Window.partitionBy("source")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_start = F.coalesce(
        F.sum(F.sum("doc_tokens")).over(preceding_blocks), F.lit(0)
    ).alias("block_start")
    queued = lookup_join(
        tokenised,
        tokenised.groupBy("source", "block").agg(block_start),
        ["source", "block"],
    )
    queued = queued.withColumn("queue_start", F.col("block_start") + F.col("place"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_pieces(batch, schedule, queue_ids, sequence_tokens)
            for batch in split_batches(batches, "ids")
            if len(batch)
        )

    return queued.mapInArrow(pack_partition, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: sequence_id, ``n_tokens``, ``input_ids`` and ordered ``pieces``.

    A short sequence is padded to ``sequence_tokens``, unless its length is a power of two.
    """

    @F.arrow_udf("array<int>")
    def unpack_token_ids(packed: pa.Array) -> pa.Array:
        token_bytes = RaggedArray.of_bytes(packed)
        return RaggedArray(
            token_bytes.values.view(ID_TYPE).astype(np.int32),
            token_bytes.offsets // ID_TYPE.itemsize,
        ).to_lists()

    piece = F.struct("offset", "length", "doc_id", "start", "source", "token_ids")
    sequences = pieces.repartition("sequence_id").groupBy("sequence_id")
    sequences = sequences.agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )
    packed = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["token_ids"])
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_tokens - F.col("n_tokens"))
        .cast("int")
    )
    return sequences.withColumn("packed", packed).select(
        "sequence_id",
        "n_tokens",
        F.concat(
            unpack_token_ids("packed"), F.array_repeat(F.lit(pad_id), pad_length)
        ).alias("input_ids"),
        F.transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
            "pieces"
        ),
    )


class DeficitRoundRobin:
    """A closed-form deficit round-robin schedule that computes any round's state without simulating earlier rounds.

    Queues accrue credit in proportion to their weights, so a single ``level`` (credit per unit of weight) describes
    them all. It is the value at which the credits, each capped at its queue's length, fill all preceding windows.
    """

    def __init__(
        self, lengths: list[int], weights: list[float], window_tokens: int
    ) -> None:
        self._lengths = np.array(lengths)
        self._weights = np.array(weights, float)
        self._window = window_tokens
        finish_order = np.argsort(self._lengths / self._weights, kind="stable")
        # Phase k ends when the k-th queue is exhausted.
        self._end_levels = (self._lengths / self._weights)[finish_order]
        self._tokens_of_ended = (
            np.cumsum(self._lengths[finish_order]) - self._lengths[finish_order]
        )
        self._weight_left = np.cumsum(self._weights[finish_order][::-1])[::-1]
        self._phase_ends = np.maximum.accumulate(
            self._tokens_of_ended + self._weight_left * self._end_levels
        )

    def sent_before(
        self, rounds: np.ndarray, queues: slice = slice(None)
    ) -> np.ndarray:
        """Return the token count (credit minus deficit) emitted before each round (rows) by each queue (columns)."""
        total_credit = rounds * self._window
        phase = np.minimum(
            np.searchsorted(self._phase_ends, total_credit), len(self._lengths) - 1
        )
        level = (total_credit - self._tokens_of_ended[phase]) / self._weight_left[phase]
        level[total_credit >= self._lengths.sum()] = np.inf
        # The epsilon prevents floating-point error from truncating an integer credit to the integer below.
        return np.minimum(
            level[:, None] * self._weights[queues] + 1e-6, self._lengths[queues]
        ).astype(np.int64)

    def turns(
        self, queue_id: int, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the queue start, queue end and output offset of each turn covering the given ranges, in order."""
        min_quantum = max(
            1, int(self._window * self._weights[queue_id] / self._weights.sum())
        )
        steps = RaggedArray.ranges(0, (ends - starts - 1) // min_quantum + 1)
        levels = (
            np.append(starts[steps.rows] + steps.values * min_quantum + 1, ends)
            / self._weights[queue_id]
        )
        phase = np.minimum(
            np.searchsorted(self._end_levels, levels), len(self._lengths) - 1
        )
        approx_rounds = (
            self._tokens_of_ended[phase] + self._weight_left[phase] * levels
        ) // self._window
        rounds = np.unique(np.maximum(approx_rounds[:, None] + [-1, 0, 1], 0)).astype(
            np.int64
        )

        turn_starts, turn_ends = (
            self.sent_before(boundary, slice(queue_id, queue_id + 1))[:, 0]
            for boundary in (rounds, rounds + 1)
        )
        is_nonempty = turn_ends > turn_starts
        output_offsets = [
            self.sent_before(chunk + 1, slice(queue_id)).sum(axis=1)
            + self.sent_before(chunk, slice(queue_id, None)).sum(axis=1)
            for chunk in np.array_split(
                rounds[is_nonempty],
                1 + is_nonempty.sum() * len(self._lengths) // _MAX_CELLS_PER_BATCH,
            )
        ]
        return (
            turn_starts[is_nonempty],
            turn_ends[is_nonempty],
            np.concatenate(output_offsets),
        )


def _tokenise_documents(
    documents: DataFrame, vocabulary: str | Path, eos_id: int
) -> DataFrame:
    """Tokenise documents once and stage the result in shared storage, which also makes the queue order stable.

    ``block`` is the input partition id, and ``place`` is the document's token offset within its source and block.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, vocabulary)

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        storage_dtype = (
            "<u2" if max(len(tokenizer.get().pieces) - 1, eos_id) < 2**16 else ID_TYPE
        )
        tokens_by_source: Counter = Counter()
        for batch in split_batches(batches):
            ids = tokenizer.get().encode(batch["text"])
            ids = RaggedArray.of(
                np.insert(ids.values.astype(storage_dtype), ids.offsets[1:], eos_id),
                ids.lengths + 1,
            )
            doc_lengths = ids.lengths
            offsets = np.zeros(len(ids), np.int64)
            for source, rows in _rows_by_source(batch):
                offsets[rows] = (
                    tokens_by_source[source]
                    + np.cumsum(doc_lengths[rows])
                    - doc_lengths[rows]
                )
                tokens_by_source[source] += doc_lengths[rows].sum()
            passthrough_cols = {
                name: batch[name] for name in ("doc_id", "source", "block")
            }
            yield pa.record_batch(
                {
                    **passthrough_cols,
                    "doc_tokens": doc_lengths,
                    "place": offsets,
                    "ids": ids.to_bytes(),
                }
            )

    partition_id = F.spark_partition_id().alias("block")
    df = documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        partition_id,
        sanitize_text(),
    )
    return staged(df.mapInArrow(tokenise_partition, _TOKENISED_SCHEMA), "tokens")


def _rows_by_source(batch: pa.RecordBatch) -> Iterator[tuple[str | None, np.ndarray]]:
    sources = batch["source"].dictionary_encode(null_encoding="encode")
    codes = sources.indices.to_numpy()
    return zip(
        sources.dictionary.to_pylist(),
        RaggedArray.of(np.argsort(codes, kind="stable"), np.bincount(codes)),
    )


def _split_into_pieces(
    batch: pa.RecordBatch,
    schedule: DeficitRoundRobin,
    queue_ids: Mapping[str | None, int],
    sequence_tokens: int,
) -> pa.RecordBatch:
    """Split documents at their source's turn boundaries, then at sequence boundaries."""
    queue_start = batch["queue_start"].to_numpy()
    doc_lengths = batch["doc_tokens"].to_numpy()
    segments = []
    for source, rows in _rows_by_source(batch):
        starts = queue_start[rows]
        ends = queue_start[rows] + doc_lengths[rows]
        turn_starts, turn_ends, turn_offsets = schedule.turns(
            queue_ids[source], starts, ends
        )
        first_turn = np.searchsorted(turn_ends, starts, side="right")
        turns = RaggedArray.ranges(
            first_turn, np.searchsorted(turn_starts, ends) - first_turn
        )
        doc_idx, turn_idx = turns.rows, turns.values
        span_start = np.maximum(starts[doc_idx], turn_starts[turn_idx])
        span_end = np.minimum(ends[doc_idx], turn_ends[turn_idx])
        segments.append(
            [
                rows[doc_idx],
                span_start - starts[doc_idx],
                span_end - span_start,
                turn_offsets[turn_idx] + span_start - turn_starts[turn_idx],
            ]
        )
    segments = np.concatenate(segments, axis=1)
    row_idx, start, length, output_offset = segments[
        :, np.argsort(segments[0], kind="stable")
    ]

    first_sequence = output_offset // sequence_tokens
    sequence_ranges = RaggedArray.ranges(
        first_sequence,
        (output_offset + length - 1) // sequence_tokens - first_sequence + 1,
    )
    segment_idx = sequence_ranges.rows
    sequence_id = sequence_ranges.values
    span_start = np.maximum(output_offset[segment_idx], sequence_id * sequence_tokens)
    span_end = np.minimum(
        (output_offset + length)[segment_idx], (sequence_id + 1) * sequence_tokens
    )

    token_bytes = RaggedArray.of_bytes(batch["ids"]).values
    ids = token_bytes.view(f"<u{len(token_bytes) // doc_lengths.sum()}").astype(ID_TYPE)
    documents = batch.drop_columns(["ids"]).take(row_idx[segment_idx])
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"],
            "start": start[segment_idx] + span_start - output_offset[segment_idx],
            "length": span_end - span_start,
            "doc_tokens": documents["doc_tokens"],
            "sequence_id": sequence_id,
            "offset": span_start % sequence_tokens,
            "source": documents["source"],
            "queue_start": documents["queue_start"],
            "token_ids": RaggedArray.of(ids, span_end - span_start).to_bytes(),
        }
    )
