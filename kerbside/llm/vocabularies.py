"""Batch tokenization with public tokenizer vocabularies.

Vocabulary files are read on the driver and broadcast, so executors do not need a local copy.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from kerbside.llm.ragged import RaggedArray
from kerbside.llm.texts import WorkerSingleton

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in its vocabulary files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Leading UTF-8 bytes of all whitespace characters.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_SPACE = ord(" ")
_MAX_BULK_BYTES = 128


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"Pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(tokenizer_dir, name)


def broadcast_tokenizer(
    spark: SparkSession, path: str | Path
) -> WorkerSingleton[ByteLevelBpe | SentencePieceTokenizer]:
    """Broadcast a byte-level ``.json`` tokenizer or a SentencePiece model to the executors."""
    path = Path(path)
    return WorkerSingleton(
        spark,
        ByteLevelBpe if path.suffix == ".json" else SentencePieceTokenizer,
        path.read_bytes(),
    )


class SentencePieceTokenizer:
    """A SentencePiece model with byte fallback.

    Attributes:
        pieces: The bytes of each token id; empty for control and unknown tokens.
        is_fallback: Whether each id is a raw byte token, which the model emits for out-of-vocabulary characters.
    """

    def __init__(self, model: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._processor.get_piece_size())
        self.pieces = [self._spelling(piece_id) for piece_id in ids]
        self.is_fallback = np.array(
            [self._processor.is_byte(piece_id) for piece_id in ids]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token ids."""
        return RaggedArray.of_lists(
            self._processor.encode(
                texts.to_numpy(zero_copy_only=False).tolist(), num_threads=1
            )
        )

    def encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode each word with a leading space, which the model already prepends to every input."""
        return self.encode(words)

    def _spelling(self, piece_id: int) -> bytes:
        piece = self._processor.id_to_piece(piece_id)
        if self._processor.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        if self._processor.is_control(piece_id) or self._processor.is_unknown(piece_id):
            return b""
        return piece.replace("▁", " ").encode()


class ByteLevelBpe:
    """A byte-level BPE loaded from a ``tokenizers`` file. Special-token strings are encoded as ordinary text.

    Produces the same ids as ``tokenizers``, several times faster. Tokens never cross the space before a word,
    so each distinct word in a batch is encoded only once, and ordinary words are encoded in bulk by ``tiktoken``.

    Attributes:
        pieces: The bytes of each token id.
        is_fallback: Whether each token contains a partial UTF-8 character.
    """

    def __init__(self, description: bytes) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_buffer(description)
        self._tokenizer.encode_special_tokens = True
        vocab = self._tokenizer.get_vocab()
        merged_ids = _merged_ids(json.loads(description))
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
        self.pieces = [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in sorted(vocab, key=vocab.get)
        ]
        self.is_fallback = np.array(
            [piece.decode(errors="ignore").encode() != piece for piece in self.pieces]
        )
        ranks = {
            piece: rank
            for rank, piece in enumerate(self.pieces)
            if len(piece) == 1 or rank in merged_ids
        }
        self._bulk = tiktoken.Encoding(
            "bulk", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token ids."""
        data = RaggedArray.of_bytes(texts)
        chunks, offsets = data.cut(_word_start_mask(data))
        encoded = chunks.to_bytes(pa.string()).dictionary_encode()
        return RaggedArray(encoded.indices.to_numpy(), offsets).flat_map(
            self._encode_each(encoded.dictionary)
        )

    def encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode each word with a leading space."""
        return self._encode_each(pc.utf8_replace_slice(words, 0, 0, " "))

    def _encode_each(self, chunks: pa.Array) -> RaggedArray:
        data = RaggedArray.of_bytes(chunks)
        is_bulk = np.append(_word_start_mask(data), False)[data.offsets[:-1]] & (
            data.lengths <= _MAX_BULK_BYTES
        )
        bulk_bytes = RaggedArray.of_bytes(chunks.filter(is_bulk))
        ids = self._bulk.encode_to_numpy(
            bulk_bytes.values.tobytes().decode(), disallowed_special=()
        ).astype(np.int32)
        piece_lengths = np.fromiter(map(len, self.pieces), np.int64)
        bulk_ids = RaggedArray(
            ids,
            np.searchsorted(
                np.cumsum(piece_lengths[ids]), bulk_bytes.offsets, side="right"
            ),
        )
        slow_chunks = chunks.filter(~is_bulk).to_pylist()
        slow_ids = RaggedArray.of_lists(
            [
                self._tokenizer.encode(chunk, add_special_tokens=False).ids
                for chunk in slow_chunks
            ]
        )
        all_ids = RaggedArray.of(
            np.concatenate([bulk_ids.values, slow_ids.values]),
            np.concatenate([bulk_ids.lengths, slow_ids.lengths]),
        )
        row_indices = (
            np.where(is_bulk, np.cumsum(is_bulk), len(bulk_ids) + np.cumsum(~is_bulk))
            - 1
        )
        return RaggedArray(row_indices, np.arange(len(chunks) + 1)).flat_map(all_ids)


def _word_start_mask(data: RaggedArray) -> np.ndarray:
    """Return a mask of the spaces that are guaranteed to be followed by non-whitespace in the same row."""
    mask = np.zeros(len(data.values) + 1, bool)
    mask[1:-1] = (data.values[:-1] == _SPACE) & ~_MAY_START_WHITESPACE[data.values[1:]]
    mask[data.offsets] = False
    return mask[1:]


def _merged_ids(description: dict) -> set[int]:
    """Return the token ids produced by BPE merges, after validating that the tokenizer supports bulk encoding."""
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    ids = [
        model["vocab"].get("".join(merge).replace(" ", ""), -1)
        for merge in model.get("merges", ())
    ]
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not description["normalizer"]
    )
    if not is_supported or pre_tokenizer["add_prefix_space"] or ids != sorted(set(ids)):
        raise ValueError(
            "Expected a byte-level BPE with no normaliser or prefix space, and ids in merge order"
        )
    return set(ids)
