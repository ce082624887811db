"""Helpers for running vectorized NumPy code on a text column and splitting batches of texts into words.

Words are dictionary-encoded per batch, so expensive operations run once per distinct word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kerbside.functions import ColumnOrName
from kerbside.llm.ragged import RaggedArray

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_TERM_LETTERS = 64
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Bytes of text a worker processes at a time. This is a soft limit, since a text is never split across batches.
_MAX_BATCH_BYTES = 4 * 2**20
# Fibonacci hashing multiplier (2^64 divided by the golden ratio): odd, with well-distributed bits.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

Built = TypeVar("Built")


class WorkerSingleton(Generic[Built]):
    """An object that is lazily initialized once per Python worker from broadcast arguments."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: object
    ) -> None:
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        """Return the instance for the current process, creating it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to ``_MAX_BATCH_BYTES``, unless the session already sets a limit.

    Long texts fill Spark's default 64 MiB batches, and several copies of each batch are held in off-heap memory.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, _MAX_BATCH_BYTES)


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Coerce the text to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).alias("text")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: ColumnOrName = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF to the output of :func:`sanitize_text`, in chunks of a few megabytes."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in _steps(texts)])

    return F.arrow_udf(apply_in_chunks, return_type)(sanitize_text(text))


def split_batches(
    batches: Iterable[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of a few megabytes, measured on the given non-null columns (default ``text``)."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in _steps(*batch.select(columns or ["text"]).columns)
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class Words(NamedTuple):
    """Dictionary-encoded words of each text: ``codes`` holds indices into the batch's ``distinct`` words."""

    codes: RaggedArray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts into words matching ``WORD_PATTERN``."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.values.dictionary_encode()
        codes = RaggedArray(encoded.indices.to_numpy(), tokens.offsets.to_numpy())
        return cls(
            codes.where(codes.values != pc.index(encoded.dictionary, "").as_py()),
            encoded.dictionary,
        )

    @classmethod
    def terms_of(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase alphabetic terms. Runs over ``MAX_TERM_LETTERS`` become multiple terms."""
        words = cls.of(texts)
        normalized = pc.utf8_lower(words.distinct)
        normalized = _replace(
            normalized, pc.invert(pc.utf8_is_alpha(normalized)), r"[^\pL\pM]+", " "
        )
        too_long = pc.greater(pc.binary_length(normalized), MAX_TERM_LETTERS)
        terms = cls.of(
            _replace(normalized, too_long, f"[^ ]{{{MAX_TERM_LETTERS}}}", r"\0 ")
        )
        return cls(words.codes.flat_map(terms.codes), terms.distinct)

    def shingles(self, size: int) -> RaggedArray:
        """Hash each ``size``-word shingle to 64 bits, in order. Shorter texts yield one shingle, empty texts none."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes.values
        ]
        lengths = self.codes.lengths
        starts = RaggedArray.ranges(
            self.codes.offsets[:-1], np.maximum(lengths - size + 1, lengths > 0)
        )
        words_left = np.repeat(self.codes.offsets[1:], starts.lengths) - starts.values
        shingles = np.zeros(len(starts.values), np.uint64)
        for offset in range(size):
            shingles = mix_hash64(
                shingles
                + hashes.take(starts.values + offset, mode="clip")
                * (offset < words_left)
            )
        return RaggedArray(shingles, starts.offsets)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    product = values * _GOLDEN_RATIO_64
    return product ^ (product >> np.uint64(32))


def _replace(
    strings: pa.Array, mask: pa.Array, pattern: str, replacement: str
) -> pa.Array:
    """Run an expensive regex replacement only on the strings selected by ``mask``."""
    replaced = pc.replace_substring_regex(strings.filter(mask), pattern, replacement)
    return pc.replace_with_mask(strings, mask, replaced)


def _steps(*columns: pa.Array) -> list[slice]:
    row_bytes = sum(pc.binary_length(column).to_numpy() for column in columns)
    chunk_ids = (np.cumsum(row_bytes) - row_bytes) // _MAX_BATCH_BYTES
    return [
        slice(*bounds)
        for bounds in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(chunk_ids)]
        )
    ]
