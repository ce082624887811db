"""Variable-length rows stored as flat value and offset arrays, for vectorized processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]]) -> RaggedArray:
        """Build from lists of integers that fit in int32."""
        return cls.of(
            np.fromiter(chain.from_iterable(rows), np.int32),
            np.fromiter(map(len, rows), np.int64),
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> RaggedArray:
        """Return a zero-copy view of the bytes of a string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def ranges(cls, starts: np.ndarray | int, lengths: np.ndarray) -> RaggedArray:
        """Build rows of consecutive integers with the given starts and lengths."""
        offsets = cls.of(lengths, lengths).offsets
        values = np.repeat(starts - offsets[:-1], lengths)
        values += np.arange(offsets[-1])
        return cls(values, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def map(self, lookup: np.ndarray) -> RaggedArray:
        """Replace each value ``v`` with ``lookup[v]``."""
        return RaggedArray(lookup[self.values], self.offsets)

    def flat_map(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value ``v`` with all the values in row ``v`` of ``lookup``."""
        indices = RaggedArray.ranges(
            lookup.offsets[self.values], lookup.lengths[self.values]
        )
        return RaggedArray(lookup.values[indices.values], indices.offsets[self.offsets])

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with ``operation``, returning 0 for empty rows."""
        non_empty = self.lengths > 0
        reduced = operation.reduceat(self.values, self.offsets[:-1][non_empty])
        result = np.zeros(len(self), reduced.dtype)
        result[non_empty] = reduced
        return result

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1]), np.diff(np.flatnonzero(is_first))

    def cut(self, split_mask: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Split rows before each flagged value. Return the non-empty segments and each row's offset into them."""
        is_boundary = np.append(split_mask, True)
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return RaggedArray(self.values, boundaries), np.searchsorted(
            boundaries, self.offsets
        )

    def to_bytes(self, data_type: pa.DataType = pa.binary()) -> pa.Array:
        """Convert to an Arrow binary or string array holding the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            data_type,
            len(self),
            [None, offsets.buffers()[1], pa.py_buffer(self.values)],
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(self.offsets, self.values)
