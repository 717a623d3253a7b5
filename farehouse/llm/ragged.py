"""Variable-length rows backed by flat numpy arrays, used by tasks to hold the words, hashes or ids of many texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the runs of true values in ``mask``, split at the row ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Iterable[Sequence[int]], dtype: type) -> RaggedArray:
        """Build from Python sequences, one per row."""
        rows = list(rows)
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype),
            sizes_to_offsets([len(row) for row in rows]),
        )

    @classmethod
    def from_lists(cls, column: pa.Array) -> RaggedArray:
        """Build from an Arrow list column. Nulls become empty rows."""
        sizes = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)
        )

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: type) -> RaggedArray:
        """Build from an Arrow binary or string column, viewing its bytes as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def stack(cls, parts: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of all parts, in order."""
        sizes = np.concatenate([part.sizes for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list column, reinterpreting uint64 hashes as int64 since Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary column holding each row's bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
        """Build new rows from arbitrary slices of the flat values."""
        return RaggedArray(
            self.values[concat_ranges(starts, ends - starts)],
            sizes_to_offsets(ends - starts),
        )

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index."""
        return self.cut(self.offsets[indices], self.offsets[indices + 1])

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def reduce(
        self, operation: np.ufunc, values: np.ndarray, dtype: type | None = None
    ) -> np.ndarray:
        """Reduce ``values`` row by row using this array's offsets. Empty rows yield 0."""
        nonempty_rows = np.flatnonzero(self.sizes)
        result = np.zeros(len(self), dtype or values.dtype)
        result[nonempty_rows] = operation.reduceat(
            values, self.offsets[nonempty_rows], dtype=result.dtype
        )
        return result

    def distinct(self) -> RaggedArray:
        """Return each row's distinct values in ascending order."""
        sorted_rows = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1])

    def padded(
        self, before: Sequence[int] = (), after: Sequence[int] = ()
    ) -> RaggedArray:
        """Return a copy with ``before`` prepended and ``after`` appended to each row."""
        positions = np.column_stack(
            [self.offsets[:-1]] * len(before) + [self.offsets[1:]] * len(after)
        )
        padding = np.tile(np.array([*before, *after], self.values.dtype), len(self))
        return RaggedArray(
            np.insert(self.values, positions.ravel(), padding),
            sizes_to_offsets(self.sizes + positions.shape[1]),
        )

    def to_matrix(self, fill_value: int) -> np.ndarray:
        """Convert to a dense matrix as wide as the longest row, right-padding shorter rows with ``fill_value``."""
        mask = np.arange(self.sizes.max(initial=0)) < self.sizes[:, None]
        matrix = np.full(mask.shape, fill_value, self.values.dtype)
        matrix[mask] = self.values
        return matrix
