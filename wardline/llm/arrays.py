"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text to process per slice. Intermediate arrays can use up to 50x this much memory.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array. Row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray], dtype: type) -> RaggedArray:
        return cls(
            np.concatenate([np.empty(0, dtype), *rows]),
            lengths_to_offsets(list(map(len, rows))),
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> RaggedArray:
        """Build from a numeric Arrow list array, treating null lists as empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build a zero-copy view of each string's bytes. `texts` must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row_index: int) -> np.ndarray:
        return self.values[self.offsets[row_index] : self.offsets[row_index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows_at(self, value_indices: np.ndarray) -> np.ndarray:
        """Map indices into `values` to their row indices."""
        return np.searchsorted(self.offsets, value_indices, side="right") - 1

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return concat_ranges(np.zeros(len(self), np.int64), self.lengths)

    def take(self, row_indices: np.ndarray) -> RaggedArray:
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[row_indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` by row. `weights` must have one entry per element of `values`."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array. This is the inverse of `of_bytes`."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def find_in_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search sorted `keys`, returning the indices of matches in `queries` and in `keys`."""
    key_indices = np.searchsorted(keys, queries)
    in_bounds = np.flatnonzero(key_indices < len(keys))
    match_indices = in_bounds[keys[key_indices[in_bounds]] == queries[in_bounds]]
    return match_indices, key_indices[match_indices]


def find_hashes(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `find_in_sorted`, but prefilter hashes by their low bits. Faster when most are absent."""
    low_bits_mask = (1 << 22) - 1
    bitmap = np.zeros(low_bits_mask + 1, bool)
    bitmap[keys & low_bits_mask] = True
    candidate_indices = np.flatnonzero(bitmap[queries & low_bits_mask])
    match_indices, key_indices = find_in_sorted(keys, queries[candidate_indices])
    return candidate_indices[match_indices], key_indices


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed `target_size` by at most their last row."""
    starts = np.flatnonzero(
        run_starts(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts[row_slice]
        for row_slice in slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy())
    )


def release_memory() -> None:
    """Release unused Arrow memory to the OS.

    Python workers are reused across tasks and would otherwise retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
