"""Task-level NumPy and Arrow helpers for corpus operators: flat text buffers and word tokenization."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text processed per slice, and bytes of text that share one word dictionary.
SLICE_BYTES = 512 * 1024
TABLE_BYTES = 24 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment; uint64 sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:], dtype=prefix_sums.dtype)
    return np.diff(prefix_sums[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a run-start mask to segment offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions covered by any span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def chunk_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive segment ranges of total size at most ``limit``; an oversized segment gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield start, stop
        start = stop


class Texts(NamedTuple):
    """Byte strings stored as one contiguous buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from an Arrow binary or string array, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract the given byte spans as new texts. Spans may overlap."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def keep(self, mask: np.ndarray) -> "Texts":
        """Filter each text to the bytes where ``mask`` is true."""
        return Texts(
            self.data[mask], lengths_to_offsets(segment_sums(mask, self.offsets))
        )

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters converted to lowercase."""
        return Texts(
            self.data | (self.data - np.uint8(ord("A")) < 26).view(np.uint8) << 5,
            self.offsets,
        )

    def spaces(self) -> np.ndarray:
        """Return a mask of ASCII whitespace bytes."""
        return (self.data == 0x20) | (self.data - np.uint8(0x09) < 5)

    def words(self) -> "Spans":
        """Return the byte spans of words, splitting on ASCII whitespace."""
        in_word = ~self.spaces()
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return Spans(
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def word_array(self) -> tuple[pa.Array, np.ndarray]:
        """Return a flat Arrow array of all words and the per-text offsets into it."""
        words = self.words()
        return (
            Texts(
                self.data[~self.spaces()], lengths_to_offsets(words.ends - words.starts)
            ).arrow(),
            words.offsets,
        )


class Spans(NamedTuple):
    """Byte ranges in a ``Texts`` buffer, with offsets that group the ranges by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield batch slices and their first-column texts, each with up to ``limit`` text bytes or one oversized row."""
    for batch in batches:
        if batch.num_rows:
            for start, stop in chunk_ranges(Texts.of(batch.column(0)).offsets, limit):
                batch_slice = batch.slice(start, stop - start)
                yield batch_slice, Texts.of(batch_slice.column(0))


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def to_single_list_array(values: pa.Array) -> pa.Array:
    """Wrap ``values`` in a single-row list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def dictionary_encode(arrays: list[pa.Array]) -> tuple[pa.Array, list[np.ndarray]]:
    """Dictionary-encode binary arrays, returning the shared dictionary and each array's indices into it."""
    encoded = pa.chunked_array(arrays, pa.binary()).dictionary_encode()
    if not len(encoded):
        return pa.array([], pa.binary()), [np.zeros(0, np.int32) for _ in arrays]
    indices = np.concatenate([chunk.indices.to_numpy() for chunk in encoded.chunks])
    offsets = lengths_to_offsets([len(array) for array in arrays])
    return encoded.chunks[-1].dictionary, [
        indices[start:stop] for start, stop in pairwise(offsets)
    ]


def gather_texts(table: Texts, indices: np.ndarray, offsets: np.ndarray) -> Texts:
    """Gather the entries of ``table`` at ``indices`` and concatenate them into one text per segment."""
    entries = pa.Array.from_buffers(
        pa.large_binary(),
        len(table.offsets) - 1,
        [None, pa.py_buffer(table.offsets), pa.py_buffer(table.data)],
    )
    gathered = Texts.of(entries.take(indices))
    return Texts(gathered.data, gathered.offsets[offsets])
