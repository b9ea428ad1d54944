"""Byte-level exact substring deduplication using run-length Burrows-Wheeler transform (BWT) indexes.

A corpus-wide suffix array would not fit in one task, so the index is partitioned by content: each substring
is anchored at its minimizer, and only phrases with the same minimizer can share it (see ``repeats``). These
phrases are near-duplicates, so their run-length BWT is compact. Each phrase is queried against indexes of
earlier phrases, and positions whose matching statistic reaches the minimum length are marked as duplicates.
"""

import numpy as np
from pyspark.sql import DataFrame

from tickflow.llm.arrays import (
    Spans,
    Texts,
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    chunk_ranges,
    concat_ranges,
    segment_sums,
)
from tickflow.llm.hashing import ngram_hashes
from tickflow.llm.repeats import (
    Matcher,
    find_repeated_spans,
    window_spans,
    remove_spans,
)
from tickflow.llm.run_length_index import CAPACITY, LETTERS, RunLengthIndex

_POSITION_BITS = 22


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 100, max_rivals: int = 512
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs earlier in ``docs``.

    Substrings never cross document boundaries, may overlap, and are matched against the original input.
    ``text`` is replaced by ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the
    remaining bytes. ``kept`` is binary because a span may end inside a multibyte character. Null, empty and
    short texts have nothing removed, and identical rows with the same id are not duplicates of each other.
    ``max_rivals`` limits how many phrases a task indexes per minimizer and does not affect the result.
    """
    spans = find_repeated_spans(docs, IndexMatcher(min_length, max_rivals))
    return remove_spans(
        docs,
        spans,
        _remove_spans,
        "n_bytes long, n_removed long, n_spans long, kept binary",
    )


def _remove_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> list:
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_run_start = run_start_mask(np.searchsorted(texts.offsets, starts, "right"))
    is_run_start[1:] |= starts[1:] > ends[:-1]
    starts = starts[is_run_start]
    ends = np.maximum.reduceat(ends, np.flatnonzero(is_run_start))
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    span_offsets = np.searchsorted(starts, texts.offsets)
    n_bytes = np.diff(texts.offsets)
    n_removed = segment_sums(ends - starts, span_offsets)
    remaining = Texts(
        texts.data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)],
        lengths_to_offsets(n_bytes - n_removed),
    )
    return [n_bytes, n_removed, np.diff(span_offsets), remaining.arrow()]


class _OffsetIndex:
    """Virtual array that maps index ``i`` to ``i + shift``."""

    def __init__(self, shift: int):
        self._shift = shift

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return places + self._shift


class IndexMatcher(Matcher):
    """Matcher that anchors byte windows at minimizers and compares them using run-length indexes."""

    slice_bytes = 128 * 1024
    passage_bytes = 512

    def __init__(self, window: int, max_rivals: int):
        super().__init__(window, min(max_rivals, CAPACITY // (8 * max(window, 1))))
        self._gram = max(1, 2 * window // 5)

    @property
    def bytes_per_phrase(self) -> float:
        return (self.window - self._gram + 2) / 2

    def units(self, texts: Texts) -> tuple[np.ndarray, Spans]:
        return texts.data, Spans(_OffsetIndex(0), _OffsetIndex(1), texts.offsets)

    def anchors(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimizer position (leftmost n-gram with the smallest hash) and all n-gram hashes."""
        gram_hashes = ngram_hashes(hashes, self._gram)
        minimizers = gram_hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(gram_hashes), dtype=np.uint64
        )
        width = 1
        target_width = self.window - self._gram + 1
        while width < target_width:
            step = min(width, target_width - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        return minimizers.view(np.int64) & 2**_POSITION_BITS - 1, gram_hashes

    def repeated(
        self, phrases: Texts, group_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find duplicate spans by repeatedly bisecting each group and matching each right half against its left half."""
        group_ids = segment_ids(group_offsets)
        rank = np.arange(len(group_ids)) - group_offsets[group_ids]
        midpoints = np.flatnonzero(rank)
        half_sizes = rank[midpoints] & -rank[midpoints]
        starts = midpoints - half_sizes
        stops = np.minimum(
            midpoints + half_sizes, group_offsets[group_ids[midpoints] + 1]
        )
        weights = (
            phrases.offsets[stops] - phrases.offsets[starts] + half_sizes + LETTERS
        )
        is_match_start = np.zeros(len(phrases.data), bool)
        for chunk_start, chunk_stop in chunk_ranges(
            lengths_to_offsets(weights), CAPACITY * 3 // 4
        ):
            chunk = slice(chunk_start, chunk_stop)
            index = RunLengthIndex(
                *_concat_phrase_ranges(phrases, starts[chunk], midpoints[chunk])[:2]
            )
            patterns, collection_ids, byte_positions = _concat_phrase_ranges(
                phrases, midpoints[chunk], stops[chunk]
            )
            is_match_start[
                byte_positions[
                    index.matching_statistics(patterns, collection_ids) >= self.window
                ]
            ] = True
        return window_spans(is_match_start, self.window)


def _concat_phrase_ranges(
    phrases: Texts, starts: np.ndarray, stops: np.ndarray
) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Concatenate phrase ranges, returning the phrases, each phrase's range index and each byte's source position."""
    phrase_indices = concat_ranges(starts, stops - starts)
    sizes = np.diff(phrases.offsets)[phrase_indices]
    byte_positions = concat_ranges(phrases.offsets[phrase_indices], sizes)
    return (
        Texts(phrases.data[byte_positions], lengths_to_offsets(sizes)),
        segment_ids(lengths_to_offsets(stops - starts)),
        byte_positions,
    )
