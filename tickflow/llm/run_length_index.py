"""A run-length Burrows-Wheeler transform (BWT) index, sampled at run boundaries, for matching statistics.

This implements the r-index of Gagie, Navarro and Prezza (2018), and streams patterns as in PHONI (Boucher
et al., 2021). One index stores many small *collections* in consecutive row ranges, so thousands of
patterns can be matched in one vectorized pass, each against its own collection.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickflow.llm.arrays import (
    Texts,
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
)

# Two ranks and a position are packed into one 64-bit sort key.
_BITS = 21
CAPACITY = 2**_BITS
# Alphabet size: 256 byte values plus the string terminator. Patterns end with a symbol that never matches.
LETTERS = 257
_TEXT_END, _PATTERN_END = 0, LETTERS
_LOOKAHEAD = 8


class RunLengthIndex:
    """An r-index over ``strings``, each assigned to a collection by ``collection_ids``.

    The total size of the strings including terminators, and ``LETTERS`` times the number of collections, must
    fit within ``CAPACITY``. Only the runs, two suffix-array samples per run, one bit per row and the text are stored.
    """

    def __init__(self, strings: Texts, collection_ids: np.ndarray):
        text, offsets = _append_terminators(strings, _TEXT_END)
        string_ids = segment_ids(offsets)
        alphabet_offsets = collection_ids[string_ids] * LETTERS
        suffix_array = _build_suffix_array(
            alphabet_offsets + text, offsets[string_ids + 1] - 1 - np.arange(len(text))
        )
        bwt = alphabet_offsets[suffix_array] + text[suffix_array - 1]
        run_bounds = run_offsets(run_start_mask(bwt))
        keys = np.sort(
            bwt[run_bounds[:-1]] << 2 * _BITS
            | run_bounds[:-1] << _BITS
            | np.diff(run_bounds) - 1
        )
        run_heads = keys >> _BITS & CAPACITY - 1
        run_lengths = (keys & CAPACITY - 1) + 1

        # Runs are sorted by symbol, then by row, with a sentinel at each end.
        self._keys = np.concatenate([[-CAPACITY], keys >> _BITS, [2**62]])
        self._lengths = np.pad(run_lengths, 1)
        self._targets = lengths_to_offsets(self._lengths)
        self._first_samples = np.pad(suffix_array[run_heads], 1)
        self._last_samples = np.pad(suffix_array[run_heads + run_lengths - 1], 1)
        self._text = text

        # A bitvector marks the run starts, so a row's run can be found with a rank (popcount) query.
        is_run_start = np.zeros(-(-len(text) // 64) * 64, bool)
        is_run_start[run_heads] = True
        self._head_bits = np.packbits(is_run_start, bitorder="little").view("<u8")
        self._heads_before = lengths_to_offsets(
            np.bitwise_count(self._head_bits).astype(np.int64)
        )
        self._runs_by_row = np.zeros(len(run_bounds), np.int64)
        self._runs_by_row[self._count_heads(run_heads)] = np.arange(1, len(run_bounds))

    @property
    def runs(self) -> int:
        return len(self._keys) - 2

    def matching_statistics(
        self, patterns: Texts, collection_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each pattern byte, within that pattern's collection."""
        symbols, offsets = _append_terminators(patterns, _PATTERN_END)
        pattern_lengths = np.diff(patterns.offsets)
        max_length = int(pattern_lengths.max(initial=0))
        order = np.argsort(-pattern_lengths, kind="stable")
        lce = _LongestCommonExtension(symbols, self._text, max_length)
        # Patterns are sorted longest first, so those active at a given position form a leading slice.
        n_active = np.searchsorted(
            -pattern_lengths[order], -np.arange(max_length)
        ).tolist()
        starts = offsets[order]
        alphabet_offsets = collection_ids[order] * LETTERS
        rows, match_lengths = np.zeros((2, len(pattern_lengths)), np.int64)
        statistics = np.zeros(len(symbols), np.int32)
        for position in reversed(range(max_length)):
            active = slice(n_active[position])
            pattern_positions = starts[active] + position
            query_symbols = alphabet_offsets[active] + symbols[pattern_positions]
            rows[active], match_lengths[active] = self._step(
                query_symbols,
                rows[active],
                match_lengths[active],
                pattern_positions,
                lce,
            )
            statistics[pattern_positions] = match_lengths[active]
        return np.delete(statistics, offsets[1:] - 1)

    def _count_heads(self, rows: np.ndarray) -> np.ndarray:
        """Count the runs that start at or before each row."""
        word_indices = rows >> 6
        return self._heads_before[word_indices] + np.bitwise_count(
            self._head_bits[word_indices] << (~rows & 63).view(np.uint64)
        )

    def _step(
        self, symbols, rows, match_lengths, positions, lce
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each match left by one symbol.

        On a mismatch, jump to the nearest run of that symbol above or below, whichever gives the longer match.
        """
        keys = symbols << _BITS | rows
        run_ids = self._runs_by_row[self._count_heads(rows)]
        head_keys = self._keys[run_ids]
        rows = self._targets[run_ids] + keys - head_keys
        if len(mismatches := np.flatnonzero(head_keys >> _BITS != symbols)):
            run_ids = np.searchsorted(self._keys, keys[mismatches]) - 1
            symbols = symbols[mismatches]
            suffix_starts = positions[mismatches] + 1
            lce_above = np.where(
                self._keys[run_ids] >> _BITS == symbols,
                lce(suffix_starts, self._last_samples[run_ids]),
                -1,
            )
            lce_below = np.where(
                self._keys[run_ids + 1] >> _BITS == symbols,
                lce(suffix_starts, self._first_samples[run_ids + 1]),
                -1,
            )
            rows[mismatches] = np.minimum(
                self._targets[run_ids + 1]
                - ((lce_above >= lce_below) & (lce_above >= 0)),
                len(self._text) - 1,
            )
            match_lengths[mismatches] = np.maximum(lce_above, lce_below)
        return rows, match_lengths + 1


class _LongestCommonExtension:
    """Compute the longest common extension (LCE) of the patterns and the text from given positions."""

    def __init__(self, patterns: np.ndarray, text: np.ndarray, max_length: int):
        padded = [
            np.pad(symbols, (0, max_length + _LOOKAHEAD))
            for symbols in (patterns, text)
        ]
        self._near = [sliding_window_view(symbols, _LOOKAHEAD) for symbols in padded]
        self._far = [sliding_window_view(symbols, max_length + 1) for symbols in padded]

    def __call__(
        self, pattern_positions: np.ndarray, text_positions: np.ndarray
    ) -> np.ndarray:
        is_mismatch = self._near[0][pattern_positions] != self._near[1][text_positions]
        lengths = is_mismatch.argmax(axis=1)
        long_matches = np.flatnonzero(is_mismatch.view(np.uint64)[:, 0] == 0)
        lengths[long_matches] = (
            self._far[0][pattern_positions[long_matches]]
            != self._far[1][text_positions[long_matches]]
        ).argmax(axis=1)
        return lengths


def _append_terminators(
    strings: Texts, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.insert(
        strings.data.astype(np.uint16) + 1, strings.offsets[1:], terminator
    )
    return symbols, strings.offsets + np.arange(len(strings.offsets))


def _build_suffix_array(ranks: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Sort suffixes up to their terminators by prefix doubling, keeping equal suffixes in text order.

    A suffix's rank is the first row of its group of ties, so each round re-sorts only the suffixes still tied.
    """
    suffix_array = np.arange(len(ranks))
    tied_rows = np.arange(len(ranks))
    prefix_length = 1
    while len(tied_rows):
        positions = suffix_array[tied_rows]
        next_ranks = ranks.take(positions + prefix_length, mode="clip") * (
            suffix_lengths[positions] >= prefix_length
        )
        keys = ranks[positions] << 2 * _BITS | next_ranks << _BITS | positions
        keys.sort()
        suffix_array[tied_rows] = positions = keys & CAPACITY - 1
        is_group_start = run_start_mask(keys >> _BITS)
        ranks[positions] = np.maximum.accumulate(tied_rows * is_group_start)
        prefix_length *= 2
        tied_rows = tied_rows[
            ~(is_group_start & np.append(is_group_start[1:], True))
            & (suffix_lengths[positions] >= prefix_length)
        ]
    return suffix_array
