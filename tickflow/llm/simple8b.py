"""Simple-8b encoding (Anh and Moffat, 2010): pack as many integers as possible into each 64-bit word.

A word's top four bits select the layout of its 60-bit payload. Selector 0 is an escape: the payload indexes
a list of values that need more than 60 bits. Values are encoded in word-aligned blocks of ``BLOCK`` values,
so each block can be decoded independently, and encoding and decoding are vectorized across blocks.
"""

from typing import NamedTuple

import numpy as np

from tickflow.llm.arrays import lengths_to_offsets

BLOCK = 1024
# Values per word and bits per value, by selector.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_ESCAPE, _PAYLOAD_BITS = 0, 60


class PackedValues(NamedTuple):
    """Encoded values: the packed words, each block's word offset, and the escaped values."""

    words: np.ndarray
    block_offsets: np.ndarray
    escapes: np.ndarray


def encode(values: np.ndarray) -> PackedValues:
    """Pack unsigned integers greedily."""
    selectors = _best_selectors(values)
    is_word_start = np.zeros(len(values), bool)
    cursors = np.arange(0, len(values), BLOCK)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[selectors[cursors]]
        cursors = cursors[(cursors % BLOCK > 0) & (cursors < len(values))]
    starts = np.flatnonzero(is_word_start)
    selectors = selectors[starts]

    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    escaped = np.flatnonzero(selectors == _ESCAPE)
    words[escaped] = np.arange(len(escaped))
    for selector in range(2, len(COUNTS)):
        word_indices = np.flatnonzero(selectors == selector)
        value_starts = starts[word_indices]
        payload = words[word_indices]
        for slot in range(COUNTS[selector] * bool(len(word_indices))):
            payload |= values[value_starts + slot].astype(np.uint64) << int(
                slot * BITS[selector]
            )
        words[word_indices] = payload
    block_offsets = np.searchsorted(starts, np.arange(0, len(values) + BLOCK, BLOCK))
    return PackedValues(words, block_offsets, values[starts[escaped]].astype(np.uint64))


def decode(
    packed: PackedValues, first_block: int = 0, stop_block: int | None = None
) -> np.ndarray:
    """Decode a range of blocks, or all blocks by default."""
    offsets = packed.block_offsets
    words = packed.words[
        offsets[first_block] : offsets[
            -1 if stop_block is None else min(stop_block, len(offsets) - 1)
        ]
    ]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    values = np.zeros(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        bits = int(BITS[selector])
        value_starts = starts[word_indices]
        payload = words[word_indices]
        for slot in range(COUNTS[selector] * bool(bits)):
            values[value_starts + slot] = payload >> slot * bits & 2**bits - 1
        if selector == _ESCAPE:
            values[value_starts] = packed.escapes[values[value_starts]]
    return values


def _best_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    n_blocks = -(-len(values) // BLOCK)
    rolling_max = np.zeros(n_blocks * BLOCK, values.dtype)
    rolling_max[: len(values)] = values
    rolling_max = rolling_max.reshape(n_blocks, BLOCK)
    window = 1
    n_valid_selectors = np.zeros((n_blocks, BLOCK), np.uint8)
    # If a selector fits, so does every selector with fewer values, so counting the valid ones identifies the best.
    for count, bits in zip(COUNTS[:0:-1].tolist(), BITS[:0:-1].tolist()):
        if count > window:
            rolling_max = np.maximum(
                rolling_max[:, : window - count], rolling_max[:, count - window :]
            )
            window = count
        fits = rolling_max < 2**bits
        fits[-1:, max(len(values) - (n_blocks - 1) * BLOCK - count + 1, 0) :] = False
        if not fits.any():
            break
        n_valid_selectors[:, : fits.shape[1]] += fits
    return (len(COUNTS) - n_valid_selectors.ravel()[: len(values)]) % len(COUNTS)
