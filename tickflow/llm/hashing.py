"""64-bit hashing of words and of word or byte spans, deterministic across tasks."""

import numpy as np

from tickflow.llm.arrays import Spans, Texts, lengths_to_offsets, concat_ranges

# Odd multipliers: the increment and the two finalizer constants of SplitMix64.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB
_WORD_BATCH_SIZE = 100_000


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to each integer."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(GOLDEN_GAMMA)
    mixed ^= mixed >> 30
    mixed *= np.uint64(FIRST_MULTIPLIER)
    mixed ^= mixed >> 27
    mixed *= np.uint64(SECOND_MULTIPLIER)
    mixed ^= mixed >> 31
    return mixed


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine a hash and an integer into an order-sensitive hash."""
    return mix(left * np.uint64(GOLDEN_GAMMA) + right.astype(np.uint64, copy=False))


def scale_to_range(hashes: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly onto ``[0, n_buckets)``, preserving their order."""
    return ((hashes >> 32) * np.asarray(n_buckets, np.uint64) >> 32).astype(np.int64)


def word_hashes(texts: Texts, words: Spans) -> np.ndarray:
    """Hash each word, reading it in 8-byte chunks."""
    padded = np.concatenate([texts.data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(texts.data) + 1, "<u8", padded, strides=(1,))
    hashes = np.zeros(len(words.starts), np.uint64)
    for batch_start in range(0, len(hashes), _WORD_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _WORD_BATCH_SIZE)
        n_chunks = (words.ends[batch] - words.starts[batch] + 7) >> 3
        offsets = np.repeat(words.starts[batch], n_chunks) + 8 * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        bytes_left = np.repeat(words.ends[batch], n_chunks) - offsets
        chunk_hashes = combine(
            bytes_left.astype(np.uint64),
            u64_view[offsets] << (8 * np.maximum(8 - bytes_left, 0)).astype(np.uint64),
        )
        hashes[batch] = mix(
            np.add.reduceat(chunk_hashes, lengths_to_offsets(n_chunks)[:-1])
        )
    return hashes


def span_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    base: int = FIRST_MULTIPLIER,
) -> np.ndarray:
    """Compute a position-independent polynomial hash of each span ``hashes[start:end]``."""
    size = len(hashes)
    powers = np.cumprod(np.full(size + 1, base, np.uint64))
    prefix_sums = np.zeros(size + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=prefix_sums[1:])
    normalized = (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[size - starts]
        * np.uint64(pow(base, -size, 2**64))
    )
    return combine(normalized, ends - starts)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by repeatedly doubling the window size."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        hashes = (
            hashes[:-step] * np.uint64(pow(FIRST_MULTIPLIER, window_size, 2**64))
            + hashes[step:]
        )
        window_size += step
    return mix(hashes)
