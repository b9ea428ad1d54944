"""Word shingle sets, partitioned into segments for the pigeonhole filter.

The symmetric difference of two sets with Jaccard similarity ``t`` is at most ``(1 - t) / (1 + t)`` of their
combined size. Shingles are hash-partitioned into segments, so such sets differ in at most that many segments.
The segment count depends on the size *band*, a power of two. A pair is compared in the band of its smaller
set, so each set is indexed in its own band, and as a *guest* in the band below if that could contain a match.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickflow.llm.arrays import (
    Texts,
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from tickflow.llm.hashing import combine, mix, scale_to_range, span_hashes, word_hashes


class Sets(NamedTuple):
    """Sorted sets of 64-bit shingle hashes, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: Texts, width: int) -> "Sets":
        """Build each text's set of ``width``-word shingles after lowercasing A-Z. A shorter text is one shingle."""
        lowercased = texts.lower()
        words = lowercased.words()
        n_words = np.diff(words.offsets)
        counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
        starts = concat_ranges(words.offsets[:-1], counts)
        hashes = span_hashes(
            word_hashes(lowercased, words),
            starts,
            starts + np.repeat(np.minimum(n_words, width), counts),
        )
        offsets = lengths_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = run_start_mask(hashes, segment_ids(offsets))
        return cls(
            hashes[is_first], lengths_to_offsets(segment_sums(is_first, offsets))
        )

    @classmethod
    def unpack(cls, packed: Texts) -> "Sets":
        return cls(packed.data.view(np.uint64), packed.offsets // 8)

    def pack(self) -> pa.Array:
        return Texts(self.hashes.view(np.uint8), self.offsets * 8).arrow()

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> np.ndarray:
        """Return a hash of each set, used together with its size to identify it."""
        return segment_sums(mix(self.hashes), self.offsets).view(np.int64)

    def overlaps(self, other: "Sets") -> np.ndarray:
        """Return the size of each set's intersection with the corresponding set in ``other``."""
        intersection_sizes = np.zeros(len(self.sizes), np.int64)
        for i, (left, right) in enumerate(
            zip(pairwise(self.offsets.tolist()), pairwise(other.offsets.tolist()))
        ):
            merged = np.sort(
                np.concatenate(
                    [self.hashes[slice(*left)], other.hashes[slice(*right)]]
                ),
                kind="stable",
            )
            intersection_sizes[i] = np.count_nonzero(merged[1:] == merged[:-1])
        return intersection_sizes


class Segments(NamedTuple):
    """Segments of the sets indexed by ``members``, in their own size band or, if ``guest``, the band below."""

    guest: bool
    members: np.ndarray
    offsets: np.ndarray
    signatures: np.ndarray
    filled: np.ndarray
    elements: np.ndarray
    element_segments: np.ndarray
    # Per member, the maximum symmetric difference with any match, and with a match of equal or smaller size.
    tolerance: np.ndarray
    downward_tolerance: np.ndarray


def segment_sets(sets: Sets, threshold: Fraction) -> Iterator[Segments]:
    """Yield the sets' segments for their own bands, then for their guest bands.

    A signature identifies the band, the segment index and the shingles in that segment.
    """
    num = threshold.numerator
    denom = threshold.denominator

    def max_difference(size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (denom - num) * (size + other_size) // (denom + num)

    sizes = sets.sizes
    band_min = 2 ** (np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) - 1)
    for is_guest, is_eligible in (
        (False, sizes > 0),
        (True, (sizes > 1) & (num * sizes <= denom * (band_min - 1))),
    ):
        members = np.flatnonzero(is_eligible)
        member_sizes = sizes[members]
        band_max = (band_min[members] if is_guest else 2 * band_min[members]) - 1
        # Use 25% more segments than allowed differences, so most sets can skip their empty segments.
        counts = 5 * max_difference(band_max, band_max * denom // num) // 4 + 2
        offsets = lengths_to_offsets(counts)
        hashes = sets.hashes[concat_ranges(sets.offsets[members], member_sizes)]
        element_segments = scale_to_range(
            hashes, np.repeat(counts, member_sizes)
        ) + np.repeat(offsets[:-1], member_sizes)
        lengths = np.bincount(element_segments, minlength=offsets[-1])
        elements = mix(hashes)
        segment_keys = combine(
            mix(np.repeat(band_max, counts)),
            concat_ranges(np.zeros_like(counts), counts),
        )
        yield Segments(
            is_guest,
            members,
            offsets,
            segment_keys + segment_sums(elements, lengths_to_offsets(lengths)),
            lengths > 0,
            elements,
            element_segments,
            max_difference(
                member_sizes, band_max if is_guest else member_sizes * denom // num
            ),
            max_difference(member_sizes, np.minimum(member_sizes, band_max)),
        )
