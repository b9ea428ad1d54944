"""Deduplicate word sequences using recompression (Jeż, 2015).

Each round replaces runs of one symbol, then pairs of a "left" and a "right" symbol, with new symbols. A round is
one Spark job: document batches emit their distinct runs and pairs, a corpus-wide dictionary assigns ids to those
that occur at least twice, and the ids are joined back. The rest get no id and are marked ``NOVEL``.

Two equal windows then have the same *interior* symbols (those that depend on no word outside the window), so a
window with a ``NOVEL`` interior symbol is unique. Every other window is anchored at one of its highest-level
interior symbols. Spark groups the phrases by anchor (see ``repeats``), and they are compared word by word.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)

from tickflow.llm.arrays import (
    Spans,
    Texts,
    run_start_mask,
    span_mask,
    lengths_to_offsets,
    to_single_list_array,
    segment_ids,
    concat_ranges,
    run_offsets,
    iter_single_rows,
    slice_batches,
    segment_sums,
)
from tickflow.llm.blocks import BLOCKS_SCHEMA, per_bucket, make_records, scatter
from tickflow.llm.corpus import ScratchStore, named
from tickflow.llm.hashing import combine, mix, scale_to_range, span_hashes, word_hashes
from tickflow.llm.repeats import (
    NOVEL,
    Matcher,
    ParseFn,
    phrases,
    iter_hashed_chunks,
    find_repeated_spans,
    window_spans,
    remove_spans,
)

_POSITION_BITS = 22
# ``parts`` is the dictionary key of a run or pair: a hash of its components.
_CANDIDATE_SYMBOL_DTYPE = np.dtype(
    [("parts", "u8"), ("batch", "i8"), ("repeated", "?")]
)
_SYMBOL_ID_DTYPE = np.dtype([("parts", "u8"), ("name", "u8")])

# One level of symbols: their ids, and the start and exclusive stop of the word range that each depends on.
Level = tuple[np.ndarray, np.ndarray, np.ndarray]
# One round's dictionary, mapping component hashes to symbol ids.
SymbolIdLookup = Callable[[np.ndarray], np.ndarray]


def remove_repeated_words(
    docs: DataFrame, window: int = 20, max_rivals: int = 512
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts at an earlier position.

    Words are split on ASCII whitespace and compared without normalization. Windows never cross documents
    and are evaluated on the original input. ``text`` is replaced by ``n_words``, ``n_removed`` and ``kept``,
    the text without the removed words and their trailing whitespace. Nothing is removed from null, empty
    or short texts (``kept`` is never null), and rows repeated under the same id don't match each other.
    ``max_rivals`` limits the phrases that a task compares per symbol and doesn't affect the result.
    """
    spans = find_repeated_spans(docs, RecompressionMatcher(window, max_rivals))
    return remove_spans(
        docs, spans, _remove_word_spans, "n_words long, n_removed long, kept string"
    )


def cut_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Deduplicate ``text`` with :func:`remove_repeated_words`, preserving all columns of ``docs``.

    Documents with every word removed are dropped. Those with none removed are unchanged, including null
    texts. If present, ``n_chars`` is updated to match the new text.
    """
    other_columns = [named(name) for name in docs.columns if name != "text"]
    nested = docs.select(
        "doc_id",
        "text",
        isnull("text").alias("no_text"),
        struct(*other_columns).alias("others"),
    )
    deduplicated = remove_repeated_words(nested, window).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = {name: col("others").getField(name) for name in docs.columns}
    columns["text"] = when(~col("no_text"), col("kept"))
    if "n_chars" in columns:
        length = F.length("kept").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            columns["n_chars"]
        )
    return deduplicated.select([column.alias(name) for name, column in columns.items()])


def _remove_word_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> list:
    words = texts.words()
    is_removed = span_mask(
        len(words.starts),
        np.searchsorted(words.starts, starts),
        np.searchsorted(words.starts, ends),
    )
    removed_indices = np.flatnonzero(is_removed)
    text_ends = texts.offsets[segment_ids(words.offsets)[removed_indices] + 1]
    stops = np.minimum(
        np.append(words.starts, len(texts.data))[removed_indices + 1], text_ends
    )
    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[
        concat_ranges(
            words.starts[removed_indices], stops - words.starts[removed_indices]
        )
    ] = False
    n_bytes_removed = segment_sums(
        stops - words.starts[removed_indices],
        np.searchsorted(removed_indices, words.offsets),
    )
    deduplicated = Texts(
        texts.data[keep_mask],
        lengths_to_offsets(np.diff(texts.offsets) - n_bytes_removed),
    )
    return [
        np.diff(words.offsets),
        segment_sums(is_removed, words.offsets),
        deduplicated.arrow().view(pa.string()),
    ]


def recompress(hashes: np.ndarray, id_lookups: Sequence[SymbolIdLookup]) -> list[Level]:
    """Return the word level followed by the symbol level of each round.

    The first and last symbols of a round depend on a word position outside the input.
    """
    n_words = len(hashes)
    levels = [(hashes, np.arange(n_words), np.arange(1, n_words + 1))]
    for round_index, id_lookup in enumerate(id_lookups):
        (symbol_ids, starts, stops), is_new = _merge_pairs(
            *_merge_runs(levels[-1], n_words), round_index, n_words
        )
        symbol_ids[is_new] = id_lookup(symbol_ids[is_new])
        levels.append((symbol_ids, starts, stops))
    return levels


def _merge_runs(level: Level, n_words: int) -> tuple[Level, np.ndarray]:
    """Merge runs of equal symbols, returning the resulting level and a mask of the new symbols.

    A run also depends on the two adjacent symbols that delimit it.
    """
    symbol_ids, starts, stops = level
    run_bounds = run_offsets(run_start_mask(symbol_ids) | (symbol_ids == NOVEL))
    heads = run_bounds[:-1]
    lengths = np.diff(run_bounds)
    keys, is_new = symbol_ids[heads], lengths > 1
    keys[is_new] = combine(keys[is_new], lengths[is_new])
    return (
        keys,
        np.append(-1, starts)[heads],
        np.append(stops, n_words + 1)[run_bounds[1:]],
    ), is_new


def _merge_pairs(
    level: Level, is_new: np.ndarray, side_bit: int, n_words: int
) -> tuple[Level, np.ndarray]:
    """Merge adjacent left-right pairs, returning the resulting level and a mask of the new symbols.

    A left symbol depends on its successor and a right symbol on its predecessor, even when unpaired.
    """
    symbol_ids, starts, stops = level
    is_right = (symbol_ids >> side_bit & 1).astype(bool)
    is_pair_start = np.append(~is_right[:-1] & is_right[1:], False)
    heads = np.flatnonzero(~np.append(False, is_pair_start[:-1]))
    keys = symbol_ids[heads]
    context_indices = heads + ~is_right[heads]
    is_paired = is_pair_start[heads] & (keys != NOVEL)
    keys[is_paired] = combine(keys[is_paired], symbol_ids[heads[is_paired] + 1])
    return (
        keys,
        np.append(-1, starts)[context_indices],
        np.append(stops, n_words + 1)[context_indices],
    ), is_paired | is_new[heads]


def _assign_shared_symbol_ids(formed: np.ndarray) -> pa.RecordBatch:
    """Assign ids to a bucket's repeated runs and pairs, and route the ids back to their source batches.

    Each bucket covers a range of hashes, so numbering from its minimum hash keeps ids unique across buckets.
    """
    formed = formed.take(np.argsort(formed["parts"]))
    bounds = run_offsets(run_start_mask(formed["parts"]))
    group_ids = segment_ids(bounds)
    is_shared = formed["repeated"] | (np.diff(bounds) > 1)[group_ids]
    id_records = make_records(
        _SYMBOL_ID_DTYPE,
        parts=formed["parts"][is_shared],
        name=formed["parts"][0] + group_ids[is_shared].astype("u8"),
    )
    return scatter(id_records, formed["batch"][is_shared])


def _build_symbol_id_lookup(blocks: pa.Array) -> SymbolIdLookup:
    entries = np.append(
        Texts.of(blocks).data.view(_SYMBOL_ID_DTYPE), np.zeros(1, _SYMBOL_ID_DTYPE)
    )
    order = np.argsort(entries["parts"])
    sorted_keys = entries["parts"][order]
    symbol_ids = mix(entries["name"][order])

    def look_up_ids(keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(sorted_keys, keys, "right") - 1
        return np.where(sorted_keys[indices] == keys, symbol_ids[indices], NOVEL)

    return look_up_ids


class RecompressionMatcher(Matcher):
    """Match word windows by anchoring them at interior symbols and comparing them word by word.

    ``namings`` holds one symbol id lookup per completed round.
    """

    def __init__(
        self, window: int, max_rivals: int, id_lookups: Sequence[SymbolIdLookup] = ()
    ):
        super().__init__(window, max_rivals)
        self.namings = id_lookups

    @property
    def rounds(self) -> int:
        """Number of rounds until a symbol depends on about half a window. Higher levels would rarely be interior."""
        return max(self.window.bit_length() - 3, 0)

    def prepare(
        self, texts: DataFrame, n_buckets: int, materialize: ScratchStore
    ) -> tuple[DataFrame, ParseFn]:
        """Run the recompression rounds. Batches are stored bucketed, so only hashes and symbol ids are shuffled."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(
                    {"texts": to_single_list_array(batch.to_struct_array())}
                )
                for batch in batches
            )

        packed = texts.mapInArrow(
            pack_batches, f"texts array<struct<{texts.schema.toDDL()}>>"
        )
        rows = materialize(
            packed.select(monotonically_increasing_id().alias("batch"), "texts"),
            bucket_by="batch",
        )
        for round_index in range(self.rounds):
            symbol_ids = per_bucket(
                rows.mapInArrow(partial(self._formed, n_buckets), BLOCKS_SCHEMA),
                _CANDIDATE_SYMBOL_DTYPE,
                _assign_shared_symbol_ids,
                BLOCKS_SCHEMA,
            )
            ids_by_batch = (
                materialize(symbol_ids)
                .groupBy("bucket")
                .agg(collect_list("block"))
                .toDF("batch", f"round_{round_index}")
            )
            rows = rows.join(ids_by_batch, "batch", "left")
        return rows, self._phrases

    def _phrases(self, rows: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for _, matcher, docs in self._batches(rows):
            yield from phrases(matcher, [docs])

    def _batches(
        self, rows: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, "RecompressionMatcher", pa.RecordBatch]]:
        """Yield each stored batch's id, a matcher with its symbol ids from completed rounds, and its documents."""
        for row in iter_single_rows(rows):
            batch_id, texts, *blocks_by_round = row.columns
            matcher = RecompressionMatcher(
                self.window,
                self.max_rivals,
                [
                    _build_symbol_id_lookup(blocks.flatten())
                    for blocks in blocks_by_round
                ],
            )
            yield batch_id[0].as_py(), matcher, pa.RecordBatch.from_struct_array(
                texts.flatten()
            )

    def _formed(
        self, n_buckets: int, rows: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each batch's distinct candidate symbols (runs and pairs) for the next round."""
        for batch_id, matcher, docs in self._batches(rows):
            candidates = [np.zeros(0, np.uint64)]
            for _, texts in slice_batches([docs], self.slice_bytes):
                for _, hashes in iter_hashed_chunks(self, self.units(texts)[0]):
                    level = recompress(hashes, matcher.namings)[-1]
                    n_words = len(hashes)
                    (keys, _, _), is_new = _merge_pairs(
                        *_merge_runs(level, n_words), len(matcher.namings), n_words
                    )
                    candidates.append(keys[is_new])
            keys, counts = np.unique(np.concatenate(candidates), return_counts=True)
            yield scatter(
                make_records(
                    _CANDIDATE_SYMBOL_DTYPE,
                    parts=keys,
                    batch=batch_id,
                    repeated=counts > 1,
                ),
                scale_to_range(keys, n_buckets),
            )

    @property
    def bytes_per_phrase(self) -> float:
        return 2 * self.window

    def units(self, texts: Texts) -> tuple[np.ndarray, Spans]:
        words = texts.words()
        return word_hashes(texts, words), words

    def anchors(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchor each window at the leftmost minimum-hash interior symbol on the highest level that has one.

        The hash covers both the symbol id and the words it depends on, so accidental matches are rare.
        """
        n_words, window = len(hashes), self.window
        anchor_indices = np.zeros(n_words - window + 1, np.int64)
        pending = np.arange(len(anchor_indices))
        anchors = []
        for symbol_ids, starts, stops in reversed(recompress(hashes, self.namings)):
            anchor_hashes = combine(
                symbol_ids,
                span_hashes(hashes, np.maximum(starts, 0), np.minimum(stops, n_words)),
            )
            anchor_hashes[symbol_ids == NOVEL] = NOVEL
            ranks = anchor_hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
                len(symbol_ids), dtype=np.uint64
            )
            lower_bounds = np.cumsum(np.bincount(starts + 1, minlength=n_words + 1))[
                pending
            ]
            upper_bounds = np.cumsum(np.bincount(stops, minlength=n_words + 1))[
                pending + window
            ]
            has_interior = lower_bounds < upper_bounds
            bounds = np.column_stack(
                [lower_bounds[has_interior], upper_bounds[has_interior]]
            ).ravel()
            min_ranks = np.minimum.reduceat(np.append(ranks, np.uint64(0)), bounds)[::2]
            anchor_indices[pending[has_interior]] = (
                min_ranks.view(np.int64) & 2**_POSITION_BITS - 1
            ) + sum(map(len, anchors))
            anchors.append(anchor_hashes)
            pending = pending[~has_interior]
            if not len(pending):
                break
        return anchor_indices, np.concatenate(anchors)

    def repeated(
        self, phrases: Texts, group_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find repeated spans by dictionary-encoding the words, then each group's windows in first-seen order."""
        words = phrases.words()
        word_ids = phrases.word_array()[0].dictionary_encode().indices.to_numpy()
        window_counts = np.diff(words.offsets) - self.window + 1
        window_starts = concat_ranges(words.offsets[:-1], window_counts)
        rows = sliding_window_view(np.pad(word_ids, (0, 1)), self.window + 1)[
            window_starts
        ]
        rows[:, -1] = np.repeat(segment_ids(group_offsets), window_counts)
        windows = pa.Array.from_buffers(
            pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows)]
        )
        running_max_id = np.maximum.accumulate(
            windows.dictionary_encode().indices.to_numpy()
        )
        is_repeat_start = np.zeros(len(word_ids), bool)
        is_repeat_start[window_starts[~run_start_mask(running_max_id)]] = True
        span_starts, span_stops = window_spans(is_repeat_start, self.window)
        return words.starts[span_starts], words.ends[span_stops - 1]
