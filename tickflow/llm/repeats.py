"""Find every window of bytes or words that also occurs earlier in the corpus.

Byte-level and word-level deduplication share this pipeline. A ``Matcher`` assigns each window an *anchor*
that depends only on its content, so identical windows have the same anchor. Consecutive windows with the
same anchor form a *phrase*, and a text has several times fewer phrases than windows.

1. Parse the texts and shuffle one small record per phrase by anchor, without shuffling any text. Each batch
   sends at most one record per anchor, so even a passage in a third of the documents is not a hot key.
2. Build a dictionary from each anchor's records, as in prefix-free parsing. A phrase with an unshared anchor
   is unique. A later phrase with the same hash is a likely *copy* of the first, and consecutive copies from
   the same source are merged into passages. Distinct phrases with the same anchor are *collisions*, flagged
   by the ``rival`` column.
3. Split skewed anchors, which have too many collisions for one task: re-anchor each of their windows by its
   full content and repeat step 2.
4. Fetch the text, group collisions by anchor and each passage with its source, and run the matcher to find
   shared windows. Hashes only generate candidates; nothing is removed unless the matcher confirms it.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    length,
    sort_array,
    struct,
)

from tickflow.llm.arrays import (
    SLICE_BYTES,
    Spans,
    Texts,
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    chunk_ranges,
    concat_ranges,
    run_offsets,
    slice_batches,
    segment_sums,
    find_true_runs,
)
from tickflow.llm.blocks import (
    BLOCKS_SCHEMA,
    bucket_count,
    coalesce_batches,
    per_bucket,
    make_records,
    reduce_and_scatter,
    scatter,
)
from tickflow.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    ScratchStore,
    key_columns,
    to_keyed_rows,
    named,
    passthrough_columns,
    scratch,
    shuffle_partitions,
    small_arrow_batches,
    store,
    text_bytes,
    with_computed_columns,
)
from tickflow.llm.hashing import (
    SECOND_MULTIPLIER,
    combine,
    mix,
    scale_to_range,
    span_hashes,
)
from tickflow.session import broadcast_if_small

_LOCATION_DTYPE = np.dtype(
    [*((name, "i8") for name in KEY_COLUMNS), ("start", "u4"), ("end", "u4")]
)
_RECORD_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("phrase", "u8"),
        *_LOCATION_DTYPE.descr,
        ("state", "u1"),
        ("source", _LOCATION_DTYPE),
    ]
)
# One record per anchor and batch stays OPEN, or DISPUTED if the batch had collisions. The rest are resolved.
_OPEN, _DISPUTED, _RIVAL, _COPY = range(4)
_SPAN_SCHEMA = f"{KEY_SCHEMA}, start long, end long"
_COMPARE_BATCH_BYTES = 2 * 1024 * 1024
_BYTES_PER_TASK = 32 * 1024 * 1024
# Sentinel anchor for a window that is known to occur only once.
NOVEL = 0

ParseFn = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


class Matcher(ABC):
    """Strategy for tokenizing texts into units, anchoring windows and comparing candidate phrases."""

    slice_bytes = SLICE_BYTES
    # Approximate size of the passages that copies are merged into for comparison.
    passage_bytes = 4096

    def __init__(self, window: int, max_rivals: int):
        if window < 2:
            raise ValueError("A window holds at least two units.")
        self.window = window
        self.max_rivals = max_rivals

    @property
    @abstractmethod
    def bytes_per_phrase(self) -> float:
        """Estimated bytes of text per phrase, used only to size the shuffle."""

    @abstractmethod
    def units(self, texts: Texts) -> tuple[np.ndarray, Spans]:
        """Return an integer code and a byte span for each unit. Identical units get the same code."""

    @abstractmethod
    def anchors(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor index of each window over these units, and the hash for each anchor index."""

    @abstractmethod
    def repeated(
        self, phrases: Texts, group_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte spans of windows that also occur earlier in the same group of phrases."""

    def prepare(
        self, texts: DataFrame, n_buckets: int, keep: ScratchStore
    ) -> tuple[DataFrame, ParseFn]:
        """Return the rows needed to compute anchors and a function that parses them into phrase records."""
        return texts, partial(phrases, self)


def find_repeated_spans(docs: DataFrame, matcher: Matcher) -> DataFrame:
    """Return the key and ``spans`` (byte ranges of repeated windows) of each document that has repeats."""
    spark = docs.sparkSession
    texts = docs.select(text_bytes().alias("text"), *key_columns())
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_buckets = bucket_count(spark, total_bytes / matcher.bytes_per_phrase)
    with scratch(spark) as materialize, small_arrow_batches(spark):
        with scratch(spark) as materialize_temp:
            candidates = materialize(
                _find_candidate_spans(
                    *matcher.prepare(texts, n_buckets, materialize_temp),
                    matcher.passage_bytes,
                    n_buckets,
                )
            )
        collision_counts = candidates.filter("rival").groupBy("anchor").count()
        skewed_anchors = broadcast_if_small(
            materialize(
                collision_counts.filter(col("count") > matcher.max_rivals).select(
                    "anchor"
                )
            )
        )
        if not skewed_anchors.isEmpty():
            collisions = materialize(
                _fetch_span_text(
                    candidates.join(skewed_anchors, "anchor", "left_semi"), texts
                )
            )
            reanchored = materialize(
                _find_candidate_spans(
                    collisions,
                    partial(_extract_windows, matcher),
                    matcher.passage_bytes,
                    n_buckets,
                )
            )
            candidates = candidates.join(
                skewed_anchors, "anchor", "left_anti"
            ).unionByName(reanchored)
        # Size partitions by the amount of text to compare, since compressed shuffle size is a poor proxy for it.
        candidate_bytes = (
            candidates.agg(F.sum(col("end") - col("start"))).first()[0] or 0
        )
        spans = (
            _fetch_span_text(candidates, texts)
            .repartition(
                max(shuffle_partitions(spark), candidate_bytes // _BYTES_PER_TASK),
                "anchor",
            )
            .sortWithinPartitions("rival", "anchor", *KEY_COLUMNS, "start")
            .mapInArrow(partial(_compare_candidates, matcher), _SPAN_SCHEMA)
        )
        return store(
            spans.groupBy(KEY_COLUMNS).agg(
                collect_list(struct("start", "end")).alias("spans")
            )
        )


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    remove_fn: Callable[[Texts, np.ndarray, np.ndarray], list],
    result_schema: str,
) -> DataFrame:
    """Apply ``remove_fn`` to each text and its ``spans``, replacing ``text`` with the ``result_schema`` columns."""

    def process_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        for batch, texts in slice_batches(batches):
            yield batch, remove_fn(texts, *_flatten_spans(texts, batch.column(1))[1:])

    excluded_columns = [
        "text",
        *(field.split()[0] for field in result_schema.split(",")),
    ]
    joined = to_keyed_rows(docs).join(spans, KEY_COLUMNS, "left")
    passthrough = [
        col("row").getField(name).alias(name)
        for name in passthrough_columns(docs, excluded_columns)
    ]
    return with_computed_columns(
        joined,
        [text_bytes("row.text"), named("spans")],
        process_batches,
        result_schema,
        passthrough,
    )


def _flatten_spans(
    texts: Texts, span_lists: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-row span lists into row indices and absolute start and end offsets in the text buffer."""
    rows = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0).to_numpy()
    )
    spans = span_lists.flatten()
    return rows, *(
        spans.field(bound).to_numpy() + texts.offsets[rows]
        for bound in ("start", "end")
    )


def iter_hashed_chunks(
    matcher: Matcher, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start offset and unit hashes of overlapping chunks, so that each window fits in exactly one."""
    for chunk_start in range(0, len(values) - matcher.window + 1, matcher.slice_bytes):
        yield chunk_start, mix(
            values[chunk_start : chunk_start + matcher.slice_bytes + matcher.window - 1]
        )


def phrases(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Parse batches of texts and their keys into phrase records."""
    return (
        records
        for sliced in slice_batches(batches, matcher.slice_bytes)
        for records in _extract_phrases(matcher, *sliced)
    )


def _extract_phrases(
    matcher: Matcher, batch: pa.RecordBatch, texts: Texts
) -> Iterator[np.ndarray]:
    values, units = matcher.units(texts)
    window = matcher.window
    for chunk_start, hashes in iter_hashed_chunks(matcher, values):
        anchor_indices, anchor_hashes = matcher.anchors(hashes)
        is_phrase_start = run_start_mask(anchor_indices)
        boundaries = (
            np.concatenate([units.offsets, units.offsets - window + 1]) - chunk_start
        )
        is_phrase_start[
            boundaries[(boundaries >= 0) & (boundaries < len(is_phrase_start))]
        ] = True
        offsets = run_offsets(is_phrase_start)
        starts = offsets[:-1]
        ends = offsets[1:] + window - 1
        rows = np.searchsorted(units.offsets, starts + chunk_start, "right") - 1
        is_candidate = (ends + chunk_start <= units.offsets[rows + 1]) & (
            anchor_hashes[anchor_indices[starts]] != NOVEL
        )
        starts, ends, rows = (
            starts[is_candidate],
            ends[is_candidate],
            rows[is_candidate],
        )
        yield make_records(
            _RECORD_DTYPE,
            anchor=anchor_hashes[anchor_indices[starts]],
            phrase=span_hashes(hashes, starts, ends),
            start=units.starts[starts + chunk_start] - texts.offsets[rows],
            end=units.ends[ends + chunk_start - 1] - texts.offsets[rows],
            **{name: batch[name].to_numpy()[rows] for name in KEY_COLUMNS},
        )


def _extract_windows(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield one record per window of the fetched phrases, anchored by a hash of the window's full content."""
    for batch, texts in slice_batches(batches, matcher.slice_bytes // 4):
        values, units = matcher.units(texts)
        window_counts = np.diff(units.offsets) - matcher.window + 1
        rows = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = concat_ranges(units.offsets[:-1], window_counts)
        hashes = mix(values)
        ends = starts + matcher.window
        shift = (batch["start"].to_numpy() - texts.offsets[:-1])[rows]
        yield make_records(
            _RECORD_DTYPE,
            anchor=span_hashes(hashes, starts, ends, SECOND_MULTIPLIER),
            phrase=span_hashes(hashes, starts, ends),
            start=units.starts[starts] + shift,
            end=units.ends[ends - 1] + shift,
            **{name: batch[name].to_numpy()[rows] for name in KEY_COLUMNS},
        )


def _find_candidate_spans(
    rows: DataFrame, parse_fn: ParseFn, passage_bytes: int, n_buckets: int
) -> DataFrame:
    """Return the spans to compare. Collisions keep their anchor; each passage shares a new one with its source."""

    def hash_location(records: np.ndarray) -> np.ndarray:
        return combine(
            mix(records["doc"] ^ records["seal"]), records["start"] // passage_bytes
        )

    def classify_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in coalesce_batches(parse_fn(batches)):
            records = _classify_records(records)
            is_resolved = records["state"] >= _RIVAL
            yield scatter(
                records,
                scale_to_range(
                    np.where(
                        is_resolved, hash_location(records), mix(records["anchor"])
                    ),
                    n_buckets,
                ),
            )

    def resolve_records(records: np.ndarray) -> np.ndarray:
        is_resolved = records["state"] >= _RIVAL
        records = np.concatenate(
            [records[is_resolved], _classify_records(records[~is_resolved])]
        )
        return records[records["state"] != _OPEN]

    def build_span_columns(records: np.ndarray) -> dict:
        collisions = records[records["state"] != _COPY]
        passages = _merge_adjacent_copies(
            records[records["state"] == _COPY], passage_bytes
        )
        span_groups = collisions, passages, passages["source"]
        columns = {
            name: np.concatenate([group[name] for group in span_groups], dtype=np.int64)
            for name in _LOCATION_DTYPE.names
        }
        anchors = np.concatenate(
            [collisions["anchor"], passages["anchor"], passages["anchor"]]
        ).view(np.int64)
        return {
            **columns,
            "anchor": anchors,
            "rival": np.arange(len(anchors)) < len(collisions),
        }

    resolved = reduce_and_scatter(
        rows.mapInArrow(classify_and_partition, BLOCKS_SCHEMA),
        _RECORD_DTYPE,
        resolve_records,
        lambda records: scale_to_range(hash_location(records), n_buckets),
    )
    return per_bucket(
        resolved,
        _RECORD_DTYPE,
        build_span_columns,
        f"{_SPAN_SCHEMA}, anchor long, rival boolean",
    )


def _merge_adjacent_copies(copies: np.ndarray, passage_bytes: int) -> np.ndarray:
    """Merge copies that are contiguous in both their text and their source into passages, each with a new anchor."""
    copies = copies.take(np.lexsort([copies[name] for name in ("start", *KEY_COLUMNS)]))
    start, source = copies["start"], copies["source"]
    is_passage_start = run_start_mask(
        *(side[name] for side in (copies, source) for name in KEY_COLUMNS),
        start // passage_bytes,
    )
    is_passage_start[1:] |= (start[1:] > copies["end"][:-1]) | (
        source["start"][1:] > source["end"][:-1]
    )
    is_passage_start[1:] |= source["start"][1:] < source["start"][:-1]
    start_indices = np.flatnonzero(is_passage_start)
    passages = copies[start_indices]
    passages["end"], passages["source"]["end"] = (
        np.maximum.reduceat(side["end"], start_indices) for side in (copies, source)
    )
    fields = (
        side[name]
        for side in (passages, passages["source"])
        for name in _LOCATION_DTYPE.names
    )
    passages["anchor"] = reduce(
        combine, fields, np.zeros(len(start_indices), np.uint64)
    )
    return passages


def _classify_records(records: np.ndarray) -> np.ndarray:
    """Mark copies and collisions, leaving one record per anchor as ``_OPEN`` or ``_DISPUTED``."""
    records = records.take(np.argsort(records["anchor"]))
    is_run_start = run_start_mask(records["anchor"])
    is_unique = is_run_start & np.append(is_run_start[1:], True)[: len(is_run_start)]
    shared = records[~is_unique]
    shared = shared.take(
        np.lexsort(
            [
                shared[name]
                for name in ("start", *reversed(KEY_COLUMNS), "phrase", "anchor")
            ]
        )
    )
    shared = shared[
        run_start_mask(
            *(
                shared[name]
                for name in ("anchor", "phrase", *KEY_COLUMNS, "start", "state")
            )
        )
    ]
    is_new_anchor = run_start_mask(shared["anchor"])
    is_new_phrase = run_start_mask(shared["anchor"], shared["phrase"])
    anchor_offsets = run_offsets(is_new_anchor)
    has_collision = (segment_sums(is_new_phrase, anchor_offsets) > 1) | (
        segment_sums(shared["state"] == _DISPUTED, anchor_offsets) > 0
    )
    shared["state"] = np.select(
        [~is_new_phrase, ~is_new_anchor, has_collision[segment_ids(anchor_offsets)]],
        [_COPY, _RIVAL, _DISPUTED],
        _OPEN,
    )
    source_indices = np.flatnonzero(is_new_phrase)[np.cumsum(is_new_phrase) - 1]
    for name in _LOCATION_DTYPE.names:
        shared["source"][name] = shared[name][source_indices]
    # Duplicate input rows emit the same location twice, which must not count as a copy.
    is_new_location = run_start_mask(
        *(shared[name] for name in ("anchor", "phrase", *KEY_COLUMNS, "start"))
    )
    return np.concatenate([records[is_unique], shared[is_new_location]])


def _fetch_span_text(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the spans to their documents and extract the text of each span."""

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, full_texts in slice_batches(batches):
            rows, starts, ends = _flatten_spans(full_texts, batch["wanted"])
            for start, stop in chunk_ranges(
                lengths_to_offsets(ends - starts), SLICE_BYTES
            ):
                chunk, chunk_spans = (
                    slice(start, stop),
                    batch["wanted"].flatten()[start:stop],
                )
                columns = {"text": full_texts.cut(starts[chunk], ends[chunk]).arrow()}
                columns |= {name: batch[name].take(rows[chunk]) for name in KEY_COLUMNS}
                yield pa.record_batch(
                    columns
                    | {
                        name: chunk_spans.field(name)
                        for name in ("start", "anchor", "rival")
                    }
                )

    spans_by_doc = spans.groupBy(KEY_COLUMNS).agg(
        collect_set(struct("start", "end", "anchor", "rival")).alias("wanted")
    )
    return (
        texts.join(spans_by_doc, KEY_COLUMNS)
        .dropDuplicates(KEY_COLUMNS)
        .select("text", *KEY_COLUMNS, sort_array("wanted").alias("wanted"))
        .mapInArrow(
            extract_spans,
            f"text binary, {KEY_SCHEMA}, start long, anchor long, rival boolean",
        )
    )


def _compare_candidates(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_anchor(batches):
        texts = Texts.of(batch["text"])
        starts, ends = matcher.repeated(
            texts, run_offsets(run_start_mask(batch["anchor"].to_numpy()))
        )
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        shift = batch["start"].to_numpy()[rows] - texts.offsets[rows]
        columns = {name: batch[name].take(rows) for name in KEY_COLUMNS}
        yield pa.record_batch(columns | {"start": starts + shift, "end": ends + shift})


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by anchor so that no anchor is split across batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _COMPARE_BATCH_BYTES:
            rows = pa.concat_batches(buffer)
            last_group_start = np.flatnonzero(
                run_start_mask(rows["anchor"].to_numpy())
            )[-1]
            if last_group_start:
                yield rows.slice(0, last_group_start)
            buffer = [rows.slice(last_group_start)]
    if buffer:
        yield pa.concat_batches(buffer)


def window_spans(start_mask: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the range of units covered by each run of consecutive windows flagged in ``start_mask``."""
    starts, ends = find_true_runs(start_mask)
    return starts, ends + window - 1
