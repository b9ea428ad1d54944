"""Top-k BM25 search in exact integer arithmetic, pruned by grouping documents on their matching terms.

The index is a table of *segments*, each an inverted index of a few thousand documents. Queries are broadcast
in size-limited blocks, so postings are never shuffled and very common terms do not become hot keys.

Within a segment, each term has a document bitmap and a maximum score contribution. Transposing a query's
bitmaps gives each document a mask of matching terms, and documents with the same mask share a score upper bound.
Masks are evaluated in descending order of upper bound until the bound falls below the k-th best score.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    floor,
    length,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tickflow.llm.arrays import (
    Texts,
    run_start_mask,
    dictionary_encode,
    lengths_to_offsets,
    to_single_list_array,
    segment_ids,
    concat_ranges,
    run_offsets,
    iter_single_rows,
    slice_batches,
    segment_sums,
)
from tickflow.llm.corpus import scratch, store, text_bytes
from tickflow.session import with_settings

# Byte lookup table: lowercase ASCII letters, keep digits and non-ASCII bytes, and map everything else to a space.
_TERM_BYTES = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() else 32
        for byte in bytes(range(256)).lower()
    ],
    "u1",
)
_SEGMENT_SCHEMA = "doc_ids array<long>, lengths binary, terms array<binary>, df binary, docs binary, tf binary"
_SEGMENT_BYTES = 8 * 1024 * 1024
_SINGLE_SEGMENT_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
}
# Sort key for hits: score descending ("loss" is the negated score), then doc_id ascending with nulls last.
_HIT_DTYPE = np.dtype([("loss", "i8"), ("no_id", "?"), ("doc_id", "i8")])
_HITS_SCHEMA = "item long, doc_id long, score long"
_TASKS_PER_MERGE_GROUP = 1024
_TERMS_PER_BATCH = 512


class Index(NamedTuple):
    """Materialized index segments, the number of documents with at least one term, and the total term count."""

    segments: DataFrame
    n_documents: int
    n_terms: int


class BM25Params(NamedTuple):
    """BM25 parameters as integers: ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 20
    b_percent: int = 50


class _QueryBlock(NamedTuple):
    """A block of queries, with each query's distinct terms stored as indices into ``vocabulary``."""

    items: list[int]
    terms: list[np.ndarray]
    vocabulary: pa.Array


def build_index(docs: DataFrame, max_segment_docs: int = 4096) -> Index:
    """Build a segmented inverted index over every row of ``docs``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Duplicate rows are
    indexed as separate documents, null texts have no terms, and extra columns are ignored. A segment contains
    at most ``max_segment_docs`` rows and about 8 MB of text, or a single oversized document.
    """

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_segment(batch) for batch in batches if batch.num_rows)

    batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(max_segment_docs),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(_SEGMENT_BYTES),
    }
    texts_df = docs.select(text_bytes(), col("doc_id").cast("long"))
    with with_settings(docs.sparkSession, batch_conf):
        segments_df = store(
            texts_df.mapInArrow(
                build_segments, f"{_SEGMENT_SCHEMA}, n_documents long, n_terms long"
            )
        )
    n_documents, n_terms = segments_df.agg(
        F.sum("n_documents"), F.sum("n_terms")
    ).first()
    return Index(segments_df.filter("n_terms > 0"), n_documents or 0, n_terms or 0)


def search(
    index: Index,
    queries: DataFrame,
    k: int = 50,
    scoring: BM25Params = BM25Params(),
    block_bytes: int = 1024 * 1024,
) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` positive-scoring documents.

    ``queries`` must have ``item_id`` and ``text`` columns. Given ``N`` documents with ``L`` terms in total, a term
    with document frequency ``df`` has IDF weight ``floor(1000 ln((2N + 2) / (2 df + 1)))``. Each distinct query term
    contributes its weight times ``10^9 tf div (1000 tf + k1 m)``, where ``m = 100 - b + b n N div L`` for a
    document of ``n`` terms.

    Ties are broken by ascending ``doc_id``, nulls last. Queries are deduplicated, and different texts that share
    an id (including null) are ranked separately. Queries without terms and empty tables produce no rows. The index
    is rescanned for every ``block_bytes`` of queries, or single oversized query; this does not affect the result.
    """
    if k < 1:
        raise ValueError("At least one document must be asked for.")
    spark = queries.sparkSession
    with scratch(spark) as materialize:
        distinct_df = queries.select("item_id", text_bytes().alias("text")).distinct()
        keyed_df = materialize(
            distinct_df.withColumn("item", monotonically_increasing_id())
        )
        result_dfs = [spark.createDataFrame([], _HITS_SCHEMA).limit(0)]
        for block in _iter_query_blocks(keyed_df, block_bytes):
            block_bc = spark.sparkContext.broadcast(block)
            with with_settings(spark, _SINGLE_SEGMENT_BATCH_CONF):
                search_fn = partial(
                    _search_segments,
                    block_bc,
                    _compute_idf_weights(index, block_bc),
                    index.n_documents,
                    index.n_terms,
                    scoring,
                    k,
                )
                hits_df = index.segments.mapInArrow(search_fn, _HITS_SCHEMA)
                # Each task emits a local top k. Merge these in bounded groups of tasks before the global merge.
                grouped_df = hits_df.withColumn(
                    "share", floor(spark_partition_id() / _TASKS_PER_MERGE_GROUP)
                )
                result_dfs.append(
                    materialize(
                        _top_k_hits(grouped_df, ["item", "share"], k).select(
                            hits_df.columns
                        )
                    )
                )
            block_bc.unpersist()
        ranked_df = _top_k_hits(reduce(DataFrame.union, result_dfs), ["item"], k).join(
            keyed_df.select("item", "item_id"), "item"
        )
        return store(ranked_df.select("item_id", "rank", "doc_id", "score"))


def _top_k_hits(hits: DataFrame, partition_cols: list[str], k: int) -> DataFrame:
    window = Window.partitionBy(partition_cols).orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def _tokenize(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    return Texts(_TERM_BYTES[texts.data], texts.offsets).word_array()


def _segment(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Build a single-row segment with the documents' distinct terms and their postings, ordered by term."""
    tokenized = [_tokenize(texts) for _, texts in slice_batches([documents])]
    terms, term_ids = dictionary_encode([tokens for tokens, _ in tokenized])
    lengths = np.concatenate([np.diff(offsets) for _, offsets in tokenized])
    occurrences = np.concatenate(term_ids, dtype=np.int64) << 32 | segment_ids(
        lengths_to_offsets(lengths)
    )
    occurrences.sort()
    runs = run_offsets(run_start_mask(occurrences))
    postings = occurrences[runs[:-1]]

    def pack_uint32(values: np.ndarray) -> list[bytes]:
        return [values.astype("<u4").tobytes()]

    return pa.record_batch(
        {
            "doc_ids": to_single_list_array(documents["doc_id"]),
            "lengths": pack_uint32(lengths),
            "terms": to_single_list_array(terms),
            "df": pack_uint32(np.bincount(postings >> 32)),
            "docs": pack_uint32(postings & 2**32 - 1),
            "tf": pack_uint32(np.diff(runs)),
            "n_documents": [np.count_nonzero(lengths)],
            "n_terms": [lengths.sum()],
        }
    )


def _unpack_uint32_column(segment: pa.RecordBatch, name: str) -> np.ndarray:
    return np.frombuffer(segment[name][0].as_buffer(), "<u4")


def _match_terms(
    segment: pa.RecordBatch, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment indices and vocabulary indices of the terms present in both."""
    vocab_indices = (
        pc.index_in(segment["terms"].flatten(), vocabulary).fill_null(-1).to_numpy()
    )
    return np.flatnonzero(vocab_indices >= 0), vocab_indices[vocab_indices >= 0]


def _iter_query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[_QueryBlock]:
    """Yield consecutive query blocks, fetching one small partition to the driver at a time."""

    def build_block(rows: list) -> _QueryBlock:
        terms, offsets = _tokenize(
            Texts.of(pa.array([bytes(row.text) for row in rows], pa.binary()))
        )
        vocabulary, (term_ids,) = dictionary_encode([terms])
        return _QueryBlock(
            [row.item for row in rows],
            list(map(np.unique, np.split(term_ids, offsets[1:-1]))),
            vocabulary,
        )

    non_empty_df = queries.filter(length("text") > 0).select("item", "text")
    n_bytes = non_empty_df.agg(F.sum(length("text"))).first()[0] or 0
    buffer, buffer_bytes = [], 0
    for row in non_empty_df.repartition(
        n_bytes // max(block_bytes, _SEGMENT_BYTES) + 1
    ).toLocalIterator():
        if buffer and buffer_bytes + len(row.text) > block_bytes:
            yield build_block(buffer)
            buffer, buffer_bytes = [], 0
        buffer.append(row)
        buffer_bytes += len(row.text)
    if buffer:
        yield build_block(buffer)


def _compute_idf_weights(index: Index, block: Broadcast) -> np.ndarray:
    """Compute the IDF weight of each term in the block from its document frequency across all segments."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(block.value.vocabulary), np.int64)
        for segment in iter_single_rows(batches):
            segment_indices, vocab_indices = _match_terms(
                segment, block.value.vocabulary
            )
            doc_freqs[vocab_indices] += _unpack_uint32_column(segment, "df")[
                segment_indices
            ]
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "df": doc_freqs[doc_freqs > 0]}
        )

    weights = np.zeros(len(block.value.vocabulary), np.int64)
    counts_df = index.segments.select("terms", "df").mapInArrow(
        count_doc_freqs, "term long, df long"
    )
    for term_id, doc_freq in counts_df.groupBy("term").sum("df").collect():
        weights[term_id] = math.floor(
            1000 * math.log((2 * index.n_documents + 2) / (2 * doc_freq + 1))
        )
    return weights


def _search_segments(
    block: Broadcast,
    weights: np.ndarray,
    n_documents: int,
    n_terms: int,
    scoring: BM25Params,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` hits in a partition, carrying the pruning threshold across its segments."""
    (query_ids, query_terms, vocabulary), (k1, b) = block.value, scoring
    top_hits = [np.zeros(0, _HIT_DTYPE)] * len(query_ids)
    for segment in iter_single_rows(batches):
        norms = [
            k1 * (100 - b + b * n * n_documents // n_terms)
            for n in _unpack_uint32_column(segment, "lengths").tolist()
        ]
        postings = Postings(segment, vocabulary, weights, np.array(norms))
        top_hits = [
            postings.improve(hits, term_ids, k)
            for hits, term_ids in zip(top_hits, query_terms)
        ]
    hits = np.concatenate(top_hits)
    doc_ids = pa.array(hits["doc_id"].copy(), mask=hits["no_id"].copy())
    yield pa.record_batch(
        {
            "item": np.repeat(query_ids, list(map(len, top_hits))),
            "doc_id": doc_ids,
            "score": -hits["loss"],
        }
    )


class Postings:
    """One segment's document bitmaps and score contributions for the terms in a query vocabulary."""

    def __init__(
        self,
        segment: pa.RecordBatch,
        vocabulary: pa.Array,
        weights: np.ndarray,
        norms: np.ndarray,
    ):
        segment_indices, vocab_indices = _match_terms(segment, vocabulary)
        starts = lengths_to_offsets(_unpack_uint32_column(segment, "df"))
        offsets = lengths_to_offsets(np.diff(starts)[segment_indices])
        posting_indices = concat_ranges(starts[segment_indices], np.diff(offsets))
        rows = segment_ids(offsets)
        docs, tf = (
            _unpack_uint32_column(segment, name)[posting_indices].astype(np.int64)
            for name in ("docs", "tf")
        )
        self._keys = rows << 32 | docs
        self._contributions = weights[vocab_indices][rows] * (
            10**9 * tf // (1000 * tf + norms[docs])
        )
        self._greatest = np.maximum.reduceat(self._contributions, offsets[:-1])
        self._bitmaps = np.zeros(
            (len(segment_indices), (len(norms) + 7) // 8), np.uint8
        )
        np.add.at(
            self._bitmaps.ravel(),
            rows * self._bitmaps.shape[1] + (docs >> 3),
            (128 >> (docs & 7)).astype("u1"),
        )
        self._rows = np.full(len(vocabulary), -1)
        self._rows[vocab_indices] = np.where(
            self._greatest > 0, np.arange(len(segment_indices)), -1
        )

        ids = segment["doc_ids"].flatten()
        self._documents = np.zeros(len(norms), _HIT_DTYPE)
        self._documents["no_id"], self._documents["doc_id"] = ids.is_null().to_numpy(
            False
        ), ids.fill_null(0)

    def improve(self, top_hits: np.ndarray, term_ids: np.ndarray, k: int) -> np.ndarray:
        """Merge this segment's matches for a query's ``term_ids`` with ``top_hits`` and return the top ``k``."""
        rows = self._rows[term_ids]
        rows = rows[rows >= 0]
        docs, masks, group_offsets, upper_bounds = self._group_by_mask(
            rows, _top_k_threshold(top_hits, k)
        )
        pending, batch_size = np.argsort(-upper_bounds), k
        # A document that only equals the threshold can still win the doc_id tie-break.
        while len(
            pending := pending[upper_bounds[pending] >= _top_k_threshold(top_hits, k)]
        ):
            candidates = concat_ranges(
                group_offsets[pending[:batch_size]],
                np.diff(group_offsets)[pending[:batch_size]],
            )
            hits = self._documents[docs[candidates]]
            hits["loss"] = -self.scores(rows, docs[candidates], masks[candidates])
            top_hits = np.concatenate(
                [top_hits, hits[-hits["loss"] >= _top_k_threshold(top_hits, k)]]
            )
            top_hits = top_hits[
                np.lexsort([top_hits[name] for name in reversed(_HIT_DTYPE.names)])[:k]
            ]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
        return top_hits

    def scores(
        self, rows: np.ndarray, docs: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        """Compute exact scores for ``docs``; ``masks`` marks which terms in ``rows`` each document contains."""
        totals = np.zeros(len(docs), np.int64)
        for batch_rows, membership in _iter_term_membership(rows, masks):
            doc_idx, term_idx = np.nonzero(membership)
            contributions = self._contributions[
                np.searchsorted(self._keys, batch_rows[term_idx] << 32 | docs[doc_idx])
            ]
            totals += segment_sums(
                contributions,
                lengths_to_offsets(membership.sum(axis=1, dtype=np.int64)),
            )
        return totals

    def _group_by_mask(
        self, rows: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Group candidates by term mask and return the documents, masks, group offsets and score upper bounds.

        As in MaxScore pruning, the lowest-scoring terms that cannot reach ``threshold`` even when combined are
        non-essential, so a candidate must match at least one of the remaining, essential terms.
        """
        sorted_rows = rows[np.argsort(self._greatest[rows])]
        essential_rows = sorted_rows[
            np.cumsum(self._greatest[sorted_rows]) >= threshold
        ]
        docs = np.flatnonzero(
            np.unpackbits(np.bitwise_or.reduce(self._bitmaps[essential_rows], axis=0))
        )
        masks = np.zeros((len(docs), 8 * (len(rows) // 64 + 1)), np.uint8)
        for start in range(0, len(rows), _TERMS_PER_BATCH):
            presence = np.unpackbits(
                self._bitmaps[rows[start : start + _TERMS_PER_BATCH]], axis=1
            ).T[docs]
            packed = np.packbits(presence, axis=1)
            masks[:, start // 8 : start // 8 + packed.shape[1]] = packed
        order = np.lexsort(masks.view(np.uint64).T)
        docs, masks = docs[order], masks[order]
        group_offsets = run_offsets(run_start_mask(*masks.view(np.uint64).T))
        upper_bounds = np.zeros(len(group_offsets) - 1, np.int64)
        for batch_rows, membership in _iter_term_membership(
            rows, masks[group_offsets[:-1]]
        ):
            upper_bounds += membership @ self._greatest[batch_rows]
        return docs, masks, group_offsets, upper_bounds


def _iter_term_membership(
    rows: np.ndarray, masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of term rows, each with a mask-by-term membership matrix."""
    for start in range(0, len(rows), _TERMS_PER_BATCH):
        batch_rows = rows[start : start + _TERMS_PER_BATCH]
        yield batch_rows, np.unpackbits(
            masks[:, start // 8 : (start + _TERMS_PER_BATCH) // 8],
            axis=1,
            count=len(batch_rows),
        )


def _top_k_threshold(top_hits: np.ndarray, k: int) -> int:
    """Return the minimum score a document needs to be a candidate for the top ``k``."""
    return -top_hits["loss"][-1] if len(top_hits) == k else 1
