"""Near-duplicate detection with SimHash (Charikar, 2002), using a range join on per-segment popcounts.

Each fingerprint is embedded as a point whose coordinates are the popcounts of its 32 segments. Flipping a bit
changes one coordinate by one, so the Manhattan distance between points is a lower bound on the Hamming distance
between fingerprints. Points within distance ``d`` thus differ in at most ``d`` groups of axes, and share a cell in
the unit grid over the remaining axes. The range join builds one grid for each such combination of groups.

Identical fingerprints are deduplicated to one point. Points in oversized cells move to finer grids with twice as
many groups, and cells still oversized in the finest grids are compared block by block. Each cell emits edges that
connect its matches, rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tickflow.llm.arrays import Texts, run_start_mask, lengths_to_offsets, slice_batches
from tickflow.llm.corpus import (
    ScratchStore,
    scratch,
    small_arrow_batches,
    salted_join,
    store,
    text_bytes,
    with_computed_columns,
)
from tickflow.llm.graphs import EDGES_SCHEMA, to_star_edges, with_component_roots

SEED = 42
MAX_DISTANCE = 3
_BITS, _AXES = 64, 32
# Mask for the low bit of each two-bit segment. Wider segments would concentrate all points near the centre.
_LOWER_BITS = 0x5555555555555555
_SHINGLES_PER_BATCH = 50_000
_CELL_KEY = ["grid", "cell"]


def simhash_groups(
    docs: DataFrame, max_distance: int = 2, width: int = 3, cell_size: int = 256
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints (see :func:`with_fingerprints`) are connected if they differ in at most ``max_distance`` bits, so
    null texts and texts without words share a component. Duplicate rows get the same result, a component with only
    null ids has a null ``component_id``, empty input yields no rows, and other columns are ignored.
    ``cell_size`` limits how many points are compared at once and doesn't affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {MAX_DISTANCE}.")
    spark = docs.sparkSession
    with scratch(spark) as keep, small_arrow_batches(spark):
        fingerprints = with_fingerprints(
            docs.select("doc_id", "text"), width
        ).withColumnRenamed("fingerprint", "id")
        members = keep(fingerprints.withColumn("row", monotonically_increasing_id()))
        points = keep(members.groupBy("id").agg(F.min("doc_id").alias("first")))
        with_roots = keep(
            with_component_roots(
                points, _range_join(points.select("id"), max_distance, cell_size, keep)
            )
        )
        component_ids = keep(
            with_roots.groupBy("root").agg(F.min("first").alias("component_id"))
        )
        labels = keep(
            salted_join(with_roots, component_ids, ["root"], by=["id"]).select(
                "id", "component_id"
            )
        )
        labelled = salted_join(members, labels, ["id"], by=["row"])
        return store(
            labelled.select("doc_id", col("id").alias("fingerprint"), "component_id")
        )


def with_fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """Replace ``text`` with ``fingerprint``, its 64-bit SimHash stored as a long.

    A bit is set if it is set in the XXH64 of more than half of the text's ``width``-word shingles, counting
    duplicates; a tie gives 0. Words are split on ASCII whitespace, A-Z is lowercased, and a shingle's words
    are joined by a space. A text with fewer words is one shingle, and a text with no words has fingerprint 0.
    """

    def compute(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        for batch_slice, texts in slice_batches(batches):
            yield batch_slice, [_compute_fingerprints(texts, width)]

    return with_computed_columns(docs, [text_bytes()], compute, "fingerprint long")


def _compute_fingerprints(texts: Texts, width: int) -> np.ndarray:
    word_array, word_offsets = texts.lower().word_array()
    words = Texts.of(word_array)
    n_words = np.diff(word_offsets)
    joined_words = np.insert(words.data, words.offsets[1:], ord(" ")).tobytes()
    starts = words.offsets + np.arange(len(words.offsets))
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    offsets = lengths_to_offsets(counts)
    votes = np.zeros((_BITS, len(counts)), np.int64)
    for batch_start in range(0, offsets[-1], _SHINGLES_PER_BATCH):
        shingle_indices = np.arange(
            batch_start, min(batch_start + _SHINGLES_PER_BATCH, offsets[-1])
        )
        rows = np.searchsorted(offsets, shingle_indices, "right") - 1
        first_word = shingle_indices - offsets[rows] + word_offsets[rows]
        ends = starts[first_word + np.minimum(n_words[rows], width)] - 1
        shingles = [
            joined_words[start:end]
            for start, end in zip(starts[first_word].tolist(), ends.tolist())
        ]
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(rows)
        ).view(np.int64)
        row_starts = np.flatnonzero(run_start_mask(rows))
        for bit in range(_BITS):
            votes[bit, rows[row_starts]] += np.add.reduceat(
                hashes >> bit & 1, row_starts
            )
    return np.bitwise_or.reduce((2 * votes > counts) << np.arange(_BITS)[:, None])


def embed_fingerprint(fingerprint: Column) -> Column:
    """Replace each two-bit segment with its popcount."""
    lower, upper = (
        bits.bitwiseAND(_LOWER_BITS)
        for bits in (fingerprint, shiftrightunsigned(fingerprint, 1))
    )
    return shiftleft(lower.bitwiseAND(upper), 1).bitwiseOR(lower.bitwiseXOR(upper))


def manhattan_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Manhattan distances between embedded points, as the Hamming distances of their unary codes."""
    left, right = (points.view(np.uint64) for points in (left, right))
    return np.bitwise_count(
        (left | left >> 1 & _LOWER_BITS) ^ (right | right >> 1 & _LOWER_BITS)
    )


def build_grid_masks(n_groups: int, distance: int) -> list[int]:
    """Return a bitmask of the remaining axes for each way to exclude ``distance`` of ``n_groups`` axis groups."""
    bits = _BITS // n_groups
    masks = [(2**bits - 1) << bits * group for group in range(n_groups)]
    return (
        np.array(
            [sum(subset) for subset in combinations(masks, n_groups - distance)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _range_join(
    points: DataFrame, distance: int, cell_size: int, keep: ScratchStore
) -> DataFrame:
    """Return edges that connect all fingerprints (``id``) within ``distance`` bits of each other."""
    edge_dfs = []
    n_groups = 2 ** distance.bit_length()
    while True:
        masks = lit(np.array(build_grid_masks(n_groups, distance), np.int64))
        entries = points.select(
            "id",
            embed_fingerprint(col("id")).alias("point"),
            explode(masks).alias("grid"),
        )
        entries = entries.withColumn("cell", col("point").bitwiseAND(col("grid")))
        block_counts = entries.groupBy(_CELL_KEY).agg(
            ceil(count("*") / cell_size).alias("n_blocks")
        )
        oversized_cells = keep(block_counts.filter("n_blocks > 1"))
        with_counts = salted_join(
            entries, oversized_cells, _CELL_KEY, by=["id"], how="left"
        ).fillna(1, ["n_blocks"])
        is_last = n_groups == _AXES or oversized_cells.isEmpty()
        edge_dfs.append(
            keep(
                _find_edges_in_cells(
                    with_counts if is_last else with_counts.filter("n_blocks = 1"),
                    distance,
                )
            )
        )
        if is_last:
            return reduce(DataFrame.union, edge_dfs)
        points = keep(with_counts.filter("n_blocks > 1").select("id").distinct())
        n_groups = 2 * n_groups


def _find_edges_in_cells(entries: DataFrame, distance: int) -> DataFrame:
    block = pmod(xxhash64("id"), col("n_blocks"))
    block_pairs = (
        entries.withColumn("met", explode(sequence(lit(0), col("n_blocks") - 1)))
        .groupBy(*_CELL_KEY, least(block, "met"), greatest(block, "met"))
        .agg(collect_list(struct("id", "point")).alias("members"))
    )
    return (
        block_pairs.filter(size("members") > 1)
        .select("members")
        .mapInArrow(partial(_verify_candidates, distance), EDGES_SCHEMA)
    )


def _verify_candidates(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter each cell's pairs by the Manhattan lower bound, then by exact Hamming distance, and yield edges."""
    for batch in batches:
        sizes, members = (
            batch["members"].value_lengths().to_numpy(),
            batch["members"].flatten(),
        )
        ids, points = (members.field(name).to_numpy() for name in ("id", "point"))
        stops = np.repeat(np.cumsum(sizes), sizes)
        active = np.arange(len(ids))
        edges = [np.zeros((2, 0), np.int64)]
        for step in range(1, sizes.max(initial=0)):
            active = active[active + step < stops[active]]
            matches = active[
                manhattan_distance(points[active], points[active + step]) <= distance
            ]
            matches = matches[
                np.bitwise_count((ids[matches] ^ ids[matches + step]).view(np.uint64))
                <= distance
            ]
            edges.append(np.stack([ids[matches], ids[matches + step]]))
        yield to_star_edges(*np.concatenate(edges, axis=1))
