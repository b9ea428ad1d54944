"""Exact Jaccard self-join on word shingles, using the partition scheme of Deng, Li, Wen and Feng (2015).

Sets are split into segments (see ``shingle_sets``). If two sets differ in at most ``H`` shingles and
``H + 1`` units are allocated across one set's segments, then either a segment with one unit is identical in
both, or a segment with two units differs by at most one shingle. The join applies this in four steps:

1. Build an inverted index of the segments' subsets. A set with more than ``H`` unique segments has no match,
   which prunes most of a corpus. Identical sets are deduplicated into a single *node* up front.
2. Verify the remaining nodes against the first node (the *leader*) of their posting lists. This connects a large
   group of near-duplicates with a few comparisons per member instead of a quadratic all-pairs comparison.
3. For nodes that could still match another group, count the shingles that also occur in other groups. This
   bounds their overlap, and hence the size of any match, which prunes documents that only share boilerplate.
4. Also index the one-deletion neighbourhoods of the remaining nodes. Each node allocates its units to the shortest
   posting lists and is verified against the nodes of other groups on them. Only ids and signatures are shuffled
   until the lists are probed, which happens in tiles of bounded size, so candidate pairs are never materialized.

Verification intersects the full sets. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    ifnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    struct,
    substring,
    when,
)

from tickflow.llm.arrays import (
    Texts,
    run_start_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    slice_batches,
    segment_sums,
)
from tickflow.llm.blocks import (
    BLOCKS_SCHEMA,
    bucket_count,
    coalesce_batches,
    per_bucket,
    make_records,
    scatter,
)
from tickflow.llm.corpus import (
    KEY_COLUMNS,
    ScratchStore,
    key_columns,
    to_keyed_rows,
    scratch,
    small_arrow_batches,
    salted_join,
    store,
    text_bytes,
    with_computed_columns,
)
from tickflow.llm.graphs import EDGES_SCHEMA, with_component_roots
from tickflow.llm.hashing import mix, scale_to_range
from tickflow.llm.shingle_sets import Segments, Sets, segment_sets
from tickflow.operators.ranking import in_stretches
from tickflow.session import broadcast_if_small

_NODE_KEY = ["size", "node"]
_LEADERS = 3
_LONG_POSTING_LIST_SIZE = 32
_BLOCK_SHINGLES = 200_000
_ENTRY_DTYPE = np.dtype(
    [
        ("signature", "u8"),
        ("node", "i8"),
        ("owner", "i8"),
        ("size", "u4"),
        ("guest", "?"),
        ("state", "u1"),
    ]
)
# If a batch marks a posting list as shared, only its leader is shuffled by signature; the rest are resolved map-side.
_OPEN, _LEADS_SHARED, _SHARED = range(3)


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Two documents are connected if their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``, which must exceed 0.5. Words are split on ASCII whitespace and A-Z is lowercased. A text
    with fewer than ``width`` words is a single shingle; a null or blank text has no shingles and never matches.
    ``component_id`` is null if every id in the group is null.
    """
    return _build_groups(docs, threshold, width).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep one copy of the first document in each ``near_duplicate_groups`` group, with all its columns."""
    first_keys = (
        _build_groups(docs, threshold, width)
        .filter("is_first")
        .select(KEY_COLUMNS)
        .distinct()
    )
    key_window = Window.partitionBy(KEY_COLUMNS).orderBy("doc")
    ranked = (
        to_keyed_rows(docs)
        .join(first_keys, KEY_COLUMNS)
        .withColumn("copy", row_number().over(key_window))
    )
    return ranked.filter(col("copy") == 1).select("row.*")


def _build_groups(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    similarity = Fraction(str(threshold))
    if not Fraction(1, 2) < similarity <= 1:
        raise ValueError("The threshold must lie above 0.5 and at most at 1.")
    texts = docs.select(text_bytes().alias("text"), *key_columns(), "doc_id")
    with scratch(docs.sparkSession) as scratch_store, small_arrow_batches(
        docs.sparkSession
    ):
        members = scratch_store(_members(texts, width, similarity))
        nodes = scratch_store(
            members.filter("size > 0")
            .groupBy(_NODE_KEY)
            .agg(
                F.min(struct(*KEY_COLUMNS)).alias("first"),
                F.min("home_slack").alias("home"),
                F.min("guest_slack").alias("guest"),
            )
            .select(*_NODE_KEY, "first.*", struct("home", "guest").alias("slack"))
        )
        shared_counts = scratch_store(
            _count_shared_entries(
                texts.select("text"), nodes, partial(_text_segments, width, similarity)
            )
        )
        sets = scratch_store(
            _with_shingle_sets(
                texts,
                scratch_store(_filter_candidate_nodes(nodes, shared_counts, _NODE_KEY)),
                width,
            )
        )
        leader_edges = scratch_store(
            _verify_pairs(
                _leader_pairs(shared_counts, sets, similarity), sets, similarity
            )
        )
        scratch_store.release(nodes, shared_counts)
        groups = scratch_store(with_component_roots(sets.select("id"), leader_edges))
        viable_nodes = _filter_viable_nodes(
            sets.join(broadcast_if_small(groups.toDF("id", "owner")), "id"),
            similarity,
            scratch_store,
        )
        group_edges = scratch_store(
            _find_cross_group_edges(viable_nodes, similarity, scratch_store)
        )
        roots = with_component_roots(
            groups.select(col("root").alias("id")).distinct(), group_edges
        ).toDF("root", "group")
        labels = (
            sets.select(*_NODE_KEY, "id")
            .join(groups, "id")
            .join(roots, "root")
            .select(*_NODE_KEY, "group")
        )
        return store(
            _with_component_id(
                scratch_store(members.join(scratch_store(labels), _NODE_KEY, "left")),
                scratch_store,
            )
        )


def _members(texts: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """Compute each row's node and slack, the number of segments it can share with others and still be pruned."""

    def compute_node_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        for batch, content in slice_batches(batches):
            sets = Sets.of_texts(content, width)
            slack = np.full((2, batch.num_rows), np.iinfo(np.int32).max)
            for band in segment_sets(sets, similarity):
                slack[int(band.guest), band.members] = (
                    segment_sums(band.filled, band.offsets) - band.tolerance - 1
                )
            yield batch, [sets.sizes, sets.fingerprints(), *slack]

    result_ddl = "size long, node long, home_slack long, guest_slack long"
    return with_computed_columns(
        texts,
        [col("text")],
        compute_node_stats,
        result_ddl,
        [col(name) for name in (*KEY_COLUMNS, "doc_id")],
    )


def _segment_entries(
    sets: Sets, node: np.ndarray, owner: np.ndarray, similarity: Fraction
) -> Iterator[np.ndarray]:
    for band in segment_sets(sets, similarity):
        set_idx = band.members[segment_ids(band.offsets)[band.filled]]
        fields = {
            "node": node[set_idx],
            "owner": owner[set_idx],
            "size": sets.sizes[set_idx],
            "guest": band.guest,
        }
        yield make_records(
            _ENTRY_DTYPE, signature=band.signatures[band.filled], **fields
        )


def _text_segments(
    width: int, similarity: Fraction, part: pa.RecordBatch, content: Texts
) -> Iterator[np.ndarray]:
    sets = Sets.of_texts(content, width)
    nodes = sets.fingerprints()
    return _segment_entries(sets, nodes, nodes, similarity)


def _node_segments(
    similarity: Fraction, part: pa.RecordBatch, content: Texts
) -> Iterator[np.ndarray]:
    return _segment_entries(*_unpack_grouped_nodes(part, content), similarity)


def _node_shingles(part: pa.RecordBatch, content: Texts) -> Iterator[np.ndarray]:
    sets, ids, group_ids = _unpack_grouped_nodes(part, content)
    set_idx = segment_ids(sets.offsets)
    yield make_records(
        _ENTRY_DTYPE,
        signature=sets.hashes,
        node=ids[set_idx],
        owner=group_ids[set_idx],
        size=sets.sizes[set_idx],
    )


def _unpack_grouped_nodes(
    part: pa.RecordBatch, content: Texts
) -> tuple[Sets, np.ndarray, np.ndarray]:
    return Sets.unpack(content), part["id"].to_numpy(), part["owner"].to_numpy()


def _count_shared_entries(
    rows: DataFrame, nodes: DataFrame, make_entries: Callable
) -> DataFrame:
    """Count the index entries each node shares with other groups (``owner``), per band and posting list ``leader``.

    Counts are upper bounds: a posting list that is long within a single batch is assumed to be shared.
    """
    n_buckets = bucket_count(
        rows.sparkSession, (nodes.agg(F.sum("size")).first()[0] or 0) / 2
    )

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in coalesce_batches(
            entries
            for sliced in slice_batches(batches)
            for entries in make_entries(*sliced)
        ):
            records = _assign_list_leaders(records, _LONG_POSTING_LIST_SIZE)
            shuffle_keys = np.where(
                records["state"] == _SHARED, mix(records["node"]), records["signature"]
            )
            yield scatter(records, scale_to_range(shuffle_keys, n_buckets))

    def find_shared_entries(records: np.ndarray) -> dict:
        is_resolved = records["state"] == _SHARED
        records = np.concatenate(
            [
                records[is_resolved],
                _assign_list_leaders(records[~is_resolved], len(records)),
            ]
        )
        records = records[records["state"] != _OPEN]
        leaders = np.where(
            records["state"] == _SHARED,
            records["signature"].view(np.int64),
            records["node"],
        )
        columns = {
            "size": records["size"].astype(np.int64),
            "node": records["node"],
            "guest": records["guest"],
        }
        return {
            name: np.ascontiguousarray(values) for name, values in columns.items()
        } | {"leader": leaders}

    shared_entries = per_bucket(
        rows.mapInArrow(partition_entries, BLOCKS_SCHEMA),
        _ENTRY_DTYPE,
        find_shared_entries,
        "size long, node long, guest boolean, leader long",
    )
    return shared_entries.groupBy(shared_entries.columns).agg(
        count("*").alias("n_shared")
    )


def _assign_list_leaders(records: np.ndarray, long_list_size: int) -> np.ndarray:
    """Mark shared posting lists and replace the signature of their non-leader entries with the leader's node id."""
    records = records.take(np.argsort(records["signature"]))
    is_first = run_start_mask(records["signature"])
    is_singleton = is_first & np.append(is_first[1:], True)[: len(is_first)]
    postings = records[~is_singleton]
    postings = postings.take(
        np.lexsort(
            [_LEADS_SHARED - postings["state"], postings["node"], postings["signature"]]
        )
    )
    postings = postings[
        run_start_mask(postings["signature"], postings["node"], postings["size"])
    ]
    is_leader = run_start_mask(postings["signature"])
    list_offsets = run_offsets(is_leader)
    list_idx = segment_ids(list_offsets)
    implies_shared = (postings["owner"] != postings["owner"][is_leader][list_idx]) | (
        postings["state"] == _LEADS_SHARED
    )
    is_shared = (
        (segment_sums(implies_shared, list_offsets) > 0)
        | (np.diff(list_offsets) > long_list_size)
    )[list_idx]
    postings["state"] = np.select(
        [~is_shared, is_leader], [_OPEN, _LEADS_SHARED], _SHARED
    )
    postings["signature"] = np.where(
        is_shared & ~is_leader,
        postings["node"][is_leader][list_idx].view(np.uint64),
        postings["signature"],
    )
    return np.concatenate([records[is_singleton], postings])


def _filter_candidate_nodes(
    nodes: DataFrame, shared_counts: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Keep the nodes whose shared segment count exceeds their slack in either band."""
    totals = shared_counts.groupBy(join_keys).agg(
        F.sum(when(~col("guest"), col("n_shared"))).alias("at_home"),
        F.sum(when(col("guest"), col("n_shared"))).alias("as_guest"),
    )
    nodes_with_totals = nodes.join(totals, join_keys, "left").fillna(
        0, ["at_home", "as_guest"]
    )
    return nodes_with_totals.filter(
        "at_home > slack.home OR as_guest > slack.guest"
    ).drop("at_home", "as_guest")


def _with_shingle_sets(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Return the nodes with their packed ``shingles`` and a compact surrogate ``id``."""

    def compute_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        for batch, content in slice_batches(batches):
            yield batch, [Sets.of_texts(content, width).pack()]

    node_texts = (
        texts.drop("doc_id")
        .join(broadcast_if_small(nodes), KEY_COLUMNS)
        .dropDuplicates(KEY_COLUMNS)
    )
    sets = with_computed_columns(
        node_texts,
        [col("text")],
        compute_shingles,
        "shingles binary",
        [col(name) for name in (*_NODE_KEY, "slack")],
    )
    return sets.withColumn("id", monotonically_increasing_id())


def _leader_pairs(
    shared_counts: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Pair each node with the ``_LEADERS`` most frequent leaders of its posting lists."""
    ids = sets.select(*_NODE_KEY, "id")
    leaders = ids.toDF("other_size", "leader", "other")
    pairs = (
        shared_counts.filter("leader != node")
        .join(ids, _NODE_KEY)
        .join(leaders, "leader")
        .filter(_passes_size_filter(similarity))
    )
    pair_counts = pairs.groupBy("id", "other").agg(F.sum("n_shared").alias("votes"))
    rank = row_number().over(Window.partitionBy("id").orderBy(desc("votes"), "other"))
    return (
        pair_counts.withColumn("rank", rank)
        .filter(col("rank") <= _LEADERS)
        .select("id", "other")
    )


def _passes_size_filter(similarity: Fraction) -> Column:
    smaller = least("size", "other_size")
    larger = greatest("size", "other_size")
    return smaller * similarity.denominator >= larger * similarity.numerator


def _verify_pairs(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Keep the (``id``, ``other``) pairs whose Jaccard similarity meets the threshold."""

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, content in slice_batches(batches, 8 * 1024 * 1024):
            left_sets = Sets.unpack(content)
            right_sets = Sets.unpack(Texts.of(batch["other_shingles"]))
            yield batch.select(["id", "other"]).filter(
                _is_similar(
                    left_sets.overlaps(right_sets),
                    left_sets.sizes,
                    right_sets.sizes,
                    similarity,
                )
            )

    node_shingles = sets.select("id", "shingles")
    pair_shingles = pairs.join(node_shingles, "id").join(
        node_shingles.toDF("other", "other_shingles"), "other"
    )
    return pair_shingles.select("shingles", "other_shingles", "id", "other").mapInArrow(
        filter_similar, EDGES_SCHEMA
    )


def _filter_viable_nodes(
    grouped_nodes: DataFrame, similarity: Fraction, keep: ScratchStore
) -> DataFrame:
    """Keep the nodes that may match another group (``owner``) and add ``reach``, the maximum size of such a match."""

    def count_shared(nodes: DataFrame, make_entries: Callable) -> DataFrame:
        return _count_shared_entries(
            nodes.select("shingles", "id", "owner"), nodes, make_entries
        ).withColumnRenamed("node", "id")

    segment_counts = count_shared(grouped_nodes, partial(_node_segments, similarity))
    candidate_ids = keep(
        _filter_candidate_nodes(
            grouped_nodes.select("id", "slack"), segment_counts, ["id"]
        ).select("id")
    )
    shingle_counts = count_shared(
        grouped_nodes.join(broadcast_if_small(candidate_ids), "id"), _node_shingles
    )
    numerator = similarity.numerator
    denominator = similarity.denominator
    bounds = (
        shingle_counts.groupBy("id", "size")
        .agg(F.sum("n_shared").alias("overlap"))
        .filter(f"overlap * {denominator} >= size * {numerator}")
        .selectExpr(
            "id",
            f"(overlap * {numerator + denominator}) div {numerator} - size AS reach",
        )
    )
    return grouped_nodes.join(broadcast_if_small(keep(bounds)), "id").select(
        "shingles", "id", "owner", "size", "reach"
    )


def _find_cross_group_edges(
    nodes: DataFrame, similarity: Fraction, keep: ScratchStore
) -> DataFrame:
    """Find edges that connect all groups (``owner``) containing similar nodes.

    The larger node of a pair probes for the smaller one, so only nodes with ``reach >= size`` are indexed.
    """
    entries = keep(
        nodes.mapInArrow(
            partial(_neighbourhood_entries, similarity), _NEIGHBOURHOODS_SCHEMA
        )
    )
    postings = entries.filter("NOT guest AND reach >= size")
    is_whole = col("whole")
    list_stats = postings.groupBy("signature").agg(
        count_if(is_whole).alias("n_whole"),
        count_if(~is_whole).alias("n_reduced"),
        when(F.min("owner") == F.max("owner"), F.min("owner")).alias("only_owner"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("greatest_reach"),
    )
    candidate_entries = salted_join(
        entries, list_stats, ["signature"], by=["id"]
    ).filter(
        "owner IS DISTINCT FROM only_owner AND (whole OR n_whole > 0) "
        "AND least_size <= least(size, reach) AND size <= greatest_reach"
    )
    probes = keep(_allocate_probes(candidate_entries))
    # Whole subsets are keyed by their signature, and one-deletion variants by its bitwise complement.
    index = postings.select(
        "id",
        when(is_whole, col("signature"))
        .otherwise(_signature_complement())
        .alias("key"),
    )
    index = keep(
        salted_join(index, probes.select("key").distinct(), ["key"], by=["id"])
    )
    keep.release(entries)
    sides = probes.withColumn("probes", lit(True)).unionByName(
        index.withColumn("probes", lit(False))
    )
    tiles = _tiles(keep(sides.join(keep(_assign_blocks(sides, nodes, keep)), "id")))

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, similarity)

    return (
        tiles.join(nodes, "id")
        .groupBy("probe_block", "index_block")
        .applyInArrow(search, EDGES_SCHEMA)
    )


def _signature_complement() -> Column:
    return bitwise_not("signature")


_NEIGHBOURHOODS_SCHEMA = "signature long, whole boolean, segment long, guest boolean, spare long, id long, owner long, size long, reach long"


def _deletion_neighbourhood(
    band: Segments,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the signature, ``whole`` flag and segment index of each segment's subset and its one-deletion variants."""
    n_segments = len(band.signatures)
    segment_idx = np.concatenate([np.arange(n_segments), band.element_segments])
    signatures = band.signatures[segment_idx] - np.concatenate(
        [np.zeros(n_segments, np.uint64), band.elements]
    )
    return (
        signatures.view(np.int64),
        np.arange(len(segment_idx)) < n_segments,
        segment_idx,
    )


def _neighbourhood_entries(
    similarity: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node's deletion neighbourhood entries. ``spare`` is how many units (two per segment) it may skip."""
    for batch, content in slice_batches(batches):
        for band in segment_sets(Sets.unpack(content), similarity):
            signatures, is_whole, segment_idx = _deletion_neighbourhood(band)
            member_idx = segment_ids(band.offsets)[segment_idx]
            yield pa.record_batch(
                {
                    "signature": signatures,
                    "whole": is_whole,
                    "segment": segment_idx - band.offsets[member_idx],
                    "guest": np.full(len(segment_idx), band.guest),
                    "spare": (2 * np.diff(band.offsets) - band.downward_tolerance - 1)[
                        member_idx
                    ],
                    **{
                        name: batch[name].take(band.members[member_idx])
                        for name in ("id", "owner", "size", "reach")
                    },
                }
            )


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """Return each node's probe keys (``key``) after dropping its ``spare`` most expensive units.

    A segment's first unit probes for identical subsets and its second for subsets that differ by one shingle. A unit's
    cost is the total length of its posting lists; lists that contain no other group are free and need no probe.
    """
    is_whole = col("whole")
    signature = col("signature")
    first_keys = when(is_whole, signature)
    second_keys = when(is_whole, _signature_complement()).otherwise(signature)
    first_cost = when(is_whole, col("n_whole"))
    second_cost = when(is_whole, col("n_reduced")).otherwise(col("n_whole"))
    segments = (
        entries.repartition("id")
        .groupBy("id", "guest", "spare", "segment")
        .agg(
            struct(
                ifnull(F.sum(first_cost), lit(0)).alias("cost"),
                collect_list(first_keys).alias("keys"),
            ).alias("first"),
            struct(
                F.sum(second_cost).alias("cost"),
                collect_list(second_keys).alias("keys"),
            ).alias("second"),
        )
    )
    # Make the second unit cost at least as much as the first, so it is never selected without it.
    second_unit = col("second").withField("cost", greatest("first.cost", "second.cost"))
    units = segments.select(
        "id", "guest", "spare", "segment", posexplode(array("first", second_unit))
    )
    cost_window = Window.partitionBy("id", "guest").orderBy(
        desc("col.cost"), desc("pos"), "segment"
    )
    selected_units = units.withColumn("rank", row_number().over(cost_window)).filter(
        "rank > spare"
    )
    return selected_units.select("id", explode("col.keys").alias("key"))


def _assign_blocks(sides: DataFrame, nodes: DataFrame, keep: ScratchStore) -> DataFrame:
    """Assign each node in ``sides`` to a block, returning ``id`` and ``block``.

    Similar sets usually have the same minimum shingle, so sorting by it packs each cluster into a few blocks
    regardless of how many other clusters there are. A node is replicated for every block it is compared with,
    so blocks are filled across range partition (``stretch``) boundaries.
    """
    min_shingle = substring("shingles", 1, 8).alias("least")
    partitioned = in_stretches(
        nodes.select("id", "size", min_shingle).join(sides, "id", "left_semi"),
        ["least", "id"],
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("stretch").orderBy("least", "id")
    )
    running_totals = keep(
        partitioned.select("id", "stretch", cumulative_size.alias("filled"))
    )
    range_sizes = dict(running_totals.groupBy("stretch").max("filled").collect())
    range_offsets = lengths_to_offsets(
        np.array(
            [range_sizes.get(i, 0) for i in range(max(range_sizes, default=0))],
            np.int64,
        )
    )
    global_offset = get(lit(range_offsets), col("stretch")) + col("filled")
    return running_totals.select(
        "id", floor(global_offset / _BLOCK_SHINGLES).alias("block")
    )


def _tiles(sides: DataFrame) -> DataFrame:
    """Route each node to the tiles that pair its block with an opposite-side block it shares a key with.

    Probe-side rows carry their ``keys``; index-side rows have null ``keys``.
    """
    block = col("block")
    opposite_blocks = (
        sides.groupBy("key", ~col("probes"))
        .agg(collect_set(block))
        .toDF("key", "probes", "blocks")
    )
    routes = (
        salted_join(sides, opposite_blocks, ["key", "probes"], by=["id"])
        .groupBy("id", "block", "probes")
        .agg(
            array_distinct(flatten(collect_set("blocks"))).alias("blocks"),
            collect_list(when(col("probes"), col("key"))).alias("keys"),
        )
        .withColumn("met", explode("blocks"))
    )
    return routes.select(
        "id",
        when(col("probes"), block).otherwise(col("met")).alias("probe_block"),
        when(col("probes"), col("met")).otherwise(block).alias("index_block"),
        when(col("probes"), col("keys")).alias("keys"),
    )


def _search_tile(tile: pa.Table, similarity: Fraction) -> pa.Table:
    """Verify each probe node against the smaller nodes on its posting lists, skipping those already connected to it."""
    sets = Sets.unpack(Texts.of(tile["shingles"].combine_chunks()))
    probe_keys = tile["keys"].combine_chunks()
    ids = tile["id"].to_numpy()
    group_ids = tile["owner"].to_numpy()
    sizes = sets.sizes
    home_band = next(segment_sets(sets, similarity))
    is_probe = probe_keys.is_valid().to_numpy(False)
    signatures, is_whole, segment_idx = _deletion_neighbourhood(home_band)
    rows = home_band.members[segment_ids(home_band.offsets)[segment_idx]]
    keys = np.where(is_whole, signatures, ~signatures)[~is_probe[rows]]
    rows = rows[~is_probe[rows]]
    order = np.argsort(keys)
    keys, rows = keys[order], rows[order]

    shingle_ids = np.unique(sets.hashes, return_inverse=True)[1]
    in_probe_set = np.zeros(len(shingle_ids), bool)
    labels = group_ids.copy()
    for row in np.flatnonzero(is_probe):
        row_keys = probe_keys[row].values.to_numpy()
        row_shingles = shingle_ids[sets.offsets[row] : sets.offsets[row + 1]]
        starts = np.searchsorted(keys, row_keys)
        candidates = np.flatnonzero(
            np.bincount(
                rows[
                    concat_ranges(
                        starts, np.searchsorted(keys, row_keys, "right") - starts
                    )
                ]
            )
        )
        is_smaller = (sizes[candidates] < sizes[row]) | (
            (sizes[candidates] == sizes[row]) & (ids[candidates] < ids[row])
        )
        candidates = candidates[is_smaller & (labels[candidates] != labels[row])]
        in_probe_set[row_shingles] = True
        overlaps = segment_sums(
            in_probe_set[
                shingle_ids[concat_ranges(sets.offsets[candidates], sizes[candidates])]
            ],
            lengths_to_offsets(sizes[candidates]),
        )
        in_probe_set[row_shingles] = False
        matches = candidates[
            _is_similar(overlaps, sizes[row], sizes[candidates], similarity)
        ]
        if len(matches):
            labels[np.isin(labels, labels[matches])] = labels[row]
    edges = np.unique(np.stack([group_ids, labels])[:, group_ids != labels], axis=1)
    return pa.table({"id": edges[0].copy(), "other": edges[1].copy()})


def _is_similar(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, similarity: Fraction
) -> np.ndarray:
    return (
        overlap * similarity.denominator
        >= (size + other_size - overlap) * similarity.numerator
    )


def _with_component_id(members: DataFrame, keep: ScratchStore) -> DataFrame:
    """Add ``component_id`` and ``is_first``. Each ungrouped node and each empty document forms its own component."""
    labelled = members.filter("size > 0").withColumns(
        {
            "kind": when(isnull("group"), col("size")).otherwise(-1),
            "label": coalesce("group", "node"),
        }
    )
    representatives = labelled.groupBy("kind", "label").agg(
        F.min("doc_id").alias("component_id"),
        F.min(struct(*KEY_COLUMNS)).alias("first"),
    )
    grouped = salted_join(labelled, representatives, ["kind", "label"], by=KEY_COLUMNS)
    columns = *KEY_COLUMNS, "doc_id", col("size").alias("n_shingles")
    return grouped.select(
        *columns,
        "component_id",
        (col("first") == struct(*KEY_COLUMNS)).alias("is_first"),
    ).union(members.filter("size = 0").select(*columns, "doc_id", lit(True)))
