"""Build a trie of shared conversation prefixes to measure the savings from prefix caching or tree packing.

1. Dictionary-encode each distinct turn as an integer, so each conversation becomes a path of turn ids.
   Turns are identified by their SHA-256 digest, so no text is shuffled.
2. Range-partition and sort the paths into shards of bounded size. The sort key includes the conversation id,
   so a skewed prefix or duplicated conversation (even a third of the table) is spread across many shards.
3. Build a ternary search tree per shard, inserting medians first, and aggregate its subtrees in one traversal.
4. Merge the boundary nodes in Spark. Only nodes on a shard's first and last paths can occur in other shards.

Paths longer than a shard are split into *segments* at fixed depths. Segments that start at the same node form
a subtrie rooted at that node. Subtries are aggregated first, and their totals roll up into the parent segment.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    format_string,
    get,
    ifnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickflow.llm.corpus import (
    ScratchStore,
    scratch,
    salt_column,
    small_arrow_batches,
    store,
    text_bytes,
)
from tickflow.llm.ternary_tree import ROOT, TernaryTree, median_first_order
from tickflow.operators.ranking import with_row_numbers

NODE_KEY = ["conv_id", "depth"]
_SUM_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_SUBTREE_SUM_COLUMNS = ["n_leaves", "saved_tokens"]
_DIGESTS_PER_BATCH = 10_000
# Per-shard partial result for a node. ``prefix`` identifies a boundary node consistently across shards.
_SHARD_NODE_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("shard", *NODE_KEY, "parent_conv_id", *_SUM_COLUMNS, "n_words")
        ),
        ("members", pa.list_(pa.int64())),
        ("prefix", pa.binary()),
        ("parent_prefix", pa.binary()),
        ("on_first", pa.bool_()),
        ("on_last", pa.bool_()),
    ]
)


class PrefixTrie(NamedTuple):
    """A conversation trie. ``nodes`` has one row per distinct turn prefix, keyed by ``conv_id`` and ``depth``.

    ``conv_id`` is the smallest id among the conversations sharing the prefix, ``depth`` is the number of the
    prefix's last turn, and ``n_words`` is that turn's word count. ``parent_conv_id`` is null for the root.
    ``n_convs`` counts the conversations and ``n_children`` the child nodes. ``n_leaves`` and ``saved_tokens``
    are subtree totals: the number of leaves, and the words saved by storing each shared turn only once.

    ``ends`` lists the conversations that end at each node in ``members``, as sorted chunks of bounded size.
    """

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 100_000
) -> PrefixTrie:
    """Build the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), ignoring other columns.

    ``conversations`` may supply additional ids; those without turns end at the root. Turns are ordered by
    ``turn``, nulls first, with ties broken by digest. Duplicate rows count as separate turns. A null role or
    text is treated as empty, rows with a null id are ignored, and the trie is empty if there are no
    conversations. Texts and conversations may be any length: a task holds fewer than ``2 * shard_turns`` turn ids.
    """
    with scratch(turns.sparkSession) as materialize, small_arrow_batches(
        turns.sparkSession
    ):
        segments = materialize(
            _split_into_segments(
                _encode_turns(turns, materialize), conversations, shard_turns
            )
        )
        long_path_segments = segments.where(
            (col("depth") > 0) | (F.size("path") == shard_turns)
        )
        prefix_hashes = materialize(_compute_prefix_hashes(long_path_segments))
        if not prefix_hashes.isEmpty():
            subtries = _build_trie_from_segments(
                segments.where("depth > 0").join(prefix_hashes, NODE_KEY),
                shard_turns,
                materialize,
            )
            prefix_hashes = materialize(
                _with_subtree_totals(prefix_hashes, subtries.nodes)
            )
        return _build_trie_from_segments(
            segments.join(prefix_hashes, NODE_KEY, "left"), shard_turns, store
        )


def _build_trie_from_segments(
    segments: DataFrame, shard_turns: int, materialize: Callable[[DataFrame], DataFrame]
) -> PrefixTrie:
    sort_keys = ["depth", "stem", "path", "conv_id"]
    sorted_segments = segments.repartitionByRange(*sort_keys).sortWithinPartitions(
        sort_keys
    )
    sorted_segments = sorted_segments.withColumn("place", monotonically_increasing_id())
    shard_nodes = materialize(
        sorted_segments.mapInArrow(
            partial(_build_shards, shard_turns), from_arrow_schema(_SHARD_NODE_SCHEMA)
        )
    )
    boundary_nodes = materialize(
        _merge_boundary_nodes(shard_nodes.where("prefix IS NOT NULL").drop("members"))
    )

    merged_nodes = shard_nodes.where("prefix IS NULL").unionByName(
        boundary_nodes.where("NOT began_earlier"), allowMissingColumns=True
    )
    parents = boundary_nodes.select(
        "shard",
        col("prefix").alias("parent_prefix"),
        col("conv_id").alias("parent_conv_id"),
    )
    reparented_nodes = merged_nodes.drop("parent_conv_id").join(
        parents, ["shard", "parent_prefix"]
    )
    # A node between two segments appears twice: once with its parent, and once with its children and word count.
    agg_exprs = [
        F.max(name).alias(name) for name in ("parent_conv_id", *_SUM_COLUMNS, "n_words")
    ]
    nodes = (
        merged_nodes.where("parent_prefix IS NULL")
        .unionByName(reparented_nodes)
        .groupBy(NODE_KEY)
        .agg(*agg_exprs)
    )

    end_nodes = shard_nodes.where("members IS NOT NULL")
    rekeyed_ends = end_nodes.drop("conv_id").join(
        boundary_nodes.select("shard", "prefix", "conv_id"), ["shard", "prefix"]
    )
    return PrefixTrie(
        nodes,
        end_nodes.where("prefix IS NULL")
        .unionByName(rekeyed_ends)
        .select(*NODE_KEY, "members"),
    )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the conversation ids that end at each node.

    The ids are hashed as comma-separated decimals in ascending order. SHA-256 can't be computed from partial
    results, so each node's chunks are streamed through a single hash, with one chunk in memory at a time.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for node_key, node_chunks in groupby(chunks, itemgetter(*NODE_KEY)):
            digest = hashlib.sha256()
            for index, chunk in enumerate(node_chunks):
                digest.update(b"," + chunk["ids"] if index else chunk["ids"])
            yield dict(zip(NODE_KEY, node_key), ends_sha256=digest.hexdigest())

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = compute_digests(batches)
        while batch_rows := list(islice(rows, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows)

    ids = (
        array_join(col("members").cast("array<string>"), ",")
        .cast("binary")
        .alias("ids")
    )
    sorted_chunks = (
        trie.ends.repartition(*NODE_KEY)
        .sortWithinPartitions(*NODE_KEY, get("members", 0))
        .select(*NODE_KEY, ids)
    )
    with small_arrow_batches(sorted_chunks.sparkSession):
        digests = store(
            sorted_chunks.mapInArrow(
                iter_digest_batches, "conv_id long, depth long, ends_sha256 string"
            )
        )
    return trie.nodes.join(digests, NODE_KEY, "left").fillna(
        hashlib.sha256().hexdigest(), ["ends_sha256"]
    )


def _encode_turns(turns: DataFrame, materialize: ScratchStore) -> DataFrame:
    """Dictionary-encode the turns, returning ``conv_id``, ``depth``, ``turn_id`` and ``n_words`` for each."""
    role, text = text_bytes("role"), text_bytes()
    digest = unhex(
        sha2(concat(format_string("%d:", length(role)).cast("binary"), role, text), 256)
    )
    n_words = regexp_count(text.cast("string"), lit(r"[^\x20\x09-\x0D]+"))
    hashed = materialize(
        turns.select(
            col("conv_id").cast("long"),
            "turn",
            digest.alias("digest"),
            n_words.alias("n_words"),
        )
    )
    numbered = with_row_numbers(
        hashed, "conv_id", ["turn", "digest"], "depth", materialize
    )

    # Salt the join key so that turns shared by many conversations don't skew the dictionary lookup.
    salted = materialize(
        numbered.withColumn("share", salt_column(turns.sparkSession, *NODE_KEY))
    )
    entries = salted.groupBy("digest").agg(collect_set("share").alias("share"))
    dictionary = materialize(
        entries.withColumn("turn_id", monotonically_increasing_id())
    )
    return salted.join(
        dictionary.withColumn("share", explode("share")), ["digest", "share"]
    )


def _split_into_segments(
    encoded_turns: DataFrame, conversations: DataFrame | None, segment_length: int
) -> DataFrame:
    """Return a ``path`` of turn ids, their ``words`` and ``root_words`` per conversation and starting ``depth``.

    The last turn of a full segment is also the root of the next segment, where its words are counted.
    """
    depth, n_words = col("depth"), col("n_words")
    is_segment_end = depth % segment_length == 0
    step = struct(
        depth, "turn_id", when(is_segment_end, 0).otherwise(n_words).alias("n_words")
    ).alias("step")
    steps = encoded_turns.select(
        "conv_id", (depth - 1 - (depth - 1) % segment_length).alias("depth"), step
    )
    roots = encoded_turns.where(is_segment_end).select(*NODE_KEY, n_words)
    if conversations is not None:
        roots = roots.union(
            conversations.dropna(subset="conv_id").selectExpr(
                "bigint(conv_id)", "0", "0"
            )
        )
    grouped = steps.unionByName(roots, allowMissingColumns=True).groupBy(NODE_KEY)
    return grouped.agg(
        sort_array(collect_list("step")).alias("steps"), F.max(n_words).alias("n_words")
    ).selectExpr(
        *NODE_KEY,
        "steps.turn_id AS path",
        "steps.n_words AS words",
        "ifnull(n_words, 0) AS root_words",
    )


def _compute_prefix_hashes(segments: DataFrame) -> DataFrame:
    """Compute each segment's ``stem``, a 128-bit hash of the preceding segments (null for the first segment)."""
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hashed = segments.select(
        *NODE_KEY,
        *[xxhash64(lit(half), "depth", "path").alias(half) for half in ("high", "low")],
    )
    prefix_hash = array(
        *[bit_xor(half).over(preceding_window) for half in ("high", "low")]
    )
    return hashed.select(*NODE_KEY, when(col("depth") > 0, prefix_hash).alias("stem"))


def _with_subtree_totals(
    prefix_hashes: DataFrame, subtrie_nodes: DataFrame
) -> DataFrame:
    """Add the subtrie totals below each segment's last node, counting each subtrie only under its smallest id."""
    roots = prefix_hashes.join(subtrie_nodes, NODE_KEY, "left").withColumn(
        "n_leaves", col("n_leaves") - 1
    )
    descendant_window = (
        Window.partitionBy("conv_id")
        .orderBy(desc("depth"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return roots.select(
        *prefix_hashes.columns,
        *[
            F.sum(name).over(descendant_window).alias(name)
            for name in _SUBTREE_SUM_COLUMNS
        ],
    )


def _build_shards(
    shard_turns: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split the sorted segments for each prefix hash into shards and yield each shard's nodes."""
    for _, segments in groupby(
        (segment for batch in batches for segment in batch.to_pylist()),
        itemgetter("depth", "stem"),
    ):
        shard, size = [], 0
        for segment in segments:
            shard.append(segment)
            size += len(segment["path"]) + 1
            if size >= shard_turns:
                yield _build_shard_nodes(shard, shard_turns)
                shard, size = [], 0
        if shard:
            yield _build_shard_nodes(shard, shard_turns)


def _build_shard_nodes(segments: list[dict], segment_length: int) -> pa.RecordBatch:
    path_groups = [list(group) for _, group in groupby(segments, itemgetter("path"))]
    tree = TernaryTree(segments[0]["root_words"])
    segments_by_end_node = {}
    boundary_paths = {}
    for rank in median_first_order(len(path_groups)):
        path_nodes = tree.insert(
            path_groups[rank][0]["path"], path_groups[rank][0]["words"]
        )
        segments_by_end_node[path_nodes[-1]] = path_groups[rank]
        if rank in (0, len(path_groups) - 1):
            boundary_paths[rank] = _compute_prefix_ids(
                tree, segments[0]["stem"], path_nodes
            )
    first_path = boundary_paths[0]
    last_path = boundary_paths[len(path_groups) - 1]
    nodes = range(len(tree))
    prefix_ids = first_path | last_path
    final_segments = {
        node: group
        for node, group in segments_by_end_node.items()
        if len(group[0]["path"]) < segment_length
    }
    parents, columns = _accumulate_node_stats(
        tree, segments[0]["depth"], segments_by_end_node
    )
    columns |= {
        "shard": [segments[0]["place"]] * len(tree),
        "parent_conv_id": [
            None if parent is None else columns["conv_id"][parent] for parent in parents
        ],
        "n_words": tree.weights,
        "members": [
            (
                [segment["conv_id"] for segment in final_segments[node]]
                if node in final_segments
                else None
            )
            for node in nodes
        ],
        "prefix": list(map(prefix_ids.get, nodes)),
        "parent_prefix": list(map(prefix_ids.get, parents)),
        "on_first": [node in first_path for node in nodes],
        "on_last": [node in last_path for node in nodes],
    }
    return pa.RecordBatch.from_pydict(columns, _SHARD_NODE_SCHEMA)


def _compute_prefix_ids(
    tree: TernaryTree, prefix_hash: list[int] | None, path_nodes: list[int]
) -> dict[int, bytes]:
    prefix_ids = {}
    digest = hashlib.sha256(repr(prefix_hash).encode())
    for node in path_nodes:
        digest.update(tree.symbols[node].to_bytes(8))
        prefix_ids[node] = digest.digest()
    return prefix_ids


def _accumulate_node_stats(
    tree: TernaryTree, root_depth: int, segments_by_end_node: dict[int, list[dict]]
) -> tuple[list, dict[str, list]]:
    """Return each node's parent and statistics, computing depths top-down and totals bottom-up."""
    traversal = list(tree.descend())
    parents = [None] * len(tree)
    min_conv_id = [2**63] * len(tree)
    depth, n_convs, n_children, saved_tokens = (
        [initial] * len(tree) for initial in (root_depth, 0, 0, 0)
    )
    for node, parent in traversal:
        parents[node], depth[node] = parent, depth[parent] + 1
        n_children[parent] += 1
    n_leaves = [int(not count) for count in n_children]
    for node, segments in segments_by_end_node.items():
        min_conv_id[node], n_convs[node] = segments[0]["conv_id"], len(segments)
        for totals, name in zip((n_leaves, saved_tokens), _SUBTREE_SUM_COLUMNS):
            totals[node] += sum(segment.get(name) or 0 for segment in segments)
    for node, parent in reversed(traversal):
        saved_tokens[node] += (n_convs[node] - 1) * tree.weights[node]
        min_conv_id[parent] = min(min_conv_id[parent], min_conv_id[node])
        for totals in (n_convs, n_leaves, saved_tokens):
            totals[parent] += totals[node]
    saved_tokens[ROOT] += (n_convs[ROOT] - 1) * tree.weights[ROOT]
    return parents, dict(
        zip(
            [*NODE_KEY, *_SUM_COLUMNS],
            [min_conv_id, depth, n_convs, n_children, n_leaves, saved_tokens],
        )
    )


def _merge_boundary_nodes(boundary_nodes: DataFrame) -> DataFrame:
    """Return each shard's boundary nodes with their values aggregated across all shards.

    Per-shard totals are first adjusted to make them additive. A node seen in an earlier shard is not counted
    again as a child, and saves its words one more time. A node that continues in a later shard is not yet
    counted as a leaf.
    """
    shard = col("shard")
    node_window = Window.partitionBy("prefix")
    flagged = boundary_nodes.withColumns(
        {
            "began_earlier": shard > F.min(shard).over(node_window),
            "goes_on": shard < F.max(shard).over(node_window),
        }
    )

    def sum_along_path(
        path_flag: str,
        value: Column,
        frame: tuple[int, int] = (Window.unboundedPreceding, 0),
    ) -> Column:
        depth_window = (
            Window.partitionBy(shard).orderBy(desc("depth")).rangeBetween(*frame)
        )
        return when(
            col(path_flag), ifnull(F.sum(value.cast("long")).over(depth_window), lit(0))
        ).otherwise(0)

    adjusted = flagged.withColumns(
        {
            "n_children": col("n_children")
            - sum_along_path("on_first", col("began_earlier"), (-1, -1)),
            "n_leaves": col("n_leaves")
            - sum_along_path("on_last", expr("goes_on AND n_children = 0")),
            "saved_tokens": col("saved_tokens")
            + sum_along_path("on_first", expr("IF(began_earlier, n_words, 0)")),
        }
    )
    totals = {name: F.sum(name).over(node_window) for name in _SUM_COLUMNS}
    return adjusted.withColumns(
        {"conv_id": F.min("conv_id").over(node_window), **totals}
    )
