"""Test the conversation trie against a brute-force dictionary of all prefixes, using synthetic turns."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    sorted_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tickflow.llm.prefix_trie import prefix_trie, with_end_digests
from tickflow.llm.ternary_tree import ROOT, TernaryTree, median_first_order

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_nodes(conversations):
    """Yield the expected ``with_end_digests`` rows, without ``n_words``, given a tuple of (role, text) turns per id."""
    members = defaultdict(list)
    child_counts = defaultdict(int)
    leaf_counts = defaultdict(int)
    saved_words = defaultdict(int)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for prefix in filter(None, members):
        child_counts[prefix[:-1]] += 1
    for prefix, conv_ids in members.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_words[prefix[:depth]] += (
                (len(conv_ids) - 1) * len(split_words(prefix[-1][1])) if prefix else 0
            )
    for prefix, conv_ids in members.items():
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        parent = members[prefix[:-1]][0] if prefix else None
        stats = (
            len(conv_ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_words[prefix],
        )
        yield conv_ids[0], len(prefix), parent, *stats, hashlib.sha256(
            terminal_ids.encode()
        ).hexdigest()


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return spark.createDataFrame(random.Random(0).sample(rows, len(rows)), TURNS_SCHEMA)


def collect_nodes(trie):
    return sorted_rows(with_end_digests(trie).drop("n_words").collect())


@pytest.mark.parametrize("shard_turns", [2, 17, 100_000])
def test_nodes_match_brute_force_regardless_of_shard_size(spark, shard_turns):
    rng = random.Random(2)
    choices = [("user", "a b"), ("assistant", "a b"), ("user", ""), ("usera", " b")]
    paths = [tuple(rng.choices(choices, k=rng.randrange(7))) for _ in range(200)]
    paths += [(choices[0], choices[1])] * 100 + [
        tuple(choices[n % 2] for n in range(size)) for size in (150, 160)
    ]
    conversations = dict(zip(rng.sample(range(-50, 5000), len(paths)), paths))
    ids = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = prefix_trie(create_turns_df(spark, conversations), ids, shard_turns)
    assert collect_nodes(trie) == sorted_rows(expected_nodes(conversations))
    member_chunks = [row.members for row in trie.ends.collect()]
    assert (
        sorted(sum(member_chunks, [])) == sorted(conversations)
        and max(map(len, member_chunks)) <= shard_turns
    )


def test_handles_edge_case_rows_deterministically(spark):
    long_text = random_text("long", 120_000)
    rows = [
        (1, None, None, None),
        (1, 0, "user", long_text),
        (2, -1, "", ""),
        (2, 5, "user", long_text),
        (2, 5, "user", long_text),
    ]
    rows += [
        (3, 0, "user", "x"),
        (3, 0, "user", "y 🙂"),
        (4, 0, "user", "y 🙂"),
        (4, 0, "user", "x"),
    ]
    rows += [(None, 0, "user", "of no conversation")]
    tied_texts = sorted(
        ["x", "y 🙂"],
        key=lambda text: hashlib.sha256(f"4:user{text}".encode()).digest(),
    )
    conversations = {n: (("", ""), *[("user", long_text)] * n) for n in (1, 2)}
    conversations |= dict.fromkeys((3, 4), tuple(("user", text) for text in tied_texts))
    turns = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
            "*", "1 AS depth", "2 AS path"
        )
    )
    assert collect_nodes(prefix_trie(turns, shard_turns=1)) == sorted_rows(
        expected_nodes(conversations)
    )


def test_empty_input_returns_no_nodes(spark):
    assert collect_nodes(prefix_trie(spark.createDataFrame([], TURNS_SCHEMA))) == []


def test_conversation_depth_can_exceed_recursion_limit_and_shard_size(
    spark, monkeypatch
):
    class SizeLimitedTree(TernaryTree):
        def descend(self):
            if len(self) > 3000:
                raise MemoryError
            return super().descend()

    monkeypatch.setattr("tickflow.llm.prefix_trie.TernaryTree", SizeLimitedTree)
    turns = spark.range(10_000).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'user' AS role", "'go on' AS text"
    )
    expected = [
        (
            0,
            n,
            0 if n else None,
            2,
            int(n < 5000),
            1,
            2 * (5001 - max(n, 1)),
            2 * (n > 0),
        )
        for n in range(5001)
    ]
    assert sorted(prefix_trie(turns, shard_turns=1500).nodes.collect()) == expected


@given(st.lists(st.lists(st.integers(0, 4), max_size=5).map(tuple)))
def test_tree_has_one_node_per_prefix(paths):
    tree = TernaryTree()
    nodes = {
        path[:depth]: node
        for path in paths
        for depth, node in enumerate(tree.insert(path, path))
    }
    assert sorted(tree.descend()) == sorted(
        (node, nodes[prefix[:-1]]) for prefix, node in nodes.items() if prefix
    )


def test_median_first_insertion_balances_siblings():
    tree = TernaryTree()
    for symbol in median_first_order(1023):
        tree.insert([symbol], [0])
    level, height = [tree.equal[ROOT]], 0
    while level:
        level, height = [
            child
            for node in level
            for child in (tree.lower[node], tree.higher[node])
            if child
        ], height + 1
    assert (len(tree), height) == (1024, 10)
