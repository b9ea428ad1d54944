"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
import string
from fractions import Fraction
from functools import partial
from itertools import combinations

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    create_documents_df,
    sorted_rows,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tickflow.llm import jaccard_join
from tickflow.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def expected_groups(rows, threshold, width):
    sets = [shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(
            sets[a] | sets[b]
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    for (doc_id, _), doc_shingles, group in zip(rows, sets, groups):
        yield doc_id, len(doc_shingles), min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )


def borderline_rows():
    """Return similar documents around the threshold and each size-band boundary.

    Also includes a chain of transitive matches and documents that share a passage.
    """
    rng, texts = random.Random(3), []
    for n_words in (5, 6, 9, 12, 20, 35, 36, 37, 68, 75, 132, 140, 260, 600):
        base = random_text(n_words, n_words)
        words = base.split()
        texts += [
            base,
            *(
                apply_random_edits(base, seed, 1 + n_words // rng.randint(30, 60))
                for seed in range(5)
            ),
        ]
        texts += [
            " ".join(words[: 4 + (n_words - 4) * percent // 100])
            for percent in (62, 79, 80, 81)
        ]
    chain_words = random_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{random_text('shared', 90)} {random_text(seed, rng.randint(8, 30))}"
        for seed in range(40)
    ]
    texts += [
        apply_random_edits(random_text("hot", 150), seed, 1) for seed in range(60)
    ] + ["Two Words", "two\nwords", "É", "é"]
    rng.shuffle(texts)
    return list(enumerate(texts)) + edge_case_rows()


def test_groups_match_brute_force(spark):
    rows = borderline_rows()
    assert sorted_rows(
        near_duplicate_groups(create_documents_df(spark, rows)).collect()
    ) == sorted_rows(expected_groups(rows, 0.8, 5))


def test_allocation_finds_all_matches_without_leaders(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_LEADERS", 0)
    monkeypatch.setattr(jaccard_join, "_BLOCK_SHINGLES", 3000)
    rows = [
        (i, random_text(i, random.Random(i).randint(1, 40), vocabulary=12))
        for i in range(250)
    ] + borderline_rows()[:150]
    rows = [(i, text) for i, (_, text) in enumerate(rows)]
    actual = near_duplicate_groups(
        create_documents_df(spark, rows), threshold=0.85, width=1
    ).collect()
    assert sorted_rows(actual) == sorted_rows(expected_groups(rows, 0.85, 1))


def test_documents_sharing_only_boilerplate_are_not_replicated_to_tiles(
    spark, monkeypatch
):
    replica_counts = []
    build_tiles = jaccard_join._tiles
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda df: replica_counts.append(build_tiles(df).count()) or build_tiles(df),
    )
    rows = [
        (i, f"{random_text('boilerplate', 300)} {random_text(i, 50)}")
        for i in range(3000)
    ]
    rows += [
        (3000, apply_random_edits(rows[7][1], 1, 5)),
        (3001, f"{random_text('boilerplate', 300)} {random_text('short', 20)}"),
    ]
    duplicates = (
        near_duplicate_groups(create_documents_df(spark, rows[:-1]))
        .filter("component_id <> doc_id")
        .collect()
    )
    assert [(row.doc_id, row.component_id) for row in duplicates] == [
        (3000, 7)
    ] and replica_counts[0] < 10
    assert (
        near_duplicate_groups(create_documents_df(spark, rows))
        .filter("component_id <> 0")
        .isEmpty()
    )
    assert replica_counts[1] < 3 * len(rows)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = random_text("kept", 200)
    rows = [
        (7, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (8, None),
        (9, ""),
        (None, "x"),
    ]
    actual = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert sorted_rows(row[:2] for row in actual) == sorted_rows([rows[1], *rows[4:]])
    assert all(
        row[name] == f"extra {name}" for row in actual for name in CONFLICTING_COLUMNS
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_rejects_low_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(create_documents_df(spark, []), threshold=0.5)


def test_replication_stays_bounded_with_many_partitions(spark, monkeypatch):
    replica_counts = []
    build_tiles = jaccard_join._tiles
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda df: replica_counts.append(build_tiles(df).count()) or build_tiles(df),
    )
    monkeypatch.setattr(
        jaccard_join, "in_stretches", partial(jaccard_join.in_stretches, n_stretches=30)
    )
    monkeypatch.setattr(jaccard_join, "_LEADERS", 0)
    rows = [
        (seed, apply_random_edits(random_text("family", 100), seed, 1 + seed % 2))
        for seed in range(150)
    ]
    actual = near_duplicate_groups(create_documents_df(spark, rows)).collect()
    assert sorted_rows(actual) == sorted_rows(expected_groups(rows, 0.8, 5))
    assert len(rows) // 2 < replica_counts[0] <= 2 * len(rows)
