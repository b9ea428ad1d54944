"""Tests for jump consistent hashing and slot assignment within shards."""

import random
from collections import Counter, defaultdict

import numpy as np

from tests.llm.corpora import (
    create_documents_df,
    sorted_rows,
    edge_case_rows,
    with_conflicting_columns,
)
from tickflow.llm.sharding import assign_shards, jump_hash, write_shards


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference_implementation():
    rng = random.Random(0)
    keys = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(500))]
    for n_shards in (1, 2, 40, 100_000):
        assert jump_hash(np.array(keys, np.uint64), n_shards).tolist() == [
            reference_jump_hash(key, n_shards) for key in keys
        ]


def test_adding_shard_rebalances_keys_only_to_new_shard():
    keys = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    before = jump_hash(keys, 40)
    after = jump_hash(keys, 41)
    assert set(after[before != after]) == {40}
    assert np.allclose(np.bincount(after), len(keys) / 41, rtol=0.06)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = (
        [(i, f"text {i}") for i in range(300)] + [(5, "hot")] * 150 + edge_case_rows()
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sharded_rows = assign_shards(
            create_documents_df(spark, rows), 3, ties=("text",)
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == len(
        {doc_id for doc_id, _ in rows}
    )
    assert sorted_rows(
        assign_shards(create_documents_df(spark, rows, 1), 3, ties=("text",)).collect()
    ) == sorted_rows(sharded_rows)


def test_handles_empty_input_and_writes_shards_with_conflicting_columns(
    spark, tmp_path
):
    assert assign_shards(create_documents_df(spark, []), 3).collect() == []
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(i, "text") for i in range(20)])
    )
    write_shards(docs_df, str(tmp_path / "shards"), 2)
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert {(row.shard, row["row"]) for row in written_rows} == {
        (0, "extra row"),
        (1, "extra row"),
    }
    assert len(written_rows) == 20
