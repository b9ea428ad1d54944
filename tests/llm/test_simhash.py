"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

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
from tests.llm.test_jaccard_join import ASCII_LOWERCASE_MAP
from tests.support import data_dir
from tickflow.llm import jobs, simhash
from tickflow.llm.corpus import read_table
from tickflow.llm.simhash import (
    embed_fingerprint,
    manhattan_distance,
    simhash_groups,
    with_fingerprints,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_groups(rows, max_distance):
    """Yield the expected output rows for ``(doc_id, unsigned fingerprint)`` pairs."""
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            groups[a] is not groups[b]
            and (rows[a][1] ^ rows[b][1]).bit_count() <= max_distance
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    for (doc_id, bits), group in zip(rows, groups):
        yield doc_id, to_signed_int64(bits), min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )


def test_simhash_groups_match_brute_force(spark):
    texts = [
        apply_random_edits(random_text(base_seed, 400), seed, seed % 6)
        for base_seed in range(4)
        for seed in range(30)
    ]
    texts += ["One", "one\n", "a b", "A\t B", "a b c d", "É", "é", "la " * 50]
    rows = list(enumerate(texts)) + edge_case_rows()
    actual = simhash_groups(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        expected_groups([(i, fingerprint(text)) for i, text in rows], 2)
    )
    assert len({row.component_id for row in actual}) < len(
        {row.fingerprint for row in actual}
    )


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(2, 256), (2, 4), (3, 64), (1, 2), (0, 256)]
)
def test_oversized_cells_do_not_drop_matches(spark, monkeypatch, distance, cell_size):
    rng, fingerprints = random.Random(4), []
    for _ in range(40):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(4):
            fingerprints.append(
                fingerprints[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    # These fingerprints have the same popcount in every segment, so they always share a grid cell.
    fingerprints += [
        0xAAAAAAAAAAAAAAAA ^ sum(3 << 8 * n for n in range(8) if rng.random() < 0.5)
        for _ in range(40)
    ]
    select_exprs = "doc_id", "bigint(text) AS fingerprint"
    monkeypatch.setattr(
        simhash, "with_fingerprints", lambda df, _: df.selectExpr(*select_exprs)
    )
    docs_df = create_documents_df(
        spark, [(i, str(to_signed_int64(bits))) for i, bits in enumerate(fingerprints)]
    )
    actual = simhash_groups(docs_df, distance, cell_size=cell_size).collect()
    assert sorted_rows(actual) == sorted_rows(
        expected_groups(list(enumerate(fingerprints)), distance)
    )


def test_manhattan_distance_matches_segment_popcount_differences(spark):
    fingerprints = [random.Random(seed).getrandbits(64) for seed in range(200)] + [
        0,
        2**64 - 1,
        2**63,
    ]
    df = spark.createDataFrame(
        [(to_signed_int64(bits),) for bits in fingerprints], "bits long"
    )
    points = np.array(
        [point for (point,) in df.select(embed_fingerprint(col("bits"))).collect()]
    )
    popcounts = np.array(
        [
            [(bits >> offset & 3).bit_count() for offset in range(0, 64, 2)]
            for bits in fingerprints
        ]
    )
    assert (
        manhattan_distance(points[1:], points[:-1]).tolist()
        == np.abs(np.diff(popcounts, axis=0)).sum(axis=1).tolist()
    )


def test_handles_empty_input_conflicting_columns_and_invalid_distance(spark):
    assert simhash_groups(create_documents_df(spark, [])).collect() == []
    [row] = with_fingerprints(
        with_conflicting_columns(create_documents_df(spark, [(1, None)]))
    ).collect()
    assert row == (1, *(f"extra {name}" for name in CONFLICTING_COLUMNS), 0)
    with pytest.raises(ValueError, match="distance"):
        simhash_groups(create_documents_df(spark, []), max_distance=9)


def test_similar_fingerprints_job_matches_brute_force_on_sample_data(spark):
    rows = read_table(spark, data_dir("sf0.001"), "documents").collect()
    expected = expected_groups([(row.doc_id, fingerprint(row.text)) for row in rows], 2)
    assert sorted_rows(
        jobs.similar_fingerprints(spark, data_dir("sf0.001")).collect()
    ) == sorted_rows(
        (doc_id, f"{bits % 2**64:016x}", component)
        for doc_id, bits, component in expected
    )
