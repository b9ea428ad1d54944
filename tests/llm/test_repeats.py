"""Tests for byte- and word-level deduplication against a brute-force sliding-window reference."""

import random
import tracemalloc
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    create_documents_df,
    sorted_rows,
    edge_case_rows,
    random_text,
    find_repeated_units,
    with_conflicting_columns,
    split_words,
)
from tickflow.llm import byte_dedup, repeats
from tickflow.llm.arrays import Texts
from tickflow.llm.byte_dedup import IndexMatcher, remove_repeated_bytes
from tickflow.llm.corpus import key_columns, scratch, text_bytes
from tickflow.llm.hashing import mix
from tickflow.llm.repeats import find_repeated_spans
from tickflow.llm.run_length_index import RunLengthIndex
from tickflow.llm.word_dedup import RecompressionMatcher, remove_repeated_words


def repetitive_rows():
    rng = random.Random(1)
    base = random_text("base", 300)
    passage = random_text("passage", 45)
    texts = [
        base,
        base,
        *(apply_random_edits(base, seed, seed) for seed in range(1, 12)),
        base.replace(" ", "\n  "),
    ]
    texts += [
        f"{random_text(seed, rng.randrange(30))} {passage} {random_text(-seed, rng.randrange(30))}"
        for seed in range(40)
    ]
    texts += [random_text(seed, 400, vocabulary=1) for seed in range(6)]
    texts += [
        "a " * 200,
        "a b " * 70 + "c " * 25,
        " ".join([random_text("loop", 7)] * 9),
        passage[:100],
        passage[:99],
    ]
    texts += [
        random_text("long", 120_000)[400_000:700_000],
        random_text("long", 120_000) + " tail",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts)) + edge_case_rows()


def expected_bytes(rows, window):
    repeats_by_row = find_repeated_units(
        rows, lambda text: (text or "").encode(), window
    )
    for row in rows:
        data, removed = repeats_by_row[row]
        n_spans = sum(flag for flag, _ in groupby(removed))
        yield row[0], len(data), sum(removed), n_spans, bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )


def expected_words(rows, window):
    repeats_by_row = find_repeated_units(
        rows, lambda text: tuple(split_words(text)), window
    )
    for row in rows:
        words, removed = repeats_by_row[row]
        yield row[0], len(words), sum(removed), [
            word for word, is_removed in zip(words, removed) if not is_removed
        ]


@pytest.mark.parametrize(("window", "max_rivals"), [(100, 512), (12, 3)])
def test_byte_dedup_matches_brute_force(spark, window, max_rivals):
    rows = (
        repetitive_rows()
        if window == 100
        else [row for row in repetitive_rows() if len(row[1] or "") < 10_000]
    )
    result = remove_repeated_bytes(
        create_documents_df(spark, rows), window, max_rivals
    ).collect()
    assert sorted_rows((*row[:4], bytes(row.kept)) for row in result) == sorted_rows(
        expected_bytes(rows, window)
    )


@pytest.mark.parametrize(("window", "max_rivals"), [(20, 512), (20, 3), (4, 40)])
def test_word_dedup_matches_brute_force(spark, window, max_rivals):
    rows = repetitive_rows()
    result = remove_repeated_words(
        create_documents_df(spark, rows), window, max_rivals
    ).collect()
    assert sorted_rows(
        (*row[:3], split_words(row.kept)) for row in result
    ) == sorted_rows(expected_words(rows, window))


@pytest.mark.parametrize(
    ("matcher", "window"), [(IndexMatcher, 100), (RecompressionMatcher, 20)]
)
def test_hash_matches_require_matcher_verification(spark, matcher, window):
    class NoOpMatcher(matcher):
        def repeated(self, phrases, groups):
            return np.zeros((2, 0), np.int64)

    rows = [row for row in repetitive_rows() if len(row[1] or "") < 10_000]
    assert find_repeated_spans(
        create_documents_df(spark, rows), NoOpMatcher(window, max_rivals=3)
    ).isEmpty()


def test_shuffles_at_most_one_block_per_task_and_bucket(spark, monkeypatch):
    n_buckets = 64
    shuffled_dfs = []
    original_per_bucket = repeats.per_bucket
    monkeypatch.setattr(repeats, "bucket_count", lambda *_: n_buckets)
    monkeypatch.setattr(
        repeats,
        "per_bucket",
        lambda blocks_df, *args: shuffled_dfs.append(blocks_df)
        or original_per_bucket(blocks_df, *args),
    )
    docs_df = create_documents_df(
        spark,
        [(doc_id, random_text("copied", 8000)) for doc_id in range(2)],
        partitions=2,
    )
    matcher = IndexMatcher(100, 512)
    texts_df = docs_df.select(text_bytes().alias("text"), *key_columns())
    spans_df = repeats._find_candidate_spans(
        texts_df, partial(repeats.phrases, matcher), matcher.passage_bytes, n_buckets
    )
    assert 0 < shuffled_dfs[-1].count() <= 2 * n_buckets
    assert spans_df.filter("doc = 1").agg({"end": "max"}).first()[0] == len(
        random_text("copied", 8000).encode()
    )


def test_remove_spans_peak_memory_is_under_twice_input_size():
    size = 50 * 2**20
    texts = Texts(np.zeros(size, np.uint8), np.array([0, size]))
    starts = np.arange(0, size - 600, 1000)
    tracemalloc.start()
    _, n_removed, n_spans, _ = byte_dedup._remove_spans(texts, starts, starts + 600)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (n_removed[0], n_spans[0]) == (
        600 * len(starts),
        len(starts),
    ) and peak < 2 * size


def test_word_dedup_preserves_whitespace(spark):
    docs_df = create_documents_df(
        spark, [(1, " a b c\n\nd"), (2, "x\ta  b c\n\ny\nz "), (3, "a b c")]
    )
    result = remove_repeated_words(docs_df, 3).select("doc_id", "kept").collect()
    assert dict(result) == {1: " a b c\n\nd", 2: "x\ty\nz ", 3: ""}


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_input_and_conflicting_columns(spark, remove):
    assert remove(create_documents_df(spark, [])).collect() == []
    text = random_text("copy", 40)
    first, second = (
        remove(
            with_conflicting_columns(create_documents_df(spark, [(1, text), (2, text)]))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (first.n_removed, len(second.kept)) == (0, 0)
    assert all(
        first[name] == f"extra {name}"
        for name in CONFLICTING_COLUMNS
        if name not in ("KEPT", "n_words")
    )


string_lists = st.lists(
    st.tuples(
        st.binary(max_size=30) | st.text("ab", max_size=30).map(str.encode),
        st.integers(0, 2),
    )
)


@settings(deadline=None)
@given(string_lists.filter(len), string_lists.filter(len))
def test_matching_statistics_returns_longest_match_lengths(indexed, patterns):
    def to_texts_and_groups(pairs):
        return Texts.of(pa.array([text for text, _ in pairs], pa.binary())), np.array(
            [group for _, group in pairs]
        )

    def longest_match_length(suffix, group):
        group_texts = [text for text, text_group in indexed if text_group == group]
        return max(
            [
                0,
                *(
                    n
                    for n in range(len(suffix) + 1)
                    if any(suffix[:n] in text for text in group_texts)
                ),
            ]
        )

    actual = RunLengthIndex(*to_texts_and_groups(indexed)).matching_statistics(
        *to_texts_and_groups(patterns)
    )
    assert actual.tolist() == [
        longest_match_length(text[i:], group)
        for text, group in patterns
        for i in range(len(text))
    ]


def test_duplicate_texts_do_not_increase_run_count():
    def count_runs(n_copies):
        return RunLengthIndex(
            Texts.of(pa.array([random_text(0, 30)] * n_copies)),
            np.zeros(n_copies, np.int64),
        ).runs

    assert count_runs(50) == count_runs(1)


def test_recompression_rounds_label_only_content_repeated_in_corpus(spark):
    rows = [(seed, random_text(seed, 300, vocabulary=10**6)) for seed in range(30)]
    texts_df = create_documents_df(
        spark, [*rows, (30, rows[4][1])], partitions=31
    ).select(text_bytes().alias("text"), *key_columns())
    with scratch(spark) as materialize:
        prepared_df, parse = RecompressionMatcher(20, 512).prepare(
            texts_df, 8, materialize
        )
        assert prepared_df.columns[2:] == ["round_0", "round_1"]
        records = np.concatenate(list(parse(prepared_df.toArrow().to_batches())))
    original_anchors, duplicate_anchors = (
        records["anchor"][records["doc"] == doc_id].tolist() for doc_id in (4, 30)
    )
    assert original_anchors == duplicate_anchors and len(records) < 2.5 * len(
        duplicate_anchors
    )


@pytest.mark.parametrize(
    "matcher",
    [
        IndexMatcher(20, 1),
        RecompressionMatcher(20, 1, [mix] * 2),
        RecompressionMatcher(33, 1, [mix] * 3),
    ],
)
@settings(deadline=None)
@given(data=st.data())
def test_window_anchor_is_independent_of_context(matcher, data):
    units = st.integers(0, data.draw(st.sampled_from([1, 3, 50])))
    prefix = data.draw(st.lists(units, max_size=30))
    suffix = data.draw(st.lists(units, max_size=30))
    window = data.draw(
        st.lists(units, min_size=matcher.window, max_size=matcher.window)
    )
    anchor_indices, labels = matcher.anchors(mix(np.array(window)))
    padded_anchor_indices, padded_labels = matcher.anchors(
        mix(np.array(prefix + window + suffix))
    )
    assert (
        labels[anchor_indices[0]] == padded_labels[padded_anchor_indices[len(prefix)]]
    )
