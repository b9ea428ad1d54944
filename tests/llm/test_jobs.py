"""Test job counts and digests on the sample documents against Python reference implementations."""

import hashlib
import zlib
from itertools import accumulate

import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from tests.llm.corpora import sorted_rows, split_words
from tests.llm.test_filters import (
    expected_counts,
    expected_contamination,
    passes_quality_rules,
)
from tests.llm.test_jaccard_join import expected_groups
from tests.llm.test_main_text import expected_main_text
from tests.llm.test_repeats import expected_bytes, expected_words
from tests.llm.test_sharding import reference_jump_hash
from tests.llm.test_tokens import pack_token_ids, reference_wordpiece_model
from tests.support import data_dir
from tickflow.llm import jobs
from tickflow.llm.corpus import read_table, tokenizer_file
from tickflow.llm.token_counts import load_word_pieces


@pytest.fixture(scope="module")
def rows(spark):
    documents = read_table(spark, data_dir("sf0.001"), "documents").orderBy("doc_id")
    return [tuple(row) for row in documents.select("doc_id", "text").collect()]


def collect_job_result(job, spark):
    return sorted_rows(job(spark, data_dir("sf0.001")).collect())


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def test_repeated_bytes(spark, rows):
    expected = [
        (*counts, sha256(remaining_bytes))
        for *counts, remaining_bytes in expected_bytes(rows, 100)
    ]
    assert collect_job_result(jobs.repeated_bytes_removed, spark) == sorted_rows(
        expected
    )


def test_repeated_words(spark, rows):
    expected = [
        (*counts, sha256(" ".join(remaining_words).encode()))
        for *counts, remaining_words in expected_words(rows, 20)
    ]
    assert collect_job_result(jobs.repeated_words_removed, spark) == sorted_rows(
        expected
    )


def test_near_duplicates(spark, rows):
    assert collect_job_result(jobs.near_duplicates, spark) == sorted_rows(
        expected_groups(rows, 0.8, 5)
    )


def test_token_files(spark, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file(jobs.WORD_TOKENIZER))
    encoded_docs = [
        tokenizer.encode(text, add_special_tokens=False).ids + [2] for _, text in rows
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row[0], offset, len(ids), zlib.crc32(pack_token_ids(ids)))
        for row, offset, ids in zip(rows, offsets, encoded_docs)
    ]
    assert collect_job_result(jobs.token_file_contents, spark) == sorted_rows(expected)


def test_sentence_pieces(spark, rows):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(jobs.PIECE_MODEL)
    )
    encoded_docs = {
        doc_id: tokenizer.encode(text, add_bos=True, add_eos=True)
        for doc_id, text in rows
    }
    expected = [
        (
            i,
            len(ids),
            sha256(pack_token_ids(ids)),
            sha256(tokenizer.decode(ids).encode()),
        )
        for i, ids in encoded_docs.items()
    ]
    assert collect_job_result(jobs.sentence_piece_round_trip, spark) == sorted_rows(
        expected
    )


def test_quality_verdicts(spark, rows):
    verdicts = collect_job_result(jobs.quality_verdicts, spark)
    assert [row[:6] for row in verdicts] == sorted_rows(
        (doc_id, *expected_counts(text)) for doc_id, text in rows
    )
    for doc_id, n_words, *_, n_repeat_words, base_failed, passed in verdicts:
        assert base_failed == (n_words < 50 or 2 * n_repeat_words > n_words)
        assert not (base_failed and passed) and passed == passes_quality_rules(
            dict(rows)[doc_id]
        )


def test_shards(spark, rows):
    assignments = collect_job_result(jobs.document_shards, spark)
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for doc_id, text in rows
    ]
    assert [row[:4] for row in assignments] == sorted_rows(expected)
    slots = {(shard, slot) for *_, shard, slot, _ in assignments}
    assert len(slots) == len(rows) and all(
        slot == 0 or (shard, slot - 1) in slots for shard, slot in slots
    )
    assert all(
        0 <= shard < 40 and new_shard in (shard, 40)
        for *_, shard, _, new_shard in assignments
    )
    for doc_id, *_, shard, _, new_shard in assignments:
        key = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        assert (shard, new_shard) == (
            reference_jump_hash(key, 40),
            reference_jump_hash(key, 41),
        )


def test_page_texts(spark):
    pages = read_table(spark, data_dir("sf0.001"), "pages").collect()
    expected = [
        (page.page_id, page.url, text := expected_main_text(page.html), len(text))
        for page in pages
    ]
    assert collect_job_result(jobs.page_texts, spark) == sorted_rows(expected)


def test_benchmark_leaks(spark, rows):
    items = map(tuple, read_table(spark, data_dir("sf0.001"), "benchmark").collect())
    expected = sorted_rows(expected_contamination(rows, items))
    assert expected and collect_job_result(jobs.benchmark_leaks, spark) == expected


def test_word_piece_counts(spark, rows):
    tokenizer = reference_wordpiece_model(
        load_word_pieces(tokenizer_file(jobs.PIECE_MODEL))
    )
    encoded_docs = [
        [token.id for word in split_words(text) for token in tokenizer.tokenize(word)]
        for _, text in rows
    ]
    expected = [
        (doc_id, len(split_words(text)), len(ids), ids.count(0))
        for (doc_id, text), ids in zip(rows, encoded_docs)
    ]
    assert collect_job_result(jobs.word_piece_counts, spark) == sorted_rows(expected)
