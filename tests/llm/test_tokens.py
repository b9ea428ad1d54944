"""Tests for token encoding, counting and storage, using reference tokenizers and round trips."""

import json
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.corpora import (
    create_documents_df,
    sorted_rows,
    edge_case_rows,
    place,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tickflow.llm import sentence_pieces, simple8b, token_files
from tickflow.llm.corpus import tokenizer_file
from tickflow.llm.jobs import PIECE_MODEL, WORD_TOKENIZER
from tickflow.llm.sentence_pieces import decode_documents, encode_documents
from tickflow.llm.token_counts import (
    LongestMatchAutomaton,
    count_tokens,
    load_word_pieces,
)
from tickflow.llm.token_files import read_token_files, write_token_files
from tickflow.llm.tokenizer_traits import infer_traits

TEXT_FRAGMENTS = [
    " ",
    "  ",
    " " * 19,
    "▁",
    "\n",
    "\r\n",
    "\t",
    "the",
    "The",
    "ing",
    "é",
    "é",
    "́",
    "'s",
    ".",
    ");",
    "42",
    "🙂",
]
TEXT_FRAGMENTS += [
    "ΑΣ",
    "中",
    "\xa0",
    "\x85",
    "\x1c",
    "\x00",
    "<s>",
    "<|endoftext|>",
    "�",
]


def mixed_rows():
    rng = random.Random(7)
    rows = [
        (i, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))))
        for i in range(600)
    ]
    return rows + [
        (doc_id, text and text[:600_000]) for doc_id, text in edge_case_rows()
    ]


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("batch_bytes", [500, 2**20])
def test_encoding_matches_sentencepiece(spark, batch_bytes):
    path = tokenizer_file(PIECE_MODEL)
    rows = mixed_rows()
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    ids_per_doc = [
        processor.encode(text or "", add_bos=True, add_eos=True) for _, text in rows
    ]
    expected = [
        (row[0], len(ids), pack_token_ids(ids), processor.decode(ids))
        for row, ids in zip(rows, ids_per_doc)
    ]
    encoded_df = encode_documents(
        create_documents_df(spark, rows), path, decode=True, batch_bytes=batch_bytes
    ).cache()
    assert sorted_rows(
        (*row[:2], bytes(row.ids), row.decoded) for row in encoded_df.collect()
    ) == sorted_rows(expected)
    assert decode_documents(encoded_df, path).filter("text != decoded").isEmpty()
    encoded_df.unpersist()


def test_segments_each_distinct_chunk_once_per_corpus(spark, tmp_path, monkeypatch):
    log_path = tmp_path / "segmented"
    original_segment = sentence_pieces._segment

    def segment_spy(chunks, processor):
        with log_path.open("ab", buffering=0) as log_file:
            log_file.write(b"".join(chunks.to_pylist()))
        return original_segment(chunks, processor)

    monkeypatch.setattr(sentence_pieces, "_segment", segment_spy)
    rows = [
        (seed, f"{random_text(seed, 100, vocabulary=900)} {'long' * 50}")
        for seed in range(60)
    ]
    encoded_df = encode_documents(
        create_documents_df(spark, rows), tokenizer_file(PIECE_MODEL), batch_bytes=3000
    )
    assert len(encoded_df.collect()) == len(rows)
    assert sorted(log_path.read_text().split()) == sorted(
        {word for _, text in rows for word in text.split()}
    )


@pytest.mark.parametrize("part_size", [1, 2, 7])
def test_chunked_decoding_matches_full_decoding(monkeypatch, part_size):
    monkeypatch.setattr(sentence_pieces, "_IDS_AT_ONCE", part_size)
    processor = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(PIECE_MODEL)
    )
    rng = random.Random(3)
    encoded = [
        processor.encode(text, add_bos=True, add_eos=True)
        for _, text in mixed_rows()[:600]
    ]
    # Synthetic ID sequences that no text encodes to, with invalid UTF-8 and misplaced control tokens.
    shuffled = [rng.sample([*ids, processor.unk_id()], len(ids)) for ids in encoded]
    for ids in encoded + shuffled:
        assert "".join(
            sentence_pieces._iter_decoded_parts(np.array(ids), processor)
        ) == processor.decode(ids)


def test_null_ids_decode_to_empty_string(spark):
    assert (
        decode_documents(
            spark.createDataFrame([(None,)], "ids binary"), tokenizer_file(PIECE_MODEL)
        )
        .first()
        .text
        == ""
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_files_round_trip_preserves_ids_and_order(spark, tmp_path, name):
    rows = sorted(mixed_rows(), key=place)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    ids_per_doc = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    output_dir = str(tmp_path / "token files")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        manifest_df = write_token_files(
            with_conflicting_columns(create_documents_df(spark, rows)),
            output_dir,
            tokenizer_file(name),
            end_id=2,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert manifest_df.count() > 1
    # Simulate an orphaned partial file from a task whose executor was lost.
    (tmp_path / "token files" / "000000-000000-lost.s8b").write_bytes(b"SIMPLE8B")
    actual = [
        (*row[:3], bytes(row.ids))
        for row in read_token_files(spark, output_dir).orderBy("start").collect()
    ]
    assert actual == [
        (row[0], start, len(ids), pack_token_ids(ids))
        for row, start, ids in zip(rows, starts, ids_per_doc)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, rows), output_dir, tokenizer_file(name), end_id=2
        )


def replace_normalizer_config(old, new):
    steps = [
        {"type": "Lowercase"},
        {"type": "Replace", "pattern": {"String": old}, "content": new},
    ]
    return {"normalizer": {"type": "Sequence", "normalizers": steps}}


def added_token_config(content):
    flags = dict.fromkeys(
        ["single_word", "lstrip", "rstrip", "normalized", "special"], False
    )
    return {"added_tokens": [{"id": 49408, "content": content, **flags}]}


@pytest.mark.parametrize(
    "change, traits",
    [
        ({}, (True, True)),
        ({"pre_tokenizer": {"type": "Whitespace"}}, (True, True)),
        ({"pre_tokenizer": {"type": "BertPreTokenizer"}}, (True, True)),
        ({"pre_tokenizer": {"type": "WhitespaceSplit"}}, (True, False)),
        ({"normalizer": {"type": "NFKD"}}, (True, False)),
        ({"normalizer": None}, (True, False)),
        (added_token_config("ing"), (True, False)),
        (added_token_config("ing "), (False, False)),
        (replace_normalizer_config("the ing", "thing"), (False, False)),
        (replace_normalizer_config("the", "a"), (False, False)),
        ({"pre_tokenizer": None}, (False, False)),
    ],
)
def test_fast_paths_are_inferred_from_config_and_preserve_ids(change, traits):
    config = (
        json.loads(Path(tokenizer_file(WORD_TOKENIZER)).read_text(encoding="utf-8"))
        | change
    )
    tokenizer, texts = Tokenizer.from_str(json.dumps(config)), [
        text for _, text in mixed_rows()[:600]
    ]
    texts += ["the ing, The thing. ing ", "a\vb\fc"]
    assert infer_traits(config) == traits
    ids, _ = token_files._encode(
        pa.record_batch({"text": texts}), tokenizer, infer_traits(config), end_id=2
    )
    assert ids.tolist() == [
        token_id
        for text in texts
        for token_id in tokenizer.encode(text, add_special_tokens=False).ids + [2]
    ]


run_lists = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 400)), max_size=12)


@settings(deadline=None)
@given(run_lists, st.integers(0, 3))
def test_simple8b_round_trip(runs, block):
    rng = random.Random(0)
    values = np.array(
        [rng.getrandbits(bit_width) for bit_width, count in runs for _ in range(count)],
        np.uint64,
    )
    packed = simple8b.encode(values)
    assert simple8b.decode(packed).tolist() == values.tolist()
    if block * simple8b.BLOCK < len(values):
        assert (
            simple8b.decode(packed, block, block + 1).tolist()
            == values[block * simple8b.BLOCK :][: simple8b.BLOCK].tolist()
        )


def test_simple8b_packs_words_to_capacity():
    values = np.array(
        [0] * 120 + [1] * 60 + [2**15 - 1] * 4 + [2**60] + [2**20 - 1] * 3, np.uint64
    )
    packed = simple8b.encode(values)
    assert (packed.words >> 60).tolist() == [1, 2, 12, 0, 13]
    assert packed.escapes.tolist() == [2**60]


def reference_wordpiece_model(pieces):
    vocabulary = {piece: i for i, piece in enumerate(dict.fromkeys(["[UNK]", *pieces]))}
    return models.WordPiece(
        vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6
    )


short_strings = st.text("abé", min_size=1, max_size=5)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(short_strings),
    st.lists(short_strings),
    st.text("abé", min_size=1, max_size=14),
)
def test_automaton_count_matches_greedy_wordpiece(
    initial_pieces, continuation_pieces, word
):
    pieces = initial_pieces + [f"##{piece}" for piece in continuation_pieces]
    tokens = [token.value for token in reference_wordpiece_model(pieces).tokenize(word)]
    assert LongestMatchAutomaton(pieces).count(word.encode()) == (
        0 if tokens == ["[UNK]"] else len(tokens)
    )


def test_token_counts_match_reference_wordpiece(spark):
    pieces = load_word_pieces(tokenizer_file(PIECE_MODEL))
    model = reference_wordpiece_model(pieces)
    rows = [(doc_id, text and text[:2000]) for doc_id, text in mixed_rows()]
    rows.append((1000, random_text("long", 120_000)))
    expected = []
    for doc_id, text in rows:
        tokens = [
            token.id for word in split_words(text) for token in model.tokenize(word)
        ]
        expected.append((doc_id, len(split_words(text)), len(tokens), tokens.count(0)))
    assert sorted_rows(
        count_tokens(create_documents_df(spark, rows), pieces).collect()
    ) == sorted_rows(expected)


def test_handles_empty_input_and_conflicting_columns(spark, tmp_path):
    path = tokenizer_file(PIECE_MODEL)
    empty_df = create_documents_df(spark, [])
    docs_df = with_conflicting_columns(create_documents_df(spark, [(1, "a b")]))
    write_token_files(
        empty_df, str(tmp_path / "none"), tokenizer_file(WORD_TOKENIZER), end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "none")).collect() == []
    assert (
        encode_documents(empty_df, path).collect()
        == count_tokens(empty_df, ["a"]).collect()
        == []
    )
    encoded = encode_documents(docs_df, path).first()
    counts = count_tokens(docs_df, ["a"]).first()
    assert (encoded.n_tokens, len(encoded.ids), encoded["a.b`c"]) == (
        4,
        16,
        "extra a.b`c",
    )
    assert (counts.n_words, counts.n_unknown, counts.ids) == (2, 1, "extra ids")
    assert decode_documents(encode_documents(empty_df, path), path).collect() == []
    decoded = decode_documents(
        encode_documents(docs_df, path).selectExpr("*", "1 AS text"), path
    ).first()
    assert (decoded.text, decoded["row"], decoded.input_0) == (
        "a b",
        "extra row",
        "extra input_0",
    )
    assert (
        encode_documents(create_documents_df(spark, [(1, None)]).select("text"), path)
        .first()
        .n_tokens
        == 2
    )
