"""Test BM25 search against brute-force scoring of every document."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_documents_df,
    sorted_rows,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import ASCII_LOWERCASE_MAP
from tests.support import assert_same_rows, data_dir, query_sql
from tickflow.llm import jobs, lexical_search
from tickflow.llm.lexical_search import Postings, BM25Params, build_index, search

ITEMS_SCHEMA = "item_id long, text string"


def count_terms(text):
    return Counter(
        re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_MAP),
        )
    )


def expected_hits(rows, items, k, k1, b):
    docs = [(doc_id, terms) for doc_id, text in rows if (terms := count_terms(text))]
    total_terms = sum(terms.total() for _, terms in docs)
    doc_freq = Counter(term for _, terms in docs for term in terms)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for term, n in doc_freq.items()
    }
    for item_id, text in set(items):
        scored, query_terms = [], count_terms(text).keys()
        for doc_id, tf in docs:
            length_norm = 100 - b + b * tf.total() * len(docs) // total_terms
            score = sum(
                idf[term] * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
                for term in query_terms & tf.keys()
            )
            scored += [(-score, doc_id is None, doc_id)] * (score > 0)
        yield from (
            (item_id, rank, hit[2], -hit[0])
            for rank, hit in enumerate(sorted(scored)[:k], 1)
        )


@pytest.mark.parametrize(
    ("k", "scoring", "segment_documents", "block_bytes"),
    [
        (50, BM25Params(), 4096, 2**20),
        (3, BM25Params(), 40, 3000),
        (1, BM25Params(12, 75), 1, 2**20),
    ],
)
def test_hits_match_brute_force(spark, k, scoring, segment_documents, block_bytes):
    texts = [
        random_text(seed, 1 + seed % 90, vocabulary=20 + 3 * seed)
        for seed in range(300)
    ]
    texts += ["Tied, TIED and tied_again"] * 70 + ["?!", "É é İ"]
    rows = list(enumerate(texts))[::-1] + edge_case_rows() + [(None, texts[300])]
    items = [
        (seed, random_text(-seed, seed, vocabulary=200))
        for seed in (1, 2, 5, 20, 64, 90, 200)
    ]
    items += [
        (7, "tied"),
        (7, "tied"),
        (7, "É 一二三"),
        (None, random_text("odd", 80)),
        (8, None),
        (9, "..."),
        (10, "absent"),
    ]
    items += [(11, random_text("long", 5000))]
    index = build_index(
        with_conflicting_columns(create_documents_df(spark, rows)), segment_documents
    )
    queries = with_conflicting_columns(
        spark.createDataFrame(items, ITEMS_SCHEMA).selectExpr(
            "*", "0 AS item", "0 AS score"
        )
    )
    hits = search(index, queries, k, scoring, block_bytes).collect()
    assert sorted_rows(hits) == sorted_rows(expected_hits(rows, items, k, *scoring))


def test_term_in_every_document_scores_zero(spark):
    index = build_index(
        create_documents_df(
            spark, [(n, "all" if n else "all rare") for n in range(600)]
        )
    )
    hits = search(
        index, spark.createDataFrame([(1, "all"), (2, "rare all")], ITEMS_SCHEMA)
    )
    assert [row[:3] for row in hits.collect()] == [(2, 1, 0)]


def test_prunes_masks_that_cannot_reach_top_k(monkeypatch):
    texts = ["rare common"] * 3 + [f"common w{n % 50}" for n in range(2000)]
    segment = lexical_search._segment(
        pa.record_batch({"text": texts, "doc_id": range(len(texts))})
    )
    vocabulary = pa.array(
        ["rare", "common", *(f"w{n}" for n in range(50))], pa.binary()
    )
    postings = Postings(
        segment, vocabulary, np.array([900, 1] + [30] * 50), np.full(len(texts), 2000)
    )
    scored_docs, compute_scores = [], postings.scores
    monkeypatch.setattr(
        postings,
        "scores",
        lambda rows, docs, masks: scored_docs.extend(docs)
        or compute_scores(rows, docs, masks),
    )
    top_hits = postings.improve(
        np.zeros(0, lexical_search._HIT_DTYPE), np.arange(len(vocabulary)), k=2
    )
    assert top_hits["doc_id"].tolist() == [0, 1] and len(scored_docs) < 50


def test_empty_input_returns_no_hits(spark):
    items = spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
    assert search(build_index(create_documents_df(spark, [])), items).collect() == []
    assert (
        search(build_index(create_documents_df(spark, [(1, None)])), items).collect()
        == []
    )
    assert (
        search(
            build_index(create_documents_df(spark, [(1, "a")])), items.limit(0)
        ).collect()
        == []
    )


def test_search_job_matches_reference_sql(spark):
    expected = query_sql(
        data_dir("sf0.01"), jobs.BEST_MATCHES_SQL, ["documents", "benchmark"]
    )
    assert_same_rows(jobs.search_benchmark_items(spark, data_dir("sf0.01")), expected)
