"""Test quality rules and decontamination against pure-Python reference implementations."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import regex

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
from tests.support import data_dir
from tickflow.llm import corpus, decontamination
from tickflow.llm.arrays import Texts
from tickflow.llm.corpus import read_table
from tickflow.llm.decontamination import drop_contaminated, find_contamination
from tickflow.llm.quality_rules import (
    RULES,
    Measures,
    Rule,
    apply_rule_cascade,
    drop_low_quality,
    evaluate_quality,
    order_rules,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
BENCHMARK_SCHEMA = "item_id long, text string"


def expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def passes_quality_rules(text):
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = expected_counts(text)
    return (
        n_words >= 50
        and 2 * n_repeat_words <= n_words
        and 3 * n_words <= word_chars <= 10 * n_words
        and 10 * n_symbols <= n_words
        and 10 * sum(bool(regex.search(r"\pL", word)) for word in split_words(text))
        >= 8 * n_words
        and 2 * n_dup_lines <= sum(bool(split_words(line)) for line in text.split("\n"))
        and 2 * max(len(regex.findall(pattern, text)) for pattern in ("[A-Z]", "[0-9]"))
        <= word_chars
    )


def random_words(seed, n_words=120):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeiouéßtnsr", k=rng.randint(2, 8))) for _ in range(n_words)
    )


def test_quality_counts_match_reference(spark):
    texts = [random_text(seed, seed * 3, vocabulary=2 + seed) for seed in range(30)]
    texts += [
        "a a a",
        "a a a a",
        "a b\n \n \na b\na b \n#<é>|\r\n#<é>|\r",
        "x y",
        "z x y",
        "z",
    ]
    rows = list(enumerate(texts)) + edge_case_rows()
    actual = (
        evaluate_quality(create_documents_df(spark, rows), report=COUNT_COLUMNS)
        .drop("kept")
        .collect()
    )
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, *expected_counts(text)) for doc_id, text in rows
    )


def test_quality_verdicts_match_reference_around_every_threshold(spark):
    corruptions = [
        str.upper,
        "{}#".format,
        "{}1234567890".format,
        "-".format,
        "a".format,
    ]
    corruptions += ["\nmenu\n".format, "{0}{0}{0}".format]
    texts = [
        " ".join(
            corrupt(word) if n < n_corrupted else word
            for n, word in enumerate(random_words(n_corrupted).split())
        )
        for corrupt in corruptions
        for n_corrupted in range(0, 121, 3)
    ]
    rows = list(enumerate(texts)) + edge_case_rows()
    verdicts = evaluate_quality(create_documents_df(spark, rows)).collect()
    assert sorted_rows(verdicts) == sorted_rows(
        (doc_id, passes_quality_rules(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_invalid_text_and_accepts_valid_text():
    valid_text = random_words(0)
    invalid_texts = {
        "too_short": random_words(1, 49),
        "repetitive": " ".join([random_words(2, 30)] * 3),
        "odd_word_length": " ".join(word * 4 for word in valid_text.split()),
        "symbols": valid_text.replace(" ", " #"),
        "few_letters": valid_text.replace(" ", " - "),
        "repeated_lines": valid_text + "\nmenu" * 5,
        "shouting": valid_text.upper(),
        "digits": valid_text.replace(" ", "1234567 "),
    }
    for rule in RULES:
        assert rule.rejects(
            Measures(Texts.of(pa.array([valid_text, invalid_texts[rule.name]])))
        ).tolist() == [False, True]
    texts = Texts.of(pa.array([*invalid_texts.values(), valid_text]))
    for seed in range(20):
        rules = random.Random(seed).sample(RULES, len(RULES))
        assert np.flatnonzero(
            apply_rule_cascade(Measures(texts), len(invalid_texts) + 1, rules)
        ).tolist() == [len(invalid_texts)]


def test_rule_cascade_skips_already_rejected_documents():
    seen_counts = []
    rules = [
        Rule("short", lambda text: text.n_words < 2),
        Rule("spy", lambda text: seen_counts.append(text.n_words) or text.n_words > 2),
    ]
    assert apply_rule_cascade(
        Measures(Texts.of(pa.array(["a", "a b", "", "a b c"]))), 4, rules
    ).tolist() == [False, True, False, False]
    assert [counts.tolist() for counts in seen_counts] == [[2, 3]]


def test_cheap_and_selective_rules_come_first(spark):
    def expensive_predicate(text):
        sum(range(3_000_000))
        return text.n_words < 50

    rules = [
        Rule("dear", expensive_predicate),
        Rule("idle", lambda text: text.n_words < 0),
        Rule("cheap", lambda text: text.n_words < 50),
    ]
    docs = create_documents_df(spark, [(i, random_words(i, 10)) for i in range(300)])
    assert order_rules(docs, rules)[0].name == "cheap"


def test_quality_verdicts_match_held_out_labels(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    verdicts = (
        evaluate_quality(docs, report=["n_words"])
        .where("n_words >= 50")
        .join(labels, "doc_id")
        .collect()
    )
    assert len(verdicts) > 100
    assert sum(row.kept == bool(row.quality) for row in verdicts) >= 0.99 * len(
        verdicts
    )


def test_quality_filter_preserves_passing_rows(spark):
    rows = [
        (1, random_words(1)),
        (1, random_words(1)),
        (None, random_words(2)),
        (2, None),
        (3, ""),
    ]
    actual = drop_low_quality(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert sorted_rows(actual) == sorted_rows(
        (*row, *(f"extra {name}" for name in CONFLICTING_COLUMNS)) for row in rows[:3]
    )
    assert drop_low_quality(create_documents_df(spark, [])).collect() == []


@cache
def shingles(text, width=5):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def expected_contamination(rows, items):
    for item_id, item in set(items):
        if item_shingles := shingles(item):
            width = len(min(item_shingles)) if len(min(item_shingles)) >= 3 else 5
            for doc_id, text in set(rows):
                if 5 * (
                    n_shared := len(item_shingles & shingles(text, width))
                ) >= 4 * len(item_shingles):
                    yield doc_id, item_id, len(item_shingles), n_shared, n_shared / len(
                        item_shingles
                    )


def test_contamination_matches_exact_containment(spark, monkeypatch):
    rng = random.Random(5)
    items = [
        (n, random_text(f"item {n}", n))
        for n in (1, 3, 4, 5, 6, 9, 14, 19, 20, 36, 37, 70, 300)
    ]
    items += [
        items[5],
        (None, random_text("no id", 20)),
        (1000, None),
        (1001, "?!"),
        (1002, "la " * 30),
    ]
    texts = [
        items[1][1].upper() + "!",
        "la " * 7,
        random_text("long", 120_000) + " " + items[5][1],
    ]
    for _, item in items[:-3]:
        words = item.split()
        variants = [
            item,
            item.upper().replace(" ", ", "),
            *(
                apply_random_edits(item, seed, 1 + len(words) // 30)
                for seed in range(3)
            ),
        ]
        variants += [
            " ".join(words[: len(words) * percent // 100])
            for percent in (50, 80, 85, 90)
        ]
        texts += [
            f"{random_text(rng.random(), rng.randrange(200))} {variant}"
            for variant in variants
        ]
    rows = (
        list(enumerate(texts))
        + edge_case_rows()
        + [(None, items[8][1]), (950, items[8][1]), (950, items[8][1])]
    )
    expected = list(expected_contamination(rows, items))
    assert sum(item_id == 4 for _, item_id, *_ in expected) >= 2
    plans, original_write = [], corpus._write
    monkeypatch.setattr(
        corpus,
        "_write",
        lambda df, *args: plans.append(df._jdf.queryExecution().toString())
        or original_write(df, *args),
    )
    matches = find_contamination(
        create_documents_df(spark, rows), spark.createDataFrame(items, BENCHMARK_SCHEMA)
    )
    assert sorted_rows(matches.collect()) == sorted_rows(expected)
    assert plans and not regex.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans)
    )


def test_large_benchmark_shuffles_few_corpus_hashes(spark, monkeypatch):
    def create_texts_df(n_rows, n_words, seed):
        words_expr = f"transform(sequence(1, {n_words}), n -> hash(id, n, {seed}))"
        return spark.range(n_rows).selectExpr("id", f"array_join({words_expr}, ' ')")

    shuffle_counts = []
    build_sketches = decontamination._document_sketches
    monkeypatch.setattr(
        decontamination,
        "_document_sketches",
        lambda *args: shuffle_counts.append(build_sketches(*args).count())
        or build_sketches(*args),
    )
    benchmark = create_texts_df(100_000, 12, 1).toDF("item_id", "text")
    docs = create_texts_df(500, 400, 2).toDF("doc_id", "text")
    matches = find_contamination(
        docs.union(benchmark.where("item_id = 777")), benchmark
    )
    assert [row[:2] for row in matches.collect()] == [(777, 777)] and shuffle_counts[
        0
    ] < 500 * 400 / 1000


def test_drops_contaminated_documents_and_preserves_other_rows(spark):
    item = random_text("item", 20)
    rows = [(1, "clean"), (1, f"before {item} after"), (None, None), (None, item)]
    benchmark = spark.createDataFrame([(0, item)], BENCHMARK_SCHEMA)
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert sorted_rows(row[:2] for row in clean_docs.collect()) == sorted_rows(
        rows[::2]
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert find_contamination(create_documents_df(spark, []), benchmark).collect() == []
