"""Test the corpus pipeline end to end and stage by stage."""

import random

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tickflow.llm.corpus import store


def make_valid_text(seed, n_words):
    """Generate synthetic text that passes the quality rules."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioutnsrl", k=rng.randint(3, 7))) for _ in range(n_words)
    )


def write_benchmark(spark, data_dir, text):
    spark.createDataFrame([(0, text)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    first, second, passage, item = (
        make_valid_text(seed, n_words) for seed, n_words in enumerate((200, 90, 60, 15))
    )
    texts = [
        f"{first}\n{passage}",
        apply_random_edits(f"{first}\n{passage}", 1, 1),
        "too short",
        f"{passage} {second}",
    ]
    texts += [f"{make_valid_text(8, 70)} {item}", passage, make_valid_text(9, 80), None]
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(spark, tmp_path, item)
    result = (
        corpus_pipeline.run(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("doc_id", "decoded", "n_chars")
        .collect()
    )
    assert result == [
        (i, text, len(text)) for i, text in ((0, texts[0]), (3, second), (6, texts[6]))
    ]


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, tmp_path):
    write_benchmark(spark, tmp_path, "five words that are absent")
    docs = store(with_conflicting_columns(create_documents_df(spark, edge_case_rows())))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.dtypes == docs.dtypes
        rows = result.collect()
        assert all(
            row[column] == f"extra {column}"
            for row in rows
            for column in CONFLICTING_COLUMNS
        )
        assert ((900, None) in [row[:2] for row in rows]) == (name != "quality_rules")
    assert corpus_pipeline.encode_pieces(spark, docs, str(tmp_path)).count() == len(
        edge_case_rows()
    )


def test_empty_input_returns_no_tokens(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(spark, tmp_path, "an item")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
