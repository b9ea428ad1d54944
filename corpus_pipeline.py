"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the
last preserve the input columns, regardless of their names. No stage truncates its input texts, and empty
input produces empty output. Documents are ordered by ascending ``doc_id`` with nulls last, and ties are
broken by text digest; "first" and "earlier" refer to this order.
"""

from pyspark.sql import DataFrame, SparkSession

from tickflow.llm.corpus import read_table, scratch, store, tokenizer_file
from tickflow.llm.decontamination import drop_contaminated
from tickflow.llm.jaccard_join import drop_near_duplicates
from tickflow.llm.jobs import PIECE_MODEL
from tickflow.llm.quality_rules import drop_low_quality
from tickflow.llm.sentence_pieces import encode_documents
from tickflow.llm.word_dedup import cut_repeated_words


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones. Duplicates get the same result."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop duplicate rows and exact or near-duplicate documents, keeping the first of each group.

    Each distinct row whose text is null or has no words is kept once.
    """
    return drop_near_duplicates(docs, threshold=0.8, width=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages of 20 or more words that also occur earlier, and drop documents that lose all their words.

    Null and empty texts are unchanged, and identical rows are not matched against each other.
    """
    return cut_repeated_words(docs, window=20)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Documents with no words are kept, and duplicate rows get the same result.
    """
    return drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark"), threshold=0.8, width=5
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids and decoded text, overwriting columns with the same names.

    Null text is treated as empty, and duplicate rows are encoded identically.
    """
    return encode_documents(docs, tokenizer_file(PIECE_MODEL), decode=True)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, releasing each intermediate result once the next is materialized."""
    docs = read_table(spark, data_dir, "documents")
    previous_dfs = []
    with scratch(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, data_dir))
            materialize.release(*previous_dfs)
            previous_dfs = [docs]
        return store(STAGES[-1][1](spark, docs, data_dir))
