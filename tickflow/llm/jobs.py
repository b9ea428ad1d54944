"""Jobs that run each corpus operator on a full table, reporting counts and hashes instead of raw text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from tickflow.llm.byte_dedup import remove_repeated_bytes
from tickflow.llm.corpus import read_table, text_bytes, tokenizer_file
from tickflow.llm.decontamination import find_contamination
from tickflow.llm.jaccard_join import near_duplicate_groups
from tickflow.llm.lexical_search import build_index, search
from tickflow.llm.main_text import extract_main_text, fit_weights, label_by_markup
from tickflow.llm.quality_rules import evaluate_quality
from tickflow.llm.sentence_pieces import encode_documents
from tickflow.llm.sharding import assign_shards, jump_shard
from tickflow.llm.simhash import simhash_groups
from tickflow.llm.token_counts import count_tokens, load_word_pieces
from tickflow.llm.token_files import read_token_files, write_token_files
from tickflow.llm.word_dedup import remove_repeated_words
from tickflow.session import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SHARDS = 40
ROW_OVERHEAD_BYTES = 16

BEST_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL SELECT false, item_id, text FROM benchmark
),
terms AS (
    SELECT is_document, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS n,
           count(*) OVER (PARTITION BY term) AS df, count(DISTINCT id) OVER () AS n_documents,
           sum(count(*)) OVER () AS n_terms
    FROM terms
    WHERE is_document
    GROUP BY id, term
),
scores AS (
    SELECT id AS item_id, doc_id,
           sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * n_documents) // n_terms))))::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM terms WHERE NOT is_document) JOIN postings USING (term)
    GROUP BY id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
"""


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and return removal stats per document."""
    deduped_df = remove_repeated_bytes(_documents(spark, data_dir), min_length=100)
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        _sha256("kept").alias("kept_sha256"),
    )


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, keeping the first occurrence, and return removal stats per document."""
    deduped_df = remove_repeated_words(_documents(spark, data_dir), window=20)
    normalized_text = trim(regexp_replace("kept", r"\s{2,}|[\x09-\x0D]", " "))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return near_duplicate_groups(_documents(spark, data_dir), threshold=0.8, width=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on a sample labelled from its own markup."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(
        pages_df, fit_weights(label_by_markup(pages_df, sample_size=2000))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each benchmark item with the documents that contain at least 80% of its five-word shingles."""
    return find_contamination(
        _documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        0.8,
        width=5,
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all token ids to Simple-8b files, then read them back and summarize each document."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        _documents(spark, data_dir),
        output_dir,
        tokenizer_file(WORD_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using greedy word-piece tokenization."""
    return count_tokens(
        _documents(spark, data_dir),
        load_word_pieces(tokenizer_file(PIECE_MODEL, tokenizer_dir)),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words").alias(
        "base_failed"
    )
    return evaluate_quality(_documents(spark, data_dir), report=metrics).select(
        "doc_id", *metrics, base_failed, "kept"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards, and report its shard after scaling to 41."""
    size = (length(text_bytes()).cast("long") + ROW_OVERHEAD_BYTES).alias("size")
    metadata_df = _documents(spark, data_dir).select(
        "doc_id", size, crc32(text_bytes()).alias("text_crc32")
    )
    grown_shard = jump_shard(col("doc_id"), SHARDS + 1).alias("grown_shard")
    sharded_df = assign_shards(metadata_df, SHARDS, ties=("text_crc32", "size"))
    return sharded_df.select(
        *metadata_df.columns, lit("key").alias("law"), "shard", "slot", grown_shard
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return hashes of the ids and the decoded text."""
    encoded_df = encode_documents(
        _documents(spark, data_dir),
        tokenizer_file(PIECE_MODEL, tokenizer_dir),
        decode=True,
    )
    digests = _sha256("ids").alias("ids_sha256"), _sha256("decoded").alias(
        "decoded_sha256"
    )
    return encoded_df.select("doc_id", "n_tokens", *digests)


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHash fingerprints over three-word shingles and cluster them with a maximum Hamming distance of 2."""
    groups_df = simhash_groups(_documents(spark, data_dir), max_distance=2, width=3)
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    return search(
        build_index(_documents(spark, data_dir)),
        read_table(spark, data_dir, "benchmark"),
        k=50,
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(column: Column | str) -> Column:
    return sha2(column, 256)
