"""Read and write token ids as Simple-8b files, ordered by document id.

A folder contains ``.s8b`` files and ``manifest``, a Parquet table with each ``file``, its ``start`` (the
token count of all preceding files), ``n_tokens`` and ``n_docs``. Only files in the manifest are valid:
each task attempt writes unique file names and Spark commits the manifest once, so a lost executor cannot
leave a partial result.

A file is a sequence of little-endian 64-bit fields: the magic number ``SIMPLE8B``; the counts of documents,
block offsets, escapes and words; three per-document arrays (id, null flag and token count); then the
``simple8b`` block offsets, escapes and words.
"""

import json
import os
import string
import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from tokenizers import Tokenizer

from tickflow.llm import simple8b
from tickflow.llm.arrays import (
    TABLE_BYTES,
    Texts,
    dictionary_encode,
    gather_texts,
    lengths_to_offsets,
    chunk_ranges,
    slice_batches,
)
from tickflow.llm.corpus import key_columns, store, text_bytes
from tickflow.llm.tokenizer_traits import PLAIN_ENDINGS, TokenizerTraits, infer_traits
from tickflow.sources.folders import Location

MAGIC = int.from_bytes(b"SIMPLE8B", "little")
_WORDS_PER_CALL = 2000
_TOKENS_PER_BATCH = 256 * simple8b.BLOCK
_PLAIN_WORD = f"^[A-Za-z]+[{PLAIN_ENDINGS}]?$"


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str | os.PathLike, end_id: int
) -> DataFrame:
    """Tokenize the documents, write them to a new ``folder`` and return its manifest.

    Each text is encoded without special tokens and terminated with ``end_id``, so a null or empty text
    yields only ``end_id``. Null document ids sort last, and duplicate rows are preserved. If the tokenizer
    discards whitespace, each distinct word is encoded only once per batch.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    if target.exists():
        raise FileExistsError(f"{folder} already exists.")
    target.make_folder()
    root = target.absolute
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    traits = infer_traits(json.loads(tokenizer_json))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        partition_id = TaskContext.get().partitionId()
        for file_index, (batch, _) in enumerate(slice_batches(batches, TABLE_BYTES)):
            token_ids, lengths = _encode(batch, tokenizer, traits, end_id)
            name = f"{partition_id:06d}-{file_index:06d}-{uuid.uuid4().hex}.s8b"
            _write_file(root, name, batch["doc_id"], lengths, token_ids)
            yield pa.record_batch(
                {"file": [name], "n_tokens": [len(token_ids)], "n_docs": [len(lengths)]}
            )

    texts = docs.select(
        text_bytes().alias("text"), col("doc_id").cast("long"), *key_columns()
    )
    # The source partition id is only a salt that spreads heavily duplicated rows across tasks.
    partitioned = texts.withColumn("origin", spark_partition_id()).repartitionByRange(
        "doc", "tag", "origin"
    )
    ordered = partitioned.sortWithinPartitions("doc", "tag").select("text", "doc_id")
    files = store(
        ordered.mapInArrow(write_partition, "file string, n_tokens long, n_docs long")
    )
    _with_start_offsets(files).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    root = Location(spark, folder).absolute

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            doc_ids, lengths, packed = _read_file(root, entry["file"])
            offsets = lengths_to_offsets(lengths)
            for start, stop in chunk_ranges(offsets, _TOKENS_PER_BATCH):
                bounds = offsets[start : stop + 1]
                first_block, n_skipped = divmod(bounds[0], simple8b.BLOCK)
                values = simple8b.decode(
                    packed, first_block, bounds[-1] // simple8b.BLOCK + 1
                )
                token_ids = values[
                    n_skipped : n_skipped + bounds[-1] - bounds[0]
                ].astype("<u4")
                columns = {
                    "doc_id": doc_ids[start:stop],
                    "start": entry["start"] + bounds[:-1],
                }
                token_bytes = Texts(
                    token_ids.view(np.uint8), 4 * (bounds - bounds[0])
                ).arrow()
                yield pa.record_batch(
                    columns | {"n_tokens": lengths[start:stop], "ids": token_bytes}
                )

    manifest = spark.read.parquet(f"{folder}/manifest")
    n_partitions = max(manifest.count() // 4, spark.sparkContext.defaultParallelism)
    return manifest.repartition(n_partitions).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _with_start_offsets(files: DataFrame) -> DataFrame:
    """Add each file's ``start`` token offset as a running total.

    File names sort in document order. The unpartitioned window sees only one small row per file.
    """
    return files.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    )


def _encode(
    batch: pa.RecordBatch, tokenizer: Tokenizer, traits: TokenizerTraits, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all rows and the token count of each row."""
    chunks = [texts for _, texts in slice_batches([batch])]
    if traits.by_word:
        chunks = [texts.word_array() for texts in chunks]
        words, word_indices = dictionary_encode([words for words, _ in chunks])
        lookup_table = (
            _encode_words if traits.plain_words else _encode_words_with_preprocessing
        )(words, tokenizer)
        encoded = [
            gather_texts(lookup_table, indices, offsets)
            for (_, offsets), indices in zip(chunks, word_indices)
        ]
    else:
        encoded = [_encode_texts(texts.arrow(), tokenizer) for texts in chunks]
    token_ids = [
        np.insert(chunk.data.view("<u4"), chunk.offsets[1:] // 4, end_id)
        for chunk in encoded
    ]
    return np.concatenate(token_ids), np.concatenate(
        [np.diff(chunk.offsets) // 4 + 1 for chunk in encoded]
    )


def _decode_strings(values: pa.Array) -> list[str]:
    return [value.decode(errors="replace") for value in values.to_numpy(False)]


def _flatten_ids(token_ids: list[list[int]]) -> Texts:
    return Texts(
        np.fromiter(chain.from_iterable(token_ids), "<u4").view(np.uint8),
        4 * lengths_to_offsets(list(map(len, token_ids))),
    )


def _encode_texts(texts: pa.Array, tokenizer: Tokenizer) -> Texts:
    return _flatten_ids(
        [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in _decode_strings(texts)
        ]
    )


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> Texts:
    """Encode distinct words. Plain words skip preprocessing, which costs more than the tokenizer model itself."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(False)
    plain_words = words.filter(is_plain).cast(pa.string())
    pieces = [
        pc.ascii_lower(pc.ascii_rtrim(plain_words, PLAIN_ENDINGS)),
        pc.ascii_ltrim(plain_words, string.ascii_letters),
    ]
    distinct_pieces, piece_indices = dictionary_encode(
        [part.cast(pa.binary()) for part in pieces]
    )
    piece_ids = [pa.array([], pa.binary())]
    for start in range(0, len(distinct_pieces), _WORDS_PER_CALL):
        token_lists = map(
            tokenizer.model.tokenize,
            _decode_strings(distinct_pieces.slice(start, _WORDS_PER_CALL)),
        )
        piece_ids.append(
            _flatten_ids(
                [[token.id for token in tokens] for tokens in token_lists]
            ).arrow()
        )
    indices_and_offsets = np.column_stack(piece_indices).ravel(), 2 * np.arange(
        len(plain_words) + 1
    )
    encoded = [
        gather_texts(Texts.of(pa.concat_arrays(piece_ids)), *indices_and_offsets),
        _encode_words_with_preprocessing(words.filter(~is_plain), tokenizer),
    ]
    order = (
        np.where(is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain))
        - 1
    )
    return Texts.of(pa.concat_arrays([part.arrow() for part in encoded]).take(order))


def _encode_words_with_preprocessing(words: pa.Array, tokenizer: Tokenizer) -> Texts:
    token_ids = [np.zeros(0, "<u4")]
    lengths = [np.zeros(0, np.int64)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = _decode_strings(words.slice(start, _WORDS_PER_CALL))
        encoded = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        token_ids.append(np.array(encoded.ids, "<u4"))
        lengths.append(
            np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(chunk))
        )
    return Texts(
        np.concatenate(token_ids).view(np.uint8),
        4 * lengths_to_offsets(np.concatenate(lengths)),
    )


def _resolve_path(root: str, name: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, host, path, *_ = urlsplit(root)
    filesystem, folder = pyarrow.fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{host}{quote(path)}"
    )
    return filesystem, f"{folder}/{name}"


def _write_file(
    root: str, name: str, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
) -> None:
    chunks = [
        simple8b.encode(token_ids[start : start + _TOKENS_PER_BATCH])
        for start in range(0, len(token_ids), _TOKENS_PER_BATCH)
    ]
    # Token ids fit in 32 bits, so these chunks have no escapes to reindex.
    block_offsets = lengths_to_offsets(
        np.concatenate([np.diff(chunk.block_offsets) for chunk in chunks])
    )
    header = [MAGIC, len(lengths), len(block_offsets), 0, block_offsets[-1]]
    index = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(False),
        lengths,
        block_offsets,
    ]
    filesystem, path = _resolve_path(root, name)
    with filesystem.open_output_stream(path, compression=None) as stream:
        for field in (np.array(header), *index, *(chunk.words for chunk in chunks)):
            stream.write(field.astype("<u8"))


def _read_file(
    root: str, name: str
) -> tuple[pa.Array, np.ndarray, simple8b.PackedValues]:
    filesystem, path = _resolve_path(root, name)
    with filesystem.open_input_stream(path, compression=None) as stream:
        fields = np.frombuffer(stream.read(), "<u8")
    magic, n_docs, *counts = fields[:5].tolist()
    bounds = lengths_to_offsets([5, n_docs, n_docs, n_docs, *counts])
    if magic != MAGIC or bounds[-1] != len(fields):
        raise ValueError(f"{name} is not a whole token file.")
    doc_ids, is_null, lengths, block_offsets, escapes, words = np.split(
        fields, bounds[1:-1]
    )[1:]
    packed = simple8b.PackedValues(words, block_offsets.astype(np.int64), escapes)
    return (
        pa.array(doc_ids.astype(np.int64), mask=is_null > 0),
        lengths.astype(np.int64),
        packed,
    )
