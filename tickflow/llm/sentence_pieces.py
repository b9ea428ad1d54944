"""SentencePiece encoding over deduplicated chunks, and decoding.

SentencePiece replaces each space with a marker and prepends one to the text. If no piece contains a marker after
a non-marker character, pieces never span word boundaries, so a text's token ids are the concatenated ids of its
*chunks* (a run of markers plus the following word).

1. Each batch of documents is dictionary-encoded and stored as its distinct chunks plus indices into them.
2. The distinct chunks are hash-partitioned into buckets, so a frequent chunk is shuffled only once per batch.
   Each bucket tokenizes its distinct chunks once and returns the ids to each batch in request order.
3. The responses are joined to the stored batches, which are not shuffled, and the ids are gathered by index.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType
from sentencepiece import SentencePieceProcessor

from tickflow.llm.arrays import (
    SLICE_BYTES,
    Spans,
    Texts,
    run_start_mask,
    dictionary_encode,
    gather_texts,
    lengths_to_offsets,
    to_single_list_array,
    chunk_ranges,
    run_offsets,
    iter_single_rows,
    slice_batches,
)
from tickflow.llm.blocks import bucket_count
from tickflow.llm.corpus import (
    named,
    passthrough_columns,
    store,
    text_bytes,
    with_computed_columns,
)
from tickflow.llm.hashing import scale_to_range, word_hashes
from tickflow.session import with_settings

MARKER = "▁"
_BATCH_BYTES = 12 * 1024 * 1024
_BYTES_PER_CHUNK = 12
_CALL_SIZE = 20_000
_IDS_AT_ONCE = 200_000
_NORMALIZATION_PROBE = "  A  ｂ\tﬁ\n ë\x01  c "


def encode_documents(
    docs: DataFrame,
    model_path: str | os.PathLike,
    decode: bool = False,
    batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Tokenize ``docs``, replacing ``text`` with ``n_tokens``, ``ids`` and, if ``decode`` is set, ``decoded``.

    ``ids`` holds the SentencePiece token ids, wrapped in BOS and EOS, as little-endian unsigned 32-bit
    integers. Null or empty text yields only BOS and EOS, and duplicate rows are encoded identically. A task
    holds ``batch_bytes`` of text at a time, or a single longer text. Models that normalize text, or whose
    pieces span whitespace markers, are rejected.
    """
    spark = docs.sparkSession
    model = Path(model_path).read_bytes()
    _check_chunks_are_independent(_load(model))
    result_schema = StructType.fromDDL(
        "n_tokens long, ids binary" + ", decoded string" * decode
    )
    passthrough = passthrough_columns(docs, ["text", *result_schema.names])
    input_df = docs.select(
        text_bytes(),
        *[named(name).alias(f"kept_{i}") for i, name in enumerate(passthrough)],
    )
    row_fields = StructType.fromDDL("n_chunks long").fields + input_df.schema.fields[1:]
    batch_schema = StructType.fromDDL("chunks binary, n_bytes long, places binary").add(
        "rows", ArrayType(StructType(row_fields))
    )
    with with_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(batch_bytes)}
    ):
        chunked = input_df.mapInArrow(
            _dictionary_encode_batches, batch_schema.toNullable()
        ).withColumn("batch", monotonically_increasing_id())
        batches = store(chunked, bucket_by="batch")

    def encode_bucket(requests: pa.Table) -> pa.Table:
        chunks, indices = dictionary_encode(
            [_unpack_strings(block).arrow() for block in requests["chunks"]]
        )
        ids = _segment(chunks, _load(model))
        return requests.drop_columns("chunks").append_column(
            "ids", [[_pack_strings(ids.take(idx)) for idx in indices]]
        )

    buckets = bucket_count(
        spark, (batches.agg(F.sum("n_bytes")).first()[0] or 0) / _BYTES_PER_CHUNK
    )
    responses = (
        batches.select("batch", "chunks")
        .mapInArrow(
            partial(_build_encode_requests, buckets),
            "batch long, bucket long, chunks binary",
        )
        .repartition(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(encode_bucket, "batch long, bucket long, ids binary")
        .groupBy("batch")
        .agg(sort_array(collect_list(struct("bucket", "ids")))["ids"].alias("answers"))
    )
    schema = StructType(
        [*docs.select(*map(named, passthrough)).schema.fields, *result_schema.fields]
    ).toNullable()
    assemble = partial(_assemble_documents, model, buckets, schema.names, decode)
    return batches.join(responses, "batch", "left").mapInArrow(assemble, schema)


def decode_documents(encoded: DataFrame, model_path: str | os.PathLike) -> DataFrame:
    """Replace ``ids`` with the ``text`` decoded by SentencePiece. Null ids decode to an empty string."""
    model = Path(model_path).read_bytes()

    def decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.RecordBatch, list]]:
        processor = _load(model)
        for batch_slice, ids in slice_batches(batches):
            yield batch_slice, [_decode_ids(ids, processor)]

    passthrough = [
        named(name) for name in passthrough_columns(encoded, ["ids", "text"])
    ]
    return with_computed_columns(
        encoded, [coalesce("ids", lit(b""))], decode, "text string", passthrough
    )


def _load(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _check_chunks_are_independent(processor: SentencePieceProcessor) -> None:
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
        raise ValueError("The model has pieces that cross a white-space marker.")
    if processor.normalize(
        _NORMALIZATION_PROBE
    ) != MARKER + _NORMALIZATION_PROBE.replace(" ", MARKER):
        raise ValueError(
            "The model must put a marker before a text and change nothing else but spaces."
        )


def _split_into_chunks(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Return all chunks, with markers replaced by spaces, and each text's offset into the chunk array."""
    normalized = Texts.of(pc.replace_substring(texts.arrow(), MARKER, " "))
    non_empty = np.diff(normalized.offsets) > 0
    data = np.insert(normalized.data, normalized.offsets[:-1][non_empty], ord(" "))
    offsets = normalized.offsets + lengths_to_offsets(non_empty)
    is_chunk_start = data == ord(" ")
    is_chunk_start[1:] &= data[:-1] != ord(" ")
    is_chunk_start[offsets[:-1][non_empty]] = True
    bounds = run_offsets(is_chunk_start)
    return Texts(data, bounds).arrow(), np.searchsorted(bounds, offsets)


def _segment(chunks: pa.Array, processor: SentencePieceProcessor) -> pa.Array:
    """Return each chunk's token ids as bytes. SentencePiece adds the leading marker unless the input is empty."""
    marker_only = [processor.piece_to_id(MARKER)]
    id_arrays = [pa.array([], pa.binary())]
    for start in range(0, len(chunks), _CALL_SIZE):
        words = [
            chunk[1:].decode(errors="replace")
            for chunk in chunks.slice(start, _CALL_SIZE).to_numpy(False)
        ]
        ids = [
            word_ids or marker_only
            for word_ids in processor.encode(words, num_threads=1)
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), "<u4")
        id_arrays.append(
            Texts(
                flat_ids.view(np.uint8), 4 * lengths_to_offsets(list(map(len, ids)))
            ).arrow()
        )
    return pa.concat_arrays(id_arrays)


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Transpose 32-bit integers into byte planes, least significant first, to improve compression."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: pa.Buffer) -> np.ndarray:
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<u4")
        .astype(np.int64)
    )


def _pack_strings(values: pa.Array) -> bytes:
    """Pack byte strings into one zstd block. Spark's shuffle compression would leave it nearly twice as large."""
    texts = Texts.of(values)
    codec = pa.Codec("zstd", 3)
    lengths, data = (
        codec.compress(part, asbytes=True)
        for part in (_to_byte_planes(np.diff(texts.offsets)), texts.data)
    )
    return (
        np.array([len(values), len(texts.data), len(lengths)], "<u4").tobytes()
        + lengths
        + data
    )


def _unpack_strings(block: pa.BinaryScalar) -> Texts:
    header = block.as_buffer()[:12]
    body = block.as_buffer()[12:]
    count, size, data_start = np.frombuffer(header, "<u4").tolist()
    lengths = pa.decompress(body[:data_start], 4 * count, "zstd")
    data = pa.decompress(body[data_start:], size, "zstd")
    return Texts(
        np.frombuffer(data, np.uint8), lengths_to_offsets(_from_byte_planes(lengths))
    )


def _pack_chunk_indices(places: np.ndarray) -> bytes:
    """Serialize chunk indices. They are assigned in first-seen order, so a first occurrence can be stored as 0."""
    return _to_byte_planes(
        np.where(run_start_mask(np.maximum.accumulate(places)), 0, places + 1)
    )


def _unpack_chunk_indices(block: pa.BinaryScalar) -> np.ndarray:
    codes = _from_byte_planes(block.as_buffer())
    return np.where(codes == 0, np.cumsum(codes == 0), codes) - 1


def _dictionary_encode_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        parts = [_split_into_chunks(texts) for _, texts in slice_batches([batch])]
        chunks, indices = dictionary_encode([part_chunks for part_chunks, _ in parts])
        indices = np.concatenate(indices)
        counts = np.concatenate([np.diff(offsets) for _, offsets in parts])
        rows = pa.StructArray.from_arrays(
            [counts, *batch.columns[1:]], ["n_chunks", *batch.schema.names[1:]]
        )
        columns = {
            "chunks": _pack_strings(chunks),
            "n_bytes": chunks.nbytes,
            "places": _pack_chunk_indices(indices),
        }
        yield pa.record_batch(
            {name: [value] for name, value in columns.items()}
            | {"rows": to_single_list_array(rows)}
        )


def _order_by_bucket(chunks: Texts, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort chunks by hash bucket (the request order), and the sorted bucket ids."""
    bucket_ids = scale_to_range(
        word_hashes(
            chunks, Spans(chunks.offsets[:-1], chunks.offsets[1:], chunks.offsets)
        ),
        buckets,
    )
    order = np.argsort(bucket_ids, kind="stable")
    return order, bucket_ids[order]


def _build_encode_requests(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in iter_single_rows(batches):
        chunks = _unpack_strings(row["chunks"][0])
        order, bucket_ids = _order_by_bucket(chunks, buckets)
        bounds, sorted_chunks = run_offsets(
            run_start_mask(bucket_ids)
        ), chunks.arrow().take(order)
        blocks = pa.array(
            [
                _pack_strings(sorted_chunks[start:stop])
                for start, stop in pairwise(bounds)
            ],
            pa.binary(),
        )
        batch_ids = np.full(len(blocks), row["batch"][0].as_py())
        yield pa.record_batch(
            {"batch": batch_ids, "bucket": bucket_ids[bounds[:-1]], "chunks": blocks}
        )


def _assemble_documents(
    model: bytes,
    buckets: int,
    names: list[str],
    decode: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    processor = _load(model)
    for row in iter_single_rows(batches):
        responses = [
            pa.array([], pa.binary()),
            *(_unpack_strings(block).arrow() for block in row["answers"].flatten()),
        ]
        order, _ = _order_by_bucket(_unpack_strings(row["chunks"][0]), buckets)
        ids_by_chunk = Texts.of(pa.concat_arrays(responses).take(np.argsort(order)))
        counts, *passthrough = row["rows"].flatten().flatten()
        indices = _unpack_chunk_indices(row["places"][0])
        offsets = lengths_to_offsets(counts.to_numpy())
        for start, stop in chunk_ranges(offsets, SLICE_BYTES // _BYTES_PER_CHUNK):
            bounds = offsets[start : stop + 1]
            ids = _add_bos_eos(
                gather_texts(
                    ids_by_chunk, indices[bounds[0] : bounds[-1]], bounds - bounds[0]
                ),
                processor,
            )
            results = [
                np.diff(ids.offsets) // 4,
                ids.arrow(),
                *([_decode_ids(ids, processor)] if decode else []),
            ]
            yield pa.RecordBatch.from_arrays(
                [*(column[start:stop] for column in passthrough), *results], names
            )


def _add_bos_eos(ids: Texts, processor: SentencePieceProcessor) -> Texts:
    """Wrap each text's token ids in the BOS and EOS ids."""
    count = len(ids.offsets) - 1
    special_ids = np.tile([processor.bos_id(), processor.eos_id()], count)
    flat_ids = np.insert(
        ids.data.view("<u4"), np.repeat(ids.offsets // 4, 2)[1:-1], special_ids
    )
    return Texts(flat_ids.view(np.uint8), ids.offsets + 8 * np.arange(count + 1))


def _decode_ids(ids: Texts, processor: SentencePieceProcessor) -> pa.Array:
    sequences = np.split(ids.data.view("<u4"), ids.offsets[1:-1] // 4)
    texts = [
        b"".join(part.encode() for part in _iter_decoded_parts(sequence, processor))
        for sequence in sequences
    ]
    return pa.array(texts, pa.binary()).view(pa.string())


def _iter_decoded_parts(
    ids: np.ndarray, processor: SentencePieceProcessor
) -> Iterator[str]:
    """Decode a text in bounded-size parts. Later parts get a dummy prefix token to preserve their leading space."""
    start, prefix = 0, [processor.unk_id()]
    while start < len(ids):
        stop = start + _IDS_AT_ONCE
        while stop < len(ids) and _is_unsafe_split(
            int(ids[stop - 1]), int(ids[stop]), processor
        ):
            stop += 1
        part = ids[start:stop].tolist()
        yield (
            processor.decode(prefix + part).removeprefix(processor.decode(prefix))
            if start
            else processor.decode(part)
        )
        start = stop


def _is_unsafe_split(
    prev_id: int, next_id: int, processor: SentencePieceProcessor
) -> bool:
    """Return whether splitting between two token ids could change the decoded text.

    After a control token the text may not have started yet, and 0x80 to 0xBF are UTF-8 continuation bytes.
    """
    is_continuation = (
        processor.is_byte(next_id)
        and "<0x80>" <= processor.id_to_piece(next_id) <= "<0xBF>"
    )
    return is_continuation or processor.is_control(prev_id)
