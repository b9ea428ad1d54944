"""Shuffle billions of small fixed-width records by packing them into one binary block per task batch and bucket.

For records this small, Spark's per-row overhead dominates both size and processing time. Spark still
partitions and shuffles the blocks; each bucket is then processed as a single NumPy array.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickflow.llm.arrays import Texts, run_start_mask, run_offsets
from tickflow.llm.corpus import shuffle_partitions

BLOCKS_SCHEMA = "bucket long, block binary"
BATCH_RECORDS = 300_000


def bucket_count(spark: SparkSession, num_records: float) -> int:
    """Return a bucket count large enough to bound bucket size and fill the shuffle partitions evenly."""
    return max(4 * shuffle_partitions(spark), int(num_records // BATCH_RECORDS) + 1)


def make_records(layout: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from ``fields``. The first must be an array; omitted fields are zero-filled."""
    records = np.zeros(len(next(iter(fields.values()))), layout)
    for name, values in fields.items():
        records[name] = values
    return records


def coalesce_batches(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small record arrays into batches large enough to aggregate efficiently."""
    buffer, num_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        num_buffered += len(array)
        if num_buffered >= BATCH_RECORDS:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer)


def scatter(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``BLOCKS_SCHEMA`` row per non-empty bucket."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order]
    offsets = run_offsets(run_start_mask(bucket_ids))
    blocks = Texts(records.take(order).view(np.uint8), offsets * records.itemsize)
    return pa.record_batch(
        [pa.array(bucket_ids[offsets[:-1]], pa.int64()), blocks.arrow()],
        ["bucket", "block"],
    )


def per_bucket(
    blocks: DataFrame, layout: np.dtype, reduce: Callable, schema: str
) -> DataFrame:
    """Apply ``reduce`` to each bucket's records and return the resulting columns as a DataFrame."""

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        return pa.table(
            reduce(Texts.of(bucket["block"].combine_chunks()).data.view(layout))
        )

    return blocks.groupBy("bucket").applyInArrow(reduce_bucket, schema)


def reduce_and_scatter(
    blocks: DataFrame, layout: np.dtype, reduce: Callable, partitioner: Callable
) -> DataFrame:
    """Apply ``reduce`` to each bucket and pack the output into ``BLOCKS_SCHEMA`` rows, bucketed by ``partitioner``.

    Each task coalesces its reduced buckets before scattering, to avoid one block per source/target bucket pair.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in coalesce_batches(
            map(reduce, _iter_bucket_records(batches, layout))
        ):
            yield scatter(records, partitioner(records))

    return (
        blocks.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(process_partition, BLOCKS_SCHEMA)
    )


def _iter_bucket_records(
    batches: Iterator[pa.RecordBatch], layout: np.dtype
) -> Iterator[np.ndarray]:
    """Yield one record array per bucket. The input blocks must be sorted by bucket."""
    runs = (
        (batch["bucket"][start].as_py(), Texts.of(batch["block"][start:stop]).data)
        for batch in batches
        for start, stop in pairwise(
            run_offsets(run_start_mask(batch["bucket"].to_numpy())).tolist()
        )
    )
    for _, bucket_runs in groupby(runs, itemgetter(0)):
        yield np.concatenate([data for _, data in bucket_runs]).view(layout)
