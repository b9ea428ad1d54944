"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so there is no hash ring or lookup table to
maintain. Adding a shard moves an even share of the rows to it and leaves all other assignments unchanged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from tickflow.llm.corpus import named, passthrough_columns, store
from tickflow.session import broadcast_if_small

# The multiplier of the published algorithm's linear congruential generator.
_MULTIPLIER = 2862933555777941757
# monotonically_increasing_id() stores the row number within a partition in the low 33 bits.
_ROW_BITS = 33


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each unsigned 64-bit key. Vectorized, with about ln(``n_shards``) jumps per key."""
    shards = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        keys = keys * np.uint64(_MULTIPLIER) + np.uint64(1)
        targets = (shards[active] + 1) * (2.0**31 / ((keys >> 33) + 1))
        in_range = targets < n_shards
        active, keys = active[in_range], keys[in_range]
        shards[active] = targets[in_range]
    return shards


def jump_shard(key: Column, n_shards: int) -> Column:
    """Map a key of any type to a shard from 0 to ``n_shards`` - 1. All null keys map to the same shard."""
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")

    @arrow_udf("int")
    def hash_to_shard(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), n_shards))

    return hash_to_shard(xxhash64(key))


def assign_shards(
    df: DataFrame, n_shards: int, key: str = "doc_id", ties: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based row index within each shard.

    Slots are ordered by key hash, giving each shard a deterministic pseudo-random order. Equal keys, including
    nulls, share a shard and use the ``ties`` columns as tiebreakers. Duplicate rows get separate slots. Rows are
    range-partitioned, sorted and indexed using per-partition counts, so no task has to hold a whole shard or key.
    """
    tiebreakers = {f"tie_{i}": named(name) for i, name in enumerate((key, *ties))}
    sharded = df.select(
        struct(*map(named, passthrough_columns(df, ["shard", "slot"]))).alias("row"),
        jump_shard(named(key), n_shards).alias("shard"),
        xxhash64(named(key)).alias("draw"),
        *[column.alias(name) for name, column in tiebreakers.items()],
        spark_partition_id().alias("origin"),
    )
    sort_columns = sharded.columns[1:]
    sorted_df = sharded.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    indexed = store(
        sorted_df.select("row", "shard", monotonically_increasing_id().alias("number"))
    )
    indexed = indexed.withColumn("range", shiftright("number", _ROW_BITS))

    # Range partitions are contiguous, so this has fewer rows than the partition count plus the shard count.
    counts = indexed.groupBy("shard", "range").agg(
        count("*").alias("n"), F.min("number").alias("first")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("shard").orderBy("range")
    ) - col("n")
    offsets = store(
        counts.select("shard", "range", (preceding_count - col("first")).alias("shift"))
    )
    with_offsets = indexed.join(broadcast_if_small(offsets), ["shard", "range"])
    return with_offsets.select(
        "row.*", "shard", (col("number") + col("shift")).alias("slot")
    )


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write ``df`` as Parquet to a new directory, with one ``shard=N`` partition per non-empty shard.

    Rows with equal keys are ordered by a hash of their atomic-type columns.
    """
    atomic_columns = [
        named(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    sharded = assign_shards(
        df.withColumn("slot", xxhash64(named(key), *atomic_columns)),
        n_shards,
        key,
        ties=("slot",),
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
