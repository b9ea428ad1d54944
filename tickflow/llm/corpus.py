"""Shared Spark utilities for corpus operators: document keys, sampling and materialized intermediate tables."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    ifnull,
    lit,
    pmod,
    sha2,
    shiftleft,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickflow.session import new_scratch_path, with_settings
from tickflow.sources.folders import Location

KEY_COLUMNS = ["doc", "tag", "seal"]
KEY_SCHEMA = "doc long, tag long, seal long"
MAX_ID = 2**63 - 1
_MAX_BUCKETS = 100_000
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def key_columns() -> list[Column]:
    """Build the non-null :data:`KEY_COLUMNS`, which identify a document and define the corpus sort order.

    ``tag`` and ``seal`` hold the first 124 bits of the text's SHA-256, prefixed with a bit that flags a null id.
    """
    digest = sha2(text_bytes(), 256)
    doc_id = col("doc_id").cast("long")
    hex_parts = digest.substr(1, 15), digest.substr(16, 16)
    hash_high, hash_low = (
        ifnull(conv(digits, 16, -10).cast("long"), lit(0)) for digits in hex_parts
    )
    hash_high += shiftleft(doc_id.isNull().cast("long"), 60)
    return [
        ifnull(doc_id, lit(MAX_ID)).alias("doc"),
        hash_high.alias("tag"),
        hash_low.alias("seal"),
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the key columns and a ``row`` struct that nests the input columns to avoid name collisions."""
    return docs.select(*key_columns(), struct(*map(named, docs.columns)).alias("row"))


def passthrough_columns(rows: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names of ``rows`` that are not in ``excluded``, ignoring case."""
    excluded = {name.lower() for name in excluded}
    return [name for name in rows.columns if name.lower() not in excluded]


def with_computed_columns(
    rows: DataFrame,
    input_cols: Iterable[Column],
    compute: Callable[
        [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, list]]
    ],
    result_ddl: str,
    passthrough_cols: list[Column] | None = None,
) -> DataFrame:
    """Add the columns declared in ``result_ddl`` to ``rows``, computing them with ``mapInArrow``.

    ``compute`` receives batches whose leading columns are ``input_cols`` and yields consecutive slices of
    them, each paired with its result arrays. ``passthrough_cols`` are the columns to retain, by default all
    except ``text`` and any that a result column replaces.
    """
    result_schema = StructType.fromDDL(result_ddl)
    if passthrough_cols is None:
        passthrough_cols = [
            named(name)
            for name in passthrough_columns(rows, ["text", *result_schema.names])
        ]
    input_cols = [column.alias(f"input_{i}") for i, column in enumerate(input_cols)]
    passthrough_schema = rows.select(*passthrough_cols).schema
    input_df = rows.select(
        *input_cols,
        *[column.alias(f"kept_{i}") for i, column in enumerate(passthrough_cols)],
    )
    output_schema = StructType([*passthrough_schema.fields, *result_schema.fields])
    n_inputs = len(input_cols)
    output_names = output_schema.names

    def append_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, arrays in compute(batches):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[n_inputs:], *arrays], output_names
            )

    return input_df.mapInArrow(append_results, output_schema)


def bounded_sample(rows: DataFrame, size: int, column: str) -> DataFrame:
    """Sample at most ``size`` values of ``column`` by hash, so the result is independent of partitioning."""
    sample_hash = pmod(xxhash64(column), lit(2**62))
    fraction = min(1.0, 2 * size / max(rows.count(), 1))
    return (
        rows.select(column)
        .filter(sample_hash < int(fraction * 2**62))
        .orderBy(sample_hash)
        .limit(size)
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit Arrow batches to a few megabytes to reduce off-heap memory usage."""
    return with_settings(spark, _SMALL_BATCH_CONF)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt_column(spark: SparkSession, *columns: str) -> Column:
    """Hash ``columns`` into a salt for spreading hot keys, with as many values as there are shuffle partitions."""
    return pmod(xxhash64(*columns), lit(shuffle_partitions(spark)))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    by: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join materialized, possibly skewed ``rows`` to ``lookup``, which has few rows per join key.

    ``rows`` is salted on the ``by`` columns, and lookup rows are replicated only to the salts that occur for their key.
    """
    salted_rows = rows.withColumn("share", salt_column(rows.sparkSession, *by))
    salted_lookup = salted_rows.select(*keys, "share").distinct().join(lookup, keys)
    return salted_rows.join(salted_lookup, [*keys, "share"], how).drop("share")


def store(rows: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` to a new directory in shared scratch storage and read them back.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately. Joins on the
    ``bucket_by`` column don't shuffle it.
    """
    return _write(rows, new_scratch_path(rows.sparkSession, "corpus"), bucket_by)


def _write(rows: DataFrame, path: str, bucket_by: str | None) -> DataFrame:
    spark = rows.sparkSession
    writer = rows.write.format("parquet").options(path=path, compression="zstd")
    with with_settings(spark, _SHUFFLE_CLEANUP_CONF):
        if not bucket_by:
            writer.save()
            return spark.read.schema(rows.schema).parquet(path)
        # Spark only reads bucketing metadata from the catalog. The DataFrame retains it after the table is dropped.
        table_name = f"tickflow_{uuid.uuid4().hex}"
        writer.bucketBy(
            min(shuffle_partitions(spark), _MAX_BUCKETS), bucket_by
        ).saveAsTable(table_name)
    table = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return table


class ScratchStore:
    """Materialize tables like ``store``, in a new scratch directory where each can be deleted after its last use."""

    def __init__(self, spark: SparkSession):
        self.folder = Location(spark, new_scratch_path(spark, "scratch"))
        self._tables: dict[DataFrame, Location] = {}

    def __call__(self, rows: DataFrame, bucket_by: str | None = None) -> DataFrame:
        location = self.folder / uuid.uuid4().hex
        table = _write(rows, location.path, bucket_by)
        self._tables[table] = location
        return table

    def release(self, *tables: DataFrame) -> None:
        for table in tables:
            self._tables.pop(table).remove()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[ScratchStore]:
    """Yield a :class:`ScratchStore` and delete its remaining tables on exit."""
    scratch_store = ScratchStore(spark)
    try:
        yield scratch_store
    finally:
        scratch_store.folder.remove()
