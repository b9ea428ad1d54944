"""Bronze quote snapshot table with schema evolution: each new payload field becomes a column.

A small field registry table lets readers build the schema without scanning the data files.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickflow import schemas
from tickflow.functions.json_text import (
    STRING_MAP_TYPE,
    deduplicate_map_entries,
    quote_fractions,
    with_json_object,
)
from tickflow.plans.lake import Lake
from tickflow.session import cached
from tickflow.sources.bronze import raw_quotes
from tickflow.sources.folders import Location
from tickflow.streaming.bronze import POLL_CADENCE
from tickflow.streaming.sinks import start_writer

MAX_COLUMNS = 10_000

_NAME = "bronze.api_fields"
_FIELD_LIST = "bronze.api_field_list"
_FIELD_PREFIX = "field_"


def encode_field_key(key: str) -> str:
    """Return the column name for a JSON key.

    Column names are case-insensitive, so characters other than lowercase ASCII letters and digits are hex-encoded.
    """
    return _FIELD_PREFIX + re.sub(
        r"[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", key
    )


def decode_field_key(column: str) -> str:
    return re.sub(
        r"_([0-9a-f]+)_",
        lambda match: chr(int(match[1], 16)),
        column.removeprefix(_FIELD_PREFIX),
    )


def _text(value: str) -> str:
    """Return a constant SQL expression for an arbitrary string."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def _path(lake: Lake) -> str:
    return f"{lake.root}/{_NAME.replace('.', '/')}"


def stream_with_fields(
    lake: Lake,
    snapshots: DataFrame,
    every: str | None = POLL_CADENCE,
    max_fields: int | None = None,
    max_columns: int = MAX_COLUMNS,
) -> StreamingQuery:
    """Append snapshots with one string column per top-level payload key.

    Values are stored as strings (nested values as JSON), so no data is lost when a field changes type.
    Each micro-batch writes its own partitions with its own schema: files from earlier batches are never
    rewritten, and a retried batch overwrites only its own output.

    To bound schema growth, fields beyond ``max_columns`` are stored in the ``more_fields`` map.
    A batch with more than ``max_fields`` distinct keys fails the stream before anything is written.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_members = map_from_entries(deduplicate_map_entries(col("members")))
        df = with_json_object(
            raw_quotes(batch_df),
            "members",
            quote_fractions(col("payload")),
            STRING_MAP_TYPE,
        )
        df = df.withColumn("members", deduplicated_members)
        with cached(df), cached(
            df.select(explode(map_keys("members")).alias("field")).distinct()
        ) as keys_df:
            if max_fields is not None and keys_df.count() > max_fields:
                raise ValueError(
                    f"Batch {batch_id} has more than {max_fields} different keys."
                )
            keys, has_overflow = _register_new_fields(
                lake.in_session(batch_df.sparkSession), keys_df, batch_id, max_columns
            )
            field_exprs = [
                f"try_element_at(members, {_text(key)}) AS {encode_field_key(key)}"
                for key in keys
            ]
            if has_overflow:
                keys_sql = (
                    f"CAST(array({', '.join(map(_text, keys))}) AS array<string>)"
                )
                field_exprs.append(
                    f"map_filter(members, (key, value) -> NOT array_contains({keys_sql}, key)) AS more_fields"
                )
            output_df = df.selectExpr(
                "*", *field_exprs, f"{batch_id} AS batch_id"
            ).drop("members")
            writer = output_df.write.format(lake.format).partitionBy(
                "ingest_date", "batch_id"
            )
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
                _path(lake)
            )

    return start_writer(
        snapshots.writeStream.foreachBatch(write_batch), lake, _NAME, every
    )


def _register_new_fields(
    lake: Lake, keys_df: DataFrame, batch_id: int, max_columns: int
) -> tuple[list[str], bool]:
    """Register new fields, up to a total of ``max_columns``.

    Return the keys in ``keys_df`` that have a dedicated column, and whether any fields exceed the limit.
    """
    registry = lake[_FIELD_LIST]
    all_fields_df = keys_df.withColumn("found", lit(True)).join(
        registry.read(), "field", "full"
    )
    fields = all_fields_df.orderBy(isnull("first_batch_id"), "field").take(
        max_columns + 1
    )
    if new_fields := [
        (row.field, batch_id)
        for row in fields[:max_columns]
        if row.first_batch_id is None
    ]:
        registry.append(
            lake.spark.createDataFrame(new_fields, registry.ddl).coalesce(1)
        )
    return (
        sorted(row.field for row in fields[:max_columns] if row.found),
        len(fields) > max_columns,
    )


def read_with_fields(lake: Lake) -> DataFrame:
    """Read the table with its latest schema. Columns are null in rows written before they were added."""
    keys = [
        row.field
        for row in lake[_FIELD_LIST].read().orderBy("first_batch_id", "field").collect()
    ]
    columns = [
        schemas.BRONZE_QUOTES,
        *(f"{encode_field_key(key)} string" for key in keys),
    ]
    schema = ", ".join([*columns, "more_fields map<string, string>", "batch_id bigint"])
    if not Location(lake.spark, _path(lake)).exists():
        return lake.spark.createDataFrame([], schema)
    return lake.spark.read.load(_path(lake), lake.format, schema)


def describe_fields(df: DataFrame) -> DataFrame:
    """Return each field's key with the count and the first and last ingestion times of its non-null values."""
    columns = [column for column in df.columns if column.startswith(_FIELD_PREFIX)]
    map_args = ", ".join(
        f"{_text(decode_field_key(column))}, {column}" for column in columns
    )
    map_exprs = f"map({map_args})", "ifnull(more_fields, map())"
    entries_sql = ", ".join(
        f"map_entries(CAST({expr} AS map<string, string>))" for expr in map_exprs
    )
    entries_df = df.selectExpr("ingest_ts", f"inline(concat({entries_sql}))")
    value_ingest_ts = when(col("value").isNotNull(), col("ingest_ts"))
    return entries_df.groupBy(col("key").alias("field")).agg(
        count("value").alias("n_values"),
        F.min(value_ingest_ts).alias("first_ingest_ts"),
        F.max(value_ingest_ts).alias("last_ingest_ts"),
    )
