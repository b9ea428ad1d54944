"""Convert each feed's raw data to its bronze schema, adding ingestion metadata without cleaning it.

All transformations support both batch and streaming DataFrames, and none requires a shuffle.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    explode,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    raise_error,
    when,
)

from tickflow.functions.csv_text import csv_fields, csv_lines
from tickflow.functions.fields import read_text
from tickflow.functions.file_names import daily_file_name, history_file_name
from tickflow.functions.json_text import (
    quote_fractions,
    get_scalar_field,
    build_string_schema,
    with_columns_evaluated_once,
    with_json_object,
)
from tickflow.functions.times import utc_date

FieldMapping = Mapping[str, str]
"""Maps a canonical field name to the feed's key or column header, where the two differ."""

HISTORY_COLUMNS = ("date", "open", "high", "low", "close", "volume")


def resolve_field_names(
    names: tuple[str, ...], fields: FieldMapping | None
) -> dict[str, str]:
    unknown = set(fields or ()) - set(names)
    if unknown:
        raise ValueError(f"Unknown fields {sorted(unknown)}; this feed has {names}.")
    return {name: (fields or {}).get(name, name) for name in names}


def _filter_valid_file_names(
    files: DataFrame, parse_name: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Parse file names and drop invalid ones, unless the producer or an earlier step already set ``source_file``."""
    if "source_file" in files.columns:
        return files
    parsed = with_columns_evaluated_once(
        files, source_file=col("path"), **parse_name(col("path"))
    )
    return parsed.filter(col("ingest_ts").isNotNull() & col("ingest_date").isNotNull())


def parse_daily_file_names(files: DataFrame) -> DataFrame:
    """Return the files with a valid daily document ``path``, adding the metadata parsed from it."""
    return _filter_valid_file_names(files, daily_file_name)


def parse_history_file_names(files: DataFrame) -> DataFrame:
    """Return the files with a valid history download ``path``, adding the metadata parsed from it."""
    return _filter_valid_file_names(files, history_file_name)


def daily_documents(files: DataFrame) -> DataFrame:
    """Return one row per non-empty daily file with a valid name, using its full ``content`` as the payload."""
    null_id = lit(None).cast("bigint")
    return (
        parse_daily_file_names(files)
        .filter(octet_length("content") > 0)
        .select(
            lit("stocks").alias("feed"),
            null_id.alias("run_id"),
            null_id.alias("request_id"),
            "source_file",
            "symbol",
            "ingest_ts",
            col("content").alias("payload"),
            "ingest_date",
        )
    )


def parse_history_files(files: DataFrame) -> DataFrame:
    """Return one row per history file with a valid name, split into ``header`` fields and data ``lines``."""
    with_lines = with_columns_evaluated_once(
        parse_history_file_names(files), all_lines=csv_lines(col("content"))
    )
    lines = col("all_lines")
    return with_lines.select(
        "source_file",
        "symbol",
        "ingest_ts",
        "ingest_date",
        csv_fields(get(lines, 0)).alias("header"),
        F.slice(lines, 2, array_size(lines)).alias("lines"),
    )


def history_lines(files: DataFrame, fields: FieldMapping | None = None) -> DataFrame:
    """Return one row per data line of each history file with a valid name, keeping fields as raw strings.

    Columns are resolved from each file's header. A line whose field count differs from the header's is marked
    ``corrupt`` and its fields are null. ``raw_text`` always contains the full line.
    """
    headers = resolve_field_names(HISTORY_COLUMNS, fields)
    column_indexes = {
        f"{name}_at": array_position("header", header).cast("int") - 1
        for name, header in headers.items()
    }
    files = with_columns_evaluated_once(
        parse_history_files(files), width=array_size("header"), **column_indexes
    ).drop("header")
    lines = files.withColumn("raw_text", explode("lines")).drop("lines")
    lines = with_columns_evaluated_once(lines, cells=csv_fields(col("raw_text")))
    is_corrupt = array_size("cells") != col("width")

    def extract_field(name: str) -> Column:
        text = get("cells", col(f"{name}_at"))
        return when(~is_corrupt & (text != ""), text).alias(name)

    return lines.select(
        lit("batch").alias("feed"),
        "source_file",
        "symbol",
        "ingest_ts",
        *map(extract_field, HISTORY_COLUMNS),
        is_corrupt.alias("corrupt"),
        "raw_text",
        "ingest_date",
    )


def raw_quotes(snapshots: DataFrame) -> DataFrame:
    """Convert quote snapshots to bronze rows, using their UTC arrival date as ``ingest_date``."""
    return snapshots.select(
        "snapshot_id",
        lit("api").alias("feed"),
        "ingest_ts",
        "payload",
        utc_date("ingest_ts").alias("ingest_date"),
    )


def raw_events(messages: DataFrame) -> DataFrame:
    """Convert broker messages to bronze rows, using their UTC arrival date as ``ingest_date``."""
    return messages.select(
        "message_id",
        "shard_no",
        lit("streaming").alias("feed"),
        col("enqueued_at").alias("ingest_ts"),
        col("body").alias("payload"),
        utc_date("enqueued_at").alias("ingest_date"),
    )


def raw_events_with_symbol(
    messages: DataFrame, symbol_key: str = "symbol"
) -> DataFrame:
    """Like :func:`raw_events`, but also extract ``symbol`` from each body so bronze can be filtered by it."""
    payload = col("payload")
    events = with_json_object(
        raw_events(messages),
        "_body",
        quote_fractions(payload),
        build_string_schema([symbol_key]),
    )
    symbol = read_text(get_scalar_field(col("_body")[symbol_key], payload, symbol_key))
    return events.withColumn("symbol", symbol).drop("_body")


def messages_from_kafka(records: DataFrame, max_partitions: int = 4096) -> DataFrame:
    """Convert a single topic's records from Spark's Kafka source to broker messages.

    ``message_id`` encodes the offset and partition, so ``max_partitions`` must not change for a given lake.
    An out-of-range partition raises an error, since its IDs would collide with those of other messages.
    """
    partition_error = raise_error(
        lit(f"The topic has more than {max_partitions} partitions.")
    )
    partition = when(col("partition") < max_partitions, col("partition")).otherwise(
        partition_error
    )
    return records.select(
        (col("offset") * max_partitions + partition).alias("message_id"),
        col("partition").alias("shard_no"),
        col("timestamp").alias("enqueued_at"),
        make_valid_utf8(col("value").cast("string")).alias("body"),
    )
