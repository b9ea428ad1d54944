"""Parse bronze rows into typed records: one per bar, quote or event, including invalid ones.

Missing and unparseable fields are null, and ``raw_text`` holds the original record. Parsing runs
on the JVM, happens once per payload and needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, from_json, inline, when

from tickflow.functions.fields import (
    read_date,
    read_price,
    read_text,
    read_time,
    read_whole,
)
from tickflow.functions.json_text import (
    quote_fractions,
    extract_raw_entries,
    get_scalar_field,
    build_string_schema,
    with_columns_evaluated_once,
    with_json_object,
)
from tickflow.operators.replies import series_text
from tickflow.sources.bronze import FieldMapping, resolve_field_names

BAR_FIELDS = ("open", "high", "low", "close", "volume")
QUOTE_FIELDS = ("symbol", "ts", "price", "volume")
EVENT_FIELDS = (*QUOTE_FIELDS, "seq")

_FILE_LINEAGE_COLUMNS = ("feed", "source_file", "symbol", "ingest_ts", "ingest_date")


def _cast_bar_fields(df: DataFrame, raw_fields: dict[str, Column]) -> DataFrame:
    typed = with_columns_evaluated_once(
        df,
        _day=read_date(raw_fields["date"]),
        _close=read_price(raw_fields["close"]),
        _volume=read_whole(raw_fields["volume"]),
    )
    return typed.select(
        *_FILE_LINEAGE_COLUMNS,
        col("_day").alias("trade_date"),
        *[read_price(raw_fields[name]).alias(name) for name in ("open", "high", "low")],
        col("_close").alias("close"),
        col("_volume").alias("volume"),
        "raw_text",
    )


def flatten_daily(
    documents: DataFrame, fields: FieldMapping | None = None
) -> DataFrame:
    """Explode each document's daily series into one bar per entry. Malformed entries don't affect the others."""
    json_keys = resolve_field_names(BAR_FIELDS, fields)
    payload = col("payload")
    series = col("series")
    value = col("value")
    valid_df = with_json_object(
        documents, "document", payload, build_string_schema(["_"])
    ).filter(col("document").isNotNull())
    series_df = with_columns_evaluated_once(
        valid_df, series=series_text(payload)
    ).filter(series.startswith("{"))
    entries = series_df.select(
        *_FILE_LINEAGE_COLUMNS, inline(extract_raw_entries(series))
    )
    entry = when(
        value.startswith("{"),
        from_json(quote_fractions(value), build_string_schema(json_keys.values())),
    )
    entries = with_columns_evaluated_once(entries, entry=entry).withColumn(
        "raw_text", concat_ws(": ", "key", value)
    )
    return _cast_bar_fields(
        entries,
        {
            "date": col("key"),
            **{name: col("entry")[key] for name, key in json_keys.items()},
        },
    )


def flatten_history(lines: DataFrame) -> DataFrame:
    """Parse each CSV line into a bar."""
    return _cast_bar_fields(lines, {name: col(name) for name in ("date", *BAR_FIELDS)})


def _flatten_prices(
    df: DataFrame, json_keys: dict[str, str], untimed: Column | None
) -> DataFrame:
    payload, body = col("payload"), col("_body")
    parsed = with_json_object(
        df.drop("symbol"),
        "_body",
        quote_fractions(payload),
        build_string_schema(json_keys.values()),
    )
    raw_fields = {name: body[key] for name, key in json_keys.items()}
    event_ts = read_time(raw_fields["ts"])
    if untimed is not None:
        event_ts = when(
            body.isNotNull() & read_text(raw_fields["ts"]).isNull(), untimed
        ).otherwise(event_ts)
    typed = with_columns_evaluated_once(
        parsed,
        symbol=read_text(
            get_scalar_field(raw_fields["symbol"], payload, json_keys["symbol"])
        ),
        event_ts=event_ts,
        price=read_price(raw_fields["price"]),
        **{
            name: read_whole(raw_fields[name])
            for name in ("volume", "seq")
            if name in json_keys
        },
    )
    return (
        typed.withColumn("decoded", body.isNotNull())
        .withColumnRenamed("payload", "raw_text")
        .drop("_body")
    )


def flatten_quotes(
    snapshots: DataFrame, fields: FieldMapping | None = None
) -> DataFrame:
    """Parse each bronze row into a quote. A missing timestamp defaults to the ingestion time."""
    return _flatten_prices(
        snapshots, resolve_field_names(QUOTE_FIELDS, fields), untimed=col("ingest_ts")
    )


def flatten_events(
    messages: DataFrame, fields: FieldMapping | None = None
) -> DataFrame:
    """Parse each bronze row into a trade event; ``decoded`` is false if the body isn't a JSON object."""
    return _flatten_prices(
        messages, resolve_field_names(EVENT_FIELDS, fields), untimed=None
    )
