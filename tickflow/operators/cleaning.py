"""Clean raw records: cast types, handle nulls, deduplicate and add a processing timestamp."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    greatest,
    ifnull,
    lag,
    least,
    lit,
    row_number,
)
from pyspark.sql.types import StringType, StructType

from tickflow.functions.fields import PARSERS_BY_TYPE, read_text
from tickflow.functions.times import run_timestamp
from tickflow.operators.quality import BAR_RULES, TRADE_RULES, failed_rules, passes

BAR_KEY = ("symbol", "trade_date")
BAR_VERSION = ("ingest_ts", "bar_id")
OHLCV = ("open", "high", "low", "close", "volume")


def cast_columns(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Cast string columns to the types in ``schema``. Values that can't be cast become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    casts = {}
    for field in schema:
        text = col(field.name).cast("string")
        parser = PARSERS_BY_TYPE.get(field.dataType.simpleString())
        if df.schema[field.name].dataType != field.dataType:
            casts[field.name] = (
                parser(text) if parser else read_text(text).try_cast(field.dataType)
            )
    return df.withColumns(casts)


def handle_nulls(
    df: DataFrame,
    required: Sequence[str] = (),
    fill: Mapping[str, object] | None = None,
) -> DataFrame:
    """Trim strings, convert blanks to null, apply ``fill`` defaults and list null ``required`` columns in ``missing``.

    Filling is opt-in because a default volume would mask a quality rule failure.
    """
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    trimmed = df.withColumns({name: read_text(col(name)) for name in string_columns})
    defaults = {
        name: lit(value).cast(df.schema[name].dataType)
        for name, value in (fill or {}).items()
    }
    filled = trimmed.withColumns(
        {name: ifnull(name, default) for name, default in defaults.items()}
    )
    return filled.withColumn(
        "missing", failed_rules({name: f"`{name}` IS NOT NULL" for name in required})
    )


def add_processed_timestamp(df: DataFrame, now: datetime | None = None) -> DataFrame:
    return df.withColumn("processed_timestamp", run_timestamp(now))


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_by`` descending with nulls last.

    Spark plans this as a window group limit that also runs before the shuffle, so each task emits
    one row per key regardless of the number of duplicates. Unlike aggregating a struct of all
    values, it also allows column pruning in the scan.
    """
    latest_first = Window.partitionBy(*keys).orderBy(
        *[desc_nulls_last(name) for name in order_by]
    )
    return (
        df.withColumn("_place", row_number().over(latest_first))
        .filter(col("_place") == 1)
        .drop("_place")
    )


def valid_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the bars that pass the quality rules, including refetched versions."""
    return raw_bars.filter(passes(BAR_RULES))


def clean_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the latest valid version of each bar. Validation runs first, so an invalid refetch can't replace it."""
    return deduplicate(valid_bars(raw_bars), BAR_KEY, BAR_VERSION)


def valid_ticks(raw_ticks: DataFrame) -> DataFrame:
    """Return the ticks that pass the quality rules, including redelivered duplicates."""
    return raw_ticks.filter(passes(TRADE_RULES))


def clean_ticks(raw_ticks: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated valid trades with ``extra_columns``. Shuffling on the whole row avoids skew."""
    return (
        valid_ticks(raw_ticks)
        .select("seq", "symbol", "event_ts", "price", "volume", *extra_columns)
        .distinct()
    )


def fill_missing_prices(bars: DataFrame) -> DataFrame:
    """Fill a null open from the previous close, then a null high or low from open and close.

    Non-null values are unchanged. ``n_filled`` counts the filled values.
    """
    previous_close = lag("close").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    n_filled = sum(col(name).isNull().cast("int") for name in ("open", "high", "low"))
    open_filled = bars.withColumns(
        {"n_filled": n_filled, "open": coalesce("open", previous_close, "close")}
    )
    return open_filled.select(
        *BAR_KEY,
        "open",
        ifnull("high", greatest("open", "close")).alias("high"),
        ifnull("low", least("open", "close")).alias("low"),
        "close",
        "volume",
        "n_filled",
    )
