"""Intraday OHLCV aggregations and metrics over trades and quotes."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    ifnull,
    lag,
    lit,
    log,
    max_by,
    min_by,
    sqrt,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)

from tickflow.functions.stats import to_price_units, volume_weighted_price
from tickflow.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    is_time_zone,
    local_date,
    micros_between,
    slot,
    floor_timestamp,
    utc_date,
)

LATENESS_SECONDS = 10 * MINUTE
UTC = "UTC"


def trade_sort_key(prices: DataFrame) -> Column:
    """Return a sort key that orders prices by event time, breaking ties on ``seq`` if present.

    Both are packed into one number because a struct key would force a sort-based aggregation.
    """
    if "seq" not in prices.columns:
        return col("event_ts")
    return unix_micros("event_ts") * lit(Decimal(2**64)) + ifnull("seq", lit(0))


def ohlcv_aggregates(sort_key: Column, volume: str = "sum") -> list[Column]:
    """Return the OHLCV aggregates. ``volume`` is ``sum`` for trade sizes and ``last`` for cumulative volume."""
    if volume not in ("sum", "last"):
        raise ValueError(f"The volume must be 'sum' or 'last', not {volume!r}.")
    return [
        min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", sort_key).alias("close"),
        (F.sum("volume") if volume == "sum" else max_by("volume", sort_key)).alias(
            "volume"
        ),
    ]


def daily_ohlcv(
    prices: DataFrame, volume: str = "sum", tz: str = UTC, count_as: str = "n_ticks"
) -> DataFrame:
    """Aggregate prices into one bar per symbol and date in time zone ``tz``, with the input row count.

    For trades, also compute the volume-weighted average price, ``vwap``. Map-side partial
    aggregation keeps heavily traded symbols from skewing the shuffle.
    """
    trade_date = utc_date("event_ts") if tz == UTC else local_date("event_ts", tz)
    vwap_aggs = [volume_weighted_price().alias("vwap")] if volume == "sum" else []
    return prices.groupBy("symbol", trade_date.alias("trade_date")).agg(
        *ohlcv_aggregates(trade_sort_key(prices), volume),
        count("*").alias(count_as),
        *vwap_aggs,
    )


def slot_bars(prices: DataFrame, slot_seconds: int, volume: str = "sum") -> DataFrame:
    """Aggregate prices into one bar per symbol and ``slot_seconds`` interval, as input to :func:`roll_up_days`."""
    return prices.groupBy(
        "symbol", floor_timestamp("event_ts", slot_seconds).alias("slot_start")
    ).agg(
        *ohlcv_aggregates(trade_sort_key(prices), volume), count("*").alias("n_prices")
    )


def roll_up_days(
    intraday_bars: DataFrame, volume: str = "sum", count_as: str = "n_ticks"
) -> DataFrame:
    """Roll up the output of :func:`slot_bars` into one bar per symbol and UTC date."""
    return intraday_bars.groupBy(
        "symbol", utc_date("slot_start").alias("trade_date")
    ).agg(
        min_by("open", "slot_start").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "slot_start").alias("close"),
        (F.sum("volume") if volume == "sum" else max_by("volume", "slot_start")).alias(
            "volume"
        ),
        F.sum("n_prices").alias(count_as),
    )


def with_market_date(
    minute_rows: DataFrame, listings: DataFrame, markets: DataFrame
) -> DataFrame:
    """Add ``time_zone`` and the local ``trade_date`` to rows with ``symbol`` and ``minute`` columns.

    Symbols with no listing, an unknown market or an invalid time zone fall back to UTC. Zone offsets
    are whole minutes, so a minute never spans two local dates. Joining at minute rather than tick
    granularity avoids skew from heavily traded symbols.
    """
    market_zones = markets.filter(is_time_zone("time_zone")).select(
        "market_code", "time_zone"
    )
    symbol_zones = listings.join(market_zones, "market_code").select(
        "symbol", "time_zone"
    )
    return (
        minute_rows.join(symbol_zones, "symbol", "left")
        .fillna(UTC, ["time_zone"])
        .withColumn(
            "trade_date",
            local_date(timestamp_seconds(col("minute") * MINUTE), col("time_zone")),
        )
    )


def local_daily_ohlcv(
    ticks: DataFrame, listings: DataFrame, markets: DataFrame
) -> DataFrame:
    """Aggregate ticks into one bar per symbol and market-local date, so sessions are not split at UTC midnight."""
    minute_bars = ticks.groupBy("symbol", slot("event_ts", MINUTE).alias("minute")).agg(
        *ohlcv_aggregates(trade_sort_key(ticks)), count("*").alias("n_ticks")
    )
    return (
        with_market_date(minute_bars, listings, markets)
        .groupBy("symbol", "trade_date", "time_zone")
        .agg(
            min_by("open", "minute").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "minute").alias("close"),
            F.sum("volume").alias("volume"),
            F.sum("n_ticks").alias("n_ticks"),
        )
    )


def realized_volatility(ticks: DataFrame, slot_seconds: int = 5 * MINUTE) -> DataFrame:
    """Compute realized volatility per symbol and UTC date.

    This is the square root of the sum of squared log returns between non-empty time slots. Only
    the last price in each slot is used, so redelivered ticks need not be deduplicated first.
    """
    group_cols = ["symbol", "trade_date"]
    slot_closes = ticks.groupBy(
        "symbol",
        utc_date("event_ts").alias("trade_date"),
        slot("event_ts", slot_seconds).alias("slot"),
    ).agg(to_price_units(max_by("price", trade_sort_key(ticks))).alias("price"))
    log_return = log(
        col("price")
        / lag("price").over(Window.partitionBy(*group_cols).orderBy("slot"))
    )
    return (
        slot_closes.withColumn("change", log_return)
        .groupBy(*group_cols)
        .agg(
            count("change").alias("n_returns"),
            sqrt(F.sum(col("change") * col("change"))).alias("realized_volatility"),
            F.max(F.abs("change")).alias("max_abs_return"),
        )
    )


def delivery_delay() -> Column:
    """Return the microseconds from event time to ingestion time; negative if the sender's clock runs ahead."""
    return micros_between("event_ts", "ingest_ts")


def is_timely(lateness_seconds: int = LATENESS_SECONDS) -> Column:
    """Check that event time and ingestion time differ by at most ``lateness_seconds`` in either direction."""
    return F.abs(delivery_delay()) <= lateness_seconds * MICROS_PER_SECOND


def late_tick_report(
    ticks: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Report each symbol and date where a stream would drop late or early ticks, and the impact on its bar."""
    on_time = is_timely(lateness_seconds)
    sort_key = trade_sort_key(ticks)
    on_time_key = when(on_time, sort_key)
    on_time_price = when(on_time, col("price"))
    batch_prices = struct(
        min_by("price", sort_key),
        max_by("price", sort_key),
        F.max("price"),
        F.min("price"),
    )
    stream_prices = struct(
        min_by("price", on_time_key),
        max_by("price", on_time_key),
        F.max(on_time_price),
        F.min(on_time_price),
    )
    return (
        ticks.groupBy("symbol", utc_date("event_ts").alias("trade_date"))
        .agg(
            count("*").alias("n_ticks"),
            count_if(~on_time & (delivery_delay() > 0)).alias("n_late"),
            count_if(~on_time & (delivery_delay() < 0)).alias("n_early"),
            F.sum(when(~on_time, col("volume"))).alias("missed_volume"),
            max_by("price", sort_key).alias("close"),
            max_by("price", on_time_key).alias("stream_close"),
            (batch_prices != stream_prices).alias("prices_changed"),
        )
        .filter(col("n_late") + col("n_early") > 0)
    )
