"""Detect gaps in feed coverage and plan backfills."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_max,
    array_min,
    array_size,
    col,
    date_from_unix_date,
    date_sub,
    floor,
    lag,
    lead,
    left,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from tickflow.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    is_weekday,
    micros_between,
    slot,
    weekdays_between,
)
from tickflow.operators.ranking import cumulative_value_counts
from tickflow.operators.series import symbol_date_window
from tickflow.session import pin
from tickflow.sources.quota import CALLS_PER_DAY
from tickflow.sources.service import COMPACT_DAYS


def missing_trading_days(
    bars: DataFrame, listings: DataFrame, markets: DataFrame
) -> DataFrame:
    """Return the ranges of consecutive trading days missing between each listed symbol's first and last bar.

    Markets trade Monday to Friday except on their holidays. Non-trading days don't split a gap, even
    if they have a bar. Only the intervals between bars are expanded into dates, never a full calendar.
    """

    def is_trading_day(day: Column) -> Column:
        return is_weekday(day) & ~array_contains("holidays", day)

    day = col("trade_date")
    previous_day = col("previous")
    calendars = markets.select(
        "market_code", array_compact("holidays").alias("holidays")
    )
    bar_dates = (
        bars.select("symbol", "trade_date")
        .distinct()
        .withColumn(
            "is_end",
            lag(day).over(symbol_date_window()).isNull()
            | lead(day).over(symbol_date_window()).isNull(),
        )
        .join(
            listings.select("symbol", "market_code").join(calendars, "market_code"),
            "symbol",
        )
    )
    candidate_gaps = (
        bar_dates.filter(col("is_end") | is_trading_day(day))
        .withColumn("previous", lag(day).over(symbol_date_window()))
        .filter(weekdays_between(previous_day, date_sub(day, 1)) > 0)
    )
    days_between = sequence(unix_date(previous_day) + 1, unix_date(day) - 1)
    missing_days = F.filter(
        days_between, lambda epoch_day: is_trading_day(date_from_unix_date(epoch_day))
    )
    return (
        candidate_gaps.withColumn("missing", missing_days)
        .select(
            "symbol",
            date_from_unix_date(array_min("missing")).alias("gap_start"),
            date_from_unix_date(array_max("missing")).alias("gap_end"),
            array_size("missing").alias("n_days"),
            "market_code",
        )
        .filter(col("n_days") > 0)
    )


def find_polling_gaps(
    quotes: DataFrame,
    interval_seconds: int = 5 * MINUTE,
    max_gap_seconds: int = 4 * HOUR,
) -> DataFrame:
    """Return the gaps longer than 1.5 polling intervals between a symbol's quotes.

    Gaps above ``max_gap_seconds`` are ignored as market closures. No gap fits inside one polling
    interval, so each interval is aggregated to its first and last quote before sorting.
    """
    interval_micros = interval_seconds * MICROS_PER_SECOND
    polls = quotes.groupBy(
        "symbol", slot("event_ts", interval_seconds).alias("slot")
    ).agg(F.min("event_ts").alias("gap_end"), F.max("event_ts").alias("last_quote"))
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        polls.withColumn(
            "gap_start",
            lag("last_quote").over(Window.partitionBy("symbol").orderBy("slot")),
        )
        .filter(
            (gap_micros * 2 > interval_micros * 3)
            & (gap_micros <= max_gap_seconds * MICROS_PER_SECOND)
        )
        .select(
            "symbol",
            "gap_start",
            "gap_end",
            floor(gap_micros / interval_micros - 0.5).cast("int").alias("n_missed"),
        )
    )


def build_refetch_plan(
    watchlist: DataFrame,
    bars: DataFrame,
    as_of: date,
    calls_per_day: int = CALLS_PER_DAY,
) -> DataFrame:
    """Schedule each account's symbols that lack a bar for ``as_of``, stalest first, within its daily quota.

    ``needs_history`` flags symbols too stale to backfill from one compact response.
    """
    last_date = col("last_date")
    cutoff = lit(as_of)
    last_dates = (
        bars.filter(col("trade_date") <= cutoff)
        .groupBy("symbol")
        .agg(F.max("trade_date").alias("last_date"))
    )
    watched_symbols = watchlist.select("account_id", "symbol").dropna().distinct()
    stale_symbols = pin(
        watched_symbols.join(last_dates, "symbol", "left").filter(
            last_date.isNull() | (last_date < cutoff)
        )
    )
    # The band only controls partitioning; rows are still sorted by the full symbol.
    band = struct(last_date, left("symbol", lit(2)).alias("initials"))
    weekdays_behind = weekdays_between(last_date, cutoff)
    return cumulative_value_counts(
        stale_symbols, ["account_id"], ["last_date", "symbol"], band
    ).select(
        "account_id",
        "symbol",
        "last_date",
        (col("n_before") + 1).cast("int").alias("call_no"),
        (floor(col("n_before") / calls_per_day) + 1).cast("int").alias("plan_day"),
        when(last_date.isNotNull(), weekdays_behind).alias("weekdays_behind"),
        (last_date.isNull() | (weekdays_behind > COMPACT_DAYS)).alias("needs_history"),
    )
