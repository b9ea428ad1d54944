"""Alerts for live trades whose price deviates from the previous close by at least a threshold."""

from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    ifnull,
    lead,
    lit,
    pmod,
    struct,
    unix_date,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.times import utc_date
from tickflow.operators.cleaning import BAR_KEY, valid_ticks
from tickflow.operators.series import symbol_date_window
from tickflow.plans.lake import Lake
from tickflow.session import cached
from tickflow.streaming.sinks import for_each_batch

_ALERT_KEY = (*BAR_KEY, "direction")
_ARRIVAL_ORDER = ("ingest_ts", "seq")
_PRICE_SALT_BUCKETS = 64


def store_previous_closes(lake: Lake, bars: DataFrame) -> None:
    """Store each close with the date of the next close, as a lookup table for alerts. Run after loading new bars.

    The table is partitioned by the year of the next close, so a micro-batch reads only recent closes and each
    symbol's latest close, regardless of its age.
    """
    next_close_on = ifnull(lead("trade_date").over(symbol_date_window()), lit(date.max))
    close_intervals = bars.withColumns(
        {"closed_on": col("trade_date"), "next_close_on": next_close_on}
    )
    lake["silver.previous_closes"].replace(close_intervals)


def join_previous_closes(lake: Lake, symbol_dates: DataFrame) -> DataFrame:
    """Add the previous close as ``reference_close`` per ``symbol`` and ``trade_date``, dropping unmatched rows."""
    min_day, max_day = symbol_dates.agg(
        F.min(unix_date("trade_date")), F.max(unix_date("trade_date"))
    ).first()
    min_date, max_date = (
        date_from_unix_date(lit(epoch_day).cast("int"))
        for epoch_day in (min_day, max_day)
    )
    closed_on = col("closed_on")
    next_close_on = col("next_close_on")
    trade_date = col("trade_date")
    in_range = (
        (col("next_close_year") >= year(min_date))
        & (next_close_on >= min_date)
        & (closed_on < max_date)
    )
    return (
        symbol_dates.join(lake["silver.previous_closes"].read(where=in_range), "symbol")
        .filter((closed_on < trade_date) & (trade_date <= next_close_on))
        .select(*symbol_dates.columns, col("close").alias("reference_close"))
    )


def find_first_breaches(prices: DataFrame, limit: float) -> DataFrame:
    """Return the first breach to arrive for each symbol, day and direction.

    A breach is a price that deviates from its reference close by at least the fraction ``limit``.
    """
    threshold = lit(Decimal(str(limit)))
    price = col("price")
    close = col("reference_close")
    direction = when(price >= close * (1 + threshold), "up").when(
        price <= close * (1 - threshold), "down"
    )
    return (
        prices.withColumn("direction", direction)
        .filter(col("direction").isNotNull())
        .groupBy(*_ALERT_KEY)
        .agg(
            F.min(
                struct(*_ARRIVAL_ORDER, "event_ts", "price", "reference_close")
            ).alias("first")
        )
        .select(
            *_ALERT_KEY,
            "first.seq",
            "first.event_ts",
            "first.price",
            "first.reference_close"
        )
    )


def _raise_alerts(lake: Lake, ticks: DataFrame, limit: float) -> None:
    # Only the first tick to arrive at each price can alert. Salt the join key to avoid skew on busy symbols.
    salted_key = [*BAR_KEY, "share"]
    first_tick_per_price = (
        ticks.groupBy("symbol", utc_date("event_ts").alias("trade_date"), "price")
        .agg(F.min(struct(*_ARRIVAL_ORDER, "event_ts")).alias("first"))
        .select(
            *BAR_KEY,
            "price",
            "first.*",
            pmod(F.hash("price"), _PRICE_SALT_BUCKETS).alias("share")
        )
    )
    with cached(first_tick_per_price) as prices:
        reference_closes = join_previous_closes(
            lake, prices.select(*salted_key).distinct()
        )
        with cached(
            find_first_breaches(prices.join(reference_closes, salted_key), limit)
        ) as alerts:
            lake["gold.price_alerts"].append_unseen(alerts, _ALERT_KEY)


def stream_price_alerts(
    lake: Lake, ticks: DataFrame, limit: float = 0.03, every: str | None = None
) -> StreamingQuery:
    """Append one alert per symbol, UTC day and direction to ``gold.price_alerts``.

    Closes come from :func:`store_previous_closes`. The alerts already written are the job's only
    memory, so late ticks count and a restart repeats nothing.
    """
    return for_each_batch(
        lake,
        "gold.price_alerts",
        valid_ticks(ticks),
        partial(_raise_alerts, limit=limit),
        every,
    )
