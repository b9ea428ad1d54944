"""Low-cost monitoring metrics built on mergeable sketches: each task emits a fixed-size summary per group."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from tickflow.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    floor_timestamp,
    utc_date,
    utc_midnight,
)
from tickflow.operators.intraday import LATENESS_SECONDS, delivery_delay

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Distinct counts are exact up to 2 ** 14 symbols, and within 0.8 percent (one sigma) above that.
_THETA_LG_NOM_ENTRIES = 14
# With this many counters, the error in a symbol's count is below 0.03 percent of the day's rows.
_MAX_TRACKED_SYMBOLS = 10_000


def _approx_quantile_columns(
    column: Column | str, quantiles: Mapping[str, float]
) -> list[Column]:
    estimates = percentile_approx(column, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_return_quantiles(returns: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns across all stocks, per month."""
    quantiles = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    return returns.groupBy(trunc("trade_date", "month").alias("month_start")).agg(
        count("*").alias("n_returns"),
        *_approx_quantile_columns("daily_return", quantiles),
    )


def summarize_delivery_delays(
    deliveries: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Summarize delivery latency and count ticks over the lateness threshold, per ingestion hour."""
    delay = col("delay")
    return (
        deliveries.filter(col("event_ts").isNotNull())
        .select(
            floor_timestamp("ingest_ts", HOUR).alias("hour_start"),
            delivery_delay().alias("delay"),
        )
        .groupBy("hour_start")
        .agg(
            count("*").alias("n_rows"),
            count_if(delay > lateness_seconds * MICROS_PER_SECOND).alias("n_late"),
            F.max(delay).alias("max_delay_us"),
            *_approx_quantile_columns(
                delay, {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
            ),
        )
    )


def estimate_active_symbols(ticks: DataFrame) -> DataFrame:
    """Estimate the number of distinct symbols traded in each UTC hour, day and week.

    The ticks are scanned once to build hourly sketches, which are merged into days and weeks. A merged
    theta sketch depends only on the set of symbols, not on their order or duplicates.
    """
    # Hash the symbols first because the sketch ignores empty strings.
    hourly_sketches = ticks.groupBy(
        floor_timestamp("event_ts", HOUR).alias("hour")
    ).agg(
        count("*").alias("n_rows"),
        theta_sketch_agg(xxhash64("symbol"), _THETA_LG_NOM_ENTRIES).alias("symbols"),
    )
    period_starts = {
        "hour": col("hour"),
        "day": utc_midnight(utc_date("hour")),
        "week": utc_midnight(trunc(utc_date("hour"), "week")),
    }
    periods = [
        struct(lit(name).alias("period"), start.alias("period_start"))
        for name, start in period_starts.items()
    ]
    return (
        hourly_sketches.select("n_rows", "symbols", inline(array(*periods)))
        .groupBy("period", "period_start")
        .agg(
            F.sum("n_rows").alias("n_deliveries"),
            theta_sketch_estimate(
                theta_union_agg("symbols", _THETA_LG_NOM_ENTRIES)
            ).alias("n_symbols"),
        )
    )


def find_frequent_symbols(
    deliveries: DataFrame, min_fraction: float = 0.005
) -> DataFrame:
    """Return the symbols that account for at least ``min_fraction`` of a UTC day's ticks, with estimated counts.

    The cutoff is three quarters of ``min_fraction``, so that sketch error neither drops a qualifying
    symbol nor includes one below half of ``min_fraction``.
    """
    cutoff = 0.75 * min_fraction
    top_k = int(1 / cutoff) + 1
    max_tracked = max(_MAX_TRACKED_SYMBOLS, 32 * top_k)
    daily_top_k = (
        deliveries.dropna(subset=["symbol", "event_ts"])
        .groupBy(utc_date("event_ts").alias("trade_date"))
        .agg(
            count("*").alias("day_rows"),
            expr(f"approx_top_k(symbol, {top_k}, {max_tracked})").alias("busiest"),
        )
    )
    return daily_top_k.select(
        "trade_date", inline("busiest").alias("symbol", "n_rows"), "day_rows"
    ).filter(col("n_rows") >= cutoff * col("day_rows"))
