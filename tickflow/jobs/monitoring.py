"""Feed monitoring jobs: gap detection, cross-feed reconciliation and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.jobs import inputs
from tickflow.operators import coverage, reconcile, sketches
from tickflow.operators.cleaning import clean_ticks, valid_bars, valid_ticks
from tickflow.plans.feeds import API, BATCH, STOCKS, Feed
from tickflow.sources.datasets import read_dataset


def _load_feed_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return feed.records(inputs.load_raw_feed(spark, data_dir, feed.name))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading days where a symbol has no valid bar, for backfilling."""
    bars, listings, markets = (
        read_dataset(spark, data_dir, name)
        for name in ("daily_bars", "listings", "markets")
    )
    return coverage.missing_trading_days(valid_bars(bars), listings, markets)


def quote_polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals where five-minute polling returned no fresh, valid quote for a symbol."""
    return coverage.find_polling_gaps(
        API.valid(_load_feed_records(spark, data_dir, API))
    )


def reconcile_csv_with_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the CSV history and the daily JSON feed by symbol and date."""
    return reconcile.feed_disagreements(
        *(
            feed.clean(_load_feed_records(spark, data_dir, feed))
            for feed in (STOCKS, BATCH)
        )
    )


def reconcile_ticks_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each market day's ticks against the close and range of the daily bar."""
    ticks, listings, markets = (
        read_dataset(spark, data_dir, name) for name in ("ticks", "listings", "markets")
    )
    return reconcile.ticks_against_bars(
        clean_ticks(ticks), inputs.load_bars(spark, data_dir), listings, markets
    )


def quote_tick_asof_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each polled quote with the latest tick in the preceding hour (an as-of join)."""
    quotes = API.clean(_load_feed_records(spark, data_dir, API))
    return reconcile.quotes_against_ticks(
        quotes, valid_ticks(read_dataset(spark, data_dir, "ticks"))
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns across all symbols, per month."""
    return sketches.estimate_return_quantiles(inputs.load_returns(spark, data_dir))


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trade event delivery latency per hour, for tuning and monitoring the watermark."""
    return sketches.summarize_delivery_delays(read_dataset(spark, data_dir, "ticks"))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols traded per hour, day and week, as a cheap coverage check."""
    return sketches.estimate_active_symbols(
        valid_ticks(read_dataset(spark, data_dir, "ticks"))
    )


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that account for at least 0.5% of a day's trade events."""
    return sketches.find_frequent_symbols(read_dataset(spark, data_dir, "ticks"))
