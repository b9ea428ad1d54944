"""Jobs that compute daily bars and metrics from tick data."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import intraday, series, spikes
from tickflow.operators.cleaning import BAR_KEY, OHLCV, clean_ticks, valid_ticks
from tickflow.sources.datasets import read_dataset


def daily_ohlcv_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into OHLCV bars per symbol and UTC date, with 7- and 30-day moving averages."""
    bars = intraday.daily_ohlcv(clean_ticks(read_dataset(spark, data_dir, "ticks")))
    return series.moving_averages(bars).select(
        *BAR_KEY, *OHLCV, "n_ticks", "vwap", "ma_7d", "ma_30d"
    )


def daily_ohlcv_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into bars per symbol and market-local date, so sessions aren't split at UTC midnight."""
    ticks, listings, markets = (
        read_dataset(spark, data_dir, name) for name in ("ticks", "listings", "markets")
    )
    return intraday.local_daily_ohlcv(clean_ticks(ticks), listings, markets)


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility per symbol from five-minute intraday returns."""
    return intraday.realized_volatility(
        valid_ticks(read_dataset(spark, data_dir, "ticks"))
    )


def tick_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks priced more than 20% away from neighboring ticks, which would distort the daily high or low."""
    return spikes.detect_price_spikes(
        clean_ticks(read_dataset(spark, data_dir, "ticks"))
    )


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily bars that a stream with a ten-minute watermark computes incorrectly, with the correct values."""
    return intraday.late_tick_report(
        clean_ticks(read_dataset(spark, data_dir, "ticks"), ["ingest_ts"])
    )
