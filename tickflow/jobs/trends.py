"""Per-symbol time series jobs: resampled bars, moving averages and signals."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.jobs.inputs import load_bars
from tickflow.operators import periods, series, signals, splits


def period_ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly, monthly, quarterly and yearly bars for long-range charts."""
    return periods.period_bars(load_bars(spark, data_dir))


def moving_averages_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean close over trailing 7- and 30-calendar-day windows, skipping days without a bar."""
    averages = series.moving_averages(load_bars(spark, data_dir), basis="calendar")
    return averages.select(
        "symbol", "trade_date", "close", "ma_7d", "n_7d", "ma_30d", "n_30d"
    )


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7- and 30-day exponential moving averages and EWMA volatility over each symbol's full history."""
    averages = series.exponential_averages(load_bars(spark, data_dir))
    return averages.select(
        "symbol", "trade_date", "ema_7d", "ema_30d", "ewma_volatility"
    )


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a symbol's 7-day moving average crosses its 30-day moving average."""
    return signals.average_crossovers(load_bars(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a symbol's volume exceeds three times its mean over the previous 30 bars."""
    return signals.volume_spikes(load_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and whether the price has recovered."""
    return signals.max_drawdown(load_bars(spark, data_dir))


def split_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute split-adjusted closes and volumes, and flag the dates of inferred stock splits."""
    adjusted = splits.adjust_for_splits(load_bars(spark, data_dir))
    return adjusted.select(
        "symbol",
        "trade_date",
        "close",
        "split_ratio",
        "adjusted_close",
        "adjusted_volume",
    )
