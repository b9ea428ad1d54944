"""Per-symbol technical signals: moving average crossovers, volume spikes and drawdowns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, max_by, row_number, struct, when

from tickflow.functions.stats import relative_change
from tickflow.operators.series import (
    symbol_date_window,
    daily_returns,
    moving_averages,
    trailing_sum,
)


def average_crossovers(bars: DataFrame, short: int = 7, long: int = 30) -> DataFrame:
    """Return the bars on which the ``short`` moving average crosses the ``long`` one.

    Averages are compared as exact fractions, and only once the long window is full. Touching
    without crossing does not produce a signal.
    """
    ma_spread = col(f"sum_{short}d") * long - col(f"sum_{long}d") * short
    with_direction = (
        moving_averages(bars, (short, long))
        .filter((col(f"n_{long}d") == long) & (ma_spread != 0))
        .withColumn("direction", when(ma_spread > 0, "up").otherwise("down"))
    )
    return (
        with_direction.withColumn(
            "_before", lag("direction").over(symbol_date_window())
        )
        .filter(col("direction") != col("_before"))
        .select(
            "symbol", "trade_date", "direction", "close", f"ma_{short}d", f"ma_{long}d"
        )
    )


def volume_spikes(bars: DataFrame, lookback: int = 30, factor: int = 3) -> DataFrame:
    """Return the bars whose volume exceeds ``factor`` times the mean of the previous ``lookback`` bars."""
    volume = col("volume").cast("decimal(19,0)")
    lookback_volume = col("earlier_volume")
    avg_volume = lookback_volume.cast("double") / lookback
    return (
        daily_returns(bars)
        .withColumns(
            {
                "earlier_volume": trailing_sum(volume, lookback + 1) - volume,
                "bar_no": row_number().over(symbol_date_window()),
            }
        )
        .filter(
            (col("bar_no") > lookback)
            & (lookback_volume > 0)
            & (volume * lookback > lookback_volume * factor)
        )
        .select(
            "symbol",
            "trade_date",
            "volume",
            avg_volume.alias("avg_volume"),
            (col("volume") / avg_volume).alias("volume_ratio"),
            "daily_return",
        )
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates.

    Ties resolve to the earliest drawdown. The dates are null for a symbol with no drawdown.
    """
    running_window = symbol_date_window().rowsBetween(Window.unboundedPreceding, 0)
    trade_date = col("trade_date")
    close = col("close")
    worst_drawdown = col("worst")
    drawdowns = (
        bars.withColumn("peak", F.max("close").over(running_window))
        .withColumn("drawdown", F.abs(relative_change("close", "peak")))
        .withColumn(
            "peak_date",
            F.max(when(close == col("peak"), trade_date)).over(running_window),
        )
    )
    drawdown = struct(
        (-F.round("drawdown", 10)).alias("depth"),
        trade_date.alias("trough_date"),
        "peak_date",
        "peak",
    )
    unbounded_window = symbol_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_recovered = (trade_date > worst_drawdown["trough_date"]) & (
        close >= worst_drawdown["peak"]
    )
    return (
        drawdowns.withColumn(
            "worst", F.min(when(close < col("peak"), drawdown)).over(unbounded_window)
        )
        .groupBy("symbol")
        .agg(
            F.max("drawdown").alias("max_drawdown"),
            max_by("drawdown", "trade_date").alias("current_drawdown"),
            F.max(worst_drawdown["peak_date"]).alias("peak_date"),
            F.max(worst_drawdown["trough_date"]).alias("trough_date"),
            F.min(when(is_recovered, trade_date)).alias("recovery_date"),
        )
    )
