"""Time series metrics over each symbol's bars.

All of them use the same partitioning and ordering, so chaining them costs one shuffle and one sort.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    ifnull,
    lag,
    last,
    lit,
    row_number,
    sqrt,
    stddev_samp,
    unix_date,
    when,
)

from tickflow.functions.stats import mean_price, to_price_units, relative_change

MA_WINDOWS = (7, 30)
BASES = ("trading", "calendar")

_UNBOUNDED_PRECEDING = Window.unboundedPreceding


def symbol_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("trade_date")


def trailing_window(n_bars: int) -> WindowSpec:
    """Return a window over a symbol's last ``n_bars`` bars, including the current one."""
    return symbol_date_window().rowsBetween(1 - n_bars, 0)


def daily_returns(bars: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the previous close, ignoring date gaps; null for a symbol's first bar."""
    lagged = bars.withColumn("_previous_close", lag("close").over(symbol_date_window()))
    return lagged.withColumn(
        "daily_return", relative_change("close", "_previous_close")
    ).drop("_previous_close")


def select_returns(bars: DataFrame) -> DataFrame:
    """Select ``symbol``, ``trade_date`` and ``daily_return`` for bars with a non-null return."""
    return (
        daily_returns(bars)
        .select("symbol", "trade_date", "daily_return")
        .filter(col("daily_return").isNotNull())
    )


def daily_volatility(bars: DataFrame, window_size: int = 7) -> DataFrame:
    """Add ``daily_return``, ``range_pct`` and the sample standard deviation of the last ``window_size`` returns."""
    return daily_returns(bars).withColumns(
        {
            "range_pct": (to_price_units("high") - to_price_units("low"))
            / to_price_units("close"),
            "rolling_volatility": stddev_samp("daily_return").over(
                trailing_window(window_size)
            ),
        }
    )


def trailing_sum(value: Column, days: int, basis: str = "trading") -> Column:
    """Return the rolling sum of ``value`` over the last ``days`` bars or calendar days.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums costs the same
    for any window size, and is exact for decimals and integers.
    """
    if basis not in BASES:
        raise ValueError(f"The basis must be one of {BASES}, not {basis!r}.")
    if basis == "trading":
        running_window = symbol_date_window().rowsBetween(_UNBOUNDED_PRECEDING, 0)
        lagged_window = symbol_date_window().rowsBetween(_UNBOUNDED_PRECEDING, -days)
    else:
        by_date = Window.partitionBy("symbol").orderBy(unix_date("trade_date"))
        running_window = by_date.rangeBetween(_UNBOUNDED_PRECEDING, 0)
        lagged_window = by_date.rangeBetween(_UNBOUNDED_PRECEDING, -days)
    return F.sum(value).over(running_window) - ifnull(
        F.sum(value).over(lagged_window), lit(0)
    )


def moving_averages(
    bars: DataFrame, windows: Sequence[int] = MA_WINDOWS, basis: str = "trading"
) -> DataFrame:
    """Add the mean close ``ma_Nd``, bar count ``n_Nd`` and exact sum ``sum_Nd`` for each window size N.

    The ``trading`` basis counts bars and ``calendar`` counts dates. At the start of a symbol's
    history, the averages use partial windows.
    """
    totals = {}
    for days in windows:
        totals[f"sum_{days}d"] = trailing_sum(col("close"), days, basis)
        totals[f"n_{days}d"] = trailing_sum(lit(1), days, basis).cast("int")
    means = {
        f"ma_{days}d": mean_price(f"sum_{days}d", col(f"n_{days}d")) for days in windows
    }
    return bars.withColumns(totals).withColumns(means)


class Smoothing(NamedTuple):
    """Exponential smoothing spec: ``value`` at ``first_step``, then ``weight * value + (1 - weight) * previous``."""

    value: Column
    weight: float
    first_step: int = 0

    @property
    def stretch_length(self) -> int:
        """Block size in steps: the largest power of two over which the decay factor stays at least 1e-150."""
        return 2 ** int(math.log2(max(150 / -math.log10(1 - self.weight), 1)))


def with_smoothed(df: DataFrame, specs: Mapping[str, Smoothing]) -> DataFrame:
    """Add an exponentially smoothed column for each entry in ``specs``.

    ``df`` must number each symbol's bars from 0 in ``step``. The recurrence unrolls to a running
    sum of values scaled by ``(1 - weight) ** -step``, which a window function can compute. To avoid
    overflow, the sum restarts in a new block before that scale exceeds 1e150 and carries over the
    previous block's last value; older blocks have weights below 1e-75, far beyond double precision.
    Smaller blocks nest within larger ones, so all windows share one sort.
    """
    step = col("step")
    block_sizes = sorted({spec.stretch_length for spec in specs.values()}, reverse=True)
    block_cols = {
        f"_stretch_{block_size}": floor(step / block_size) for block_size in block_sizes
    }
    sort_key = ["symbol", *block_cols, "step"]
    preceding_window = (
        Window.partitionBy("symbol")
        .orderBy(*sort_key[1:])
        .rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    block_sums, smoothed = {}, {}
    for name, spec in specs.items():
        (value, weight, first_step), block_size = spec, spec.stretch_length
        decay = 1 - weight
        offset = step % block_size
        depth = block_sizes.index(block_size) + 2
        weighted_value = when(step == first_step, value).when(
            step > first_step, weight * value
        )
        block_window = (
            Window.partitionBy(*sort_key[:depth])
            .orderBy(*sort_key[depth:])
            .rowsBetween(_UNBOUNDED_PRECEDING, 0)
        )
        block_sums[name] = F.sum(weighted_value / F.pow(decay, offset)).over(
            block_window
        ) * F.pow(decay, offset)
        carryover = last(when(offset == block_size - 1, col(name)), True).over(
            preceding_window
        )
        smoothed[name] = col(name) + ifnull(carryover, lit(0.0)) * F.pow(
            decay, offset + 1
        )
    return (
        df.withColumns(block_cols)
        .withColumns(block_sums)
        .withColumns(smoothed)
        .drop(*block_cols)
    )


def exponential_averages(
    bars: DataFrame, spans: Sequence[int] = MA_WINDOWS, decay: float = 0.94
) -> DataFrame:
    """Add ``ema_Nd`` with smoothing factor ``2 / (N + 1)`` for each span, and ``ewma_volatility``.

    The volatility is the square root of the exponentially weighted average of squared returns, with
    decay factor ``decay``. Each bar counts as one step, regardless of date gaps.
    """
    if min(spans) < 2 or not 0 < decay < 1:
        raise ValueError(
            "Spans must be at least 2 and the decay must lie between 0 and 1."
        )
    df = daily_returns(bars).withColumn(
        "step", row_number().over(symbol_date_window()) - 1
    )
    ema_specs = {
        f"ema_{span}d": Smoothing(col("close").cast("double"), 2 / (span + 1))
        for span in spans
    }
    df = with_smoothed(
        df,
        {**ema_specs, "_variance": Smoothing(col("daily_return") ** 2, 1 - decay, 1)},
    )
    return df.withColumn("ewma_volatility", sqrt("_variance")).drop("_variance", "step")
