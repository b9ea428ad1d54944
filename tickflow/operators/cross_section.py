"""Cross-sectional metrics that compare stocks with each other and with their market, by day or period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    desc,
    lag,
    last,
    product,
    row_number,
    struct,
    try_divide,
    var_pop,
    when,
    year,
)

from tickflow.functions.stats import correlation, to_price_units, has_variation
from tickflow.functions.times import PERIODS
from tickflow.operators.periods import PERIOD, average_volume
from tickflow.operators.ranking import (
    magnitude_band,
    median_from_counts,
    cumulative_value_counts,
    with_rank_counts,
)
from tickflow.operators.series import symbol_date_window, daily_returns, select_returns
from tickflow.session import pin

UNKNOWN_MARKET = "unknown"

# The benchmark is a difference of sums, so floating-point error can make a constant one vary within this tolerance.
_ROUNDING_NOISE = 1e-12


def _with_market(df: DataFrame, listings: DataFrame) -> DataFrame:
    joined = df.join(listings.select("symbol", "market_code"), "symbol", "left")
    return joined.fillna(UNKNOWN_MARKET, ["market_code"])


def top_movers(bars: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Ties at ten decimals are broken by ascending symbol.

    Each task keeps only its top ``places`` rows per day and side before the shuffle.
    """
    daily_return = col("daily_return")
    moves = (
        daily_returns(
            bars.withColumn(
                "previous_date", lag("trade_date").over(symbol_date_window())
            )
        )
        .filter(daily_return != 0)
        .withColumns(
            {
                "side": when(daily_return > 0, "gainer").otherwise("loser"),
                "size": F.abs(F.round(daily_return, 10)),
            }
        )
    )
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        desc("size"), "symbol"
    )
    return (
        moves.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            "trade_date",
            "side",
            "place",
            "symbol",
            "close",
            "daily_return",
            "previous_date",
        )
    )


def rebased_performance(bars: DataFrame) -> DataFrame:
    """Rebase closes to 100 at the last close before each year, and compute the fraction of stocks outperformed.

    In a symbol's first year the base is its first bar.
    """
    bar = struct("trade_date", "close")
    previous_bar = col("previous")
    year_base = when(previous_bar.isNull(), bar).when(
        year(previous_bar["trade_date"]) < year("trade_date"), previous_bar
    )
    bars_with_base = bars.withColumn(
        "previous", lag(bar).over(symbol_date_window())
    ).withColumn(
        "base",
        last(year_base, True).over(
            symbol_date_window().rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    rebased = bars_with_base.select(
        "symbol",
        "trade_date",
        col("base.trade_date").alias("base_date"),
        (100 * to_price_units("close") / to_price_units("base.close")).alias("rebased"),
    )
    levels = pin(rebased.withColumn("level", F.round("rebased", 8)))
    return with_rank_counts(
        levels, ["trade_date"], "level", magnitude_band(col("level") - 100, finest=0.01)
    ).select(
        "symbol",
        "trade_date",
        "base_date",
        "rebased",
        col("n_total").alias("n_symbols"),
        try_divide("n_lower", col("n_total") - 1).alias("share_beaten"),
    )


def market_volumes(
    bars: DataFrame, listings: DataFrame, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Return the mean daily volume per market and period, and the symbol with the highest mean."""
    # Six decimal places are enough to distinguish any two different means over at most 366 days.
    exact_mean = col("total_volume").cast("decimal(19,0)") / col("n_days").cast(
        "decimal(4,0)"
    )
    top_stock = F.min(struct((-exact_mean).alias("shortfall"), "symbol", "avg_volume"))
    return (
        _with_market(average_volume(bars, periods), listings)
        .groupBy("market_code", *PERIOD)
        .agg(
            count("*").alias("n_symbols"),
            F.sum("n_days").alias("n_bars"),
            F.sum("total_volume").alias("total_volume"),
            (F.sum("total_volume") / F.sum("n_days")).alias("avg_volume"),
            top_stock["symbol"].alias("top_symbol"),
            top_stock["avg_volume"].alias("top_avg_volume"),
        )
    )


def market_summary(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Return advance/decline counts, mean and exact median return, and an index level per market and day.

    The index is equal-weighted with a base of 100.
    """
    market_day_key = ["market_code", "trade_date"]
    daily_return = col("daily_return")
    n_stocks = col("n_equal")
    returns = pin(
        _with_market(select_returns(bars), listings).select(
            *market_day_key, "daily_return"
        )
    )
    daily_stats = (
        cumulative_value_counts(
            returns, market_day_key, ["daily_return"], magnitude_band(daily_return)
        )
        .groupBy(*market_day_key)
        .agg(
            F.sum(when(daily_return > 0, n_stocks).otherwise(0)).alias("n_up"),
            F.sum(when(daily_return < 0, n_stocks).otherwise(0)).alias("n_down"),
            F.sum(when(daily_return == 0, n_stocks).otherwise(0)).alias("n_flat"),
            (F.sum(daily_return * n_stocks) / F.sum(n_stocks)).alias("mean_return"),
            median_from_counts("daily_return").alias("median_return"),
        )
    )
    cumulative_window = (
        Window.partitionBy("market_code")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return daily_stats.withColumn(
        "index_level", 100 * product(1 + col("mean_return")).over(cumulative_window)
    )


def market_betas(bars: DataFrame, listings: DataFrame, min_days: int = 30) -> DataFrame:
    """Return each listing's beta and correlation against the rest of its market.

    The benchmark is a leave-one-out mean, derived from the market's daily total minus the
    stock's own return, which avoids a pairwise self-join.
    """
    market_day_key = ["market_code", "trade_date"]
    constituents = listings.select("symbol", "market_code").dropna(
        subset=["market_code"]
    )
    returns = pin(select_returns(bars).join(constituents, "symbol"))
    totals = returns.groupBy(*market_day_key).agg(
        F.sum("daily_return").alias("total"), count("*").alias("n_stocks")
    )
    stock_return = col("daily_return")
    benchmark = col("benchmark")
    with_benchmark = returns.join(
        totals.filter(col("n_stocks") > 1), market_day_key
    ).withColumn("benchmark", (col("total") - stock_return) / (col("n_stocks") - 1))
    is_estimable = (count("*") >= min_days) & (
        F.max(benchmark) - F.min(benchmark) > _ROUNDING_NOISE
    )
    beta = when(
        has_variation(stock_return),
        try_divide(covar_pop(stock_return, benchmark), var_pop(benchmark)),
    ).otherwise(0.0)
    estimates = with_benchmark.groupBy("symbol").agg(
        count("*").alias("n_days"),
        when(is_estimable, beta).alias("beta"),
        when(is_estimable, correlation(stock_return, benchmark)).alias("correlation"),
    )
    return constituents.join(estimates, "symbol", "left").fillna(0, ["n_days"])
