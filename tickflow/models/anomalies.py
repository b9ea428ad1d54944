"""Daily anomaly scores relative to each stock's own history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    ifnull,
    lit,
    log,
    log1p,
    median,
    nullif,
    sqrt,
    struct,
    when,
)

from tickflow.functions.stats import to_price_units
from tickflow.operators.cleaning import BAR_KEY
from tickflow.operators.series import daily_returns

MEASURES = ("return", "range", "volume", "trades")

# Scale factors that convert the median and mean absolute deviations of a normal distribution
# to its standard deviation.
_MEDIAN_ABS_DEVIATION_SCALE = 1.4826
_MEAN_ABS_DEVIATION_SCALE = 1.2533


def _transformed_measures() -> dict[str, Column]:
    """Return each measure transformed to a roughly symmetric distribution."""
    high = to_price_units("high")
    low = to_price_units("low")
    return {
        "return": log1p("daily_return"),
        "range": when(high >= low, sqrt((high - low) / to_price_units("close"))),
        "volume": log1p(greatest("volume", lit(0))),
        "trades": log("n_ticks"),
    }


def score_trading_anomalies(
    bars: DataFrame, trade_counts: DataFrame, min_days: int = 8, limit: float = 3.5
) -> DataFrame:
    """Compute robust z-scores for each bar's return, range, volume and trade count.

    Scores use the stock's median and median absolute deviation (MAD), so splits and mistyped
    prices stand out instead of inflating the scale. Each ``*_z`` is null if the measure is missing
    for that day or the stock has fewer than ``min_days`` observations of it. ``score`` is the
    largest absolute z-score, ``main_cause`` names its measure, and ``unusual`` flags scores above
    ``limit`` (Iglewicz and Hoaglin, 1993).

    ``trade_counts`` provides ``n_ticks`` for the symbols and days covered by the event feed.
    """
    symbol_window = Window.partitionBy("symbol")
    bars_with_counts = bars.join(trade_counts, list(BAR_KEY), "left")
    measures = daily_returns(bars_with_counts).withColumns(_transformed_measures())
    deviations = measures.withColumns(
        {name: col(name) - median(name).over(symbol_window) for name in MEASURES}
    )

    def z_score(name: str) -> Column:
        abs_deviation = F.abs(name)
        # The MAD is 0 when most values are identical, so fall back to the mean absolute deviation.
        scale = coalesce(
            nullif(median(abs_deviation).over(symbol_window), lit(0.0))
            * _MEDIAN_ABS_DEVIATION_SCALE,
            nullif(avg(abs_deviation).over(symbol_window), lit(0.0))
            * _MEAN_ABS_DEVIATION_SCALE,
            lit(1.0),
        )
        return when(count(name).over(symbol_window) >= min_days, col(name) / scale)

    scored = deviations.withColumns({f"{name}_z": z_score(name) for name in MEASURES})
    top_measure = greatest(
        *[
            struct(F.abs(f"{name}_z").alias("score"), lit(name).alias("cause"))
            for name in MEASURES
        ]
    )
    return scored.select(
        *BAR_KEY,
        "daily_return",
        "n_ticks",
        *[f"{name}_z" for name in MEASURES],
        top_measure["score"].alias("score"),
        when(top_measure["score"] > 0, top_measure["cause"]).alias("main_cause"),
        ifnull(top_measure["score"] > limit, lit(False)).alias("unusual"),
    )
