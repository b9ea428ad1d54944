"""Detect and adjust for stock splits, which would otherwise look like crashes in the feeds' unadjusted prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, ifnull, lag, lit, product, when

from tickflow.functions.stats import to_price_units
from tickflow.operators.series import symbol_date_window

SPLIT_RATIOS = (2, 3, 4, 5, 10)


def adjust_for_splits(
    bars: DataFrame, ratios: Sequence[int] = SPLIT_RATIOS, tolerance: float = 0.1
) -> DataFrame:
    """Add ``split_ratio``, plus ``adjusted_close`` and ``adjusted_volume`` on the current share basis.

    A bar is treated as the first after a split if the price falls by one of the ``ratios``,
    or rises by it in a reverse split, within the relative ``tolerance``. The price level must hold for
    two bars on either side, so an erroneous close isn't flagged as a split. ``split_ratio`` is the
    number of new shares per old share, and is null on all other bars.
    """
    second_prev_close, prev_close, close, next_close = (
        to_price_units(lag("close", offset).over(symbol_date_window()))
        for offset in (2, 1, 0, -1)
    )
    price_moves = bars.withColumns(
        {"_step": prev_close / close, "_wider_step": second_prev_close / next_close}
    )

    def matches_ratio(ratio: float) -> Column:
        step_error, wider_step_error = (
            F.abs(col(name) / ratio - 1) for name in ("_step", "_wider_step")
        )
        return (step_error <= tolerance) & (wider_step_error <= 2 * tolerance)

    candidates = [
        candidate for ratio in ratios for candidate in (float(ratio), 1 / ratio)
    ]
    with_splits = price_moves.withColumn(
        "split_ratio",
        coalesce(*[when(matches_ratio(ratio), ratio) for ratio in candidates]),
    )
    later_bars = (
        Window.partitionBy("symbol")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    adjustment_factor = col("_shares")
    return (
        with_splits.withColumn(
            "_shares", ifnull(product("split_ratio").over(later_bars), lit(1.0))
        )
        .withColumn("adjusted_close", col("close").cast("double") / adjustment_factor)
        .withColumn("adjusted_volume", col("volume") * adjustment_factor)
        .drop("_step", "_wider_step", "_shares")
    )
