"""Column expressions for price ratios and statistics."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    rint,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

UNITS_PER_PRICE = 10_000


def to_price_units(price: Column | str) -> Column:
    """Scale a price to an integer number of ten-thousandths, stored as a double.

    Integer sums and differences are exact and a single division is correctly rounded, so equal
    ratios produce identical doubles. This keeps constant returns free of floating-point noise.
    """
    column = col(price) if isinstance(price, str) else price
    return rint(column.cast("double") * UNITS_PER_PRICE)


def relative_change(new_price: Column | str, old_price: Column | str) -> Column:
    """Return ``new_price / old_price - 1``."""
    return try_divide(
        to_price_units(new_price) - to_price_units(old_price), to_price_units(old_price)
    )


def mean_price(total: Column | str, count: Column) -> Column:
    return to_price_units(total) / (count.cast("double") * UNITS_PER_PRICE)


def volume_weighted_price(price: str = "price", volume: str = "volume") -> Column:
    """Return a group's volume-weighted average price (VWAP), or null if its total volume is not positive."""
    turnover = F.sum(to_price_units(price) * col(volume))
    return when(F.sum(volume) > 0, turnover / F.sum(volume) / UNITS_PER_PRICE)


def has_variation(values: Column | str) -> Column:
    """Return whether a group has more than one distinct value."""
    return F.min(values) < F.max(values)


def sample_stddev(values: Column | str) -> Column:
    """Return a group's sample standard deviation, or null for fewer than two values.

    Constant values give exactly 0, regardless of how partial aggregates are merged.
    """
    return when(has_variation(values), stddev_samp(values)).when(
        F.count(values) > 1, 0.0
    )


def _clamp_correlation(value: Column) -> Column:
    return when(value > 1, 1.0).when(value < -1, -1.0).otherwise(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return a group's Pearson correlation, or null if either input is constant (where ``corr`` would raise)."""
    coefficient = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return when(has_variation(x) & has_variation(y), _clamp_correlation(coefficient))


def window_correlation(x: Column | str, y: Column | str, window: WindowSpec) -> Column:
    """Return the Pearson correlation over ``window``, or null if either input is constant within the frame."""
    stddev_product = sqrt(var_pop(x).over(window) * var_pop(y).over(window))
    return _clamp_correlation(try_divide(covar_pop(x, y).over(window), stddev_product))
