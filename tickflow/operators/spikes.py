"""Detect erroneous trade prices by comparing each trade with its neighbours."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    col,
    get,
    ifnull,
    lag,
    lead,
    lit,
    shiftright,
    sort_array,
    when,
)

from tickflow.functions.times import utc_date
from tickflow.operators.ranking import in_stretches


def _neighbour_prices(window: WindowSpec, radius: int) -> Column:
    """Return the prices of the ``radius`` trades before and after each row, null beyond the partition bounds."""
    return array(
        *[
            lag("price", offset).over(window)
            for offset in range(-radius, radius + 1)
            if offset
        ]
    )


def _has_full_window(window: WindowSpec, radius: int) -> Column:
    return (
        lag("seq", radius).over(window).isNotNull()
        & lead("seq", radius).over(window).isNotNull()
    )


def detect_price_spikes(
    ticks: DataFrame,
    radius: int = 5,
    min_neighbours: int = 4,
    limit: float = 0.2,
    n_stretches: int | None = None,
) -> DataFrame:
    """Return the trades whose relative deviation from their neighbours' median price exceeds ``limit``.

    A trade's neighbours are the ``radius`` trades on either side of it for the same symbol and UTC day.

    A heavily traded symbol's day is too large for one task, so the ordered trades are split into
    ``n_stretches`` ranges of about equal size (by default, the number of shuffle partitions). This also
    splits bursts, even at a single timestamp. Within a range, trades at least ``radius`` rows from both
    ends have a full window. The remaining trades are evaluated in a second pass over the first and last
    ``2 * radius`` trades of every range, where they have the same neighbours as in the full day.
    """
    day_keys = ["symbol", "trade_date"]
    threshold = lit(Decimal(str(limit)))
    price = col("price")
    neighbours = col("neighbours")
    # Cheap prefilter: the median lies between the neighbours' min and max, which rules out most trades.
    is_candidate = (price > array_min(neighbours) * (1 + threshold)) | (
        price < array_max(neighbours) * (1 - threshold)
    )

    range_window = Window.partitionBy(*day_keys, "stretch").orderBy("event_ts", "seq")
    prefiltered = (
        in_stretches(
            ticks.select("seq", "symbol", "event_ts", "price"),
            ["symbol", "event_ts", "seq"],
            n_stretches,
        )
        .withColumn("trade_date", utc_date("event_ts"))
        .withColumns(
            {
                "neighbours": _neighbour_prices(range_window, radius),
                "settled": _has_full_window(range_window, radius),
                "in_outline": ~_has_full_window(range_window, 2 * radius),
            }
        )
        .filter(col("in_outline") | is_candidate)
        .withColumn("neighbours", when(col("settled"), neighbours))
    )

    day_window = Window.partitionBy(
        *day_keys, when(~col("in_outline"), col("stretch"))
    ).orderBy("event_ts", "seq")
    candidates = (
        prefiltered.withColumn(
            "neighbours", ifnull(neighbours, _neighbour_prices(day_window, radius))
        )
        .filter(is_candidate)
        .withColumn("neighbours", sort_array(array_compact(neighbours)))
        .withColumn("n_neighbours", array_size(neighbours))
    )

    count = col("n_neighbours")
    twice_median = get(neighbours, shiftright(count - 1, 1)) + get(
        neighbours, shiftright(count, 1)
    )
    return candidates.filter(
        (count >= min_neighbours)
        & (F.abs(price * 2 - twice_median) > twice_median * threshold)
    ).select(
        "seq",
        "symbol",
        "event_ts",
        "price",
        "n_neighbours",
        (twice_median.cast("double") / 2).alias("neighbour_median"),
        ((price * 2 - twice_median).cast("double") / twice_median.cast("double")).alias(
            "deviation"
        ),
    )
