"""Pairwise stock comparisons. Cost scales with the requested pairs rather than all possible pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    greatest,
    ifnull,
    lag,
    least,
    lit,
    map_filter,
    map_from_entries,
    map_zip_with,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tickflow.functions.stats import correlation, window_correlation
from tickflow.session import broadcast_if_small, pin

PAIR_KEY = ("symbol_a", "symbol_b")
PAIRS_PER_SALT = 500

# Each pair has one salt, so adding it to the grouping key reuses the last join's partitioning without a shuffle.
_SALTED_PAIR_KEY = (*PAIR_KEY, "symbol_b_share")


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate unordered pairs and drop self-pairs, so that ``symbol_a < symbol_b``."""
    filtered = pairs.filter(col("symbol_a") != col("symbol_b"))
    return filtered.select(
        least(*PAIR_KEY).alias("symbol_a"), greatest(*PAIR_KEY).alias("symbol_b")
    ).distinct()


def _with_histories(
    returns: DataFrame, pairs: DataFrame, pairs_per_share: int
) -> DataFrame:
    """Join each symbol's history to distinct ``pairs`` as a date-to-return map, bounded by the calendar length.

    A symbol such as an index may appear in a large fraction of the pairs. To avoid join skew, these
    hot keys are salted and their history is replicated once per salt.
    """
    n_salts_agg = ceil(count("*") / pairs_per_share).alias("n_shares")
    salt_counts = (
        pairs.select(explode(array(*PAIR_KEY)).alias("symbol"))
        .groupBy("symbol")
        .agg(n_salts_agg)
    )
    hot_symbols = broadcast_if_small(pin(salt_counts.filter("n_shares > 1")))
    n_salts = ifnull("n_shares", lit(1))
    histories = (
        returns.groupBy("symbol")
        .agg(
            map_from_entries(collect_list(struct("trade_date", "daily_return"))).alias(
                "history"
            )
        )
        .join(hot_symbols, "symbol", "left")
        .select("symbol", explode(sequence(lit(0), n_salts - 1)), "history")
    )
    for side, other_side in (PAIR_KEY, PAIR_KEY[::-1]):
        joined = pairs.join(hot_symbols.withColumnRenamed("symbol", side), side, "left")
        pairs = joined.withColumn(
            f"{side}_share", pmod(xxhash64(other_side), n_salts)
        ).drop("n_shares")
    for side in PAIR_KEY:
        join_keys = [side, f"{side}_share"]
        pairs = pairs.join(
            histories.toDF(*join_keys, f"{side}_history"), join_keys, "left"
        )
    return pairs


def _align_pair_returns(
    returns: DataFrame, pairs: DataFrame, pairs_per_share: int
) -> DataFrame:
    """Align each pair's returns as ``x`` and ``y``, with one row per date on which both are present.

    A pair with no overlapping dates gets one row of nulls. Histories are shuffled as maps and
    exploded only after the last shuffle.
    """
    zipped = map_zip_with(
        "symbol_a_history",
        "symbol_b_history",
        lambda _, x, y: struct(x.alias("x"), y.alias("y")),
    )
    overlap = map_filter(
        zipped, lambda _, value: value["x"].isNotNull() & value["y"].isNotNull()
    )
    pair_histories = _with_histories(returns, distinct_pairs(pairs), pairs_per_share)
    exploded = pair_histories.select(
        *_SALTED_PAIR_KEY, explode_outer(overlap).alias("trade_date", "returns")
    )
    return exploded.select(*_SALTED_PAIR_KEY, "trade_date", "returns.*")


def compare_pairs(
    returns: DataFrame, pairs: DataFrame, pairs_per_share: int = PAIRS_PER_SALT
) -> DataFrame:
    """Compute each requested pair's return correlation, with the count and range of its overlapping dates.

    A pair stays in the result even if a symbol has no returns at all.
    """
    return (
        _align_pair_returns(returns, pairs, pairs_per_share)
        .groupBy(*_SALTED_PAIR_KEY)
        .agg(
            count("trade_date").alias("n_days"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            correlation("x", "y").alias("correlation"),
        )
        .drop("symbol_b_share")
    )


def rolling_correlation(
    returns: DataFrame,
    pairs: DataFrame,
    window_size: int = 30,
    pairs_per_share: int = PAIRS_PER_SALT,
) -> DataFrame:
    """Compute each requested pair's rolling correlation over its last ``window_size`` overlapping dates."""
    pair_window = Window.partitionBy(*_SALTED_PAIR_KEY).orderBy("trade_date")
    return (
        _align_pair_returns(returns, pairs, pairs_per_share)
        .select(
            *PAIR_KEY,
            "trade_date",
            lag("trade_date", window_size - 1).over(pair_window).alias("from_date"),
            window_correlation(
                "x", "y", pair_window.rowsBetween(1 - window_size, 0)
            ).alias("correlation"),
        )
        .filter(col("from_date").isNotNull())
    )
