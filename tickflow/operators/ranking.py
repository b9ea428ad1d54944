"""Distributed ranks and medians for groups of any size.

A window function or exact percentile processes a whole group in a single task. To avoid that,
these operators count equal values first, bucket the values into *bands* that are sorted
independently, and accumulate only the band totals per group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    ifnull,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    signum,
    spark_partition_id,
    when,
    xxhash64,
)

from tickflow.session import pin

_BANDS_PER_LOG_STEP = 32
_TIE_SALT_BUCKETS = 1024


def magnitude_band(value: Column, finest: float = 1e-4) -> Column:
    """Return a log-scale band number that is non-decreasing in ``value``.

    Bands are about 3 percent wide, and no narrower than ``finest / 32`` around zero. This distributes
    values of any scale without sampling the data, and yields a few hundred bands per group.
    """
    return signum(value).cast("int") * ceil(
        log1p(F.abs(value) / finest) * _BANDS_PER_LOG_STEP
    )


def in_stretches(
    rows: DataFrame, order: Sequence[str], n_stretches: int | None = None
) -> DataFrame:
    """Range-partition ``rows`` by ``order`` into similarly sized partitions and add the partition ID as ``stretch``.

    Spark samples the range boundaries once per execution, so they are stable across task retries but
    may differ between actions. Use this only where the result does not depend on the boundaries.
    """
    partitioned = (
        rows.repartitionByRange(n_stretches, *order)
        if n_stretches
        else rows.repartitionByRange(*order)
    )
    return partitioned.withColumn("stretch", spark_partition_id())


def with_row_numbers(
    rows: DataFrame,
    group_col: str,
    order: Sequence[str],
    name: str,
    persist: Callable[[DataFrame], DataFrame] = pin,
) -> DataFrame:
    """Add column ``name`` with each group's 1-based row numbers by ``order``. Rows with a null group are dropped.

    Rows are numbered within range partitions and materialized by ``persist``; only the partition
    sizes are combined per group.
    """
    partition_key = [group_col, "stretch"]
    sort_key = [group_col, *order]
    ordered = in_stretches(rows, sort_key).sortWithinPartitions(sort_key)
    indexed = persist(ordered.withColumn("_number", monotonically_increasing_id()))
    sizes = indexed.groupBy(partition_key).agg(
        count("*").alias("size"), F.max("_number").alias("last")
    )
    offset = F.sum("size").over(Window.partitionBy(group_col).orderBy("stretch")) - col(
        "last"
    )
    with_offsets = indexed.join(
        sizes.select(*partition_key, offset.alias("_shift")), partition_key
    )
    return with_offsets.withColumn(name, col("_number") + col("_shift")).drop(
        "stretch", "_number", "_shift"
    )


def cumulative_value_counts(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    band: Column,
    repeat_for: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and distinct ``order`` value, with its frequency and cumulative count.

    ``n_equal`` counts the rows with that value, ``n_before`` those with a smaller one (nulls sort
    first) and ``n_total`` all rows in the group. ``band`` must be a non-null, non-decreasing function
    of ``order`` alone. ``rows`` is read twice, so materialize it with ``pin`` if it is expensive.

    Each value's row is repeated for every combination of ``repeat_for`` values that occurs with it.
    """
    banded = rows.select(*group_cols, *order, *repeat_for, band.alias("_band"))
    preceding = (Window.unboundedPreceding, -1)

    group_window = Window.partitionBy(*group_cols).orderBy("_band")
    band_counts = (
        banded.groupBy(*group_cols, "_band")
        .agg(count("*").alias("n_rows"))
        .select(
            *group_cols,
            "_band",
            ifnull(
                F.sum("n_rows").over(group_window.rowsBetween(*preceding)), lit(0)
            ).alias("_in_earlier_bands"),
            F.sum("n_rows").over(Window.partitionBy(*group_cols)).alias("n_total"),
        )
    )

    band_window = Window.partitionBy(*group_cols, "_band").orderBy(*order)
    value_counts = (
        banded.groupBy(*group_cols, "_band", *order, *repeat_for)
        .agg(count("*").alias("n_rows"))
        .withColumns(
            {
                "n_equal": F.sum("n_rows").over(band_window.rangeBetween(0, 0)),
                "_so_far_in_band": F.sum("n_rows").over(
                    band_window.rangeBetween(Window.unboundedPreceding, 0)
                ),
            }
        )
    )
    n_before = (
        col("_in_earlier_bands") + col("_so_far_in_band") - col("n_equal")
    ).alias("n_before")
    return value_counts.join(band_counts, [*group_cols, "_band"]).select(
        *group_cols, *order, *repeat_for, "n_equal", n_before, "n_total"
    )


def with_rank_counts(
    rows: DataFrame, group_cols: Sequence[str], value_col: str, band: Column
) -> DataFrame:
    """Add the counts ``n_lower``, ``n_higher`` and ``n_total``, which rank each row in its group by ``value_col``.

    The join key is salted to avoid skew from ties, such as all unchanged prices in a week. Counts
    are emitted only for the salts that occur, so salting adds no rows for values without ties.
    """
    salted = rows.withColumn("_share", pmod(xxhash64(*rows.columns), _TIE_SALT_BUCKETS))
    join_keys = [*group_cols, value_col, "_share"]
    rank_counts = cumulative_value_counts(
        salted, group_cols, [value_col], band, repeat_for=["_share"]
    ).select(
        *join_keys,
        col("n_before").alias("n_lower"),
        (col("n_total") - col("n_before") - col("n_equal")).alias("n_higher"),
        "n_total",
    )
    return salted.join(rank_counts, join_keys).drop("_share")


def median_from_counts(value_col: str) -> Column:
    """Return an exact median aggregate over the output of :func:`cumulative_value_counts`.

    For an even row count, the two middle values are averaged.
    """

    def value_at(position: Column) -> Column:
        in_range = (col("n_before") <= position) & (
            position < col("n_before") + col("n_equal")
        )
        return F.max(when(in_range, col(value_col)))

    return (
        value_at(floor((col("n_total") - 1) / 2)) + value_at(floor(col("n_total") / 2))
    ) / 2
