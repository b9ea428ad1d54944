"""Version history of bars across refetches, and point-in-time snapshots."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    explode,
    first,
    floor,
    greatest,
    ifnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    unix_seconds,
    when,
)

from tickflow.functions.stats import mean_price
from tickflow.functions.times import DAY, HOUR, slot, utc_midnight
from tickflow.operators.cleaning import BAR_KEY, BAR_VERSION, OHLCV, deduplicate


def _fetch_order_window(partition_col: str) -> WindowSpec:
    return Window.partitionBy(*BAR_KEY, partition_col).orderBy("valid_from")


def _merge_unchanged_spans(spans: DataFrame, partition_col: str) -> DataFrame:
    """Merge a bar's consecutive validity spans with equal values and assign each result a version ``number``.

    A span already numbered above 1 is known to differ from its predecessor. The gap between their
    numbers is preserved to leave room for spans numbered in other window partitions.
    """
    window = _fetch_order_window(partition_col)
    version = col("number")
    has_changed = ~col("values").eqNullSafe(lag("values").over(window))
    increment = when(version > 1, version - lag(version, 1, 1).over(window)).otherwise(
        has_changed.cast("int")
    )
    return (
        spans.withColumns(
            {
                "step": increment,
                "valid_to": ifnull("valid_to", lead("valid_from").over(window)),
            }
        )
        .withColumn(
            "number",
            F.sum("step").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*BAR_KEY, partition_col, "number", "values")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("n_fetches").alias("n_fetches"),
            F.max("last_hour").alias("last_hour"),
        )
    )


def version_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per bar version, with its validity span and fetch count.

    Reverting to earlier values creates a new version. Fetches and revisions per bar are unbounded, so
    they are first merged within each hour. Only an hour's first and last spans can extend into another
    hour, so only these are sorted per bar; the spans between them are numbered relative to the first.
    """
    hour = slot("ingest_ts", HOUR)
    fetches = deduplicate(deliveries, [*BAR_KEY, "ingest_ts"], ["bar_id"]).select(
        *BAR_KEY,
        hour.alias("hour"),
        hour.alias("last_hour"),
        struct(*OHLCV).alias("values"),
        col("ingest_ts").alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
        lit(1).alias("n_fetches"),
        lit(1).alias("number"),
    )
    version = col("number")
    inner_hour = when((version > 1) & col("valid_to").isNotNull(), col("hour"))
    hourly_spans = _merge_unchanged_spans(fetches, "hour").withColumn(
        "inner_hour", inner_hour
    )
    versions = _merge_unchanged_spans(hourly_spans, "inner_hour")
    offset = when(
        col("inner_hour").isNotNull(),
        first(version).over(_fetch_order_window("last_hour")),
    ).otherwise(0)
    return versions.select(
        *BAR_KEY,
        (offset + version).cast("int").alias("version_no"),
        "values.*",
        "valid_from",
        "valid_to",
        "n_fetches",
    )


def snapshots_as_known(
    deliveries: DataFrame,
    start_date: date,
    end_date: date,
    step_days: int = 7,
    window_size: int = 30,
) -> DataFrame:
    """Build point-in-time snapshots of each symbol's latest close and moving average.

    Cutoffs fall at midnight UTC every ``step_days`` days from ``start_date`` to ``end_date`` and
    include only data fetched strictly before them. Each bar version is shuffled once with the range
    of cutoffs it is valid for, and exploded only afterwards.
    """
    n_cutoffs = (end_date - start_date).days // step_days + 1
    elapsed_seconds = unix_seconds("ingest_ts") - unix_seconds(
        utc_midnight(lit(start_date))
    )
    first_cutoff = greatest(
        floor(elapsed_seconds / (step_days * DAY)) + 1, lit(0)
    ).cast("int")
    eligible_bars = deliveries.withColumn("first_cutoff", first_cutoff).filter(
        col("first_cutoff") < n_cutoffs
    )

    # Partition by symbol rather than by bar so that all later steps can reuse the partitioning.
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date", "first_cutoff")
    is_replaced = lead("trade_date").over(symbol_window) == col("trade_date")
    replaced_at = when(is_replaced, lead("first_cutoff").over(symbol_window))
    snapshot_bars = (
        deduplicate(eligible_bars, [*BAR_KEY, "first_cutoff"], BAR_VERSION)
        .withColumn("last_cutoff", ifnull(replaced_at, lit(n_cutoffs)) - 1)
        .select(
            *BAR_KEY,
            "close",
            explode(sequence("first_cutoff", "last_cutoff")).alias("cutoff"),
        )
    )

    recency_rank = row_number().over(
        Window.partitionBy("symbol", "cutoff").orderBy(desc("trade_date"))
    )
    recent_close = when(col("recency") <= window_size, col("close"))
    return (
        snapshot_bars.withColumn("recency", recency_rank)
        .groupBy("symbol", "cutoff")
        .agg(
            count("*").alias("n_bars"),
            F.max("trade_date").alias("last_date"),
            max_by("close", "trade_date").alias("last_close"),
            mean_price(F.sum(recent_close), count(recent_close)).alias(
                f"ma_{window_size}d"
            ),
        )
        .select(
            date_add(lit(start_date), col("cutoff") * step_days).alias("as_of"), "*"
        )
        .drop("cutoff")
    )
