"""Event-time window aggregation of tick streams, storing both closed and open windows.

Once the watermark passes a window, it is finalized and appended to its date and hour partition. The few open
windows are stored in the null partition, which is the only one ever overwritten. The cost of a micro-batch is
therefore independent of table size, and readers see both closed and open windows.

Spark's state store would retain every tick and window of a micro-batch until the next one, even for a multi-day
backlog. Each micro-batch is therefore aggregated by a batch job, which can spill to disk, and only the ticks in
open windows are kept as state.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tickflow import schemas
from tickflow.operators.cleaning import deduplicate
from tickflow.plans.lake import Lake
from tickflow.session import pin
from tickflow.sources.catalog import NULL_PARTITION
from tickflow.sources.tables import Table
from tickflow.streaming.sinks import for_each_batch

WINDOW_KEY = ["symbol", "window_start"]
_TICK_KEY = ["seq", "event_ts"]


@dataclass(frozen=True)
class Windows:
    """Tumbling or sliding windows aligned to the Unix epoch, with ``width`` and ``slide`` in microseconds."""

    width: int
    slide: int

    @classmethod
    def of(cls, spark: SparkSession, width: str, slide: str | None = None) -> "Windows":
        """Create windows from duration strings accepted by Spark's ``window``, such as ``"5 minutes"``."""

        def to_micros(duration: str) -> int:
            first_window_df = spark.range(1).select(
                window(timestamp_micros("id"), duration)
            )
            return first_window_df.select(unix_micros("window.end")).first()[0]

        windows = cls(to_micros(width), to_micros(slide or width))
        if windows.slide > windows.width:
            raise ValueError(
                f"The slide of {slide} must be no longer than the width of {width}."
            )
        return windows

    def pane(self, time_col: str) -> Column:
        """Return the start of the pane (the interval between adjacent window boundaries) containing ``time_col``."""
        micros = unix_micros(time_col)
        since_start = pmod(micros, self.slide)
        since_end = pmod(micros - self.width, self.slide)
        return timestamp_micros(micros - least(since_start, since_end))

    def spread(self, df: DataFrame, time_col: str) -> DataFrame:
        """Explode each row into one row per window containing ``time_col``, adding ``window_start``."""
        micros = unix_micros(time_col)
        window_starts = sequence(
            micros - pmod(micros, self.slide), micros - self.width + 1, lit(-self.slide)
        )
        return df.withColumn("window_start", explode(window_starts)).withColumn(
            "window_start", timestamp_micros("window_start")
        )


def start_window_aggregation(
    lake: Lake,
    name: str,
    ticks: DataFrame,
    windows: Windows,
    aggregate: Callable[[DataFrame], DataFrame],
    delay: int,
    every: str | None,
) -> StreamingQuery:
    """Incrementally update the table ``name`` by applying ``aggregate`` to the deduplicated ``ticks`` stream.

    ``aggregate`` must return one row per :data:`WINDOW_KEY`. The watermark lags the latest event time by
    ``delay`` microseconds.
    """
    process_batch = partial(
        _process_window_batch,
        name=name,
        windows=windows,
        aggregate=aggregate,
        delay=delay,
    )
    return for_each_batch(lake, name, ticks, process_batch, every)


def get_open_windows(table: Table) -> DataFrame:
    """Return the windows that the watermark has not yet closed."""
    partition_path = "/".join(
        f"{column}={NULL_PARTITION}" for column in table.partitions
    )
    return table.read_folders(filter(table.location.holds, [partition_path]))


def get_tick_state_table(lake: Lake, name: str) -> Table:
    """Return the table of ticks in open windows, the only state kept by the stream that writes to ``name``."""
    return Table(lake.spark, f"{lake.checkpoint(name)}/carried", schemas.TICKS)


def _process_window_batch(
    lake: Lake,
    ticks: DataFrame,
    name: str,
    windows: Windows,
    aggregate: Callable[[DataFrame], DataFrame],
    delay: int,
) -> None:
    """Append newly closed windows, then overwrite the open windows and the tick state.

    State is written last, so a batch that fails before that write is retried on the same input. If it fails
    afterwards, its ticks are already in the state or behind the watermark, so the retry changes nothing.
    """
    closed_table = lake[name]
    state_table = get_tick_state_table(lake, name)
    open_table = replace(
        closed_table,
        partitions=dict.fromkeys(
            closed_table.partitions, lambda: lit(None).cast("int")
        ),
    )
    open_table.finish_interrupted_merges()
    state_table.finish_interrupted_merges()
    is_from_state = col("is_carried")
    event_micros = unix_micros("event_ts")
    start_micros = unix_micros("window_start")
    new_ticks_df = ticks.select(*state_table.columns, lit(False).alias("is_carried"))
    all_ticks_df = (
        state_table.read().withColumn("is_carried", lit(True)).union(new_ticks_df)
    )

    panes_df = pin(
        all_ticks_df.groupBy(windows.pane("event_ts").alias("pane"), is_from_state).agg(
            F.max(event_micros).alias("latest")
        )
    )
    cutoffs = dict(
        panes_df.groupBy(is_from_state)
        .agg(F.max("latest") - delay - windows.width)
        .collect()
    )
    if False not in cutoffs:
        return
    cutoff = max(cutoffs.values())
    is_newly_closed = (start_micros <= cutoff) & (
        start_micros > cutoffs[True] if True in cutoffs else lit(True)
    )

    def deduplicate_ticks(df: DataFrame) -> DataFrame:
        return deduplicate(df, _TICK_KEY, ["is_carried"]).drop("is_carried")

    existing_df = closed_table.read_partitions_of(
        windows.spread(panes_df, "pane").filter(is_newly_closed)
    )
    newly_closed_df = (
        aggregate(deduplicate_ticks(all_ticks_df))
        .filter(is_newly_closed)
        .join(existing_df, WINDOW_KEY, "left_anti")
    )
    closed_table.append(closed_table.clustered(newly_closed_df))
    retained_ticks_df = pin(
        deduplicate_ticks(all_ticks_df.filter(event_micros > cutoff))
    )
    open_table.swap_partitions(
        aggregate(retained_ticks_df).filter(start_micros > cutoff)
    )
    state_table.swap_partitions(retained_ticks_df)
