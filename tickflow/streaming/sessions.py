"""Sessionization of live trades by symbol. Trading halts and feed outages appear as gaps between sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, session_window
from pyspark.sql.streaming import StreamingQuery

from tickflow.plans.lake import Lake
from tickflow.session import with_settings
from tickflow.sources.folders import Location
from tickflow.streaming.sinks import start_append_stream
from tickflow.streaming.ticks import SHIFTED_TIME, clean_stream

_TABLE = "gold.sessions"
_MEASURE_COLUMNS = ("session_start", "session_end", "n_ticks", "volume")

# Merge sessions within each partition first to avoid shuffling every tick of a high-volume symbol.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def stream_sessions(
    lake: Lake, ticks: DataFrame, gap: str = "30 minutes", every: str | None = None
) -> StreamingQuery:
    """Append each session to ``gold.sessions`` once no timely tick can extend it.

    Within a session, neighbouring ticks are at most ``gap`` apart.
    """
    agg_exprs = F.min("event_ts"), F.max("event_ts"), count("*"), F.sum("volume")
    sessions_df = (
        clean_stream(ticks)
        .groupBy("symbol", session_window(SHIFTED_TIME, gap))
        .agg(*[expr.alias(name) for name, expr in zip(_MEASURE_COLUMNS, agg_exprs)])
    )
    with with_settings(lake.spark, _MERGE_BEFORE_SHUFFLE):
        return start_append_stream(lake, _TABLE, sessions_df, every)


def read_open_sessions(lake: Lake) -> DataFrame:
    """Read the open sessions from the state store, as of the last committed micro-batch."""
    checkpoint = lake.checkpoint(_TABLE)
    if not any(
        name.isdigit() for name in Location(lake.spark, f"{checkpoint}/commits").names()
    ):
        return lake[_TABLE].empty()
    state_df = lake.spark.read.format("statestore").load(checkpoint).select("value.*")
    # Each state row holds the grouping keys followed by the running aggregates in declaration order.
    return state_df.toDF(
        *state_df.columns[: -len(_MEASURE_COLUMNS)], *_MEASURE_COLUMNS
    ).select("symbol", *_MEASURE_COLUMNS)


def read_all_sessions(lake: Lake) -> DataFrame:
    """Return the union of closed and open sessions.

    Call this between runs, when the table and the state store reflect the same micro-batch.
    """
    return lake[_TABLE].read().unionByName(read_open_sessions(lake))
