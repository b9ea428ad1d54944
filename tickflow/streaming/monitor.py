"""Live data quality metrics for the event stream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.times import HOUR, floor_timestamp
from tickflow.operators.quality import TRADE_RULES, fails, passes
from tickflow.plans.feeds import STREAMING, Feed
from tickflow.plans.lake import Lake
from tickflow.sources.bronze import raw_events
from tickflow.streaming.sinks import start_upsert_stream

_FAILURE_COUNTERS = {
    "price_positive": "n_bad_price",
    "volume_present": "n_no_volume",
    "symbol_present": "n_no_symbol",
    "time_present": "n_no_time",
}


def stream_quality_counts(
    lake: Lake, messages: DataFrame, every: str | None = None, feed: Feed = STREAMING
) -> StreamingQuery:
    """Keep the failures of each rule per hour of arrival and broker queue in ``reports.stream_quality``.

    Every delivery counts, and none is too late. The state is one row per hour and queue.
    """
    counts_df = (
        feed.records(raw_events(messages))
        .groupBy(floor_timestamp("ingest_ts", HOUR).alias("hour_start"), "shard_no")
        .agg(
            count("*").alias("n_rows"),
            count_if(~col("decoded")).alias("n_undecodable"),
            *[
                count_if(fails(TRADE_RULES[rule])).alias(name)
                for rule, name in _FAILURE_COUNTERS.items()
            ],
            count_if(passes(TRADE_RULES)).alias("n_passed"),
        )
    )
    return start_upsert_stream(
        lake, "reports.stream_quality", counts_df, ["hour_start", "shard_no"], every
    )
