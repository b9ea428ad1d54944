"""Streaming file sources and lake table sinks."""

from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)

from tickflow.plans.lake import Lake
from tickflow.session import pin
from tickflow.sources.folders import Location
from tickflow.sources.tables import Table

MAX_FILE_AGE = timedelta(days=7)


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    format: str = "parquet",
    max_age: timedelta = MAX_FILE_AGE,
    **options: str,
) -> DataFrame:
    """Read files arriving in ``folder`` as a stream with an explicit schema.

    Files more than ``max_age`` older than the newest file are neither tracked nor ingested. Use an ``Inbox``
    if files may be copied in with an old modification time.
    """
    Location(spark, folder).make_folder()
    return spark.readStream.load(
        folder, format, schema, maxFileAge=f"{max_age.total_seconds():.0f}s", **options
    )


class _FirstCommitListener(StreamingQueryListener):
    """Re-register a sink's empty view once the stream commits its first data files."""

    def __init__(self, table: Table, run_id: str):
        self.table, self.run_id = table, run_id

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        if str(event.progress.runId) == self.run_id and self.table.has_files():
            self.table.spark.streams.removeListener(self)
            if self.table.is_registered():
                self.table.register()

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self.run_id:
            self.table.spark.streams.removeListener(self)


def start_writer(
    writer: DataStreamWriter, lake: Lake, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from the lake's checkpoint for ``name`` if one exists."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", lake.checkpoint(name))
        .trigger(**trigger)
        .start()
    )


def start_append_stream(
    lake: Lake, name: str, df: DataFrame, every: str | None
) -> StreamingQuery:
    """Append a stream to the table ``name`` with exactly-once semantics. It must be the table's only writer."""
    table = lake[name]
    if not table.location.holds("_spark_metadata") and table.location.names():
        raise ValueError(
            f"{table.path} has rows from a batch job, which a stream's readers would not see."
        )
    writer = (
        table.with_partition_columns(df)
        .writeStream.format(table.format)
        .partitionBy(*table.partitions)
    )
    # With a long-running stream, the table's view may be registered at any time.
    view_may_be_empty = (
        table.name and (every or table.is_registered()) and not table.has_files()
    )
    query = start_writer(writer.option("path", table.path), lake, name, every)
    if view_may_be_empty:
        lake.spark.streams.addListener(_FirstCommitListener(table, query.runId))
    return query


def for_each_batch(
    lake: Lake,
    name: str,
    df: DataFrame,
    process_batch: Callable[[Lake, DataFrame], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, as a batch is retried after a crash."""

    def on_batch(batch_df: DataFrame, _batch_id: int) -> None:
        process_batch(lake.in_session(batch_df.sparkSession), batch_df)

    return start_writer(
        df.writeStream.outputMode(output_mode).foreachBatch(on_batch), lake, name, every
    )


def start_upsert_stream(
    lake: Lake, name: str, updates_df: DataFrame, keys: Sequence[str], every: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregate into the table ``name``, including groups that are not yet final."""

    def upsert_batch(lake: Lake, batch_df: DataFrame) -> None:
        lake[name].upsert(pin(batch_df), keys)

    return for_each_batch(lake, name, updates_df, upsert_batch, every, "update")


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
