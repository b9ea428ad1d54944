"""Data lake layout: table definitions, storage paths and partitioning."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, trunc, year

from tickflow import schemas
from tickflow.functions.times import HOUR, slot, utc_date
from tickflow.session import new_scratch_path
from tickflow.sources.folders import Location
from tickflow.sources.tables import Partitions, Table


def _partition_by_columns(*names: str) -> Partitions:
    return {name: lambda name=name: col(name) for name in names}


def _partition_by_date(timestamp_col: str, name: str = "trade_date") -> Partitions:
    return {name: lambda: utc_date(timestamp_col)}


def _partition_by_hour(timestamp_col: str, name: str = "trade") -> Partitions:
    return {
        **_partition_by_date(timestamp_col, f"{name}_date"),
        f"{name}_hour": lambda: pmod(slot(timestamp_col, HOUR), 24).cast("int"),
    }


# Fully rebuilt tables are partitioned by year, which every task can write without an extra shuffle. Merge
# targets use partitions spanning roughly one delivery, since a merge rewrites each partition it touches.
_BY_INGEST_DATE = _partition_by_columns("ingest_date")
_BY_YEAR = {"trade_year": lambda: year("trade_date")}
_BY_QUARTER = {"trade_quarter": lambda: trunc("trade_date", "quarter")}
_BY_DELIVERY = {
    **_partition_by_date("ingest_ts", "ingest_date"),
    "sent_by": lambda: col("feed"),
}
_BY_EVENT_DATE = _partition_by_date("event_ts")
_BY_EVENT_HOUR = _partition_by_hour("event_ts")
_BY_PERIOD = {
    **_partition_by_columns("period"),
    "period_year": lambda: year("period_start"),
}

TABLES: dict[str, tuple[str, Partitions]] = {
    "bronze.attempts": (schemas.ATTEMPTS, _partition_by_columns("run_id")),
    "bronze.stocks": (schemas.BRONZE_DOCUMENTS, _BY_INGEST_DATE),
    "bronze.batch": (schemas.BRONZE_LINES, _BY_INGEST_DATE),
    "bronze.api": (schemas.BRONZE_QUOTES, _BY_INGEST_DATE),
    "bronze.api_field_list": (schemas.FIELD_LIST, {}),
    "bronze.streaming": (schemas.BRONZE_EVENTS, _BY_INGEST_DATE),
    "silver.stocks": (schemas.SILVER_FILE_BARS, _BY_YEAR),
    "silver.batch": (schemas.SILVER_FILE_BARS, _BY_YEAR),
    "silver.api": (schemas.SILVER_QUOTES, _BY_EVENT_HOUR),
    "silver.streaming": (schemas.SILVER_EVENTS, _BY_EVENT_HOUR),
    "silver.api_hours": (schemas.SLOT_BARS, _partition_by_hour("slot_start")),
    "silver.streaming_hours": (schemas.SLOT_BARS, _partition_by_hour("slot_start")),
    "silver.unified_bars": (schemas.UNIFIED_BARS, _BY_YEAR),
    "silver.accepted_bars": (schemas.DAILY_BARS, _BY_DELIVERY),
    "silver.bars": (schemas.SILVER_BARS, _BY_QUARTER),
    "silver.previous_closes": (
        schemas.PREVIOUS_CLOSES,
        {"next_close_year": lambda: year("next_close_on")},
    ),
    "silver.live_ticks": (schemas.SILVER_LIVE_TICKS, _BY_EVENT_DATE),
    "quarantine.stocks": (schemas.QUARANTINED_FILE_BARS, _BY_INGEST_DATE),
    "quarantine.batch": (schemas.QUARANTINED_FILE_BARS, _BY_INGEST_DATE),
    "quarantine.api": (schemas.QUARANTINED_QUOTES, _BY_INGEST_DATE),
    "quarantine.streaming": (schemas.QUARANTINED_EVENTS, _BY_INGEST_DATE),
    "quarantine.bars": (
        schemas.QUARANTINED_BARS,
        _partition_by_date("ingest_ts", "ingest_date"),
    ),
    "quarantine.live_ticks": (
        schemas.QUARANTINED_TICKS,
        _partition_by_columns("reason"),
    ),
    "gold.daily_metrics": (schemas.DAILY_METRICS, _BY_YEAR),
    "gold.moving_averages": (schemas.MOVING_AVERAGES, _BY_YEAR),
    "gold.volatility": (schemas.VOLATILITY, _BY_PERIOD),
    "gold.comparison": (schemas.COMPARISON, _BY_PERIOD),
    "gold.quote_bars": (schemas.QUOTE_BARS, _partition_by_columns("trade_date")),
    "gold.event_bars": (schemas.EVENT_BARS, _partition_by_columns("trade_date")),
    "gold.latest_quotes": (schemas.LATEST_QUOTES, {}),
    "gold.intraday_bars": (
        schemas.INTRADAY_BARS,
        _partition_by_hour("window_start", "closed"),
    ),
    "gold.sliding_averages": (
        schemas.SLIDING_AVERAGES,
        _partition_by_hour("window_start", "closed"),
    ),
    "gold.sessions": (schemas.SESSIONS, _partition_by_date("session_start")),
    "gold.price_alerts": (schemas.PRICE_ALERTS, _partition_by_columns("trade_date")),
    "reports.runs": (schemas.RUNS, _partition_by_date("started_at", "run_date")),
    "reports.failed_requests": (
        schemas.FAILED_REQUESTS,
        _partition_by_date("requested_at", "run_date"),
    ),
    "reports.entries": (schemas.ENTRIES, _partition_by_columns("run_id")),
    "reports.cycles": (schemas.CYCLES, _partition_by_columns("cycle")),
    "reports.refetch_calls": (
        schemas.REFETCH_CALLS,
        _partition_by_columns("call_date"),
    ),
    "reports.bar_changes": (schemas.BAR_CHANGES, _partition_by_columns("merge_id")),
    "reports.average_changes": (
        schemas.AVERAGE_CHANGES,
        _partition_by_columns("merge_id"),
    ),
    "reports.withdrawals": (schemas.WITHDRAWALS, {}),
    "reports.withdrawn_bars": (schemas.WITHDRAWN_BARS, _BY_INGEST_DATE),
    "reports.rule_counts": (schemas.RULE_COUNTS, _partition_by_columns("feed")),
    "reports.stocks_file_counts": (schemas.FILE_COUNTS, _BY_INGEST_DATE),
    "reports.batch_file_counts": (schemas.FILE_COUNTS, _BY_INGEST_DATE),
    "reports.deliveries": (schemas.DELIVERIES, {}),
    "reports.stream_quality": (
        schemas.STREAM_QUALITY,
        _partition_by_date("hour_start", "ingest_date"),
    ),
    "reports.forecast_errors": (
        schemas.FORECAST_ERRORS,
        _partition_by_columns("model"),
    ),
}

PUBLISHED_TABLES = (
    "gold.daily_metrics",
    "gold.moving_averages",
    "gold.volatility",
    "gold.comparison",
)
SERVED_TABLES = tuple(
    name for name in TABLES if name.startswith(("silver.", "quarantine.", "gold."))
)
STREAM_SINK_TABLES = ("silver.live_ticks", "quarantine.live_ticks", "gold.sessions")

# These tables are also partitioned by a hash of the symbol, so a correction rewrites only part of each year.
# gold.comparison would not benefit, because its ranks depend on every symbol in a period.
SYMBOL_BUCKETED_TABLES = (
    "silver.stocks",
    "silver.batch",
    "silver.unified_bars",
    *PUBLISHED_TABLES[:3],
)
BUCKET_COLUMN = "symbol_bucket"
DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class Lake:
    """A root directory containing the landing zone, each layer's tables and the streaming checkpoints.

    ``lake["gold.volatility"]`` is the table at ``<root>/gold/volatility``. It is registered as
    ``<catalog_prefix>gold.volatility``, so lakes with different prefixes can share a catalog.

    ``symbol_buckets`` is fixed when the lake is first used and can be omitted afterwards. Choose it so
    that each bucket holds a few hundred megabytes of bars per year.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    catalog_prefix: str = ""
    symbol_buckets: int | None = None
    clients: SparkSession | None = field(default=None, repr=False)

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, symbol_buckets: int = 1
    ) -> "Lake":
        """Create an empty lake in the cluster's shared directory, with a unique catalog prefix.

        Most scratch lakes are written once and never corrected, so bucketing is off by default.
        """
        prefix = f"scratch_{uuid.uuid4().hex[:12]}_"
        return cls(
            spark,
            new_scratch_path(spark, label),
            catalog_prefix=prefix,
            symbol_buckets=symbol_buckets,
        )

    def __getitem__(self, name: str) -> Table:
        ddl, partitions = TABLES[name]
        if self.n_buckets > 1 and name in SYMBOL_BUCKETED_TABLES:
            partitions = {**partitions, BUCKET_COLUMN: self.bucket}
        path = f"{self.root}/{name.replace('.', '/')}"
        catalog_table_name = (
            self.catalog_prefix + name if name in SERVED_TABLES else None
        )
        return Table(
            self.spark,
            path,
            ddl,
            partitions,
            self.format,
            catalog_table_name,
            self.clients,
            name in STREAM_SINK_TABLES,
        )

    @cached_property
    def n_buckets(self) -> int:
        """The bucket count, persisted on first use. A lake with tables but no stored count is unbucketed."""
        layout_dir = Location(self.spark, f"{self.root}/layout")
        if not layout_dir.names():
            has_tables = any(
                map(Location(self.spark, self.root).holds, ("silver", "gold"))
            )
            (
                layout_dir
                / f"{BUCKET_COLUMN}s={1 if has_tables else self.symbol_buckets or DEFAULT_BUCKETS}"
            ).make_folder()
        [stored_count] = (int(name.partition("=")[2]) for name in layout_dir.names())
        if self.symbol_buckets not in (None, stored_count):
            raise ValueError(
                f"The lake in {self.root} has {stored_count} symbol buckets, not {self.symbol_buckets}."
            )
        return stored_count

    def bucket(self) -> Column:
        """Return a row's bucket. Uses Spark's shuffle hash, so tasks partitioned by symbol span few buckets."""
        return pmod(F.hash("symbol"), self.n_buckets)

    def in_session(self, spark: SparkSession) -> "Lake":
        """Return a copy bound to a micro-batch session. Its writes remain visible to SQL in the original session."""
        return replace(self, spark=spark, clients=self.clients or self.spark)

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def call_ledger(self) -> str:
        return Location(self.spark, f"{self.root}/calls").absolute

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/checkpoints/{stream}"

    def is_streamed(self, name: str) -> bool:
        """Return whether a streaming query has ever been started for the table ``name``."""
        return Location(self.spark, self.checkpoint(name)).exists()

    def attach(self, take_over: bool = False) -> None:
        """Register the existing silver, quarantine and gold tables for SQL access, including later writes.

        This rescans the tables, so it also discovers data written by sessions using another catalog. Raises if
        a table name is registered to another lake, unless ``take_over`` is set to reassign the names to this one.
        """
        tables = [self[name] for name in SERVED_TABLES]
        for table in tables:
            if take_over:
                table.entry.release()
            table.entry.check()
        for table in tables:
            if table.location.exists():
                table.register(catch_up=True)

    def publish(self, names: Iterable[str] | None = None) -> None:
        """Register the named tables (default: all existing served tables) without rescanning registered ones."""
        for name in names or [
            name for name in SERVED_TABLES if self[name].location.exists()
        ]:
            self[name].register()
