"""Shared input loaders and default dates for jobs."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators.cleaning import clean_bars
from tickflow.operators.series import select_returns
from tickflow.sources import bronze
from tickflow.sources.datasets import read_dataset

# Fixed defaults keep job results deterministic. Every job accepts its dates as arguments.
RUN_CLOCK = datetime(2026, 3, 20, tzinfo=UTC)
LAST_TRADING_DAY = date(2026, 3, 17)
MERGE_STARTS = (datetime(2026, 3, 1, tzinfo=UTC), datetime(2026, 3, 10, tzinfo=UTC))
FIRST_SNAPSHOT = date(2026, 1, 5)
LAST_SNAPSHOT = date(2026, 3, 23)
WITHDRAWN_DATE = date(2026, 3, 16)
TEST_FROM = date(2026, 1, 1)

FEED_DATASETS = {
    "stocks": "landed_files",
    "batch": "history_files",
    "streaming": "broker_messages",
    "api": "quote_snapshots",
}

_BRONZE_TRANSFORMS = {
    "stocks": bronze.daily_documents,
    "batch": bronze.history_lines,
    "streaming": bronze.raw_events,
    "api": bronze.raw_quotes,
}


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid version of each daily bar."""
    return clean_bars(read_dataset(spark, data_dir, "daily_bars"))


def load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close returns from :func:`load_bars`."""
    return select_returns(load_bars(spark, data_dir))


def load_raw_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Load the raw data for ``feed`` in its bronze table schema."""
    return _BRONZE_TRANSFORMS[feed](read_dataset(spark, data_dir, FEED_DATASETS[feed]))


def load_raw_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {feed: load_raw_feed(spark, data_dir, feed) for feed in FEED_DATASETS}
