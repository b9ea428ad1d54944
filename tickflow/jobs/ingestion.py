"""Jobs that land quote API responses and report on ingestion runs, symbol coverage and quota usage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickflow.jobs.inputs import LAST_TRADING_DAY
from tickflow.operators import coverage, replies
from tickflow.operators.cleaning import valid_bars
from tickflow.plans.ingest import land_responses
from tickflow.plans.lake import Lake
from tickflow.sources.datasets import read_dataset
from tickflow.sources.service import DAILY_ENDPOINT, QUOTE_ENDPOINT


def _classify_daily_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = read_dataset(spark, data_dir, "api_responses")
    return replies.classify_responses(
        responses.filter(col("endpoint") == DAILY_ENDPOINT)
    )


def ingest_daily_to_landing(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write accepted daily responses to the landing zone by UTC date and return each request's status."""
    lake = lake or Lake.scratch(spark, "daily-landing")
    outcomes = land_responses(
        lake, read_dataset(spark, data_dir, "api_responses"), DAILY_ENDPOINT
    )
    return outcomes.select(
        "request_id", "symbol", "status", "message", "n_days", "source_file"
    )


def ingest_quotes_to_landing(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write accepted quote responses to the landing zone and return each request's status and landed payload."""
    lake = lake or Lake.scratch(spark, "quote-landing")
    outcomes = land_responses(
        lake, read_dataset(spark, data_dir, "api_responses"), QUOTE_ENDPOINT
    )
    return outcomes.select(
        "request_id", "symbol", "status", "ingest_ts", "ingest_date", "payload"
    )


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each daily run with the number of symbols saved and the symbols that failed."""
    return replies.run_summary(_classify_daily_responses(spark, data_dir))


def symbol_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which watchlist symbols the API supports, based on its responses. Nothing is persisted."""
    return replies.symbol_availability(
        read_dataset(spark, data_dir, "watchlist"),
        _classify_daily_responses(spark, data_dir),
    )


def api_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily API quota usage per account, including rejected and duplicate calls."""
    return replies.quota_usage(read_dataset(spark, data_dir, "api_responses"))


def refetch_plan(
    spark: SparkSession, data_dir: str, through: date = LAST_TRADING_DAY
) -> DataFrame:
    """Schedule refetches of stale symbols, stalest first, within each account's daily quota."""
    bars = valid_bars(read_dataset(spark, data_dir, "daily_bars"))
    return coverage.build_refetch_plan(
        read_dataset(spark, data_dir, "watchlist"), bars, through
    )
