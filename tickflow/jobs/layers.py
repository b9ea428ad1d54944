"""Silver layer jobs and end-to-end pipelines from raw feeds to gold."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from tickflow.jobs.inputs import (
    FEED_DATASETS,
    MERGE_STARTS,
    RUN_CLOCK,
    WITHDRAWN_DATE,
    load_raw_feed,
    load_raw_feeds,
)
from tickflow.operators import reconcile
from tickflow.operators.cleaning import BAR_KEY
from tickflow.plans import refresh, silver
from tickflow.plans.feeds import API, BATCH, FEEDS, STOCKS, STREAMING, Feed
from tickflow.plans.gold import period_report
from tickflow.plans.lake import Lake
from tickflow.plans.status import feed_status
from tickflow.session import run_concurrently
from tickflow.sources.datasets import read_dataset


def _build_silver_feed(
    spark: SparkSession, data_dir: str, feed: Feed, lake: Lake | None, now: datetime
) -> DataFrame:
    lake = lake or Lake.scratch(spark, f"silver-{feed.name}")
    return silver.build_silver(
        lake, feed, load_raw_feed(spark, data_dir, feed.name), now
    )


def silver_daily_bars(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    now: datetime = RUN_CLOCK,
) -> DataFrame:
    """Build typed, validated daily bars from the JSON documents, keeping the latest fetch of each bar."""
    return _build_silver_feed(spark, data_dir, STOCKS, lake, now)


def silver_history_bars(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    now: datetime = RUN_CLOCK,
) -> DataFrame:
    """Build typed, validated daily bars from the CSV history, keeping the latest download of each bar."""
    return _build_silver_feed(spark, data_dir, BATCH, lake, now)


def silver_quotes(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    now: datetime = RUN_CLOCK,
) -> DataFrame:
    """Build typed, validated quotes from the snapshots, deduplicated by symbol and timestamp."""
    return _build_silver_feed(spark, data_dir, API, lake, now)


def silver_ticks(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    now: datetime = RUN_CLOCK,
) -> DataFrame:
    """Build typed, validated, deduplicated trade events from broker messages, including late arrivals."""
    return _build_silver_feed(spark, data_dir, STREAMING, lake, now)


def silver_upsert_bars(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    starts: Sequence[datetime] = MERGE_STARTS,
) -> DataFrame:
    """Upsert refetched bars into the stored table and flag the inserted and updated rows.

    The initial load covers rows ingested before ``starts[0]``; each timestamp in ``starts`` begins an incremental batch.
    """
    lake = lake or Lake.scratch(spark, "bar-merges")
    raw_bars = read_dataset(spark, data_dir, "daily_bars")
    ingest_ts = col("ingest_ts")
    silver.merge_bars(lake, raw_bars.filter(ingest_ts < starts[0]))
    merge_id = int(starts[0].timestamp())
    silver.record_bar_changes(lake, raw_bars.filter(ingest_ts >= starts[0]), merge_id)
    for start, end in zip(starts, [*starts[1:], None]):
        silver.merge_bars(
            lake,
            raw_bars.filter(
                (ingest_ts >= start) & (ingest_ts < end) if end else ingest_ts >= start
            ),
        )
    return silver.bar_changes(lake, merge_id)


def unify_feeds(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Merge the feeds into one daily series per symbol, in priority order: daily JSON, CSV, ticks, quotes."""
    raw_feeds = load_raw_feeds(spark, data_dir)
    bars_by_feed = {
        feed.name: feed.to_daily_bars(feed.clean(feed.records(raw_feeds[feed.name])))
        for feed in FEEDS
    }
    return silver.write_unified_bars(
        lake or Lake.scratch(spark, "unified-bars"), reconcile.unify_feeds(bars_by_feed)
    )


def daily_responses_to_gold(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    now: datetime = RUN_CLOCK,
) -> DataFrame:
    """Run the daily pipeline from API responses to gold and return each bar with its moving averages."""
    responses = read_dataset(spark, data_dir, "api_responses")
    gold = refresh.run_daily(lake or Lake.scratch(spark, "daily-run"), responses, now)
    averages = gold["gold.moving_averages"].select(*BAR_KEY, "ma_7d", "ma_30d")
    return (
        gold["gold.daily_metrics"]
        .select(*BAR_KEY, "close", "volume")
        .join(averages, list(BAR_KEY))
    )


def refresh_all_layers(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    now: datetime = RUN_CLOCK,
) -> DataFrame:
    """Refresh bronze, silver and gold from all four feeds and return daily metrics joined with monthly metrics."""
    feed_inputs = {
        feed: read_dataset(spark, data_dir, dataset)
        for feed, dataset in FEED_DATASETS.items()
    }
    gold = refresh.refresh_layers(
        lake or Lake.scratch(spark, "all-layers"), feed_inputs, now
    )
    month_join_keys = ["symbol", "period_start"]
    return (
        gold["gold.daily_metrics"]
        .join(gold["gold.moving_averages"].drop("close"), list(BAR_KEY))
        .withColumn("period_start", trunc("trade_date", "month"))
        .join(period_report(gold, "month"), month_join_keys)
        .select(
            *BAR_KEY,
            "feed",
            "close",
            "volume",
            "daily_return",
            "ma_7d",
            "ma_30d",
            col("stddev_return").alias("month_stddev_return"),
            col("period_return").alias("month_return"),
            col("return_rank").alias("month_rank"),
        )
    )


def catalog_feed_status(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    now: datetime = RUN_CLOCK,
) -> DataFrame:
    """Publish the silver, quarantine and live bar tables to the catalog, then query feed status per symbol in SQL."""
    lake, raw_feeds = lake or Lake.scratch(spark, "feed-status"), load_raw_feeds(
        spark, data_dir
    )
    run_concurrently(
        spark,
        [
            partial(refresh.rebuild_feed, lake, feed, raw_feeds[feed.name], now)
            for feed in FEEDS
        ],
    )
    lake.attach()
    return feed_status(lake)


def withdraw_ingest_date(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    ingest_date: date = WITHDRAWN_DATE,
    now: datetime = RUN_CLOCK,
) -> DataFrame:
    """Build all layers from the daily files, roll back one ingestion date and report the effect on each bar."""
    lake = lake or Lake.scratch(spark, "withdrawal", symbol_buckets=4)
    refresh.refresh_layers(
        lake, {"stocks": read_dataset(spark, data_dir, "landed_files")}, now, [STOCKS]
    )
    refresh.withdraw_daily_files(lake, ingest_date, now, [STOCKS])
    return refresh.withdrawal_report(lake, ingest_date)
