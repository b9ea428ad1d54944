"""Jobs that publish gold tables from daily bars, refresh them and serve the dashboard."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickflow.jobs import inputs
from tickflow.operators import revisions
from tickflow.operators.cleaning import valid_bars
from tickflow.plans import gold
from tickflow.plans.lake import Lake
from tickflow.plans.silver import merge_bars
from tickflow.session import cached
from tickflow.sources.datasets import read_dataset


def _publish(
    spark: SparkSession, data_dir: str, name: str, lake: Lake | None
) -> DataFrame:
    return gold.publish_gold(
        lake or Lake.scratch(spark, "gold"), inputs.load_bars(spark, data_dir), [name]
    )[name]


def gold_daily_metrics(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish ``gold.daily_metrics``: each bar with its return, range and 7-day volatility."""
    return _publish(spark, data_dir, "gold.daily_metrics", lake).drop("feed")


def gold_moving_averages(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish ``gold.moving_averages``: the mean close of each stock's last 7 and 30 bars."""
    return _publish(spark, data_dir, "gold.moving_averages", lake)


def gold_volatility(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish ``gold.volatility``: deviations and mean volume per stock and week, month, quarter and year."""
    return _publish(spark, data_dir, "gold.volatility", lake)


def gold_comparison(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Publish ``gold.comparison``: all stocks ranked by their return in each week, month, quarter and year."""
    return _publish(spark, data_dir, "gold.comparison", lake)


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    since: datetime = inputs.MERGE_STARTS[0],
) -> DataFrame:
    """Incrementally refresh moving averages with bars ingested at or after ``since`` and return the changed rows."""
    lake = lake or Lake.scratch(spark, "gold-refresh")
    raw_bars_df = read_dataset(spark, data_dir, "daily_bars")
    is_new = col("ingest_ts") >= since
    merge_bars(lake, raw_bars_df.filter(~is_new))
    gold.publish_gold(lake, lake["silver.bars"].read(), ["gold.moving_averages"])
    merge_bars(lake, raw_bars_df.filter(is_new))
    return gold.refresh_moving_averages(
        lake, valid_bars(raw_bars_df.filter(is_new)), int(since.timestamp())
    )


def dashboard_symbol_overview(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Query the published tables with SQL for each listed stock's latest price, trend and 52-week range."""
    lake = lake or Lake.scratch(spark, "dashboard")
    with cached(inputs.load_bars(spark, data_dir)) as bars_df:
        gold.publish_gold(lake, bars_df, ["gold.daily_metrics", "gold.moving_averages"])
    return gold.symbol_overview(lake, read_dataset(spark, data_dir, "listings"))


def point_in_time_snapshots(
    spark: SparkSession,
    data_dir: str,
    first: date = inputs.FIRST_SNAPSHOT,
    last: date = inputs.LAST_SNAPSHOT,
) -> DataFrame:
    """Return each stock's latest close and 30-day average using only data available at the start of each week."""
    return revisions.snapshots_as_known(
        valid_bars(read_dataset(spark, data_dir, "daily_bars")), first, last
    )
