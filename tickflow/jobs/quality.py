"""Data quality and schema discovery jobs for the raw feeds."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from tickflow.functions.times import utc_date
from tickflow.jobs import inputs
from tickflow.operators import cleaning, discovery, quality, revisions
from tickflow.operators.quality import VALUE_RULES, Rules
from tickflow.plans import silver
from tickflow.plans.feeds import API, BATCH, STOCKS, STREAMING, Feed, union_feed_reports
from tickflow.plans.lake import Lake
from tickflow.session import run_concurrently
from tickflow.sources.bronze import parse_history_files
from tickflow.sources.datasets import read_dataset

log = logging.getLogger(__name__)

PLAUSIBILITY_RULES: Rules = {
    "range_ordered": "open BETWEEN low AND high AND close BETWEEN low AND high",
    "volume_not_negative": "volume >= 0",
    "weekday": "weekday(trade_date) < 5",
}


def quarantine_daily_records(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine invalid daily records with their source, raw text and failed rules for later repair."""
    lake = lake or Lake.scratch(spark, "quarantine")

    def write(feed: Feed) -> DataFrame:
        return silver.write_quarantine(
            lake, feed, feed.records(inputs.load_raw_feed(spark, data_dir, feed.name))
        )

    quarantined = reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(write, STOCKS), partial(write, BATCH)]),
    )
    return quarantined.select(
        "feed", "source_file", "symbol", "trade_date", "close", "volume", "failed_rules"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pass and fail counts for the price, volume, symbol and time rules in each raw feed."""

    def count_rule_results(feed: Feed, records: DataFrame) -> DataFrame:
        return feed.rule_counts(
            records, {name: feed.rules[name] for name in quality.BAR_RULES}
        )

    return union_feed_reports(
        count_rule_results, inputs.load_raw_feeds(spark, data_dir)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw record counts per feed and ingestion date as kept, superseded or quarantined."""
    return union_feed_reports(Feed.fates, inputs.load_raw_feeds(spark, data_dir))


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    max_fail_rate: float = 0.03,
) -> DataFrame:
    """Reject batches of bars that exceed ``max_fail_rate`` and write the valid rows of the remaining batches."""
    raw_bars = read_dataset(spark, data_dir, "daily_bars")
    return silver.apply_quality_gate(
        lake or Lake.scratch(spark, "gate"), raw_bars, max_fail_rate
    ).drop("failed_rules")


def tag_rule_failures(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    rules: Rules = PLAUSIBILITY_RULES,
) -> DataFrame:
    """Tag each bar with the built-in and custom ``rules`` it fails, without dropping any rows.

    Failure counts per ingestion date and rule are written to ``reports.rule_counts``.
    """
    raw_bars = read_dataset(spark, data_dir, "daily_bars")
    rules = {**VALUE_RULES, **rules}
    report = (lake or Lake.scratch(spark, "rule-tags"))["reports.rule_counts"]
    counts = quality.quality_report(
        raw_bars.withColumn("ingest_date", utc_date("ingest_ts")),
        rules,
        ["ingest_date"],
    )
    report.replace_partitions(counts.withColumn("feed", lit("daily_bars")))
    log.info("Failures per rule are in %s", report.path)
    tagged = quality.apply_expectations(raw_bars, rules, "warn")[0]
    return tagged.select(
        "bar_id",
        "symbol",
        "trade_date",
        "failed_rules",
        (size("failed_rules") == 0).alias("clean"),
    )


def fill_missing_bar_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null open, high and low prices in valid bars and count the imputed values."""
    return cleaning.fill_missing_prices(inputs.load_bars(spark, data_dir))


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision of each daily bar across refetches, with its validity interval."""
    return revisions.version_history(
        cleaning.valid_bars(read_dataset(spark, data_dir, "daily_bars"))
    )


def discover_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types of the three JSON feeds per ingestion date to reveal schema drift."""

    def load_documents(feed: Feed) -> DataFrame:
        document_id = (
            col(feed.delivery_id or "source_file").cast("string").alias("document_id")
        )
        return inputs.load_raw_feed(spark, data_dir, feed.name).select(
            "feed", "ingest_date", "payload", document_id
        )

    return discovery.infer_json_fields(
        reduce(DataFrame.union, map(load_documents, (STOCKS, API, STREAMING)))
    )


def discover_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the columns of the CSV history and each column's most common type, per ingestion date."""
    return discovery.infer_csv_columns(
        parse_history_files(read_dataset(spark, data_dir, "history_files"))
    )
