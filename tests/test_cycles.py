"""Tests for incremental refresh by symbol and all ingestion modes in one lake. Feeds and failures are synthetic."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import (
    parse_utc,
    daily_document,
    day,
    read_part_files,
    weekdays,
)
from tickflow.plans.feeds import STOCKS
from tickflow.plans.lake import SYMBOL_BUCKETED_TABLES, Lake

NOW = parse_utc("2026-03-20")


def random_closes(start_date, n, seed=0):
    rng = random.Random(seed)
    return {
        trade_date.isoformat(): str(rng.randint(10, 99))
        for trade_date in weekdays(start_date, n)
    }


def make_daily_files(ingest_date, **series):
    folder = f"stocks/ingest_date={ingest_date}"
    date_stamp = ingest_date.replace("-", "")
    return {
        f"{folder}/{symbol}_{date_stamp}_080000.json": daily_document(closes)
        for symbol, closes in series.items()
    }


def make_restricted_feed(*symbols):
    """Return the daily feed with a parser that raises on documents for any symbol outside ``symbols``."""

    def parse_records(documents_df):
        guarded_payload = when(col("symbol").isin(*symbols), col("payload")).otherwise(
            raise_error("parsed too much")
        )
        return STOCKS.records(documents_df.withColumn("payload", guarded_payload))

    return replace(STOCKS, records=parse_records)


def get_rewritten_partitions(lake, files_before):
    """Return the partitions of each table with files added or removed since the ``files_before`` snapshot."""
    changed_paths = files_before.keys() ^ read_part_files(lake.root).keys()
    folders = {name: Path(lake[name].path) for name in SYMBOL_BUCKETED_TABLES}
    return {
        name: {
            str(path.parent.relative_to(folder))
            for path in changed_paths
            if path.is_relative_to(folder)
        }
        for name, folder in folders.items()
    }


def get_symbol_bucket(lake, symbol):
    return (
        lake.spark.range(1)
        .select(lit(symbol).alias("symbol"))
        .select(lake.bucket())
        .first()[0]
    )


HISTORIES = {
    "A": random_closes("2023-11-01", 350),
    "B": random_closes("2023-12-01", 320, 1),
    "GAP": random_closes("2022-06-01", 40, 2),
}


def test_lake_persists_its_bucket_count_and_rejects_a_mismatch(spark, tmp_path):
    assert (
        Lake(spark, str(tmp_path), symbol_buckets=3).n_buckets
        == Lake(spark, str(tmp_path)).n_buckets
        == 3
    )
    with pytest.raises(ValueError, match="3 symbol buckets"):
        Lake(spark, str(tmp_path), symbol_buckets=4)["gold.volatility"]
