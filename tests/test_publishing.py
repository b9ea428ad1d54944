"""Tests for the data visible to SQL clients after failures, reruns, retractions and partial refreshes."""

from dataclasses import replace

import pytest

from tests.support import (
    assert_rows,
    parse_utc,
    daily_document,
    data_dir,
    day,
    create_files_df,
    create_df,
    collect_sorted_rows,
)
from tickflow import schemas
from tickflow.cli import JOBS
from tickflow.plans import silver

NOW = parse_utc("2026-03-20")
AVERAGES = ["gold.moving_averages"]


def make_landed_feeds(spark, ingest_date, **closes):
    date_stamp = ingest_date.replace("-", "")
    paths = [
        f"stocks/ingest_date={ingest_date}/{symbol}_{date_stamp}_080000.json"
        for symbol in closes
    ]
    return {
        "stocks": create_files_df(
            spark, dict(zip(paths, map(daily_document, closes.values())))
        )
    }


def test_quality_gate_removes_rows_when_accepted_batch_is_later_rejected(spark, lake):
    rows = [
        (n, "A", "2026-03-02", 1, 1, 1, n, 1, "stocks", "2026-03-03")
        for n in range(100)
    ]
    raw_bars_df = create_df(
        spark,
        schemas.DAILY_BARS,
        [*rows, (100, "A", "2026-03-02", 1, 1, 1, 1, 1, "batch", "2026-03-03")],
    )
    for threshold, expected in [
        (0.03, (True, 99)),
        (0, (False, 0)),
        (0.03, (True, 99)),
    ]:
        result_df = silver.apply_quality_gate(lake, raw_bars_df, threshold)
        assert_rows(
            result_df,
            [("stocks", *expected), ("batch", True, 1)],
            "feed accepted n_written",
        )


def test_merge_rerun_reports_same_changes(spark, lake):
    def create_batch_df(*bars):
        return create_df(
            spark,
            schemas.DAILY_BARS,
            [
                (n, symbol, "2026-03-02", 1, 1, 1, close, 1, "stocks", f"2026-03-0{n}")
                for n, symbol, close in bars
            ],
        )

    silver.merge_bars(lake, create_batch_df((1, "A", 1), (2, "B", 1)))
    updates_df = create_batch_df((3, "A", 2), (4, "B", 1), (5, "C", 1))
    for _ in range(2):
        silver.record_bar_changes(lake, updates_df, merge_id=7)
        silver.merge_bars(lake, updates_df)
        assert_rows(
            silver.bar_changes(lake, 7),
            [("A", "updated"), ("B", "unchanged"), ("C", "inserted")],
            "symbol change",
        )


def test_tagging_stores_failure_counts_per_date_idempotently(spark, lake):
    for _ in range(2):
        tagged_df = JOBS["tag_rule_failures"](spark, data_dir("sf0.001"), lake)
    counts_df = lake["reports.rule_counts"].read()
    failure_totals_df = (
        counts_df.groupBy("rule").sum("n_failed").filter("`sum(n_failed)` > 0")
    )
    assert collect_sorted_rows(failure_totals_df) == collect_sorted_rows(
        tagged_df.selectExpr("explode(failed_rules) AS rule").groupBy("rule").count()
    )
    assert counts_df.select("ingest_date").distinct().count() > 1
