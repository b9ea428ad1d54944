"""Tests for upserting refetched bars: change reports for edge cases and table scan counts."""

import pytest

from tests.support import assert_rows, write_stream_input, create_df
from tickflow import schemas
from tickflow.plans import silver
from tickflow.sources.tables import Table

DAY = "2026-01-02"
EARLY = "2026-03-01"
LATE = "2026-03-02"


def make_bar_rows(*bars):
    """Build daily bar rows from ``(bar_id, symbol, open, close, ingest_ts)`` tuples."""
    return [
        (bar_id, symbol, DAY, open_price, None, None, close, 1, "stocks", ingest_ts)
        for bar_id, symbol, open_price, close, ingest_ts in bars
    ]


@pytest.fixture
def scans(monkeypatch):
    """Count the file scans in the latest write to each path, excluding scans that populate a cache."""
    scan_counts, original_write = {}, Table._write

    def write_spy(table, df, *args):
        scan_counts[table.path] = (
            df._jdf.queryExecution().optimizedPlan().toString().count("- Relation ")
        )
        original_write(table, df, *args)

    monkeypatch.setattr(Table, "_write", write_spy)
    return scan_counts


def test_records_changes_with_single_scan_of_existing_bars(spark, lake, scans):
    # Synthetic bars with deliberate data quality issues.
    symbols = ["OLDER", "EQUAL", "FILLED", "INVALID", "REPEATED", "REVERTED", "TIED"]
    existing_bars = [
        (n, symbol, None, 1, EARLY) for n, symbol in enumerate(symbols)
    ] + [(7, "UNTIMED", None, 1, None)]
    incremental_rows = make_bar_rows(
        (10, "OLDER", None, 2, "2026-02-01"),
        (11, "OLDER", None, 3, None),
        (12, "EQUAL", None, 1, LATE),
        (13, "FILLED", 1, 1, LATE),
        (14, "INVALID", None, 0, LATE),
        (4, "REPEATED", None, 1, EARLY),
        (15, "REVERTED", None, 2, LATE),
        (16, "REVERTED", None, 1, LATE),
        (17, "TIED", None, 2, EARLY),
        (None, "UNTIMED", None, 2, EARLY),
        (None, "NEW", None, 2, None),
        (18, None, None, 2, LATE),
    )
    silver.merge_bars(
        lake, create_df(spark, schemas.DAILY_BARS, make_bar_rows(*existing_bars))
    )
    for rows in ([], incremental_rows * 2):
        silver.record_bar_changes(
            lake, create_df(spark, schemas.DAILY_BARS, rows), merge_id=1
        )
        silver.merge_bars(lake, create_df(spark, schemas.DAILY_BARS, rows))

    changed = [
        ("FILLED", 1, "updated"),
        ("TIED", 2, "updated"),
        ("UNTIMED", 2, "updated"),
        ("NEW", 2, "inserted"),
    ]
    unchanged = [
        (symbol, 1, "unchanged")
        for symbol in ("OLDER", "EQUAL", "INVALID", "REPEATED", "REVERTED")
    ]
    assert_rows(silver.bar_changes(lake, 1), changed + unchanged, "symbol close change")
    assert scans[lake["reports.bar_changes"].path] == 1


def test_incremental_load_is_read_once_and_initial_load_is_not_cached(
    spark, lake, scans, tmp_path
):
    def merge_batch(name, *bars):
        write_stream_input(
            str(tmp_path / name), schemas.DAILY_BARS, make_bar_rows(*bars)
        )
        batch_df = spark.read.schema(schemas.DAILY_BARS).parquet(str(tmp_path / name))
        silver.merge_bars(lake, batch_df)
        assert not batch_df.storageLevel.useMemory
        return scans[lake["quarantine.bars"].path]

    # Synthetic bars with deliberate data quality issues.
    assert merge_batch("first", (1, "A", 1, 1, EARLY), (2, None, 1, 1, EARLY)) == 1
    incremental_bars = [
        (2, None, 1, 1, EARLY),
        *[(3, "A", None, 2, LATE), (4, "A", 1, None, None)] * 2,
    ]
    # The batch is now cached, so only the existing quarantine and bars tables are scanned.
    assert (
        merge_batch("second", *incremental_bars)
        == merge_batch("repeated", *incremental_bars)
        == 1
    )
    assert [count for path, count in scans.items() if ".merges/" in path] == [1, 1]
    assert_rows(lake["silver.bars"].read(), [(3, None, 2)], "bar_id open close")
    assert_rows(lake["quarantine.bars"].read(), [(2,), (4,), (4,)], "bar_id")
