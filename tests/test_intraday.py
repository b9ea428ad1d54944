"""Tests for trade and quote metrics. Operators that split skewed symbols are checked against plain Python loops."""

import math
import random
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from statistics import median

import pytest

from tests.support import (
    assert_rows,
    parse_utc,
    create_df,
    collect_sorted_rows,
    create_ticks_df,
)
from tickflow import schemas
from tickflow.operators import coverage, intraday, ranking, spikes
from tickflow.operators.cleaning import clean_ticks

QUOTES_SCHEMA = "symbol string, event_ts timestamp, price decimal(18,4), volume bigint"


def random_ticks(n: int, seconds: int) -> list[tuple]:
    """Generate ticks around midnight, skewed toward one symbol, with tied timestamps and some outlier prices."""
    rng = random.Random(n)
    start = parse_utc("2026-03-03") - timedelta(seconds=seconds // 2)
    return [
        (
            seq,
            rng.choices(["HOT", "B", "C"], [30, 4, 1])[0],
            start + timedelta(seconds=rng.randrange(seconds)),
            Decimal(
                rng.choices([100, 101, 120, 121, 79, 1000], [20, 20, 2, 2, 2, 1])[0]
            ),
            1,
        )
        for seq in range(n)
    ]


def test_bars_use_deduplicated_ticks_ordered_by_event_time_then_sequence(spark):
    ticks = [
        (3, "A", "2026-03-02T10:00", 12, 1, "2026-03-03T09:00"),
        (2, "A", "2026-03-02T10:00", 10, 3),
        (2, "A", "2026-03-02T10:00", 10, 3),
        (2**63 - 1, "A", "2026-03-02T23:59:59.999998", 12, 0),
        (-(2**63), "A", "2026-03-02T23:59:59.999999", 11, 0),
        (4, "A", "2026-03-03T00:00", 9, -1),
        (5, "A", "2026-03-02T11:00", 0, 1),
        (6, None, "2026-03-02T11:00", 1, 1),
    ]
    expected = [
        ("A", "2026-03-02", 10, 12, 10, 11, 4, 4, 10.5),
        ("A", "2026-03-03", 9, 9, 9, 9, -1, 1, None),
    ]
    assert_rows(
        intraday.daily_ohlcv(clean_ticks(create_ticks_df(spark, ticks))), expected
    )


def test_quote_volume_is_treated_as_cumulative(spark):
    quotes = [
        ("A", "2026-03-02T22:00", 10, 100),
        ("A", "2026-03-03T01:00", 11, 160),
        ("A", "2026-03-03T02:00", 9, 190),
    ]
    bars_df = intraday.daily_ohlcv(
        create_df(spark, QUOTES_SCHEMA, quotes), volume="last", tz="Pacific/Auckland"
    )
    assert_rows(bars_df, [("A", "2026-03-03", 10, 11, 9, 9, 190, 3)])


def test_local_trade_dates_handle_dst_and_fall_back_to_utc(spark):
    markets_df = create_df(
        spark,
        schemas.MARKETS,
        [("NY", "", "America/New_York", "", []), ("BAD", "", "Mars/Base", "", [])],
    )
    listings_df = create_df(
        spark, schemas.LISTINGS, [("A", None, "NY"), ("B", None, "BAD")]
    )
    timestamps = ["2026-03-08T04:30", "2026-03-09T03:59:59", "2026-03-09T04:30"]
    ticks = [(n, "A", ts, 1, 1) for n, ts in enumerate(timestamps)]
    ticks += [(8, "B", timestamps[0], 1, 1), (9, "C", timestamps[0], 1, 1)]
    expected = [("A", f"2026-03-0{n}", "America/New_York") for n in (7, 8, 9)]
    expected += [(symbol, "2026-03-08", "UTC") for symbol in "BC"]
    assert_rows(
        intraday.local_daily_ohlcv(
            create_ticks_df(spark, ticks), listings_df, markets_df
        ),
        expected,
        "symbol trade_date time_zone",
    )


def test_realized_volatility_skips_empty_intervals_and_overnight_returns(spark):
    prices = {
        "02T10:00": 50,
        "02T10:04:59": 10,
        "02T10:05": 20,
        "02T15:00": 5,
        "03T00:00": 99,
    }
    ticks_df = create_ticks_df(
        spark,
        [
            (n, "A", f"2026-03-{ts}", price, 1)
            for n, (ts, price) in enumerate(prices.items())
        ],
    )
    expected = [
        ("A", "2026-03-02", 2, math.hypot(math.log(2), math.log(4)), math.log(4)),
        ("A", "2026-03-03", 0, None, None),
    ]
    assert_rows(intraday.realized_volatility(ticks_df), expected)


def test_ticks_exactly_ten_minutes_early_or_late_are_on_time(spark):
    ticks = [
        (1, "A", "2026-03-02T10:00", 10, 1, "2026-03-02T10:10"),
        (2, "A", "2026-03-02T11:00", 11, 2, "2026-03-02T11:10:00.000001"),
        (3, "B", "2026-03-02T10:10", 10, 4, "2026-03-02T10:00"),
        (4, "C", "2026-03-02T12:00", 10, 8, "2026-03-02T10:00"),
    ]
    report_df = intraday.late_tick_report(create_ticks_df(spark, ticks)).drop(
        "trade_date"
    )
    assert_rows(
        report_df, [("A", 2, 1, 0, 2, 11, 10, True), ("C", 1, 0, 1, 8, 10, None, True)]
    )


@pytest.mark.parametrize("seconds", [1200, 1])
def test_price_spikes_match_brute_force_regardless_of_partitioning(spark, seconds):
    ticks, expected = random_ticks(600, seconds), []
    for symbol, trade_date in {(tick[1], tick[2].date()) for tick in ticks}:
        trades = sorted(
            (tick[2], tick[0], tick[3])
            for tick in ticks
            if (tick[1], tick[2].date()) == (symbol, trade_date)
        )
        for i, (_, seq, price) in enumerate(trades):
            neighbours = [
                trade[2] for trade in trades[max(i - 5, 0) : i] + trades[i + 1 : i + 6]
            ]
            if len(neighbours) >= 4 and abs(price - median(neighbours)) * 5 > median(
                neighbours
            ):
                expected.append((seq, len(neighbours), float(median(neighbours))))
    assert len(expected) > 20
    for n_partitions in (None, 20, 170):
        spikes_df = spikes.detect_price_spikes(
            create_ticks_df(spark, ticks), n_stretches=n_partitions
        )
        assert_rows(spikes_df, expected, "seq n_neighbours neighbour_median")


def test_ticks_with_the_same_timestamp_are_range_partitioned_evenly(spark):
    ticks_df = create_ticks_df(spark, random_ticks(2000, seconds=1))
    rows = collect_sorted_rows(
        ranking.in_stretches(ticks_df, ["symbol", "event_ts", "seq"], 10),
        "symbol",
        "seq",
        "stretch",
    )
    partition_ids = [partition_id for _, _, partition_id in rows]
    assert partition_ids == sorted(partition_ids)
    assert max(Counter(partition_ids).values()) < 400


def test_polling_gaps_exclude_short_delays_and_market_closures(spark):
    times = [
        "10:00",
        "10:00",
        "10:07:30",
        "10:15:01",
        "10:27:31",
        "14:27:31",
        "18:27:32",
    ]
    quotes_df = create_df(
        spark,
        QUOTES_SCHEMA,
        [("A", f"2026-03-02T{poll_time}", 1, 1) for poll_time in times],
    )
    expected = [
        (f"2026-03-02T{times[n]}", n_missed)
        for n, n_missed in [(2, 1), (3, 2), (4, 47)]
    ]
    assert_rows(coverage.find_polling_gaps(quotes_df), expected, "gap_start n_missed")
