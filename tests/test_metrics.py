"""Tests for daily bar metrics, checked against hand-calculated values or plain Python implementations."""

import math
import random
from datetime import date, timedelta
from itertools import groupby
from statistics import mean, stdev

import numpy as np
import pytest
from pyspark.sql.functions import array_position, col, get, lit

from tests.support import (
    assert_rows,
    parse_utc,
    create_bars_df,
    create_df,
    collect_sorted_rows,
    weekdays,
)
from tickflow import schemas
from tickflow.operators import (
    coverage,
    cross_section,
    revisions,
    series,
    signals,
    splits,
)

AAA = [10, 11, 12, 11, 13, 14, 12, 15]
AAA_RETURNS = [close / prev_close - 1 for prev_close, close in zip(AAA, AAA[1:])]
DAYS = weekdays("2024-01-01", 8)


@pytest.fixture
def bars(spark):
    return create_bars_df(
        spark,
        {
            "AAA": AAA,
            "BBB": [2 * close for close in AAA],
            "FLAT": [5] * 8,
            "ONE": [None] * 7 + [7],
        },
    )


def test_moving_averages_by_trading_and_calendar_days(bars):
    trading_df = series.moving_averages(bars).filter("symbol = 'AAA'")
    expected = [
        (DAYS[n], mean(AAA[max(n - 6, 0) : n + 1]), min(n + 1, 7), mean(AAA[: n + 1]))
        for n in range(8)
    ]
    assert_rows(trading_df, expected, "trade_date ma_7d n_7d ma_30d")
    calendar_df = series.moving_averages(bars, basis="calendar").filter(
        "symbol = 'AAA'"
    )
    assert_rows(
        calendar_df,
        zip(DAYS, [10, 10.5, 11, 11, 11.4, 12.2, 12.4, 13]),
        "trade_date ma_7d",
    )


def test_daily_volatility_requires_two_returns_and_is_zero_for_constant_returns(
    spark, bars
):
    expected_volatility = [None, None] + [stdev(AAA_RETURNS[:n]) for n in range(2, 8)]
    volatility_df = series.daily_volatility(bars).filter("symbol = 'AAA'")
    assert_rows(
        volatility_df,
        zip(DAYS, [None, *AAA_RETURNS], expected_volatility),
        "trade_date daily_return rolling_volatility",
    )
    constant_returns_df = series.daily_volatility(
        create_bars_df(spark, {"A": [10, None, 11, "12.1", "13.31"]})
    )
    assert collect_sorted_rows(constant_returns_df, "rolling_volatility") == [
        (None,),
        (None,),
        (0.0,),
        (0.0,),
    ]


def test_exponential_averages_match_recursive_formula_over_long_history(spark):
    closes = np.round(
        100 * np.exp(np.cumsum(np.random.default_rng(1).normal(0, 0.02, 1500))), 4
    ).tolist()
    expected = []
    short_ema = closes[0]
    long_ema = closes[0]
    variance = None
    for n, (trade_date, close) in enumerate(zip(weekdays("2024-01-01", 1500), closes)):
        short_ema = short_ema + (close - short_ema) * 2 / 3
        long_ema = long_ema + (close - long_ema) * 2 / 8
        if n:
            squared_return = (close / closes[n - 1] - 1) ** 2
            variance = (
                squared_return if n == 1 else 0.7 * variance + 0.3 * squared_return
            )
        expected.append(
            (trade_date, short_ema, long_ema, variance and math.sqrt(variance))
        )
    ema_df = series.exponential_averages(
        create_bars_df(spark, {"A": closes}), spans=(2, 7), decay=0.7
    )
    assert_rows(ema_df, expected, "trade_date ema_2d ema_7d ewma_volatility")


def test_touching_long_average_is_not_a_crossover(spark):
    crossovers_df = signals.average_crossovers(
        create_bars_df(spark, {"A": [1, 2, 2, 3, 3, 2, 1, 4]}), short=1, long=2
    )
    assert_rows(
        crossovers_df, [(DAYS[5], "down"), (DAYS[7], "up")], "trade_date direction"
    )


def test_volume_spike_threshold_is_exclusive(bars):
    volume_col = get(
        lit([1, 1, 3, 7, -5, -5, 9, 7]),
        array_position(lit(DAYS), col("trade_date")).cast("int") - 1,
    )
    spikes_df = signals.volume_spikes(
        bars.filter("symbol = 'AAA'").withColumn("volume", volume_col), lookback=2
    )
    assert_rows(
        spikes_df,
        [(DAYS[3], 2, 3.5), (DAYS[7], 2, 3.5)],
        "trade_date avg_volume volume_ratio",
    )


def test_max_drawdown_returns_earliest_on_tie(spark):
    drawdowns_df = signals.max_drawdown(
        create_bars_df(
            spark, {"A": [10, 10, 5, 10, 20, 10], "UP": [1, 1, 2], "DOWN": [4, 3]}
        )
    )
    expected = [
        ("A", 0.5, 0.5, *DAYS[1:4]),
        ("UP", 0, 0, None, None, None),
        ("DOWN", 0.25, 0.25, *DAYS[:2], None),
    ]
    assert_rows(drawdowns_df, expected)


def test_adjusts_for_splits_but_ignores_mistyped_close(spark):
    closes = {
        "A": [100, 102, 50, 51, 50, 250, 255],
        "TYPO": [10, 10, 100, 10, 10],
        "CRASH": [10, 10, 6, 6],
    }
    adjusted_df = splits.adjust_for_splits(create_bars_df(spark, closes))
    assert_rows(
        adjusted_df.dropna(),
        [("A", DAYS[2], 2), ("A", DAYS[5], 0.2)],
        "symbol trade_date split_ratio",
    )
    expected = zip(
        DAYS, [250, 255, 250, 255, 250, 250, 255], [40, 40, 20, 20, 20, 100, 100]
    )
    assert_rows(
        adjusted_df.filter("symbol = 'A'"),
        expected,
        "trade_date adjusted_close adjusted_volume",
    )


def test_top_movers_break_ties_by_symbol_and_skip_unchanged_closes(spark):
    bars_df = create_bars_df(
        spark,
        {"b": [10, 11], "B": [20, 22], "C": [10, 10.5], "FLAT": [3, 3], "LOSS": [4, 3]},
    )
    expected = [("gainer", 1, "B"), ("gainer", 2, "b"), ("loser", 1, "LOSS")]
    assert_rows(
        cross_section.top_movers(bars_df, places=2), expected, "side place symbol"
    )


def test_performance_is_rebased_to_prior_year_end_close(spark):
    rebased_df = cross_section.rebased_performance(
        create_bars_df(spark, {"A": [10, 20, 30], "B": [None, None, 7]}, "2024-12-30")
    )
    expected = [
        ("A", "2024-12-30", 100, None),
        ("A", "2024-12-30", 200, None),
        ("A", "2024-12-31", 150, 1),
        ("B", "2025-01-01", 100, 0),
    ]
    assert_rows(rebased_df, expected, "symbol base_date rebased share_beaten")


def test_market_summary_uses_exact_median_and_groups_unlisted_stocks_as_unknown(spark):
    closes = {
        "A": [10, 11],
        "B": [10, 10],
        "C": [10, 8],
        "D": [10, 19],
        "UNLISTED": [10, 5],
    }
    listings_df = create_df(
        spark, schemas.LISTINGS, [(symbol, None, "M") for symbol in "ABCD"]
    )
    summary_df = cross_section.market_summary(
        create_bars_df(spark, closes), listings_df
    ).drop("trade_date")
    assert_rows(
        summary_df,
        [("M", 2, 1, 1, 0.2, 0.05, 120), ("unknown", 0, 1, 0, -0.5, -0.5, 50)],
    )


def test_beta_excludes_stock_from_its_own_benchmark(spark, bars):
    market_by_symbol = {
        "AAA": "M",
        "FLAT": "M",
        "BBB": "ALONE",
        "NEW": "M",
        "ONE": None,
    }
    listings_df = create_df(
        spark,
        schemas.LISTINGS,
        [(symbol, None, market) for symbol, market in market_by_symbol.items()],
    )
    expected = [
        ("AAA", 7, None, None),
        ("FLAT", 7, 0, None),
        ("BBB", 0, None, None),
        ("NEW", 0, None, None),
    ]
    assert_rows(
        cross_section.market_betas(bars, listings_df, min_days=5),
        expected,
        "symbol n_days beta correlation",
    )


def test_non_trading_days_do_not_split_a_gap(spark):
    trade_dates = [
        "2024-01-03",
        "2024-01-06",
        "2024-01-08",
        "2024-01-10",
        "2024-01-11",
        "2024-01-14",
    ]
    bars_df = create_df(
        spark,
        "symbol string, trade_date date",
        [(symbol, trade_date) for symbol in "AB" for trade_date in trade_dates],
    )
    listings_df = create_df(
        spark, schemas.LISTINGS, [("A", None, "M"), ("B", None, "NOWHERE")]
    )
    markets_df = create_df(
        spark,
        schemas.MARKETS,
        [("M", "", "UTC", "", [None, date(2024, 1, 8), date(2024, 1, 8)])],
    )
    expected = [
        ("A", "2024-01-04", "2024-01-09", 3, "M"),
        ("A", "2024-01-12", "2024-01-12", 1, "M"),
    ]
    assert_rows(
        coverage.missing_trading_days(bars_df, listings_df, markets_df), expected
    )


def test_refetch_plan_prioritizes_stalest_symbols_within_quota(spark, bars):
    symbols = ["AAA", "AAA", "FLAT", "ONE", "new", "NEW", None]
    watchlist_df = create_df(
        spark, schemas.WATCHLIST, [(n, 1, symbol) for n, symbol in enumerate(symbols)]
    )
    existing_bars_df = bars.filter("symbol <> 'FLAT' OR trade_date < '2024-01-05'")
    plan_df = coverage.build_refetch_plan(
        watchlist_df, existing_bars_df, date(2024, 1, 9), calls_per_day=3
    )
    expected = [
        ("NEW", 1, 1, None, True),
        ("ONE", 2, 1, None, True),
        ("new", 3, 1, None, True),
        ("FLAT", 4, 2, 3, False),
    ]
    assert_rows(
        plan_df, expected, "symbol call_no plan_day weekdays_behind needs_history"
    )


def create_fetched_bars_df(spark, fetches):
    rows = [
        (n, "A", trade_date, None, None, None, close, 1, "stocks", fetched_at)
        for n, (trade_date, close, fetched_at) in enumerate(fetches)
    ]
    return create_df(spark, schemas.DAILY_BARS, rows)


def test_reverting_to_earlier_values_creates_new_version(spark):
    fetch_times = [
        "2026-03-01T10:00",
        "2026-03-01T10:30",
        "2026-03-01T12:00",
        "2026-03-02",
        "2026-03-02",
        "2026-03-02T00:01",
    ]
    fetches_df = create_fetched_bars_df(
        spark,
        [
            (DAYS[0], close, fetched_at)
            for close, fetched_at in zip([1, 1, 1, 9, 2, 1], fetch_times)
        ],
    )
    expected = [
        (1, 1, fetch_times[0], fetch_times[3], 3),
        (2, 2, fetch_times[3], fetch_times[5], 1),
        (3, 1, fetch_times[5], None, 1),
    ]
    assert_rows(
        revisions.version_history(fetches_df),
        expected,
        "version_no close valid_from valid_to n_fetches",
    )


def test_frequently_revised_bar_has_sequential_versions_across_hours(spark):
    rng = random.Random(4)
    minutes = sorted(rng.sample(range(300), 120) + rng.sample(range(300, 3000), 80))
    fetches = [
        (
            DAYS[0],
            rng.choice([1, 1, 2]),
            parse_utc("2026-03-01") + timedelta(minutes=minute),
        )
        for minute in minutes
    ]
    runs = [list(run) for _, run in groupby(fetches, key=lambda fetch: fetch[1])]
    end_times = [run[0][2] for run in runs[1:]] + [None]
    expected = [
        (n, run[0][1], run[0][2], valid_to, len(run))
        for n, (run, valid_to) in enumerate(zip(runs, end_times), 1)
    ]
    history_df = revisions.version_history(create_fetched_bars_df(spark, fetches))
    assert_rows(history_df, expected, "version_no close valid_from valid_to n_fetches")


def test_later_corrections_do_not_change_earlier_snapshots(spark):
    fetches_df = create_fetched_bars_df(
        spark,
        [
            (DAYS[1], 10, "2025-06-01"),
            (DAYS[1], 20, "2026-01-12"),
            (DAYS[0], 40, "2026-01-13"),
        ],
    )
    snapshots_df = revisions.snapshots_as_known(
        fetches_df, date(2026, 1, 5), date(2026, 1, 19)
    )
    expected = [
        ("2026-01-05", 1, 10, 10),
        ("2026-01-12", 1, 10, 10),
        ("2026-01-19", 2, 20, 30),
    ]
    assert_rows(snapshots_df, expected, "as_of n_bars last_close ma_30d")


def test_market_average_volume_weights_bars_equally(spark):
    rows = [
        ("A", "2024-01-02", 10),
        ("A", "2024-01-03", 20),
        ("B", "2024-01-02", 60),
        ("UNLISTED", "2024-01-02", 5),
    ]
    bars_df = create_df(spark, "symbol string, trade_date date, volume bigint", rows)
    listings_df = create_df(
        spark, schemas.LISTINGS, [("A", None, "M"), ("B", None, "M")]
    )
    volumes_df = cross_section.market_volumes(bars_df, listings_df, ["month"])
    expected = [("M", 2, 3, 30, "B"), ("unknown", 1, 1, 5, "UNLISTED")]
    assert_rows(
        volumes_df, expected, "market_code n_symbols n_bars avg_volume top_symbol"
    )


def test_exponential_averages_share_one_sort(spark):
    ema_df = series.exponential_averages(
        create_bars_df(spark, {"A": [1, 2, 3]}), spans=(2, 7, 30, 200)
    )
    plan = ema_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 2 and plan.count("Exchange hash") == 1
