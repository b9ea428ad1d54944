"""Property-based tests for invariants that must hold for any input."""

import json
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import (
    assert_rows,
    parse_utc,
    day,
    create_df,
    collect_sorted_rows,
    create_ticks_df,
)
from tickflow import schemas
from tickflow.functions.json_text import STRING_MAP_TYPE, with_json_object
from tickflow.operators.cleaning import clean_bars, clean_ticks
from tickflow.operators.intraday import daily_ohlcv
from tickflow.operators.quality import BAR_RULES, apply_expectations

# Each example runs a Spark job, so use a few examples with many rows each.
property_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)

symbols = st.sampled_from(["A", "a", " A", "", None])
prices = st.none() | st.decimals(-1, 50, places=4)
volumes = st.none() | st.integers(-5, 5)
instants = st.integers(0, 6).map(
    lambda n: parse_utc("2026-03-02") + timedelta(hours=8 * n)
)
dates = st.sampled_from([day("2026-03-02"), day("2026-03-03"), None])

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=5),
    lambda values: st.lists(values, max_size=3)
    | st.dictionaries(st.text(max_size=3), values, max_size=3),
    max_leaves=5,
)
json_objects = st.dictionaries(st.text(max_size=3), json_values, max_size=3).map(
    json.dumps
)
json_mutations = st.tuples(
    st.integers(0, 40), st.sampled_from(["", *"{}[],:\"'\\ 0-e.x\n"])
)


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@property_settings
@given(st.lists(st.tuples(json_objects, json_mutations), min_size=40, max_size=40))
def test_json_object_detection_matches_strict_parser(spark, cases):
    texts = [
        text
        for original, (index, replacement) in cases
        for text in (original, original[:index] + replacement + original[index + 1 :])
    ]
    parsed_df = with_json_object(
        create_df(spark, "text string", [(text,) for text in texts]),
        "members",
        col("text"),
        STRING_MAP_TYPE,
    )
    assert_rows(
        parsed_df.select("text", col("members").isNotNull().alias("taken")),
        zip(texts, map(is_json_object, texts)),
    )


@property_settings
@given(
    st.lists(
        st.tuples(symbols, dates, prices, volumes, instants), min_size=40, max_size=60
    )
)
def test_validation_accounts_for_every_bar_and_deduplication_keeps_latest_valid(
    spark, samples
):
    rows = [
        (n, symbol, trade_date, None, None, None, close, volume, "batch", fetched_at)
        for n, (symbol, trade_date, close, volume, fetched_at) in enumerate(samples)
    ]
    raw_bars_df = create_df(spark, schemas.DAILY_BARS, rows).repartition(3)
    valid_df, rejected_df = apply_expectations(raw_bars_df, BAR_RULES)
    assert collect_sorted_rows(
        valid_df.select("bar_id").union(rejected_df.select("bar_id"))
    ) == [(n,) for n in range(len(rows))]

    valid_rows = [
        row
        for row in rows
        if None not in (row[1], row[2], row[6], row[7]) and row[6] > 0
    ]
    latest_by_key = {
        row[1:3]: row for row in sorted(valid_rows, key=lambda row: (row[9], row[0]))
    }
    assert_rows(
        clean_bars(clean_bars(raw_bars_df).union(raw_bars_df)), latest_by_key.values()
    )


@property_settings
@given(
    st.lists(st.tuples(symbols, instants, prices, volumes), min_size=40, max_size=60)
)
def test_ohlcv_stays_within_high_low_and_ignores_input_order_and_duplicates(
    spark, samples
):
    ticks = [(seq, *tick) for seq, tick in enumerate(samples)]
    bars = collect_sorted_rows(
        daily_ohlcv(clean_ticks(create_ticks_df(spark, ticks))).drop("vwap")
    )
    assert all(
        low <= min(open_price, close_price) and max(open_price, close_price) <= high
        for _, _, open_price, high, low, close_price, *_ in bars
    )
    assert_rows(
        daily_ohlcv(
            clean_ticks(create_ticks_df(spark, ticks[::-1] + ticks[::2]).repartition(3))
        ).drop("vwap"),
        bars,
    )
