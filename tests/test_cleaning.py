import pytest
from pyspark.errors import PySparkException

from tests.support import BARS_SCHEMA, assert_rows, parse_utc, create_df
from tickflow import schemas
from tickflow.operators import cleaning, quality
from tickflow.operators.quality import BAR_RULES, VALUE_RULES
from tickflow.plans.silver import apply_quality_gate

RAW_SCHEMA = "bar_id bigint, symbol string, trade_date string, close string, volume string, ingest_ts timestamp"
DIRTY_ROWS = [
    (1, "AAA", "2024-01-02", "10", "100", "2026-04-29T10:00"),
    (2, " AAA ", "2024-01-02", "11", "100", "2026-04-29T11:00"),
    (3, "AAA", "2024-01-02", "-1", "100", "2026-04-29T12:00"),
    (4, "AAA", "2024-01-03", "0", "100", "2026-04-29T10:00"),
    (5, "AAA", "2024-01-04", "NaN", "100", "2026-04-29T10:00"),
    (6, "AAA", "2024-01-05", "12", "0", "2026-04-29T10:00"),
    (7, "AAA", "2024-01-08", None, None, "2026-04-29T10:00"),
    (8, " ", "2024-01-09", "12", "100", "2026-04-29T10:00"),
    (9, "AAA", "2024-02-30", "12", "100", "2026-04-29T10:00"),
]


@pytest.fixture
def typed(spark):
    trimmed_df = cleaning.handle_nulls(create_df(spark, RAW_SCHEMA, DIRTY_ROWS))
    return cleaning.cast_columns(
        trimmed_df, "trade_date date, close decimal(18,4), volume bigint"
    )


def test_invalid_refetch_does_not_overwrite_valid_bar(typed):
    cleaned_df = cleaning.add_processed_timestamp(
        cleaning.clean_bars(typed), parse_utc("2026-05-01")
    )
    assert_rows(
        cleaned_df,
        [(2, "AAA", 11, "2026-05-01"), (6, "AAA", 12, "2026-05-01")],
        "bar_id symbol close processed_timestamp",
    )


def test_quarantines_invalid_rows_with_all_failed_rules(typed):
    valid_df, rejected_df = quality.apply_expectations(typed, BAR_RULES)
    assert_rows(valid_df, [(1,), (2,), (6,)], "bar_id")
    failures = {
        7: ["price_positive", "volume_present"],
        8: ["symbol_present"],
        9: ["time_present"],
    }
    assert_rows(
        rejected_df,
        (dict.fromkeys([3, 4, 5], ["price_positive"]) | failures).items(),
        "bar_id failed_rules",
    )


def test_expectations_support_warn_and_fail_actions(typed):
    tagged_df = quality.apply_expectations(typed, {"big": "close > 10"}, "warn")[0]
    assert_rows(
        tagged_df,
        [(n, [] if n in (2, 6, 8, 9) else ["big"]) for n in range(1, 10)],
        "bar_id failed_rules",
    )
    assert (
        quality.apply_expectations(typed.filter("bar_id < 3"), BAR_RULES, "fail")[
            0
        ].count()
        == 2
    )
    with pytest.raises(PySparkException, match="price_positive"):
        quality.apply_expectations(typed, BAR_RULES, "fail")[0].count()
    with pytest.raises(ValueError, match="action"):
        quality.apply_expectations(typed, BAR_RULES, "ignore")


def test_quality_report_has_one_row_per_rule_even_for_empty_input(typed):
    expected = [
        ("price_positive", 5, 4, 4 / 9),
        ("volume_present", 8, 1, 1 / 9),
        ("symbol_present", 8, 1, 1 / 9),
    ]
    assert_rows(quality.quality_report(typed, VALUE_RULES), expected)
    assert_rows(
        quality.quality_report(typed.filter("false"), VALUE_RULES),
        [(rule, 0, 0, None) for rule in VALUE_RULES],
    )


def test_fills_nulls_only_in_specified_columns(spark):
    result_df = cleaning.handle_nulls(
        create_df(spark, RAW_SCHEMA, DIRTY_ROWS[6:8]),
        required=["symbol", "close", "volume"],
        fill={"volume": 0},
    )
    assert_rows(
        result_df,
        [("AAA", "0", ["close"]), (None, "100", ["symbol"])],
        "symbol volume missing",
    )


def test_fill_missing_prices_is_idempotent_and_preserves_existing_prices(spark):
    bars = [
        ("A", "2024-01-02", None, None, None, 10, 1),
        ("A", "2024-03-01", None, None, 50, 8, 1),
        ("A", "2024-03-04", -1, 2, None, 9, 1),
    ]
    filled_df = cleaning.fill_missing_prices(create_df(spark, BARS_SCHEMA, bars))
    assert_rows(
        filled_df,
        [(10, 10, 10, 3), (10, 10, 50, 2), (-1, 2, -1, 1)],
        "open high low n_filled",
    )
    assert_rows(
        cleaning.fill_missing_prices(filled_df),
        [(10, 10, 10, 0), (10, 10, 50, 0), (-1, 2, -1, 0)],
        "open high low n_filled",
    )


def test_quality_gate_rejects_entire_delivery_above_max_fail_rate(spark, lake):
    def make_delivery_rows(feed, n_rows, n_invalid):
        closes = [0] * n_invalid + [1] * (n_rows - n_invalid)
        return [
            (n, "A", "2024-01-02", 1, 1, 1, close, 1, feed, "2026-03-01T23:00")
            for n, close in enumerate(closes)
        ]

    bars_df = create_df(
        spark,
        schemas.DAILY_BARS,
        make_delivery_rows("at/limit", 100, 3)
        + make_delivery_rows("above", 99, 3)
        + make_delivery_rows("", 2, 0),
    )
    expected = [
        ("at/limit", True, 97, ["price_positive"]),
        ("above", False, 0, ["price_positive"]),
        ("", True, 2, []),
    ]
    for _ in range(2):
        assert_rows(
            apply_quality_gate(lake, bars_df),
            expected,
            "feed accepted n_written failed_rules",
        )
    strict_report_df = quality.validate_deliveries(
        bars_df, ["feed"], VALUE_RULES, {}, max_fail_rate=0
    )
    assert_rows(strict_report_df.filter("accepted"), [("",)], "feed")
