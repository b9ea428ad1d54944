import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, struct

from tests.support import assert_rows, parse_utc, day, create_df, collect_sorted_rows
from tickflow.functions import file_names, times
from tickflow.functions.csv_text import csv_fields, csv_lines
from tickflow.functions.fields import (
    read_date,
    read_price,
    read_text,
    read_time,
    read_whole,
)
from tickflow.functions.json_text import (
    STRING_MAP_TYPE,
    outline,
    payload_json,
    quote_fractions,
    with_json_object,
)


def assert_parses(spark, parse_fn, expected, data_type="string"):
    """Assert that ``parse_fn`` maps each key of ``expected`` to its value."""
    input_df = create_df(spark, f"n int, given {data_type}", enumerate(expected))
    values = [
        value
        for _, value in collect_sorted_rows(
            input_df.select("n", parse_fn(col("given")))
        )
    ]
    assert dict(zip(expected, values)) == expected


def test_read_price_rounds_half_away_from_zero_and_rejects_overflow(spark):
    valid = {
        " 4.50 ": "4.5",
        "+1e2": "100",
        "1.00005": "1.0001",
        "-1.00005": "-1.0001",
        ".5": "0.5",
        "5.": "5",
        "5E-5": "0.0001",
        "0e99": "0",
        "1e-999999999": "0",
        "99999999999999.99994": "99999999999999.9999",
    }
    invalid = [
        "99999999999999.99995",
        "1e14",
        "1e999999999",
        "NaN",
        "12,50",
        "1d",
        "\t4",
        "4\n",
        "٤",
        ".",
        "",
        None,
    ]
    assert_parses(
        spark,
        read_price,
        {text: Decimal(value) for text, value in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_read_whole_accepts_only_integers_in_bigint_range(spark):
    valid = {" +12 ": 12, "-0": 0, "007": 7, "9223372036854775807": 2**63 - 1}
    assert_parses(
        spark,
        read_whole,
        valid
        | dict.fromkeys(["9223372036854775808", "12.0", "1,200", "1e3", " ", None]),
    )


def test_read_date_requires_a_valid_full_iso_date(spark):
    invalid = [
        "2026-02-29",
        "2026",
        "2026-3-1",
        "2026-03-01T00:00:00",
        "0000-01-01",
        "",
        None,
    ]
    assert_parses(
        spark, read_date, {" 2024-02-29 ": day("2024-02-29")} | dict.fromkeys(invalid)
    )


def test_read_time_requires_a_time_zone_and_preserves_microseconds(spark):
    valid = {
        "2026-03-01T10:00:00.000001Z": parse_utc("2026-03-01T10:00:00.000001"),
        "2026-03-01T01:00:00+05:30": parse_utc("2026-02-28T19:30:00"),
    }
    invalid = [
        "2026-03-01T10:00:00",
        "2026-03-01 10:00:00Z",
        "2026-03-01T24:00:00Z",
        "2026-03-01T10:00:00.1234567Z",
    ]
    assert_parses(spark, read_time, valid | dict.fromkeys(invalid))


def test_read_text_trims_only_spaces(spark):
    assert_parses(
        spark,
        read_text,
        {" aB.c ": "aB.c", "\tA": "\tA", "  ": None, "": None, None: None},
    )


def test_csv_lines_and_fields(spark):
    assert_parses(spark, csv_lines, {"a\r\n\r\nb\n\n c\r": ["a", "b", " c\r"], "": []})
    fields = {
        "a, b,,": ["a", " b", "", ""],
        '"1,200","say ""hi""","",x': ["1,200", 'say "hi"', "", "x"],
        '"open,x': ['"open', "x"],
    }
    assert_parses(spark, csv_fields, fields)


def test_with_json_object_accepts_only_a_single_strict_object(spark):
    # Synthetic, deliberately invalid inputs.
    invalid = [
        "{'a': 1}",
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1},{}',
        '{"a": 1',
        '{"a": NaN}',
        '{"a": 01}',
        "[{}]",
        "1",
    ]
    invalid += ['{"a": "\n"}', '{},null],"seal":0}', "null", "", None]
    valid = [
        "{}",
        ' {"a": null}\r\n',
        '{"error": 1, "seal": false}',
        '{"a": {"b": [1, {"c": "}"}]}}',
    ]
    input_df = create_df(spark, "text string", [(text,) for text in invalid + valid])
    parsed_df = with_json_object(input_df, "members", col("text"), STRING_MAP_TYPE)
    assert_rows(
        parsed_df.filter("members IS NOT NULL"), [(text,) for text in valid], "text"
    )


def test_fractions_are_quoted_but_never_inside_strings(spark):
    expected = {
        '{"a": 1.10, "b": 2, "c": -1e3}': '{"a": "1.10", "b": 2, "c": "-1e3"}',
        '{"a": "x\\": 1.5,", "b": 0.5}': '{"a": "x\\": 1.5,", "b": "0.5"}',
    }
    assert_parses(spark, quote_fractions, expected)


def test_outline_preserves_only_keys_and_types(spark):
    assert_parses(
        spark,
        outline,
        {
            '{"a 1": "x", "b": [-1.5e3, true], "c": {"d": null}}': '{"a 1":"","b":[0,true],"c":{"d":null}}'
        },
    )


def test_payload_json_preserves_null_fields(spark):
    input_df = create_df(spark, "symbol string, price double", [("AAA", None)])
    [(text,)] = collect_sorted_rows(
        input_df.select(payload_json(struct("symbol", "price")))
    )
    assert json.loads(text) == {"symbol": "AAA", "price": None}


def test_landing_path_round_trips_at_utc_second_precision(spark):
    fetches_df = create_df(
        spark, "symbol string, fetched timestamp", [("B_B.LS", "2026-04-29T23:05:09.9")]
    )
    paths_df = fetches_df.select(
        file_names.landing_path("stocks", "symbol", "fetched").alias("path")
    )
    path = "stocks/ingest_date=2026-04-29/B_B.LS_20260429_230509.json"
    assert_rows(
        paths_df.withColumns(file_names.daily_file_name(col("path"))),
        [(path, "B_B.LS", "2026-04-29T23:05:09", "2026-04-29")],
    )


def test_size_kb_rounds_half_to_even(spark):
    assert_parses(
        spark,
        file_names.size_kb,
        {size: round(size / 1024, 1) for size in (0, 256, 768, 1280, 15_000)},
        "bigint",
    )


def test_weekdays_between_matches_brute_force_count(spark):
    spans = [
        (date(1969, 12, 20) + timedelta(offset), length)
        for offset in range(16)
        for length in range(16)
    ]
    expected = [
        (
            start,
            start + timedelta(length),
            sum((start + timedelta(n + 1)).weekday() < 5 for n in range(length)),
        )
        for start, length in spans
    ]
    input_df = create_df(spark, "first date, last date", [row[:2] for row in expected])
    assert_rows(
        input_df.withColumn("n", times.weekdays_between("first", "last")), expected
    )


def test_utc_date_handles_pre_epoch_and_midnight_timestamps(spark):
    dates = {
        "1969-12-31T23:59:59.5": "1969-12-31",
        "2026-03-01T23:59:59.999999": "2026-03-01",
        "2026-03-02": "2026-03-02",
    }
    assert_parses(
        spark,
        times.utc_date,
        {ts: day(text) for ts, text in dates.items()},
        "timestamp",
    )


def test_rejects_naive_datetimes_and_unknown_periods(spark):
    with pytest.raises(ValueError, match="time zone"):
        times.run_timestamp(datetime(2026, 3, 20))
    with pytest.raises(ValueError, match="Periods"):
        times.explode_periods("trade_date", ["fortnight"])
