"""Tests for parsing raw text into typed records. The malformed documents are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows, create_files_df, create_df
from tickflow import schemas
from tickflow.operators.discovery import infer_csv_columns, infer_json_fields
from tickflow.operators.replies import SERIES_KEY, series_length
from tickflow.sources import bronze
from tickflow.sources.records import (
    flatten_daily,
    flatten_events,
    flatten_history,
    flatten_quotes,
)

ARRIVAL = "2026-03-16T12:00:00"


def create_documents_df(spark, **payloads):
    contents = {
        f"stocks/ingest_date=2026-04-29/{symbol}_20260429_101500.json": text
        for symbol, text in payloads.items()
    }
    return bronze.daily_documents(create_files_df(spark, contents))


def test_malformed_entry_or_document_does_not_affect_other_records(spark):
    series = """{
        "2024-01-02": {"close": "1", "volume": "1"},
        " 2024-01-03 ": {"close": 12345678901234.56785, "volume": 12, "extra.key": {"close": 0}},
        "2024-01-04": {"close": ["1"], "volume": 12.0},
        "2024-01-05": "{\\"close\\": \\"1\\"}",
        "2024-01-08": null,
        "soon": {"close": "1", "close": "2", "volume": true},
        "2024-01-02": {"close": " 3 ", "volume": ""}
    }"""
    documents_df = create_documents_df(
        spark,
        A=f'{{"Time Series (Daily)": {series}}}',
        CUT=f'{{"Time Series (Daily)": {series}',
        LIST='{"Time Series (Daily)": [{"2024-01-02": {}}]}',
        NONE="{}",
    )
    expected = [
        ("A", "2024-01-02", 3, None),
        ("A", "2024-01-03", "12345678901234.5679", 12),
        ("A", "2024-01-04", None, None),
        ("A", "2024-01-05", None, None),
        ("A", "2024-01-08", None, None),
        ("A", None, 2, None),
    ]
    assert_rows(flatten_daily(documents_df), expected, "symbol trade_date close volume")


def test_entry_preserves_raw_text_and_is_parsed_by_json_type(spark):
    entries = [
        '{"close": -1.50, "volume": "{x"}',
        '" {\\"close\\":\\"5\\",\\"volume\\":\\"1\\"}"',
    ]
    payload = f'{{"{SERIES_KEY}": {{"2024-01-02": {entries[0]}, "2024-01-03": {entries[1]}}}}}'
    expected = [
        (-1.5, f"2024-01-02: {entries[0]}"),
        (None, f"2024-01-03: {entries[1]}"),
    ]
    assert_rows(
        flatten_daily(create_documents_df(spark, A=payload)), expected, "close raw_text"
    )


def random_document(rng):
    """Generate random JSON with duplicate and escaped keys, mixed value types, brackets in strings and deep nesting."""
    edge_cases = [
        "5",
        "null",
        "true",
        '"a}\\"{"',
        '"{\\"volume\\":1}"',
        '[1, {"volume": 2}]',
        "[]",
        "[" * 30 + "]" * 30,
    ]

    def make_object(keys, make_value):
        return (
            "{ "
            + " ,\n".join(
                f"{rng.choice(keys)} : {make_value()}" for _ in range(rng.randrange(4))
            )
            + "}"
        )

    def make_entry():
        return rng.choice(
            [
                *edge_cases,
                *[f'{{"x": {rng.choice(edge_cases)}, "volume": {rng.randrange(9)}}}']
                * 8,
            ]
        )

    def make_series():
        dates = ['"2024-01-02"', '"2024-01-0\\u0032"', '"2024-01-03"']
        return (
            make_object(dates, make_entry)
            if rng.random() < 0.6
            else rng.choice(edge_cases)
        )

    return make_object(
        [f'"{SERIES_KEY}"', '"Time Series \\u0028Daily)"', '"other"'], make_series
    )


def test_series_parsing_matches_strict_parser(spark):
    rng = random.Random(0)
    payloads = {f"S{n}": random_document(rng) for n in range(400)}
    series_by_symbol = {
        symbol: json.loads(text).get(SERIES_KEY, {})
        for symbol, text in payloads.items()
    }
    expected_lengths = [
        (symbol, len(series) if isinstance(series, dict | list | str) else None)
        for symbol, series in series_by_symbol.items()
    ]
    expected_bars = [
        (symbol, key, entry["volume"] if isinstance(entry, dict) else None)
        for symbol, series in series_by_symbol.items()
        if isinstance(series, dict)
        for key, entry in series.items()
    ]
    documents_df = create_documents_df(spark, **payloads)
    assert_rows(
        documents_df.select("symbol", series_length(col("payload")).alias("n_days")),
        expected_lengths,
    )
    assert_rows(flatten_daily(documents_df), expected_bars, "symbol trade_date volume")


def test_csv_quotes_are_unescaped_only_in_quoted_fields(spark):
    files_df = create_files_df(
        spark,
        {"batch/A_20260429_101500.csv": 'date,open,close,volume\n"",1""2,"1""2","1"2"'},
    )
    assert_rows(
        bronze.history_lines(files_df),
        [(None, '1""2', '1"2', '"1"2"')],
        "date open close volume",
    )


def test_rejects_kafka_partition_that_would_cause_id_collisions(spark):
    records_df = create_df(
        spark,
        "offset bigint, partition int, timestamp timestamp, value string",
        [(0, 4096, ARRIVAL, "")],
    )
    with pytest.raises(Exception, match="more than 4096 partitions"):
        bronze.messages_from_kafka(records_df).collect()


def test_schema_inference_job_count_is_independent_of_nesting_depth(spark):
    def count_jobs_and_fields(depth):
        documents_df = create_df(
            spark,
            "feed string, ingest_date date, document_id int, payload string",
            [("api", "2026-03-02", 1, '{"a":' * depth + "1" + "}" * depth)],
        )
        spark.sparkContext.setJobGroup(f"depth {depth}", "")
        n_fields = len(infer_json_fields(documents_df).collect())
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return (
            len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth {depth}")),
            n_fields,
        )

    (n_jobs_shallow, _), (n_jobs_deep, n_fields) = count_jobs_and_fields(
        2
    ), count_jobs_and_fields(200)
    assert n_fields == 200 and n_jobs_deep <= n_jobs_shallow + 1


def test_flatten_daily_supports_custom_field_mapping(spark):
    payload = json.dumps(
        {
            "Time Series (Daily)": {
                "2024-01-02": {"4. close": "7", "close": "1", "5. volume": "9"}
            }
        }
    )
    records_df = flatten_daily(
        create_documents_df(spark, A=payload),
        {"close": "4. close", "volume": "5. volume"},
    )
    assert_rows(records_df, [(None, 7, 9)], "open close volume")


def test_csv_columns_are_resolved_from_each_file_header(spark):
    contents = {
        "batch/A_20260429_101500.csv": 'volume,date,close,close\r\n\r\n"1,200",2024-01-02, 11 ,99\r\n5,2024-01-03\r\n',
        "batch/B_20260429_101500.csv": "date,close,volume\n2024-01-02,abc,7\ndate,close,volume",
        "batch/HEADER_20260429_101500.csv": "date,close,volume\n",
        "batch/stray.csv": "date,close,volume\n2024-01-02,1,1",
    }
    records_df = flatten_history(bronze.history_lines(create_files_df(spark, contents)))
    expected = [
        ("A", "2024-01-02", 11, None),
        ("A", None, None, None),
        ("B", "2024-01-02", None, 7),
        ("B", None, None, None),
    ]
    assert_rows(records_df, expected, "symbol trade_date close volume")


def test_quote_without_timestamp_defaults_to_arrival_time(spark):
    expected_by_payload = {
        '{"symbol": " a ", "ts": "2026-03-16T13:00:00+02:00", "price": 1.5, "volume": "-3"}': (
            "a",
            "2026-03-16T11:00:00",
            1.5,
            -3,
        ),
        '{"symbol": 12, "ts": " ", "price": "2"}': ("12", ARRIVAL, 2, None),
        '{"symbol": true, "ts": null}': (None, ARRIVAL, None, None),
        '{"symbol": "true", "ts": "noon"}': ("true", None, None, None),
        '{"symbol": {"id": "A"}, "ts": {}}': (None, None, None, None),
        '{"symbol": "A", "price": "2"': (None, None, None, None),
    }
    snapshots_df = create_df(
        spark,
        schemas.QUOTE_SNAPSHOTS,
        [(n, ARRIVAL, payload) for n, payload in enumerate(expected_by_payload)],
    )
    expected = [(n, *quote) for n, quote in enumerate(expected_by_payload.values())]
    assert_rows(
        flatten_quotes(bronze.raw_quotes(snapshots_df)),
        expected,
        "snapshot_id symbol event_ts price volume",
    )


def test_events_parse_from_kafka_records_without_arrival_time_fallback(spark):
    bodies = [
        b'{"symbol": "A", "seq": 4, "price": "1", "volume": 2}',
        b"\xff\xfe",
        None,
    ]
    records_df = create_df(
        spark,
        "partition int, offset bigint, timestamp timestamp, value binary",
        [(3, n, ARRIVAL, body) for n, body in enumerate(bodies)],
    )
    events_df = flatten_events(
        bronze.raw_events(bronze.messages_from_kafka(records_df))
    )
    expected = [
        (3, 3, True, "A", None, 4),
        (4099, 3, False, None, None, None),
        (8195, 3, False, None, None, None),
    ]
    assert_rows(events_df, expected, "message_id shard_no decoded symbol event_ts seq")


def test_json_fields_are_found_at_any_depth_and_counted_once_per_document(spark):
    documents = [
        (
            "2026-03-01",
            '{"Time Series (Daily)": {"d1": {"v": 1}, "d2": {"v": 2}, "d3": {"v": "3"}}}',
        ),
        (
            "2026-03-02",
            '{"Time Series (Daily)": {}, "a/b": [{"x": 1}], "": {"t": true, "t": null}}',
        ),
        ("2026-03-02", '{"cut": 1'),
    ]
    duplicated_rows = [
        (n, "stocks", *document) for n, document in enumerate(documents)
    ] * 2
    documents_df = create_df(
        spark,
        "document_id int, feed string, ingest_date date, payload string",
        duplicated_rows,
    )
    series_key = "Time Series (Daily)"
    initial_fields = [
        (series_key, "object"),
        (f"{series_key}/*", "object"),
        (f"{series_key}/*/v", "number"),
        (f"{series_key}/*/v", "string"),
    ]
    new_fields = [("a/b", "array"), ("", "object"), ("/t", "null")]
    expected = [("2026-03-01", *field, 1, "2026-03-01") for field in initial_fields]
    expected += [("2026-03-02", series_key, "object", 1, "2026-03-01")]
    expected += [("2026-03-02", *field, 1, "2026-03-02") for field in new_fields]
    assert_rows(
        infer_json_fields(documents_df),
        expected,
        "ingest_date field_path json_type n_documents first_seen",
    )


def test_csv_type_inference_uses_majority_and_prefers_wider_type_on_tie(spark):
    contents = {
        "batch/A_20260429_101500.csv": "n,when,,n\n1,2024-01-02,x,y\n1.5, ,x,y\ncorrupt",
        "batch/B_20260429_101500.csv": "n,unused",
    }
    expected = [
        ("n", 2, 0, 1, 1, 0, 0, "decimal"),
        ("when", 1, 1, 0, 0, 1, 0, "date"),
        ("unused", 1, 0, 0, 0, 0, 0, "string"),
    ]
    assert_rows(
        infer_csv_columns(
            bronze.parse_history_files(create_files_df(spark, contents))
        ).drop("ingest_date"),
        expected,
    )
