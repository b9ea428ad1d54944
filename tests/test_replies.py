"""Tests for computing the daily series length of an API response. The responses are synthetic."""

from pyspark.sql.functions import raise_error

from tests.support import assert_rows, daily_document, create_df
from tickflow.operators import replies
from tickflow.sources.service import DAILY_ENDPOINT


def classify_payloads(spark, payloads):
    schema = "endpoint string, http_status int, transport_error string, payload string"
    return replies.classify_responses(
        create_df(
            spark, schema, [(DAILY_ENDPOINT, 200, None, text) for text in payloads]
        )
    )


def test_typical_response_is_not_reparsed_for_series_length(spark, monkeypatch):
    monkeypatch.setattr(
        replies, "series_length", lambda _: raise_error("parsed again").cast("int")
    )
    document = daily_document({"2026-04-28": "4.50", "2026-04-27": "4.40"})
    assert_rows(classify_payloads(spark, [document]), [("ok", 2)], "status n_days")


def test_series_length_handles_non_object_values_and_duplicate_keys(spark):
    duplicate_key = f', "{replies.SERIES_KEY}": '
    expected_lengths = {
        '{"a": 1, "a": 2, "b": {"c": 1e999}}': 2,
        "{}": 0,
        '"{}"': 2,
        r'"{\"a\": 1}"': 8,
        r'{"a": 1, "\u0061": 2}': 1,
        '[{"a": 1}, 2, 3]': 3,
        '{"a": 1}' + duplicate_key + '{"b": 1, "c": 2}': 2,
        '{"a": 1}' + duplicate_key + "null": None,
    }
    expected = [
        (f'{{"{replies.SERIES_KEY}": {series}}}', length)
        for series, length in expected_lengths.items()
    ]
    assert_rows(
        classify_payloads(spark, [payload for payload, _ in expected]),
        expected,
        "payload n_days",
    )
