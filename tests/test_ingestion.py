"""Tests for ingestion from the quote service and landing zone into the bronze layer."""

import io
from datetime import date
from pathlib import Path
from urllib.error import HTTPError

import pytest

from tests.support import assert_rows, parse_utc, daily_document, create_df
from tickflow import schemas
from tickflow.operators import replies
from tickflow.sources import service
from tickflow.sources.service import DAILY_ENDPOINT

# The API key, URL and responses in this module are fake.
KEY = "made up/key"
NOW = parse_utc("2026-04-29T23:15:00.7")
DOCUMENT = daily_document({"2026-04-28": "4.50", "2026-04-27": "4.40"})

REPLIES = {
    "AAA.LS": (200, DOCUMENT, "ok", 2),
    "EMPTY": (200, "{}", "ok", 0),
    "OTHER": (None, '{"note": "x", "Meta Data": {"Note": 1}}', "ok", 0),
    "LISTED": (200, '{"Time Series (Daily)": [1, {}, null]}', "ok", 3),
    "UNKNOWN": (200, '{"Error Message": "bad symbol"}', "api_error", None),
    "BOTH": (200, '{"Note": "n", "Error Message": 7}', "api_error", None),
    "LIMIT": (200, '{"Note": "slow down"}', "rate_limited", None),
    "NULLNOTE": (
        200,
        '{"Note": null, "Time Series (Daily)": {}}',
        "rate_limited",
        None,
    ),
    "HTML": (200, "<html>", "bad_payload", None),
    "ARRAY": (200, "[1]", "bad_payload", None),
    "NOBODY": (200, None, "bad_payload", None),
    "NULLSERIES": (200, '{"Time Series (Daily)": null}', "bad_payload", None),
    "NUMSERIES": (200, '{"Time Series (Daily)": 5}', "bad_payload", None),
    "DOWN": (503, '{"Note": "n"}', "http_error", None),
}


def make_fake_transport(log_path: Path):
    """Return a transport that serves ``REPLIES``, logs requests to ``log_path`` and times out on other symbols."""
    responses = {symbol: response[:2] for symbol, response in REPLIES.items()}

    def transport(params):
        with log_path.open("a") as file:
            file.write(
                "|".join(
                    params.get(name, "")
                    for name in ("function", "symbol", "outputsize", "apikey")
                )
                + "\n"
            )
        if params["symbol"] not in responses:
            raise TimeoutError(
                f"query?apikey=made+up%2Fkey timed out for the key {params['apikey']}"
            )
        return responses[params["symbol"]]

    return transport


def create_watchlist_df(spark, symbols):
    return create_df(
        spark,
        schemas.WATCHLIST,
        [(index, 1, symbol) for index, symbol in enumerate(symbols)],
    )


def test_checks_symbol_availability_without_persisting_responses(spark, tmp_path):
    candidates_df = create_watchlist_df(spark, ["AAA.LS", "AAA.LS", "UNKNOWN", None])
    outcomes_df = replies.classify_responses(
        service.fetch_daily(
            candidates_df, make_fake_transport(tmp_path / "requests"), KEY
        )
    )
    report_df = replies.symbol_availability(
        candidates_df.union(create_watchlist_df(spark, ["UNASKED"])), outcomes_df
    )
    expected = [
        ("AAA.LS", 2, True, 2),
        ("UNKNOWN", 1, False, None),
        ("UNASKED", 0, None, None),
    ]
    assert_rows(report_df, expected, "symbol n_requests available max_days")


def test_http_transport_returns_error_responses_instead_of_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "busy", {}, io.BytesIO(f"{url} {timeout}".encode()))

    monkeypatch.setattr(service, "urlopen", raise_http_error)
    response = service.http_transport("https://quotes.example/query", timeout=5)(
        {"symbol": "^A B"}
    )
    assert response == (429, "https://quotes.example/query?symbol=%5EA+B 5")


def test_quota_usage_is_aggregated_by_utc_day(spark):
    calls = [
        ("2026-03-16T23:59:57", "A", 200, "{}"),
        ("2026-03-16T23:59:58", "A", 200, '{"Note": null}'),
        ("2026-03-16T23:59:59", "a", 503, '{"Note": "n"}'),
        ("2026-03-17T00:00:00", "A", 200, '{"Note": "n", "Error Message": "e"}'),
    ]
    rows = [
        (n, 1, 9, symbol, DAILY_ENDPOINT, request_ts, status, body, None)
        for n, (request_ts, symbol, status, body) in enumerate(calls)
    ]
    expected = [
        (9, "2026-03-16", 3, 1, "2026-03-16T23:59:58", 1, 1),
        (9, "2026-03-17", 1, 0, None, 0, 0),
    ]
    assert_rows(
        replies.quota_usage(create_df(spark, schemas.API_RESPONSES, rows), quota=2),
        expected,
    )


def test_redaction_runs_regex_only_on_responses_containing_the_api_key(monkeypatch):
    regex_inputs, original_sub = [], service.re.sub
    monkeypatch.setattr(
        service.re,
        "sub",
        lambda *args: regex_inputs.append(args[2]) or original_sub(*args),
    )
    error_bodies = [
        f"bad key {KEY}!",
        "bad key made+up%2Fkey!",
        "bad key made%20up/key!",
    ]
    redacted = [
        service._redact_api_key(text, KEY) for text in (DOCUMENT, *error_bodies)
    ]
    assert (
        redacted == [DOCUMENT, *["bad key [key removed]!"] * 3]
        and regex_inputs == error_bodies
    )
    assert service._redact_api_key(DOCUMENT, "") == DOCUMENT
