"""Tests for history downloads and the daily API quota. API keys and responses are synthetic."""

import tracemalloc
from pathlib import Path

import pandas as pd
import pyarrow as pa

from tests.support import assert_rows, parse_utc, daily_document, create_df
from tickflow import schemas
from tickflow.plans.refetch import ingest_histories, work_off_plan
from tickflow.sources import service

HISTORY = "close,date\r\n1,2026-03-02\r\ncut\r\n"


def test_history_ingestion_writes_only_valid_responses_and_is_idempotent(spark, lake):
    safe_symbols = ["A", "_B", "X:Y"]
    unsafe_symbols = ["../UP", "", "L" * 210, "株" * 90]
    responses = dict.fromkeys(safe_symbols + unsafe_symbols, HISTORY)
    responses |= {
        "BARE": "date,close",
        "NOTE": '{"Note": null}',
        "PAGE": "<html>",
        "NONE": None,
    }

    def transport(params):
        assert (params["outputsize"], params["datatype"]) == ("full", "csv")
        return 200, responses[params["symbol"]]

    watchlist_df = create_df(
        spark,
        schemas.WATCHLIST,
        [(n, n, symbol) for n, symbol in enumerate([*responses, "A", "LOST", None])],
    )
    expected_failures = {
        "NOTE": "rate_limited",
        "PAGE": "bad_payload",
        "NONE": "bad_payload",
        "LOST": "transport_error",
    }
    format_path = "batch/{}_20260320_000000.csv".format
    expected = [
        (symbol, "ok", format_path(symbol), HISTORY, 2, 1)
        for symbol in safe_symbols + unsafe_symbols
    ]
    expected += [("BARE", "ok", format_path("BARE"), "date,close", 0, 0)]
    expected += [
        (symbol, status, None, None, None, None)
        for symbol, status in expected_failures.items()
    ]
    for _ in range(2):
        result_df = ingest_histories(
            lake, watchlist_df, transport, "made-up-key", 1, parse_utc("2026-03-20")
        )
        assert_rows(
            result_df, expected, "symbol status source_file content n_records n_corrupt"
        )
    landed_paths = [
        str(path.relative_to(lake.landing))
        for path in Path(lake.landing).rglob("*")
        if path.is_file()
    ]
    assert {path for path in landed_paths if "renamed" not in path} == set(
        map(format_path, [*safe_symbols, "BARE"])
    )
    assert len(landed_paths) == len(safe_symbols + unsafe_symbols) + 1


def test_remaining_quota_is_enforced_per_account(spark, lake, tmp_path):
    log_path = str(tmp_path / "calls")
    document = daily_document({"2026-03-02": "1"})

    def transport(params):
        with open(log_path, "a") as log_file:
            log_file.write(f"{params['apikey']}:{params['symbol']}\n")
        return (
            (500, "")
            if params["symbol"] == "B"
            else (200, HISTORY if "datatype" in params else document)
        )

    rows = [
        (1, "A", 1, True),
        (1, "B", 2, False),
        (1, "C", 3, False),
        (2, "A", 1, True),
    ]
    plan_df = create_df(
        spark,
        "account_id bigint, symbol string, call_no int, needs_history boolean",
        rows,
    )
    external_calls_df = create_df(
        spark,
        "account_id bigint, requested_at timestamp",
        [(1, "2026-03-17T23:59"), *[(2, "2026-03-17")] * 3],
    )

    def run_refetch(day):
        return work_off_plan(
            lake,
            plan_df,
            external_calls_df,
            transport,
            "made-up-{}".format,
            day,
            parse_utc(f"2026-03-{day}"),
            calls_per_day=2,
        )

    columns = "account_id symbol call_date status n_records"
    first_day_rows = [(1, "A", "2026-03-17", "ok", 2)]
    assert_rows(
        run_refetch(17),
        first_day_rows
        + [
            (account_id, symbol, None, "deferred", None)
            for account_id, symbol, *_ in rows[1:]
        ],
        columns,
    )
    second_day_rows = [
        (1, "B", "2026-03-18", "http_error", None),
        (1, "C", "2026-03-18", "ok", 1),
        (2, "A", "2026-03-18", "ok", 2),
    ]
    for _ in range(2):
        assert_rows(run_refetch(18), first_day_rows + second_day_rows, columns)
    assert sorted(Path(log_path).read_text().split()) == [
        "made-up-1:A",
        "made-up-1:B",
        "made-up-1:C",
        "made-up-2:A",
    ]
    assert not any(
        b"made-up" in path.read_bytes()
        for path in Path(lake.root).rglob("*")
        if path.is_file()
    )


def test_large_responses_are_yielded_in_size_limited_batches():
    requests_pdf = pd.DataFrame(
        {"request_id": range(100), "account_id": 1, "symbol": "A", "spent_elsewhere": 0}
    )
    batches = list(
        service._send_requests(
            [requests_pdf], lambda _: (200, HISTORY * 10_000), "made-up", {}, None
        )
    )
    assert max(batch["payload"].str.len().sum() for batch in batches) < 2**21
    assert list(pd.concat(batches)["request_id"]) == list(range(100))
