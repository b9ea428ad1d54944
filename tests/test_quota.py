"""Tests for the daily API quota under crashes, retries and races. API keys, responses and failures are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyarrow import fs

from tests.support import assert_rows, parse_utc, daily_document, create_df
from tickflow import schemas
from tickflow.operators.ranking import with_row_numbers
from tickflow.plans.daily import ingest_within_quota
from tickflow.plans.refetch import work_off_plan
from tickflow.session import with_settings
from tickflow.sources.quota import Quota
from tickflow.sources.service import fetch_daily

NOW = parse_utc("2026-03-20T23:30")
FAKE_API_KEY = "made-up-{}".format


def make_fake_transport(log_path: Path, fatal: str | None = None):
    """Return a transport that logs requests to ``log_path``. The first request for symbol ``fatal`` crashes its task."""
    document = daily_document({"2026-03-19": "1"})
    log_path.touch()

    def transport(params):
        request = f"{params['apikey'][-1]}{params['symbol']}"
        is_fatal = (
            params["symbol"] == fatal and request not in log_path.read_text().split()
        )
        with log_path.open("a") as log_file:
            log_file.write(request + "\n")
        if is_fatal:
            raise SystemExit("made-up loss of an executor")
        return (500, "") if params["symbol"] == "DOWN" else (200, document)

    return transport


def test_task_crash_costs_one_extra_call_and_stays_within_quota(spark, lake, tmp_path):
    log_path = tmp_path / "calls"
    watchlist_df = create_df(
        spark,
        schemas.WATCHLIST,
        [(10 * n, 1, symbol) for n, symbol in enumerate([*"AB", None, *"CDE"])],
    )
    run_ingest = partial(
        ingest_within_quota,
        lake,
        watchlist_df,
        make_fake_transport(log_path, fatal="B"),
        FAKE_API_KEY,
        1,
        calls_per_day=4,
    )
    with pytest.raises(Exception, match="made-up loss"):
        run_ingest(now=NOW)
    expected = [
        (1, "ok", 1, 1),
        (2, "ok", 2, 1),
        (3, "ok", 1, 1),
        (4, "deferred", 0, 0),
        (5, "deferred", 0, 0),
    ]
    for _ in range(2):
        assert_rows(run_ingest(now=NOW), expected, "entry_no status n_calls n_landed")
        assert log_path.read_text().split() == ["1A", "1B", "1B", "1C"]
    assert_rows(run_ingest(now=parse_utc("2026-03-21")), [("ok",)] * 5, "status")
    assert log_path.read_text().split()[4:] == ["1D", "1E"]
    assert not any(
        b"made-up" in path.read_bytes()
        for path in Path(lake.root).rglob("*")
        if path.is_file()
    )


def test_row_numbers_for_skewed_account_are_sequential_across_partitions(spark):
    entries_df = spark.range(600).selectExpr(
        "IF(id % 3 = 0, 4, id % 7) AS account_id", "-id AS entry_id"
    )
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": "9",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with with_settings(spark, multi_partition_conf):
        numbered_df = with_row_numbers(
            entries_df, "account_id", ["entry_id"], "entry_no"
        )
    expected_df = entries_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY account_id ORDER BY entry_id)"
    )
    assert_rows(numbered_df, expected_df.collect())


def test_empty_watchlist_makes_no_api_calls(spark, lake, tmp_path):
    watchlist_df = create_df(spark, schemas.WATCHLIST, [(1, 1, None)])
    assert ingest_within_quota(
        lake, watchlist_df, make_fake_transport(tmp_path / "calls"), FAKE_API_KEY, 1
    ).isEmpty()


def test_recomputed_request_batch_stops_at_quota(spark, lake, tmp_path):
    log_path = tmp_path / "calls"
    quota = Quota(lake.call_ledger, 1, calls_per_day=5, now=NOW)
    [batch_df] = quota.turns(
        create_df(spark, schemas.WATCHLIST, [(n, n % 2, "A") for n in range(6)]),
        "entry_id",
    )
    responses_df = fetch_daily(
        batch_df,
        make_fake_transport(log_path),
        FAKE_API_KEY,
        connections=1,
        quota=quota,
    )
    assert [responses_df.count() for _ in range(3)] == [6, 4, 0]
    assert (
        sorted(log_path.read_text().split()) == ["0A"] * 5 + ["1A"] * 5
        and quota.calls(batch_df).count() == 10
    )


def test_concurrent_reservations_never_exceed_quota(lake):
    reserve = Quota(lake.call_ledger, 1, now=NOW).reservations()
    with ThreadPoolExecutor(8) as pool:
        n_granted = sum(
            pool.map(lambda request_id: reserve(7, request_id, 0), range(200))
        )
    assert 25 - 8 < n_granted <= 25


def test_reservation_succeeds_when_directory_is_created_concurrently(
    tmp_path, monkeypatch
):
    class RacingFileSystem(fs.LocalFileSystem):
        def get_file_info(self, selector):
            if not Path(selector.base_dir).exists():
                self.create_dir(selector.base_dir)
                raise FileNotFoundError(selector.base_dir)
            return super().get_file_info(selector)

    monkeypatch.setattr(
        "tickflow.sources.quota.open_root", lambda root: (RacingFileSystem(), root)
    )
    reserve = Quota(str(tmp_path), 1, calls_per_day=2, now=NOW).reservations()
    assert [reserve(7, request_id, 0) for request_id in range(3)] == [True, True, False]


def test_refetch_counts_crashed_calls_against_quota(spark, lake, tmp_path):
    log_path = tmp_path / "calls"
    rows = [(1, symbol, n, False) for n, symbol in enumerate("ABC")]
    plan_df = create_df(
        spark,
        "account_id bigint, symbol string, call_no int, needs_history boolean",
        rows,
    )
    external_calls_df = create_df(
        spark, "account_id bigint, requested_at timestamp", [(1, NOW)] * 2
    )
    run_refetch = partial(
        work_off_plan,
        lake,
        plan_df,
        external_calls_df,
        make_fake_transport(log_path, fatal="A"),
        FAKE_API_KEY,
        1,
        NOW,
        calls_per_day=3,
    )
    with pytest.raises(Exception, match="made-up loss"):
        run_refetch()
    assert_rows(run_refetch(), [("deferred",)] * 3, "status")
    assert log_path.read_text().split() == ["1A"]
