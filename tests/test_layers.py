"""End-to-end tests for the lake layers through the library API and the CLI."""

import json
import os

import pytest

from tests.support import (
    assert_rows,
    parse_utc,
    daily_document,
    data_dir,
    day,
    write_stream_input,
    read_part_files,
    write_files,
)
from tickflow import cli, schemas
from tickflow.plans import silver
from tickflow.sources.service import QUOTE_ENDPOINT

NOW = parse_utc("2026-03-20")

DAILY_FILES = {
    "stocks/ingest_date=2026-03-03/A_20260303_080000.json": daily_document(
        {"2026-03-02": "9"}
    ),
    "stocks/ingest_date=2026-03-04/A_20260304_080000.json": daily_document(
        {"2026-03-02": "10", "2026-03-03": "0"}
    ),
}
HISTORY_FILES = {
    "batch/A_20260310_080000.csv": "date,close,volume\n2026-03-02,77,7\n2026-03-03,11,7\n2026-03-04"
}


def make_trade_json(day_of_month, price):
    return json.dumps(
        {
            "symbol": "A",
            "ts": f"2026-03-0{day_of_month}T10:00:00Z",
            "seq": 1,
            "price": price,
            "volume": 5,
        }
    )


def test_cli_runs_fetch_stream_and_refresh_end_to_end(
    spark, lake, tmp_path, monkeypatch
):
    document = daily_document({"2026-03-03": "20"})
    quote = make_trade_json(4, 21)

    def transport(params):
        return 200, quote if params["function"] == QUOTE_ENDPOINT else document

    # The API key and URL are fake.
    monkeypatch.setenv(cli.API_KEY_VARIABLE, "made-up-key")
    monkeypatch.setattr(cli, "http_transport", lambda url: transport)
    write_stream_input(str(tmp_path / "watchlist"), schemas.WATCHLIST, [(1, 1, "A")])
    write_files(lake.landing, DAILY_FILES | HISTORY_FILES)
    fetch_args = [
        "fetch",
        "--watchlist",
        str(tmp_path / "watchlist"),
        "--url",
        "https://quotes.example",
        "--run-id",
    ]
    for command in (
        [*fetch_args, "1"],
        [*fetch_args, "2", "--quotes"],
        ["stream-quotes"],
    ):
        cli.main([*command, "--lake", lake.root], spark)
    stream_output_files = read_part_files(lake["silver.api"].path)
    cli.main(["refresh", "--lake", lake.root], spark)

    assert (
        stream_output_files
        and read_part_files(lake["silver.api"].path) == stream_output_files
    )
    assert_rows(
        spark.table("gold.daily_metrics"),
        [("stocks", 10), ("stocks", 20), ("api", 21)],
        "feed close",
    )
    assert_rows(
        lake["gold.quote_bars"].read(), [("A", "2026-03-04", 21, 21, 21, 21, 5, 1)]
    )


def test_cli_lists_and_runs_jobs_by_name(spark, tmp_path, capsys, monkeypatch):
    cli.main(["jobs"])
    assert "gold_moving_averages" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "api_quota_usage",
            "--data",
            data_dir("sf0.001"),
            "--output",
            str(tmp_path / "usage"),
        ],
        spark,
    )
    assert not spark.read.parquet(str(tmp_path / "usage")).isEmpty()
    snapshot_args = [
        "run",
        "point_in_time_snapshots",
        "--data",
        data_dir("sf0.001"),
        "--output",
        str(tmp_path / "weeks"),
    ]
    cli.main(
        [*snapshot_args, "--set", "first=2026-06-01", "--set", "last=2026-06-01"], spark
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "weeks")).select("as_of").distinct(),
        [("2026-06-01",)],
    )
    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit):
        cli.main(
            ["fetch", "--lake", "x", "--watchlist", "x", "--url", "x", "--run-id", "1"],
            spark,
        )
