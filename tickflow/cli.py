"""Command-line interface. See ``python -m tickflow --help``."""

import argparse
import inspect
import json
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tickflow import schemas
from tickflow.jobs import (
    comparison,
    gold,
    ingestion,
    intraday,
    layers,
    models,
    monitoring,
    quality,
    trends,
)
from tickflow.operators.replies import run_counts
from tickflow.plans.cycle import report_cycle, run_cycle
from tickflow.plans.daily import get_failed_entries, ingest_within_quota
from tickflow.plans.feeds import FEEDS, STOCKS
from tickflow.plans.ingest import ingest_symbols
from tickflow.plans.lake import Lake
from tickflow.plans.refetch import ingest_histories
from tickflow.plans.refresh import refresh_from_landing, withdraw_daily_files
from tickflow.session import build_session
from tickflow.sources.quota import CALLS_PER_DAY, Quota
from tickflow.sources.service import QUOTE_ENDPOINT, ApiKey, http_transport
from tickflow.streaming.bronze import message_inbox, polled_snapshots, snapshot_inbox
from tickflow.streaming.inbox import Inbox
from tickflow.streaming.medallion import events_to_gold, quotes_to_gold
from tickflow.streaming.sinks import await_all
from tickflow.streaming.ticks import tick_inbox

API_KEY_VARIABLE = "TICKFLOW_API_KEY"

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        ingestion,
        layers,
        quality,
        gold,
        intraday,
        trends,
        comparison,
        monitoring,
        models,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def describe_jobs() -> str:
    """List each job's name and the first line of its docstring."""
    return "\n".join(
        f"{name:28} {inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    )


def _create_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake(spark, options.lake, catalog_prefix=options.catalog_prefix)


def _parse_setting(text: str, default: Any) -> Any:
    """Parse ``text``, inferring its type from the parameter's ``default`` value."""
    if isinstance(default, tuple):
        return tuple(_parse_setting(part, default[0]) for part in text.split(","))
    if isinstance(default, datetime):
        timestamp = datetime.fromisoformat(text)
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if isinstance(default, date):
        return date.fromisoformat(text)
    return type(default)(text) if isinstance(default, int | float) else text


def run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    parameters = dict(list(inspect.signature(job).parameters.items())[2:])
    defaults = {
        "lake": options.lake and _create_lake(spark, options),
        "now": datetime.now(UTC),
    }
    job_kwargs = {
        name: value for name, value in defaults.items() if value and name in parameters
    }
    for name, _, text in (setting.partition("=") for setting in options.set):
        if name not in parameters:
            raise SystemExit(
                f"{options.job} has no parameter {name!r}, only {sorted(parameters)}."
            )
        job_kwargs[name] = _parse_setting(text, parameters[name].default)
    result_df = job(spark, options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _api_key_resolver() -> ApiKey:
    """Return a key resolver that uses ``TICKFLOW_API_KEY_<account_id>``, falling back to ``TICKFLOW_API_KEY``."""
    keys = {
        name: key
        for name, key in os.environ.items()
        if name.startswith(API_KEY_VARIABLE)
    }
    return lambda account_id: keys.get(
        f"{API_KEY_VARIABLE}_{account_id}", keys[API_KEY_VARIABLE]
    )


def fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    watchlist_df = spark.read.schema(schemas.WATCHLIST).parquet(options.watchlist)
    transport = http_transport(options.url)
    api_key = _api_key_resolver()
    lake = _create_lake(spark, options)
    connections = options.connections
    ingest_args = lake, watchlist_df, transport, api_key, options.run_id
    quota = Quota(lake.call_ledger, options.run_id, options.calls_per_day)
    if options.history:
        results_df = ingest_histories(
            *ingest_args,
            fields=options.csv_fields,
            connections=connections,
            quota=quota,
        )
        results_df.groupBy("status").count().show()
    elif options.quotes:
        run_counts(
            ingest_symbols(*ingest_args, QUOTE_ENDPOINT, connections, quota=quota)
        ).show()
    else:
        report_df = ingest_within_quota(
            *ingest_args, calls_per_day=options.calls_per_day, connections=connections
        )
        report_df.groupBy("status").count().show()
        get_failed_entries(report_df).show(truncate=60)


def _create_inboxes(lake: Lake, options: argparse.Namespace) -> dict[str, Inbox]:
    factories = {
        "snapshots": snapshot_inbox,
        "messages": message_inbox,
        "ticks": tick_inbox,
    }
    return {
        name: factory(lake, path)
        for name, factory in factories.items()
        if (path := getattr(options, name))
    }


def cycle(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = _create_lake(spark, options)
    streams = {
        name: inbox.open() for name, inbox in _create_inboxes(lake, options).items()
    }
    if not options.snapshots:
        streams["snapshots"] = polled_snapshots(lake)
    run_cycle(
        lake, **streams, json_fields=options.json_fields, csv_fields=options.csv_fields
    )
    if options.report is not None:
        report_cycle(lake, options.report).filter(f"cycle = {options.report}").show()


def sweep(spark: SparkSession, options: argparse.Namespace) -> None:
    for inbox in _create_inboxes(_create_lake(spark, options), options).values():
        inbox.sweep()


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = _create_lake(spark, options)
    refresh_from_landing(
        lake,
        since=options.since,
        json_fields=options.json_fields,
        csv_fields=options.csv_fields,
    )


def withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    feeds = [
        feed.with_fields(options.json_fields) if feed is STOCKS else feed
        for feed in FEEDS
    ]
    withdraw_daily_files(_create_lake(spark, options), options.ingest_date, feeds=feeds)


def stream_quotes(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = _create_lake(spark, options)
    snapshots_df = (
        snapshot_inbox(lake, options.source).open()
        if options.source
        else polled_snapshots(lake)
    )
    await_all(quotes_to_gold(lake, snapshots_df, options.every))


def stream_events(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = _create_lake(spark, options)
    await_all(
        events_to_gold(lake, message_inbox(lake, options.source).open(), options.every)
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tickflow", description="Stock prices from raw feeds to published metrics."
    )
    parser.add_argument(
        "--master", help="Spark's master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, summary: str, needs_lake: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--lake", required=needs_lake, help="the root folder of the lake"
        )
        subparser.add_argument(
            "--catalog-prefix",
            default="",
            help="goes before the lake's names in the catalog",
        )
        subparser.set_defaults(action=action)
        return subparser

    subparsers.add_parser("jobs", help="list the jobs that `run` knows")

    run_cmd = add_command(
        "run", run_job, "run one job over a folder of input datasets", needs_lake=False
    )
    run_cmd.add_argument("job", choices=JOBS, metavar="job")
    run_cmd.add_argument("--data", required=True, help="the folder of input datasets")
    run_cmd.add_argument(
        "--output",
        help="a new folder for the result as Parquet; else its first rows are shown",
    )
    run_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, as last=2026-06-29",
    )

    fetch_cmd = add_command(
        "fetch",
        fetch,
        f"request a watchlist and land the replies; the key is ${API_KEY_VARIABLE}",
    )
    fetch_cmd.add_argument(
        "--watchlist",
        required=True,
        help="Parquet with entry_id, account_id and symbol",
    )
    fetch_cmd.add_argument(
        "--url", required=True, help="the address of the quote service"
    )
    fetch_cmd.add_argument(
        "--run-id", required=True, type=int, help="a run with the same id is resumed"
    )
    mode_group = fetch_cmd.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--quotes",
        action="store_true",
        help="request current prices instead of daily series",
    )
    mode_group.add_argument(
        "--history",
        action="store_true",
        help="request each symbol's whole series as CSV",
    )
    fetch_cmd.add_argument(
        "--connections", type=int, help="how many requests may be under way at once"
    )
    fetch_cmd.add_argument(
        "--calls-per-day",
        type=int,
        default=CALLS_PER_DAY,
        help="each account's limit, for all runs",
    )

    cycle_cmd = add_command(
        "cycle",
        cycle,
        "take in all new files and stream rows, and refresh only what they affect",
    )
    cycle_cmd.add_argument(
        "--report",
        type=int,
        metavar="NUMBER",
        help="keep each stock's months under this number",
    )
    sweep_cmd = add_command(
        "sweep",
        sweep,
        "hand running streams the files that appeared with a time too old for them",
    )
    for cmd in (cycle_cmd, sweep_cmd):
        for name in ("snapshots", "messages", "ticks"):
            cmd.add_argument(f"--{name}", help=f"a folder of Parquet {name}")

    refresh_cmd = add_command(
        "refresh",
        refresh,
        "load what has landed into bronze, then rebuild silver and gold",
    )
    refresh_cmd.add_argument(
        "--since",
        type=date.fromisoformat,
        help="merge only what was ingested from this date on",
    )
    withdraw_cmd = add_command(
        "withdraw",
        withdraw,
        "take one ingestion date's daily files back out of silver and gold",
    )
    withdraw_cmd.add_argument(
        "--ingest-date",
        required=True,
        type=date.fromisoformat,
        help="the date of their folder",
    )
    for cmd in (cycle_cmd, refresh_cmd, withdraw_cmd):
        cmd.add_argument(
            "--json-fields",
            type=json.loads,
            help='other keys of a bar, as {"close": "4. close"}',
        )
    for cmd in (cycle_cmd, refresh_cmd, fetch_cmd):
        cmd.add_argument(
            "--csv-fields",
            type=json.loads,
            help='other CSV headers, as {"date": "timestamp"}',
        )

    quotes_cmd = add_command(
        "stream-quotes",
        stream_quotes,
        "take quote snapshots through all layers to daily bars",
    )
    quotes_cmd.add_argument(
        "--source",
        help="a folder of Parquet snapshots; else those that `fetch --quotes` lands",
    )
    events_cmd = add_command(
        "stream-events",
        stream_events,
        "take broker messages through all layers to daily bars",
    )
    events_cmd.add_argument(
        "--source", required=True, help="a folder of Parquet messages"
    )
    for cmd in (quotes_cmd, events_cmd):
        cmd.add_argument(
            "--every",
            help="keep running at this cadence, such as '5 minutes'; else stop when done",
        )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    parser = build_parser()
    options = parser.parse_args(arguments)
    if options.command == "fetch" and not os.environ.get(API_KEY_VARIABLE):
        parser.error(f"Set {API_KEY_VARIABLE} to the key for the quote service.")
    if options.command == "jobs":
        print(describe_jobs())
    else:
        options.action(spark or build_session(options.master), options)
