"""Daily watchlist ingestion that enforces each account's API quota across crashes and failed saves."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from tickflow.operators.ranking import with_row_numbers
from tickflow.operators.replies import DEFERRED, OK, classify_responses
from tickflow.plans.ingest import store_attempts
from tickflow.plans.lake import Lake
from tickflow.session import cached
from tickflow.sources.landing import (
    Storage,
    accepted_replies,
    folder_storage,
    landed_requests,
    save_documents,
)
from tickflow.sources.quota import CALLS_PER_DAY, Quota
from tickflow.sources.service import ApiKey, Transport, fetch_daily

SAVE_FAILED = "save_failed"
_REQUEST_KEY = ["run_id", "request_id"]


def ingest_within_quota(
    lake: Lake,
    watchlist: DataFrame,
    transport: Transport,
    api_key: ApiKey,
    run_id: int,
    storage: Storage | None = None,
    now: datetime | None = None,
    calls_per_day: int = CALLS_PER_DAY,
    calls_per_turn: int = 1,
    connections: int | None = None,
) -> DataFrame:
    """Fetch, validate and save each account's entries in ID order until its quota is exhausted.

    Returns one row per entry with a symbol, also written to ``reports.entries``: its ``entry_no`` within the
    account, ``status``, ``message``, and counts of the day's calls and of landed documents. In addition to the values
    from ``classify_responses``, the status may be ``deferred``, or ``save_failed`` if ``storage`` raised. ``storage``
    writes to the lake's landing zone, directly by default.

    To resume after a crash, rerun with the same ``run_id``. Only calls whose responses were lost are retried,
    and both attempts count against the quota. Rerunning a completed run makes no further calls that day, but
    retries failed saves from the stored responses; on a later day it continues with the deferred entries.
    """
    quota = Quota(lake.call_ledger, run_id, calls_per_day, calls_per_turn, now)
    fetch = partial(
        fetch_daily,
        transport=transport,
        api_key=api_key,
        connections=connections,
        now=now,
        quota=quota,
    )
    with cached(
        classify_responses(store_attempts(lake, run_id, watchlist, fetch, quota))
    ) as responses:
        accepted = accepted_replies(responses, "stocks")
        storage = storage or folder_storage(lake.spark, lake.landing)
        find_landed = partial(landed_requests, accepted, lake.landing, "stocks")
        save_errors = save_documents(
            accepted.join(find_landed().distinct(), _REQUEST_KEY, "left_anti"),
            "stocks",
            storage,
        )
        landed_counts = (
            find_landed()
            .groupBy(_REQUEST_KEY)
            .agg(count("*").cast("int").alias("n_landed"))
        )
        outcomes = responses.join(save_errors, _REQUEST_KEY, "left").join(
            landed_counts, _REQUEST_KEY, "left"
        )
        call_counts = (
            quota.calls(watchlist)
            .groupBy(_REQUEST_KEY)
            .agg(count("*").cast("int").alias("n_calls"))
        )

        status = when(
            (col("status") == OK) & isnull("n_landed"), SAVE_FAILED
        ).otherwise(col("status"))
        entries = watchlist.filter(col("symbol").isNotNull()).select(
            "entry_id", "account_id", "symbol"
        )
        report = (
            with_row_numbers(entries, "account_id", ["entry_id"], "entry_no")
            .withColumn("entry_no", col("entry_no").cast("int"))
            .withColumns(
                {"run_id": lit(run_id).cast("bigint"), "request_id": col("entry_id")}
            )
            .join(
                outcomes.select(
                    *_REQUEST_KEY, "status", "message", "save_error", "n_landed"
                ),
                _REQUEST_KEY,
                "left",
            )
            .join(call_counts, _REQUEST_KEY, "left")
            .withColumns(
                {"status": status, "message": coalesce("save_error", "message")}
            )
            .fillna({"status": DEFERRED, "n_calls": 0, "n_landed": 0})
        )
        lake["reports.entries"].replace_partitions(report)
    return lake["reports.entries"].read(col("run_id") == run_id).drop("run_id")


def get_failed_entries(report: DataFrame) -> DataFrame:
    """Return the :func:`ingest_within_quota` entries that were requested but have no document, with the reason."""
    return report.filter(~col("status").isin(OK, DEFERRED)).select(
        "account_id", "symbol", "status", "message"
    )
