"""Fetch CSV price history and execute refetch plans within each account's daily quota."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64

from tickflow.functions.file_names import history_path, ingest_time, safe_history_path
from tickflow.functions.times import utc_date
from tickflow.operators.replies import DEFERRED, OK, classify_histories
from tickflow.plans.ingest import append_history_files, land_responses, store_attempts
from tickflow.plans.lake import Lake
from tickflow.session import broadcast_if_small, cached, pin
from tickflow.sources.bronze import FieldMapping
from tickflow.sources.landing import land_files, read_files
from tickflow.sources.quota import CALLS_PER_DAY, Quota
from tickflow.sources.service import (
    FULL_SERIES,
    ApiKey,
    Transport,
    fetch_daily,
    fetch_history,
)

_ENTRY_KEY = ["account_id", "symbol"]


def ingest_histories(
    lake: Lake,
    watchlist: DataFrame,
    transport: Transport,
    api_key: ApiKey,
    run_id: int,
    now: datetime | None = None,
    fields: FieldMapping | None = None,
    connections: int | None = None,
    quota: Quota | None = None,
) -> DataFrame:
    """Fetch each distinct symbol's history once, using its lowest ``account_id``. See :func:`land_histories`."""
    symbols = watchlist.groupBy("symbol").agg(F.min("account_id").alias("account_id"))
    requests = symbols.withColumn("entry_id", xxhash64("symbol"))
    attempts = store_attempts(
        lake,
        run_id,
        requests,
        lambda pending: fetch_history(
            pending, transport, api_key, connections, now, quota
        ),
        quota,
    )
    return land_histories(lake, attempts, fields)


def land_histories(
    lake: Lake, responses: DataFrame, fields: FieldMapping | None = None
) -> DataFrame:
    """Validate responses, land the accepted ones as CSV files, load them into bronze and return the outcomes.

    For an accepted response, ``content`` is read back from its ``source_file``, and ``n_records`` and
    ``n_corrupt`` count its lines in bronze. Symbols that are invalid in file names are written to a sanitized
    path (see ``safe_history_path``), while ``source_file`` keeps the original symbol.
    """
    is_ok = col("status") == OK
    symbol = col("symbol")
    metadata_cols = {
        "path": safe_history_path(symbol, "requested_at"),
        "source_file": history_path(symbol, "requested_at"),
        "ingest_ts": ingest_time("requested_at"),
        "ingest_date": utc_date("requested_at"),
    }
    with cached(classify_histories(responses, fields)) as classified:
        downloads = classified.filter(is_ok).withColumns(
            {**metadata_cols, "content": col("payload")}
        )
        land_files(downloads.dropDuplicates(["path"]), lake.landing)
        outcomes = pin(
            classified.select("request_id", "symbol", "status", "requested_at")
        )

    accepted = outcomes.filter(is_ok).withColumns(metadata_cols)
    landed = accepted.select("symbol", *metadata_cols).distinct()
    files = read_files(
        lake.spark,
        lake.landing,
        ["batch"],
        lambda listing: listing.join(landed, "path", "left_semi"),
    )
    append_history_files(lake, files.join(landed, "path"), fields)
    lines = lake["bronze.batch"].read_partitions_of(landed)
    counts = lines.groupBy("source_file").agg(
        count("*").alias("n_records"), count_if("corrupt").alias("n_corrupt")
    )
    loaded = (
        accepted.join(files, "path")
        .join(counts, "source_file", "left")
        .fillna(0, ["n_records", "n_corrupt"])
    )
    results = loaded.unionByName(outcomes.filter(~is_ok), allowMissingColumns=True)
    return results.select(
        "request_id",
        "symbol",
        "status",
        "source_file",
        "content",
        "n_records",
        "n_corrupt",
    )


def work_off_plan(
    lake: Lake,
    plan: DataFrame,
    other_calls: DataFrame,
    transport: Transport,
    api_key: ApiKey,
    run_id: int,
    now: datetime,
    calls_per_day: int = CALLS_PER_DAY,
) -> DataFrame:
    """Fetch each account's next ``plan`` entries, up to its remaining quota for the UTC date of ``now``.

    ``other_calls`` (``account_id``, ``requested_at``) holds calls not tracked in this lake's ledger. They count
    against the quota, as do calls whose responses were lost in a crash. An entry with a response is never
    requested again, regardless of its status. Completed calls and deferred entries are stored in
    ``reports.refetch_calls``, which is returned and used to resume the next run.
    """
    table = lake["reports.refetch_calls"]
    quota = Quota(lake.call_ledger, run_id, calls_per_day, now=now)
    external_usage = (
        other_calls.filter(utc_date("requested_at") == quota.today())
        .groupBy("account_id")
        .count()
    )
    pending = pin(
        plan.select(
            *_ENTRY_KEY,
            "call_no",
            "needs_history",
            xxhash64(*_ENTRY_KEY).alias("entry_id")
        )
        .join(table.read(col("call_date").isNotNull()), _ENTRY_KEY, "left_anti")
        .join(
            broadcast_if_small(
                pin(external_usage.toDF("account_id", "spent_elsewhere"))
            ),
            "account_id",
            "left",
        )
        .fillna(0, ["spent_elsewhere"])
    )

    def fetch(entries: DataFrame) -> DataFrame:
        history_responses = fetch_history(
            entries.filter("needs_history"), transport, api_key, now=now, quota=quota
        )
        daily_responses = fetch_daily(
            entries.filter("NOT needs_history"),
            transport,
            api_key,
            now=now,
            quota=quota,
        )
        return history_responses.union(daily_responses)

    attempts = store_attempts(lake, run_id, pending, fetch, quota, order="call_no")
    is_history = col("outputsize") == FULL_SERIES
    outcomes = land_histories(lake, attempts.filter(is_history)).select(
        "request_id", "status", "n_records"
    )
    outcomes = outcomes.union(
        land_responses(lake, attempts.filter(~is_history)).select(
            "request_id", "status", "n_days"
        )
    )
    join_condition = col("entry_id") == col("request_id")
    table.append(
        pending.join(outcomes, join_condition).withColumn(
            "call_date", lit(quota.today())
        )
    )

    deferred = pending.join(
        attempts.select("request_id"), join_condition, "left_anti"
    ).withColumns(
        {
            "call_date": lit(None).cast("date"),
            "status": lit(DEFERRED),
            "n_records": lit(None).cast("bigint"),
        }
    )
    if deferred.isEmpty():
        table.empty_partitions_of(
            lake.spark.range(1).select(lit(None).cast("date").alias("call_date"))
        )
    else:
        table.replace_partitions(deferred)
    return table.read()
