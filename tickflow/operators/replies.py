"""Classification of quote service responses, and reports on runs, coverage and quota usage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    ifnull,
    json_array_length,
    json_object_keys,
    length,
    lit,
    map_contains_key,
    map_entries,
    row_number,
    sort_array,
    struct,
    try_element_at,
    try_parse_json,
    when,
)

from tickflow.functions.csv_text import csv_fields, csv_lines
from tickflow.functions.json_text import (
    STRING_MAP_TYPE,
    let,
    extract_raw_entries,
    get_string_field,
    with_columns_evaluated_once,
    with_json_object,
)
from tickflow.functions.times import utc_date
from tickflow.sources.bronze import HISTORY_COLUMNS, FieldMapping, resolve_field_names
from tickflow.sources.quota import CALLS_PER_DAY
from tickflow.sources.service import DAILY_ENDPOINT

# Top-level response keys: the daily series, an API error, and the rate limit notice.
SERIES_KEY = "Time Series (Daily)"
ERROR_KEY = "Error Message"
NOTE_KEY = "Note"

OK = "ok"
RATE_LIMITED = "rate_limited"
DEFERRED = "deferred"


def series_text(payload: Column) -> Column:
    """Extract the raw daily series from valid JSON, or null if absent. For duplicate keys, use the last."""
    return get(
        F.filter(
            extract_raw_entries(payload), lambda entry: entry["key"] == SERIES_KEY
        ),
        0,
    )["value"]


def _count_distinct_keys(json_object: Column) -> Column:
    return array_size(array_distinct(json_object_keys(json_object)))


def series_length(payload: Column) -> Column:
    """Return the length of a payload's daily series: 0 if absent, null if it is null, a number or a boolean."""

    def get_length(series: Column) -> Column:
        return (
            when(series.isNull(), 0)
            .when(series.startswith("{"), _count_distinct_keys(series))
            .when(series.startswith("["), json_array_length(series))
            .when(series.startswith('"'), length(try_parse_json(series).cast("string")))
        )

    return let(series_text(payload), get_length)


def _count_series_days(payload: Column, members: Column) -> Column:
    """Compute :func:`series_length`, without reparsing ``payload`` if the series in ``members`` is a JSON object.

    ``members`` stores both objects and strings as text, but a string can contain a quote only if the
    payload contains an escape sequence.
    """

    def get_length(series: Column) -> Column:
        is_object = (
            series.startswith("{") & series.contains('"') & ~payload.contains("\\")
        )
        return coalesce(
            when(is_object, _count_distinct_keys(series)), series_length(payload)
        )

    series_entries = F.filter(
        map_entries(members), lambda entry: entry["key"] == SERIES_KEY
    )
    return let(try_element_at(series_entries, lit(-1))["value"], get_length)


def _with_rejection_reason(responses: DataFrame) -> DataFrame:
    """Add the parsed payload as ``_members`` and the endpoint-independent rejection reason, or null, as ``refusal``."""
    members = col("_members")
    rejection_reason = (
        when(col("transport_error").isNotNull(), "transport_error")
        .when(col("http_status").between(400, 599), "http_error")
        .when(members.isNull(), "bad_payload")
        .when(map_contains_key(members, ERROR_KEY), "api_error")
        .when(map_contains_key(members, NOTE_KEY), RATE_LIMITED)
    )
    parsed = with_json_object(responses, "_members", col("payload"), STRING_MAP_TYPE)
    return parsed.withColumn("refusal", rejection_reason)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``status``, the service's ``message`` and, for accepted daily responses, ``n_days``.

    The status is the first match among ``transport_error``, ``http_error``, ``bad_payload``
    (not a JSON object), ``api_error``, ``rate_limited``, ``bad_payload`` (a daily series without
    a length) and ``ok``. An error or rate limit key counts even if its value is null, and ``{}``
    is accepted.
    """
    payload = col("payload")
    rejection_reason = col("refusal")
    needs_series = rejection_reason.isNull() & (col("endpoint") == DAILY_ENDPOINT)
    n_days = when(needs_series, _count_series_days(payload, col("_members")))
    with_day_counts = with_columns_evaluated_once(
        _with_rejection_reason(responses), n_days=n_days
    )
    return with_day_counts.withColumns(
        {
            "status": when(
                needs_series & col("n_days").isNull(), "bad_payload"
            ).otherwise(ifnull(rejection_reason, lit(OK))),
            "message": when(
                rejection_reason == "api_error", get_string_field(payload, ERROR_KEY)
            ).when(
                rejection_reason == RATE_LIMITED, get_string_field(payload, NOTE_KEY)
            ),
        }
    ).drop("refusal", "_members")


def classify_histories(
    responses: DataFrame, fields: FieldMapping | None = None
) -> DataFrame:
    """Add ``status`` to responses that are expected to contain CSV price history.

    The status is the first match among ``transport_error``, ``http_error``, ``api_error``, ``rate_limited``,
    ``bad_payload`` (no header with both the date and close columns) and ``ok``.
    """
    field_names = resolve_field_names(HISTORY_COLUMNS, fields)
    rejection_reason = col("refusal")
    header = csv_fields(get(csv_lines(col("payload")), 0))
    has_header = array_contains(header, field_names["date"]) & array_contains(
        header, field_names["close"]
    )
    status = (
        when(rejection_reason != "bad_payload", rejection_reason)
        .when(has_header, OK)
        .otherwise("bad_payload")
    )
    return (
        _with_rejection_reason(responses)
        .withColumn("status", status)
        .drop("refusal", "_members")
    )


def _run_aggregates() -> list[Column]:
    is_accepted = col("status") == OK
    return [
        F.min("requested_at").alias("started_at"),
        F.max("requested_at").alias("ended_at"),
        count("*").alias("n_requests"),
        count_if(is_accepted).alias("n_saved"),
        count_if(is_accepted & (col("n_days") == 0)).alias("n_empty"),
    ]


def run_counts(outcomes: DataFrame) -> DataFrame:
    """Return each run's time range and its counts of requests, saved responses and empty responses."""
    return outcomes.groupBy("run_id").agg(*_run_aggregates())


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Return :func:`run_counts` plus the failed symbols in request order. The list grows with the run's failures."""
    failure = when(col("status") != OK, struct("requested_at", "request_id", "symbol"))
    failed_symbols = sort_array(collect_list(failure))["symbol"].alias("failed_symbols")
    return outcomes.groupBy("run_id").agg(*_run_aggregates(), failed_symbols)


def symbol_availability(candidates: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Report whether any request for each candidate symbol succeeded; ``available`` is null if none was made."""
    is_accepted = col("status") == OK
    request_stats = outcomes.groupBy("symbol").agg(
        count("*").alias("n_requests"),
        count_if(is_accepted).alias("n_accepted"),
        bool_or(is_accepted).alias("available"),
        F.max("n_days").alias("max_days"),
        F.max(when(is_accepted, col("requested_at"))).alias("last_accepted_at"),
    )
    symbols = candidates.select("symbol").dropna().distinct()
    return symbols.join(request_stats, "symbol", "left").fillna(
        0, ["n_requests", "n_accepted"]
    )


def quota_usage(responses: DataFrame, quota: int = CALLS_PER_DAY) -> DataFrame:
    """Count total, over-quota, repeated and rate-limited calls per account and UTC date.

    Calls are pre-aggregated by symbol, and each task keeps only an account's first ``quota`` calls,
    so a high-volume account is never shuffled in full to a single task.
    """
    group_cols = ["account_id", "call_date"]
    calls = _with_rejection_reason(responses).withColumn(
        "call_date", utc_date("requested_at")
    )
    counts = (
        calls.groupBy(*group_cols, "endpoint", "symbol")
        .agg(
            count("*").alias("calls"),
            count_if(col("refusal") == RATE_LIMITED).alias("limited"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("calls").alias("n_calls"),
            F.sum(col("calls") - 1).alias("n_repeated"),
            F.sum("limited").alias("n_rate_limited"),
        )
    )
    last_call_in_quota = (
        responses.select(
            "account_id", utc_date("requested_at").alias("call_date"), "requested_at"
        )
        .withColumn(
            "call_no",
            row_number().over(Window.partitionBy(*group_cols).orderBy("requested_at")),
        )
        .filter(col("call_no") == quota)
    )
    return counts.join(last_call_in_quota, group_cols, "left").select(
        *group_cols,
        "n_calls",
        greatest(col("n_calls") - quota, lit(0)).alias("n_over_quota"),
        col("requested_at").alias("quota_reached_at"),
        "n_repeated",
        "n_rate_limited",
    )
