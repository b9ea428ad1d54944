"""Quote service API client. Requests are sent from the executors."""

import re
from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import islice
from urllib.error import HTTPError
from urllib.parse import quote, quote_plus, urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickflow.functions.times import run_timestamp
from tickflow.sources.quota import Quota

# API endpoint names, and the number of trading days in a "compact" response.
DAILY_ENDPOINT = "TIME_SERIES_DAILY"
QUOTE_ENDPOINT = "GLOBAL_QUOTE"
FULL_SERIES = "full"
COMPACT_DAYS = 100

Transport = Callable[[Mapping[str, str]], tuple[int | None, str | None]]
"""Takes request parameters and returns the status and body, or raises if no response is received."""

ApiKey = str | Callable[[int], str]
"""A single key for all requests, or a function that looks up an account's key on the executors."""

_REPLY_SCHEMA = (
    "requested_at timestamp, http_status int, payload string, transport_error string"
)
_REQUESTS_PER_BATCH = 256
_CHARACTERS_PER_BATCH = 2**20
_REDACTED_KEY = "[key removed]"


def http_transport(url: str, timeout: float = 30.0) -> Transport:
    """Return a transport that sends each request as an HTTP GET to ``url``."""

    def get(parameters: Mapping[str, str]) -> tuple[int, str]:
        try:
            response = urlopen(f"{url}?{urlencode(parameters)}", timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", "replace")

    return get


def fetch_daily(
    watchlist: DataFrame,
    transport: Transport,
    api_key: ApiKey,
    outputsize: str = "compact",
    connections: int | None = None,
    now: datetime | None = None,
    quota: Quota | None = None,
) -> DataFrame:
    """Request the daily series of every watchlist entry with a symbol; see :func:`fetch`."""
    parameters = {"function": DAILY_ENDPOINT, "outputsize": outputsize}
    return fetch(watchlist, transport, api_key, parameters, connections, now, quota)


def fetch_history(
    watchlist: DataFrame,
    transport: Transport,
    api_key: ApiKey,
    connections: int | None = None,
    now: datetime | None = None,
    quota: Quota | None = None,
) -> DataFrame:
    """Request the full daily series of every watchlist entry with a symbol as CSV; see :func:`fetch`."""
    parameters = {
        "function": DAILY_ENDPOINT,
        "outputsize": FULL_SERIES,
        "datatype": "csv",
    }
    return fetch(watchlist, transport, api_key, parameters, connections, now, quota)


def fetch_quotes(
    watchlist: DataFrame,
    transport: Transport,
    api_key: ApiKey,
    connections: int | None = None,
    now: datetime | None = None,
    quota: Quota | None = None,
) -> DataFrame:
    """Request the current price of every watchlist entry with a symbol; see :func:`fetch`."""
    return fetch(
        watchlist,
        transport,
        api_key,
        {"function": QUOTE_ENDPOINT},
        connections,
        now,
        quota,
    )


def fetch(
    watchlist: DataFrame,
    transport: Transport,
    api_key: ApiKey,
    parameters: Mapping[str, str],
    connections: int | None = None,
    now: datetime | None = None,
    quota: Quota | None = None,
) -> DataFrame:
    """Return one response row per request, using the watchlist entry ID as ``request_id``.

    Symbols are sent unchanged, including duplicates. If a request raises, the error is recorded in
    ``transport_error`` and other rows are unaffected. The API key is redacted from the result. At
    most ``connections`` requests run concurrently.

    With a ``quota``, ``watchlist`` must be a batch from :meth:`Quota.turns`. Each request reserves a call before
    it is sent. Requests that exceed their account's quota are skipped and produce no row.

    Every action on the result consumes quota again, so write it once and read the stored copy.
    """
    requests = watchlist.where(col("symbol").isNotNull()).select(
        col("entry_id").cast("bigint").alias("request_id"),
        col("account_id").cast("bigint"),
        "symbol",
        "spent_elsewhere" if quota else lit(0).alias("spent_elsewhere"),
    )
    num_partitions = (
        connections or watchlist.sparkSession.sparkContext.defaultParallelism
    )
    responses = requests.repartition(num_partitions, "request_id").mapInPandas(
        partial(
            _send_requests,
            transport=transport,
            api_key=api_key,
            parameters=dict(parameters),
            quota=quota,
        ),
        f"request_id bigint, account_id bigint, symbol string, {_REPLY_SCHEMA}",
    )
    return responses.withColumns(
        {
            "endpoint": lit(parameters["function"]),
            "outputsize": lit(parameters.get("outputsize")).cast("string"),
            "requested_at": run_timestamp(now) if now else col("requested_at"),
        }
    )


def _send_requests(
    batches: Iterator[pd.DataFrame],
    transport: Transport,
    api_key: ApiKey,
    parameters: dict[str, str],
    quota: Quota | None,
) -> Iterator[pd.DataFrame]:
    get_api_key = api_key if callable(api_key) else lambda _: api_key
    reserve = quota.reservations() if quota else lambda *_: True
    for batch in batches:
        responses = (
            (
                request.Index,
                *_send_request(
                    transport,
                    get_api_key(request.account_id),
                    {**parameters, "symbol": request.symbol},
                ),
            )
            for request in batch.itertuples()
            if reserve(request.account_id, request.request_id, request.spent_elsewhere)
        )
        while response_batch := _next_reply_batch(responses):
            index, sent_at, status, body, error = zip(*response_batch)
            yield batch.loc[list(index), ["request_id", "account_id", "symbol"]].assign(
                requested_at=sent_at,
                http_status=pd.array(status, "Int32"),
                payload=body,
                transport_error=error,
            )


def _next_reply_batch(responses: Iterator[tuple]) -> list[tuple]:
    """Return the next batch, ending early on large bodies because serialization copies each several times."""
    batch, total_chars = [], 0
    for response in islice(responses, _REQUESTS_PER_BATCH):
        *_, body, _ = response
        batch.append(response)
        total_chars += len(body or "")
        if total_chars >= _CHARACTERS_PER_BATCH:
            break
    return batch


def _send_request(
    transport: Transport, api_key: str, parameters: dict[str, str]
) -> tuple:
    sent_at = datetime.now(UTC)
    try:
        status, body = transport({**parameters, "apikey": api_key})
    except Exception as error:
        error_message = re.sub(
            r"(?i)apikey=[^&\s]*", _REDACTED_KEY, f"{type(error).__name__}: {error}"
        )
        return sent_at, None, None, _redact_api_key(error_message, api_key)
    return sent_at, status, body and _redact_api_key(body, api_key), None


def _redact_api_key(text: str, api_key: str) -> str:
    """Redact the plain or URL-encoded API key, which can appear in exception messages and error responses.

    Few texts contain it, and a substring check is far cheaper than compiling and running a regex per account key.
    """
    key_variants = dict.fromkeys([api_key, quote(api_key), quote_plus(api_key)])
    pattern = "|".join(
        re.escape(variant) for variant in key_variants if variant in text
    )
    return (
        re.sub(rf"(?<![A-Za-z0-9])(?:{pattern})(?![A-Za-z0-9])", _REDACTED_KEY, text)
        if pattern
        else text
    )
