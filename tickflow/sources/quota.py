"""Daily API quotas per account, tracked in a crash-safe ledger.

Responses are persisted only when their Spark job commits, and a task may run more than once. Before each request,
the task therefore writes an empty marker file to the directory for that account and day, and sends the request only
if the file count is then within the limit. No lock is needed: among concurrent tasks, the one whose marker exceeds
the limit sees all earlier markers. A reserved call counts even if never sent, but no call is sent uncounted.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from tickflow import schemas
from tickflow.session import pin
from tickflow.sources.folders import open_root

CALLS_PER_DAY = 25


@dataclass(frozen=True)
class Quota:
    """The API quota for run ``run_id``. All runs share the ledger at the absolute path ``folder``.

    Calls count toward the UTC date of ``now``, which defaults to the send time. Responses are persisted after
    every ``calls_per_turn`` calls per account, which limits how many calls a crash can waste.
    """

    folder: str
    run_id: int
    calls_per_day: int = CALLS_PER_DAY
    calls_per_turn: int = 5
    now: datetime | None = None

    def today(self) -> date:
        return (self.now or datetime.now(UTC)).astimezone(UTC).date()

    def calls(self, accounts: DataFrame) -> DataFrame:
        """Return ``account_id``, ``run_id`` and ``request_id`` for each call these accounts have made today."""

        def read_ledger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = open_root(self.folder)
            for batch in batches:
                calls = [
                    {
                        "account_id": account_id,
                        "run_id": int(run_id),
                        "request_id": int(request_id),
                    }
                    for account_id in batch["account_id"].to_pylist()
                    for run_id, request_id, _ in _list_ledger_entries(
                        filesystem, self._folder_of(base_path, account_id)
                    )
                ]
                if calls:
                    yield pa.RecordBatch.from_pylist(calls)

        return (
            accounts.select("account_id")
            .distinct()
            .mapInArrow(read_ledger, schemas.CALLS)
        )

    def turns(self, requests: DataFrame, order_by: str) -> Iterator[DataFrame]:
        """Yield batches of the ``requests`` that fit each account's remaining quota, prioritized by ``order_by``.

        An optional ``spent_elsewhere`` column counts today's calls that are not in the ledger. Each task emits
        only an account's top-ranked requests, so a large watchlist is never shuffled into a single partition.
        """
        request_rank = row_number().over(
            Window.partitionBy("account_id").orderBy(order_by)
        )
        external_calls = (
            col("spent_elsewhere") if "spent_elsewhere" in requests.columns else lit(0)
        )
        queue = pin(
            requests.withColumns(
                {"place": request_rank, "spent_elsewhere": external_calls}
            )
            .filter(col("place") <= self.calls_per_day)
            .join(
                self.calls(requests).groupBy("account_id").count(), "account_id", "left"
            )
            .filter(
                expr("place + spent_elsewhere + ifnull(count, 0)") <= self.calls_per_day
            )
        )
        for offset in range(
            0, queue.agg(F.max("place")).first()[0] or 0, self.calls_per_turn
        ):
            yield queue.filter(
                col("place").between(offset + 1, offset + self.calls_per_turn)
            )

    def reservations(self) -> Callable[[int, int, int], bool]:
        """Return an executor-side function that reserves quota for a request and reports whether it may be sent."""
        filesystem, base_path = open_root(self.folder)

        def reserve(account_id: int, request_id: int, external_calls: int) -> bool:
            folder = self._folder_of(base_path, account_id)
            max_calls = self.calls_per_day - external_calls
            if len(_list_ledger_entries(filesystem, folder)) >= max_calls:
                return False
            filesystem.create_dir(folder)
            filesystem.open_output_stream(
                f"{folder}/{self.run_id}_{request_id}_{uuid.uuid4().hex}"
            ).close()
            return len(_list_ledger_entries(filesystem, folder)) <= max_calls

        return reserve

    def _folder_of(self, base_path: str, account_id: int) -> str:
        return f"{base_path}/call_date={self.today()}/account_id={account_id}"


def _list_ledger_entries(filesystem: fs.FileSystem, folder: str) -> list[list[str]]:
    """Return the run ID, request ID and unique suffix parsed from each marker file name."""
    selector = fs.FileSelector(folder, allow_not_found=True)
    try:
        markers = filesystem.get_file_info(selector)
    except FileNotFoundError:
        # Arrow can raise despite allow_not_found if another task creates the directory during the call.
        markers = filesystem.get_file_info(selector)
    return [marker.base_name.split("_") for marker in markers]
