"""Daily returns packed into one row of arrays per stock, for matrix operations within a task.

A stock has at most one return per day, so row size is bounded by the calendar length.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, unix_date


def return_series(
    returns: DataFrame, group_cols: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Collect each group into parallel arrays of ascending epoch ``days`` and their ``returns``."""
    point = struct(unix_date("trade_date").alias("day"), "daily_return")
    grouped = returns.groupBy(*group_cols).agg(
        sort_array(collect_list(point)).alias("points")
    )
    return grouped.select(
        *group_cols,
        col("points.day").alias("days"),
        col("points.daily_return").alias("returns")
    )


class FlatSeries(NamedTuple):
    """The series of an Arrow batch as flat arrays; ``owner`` is each point's row index in the batch."""

    n_series: int
    owner: np.ndarray
    day: np.ndarray
    value: np.ndarray


def flatten_series(batch: pa.Table | pa.RecordBatch) -> FlatSeries:
    lengths = pc.list_value_length(batch["days"]).to_numpy()
    days, values = (
        pc.list_flatten(batch[name]).to_numpy() for name in ("days", "returns")
    )
    return FlatSeries(
        len(lengths), np.repeat(np.arange(len(lengths)), lengths), days, values
    )


def align_to_calendar(
    points: FlatSeries, calendar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a value matrix and a 0/1 presence mask, indexed by series and day of the sorted ``calendar``."""
    values, mask = np.zeros((2, points.n_series, len(calendar)))
    in_calendar = np.isin(points.day, calendar)
    indices = points.owner[in_calendar], np.searchsorted(
        calendar, points.day[in_calendar]
    )
    values[indices], mask[indices] = points.value[in_calendar], 1.0
    return values, mask
