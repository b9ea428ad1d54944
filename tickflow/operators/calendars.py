"""Infer trading calendars shared by thinly traded stocks, such as a weekly auction or every third day.

Series can only be hashed together on days that most of them share. Calendars are inferred from a bounded sample,
each series is then matched to one, and each pair of calendars gets a time axis containing only its shared days.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, xxhash64

from tickflow.operators.panels import FlatSeries, flatten_series

DAILY, IRREGULAR, OWN_DAYS = -1, -2, -3
MAX_CALENDARS = 32

# Minimum cosine similarity between a series' days and its calendar; allows about one missing day in seven.
_MIN_SIMILARITY = 0.92
_MIN_OVERLAP = 20
_GROWTH_STEPS = 3
_SERIES_SCHEMA = "symbol string, days array<int>, returns array<double>"


def infer_common_calendars(
    sparse_series: DataFrame, sample_size: int = 1000
) -> list[np.ndarray]:
    """Return the days of each calendar followed by at least two series and 1% of a sample of ``sparse_series``."""
    sample = (
        sparse_series.orderBy(xxhash64("symbol"))
        .limit(sample_size)
        .select("days", "returns")
        .toArrow()
    )
    points, calendars = flatten_series(sample), []
    unassigned = np.ones(points.n_series, bool)
    for seed_index in range(min(points.n_series, 8 * MAX_CALENDARS)):
        if unassigned[seed_index] and len(calendars) < MAX_CALENDARS:
            days = points.day[points.owner == seed_index]
            # Members that start earlier or end later extend the calendar beyond the seed series' date range.
            for _ in range(_GROWTH_STEPS):
                members = unassigned & (
                    _calendar_similarity(points, days, within_its_span=True)
                    >= _MIN_SIMILARITY
                )
                days = (
                    _majority_trading_days(points, members)
                    if members.sum() > 1
                    else days
                )
            members = unassigned & (
                _calendar_similarity(points, days) >= _MIN_SIMILARITY
            )
            if members.sum() >= max(2, points.n_series / 100):
                calendars.append(days)
                unassigned &= ~members
    return calendars


def with_calendar(series: DataFrame, calendars: Sequence[np.ndarray]) -> DataFrame:
    """Replace ``thin`` with ``calendar``: the index of the best match, :data:`DAILY` or :data:`IRREGULAR`."""

    def match_calendars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = flatten_series(batch)
            scores = np.stack(
                [
                    *(_calendar_similarity(points, days) for days in calendars),
                    np.full(points.n_series, _MIN_SIMILARITY),
                ]
            )
            best_match = np.append(np.arange(len(calendars)), IRREGULAR)[
                scores.argmax(axis=0)
            ]
            calendar_ids = np.where(batch["thin"].to_numpy(False), best_match, DAILY)
            yield batch.drop_columns("thin").append_column(
                "calendar", pa.array(calendar_ids)
            )

    return series.select("symbol", "days", "returns", "thin").mapInArrow(
        match_calendars, f"{_SERIES_SCHEMA}, calendar bigint"
    )


def align_to_shared_days(
    series: DataFrame, calendars: Sequence[np.ndarray], min_days: int
) -> DataFrame:
    """Return one row per series and axis of its ``calendar``, with ``days`` replaced by positions on that axis.

    Axes are concatenated with padding, so a period of up to ``2 * min_days`` never spans two axes.
    """
    axes = _build_shared_axes(calendars, min_days)
    axis_starts = np.cumsum([0, *(len(days) + 2 * min_days for days, _ in axes)])

    def project_onto_axes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, (days, calendar_ids) in zip(axis_starts, axes):
                axis_batch = batch.filter(np.isin(batch["calendar"], calendar_ids))
                points = flatten_series(axis_batch)
                on_axis = np.isin(points.day, days)
                offsets = np.searchsorted(
                    points.owner[on_axis], np.arange(axis_batch.num_rows + 1)
                ).astype(np.int32)
                positions = (start + np.searchsorted(days, points.day[on_axis])).astype(
                    np.int32
                )
                list_arrays = (
                    pa.ListArray.from_arrays(offsets, values)
                    for values in (positions, points.value[on_axis])
                )
                yield pa.record_batch(
                    [axis_batch["symbol"], *list_arrays], ["symbol", "days", "returns"]
                )

    return series.mapInArrow(project_onto_axes, _SERIES_SCHEMA).filter(
        array_size("days") >= min_days
    )


def _build_shared_axes(
    calendars: Sequence[np.ndarray], min_days: int
) -> list[tuple[np.ndarray, list[int]]]:
    """Return the days and calendar IDs of each axis. A calendar that covers a sparser one reuses that one's axis."""
    axes = [(days, [calendar_id, DAILY]) for calendar_id, days in enumerate(calendars)]
    for pair in combinations(range(len(calendars)), 2):
        sparser, denser = sorted(
            pair, key=lambda calendar_id: len(calendars[calendar_id])
        )
        shared_days = np.intersect1d(calendars[sparser], calendars[denser])
        if len(shared_days) >= _MIN_SIMILARITY * len(calendars[sparser]):
            axes[sparser][1].append(denser)
        elif len(shared_days) >= min_days:
            axes.append((shared_days, list(pair)))
    return axes


def _series_date_ranges(points: FlatSeries) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.searchsorted(points.owner, np.arange(points.n_series + 1))
    return points.day[offsets[:-1]], points.day[offsets[1:] - 1]


def _calendar_similarity(
    points: FlatSeries, calendar: np.ndarray, within_its_span: bool = False
) -> np.ndarray:
    """Return the cosine similarity between each series' days and the ``calendar`` days in its date range."""
    first_day, last_day = _series_date_ranges(points)
    in_span = (
        (points.day >= calendar[0]) & (points.day <= calendar[-1])
        if within_its_span
        else None
    )
    n_observed = np.bincount(points.owner, in_span, points.n_series)
    n_shared = np.bincount(points.owner, np.isin(points.day, calendar), points.n_series)
    n_expected = np.searchsorted(calendar, last_day, "right") - np.searchsorted(
        calendar, first_day
    )
    return np.where(
        n_shared >= _MIN_OVERLAP,
        n_shared / np.sqrt(np.maximum(n_observed * n_expected, 1)),
        0,
    )


def _majority_trading_days(points: FlatSeries, members: np.ndarray) -> np.ndarray:
    """Return the days on which at least half of the ``members`` listed at the time have a return."""
    days, counts = np.unique(points.day[members[points.owner]], return_counts=True)
    first_days, last_days = (
        np.sort(bounds[members]) for bounds in _series_date_ranges(points)
    )
    return days[
        2 * counts
        >= np.searchsorted(first_days, days, "right") - np.searchsorted(last_days, days)
    ]
