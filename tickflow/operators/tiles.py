"""Compute exact pairwise stock correlations with tiled matrix multiplication.

Each pair is correlated over its own shared days, so no bound can prune pairs in advance and an exact
result must evaluate all of them. It doesn't need to materialize a row per pair: series are split into
blocks of bounded size, each task holds one block in memory while streaming another tile by tile, and
only the rows selected by the caller are emitted.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tickflow.operators.panels import align_to_calendar, flatten_series, return_series
from tickflow.session import pin

# A series is replicated once per block, so blocks are as large as task memory allows; tiles bound the matrix size.
BLOCK_SIZE = 8192
TILE_SIZE = 512

_COHORT_DAYS = 91
_RECHECK_BATCH_SIZE = 512
_TILES_PER_MERGE = 32
# A sum of squared deviations below this fraction of the sum of squares has lost too much precision
# to cancellation and is recomputed.
_MIN_RELIABLE_SPREAD = 1e-4


class Tile(NamedTuple):
    """Correlation matrix between the sorted symbols in ``rows`` and those in ``columns``.

    A cell is NaN if its pair's correlation is undefined or the pair is covered by another cell.
    """

    rows: pa.Array
    columns: pa.Array
    n_days: np.ndarray
    correlation: np.ndarray

    def transposed(self) -> "Tile":
        return Tile(self.columns, self.rows, self.n_days.T, self.correlation.T)

    def cells(self, row_idx: np.ndarray, col_idx: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "symbol": self.rows.take(row_idx),
                "peer": self.columns.take(col_idx),
                "n_days": self.n_days[row_idx, col_idx].astype(np.int64),
                "correlation": self.correlation[row_idx, col_idx],
            }
        )


class Strip(NamedTuple):
    """A series-by-day value matrix and presence mask, aligned to the sorted union of the series' return days."""

    symbols: pa.Array
    calendar: np.ndarray
    values: np.ndarray
    present: np.ndarray

    @classmethod
    def of(cls, series: pa.Table) -> "Strip":
        points = flatten_series(series)
        calendar = np.sort(pc.unique(points.day).to_numpy())
        values, present = align_to_calendar(points, calendar)
        return cls(
            series["symbol"].combine_chunks(), calendar, values.copy(), present > 0
        )

    def take(self, places: np.ndarray) -> "Strip":
        return Strip(
            self.symbols.take(places),
            self.calendar,
            self.values[places],
            self.present[places],
        )

    def on_days(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.values.take(places, axis=1), self.present.take(
            places, axis=1
        ).astype(np.float64)


CELL_SCHEMA = "symbol string, peer string, n_days bigint, correlation double"

MergeFn = Callable[[pa.Table], pa.Table]
"""Reduces the results from several tiles of a block pair to a few rows per symbol."""


def uniform_hash(*columns: str) -> Column:
    """Hash ``columns`` to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 32) / 2**32


def map_all_tiles(
    returns: DataFrame,
    min_days: int,
    keep: Callable[[Tile], pa.Table],
    schema: str,
    block_size: int = BLOCK_SIZE,
    merge: MergeFn | None = None,
) -> DataFrame:
    """Correlate all pairs with at least ``min_days`` shared days and apply ``keep`` to each tile.

    Stocks with similar start dates share blocks, so most tiles span a small part of the calendar.
    """
    cohort = floor(get("days", 0) / _COHORT_DAYS)
    series = pin(
        return_series(returns)
        .filter(array_size("days") >= min_days)
        .withColumn("cohort", cohort)
    )
    cohort_counts = sorted(series.groupBy("cohort").count().collect())
    n_series = sum(size for _, size in cohort_counts)
    parallelism = returns.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(n_series / block_size), min(math.isqrt(2 * parallelism), 16)
    )

    # The date range bounds the number of cohorts. Each cohort's stocks are hashed across a contiguous range of positions.
    cohort_ids, sizes = np.array(cohort_counts, dtype=np.int64).reshape(-1, 2).T
    cohort_idx = array_position(lit(cohort_ids), col("cohort")).cast("int") - 1
    position = get(lit(np.cumsum(sizes) - sizes), cohort_idx) + uniform_hash(
        "symbol"
    ) * get(lit(sizes), cohort_idx)
    block = least(floor(position * n_blocks / max(n_series, 1)), lit(n_blocks - 1))
    blocked = series.withColumns({"block": block, "n_blocks": lit(n_blocks)})
    return map_tiles(
        blocked,
        [],
        min_days,
        keep,
        schema,
        max(parallelism, n_blocks * (n_blocks + 1) // 4),
        merge,
    )


def map_tiles(
    series: DataFrame,
    group: Sequence[str],
    min_days: int,
    keep: Callable[[Tile], pa.Table],
    schema: str,
    tasks: int,
    merge: MergeFn | None = None,
) -> DataFrame:
    """Apply ``keep`` to the tiles within each group. ``series`` needs a ``block`` column; see :func:`block_pairs`."""
    pair_keys = [*group, "row_block", "column_block"]
    tile_size = TILE_SIZE

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        strips = _iter_strips(batches, [*pair_keys, "is_row", "is_column"], tile_size)
        for _, pair_strips in groupby(strips, lambda item: item[0][:-2]):
            results = map(
                keep,
                iter_tiles(
                    ((*key[-2:], strip) for key, strip in pair_strips), min_days
                ),
            )
            for table in _merge_in_chunks(results, merge) if merge else results:
                yield from table.to_batches()

    # Series with similar start dates share a strip, so each strip spans less of the calendar.
    sort_columns = *pair_keys, desc("is_row"), get("days", 0), "symbol"
    return (
        block_pairs(series, group, tasks)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(process_partition, schema)
    )


def block_pairs(series: DataFrame, group: Sequence[str], tasks: int) -> DataFrame:
    """Replicate each series to every (``row_block``, ``column_block``) pair it belongs to within its group.

    A series is paired with the blocks below its ``n_blocks``, starting at ``first_block`` if that column exists.
    """
    block = col("block")
    other_block = col("other")
    first_block = col("first_block") if "first_block" in series.columns else lit(0)
    replicated = series.withColumn(
        "other", explode(sequence(first_block, col("n_blocks") - 1))
    ).select(
        *group,
        least(block, other_block).alias("row_block"),
        greatest(block, other_block).alias("column_block"),
        (block <= other_block).alias("is_row"),
        (block >= other_block).alias("is_column"),
        "symbol",
        "days",
        "returns",
    )
    # Set the partition count explicitly, since a tile's size in bytes is a poor estimate of its compute cost.
    return replicated.repartition(tasks, *group, "row_block", "column_block")


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield ``(key, slice)`` for each run of consecutive rows with equal ``keys`` in each batch."""
    for batch in filter(len, batches):
        key_values = np.column_stack(
            [batch[key].to_numpy(False).astype(np.int64) for key in keys]
        )
        starts = np.flatnonzero(
            np.r_[True, (key_values[1:] != key_values[:-1]).any(axis=1)]
        )
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield tuple(key_values[start].tolist()), batch.slice(start, stop - start)


def _iter_strips(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], size: int
) -> Iterator[tuple[tuple, Strip]]:
    """Yield strips of up to ``size`` consecutive series with equal ``keys``, each sorted by symbol."""
    for key, chunks in groupby(group_batches_by_key(batches, keys), itemgetter(0)):
        buffer: list[pa.RecordBatch] = []
        for _, chunk in chunks:
            series = pa.Table.from_batches([*buffer, chunk])
            while len(series) >= size:
                yield key, Strip.of(series.slice(0, size).sort_by("symbol"))
                series = series.slice(size)
            buffer = series.sort_by("symbol").to_batches() if len(series) else []
        if buffer:
            yield key, Strip.of(pa.Table.from_batches(buffer))


def iter_tiles(
    strips: Iterable[tuple[bool, bool, Strip]], min_days: int
) -> Iterator[Tile]:
    """Yield tiles from strips flagged as rows, columns or both. Row strips must come first; only they are buffered."""
    row_strips: list[Strip] = []
    for is_row, is_column, strip in strips:
        if is_row:
            row_strips.append(strip)
        if is_column:
            yield from (
                _compute_correlation_tile(
                    row_strip, strip, row_strip is strip, min_days
                )
                for row_strip in row_strips
            )


def _merge_in_chunks(parts: Iterable[pa.Table], merge: MergeFn) -> Iterator[pa.Table]:
    buffer: list[pa.Table] = []
    for part in parts:
        buffer = (
            [merge(pa.concat_tables(buffer)), part]
            if len(buffer) > _TILES_PER_MERGE
            else [*buffer, part]
        )
    if buffer:
        yield merge(pa.concat_tables(buffer))


def _centre_rows(values: np.ndarray, present: np.ndarray) -> np.ndarray:
    return (
        values
        - values.sum(1, keepdims=True) / np.maximum(present.sum(1, keepdims=True), 1)
    ) * present


def _two_pass_correlation(
    x: np.ndarray, y: np.ndarray, shared_mask: np.ndarray
) -> np.ndarray:
    """Compute the row-wise correlation of ``x`` and ``y`` over their shared days; NaN if either is constant on them."""
    first_shared_idx = np.arange(len(x)), shared_mask.argmax(1)
    x, y = (
        _centre_rows(
            (values - values[first_shared_idx][:, None]) * shared_mask, shared_mask
        )
        for values in (x, y)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        return (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1))


def _compute_correlation_tile(
    rows: Strip, columns: Strip, is_diagonal: bool, min_days: int
) -> Tile:
    """Compute the correlation tile of two strips, or of one strip with itself if ``is_diagonal``."""
    _, x_day_idx, y_day_idx = np.intersect1d(
        rows.calendar, columns.calendar, assume_unique=True, return_indices=True
    )
    (raw_x, mask_x), (raw_y, mask_y) = rows.on_days(x_day_idx), columns.on_days(
        y_day_idx
    )
    x = _centre_rows(raw_x, mask_x)
    y = _centre_rows(raw_y, mask_y)

    n_days = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x * sum_x / n_days
        sq_dev_y = sum_sq_y - sum_y * sum_y / n_days
        correlation = (x @ y.T - sum_x * sum_y / n_days) / np.sqrt(sq_dev_x * sq_dev_y)

    is_valid = (n_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    if is_diagonal:
        is_valid = np.triu(is_valid, 1)
    is_unstable = is_valid & (
        (sq_dev_x < _MIN_RELIABLE_SPREAD * sum_sq_x)
        | (sq_dev_y < _MIN_RELIABLE_SPREAD * sum_sq_y)
    )
    unstable_cells = np.argwhere(is_unstable)
    for start in range(0, len(unstable_cells), _RECHECK_BATCH_SIZE):
        row_idx, col_idx = unstable_cells[start : start + _RECHECK_BATCH_SIZE].T
        correlation[row_idx, col_idx] = _two_pass_correlation(
            raw_x[row_idx], raw_y[col_idx], mask_x[row_idx] * mask_y[col_idx]
        )
    correlation = np.where(is_valid, np.clip(correlation, -1, 1), np.nan)
    return Tile(rows.symbols, columns.symbols, n_days, correlation)
