"""Find highly correlated pairs with locality-sensitive hashing (LSH), avoiding an all-pairs comparison.

Two stocks that are highly correlated over their shared days are also correlated within some segment
of them. Histories are therefore split into overlapping segments (the ``stretch`` column) on a common
calendar, which makes short and long histories comparable. Within a segment, random-hyperplane LSH
(Charikar, 2002) assigns similar series to the same bucket. Only series in the same bucket are compared,
in tiles of bounded size, and the few candidate pairs are then verified exactly over their full histories.
Each task computes all hash codes for a bounded group of a segment's series, so a series isn't shuffled
once per code.

LSH requires series with mostly the same trading days. Thinly traded stocks are therefore hashed on their own
calendars (see ``calendars``), together with the other stocks' returns on those days. Stocks that
follow no common calendar are hashed by the days of their big moves (see ``big_moves``), unless they are so few
that a brute-force comparison with all other stocks is cheaper.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    array_size,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    when,
    zip_with,
)

from tickflow.operators.all_pairs import MIN_SHARED_DAYS
from tickflow.operators.big_moves import (
    MOVE_BUCKET_KEY,
    DensityClass,
    HashPlan,
    assign_move_buckets,
    density_class_id,
    build_hash_plans,
)
from tickflow.operators.calendars import (
    DAILY,
    IRREGULAR,
    OWN_DAYS,
    infer_common_calendars,
    align_to_shared_days,
    with_calendar,
)
from tickflow.operators.pairs import PAIR_KEY, compare_pairs
from tickflow.operators.panels import flatten_series, return_series
from tickflow.operators.tiles import (
    BLOCK_SIZE,
    CELL_SCHEMA,
    TILE_SIZE,
    Strip,
    Tile,
    block_pairs,
    map_tiles,
    group_batches_by_key,
    iter_tiles,
    uniform_hash,
)
from tickflow.session import broadcast_if_small, pin

# Probability that a pair right at the correlation threshold shares no bucket in one segment. A pair with
# the minimum history length spans two or three segments.
_MISS_RATE_PER_PERIOD = 0.1
# How far a segment's correlation may fall below the threshold and still qualify for exact verification.
_CORRELATION_MARGIN = 0.06
_SERIES_PER_TASK, _MAX_TASKS = 200_000, 100_000
_MIN_BITS = 2
# This many series from one segment use about 40 MB of task memory.
_GROUP_SIZE = 65_536
_SERIES_PER_BATCH = 512
_PERIODS_SCHEMA = (
    "symbol string, stretch bigint, days array<int>, returns array<double>"
)
# The mean gap between returns is 1.4 days for a stock that trades every weekday.
_SPARSE_GAP_THRESHOLD = 1.75


def hashing_plan(
    n_series: int, bucket_size: int, min_correlation: float
) -> tuple[int, int]:
    """Return the bits per hash code and the codes per series for buckets of about ``bucket_size``.

    At a threshold of 0.8, the number of codes grows roughly as the cube root of ``n_series``.
    """
    n_bits = max(int(math.log2(max(n_series / bucket_size, 1))), _MIN_BITS)
    collision_prob = (
        1 - math.acos(min_correlation - _CORRELATION_MARGIN) / math.pi
    ) ** n_bits
    return n_bits, math.ceil(
        math.log(_MISS_RATE_PER_PERIOD) / math.log(1 - collision_prob)
    )


def plan_lsh_groups(n_series: int, min_correlation: float) -> tuple[int, int]:
    """Return the bits per group code and the groups per series, sized so that a group fits in one task.

    The number of groups compensates for pairs that share a group but are missed within it.
    """
    n_bits = math.ceil(math.log2(max(n_series / _GROUP_SIZE, 1)))
    recall = (
        1 - math.acos(min_correlation - _CORRELATION_MARGIN) / math.pi
    ) ** n_bits * (1 - _MISS_RATE_PER_PERIOD)
    return n_bits, (
        math.ceil(math.log(_MISS_RATE_PER_PERIOD) / math.log(1 - recall))
        if n_bits
        else 1
    )


def find_correlated_pairs_lsh(
    returns: DataFrame,
    min_correlation: float = 0.8,
    min_days: int = MIN_SHARED_DAYS,
    bucket_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return pairs with at least ``min_correlation``. A few may be missed, but reported correlations are exact."""
    # A segment covers five sixths of the minimum number of shared days, and segments overlap by half.
    half_days = max(round(min_days * 7 / 12), 1)
    returns = pin(returns)
    histories = return_series(returns).filter(array_size("days") >= min_days)
    histories = pin(
        histories.withColumn(
            "thin", _mean_gap_days(col("days"), half_days) > _SPARSE_GAP_THRESHOLD
        )
    )
    calendars = infer_common_calendars(histories.filter("thin"))
    histories = pin(with_calendar(histories, calendars))
    thresholds = {"min_days": min_days, "min_correlation": min_correlation}
    find_candidates = partial(
        _find_lsh_candidates, **thresholds, bucket_size=bucket_size, seed=seed
    )
    matches = find_candidates(histories.filter(col("calendar") == DAILY), half_days)
    if calendars:
        # Some of a pair's shared days may fall outside its calendars, and the aligned day axes have no weekends.
        aligned = align_to_shared_days(histories, calendars, min_days * 2 // 3)
        matches = matches.union(
            find_candidates(aligned, max(round(min_days * 5 / 12), 1))
        )
    is_irregular = col("calendar") == IRREGULAR
    histories = histories.withColumn(
        "kind", density_class_id(_mean_gap_days(col("days"), half_days), is_irregular)
    )
    hashed_classes, plans = build_hash_plans(
        *_collect_kinds_and_span(histories, half_days), **thresholds
    )
    if hashed_classes:
        is_hashed = col("kind").isin(
            [density_class.number for density_class in hashed_classes]
        )
        histories = histories.withColumn(
            "calendar", when(is_hashed, OWN_DAYS).otherwise(col("calendar"))
        )
        matches = matches.union(
            _find_big_move_candidates(histories, plans, **thresholds, seed=seed)
        )
    matches = matches.union(_irregular_hits(histories, min_days, min_correlation))
    candidates = pin(
        matches.select(least("symbol", "peer"), greatest("symbol", "peer"))
        .toDF(*PAIR_KEY)
        .distinct()
    )
    return (
        compare_pairs(returns, candidates)
        .filter((col("n_days") >= min_days) & (col("correlation") >= min_correlation))
        .select(*PAIR_KEY, "n_days", "correlation")
    )


def _mean_gap_days(days: Column, max_gap: int) -> Column:
    """Return the mean number of days between returns, capping gaps such as trading halts at ``max_gap``."""
    gaps = zip_with(
        days, F.slice(days, 2, array_size(days)), lambda day, next_day: next_day - day
    )
    total = aggregate(
        array_compact(gaps), lit(0), lambda acc, gap: acc + least(gap, lit(max_gap))
    )
    return total / array_size(days)


def _collect_kinds_and_span(
    histories: DataFrame, max_gap: int
) -> tuple[list[DensityClass], int]:
    """Collect the density classes and their overall span in days. The gap cap limits the classes to a few dozen."""
    days = col("days")
    rows = sorted(
        histories.groupBy("kind", col("calendar") == IRREGULAR)
        .agg(
            F.count("*"),
            F.max(_mean_gap_days(days, max_gap)),
            F.min(array_min(days)),
            F.max(array_max(days)),
        )
        .dropna()
        .collect()
    )
    span = (
        max((row[-1] for row in rows), default=0)
        - min((row[-2] for row in rows), default=0)
        + 1
    )
    return [DensityClass(*row[:-2]) for row in rows], span


def _filter_correlated_cells(tile: Tile, min_correlation: float) -> pa.Table:
    return tile.cells(
        *np.nonzero(tile.correlation >= min_correlation - _CORRELATION_MARGIN)
    )


def _find_big_move_candidates(
    histories: DataFrame,
    plans: Sequence[HashPlan],
    min_days: int,
    min_correlation: float,
    seed: int,
) -> DataFrame:
    min_segment_days = max(min_days // 3, 2)
    n_copies = sum(
        (plan.first.count + plan.second.count) * plan.n_codes for plan in plans
    )
    n_tasks = min(
        max(
            histories.sparkSession.sparkContext.defaultParallelism,
            n_copies // _SERIES_PER_TASK,
        ),
        _MAX_TASKS,
    )
    blocked = assign_move_buckets(histories, plans, min_segment_days, seed)
    filter_cells = partial(_filter_correlated_cells, min_correlation=min_correlation)
    return map_tiles(
        blocked, MOVE_BUCKET_KEY, min_segment_days, filter_cells, CELL_SCHEMA, n_tasks
    )


def _irregular_hits(
    histories: DataFrame, min_days: int, min_correlation: float
) -> DataFrame:
    """Find candidate pairs that involve an irregular series by brute force.

    Irregular blocks are numbered first and paired with every block; the rest are paired only with irregular blocks.
    """
    is_irregular = col("calendar") == IRREGULAR
    counts = histories.agg(count_if(is_irregular), count_if(~is_irregular)).first()
    n_irregular, n_other = (math.ceil(count / BLOCK_SIZE) for count in counts)
    symbol_hash = uniform_hash("symbol")
    block = when(is_irregular, floor(symbol_hash * n_irregular)).otherwise(
        n_irregular + floor(symbol_hash * n_other)
    )
    blocked = histories.withColumns(
        {
            "block": block,
            "n_blocks": when(is_irregular, n_irregular + n_other).otherwise(
                n_irregular
            ),
        }
    )
    filter_cells = partial(_filter_correlated_cells, min_correlation=min_correlation)
    return map_tiles(
        blocked.filter("n_blocks > 0"),
        [],
        min_days,
        filter_cells,
        CELL_SCHEMA,
        max(n_irregular * (n_irregular + n_other), 1),
    )


def _find_lsh_candidates(
    histories: DataFrame,
    half_days: int,
    min_days: int,
    min_correlation: float,
    bucket_size: int,
    seed: int,
) -> DataFrame:
    min_segment_days = max(min_days // 3, 2)
    split_histories = partial(
        _split_into_segments, half_days=half_days, min_days=min_segment_days
    )
    segments = pin(
        histories.select("symbol", "days", "returns").mapInArrow(
            split_histories, _PERIODS_SCHEMA
        )
    )

    max_per_segment, n_series = (
        segments.groupBy("stretch").count().agg(F.max("count"), F.sum("count")).first()
    )
    group_bits, n_groups = plan_lsh_groups(max_per_segment or 0, min_correlation)
    bucket_bits, n_codes = hashing_plan(
        (max_per_segment or 0) >> group_bits, bucket_size, min_correlation
    )
    members = segments.withColumn("group", lit(0))
    if group_bits:
        planes = np.random.default_rng([seed, 0, 1]).standard_normal(
            (2 * half_days, n_groups, group_bits)
        )
        grouped = segments.mapInArrow(
            partial(_assign_lsh_groups, planes=planes),
            f"{_PERIODS_SCHEMA}, groups array<bigint>",
        )
        members = pin(grouped).withColumn("group", explode("groups"))

    # Split skewed groups into blocks. Skew can follow a crash that moves all stocks together, for example.
    group_keys = ["stretch", "group"]
    n_blocks = ceil(F.count("*") / (2 * _GROUP_SIZE)).alias("n_blocks")
    skewed_groups = members.groupBy(*group_keys).agg(n_blocks).filter("n_blocks > 1")
    blocked = (
        members.join(broadcast_if_small(pin(skewed_groups)), group_keys, "left")
        .fillna(1, ["n_blocks"])
        .withColumn("block", floor(uniform_hash("symbol") * col("n_blocks")))
    )
    pair_keys = [*group_keys, "row_block", "column_block"]
    filter_cells = partial(_filter_correlated_cells, min_correlation=min_correlation)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, group_id, *_), chunks in groupby(
            group_batches_by_key(batches, pair_keys), itemgetter(0)
        ):
            planes = np.random.default_rng([seed, group_id]).standard_normal(
                (2 * half_days, n_codes, bucket_bits)
            )
            yield from _search_group(
                pa.Table.from_batches(chunk for _, chunk in chunks),
                planes,
                min_segment_days,
                filter_cells,
            )

    n_hashes = (n_series or 0) * n_groups * n_codes
    n_tasks = min(
        max(
            segments.sparkSession.sparkContext.defaultParallelism,
            n_hashes // _SERIES_PER_TASK,
        ),
        _MAX_TASKS,
    )
    return (
        block_pairs(blocked, group_keys, n_tasks)
        .sortWithinPartitions(pair_keys)
        .mapInArrow(search_partition, CELL_SCHEMA)
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _SERIES_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _SERIES_PER_BATCH)
    )


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], half_days: int, min_days: int
) -> Iterator[pa.RecordBatch]:
    """Split each history into overlapping segments, dropping those with fewer than ``min_days`` returns.

    Each day falls in one even-numbered and one odd-numbered segment.
    """
    for batch in _slice_batches(batches):
        points = flatten_series(batch)
        half_index = points.day.astype(np.int64) // half_days
        for parity in (0, 1):
            segment_ids = half_index - (half_index - parity) % 2
            starts = np.flatnonzero(
                np.r_[True, (np.diff(points.owner) != 0) | (np.diff(segment_ids) != 0)]
            )
            offsets = np.append(starts, len(segment_ids)).astype(np.int32)
            list_arrays = (
                pa.ListArray.from_arrays(offsets, values)
                for values in (points.day, points.value)
            )
            columns = [
                batch["symbol"].take(points.owner[starts]),
                pa.array(segment_ids[starts]),
                *list_arrays,
            ]
            yield pa.record_batch(
                columns, ["symbol", "stretch", "days", "returns"]
            ).filter(np.diff(offsets) >= min_days)


def _build_segment_matrices(
    series: pa.RecordBatch, segment_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a value matrix and a presence mask, both of shape ``(n_series, segment_days)``."""
    points = flatten_series(series)
    values = np.zeros((points.n_series, segment_days))
    present = np.zeros((points.n_series, segment_days), bool)
    indices = points.owner, points.day - series["stretch"].to_numpy()[points.owner] * (
        segment_days // 2
    )
    values[indices], present[indices] = points.value, True
    return values, present


def _compute_lsh_codes(
    values: np.ndarray, present: np.ndarray, planes: np.ndarray
) -> np.ndarray:
    """Compute each series' hash codes, which encode the side of each hyperplane that the series lies on."""
    segment_days, n_codes, n_bits = planes.shape
    centred = (
        values - values.sum(1, keepdims=True) / present.sum(1, keepdims=True)
    ) * present
    sign_bits = (centred @ planes.reshape(segment_days, -1) > 0).reshape(
        -1, n_codes, n_bits
    )
    return sign_bits @ (1 << np.arange(n_bits)) + (np.arange(n_codes) << n_bits)


def _assign_lsh_groups(
    batches: Iterator[pa.RecordBatch], planes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        groups = _compute_lsh_codes(
            *_build_segment_matrices(batch, len(planes)), planes
        )
        offsets = np.arange(0, groups.size + 1, groups.shape[1], dtype=np.int32)
        yield batch.append_column(
            "groups", pa.ListArray.from_arrays(offsets, groups.ravel())
        )


def _search_group(
    members: pa.Table,
    planes: np.ndarray,
    min_days: int,
    keep: Callable[[Tile], pa.Table],
) -> Iterator[pa.RecordBatch]:
    """Hash one or two blocks of a segment's series into buckets and apply ``keep`` to each bucket's tiles."""
    values, present = zip(
        *(
            _build_segment_matrices(batch, len(planes))
            for batch in _slice_batches(members.to_batches())
        )
    )
    codes = np.concatenate(
        [_compute_lsh_codes(*matrices, planes) for matrices in zip(values, present)]
    )
    days = np.flatnonzero(np.any([mask.any(axis=0) for mask in present], axis=0))
    values, present = (
        np.concatenate([chunk.take(days, axis=1) for chunk in chunks])
        for chunks in (values, present)
    )
    series = Strip(members["symbol"].combine_chunks(), days, values, present)
    is_row = members["is_row"].to_numpy()
    is_column = members["is_column"].to_numpy()
    for bucket_ids in codes.T:
        order = np.argsort(bucket_ids, kind="stable")
        for bucket in np.split(order, np.flatnonzero(np.diff(bucket_ids[order])) + 1):
            strips = (
                (
                    is_row[indices[0]],
                    is_column[indices[0]],
                    series.take(indices[start : start + TILE_SIZE]),
                )
                for indices in (bucket[is_row[bucket]], bucket[~is_row[bucket]])
                for start in range(0, len(indices), TILE_SIZE)
            )
            for tile in iter_tiles(strips, min_days):
                yield from keep(tile).to_batches()
