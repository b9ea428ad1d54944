"""Locality-sensitive hashing for stocks with irregular trading days.

Random hyperplane hashing requires a common calendar. However, two stocks that are correlated over their shared
days make their large moves on the same days and in the same direction. Each series therefore samples moves, as
(day, direction) pairs, by weighted MinHash (Moulton and Jiang, 2018), which favours large moves and maximises
the collision probability for the given weights. A bucket code combines ``depth`` samples. Each additional sample
favours a correlated pair over a random pair by a factor of about four, and the depth grows logarithmically with
the number of stocks. For n stocks that trade on two days in five, the estimated cost grows roughly
as n^1.6.

The collision probability depends on the sparsity of both series, so each pair of density classes has its own plan.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    array_union,
    arrays_zip,
    broadcast,
    ceil,
    col,
    count_if,
    explode,
    floor,
    log2,
    transform,
    when,
)

from tickflow.operators.panels import flatten_series
from tickflow.operators.tiles import BLOCK_SIZE, uniform_hash
from tickflow.session import broadcast_if_small, pin

MOVE_BUCKET_KEY = ["plan", "stretch", "bucket"]

# Probability that two series sample the same move, per unit of overlap (shared days / summed days),
# at correlations of 0.8 and 0 respectively. Both were measured on simulated returns.
_AGREEMENT, _CHANCE_AGREEMENT = 0.78, 0.2
# Expected number of bucket collisions for a pair exactly at the thresholds.
_TARGET_COLLISIONS = 5
# Approximate cost of shuffling a series to a bucket, in pairwise comparisons.
_COPY_COST = 150
_MAX_DEPTH = 12
_CODES_PER_BATCH = 64
_RANK_POWER = 8
_WEEKDAY_GAP = 1.4
_MEMBERS_SCHEMA = "symbol string, plan int, side int, stretch int, days array<int>, returns array<double>"


class DensityClass(NamedTuple):
    """A group of ``count`` series of similar density, averaging at most ``gap`` days between returns."""

    number: int
    irregular: bool
    count: int
    gap: float


class HashPlan(NamedTuple):
    """Hash parameters for two density classes: ``n_codes`` codes of ``depth`` samples per ``2 * half_days`` period."""

    first: DensityClass
    second: DensityClass
    half_days: int
    depth: int
    n_codes: int
    cost: float


def density_class_id(gap: Column, irregular: Column) -> Column:
    """Return the class ID. Series in a class share ``irregular`` and are within a factor of sqrt(2) in density."""
    return (2 * F.round(2 * log2(gap / _WEEKDAY_GAP)) + irregular.cast("int")).cast(
        "int"
    )


def plan_for(
    first: DensityClass,
    second: DensityClass,
    span: int,
    min_days: int,
    min_correlation: float,
) -> HashPlan:
    """Return the cheapest plan for histories within ``span`` days. Cost is measured in full-series comparisons."""
    # Size the period so that series with independent trading days are expected to share ``min_days``.
    period_days = min(min_days * first.gap * second.gap / _WEEKDAY_GAP, 2 * span)
    overlap = min(
        min_days / (min(period_days, span) * (1 / first.gap + 1 / second.gap)), 0.5
    )
    agreement = _CHANCE_AGREEMENT * (_AGREEMENT / _CHANCE_AGREEMENT) ** (
        min_correlation / 0.8
    )
    scale = 0.5 if first == second else 1
    n_series = scale * (first.count + second.count)
    n_pairs = scale * first.count * second.count

    def build_plan(depth: int) -> HashPlan:
        n_codes = (
            math.ceil(_TARGET_COLLISIONS / (agreement * overlap) ** depth)
            if depth
            else 1
        )
        cost_per_code = (
            _COPY_COST * n_series + n_pairs * (_CHANCE_AGREEMENT * overlap) ** depth
        )
        return HashPlan(
            first,
            second,
            math.ceil(period_days / 2),
            depth,
            n_codes,
            2 * n_codes * cost_per_code,
        )

    return min(map(build_plan, range(_MAX_DEPTH + 1)), key=lambda plan: plan.cost)


def build_hash_plans(
    classes: Sequence[DensityClass], span: int, min_days: int, min_correlation: float
) -> tuple[list[DensityClass], list[HashPlan]]:
    """Return the irregular density classes that are cheaper to hash than to compare exhaustively, and their plans.

    The plans cover every pair involving a hashed class, except pairs with an unhashed irregular class.
    """
    build_plan = partial(
        plan_for, span=span, min_days=min_days, min_correlation=min_correlation
    )
    n_series = sum(group.count for group in classes)
    hashed_classes = [
        group
        for group in classes
        if group.irregular
        and sum(build_plan(group, other).cost for other in classes)
        < group.count * (n_series - group.count / 2)
    ]
    pairs = combinations_with_replacement(
        [*hashed_classes, *(group for group in classes if not group.irregular)], 2
    )
    return hashed_classes, [
        build_plan(first, second) for first, second in pairs if first.irregular
    ]


def assign_move_buckets(
    series: DataFrame, plans: Sequence[HashPlan], min_period_days: int, seed: int
) -> DataFrame:
    """Assign each period of ``series``, which needs a ``kind`` column, to buckets and blocks for ``map_tiles``.

    Buckets without a candidate pair are dropped. In a two-class bucket, only blocks of different classes are compared.
    """
    periods = _split_into_periods(series, plans).filter(
        array_size("days") >= min_period_days
    )
    hashed = pin(
        periods.mapInArrow(
            partial(_with_buckets, plans, seed),
            f"{_MEMBERS_SCHEMA}, buckets array<bigint>",
        )
    )
    members = hashed.withColumn("bucket", explode("buckets")).drop("buckets")
    side = col("side")
    n_first = col("n_first")
    n_second = col("n_second")
    bucket_sizes = members.groupBy(*MOVE_BUCKET_KEY).agg(
        ceil(count_if(side < 2) / BLOCK_SIZE).alias("n_first"),
        ceil(count_if(side == 2) / BLOCK_SIZE).alias("n_second"),
        ((count_if(side == 0) > 1) | (F.min(side) < F.max(side))).alias("has_pair"),
    )
    symbol_hash = uniform_hash("symbol")
    is_second = side == 2
    return members.join(
        broadcast_if_small(pin(bucket_sizes.filter("has_pair"))), MOVE_BUCKET_KEY
    ).withColumns(
        {
            "block": when(is_second, n_first + floor(symbol_hash * n_second)).otherwise(
                floor(symbol_hash * n_first)
            ),
            "first_block": when(side == 1, n_first).otherwise(0),
            "n_blocks": when(is_second, n_first).otherwise(n_first + n_second),
        }
    )


def weighted_moves(
    days: np.ndarray, returns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an ID encoding day and direction, and a weight, for each return that deviates from the median.

    Half the weight is based on squared deviation, as in a correlation, so one shared outlier can cause a collision.
    The other half is based on rank, so an outlier on a day the other series lacks doesn't mask all other moves.
    """
    moves = returns - np.median(returns)
    days, moves = days[moves != 0], moves[moves != 0]
    size_weights = moves**2
    rank_weights = (np.argsort(np.argsort(moves**2)) + 1.0) ** _RANK_POWER
    return 2 * days + (moves > 0), (
        size_weights / size_weights.sum() + rank_weights / rank_weights.sum()
    ).astype(np.float32)


def bucket_codes(
    series: Sequence[tuple[np.ndarray, np.ndarray]], plan: HashPlan, seed: int
) -> Iterator[np.ndarray]:
    """Hash :func:`weighted_moves` outputs into (series, code) matrices, in batches. Days count from the period start."""
    for start in range(0, plan.n_codes, _CODES_PER_BATCH):
        batch_size = min(_CODES_PER_BATCH, plan.n_codes - start)
        rng = np.random.default_rng([seed, start])
        priorities = 1 / rng.standard_exponential(
            (4 * plan.half_days, batch_size * plan.depth)
        ).astype(np.float32)
        coefficients = rng.integers(2**63, size=(batch_size, plan.depth + 1))
        samples = np.array(
            [
                moves[(priorities[moves] * weights[:, None]).argmax(axis=0)]
                for moves, weights in series
            ]
        )
        yield (
            samples.reshape(len(series), batch_size, plan.depth) * coefficients[:, 1:]
        ).sum(axis=2) + coefficients[:, 0]


def _split_into_periods(series: DataFrame, plans: Sequence[HashPlan]) -> DataFrame:
    """Return one row per series, plan and period (``stretch``). ``side`` is 1 or 2, or 0 for a single-class plan."""
    plan_lookup = [
        (density_class.number, plan_id, side, plan.half_days)
        for plan_id, plan in enumerate(plans)
        for side, density_class in (
            [(0, plan.first)]
            if plan.first == plan.second
            else [(1, plan.first), (2, plan.second)]
        )
    ]
    # Safe to broadcast: gaps are capped, so there are at most a few dozen density classes.
    plan_lookup = broadcast(
        series.sparkSession.createDataFrame(
            plan_lookup, "kind int, plan int, side int, half_days int"
        )
    )
    half_days = col("half_days")
    period = col("stretch")
    half_ids = array_distinct(
        transform("days", lambda day: floor(day / half_days).cast("int"))
    )
    period_ids = explode(
        array_union(half_ids, transform(half_ids, lambda half_id: half_id - 1))
    )
    points = F.filter(
        arrays_zip("days", "returns"),
        lambda point: floor(point["days"] / half_days).between(period, period + 1),
    )
    periods = (
        series.join(plan_lookup, "kind")
        .withColumn("stretch", period_ids)
        .withColumn("points", points)
    )
    return periods.select(
        "symbol", "plan", "side", "stretch", "points.days", "points.returns"
    )


def _with_buckets(
    plans: Sequence[HashPlan], seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each period with its buckets, a bounded number per row. Constant periods have no moves and are dropped."""
    for batch in batches:
        points = flatten_series(batch)
        plan_ids = batch["plan"].to_numpy()
        period_ids = batch["stretch"].to_numpy()
        offsets = np.searchsorted(points.owner, np.arange(1, points.n_series))
        start_days = period_ids * np.array([plan.half_days for plan in plans])[plan_ids]
        days = np.split(points.day - start_days[points.owner], offsets)
        moves = list(map(weighted_moves, days, np.split(points.value, offsets)))
        has_moves = np.array([len(weights) > 0 for _, weights in moves])
        for plan_id in np.unique(plan_ids[has_moves]):
            rows = np.flatnonzero(has_moves & (plan_ids == plan_id))
            plan_batch = batch.take(rows)
            for codes in bucket_codes(
                [moves[row] for row in rows], plans[plan_id], seed
            ):
                code_offsets = np.arange(
                    0, codes.size + 1, codes.shape[1], dtype=np.int32
                )
                yield plan_batch.append_column(
                    "buckets", pa.ListArray.from_arrays(code_offsets, codes.ravel())
                )
