"""Tests for correlated-pair search on irregular trading calendars, against brute force on synthetic returns."""

import math
from itertools import combinations

import numpy as np
import pytest

from tests.support import create_returns_df, collect_sorted_rows
from tests.test_comparisons import pearson
from tickflow.operators import big_moves, similar_pairs
from tickflow.operators.big_moves import (
    DensityClass,
    bucket_codes,
    plan_for,
    build_hash_plans,
    weighted_moves,
)

LIMITS = {"span": 1826, "min_days": 60, "min_correlation": 0.8}


def make_sparse_kind(n_series: int) -> DensityClass:
    return DensityClass(7, True, n_series, 3.5)


def make_plan(n_series: int) -> big_moves.HashPlan:
    return plan_for(make_sparse_kind(n_series), make_sparse_kind(n_series), **LIMITS)


def compute_bucket_codes(
    series: list[np.ndarray], plan: big_moves.HashPlan
) -> np.ndarray:
    moves = [
        weighted_moves(np.flatnonzero(~np.isnan(values)), values[~np.isnan(values)])
        for values in series
    ]
    return np.hstack(list(bucket_codes(moves, plan, seed=0)))


def test_plan_cost_grows_subquadratically():
    small, large = make_plan(10**6), make_plan(10**10)
    assert 0 < small.depth < large.depth
    assert math.log10(large.cost / small.cost) / 4 < 1.65


def test_small_irregular_classes_fall_back_to_exact_comparison():
    daily = DensityClass(0, False, 10**7, 1.5)
    large_sparse = make_sparse_kind(10**7)
    small_sparse = DensityClass(11, True, 500, 7.0)
    hashed_classes, plans = build_hash_plans(
        [daily, large_sparse, small_sparse], **LIMITS
    )
    assert hashed_classes == [large_sparse] and [
        (plan.first, plan.second) for plan in plans
    ] == [(large_sparse, large_sparse), (large_sparse, daily)]
    assert build_hash_plans([], **LIMITS) == ([], [])


@pytest.mark.parametrize("degrees_of_freedom", [3, 1000])
def test_near_threshold_pairs_collide_and_unrelated_pairs_rarely_do(degrees_of_freedom):
    rng = np.random.default_rng(5)
    plan = make_plan(3_000_000)
    series = []
    while len(series) < 300:
        common_factor, noise = rng.standard_t(degrees_of_freedom, (2, 375))
        pair = np.where(
            rng.random((2, 375)) < 0.4,
            [common_factor, 0.8 * common_factor + 0.6 * noise],
            np.nan,
        )
        n_days, correlation = pearson(*pair)
        series.extend(pair if 60 <= n_days < 66 and 0.8 <= correlation < 0.83 else [])
    codes = compute_bucket_codes(series, plan)
    assert (codes[::2] == codes[1::2]).any(axis=1).mean() >= 0.93
    assert (
        np.mean(
            [
                (codes[2 * step :] == codes[: -2 * step]).sum(axis=1).mean()
                for step in range(1, 20)
            ]
        )
        < 0.15
    )


def test_series_with_shared_outlier_hash_to_same_bucket():
    rng = np.random.default_rng(1)
    pair = np.where(rng.random((2, 375)) < 0.4, rng.normal(0, 0.01, (2, 375)), np.nan)
    pair[:, 100] = -0.5
    codes_a, codes_b = compute_bucket_codes(list(pair), make_plan(10**8))
    assert pearson(*pair)[1] > 0.8 and (codes_a == codes_b).any()


def test_lsh_finds_irregular_pairs_without_exact_fallback(spark, monkeypatch):
    rng, series = np.random.default_rng(9), {
        "flat": np.where(np.arange(400) % 7 % 2, 0.0, np.nan)
    }
    for n in range(36):
        common_factor = rng.normal(0, 0.01, 400)
        for suffix, density in zip("ab", (0.5, 0.5) if n % 3 else (0.5, 1)):
            is_trading_day = rng.permutation(400) < density * 400
            series[f"{n:02}{suffix}"] = np.where(
                is_trading_day, common_factor + rng.normal(0, 0.0047, 400), np.nan
            )
    series |= {f"copy{n}": series["00b"] * (n + 2) for n in range(5)}
    pair_stats = {
        pair: pearson(*map(series.get, pair))
        for pair in combinations(sorted(series), 2)
    }
    expected = {
        pair: stats
        for pair, stats in pair_stats.items()
        if stats[0] >= 60 and (stats[1] or 0) >= 0.8
    }

    # Lower the replication cost so hashing is chosen for this small input, and the block size so hot buckets split.
    monkeypatch.setattr(big_moves, "_COPY_COST", 0.002)
    monkeypatch.setattr(big_moves, "BLOCK_SIZE", 2)
    original_irregular_hits = similar_pairs._irregular_hits
    monkeypatch.setattr(
        similar_pairs,
        "_irregular_hits",
        lambda df, *args: original_irregular_hits(df.limit(0), *args),
    )
    actual = collect_sorted_rows(
        similar_pairs.find_correlated_pairs_lsh(create_returns_df(spark, series))
    )
    assert all(
        expected[a, b] == pytest.approx((n_days, correlation))
        for a, b, n_days, correlation in actual
    )
    assert len(actual) >= 0.95 * len(expected) > 40
