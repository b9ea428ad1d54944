"""Tests for ranking, correlation and grouping operators against brute-force results."""

import random
import tracemalloc
from itertools import combinations
from statistics import median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_rows,
    create_df,
    create_returns_df,
    collect_sorted_rows,
    weekdays,
)
from tickflow import schemas
from tickflow.operators import all_pairs, pairs, ranking, similar_pairs, tiles
from tickflow.operators.components import connected_components


def pearson(x: np.ndarray, y: np.ndarray) -> tuple[int, float | None]:
    overlap = ~np.isnan(x + y)
    x, y = x[overlap], y[overlap]
    return len(x), (
        float(np.corrcoef(x, y)[0, 1]) if len(x) and np.ptp(x) and np.ptp(y) else None
    )


@pytest.fixture(scope="module")
def market() -> dict[str, np.ndarray]:
    """Return series driven by three factors, with gaps and staggered start dates, plus edge cases."""
    rng = np.random.default_rng(3)
    factors = rng.normal(0, 0.01, (3, 150))
    series = {
        f"S{n:02}": factors[n % 3] * (-1 if n == 4 else 1)
        + rng.normal(0, 0.002 + n / 1500, 150)
        for n in range(18)
    }
    for n, values in enumerate(series.values()):
        values[(rng.random(150) < 0.1) | (np.arange(150) < n % 4 * 28)] = np.nan
    constant_then_volatile = np.r_[np.full(100, 0.1), rng.normal(0, 1, 50)]
    early = np.r_[factors[0, :100], np.full(50, np.nan)]
    edge_cases = {
        "flat": np.zeros(150),
        "steady": constant_then_volatile,
        "early": early,
        "short": factors[0, :5],
        "é": series["S00"],
    }
    return series | {
        symbol: np.r_[values, np.full(150 - len(values), np.nan)]
        for symbol, values in edge_cases.items()
    }


@pytest.fixture(scope="module")
def measured(market) -> dict[tuple[str, str], tuple[int, float]]:
    pair_stats = {
        (a, b): pearson(market[a], market[b])
        for a, b in combinations(sorted(market), 2)
    }
    return {
        pair: (n_days, corr)
        for pair, (n_days, corr) in pair_stats.items()
        if n_days >= 60 and corr is not None
    }


def test_requested_pairs_match_brute_force_when_a_skewed_symbol_is_split(spark, market):
    requested = [("S03", other) for other in market] + [
        ("S01", "S03"),
        ("steady", "early"),
        ("S01", "gone"),
        (None, "S01"),
    ]
    valid_pairs = {
        tuple(sorted(pair))
        for pair in requested
        if None not in pair and pair[0] != pair[1]
    }
    expected = [
        (a, b, *pearson(market[a], market.get(b, np.full(150, np.nan))))
        for a, b in valid_pairs
    ]
    result_df = pairs.compare_pairs(
        create_returns_df(spark, market),
        create_df(spark, schemas.SYMBOL_PAIRS, requested),
        pairs_per_share=4,
    )
    assert_rows(result_df, expected, "symbol_a symbol_b n_days correlation")


def test_rolling_correlation_counts_overlapping_days_only(spark, market):
    x = market["S01"]
    y = market["steady"]
    calendar = weekdays("2024-01-01", 150)
    overlap = np.flatnonzero(~np.isnan(x))
    windows = [overlap[end - 10 : end] for end in range(10, len(overlap) + 1)]
    expected = [
        (calendar[days[-1]], calendar[days[0]], pearson(x[days], y[days])[1])
        for days in windows
    ]
    pairs_df = create_df(
        spark,
        schemas.SYMBOL_PAIRS,
        [("steady", "S01"), ("S01", "steady"), ("S01", "short")],
    )
    assert_rows(
        pairs.rolling_correlation(create_returns_df(spark, market), pairs_df, 10),
        expected,
        "trade_date from_date correlation",
    )


def test_tiled_correlation_finds_all_strong_pairs(spark, market, measured):
    expected = [
        (*pair, *stats) for pair, stats in measured.items() if abs(stats[1]) >= 0.5
    ]
    assert min(row[3] for row in expected) < 0
    assert_rows(
        all_pairs.find_correlated_pairs(create_returns_df(spark, market), block_size=4),
        expected,
    )
    assert_rows(
        all_pairs.find_correlated_pairs(
            create_returns_df(spark, {"short": [0.1, 0.2]})
        ),
        [],
    )


def test_closest_peers_are_ranked_across_all_tiles(spark, market, measured):
    expected = []
    for symbol in market:
        peers = [
            (-round(corr, 9), (set(pair) - {symbol}).pop())
            for pair, (_, corr) in measured.items()
            if symbol in pair
        ]
        expected += [
            (symbol, rank, peer) for rank, (_, peer) in enumerate(sorted(peers)[:3], 1)
        ]
    assert_rows(
        all_pairs.find_closest_peers(
            create_returns_df(spark, market), peers=3, block_size=4
        ),
        expected,
        "symbol peer_rank peer",
    )


def expected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


def test_correlation_groups_match_connected_components(spark, market, measured):
    edges = [pair for pair, (_, corr) in measured.items() if corr >= 0.7]
    expected = [
        (symbol, min(group), len(group), sum(symbol in edge for edge in edges))
        for symbol, group in expected_components(market, edges).items()
    ]
    symbols_df = create_df(spark, "symbol string", [(symbol,) for symbol in market])
    assert_rows(
        all_pairs.find_correlation_groups(
            symbols_df, create_returns_df(spark, market), block_size=4
        ),
        expected,
    )


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *[(90, leaf) for leaf in range(50, 70)], (99, 99)]
    expected = [
        (node, min(group))
        for node, group in expected_components(range(100), edges).items()
        if node != min(group)
    ]
    assert_rows(connected_components(create_df(spark, "a int, b int", edges)), expected)


def test_lsh_has_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(7)
    series = {f"N{n:03}": rng.normal(0, 0.01, 130) for n in range(240)}
    for n in range(60):
        correlated = series[f"N{n:03}"] * 0.83 + rng.normal(
            0, 0.01 * np.sqrt(1 - 0.83**2), 130
        )
        series[f"P{n:03}"] = np.where(np.arange(130) < n, np.nan, correlated)
    pair_stats = {
        (f"N{n:03}", f"P{n:03}"): pearson(series[f"N{n:03}"], series[f"P{n:03}"])
        for n in range(60)
    }
    strong_pairs = {
        pair: stats for pair, stats in pair_stats.items() if stats[1] >= 0.8
    }

    assert similar_pairs.hashing_plan(300, 32, 0.8)[0] == 3
    actual = collect_sorted_rows(
        similar_pairs.find_correlated_pairs_lsh(
            create_returns_df(spark, series), bucket_size=32
        )
    )
    assert len(strong_pairs) >= len(actual) >= 0.9 * len(strong_pairs) > 30
    assert all(
        strong_pairs[a, b] == pytest.approx((n_days, corr))
        for a, b, n_days, corr in actual
    )


@pytest.mark.parametrize(("group_size", "most_copies"), [(1000, 1), (100, 4)])
def test_lsh_shuffles_each_segment_once_per_group_not_per_hash(
    spark, monkeypatch, group_size, most_copies
):
    rng = np.random.default_rng(9)
    crash = np.where(np.arange(130) == 100, -0.5, 0)
    series = {f"N{n:03}": rng.normal(0, 0.01, 130) for n in range(240)}
    series |= {
        f"P{n:03}": series[f"N{n:03}"] + rng.normal(0, 0.005, 130) for n in range(40)
    }
    series |= {f"C{n:03}": rng.normal(0, 0.01, 130) + crash for n in range(20)}
    correlations = {
        pair: pearson(*map(series.get, pair))[1]
        for pair in combinations(sorted(series), 2)
    }
    strong_pairs = {pair for pair, corr in correlations.items() if corr >= 0.8}

    replication_factors = []
    block_pairs = similar_pairs.block_pairs

    def spy(*args):
        shuffled_df = block_pairs(*args)
        replication_factors.append(
            shuffled_df.count()
            / shuffled_df.select("symbol", "stretch").distinct().count()
        )
        return shuffled_df

    monkeypatch.setattr(similar_pairs, "block_pairs", spy)
    monkeypatch.setattr(similar_pairs, "_GROUP_SIZE", group_size)
    actual = similar_pairs.find_correlated_pairs_lsh(
        create_returns_df(spark, series), bucket_size=4
    )
    actual = set(collect_sorted_rows(actual, "symbol_a", "symbol_b"))
    assert actual <= strong_pairs and len(actual) >= 0.9 * len(strong_pairs) > 200
    assert (
        replication_factors[0]
        <= most_copies
        < similar_pairs.hashing_plan(len(series), 4, 0.8)[1]
    )


def test_lsh_finds_weekly_and_mixed_frequency_pairs_with_default_settings(spark):
    rng = np.random.default_rng(11)
    weekly = np.where(np.arange(500) % 5 == 2, 1, np.nan)
    series = {}
    for kind, (mask_a, mask_b) in {
        "weekly": (weekly, weekly),
        "mixed": (weekly, 1),
        "dense": (1, 1),
    }.items():
        for n in range(10):
            common = rng.normal(0, 0.01, 500)
            series[f"{kind}{n}a"] = common * mask_a
            series[f"{kind}{n}b"] = (common + rng.normal(0, 0.005, 500)) * mask_b
    actual = collect_sorted_rows(
        similar_pairs.find_correlated_pairs_lsh(create_returns_df(spark, series)),
        "symbol_a",
        "symbol_b",
    )
    assert actual == sorted(
        (symbol, f"{symbol[:-1]}b") for symbol in series if symbol.endswith("a")
    )


def test_lsh_hashes_sparse_series_by_calendar_and_brute_forces_only_irregular_ones(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    days = np.arange(1300)
    schedules = {
        "weekly": days % 5 == 4,
        "third": days % 3 == 0,
        "twice": days % 5 >= 3,
        "daily": days >= 0,
    }
    kinds = [(kind, kind) for kind in ("weekly", "third", "twice")]
    kinds += [
        ("weekly", "daily"),
        ("weekly", "twice"),
        ("third", "twice"),
        ("odd", "daily"),
    ]
    series = {}
    for n in range(140):
        common = rng.normal(0, 0.01, len(days))
        is_listed = (days >= rng.integers(300)) & (days < rng.integers(950, 1300))
        for side, kind in zip("ab", kinds[n % len(kinds)]):
            is_traded = (
                schedules.get(kind, rng.random(len(days)) < 0.4)
                & is_listed
                & (rng.random(len(days)) > 0.04)
            )
            series[f"{n:03}{side}-{kind}"] = np.where(
                is_traded, common + rng.normal(0, 0.0047, len(days)), np.nan
            )
    symbols = sorted(series)
    pair_stats = {
        pair: pearson(*map(series.get, pair))
        for pair in zip(symbols[::2], symbols[1::2])
    }
    strong_pairs = {
        pair
        for pair, (n_days, corr) in pair_stats.items()
        if n_days >= 60 and corr >= 0.8
    }

    irregular_symbols = []
    irregular_hits = similar_pairs._irregular_hits

    def spy(histories_df, *args):
        irregular_symbols.extend(
            row.symbol
            for row in histories_df.collect()
            if row.calendar == similar_pairs.IRREGULAR
        )
        return irregular_hits(histories_df, *args)

    monkeypatch.setattr(similar_pairs, "_irregular_hits", spy)
    actual = similar_pairs.find_correlated_pairs_lsh(
        create_returns_df(spark, series), bucket_size=8
    )
    actual = set(collect_sorted_rows(actual, "symbol_a", "symbol_b"))
    assert actual <= strong_pairs and len(actual) >= 0.9 * len(strong_pairs) > 80
    assert sorted(irregular_symbols) == [
        symbol for symbol in symbols if symbol.endswith("odd")
    ]


def test_tiles_within_a_block_cover_each_pair_once(spark, market, monkeypatch):
    returns_df = create_returns_df(spark, market)
    expected = collect_sorted_rows(
        all_pairs.find_correlated_pairs(returns_df), "symbol_a", "symbol_b"
    )
    monkeypatch.setattr(tiles, "TILE_SIZE", 3)
    assert (
        expected
        and collect_sorted_rows(
            all_pairs.find_correlated_pairs(returns_df), "symbol_a", "symbol_b"
        )
        == expected
    )


def test_tiling_bounds_peak_memory_per_task():
    rng, n_days = np.random.default_rng(5), 100
    offsets = np.arange(0, 301 * n_days, n_days, dtype=np.int32)
    days = np.tile(np.arange(n_days, dtype=np.int32), 300)

    def iter_batches():
        for batch_id in range(40):
            list_arrays = (
                pa.ListArray.from_arrays(offsets, values)
                for values in (days, rng.normal(size=len(days)))
            )
            sides = np.full(300, batch_id < 4), np.full(300, batch_id >= 4)
            columns = [[f"{batch_id}-{n}" for n in range(300)], *list_arrays, *sides]
            yield pa.record_batch(
                columns, ["symbol", "days", "returns", "is_row", "is_column"]
            )

    tracemalloc.start()
    strips = tiles._iter_strips(
        iter_batches(), ["is_row", "is_column"], tiles.TILE_SIZE
    )
    n_pairs = sum(
        tile.n_days.size
        for tile in tiles.iter_tiles(((*sides, strip) for sides, strip in strips), 60)
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_pairs == 1200 * 10_800 and peak_bytes < 50 * 2**20


def test_rank_counts_and_median_handle_skewed_values(spark):
    rng = random.Random(2)
    values = [0.0] * 100 + [
        rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 9) for _ in range(201)
    ]
    rows = [(n, "all" if n else "alone", value) for n, value in enumerate(values)]
    input_df = create_df(spark, "id int, kind string, value double", rows)
    band = ranking.magnitude_band(col("value"))

    group_values = values[1:]
    expected = [(0, 0, 0)] + [
        (n, sum(v < x for v in group_values), sum(v > x for v in group_values))
        for n, _, x in rows[1:]
    ]
    assert_rows(
        ranking.with_rank_counts(input_df, ["kind"], "value", band),
        expected,
        "id n_lower n_higher",
    )
    counts_df = ranking.cumulative_value_counts(
        input_df.filter("value <> 0 AND id > 100 OR id = 0"), ["kind"], ["value"], band
    )
    medians_df = counts_df.groupBy("kind").agg(
        ranking.median_from_counts("value").alias("median")
    )
    assert_rows(medians_df, [("alone", 0), ("all", median(values[101:]))])


def test_cumulative_counts_include_ties_split_across_rows(spark):
    input_df = create_df(
        spark,
        "kind string, value double, part int",
        [("all", float(n > 1), n % 3) for n in range(9)],
    )
    counts_df = ranking.cumulative_value_counts(
        input_df, ["kind"], ["value"], ranking.magnitude_band(col("value")), ["part"]
    )
    expected = [(0, part, 2, 0, 9) for part in (0, 1)] + [
        (1, part, 7, 2, 9) for part in (0, 1, 2)
    ]
    assert_rows(counts_df, expected, "value part n_equal n_before n_total")


def tile_row_counts(monkeypatch) -> list[int]:
    """Reduce the tile size and return a list that records the output row count of each ``map_all_tiles`` call."""
    counts = []
    map_all_tiles = all_pairs.map_all_tiles

    def spy(*args):
        output_df = map_all_tiles(*args)
        counts.append(output_df.count())
        return output_df

    monkeypatch.setattr(all_pairs, "map_all_tiles", spy)
    monkeypatch.setattr(tiles, "TILE_SIZE", 2)
    return counts


def test_small_tiles_do_not_emit_extra_peer_candidates(spark, monkeypatch):
    returns_df = create_returns_df(
        spark, {f"S{n:02}": np.sin(np.arange(70)) for n in range(40)}
    )
    counts = tile_row_counts(monkeypatch)
    symbols = [f"S{n:02}" for n in range(40)]
    expected = [
        (symbol, rank, peer)
        for symbol in symbols
        for rank, peer in enumerate(sorted({*symbols} - {symbol})[:2], 1)
    ]
    assert_rows(
        all_pairs.find_closest_peers(returns_df, peers=2),
        expected,
        "symbol peer_rank peer",
    )
    assert counts[0] <= 2 * 2 * len(symbols)


def test_small_tiles_do_not_emit_extra_clique_edges(spark, monkeypatch):
    series = {f"S{n:02}": np.sin(np.arange(70)) for n in range(40)}
    counts = tile_row_counts(monkeypatch)
    symbols_df = create_df(spark, "symbol string", [(symbol,) for symbol in series])
    groups_df = all_pairs.find_correlation_groups(
        symbols_df, create_returns_df(spark, series)
    )
    assert_rows(groups_df, [(symbol, "S00", 40, 39) for symbol in series])
    assert counts[0] <= 2 * len(series)
