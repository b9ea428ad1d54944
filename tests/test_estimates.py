"""Tests for sketches against exact results, and for models against brute force or on held-out dates."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tests.support import (
    BARS_SCHEMA,
    assert_rows,
    create_bars_df,
    data_dir,
    create_df,
    query_sql,
    create_returns_df,
    collect_sorted_rows,
    weekdays,
)
from tickflow.jobs import comparison, models, monitoring
from tickflow.jobs.statements import load_statement
from tickflow.models import anomalies, clusters, factor, forecasts, garch
from tickflow.operators import sketches


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def query_exact(sql: str) -> pd.DataFrame:
    return query_sql(data_dir("sf0.01"), sql).to_pandas()


@pytest.fixture(scope="module")
def sample_returns() -> pd.DataFrame:
    return query_exact(
        f"SELECT symbol, trade_date, daily_return, volume FROM ({load_statement('gold_daily_metrics')}) ORDER BY 1, 2"
    )


def assert_quantiles(
    estimates: pd.Series, values: pd.Series, quantiles: dict[str, float]
) -> None:
    sorted_values = np.sort(values)
    tolerance = 0.001 * len(values) + 1
    for name, quantile in quantiles.items():
        min_rank = np.searchsorted(sorted_values, estimates[name] - 1e-9) + 1
        max_rank = np.searchsorted(sorted_values, estimates[name] + 1e-9, "right")
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
        )


def test_return_quantiles_are_within_rank_tolerance(spark, sample_returns):
    estimates = to_pandas(
        monitoring.approx_return_quantiles(spark, data_dir("sf0.01"))
    ).set_index("month_start")
    returns = sample_returns.dropna()
    returns_by_month = returns.groupby(
        returns["trade_date"].map(lambda d: d.replace(day=1))
    )["daily_return"]
    assert estimates["n_returns"].to_dict() == returns_by_month.size().to_dict()
    for month, values in returns_by_month:
        assert_quantiles(
            estimates.loc[month],
            values,
            {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99},
        )


@pytest.fixture
def crowd(spark) -> DataFrame:
    """Return 90,000 ticks in one hour: a third with a hot symbol, 500 with an empty symbol, the rest unique."""
    return spark.range(0, 90_000, 1, 4).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id % 180 = 1 THEN '' ELSE string(id) END AS symbol",
        "timestamp_seconds(1772445600 + id % 3600) AS ingest_ts",
        "timestamp_micros(unix_micros(ingest_ts) - (id - 100) * 10000) AS event_ts",
    )


def test_delay_quantiles_include_negative_delays_and_skip_null_event_times(crowd):
    null_ts_df = crowd.limit(5).withColumn("event_ts", lit(None).cast("timestamp"))
    [(_, summary)] = to_pandas(
        sketches.summarize_delivery_delays(crowd.union(null_ts_df))
    ).iterrows()
    delays = pd.Series((np.arange(90_000) - 100) * 10_000)
    assert (summary["n_rows"], summary["n_late"], summary["max_delay_us"]) == (
        90_000,
        (delays > 600e6).sum(),
        delays.max(),
    )
    assert_quantiles(summary, delays, {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99})


def test_active_symbol_estimate_is_accurate_and_ignores_duplicates(crowd):
    original, duplicated = (
        to_pandas(sketches.estimate_active_symbols(df).where("period = 'week'"))
        for df in (crowd, crowd.union(crowd))
    )
    assert original["period_start"].tolist() == [pd.Timestamp("2026-03-02", tz="UTC")]
    assert (
        original["n_symbols"][0]
        == duplicated["n_symbols"][0]
        == pytest.approx(59_502, rel=0.05)
    )
    assert (original["n_deliveries"][0], duplicated["n_deliveries"][0]) == (
        90_000,
        180_000,
    )


def test_finds_frequent_symbols_in_a_long_tailed_distribution(crowd):
    frequent = to_pandas(sketches.find_frequent_symbols(crowd)).set_index("symbol")
    assert frequent["n_rows"].to_dict() == pytest.approx(
        {"HOT": 30_000, "": 500}, abs=90
    )
    assert set(frequent["day_rows"]) == {90_000}


def test_approx_correlated_pairs_match_exact_pairs_on_sample_data(spark):
    strong_pairs = collect_sorted_rows(
        query_sql(
            data_dir("sf0.01"),
            f"SELECT * FROM ({load_statement('compare_all_pairs')}) WHERE correlation >= 0.8",
        )
    )
    assert strong_pairs
    assert_rows(
        comparison.approx_correlated_pairs(spark, data_dir("sf0.01")), strong_pairs
    )


def least_squares_error(examples: pd.DataFrame, features: list[str]) -> float:
    split_date = date(2026, 1, 1)
    labeled = examples.dropna(subset=[*features, "actual"]).assign(constant=1.0)
    train = labeled[labeled["known_on"] < split_date]
    test = labeled[labeled["trade_date"] >= split_date]
    weights = np.linalg.lstsq(train[[*features, "constant"]], train["actual"])[0]
    return float(
        np.sqrt(
            np.mean((test[[*features, "constant"]] @ weights - test["actual"]) ** 2)
        )
    )


def assert_forecast(
    result_df: DataFrame, lake, examples: pd.DataFrame, features: list[str]
) -> None:
    """Assert that held-out rows match ``examples`` and RMSE is no worse than the least-squares and naive baselines."""
    holdout = examples[examples["trade_date"] >= date(2026, 1, 1)].dropna(
        subset=features
    )
    predictions = to_pandas(result_df).sort_values(["symbol", "trade_date"])
    for name in (features[0], "actual"):
        np.testing.assert_allclose(predictions[name], holdout[name], atol=1e-7)
    rmse = np.sqrt(((predictions["forecast"] - predictions["actual"]) ** 2).mean())
    [(reported_rmse, naive_rmse)] = collect_sorted_rows(
        lake["reports.forecast_errors"].read(), "rmse", "naive_rmse"
    )
    assert predictions["forecast"].min() >= 0
    assert reported_rmse == pytest.approx(rmse) and rmse <= min(
        1.001 * least_squares_error(examples, features), naive_rmse
    )


def test_volatility_forecast_meets_baselines_on_holdout(spark, lake, sample_returns):
    examples = sample_returns.copy()
    by_symbol = examples.groupby("symbol")
    for n in (7, 30):
        examples[f"past_{n}"] = by_symbol["daily_return"].transform(
            lambda returns: returns.rolling(n).std()
        )
    examples = examples.assign(
        actual=examples.groupby("symbol")["past_7"].shift(-7),
        known_on=by_symbol["trade_date"].shift(-7),
    )
    assert_forecast(
        models.volatility_forecast(spark, data_dir("sf0.01"), lake),
        lake,
        examples,
        ["past_7", "past_30"],
    )


def test_volume_forecast_meets_baselines_on_holdout(spark, lake, sample_returns):
    examples = sample_returns.assign(
        log_volume=np.log1p(sample_returns["volume"].clip(lower=0))
    )
    by_symbol = examples.groupby("symbol")
    for n in (7, 30):
        examples[f"mean_{n}"] = by_symbol["log_volume"].transform(
            lambda volumes: volumes.rolling(n).mean()
        )
    examples = examples.assign(
        actual=by_symbol["log_volume"].shift(-1),
        known_on=by_symbol["trade_date"].shift(-1),
    )
    features = ["log_volume", "mean_7", "mean_30"]
    assert_forecast(
        models.volume_forecast(spark, data_dir("sf0.01"), lake),
        lake,
        examples,
        features,
    )


def test_forecast_falls_back_to_naive_without_training_data(spark):
    forecast_df = forecasts.forecast_volatility(
        create_bars_df(spark, {"A": [10, 11] * 16}), split=date(2020, 1, 1)
    ).rows
    assert (
        collect_sorted_rows(
            forecast_df.select(col("forecast") == col("past_30"), "actual")
        )
        == [(True, None)] * 2
    )


def test_clusters_converge_and_outperform_volatility_quartiles(spark):
    rows = to_pandas(
        models.symbol_risk_clusters(spark, data_dir("sf0.01"))
    ).sort_values(["volatility", "symbol"])
    points = (
        rows[list(clusters.FEATURES)] / rows[list(clusters.FEATURES)].std()
    ).to_numpy()
    centroids = np.array(
        [
            points[rows["cluster"] == cluster_id].mean(axis=0)
            for cluster_id in (1, 2, 3, 4)
        ]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (np.diff(centroids[:, 0]) > 0).all() and (
        sq_distances.argmin(axis=1) + 1 == rows["cluster"]
    ).mean() >= 0.99
    assert sq_distances.min(axis=1).sum() <= sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
    )


@pytest.mark.parametrize(
    "volatilities, expected",
    [([], []), ([1, 1], [1, 1]), ([1] * 9 + [2, 3, 4], [1] * 9 + [2, 3, 4])],
    ids=str,
)
def test_cluster_count_is_limited_by_distinct_points(spark, volatilities, expected):
    profiles_df = create_df(
        spark,
        "symbol string, volatility double, log_volume double",
        [(f"S{n}", v, 5) for n, v in enumerate(volatilities)],
    )
    assert_rows(
        clusters.assign_risk_clusters(profiles_df),
        zip(volatilities, expected),
        "volatility cluster",
    )


def test_common_factor_matches_leading_singular_vector(spark):
    rng = np.random.default_rng(11)
    common = rng.normal(0, 0.01, 200)
    series = {
        f"S{n:02}": common * (n % 3 - 0.8) + rng.normal(0.001, 0.02, 200)
        for n in range(80)
    }
    for values in series.values():
        values[rng.random(200) < 0.2] = np.nan
    returns = pd.DataFrame(series)
    _, singular_values, vt = np.linalg.svd(
        ((returns - returns.mean()) / returns.std()).fillna(0)
    )

    fitted = to_pandas(
        factor.fit_common_factor(
            create_returns_df(
                spark, series | {"flat": [0.0] * 50, "short": common[:29]}
            )
        )
    )
    fitted = fitted.sort_values("symbol")
    assert (
        fitted["symbol"].tolist() == list(series)
        and fitted["n_returns"].tolist() == returns.count().tolist()
    )
    np.testing.assert_allclose(
        fitted["loading"], vt[0] * np.sign(vt[0].sum()), atol=1e-3
    )
    np.testing.assert_allclose(
        fitted["explained_share"],
        singular_values[0] ** 2 / (singular_values**2).sum(),
        rtol=1e-4,
    )
    assert factor.fit_common_factor(
        create_returns_df(spark, {"flat": [0.0] * 50})
    ).isEmpty()


def grid_search_garch(returns: np.ndarray) -> tuple[float, float, float]:
    """Return the best alpha, beta and log-likelihood gain from an exhaustive grid search."""
    alpha, beta = np.array(
        [(a, b) for a in np.arange(0, 0.3, 0.005) for b in np.arange(0.5, 1 - a, 0.005)]
    ).T
    variance, loss = np.ones_like(alpha), 0
    for sq_residual in (returns - returns.mean()) ** 2 / returns.var():
        loss = loss + np.log(variance) + sq_residual / variance
        variance = 1 - alpha - beta + alpha * sq_residual + beta * variance
    return alpha[loss.argmin()], beta[loss.argmin()], (len(returns) - loss.min()) / 2


def test_garch_maximizes_likelihood_and_forecasts_next_day_volatility(spark):
    rng = np.random.default_rng(13)
    variance = 1e-4
    clustered = []
    for shock in rng.normal(size=4000):
        clustered.append(shock * np.sqrt(variance))
        variance = 1e-4 * 0.05 + 0.1 * clustered[-1] ** 2 + 0.85 * variance
    series = {
        "clustered": clustered,
        "calm": rng.normal(0, 0.01, 1000),
        "flat": [0.1] * 80,
        "short": [0.01, -0.01],
    }

    fits = to_pandas(garch.fit_garch(create_returns_df(spark, series))).set_index(
        "symbol"
    )
    *parameters, gain = grid_search_garch(np.array(clustered))
    assert fits.loc["clustered", ["alpha", "beta"]].tolist() == pytest.approx(
        parameters, abs=0.005
    )
    # The optimum may lie between grid points, so the fitted likelihood can be slightly higher.
    assert gain <= fits.loc["clustered", "likelihood_gain"] < gain + 0.1
    assert fits.loc["clustered", "next_day_volatility"] == pytest.approx(
        np.sqrt(variance), rel=0.1
    )
    assert (
        fits.loc["calm", "likelihood_gain"]
        < 3
        < fits.loc["clustered", "likelihood_gain"]
    )
    assert fits.loc[
        ["flat", "short"], ["alpha", "next_day_volatility"]
    ].to_numpy().tolist() == [[0, 0], [0, 0.01]]


def test_flags_only_injected_anomalies(spark):
    rng = np.random.default_rng(17)
    calendar = weekdays("2024-01-01", 60)
    closes = (
        100
        * np.exp(np.cumsum(rng.uniform(-0.01, 0.01, 60)))
        / np.where(np.arange(60) >= 20, 2, 1)
    )
    highs = closes * rng.uniform(1.01, 1.02, 60)
    volumes = rng.integers(900, 1100, 60)
    trades = rng.integers(90, 110, 60)
    highs[30], volumes[40], trades[50] = highs[30] * 1.3, 50_000, 2
    rows = [
        ("A", *bar)
        for bar in zip(
            calendar, *np.round([closes, highs, closes, closes], 4), volumes.tolist()
        )
    ]
    bars_df = create_df(spark, BARS_SCHEMA, rows).union(
        create_bars_df(spark, {"FLAT": [5] * 20, "NEW": [1, 9]})
    )
    counts_df = create_df(
        spark,
        "symbol string, trade_date date, n_ticks bigint",
        [("A", *count) for count in zip(calendar, trades.tolist())][35:],
    )

    scored_df = anomalies.score_trading_anomalies(bars_df, counts_df)
    expected = [
        ("A", calendar[20 + 10 * n], cause)
        for n, cause in enumerate(anomalies.MEASURES)
    ]
    assert_rows(scored_df.where("unusual"), expected, "symbol trade_date main_cause")
    assert_rows(
        scored_df.where("symbol <> 'A'").groupBy("symbol").max("score"),
        [("FLAT", 0), ("NEW", None)],
    )


def test_clustering_raises_when_not_converged(spark):
    profiles_df = create_df(
        spark,
        "symbol string, volatility double, log_volume double",
        [("A", 1.0, 1.0), ("B", 2.0, 1.0)],
    )
    with pytest.raises(RuntimeError, match="not settled"):
        clusters.assign_risk_clusters(profiles_df, max_passes=1)


def test_model_jobs_cover_sample_symbols(spark):
    sample_dir = data_dir("sf0.01")
    symbols = set(query_exact("SELECT DISTINCT symbol FROM daily_bars")["symbol"])
    loadings = to_pandas(models.common_return_factor(spark, sample_dir))
    assert (loadings["loading"] ** 2).sum() == pytest.approx(1) and loadings[
        "loading"
    ].sum() >= 0
    fits = to_pandas(models.volatility_model_fit(spark, sample_dir))
    assert (
        fits["symbol"].is_unique and (fits["alpha"] + fits["beta"]).between(0, 1).all()
    )
    scores = to_pandas(models.unusual_trading_scores(spark, sample_dir))
    assert not scores.duplicated(["symbol", "trade_date"]).any()
    assert all(
        len(symbols) / 4 < len(set(rows["symbol"]) & symbols)
        for rows in (loadings, fits, scores)
    )
