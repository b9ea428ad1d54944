"""A GARCH(1,1) model of volatility clustering for each stock (Bollerslev, 1986).

Tomorrow's variance is ``omega + alpha * today's squared surprise + beta * today's variance``. The
long-run variance is set to the stock's own, which leaves two parameters to find by Gaussian
quasi-likelihood. Spark deals the stocks out; a task fits many of them at once, as arrays.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_from_unix_date, sqrt

from tickflow.operators.panels import flatten_series, return_series

# The grid search runs over the logits of the persistence (alpha + beta) and of alpha's share of it.
_INITIAL_GRID = np.stack(
    np.meshgrid(np.linspace(-1.0, 6.0, 8), np.linspace(-5.0, 1.0, 7)), axis=-1
).reshape(-1, 2)
_NEIGHBOUR_OFFSETS = np.stack(
    np.meshgrid([-1.0, 0.0, 1.0], [-1.0, 0.0, 1.0]), axis=-1
).reshape(-1, 2)
_STEP_SIZES = (0.6, 0.4, 0.25, 0.15, 0.1, 0.05, 0.02)
_SERIES_PER_FIT = 256

_FIT_SCHEMA = (
    "symbol string, n_returns bigint, last_day int, variance double, alpha double, beta double, ratio double, "
    "gain double"
)


def fit_garch(returns: DataFrame, min_returns: int = 60) -> DataFrame:
    """Estimate GARCH parameters and long-run and next-day volatility for each symbol with a return.

    ``likelihood_gain`` is the log-likelihood improvement over a constant-variance model; values above
    about 3 indicate significant clustering. Stocks with fewer than ``min_returns`` returns, or with
    no gain, fall back to the constant-variance model, where ``alpha`` and ``beta`` are 0.
    """
    fits = return_series(returns).mapInArrow(
        partial(_fit_batches, min_returns=min_returns), _FIT_SCHEMA
    )
    variance = col("variance")
    return fits.select(
        "symbol",
        "n_returns",
        date_from_unix_date("last_day").alias("last_date"),
        (variance * (1 - col("alpha") - col("beta"))).alias("omega"),
        "alpha",
        "beta",
        sqrt(variance).alias("long_run_volatility"),
        sqrt(variance * col("ratio")).alias("next_day_volatility"),
        col("gain").alias("likelihood_gain"),
    )


def _fit_batches(
    batches: Iterator[pa.RecordBatch], min_returns: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        longest_first = batch.take(
            np.argsort(-batch["days"].value_lengths().to_numpy(), kind="stable")
        )
        for start in range(0, batch.num_rows, _SERIES_PER_FIT):
            yield _fit(longest_first.slice(start, _SERIES_PER_FIT), min_returns)


def _fit(series: pa.RecordBatch, min_returns: int) -> pa.RecordBatch:
    points = flatten_series(series)
    lengths = np.bincount(points.owner)
    ends = np.cumsum(lengths)
    sq_residuals = (
        points.value - (np.bincount(points.owner, points.value) / lengths)[points.owner]
    ) ** 2
    has_variance = np.minimum.reduceat(
        points.value, ends - lengths
    ) < np.maximum.reduceat(points.value, ends - lengths)
    variance = np.where(
        has_variance, np.bincount(points.owner, sq_residuals) / lengths, 0.0
    )

    scaled_sq_residuals = np.zeros((lengths[0], points.n_series))
    time_indices = np.arange(len(sq_residuals)) - (ends - lengths)[points.owner]
    scaled_sq_residuals[time_indices, points.owner] = (
        sq_residuals / np.where(has_variance, variance, 1.0)[points.owner]
    )

    series_indices = np.arange(points.n_series)
    candidates = np.broadcast_to(_INITIAL_GRID, (points.n_series, *_INITIAL_GRID.shape))
    for step_size in (*_STEP_SIZES, 0.0):
        alpha, beta, loss, variance_ratio = _evaluate_params(
            scaled_sq_residuals, lengths, candidates
        )
        best = series_indices, loss.argmin(axis=1)
        candidates = candidates[best][:, None, :] + step_size * _NEIGHBOUR_OFFSETS

    # Squared residuals are scaled by the variance, so the constant-variance loss equals the series length.
    gain = (lengths - loss[best]) / 2
    use_garch = has_variance & (lengths >= min_returns) & (gain > 0)
    return pa.record_batch(
        {
            "symbol": series["symbol"],
            "n_returns": lengths,
            "last_day": points.day[ends - 1],
            "variance": variance,
            "alpha": np.where(use_garch, alpha[best], 0.0),
            "beta": np.where(use_garch, beta[best], 0.0),
            "ratio": np.where(use_garch, variance_ratio[best], 1.0),
            "gain": np.where(use_garch, gain, 0.0),
        }
    )


def _evaluate_params(
    scaled_sq_residuals: np.ndarray, lengths: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return alpha, beta, twice the negative log-likelihood and next-day variance per series and candidate."""
    persistence, alpha_share = np.moveaxis(1 / (1 + np.exp(-candidates)), -1, 0)
    alpha = persistence * alpha_share
    beta = persistence * (1 - alpha_share)
    omega = 1 - persistence
    variance = np.ones_like(alpha)
    loss = np.zeros_like(alpha)
    active_counts = np.searchsorted(-lengths, -np.arange(len(scaled_sq_residuals)))
    for step_values, n in zip(scaled_sq_residuals, active_counts):
        sq_residual = step_values[:n, None]
        loss[:n] += np.log(variance[:n]) + sq_residual / variance[:n]
        variance[:n] = omega[:n] + alpha[:n] * sq_residual + beta[:n] * variance[:n]
    return alpha, beta, loss, variance
