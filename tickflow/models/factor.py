"""Single-factor model: the first principal component of all stocks' standardised returns.

The loadings are the leading right singular vector of the days-by-stocks matrix ``Z``. The solver
works in the day dimension, which is bounded by the calendar: each task multiplies a few vectors
of that length by its stocks' contribution to ``Z Z'``. No single process holds a vector over all
stocks, let alone a stocks-by-stocks matrix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_samp,
    try_divide,
)

from tickflow.operators.panels import align_to_calendar, flatten_series, return_series
from tickflow.session import pin

_BLOCK_WIDTH = 32
# Stop when an iteration's relative gain in explained variation falls below this tolerance.
_CONVERGENCE_TOLERANCE = 1e-5
_SERIES_PER_PRODUCT = 2048


def fit_common_factor(
    returns: DataFrame, min_returns: int = 30, seed: int = 0
) -> DataFrame:
    """Return each stock's factor ``loading`` and the factor's explained variance ratio.

    Stocks with constant returns or fewer than ``min_returns`` returns are excluded. The loadings
    have unit L2 norm and a non-negative sum.
    """
    daily_return = col("daily_return")
    symbol_window = Window.partitionBy("symbol")
    has_variance = F.min(daily_return).over(symbol_window) < F.max(daily_return).over(
        symbol_window
    )
    is_eligible = has_variance & (
        count(daily_return).over(symbol_window) >= min_returns
    )
    z_score = try_divide(
        daily_return - avg(daily_return).over(symbol_window),
        stddev_samp(daily_return).over(symbol_window),
    )
    z_scores = returns.withColumns(
        {"usable": is_eligible, "daily_return": z_score}
    ).filter("usable")
    series = pin(return_series(z_scores))

    points = series.select(inline(arrays_zip("days", "returns")))
    daily_totals = sorted(
        points.groupBy("days")
        .agg(F.sum("returns"), F.sum(col("returns") ** 2))
        .collect()
    )
    calendar, sums, sums_of_squares = np.array(daily_totals).reshape(-1, 3).T
    weights, explained = (
        _compute_leading_component(series, calendar, sums, seed)
        if daily_totals
        else (sums, 0.0)
    )
    weights = weights if weights @ sums >= 0 else -weights

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = flatten_series(batch)
            loading = np.bincount(
                points.owner,
                points.value * weights[np.searchsorted(calendar, points.day)],
            )
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"],
                    "n_returns": np.bincount(points.owner),
                    "loading": loading,
                }
            )

    explained_share = float(explained / sums_of_squares.sum()) if daily_totals else 0.0
    loadings = series.mapInArrow(
        compute_loadings, "symbol string, n_returns bigint, loading double"
    )
    return loadings.withColumn("explained_share", lit(explained_share))


def _compute_leading_component(
    series: DataFrame, calendar: np.ndarray, initial_vector: np.ndarray, seed: int
) -> tuple[np.ndarray, float]:
    """Return day weights ``w`` such that ``Z' w`` gives the optimal unit loadings, and the explained sum of squares.

    Uses block Lanczos: each iteration extends an orthonormal basis with ``Z Z'`` times the latest block.
    ``initial_vector``, the equal-weighted market, is usually close to the solution already. The loop
    always terminates, because a basis that spans the calendar gives the exact solution.
    """
    random_vectors = np.random.default_rng(seed).standard_normal(
        (len(calendar), _BLOCK_WIDTH - 1)
    )
    block = np.linalg.qr(np.column_stack([initial_vector, random_vectors]))[0]
    basis = products = np.empty((len(calendar), 0))
    explained = 0.0
    while True:
        block_product = _gram_product(series, calendar, block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, block_product])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        coefficients = eigenvectors[:, -1] / np.sqrt(eigenvalues[-1])
        explained, prev_explained = (
            float(np.sum((products @ coefficients) ** 2)),
            explained,
        )
        block = np.linalg.qr(np.hstack([basis, block_product]))[0][:, basis.shape[1] :]
        if (
            explained - prev_explained <= _CONVERGENCE_TOLERANCE * explained
            or block.size == 0
        ):
            return basis @ coefficients, explained


def _gram_product(
    series: DataFrame, calendar: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Compute ``Z Z' block`` by summing the partitions' partial products per day in Spark."""

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(block)
        for batch in batches:
            for start in range(0, batch.num_rows, _SERIES_PER_PRODUCT):
                z_scores = align_to_calendar(
                    flatten_series(batch.slice(start, _SERIES_PER_PRODUCT)), calendar
                )[0]
                total += z_scores.T @ (z_scores @ block)
        yield pa.record_batch(
            [np.arange(len(calendar)), *np.ascontiguousarray(total.T)],
            ["day_no", *column_names],
        )

    column_names = [f"v{index}" for index in range(block.shape[1])]
    partial_products = series.mapInArrow(
        compute_partial_product,
        ", ".join(["day_no bigint", *[f"{name} double" for name in column_names]]),
    )
    totals = (
        partial_products.groupBy("day_no")
        .sum(*column_names)
        .toArrow()
        .sort_by("day_no")
    )
    return np.column_stack([column.to_numpy() for column in totals.columns[1:]])
