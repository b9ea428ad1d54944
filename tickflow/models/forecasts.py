"""Autoregressive volatility and volume forecasts, evaluated on a chronological train/test split.

Both are heterogeneous autoregressive (HAR) models (Corsi, 2009): one linear model pooled across
all stocks, with a measure's short and long trailing statistics as features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    greatest,
    lead,
    lit,
    log1p,
    row_number,
    sqrt,
    stddev_samp,
)

from tickflow.operators.series import symbol_date_window, daily_returns, trailing_window
from tickflow.session import pin

_SHORT, _LONG = 7, 30


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: dict[str, float]
    n_trained: int

    def predict(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )


@dataclass(frozen=True)
class Forecast:
    """A fitted model and its test-set predictions.

    ``rows`` holds the test examples with their ``actual`` and ``forecast`` values.
    ``naive`` names the feature used as the baseline forecast.
    """

    rows: DataFrame
    model: LinearModel
    naive: str

    def errors(self) -> DataFrame:
        """Return one row with the test-set RMSE of the model and of the naive baseline."""

        def rmse(prediction_column: str) -> Column:
            return sqrt(avg((col(prediction_column) - col("actual")) ** 2))

        return self.rows.agg(
            lit(self.model.n_trained).cast("bigint").alias("n_trained"),
            F.count("actual").alias("n_tested"),
            rmse("forecast").alias("rmse"),
            rmse(self.naive).alias("naive_rmse"),
        )


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], label: str, fallback_feature: str
) -> LinearModel:
    """Fit ordinary least squares with an intercept, computing means and covariances in a single pass.

    Constant or collinear features get the minimum-norm solution. With no training examples, the
    model predicts the value of ``fallback_feature``.
    """
    columns = [*features, label]
    count, means, covariances = examples.agg(
        F.count("*"),
        array(*[avg(name) for name in columns]),
        array(
            *[
                array(*[covar_pop(feature, name) for name in columns])
                for feature in features
            ]
        ),
    ).first()
    if count == 0:
        return LinearModel(0.0, {fallback_feature: 1.0}, 0)
    covariances = np.array(covariances)
    weights = np.linalg.lstsq(covariances[:, :-1], covariances[:, -1], rcond=1e-12)[0]
    return LinearModel(
        float(means[-1] - weights @ means[:-1]),
        dict(zip(features, weights.tolist())),
        count,
    )


def _train_and_test(
    examples: DataFrame, features: Sequence[str], baseline_feature: str, split: date
) -> Forecast:
    """Train on examples whose label is known before ``split``, and forecast those dated on or after it."""
    examples = pin(
        examples.select("symbol", "trade_date", *features, "actual", "known_on")
    )
    model = fit_least_squares(
        examples.filter(col("known_on") < lit(split)),
        features,
        "actual",
        baseline_feature,
    )
    test_examples = examples.filter(col("trade_date") >= lit(split)).drop("known_on")
    return Forecast(
        test_examples.withColumn("forecast", greatest(model.predict(), lit(0.0))),
        model,
        baseline_feature,
    )


def forecast_volatility(bars: DataFrame, split: date) -> Forecast:
    """Forecast the standard deviation of a stock's next 7 returns from that of its last 7 and last 30."""
    rolling_stats = daily_returns(bars).withColumns(
        {
            "past_7": stddev_samp("daily_return").over(trailing_window(_SHORT)),
            "past_30": stddev_samp("daily_return").over(trailing_window(_LONG)),
            "bar_no": row_number().over(symbol_date_window()),
        }
    )
    examples = rolling_stats.withColumns(
        {
            "actual": lead("past_7", _SHORT).over(symbol_date_window()),
            "known_on": lead("trade_date", _SHORT).over(symbol_date_window()),
        }
    )
    return _train_and_test(
        examples.filter(col("bar_no") > _LONG), ["past_7", "past_30"], "past_30", split
    )


def forecast_volume(bars: DataFrame, split: date) -> Forecast:
    """Forecast a stock's log volume on its next trading day from the current value and its 7- and 30-bar means."""
    examples = bars.withColumn(
        "log_volume", log1p(greatest("volume", lit(0)))
    ).withColumns(
        {
            "mean_7": avg("log_volume").over(trailing_window(_SHORT)),
            "mean_30": avg("log_volume").over(trailing_window(_LONG)),
            "actual": lead("log_volume").over(symbol_date_window()),
            "known_on": lead("trade_date").over(symbol_date_window()),
            "bar_no": row_number().over(symbol_date_window()),
        }
    )
    features = ["log_volume", "mean_7", "mean_30"]
    return _train_and_test(
        examples.filter(col("bar_no") >= _LONG), features, "log_volume", split
    )
