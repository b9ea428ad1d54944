"""Jobs that fit models to daily bars."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickflow.jobs.inputs import TEST_FROM, load_bars, load_returns
from tickflow.models import anomalies, clusters, factor, forecasts, garch
from tickflow.operators.cleaning import BAR_KEY, clean_ticks
from tickflow.operators.intraday import local_daily_ohlcv
from tickflow.plans.lake import Lake
from tickflow.sources.datasets import read_dataset

log = logging.getLogger(__name__)


def _report_errors(
    forecast: forecasts.Forecast, model_name: str, lake: Lake | None
) -> None:
    report = (
        lake or Lake.scratch(forecast.rows.sparkSession, f"{model_name}-forecast")
    )["reports.forecast_errors"]
    report.replace_partitions(forecast.errors().withColumn("model", lit(model_name)))
    log.info(
        "The %s forecast is %s; its errors on the later dates are in %s",
        model_name,
        forecast.model,
        report.path,
    )


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    split: date = TEST_FROM,
) -> DataFrame:
    """Forecast each symbol's volatility over the next seven bars; train before ``split`` and test on the rest."""
    forecast = forecasts.forecast_volatility(load_bars(spark, data_dir), split)
    _report_errors(forecast, "volatility", lake)
    return forecast.rows


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    split: date = TEST_FROM,
) -> DataFrame:
    """Forecast each symbol's log volume for the next trading day; train before ``split`` and test on the rest."""
    forecast = forecasts.forecast_volume(load_bars(spark, data_dir), split)
    _report_errors(forecast, "volume", lake)
    return forecast.rows.select(*BAR_KEY, "log_volume", "actual", "forecast")


def symbol_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four groups by volatility and volume for peer comparison."""
    return clusters.assign_risk_clusters(
        clusters.build_risk_profiles(load_bars(spark, data_dir))
    )


def common_return_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's loading on the single factor that best explains returns across all symbols."""
    return factor.fit_common_factor(load_returns(spark, data_dir))


def volatility_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and estimate its long-run and next-day volatility."""
    return garch.fit_garch(load_returns(spark, data_dir))


def unusual_trading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bar by how far its return, range, volume and trade count deviate from the symbol's baseline."""
    ticks, listings, markets = (
        read_dataset(spark, data_dir, name) for name in ("ticks", "listings", "markets")
    )
    trade_counts = local_daily_ohlcv(clean_ticks(ticks), listings, markets).select(
        *BAR_KEY, "n_ticks"
    )
    return anomalies.score_trading_anomalies(load_bars(spark, data_dir), trade_counts)
