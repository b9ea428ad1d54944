"""Jobs that compare stocks with each other and with their markets."""

from pyspark.sql import DataFrame, SparkSession

from tickflow.jobs.inputs import load_bars, load_returns
from tickflow.operators import all_pairs, cross_section, pairs, similar_pairs
from tickflow.operators.cleaning import valid_bars
from tickflow.sources.datasets import read_dataset


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return cross_section.top_movers(load_bars(spark, data_dir))


def rebased_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase prices to 100 at the start of each year and rank stocks daily."""
    return cross_section.rebased_performance(load_bars(spark, data_dir))


def average_volume_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average daily volume and most traded stock per market and period."""
    return cross_section.market_volumes(
        load_bars(spark, data_dir), read_dataset(spark, data_dir, "listings")
    )


def market_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each market by day: advancers, decliners, typical return and an equal-weight index."""
    return cross_section.market_summary(
        load_bars(spark, data_dir), read_dataset(spark, data_dir, "listings")
    )


def beta_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's beta and goodness of fit against the returns of the rest of its market."""
    return cross_section.market_betas(
        load_bars(spark, data_dir), read_dataset(spark, data_dir, "listings")
    )


def compare_listed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overlapping trading days and return correlation for each requested pair."""
    return pairs.compare_pairs(
        load_returns(spark, data_dir), read_dataset(spark, data_dir, "symbol_pairs")
    )


def rolling_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each requested pair's daily rolling correlation over its last 30 overlapping days."""
    return pairs.rolling_correlation(
        load_returns(spark, data_dir), read_dataset(spark, data_dir, "symbol_pairs")
    )


def compare_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs with at least 60 overlapping days and an absolute correlation of 0.5 or more."""
    return all_pairs.find_correlated_pairs(load_returns(spark, data_dir))


def most_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's top five peers by return correlation."""
    return all_pairs.find_closest_peers(load_returns(spark, data_dir))


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of stocks linked by correlations of 0.7 or more."""
    symbols_df = (
        valid_bars(read_dataset(spark, data_dir, "daily_bars"))
        .select("symbol")
        .distinct()
    )
    return all_pairs.find_correlation_groups(symbols_df, load_returns(spark, data_dir))


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use LSH to find nearly all pairs with a correlation of 0.8 or more when an exact search is too costly."""
    return similar_pairs.find_correlated_pairs_lsh(load_returns(spark, data_dir))
