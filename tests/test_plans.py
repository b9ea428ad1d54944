"""Tests for the physical plan properties that keep jobs efficient on large and skewed input."""

import re

import pytest

from tests.support import data_dir
from tickflow.cli import JOBS
from tickflow.jobs import inputs
from tickflow.operators import series
from tickflow.plans.feeds import API
from tickflow.session import with_settings

RELATIONAL_JOBS = (
    "daily_ohlcv_local_time",
    "tick_price_spikes",
    "quote_tick_asof_check",
    "reconcile_ticks_with_bars",
    "reconcile_csv_with_json",
    "rolling_pair_correlation",
    "market_daily_summary",
    "rebased_performance",
    "missing_trading_days",
    "api_quota_usage",
    "bar_version_history",
)


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's plan with auto-broadcast disabled to simulate large tables."""

    def explain(df, mode="simple"):
        with with_settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.maxMetadataStringLength": "999",
            },
        ):
            df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, plan_of):
    plan = plan_of(inputs.load_returns(spark, data_dir("sf0.001")))
    assert re.search(r"PushedFilters: .*GreaterThan\(close,0", plan)
    assert not re.search(r"ReadSchema: .*(open|high|low|feed):", plan)


def test_partial_deduplication_precedes_shuffle_and_metrics_share_one_shuffle(
    spark, plan_of
):
    plan = plan_of(
        series.moving_averages(
            series.daily_volatility(inputs.load_bars(spark, data_dir("sf0.001")))
        )
    )
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)
    assert count_shuffles(plan) == 2


def test_ohlcv_uses_partial_aggregation_before_shuffle(spark, plan_of):
    plan = plan_of(JOBS["daily_ohlcv_from_ticks"](spark, data_dir("sf0.001")))
    assert re.search(r"Exchange .*\n.*HashAggregate.*partial_min_by", plan)


def test_payload_is_parsed_once_regardless_of_filters(spark, plan_of):
    plan = plan_of(
        API.valid(
            API.records(inputs.load_raw_feed(spark, data_dir("sf0.001"), "api"))
        ).select("symbol", "price")
    )
    assert plan.count("from_json(StructField(framed") == 1


@pytest.mark.parametrize("name", RELATIONAL_JOBS)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, plan_of, name):
    plan = plan_of(JOBS[name](spark, data_dir("sf0.001")))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InArrow|InPandas", plan
    )
