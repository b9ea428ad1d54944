"""K-means clustering of stocks by volatility and volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    expr,
    floor,
    greatest,
    ifnull,
    lit,
    log1p,
    struct,
    try_divide,
    var_pop,
    when,
)

from tickflow.functions.stats import sample_stddev
from tickflow.operators.ranking import magnitude_band, cumulative_value_counts
from tickflow.operators.series import daily_returns
from tickflow.session import pin

FEATURES = ("volatility", "log_volume")

Point = tuple[float, ...]

# The fit has converged when at most this fraction of stocks is closer to another cluster's centroid.
_CONVERGENCE_FRACTION = 0.005


def build_risk_profiles(bars: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute the sample standard deviation of returns and log mean volume per symbol with enough returns."""
    return (
        daily_returns(bars)
        .groupBy("symbol")
        .agg(
            count("daily_return").alias("n_returns"),
            sample_stddev("daily_return").alias("volatility"),
            log1p(greatest(avg("volume"), lit(0.0))).alias("log_volume"),
        )
        .filter(col("n_returns") >= min_returns)
        .drop("n_returns")
    )


def assign_risk_clusters(
    profiles: DataFrame, k: int = 4, max_passes: int = 1000
) -> DataFrame:
    """Add a ``cluster`` column, numbered from 1 in ascending order of mean volatility.

    Features are scaled to unit variance. Centroids are initialized from equal-sized volatility
    buckets, so the fit is deterministic and never worse than those buckets. An empty cluster is
    reseeded at the stock farthest from its centroid. Each iteration runs one aggregation. Raises
    ``RuntimeError`` if the fit hasn't converged after ``max_passes`` iterations.
    """
    profiles = pin(profiles)
    inverse_variances = [
        when(F.min(name) < F.max(name), try_divide(lit(1), var_pop(name)))
        for name in FEATURES
    ]
    n_symbols, *weights = profiles.agg(
        count("*"), *[ifnull(weight, lit(0.0)) for weight in inverse_variances]
    ).first()
    if n_symbols == 0:
        return profiles.withColumn("cluster", lit(1))

    centroids = _initial_centroids(profiles, k)
    assignment = lit(0)
    for _ in range(max_passes):
        nearest = _nearest_centroid(centroids, weights)
        summaries = _summarise_clusters(profiles, nearest, assignment)
        reseed_candidates = [
            summary.farthest for summary in summaries if summary.divisible
        ]
        needs_reseed = len(summaries) < k and bool(reseed_candidates)
        # Keep the previous assignment once its centroids would reassign almost no stocks.
        if (
            not needs_reseed
            and sum(summary.n_moved for summary in summaries)
            <= _CONVERGENCE_FRACTION * n_symbols
        ):
            return profiles.withColumn("cluster", assignment)
        summaries.sort(key=lambda summary: summary.centre)
        assignment = create_map(
            *[
                lit(n)
                for rank, summary in enumerate(summaries, 1)
                for n in (summary.cluster, rank)
            ]
        )[nearest["cluster"]]
        centroids = [tuple(summary.centre) for summary in summaries] + (
            [max(reseed_candidates)[1:]] if needs_reseed else []
        )
    raise RuntimeError(f"The clusters have not settled after {max_passes} passes.")


def _initial_centroids(profiles: DataFrame, k: int) -> list[Point]:
    """Return the means of ``k`` equal-sized volatility buckets. As with ``ntile``, larger buckets come first."""
    single_group = profiles.withColumn("all", lit(0))
    sort_columns = ["volatility", "symbol", "log_volume"]
    ranked = cumulative_value_counts(
        single_group, ["all"], sort_columns, magnitude_band(col("volatility"))
    )
    position = col("n_before")
    base_size = floor(col("n_total") / k)
    n_large = col("n_total") % k
    in_large_bucket = position < n_large * (base_size + 1)
    bucket = when(in_large_bucket, floor(position / (base_size + 1))).otherwise(
        floor((position - n_large) / base_size)
    )
    means = ranked.groupBy(bucket.alias("band")).agg(*map(avg, FEATURES)).drop("band")
    return sorted(map(tuple, means.collect()))


def _nearest_centroid(centroids: Sequence[Point], weights: Sequence[float]) -> Column:
    """Return a struct of the nearest centroid's squared distance (``gap``) and 1-based index (``cluster``)."""

    def squared_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"{w!r}D * pow({name} - {c!r}D, 2)"
            for name, w, c in zip(FEATURES, weights, centroid)
        )

    candidates = [
        f"named_struct('gap', {squared_distance_sql(centroid)}, 'cluster', {cluster_id})"
        for cluster_id, centroid in enumerate(centroids, 1)
    ]
    return expr(f"array_min(array({', '.join(candidates)}))")


def _summarise_clusters(
    profiles: DataFrame, nearest: Column, assignment: Column
) -> list:
    point = struct(*FEATURES)
    return (
        profiles.withColumns({"nearest": nearest, "assigned": assignment})
        .groupBy(col("nearest.cluster"))
        .agg(
            struct(*map(avg, FEATURES)).alias("centre"),
            count_if(col("nearest.cluster") != col("assigned")).alias("n_moved"),
            F.max(struct("nearest.gap", *FEATURES)).alias("farthest"),
            (F.min(point) < F.max(point)).alias("divisible"),
        )
        .collect()
    )
