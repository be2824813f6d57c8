"""Compare funds by their return profiles over the last twelve full months.

A fund's profile is its twelve monthly returns, standardized to zero mean and unit variance. Funds
with a missing month or constant returns are excluded.
"""

from __future__ import annotations

import math
from datetime import date
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    covar_pop,
    lit,
    posexplode,
    signum,
    size,
    sort_array,
    sqrt,
    transform,
    zip_with,
)

from fundgauge.functions.dates import month_start
from fundgauge.operators.neighbours import find_nearest_neighbours
from fundgauge.plans.monthly import build_fund_histories, load_returns
from fundgauge.session import checkpoint_dataframe, run_concurrently
from fundgauge.settings import AS_OF

PROFILE_MONTHS = 12
NUM_PEERS = 5
NUM_STYLES = 6
NUM_FACTORS = 3

# K-means can converge to a poor local optimum, so run it with several seeds and keep the best fit.
KMEANS_STARTS = 4
MAX_KMEANS_STARTS = 40

# Explained variance ratios and differences between loadings below this are floating-point noise.
_EPSILON = 1e-9


def profile_month(today: date, offset: Column | int) -> Column:
    """Return the month at a zero-based ``offset`` in the profile window as of ``today``."""
    return add_months(month_start(lit(today)), offset - PROFILE_MONTHS)


def build_return_profiles(monthly: DataFrame, today: date) -> DataFrame:
    """Build each fund's ``profile``. Mathematically equal profiles yield identical arrays."""
    start = profile_month(today, 0)
    end = profile_month(today, PROFILE_MONTHS - 1)
    return_bps = (col("nominal_return") * 10_000).cast("double").alias("points")
    histories = build_fund_histories(
        monthly.filter(col("report_month").between(start, end)), return_bps
    )
    # Deviations in basis points, scaled by twelve, are integers, so their squares are exact.
    deviations = transform(
        "history.points", lambda x: x * PROFILE_MONTHS - col("total")
    )
    profile = transform(
        "deviations",
        lambda x: signum(x) * sqrt(x * x * PROFILE_MONTHS / col("squares")),
    )
    return (
        histories.filter(size("history") == PROFILE_MONTHS)
        .filter(array_min("history.points") < array_max("history.points"))
        .withColumn(
            "total", aggregate("history.points", lit(0.0), lambda acc, x: acc + x)
        )
        .withColumn("deviations", deviations)
        .withColumn("squares", _sum_of_squares(col("deviations")))
        .select("fund_ticker", profile.alias("profile"))
    )


def find_nearest_peers(profiles: DataFrame, num_peers: int = NUM_PEERS) -> DataFrame:
    """Find each fund's most correlated peers. The search is approximate; correlations are exact."""
    unit_vector = transform("profile", lambda x: x / math.sqrt(PROFILE_MONTHS))
    vectors = checkpoint_dataframe(
        profiles.select(col("fund_ticker").alias("key"), unit_vector.alias("vector"))
    )
    peers = find_nearest_neighbours(vectors, num_peers)
    return peers.toDF("fund_ticker", "place", "peer_ticker", "correlation")


def cluster_profiles(profiles: DataFrame, num_clusters: int = NUM_STYLES) -> DataFrame:
    """Return each fund's k-means ``cluster_id`` and its ``distance`` from the cluster centroid."""
    profiles = checkpoint_dataframe(profiles)
    profile_counts = checkpoint_dataframe(
        profiles.groupBy("profile").agg(count("*").alias("funds"))
    )
    if profile_counts.count() <= num_clusters:
        distinct_profiles = profile_counts.agg(
            sort_array(collect_list("profile"))
        ).scalar()
        profile_index = (
            array_position(distinct_profiles, col("profile")).cast("int") - 1
        )
        assigned = profiles.withColumn("cluster_id", profile_index)
    else:
        features = array_to_vector("profile")
        model = _fit_best_kmeans(
            profile_counts.withColumn("features", features), num_clusters
        )
        assigned = model.transform(profiles.withColumn("features", features))

    mean = array(*(avg(col("profile")[month]) for month in range(PROFILE_MONTHS)))
    centroids = assigned.groupBy("cluster_id").agg(mean.alias("centre"))
    distance = sqrt(_sum_of_squares(zip_with("profile", "centre", lambda x, y: x - y)))
    return assigned.join(broadcast(centroids), "cluster_id").select(
        "fund_ticker", "cluster_id", distance.alias("distance")
    )


def compute_principal_components(
    profiles: DataFrame, today: date, num_factors: int = NUM_FACTORS
) -> DataFrame:
    """Compute the top principal components of the profiles, one ``loading`` per factor and month.

    Only the aggregated 12x12 covariance matrix is collected to the driver. Each factor's sign is
    chosen so that its largest-magnitude loading is positive, with ties broken by earliest month.
    """
    covariance_entries = (
        profiles.select("profile", posexplode("profile").alias("row", "x"))
        .select("row", "x", posexplode("profile").alias("column", "y"))
        .groupBy("row", "column")
        .agg(covar_pop("x", "y"))
    )
    covariance = np.zeros((PROFILE_MONTHS, PROFILE_MONTHS))
    for row, column, value in covariance_entries.collect():
        covariance[row, column] = value

    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    total_variance = covariance.trace()
    factors = []
    for variance, component in zip(
        eigenvalues[::-1][:num_factors], eigenvectors.T[::-1]
    ):
        if total_variance > _EPSILON**2 and variance / total_variance >= _EPSILON:
            max_index = np.argmax(
                np.abs(component) >= np.abs(component).max() - _EPSILON
            )
            loadings = component * np.sign(component[max_index])
            factors.append(
                (len(factors) + 1, loadings.tolist(), float(variance / total_variance))
            )

    schema = "factor_no int, loadings array<double>, variance_share double"
    return (
        profiles.sparkSession.createDataFrame(factors, schema)
        .select("*", posexplode("loadings").alias("offset", "loading"))
        .withColumn("report_month", profile_month(today, col("offset")))
        .select("factor_no", "report_month", "loading", "variance_share")
    )


def similar_funds(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Find each fund's five most correlated peers over the last twelve monthly returns.

    Returns one row per fund and peer rank, for suggesting substitutes. The correlations are exact,
    but the approximate search may miss a slightly better peer.
    """
    return find_nearest_peers(
        build_return_profiles(load_returns(spark, data_dir), today)
    )


def fund_clusters(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Cluster funds into six styles by their twelve-month return profiles.

    Returns one row per fund with a profile. A large ``distance`` means that no style fits well.
    """
    return cluster_profiles(build_return_profiles(load_returns(spark, data_dir), today))


def return_factors(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Extract the top three principal components of funds' twelve-month return profiles.

    Returns one row per factor and month. ``variance_share`` is the fraction of the variance across
    funds that the factor explains.
    """
    return compute_principal_components(
        build_return_profiles(load_returns(spark, data_dir), today), today
    )


def _sum_of_squares(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x * x)


def _fit_best_kmeans(profile_counts: DataFrame, num_clusters: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel | None:
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3)
        model = (
            kmeans.setWeightCol("funds")
            .setPredictionCol("cluster_id")
            .fit(profile_counts)
        )
        return model if all(model.summary.clusterSizes) else None

    for first_seed in range(0, MAX_KMEANS_STARTS, KMEANS_STARTS):
        fit_jobs = (
            partial(fit, first_seed + offset) for offset in range(KMEANS_STARTS)
        )
        if models := [
            model
            for model in run_concurrently(profile_counts.sparkSession, *fit_jobs)
            if model
        ]:
            return min(models, key=lambda model: model.summary.trainingCost)
    raise RuntimeError(
        f"k-means left a cluster empty in each of {MAX_KMEANS_STARTS} starts"
    )
