"""K-means clustering for low-dimensional numeric data."""

import math
import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulearn.operators.training import NoTrainingRows, repartition_deterministically
from tabulearn.runtime import create_local_table

type Centres = Sequence[Sequence[float]]

# Convergence threshold: fitting stops once no centre moves further than this.
TOLERANCE = 1e-4
# Number of k-means|| initialisation steps for each successive attempt.
INIT_STEPS = (1, 5, 25)


class _Cluster(NamedTuple):
    members: int
    cost: float
    mean: Sequence[float]


def fit_centres(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    k: int,
    seed: int,
    max_iterations: int,
) -> Centres:
    """Fit k cluster centres, or one per distinct point if there are fewer than k.

    The result is independent of input partitioning and row order.
    """
    try:
        repartitioned_df = repartition_deterministically(df.select(key, *columns), key)
    except NoTrainingRows:
        return []
    return _fit(repartitioned_df, columns, k, seed, max_iterations)[0]


def assign(df: DataFrame, columns: Sequence[str], centres: Centres) -> DataFrame:
    """Add the nearest ``cluster`` and its ``squared_distance``, breaking ties by lowest index."""
    distances = F.array(*[_squared_distance(columns, centre) for centre in centres])
    cluster_id = (
        F.array_position("_distances", F.col("squared_distance")).cast("int") - 1
    )
    return (
        df.withColumn("_distances", distances.cast("array<double>"))
        .withColumn("squared_distance", F.array_min("_distances"))
        .withColumn("cluster", cluster_id)
        .drop("_distances")
    )


def track_convergence(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    k: int,
    seed: int,
    iteration_limits: Sequence[int],
) -> DataFrame:
    """Return each cluster's ``centre``, ``members`` and ``cost`` at each iteration limit.

    Shorter fits are prefixes of longer ones, so a single run of Lloyd's algorithm covers all
    limits. One aggregation per iteration evaluates the current centres and computes the next ones.
    """
    schema = (
        "iterations int, cluster int, centre array<double>, members bigint, cost double"
    )
    try:
        repartitioned_df = repartition_deterministically(df.select(key, *columns), key)
    except NoTrainingRows:
        return create_local_table(df.sparkSession, [], schema)
    centres, clusters = _fit(repartitioned_df, columns, k, seed, max_iterations=0)
    rows, converged = [], False
    for iteration in range(max(iteration_limits) + 1):
        if iteration and not converged:
            previous_centres, centres = centres, [cluster.mean for cluster in clusters]
            clusters = _compute_cluster_stats(repartitioned_df, columns, centres)
            converged = max(map(math.dist, previous_centres, centres)) <= TOLERANCE
        if iteration in iteration_limits:
            rows += [
                (
                    iteration,
                    cluster_id,
                    centres[cluster_id],
                    cluster.members,
                    cluster.cost,
                )
                for cluster_id, cluster in enumerate(clusters)
            ]
    return create_local_table(df.sparkSession, rows, schema)


def _fit(
    df: DataFrame, columns: Sequence[str], k: int, seed: int, max_iterations: int
) -> tuple[Centres, list[_Cluster]]:
    """Fit Spark ML k-means and compute cluster statistics, retrying to get k non-empty clusters.

    A single initialisation step can yield fewer than k distinct centres when an outlier or a
    heavily duplicated point dominates the sample. The fit is then retried with more steps. If
    clusters are still missing, the data has fewer than k distinct points.
    """
    features_df = df.select(array_to_vector(F.array(*columns)).alias("features"))
    estimator = KMeans(
        k=k, seed=seed, maxIter=max_iterations, tol=TOLERANCE, solver="row"
    )
    for init_steps in INIT_STEPS:
        model = estimator.setInitSteps(init_steps).fit(features_df)
        centres = [centre.tolist() for centre in model.clusterCenters()]
        clusters = _compute_cluster_stats(df, columns, centres)
        if sum(cluster.members > 0 for cluster in clusters) == k:
            break
    return centres, clusters


def _squared_distance(columns: Sequence[str], centre: Sequence[float]) -> Column:
    diffs = [
        F.col(name) - float(value) for name, value in zip(columns, centre, strict=True)
    ]
    return reduce(operator.add, [diff * diff for diff in diffs])


def _compute_cluster_stats(
    df: DataFrame, columns: Sequence[str], centres: Centres
) -> list[_Cluster]:
    """Compute each cluster's size, cost and mean. An empty cluster uses its centre as its mean."""
    stats_df = (
        assign(df, columns, centres)
        .groupBy("cluster")
        .agg(F.count("*"), F.sum("squared_distance"), F.array(*map(F.avg, columns)))
    )
    stats_by_cluster = {
        cluster_id: _Cluster(*stats) for cluster_id, *stats in stats_df.collect()
    }
    return [
        stats_by_cluster.get(cluster_id, _Cluster(0, 0.0, centre))
        for cluster_id, centre in enumerate(centres)
    ]
