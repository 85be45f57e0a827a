"""Jobs that cluster the flowers on their sepal length and width."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulearn.artifacts import save_artifacts
from tabulearn.operators import kmeans
from tabulearn.operators.examples import (
    SEPAL_FEATURES,
    select_sepal_points,
    with_zero_based_label,
)
from tabulearn.operators.scoring import score_flowers
from tabulearn.plans.features import SEPAL_POINTS_SQL
from tabulearn.sources.tables import read_flowers

# (length, width) of each cluster centre, used to assign clusters without fitting.
DEFAULT_CENTRES = ((-0.5, 0.5), (0.0, -0.25), (0.5, 0.5))
# Iteration counts at which convergence is reported.
ITERATION_LIMITS = (0, 2, 4, 7, 10, 20)


def kmeans_clusters(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    seed: int = 5,
    max_iterations: int = 20,
    artifact_dir: str | None = None,
) -> DataFrame:
    """Fit k-means and return each flower's label, cluster and cluster centre.

    Artifact: the ``centres``, which ``kmeans_assign`` can apply to new data.
    """
    clustered = _fit_and_assign(spark, data_dir, k, seed, max_iterations)
    if artifact_dir:
        save_artifacts(artifact_dir, centres=_summarize_clusters(clustered))
    return with_zero_based_label(clustered).select(
        "flower_id", "label", "cluster", *_centre_columns()
    )


def kmeans_centres(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    seed: int = 5,
    max_iterations: int = 20,
) -> DataFrame:
    """Fit k-means and report each cluster's centre, size and cost (sum of squared distances)."""
    return _summarize_clusters(
        _fit_and_assign(spark, data_dir, k, seed, max_iterations)
    )


def kmeans_assign(
    spark: SparkSession, data_dir: str, centres: kmeans.Centres | str = DEFAULT_CENTRES
) -> DataFrame:
    """Assign every flower to the nearest of the given (length, width) centres, without fitting.

    ``centres`` can also be the path to the table saved by ``kmeans_clusters``.
    """
    if isinstance(centres, str):
        scored = score_flowers(
            select_sepal_points(read_flowers(spark, data_dir)), centres
        )
        return scored.select("flower_id", "cluster", "squared_distance")
    assigned = kmeans.assign(
        select_sepal_points(read_flowers(spark, data_dir)), SEPAL_FEATURES, centres
    )
    return assigned.select("flower_id", "cluster", "squared_distance")


def kmeans_convergence(
    spark: SparkSession,
    data_dir: str,
    k: int = 3,
    seed: int = 5,
    limits: Sequence[int] = ITERATION_LIMITS,
) -> DataFrame:
    """Report the centres and their cost at each iteration limit, from the same initial centres."""
    points = select_sepal_points(read_flowers(spark, data_dir))
    history = kmeans.track_convergence(
        points, "flower_id", SEPAL_FEATURES, k, seed, limits
    )
    return history.select(
        "iterations", "cluster", *_centre_columns(), "members", "cost"
    )


def _fit_and_assign(
    spark: SparkSession, data_dir: str, k: int, seed: int, max_iterations: int
) -> DataFrame:
    points = select_sepal_points(read_flowers(spark, data_dir))
    centres = kmeans.fit_centres(
        points, "flower_id", SEPAL_FEATURES, k, seed, max_iterations
    )
    assigned = kmeans.assign(points, SEPAL_FEATURES, centres)
    centre = F.lit(centres).cast("array<array<double>>")[F.col("cluster")]
    return assigned.withColumn("centre", centre)


def _summarize_clusters(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy("cluster", *_centre_columns()).agg(
        F.count("*").alias("members"), F.sum("squared_distance").alias("cost")
    )


def _centre_columns() -> list[Column]:
    return [
        F.col("centre")[0].alias("centre_length"),
        F.col("centre")[1].alias("centre_width"),
    ]


# DuckDB reference query that the tests use to verify the job result.

NEAREST_CENTRE_SQL = f"""
SELECT flower_id, (list_position(distances, list_min(distances)) - 1)::INT AS cluster,
       list_min(distances) AS squared_distance
FROM (
    SELECT flower_id,
           [(length - centre[1]) ** 2 + (width - centre[2]) ** 2
            FOR centre IN [[-0.5, 0.5], [0, -0.25], [0.5, 0.5]]] AS distances
    FROM ({SEPAL_POINTS_SQL})
)
"""
