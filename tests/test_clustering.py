import numpy as np
import pytest

from tabulearn.plans import clustering, topics
from tabulearn.plans.features import SEPAL_POINTS_SQL
from tests.compare import assert_same_rows, query, squared_distances
from tests.tables import make_sparse_vector, write_table

CENTRE_COLUMNS = ["centre_length", "centre_width"]


def _load_flowers(data_dir):
    flowers = query(data_dir, f"FROM ({SEPAL_POINTS_SQL}) ORDER BY flower_id")
    return flowers, flowers[["length", "width"]].to_numpy()


def test_kmeans_assigns_nearest_centre_and_converges(spark, filled_dir):
    flowers, points = _load_flowers(filled_dir)
    result = (
        clustering.kmeans_clusters(spark, filled_dir).orderBy("flower_id").toPandas()
    )
    np.testing.assert_array_equal(result.label, flowers.label - 1)
    centres = (
        result[["cluster", *CENTRE_COLUMNS]].drop_duplicates().sort_values("cluster")
    )
    assert list(centres.cluster) == [0, 1, 2]

    distances = squared_distances(points, centres[CENTRE_COLUMNS].to_numpy())
    np.testing.assert_array_equal(result.cluster, distances.argmin(axis=1))
    means = np.array(
        [points[result.cluster == cluster].mean(axis=0) for cluster in range(3)]
    )
    assert ((points - means[result.cluster]) ** 2).sum() >= 0.99 * distances.min(
        axis=1
    ).sum()


def test_convergence_matches_lloyd_iterations_from_initial_centres(spark, filled_dir):
    _, points = _load_flowers(filled_dir)
    history = clustering.kmeans_convergence(spark, filled_dir).toPandas()
    snapshots = {
        limit: rows.sort_values("cluster")
        for limit, rows in history.groupby("iterations")
    }
    assert tuple(snapshots) == clustering.ITERATION_LIMITS

    centres = snapshots[0][CENTRE_COLUMNS].to_numpy()
    converged = False
    assert len(np.unique(centres, axis=0)) == 3
    for limit in range(21):
        distances = squared_distances(points, centres)
        assignments = distances.argmin(axis=1)
        if limit in snapshots:
            np.testing.assert_allclose(snapshots[limit][CENTRE_COLUMNS], centres)
            np.testing.assert_array_equal(
                snapshots[limit].members, np.bincount(assignments)
            )
            costs = np.bincount(assignments, distances.min(axis=1))
            np.testing.assert_allclose(snapshots[limit].cost, costs, atol=1e-12)
        if not converged:
            new_centres = np.array(
                [points[assignments == cluster].mean(axis=0) for cluster in range(3)]
            )
            centres, converged = (
                new_centres,
                np.linalg.norm(new_centres - centres, axis=1).max() <= 1e-4,
            )
    assert (np.diff(history.groupby("iterations").cost.sum()) <= 1e-9).all()


def test_final_iteration_matches_fit_regardless_of_file_layout(
    spark, sample_dir, reordered_dir
):
    final_df = clustering.kmeans_convergence(spark, sample_dir, limits=[20]).drop(
        "iterations"
    )
    assert_same_rows(
        clustering.kmeans_centres(spark, reordered_dir).collect(), final_df.collect()
    )


def test_three_distinct_points_give_three_clusters(spark, tmp_path):
    points = [(0.0, 0.0)] * 500 + [(0.01, 0.0), (1e6, 1e6)]
    write_table(
        tmp_path,
        "flowers",
        [(n, 1.0, make_sparse_vector(*point)) for n, point in enumerate(points)],
    )
    centres = clustering.kmeans_centres(spark, str(tmp_path)).collect()
    assert sorted(row.members for row in centres) == [1, 1, 500]


@pytest.mark.parametrize(
    "job",
    [
        clustering.kmeans_clusters,
        clustering.kmeans_centres,
        clustering.kmeans_convergence,
        topics.article_clusters,
        topics.article_cluster_centres,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_clusters(spark, empty_dir, awkward_dir, job):
    result = job(spark, empty_dir)
    assert result.collect() == []
    assert result.dtypes == job(spark, awkward_dir).dtypes
