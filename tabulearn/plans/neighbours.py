"""Jobs for k-nearest-neighbour (kNN) search and classification.

Distances are Euclidean. Distance ties go to the smaller id, and vote ties to the smaller label.
"""

import math
from collections.abc import Callable, Sequence
from pkgutil import resolve_name
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulearn.artifacts import save_artifacts
from tabulearn.operators import evaluation
from tabulearn.operators.examples import (
    FLOWER_FEATURES,
    SPECIES_LABELS,
    SPECIMEN_FEATURES,
    select_labelled_specimens,
    select_valid_flowers,
    select_valid_specimens,
)
from tabulearn.operators.fan_out import (
    ROWS_PER_SHARD,
    SklearnEstimator,
    cross_validate_by_shard,
    aggregate_accuracy,
)
from tabulearn.operators.features import Standardizer
from tabulearn.operators.neighbours.search import (
    find_approximate_neighbours,
    explode_neighbours,
    find_nearest_neighbours,
)
from tabulearn.operators.neighbours.votes import (
    InMemoryNeighbours,
    accuracy_by_k,
    predict,
)
from tabulearn.operators.splits import (
    TEST,
    separate_train_test,
    split_exactly,
    with_consecutive_parts,
    with_random_parts,
)
from tabulearn.plans.features import MEASURED_FLOWERS_SQL
from tabulearn.runtime import materialize
from tabulearn.sources.tables import read_flowers, read_specimens

_SPECIMEN_COLUMNS = {
    "key": "specimen_id",
    "features": SPECIMEN_FEATURES,
    "label": "target",
}


def knn_join(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the exact k nearest labelled neighbours of each unlabelled specimen."""
    specimens = materialize(select_valid_specimens(read_specimens(spark, data_dir)))
    queries = specimens.filter("target IS NULL")
    candidates = specimens.filter("target IS NOT NULL")
    neighbours = find_nearest_neighbours(queries, candidates, k, **_SPECIMEN_COLUMNS)
    return explode_neighbours(neighbours, "specimen_id").withColumnRenamed(
        "neighbour_label", "neighbour_target"
    )


def approx_knn_join(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find k approximate nearest neighbours of each specimen, excluding self-matches.

    Trades some recall for searching fewer cells.
    """
    specimens = materialize(select_valid_specimens(read_specimens(spark, data_dir)))
    neighbours = find_approximate_neighbours(
        specimens, k, key="specimen_id", features=SPECIMEN_FEATURES
    )
    return explode_neighbours(neighbours, "specimen_id").drop("neighbour_label")


def knn_classify(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    test_share: float = 0.3,
    seed: int = 0,
    artifact_dir: str | None = None,
) -> DataFrame:
    """Hold out an exact fraction of the specimens and classify them by kNN on the training set.

    Artifact: ``test_accuracy``.
    """
    specimens = _load_labelled_specimens(spark, data_dir)
    test, train = separate_train_test(
        split_exactly(specimens, "specimen_id", test_share, seed)
    )
    predictions = predict(
        find_nearest_neighbours(test, train, k, **_SPECIMEN_COLUMNS)
    ).select("specimen_id", "target", F.lit(TEST).alias("split"), "prediction")
    if artifact_dir:
        save_artifacts(artifact_dir, test_accuracy=_compute_test_accuracy(predictions))
    return predictions.unionByName(
        train.drop(*SPECIMEN_FEATURES), allowMissingColumns=True
    )


def knn_test_accuracy(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    test_share: float = 0.3,
    seed: int = 0,
) -> DataFrame:
    """Report the accuracy of ``knn_classify`` on its test set."""
    return _compute_test_accuracy(knn_classify(spark, data_dir, k, test_share, seed))


def knn_sweep(
    spark: SparkSession,
    data_dir: str,
    max_k: int = 10,
    test_share: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Report test accuracy for each k up to ``max_k``, reusing one split and neighbour search."""
    specimens = _load_labelled_specimens(spark, data_dir)
    test, train = separate_train_test(
        split_exactly(specimens, "specimen_id", test_share, seed, math.ceil)
    )
    neighbours = find_nearest_neighbours(test, train, max_k, **_SPECIMEN_COLUMNS)
    return accuracy_by_k(neighbours, "target", range(1, max_k + 1)).drop("is_best")


def knn_cross_validate(
    spark: SparkSession, data_dir: str, k: int = 5, folds: int = 10
) -> DataFrame:
    """Cross-validate over consecutive folds, returning per-fold counts and overall accuracy."""
    neighbours = _search_other_folds(spark, data_dir, k, folds)
    overall_window = Window.partitionBy("k")
    overall_accuracy = F.sum("correct").over(overall_window) / F.sum("total").over(
        overall_window
    )
    fold_metrics = accuracy_by_k(neighbours, "target", [k], by=["fold"])
    return fold_metrics.select(
        "fold", "correct", "total", overall_accuracy.alias("overall_accuracy")
    )


def knn_tune(
    spark: SparkSession, data_dir: str, max_k: int = 10, folds: int = 10
) -> DataFrame:
    """Tune k by cross-validating each value up to ``max_k``, using a single neighbour search."""
    neighbours = _search_other_folds(spark, data_dir, max_k, folds)
    return accuracy_by_k(neighbours, "target", range(1, max_k + 1))


def knn_per_shard(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    shards: int = 5,
    test_share: float = 0.25,
    seed: int = 0,
) -> DataFrame:
    """Train and evaluate a separate classifier per random shard, with no limit on shard size."""
    specimens = _load_labelled_specimens(spark, data_dir)
    sharded = with_random_parts(specimens, "specimen_id", shards, "shard", seed)
    split = split_exactly(
        sharded, "specimen_id", test_share, seed, math.ceil, by="shard"
    )
    test, train = separate_train_test(split)
    neighbours = find_nearest_neighbours(
        test, train, k, within="shard", **_SPECIMEN_COLUMNS
    )
    shard_sizes = sharded.groupBy("shard").agg(F.count("*").alias("shard_rows"))
    shard_metrics = accuracy_by_k(neighbours, "target", [k], by=["shard"])
    return shard_sizes.join(shard_metrics, "shard").select(
        "shard", "shard_rows", "correct", "total"
    )


def knn_label_missing(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Predict missing flower labels from the nearest labelled neighbours, using scaled features."""
    flowers = materialize(select_valid_flowers(read_flowers(spark, data_dir)))
    train = flowers.filter(F.col("label").isin(*SPECIES_LABELS))
    unlabelled = flowers.filter(F.col("label").isNull())
    scaler = Standardizer(
        inputCols=FLOWER_FEATURES, outputCols=FLOWER_FEATURES, withMean=False
    )
    scaler_model = scaler.fit(train)
    neighbours = find_nearest_neighbours(
        scaler_model.transform(unlabelled),
        scaler_model.transform(train),
        k,
        key="flower_id",
        features=FLOWER_FEATURES,
        label="label",
    )
    return predict(neighbours).select(
        "flower_id", F.col("prediction").alias("predicted_label"), "votes"
    )


def user_learner_fan_out(
    spark: SparkSession,
    data_dir: str,
    learner: Callable[[Any], SklearnEstimator] | str = InMemoryNeighbours,
    parameter: str = "k",
    values: Sequence[Any] = range(1, 11),
    folds: int = 4,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Cross-validate a single-node estimator and aggregate accuracy per hyperparameter value.

    ``learner(value)`` must return an object with ``fit`` and ``predict``; the factory can also be
    given as a ``module:name`` string. The default is an in-memory kNN classifier. Tables with more
    than ``rows_per_shard`` rows are split into shards of about that size, each cross-validated
    independently.
    """
    specimens = select_labelled_specimens(read_specimens(spark, data_dir))
    estimator_factory = resolve_name(learner) if isinstance(learner, str) else learner
    values = list(values)
    cv_results = cross_validate_by_shard(
        specimens,
        estimator_factory,
        values,
        folds=folds,
        rows_per_shard=rows_per_shard,
        **_SPECIMEN_COLUMNS,
    )
    return aggregate_accuracy(
        cv_results.withColumn(parameter, F.lit(values)[F.col("setting")]),
        by=[parameter],
    )


def _load_labelled_specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize labelled specimens, since splitting and searching take several passes."""
    return materialize(select_labelled_specimens(read_specimens(spark, data_dir)))


def _compute_test_accuracy(predictions: DataFrame) -> DataFrame:
    return evaluation.accuracy(
        separate_train_test(predictions).test.withColumnRenamed("target", "truth")
    )


def _search_other_folds(
    spark: SparkSession, data_dir: str, k: int, folds: int
) -> DataFrame:
    specimens = _load_labelled_specimens(spark, data_dir)
    with_folds = with_consecutive_parts(specimens, "specimen_id", folds, "fold")
    return find_nearest_neighbours(
        with_folds, with_folds, k, across="fold", **_SPECIMEN_COLUMNS
    )


# Brute-force DuckDB reference queries, used by the tests to verify job output.

MEASURED_SPECIMENS_SQL = """
SELECT specimen_id, target, measures AS x FROM specimens
WHERE len(measures) = 4 AND len([value FOR value IN measures IF isfinite(value)]) = 4
"""

NEAREST_LABELLED_SQL = f"""
WITH measured AS ({MEASURED_SPECIMENS_SQL})
SELECT q.specimen_id AS query_id,
       (row_number() OVER (PARTITION BY q.specimen_id
                           ORDER BY list_distance(q.x, c.x), c.specimen_id))::INT AS place,
       c.specimen_id AS neighbour_id, c.target AS neighbour_target,
       list_distance(q.x, c.x) AS distance
FROM measured q JOIN measured c ON q.target IS NULL AND c.target IS NOT NULL
QUALIFY place <= 5
"""

OTHER_FOLD_VOTES_SQL = f"""
WITH folded AS MATERIALIZED (
    SELECT *, (ntile(10) OVER (ORDER BY specimen_id) - 1)::INT AS fold
    FROM ({MEASURED_SPECIMENS_SQL}) WHERE target IS NOT NULL
),
nearest AS (
    SELECT q.specimen_id,
           min_by(c.target, (list_distance(q.x, c.x), c.specimen_id), 10) AS targets
    FROM folded q JOIN folded c ON q.fold <> c.fold GROUP BY q.specimen_id
),
ballots AS (
    SELECT specimen_id, k, unnest(targets[1:k]) AS vote
    FROM (SELECT *, unnest(range(1, 11))::INT AS k FROM nearest)
),
winners AS (
    SELECT specimen_id, k, vote FROM ballots GROUP BY specimen_id, k, vote
    QUALIFY row_number() OVER (PARTITION BY specimen_id, k ORDER BY count(*) DESC, vote) = 1
)
SELECT fold, k, coalesce(vote = target, false) AS is_right
FROM (SELECT *, unnest(range(1, 11))::INT AS k FROM folded) LEFT JOIN winners USING (specimen_id, k)
"""

ACCURACY_BY_FOLD_SQL = f"""
SELECT *, sum(correct) OVER () / sum(total) OVER () AS overall_accuracy
FROM (
    SELECT fold, count(*) FILTER (is_right) AS correct, count(*) AS total
    FROM ({OTHER_FOLD_VOTES_SQL}) WHERE k = 5 GROUP BY fold
)
"""

ACCURACY_BY_K_SQL = f"""
SELECT *, correct / nullif(total, 0) AS accuracy,
       row_number() OVER (ORDER BY correct DESC, k) = 1 AS is_best
FROM (
    SELECT k, count(*) FILTER (is_right) AS correct, count(is_right) AS total
    FROM (SELECT unnest(range(1, 11))::INT AS k) LEFT JOIN ({OTHER_FOLD_VOTES_SQL}) USING (k)
    GROUP BY k
)
"""

MISSING_LABELS_SQL = f"""
WITH measured AS MATERIALIZED ({MEASURED_FLOWERS_SQL}),
spread AS (
    SELECT [stddev_samp(a), stddev_samp(b), stddev_samp(c), stddev_samp(d)]
    FROM measured WHERE label IN (1, 2, 3)
),
scaled AS (
    SELECT flower_id, label,
           [coalesce([a, b, c, d][pos] / nullif(deviations[pos], 0), 0)
            FOR pos IN [1, 2, 3, 4]] AS x
    FROM (SELECT *, (FROM spread) AS deviations FROM measured)
),
ballots AS (
    SELECT q.flower_id, unnest(min_by(c.label, (list_distance(q.x, c.x), c.flower_id), 5)) AS vote
    FROM scaled q JOIN scaled c ON q.label IS NULL AND c.label IN (1, 2, 3) GROUP BY q.flower_id
),
winners AS (
    SELECT flower_id, vote, count(*) AS votes FROM ballots GROUP BY flower_id, vote
    QUALIFY row_number() OVER (PARTITION BY flower_id ORDER BY count(*) DESC, vote) = 1
)
SELECT flower_id, vote AS predicted_label, coalesce(votes, 0)::INT AS votes
FROM measured LEFT JOIN winners USING (flower_id) WHERE label IS NULL
"""
