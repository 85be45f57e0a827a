"""Jobs that train, tune and explain decision trees and random forests on the four flower features.

All jobs use the flowers of the three known species and hold out the same 30%. Training and tuning
jobs save the artifacts ``model`` (loadable with ``TreeClassifier.load``), ``test_predictions`` and
``test_accuracy``. If there are no training rows, jobs that return one row per flower produce null
predictions, and jobs that describe a model raise ``NoTrainingRows``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulearn.artifacts import save_artifacts
from tabulearn.operators import evaluation, trees
from tabulearn.operators.depth_search import DepthSearch, search_depth
from tabulearn.operators.examples import (
    FLOWER_FEATURES,
    SPECIES_LABELS,
    select_labelled_flowers,
)
from tabulearn.operators.labels import count_labels
from tabulearn.operators.splits import separate_train_test, split_randomly
from tabulearn.operators.training import (
    NoTrainingRows,
    repartition_deterministically,
    with_null_predictions,
)
from tabulearn.operators.tree_rules import compute_leaf_coverage, format_rule
from tabulearn.runtime import MAX_CONCURRENT_STEPS, create_local_table, run_concurrently
from tabulearn.sources.tables import read_flowers

TEST_SHARE = 0.3
SPLIT_SEED = 1
# Candidate max depths and number of cross-validation folds used for tuning.
TREE_DEPTHS, TREE_FOLDS = (2, 4, 6, 10), 5
FOREST_DEPTHS, FOREST_FOLDS = (2, 4, 8, 12), 2
# Feature display names used in decision rules.
MEASURE_TITLES = ("Sepal Length", "Sepal Width", "Petal Length", "Petal Width")


@dataclass(frozen=True)
class TrainingResult:
    """A classifier fitted on the training split of ``examples``."""

    examples: DataFrame
    classifier: trees.TreeClassifier

    def predictions(self) -> DataFrame:
        return self.classifier.classify(self.examples)

    def test_predictions(self) -> DataFrame:
        return separate_train_test(self.predictions()).test.select(
            "flower_id", "label", "predicted_label"
        )

    def test_accuracy(self) -> DataFrame:
        """Return a single row with ``correct``, ``total`` and ``accuracy`` for the test set."""
        return evaluation.accuracy(
            self.test_predictions().toDF("flower_id", "truth", "prediction")
        )

    def store(self, artifact_dir: str) -> None:
        save_artifacts(
            artifact_dir,
            model=self.classifier.pipeline,
            test_predictions=self.test_predictions(),
            test_accuracy=self.test_accuracy(),
        )


@dataclass(frozen=True)
class TuningResult(TrainingResult):
    """The classifier fitted with the best max depth, along with the search results."""

    search: DepthSearch

    def report(self) -> DataFrame:
        """Return one row per depth; only the best depth is refitted and has a ``test_accuracy``."""
        test_metrics = self.test_accuracy().first()
        best_depth = self.search.best_depth
        rows = [
            (
                depth,
                list(accuracies),
                self.search.mean_accuracies[depth],
                depth == best_depth,
                test_metrics.total,
                test_metrics.accuracy if depth == best_depth else None,
            )
            for depth, accuracies in self.search.fold_accuracies.items()
        ]
        schema = (
            "max_depth int, fold_accuracies array<double>, mean_accuracy double, "
            "is_best boolean, test_rows bigint, test_accuracy double"
        )
        return create_local_table(self.examples.sparkSession, rows, schema)


def train(
    spark: SparkSession, data_dir: str, *learners: trees.TreeLearner
) -> list[TrainingResult]:
    """Fit each learner on the training set."""
    examples = _split_flowers(spark, data_dir)
    training_data = separate_train_test(examples).train.drop("split")
    label_counts = dict(count_labels(training_data))
    training_data = repartition_deterministically(
        training_data, "flower_id", sum(label_counts.values())
    )
    classifiers = run_concurrently(
        spark, lambda learner: learner.fit(training_data, label_counts), learners
    )
    return [TrainingResult(examples, classifier) for classifier in classifiers]


def tune_max_depth(
    spark: SparkSession,
    data_dir: str,
    learner: trees.TreeLearner,
    depths: Sequence[int],
    folds: int,
    concurrent_fits: int = MAX_CONCURRENT_STEPS,
) -> TuningResult:
    """Cross-validate each depth on training data only, then refit the best on the full training set."""
    examples = _split_flowers(spark, data_dir)
    search = search_depth(
        learner,
        separate_train_test(examples).train,
        "flower_id",
        depths,
        folds,
        SPLIT_SEED,
        concurrent_fits,
    )
    return TuningResult(examples, search.best, search)


def decision_tree(
    spark: SparkSession,
    data_dir: str,
    max_depth: int = 5,
    artifact_dir: str | None = None,
) -> DataFrame:
    """Train a decision tree and return each flower's leaf index and predicted label."""
    try:
        (result,) = train(
            spark, data_dir, trees.decision_tree(FLOWER_FEATURES, max_depth)
        )
    except NoTrainingRows:
        return _null_predictions(spark, data_dir, "leaf int")
    if artifact_dir:
        result.store(artifact_dir)
    leaf = F.col("leaf").cast("int")
    return result.predictions().select(
        "flower_id", "label", "split", leaf, "predicted_label"
    )


def random_forest(
    spark: SparkSession,
    data_dir: str,
    tree_count: int = 20,
    max_depth: int = 2,
    artifact_dir: str | None = None,
) -> DataFrame:
    """Train a random forest on polynomial features and return each flower's class probabilities."""
    learner = trees.polynomial_forest(FLOWER_FEATURES, tree_count, max_depth)
    try:
        (result,) = train(spark, data_dir, learner)
    except NoTrainingRows:
        return _null_predictions(spark, data_dir, "probabilities array<double>")
    if artifact_dir:
        result.store(artifact_dir)
    probabilities = result.classifier.shares_of(SPECIES_LABELS).alias("probabilities")
    return result.predictions().select(
        "flower_id", "label", "split", probabilities, "predicted_label"
    )


def tree_test_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test accuracy of the untuned decision tree and random forest."""
    learners = trees.decision_tree(FLOWER_FEATURES), trees.polynomial_forest(
        FLOWER_FEATURES
    )
    tree_metrics, forest_metrics = (
        result.test_accuracy() for result in train(spark, data_dir, *learners)
    )
    return tree_metrics.select(
        F.lit("decision_tree").alias("model_name"), "*"
    ).unionByName(
        forest_metrics.select(F.lit("random_forest").alias("model_name"), "*")
    )


def tune_tree(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = TREE_DEPTHS,
    folds: int = TREE_FOLDS,
    artifact_dir: str | None = None,
    concurrent_fits: int = MAX_CONCURRENT_STEPS,
) -> DataFrame:
    """Tune the decision tree's depth by cross-validation and evaluate the best model on test data."""
    learner = trees.decision_tree(FLOWER_FEATURES)
    result = tune_max_depth(spark, data_dir, learner, depths, folds, concurrent_fits)
    if artifact_dir:
        result.store(artifact_dir)
    return result.report()


def tune_forest(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = FOREST_DEPTHS,
    folds: int = FOREST_FOLDS,
    artifact_dir: str | None = None,
    concurrent_fits: int = MAX_CONCURRENT_STEPS,
) -> DataFrame:
    """Tune the random forest's depth by cross-validation and evaluate the best model on test data."""
    learner = trees.polynomial_forest(FLOWER_FEATURES)
    result = tune_max_depth(spark, data_dir, learner, depths, folds, concurrent_fits)
    if artifact_dir:
        result.store(artifact_dir)
    return result.report()


def tree_rules(spark: SparkSession, data_dir: str, max_depth: int = 5) -> DataFrame:
    """Explain the decision tree as one readable rule per leaf, with its coverage counts."""
    (result,) = train(spark, data_dir, trees.decision_tree(FLOWER_FEATURES, max_depth))
    return compute_leaf_coverage(result.classifier, result.examples).select(
        "leaf",
        format_rule(MEASURE_TITLES).alias("rule"),
        "lower_bounds",
        "upper_bounds",
        "predicted_label",
        "covered_rows",
        "correct_rows",
    )


def forest_rules(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = FOREST_DEPTHS,
    folds: int = FOREST_FOLDS,
) -> DataFrame:
    """List the leaves of every tree in the tuned forest, with the number of rows each covers."""
    result = tune_max_depth(
        spark, data_dir, trees.polynomial_forest(FLOWER_FEATURES), depths, folds
    )
    return compute_leaf_coverage(result.classifier, result.examples).select(
        "tree",
        "leaf",
        F.lit(result.search.best_depth).alias("max_depth"),
        "lower_bounds",
        "upper_bounds",
        "predicted_label",
        "covered_rows",
    )


def _null_predictions(spark: SparkSession, data_dir: str, detail: str) -> DataFrame:
    schema = f"flower_id bigint, label double, split string, {detail}, predicted_label double"
    return with_null_predictions(_split_flowers(spark, data_dir), schema)


def _split_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    flowers = select_labelled_flowers(read_flowers(spark, data_dir))
    return split_randomly(flowers, "flower_id", TEST_SHARE, SPLIT_SEED)
