import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from tabulearn.operators import trees as learners
from tabulearn.operators.depth_search import search_depth
from tabulearn.operators.examples import FLOWER_FEATURES, select_labelled_flowers
from tabulearn.operators.splits import with_random_parts
from tabulearn.operators.training import NoTrainingRows, repartition_deterministically
from tabulearn.plans import trees
from tabulearn.plans.features import MEASURED_FLOWERS_SQL
from tabulearn.sources.tables import read_flowers
from tests.compare import assert_same_rows, assert_share, query, squared_distances
from tests.tables import read_rows, make_sparse_vector, write_table

FEATURE_COLUMNS = list("abcd")


@pytest.fixture(scope="module")
def flowers(spark, sample_dir):
    """Return the features of labelled flowers joined with the decision tree's output."""
    labelled = query(
        sample_dir, f"FROM ({MEASURED_FLOWERS_SQL}) WHERE label IN (1, 2, 3) ORDER BY 1"
    )
    result = trees.decision_tree(spark, sample_dir).toPandas()
    assert len(result) == len(labelled)
    return labelled.merge(result, on=["flower_id", "label"], validate="one_to_one")


@pytest.fixture(scope="module")
def floor(flowers):
    """Return the minimum acceptable test accuracy: a nearest-centroid baseline minus a margin."""
    centroids = (
        flowers[flowers.split == "train"].groupby("label")[FEATURE_COLUMNS].mean()
    )
    test = flowers[flowers.split == "test"]
    nearest = squared_distances(
        test[FEATURE_COLUMNS].to_numpy(), centroids.to_numpy()
    ).argmin(axis=1)
    return (
        np.mean(centroids.index[nearest] == test.label)
        - 0.05
        - 1 / math.sqrt(len(test))
    )


def _compute_test_accuracy(result):
    return (result.label == result.predicted_label)[result.split == "test"].mean()


def _compute_rule_match_mask(rules, features):
    lower = np.stack(rules.lower_bounds)
    upper = np.stack(rules.upper_bounds)
    return ((features[:, None] > lower) & (features[:, None] <= upper)).all(axis=2)


def test_tree_leaves_are_disjoint_and_predict_majority_class(flowers, floor):
    assert_share(flowers.split == "test", 0.3, 2.5)
    assert _compute_test_accuracy(flowers) >= floor
    leaves = [rows for _, rows in flowers.groupby("leaf")]
    assert len(leaves) <= 32
    for rows in leaves:
        (predicted,) = set(rows.predicted_label)
        assert predicted in set(rows.label[rows.split == "train"].mode())
    for leaf_a, leaf_b in combinations([rows[FEATURE_COLUMNS] for rows in leaves], 2):
        assert ((leaf_a.max() < leaf_b.min()) | (leaf_b.max() < leaf_a.min())).any()


def test_forest_probabilities_are_in_label_order(spark, sample_dir, flowers, floor):
    result = trees.random_forest(spark, sample_dir).orderBy("flower_id").toPandas()
    probabilities = np.stack(result.probabilities)
    np.testing.assert_array_equal(result.split, flowers.split)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    np.testing.assert_array_equal(
        probabilities.argmax(axis=1) + 1, result.predicted_label
    )
    assert _compute_test_accuracy(result) >= floor

    accuracy_df = trees.tree_test_accuracy(spark, sample_dir).select(
        "model_name", "accuracy"
    )
    assert dict(accuracy_df.collect()) == pytest.approx(
        {
            "decision_tree": _compute_test_accuracy(flowers),
            "random_forest": _compute_test_accuracy(result),
        }
    )


def test_forest_is_independent_of_test_rows_and_file_layout(
    spark, sample_dir, flowers, tmp_path
):
    train_ids = set(flowers.flower_id[flowers.split == "train"])
    rows = [row for row in read_rows(sample_dir, "flowers") if row[0] in train_ids][
        ::-1
    ]
    write_table(tmp_path, "flowers", rows[::2])
    write_table(tmp_path, "flowers", rows[1::2])
    assert_same_rows(
        trees.random_forest(spark, str(tmp_path)).collect(),
        trees.random_forest(spark, sample_dir).where("split = 'train'").collect(),
    )


def test_rule_bounds_and_text_match_tree_predictions(spark, sample_dir, flowers):
    rules = trees.tree_rules(spark, sample_dir).orderBy("leaf").toPandas()
    match_mask = _compute_rule_match_mask(rules, flowers[FEATURE_COLUMNS].to_numpy())
    np.testing.assert_array_equal(
        match_mask, flowers.leaf.values[:, None] == rules.leaf.values
    )
    for rule in rules.itertuples():
        condition = rule.rule
        for title, column in zip(trees.MEASURE_TITLES, FEATURE_COLUMNS, strict=True):
            condition = condition.replace(title, column)
        rows = flowers.query(condition)
        assert set(rows.leaf) == {rule.leaf}
        assert set(rows.predicted_label) == {rule.predicted_label}
        assert rule.covered_rows == len(rows)
        assert rule.correct_rows == (rows.label == rule.predicted_label).sum()


def test_each_flower_matches_one_rule_per_forest_tree(
    spark, sample_dir, flowers, floor
):
    rules = trees.forest_rules(spark, sample_dir).toPandas()
    a, b, c, d = flowers[FEATURE_COLUMNS].to_numpy().T
    polynomial_features = np.column_stack(
        [
            a,
            a * a,
            b,
            a * b,
            b * b,
            c,
            a * c,
            b * c,
            c * c,
            d,
            a * d,
            b * d,
            c * d,
            d * d,
        ]
    )
    (depth,) = set(rules.max_depth)
    assert set(rules.tree) == set(range(20))
    votes = np.zeros((len(flowers), 4))
    for _, tree in rules.groupby("tree"):
        match_mask = _compute_rule_match_mask(tree, polynomial_features)
        assert len(tree) <= 2**depth
        assert (match_mask.sum(axis=1) == 1).all()
        np.testing.assert_array_equal(tree.covered_rows, match_mask.sum(axis=0))
        votes[
            np.arange(len(flowers)), (match_mask @ tree.predicted_label).astype(int)
        ] += 1
    assert np.mean(votes.argmax(axis=1) == flowers.label) >= floor


@pytest.mark.parametrize(
    ("job", "depths", "folds"),
    [(trees.tune_tree, [2, 4, 6, 10], 5), (trees.tune_forest, [2, 4, 8, 12], 2)],
    ids=["tree", "forest"],
)
def test_tuning_scores_only_best_depth_on_test_set(
    spark, sample_dir, flowers, floor, job, depths, folds
):
    report = job(spark, sample_dir).orderBy("max_depth").toPandas()
    accuracies = np.stack(report.fold_accuracies)
    assert list(report.max_depth) == depths
    assert accuracies.shape == (4, folds)
    np.testing.assert_allclose(report.mean_accuracy, accuracies.mean(axis=1))
    assert list(report.index[report.is_best]) == [report.mean_accuracy.idxmax()]
    assert report.test_accuracy.notna().equals(report.is_best)
    assert set(report.test_rows) == {(flowers.split == "test").sum()}
    assert report.test_accuracy.max() >= floor
    assert report.mean_accuracy.min() >= floor - 0.05


@pytest.mark.parametrize(
    "make_learner", [learners.decision_tree, learners.polynomial_forest]
)
def test_depth_search_matches_cross_validator(spark, sample_dir, make_learner):
    learner = make_learner(FLOWER_FEATURES)
    depths = [1, 3, 7]
    examples = select_labelled_flowers(read_flowers(spark, sample_dir))
    search = search_depth(learner, examples, "flower_id", depths, folds=2, seed=4)

    indexer = StringIndexer(inputCol="label", outputCol="label_index")
    cv_model = CrossValidator(
        estimator=Pipeline(stages=[indexer, *learner.stages, learner.estimator]),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(learner.estimator.maxDepth, depths)
        .build(),
        evaluator=MulticlassClassificationEvaluator(
            labelCol="label_index", metricName="accuracy"
        ),
        numFolds=2,
        foldCol="fold",
    ).fit(
        repartition_deterministically(
            with_random_parts(examples, "flower_id", 2, "fold", 4), "flower_id"
        )
    )
    assert list(search.mean_accuracies.values()) == pytest.approx(
        cv_model.avgMetrics, abs=1e-12
    )


def test_single_class_yields_one_rule_and_ties_select_smallest_depth(spark, tmp_path):
    write_table(
        tmp_path,
        "flowers",
        [(n, 2.0, make_sparse_vector(n / 9, 0.1, 0.2, 0.3)) for n in range(5)],
    )
    data_dir = str(tmp_path)
    (rule,) = trees.tree_rules(spark, data_dir).collect()
    assert (rule.rule, rule.predicted_label, rule.correct_rows) == ("always", 2.0, 5)
    assert trees.random_forest(spark, data_dir).first().probabilities == [0.0, 1.0, 0.0]
    assert trees.tune_tree(spark, data_dir).where("is_best").first().max_depth == 2


def test_tuning_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(NoTrainingRows):
        trees.tune_tree(spark, empty_dir)


@pytest.mark.parametrize("job", [trees.decision_tree, trees.random_forest])
def test_empty_input_returns_no_predictions_and_preserves_schema(
    spark, empty_dir, awkward_dir, job
):
    result = job(spark, empty_dir)
    assert (result.dtypes, result.collect()) == (job(spark, awkward_dir).dtypes, [])
