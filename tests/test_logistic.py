import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tabulearn.operators.logistic import score
from tabulearn.operators.training import NoTrainingRows
from tabulearn.plans import logistic
from tabulearn.plans.features import SEPAL_POINTS_SQL
from tabulearn.sources.tables import FLOWERS_SCHEMA
from tests.compare import assert_same_rows, assert_share, query
from tests.tables import read_rows, make_sparse_vector, write_table

JOBS = {
    "bucketed": logistic.logistic_bucketed,
    "one_hot": logistic.logistic_one_hot,
    "no_intercept": logistic.logistic_no_intercept,
}


def _build_design_matrix(variant, result):
    """Build the design matrix: an intercept column followed by the model's features."""
    features = result[["length_bucket", "width_bucket"]].to_numpy()
    if variant == "one_hot":
        features = (features[:, :, None] == np.arange(3)).reshape(len(features), 6)
    return np.column_stack(
        [np.full(len(features), variant != "no_intercept"), features]
    ).astype(float)


def _log_loss(scores, labels):
    return np.logaddexp(0, np.where(labels == 1, -scores, scores)).mean()


def _compute_min_log_loss(design, labels):
    """Compute the minimum log loss using Newton's method."""
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = design.T @ (design * (probabilities * (1 - probabilities))[:, None])
        weights -= np.linalg.pinv(hessian) @ design.T @ (probabilities - labels)
    return _log_loss(design @ weights, labels)


def _assert_optimal_fit(variant, result):
    train = result[result.split == "train"]
    min_loss = _compute_min_log_loss(
        _build_design_matrix(variant, train), train.label.to_numpy()
    )
    assert _log_loss(train.score, train.label) <= min_loss + 1e-4
    np.testing.assert_allclose(
        result.probability, 1 / (1 + np.exp(-result.score)), atol=1e-12
    )
    np.testing.assert_array_equal(result.prediction, result.score > 0)


@pytest.fixture(scope="module")
def scored(spark, sample_dir):
    return {
        name: job(spark, sample_dir).orderBy("flower_id").toPandas()
        for name, job in JOBS.items()
    }


@pytest.mark.parametrize("variant", JOBS)
def test_each_model_minimizes_log_loss_on_shared_split(sample_dir, scored, variant):
    result = scored[variant]
    flowers = query(
        sample_dir, f"FROM ({SEPAL_POINTS_SQL}) WHERE label IN (1, 2) ORDER BY 1"
    )
    np.testing.assert_array_equal(result.label, flowers.label - 1)
    np.testing.assert_array_equal(
        result.length_bucket, np.digitize(flowers.length, [-0.5, 0, 0.5])
    )
    np.testing.assert_array_equal(result.split, scored["bucketed"].split)
    assert_share(result.split == "test", 0.25, 2.5)
    _assert_optimal_fit(variant, result)


@pytest.mark.parametrize(
    "flower",
    [
        lambda n: (1.0 + n % 2, make_sparse_vector(n % 2 - 0.75, n % 3 - 1.0)),
        lambda n: (2.0, make_sparse_vector(n % 2 - 0.75, n % 3 - 1.0)),
        lambda n: (1.0 + (n % 5 > n % 2), make_sparse_vector(n % 2 - 0.75, 0.25)),
    ],
    ids=["separable", "one class", "constant width"],
)
def test_fit_is_optimal_on_degenerate_data(spark, tmp_path, flower):
    write_table(tmp_path, "flowers", [(n, *flower(n)) for n in range(120)])
    models = logistic.fit_logistic_models(spark, str(tmp_path))
    for variant in JOBS:
        _assert_optimal_fit(variant, models.predictions(variant).toPandas())


def test_comparison_reports_coefficients_and_test_metrics(spark, sample_dir, scored):
    report = logistic.logistic_comparison(spark, sample_dir).collect()
    assert {row.model_name for row in report} == set(JOBS)
    for row in report:
        result = scored[row.model_name]
        scores = _build_design_matrix(row.model_name, result) @ [
            row.intercept,
            *row.weights,
        ]
        np.testing.assert_allclose(scores, result.score, atol=1e-9)

        test = result[result.split == "test"]
        is_correct = test.label == test.prediction
        margins = np.subtract.outer(
            *(test.score[test.label == label].values for label in (1, 0))
        )
        label_counts = test.label.value_counts()
        prediction_counts = test.prediction.value_counts()
        f1 = (
            2
            * is_correct.groupby(test.label).sum()
            / (label_counts + prediction_counts)
        )
        assert row.test_rows == len(test)
        assert row.accuracy == pytest.approx(is_correct.mean())
        assert row.auc == pytest.approx((np.sign(margins).mean() + 1) / 2)
        assert row.weighted_f1 == pytest.approx((f1 * label_counts).sum() / len(test))
        accuracy_sql = f"SELECT avg(int(prediction = label)) FROM {row.model_name}_test_predictions"
        assert spark.sql(accuracy_sql).first()[0] == pytest.approx(row.accuracy)


def test_held_out_rows_do_not_affect_the_fit(spark, sample_dir, scored, tmp_path):
    train = scored["one_hot"].query("split == 'train'")
    train_ids = set(train.flower_id)
    rows = [row for row in read_rows(sample_dir, "flowers") if row[0] in train_ids]
    write_table(tmp_path, "flowers", rows)
    refitted = (
        logistic.logistic_one_hot(spark, str(tmp_path)).orderBy("flower_id").toPandas()
    )
    np.testing.assert_allclose(refitted.score, train.score, atol=1e-9)


def test_saved_pipeline_scores_raw_rows(spark, sample_dir, tmp_path):
    pipeline = logistic.fit_logistic_models(spark, sample_dir, ["one_hot"]).chains[
        "one_hot"
    ]
    pipeline.save(str(tmp_path / "chain"))
    rows = [(1, None, make_sparse_vector(-0.8, 0.8)), (2, None, (4, [1], [-0.8]))]
    raw_df = spark.createDataFrame(rows, FLOWERS_SCHEMA)
    original_scores, loaded_scores = (
        score(model, raw_df.drop("label"))
        .select("flower_id", "score", "prediction")
        .collect()
        for model in (pipeline, PipelineModel.load(str(tmp_path / "chain")))
    )
    assert_same_rows(loaded_scores, original_scores)
    assert [row.prediction for row in loaded_scores] == [0, 1]


def test_comparison_raises_on_empty_table(spark, empty_dir):
    with pytest.raises(NoTrainingRows):
        logistic.logistic_comparison(spark, empty_dir)


def test_empty_input_returns_no_rows_with_same_schema(spark, empty_dir, awkward_dir):
    empty_df, populated_df = (
        logistic.logistic_bucketed(spark, path) for path in (empty_dir, awkward_dir)
    )
    assert (empty_df.dtypes, empty_df.collect()) == (populated_df.dtypes, [])
