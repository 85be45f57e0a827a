import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from tabulearn.operators import evaluation
from tabulearn.plans.evaluation import ROC_AREA_SQL, approx_roc_auc
from tests.compare import connect


@pytest.fixture(scope="module")
def scores(spark):
    """Return scores for three models: distinct, heavily tied and nearly identical."""
    label, model = F.col("id") % 2, F.col("id") % 3
    raw_score = F.randn(seed=0) + label
    score = (
        F.when(model == 0, raw_score)
        .when(model == 1, F.floor(raw_score))
        .otherwise(1e9 + raw_score / 1e4)
    )
    return spark.range(0, 60_000, numPartitions=6).select(
        model.alias("model"),
        label.cast("double").alias("truth"),
        (label == 1).alias("is_positive"),
        score.alias("score"),
    )


def test_roc_auc_matches_binary_evaluator(scores, as_if_large):
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="truth", numBins=0
    )
    expected = {
        model: evaluator.evaluate(scores.filter(f"model = {model}"))
        for model in range(3)
    }

    def compute_auc_by_model(operator):
        return dict(operator(scores, ["model"]).select("model", "auc").collect())

    assert compute_auc_by_model(evaluation.roc_auc) == pytest.approx(
        expected, abs=1e-12
    )
    assert compute_auc_by_model(evaluation.estimate_roc_auc) == pytest.approx(
        expected, abs=0.002
    )


def test_accuracy_and_f1_match_multiclass_evaluator(spark):
    predictions_df = spark.range(500).select(
        (F.col("id") % 4).cast("double").alias("truth"),
        (F.col("id") % 8 % 3 * 2).cast("double").alias("prediction"),
    )

    def get_mllib_metric(metric):
        evaluator = MulticlassClassificationEvaluator(
            labelCol="truth", metricName=metric
        )
        return pytest.approx(evaluator.evaluate(predictions_df))

    assert evaluation.accuracy(predictions_df).first().accuracy == get_mllib_metric(
        "accuracy"
    )
    assert evaluation.weighted_f1(
        predictions_df, []
    ).first().weighted_f1 == get_mllib_metric("f1")


def test_roc_auc_does_not_overflow_on_trillions_of_rows(spark):
    rows = [(True, 2.0, 3 * 10**12), (True, 1.0, 10**12), (False, 1.0, 10**12)]
    weighted_df = spark.createDataFrame(
        rows, "is_positive boolean, score double, rows bigint"
    )
    result = evaluation.roc_auc(weighted_df, [], "rows").first()
    assert result == (4 * 10**12, 10**12, pytest.approx(0.875, abs=1e-15))


def test_approx_roc_auc_is_within_tolerance_with_exact_counts(spark, any_dir):
    exact = sorted(connect(any_dir).execute(ROC_AREA_SQL).fetchall())
    estimated = sorted(approx_roc_auc(spark, any_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row.auc for row in estimated] == pytest.approx(
        [row[3] for row in exact], abs=0.002
    )
