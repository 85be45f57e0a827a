"""Jobs that classify the first two species using logistic regression on bucketized sepal features.

All jobs use the same rows and the same 25% test split, so their results are comparable.
Single-model jobs save two artifacts: ``chain``, the fitted ``PipelineModel`` that scores raw rows,
and a ``report`` of its coefficients and test metrics. If the training set is empty, single-model
jobs return null scores and the comparison raises ``NoTrainingRows``.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulearn.artifacts import save_artifacts
from tabulearn.operators import evaluation, logistic
from tabulearn.operators.examples import (
    SEPAL_FEATURES,
    SPECIES_LABELS,
    select_sepal_points,
    with_zero_based_label,
)
from tabulearn.operators.features import SparseElementExtractor, make_bucketizer
from tabulearn.operators.splits import separate_train_test, split_randomly
from tabulearn.operators.training import NoTrainingRows, with_null_predictions
from tabulearn.plans.features import SEPAL_BUCKETS
from tabulearn.runtime import create_local_table, run_concurrently
from tabulearn.sources.tables import read_flowers

TEST_SHARE = 0.25
SPLIT_SEED = 0
VARIANTS = {
    "bucketed": {},
    "one_hot": {"one_hot": True},
    "no_intercept": {"intercept": False},
}

_PREDICTIONS_SCHEMA = (
    "flower_id bigint, label double, split string, length_bucket int, width_bucket int, "
    "score double, probability double, prediction double"
)
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogisticModels:
    """Train/test examples and one fitted pipeline per variant for scoring raw flower rows."""

    examples: DataFrame
    chains: Mapping[str, PipelineModel]
    test_cells: DataFrame

    def predictions(self, variant: str) -> DataFrame:
        return logistic.score(self.chains[variant], self.examples).select(
            "flower_id",
            "label",
            "split",
            *[F.col(name).cast("int") for name in SEPAL_BUCKETS],
            "score",
            "probability",
            "prediction",
        )

    def report(self) -> DataFrame:
        """Return each variant's coefficients and its test accuracy, ROC AUC and weighted F1."""
        coefficients = create_local_table(
            self.examples.sparkSession,
            [
                (name, *logistic.coefficients(pipeline))
                for name, pipeline in self.chains.items()
            ],
            "model_name string, intercept double, weights array<double>",
        )
        scored = self._scored_test_cells()
        group_keys = ["model_name"]
        metrics = [
            evaluation.accuracy(scored, group_keys, "count").select(
                *group_keys, "total", "accuracy"
            ),
            evaluation.roc_auc_low_cardinality(scored, group_keys, "count"),
            evaluation.weighted_f1(scored, group_keys, "count").select(
                *group_keys, "weighted_f1"
            ),
        ]
        report = reduce(
            lambda left, right: left.join(right, group_keys, "left"),
            metrics,
            coefficients,
        )
        return report.withColumnRenamed("total", "test_rows").fillna({"test_rows": 0})

    def _scored_test_cells(self) -> DataFrame:
        """Score the aggregated test rows with each model; rows in the same buckets share a score."""
        scored_dfs = [
            logistic.score_bucketed_rows(pipeline, self.test_cells).select(
                F.lit(name).alias("model_name"),
                F.col("label").alias("truth"),
                (F.col("label") == 1).alias("is_positive"),
                "score",
                "prediction",
                "count",
            )
            for name, pipeline in self.chains.items()
        ]
        combined = reduce(DataFrame.unionByName, scored_dfs)
        return self.examples.sparkSession.createDataFrame(
            combined.toArrow(), combined.schema
        )


def fit_logistic_models(
    spark: SparkSession, data_dir: str, variants: Sequence[str] = tuple(VARIANTS)
) -> LogisticModels:
    """Fit the given variants from a single pass over the data, which also counts the test rows."""
    examples = _split_flowers(spark, data_dir)
    bucketing = _build_bucketing_pipeline()
    bucket_counts = separate_train_test(
        logistic.count_bucket_combinations(examples, bucketing, "split")
    )
    pipelines = run_concurrently(
        spark,
        lambda name: logistic.fit(bucket_counts.train, bucketing, **VARIANTS[name]),
        variants,
    )
    return LogisticModels(
        examples, dict(zip(variants, pipelines, strict=True)), bucket_counts.test
    )


def logistic_bucketed(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Fit a model on the bucket indices, with an intercept, and score every flower."""
    return _fit_and_score(spark, data_dir, "bucketed", artifact_dir)


def logistic_one_hot(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Fit a model on the one-hot encoded buckets, with an intercept, and score every flower."""
    return _fit_and_score(spark, data_dir, "one_hot", artifact_dir)


def logistic_no_intercept(
    spark: SparkSession, data_dir: str, artifact_dir: str | None = None
) -> DataFrame:
    """Fit a model on the bucket indices, without an intercept, and score every flower."""
    return _fit_and_score(spark, data_dir, "no_intercept", artifact_dir)


def logistic_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three logistic models by their coefficients and test metrics.

    Registers each model's test predictions as the temp view ``<model_name>_test_predictions``.
    """
    models = fit_logistic_models(spark, data_dir)
    for name in models.chains:
        separate_train_test(models.predictions(name)).test.createOrReplaceTempView(
            f"{name}_test_predictions"
        )
    return models.report()


def _fit_and_score(
    spark: SparkSession, data_dir: str, variant: str, artifact_dir: str | None
) -> DataFrame:
    try:
        models = fit_logistic_models(spark, data_dir, [variant])
    except NoTrainingRows:
        return with_null_predictions(
            _split_flowers(spark, data_dir), _PREDICTIONS_SCHEMA
        )
    pipeline = models.chains[variant]
    _LOG.info(
        "Fitted %s: intercept %s, weights %s", variant, *logistic.coefficients(pipeline)
    )
    if artifact_dir:
        save_artifacts(artifact_dir, chain=pipeline, report=models.report())
    return models.predictions(variant)


def _split_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    two_species = read_flowers(spark, data_dir).filter(
        F.col("label").isin(*SPECIES_LABELS[:2])
    )
    examples = with_zero_based_label(select_sepal_points(two_species))
    return split_randomly(examples, "flower_id", TEST_SHARE, SPLIT_SEED)


def _build_bucketing_pipeline() -> PipelineModel:
    return PipelineModel(
        [
            SparseElementExtractor(outputCols=SEPAL_FEATURES),
            make_bucketizer(SEPAL_FEATURES, SEPAL_BUCKETS),
        ]
    )
