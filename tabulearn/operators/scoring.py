"""Batch scoring of flowers with any supported saved model, without fitting or shuffling."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulearn.functions.vectors import all_finite
from tabulearn.operators import kmeans, logistic
from tabulearn.operators.examples import (
    FLOWER_FEATURES,
    SEPAL_FEATURES,
    SPECIES_LABELS,
    with_flower_features,
)
from tabulearn.operators.features import SparseElementExtractor
from tabulearn.operators.tree_rules import leaves
from tabulearn.operators.trees import TreeClassifier


def score_flowers(flowers: DataFrame, model_path: str) -> DataFrame:
    """Add a saved model's predictions to any DataFrame with a sparse ``features`` column.

    - A tree or forest adds ``predicted_label`` and the ``probabilities`` of the three species. A
      single tree also adds the decision rule, as its leaf's ``lower_bounds`` (exclusive) and
      ``upper_bounds``.
    - A logistic regression pipeline adds ``predicted_label`` and ``probabilities``; it never
      predicts the third species.
    - A table of k-means centres adds the nearest ``cluster`` and its ``squared_distance``.

    Every row is kept. The outputs are null where the features that the model needs are missing or
    not finite. Labels are neither needed nor used.
    """
    spark = flowers.sparkSession
    try:
        spark.read.text(f"{model_path}/metadata")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        centres_df = spark.read.parquet(model_path)
        return _score_valid_rows(
            flowers,
            all_finite(SEPAL_FEATURES),
            lambda df: _score_with_centres(df, centres_df),
        )
    pipeline = PipelineModel.load(model_path)
    if isinstance(pipeline.stages[-1], LogisticRegressionModel):
        return _score_valid_rows(
            flowers,
            all_finite(SEPAL_FEATURES),
            lambda df: _score_with_logistic(df, pipeline),
        )
    classifier = TreeClassifier(pipeline)
    return _score_valid_rows(
        flowers, F.col("is_measured"), lambda df: _score_with_trees(df, classifier)
    )


def _score_valid_rows(
    flowers: DataFrame, is_scorable: Column, score_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Zero-fill invalid rows, as models reject missing values, then score and null their output."""
    features_df = with_flower_features(
        flowers.select(F.struct("*").alias("flower"), "features")
    )
    row = F.struct("flower", is_scorable.alias("is_scorable")).alias("row")
    inputs = [
        F.when(is_scorable, F.col(name)).otherwise(0.0) for name in FLOWER_FEATURES
    ]
    scored_df = score_fn(features_df.select(row, *inputs).toDF("row", *FLOWER_FEATURES))
    output_cols = scored_df.drop("row").columns
    passthrough = [
        F.col("row.flower")[name].alias(name)
        for name in flowers.drop(*output_cols).columns
    ]
    outputs = [
        F.when(F.col("row.is_scorable"), F.col(name)).alias(name)
        for name in output_cols
    ]
    return scored_df.select(*passthrough, *outputs)


def _score_with_trees(df: DataFrame, classifier: TreeClassifier) -> DataFrame:
    probabilities = classifier.shares_of(SPECIES_LABELS).alias("probabilities")
    scored_df = classifier.classify(df).select(
        "row", "predicted_label", probabilities, "leaf"
    )
    if isinstance(classifier.model, DecisionTreeClassificationModel):
        # Safe to broadcast: the leaves are part of the model, which every task already holds.
        rules_df = leaves(df.sparkSession, classifier).select(
            "leaf", "lower_bounds", "upper_bounds"
        )
        scored_df = scored_df.join(F.broadcast(rules_df), "leaf")
    return scored_df.drop("leaf")


def _score_with_logistic(df: DataFrame, pipeline: PipelineModel) -> DataFrame:
    stages = [
        stage
        for stage in pipeline.stages
        if not isinstance(stage, SparseElementExtractor)
    ]
    positive_probability = F.col("probability")
    return logistic.score(PipelineModel(stages), df).select(
        "row",
        (F.col("prediction") + SPECIES_LABELS[0]).alias("predicted_label"),
        F.array(1 - positive_probability, positive_probability, F.lit(0.0)).alias(
            "probabilities"
        ),
    )


def _score_with_centres(df: DataFrame, centres_df: DataFrame) -> DataFrame:
    centres = sorted(
        centres_df.select("cluster", "centre_length", "centre_width").collect()
    )
    cluster_ids = F.lit([centre.cluster for centre in centres]).cast("array<int>")
    assigned_df = kmeans.assign(df, SEPAL_FEATURES, [centre[1:] for centre in centres])
    return assigned_df.select(
        "row", cluster_ids[F.col("cluster")].alias("cluster"), "squared_distance"
    )
