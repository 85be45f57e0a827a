"""Jobs that score flowers with a model saved by an earlier job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabulearn.artifacts import save_artifacts
from tabulearn.operators.examples import FLOWER_FEATURES, select_labelled_flowers
from tabulearn.operators.scoring import score_flowers
from tabulearn.operators.training import (
    NoTrainingRows,
    repartition_deterministically,
    with_null_predictions,
)
from tabulearn.operators.trees import decision_tree
from tabulearn.runtime import new_scratch_path
from tabulearn.sources.tables import read_flowers

_PREDICTIONS_WITH_RULES_SCHEMA = (
    "flower_id bigint, predicted_label double, probabilities array<double>, "
    "lower_bounds array<double>, upper_bounds array<double>"
)


def score_with_model(
    spark: SparkSession, data_dir: str, model: str, table: str = "flowers"
) -> DataFrame:
    """Score any table of flowers with a saved logistic regression, tree, forest or k-means model.

    ``model`` is the path to a training job's ``chain``, ``model`` or ``centres`` artifact.
    """
    return score_flowers(read_flowers(spark, data_dir, table), model)


def stored_model_scoring(
    spark: SparkSession,
    data_dir: str,
    max_depth: int = 5,
    artifact_dir: str | None = None,
) -> DataFrame:
    """Fit and save a decision tree, then reload it to score the unlabelled flowers.

    Each prediction includes the feature bounds of its decision rule. Predictions are null if there
    are no training rows. Artifact: ``model``.
    """
    flowers = read_flowers(spark, data_dir)
    try:
        training_data = repartition_deterministically(
            select_labelled_flowers(flowers), "flower_id"
        )
    except NoTrainingRows:
        return with_null_predictions(
            flowers.filter("label IS NULL"), _PREDICTIONS_WITH_RULES_SCHEMA
        )
    output_dir = artifact_dir or new_scratch_path(spark, "flower-tree")
    save_artifacts(
        output_dir,
        model=decision_tree(FLOWER_FEATURES, max_depth).fit(training_data).pipeline,
    )
    predictions = score_with_model(spark, data_dir, f"{output_dir}/model").filter(
        "label IS NULL"
    )
    return predictions.select(*StructType.fromDDL(_PREDICTIONS_WITH_RULES_SCHEMA).names)
