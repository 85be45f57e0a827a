"""Jobs that evaluate logged predictions against the flowers' ground-truth labels.

Scores with no matching flower are dropped. Duplicate rows and rescored flowers are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulearn.operators import evaluation
from tabulearn.operators.examples import SPECIES_LABELS, join_ground_truth
from tabulearn.sources.tables import read_flowers, read_model_scores

_MODEL_GROUP_KEYS = ["model_name"]

ACCURACY_QUERY = """
SELECT model_name, sum(correct) AS correct, count(*) AS total, avg(correct) AS accuracy
FROM model_predictions WHERE correct IS NOT NULL GROUP BY model_name
"""


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged prediction to its ground-truth label and flag whether it is correct."""
    predictions = read_model_scores(spark, data_dir).select(
        "flower_id", "model_name", "prediction"
    )
    joined = join_ground_truth(predictions, read_flowers(spark, data_dir))
    correct = evaluation.match_flag(F.col("truth"), F.col("prediction")).alias(
        "correct"
    )
    return joined.select("flower_id", "model_name", "truth", "prediction", correct)


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, which equals its micro-averaged multiclass precision."""
    return evaluation.accuracy(attach_predictions(spark, data_dir), _MODEL_GROUP_KEYS)


def model_accuracy_sql(
    spark: SparkSession, data_dir: str, question: str = ACCURACY_QUERY
) -> DataFrame:
    """Run the SQL query ``question`` on the predictions; the default computes accuracy per model.

    The query can use the temp view ``model_predictions``, the result of ``attach_predictions``.
    """
    attach_predictions(spark, data_dir).createOrReplaceTempView("model_predictions")
    return spark.sql(question)


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, with per-class recall and precision."""
    return evaluation.confusion_matrix(
        attach_predictions(spark, data_dir), _MODEL_GROUP_KEYS
    )


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's F1 score, weighted by class support."""
    return evaluation.weighted_f1(
        attach_predictions(spark, data_dir), _MODEL_GROUP_KEYS
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve for the second species (positive) against the first."""
    return evaluation.roc_curve(_read_binary_scores(spark, data_dir), _MODEL_GROUP_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return evaluation.roc_auc(_read_binary_scores(spark, data_dir), _MODEL_GROUP_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's area under the ROC curve without sorting the scores."""
    return evaluation.estimate_roc_auc(
        _read_binary_scores(spark, data_dir), _MODEL_GROUP_KEYS
    )


def _read_binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged raw scores for class 1, keeping only flowers of class 0 or 1."""
    scores = read_model_scores(spark, data_dir).select(
        "flower_id", "model_name", F.get("raw_scores", 1).alias("score")
    )
    two_species = read_flowers(spark, data_dir).filter(
        F.col("label").isin(*SPECIES_LABELS[:2])
    )
    return join_ground_truth(scores, two_species).withColumn(
        "is_positive", F.col("truth") == 1
    )


# DuckDB reference queries that the tests use to verify the job results.

PAIRED_PREDICTIONS_SQL = """
SELECT flower_id, model_name, label - 1 AS truth, prediction,
       CASE WHEN NOT isnan(label) AND NOT isnan(prediction) THEN (prediction = truth)::INT END
           AS correct
FROM model_scores JOIN flowers USING (flower_id)
"""

MODEL_ACCURACY_SQL = f"""
SELECT model_name, count(*) FILTER (truth = prediction) AS correct, count(*) AS total,
       avg((truth = prediction)::INT) AS accuracy
FROM ({PAIRED_PREDICTIONS_SQL}) paired WHERE paired.correct IS NOT NULL GROUP BY model_name
"""

CONFUSION_COUNTS_SQL = f"""
SELECT model_name, truth, prediction, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, truth) AS share_of_truth,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name, prediction) AS share_of_prediction
FROM ({PAIRED_PREDICTIONS_SQL}) WHERE correct IS NOT NULL GROUP BY model_name, truth, prediction
"""

WEIGHTED_F1_SQL = f"""
SELECT model_name, sum(row_count)::BIGINT AS total,
       sum(if(truth = prediction, f1 * row_count / share_of_truth, 0)) / total AS weighted_f1
FROM (
    SELECT *, 2 / (1 / share_of_truth + 1 / share_of_prediction) AS f1
    FROM ({CONFUSION_COUNTS_SQL})
)
GROUP BY model_name
"""

BINARY_SCORES_SQL = """
SELECT model_name, raw_scores[2] + 0.0 AS score, label = 2 AS is_positive
FROM model_scores JOIN flowers USING (flower_id)
WHERE label IN (1, 2) AND NOT isnan(raw_scores[2])
"""

ROC_CURVE_SQL = f"""
SELECT DISTINCT model_name, score AS threshold,
       count(*) FILTER (is_positive) OVER above AS true_positives,
       count(*) FILTER (NOT is_positive) OVER above AS false_positives,
       true_positives / nullif(count(*) FILTER (is_positive) OVER model, 0) AS true_positive_rate,
       false_positives / nullif(count(*) FILTER (NOT is_positive) OVER model, 0)
           AS false_positive_rate
FROM ({BINARY_SCORES_SQL})
WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY score DESC)
"""

ROC_AREA_SQL = f"""
SELECT model_name, count(*) FILTER (is_positive) AS positives,
       count(*) FILTER (NOT is_positive) AS negatives,
       (sum(mean_rank) FILTER (is_positive) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mean_rank
    FROM ({BINARY_SCORES_SQL})
)
GROUP BY model_name
"""
