"""Prepare raw flowers, specimens and prediction logs for training and evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulearn.functions.vectors import all_finite
from tabulearn.operators.features import SparseElementExtractor
from tabulearn.operators.joins import salted_join

# Flower feature names, in feature vector order.
FLOWER_FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
SEPAL_FEATURES = FLOWER_FEATURES[:2]
# Stored labels of the known species. Class indices are zero-based, so class = label - 1.
SPECIES_LABELS = (1.0, 2.0, 3.0)
SPECIMEN_FEATURES = ("measure_0", "measure_1", "measure_2", "measure_3")


def with_zero_based_label(flowers: DataFrame) -> DataFrame:
    """Convert the stored one-based label to a zero-based class index."""
    return flowers.withColumn("label", F.col("label") - 1)


def select_sepal_points(flowers: DataFrame) -> DataFrame:
    """Add sepal length and width columns, and keep the rows where both are finite."""
    features_df = SparseElementExtractor(outputCols=SEPAL_FEATURES).transform(flowers)
    return features_df.filter(all_finite(SEPAL_FEATURES))


def with_flower_features(flowers: DataFrame) -> DataFrame:
    """Add the four feature columns and ``is_measured``, true for exactly four finite values."""
    is_complete = (F.col("features.size") == len(FLOWER_FEATURES)) & all_finite(
        FLOWER_FEATURES
    )
    features_df = SparseElementExtractor(outputCols=FLOWER_FEATURES).transform(flowers)
    return features_df.withColumn("is_measured", F.coalesce(is_complete, F.lit(False)))


def select_valid_flowers(flowers: DataFrame) -> DataFrame:
    """Select the ID, label and features of flowers with exactly four values, all finite."""
    valid_df = with_flower_features(flowers).filter("is_measured")
    return valid_df.select("flower_id", "label", *FLOWER_FEATURES)


def select_labelled_flowers(flowers: DataFrame) -> DataFrame:
    """Select the valid flowers labelled with a known species."""
    return select_valid_flowers(flowers).filter(F.col("label").isin(*SPECIES_LABELS))


def with_specimen_features(specimens: DataFrame) -> DataFrame:
    """Add the first four ``measures`` as columns, null where the array is too short."""
    return specimens.withColumns(
        {
            name: F.get("measures", position)
            for position, name in enumerate(SPECIMEN_FEATURES)
        }
    )


def select_valid_specimens(specimens: DataFrame) -> DataFrame:
    """Select the ID, target and features of specimens with exactly four values, all finite."""
    is_complete = (F.size("measures") == len(SPECIMEN_FEATURES)) & all_finite(
        SPECIMEN_FEATURES
    )
    valid_df = with_specimen_features(specimens).filter(is_complete)
    return valid_df.select("specimen_id", "target", *SPECIMEN_FEATURES)


def select_labelled_specimens(specimens: DataFrame) -> DataFrame:
    """Select the valid specimens with a non-null target."""
    return select_valid_specimens(specimens).filter(F.col("target").isNotNull())


def select_ground_truth(flowers: DataFrame) -> DataFrame:
    """Select each ``flower_id`` with its class index as ``truth``."""
    return with_zero_based_label(flowers).select(
        "flower_id", F.col("label").alias("truth")
    )


def join_ground_truth(scores: DataFrame, flowers: DataFrame) -> DataFrame:
    """Join each logged score to its flower's class as ``truth``, dropping unmatched scores.

    The join is salted to handle skew: one flower, such as a monitoring probe, can dominate the log.
    """
    return salted_join(scores, select_ground_truth(flowers), "flower_id")
